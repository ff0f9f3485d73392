"""Byte-level BPE: encode text to token ids and offsets, and decode ids losslessly to bytes.

The ``tokenizers`` library handles pre-tokenization and merges, with each of the 256 bytes mapped to
a printable character. Most words in a batch are duplicates, so each distinct word is encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from decantry.functions import ColumnOrName
from decantry.llm.arrays import (
    binary_array,
    bytes_of,
    list_array,
    counts_to_offsets,
    concat_ranges,
    value_lengths,
    slice_by_size,
)
from decantry.llm.batches import CHUNK_SIZE, chunked_udf, with_struct_fields
from decantry.llm.words import is_space, text_or_empty
from decantry.llm.workers import BATCH_BYTES, prepare_workers

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_TO_CHARACTER = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# UTF-8 lead bytes of all characters that Unicode or any regex dialect treats as whitespace.
_WHITESPACE_LEAD_BYTES = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_WORDS_PER_CALL = 256


class _Vocabulary:
    """Tokens from a rank file, in printable form. Each worker builds derived state lazily."""

    def __init__(self, ranks_path: str) -> None:
        lines = map(
            bytes.split, filter(bytes.strip, Path(ranks_path).read_bytes().splitlines())
        )
        self._ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER): int(rank)
            for token, rank in lines
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """BPE tokenizer that merges any pair forming a vocabulary token, lowest rank first."""
        merges = [
            (token[:i], token[i:])
            for token in sorted(self._ranks, key=self._ranks.get)
            for i in range(1, len(token))
            if token[:i] in self._ranks and token[i:] in self._ranks
        ]
        tokenizer = Tokenizer(models.BPE(self._ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return tokenizer

    @cached_property
    def tokens(self) -> pa.Array:
        """Lookup table from token id to raw bytes, with a final entry for unknown ids."""
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self._ranks.values()) + 2
        )
        for token, rank in self._ranks.items():
            tokens[rank] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        return pa.array(tokens, pa.binary())

    @cached_property
    def sizes(self) -> np.ndarray:
        return value_lengths(self.tokens)


class ByteBPE:
    """Byte-level BPE tokenizer whose vocabulary is loaded on the driver and broadcast to executors.

    Each line of ``ranks_path`` contains a base64-encoded token and its rank. The path defaults to
    ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``. Text is pre-tokenized with the GPT-2 pattern, and
    there are no special tokens.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None) -> None:
        prepare_workers(spark)
        vocabulary = _Vocabulary(
            ranks_path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANKS}"
        )
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, docs: DataFrame, offsets: bool = True) -> DataFrame:
        """Tokenize each full text into ``ids``, plus ``starts`` and ``ends`` if ``offsets`` is set.

        Offsets are in code points and end-exclusive. When a character is split across tokens, each
        token spans the whole character. Null and empty texts produce empty lists.
        """
        broadcast_vocab = self._vocabulary
        field_names = ["ids", "starts", "ends"] if offsets else ["ids"]

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Each Spark task gets one core, so the library must not start its own threads.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            token_sizes = broadcast_vocab.value.sizes
            for batch in batches:
                for chunk in slice_by_size(value_lengths(batch), BATCH_BYTES):
                    for texts, ids, id_offsets in _encode(
                        broadcast_vocab.value, batch[chunk]
                    ):
                        spans = (
                            _character_spans(texts, token_sizes[ids], id_offsets)
                            if offsets
                            else ()
                        )
                        arrays = [
                            list_array(values, id_offsets) for values in (ids, *spans)
                        ]
                        yield pa.StructArray.from_arrays(arrays, field_names)

        return_type = ", ".join(f"{name} array<int>" for name in field_names)
        return with_struct_fields(
            docs, F.arrow_udf(encode_texts, return_type)(text_or_empty("text"))
        )

    def decode_bytes(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. Null lists decode as empty; null or unknown ids as U+FFFD."""
        broadcast_vocab = self._vocabulary

        def decode_lists(id_lists: pa.Array) -> pa.Array:
            tokens = broadcast_vocab.value.tokens
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            in_vocab = (flat_ids >= 0) & (flat_ids < len(tokens))
            data, offsets = bytes_of(
                tokens.take(np.where(in_vocab, flat_ids, len(tokens) - 1))
            )
            return binary_array(
                data, offsets[counts_to_offsets(value_lengths(id_lists))]
            )

        return chunked_udf(decode_lists, "binary")(ids)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text.

        Bytes are concatenated before UTF-8 decoding, so characters split across tokens are
        restored. A character truncated at either end of the list becomes U+FFFD.
        """
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))


def _encode(vocabulary: _Vocabulary, texts: pa.Array) -> Iterator[tuple]:
    """Yield chunks of texts, each with its flattened token ids and per-text offsets into them."""
    data, offsets = bytes_of(texts)
    boundaries = _find_word_boundaries(data, offsets)
    words = pc.dictionary_encode(binary_array(data, boundaries))
    first_word_idx = np.searchsorted(boundaries, offsets)
    word_token_ids, word_offsets = _encode_words(
        vocabulary, words.dictionary.cast(pa.string())
    )
    tokens_per_word = np.diff(word_offsets)
    word_idx = words.indices.to_numpy()
    for chunk in slice_by_size(np.diff(offsets), CHUNK_SIZE):
        text_bounds = first_word_idx[chunk.start : chunk.stop + 1]
        chunk_word_idx = word_idx[text_bounds[0] : text_bounds[-1]]
        token_counts = tokens_per_word[chunk_word_idx]
        ids = word_token_ids[concat_ranges(word_offsets[chunk_word_idx], token_counts)]
        yield texts[chunk], ids, counts_to_offsets(token_counts)[
            text_bounds - text_bounds[0]
        ]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the pre-tokenizer always splits, regardless of context.

    These are the text boundaries and the last whitespace before non-whitespace within a text.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = (
        is_space(data[:-1]) & ~_WHITESPACE_LEAD_BYTES[data[1:]]
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_words(
    vocabulary: _Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all words and per-word offsets into them."""
    id_chunks = [np.empty(0, np.int32)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        (encoding,) = vocabulary.tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True
        )
        id_chunks.append(np.array(encoding.ids, np.int32))
    ids = np.concatenate(id_chunks)
    return ids, np.searchsorted(
        counts_to_offsets(vocabulary.sizes[ids]),
        counts_to_offsets(value_lengths(words)),
    )


def _character_spans(
    texts: pa.Array, token_sizes: np.ndarray, id_offsets: np.ndarray
) -> tuple:
    """Convert token byte lengths to start and exclusive end offsets in code points."""
    data, offsets = bytes_of(texts)
    cum_chars = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=cum_chars[1:])
    text_starts = np.repeat(cum_chars[offsets[:-1]], np.diff(id_offsets))
    byte_offsets = counts_to_offsets(token_sizes)
    return (
        cum_chars[byte_offsets[:-1] + 1] - 1 - text_starts,
        cum_chars[byte_offsets[1:]] - text_starts,
    )
