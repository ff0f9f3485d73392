"""Encode documents as blocks of word ids. A block is one row with a few megabytes of full texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.llm.arrays import list_array, counts_to_offsets, offsets_to_parent_indices
from decantry.llm.batches import pieces_of
from decantry.llm.katz.estimates import START_TOKEN_ID
from decantry.llm.katz.parcels import pack_numbers, unpack_numbers
from decantry.llm.words import hash_words
from decantry.llm.workers import prepare_workers

# Hash value of the end token appended to every text.
END_TOKEN_ID = 0


def tokenize(docs_df: DataFrame, is_training: Column, block_bytes: int) -> DataFrame:
    """Tokenize documents into dictionary-encoded blocks.

    ``tokens`` holds indices into the block's list of distinct ``words``. ``counts`` holds the
    frequency of each word in the block's training texts.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pieces_of(batches, block_bytes):
            hashed_chunks = [hash_words(chunk["text"]) for chunk in pieces_of([block])]
            lengths = np.concatenate(
                [np.diff(offsets) + 1 for _, offsets in hashed_chunks]
            )
            hashes = np.concatenate(
                [
                    np.insert(words, ends[1:], END_TOKEN_ID)
                    for words, ends in hashed_chunks
                ]
            )
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            word_indices = encoded.indices.to_numpy()
            training_indices = word_indices[
                np.repeat(np.asarray(block["training"]), lengths)
            ]
            list_columns = {
                "doc_ids": block["doc_id"],
                "training": block["training"],
                "lengths": lengths,
                "words": encoded.dictionary,
                "counts": np.bincount(
                    training_indices, minlength=len(encoded.dictionary)
                ),
            }
            row = {
                name: list_array(values, np.r_[0, len(values)])
                for name, values in list_columns.items()
            }
            yield pa.record_batch(row | {"tokens": pack_numbers(word_indices)})

    prepare_workers(docs_df.sparkSession)
    input_df = docs_df.select(
        "doc_id", F.coalesce(is_training, F.lit(False)).alias("training"), "text"
    )
    output_schema = (
        f"doc_ids array<{dict(input_df.dtypes)['doc_id']}>, training array<boolean>, "
        "lengths array<long>, words array<long>, counts array<long>, tokens binary"
    )
    blocks_df = input_df.mapInArrow(build_blocks, output_schema)
    return blocks_df.withColumn("holder", F.monotonically_increasing_id())


def apply_vocabulary(
    blocks_df: DataFrame, vocabulary_df: DataFrame, unknown_id: int
) -> DataFrame:
    """Map each block's ``tokens`` to vocabulary ids, looking up each word once per block."""

    def remap_tokens(block: pa.Table, lookup: pa.Table) -> pa.Table:
        word_indices, _ = unpack_numbers(block["tokens"].combine_chunks())
        word_ids = np.full(word_indices.max() + 1, unknown_id)
        word_ids[lookup["pos"].to_numpy()] = lookup["id"].to_numpy()
        return block.drop_columns("tokens").append_column(
            "tokens", pack_numbers(word_ids[word_indices])
        )

    words_df = blocks_df.select("holder", F.posexplode("words").alias("pos", "word"))
    lookup_df = words_df.join(vocabulary_df, "word").select(
        F.col("holder").alias("of"), "pos", "id"
    )
    tokens_df = blocks_df.select("holder", "doc_ids", "training", "lengths", "tokens")
    return (
        tokens_df.groupBy("holder")
        .cogroup(lookup_df.groupBy("of"))
        .applyInArrow(remap_tokens, tokens_df.schema)
    )


def get_text_lengths(block: pa.RecordBatch) -> np.ndarray:
    return block["lengths"].flatten().to_numpy()


def grams_in(block: pa.RecordBatch, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token of a block, as one column per word position."""
    token_ids, _ = unpack_numbers(block["tokens"])
    offsets = counts_to_offsets(get_text_lengths(block))
    columns = [token_ids]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][offsets[:-1]] = START_TOKEN_ID
    return columns


def extract_training_ngrams(block: pa.RecordBatch, order: int) -> list[np.ndarray]:
    is_training = np.asarray(block["training"].flatten())[
        offsets_to_parent_indices(counts_to_offsets(get_text_lengths(block)))
    ]
    return [column[is_training] for column in grams_in(block, order)]
