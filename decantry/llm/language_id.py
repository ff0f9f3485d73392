"""Language identification with bit-sliced Bloom filters over byte n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are
interleaved, one bit per language in each slot, so a single probe checks all languages. A text is
assigned the language that matches the most n-grams, after correcting for expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decantry.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    bytes_of,
    sliding_uint64_view,
    mix64,
    offsets_to_parent_indices,
)
from decantry.llm.batches import CHUNK_SIZE, pieces_of, chunked_udf, with_struct_fields
from decantry.llm.words import text_or_empty
from decantry.llm.workers import prepare_workers

UNDETERMINED = "und"
GRAM_BYTES = (3, 5)

# One odd multiplier per Bloom filter hash function.
_HASH_MULTIPLIERS = mix64(np.arange(1, 3, dtype=np.uint64) * GOLDEN_GAMMA) | 1
# For n-gram extraction, every ASCII byte other than a lowercase letter is a word separator.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).islower() else ord(" ") for b in range(256)], np.uint8
)
_MASK_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i`` of ``masks[plane, slot]`` belongs to language ``8 * plane + i``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        bits_set = [
            np.bincount(plane, minlength=256) @ _MASK_TO_BITS for plane in self.masks
        ]
        return (np.concatenate(bits_set) / self.masks.shape[1]) ** len(
            _HASH_MULTIPLIERS
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        ngram_counts = np.zeros(len(texts))
        for ngrams, offsets in _extract_ngrams(texts):
            slots = _hash_to_slots(ngrams, self.masks.shape[1])
            bin_offsets = offsets_to_parent_indices(offsets) << 8
            for plane_idx, plane in enumerate(self.masks):
                hit_masks = reduce(np.bitwise_and, map(plane.take, slots))
                mask_counts = np.bincount(
                    bin_offsets + hit_masks, minlength=len(texts) << 8
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ _MASK_TO_BITS
            ngram_counts += np.diff(offsets)
        hit_rates = hits.reshape(len(texts), -1) / np.maximum(ngram_counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        return ((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)).clip(0, 1)


def train_language_filters(
    labelled_docs: DataFrame,
    rows_per_language: int = 2_000,
    slot_bits: int = 20,
    min_relative_rate: float = 0.25,
) -> LanguageFilters:
    """Train the filters on rows with non-null ``text`` and ``lang``.

    About ``rows_per_language`` rows are sampled per language. An n-gram is added to a language's
    filter if it is at least ``min_relative_rate`` times as frequent there as in the language that
    uses it most, which filters out quotations and mislabelled rows. The model takes
    ``2 ** slot_bits`` bits per language, regardless of corpus size.
    """
    prepare_workers(labelled_docs.sparkSession)
    labelled_docs = labelled_docs.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    language_counts = sorted(
        labelled_docs.groupBy("lang").count().collect(),
        key=lambda row: (-row[1], row[0]),
    )
    languages = tuple(language for language, _ in language_counts)
    slot_count = 1 << slot_bits
    masks = np.zeros((max(-(-len(languages) // 8), 1), slot_count), np.uint8)
    if not languages:
        return LanguageFilters(languages, masks)

    language_idx = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast(
        "int"
    )
    row_count = F.get(F.lit([count for _, count in language_counts]), language_idx)
    sample = labelled_docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), row_count) < rows_per_language
    )
    ngram_counts = (
        sample.select(
            language_idx.alias("language"), text_or_empty("text").alias("text")
        )
        .mapInArrow(_count_ngrams, "language int, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    rate = F.col("count") / F.col("total")
    selected_ngrams = (
        ngram_counts.join(totals, "language")
        .withColumn("relative", rate / F.max(rate).over(Window.partitionBy("gram")))
        .filter(F.col("relative") >= min_relative_rate)
        .select("language", "gram")
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane, bit = np.divmod(batch["language"].to_numpy(), 8)
            for slots in _hash_to_slots(
                batch["gram"].to_numpy().view(np.uint64), slot_count
            ):
                yield pa.record_batch({"plane": plane, "slot": slots, "mask": 1 << bit})

    bits = selected_ngrams.mapInArrow(set_bits, "plane int, slot long, mask int")
    plane, slot, mask = (
        bits.groupBy("plane", "slot").agg(F.bit_or("mask")).toArrow().columns
    )
    masks[plane.to_numpy(), slot.to_numpy()] = mask.to_numpy()
    return LanguageFilters(languages, masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams in that language.

    Only the ``text`` column is used. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model has no languages. Ties go to the language with the most training
    rows.
    """
    prepare_workers(docs.sparkSession)
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pa.Array) -> pa.Array:
        model = broadcast_filters.value
        language_scores = model.shares(texts)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        best_idx = np.where(
            has_letter, language_scores.argmax(axis=1), len(model.languages)
        )
        labels = pa.array([*model.languages, UNDETERMINED]).take(best_idx)
        scores = pa.array(language_scores.max(axis=1) * has_letter)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    predict_udf = chunked_udf(predict, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf(text_or_empty("text")))


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of integer-encoded n-grams, each with its per-text offsets.

    An n-gram never spans multiple words, but may include the separator on either side of a word.
    """
    data, offsets = bytes_of(pc.utf8_lower(texts))
    data = np.insert(_BYTE_NORMALIZATION_TABLE[data], offsets, ord(" "))
    offsets = offsets + np.arange(len(offsets))
    windows = sliding_uint64_view(data)
    is_letter = data != ord(" ")
    for length in GRAM_BYTES:
        for start in range(0, len(data) - length + 1, CHUNK_SIZE):
            stop = min(start + CHUNK_SIZE, len(data) - length + 1)
            interior_masks = (
                is_letter[start + step : stop + step] for step in range(1, length - 1)
            )
            positions = np.flatnonzero(reduce(np.logical_and, interior_masks))
            ngrams = (windows[start:stop] & LOW_BYTE_MASKS[length])[positions]
            yield ngrams, np.searchsorted(positions, offsets - start)


def _hash_to_slots(ngrams: np.ndarray, slot_count: int) -> list[np.ndarray]:
    shift = 65 - slot_count.bit_length()
    return [
        (ngrams * multiplier >> shift).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in pieces_of(batches, 4 * CHUNK_SIZE):
        for language in pc.unique(chunk["language"]):
            texts = chunk["text"].filter(pc.equal(chunk["language"], language))
            ngram_chunks = [
                np.empty(0, np.uint64),
                *(ngrams for ngrams, _ in _extract_ngrams(texts)),
            ]
            ngrams, counts = np.unique(
                np.concatenate(ngram_chunks).view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )
