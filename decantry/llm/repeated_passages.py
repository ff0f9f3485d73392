"""Exact substring deduplication: remove long repeated byte strings using run-length indexes.

The corpus is too large to index in one task, so the index is sharded such that identical strings
always land in the same shard:

1. Texts are split into segments by anchor. A segment with a unique anchor contains no repeat.
2. All segments with the same anchor go to one bucket (the ``home`` column), identified by a range
   of one text containing that anchor. The anchors of a long duplicate therefore share a bucket,
   and the duplicate is shuffled as a single passage.
3. Each bucket gets a ``RunLengthIndex``, whose matching statistics identify the long matches.
4. A hot anchor, one too frequent for a single task, gets no bucket. Its segments are processed
   recursively as separate texts: identical ones are deduplicated and longer anchors split the rest.

The same search runs at word level to flag repeats that are too short in bytes or differ in
whitespace.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decantry.llm.anchors import SEGMENTS_TYPE, SymbolReader, segments_of
from decantry.llm.arrays import (
    binary_array,
    bytes_of,
    counts_to_offsets,
    offsets_to_parent_indices,
    value_lengths,
    slice_by_size,
)
from decantry.llm.batches import (
    CHUNK_SIZE,
    iter_groups,
    pieces_of,
    chunked_udf,
    whole,
    with_struct_fields,
)
from decantry.llm.grouping import content_key
from decantry.llm.run_length_index import RunLengthIndex
from decantry.llm.scratch import ScratchDirectory, measured_broadcasts
from decantry.llm.words import hash_words
from decantry.llm.workers import prepare_workers
from decantry.operators.copies import drop_exact_duplicates
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.skew import salted_join

_BUCKET_SYMBOLS = 4_096
_INDEX_BYTES = 1 << 16
_SEGMENT_CACHE_SIZE = 1 << 16
_SPANS_SCHEMA = "key binary, start long, end long"
_PASSAGES_SCHEMA = f"{_SPANS_SCHEMA}, home long, text binary"
_RUNS_TYPE = "array<struct<start long, end long>>"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs_df: DataFrame,
    length: int = 400,
    skew_threshold: int = 128,
    words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans as byte offsets, and the ``kept``
    bytes, where a removal may have split a multi-byte character. Texts are UTF-8, and null is treated
    as empty. Matches never cross documents, may overlap themselves, and are evaluated on the input.
    Every occurrence is removed, so no copy of a duplicate row is preserved. An anchor with more than
    ``skew_threshold`` segments is refined before indexing, which affects cost but not the result.

    If ``words`` is set, a second search adds ``repeated_words``: the merged spans, as word offsets
    into the input, covered by a repeated sequence of that many words, ignoring whitespace and ASCII
    case. These spans are only flagged and do not affect what is removed.
    """
    prepare_workers(docs_df.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs_df.select("doc_id", text.alias("text"), content_key(text).alias("key"))
    with (
        measured_broadcasts(docs_df.sparkSession),
        ScratchDirectory(docs_df.sparkSession) as scratch,
    ):
        repeats_df = _PassageSearch(
            _BYTE_GRANULARITY, length, skew_threshold, scratch
        ).by_text(texts)
        if words:
            word_repeats_df = _PassageSearch(
                _WORD_GRANULARITY, words, skew_threshold, scratch
            ).by_text(texts)
            runs = chunked_udf(_merge_span_lists, _RUNS_TYPE)("spans").alias("runs")
            repeats_df = repeats_df.join(
                word_repeats_df.select("key", runs), "key", "full"
            )
        spans_df = scratch.result(repeats_df)
    remove_spans_udf = F.arrow_udf(_remove_spans, f"removed {_RUNS_TYPE}, kept binary")
    # Prevent a broadcast join: Spark's size estimate assumes one span per array, however long.
    joined_df = salted_join(texts, spans_df.hint("merge"), ["key"], "left", ["doc_id"])
    word_cols = [F.coalesce("runs", F.array()).alias("repeated_words")] if words else []
    return with_struct_fields(joined_df, remove_spans_udf("text", "spans")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "removed",
        "kept",
        *word_cols,
    )


@dataclass(frozen=True)
class _Granularity:
    """The unit of a search (bytes or words): how texts are encoded as symbols, split and joined."""

    symbols_of: SymbolReader
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]


def _word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Use a view because a cast would reject invalid UTF-8.
    return hash_words(binary_array(*bytes_of(texts)).view(pa.string()))


_BYTE_GRANULARITY = _Granularity(bytes_of, bytes, bytes)
_WORD_GRANULARITY = _Granularity(
    _word_symbols, lambda text: text.lower().split(), b" ".join
)


@dataclass(frozen=True)
class _PassageSearch:
    unit: _Granularity
    length: int
    crowd: int
    scratch: ScratchDirectory

    def by_text(self, texts: DataFrame) -> DataFrame:
        """Return the ``key`` and sorted ``spans`` of each text that contains a repeat."""
        anchor_lengths = sorted(
            {max(self.length // 4, 1), self.length - self.length // 16, self.length}
        )
        spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        return (
            self.spans(texts.select("key", "text"), anchor_lengths)
            .groupBy("key")
            .agg(spans)
        )

    def spans(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Return the ``key``, ``start`` and ``end`` of spans that together cover all repeats."""
        texts = texts.filter(F.length("text") >= self.length)
        segment_texts = partial(
            segments_of,
            window=self.length,
            anchor=anchor_lengths[0],
            symbols_of=self.unit.symbols_of,
        )
        distinct_df = self.scratch.store(
            texts.select(
                "key",
                chunked_udf(segment_texts, SEGMENTS_TYPE)("text").alias("segments"),
            )
            .groupBy("key", "segments")
            .count()
            .withColumn("node", F.monotonically_increasing_id())
        )
        duplicates_df = distinct_df.filter(
            "count > 1 AND size(segments) > 0"
        ).selectExpr("key", "0L AS start", "bigint(array_max(segments.end)) AS end")
        extractor = _SegmentExtractor(
            self.unit, self.length, anchors_are_windows=len(anchor_lengths) == 1
        )
        passages_df = self.scratch.store(
            self._shared_segments(texts, distinct_df).mapInArrow(
                extractor.passages, _PASSAGES_SCHEMA
            )
        )
        bucketed_df = (
            passages_df.filter("home IS NOT NULL")
            .repartition("home")
            .sortWithinPartitions("home")
        )
        find_matches = partial(
            _find_long_matches, length=self.length, symbols_of=self.unit.symbols_of
        )
        matches_df = bucketed_df.mapInArrow(find_matches, _SPANS_SCHEMA)
        known_repeats_df = passages_df.filter("text IS NULL").select(
            "key", "start", "end"
        )
        spans_df = duplicates_df.union(matches_df).union(known_repeats_df)

        hot_df = passages_df.filter("home IS NULL AND text IS NOT NULL")
        if hot_df.isEmpty():
            return spans_df
        segments_df = hot_df.selectExpr(
            "key AS parent", "start AS shift", "text"
        ).withColumn("key", content_key("text"))
        segment_spans_df = self.spans(
            segments_df.select("key", "text"), anchor_lengths[1:]
        )
        joined_df = salted_join(
            segments_df.drop("text"),
            segment_spans_df,
            ["key"],
            row_id=["parent", "shift"],
        )
        return spans_df.union(
            joined_df.selectExpr("parent", "shift + start", "shift + end")
        )

    def _shared_segments(self, texts: DataFrame, distinct_df: DataFrame) -> DataFrame:
        """Join each text to its shared-anchor segments and their buckets (null for hot anchors)."""
        segments_df = distinct_df.select("node", F.inline("segments"))
        bucket_id = F.expr(
            f"shiftleft(xxhash64(node), 20) | start div {_BUCKET_SYMBOLS}"
        )
        anchor_buckets_df = (
            segments_df.groupBy("anchor")
            .agg(
                F.sum("sightings").alias("seen"),
                F.when(F.count("*") <= self.crowd, F.min(bucket_id)).alias("home"),
            )
            .filter("seen > 1")
        )
        candidates_df = self.scratch.store(
            salted_join(
                segments_df, anchor_buckets_df, ["anchor"], row_id=["node", "start"]
            )
            .groupBy("node")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "end", "home"))).alias(
                    "segments"
                )
            )
            .join(distinct_df.select("node", "key"), "node")
        )
        return drop_exact_duplicates(
            prefilter_by_keys(texts, candidates_df, ["key"]), ["key"]
        ).join(candidates_df, "key")


@dataclass(frozen=True)
class _SegmentExtractor:
    """Extracts segments from texts, merging adjacent ones that share a bucket or are known repeats.

    A hot segment is a known repeat, and is emitted without its text, if its anchor covers a full
    window or the task has already emitted two identical segments.
    """

    unit: _Granularity
    length: int
    anchors_are_windows: bool

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_counts = Counter()
        for chunk in pieces_of(batches):
            if len(segment_counts) > _SEGMENT_CACHE_SIZE:
                segment_counts.clear()
            yield self._cut(chunk, segment_counts)

    def _cut(self, chunk: pa.RecordBatch, segment_counts: Counter) -> pa.RecordBatch:
        starts, ends, buckets = chunk["segments"].flatten().flatten()
        starts, ends, bucket_ids = (
            starts.to_numpy(),
            ends.to_numpy(),
            buckets.fill_null(0).to_numpy(),
        )
        row_indices = offsets_to_parent_indices(
            counts_to_offsets(value_lengths(chunk["segments"]))
        )
        texts = [self.unit.split(text) for text in chunk["text"].to_pylist()]
        has_bucket = np.asarray(buckets.is_valid())

        def extract_text(first: int, last: int) -> bytes:
            return self.unit.join(texts[row_indices[first]][starts[first] : ends[last]])

        is_known_repeat = ~has_bucket
        for i in (
            () if self.anchors_are_windows else np.flatnonzero(is_known_repeat).tolist()
        ):
            segment_counts[segment := extract_text(i, i)] += 1
            is_known_repeat[i] = segment_counts[segment] > 2

        is_adjacent = (row_indices[1:] == row_indices[:-1]) & (
            starts[1:] == ends[:-1] - self.length + 1
        )
        same_bucket = (
            has_bucket[1:] & has_bucket[:-1] & (bucket_ids[1:] == bucket_ids[:-1])
        )
        is_boundary = ~(
            is_adjacent & (same_bucket | is_known_repeat[1:] & is_known_repeat[:-1])
        )
        firsts = np.flatnonzero(np.r_[True, is_boundary])
        lasts = np.flatnonzero(np.r_[is_boundary, True])
        passage_texts = [
            None if is_known_repeat[run[0]] else extract_text(*run)
            for run in zip(firsts, lasts)
        ]
        return pa.record_batch(
            {
                "key": chunk["key"].take(row_indices[firsts]),
                "start": starts[firsts].astype(np.int64),
                "end": ends[lasts].astype(np.int64),
                "home": buckets.take(firsts),
                "text": pa.array(passage_texts, pa.binary()),
            }
        )


def _find_long_matches(
    batches: Iterator[pa.RecordBatch], length: int, symbols_of: SymbolReader
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        index = RunLengthIndex.build(*symbols_of(shard["text"]))
        passage_indices, starts, ends = index.long_matches(length)
        offsets = shard["start"].to_numpy()[passage_indices]
        yield pa.record_batch(
            {
                "key": shard["key"].take(passage_indices),
                "start": offsets + starts,
                "end": offsets + ends,
            }
        )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield shards of complete buckets, combining small ones.

    Combining buckets is safe because each window belongs to only one passage.
    """
    buckets, shard_bytes = [], 0
    for bucket_batches in iter_groups(batches, ["home"]):
        buckets.append(whole(bucket_batches))
        shard_bytes += buckets[-1]["text"].total_values_length
        if shard_bytes >= _INDEX_BYTES:
            yield whole(buckets)
            buckets, shard_bytes = [], 0
    if buckets:
        yield whole(buckets)


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in slice_by_size(value_lengths(texts), CHUNK_SIZE):
            removed_spans = [
                _merge_spans(span_list or ()) for span_list in spans[chunk].to_pylist()
            ]
            cleaned_texts = map(_remove_runs, texts[chunk].to_pylist(), removed_spans)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(removed_spans, _SPAN_LIST_TYPE),
                    pa.array(cleaned_texts, pa.binary()),
                ],
                ["removed", "kept"],
            )


def _merge_span_lists(spans: pa.Array) -> pa.Array:
    return pa.array(map(_merge_spans, spans.to_pylist()), _SPAN_LIST_TYPE)


def _merge_spans(spans: Sequence[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_runs(text: bytes, runs: Sequence[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for run in runs for offset in run), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
