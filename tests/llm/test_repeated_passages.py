from __future__ import annotations

import os
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decantry.llm.anchors import segments_of
from decantry.llm.arrays import bytes_of
from decantry.llm.queries import report_repeated_passages
from decantry.llm.repeated_passages import remove_repeated_passages
from decantry.llm.run_length_index import RunLengthIndex
from tests.event_log import logged_events, find_broadcasts_without_stats
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    read_dataset_rows,
    generate_text,
    sha256,
)
from tests.support import get_data_dir, create_df, rows_of

PASSAGES = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5
)


def reference_passage_removal(texts, length):
    """Yield (byte count, removed spans, retained bytes) per text by brute-force window counting."""
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    for text, text_windows in zip(texts, windows):
        keep_mask = [True] * len(text)
        spans = []
        offset = 0
        for i in (i for i, window in enumerate(text_windows) if counts[window] > 1):
            keep_mask[i : i + length] = [False] * length
        for is_retained, run in groupby(keep_mask):
            start, offset = offset, offset + len(list(run))
            spans += [] if is_retained else [(start, offset)]
        yield len(text), spans, bytes(compress(text, keep_mask))


def reference_word_runs(texts, length):
    """Yield each text's word spans covered by repeated windows, found by brute-force counting."""
    texts = [tuple((text or "").encode().lower().split()) for text in texts]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    for text_windows in windows:
        starts = [i for i, window in enumerate(text_windows) if counts[window] > 1]
        covered = {start + offset for start in starts for offset in range(length)}
        boundaries = sorted(covered ^ {i + 1 for i in covered})
        yield list(zip(boundaries[::2], boundaries[1::2]))


def build_corpus() -> list[str | None]:
    rng = random.Random(4)
    passage = generate_text(rng, 25)
    original = generate_text(rng, 150)
    long_text = generate_text(rng, 30_000)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 20, 3)} {passage} {generate_text(rng, 20, 3)}"
            for _ in range(30)
        ),
        *(apply_random_edits(rng, original, 3) for _ in range(12)),
        *(generate_text(rng, 60) for _ in range(10)),
        *[generate_text(rng, 40)] * 3,
        *[
            long_text,
            long_text[3_000:21_000],
            "ab" * 500,
            "é" * 21,
            "0123456789" * 4 + "-",
        ],
        *[
            "p" * 15 + "q" * 5,
            "r" * 20,
            "p" * 15 + "q" * 5 + "r" * 20,
            "z" * 40,
            "y" * 41,
        ],
    ]


@pytest.mark.parametrize("session, crowd", [("spark", 128), ("strained", 2)])
def test_removes_exactly_the_repeated_bytes(request, session, crowd):
    docs = documents(request.getfixturevalue(session), build_corpus())
    expected = [
        (doc_id, *row)
        for doc_id, row in enumerate(reference_passage_removal(build_corpus(), 40))
    ]
    assert rows_of(remove_repeated_passages(docs, 40, crowd)) == expected


def test_report_matches_brute_force(spark):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_dataset_rows())
    )
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for spans in reference_word_runs(texts, 51)
    ]
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained), word_count)
        for doc_id, (size, spans, retained), word_count in zip(
            ids, reference_passage_removal(texts, 400), repeated_word_counts
        )
    ]
    assert any(row[2] for row in expected)
    assert rows_of(report_repeated_passages(spark, get_data_dir("sf0.001"))) == expected


def test_removes_repeats_from_duplicate_rows_and_rows_with_null_ids(spark):
    rows = [(1, "abcdef"), (1, "abcdef"), (None, "xcdefy"), (2, "abc"), (2, "abc")]
    result = remove_repeated_passages(create_df(spark, DOCUMENT_SCHEMA, rows), 4)
    assert rows_of(result, "doc_id", "kept") == [
        (None, b"xy"),
        *[(1, b"")] * 2,
        *[(2, b"abc")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(PASSAGES)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(passages):
    suffixes = [passage[i:] for passage in passages for i in range(len(passage) + 1)]
    expected = []
    for i, suffix in enumerate(suffixes):
        other_suffixes = [b"", *suffixes[:i], *suffixes[i + 1 :]]
        expected.append(
            max(len(os.path.commonprefix([suffix, other])) for other in other_suffixes)
        )
    index = RunLengthIndex.build(*bytes_of(pa.array(passages)))
    assert index.matching_statistics().tolist() == expected


@settings(deadline=None)
@given(PASSAGES)
def test_runs_encode_burrows_wheeler_transform(passages):
    symbols = [
        symbol for i, passage in enumerate(passages) for symbol in (*passage, 256 + i)
    ]
    suffix_array = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    index = RunLengthIndex.build(*bytes_of(pa.array(passages)))
    assert np.repeat(index.heads, index.lengths).tolist() == [
        symbols[i - 1] for i in suffix_array
    ]
    assert index.lasts.tolist() == [
        suffix_array[end - 1] for end in index.lengths.cumsum()
    ]


def test_duplicate_texts_add_few_bwt_runs():
    text = generate_text(random.Random(0), 300).encode()
    single_index, repeated_index = (
        RunLengthIndex.build(*bytes_of(pa.array([text] * n))) for n in (1, 50)
    )
    assert len(repeated_index.heads) <= len(single_index.heads) + 50


@settings(deadline=None)
@given(PASSAGES, st.integers(1, 6), st.integers(0, 6))
def test_each_window_has_one_segment_and_a_content_defined_anchor(
    texts, anchor_size, extra_bytes
):
    window_size = anchor_size + extra_bytes
    anchor_by_window = {}
    for text, segments in zip(
        texts, segments_of(pa.array(texts), window_size, anchor_size).to_pylist()
    ):
        offset_anchor_pairs = [
            (offset, segment["anchor"])
            for segment in segments
            for offset in range(segment["start"], segment["end"] - window_size + 1)
        ]
        assert [offset for offset, _ in offset_anchor_pairs] == list(
            range(len(text) - window_size + 1)
        )
        for offset, anchor in offset_anchor_pairs:
            assert (
                anchor_by_window.setdefault(text[offset : offset + window_size], anchor)
                == anchor
            )


def test_search_does_not_broadcast_based_on_size_estimates(spark, tmp_path):
    passage = generate_text(random.Random(2), 150)
    docs = documents(spark, [f"({passage})", f"[{passage}]"])
    with logged_events(spark, tmp_path / "events") as events:
        assert rows_of(remove_repeated_passages(docs), "kept") == [(b"()",), (b"[]",)]
    assert not find_broadcasts_without_stats(events)


def test_report_removal_threshold_uses_bytes_not_words(spark, tmp_path):
    # Synthetic data: 60-word passages of 399 and 400 bytes, two copies each, plus one unique text.
    short_text, long_text, unique_text = (
        " ".join(f"{prefix}{i:04d}" for i in range(60)) for prefix in "abc"
    )
    passages = short_text.ljust(399, "x"), long_text.ljust(400, "y")
    texts = [
        f"{left}{passage}{right}"
        for passage in passages
        for left, right in ("()", "[]")
    ]
    documents(spark, [*texts, unique_text.ljust(500, "z")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = rows_of(
        report_repeated_passages(spark, str(tmp_path)), "n_bytes", "n_removed"
    )
    assert report == [(401, 0), (401, 0), (402, 400), (402, 400), (500, 0)]


def test_report_counts_repeats_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    # Synthetic data: 50- and 51-word passages, two copies each, plus one unique 60-word text.
    at_limit, over_limit, unique_text = (
        " ".join(f"w{n}{i:02d}" for i in range(n)) for n in (50, 51, 60)
    )
    reformatted = over_limit.upper().replace(" ", "\r\n")
    texts = [
        f"a {at_limit} b",
        f"c {at_limit} d",
        f"e {over_limit} f",
        f"g {reformatted} h",
        unique_text,
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = report_repeated_passages(spark, str(tmp_path))
    expected = [
        (doc_id, 0, word_count)
        for doc_id, word_count in enumerate([0, 0, 51, 51, 0, 0])
    ]
    assert rows_of(report, "doc_id", "n_removed", "n_repeated_words") == expected


@pytest.mark.parametrize("session, crowd", [("spark", 128), ("strained", 2)])
def test_marks_repeated_word_spans_without_removing_extra_bytes(
    request, session, crowd
):
    texts = [
        *build_corpus(),
        *["too few words to count"] * 2,
        "ha " * 9,
        "ho " * 10,
        "la di " * 200,
    ]
    expected = enumerate(
        zip(reference_passage_removal(texts, 40), reference_word_runs(texts, 9))
    )
    docs = documents(request.getfixturevalue(session), texts)
    result = remove_repeated_passages(docs, 40, crowd, words=9)
    assert rows_of(result) == [
        (doc_id, *removal, word_spans) for doc_id, (removal, word_spans) in expected
    ]
