from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from decantry.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    phrase_fingerprint,
    phrase_lengths,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of


def reference_phrases(data: bytes) -> set[bytes]:
    phrases, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def reference_jaccard_similarity(*texts: str | None) -> float:
    left, right = (reference_phrases((text or "").encode()) for text in texts)
    return len(left & right) / len(left | right) if left or right else 1.0


@given(st.text("abé", max_size=200).map(str.encode))
def test_phrase_lengths_match_reference_phrases(data):
    bounds = pairwise(accumulate(phrase_lengths(data), initial=0))
    assert sorted(data[start:end] for start, end in bounds) == sorted(
        reference_phrases(data)
    )


@pytest.mark.parametrize("size, error", [(1 << 20, 0.001), (128, 0.15)])
def test_fingerprint_similarity_approximates_jaccard(spark, size, error):
    rng = random.Random(8)
    text = generate_text(rng, 900)
    long_text = generate_text(rng, 80_000)
    pairs = [
        (text, text[:prefix_len] + generate_text(rng, 900)[prefix_len:])
        for prefix_len in range(0, 4_000, 400)
    ]
    pairs += [
        (long_text, long_text[:200_000] + "x" * 99_999),
        *pairwise(EDGE_CASE_TEXTS),
        (text, text.upper()),
    ]
    pairs_df = create_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    fingerprints = (phrase_fingerprint(name, size) for name in "ab")
    actual = rows_of(
        pairs_df.coalesce(2), "n", fingerprint_similarity(*fingerprints, size)
    )
    expected = [reference_jaccard_similarity(*pair) for pair in pairs]
    assert [similarity for _, similarity in actual] == pytest.approx(
        expected, abs=error
    )


def test_identical_texts_have_same_fingerprint_regardless_of_row_position(spark):
    docs = with_conflicting_columns(
        create_df(
            spark, DOCUMENT_SCHEMA, [(None, text) for text in EDGE_CASE_TEXTS * 5]
        )
    )
    actual = rows_of(fingerprint_documents(docs), "text", "fingerprint")
    assert len(actual) == 5 * len(set(actual)) == 5 * len(EDGE_CASE_TEXTS)
    assert [text for text, fingerprint in dict(actual).items() if not fingerprint] == [
        None,
        "",
    ]
    assert fingerprint_documents(documents(spark, [])).isEmpty()
