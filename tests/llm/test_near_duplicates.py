from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from decantry.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from decantry.llm.queries import group_near_duplicates
from decantry.llm.set_sketch import JointEstimate, sketch_sets
from tests.event_log import logged_events, find_broadcasts_without_stats
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    read_dataset_rows,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_data_dir, create_df, get_physical_plan, rows_of


def reference_duplicate_groups(texts: dict) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    links = [
        (a, b)
        for a, b in combinations(filter(shingles.get, shingles), 2)
        if 100 * (overlap := len(shingles[a] & shingles[b]))
        >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = reference_connected_components(shingles, links)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles)
    ]


def build_corpus() -> list[str | None]:
    rng = random.Random(7)
    original = generate_text(rng, 140)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    unique_words = [f"n{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(150)),
        *(f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(80)),
        # A chain where only adjacent texts are linked, at a Jaccard similarity of exactly 0.75.
        *(" ".join(unique_words[start : start + 74]) for start in range(0, 200, 10)),
        " ".join(unique_words[201:275]),
        *[long_text, apply_random_edits(rng, long_text, 100)],
        *["One two", "one\tTWO", "two one", "a a a a a a", "a " * 9],
        *[generate_text(rng, 30)] * 40,
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(any_session):
    result = find_near_duplicates(documents(any_session, build_corpus())).drop(
        "text_key"
    )
    assert rows_of(result) == reference_duplicate_groups(
        dict(enumerate(build_corpus()))
    )


def test_finds_all_links_in_bucket_spanning_many_blocks(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 100)
    non_duplicates = [f"{passage} {generate_text(rng, 17, 10**9)}" for _ in range(700)]
    texts = non_duplicates + [f"{text} more" for text in non_duplicates[:300]]
    result = find_near_duplicates(documents(spark, texts)).drop("text_key")
    assert rows_of(result) == reference_duplicate_groups(dict(enumerate(texts)))


def test_report_matches_brute_force(spark):
    expected = reference_duplicate_groups(
        {row["doc_id"]: row["text"] for row in read_dataset_rows()}
    )
    assert not all(row[3] for row in expected)
    assert rows_of(group_near_duplicates(spark, get_data_dir("sf0.001"))) == expected


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A b"),
        (None, "a b"),
        (None, "c"),
        (4, "d"),
        (5, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, (6, None)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, "c"), (3, "a b"), (4, "d"), (5, None), (6, None)]
    assert rows_of(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def sketches(sets: np.ndarray) -> np.ndarray:
    return sketch_sets(sets.ravel(), np.arange(len(sets) + 1) * sets.shape[1])


@pytest.mark.parametrize("size", [2, 30, 5_000])
def test_elementwise_max_of_sketches_equals_sketch_of_union(size):
    sets = np.random.default_rng(size).integers(0, 1 << 64, (5, size), np.uint64)
    subset_sketches = sketches(sets[:, : size // 2]), sketches(sets[:, size // 3 :])
    assert np.array_equal(np.maximum(*subset_sketches), sketches(sets))


@pytest.mark.parametrize(
    "own, common, other", [(10, 60, 10), (0, 60, 20), (45, 10, 45), (0, 3, 0)]
)
def test_joint_estimate_approximates_jaccard_and_prunes_only_dissimilar_pairs(
    own, common, other
):
    sets = np.random.default_rng(0).integers(
        0, 1 << 64, (500, own + common + other), np.uint64
    )
    estimate = JointEstimate(
        sketches(sets[:, : own + common]),
        sketches(sets[:, own:]),
        np.full(500, own + common),
        np.full(500, common + other),
    )
    true_jaccard = common / sets.shape[1]
    assert estimate.jaccard().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert (
        estimate.log_likelihood(estimate.jaccard())
        >= estimate.log_likelihood(true_jaccard) - 0.05
    ).all()
    assert set(estimate.may_reach(0.75)) == {true_jaccard >= 0.75}


def test_grouping_does_not_broadcast_based_on_size_estimates(spark, tmp_path):
    rng = random.Random(3)
    original = generate_text(rng, 140)
    docs = documents(spark, [apply_random_edits(rng, original, 1) for _ in range(5)])
    conf_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with logged_events(spark, tmp_path / "events") as events:
        assert rows_of(find_near_duplicates(docs), "component_id") == [(0,)] * 5
    assert not find_broadcasts_without_stats(events)
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values


def test_retained_keys_are_never_broadcast(spark):
    broadcast_session = spark.newSession()
    broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(2**63 - 1))
    deduplicated_df = drop_near_duplicates(
        documents(broadcast_session, ["a b", "a b", "c"])
    )
    assert rows_of(deduplicated_df, "doc_id") == [(0,), (2,)]
    assert len(deduplicated_df.collect()) == 2 and "Broadcast" not in get_physical_plan(
        deduplicated_df
    )
