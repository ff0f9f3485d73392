from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from decantry.llm.mixing import choose_lots, cycled_weights, plan_mix, repeat_documents
from decantry.llm.queries import mix_sources, plan_standard_mix
from decantry.llm.scratch import BROADCAST_BYTES_SETTING
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    read_dataset_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_data_dir, create_df, get_physical_plan, rows_of

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict) -> dict:
    uncapped_weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets = {}
    budget = Fraction(3, 2) * sum(sizes.values())
    while True:
        scale = (budget - sum(targets.values())) / sum(uncapped_weights.values())
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if weight * scale > 2 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del uncapped_weights[name]


def build_corpus() -> list[tuple]:
    rng = random.Random(6)
    sources = ["big"] * 3_000 + ["b"] * 700 + ["B"] * 40 + ["é", "𝔘", "Ａ", None] * 300
    rows = [
        (doc_id, "w " * rng.randrange(60), None, name)
        for doc_id, name in enumerate(sources)
    ]
    edge_case_rows = [(None, text, None, "b") for text in EDGE_CASE_TEXTS]
    return [
        *rows,
        *rows[:5],
        *edge_case_rows,
        (-1, None, None, "wordless"),
        (-2, "w " * 70_000, None, "big"),
    ]


def assert_meets_targets(plan_rows, rows, tolerance: float) -> None:
    sizes = Counter()
    sampled_words = Counter()
    source_by_id = {row[0]: row[3] for row in rows}
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan_rows:
        source = source_by_id[row.doc_id]
        assert row.source_size == sizes[source]
        assert row.target == pytest.approx(float(targets[source]))
        assert row.taken == row.size * row.repeats and 0 <= row.repeats <= 2
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[name] - targets[name]) <= tolerance * targets[name]
        for name in sizes
    )


def test_sources_meet_capped_targets_with_and_without_broadcast(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set(BROADCAST_BYTES_SETTING, "0")
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_df = plan_standard_mix(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, build_corpus()))
    )
    no_broadcast_df = plan_standard_mix(
        create_df(
            no_broadcast_session, DOCUMENT_SCHEMA, build_corpus()[::-1]
        ).repartition(3)
    )
    assert_meets_targets(plan_df.collect(), build_corpus(), 0.001)
    assert "Broadcast" not in get_physical_plan(no_broadcast_df)
    assert rows_of(plan_df, "doc_id", "taken") == rows_of(
        no_broadcast_df, "doc_id", "taken"
    )


def test_report_meets_targets(spark):
    rows = [tuple(row.values()) for row in read_dataset_rows(scale="sf0.01")]
    assert_meets_targets(
        mix_sources(spark, get_data_dir("sf0.01")).collect(), rows, 0.03
    )


def test_sample_depends_on_seed_and_excludes_unweighted_sources(spark):
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "w", None, "abc"[doc_id % 3]) for doc_id in range(120)],
    )
    weights = create_df(
        spark, WEIGHT_SCHEMA, [("a", 1.0), ("a", 1.0), ("b", None), ("absent", 5.0)]
    )
    mixes = [
        repeat_documents(plan_mix(docs, weights, 0.5, seed=seed)) for seed in (1, 2)
    ]
    first_sample, second_sample = (
        rows_of(mix, "source", "epoch", "doc_id") for mix in mixes
    )
    assert Counter(row[:2] for row in first_sample) == {("a", 1): 40, ("a", 2): 20}
    assert first_sample != second_sample


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    docs = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "a b", None, "a"), (2, "c", None, None)]
    )
    plan_df = plan_mix(
        docs, cycled_weights(docs, [1, 9]), total_epochs=10, max_epochs=3
    )
    assert rows_of(plan_df, "doc_id", "target", "taken") == [(1, 6, 6), (2, 3, 3)]


def test_empty_input_returns_empty_mix(spark):
    assert plan_standard_mix(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_choose_lots_skips_oversized_lot_and_fills_remaining_budget():
    assert choose_lots([5, 100, 0, 3, 4], 11) == [True, False, False, True, True]
