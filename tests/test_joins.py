"""Test lookups, key resolution and pattern rules on the inline, plain and salted join paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.errors import SparkRuntimeException

from decantry.errors import DataQualityError
from decantry.operators import joins, narrowing, rules
from decantry.operators.skew import detect_hot_keys, salted_join
from tests.event_log import max_broadcast_bytes, logged_events
from tests.support import create_df, max_partition_size, get_physical_plan, rows_of


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, how):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN id WHEN 2 THEN -1 ELSE 6 END AS key"
    )
    df = strained.range(200).selectExpr("id", key_expr)
    dim_df = create_df(
        strained,
        "key bigint, name string",
        [(6, "a"), (6, "b"), (11, "c"), (None, "d")],
    )
    assert rows_of(salted_join(df, dim_df, ["key"], how)) == rows_of(
        df.join(dim_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(strained):
    df = strained.range(1000).selectExpr("id", "if(id < 900, 0L, id) AS key")
    dim_df = strained.range(1000).toDF("key")
    assert max_partition_size(df.join(dim_df, "key")) >= 900
    assert max_partition_size(salted_join(df, dim_df, ["key"], row_id=["id"])) < 500


def test_salted_join_supports_unhashable_map_columns(strained):
    df = strained.range(9).selectExpr("0L AS id", "map(id, id) AS extras")
    assert salted_join(df, strained.range(1), ["id"]).count() == 9


def test_detect_hot_keys_flags_only_frequent_keys(spark):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1L, id % 1000) AS key")
    for row_id in ([], ["id"]):
        hot_df = df.filter(detect_hot_keys(df, ["key"], row_id).is_hot())
        assert rows_of(hot_df.select("key").distinct()) == [(-1,)]
    assert not detect_hot_keys(df, ["id"])


def test_hot_key_threshold_depends_on_partition_count(spark):
    wide_session = spark.newSession()
    wide_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "600"
    )
    for session, expected_count in ((spark, 0), (wide_session, 1_200)):
        df = session.range(1_200 * 6_000).selectExpr("id % 1200 AS key")
        assert len(detect_hot_keys(df, ["key"]).pieces_by_hash) == expected_count


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("padding", [0, joins.MAX_INLINE_ROWS])
def test_lookup_preserves_row_count(any_session, padding):
    entries = [("a", "late"), ("a", "early"), ("b", None), (None, "never")]
    entries += [(f"unused {n}", "x") for n in range(padding)]
    lookup_df = create_df(any_session, "code string, name string", entries)
    df = create_df(
        any_session, "id int, code string", enumerate(["a", "a", "a", "b", "A", None])
    )
    result_df = joins.lookup(df, lookup_df, ["code"], ["name"], {"name": "?"})
    assert [row[2] for row in rows_of(result_df)] == [
        "early",
        "early",
        "early",
        None,
        "?",
        "?",
    ]
    assert ("Join" in get_physical_plan(result_df)) == bool(padding)


def test_lookup_returns_default_for_empty_table(spark):
    lookup_df = create_df(spark, "id bigint, name string", [])
    result_df = joins.lookup(spark.range(1), lookup_df, ["id"], ["name"], {"name": "?"})
    assert rows_of(result_df) == [(0, "?")]


def test_decode_ignores_codes_from_other_domains(spark):
    entries = [("COLOUR", "R", "Red"), ("SIDE", "R", "Right"), ("SIDE", "L", "Left")]
    codes_df = create_df(
        spark, "domain string, code string, description string", entries
    )
    decoded_df = joins.decode(
        create_df(spark, "c string", ["R", "L"]), codes_df, "COLOUR", "c", into="name"
    )
    assert rows_of(decoded_df) == [("L", "Unknown"), ("R", "Red")]


def test_resolve_parent_key_raises_on_missing_parent(spark):
    parents_df = create_df(spark, "id bigint, parent_id int", [(0, 10), (1, 11)])
    resolved_df = joins.resolve_parent_key(
        spark.range(2), parents_df, ["id"], "parent_id"
    )
    assert rows_of(resolved_df) == [(0, 10), (1, 11)]
    with pytest.raises(SparkRuntimeException, match='no parent_id for {"id":2}'):
        joins.resolve_parent_key(
            spark.range(3), parents_df, ["id"], "parent_id"
        ).collect()


def test_ambiguous_alias_resolves_to_lowest_id_or_raises(spark):
    aliases_df = create_df(
        spark, "plate string, holder int", [("A", 2), ("A", 1), (None, 3)]
    )
    df = create_df(spark, "plate string", [("A",), ("B",), (None,)])
    resolved_df = joins.resolve_reference(df, aliases_df, ["plate"], ["holder"])
    assert rows_of(resolved_df) == [(None, None), ("A", 1), ("B", None)]
    with pytest.raises(DataQualityError, match="several holders"):
        joins.resolve_reference(df, aliases_df, ["plate"], ["holder"], unambiguous=True)


def test_matching_and_orphan_rows_split_the_input(any_session):
    df = create_df(
        any_session, "key int, id int", [(1, 1), (1, 2), (1, 3), (2, 4), (None, 5)]
    )
    keys_df = create_df(any_session, "key int", [(1,), (1,), (None,)])
    assert rows_of(joins.matching_rows(df, keys_df, ["key"]), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert rows_of(joins.orphan_rows(df, keys_df, ["key"]), "id") == [(4,), (5,)]


def test_prefilter_applies_only_to_small_key_sets(spark, strained):
    assert rows_of(
        narrowing.prefilter_by_keys(spark.range(9), spark.range(2), ["id"])
    ) == [(0,), (1,)]
    assert (
        narrowing.prefilter_by_keys(
            strained.range(9), strained.range(2), ["id"]
        ).count()
        == 9
    )


def test_prefilter_shared_keys_includes_nulls_and_ignores_exact_duplicates(spark):
    df = create_df(
        spark, "id int, key int", [(1, None), (2, None), (3, 7), (3, 7), (4, 8), (5, 8)]
    )
    shared_df = narrowing.prefilter_shared_keys(df, ["key"], "id")
    assert rows_of(shared_df, "id") == [(1,), (2,), (4,), (5,)]


def test_prefilter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        narrowing.prefilter_by_keys(
            spark.range(9), create_df(spark, "id int", [(1,)]), ["id"]
        )


def test_fetch_by_key_reports_missing_keys(spark):
    df = create_df(
        spark, "id int, name string", [(1, "a"), (1, "a"), (2, None), (3, "c")]
    )
    keys_df = create_df(spark, "id int", [(1,), (1,), (2,), (9,)])
    fetched_df = joins.fetch_by_key(df, ["id"], keys_df)
    assert rows_of(fetched_df) == [(1, True, "a"), (2, True, None), (9, False, None)]


PATTERNS = [
    (1, "AB%", 20),
    (2, "ABCDE_", 10),
    (3, "%Z", 20),
    (4, "A\\_", 5),
    (5, "AB%", 20),
]
EXPECTED_MATCHES = {
    "ABCDEF": 2,
    "ABZ": 1,
    "Z": 3,
    "A\\x": 4,
    "A_": None,
    "ab": None,
    "": None,
    None: None,
}


@pytest.fixture(params=[0, rules.MAX_INLINE_RULES], ids=["few rules", "many rules"])
def rule_table(request, strained):
    unused_rules = [(100 + n, f"Q{n}%", 1) for n in range(request.param)]
    return create_df(
        strained, "rule int, pattern string, priority int", PATTERNS + unused_rules
    )


def test_match_rules_selects_first_matching_rule(strained, rule_table):
    texts_df = create_df(
        strained, "text string", [(text,) for text in EXPECTED_MATCHES] * 3
    )
    order_by = ["priority", "rule"]
    matched_df = rules.match_rules(
        texts_df, rule_table, "text", "pattern", order_by, ["rule"]
    )
    actual = rows_of(matched_df)
    assert dict(actual) == EXPECTED_MATCHES and len(actual) == 3 * len(EXPECTED_MATCHES)


def test_matches_any_pattern_agrees_with_match_rules(strained, rule_table):
    texts_df = create_df(
        strained, "text string", [(text,) for text in EXPECTED_MATCHES]
    )
    matched_df = rules.matches_any_pattern(texts_df, rule_table, "text", "pattern")
    assert rows_of(matched_df) == sorted(
        (text,) for text, rule in EXPECTED_MATCHES.items() if rule
    )


def test_join_matching_rules_returns_all_matches(strained, rule_table):
    texts_df = create_df(strained, "text string", [("ABCDEZ",), ("ABCDEFZ",), ("B",)])
    matched_df = rules.join_matching_rules(texts_df, rule_table, "text", "pattern")
    expected = [("ABCDEFZ", n) for n in (1, 3, 5)] + [
        ("ABCDEZ", n) for n in (1, 2, 3, 5)
    ]
    assert rows_of(matched_df, "text", "rule") == expected


def test_many_leading_wildcard_rules_join_only_relevant_candidates(spark):
    formats = "array('_%04d__', '__%04d_', '_%%%04d')"
    rules_df = spark.range(5_000).selectExpr(
        "id AS rule", f"printf({formats}[id % 3], id) AS pattern"
    )
    texts_df = spark.range(3_000).selectExpr("printf('x%04dyz', id) AS text")
    assert (
        rules.join_candidate_rules(texts_df, rules_df, "text", "pattern").count()
        == 1_000
    )
    matched_df = rules.match_rules(
        texts_df, rules_df, "text", "pattern", ["rule"], ["rule"]
    )
    assert rows_of(matched_df) == [
        (f"x{n:04d}yz", None if n % 3 else n) for n in range(3_000)
    ]


def test_empty_rule_table_leaves_all_rows_unmatched(spark):
    rules_df = create_df(spark, "rule int, pattern string", [])
    texts_df = create_df(spark, "text string", ["a"])
    assert rows_of(
        rules.match_rules(texts_df, rules_df, "text", "pattern", ["rule"], ["rule"])
    ) == [("a", None)]
    assert rules.matches_any_pattern(texts_df, rules_df, "text", "pattern").isEmpty()


def test_prefilter_keeps_all_requested_keys_with_bounded_broadcast(spark, tmp_path):
    num_keys = 1_000_000
    with logged_events(spark, tmp_path / "events") as events:
        filtered_df = narrowing.prefilter_by_keys(
            spark.range(2 * num_keys), spark.range(num_keys), ["id"]
        )
        counts = dict(filtered_df.groupBy(F.col("id") < num_keys).count().collect())
    assert counts[True] == num_keys and counts.get(False, 0) < num_keys / 100
    assert 0 < max_broadcast_bytes(events) < 20 << 20
