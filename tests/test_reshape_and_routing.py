from __future__ import annotations

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from decantry.operators import aggregates, projection, reshape, routing
from decantry.operators.scripting import derive_columns
from decantry.spec import Field
from tests.support import create_df, rows_of

TOO_BIG = routing.RejectSpec("sizes.csv", "too big", "size {}", ("size",), key="id")


@pytest.fixture
def sizes(spark):
    return create_df(spark, "id int, size int", [(1, 1), (2, 9), (3, None)])


def test_flatten_and_nest_round_trip_non_empty_arrays(spark):
    rows = [
        (1, ["b", None, "b", "a"]),
        (2, []),
        (3, None),
        (4, [str(n) for n in range(12)]),
    ]
    parent_df = create_df(spark, "id int, items array<string>", rows)
    child_df = reshape.flatten_multi_value(parent_df, "id", "items", "item")
    assert rows_of(child_df)[:2] == [(1, 1, "b"), (1, 2, None)]
    nested_df = reshape.nest_children(
        child_df.repartition(3), ["parent_key"], ["occurrence_index"], "item", "items"
    )
    assert rows_of(nested_df) == [rows[0], rows[3]]


def test_cap_occurrences_returns_overflow_rows(spark):
    df = create_df(
        spark, "id int, parts array<struct<a: int, b: int>>", [(1, [(1, 2), None])]
    )
    child_df = reshape.flatten_periodic_group(df, "id", "parts")
    capped_df, overflow_df = reshape.cap_occurrences(child_df, 1)
    assert (rows_of(capped_df), rows_of(overflow_df)) == (
        [(1, 1, 1, 2)],
        [(1, 2, None, None)],
    )


def test_flatten_groups_flattens_nested_structs_and_rejects_name_collisions(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, struct(2 AS a, struct(3 AS b) AS inner) AS outer"
    )
    assert reshape.flatten_groups(nested_df).first().asDict() == {
        "id": 1,
        "a": 2,
        "b": 3,
    }
    with pytest.raises(ValueError, match="repeat"):
        reshape.flatten_groups(nested_df.withColumnRenamed("id", "b"))


def test_add_missing_fields_skips_existing_columns(sizes):
    result_df = reshape.add_missing_fields(sizes, [Field("SIZE"), Field("day", "date")])
    assert result_df.dtypes == [*sizes.dtypes, ("day", "date")]
    assert rows_of(result_df)[0] == (1, 1, None)


def test_quarantine_rejects_rows_when_condition_is_false_or_null(sizes):
    valid_df, rejects_df = routing.quarantine(sizes, F.col("size") < 5, TOO_BIG)
    assert rows_of(valid_df) == [(1, 1)]
    assert rows_of(rejects_df) == [
        ("sizes.csv", 2, "too big", "size 9"),
        ("sizes.csv", 3, "too big", "size null"),
    ]


def test_union_rejects_preserves_duplicate_warnings(sizes):
    warnings_df = routing.build_warning_rejects(sizes, F.col("size") > 5, TOO_BIG)
    assert rows_of(routing.union_rejects(warnings_df, warnings_df), "source_isn") == [
        (2,),
        (2,),
    ]


def test_filter_rows_ignores_filters_set_to_none(sizes):
    assert rows_of(routing.filter_rows(sizes, id=[2, 3], size=None), "id") == [
        (2,),
        (3,),
    ]
    assert rows_of(routing.filter_rows(sizes, id=[2, 3], size=9), "id") == [(2,)]


def test_projection_converts_maps_and_adds_constant_columns(sizes):
    negated_df = projection.convert_columns(sizes, ["size"], F.negative)
    mapped_df = projection.map_columns(
        negated_df, {"debt": "size", "twice": F.col("id") * 2}
    )
    result_df = projection.add_constants(mapped_df, office="north")
    assert result_df.first().asDict() == {"office": "north", "debt": -1, "twice": 2}


def test_counts_and_group_statistics(sizes):
    assert rows_of(aggregates.count_rows(sizes, big=F.col("size") > 5)) == [(3, 1)]
    stats = aggregates.duplicate_stats("size") | aggregates.capacity_stats("size", 3)
    assert aggregates.summarize(sizes, [], **stats).first().asDict() == {
        "groups": 2,
        "duplicates_removed": 8,
        "largest_group": 9,
        "kept": 4,
        "surplus": 6,
        "groups_over": 1,
    }


def test_ordered_concat_uses_numeric_order(spark):
    df = create_df(
        spark,
        "key int, place int, text string",
        [(1, 10, "c"), (1, 2, "b"), (1, 1, "z")],
    )
    concatenated_df = aggregates.ordered_concat(
        df, ["key"], "text", " | ", ["place"], "texts"
    )
    assert rows_of(concatenated_df) == [(1, 3, "z | b | c")]


def test_derive_columns_appends_declared_columns(sizes):
    def transform_row(row):
        return {
            "digits": [*str(row["size"] or "")],
            "half": row["size"] and row["size"] / 2,
        }

    derived_df = derive_columns(
        sizes, transform_row, ["size"], "half double, digits array<string>"
    )
    assert rows_of(derived_df) == [
        (1, 1, 0.5, ["1"]),
        (2, 9, 4.5, ["9"]),
        (3, None, None, []),
    ]


@pytest.mark.parametrize(
    "result", [{"n": 1.5}, {"n": True}, {"n": 2**40}, {"n": 1, "m": 2}, None]
)
def test_derive_columns_raises_on_schema_mismatch(sizes, result):
    with pytest.raises(PythonException):
        derive_columns(
            sizes.coalesce(1), lambda row: result, ["size"], "n int"
        ).collect()
