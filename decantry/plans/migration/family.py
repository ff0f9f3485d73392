"""Generic migration of parent and child tables, driven by a declarative mapping."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import run_concurrently
from decantry.operators.aggregates import value_counts
from decantry.operators.constraints import check_foreign_key
from decantry.operators.joins import distinct_keys, lookup
from decantry.operators.ranking import number_within_group
from decantry.operators.reconcile import (
    Check,
    TableAggregate,
    reconciliation_report,
    require_reconciled,
)
from decantry.operators.routing import (
    RejectSpec,
    filter_rows,
    build_warning_rejects,
    quarantine,
    split_rows,
    union_rejects,
)
from decantry.operators.skew import detect_hot_keys, salted_join
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.records import create_literal_df
from decantry.sources.tables import write_table, write_tables
from decantry.spec import Field, TableSpec


@dataclass(frozen=True)
class ReferenceMapping:
    """A foreign key from ``column`` to ``table.key``; ``into`` holds the matched key or null."""

    column: str
    table: str
    key: str
    into: str


@dataclass(frozen=True)
class CodeTable:
    """A lookup that maps the code in ``column`` to a description in column ``into``."""

    column: str
    into: str
    descriptions: Mapping[str, str]
    default: str = "Unknown"


@dataclass(frozen=True)
class FamilyMapping:
    """The mapping for a parent table with a unique key and a child table that references it."""

    parents: str
    parent_key: str
    children: str
    child_parent_key: str
    child_order: tuple[str, ...]
    child_limit: int
    links: tuple[ReferenceMapping, ...] = ()
    codes: tuple[CodeTable, ...] = ()
    key_name: str = "parent_key"

    @classmethod
    def from_json(cls, text: str) -> FamilyMapping:
        """Parse a JSON object with this class's fields, including nested links and codes."""
        config = json.loads(text)
        nested_fields = {
            "child_order": tuple(config["child_order"]),
            "links": tuple(
                ReferenceMapping(**link) for link in config.get("links", ())
            ),
            "codes": tuple(
                CodeTable(**code_table) for code_table in config.get("codes", ())
            ),
        }
        return cls(**config | nested_fields)

    def unresolved(self, link: ReferenceMapping) -> RejectSpec:
        reason = f"{link.column} matches no row of {link.table}"
        return RejectSpec(
            self.parents, reason, f"{link.column} {{}}", (link.column,), self.parent_key
        )

    def surplus(self) -> RejectSpec:
        reason = f"more than {self.child_limit} rows of {self.children} for one parent"
        detail = ", ".join(
            f"{name} {{}}" for name in (*self.child_order, "would have been row")
        )
        columns = (*self.child_order, "seq_no")
        return RejectSpec(self.children, reason, detail, columns, self.child_parent_key)


ORDERS = FamilyMapping(
    parents="orders",
    parent_key="o_orderkey",
    children="lineitem",
    child_parent_key="l_orderkey",
    child_order=("l_linenumber",),
    child_limit=10,
    links=(
        ReferenceMapping("o_custkey", "customer", "c_custkey", into="customer_key"),
    ),
    codes=(CodeTable("o_orderstatus", "status", {"O": "Open", "F": "Finished"}),),
    key_name="order_key",
)


def migrate_parent_child_tables(
    sources: Mapping[str, DataFrame], mapping: FamilyMapping, output_dir: str
) -> dict[str, DataFrame]:
    """Write and reconcile the tables ``parents``, ``children``, ``rejects`` and ``held``.

    Every parent is loaded, with a reject row for each unresolved foreign key. Children over the
    limit are rejected, and orphaned children are written to ``held``.
    """
    spark = sources[mapping.parents].sparkSession
    parents, ranked_children = run_concurrently(
        spark,
        lambda: write_table(_map_parents(sources, mapping), output_dir, "parents"),
        lambda: checkpoint_rows(_rank_and_join_children(sources, mapping)),
    )
    matched_children, orphaned_children = split_rows(
        ranked_children, F.col("has_parent")
    )
    within_limit = F.col("seq_no") <= mapping.child_limit
    children, surplus_rejects = quarantine(
        matched_children, within_limit, mapping.surplus()
    )
    unresolved_rejects = [
        build_warning_rejects(parents, F.isnull(link.into), mapping.unresolved(link))
        for link in mapping.links
    ]
    outputs = {
        "children": children.drop("has_parent"),
        "rejects": union_rejects(surplus_rejects, *unresolved_rejects),
        "held": orphaned_children.drop("has_parent", "seq_no").withColumn(
            "reason", F.lit("NO_PARENT")
        ),
    }
    targets = {"parents": parents, **write_tables(outputs, output_dir)}
    report = reconciliation_report(
        _build_parent_child_checks(sources, mapping, targets)
    )
    require_reconciled(write_table(report, output_dir, "reconciliation"))
    return targets


def _map_parents(sources: Mapping[str, DataFrame], mapping: FamilyMapping) -> DataFrame:
    parents = sources[mapping.parents]
    for link in mapping.links:
        reference_keys = distinct_keys(sources[link.table], [link.key]).select(
            link.key, link.key
        )
        reference_keys = reference_keys.toDF(link.column, link.into)
        parents = salted_join(
            parents, reference_keys, [link.column], "left", [mapping.parent_key]
        )
    for code_table in mapping.codes:
        spec = TableSpec(
            code_table.into,
            (Field(code_table.column), Field(code_table.into)),
            (code_table.column,),
        )
        lookup_df = create_literal_df(
            parents.sparkSession, spec, code_table.descriptions.items()
        )
        parents = lookup(
            parents,
            lookup_df,
            spec.key,
            [code_table.into],
            {code_table.into: code_table.default},
        )
    return parents


def _rank_and_join_children(
    sources: Mapping[str, DataFrame], mapping: FamilyMapping
) -> DataFrame:
    children = sources[mapping.children]
    join_key = mapping.child_parent_key
    order_by = [F.asc_nulls_last(name) for name in mapping.child_order]
    ranked_children = number_within_group(children, [join_key], order_by, "seq_no")
    parents = sources[mapping.parents].select(mapping.parent_key, F.lit(True))
    hot_keys = detect_hot_keys(children, [join_key])
    return salted_join(
        ranked_children,
        parents.toDF(join_key, "has_parent"),
        [join_key],
        "left",
        ["seq_no"],
        hot_keys,
    )


def _build_parent_child_checks(
    sources: Mapping[str, DataFrame],
    mapping: FamilyMapping,
    targets: Mapping[str, DataFrame],
) -> list[Check]:
    parents = sources[mapping.parents]

    def count_rejects(reject_spec: RejectSpec) -> TableAggregate:
        return TableAggregate(
            filter_rows(targets["rejects"], reason=reject_spec.reason)
        )

    checks = [
        Check(
            "parents", [TableAggregate(parents)], [TableAggregate(targets["parents"])]
        ),
        Check(
            "children loaded, rejected or held",
            [TableAggregate(sources[mapping.children])],
            [
                TableAggregate(targets["children"]),
                count_rejects(mapping.surplus()),
                TableAggregate(targets["held"]),
            ],
        ),
    ]
    for link in mapping.links:
        missing_keys = check_foreign_key(
            parents, link.column, sources[link.table], link.key
        )
        unresolved_counts = [
            TableAggregate(missing_keys, F.sum("child_rows")),
            TableAggregate(parents, F.count_if(F.isnull(link.column))),
        ]
        checks.append(
            Check(
                f"without {link.into}",
                unresolved_counts,
                [count_rejects(mapping.unresolved(link))],
            )
        )
    return checks


def migrate_second_domain(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    mapping: FamilyMapping = ORDERS,
) -> DataFrame:
    """Migrate parent and child tables (default: orders and lines). Return one row per parent."""
    table_names = (
        mapping.parents,
        mapping.children,
        *(link.table for link in mapping.links),
    )
    sources = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in table_names
    }
    targets = migrate_parent_child_tables(
        sources, mapping, resolve_output_dir(spark, target_dir)
    )

    join_key = mapping.key_name
    child_counts = value_counts(targets["children"], [mapping.child_parent_key]).toDF(
        join_key, "lines_loaded"
    )
    reject_counts = value_counts(targets["rejects"], ["source_isn"]).toDF(
        join_key, "reject_rows"
    )
    derived_columns = [
        column_mapping.into for column_mapping in (*mapping.links, *mapping.codes)
    ]
    return (
        targets["parents"]
        .select(F.col(mapping.parent_key).alias(join_key), *derived_columns)
        .join(child_counts, join_key, "left")
        .join(reject_counts, join_key, "left")
        .fillna(0, ["lines_loaded", "reject_rows"])
    )
