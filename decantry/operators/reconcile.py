"""Reconcile the expected and actual results of a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.errors import ReconciliationError
from decantry.functions.numbers import TOTAL_TYPE
from decantry.operators.aggregates import row_count, summarize
from decantry.operators.projection import explode_records, record, union_by_name


@dataclass(frozen=True)
class TableAggregate:
    """An aggregate expression over a table, defaulting to its row count."""

    rows: DataFrame
    value: Column = field(default_factory=row_count)


# Either a precomputed value or a sequence of table aggregates to sum.
Metric = int | Sequence[TableAggregate]

MAIN_SECTION = "CHECK"


@dataclass(frozen=True)
class Check:
    """An equality check between two metrics. ``note`` describes the check or its ``note_count``."""

    label: str
    expected: Metric
    actual: Metric
    note: str = ""
    note_count: Metric | None = None
    section: str = MAIN_SECTION


def match_status(is_match: Column) -> Column:
    return F.when(is_match, "OK").otherwise("MISMATCH")


def reconcile_row_counts(
    tables: Mapping[str, DataFrame],
    expected: Mapping[str, Metric],
    section: str,
    note: str = "",
) -> list[Check]:
    """Build one check per table that compares its row count with the ``expected`` count."""
    return [
        Check(name, expected[name], [TableAggregate(df)], note, section=section)
        for name, df in tables.items()
    ]


def build_metrics_table(
    key_col: str, metrics_by_key: Mapping[object, Mapping[str, Metric | str | None]]
) -> DataFrame:
    """Return one row per key, with the key in ``key_col`` and one column per evaluated metric."""
    return _aggregate_metrics(key_col, metrics_by_key).select(F.inline("lines"))


def reconciliation_report(checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, numbered from 1, with its fields, status and the overall verdict.

    The verdict counts only main-section checks, but a mismatch in any section fails it.
    """
    fields_by_label = {check.label: dict(vars(check)) for check in checks}
    if len(fields_by_label) < len(checks):
        raise ValueError("every check needs a label of its own")
    for check_fields in fields_by_label.values():
        del check_fields["label"]
    total = sum(check.section == MAIN_SECTION for check in checks)
    match_sql = "line.expected = line.actual"
    num_passed = F.expr(
        f"size(filter(lines, line -> {match_sql} AND line.section = '{MAIN_SECTION}'))"
    )
    verified = F.when(
        F.expr(f"forall(lines, line -> {match_sql})"), f"VERIFIED: {total}/{total}"
    )
    verdict = verified.otherwise(
        F.format_string(f"FAILED: %d/{total} verified", num_passed)
    )
    status = match_status(F.expr(match_sql))
    return (
        _aggregate_metrics("label", fields_by_label)
        .select(F.posexplode("lines").alias("place", "line"), verdict.alias("verdict"))
        .select(
            F.expr("place + 1 AS check_no"), "line.*", status.alias("status"), "verdict"
        )
    )


def _aggregate_metrics(
    key_col: str, metrics_by_key: Mapping[object, Mapping[str, Metric | str | None]]
) -> DataFrame:
    """Evaluate all metrics into one row holding an array of structs, in one pass per DataFrame."""
    tables: dict[int, DataFrame] = {}
    agg_exprs: dict[int, list[Column]] = {}
    metric_ids = count()

    def build_metric_expr(metric: Metric | str | None) -> Column:
        if isinstance(metric, str):
            return F.lit(metric)
        if not isinstance(metric, Sequence):
            return F.lit(metric).cast("bigint")
        metric_id = next(metric_ids)
        for agg in metric:
            tables[id(agg.rows)] = agg.rows
            agg_exprs.setdefault(id(agg.rows), []).append(
                record(cell=metric_id, value=agg.value)
            )
        return F.expr(f"coalesce(sum(value) FILTER (WHERE cell = {metric_id}), 0)")

    row_structs = [
        record(
            **{key_col: key},
            **{name: build_metric_expr(metric) for name, metric in metrics.items()},
        )
        for key, metrics in metrics_by_key.items()
    ]
    aggregates_df = union_by_name(
        summarize(df, [], entries=F.array(*agg_exprs[table_id])).select(
            F.inline("entries")
        )
        for table_id, df in tables.items()
    )
    return summarize(aggregates_df, [], lines=F.array(*row_structs))


def require_reconciled(report_df: DataFrame) -> None:
    """Raise ``ReconciliationError`` listing every failed check, if the report has any."""
    if failed := report_df.filter("status != 'OK'").collect():
        messages = [
            f"{row.label}: expected {row.expected}, found {row.actual}"
            for row in failed
        ]
        raise ReconciliationError("; ".join([failed[0].verdict, *messages]))


def reconcile_amounts(
    parent_df: DataFrame,
    child_df: DataFrame,
    on: Sequence[str],
    parent_col: str,
    child_col: str,
) -> DataFrame:
    """Return parent rows whose ``parent_col`` differs from the sum of their children's ``child_col``.

    Adds ``parts``, ``parts_total`` and ``difference``. Rows where either side is null are omitted.
    """
    totals_df = summarize(
        child_df, on, parts=row_count(), parts_total=F.sum(child_col).cast(TOTAL_TYPE)
    )
    difference = (F.col(parent_col) - F.col("parts_total")).cast(TOTAL_TYPE)
    joined_df = parent_df.join(totals_df, list(on)).withColumn("difference", difference)
    return joined_df.filter("difference != 0")


def compare_distributions(
    df: DataFrame,
    before: Column,
    after: Column,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Count rows per class before and after reclassification, and how many moved in and out.

    If ``weight`` is given, that column is summed instead of counting rows.
    """
    count_expr = F.sum(weight) if weight else row_count()
    transitions_df = summarize(
        df, [before.alias("was"), after.alias("now")], size=count_expr
    )
    class_structs = [
        record(**{output_col: transitions_df["was"]}, earlier=True),
        record(**{output_col: transitions_df["now"]}, earlier=False),
    ]
    return summarize(
        transitions_df.select(
            explode_records(class_structs), "size", F.expr("NOT (was <=> now) AS moved")
        ),
        [output_col],
        before_count=F.expr("sum(if(earlier, size, 0))"),
        after_count=F.expr("sum(if(earlier, 0, size))"),
        shift=F.expr("sum(if(earlier, -size, size))"),
        moved_out=F.expr("sum(if(moved AND earlier, size, 0))"),
        moved_in=F.expr("sum(if(moved AND NOT earlier, size, 0))"),
    )
