"""Check that every foreign key references the correct parent, not just an existing one.

Child rows store both the parent's natural key and its surrogate key. If the parent's surrogate keys
are reassigned, row count and foreign key checks still pass, but the two keys no longer match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently
from decantry.operators.constraints import require_no_violations
from decantry.operators.projection import union_by_name
from decantry.operators.skew import detect_hot_keys, salted_join
from decantry.plans.load.keys import FINES, VEHICLES, row_key
from decantry.plans.schemas import (
    NATURAL_KEYS,
    TRAFFIC_FINE,
    TRAFFIC_FINE_OFFENCE,
    TRAFFIC_FINE_PAYMENT,
    VEHICLE_PLATE,
)
from decantry.session import resolve_output_dir
from decantry.sources.database import Database
from decantry.sources.tables import write_table
from decantry.sources.target import Target, open_target
from decantry.spec import TableSpec

# Maps each child table to its parent entity and the column holding the parent's natural key.
PARENT_LINKS = {
    VEHICLE_PLATE: (VEHICLES, "vin"),
    TRAFFIC_FINE: (VEHICLES, "vin"),
    TRAFFIC_FINE_OFFENCE: (FINES, "fine_isn"),
    TRAFFIC_FINE_PAYMENT: (FINES, "fine_isn"),
}


def find_broken_links(target: Target | Database, spec: TableSpec) -> DataFrame:
    """Return child rows whose foreign key is dangling or references the wrong parent."""
    entity, parent_key = PARENT_LINKS[spec]
    parent_df = entity.stored_keys(target)
    # Keys are more compact in their stored types, so cast them to strings only after the joins.
    child_keys = NATURAL_KEYS[spec]
    child_df = target.read(spec).select(
        *dict.fromkeys([*child_keys, parent_key]),
        F.col(entity.surrogate_key).alias("stored_id"),
    )
    child_df = child_df.dropna(subset=["stored_id"])

    def join_parent(df: DataFrame, join_key: str, *aliases: str) -> DataFrame:
        hot_keys = detect_hot_keys(child_df, [join_key])
        return salted_join(
            df, parent_df.toDF(*aliases), [join_key], "left", child_keys, hot_keys
        )

    joined_df = join_parent(child_df, "stored_id", "found_parent", "stored_id")
    broken_df = joined_df.filter(f"NOT ({parent_key} <=> found_parent)")
    repairs_df = join_parent(broken_df, parent_key, parent_key, "repair_id")
    return repairs_df.select("*", row_key(spec)).selectExpr(
        f"'{spec.name}' AS table_name",
        "row_key",
        "stored_id",
        f"string({parent_key}) AS expected_parent",
        "string(found_parent) AS found_parent",
        "if(found_parent IS NULL, 'DANGLING', 'WRONG_PARENT') AS problem",
        "repair_id",
    )


def audit_target_links(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report target rows whose foreign key is dangling or references the wrong parent.

    ``data_dir`` is the target's directory or JDBC URL and is only read. The report is written to
    ``link_repairs``; ``repair_id`` is the correct parent's current key, or null if it is missing.
    """
    target = open_target(spark, data_dir)
    violations_df = union_by_name(
        map_concurrently(
            spark, lambda spec: find_broken_links(target, spec), PARENT_LINKS
        )
    )
    repairs_df = write_table(
        violations_df, resolve_output_dir(spark, out_dir), "link_repairs"
    )
    if strict:
        require_no_violations(
            repairs_df, "rows that point at the wrong parent or at none"
        )
    return repairs_df
