"""Audit data that the mapping rules drop or leave unresolved, which row count checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.functions.dates import parse_numeric_date
from decantry.functions.numbers import as_total
from decantry.operators.aggregates import (
    aggregate_having,
    capacity_stats,
    row_count,
    summarize,
    value_counts,
)
from decantry.operators.changes import differing_fields
from decantry.operators.copies import drop_exact_duplicates
from decantry.operators.joins import distinct_keys, join_to_parents, orphan_rows
from decantry.operators.narrowing import prefilter_shared_keys
from decantry.operators.ranking import deduplicate
from decantry.operators.reconcile import TableAggregate, build_metrics_table
from decantry.operators.rules import join_matching_rules
from decantry.operators.skew import NO_HOT_KEYS
from decantry.plans.load.fines import convert_fines
from decantry.plans.load.vehicles import (
    RANK_ORDER,
    get_classified_vehicles,
    has_vin,
    top_rows_per_vin,
    with_base_vin,
)
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    FLAT_FINES,
    FLAT_VEHICLES,
    PLATE_LIMIT,
    VIN_POWERTRAIN_RULE,
)

VEHICLE_ATTRIBUTES = (
    "personnel_id",
    "make",
    "model",
    "color",
    "year_built",
    "veh_type",
    "fuel_desc",
)
TRAFFIC_STOP_COLUMNS = (
    "plate_no",
    "offence_yyyymmdd",
    "location",
    "amount",
    "offender_national_id",
)


def plate_limit_what_if(
    spark: SparkSession, data_dir: str, *, highest_limit: int = 6
) -> DataFrame:
    """Report loaded and rejected plates, and resolved and unresolved fines, per plate limit.

    Plates are ranked once for all limits: a fine resolves when the limit is at least the minimum
    rank of its plate across all vehicles.
    """
    catalog = SourceCatalog(spark, data_dir)
    vehicles = (
        catalog.trimmed(FLAT_VEHICLES).select("isn", "vin", "plate_no").distinct()
    )
    vin_counts = value_counts(with_base_vin(vehicles), ["vin"], "size")
    plate_ranks = summarize(
        top_rows_per_vin(vehicles, highest_limit), ["plate_no"], best=F.min("plate_seq")
    )
    fine_counts = value_counts(
        convert_fines(catalog.clean(FLAT_FINES)), ["plate_no"], "fines"
    )
    fine_counts = fine_counts.join(plate_ranks, "plate_no", "left")

    def build_limit_metrics(limit: int) -> dict[str, list[TableAggregate]]:
        capacity = capacity_stats("size", limit)
        return {
            "plates_loaded": [TableAggregate(vin_counts, capacity["kept"])],
            "plates_rejected": [TableAggregate(vin_counts, capacity["surplus"])],
            "vehicles_over_limit": [
                TableAggregate(vin_counts, capacity["groups_over"])
            ],
            "fines_resolved": [
                TableAggregate(
                    fine_counts, F.expr(f"sum(if(best <= {limit}, fines, 0))")
                )
            ],
            "fines_unresolved": [
                TableAggregate(
                    fine_counts, F.expr(f"sum(if(best <= {limit}, 0, fines))")
                )
            ],
        }

    return build_metrics_table(
        "plate_limit",
        {limit: build_limit_metrics(limit) for limit in range(1, highest_limit + 1)},
    )


def unresolved_fine_causes(
    spark: SparkSession, data_dir: str, *, plate_limit: int = PLATE_LIMIT
) -> DataFrame:
    """Report whether each unmatched fine plate is null, unregistered or excluded by the load."""
    catalog = SourceCatalog(spark, data_dir)
    fines_by_plate = summarize(
        convert_fines(catalog.clean(FLAT_FINES)),
        ["plate_no"],
        fines=row_count(),
        amount_total=as_total(F.sum("amount")),
        first_isn=F.min("source_isn"),
    )
    loaded_plates = top_rows_per_vin(catalog.clean(FLAT_VEHICLES), plate_limit)
    source_plates = summarize(
        catalog.trimmed(FLAT_VEHICLES), ["plate_no"], ranked=F.max(has_vin())
    )
    cause_expr = (
        "CASE WHEN plate_no IS NULL THEN 'NO_PLATE' WHEN ranked THEN 'SURPLUS_PLATE'"
        " WHEN NOT ranked THEN 'HELD_VEHICLE' ELSE 'NEVER_REGISTERED' END AS cause"
    )
    return (
        orphan_rows(fines_by_plate, loaded_plates, ["plate_no"], NO_HOT_KEYS)
        .join(source_plates, "plate_no", "left")
        .selectExpr("plate_no", cause_expr, "fines", "amount_total", "first_isn")
    )


def duplicate_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List attribute values lost in deduplication because they differ from the surviving row."""
    vehicles = with_base_vin(SourceCatalog(spark, data_dir).trimmed(FLAT_VEHICLES))
    vehicles = drop_exact_duplicates(
        prefilter_shared_keys(vehicles, ["vin"], "isn"), ["isn"]
    )
    attributes = F.struct(*VEHICLE_ATTRIBUTES)
    survivors = deduplicate(vehicles, ["vin"], RANK_ORDER).select(
        "vin", F.col("isn").alias("survivor_isn"), attributes.alias("old")
    )
    candidates = vehicles.select("isn", "vin", attributes.alias("new"))
    pairs = join_to_parents(candidates, survivors, ["vin"], row_id=["isn"])
    return differing_fields(pairs, VEHICLE_ATTRIBUTES).selectExpr(
        "isn",
        "column_name",
        "vin",
        "survivor_isn",
        "old_value AS kept_value",
        "new_value AS lost_value",
    )


def vin_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles each VIN rule matches and classifies, to find dead or shadowed rules."""
    catalog = SourceCatalog(spark, data_dir)
    rules = catalog.stored(VIN_POWERTRAIN_RULE)
    vins = distinct_keys(with_base_vin(catalog.trimmed(FLAT_VEHICLES)), ["vin"])
    match_counts = value_counts(
        join_matching_rules(vins, rules, "vin", "vin_pattern"), ["rule_id"], "matched"
    )
    classified_counts = summarize(
        get_classified_vehicles(catalog),
        ["rule_id"],
        decided=row_count(),
        conflicts=F.expr("count_if(powertrain_source = 'VIN_RULE_CONFLICT')"),
    )
    state_expr = "CASE WHEN matched = 0 THEN 'DEAD' WHEN decided = 0 THEN 'SHADOWED' ELSE 'ACTIVE' END"
    return (
        rules.join(match_counts, "rule_id", "left")
        .join(classified_counts, "rule_id", "left")
        .fillna(0, ["matched", "decided", "conflicts"])
        .withColumn("state", F.expr(state_expr))
    )


def double_entered_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fines for the same traffic stop, each with the ISN of the first entry."""
    fines = (
        SourceCatalog(spark, data_dir)
        .trimmed(FLAT_FINES)
        .filter(
            F.isnotnull("plate_no")
            & F.isnotnull(parse_numeric_date("offence_yyyymmdd"))
        )
        .select("isn", "fine_no", F.struct(*TRAFFIC_STOP_COLUMNS).alias("stop"))
    )
    fines = prefilter_shared_keys(fines, ["stop"], "isn").distinct()
    duplicate_groups = aggregate_having(
        fines,
        ["stop"],
        "group_size > 1",
        first_isn=F.min("isn"),
        group_size=row_count(),
    )
    duplicates = join_to_parents(fines, duplicate_groups, ["stop"], row_id=["isn"])
    return duplicates.filter("isn > first_isn").drop("stop")
