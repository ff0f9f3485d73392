"""Profile the legacy data to inform the target schema and anticipate load bottlenecks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decantry.functions.dates import parse_numeric_date, zero_pad
from decantry.functions.text import blank_to_null, slice_text
from decantry.operators.aggregates import summarize, value_counts
from decantry.operators.joins import orphan_rows
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.projection import (
    compute_once,
    explode_records,
    record,
    union_by_name,
)
from decantry.operators.sketches import (
    distinct_sketch,
    estimate_quantiles,
    frequent_values,
    hash_to_unit_interval,
    profile_text,
    stratified_sample,
)
from decantry.operators.skew import NO_HOT_KEYS, salted_join
from decantry.plans.load.vehicles import get_classified_vehicles
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    FLAT_VEHICLES,
    SOURCE_FINES,
    SOURCE_VEHICLES,
    VIN_LENGTH,
)
from decantry.session import checkpoint_rows

FREE_TEXT_COLUMNS = ("make", "model", "color", "veh_type", "fuel_desc")

# Sampling this many plates per period keeps the standard error of the unregistered share
# below 0.3 percentage points.
_PLATE_SKETCH_SIZE = 1 << 15


def legacy_value_counts(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = FREE_TEXT_COLUMNS
) -> DataFrame:
    """Return the count, share and rank of each raw value in the free-text vehicle columns.

    Ranks are computed per frequency rather than per value: n rows have fewer than sqrt(2n)
    distinct frequencies, regardless of the column's cardinality.
    """
    vehicles = SourceCatalog(spark, data_dir).once(FLAT_VEHICLES)
    entries = [
        record(column_name=name, raw_value=vehicles[name].cast("string"))
        for name in columns
    ]
    unpivoted = vehicles.select(explode_records(entries))
    counts = checkpoint_rows(value_counts(unpivoted, unpivoted.columns))
    frequency_keys = ["column_name", "row_count"]
    column_window = Window.partitionBy("column_name")
    higher_frequency_window = column_window.orderBy(F.desc("row_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    frequency_ranks = value_counts(counts, frequency_keys, "tied").select(
        *frequency_keys,
        (
            F.col("row_count") / F.expr("sum(row_count * tied)").over(column_window)
        ).alias("share"),
        F.coalesce(F.sum("tied").over(higher_frequency_window) + 1, F.lit(1)).alias(
            "frequency_rank"
        ),
    )
    ranked = salted_join(counts, frequency_ranks, frequency_keys, row_id=["raw_value"])
    return ranked.select(*counts.columns, "share", "frequency_rank")


def profile_fine_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nested fines' text columns: missing values, lengths and estimated cardinality."""
    fines = SourceCatalog(spark, data_dir).stored(SOURCE_FINES)
    tables = [
        fines.select(*SOURCE_FINES.text_columns),
        fines.selectExpr("explode(offence_code) AS offence_code"),
        fines.selectExpr("explode(payment.pay_meth) AS pay_meth"),
    ]
    return union_by_name(
        profile_text(df, {name: blank_to_null(name) for name in df.columns})
        for df in tables
    )


def amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate fine and payment amount quantiles per status, to detect shifted decimal points."""
    fines = SourceCatalog(spark, data_dir).stored(SOURCE_FINES)
    fines = fines.withColumn("status_code", blank_to_null("status"))
    amounts = fines.selectExpr("'fine' AS measure", "status_code", "amount").union(
        fines.selectExpr("'payment'", "status_code", "explode(payment.pay_amt)")
    )
    group_keys = ["measure", "status_code"]
    return estimate_quantiles(amounts, group_keys, "amount", percents, "approx_amount")


def find_hot_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find high-frequency key values, such as placeholders that would merge unrelated rows."""
    catalog = SourceCatalog(spark, data_dir)
    keys_by_table = {
        SOURCE_FINES: {
            name: blank_to_null(name) for name in ("plate_no", "offender_id")
        },
        SOURCE_VEHICLES: {
            "personnel_id": blank_to_null("personnel_id"),
            "vin": slice_text(blank_to_null("vin"), 0, VIN_LENGTH),
        },
    }
    return union_by_name(
        frequent_values(catalog.stored(spec), keys_by_table[spec], share)
        for spec in keys_by_table
    )


def estimate_plate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct fined plates and how many are unregistered, per year and overall.

    Each period's sketch holds the plates whose hash is below a threshold, which are looked up in
    the full vehicle table. Sketching that table too would add too much error for small periods.
    """
    catalog = SourceCatalog(spark, data_dir)
    fines = catalog.stored(SOURCE_FINES).filter("trim(plate_no) != ''")
    year = F.when(
        F.isnotnull(parse_numeric_date("day")), slice_text("day", 0, 4)
    ).otherwise("NONE")
    fined_plates = compute_once(fines, "day", zero_pad("offence_date")).select(
        F.explode(F.array(year, F.lit("ALL"))).alias("period"),
        F.expr("xxhash64(trim(plate_no)) AS plate"),
    )
    approx_distinct = F.hll_sketch_estimate(distinct_sketch("plate"))
    default_period = spark.sql("SELECT 'ALL' AS period")
    periods = summarize(
        union_by_name([fined_plates, default_period]),
        ["period"],
        fines=F.count("plate"),
        approx_plates=approx_distinct,
    )
    # Four-digit years bound this table to about ten thousand rows.
    sampling_rate = F.expr(
        f"{_PLATE_SKETCH_SIZE} / greatest(approx_plates, {_PLATE_SKETCH_SIZE})"
    )
    periods = checkpoint_rows(periods.withColumn("rate", sampling_rate))

    below_threshold = hash_to_unit_interval("plate") < F.col("rate")
    sketch = fined_plates.join(F.broadcast(periods), "period").filter(below_threshold)
    sketch = checkpoint_rows(sketch.select("period", "plate").distinct())
    registered = catalog.stored(SOURCE_VEHICLES).filter("reg_num IS NOT NULL")
    registered = registered.selectExpr("xxhash64(trim(reg_num)) AS plate")
    registered = prefilter_by_keys(registered, sketch, ["plate"])
    unregistered = orphan_rows(sketch, registered, ["plate"], NO_HOT_KEYS)
    return periods.join(
        value_counts(unregistered, ["period"], "seen"), "period", "left"
    ).selectExpr(
        "period",
        "fines",
        "approx_plates",
        "least(approx_plates, bigint(coalesce(seen, 0) / rate)) AS approx_unregistered",
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 1
) -> DataFrame:
    """Return a random sample of vehicles, stratified by powertrain source, for manual review."""
    vehicles = get_classified_vehicles(SourceCatalog(spark, data_dir))
    vehicles = checkpoint_rows(
        vehicles.select("vin", "powertrain_code", "powertrain_source")
    )
    return stratified_sample(vehicles, "powertrain_source", "vin", size, seed).select(
        "powertrain_source", "draw_no", "stratum_size", "vin", "powertrain_code"
    )
