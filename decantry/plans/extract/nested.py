"""Nested-record jobs beyond the four extract files: archiving, array limits and re-nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently
from decantry.functions.dates import parse_numeric_date, zero_pad
from decantry.functions.text import blank_to_null, default_if_null, split_fixed_width
from decantry.operators import reshape
from decantry.operators.projection import add_constants, map_columns, union_by_name
from decantry.operators.reshape import (
    flatten_groups,
    flatten_multi_value,
    flatten_periodic_group,
    nest_children,
)
from decantry.operators.routing import split_rows
from decantry.plans.load.screening import join_parent_fine
from decantry.plans.load.vehicles import has_vin
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    FLAT_FINES,
    FLAT_OFFENCES,
    FLAT_PAYMENTS,
    SOURCE_FINES,
    SOURCE_VEHICLES,
    VIN_LAYOUT,
)
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.tables import write_table, write_tables
from decantry.spec import TableSpec

LEGACY_OCCURRENCE_LIMIT = 10


def flatten_vehicle_groups(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Archive every scalar vehicle field, including those omitted from the extract."""
    flattened = flatten_groups(SourceCatalog(spark, data_dir).stored(SOURCE_VEHICLES))
    overrides = {
        "year": ("year_built", "year"),
        "class": ("use_class", "class"),
        "date_acq": ("acquired_on", parse_numeric_date(zero_pad("date_acq"))),
        "maint_cost": ("maint_items", default_if_null(F.array_size("maint_cost"), 0)),
    }
    archive = map_columns(
        flattened, dict(overrides.get(name, (name, name)) for name in flattened.columns)
    )
    return write_table(archive, resolve_output_dir(spark, out_dir), "vehicle_archive")


def flatten_maintenance_costs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Explode each vehicle's maintenance costs and write them as a child table with currency."""
    costs = flatten_multi_value(
        SourceCatalog(spark, data_dir).stored(SOURCE_VEHICLES),
        key="isn",
        items="currency_info.maint_cost",
        name="maint_cost",
        carry=[blank_to_null("currency_info.curr_code").alias("curr_code")],
    )
    return write_table(costs, resolve_output_dir(spark, out_dir), "maintenance_cost")


def cap_occurrences(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    limit: int = LEGACY_OCCURRENCE_LIMIT,
) -> DataFrame:
    """Flatten each fine's arrays up to ``limit`` elements and return the overflow.

    Elements within the limit go to ``offences`` and ``payments``, the rest to ``overflow_rejects``.
    """
    fines = SourceCatalog(spark, data_dir).stored(SOURCE_FINES)
    length_columns = {
        name: [F.size(name).alias("list_length")]
        for name in ("offence_code", "payment")
    }
    offences, overflow_offences = reshape.cap_occurrences(
        flatten_multi_value(
            fines, "isn", "offence_code", "code", length_columns["offence_code"]
        ),
        limit,
    )
    payments, overflow_payments = reshape.cap_occurrences(
        flatten_periodic_group(fines, "isn", "payment", length_columns["payment"]),
        limit,
    )
    overflow = [
        add_constants(overflow_offences, list_name="offence_code"),
        add_constants(
            overflow_payments.withColumnRenamed("pay_meth", "code"), list_name="payment"
        ),
    ]
    outputs = {
        "offences": offences.drop("list_length").withColumnRenamed(
            "code", "offence_code"
        ),
        "payments": payments.drop("list_length"),
        "overflow_rejects": union_by_name(overflow),
    }
    return write_tables(outputs, resolve_output_dir(spark, out_dir))["overflow_rejects"]


def renest_fines(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild nested fines from the flat tables. Child rows without a fine go to ``orphans/``."""
    catalog = SourceCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    parent_keys = catalog.stored(FLAT_FINES).selectExpr("isn AS source_isn").distinct()
    array_columns = {
        FLAT_OFFENCES: ("offence_codes", F.col("offence_code")),
        FLAT_PAYMENTS: ("payments", F.struct(*FLAT_PAYMENTS.value_columns)),
    }

    def join_parents(spec: TableSpec) -> DataFrame:
        return checkpoint_rows(join_parent_fine(catalog.once(spec), parent_keys))

    nested = catalog.once(FLAT_FINES).select("isn", "fine_no", "amount")
    orphans = {}
    for spec, children in zip(
        array_columns, map_concurrently(spark, join_parents, array_columns)
    ):
        name, element = array_columns[spec]
        matched, unmatched = split_rows(children, F.col("has_parent"))
        orphans[f"orphans/{spec.name}"] = unmatched.select(*spec.columns)
        child_arrays = nest_children(
            matched, ["parent_key"], ["occurrence_index"], element, name
        )
        nested = nested.join(child_arrays.toDF("isn", name), "isn", "left")
        nested = nested.withColumn(name, F.coalesce(name, F.array()))
    return write_tables({"nested_fines": nested, **orphans}, output_dir)["nested_fines"]


def split_vin_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored VIN into maker, descriptor, serial and additional-plate suffix."""
    vin = F.trim("vin")
    records = SourceCatalog(spark, data_dir).stored(SOURCE_VEHICLES)
    vin_fields = split_fixed_width(vin, VIN_LAYOUT)
    return records.select("isn", *vin_fields, has_vin(vin).alias("complete"))
