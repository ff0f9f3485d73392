"""Entity resolution for plates and VINs that do not identify exactly one vehicle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.functions.text import slice_text, empty_to_null, normalize_identifier
from decantry.operators.aggregates import aggregate_having, summarize, value_counts
from decantry.operators.components import connected_components
from decantry.operators.joins import distinct_keys, join_to_parents, orphan_rows
from decantry.operators.near_match import nearest_within_one_edit
from decantry.operators.projection import explode_records, record
from decantry.operators.skew import NO_HOT_KEYS
from decantry.plans.load.fines import convert_fines
from decantry.plans.load.vehicles import has_vin, top_rows_per_vin
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import (
    FLAT_FINES,
    FLAT_VEHICLES,
    PLACEHOLDER_VIN,
    PLATE_LIMIT,
    VIN_LENGTH,
)
from decantry.session import checkpoint_rows


def has_real_vin() -> Column:
    """Return whether a trimmed row has a usable VIN that is not the placeholder."""
    return has_vin() & ~F.startswith("vin", F.lit(PLACEHOLDER_VIN))


def vehicle_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicle rows into connected components by shared VINs and plates.

    Each row gets an edge only to the lowest ISN with the same VIN or plate, avoiding all pairs.
    """
    vin = F.when(has_real_vin(), slice_text("vin", 0, VIN_LENGTH)).alias("vin")
    vehicles = (
        SourceCatalog(spark, data_dir)
        .trimmed(FLAT_VEHICLES)
        .select("isn", vin, "plate_no")
    )
    vehicles = checkpoint_rows(vehicles.distinct())

    identifier_expr = explode_records(
        record(kind=name, value=F.col(name)) for name in ("vin", "plate_no")
    )
    identifiers = vehicles.select("isn", identifier_expr).dropna()
    shared_identifiers = aggregate_having(
        identifiers,
        ["kind", "value"],
        "first < last",
        first=F.min("isn"),
        last=F.max("isn"),
    )
    edges = join_to_parents(
        identifiers, shared_identifiers, ["kind", "value"], row_id=["isn"]
    ).select("isn", "first")
    components = connected_components(edges).withColumnRenamed("node", "isn")

    members = vehicles.join(components, "isn", "left")
    members = checkpoint_rows(
        members.selectExpr("isn", "vin", "coalesce(component, isn) AS cluster_isn")
    )
    clusters = summarize(
        value_counts(members, ["cluster_isn", "vin"]),
        ["cluster_isn"],
        cluster_rows=F.sum("row_count"),
        cluster_vins=F.count("vin"),
    )
    return join_to_parents(members, clusters, ["cluster_isn"], row_id=["isn"]).select(
        "isn", *clusters.columns
    )


def suggest_plate_matches(
    spark: SparkSession, data_dir: str, *, plate_limit: int = PLATE_LIMIT
) -> DataFrame:
    """Fuzzy match unregistered fine plates to loaded plates, within one edit after normalizing."""
    catalog = SourceCatalog(spark, data_dir)
    normalized_plate = empty_to_null(normalize_identifier("plate_no"))
    loaded_plates = distinct_keys(
        top_rows_per_vin(catalog.clean(FLAT_VEHICLES), plate_limit), ["plate_no"]
    )
    loaded_plates = loaded_plates.withColumn("folded", normalized_plate).toDF(
        "suggested_plate", "folded"
    )

    fine_counts = value_counts(
        convert_fines(catalog.clean(FLAT_FINES)), ["plate_no"], "fines"
    )
    unmatched = orphan_rows(
        fine_counts, catalog.trimmed(FLAT_VEHICLES), ["plate_no"], NO_HOT_KEYS
    )
    unmatched = checkpoint_rows(unmatched.withColumn("folded", normalized_plate))
    nearest_matches = nearest_within_one_edit(
        unmatched, loaded_plates, "folded", "suggested_plate"
    )
    return join_to_parents(
        unmatched, nearest_matches, ["folded"], row_id=["plate_no"]
    ).select("plate_no", "suggested_plate", "distance", "candidates", "fines")
