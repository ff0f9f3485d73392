"""Link rows without a usable VIN to vehicles using Fellegi-Sunter (1969) record linkage.

Agreement on a field is weighted by the ratio of its m-probability (agreement between rows of the
same vehicle) to its u-probability (agreement by chance). m is estimated from vehicles with multiple
rows. u is the fraction of vehicles with that specific value, so a shared fleet owner is weak
evidence and a shared private owner is strong evidence.

To avoid pairwise comparison, vehicles are counted per blocking key for every field combination.
Each row looks up its own keys, and the highest-scoring key with any vehicle is its best match.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import run_concurrently
from decantry.functions.text import slice_text
from decantry.operators.aggregates import row_count, summarize
from decantry.operators.copies import drop_exact_duplicates
from decantry.operators.joins import join_to_parents, matching_rows
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.projection import record, union_by_name
from decantry.operators.ranking import deduplicate
from decantry.operators.routing import split_rows
from decantry.plans.discovery.identity import has_real_vin
from decantry.plans.load.vehicles import has_vin, top_rows_per_vin
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import FLAT_VEHICLES
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.tables import write_table

ATTRIBUTES = ("owner", "model", "year")
FIELDS = (*ATTRIBUTES, "fragment")


def _normalize_attributes(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Normalize the attributes of trimmed rows to uppercase strings, treating year 0 as null."""
    return df.selectExpr(
        *passthrough_columns,
        "upper(personnel_id) AS owner",
        "upper(model) AS model",
        "string(nullif(year_built, 0)) AS year",
    )


def _blocking_keys(with_fragment: bool | None = None) -> Column:
    """Generate one blocking key per combination of non-null fields, leaving the others blank.

    ``with_fragment`` selects only combinations with (True) or without (False) the VIN fragment.
    """
    key_exprs = []
    for size in range(1, len(FIELDS) + 1):
        for key_fields in combinations(FIELDS, size):
            if with_fragment in (None, "fragment" in key_fields):
                all_not_null = " AND ".join(
                    f"{name} IS NOT NULL" for name in key_fields
                )
                values = [
                    name if name in key_fields else f"'' AS {name}" for name in FIELDS
                ]
                key_exprs.append(
                    f"if({all_not_null}, struct({', '.join(values)}), NULL)"
                )
    return F.expr(f"explode(array_compact(array({', '.join(key_exprs)}))) AS signature")


def estimate_agreement_rates(ranked_rows: DataFrame) -> Row:
    """Estimate each field's m-probability from how often a vehicle's first two rows agree.

    Using one pair per vehicle stops an undeclared placeholder VIN from dominating the estimate.
    Fragments are assumed to be truncated VINs and therefore to agree. The result also includes the
    ``vehicles`` count and ``prior``, the probability that a row shares its vehicle with another.
    """
    attributes_expr = f"struct({', '.join(ATTRIBUTES)})"
    pairs = summarize(
        ranked_rows,
        ["vin"],
        one=F.expr(f"max({attributes_expr}) FILTER (WHERE plate_seq = 1)"),
        two=F.expr(f"max({attributes_expr}) FILTER (WHERE plate_seq = 2)"),
    )
    return pairs.selectExpr(
        *(
            f"(count_if(two.{name} = one.{name}) + 1) / (count(two.{name}) + 2) AS {name}"
            for name in ATTRIBUTES
        ),
        "(count(two) + 1) / (count(two) + 2) AS fragment",
        "count(*) AS vehicles",
        "(2 * count(two) + 1) / (count(*) + count(two) + 2) AS prior",
    ).first()


def index_vehicles(vehicles: DataFrame, unlinked: DataFrame) -> DataFrame:
    """Return the vehicle count and lowest VIN for each blocking key."""
    index_entries = [vehicles.select("vin", _blocking_keys(with_fragment=False))]
    # Safe to collect: fragments are shorter than a VIN, so there are few distinct lengths.
    lengths = unlinked.select(F.length("fragment")).dropna().distinct().collect()
    if lengths:
        vin_prefixes = F.array(
            *(F.upper(slice_text("vin", 0, length)) for (length,) in lengths)
        )
        fragments = vehicles.withColumn("fragment", F.explode(vin_prefixes))
        matched_fragments = matching_rows(fragments, unlinked, ["fragment"])
        index_entries.append(
            matched_fragments.select("vin", _blocking_keys(with_fragment=True))
        )
    candidates = prefilter_by_keys(
        union_by_name(index_entries), unlinked.select(_blocking_keys()), ["signature"]
    )
    return summarize(
        candidates, ["signature"], tied=row_count(), linked_vin=F.min("vin")
    )


def _match_weight(model_params: Row) -> Column:
    """Return a candidate's log2 likelihood ratio, given the row's values and their frequencies."""
    field_weights = []
    for name in FIELDS:
        m_prob = F.lit(model_params[name])
        u_prob = F.expr(f"coalesce(sharing.{name}, 0)") / (model_params["vehicles"] + 1)
        field_weights.append(
            F.when(F.expr(f"signature.{name} != ''"), F.log2(m_prob / u_prob))
            .when(F.isnotnull(name), F.log2((1 - m_prob) / (1 - u_prob)))
            .otherwise(0.0)
        )
    return sum(field_weights)


def link_to_vehicles(df: DataFrame, min_probability: float) -> DataFrame:
    """Return each trimmed extract row without a usable VIN and its most likely vehicle, if any."""
    identified, unidentified = split_rows(df, has_real_vin())
    fragment = F.when(~has_vin(), F.upper("vin"))
    top_two_rows = top_rows_per_vin(drop_exact_duplicates(identified, ["isn"]), limit=2)
    normalized = _normalize_attributes(
        drop_exact_duplicates(unidentified, ["isn"]), "isn", "vin"
    )
    ranked_rows, unlinked = run_concurrently(
        df.sparkSession,
        lambda: checkpoint_rows(
            _normalize_attributes(top_two_rows, "vin", "plate_seq")
        ),
        lambda: checkpoint_rows(normalized.withColumn("fragment", fragment)),
    )
    vehicles = ranked_rows.filter("plate_seq = 1")
    probes = unlinked.select("*", _blocking_keys())
    model_params, candidates = run_concurrently(
        df.sparkSession,
        lambda: estimate_agreement_rates(ranked_rows),
        lambda: join_to_parents(
            probes, index_vehicles(vehicles, unlinked), ["signature"], ["isn"]
        ),
    )

    # Each row has at most one candidate per field combination, so window partitions are small.
    matched_fields = [
        F.when(F.expr(f"signature.{name} != ''"), name) for name in FIELDS
    ]
    value_frequencies = {
        name: F.expr(
            f"max(if(agreed_on = '{name}', tied, NULL)) OVER (PARTITION BY isn)"
        )
        for name in FIELDS
    }
    scored = (
        candidates.withColumn("agreed_on", F.concat_ws(", ", *matched_fields))
        .withColumn("sharing", record(**value_frequencies))
        .withColumn("match_weight", _match_weight(model_params))
    )
    best_matches = deduplicate(scored, ["isn"], [F.desc("match_weight"), "agreed_on"])

    likelihood_ratio = F.pow(2.0, "match_weight")
    no_match_weight = (
        model_params["vehicles"] * (1 - model_params["prior"]) / model_params["prior"]
    )
    probability = likelihood_ratio / (
        F.col("tied") * likelihood_ratio + no_match_weight
    )
    links = best_matches.filter("match_weight > 0").select(
        "isn",
        "linked_vin",
        "agreed_on",
        "match_weight",
        F.col("tied").alias("tied_vehicles"),
        probability.alias("probability"),
    )
    defect_cases = (
        "CASE WHEN vin IS NULL THEN 'MISSING' WHEN fragment IS NULL THEN 'PLACEHOLDER'"
    )
    return (
        unlinked.selectExpr(
            "isn", "vin AS stored_vin", f"{defect_cases} ELSE 'SHORT' END AS defect"
        )
        .join(links, "isn", "left")
        .withColumn(
            "accepted", F.expr(f"coalesce(probability >= {min_probability}, false)")
        )
    )


def link_rows_without_vin(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_probability: float = 0.9,
) -> DataFrame:
    """Write suggested vehicles for rows with a short, missing or placeholder VIN to ``vin_links``.

    ``accepted`` marks links that meet ``min_probability`` and need no manual review.
    """
    links = link_to_vehicles(
        SourceCatalog(spark, data_dir).trimmed(FLAT_VEHICLES), min_probability
    )
    return write_table(links, resolve_output_dir(spark, out_dir), "vin_links")
