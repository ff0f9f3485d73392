"""Mine VIN rules from vehicle fuel text for manufacturers that have no rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import run_concurrently
from decantry.functions.text import slice_text
from decantry.operators.aggregates import (
    aggregate_having,
    sum_or_zero,
    summarize,
    value_counts,
)
from decantry.operators.cover import greedy_cover
from decantry.operators.joins import join_to_parents
from decantry.operators.projection import explode_records, record
from decantry.plans.load.vehicles import get_classified_vehicles
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import VIN_LAYOUT, VIN_LENGTH, VIN_POWERTRAIN_RULE
from decantry.session import resolve_output_dir, checkpoint_rows
from decantry.sources.records import create_literal_df
from decantry.sources.tables import write_table
from decantry.spec import Field, TableSpec

# VIN positions 4 to 8 are manufacturer-defined, so the position that encodes the engine varies.
DESCRIPTOR_POSITIONS = (4, 5, 6, 7, 8)
MIN_SUPPORT = 10
MIN_AGREEMENT_PERCENT = 80

_CANDIDATE_KEY = ("maker", "vin_position", "vin_char")
_CHOSEN_RULES = TableSpec(
    "chosen_rules",
    (
        Field("round_no", "int"),
        Field("maker"),
        Field("vin_position", "int"),
        Field("vin_char"),
        Field("powertrain_code"),
        Field("newly_decided", "bigint"),
        Field("still_unknown", "bigint"),
    ),
    key=("round_no",),
)


def count_unmatched_descriptors(catalog: SourceCatalog) -> DataFrame:
    """Count the vehicles that match no VIN rule, by VIN prefix and text class."""
    unmatched = get_classified_vehicles(catalog).filter("rule_id IS NULL")
    vin_prefix = slice_text("vin", 0, max(DESCRIPTOR_POSITIONS)).alias("head")
    return value_counts(unmatched, [vin_prefix, "text_class"], "vehicles")


def _explode_candidates(descriptors: DataFrame) -> DataFrame:
    position_records = [
        record(vin_position=pos, vin_char=slice_text("head", pos - 1, pos))
        for pos in DESCRIPTOR_POSITIONS
    ]
    maker = slice_text("head", 0, VIN_LAYOUT["maker"]).alias("maker")
    return descriptors.select("*", maker, explode_records(position_records))


def find_candidate_rules(
    descriptors: DataFrame, min_support: int, min_agreement_percent: int
) -> DataFrame:
    """Find each (maker, position, character) with enough support and agreement on a text class."""
    class_counts = summarize(
        _explode_candidates(descriptors),
        [*_CANDIDATE_KEY, "text_class"],
        votes=F.sum("vehicles"),
    )
    classified_filter = "FILTER (WHERE text_class IS NOT NULL)"
    return aggregate_having(
        class_counts,
        _CANDIDATE_KEY,
        f"support >= {min_support} AND 100 * agreeing >= {min_agreement_percent} * support",
        powertrain_code=F.expr(
            f"min_by(text_class, (-votes, text_class)) {classified_filter}"
        ),
        support=F.expr(f"sum(votes) {classified_filter}"),
        agreeing=F.expr(f"max(votes) {classified_filter}"),
        would_decide=F.expr("sum(if(text_class IS NULL, votes, 0))"),
    )


def mine_vin_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: int = MIN_SUPPORT,
    min_agreement_percent: int = MIN_AGREEMENT_PERCENT,
) -> DataFrame:
    """Propose VIN rules, with their support and how many unknown vehicles each would classify."""
    descriptors = count_unmatched_descriptors(SourceCatalog(spark, data_dir))
    return find_candidate_rules(descriptors, min_support, min_agreement_percent)


def choose_vin_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    budget: int = 20,
    min_support: int = MIN_SUPPORT,
    min_agreement_percent: int = MIN_AGREEMENT_PERCENT,
) -> DataFrame:
    """Greedily select the candidate rules that cover the most remaining unclassified vehicles.

    They are written to ``proposed_vin_rules``, with ids and priorities after all existing rules.
    """
    catalog = SourceCatalog(spark, data_dir)
    descriptors = checkpoint_rows(count_unmatched_descriptors(catalog))
    unclassified = descriptors.filter("text_class IS NULL")

    def select_rules() -> list:
        candidates = find_candidate_rules(
            descriptors, min_support, min_agreement_percent
        )
        matches = join_to_parents(
            _explode_candidates(unclassified),
            candidates,
            _CANDIDATE_KEY,
            row_id=["head"],
        )
        # The collected list is bounded: at most one candidate per descriptor position.
        options = F.collect_list(
            F.struct("vin_position", "vin_char", "powertrain_code")
        )
        options_by_prefix = checkpoint_rows(
            summarize(matches, ["maker", "head", "vehicles"], options=options)
        )
        return greedy_cover(options_by_prefix, "maker", "options", "vehicles", budget)

    existing_rules = catalog.stored(VIN_POWERTRAIN_RULE)
    selections, (unclassified_count,), (max_id, max_priority) = run_concurrently(
        spark,
        select_rules,
        unclassified.agg(sum_or_zero("vehicles")).first,
        existing_rules.agg(F.max("rule_id"), F.max("priority")).first,
    )
    rule_rows = []
    for round_no, (maker, option, gain) in enumerate(selections, start=1):
        unclassified_count -= gain
        rule_rows.append((round_no, maker, *option, gain, unclassified_count))
    selected_rules = create_literal_df(spark, _CHOSEN_RULES, rule_rows)
    proposals = selected_rules.selectExpr(
        f"{max_id or 0}L + round_no AS rule_id",
        f"rpad(rpad(maker, vin_position - 1, '_') || vin_char, {VIN_LENGTH}, '_') AS vin_pattern",
        "powertrain_code",
        f"coalesce(try_add({max_priority or 0}, round_no), {max_priority or 0}) AS priority",
        "format_string('proposed: decides %d unknown vehicles', newly_decided) AS note",
    )
    output_dir = resolve_output_dir(spark, out_dir)
    write_table(
        VIN_POWERTRAIN_RULE.conform(proposals), output_dir, "proposed_vin_rules"
    )
    return selected_rules
