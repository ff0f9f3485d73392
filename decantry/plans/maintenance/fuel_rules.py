"""Apply rules for new fuel spellings to a loaded target without a new extract."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import run_concurrently
from decantry.functions.classify import TextRule
from decantry.functions.text import normalize_text
from decantry.operators.aggregates import summarize
from decantry.plans.load.loader import TargetLoader
from decantry.plans.load.lookups import stage_fuel_rules, with_target_lookups
from decantry.plans.load.powertrain import FUEL_RULES
from decantry.plans.load.vehicles import classify_vehicles
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import POWERTRAIN_TYPE, VEHICLE
from decantry.session import resolve_output_dir
from decantry.sources.tables import read_table, write_table
from decantry.sources.target import Target

# Overrides for text the standard rules would misclassify go first; additional spellings go last.
EXTENDED_FUEL_RULES = (
    TextRule("PHEV", ("RECHARG", "RANGEEXTENDER")),
    TextRule("HEV", ("PETROLELECTRIC",)),
    *FUEL_RULES,
    TextRule("HEV", ("SELFCHARGING",)),
    TextRule("EV", (), equals=("BEV",)),
    TextRule("PETROL", ("ESSENCE", "GASOLINA", "UNLEADED")),
)


def rules_from_spellings(reviewed: DataFrame) -> list[TextRule]:
    """Build one exact-match rule per ``suggested_code`` from manually approved spellings."""
    spellings = reviewed.select(
        "suggested_code", normalize_text("fuel_desc").alias("letters")
    )
    by_code = summarize(
        spellings.filter("suggested_code IS NOT NULL AND letters != ''"),
        ["suggested_code"],
        spellings=F.sort_array(F.collect_set("letters")),
    )
    return [TextRule(code, (), equals) for code, equals in sorted(by_code.collect())]


def apply_fuel_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    fuel_rules: Sequence[TextRule] = EXTENDED_FUEL_RULES,
    reviewed_dir: str | None = None,
) -> DataFrame:
    """Reclassify stored vehicles with new fuel rules and return the old and new classifications.

    The rules are persisted in the target for later loads. ``reviewed_dir`` contains the
    ``fuel_spellings`` output of ``learn_fuel_spellings``, filtered to approved rows, which become
    additional rules. Rules whose code is missing from the powertrain lookup are written to
    ``findings/unknown_fuel_rule_codes``. If the target has no vehicle table yet, it is first loaded
    using the target's existing rules.
    """
    target = Target(spark, resolve_output_dir(spark, target_dir))
    catalog = with_target_lookups(SourceCatalog(spark, data_dir), target)
    if not target.has(VEHICLE):
        TargetLoader(catalog, target, replaced=[VEHICLE]).vehicle.commit()
    if reviewed_dir:
        reviewed = read_table(spark, reviewed_dir, "fuel_spellings")
        fuel_rules = [*fuel_rules, *rules_from_spellings(reviewed)]

    before = target.read(VEHICLE)
    staged_rules = stage_fuel_rules(target, fuel_rules)
    reclassified = classify_vehicles(before, replace(catalog, fuel_rules=fuel_rules))
    unknown_codes = staged_rules.read().join(
        catalog.stored(POWERTRAIN_TYPE), "code", "left_anti"
    )
    staged, _ = run_concurrently(
        spark,
        lambda: target.stage(VEHICLE, reclassified),
        lambda: write_table(
            unknown_codes, target.folder, "findings/unknown_fuel_rule_codes"
        ),
    )
    after = staged.along_with(staged_rules).commit().read()

    def alias_powertrain_columns(prefix: str) -> list[str]:
        return [
            f"powertrain_code AS {prefix}_code",
            f"powertrain_source AS {prefix}_source",
        ]

    old_df = before.selectExpr(
        "vin", "source_fuel_desc", *alias_powertrain_columns("old")
    )
    return old_df.join(after.selectExpr("vin", *alias_powertrain_columns("new")), "vin")
