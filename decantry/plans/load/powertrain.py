"""Derive the powertrain, which has no source field, from the VIN and free-text fuel description."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from decantry.functions import ColumnOrName
from decantry.functions.classify import (
    TextRule,
    classify_text,
    coalesce_with_provenance,
)
from decantry.functions.text import normalize_text
from decantry.operators.projection import compute_once
from decantry.operators.rules import match_rules
from decantry.plans.schemas import UNKNOWN_CODE

# Fuel keywords in evaluation order. Plug-in hybrids go first because they also match HYBRID.
PLUG_IN = TextRule("PHEV", ("PLUG", "PHEV"))
HYBRID = TextRule("HEV", ("HYB", "HEV"))
ELECTRIC = TextRule("EV", ("ELEC", "BATTERY"), equals=("EV",))
PETROL = TextRule("PETROL", ("PETROL", "GASOLINE", "BENZIN"))
FUEL_RULES = (PLUG_IN, HYBRID, ELECTRIC, PETROL)

POWERTRAIN_SOURCES = ("VIN_RULE", "VIN_RULE_CONFLICT", "FUEL_DESC", "UNKNOWN")


def add_powertrain_evidence(vehicles: DataFrame, vin_rules: DataFrame) -> DataFrame:
    """Add the best matching VIN rule (``rule_id``, ``rule_code``) and ``fuel_letters``."""
    rules = vin_rules.withColumnRenamed("powertrain_code", "rule_code")
    matched = match_rules(
        vehicles,
        rules,
        "vin",
        "vin_pattern",
        ["priority", "rule_id"],
        ["rule_id", "rule_code"],
    )
    return matched.withColumn("fuel_letters", normalize_text("source_fuel_desc"))


def decide_powertrain(text_class: ColumnOrName) -> tuple[Column, Column]:
    """Return the powertrain code and its source. VIN rules override manually entered fuel text."""
    candidates = [("VIN_RULE", "rule_code"), ("FUEL_DESC", text_class)]
    return coalesce_with_provenance(candidates, default=("UNKNOWN", UNKNOWN_CODE))


def classify_powertrain(
    vehicles: DataFrame,
    vin_rules: DataFrame,
    fuel_rules: Sequence[TextRule] | None = None,
) -> DataFrame:
    """Add ``rule_id``, ``text_class``, ``powertrain_code`` and ``powertrain_source``."""
    fuel_rules = FUEL_RULES if fuel_rules is None else fuel_rules
    evidence = add_powertrain_evidence(vehicles, vin_rules)
    code, source = decide_powertrain("text_class")
    return (
        compute_once(evidence, "text_class", classify_text("fuel_letters", fuel_rules))
        .withColumns({"powertrain_code": code, "powertrain_source": source})
        .drop("rule_code", "fuel_letters")
    )
