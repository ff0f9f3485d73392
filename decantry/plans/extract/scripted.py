"""Derive columns with a user-defined script, using the fuel text rules as an example."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from decantry.functions.classify import TextRule
from decantry.operators.scripting import RowScript, derive_columns
from decantry.plans.load.powertrain import FUEL_RULES
from decantry.plans.register import SourceCatalog
from decantry.plans.schemas import SOURCE_VEHICLES

FUEL_TEXT_OUTPUTS = "letters string, text_class string, recognised boolean"


def fuel_text_script(fuel_rules: Sequence[TextRule] = FUEL_RULES) -> RowScript:
    """Build an example fuel text classifier. The load itself uses faster column expressions."""
    # Use plain tuples so the script can run on executors that do not have this package installed.
    rules = [tuple(rule) for rule in fuel_rules]

    def classify_row(row):
        letters = re.sub("[^A-Z]", "", (row["fuel_desc"] or "").upper())
        matching_codes = (
            code
            for code, contains, equals in rules
            if letters in equals or any(keyword in letters for keyword in contains)
        )
        text_class = next(matching_codes, None)
        return {
            "letters": letters,
            "text_class": text_class,
            "recognised": text_class is not None,
        }

    return classify_row


def derive_script_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    script: RowScript | None = None,
    inputs: Sequence[str] = ("fuel_desc",),
    outputs: str = FUEL_TEXT_OUTPUTS,
) -> DataFrame:
    """Run a script on each vehicle record's ``inputs`` and append the typed ``outputs`` columns."""
    records = (
        SourceCatalog(spark, data_dir).stored(SOURCE_VEHICLES).select("isn", *inputs)
    )
    return derive_columns(
        records, script or fuel_text_script(), records.columns[1:], outputs
    )
