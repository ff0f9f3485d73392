"""Suggest repairs for invalid dates that load as null but whose intended value can be inferred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.functions.dates import is_invalid_date, parse_numeric_date
from decantry.operators.projection import add_constants, union_by_name
from decantry.plans.load.screening import DATE_COLUMNS, row_key_expressions
from decantry.plans.register import SourceCatalog
from decantry.spec import TableSpec

PLACEHOLDER_DATES = ("00000000", "99999999")


def suggest_date_repairs(
    spark: SparkSession, data_dir: str, *, first_year: int = 1950, last_year: int = 2099
) -> DataFrame:
    """Classify each invalid date and suggest a correction where one can be parsed.

    ``flaw`` is PLACEHOLDER, SEPARATORS, DAY_FIRST, INCOMPLETE or NO_SUCH_DAY. A correction is only
    suggested if its year is between ``first_year`` and ``last_year``, inclusive.
    """
    catalog = SourceCatalog(spark, data_dir)

    def find_invalid_dates(spec: TableSpec) -> DataFrame:
        invalid_rows = catalog.trimmed(spec).filter(is_invalid_date(DATE_COLUMNS[spec]))
        dates = invalid_rows.selectExpr(
            *row_key_expressions(spec), f"{DATE_COLUMNS[spec]} AS date_text"
        )
        return add_constants(dates, table_name=spec.name)

    def parse_date_in_range(text: Column) -> Column:
        parsed_date = parse_numeric_date(text)
        return F.when(F.year(parsed_date).between(first_year, last_year), parsed_date)

    digits = F.regexp_replace("date_text", "[-./ ]", "")
    year_first = parse_date_in_range(digits)
    day_first = parse_date_in_range(
        F.regexp_replace(digits, r"\A(..)(..)(.*)", "$3$2$1")
    )
    error_type = (
        F.when(F.col("date_text").isin(*PLACEHOLDER_DATES), "PLACEHOLDER")
        .when(year_first.isNotNull(), "SEPARATORS")
        .when(day_first.isNotNull(), "DAY_FIRST")
        .when(F.length(digits) < len("yyyyMMdd"), "INCOMPLETE")
        .otherwise("NO_SUCH_DAY")
    )
    return (
        union_by_name(map(find_invalid_dates, DATE_COLUMNS))
        .distinct()
        .withColumns(
            {"flaw": error_type, "suggested_date": F.coalesce(year_first, day_first)}
        )
    )
