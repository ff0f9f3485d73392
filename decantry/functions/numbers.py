"""Exact numeric expressions. Monetary amounts are never converted to float or rounded."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName, as_column
from decantry.functions.text import default_if_null

AMOUNT_TYPE = "decimal(9,2)"
TOTAL_TYPE = "decimal(18,2)"


def format_amount(amount: ColumnOrName, implied_scale: int = 0) -> Column:
    """Format an amount as a decimal string.

    Packed decimal fields store only digits: with ``implied_scale=2``, 2500 becomes ``25.00``.
    """
    amount = as_column(amount)
    if implied_scale:
        amount = amount * F.lit(Decimal(1).scaleb(-implied_scale))
    return amount.cast(AMOUNT_TYPE).cast("string")


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse ASCII digits as an integer or decimal type, returning null unless they fit exactly.

    Stricter than a cast, which also accepts ``+1`` and ``1e3`` and rounds ``25.005``.
    """
    digits_regex = "[0-9]+"
    if decimal_match := re.fullmatch(r"decimal\((\d+), ?(\d+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        digits_regex = f"[0-9]{{1,{max(precision - scale, 1)}}}"
        if scale:
            digits_regex += rf"(\.[0-9]{{1,{scale}}})?"
    text = as_column(text)
    return F.when(text.rlike(rf"\A-?{digits_regex}\z"), text.try_cast(data_type))


def as_total(amount: ColumnOrName) -> Column:
    """Cast an amount to the wider decimal type used for sums, treating null as 0."""
    return default_if_null(amount, 0).cast(TOTAL_TYPE)


def floor_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for every bigint."""
    dividend = as_column(dividend)
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")
