"""Exact money arithmetic.

Summing DOUBLEs gives results that depend on row order, so a distributed
sum can differ from run to run in its last bits. Money is summed as an exact
DECIMAL and only the final figure is turned into DOUBLE; means divide that
DOUBLE by the count of values. Percentages are rounded half away from zero on
exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.columns import as_column

MONEY = "decimal(38,10)"


def money(col: str | Column) -> Column:
    """A DOUBLE amount as an exact DECIMAL(38,10)."""
    return as_column(col).cast(MONEY)


def money_sum(col: str | Column) -> Column:
    """Exact sum of the non-NULL amounts as DOUBLE; NULL when there are none."""
    return F.sum(money(col)).cast("double")


def money_avg(col: str | Column) -> Column:
    """Mean of the non-NULL amounts: exact sum over their count; NULL when none."""
    c = as_column(col)
    return F.sum(money(c)).cast("double") / F.count(c)


# Operand type of percentages: wide enough for any count or money total, and
# narrow enough that Spark keeps 12 decimal places in the quotient.
RATIO_OPERAND = "decimal(22,4)"


def percentage(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """100 * part / whole rounded half away from zero; NULL when either is NULL or whole is 0.

    The quotient is an exact decimal, so 1 of 32 gives 3.13 rather than the
    3.12 a binary 3.125 could round to.
    """
    p = as_column(part).cast(RATIO_OPERAND)
    w = as_column(whole).cast(RATIO_OPERAND)
    ratio = F.try_divide(p * F.lit(100).cast("decimal(3,0)"), w)
    return F.round(ratio, places).cast("double")
