"""Exact decimal arithmetic for money reports.

Spark rounds decimal division to a fixed scale before any later ``round``, which can
round twice. ``ratio_half_away`` instead scales both operands to whole numbers and does
one integer division, so a ratio of money amounts is rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = T.DecimalType(38, 0)


def _whole_cents(c: Column) -> Column:
    """An amount with at most two decimal places, as a whole number of hundredths."""
    return (c.cast(T.DecimalType(38, 2)) * F.lit(100)).cast(WHOLE)


def ratio_half_away(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Both inputs are integers or decimals with at most two places. The result is
    ``decimal(38, places)``; it is null when the denominator is 0 or null.
    """
    x = _whole_cents(numerator) * F.lit(10 ** places).cast(WHOLE)
    d = _whole_cents(denominator)
    twice, by = F.abs(x) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2)
    # Without its remainder the division is exact, and it stays a decimal: `div` gives 64 bits only.
    q = ((twice - twice % by) / by).cast(WHOLE)
    signed = F.when((x < 0) != (d < 0), -q).otherwise(q)
    scaled = signed.cast(T.DecimalType(38, places)) / F.lit(10 ** places).cast(WHOLE)
    return F.when(d == 0, F.lit(None)).otherwise(scaled.cast(T.DecimalType(38, places)))


def money_sum(c: Column) -> Column:
    """Exact sum of money values as ``decimal(38,2)``."""
    return F.sum(c).cast(T.DecimalType(38, 2))


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """``quantity * unit_price`` kept exact (no money overflow below 38 digits)."""
    return quantity.cast(T.DecimalType(20, 0)) * unit_price.cast(T.DecimalType(15, 2))
