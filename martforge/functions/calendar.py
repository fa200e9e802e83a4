"""Calendar columns for the time dimension and month-based reports.

Month and day names are full English names blank-padded to nine characters, as a
fixed-width text column stores them. Days of the week run from Sunday 0 to Saturday 6.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9


def month_name(d: Column, pad: bool = True) -> Column:
    name = F.date_format(d, "MMMM")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def day_name(d: Column, pad: bool = True) -> Column:
    name = F.date_format(d, "EEEE")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def day_of_week(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - F.lit(1)).cast("int")


def month_start(d: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(d, "month")
