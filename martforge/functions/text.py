"""Readable byte sizes, the way database size reports print them, and names to compare by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units after kilobytes, in order.
LARGER_UNITS = ("MB", "GB", "TB", "PB")
BYTES_LIMIT = 10 * 1024
STEP_LIMIT = 20 * 1024 - 1


def size_pretty(size_bytes: Column) -> Column:
    """'N bytes' below 10 kB; otherwise halves rounded up in the largest unit that keeps
    the half-count under 20479 (e.g. 16384 gives '16 kB')."""
    h = F.shiftright(size_bytes, 9)
    unit = F.lit("kB")
    for name in LARGER_UNITS:
        step = h >= F.lit(STEP_LIMIT)
        unit = F.when(step, F.lit(name)).otherwise(unit)
        h = F.when(step, F.shiftright(h, 10)).otherwise(h)
    scaled = F.concat(F.shiftright(h + F.lit(1), 1).cast("string"), F.lit(" "), unit)
    return F.when(size_bytes < F.lit(BYTES_LIMIT),
                  F.concat(size_bytes.cast("string"), F.lit(" bytes"))).otherwise(scaled)


def plain_name(name: Column) -> Column:
    """A name to compare by: lower case, no zero-width non-joiners, single blanks between words.

    No-break spaces are white space too. A name without anything else becomes empty.
    """
    spaced = F.regexp_replace(F.replace(name, F.lit("\u200c"), F.lit("")), r"(?U)\s+", " ")
    return F.lower(F.trim(spaced))
