"""Ordered numbering and running totals that do not funnel a group into one task.

A window ``partitionBy(g).orderBy(o)`` sends every row of a group ``g`` to one task, and
an unpartitioned window sends the whole table to one task. Here the order is cut into
ranges (``buckets``) that are monotone in it, so each (group, range) is its own window
partition. Per-range totals are small; a running sum over them gives each range its offset,
which is added to the in-range running value. The result equals the single-window answer
exactly, for any choice of ranges; the ranges only affect balance.

Range bounds are approximate quantiles of the first order column, from one aggregate (over
the raw source table where the caller passes one) whose values become literals in the plan.
A value common enough to fill several ranges is divided among them by the second order
column. The number of ranges grows with the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Order = tuple[str, bool]  # (column, ascending); ascending puts nulls last, descending first
ROWS_PER_RANGE = 5_000_000


# Types with quantiles and a total order that comparison operators follow.
_RANGED = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.DateType, T.TimestampType,
           T.TimestampNTZType)


def _sort_exprs(order: Sequence[Order]) -> list[Column]:
    return [F.col(n).asc_nulls_last() if asc else F.col(n).desc_nulls_first() for n, asc in order]


def _quantiles(src: DataFrame, columns: list[str], ranges: int) -> list[list[str]]:
    """Bounds, as text, that cut each column into ranges of about equally many rows."""
    def cut(n: int) -> list:
        shares = [i / n for i in range(1, n)]
        return list(src.agg(F.count(F.lit(1)), *[
            F.percentile_approx(c, shares, max(10_000, 100 * n)).cast("array<string>") for c in columns]).first())

    rows, *found = cut(ranges)
    if rows > ranges * ROWS_PER_RANGE:
        rows, *found = cut(-(-rows // ROWS_PER_RANGE))
    return [bounds or [] for bounds in found]


def _count_bounds(bounds: list[str], kind: str, counts: Callable[[Column], Column]) -> Column:
    """How many of the ascending bounds satisfy ``counts``, which holds for a first part of them.

    Whole blocks are counted by their last bound, and then the bounds of one block.
    """
    width = isqrt(len(bounds)) + 1
    blocks = [bounds[at:at + width] for at in range(0, len(bounds), width)]
    if not blocks:
        return F.lit(0)
    whole = F.size(F.filter(F.lit([block[-1] for block in blocks]).cast(f"array<{kind}>"), counts))
    block = F.get(F.lit(blocks).cast(f"array<array<{kind}>>"), whole)
    return F.when(whole < len(blocks), whole * width + F.size(F.filter(block, counts))).otherwise(len(bounds))


def with_range(df: DataFrame, order: Sequence[Order], ranges: int, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``_bucket``, a range of ``order`` that never decreases along it.

    The range bounds come from ``bounds_from`` (any DataFrame holding a superset of the first
    order column's values, such as the raw source table, best with the second one too) or else
    from ``df`` itself; they only affect balance, never the result. Rows that are equal in all
    order columns share a range.
    """
    src = df if bounds_from is None else bounds_from
    columns = []
    for name, _ in order[:2]:
        if name not in src.columns or not isinstance(df.schema[name].dataType, _RANGED):
            break
        columns.append(name)
    if not columns or ranges <= 1:
        return df.withColumn("_bucket", F.lit(0))
    bounds = _quantiles(src, columns, ranges)
    kinds = [df.schema[c].dataType.simpleString() for c in columns]

    (lead, ascending), last = order[0], len(bounds[0])
    below = _count_bounds(bounds[0], kinds[0], lambda x: x < F.col(lead))
    place, places, equal = F.lit(0), 1, F.lit(0)
    if len(columns) > 1:
        second, upwards = order[1]
        places = len(bounds[1]) + 1
        place = _count_bounds(bounds[1], kinds[1], lambda x: x < F.col(second))
        place = F.when(F.col(second).isNull(), places - 1 if upwards else 0).otherwise(place if upwards else places - 1 - place)
        equal = _count_bounds(bounds[0], kinds[0], lambda x: x <= F.col(lead)) - below
    # The ranges from the first to the last bound equal to a value hold its rows in their order.
    step = F.floor(place * (equal + 1) / places)
    bucket = below + step if ascending else step - below - equal
    nulls = place + last + 1 if ascending else place - last - places
    return df.withColumn("_bucket", F.when(F.col(lead).isNull(), nulls).otherwise(bucket).cast("int"))


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets is None:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return buckets


def running_totals(df: DataFrame, values: dict[str, Column], order: Sequence[Order],
                   partition_by: Sequence[str] = (), ties_share: bool = True,
                   buckets: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add one running sum per ``values`` entry (output name -> value) within
    ``partition_by`` in ``order``, all in the same window pass.

    With ``ties_share`` rows equal in every order column share one total (a RANGE frame);
    otherwise each row adds only itself (a ROWS frame, which needs a unique order).
    Partition columns must be non-null. Range totals are taken from the windowed rows,
    so the input is shuffled once and the totals reuse that shuffle.
    """
    parts = list(partition_by)
    names = list(values)
    staged = df.withColumns({f"_val_{i}": v for i, v in enumerate(values.values())})
    x = with_range(staged, order, _buckets(df, buckets), bounds_from)
    w = Window.partitionBy(*parts, "_bucket").orderBy(*_sort_exprs(order))
    frame = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if ties_share
             else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumns({f"_local_{i}": F.sum(f"_val_{i}").over(frame) for i in range(len(names))})
    totals = x.groupBy(*parts, "_bucket").agg(*[F.sum(f"_val_{i}").alias(f"_total_{i}") for i in range(len(names))])
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket", *[
        F.coalesce(F.sum(f"_total_{i}").over(before), F.lit(0).cast(totals.schema[f"_total_{i}"].dataType))
        .alias(f"_offset_{i}") for i in range(len(names))])
    joined = x.join(offsets, [*parts, "_bucket"], "inner")
    joined = joined.withColumns({name: F.col(f"_offset_{i}") + F.col(f"_local_{i}") for i, name in enumerate(names)})
    return joined.drop("_bucket", *[f"_{kind}_{i}" for kind in ("val", "local", "offset") for i in range(len(names))])


def running_total(df: DataFrame, value: Column, out: str, order: Sequence[Order],
                  partition_by: Sequence[str] = (), ties_share: bool = True,
                  buckets: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = running sum of ``value`` within ``partition_by`` in ``order``."""
    return running_totals(df, {out: value}, order, partition_by, ties_share, buckets, bounds_from)


def number_rows(df: DataFrame, out: str, order: Sequence[Order], partition_by: Sequence[str] = (),
                start: Column | int = 1, buckets: int | None = None,
                bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = position 1..n (plus ``start - 1``) in ``order`` within ``partition_by``.

    ``order`` must be unique within a partition for the numbering to be deterministic.
    """
    numbered = running_total(df, F.lit(1).cast("long"), "__position", order, partition_by,
                             ties_share=False, buckets=buckets, bounds_from=bounds_from)
    base = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(out, (F.col("__position") + base - F.lit(1)).cast("long")).drop("__position")


def neighbours(df: DataFrame, value: str, order: Sequence[Order], partition_by: Sequence[str],
               prev_out: str, next_out: str, buckets: int | None = None,
               bounds_from: DataFrame | None = None) -> DataFrame:
    """Add the ``value`` of the previous and next row within ``partition_by`` in ``order``.

    ``order`` must be ascending and unique within a partition; ``value`` may be null.
    Rows are windowed per (partition, range of the order); the first and last
    row of a range take their outer neighbour from the nearest non-empty range before or
    after it. Values travel wrapped in a struct, so a null value is told apart from a
    missing neighbour.
    """
    parts = list(partition_by)
    x = with_range(df, order, _buckets(df, buckets), bounds_from).withColumn(
        "_wrapped", F.struct(F.col(value).alias("v")))
    w = Window.partitionBy(*parts, "_bucket").orderBy(*_sort_exprs(order))
    x = x.withColumn("_lag", F.lag("_wrapped").over(w)).withColumn("_lead", F.lead("_wrapped").over(w))
    key = F.struct(*[F.col(n) for n, _ in order])
    ends = x.groupBy(*parts, "_bucket").agg(F.min_by("_wrapped", key).alias("_first"),
                                           F.max_by("_wrapped", key).alias("_last"))
    bw = Window.partitionBy(*parts).orderBy("_bucket")
    ends = ends.select(*parts, "_bucket", F.lag("_last").over(bw).alias("_before"),
                       F.lead("_first").over(bw).alias("_after"))
    out = x.join(ends, [*parts, "_bucket"], "inner")
    return (out.withColumn(prev_out, F.coalesce(F.col("_lag"), F.col("_before"))["v"])
            .withColumn(next_out, F.coalesce(F.col("_lead"), F.col("_after"))["v"])
            .drop("_wrapped", "_lag", "_lead", "_before", "_after", "_bucket"))


def as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, buckets: int | None = None) -> DataFrame:
    """Join each row to the latest version of its ``key`` with ``since`` not after the row's ``at``.

    Rows and versions are ordered together by key and time, the order is cut into ranges, and the
    last version is carried forward within a range. Only a key that fills several ranges takes its
    first version of a range from an earlier one. No row meets more than one version, however many
    a key has. ``at`` and ``since`` share a type and ``since`` is unique within a key; other columns
    have different names in the two tables. Rows with a null key or time, or without a version, drop.
    """
    def events(df: DataFrame, time: str, kind: int) -> DataFrame:
        own = F.struct(*[F.col(c) for c in df.columns])
        row, version = (own, F.lit(None)) if kind else (F.lit(None), own)
        return df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
            F.col(key).alias("_key"), F.col(time).alias("_at"), F.lit(kind).alias("_kind"), row.alias("_row"), version.alias("_version"))

    both = events(versions, since, 0).unionByName(events(rows, at, 1))
    x = with_range(both, [("_key", True), ("_at", True)], _buckets(rows, buckets), rows.select(F.col(key).alias("_key"), F.col(at).alias("_at")))
    w = Window.partitionBy("_key", "_bucket").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_here", F.last("_version", ignorenulls=True).over(w))
    ends = x.groupBy("_key", "_bucket").agg(F.max_by("_here", F.struct("_at", "_kind")).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.select("_key", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
               .where("_before IS NOT NULL"))
    found = (x.where("_kind = 1").join(carried, ["_key", "_bucket"], "left")
             .withColumn("_version", F.coalesce("_here", "_before")).where("_version IS NOT NULL"))
    return found.select("_row.*", *[F.col("_version")[c].alias(c) for c in versions.columns if c != key])
