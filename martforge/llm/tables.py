"""Spark helpers of this package: stored intermediate tables, running totals over hot
groups, tiles for comparing the rows of a group, and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import new_work_dir

#: Stored tables with more rows are joined by sorted keys.
SENT_ROWS = 100_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that it is computed once
    and a lost executor does not lose it."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int) -> DataFrame:
    """``df`` for a join in which the larger side has ``rows`` rows.

    Spark judges a stored table by its files, which hold far more rows than their size tells, and
    would send millions of them through the driver to every task.
    """
    return df.hint("merge") if rows > SENT_ROWS else df


def with_total_before(df: DataFrame, group: str, bucket: str, order: list[str], value: str | Column,
                      name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``bucket`` and then ``order``. Only one bucket of a group is sorted
    in one task; the totals of its buckets give each bucket its start. ``df`` is read twice.
    """
    earlier = (Window.unboundedPreceding, -1)
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
    base = F.coalesce(F.sum("_total").over(Window.partitionBy(group).orderBy(bucket).rowsBetween(*earlier)), F.lit(0))
    inner = F.coalesce(F.sum(value).over(Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*earlier)), F.lit(0))
    return (df.withColumn("_inner", inner)
            .join(totals.select(group, bucket, base.alias("_base")), [group, bucket])
            .withColumn(name, F.col("_base") + F.col("_inner")).drop("_base", "_inner"))


def tiled(df: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Deal the rows of each key to tiles so that every two rows of a key share exactly one.

    A key with at most ``size`` rows is one tile. A larger one is cut into parts of about
    that size, with a tile for each two parts. Adds ``tile_a`` <= ``tile_b`` and ``part``;
    in a tile with ``tile_a`` < ``tile_b`` only rows of different parts are to be compared.
    """
    # Only keys with several parts are looked up, fewer than one for each ``size`` rows.
    parts = df.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias("_parts")).where("_parts > 1")
    part = F.pmod(F.xxhash64(F.lit(size), member), F.col("_parts")).cast("int")
    return (df.join(F.broadcast(parts), key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1))).withColumn("part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("tile_a", F.least("part", "_other")).withColumn("tile_b", F.greatest("part", "_other"))
            .drop("_parts", "_other"))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vertex of the edges a-b that is not its component's smallest, with that smallest vertex."""
    vertices, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[:len(a)], index[len(a):]
    root = np.arange(len(vertices))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(vertices)))
    return vertices[moved], vertices[root[moved]]


def _contract(batches):
    """Replace each batch of edges by its spanning stars."""
    for batch in batches:
        if batch.num_rows:
            high, low = forest(batch.column("a").to_numpy(), batch.column("b").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """Component of each vertex of an edge table (a, b): rows (vertex, component).

    The component is the smallest vertex that links reach. In each round every vertex points
    all its larger neighbours, then all its neighbours, to the smallest one it knows, until
    nothing moves; every round is written to the shared work folder. Vertices without edges
    are not returned.
    """
    spark = edges.sparkSession
    stars = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    stars = stored(stars.mapInArrow(_contract, "a long, b long").distinct(), "links")
    before, rows = None, stars.count()
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (both.where("b > a").join(sized(lowest, rows), "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = large.where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(sized(down, rows), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                 .unionByName(down.select("a", F.col("low").alias("b"))).distinct())
        stars = stored(small, "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, rows = state, state[0]
    return (stars.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()))
