"""Distributed numbering, running totals, neighbours and upserts against plain answers.

The generated rows are made up for the tests."""

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.operators.merge import upsert
from martforge.operators.sequence import as_of, neighbours, number_rows, running_total, with_range
from martforge.operators.sketches import heavy_hitters


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # Small groups, one hot group, tied and null order values.
    return [(i, rnd.choice([1, 1, 1, 2, 3]), rnd.choice([None, *range(20)]), rnd.randint(-5, 9)) for i in range(n)]


def test_number_rows_equals_single_window(spark):
    df = spark.createDataFrame(_rows(), "id long, g long, t long, v long")
    got = number_rows(df, "rn", [("t", True), ("id", True)], ["g"], buckets=5)
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_last(), "id")
    want = df.withColumn("rn", F.row_number().over(w).cast("long"))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_number_rows_descending_nulls_first(spark):
    df = spark.createDataFrame(_rows(seed=3), "id long, g long, t long, v long")
    got = number_rows(df, "rn", [("t", False), ("id", True)], ["g"], buckets=4)
    w = Window.partitionBy("g").orderBy(F.col("t").desc_nulls_first(), "id")
    want = df.withColumn("rn", F.row_number().over(w).cast("long"))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_running_total_shares_ties(spark):
    df = spark.createDataFrame(_rows(seed=11), "id long, g long, t long, v long").filter("t is not null")
    got = running_total(df, F.col("v"), "run", [("t", True)], ["g"], ties_share=True, buckets=6)
    w = Window.partitionBy("g").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.select("id", "run").collect()) == sorted(want.select("id", "run").collect())


def test_number_rows_without_partition_and_offset(spark):
    df = spark.createDataFrame([(k,) for k in random.Random(1).sample(range(10**9), 300)], "k long")
    got = number_rows(df, "key", [("k", True)], start=101, buckets=7).orderBy("k").collect()
    assert [r.key for r in got] == list(range(101, 401))


def test_neighbours_match_lag_and_lead(spark):
    rows = [(i, g, p) for i, g, p in ((r[0], r[1], r[3]) for r in _rows(seed=5))]
    rows += [(1000, 9, None), (1001, 9, 4)]  # a null value still counts as a neighbour
    df = spark.createDataFrame(rows, "id long, g long, p long")
    got = neighbours(df, "p", [("p", True), ("id", True)], ["g"], "prev", "next", buckets=3)
    w = Window.partitionBy("g").orderBy(F.col("p").asc_nulls_last(), "id")
    want = df.withColumn("prev", F.lag("p").over(w)).withColumn("next", F.lead("p").over(w))
    assert sorted(got.select("id", "prev", "next").collect()) == sorted(want.select("id", "prev", "next").collect())


def test_ranges_stay_even_for_skewed_and_common_values(spark):
    rnd = random.Random(4)
    # Most prices are low, a few are huge, and a third of them are the same.
    rows = [(i, 500 if i % 3 == 0 else min(int(100 * rnd.paretovariate(0.4)), 10**12)) for i in range(6000)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["id", "price"]))
    for ascending in (True, False):
        order = [("price", ascending), ("id", True)]
        sizes = [r["count"] for r in with_range(df, order, 20).groupBy("_bucket").count().collect()]
        assert sum(sizes) == 6000 and max(sizes) <= 3 * 6000 / 20
        got = number_rows(df, "place", order, buckets=20).orderBy("place").select("id", "place").collect()
        want = sorted(rows, key=lambda r: (r[1] if ascending else -r[1], r[0]))
        assert [tuple(r) for r in got] == [(r[0], place) for place, r in enumerate(want, 1)]


def test_upsert_keeps_keys_and_numbers_new_rows(spark):
    first = spark.createDataFrame([(30, "c"), (10, "a"), (20, "b")], "nk long, name string")
    dim = upsert(None, first, "key", "nk", ["name"], ["key", "nk", "name"])
    assert sorted(dim.collect()) == [(1, 10, "a"), (2, 20, "b"), (3, 30, "c")]
    second = spark.createDataFrame([(20, None), (5, "new"), (40, "later")], "nk long, name string")
    merged = upsert(dim, second, "key", "nk", ["name"], ["key", "nk", "name"])
    # A source null overwrites; unseen rows stay; new keys follow the maximum by natural key.
    assert sorted(merged.collect()) == [(1, 10, "a"), (2, 20, None), (3, 30, "c"), (4, 5, "new"), (5, 40, "later")]
    again = upsert(merged, second, "key", "nk", ["name"], ["key", "nk", "name"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_heavy_hitters_error_bound(spark):
    rnd = random.Random(2)
    values = [7] * 3000 + [rnd.randint(1, 5000) for _ in range(20000)]
    df = spark.createDataFrame(pd.DataFrame({"x": values})).repartition(4)
    est = {r.item: r["count"] for r in heavy_hitters(df, "x", capacity=200).collect()}
    exact = pd.Series(values).value_counts()
    bound = len(values) / 201
    assert abs(est[7] - exact[7]) <= bound
    for item, count in est.items():
        assert 0 <= exact[item] - count <= bound


def test_as_of_takes_the_latest_version(spark):
    rnd = random.Random(2)
    # One hot key fills several ranges; key 8 has no version, and some times and keys are null.
    rows = [(i, rnd.choice([1, 1, 1, 1, 2, 3, 8, None]), rnd.choice([None, *range(100)])) for i in range(500)]
    versions = [(k, t, None if t % 5 == 0 else f"{k}-{t}") for k in (1, 2, 3) for t in rnd.sample(range(100), 12)]
    latest = {k: sorted((t, v) for g, t, v in versions if g == k) for k in (1, 2, 3)}
    want = set()
    for i, k, t in rows:
        before = [] if t is None else [(s, v) for s, v in latest.get(k, []) if s <= t]
        want |= {(i, k, t, *before[-1])} if before else set()
    for buckets in (1, 7):
        got = as_of(spark.createDataFrame(rows, "id long, k long, t long"), spark.createDataFrame(versions, "k long, since long, v string"),
                    "k", "t", "since", buckets)
        assert set(map(tuple, got.collect())) == want and got.count() == len(want)
