"""Loads on top of stored tables: what they read, what they add, and load times."""

import datetime as dt

from pyspark.sql import functions as F

from martforge.plans import changes, loads, views
from martforge.plans.mart import build_mart
from martforge.sources.tables import Catalog, read_table

CUTOFF = dt.datetime(2026, 11, 1)


def test_repeated_load_changes_no_time(spark, data_dir, tmp_path):
    path, root = f"{data_dir}/odd", str(tmp_path / "mart")
    catalog, revisions = Catalog.load(spark, path), read_table(spark, path, "product_revisions")
    first, second, third = (dt.datetime(2027, month, 1) for month in (1, 5, 6))
    before = changes.load_dimensions(catalog, root, first)
    assert all(df.where(F.col("etl_created_at") != F.lit(first).cast("timestamp_ntz")).isEmpty() for df in before.values())
    after = changes.load_dimensions(catalog, root, second, revisions)
    again = changes.load_dimensions(catalog, root, third, revisions)
    for name, rows in after.items():
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, again[name].collect()))


def test_appended_keys_follow_and_repeats_add_nothing(spark, data_dir, tmp_path):
    catalog, fact_dir = Catalog.load(spark, f"{data_dir}/sf0.001"), str(tmp_path / "fact")
    early = catalog.replace(sales=catalog.sales.where((F.col("recorded_at") < F.lit(CUTOFF)) & (F.col("sale_date") < "2026-10-01")))
    mart, _ = build_mart(spark, early)
    loads.start_fact(mart, fact_dir)
    late = catalog.sales.where("sale_date >= '2026-11-01'")
    loads.append_sales(late, mart, fact_dir, CUTOFF)
    rows = spark.read.parquet(fact_dir)
    keys = sorted(r[0] for r in rows.select("sales_key").collect())
    assert keys == list(range(1, len(keys) + 1)) and rows.where("batch = 'appended'").count() > 0
    files = rows.inputFiles()
    loads.append_sales(late, mart, fact_dir, CUTOFF)
    assert sorted(spark.read.parquet(fact_dir).inputFiles()) == sorted(files)


def test_merged_layers_read_the_same(spark, data_dir, tmp_path):
    catalog, root = Catalog.load(spark, f"{data_dir}/sf0.001"), str(tmp_path / "summary")
    views.store_monthly_sales(catalog.replace(sales=catalog.sales.where(F.col("recorded_at") < F.lit(CUTOFF))), root)
    views.refresh_monthly_sales(catalog, root, CUTOFF)
    layered = views.read_monthly_sales(spark, root)
    views.merge_monthly_sales(spark, root)
    merged = views.read_monthly_sales(spark, root)
    full = views.monthly_sales(catalog.stores, catalog.products, catalog.sales)
    assert sorted(layered.collect()) == sorted(merged.collect()) == sorted(full.collect())
    assert len(merged.inputFiles()) < len(layered.inputFiles())
