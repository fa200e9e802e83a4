"""Mart laws: stable keys across loads, loaded plus dropped equals input, resumable publish."""

import datetime as dt

from pyspark.sql import functions as F

from martforge.plans.mart import (MART_TABLES, Mart, build_dim_time, build_mart, dropped_sales, load_dim_store,
                                  mart_full_load, write_mart)
from martforge.sources.storage import VersionedTables, is_complete
from martforge.sources.tables import Catalog, distinct_sales


def test_second_store_load_keeps_keys_and_created_at(spark):
    first = spark.createDataFrame(
        [(5, "a", None, "p1", dt.datetime(2024, 1, 1), None), (2, "b", None, None, dt.datetime(2024, 1, 2), None)],
        "id long, name string, owner_id long, phone string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ).withColumn("address", F.lit("x"))
    dim = load_dim_store(first)
    assert sorted((r.store_key, r.store_id) for r in dim.collect()) == [(1, 2), (2, 5)]
    second = spark.createDataFrame(
        [(5, "A", None, None, dt.datetime(2030, 1, 1), None), (9, "c", None, "p9", dt.datetime(2024, 1, 3), None)],
        "id long, name string, owner_id long, phone string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ).withColumn("address", F.lit(None).cast("string"))
    again = {r.store_id: r for r in load_dim_store(second, existing=dim).collect()}
    assert again[5].store_key == 2 and again[5].store_name == "A" and again[5].phone is None
    assert again[5].created_at == dt.datetime(2024, 1, 1)
    assert again[2].store_name == "b" and again[9].store_key == 3


def test_calendar_extends_without_touching_existing_days(spark):
    first = build_dim_time(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 1))
    more = build_dim_time(spark, dt.date(2024, 2, 25), dt.date(2024, 3, 2), existing=first)
    rows = {r.full_date: r for r in more.collect()}
    assert len(rows) == 7
    assert rows[dt.date(2024, 2, 29)].time_key == 3 and rows[dt.date(2024, 2, 25)].time_key == 5
    assert rows[dt.date(2024, 3, 2)].time_key == 7 and rows[dt.date(2024, 3, 2)].is_weekend


def test_loaded_and_dropped_partition_the_distinct_sales(spark, data_dir):
    catalog = Catalog.load(spark, f"{data_dir}/odd")
    built, classified = build_mart(spark, catalog)
    loaded = {r[0] for r in built.fact_sales.select("transaction_id").collect()}
    dropped = {r[0] for r in dropped_sales(classified).select("transaction_id").collect()}
    ids = {r[0] for r in distinct_sales(catalog.sales).select("id").collect()}
    assert not loaded & dropped and loaded | dropped == ids
    keys = sorted(r[0] for r in built.fact_sales.select("sales_key").collect())
    assert keys == list(range(1, len(loaded) + 1))


def test_report_keys_do_not_change_rows(spark, data_dir):
    catalog = Catalog.load(spark, f"{data_dir}/sf0.001")
    surrogate, _ = build_mart(spark, catalog)
    natural, _ = build_mart(spark, catalog, with_sales_key=False, surrogate_keys=False)

    def named(m: Mart):
        products = m.dim_product.select("product_key", "product_name")
        stores = m.dim_store.select("store_key", "store_name")
        return sorted(m.fact_sales.join(products, "product_key").join(stores, "store_key")
                      .select("transaction_id", "product_name", "store_name", "total_amount").collect())
    assert named(surrogate) == named(natural)


def test_stopped_mart_load_resumes_to_the_same_tables(spark, data_dir, tmp_path):
    catalog = Catalog.load(spark, f"{data_dir}/sf0.001")
    built, _ = build_mart(spark, catalog)
    root = str(tmp_path / "mart")
    tables = VersionedTables(spark, root)
    # A stop after two tables: they are committed but nothing is published.
    for name in MART_TABLES[:2]:
        tables.write("r1", name, lambda n=name: built.table(n))
    assert tables.current() is None and is_complete(spark, tables.table_dir("r1", MART_TABLES[0]))
    write_mart(spark, built, root, "r1")
    assert tables.current() == "r1"
    counts = {r.table_name: r.row_count for r in mart_full_load(spark, catalog, str(tmp_path / "fresh")).collect()}
    resumed = {n: tables.read(n).count() for n in MART_TABLES}
    assert resumed == counts
