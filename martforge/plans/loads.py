"""End-to-end jobs: the nightly run, appending late sales to the fact, and the
clustered fact layout.

The nightly run has three stages: ingest the catalogue, rebuild the mart from the
clean catalogue and the raw sales, and refresh the stored summaries. Each stage writes
into a version folder named after the run and publishes it with one pointer switch;
a restarted run skips a stage that the run already published, and inside a stage
skips tables already committed, so stopping at any point and starting again ends with
the same tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.calendar import month_start
from martforge.operators.sequence import number_rows
from martforge.plans.ingest import CATALOG_TABLES, catalog_ingest
from martforge.plans.mart import (MART_SQL, MART_TABLES, Mart, build_mart, classify_sales, fact_rows, load_mart,
                                  product_lookup, written_once)
from martforge.plans.views import SUMMARY_GRAIN, read_summary, refresh_stored_summaries
from martforge.session import new_work_dir
from martforge.sources.storage import VersionedTables, append_table, path_exists
from martforge.sources.tables import Catalog, read_table

DEFAULT_CUTOFF = dt.datetime(2027, 1, 1)
#: Rows that one task of the clustered layout sorts and writes.
ROWS_PER_FILE = 2_000_000


def _count(df: DataFrame, stage: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"),
                                                               F.lit(name).alias("table_name"), "row_count")


def nightly_refresh(spark: SparkSession, tables_dir: str, root: str, run_id: str) -> DataFrame:
    """Run ingest, mart and summaries in order under ``root``; resumable by ``run_id``."""
    catalog_root = f"{root}/catalog"
    catalog_tables = VersionedTables(spark, catalog_root)
    if not catalog_tables.was_published(run_id):
        catalog_ingest(spark, tables_dir, catalog_root, version=run_id)
    clean = Catalog(stores=catalog_tables.read("stores", run_id),
                    categories=catalog_tables.read("categories", run_id),
                    products=catalog_tables.read("products", run_id),
                    inventory=catalog_tables.read("inventory", run_id),
                    sales=read_table(spark, tables_dir, "sales_transactions"))

    mart_tables = VersionedTables(spark, f"{root}/mart")
    if not mart_tables.was_published(run_id):
        load_mart(spark, clean, f"{root}/mart", run_id)
    # The stored fact keeps its sale_month partition column, so year filters prune months.
    stored = Mart.read(mart_tables, run_id)

    summaries_root = f"{root}/summaries"
    done = all(VersionedTables(spark, f"{summaries_root}/{n}").was_published(run_id) for n in SUMMARY_GRAIN)
    if not done:
        refresh_stored_summaries(spark, clean, stored, summaries_root, version=run_id)

    counts = [_count(catalog_tables.read(n, run_id), "ingest", n) for n in CATALOG_TABLES]
    counts += [_count(stored.table(n), "mart", n) for n in MART_TABLES]
    counts += [_count(read_summary(spark, summaries_root, n, run_id), "summaries", n) for n in SUMMARY_GRAIN]
    return reduce(DataFrame.unionByName, counts)


def _keys_log(fact_dir: str) -> str:
    """Where the highest key of each load of a fact is kept, so that none has to look for it."""
    return f"{fact_dir.rstrip('/')}_last_keys"


def _store_load(rows: DataFrame, fact_dir: str, batch: str, load_time: dt.datetime) -> None:
    spark = rows.sparkSession
    append_table(rows.withColumns({"sale_month": month_start(F.col("sale_date")), "batch": F.lit(batch),
                                   "etl_created_at": F.lit(load_time).cast("timestamp_ntz")}), fact_dir, ["sale_month"])
    loaded = spark.read.parquet(fact_dir).where((F.col("batch") == batch) & (F.col("etl_created_at") == F.lit(load_time).cast("timestamp_ntz")))
    append_table(loaded.agg(F.max("sales_key").alias("last_key")), _keys_log(fact_dir))


def start_fact(mart: Mart, fact_dir: str, load_time: dt.datetime = DEFAULT_CUTOFF) -> None:
    """Store the fact of ``mart`` as a new table that later loads can append to."""
    if path_exists(mart.dim_time.sparkSession, fact_dir):
        raise FileExistsError(fact_dir)
    _store_load(mart.fact_sales, fact_dir, "initial", load_time)


def append_sales(sales: DataFrame, mart: Mart, fact_dir: str, since: dt.datetime, load_time: dt.datetime = DEFAULT_CUTOFF) -> None:
    """Append the lines recorded from ``since`` on to a stored fact.

    They follow the load's rules, skip ids already in the fact and take keys after its highest in
    ascending transaction id. Of the stored fact only the months that the lines fall into are read,
    and their ids and keys only; its files are never rewritten. Appending again changes nothing.
    """
    spark = sales.sparkSession
    lookup = product_lookup(mart.dim_product, mart.dim_store, mart.dim_category)
    late = sales.where(F.col("recorded_at") >= F.lit(since).cast("timestamp_ntz"))
    later = written_once(fact_rows(classify_sales(late, lookup, mart.dim_time)))
    # One value per calendar month reaches the Spark driver, to read only those of the fact.
    months = [row[0] for row in later.select(month_start(F.col("sale_date"))).distinct().collect()]
    there = spark.read.parquet(fact_dir).where(F.col("sale_month").isin(months)).select("transaction_id", "sales_key")
    fresh = written_once(later.join(there, "transaction_id", "left_anti"))
    if fresh.isEmpty():
        return
    # A load that stopped before its last key was kept has left rows in these months.
    keys = there.agg(F.max("sales_key").alias("last_key")).unionByName(spark.read.parquet(_keys_log(fact_dir)))
    top = keys.agg(F.max("last_key")).first()[0] or 0
    _store_load(number_rows(fresh, "sales_key", [("transaction_id", True)], start=int(top) + 1), fact_dir, "appended", load_time)


def insert_new_sales(spark: SparkSession, catalog: Catalog, fact_dir: str,
                     cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load the fact from lines recorded before ``cutoff``, then append later lines."""
    before = catalog.sales.where(F.col("recorded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    mart, _ = build_mart(spark, catalog.replace(sales=before))
    start_fact(mart, fact_dir)
    append_sales(catalog.sales, mart, fact_dir, cutoff)
    return spark.read.parquet(fact_dir).select("transaction_id", "sales_key", "sale_date", "batch")


def clustered_fact_layout(fact: DataFrame, table_dir: str, narrow_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the fact partitioned by sale month, each file sorted by store and date keys,
    plus a narrow covering copy; return the partitioned table as stored.

    Range partitioning on (month, store, day) splits a busy month over several files, and
    sorted files give row groups tight store and date ranges for data skipping.
    """
    laid = fact.withColumn("sale_month", month_start(F.col("sale_date")))
    laid = (laid.repartitionByRange(max(1, -(-fact.count() // rows_per_file)), "sale_month", "store_key", "time_key")
            .sortWithinPartitions("sale_month", "store_key", "time_key"))
    laid.write.mode("errorifexists").partitionBy("sale_month").parquet(table_dir)
    stored = laid.sparkSession.read.parquet(table_dir)
    (stored.select("transaction_id", "store_key", "time_key", "sale_month", "total_amount")
     .sortWithinPartitions("store_key", "time_key")
     .write.mode("errorifexists").partitionBy("sale_month").parquet(narrow_dir))
    return stored.select("transaction_id", "sales_key", "store_key", "time_key", "total_amount", "sale_month")


# Jobs.

def catalog_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ingest(spark, tables_dir, new_work_dir(spark, "catalog"))


def nightly_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nightly_refresh(spark, tables_dir, new_work_dir(spark, "nightly"), run_id="1")


def insert_new_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insert_new_sales(spark, Catalog.load(spark, tables_dir), f"{new_work_dir(spark, 'fact')}/fact_sales")


def clustered_fact_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart, _ = build_mart(spark, Catalog.load(spark, tables_dir))
    work = new_work_dir(spark, "layout")
    return clustered_fact_layout(mart.fact_sales, f"{work}/fact_sales", f"{work}/fact_sales_narrow")


CLUSTERED_FACT_LAYOUT_SQL = MART_SQL + """
select transaction_id, sales_key, store_key, time_key, total_amount, cast(date_trunc('month', sale_date) as date)
from fact_sales
"""
