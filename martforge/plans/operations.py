"""Operational reports: index usage, long-running sessions, late and duplicate sale lines,
and reconciliation of the sales fact with its source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.calendar import month_start
from martforge.functions.numeric import line_amount, money_sum
from martforge.functions.text import size_pretty
from martforge.plans.mart import build_mart
from martforge.sources.schemas import SALES_TRANSACTIONS
from martforge.sources.tables import Catalog, distinct_sales, read_table

SNAPSHOT_TIME = dt.datetime(2026, 12, 31)
SESSION_VIEW = "pg_stat_activity"


def least_used_indexes(index_usage: DataFrame, schema: str = "public") -> DataFrame:
    """Indexes of one schema from least to most scanned (largest first among equals)."""
    return (index_usage.filter(F.col("schema_name") == F.lit(schema))
            .select("index_id", "schema_name", "table_name", "index_name", "scan_count",
                    size_pretty(F.col("size_bytes")).alias("size_pretty"), "size_bytes")
            .orderBy(F.col("scan_count").asc_nulls_last(), F.col("size_bytes").desc_nulls_first(), "index_id")
            .drop("size_bytes"))


def long_running_activity(activity: DataFrame, as_of: dt.datetime = SNAPSHOT_TIME, threshold_seconds: float = 0.1,
                          exclude: str = SESSION_VIEW) -> DataFrame:
    """Active sessions whose query has run longer than the threshold, longest first.

    Queries that read the session view itself (``exclude``, case-sensitive) are left out.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("query_start"), F.lit(as_of).cast("timestamp_ntz"))
    duration = micros.cast("double") / F.lit(1e6)
    return (activity.filter((F.col("state") == F.lit("active")) & F.col("query").isNotNull()
                            & ~F.col("query").contains(exclude) & F.col("query_start").isNotNull())
            .select("pid", "user_name", "application_name", "client_addr", "state", "query",
                    duration.alias("duration_seconds"))
            .filter(F.col("duration_seconds") > F.lit(threshold_seconds))
            .orderBy(F.col("duration_seconds").desc(), "pid"))


def late_sales_report(sales: DataFrame) -> DataFrame:
    """Per sale month: lines, lines recorded after the month closed, longest delay in days."""
    lines = distinct_sales(sales)
    recorded = F.to_date(F.col("recorded_at"))
    return (lines.groupBy(month_start(F.col("sale_date")).alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(recorded > F.last_day(F.col("sale_date")), F.lit(1))).alias("lines_after_month_end"),
                 F.max(F.datediff(recorded, F.col("sale_date"))).cast("int").alias("max_delay_days"))
            .orderBy("sale_month"))


def sales_duplicate_report(sales: DataFrame) -> DataFrame:
    """Sale ids stored more than once, with the copy count and whether all copies agree.

    Copies agree when their rows are equal column by column, nulls counting as equal;
    distinct whole-row structs are counted per id in one aggregation.
    """
    row = F.struct(*[F.col(f.name) for f in SALES_TRANSACTIONS.fields])
    return (sales.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("_versions"))
            .filter(F.col("copies") > 1)
            .select("id", "copies", (F.col("_versions") == 1).alias("identical")))


def fact_reconciliation(classified: DataFrame) -> DataFrame:
    """Transactions, units and amounts of the distinct source lines per load outcome."""
    return (classified.groupBy(F.coalesce(F.col("reason"), F.lit("loaded")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity_sold").cast("long").alias("units"),
                 money_sum(line_amount(F.col("quantity_sold"), F.col("unit_price_at_sale"))).alias("amount")))


def least_used_indexes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_used_indexes(read_table(spark, tables_dir, "index_usage"))


def long_running_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_running_activity(read_table(spark, tables_dir, "query_activity"))


def late_sales_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_sales_report(read_table(spark, tables_dir, "sales_transactions"))


def sales_duplicate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_duplicate_report(read_table(spark, tables_dir, "sales_transactions"))


def fact_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, classified = build_mart(spark, Catalog.load(spark, tables_dir), with_sales_key=False, surrogate_keys=False)
    return fact_reconciliation(classified)


LEAST_USED_INDEXES_SQL = """
select index_id, schema_name, table_name, index_name, scan_count,
       case when size_bytes < 10240 then size_bytes || ' bytes'
            when (size_bytes >> 9) < 20479 then (((size_bytes >> 9) + 1) >> 1) || ' kB'
            when (size_bytes >> 19) < 20479 then (((size_bytes >> 19) + 1) >> 1) || ' MB'
            when (size_bytes >> 29) < 20479 then (((size_bytes >> 29) + 1) >> 1) || ' GB'
            when (size_bytes >> 39) < 20479 then (((size_bytes >> 39) + 1) >> 1) || ' TB'
            else (((size_bytes >> 49) + 1) >> 1) || ' PB' end
from index_usage where schema_name = 'public'
"""

LONG_RUNNING_ACTIVITY_SQL = """
select pid, user_name, application_name, client_addr, state, query,
       epoch_us(timestamp '2026-12-31 00:00:00') / 1e6 - epoch_us(query_start) / 1e6 as duration_seconds
from query_activity
where state = 'active' and query is not null and position('pg_stat_activity' in query) = 0
  and query_start is not null and epoch_us(timestamp '2026-12-31 00:00:00') - epoch_us(query_start) > 100000
"""

LATE_SALES_REPORT_SQL = """
select cast(date_trunc('month', sale_date) as date) as m, count(*),
       count(*) filter (where cast(recorded_at as date) > last_day(sale_date)),
       max(cast(recorded_at as date) - sale_date)
from (select distinct * from sales_transactions) group by m
"""

SALES_DUPLICATE_REPORT_SQL = """
select id, count(*), count(distinct (id, product_id, sale_date, quantity_sold, unit_price_at_sale, basket_id,
                                     customer_id, recorded_at)) = 1
from sales_transactions group by id having count(*) > 1
"""
