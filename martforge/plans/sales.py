"""Sales reports over the star schema.

Each report takes a ``Mart`` and joins the fact to the dimensions it names. The calendar
and category dimensions are bounded (days of the loaded range; a fixed category tree)
and are broadcast; store and product dimensions grow with the data and are left to the
planner, which broadcasts them only when their measured size allows. Reports group by
names, so namesake stores, categories or products merge, as in the mart's design.
Per-store month series hold at most twelve rows per store and year, so windows over
them are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.numeric import money_sum, ratio_half_away
from martforge.operators.joins import broadcast_if_small
from martforge.plans.mart import MART_SQL, Mart, report_mart

D38_2 = T.DecimalType(38, 2)
D38_0 = T.DecimalType(38, 0)
FORECAST_LABEL = "پیش‌بینی فروش ماه آینده"  # "next month's sales forecast"


def _sorted_small(df: DataFrame, *order) -> DataFrame:
    """Order a result whose size is bounded by the calendar (days of a week, months of a
    year, one row) inside one task, instead of sampling for a range shuffle."""
    return df.coalesce(1).sortWithinPartitions(*order)


def _days(mart: Mart) -> DataFrame:
    return F.broadcast(mart.dim_time.select("time_key", "year", "month", "month_name", "day_of_week", "day_name"))


def _categories(mart: Mart) -> DataFrame:
    return mart.dim_category.select("category_key", "category_name", "category_id")


def _stores(mart: Mart) -> DataFrame:
    return broadcast_if_small(mart.dim_store.select("store_key", "store_name"))


def _products(mart: Mart, *cols: str) -> DataFrame:
    return broadcast_if_small(mart.dim_product.select("product_key", *cols))


def _fact_between(mart: Mart, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows dated from ``start`` to ``end``. The date filter is stated on the fact
    itself, so a stored fact skips other month partitions and row groups at the scan."""
    fact = mart.fact_sales.filter(F.col("sale_date").between(F.lit(start), F.lit(end)))
    if "sale_month" in fact.columns:
        fact = fact.filter(F.col("sale_month").between(F.lit(start.replace(day=1)), F.lit(end)))
    return fact


def _fact_in_year(mart: Mart, year: int) -> DataFrame:
    days = _days(mart).filter(F.col("year") == year)
    return _fact_between(mart, dt.date(year, 1, 1), dt.date(year, 12, 31)).join(days, "time_key")


def _fact_in_month(mart: Mart, year: int, month: int) -> DataFrame:
    days = _days(mart).filter((F.col("year") == year) & (F.col("month") == month))
    start = dt.date(year, month, 1)
    end = dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)
    return _fact_between(mart, start, end).join(days, "time_key")


def monthly_category_sales(mart: Mart) -> DataFrame:
    """Revenue and units per category name and calendar month."""
    rows = mart.fact_sales.join(_days(mart), "time_key").join(_categories(mart), "category_key")
    return (rows.groupBy("category_name", "year", "month", "month_name")
            .agg(money_sum(F.col("total_amount")).alias("total_revenue"),
                 F.sum("quantity_sold").cast("long").alias("total_quantity"))
            .select("category_name", "year", "month", "month_name", "total_revenue", "total_quantity")
            .orderBy("year", "month", "category_name"))


def top_products_month(mart: Mart, year: int = 2026, month: int = 8, k: int = 10) -> DataFrame:
    """The ``k`` best-selling (product name, store name) groups of one month by units."""
    rows = (_fact_in_month(mart, year, month)
            .join(_products(mart, "product_name"), "product_key")
            .join(_stores(mart), "store_key"))
    return (rows.groupBy("product_name", "store_name")
            .agg(F.sum("quantity_sold").cast("long").alias("total_sold"),
                 money_sum(F.col("total_amount")).alias("total_revenue"))
            .orderBy(F.col("total_sold").desc(), F.col("total_revenue").desc(), "product_name", "store_name")
            .limit(k))


def month_transactions(mart: Mart, year: int = 2026, month: int = 8) -> DataFrame:
    """Transactions and revenue of one month; no row when the month has no sales."""
    # The fact holds one row per transaction, so counting rows counts distinct transactions.
    return (_fact_in_month(mart, year, month).groupBy("month_name")
            .agg(F.count(F.lit(1)).alias("new_user_transactions"),
                 money_sum(F.col("total_amount")).alias("revenue_from_new_users")))


def _store_months(mart: Mart, year: int) -> DataFrame:
    return (_fact_in_year(mart, year).join(_stores(mart), "store_key")
            .groupBy("store_name", "month", "month_name")
            .agg(money_sum(F.col("total_amount")).alias("revenue")))


def store_growth(mart: Mart, year: int = 2026) -> DataFrame:
    """Monthly revenue per store name with the previous selling month's revenue and growth."""
    months = _store_months(mart, year)
    prev = F.lag("revenue").over(Window.partitionBy("store_name").orderBy("month"))
    out = months.withColumn("prev_month_revenue", prev)
    growth = ratio_half_away((F.col("revenue") - F.col("prev_month_revenue")) * F.lit(100),
                             F.col("prev_month_revenue"), 2)
    return out.select("store_name", F.lit(year).cast("int").alias("year"), "month", "revenue",
                      "prev_month_revenue", growth.cast(D38_2).alias("growth_percent"))


def category_average_price(mart: Mart) -> DataFrame:
    """Mean unit price and mean amount per unit per category name, in whole rials."""
    rows = mart.fact_sales.join(_categories(mart), "category_key")
    per_unit = F.col("total_amount").cast(D38_2) / F.col("quantity_sold").cast(T.DecimalType(10, 0))
    agg = rows.groupBy("category_name").agg(F.sum("unit_price").cast(D38_2).alias("_price_sum"),
                                            F.sum(per_unit).alias("_unit_sum"), F.count(F.lit(1)).alias("_n"))
    return (agg.select("category_name",
                       ratio_half_away(F.col("_price_sum"), F.col("_n"), 0).cast(D38_0).alias("avg_price"),
                       ratio_half_away(F.col("_unit_sum"), F.col("_n"), 0).cast(D38_0).alias("avg_price_per_unit"))
            .orderBy(F.col("avg_price").desc(), "category_name"))


def weekday_sales(mart: Mart) -> DataFrame:
    """Sales count, revenue and mean order value per day of the week, Sunday first."""
    rows = mart.fact_sales.join(_days(mart), "time_key")
    agg = rows.groupBy("day_of_week", "day_name").agg(F.count(F.lit(1)).alias("number_of_sales"),
                                          money_sum(F.col("total_amount")).alias("total_revenue"))
    agg = (agg.select("day_of_week", "day_name", "number_of_sales", "total_revenue",
                       ratio_half_away(F.col("total_revenue"), F.col("number_of_sales"), 0).cast(D38_0)
                       .alias("avg_order_value")))
    return _sorted_small(agg, "day_of_week")


def price_vs_volume(mart: Mart) -> DataFrame:
    """Units and transactions per product name and current list price."""
    products = _products(mart, "product_name", F.col("price").alias("product_price"))
    per_product = mart.fact_sales.groupBy("product_key").agg(F.sum("quantity_sold").alias("_units"),
                                                             F.count(F.lit(1)).alias("_lines"))
    return (per_product.join(products, "product_key")
            .groupBy("product_name", "product_price")
            .agg(F.sum("_units").cast("long").alias("total_sold"),
                 F.sum("_lines").cast("long").alias("number_of_transactions"))
            .orderBy(F.col("product_price").desc_nulls_last(), "product_name"))


def basket_pairs(mart: Mart, basket_col: str = "basket_id", k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs of different products in one basket, by line pairs.

    Lines are first counted per (basket, product); a pair of products then contributes the
    product of their line counts, which equals the number of line pairs without listing
    every line pair. Pairs are keyed by product key (lower first) and reported by name.
    """
    lines = (mart.fact_sales.filter(F.col(basket_col).isNotNull())
             .groupBy(F.col(basket_col).alias("_basket"), "product_key").agg(F.count(F.lit(1)).alias("_n")))
    a = lines.select("_basket", F.col("product_key").alias("_a"), F.col("_n").alias("_na"))
    b = lines.select(F.col("_basket").alias("_basket_b"), F.col("product_key").alias("_b"), F.col("_n").alias("_nb"))
    pairs = (a.join(b, (F.col("_basket") == F.col("_basket_b")) & (F.col("_a") < F.col("_b")))
             .groupBy("_a", "_b").agg(F.sum(F.col("_na") * F.col("_nb")).alias("_pairs")))
    names = _products(mart, "product_name")
    named = (pairs.join(names.select(F.col("product_key").alias("_a"), F.col("product_name").alias("product_a")), "_a")
             .join(names.select(F.col("product_key").alias("_b"), F.col("product_name").alias("product_b")), "_b"))
    return (named.groupBy("product_a", "product_b").agg(F.sum("_pairs").cast("long").alias("co_occurrence"))
            .orderBy(F.col("co_occurrence").desc(), "product_a", "product_b")
            .limit(k))


def _monthly_revenue(mart: Mart, year: int) -> DataFrame:
    return (_fact_in_year(mart, year).groupBy("month")
            .agg(money_sum(F.col("total_amount")).alias("revenue")))


def revenue_forecast(mart: Mart, year: int = 2026, label: str = FORECAST_LABEL) -> DataFrame:
    """Next month's revenue from a least-squares line through the year's selling months.

    Selling months are numbered 1..n in calendar order (a year has at most twelve).
    """
    months = _monthly_revenue(mart, year).withColumn(
        "_x", F.row_number().over(Window.orderBy("month")).cast("double"))
    fit = months.agg(F.regr_slope(F.col("revenue").cast("double"), "_x").alias("_slope"),
                     F.regr_intercept(F.col("revenue").cast("double"), "_x").alias("_icpt"),
                     F.count(F.lit(1)).alias("_n"))
    return fit.filter(F.col("_n") > 0).select(
        F.lit(label).alias("prediction"),
        F.round(F.col("_slope") * (F.col("_n") + 1) + F.col("_icpt"), 0).alias("predicted_revenue"))


def store_revenue_forecast(mart: Mart, year: int = 2026) -> DataFrame:
    """Per store name: selling months, trend slope and next month's forecast."""
    months = _store_months(mart, year)
    months = months.withColumn(
        "_x", F.row_number().over(Window.partitionBy("store_name").orderBy("month")).cast("double"))
    fit = months.groupBy("store_name").agg(
        F.regr_slope(F.col("revenue").cast("double"), "_x").alias("slope"),
        F.regr_intercept(F.col("revenue").cast("double"), "_x").alias("_icpt"),
        F.count(F.lit(1)).alias("months"))
    return fit.select("store_name", "months", "slope",
                      F.round(F.col("slope") * (F.col("months") + 1) + F.col("_icpt"), 0).alias("predicted_revenue"))


def category_quantity_trend(mart: Mart, year: int = 2026) -> DataFrame:
    """Per category name: least-squares trend of monthly units over calendar month numbers."""
    monthly = (_fact_in_year(mart, year).join(_categories(mart), "category_key")
               .groupBy("category_name", "month").agg(F.sum("quantity_sold").alias("_units")))
    return monthly.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope(F.col("_units").cast("double"), F.col("month").cast("double")).alias("slope"),
        F.regr_intercept(F.col("_units").cast("double"), F.col("month").cast("double")).alias("intercept"))


def cumulative_store_revenue(mart: Mart, year: int = 2026) -> DataFrame:
    """Monthly revenue per store name with its running total through the year."""
    months = _store_months(mart, year)
    running = F.sum("revenue").over(Window.partitionBy("store_name").orderBy("month")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (months.select("store_name", "month", "month_name", F.col("revenue").alias("monthly_revenue"),
                          running.cast(D38_2).alias("cumulative_revenue"))
            .orderBy("store_name", "month"))


def monthly_store_category(mart: Mart, year: int = 2026) -> DataFrame:
    """Monthly sales per store name and category name for one year (the stored summary's query)."""
    rows = (_fact_in_year(mart, year).join(_stores(mart), "store_key").join(_categories(mart), "category_key"))
    return (rows.groupBy("store_name", "category_name", "year", "month_name")
            .agg(money_sum(F.col("total_amount")).alias("total_revenue"),
                 F.sum("quantity_sold").cast("long").alias("total_items"),
                 # One fact row per sales key: a row count is the distinct key count.
                 F.count(F.lit(1)).alias("transaction_count"))
            .select("store_name", "category_name", F.col("year").cast("int"), "month_name", "total_revenue",
                    "total_items", "transaction_count"))


# Jobs.

def _mart(spark: SparkSession, tables_dir: str) -> Mart:
    return report_mart(spark, tables_dir)


def monthly_category_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_category_sales(_mart(spark, tables_dir))


def top_products_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_month(_mart(spark, tables_dir))


def month_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_transactions(_mart(spark, tables_dir))


def store_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_growth(_mart(spark, tables_dir))


def category_average_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_average_price(_mart(spark, tables_dir))


def weekday_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_sales(_mart(spark, tables_dir))


def price_vs_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_vs_volume(_mart(spark, tables_dir))


def basket_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_pairs(_mart(spark, tables_dir))


def revenue_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_forecast(_mart(spark, tables_dir))


def store_revenue_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_revenue_forecast(_mart(spark, tables_dir))


def category_quantity_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_quantity_trend(_mart(spark, tables_dir))


def cumulative_store_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_store_revenue(_mart(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the mart prelude of ``martforge.plans.mart``.
# Ratios are rounded half away from zero with integer arithmetic on cents.


MONTHLY_CATEGORY_SALES_SQL = MART_SQL + """
select c.category_name, t.year, t.month, any_value(t.month_name), sum(f.total_amount), sum(f.quantity_sold)
from fact_sales f join dim_time t using (time_key) join dim_category c using (category_key)
group by c.category_name, t.year, t.month
"""

TOP_PRODUCTS_MONTH_SQL = MART_SQL + """
select p.product_name, s.store_name, sum(f.quantity_sold) as total_sold, sum(f.total_amount) as total_revenue
from fact_sales f join dim_time t using (time_key) join dim_product p using (product_key)
join dim_store s using (store_key)
where t.year = 2026 and t.month = 8
group by p.product_name, s.store_name
order by total_sold desc, total_revenue desc, p.product_name, s.store_name limit 10
"""

MONTH_TRANSACTIONS_SQL = MART_SQL + """
select t.month_name, count(distinct f.transaction_id), sum(f.total_amount)
from fact_sales f join dim_time t using (time_key) where t.year = 2026 and t.month = 8 group by t.month_name
"""

STORE_GROWTH_SQL = MART_SQL + """
, m as (
  select s.store_name, t.month, sum(f.total_amount) as revenue
  from fact_sales f join dim_time t using (time_key) join dim_store s using (store_key)
  where t.year = 2026 group by s.store_name, t.month
), g as (
  select *, lag(revenue) over (partition by store_name order by month) as prev from m
), r as (
  select *, cast((revenue - prev) * 100 as hugeint) * 10000 as x, cast(prev * 100 as hugeint) as d from g
)
select store_name, 2026, month, revenue, prev,
       case when d is null or d = 0 then null
            else cast(sign(x) * sign(d) * ((2 * abs(x) + abs(d)) // (2 * abs(d))) as decimal(38, 0)) / 100 end
from r
"""

CATEGORY_AVERAGE_PRICE_SQL = MART_SQL + """
, a as (
  select c.category_name, cast(sum(f.unit_price) * 100 as hugeint) as x, count(*) as n
  from fact_sales f join dim_category c using (category_key) group by c.category_name
), r as (select category_name, sign(x) * ((2 * abs(x) + 100 * n) // (200 * n)) as v from a)
select category_name, v, v from r
"""

WEEKDAY_SALES_SQL = MART_SQL + """
, a as (
  select t.day_of_week, any_value(t.day_name) as day_name, count(*) as n, sum(f.total_amount) as total
  from fact_sales f join dim_time t using (time_key) group by t.day_of_week
)
select day_of_week, day_name, n, total,
       sign(cast(total * 100 as hugeint)) * ((2 * abs(cast(total * 100 as hugeint)) + 100 * n) // (200 * n))
from a
"""

PRICE_VS_VOLUME_SQL = MART_SQL + """
select p.product_name, p.price, sum(f.quantity_sold), count(*)
from fact_sales f join dim_product p using (product_key) group by p.product_name, p.price
"""

BASKET_PAIRS_SQL = MART_SQL + """
select pa.product_name as product_a, pb.product_name as product_b, count(*) as co_occurrence
from fact_sales a join fact_sales b on a.basket_id = b.basket_id and a.product_key < b.product_key
join dim_product pa on pa.product_key = a.product_key join dim_product pb on pb.product_key = b.product_key
group by pa.product_name, pb.product_name
order by co_occurrence desc, product_a, product_b limit 10
"""

REVENUE_FORECAST_SQL = MART_SQL + """
, m as (
  select t.month, cast(sum(f.total_amount) as double) as revenue
  from fact_sales f join dim_time t using (time_key) where t.year = 2026 group by t.month
), n as (select revenue, row_number() over (order by month) as x from m)
select 'پیش‌بینی فروش ماه آینده', round(regr_slope(revenue, x) * (count(*) + 1) + regr_intercept(revenue, x), 0)
from n having count(*) > 0
"""

STORE_REVENUE_FORECAST_SQL = MART_SQL + """
, m as (
  select s.store_name, t.month, cast(sum(f.total_amount) as double) as revenue
  from fact_sales f join dim_time t using (time_key) join dim_store s using (store_key)
  where t.year = 2026 group by s.store_name, t.month
), n as (select *, row_number() over (partition by store_name order by month) as x from m)
select store_name, count(*), regr_slope(revenue, x),
       round(regr_slope(revenue, x) * (count(*) + 1) + regr_intercept(revenue, x), 0)
from n group by store_name
"""

CATEGORY_QUANTITY_TREND_SQL = MART_SQL + """
, m as (
  select c.category_name, t.month, cast(sum(f.quantity_sold) as double) as units
  from fact_sales f join dim_time t using (time_key) join dim_category c using (category_key)
  where t.year = 2026 group by c.category_name, t.month
)
select category_name, count(*), regr_slope(units, month), regr_intercept(units, month) from m group by category_name
"""

CUMULATIVE_STORE_REVENUE_SQL = MART_SQL + """
, m as (
  select s.store_name, t.month, any_value(t.month_name) as month_name, sum(f.total_amount) as revenue
  from fact_sales f join dim_time t using (time_key) join dim_store s using (store_key)
  where t.year = 2026 group by s.store_name, t.month
)
select store_name, month, month_name, revenue,
       sum(revenue) over (partition by store_name order by month rows between unbounded preceding and current row)
from m
"""

