"""Customer dimension, its key on the sales fact, and recent multi-store buyer cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.calendar import month_start
from martforge.functions.numeric import line_amount, money_sum
from martforge.plans.mart import MART_SQL, Mart, build_mart, load_dim_customer, report_mart
from martforge.session import new_work_dir
from martforge.sources.storage import write_table
from martforge.sources.tables import Catalog, distinct_sales, read_table

AS_OF = dt.date(2026, 12, 31)
LOAD_TIME = dt.datetime(2027, 1, 1)


def add_customer_key(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The fact with a nullable ``customer_key`` (null for guests and unknown customers)."""
    keys = dim_customer.select(F.col("customer_id").alias("_cid"), "customer_key")
    return fact.join(keys, F.col("customer_id") == F.col("_cid"), "left").drop("_cid")


def _recent(fact_with_key: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    start = F.add_months(F.lit(as_of), -months)
    return fact_with_key.filter(F.col("customer_key").isNotNull() & (F.col("sale_date") > start)
                                & (F.col("sale_date") <= F.lit(as_of)))


def _customer_activity(recent: DataFrame) -> DataFrame:
    return recent.groupBy("customer_key", "customer_id").agg(
        F.count_distinct("basket_id").alias("baskets"), F.count_distinct("store_key").alias("stores"),
        F.count(F.lit(1)).alias("lines"), money_sum(F.col("total_amount")).alias("revenue"))


def multi_store_customers(fact_with_key: DataFrame, as_of: dt.date = AS_OF, months: int = 3) -> DataFrame:
    """Recent customers with at least two baskets from at least two stores."""
    return (_customer_activity(_recent(fact_with_key, as_of, months))
            .filter((F.col("baskets") >= 2) & (F.col("stores") >= 2))
            .select("customer_id", "baskets", "stores", "lines", "revenue"))


def repeat_customer_profile(fact_with_key: DataFrame, as_of: dt.date = AS_OF, months: int = 3) -> DataFrame:
    """Compare recent multi-store repeat customers with other recent buyers.

    'Expensive' means a unit price above the mean unit price of all recent lines; the
    comparison ``price * n > sum`` is exact.
    """
    recent = _recent(fact_with_key, as_of, months)
    activity = _customer_activity(recent)
    cohort = F.when((F.col("baskets") >= 2) & (F.col("stores") >= 2), F.lit("repeat_multi_store")) \
        .otherwise(F.lit("other"))
    cohorts = activity.select("customer_key", cohort.alias("cohort"))
    stats = recent.agg(F.sum("unit_price").cast(T.DecimalType(38, 2)).alias("_s"), F.count(F.lit(1)).alias("_n"))
    s, n = stats.first()
    expensive = F.col("unit_price").cast(T.DecimalType(38, 2)) * F.lit(n).cast(T.DecimalType(20, 0)) > F.lit(s)
    rows = recent.join(cohorts, "customer_key")
    return rows.groupBy("cohort").agg(
        F.count_distinct("customer_key").alias("customers"), F.count(F.lit(1)).alias("lines"),
        money_sum(F.col("total_amount")).alias("revenue"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
        (F.count(F.when(expensive, F.lit(1))) / F.count(F.lit(1))).cast("double").alias("expensive_share"))


def _fact_with_customer_key(spark: SparkSession, tables_dir: str) -> tuple[Mart, DataFrame]:
    mart = report_mart(spark, tables_dir)
    dim_customer = load_dim_customer(read_table(spark, tables_dir, "shoppers"), LOAD_TIME)
    return mart, add_customer_key(mart.fact_sales, dim_customer)


def customer_retention(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Buyers, baskets and revenue per month of registration and months since then.

    ``customers`` counts everybody registered in the month, buyers or not. Guests, unknown
    customers, those without a registration date and sales of months before registration drop.
    """
    amount = line_amount(F.col("quantity_sold"), F.col("unit_price_at_sale"))
    baskets = (distinct_sales(sales).groupBy("customer_id", "basket_id", month_start(F.col("sale_date")).alias("month"))
               .agg(F.sum(amount).alias("amount")))
    people = (shoppers.where("registration_date IS NOT NULL")
              .select(F.col("id").alias("customer_id"), month_start(F.col("registration_date")).alias("registration_month")))
    since = F.months_between("month", "registration_month").cast("int")
    seen = (baskets.join(people, "customer_id").withColumn("months_since", since).where("months_since >= 0")
            .groupBy("registration_month", "months_since")
            .agg(F.count_distinct("customer_id").alias("buyers"), F.count_distinct("basket_id").alias("baskets"),
                 money_sum(F.col("amount")).alias("revenue")))
    sizes = people.groupBy("registration_month").agg(F.count("*").alias("customers"))
    return seen.join(sizes, "registration_month").select("registration_month", "months_since", "customers", "buyers", "baskets", "revenue")


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, tables_dir, "sales_transactions"), read_table(spark, tables_dir, "shoppers"))


def add_customer_key_to_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact extended with ``customer_key`` and return its key columns."""
    mart, _ = build_mart(spark, Catalog.load(spark, tables_dir))
    dim_customer = load_dim_customer(read_table(spark, tables_dir, "shoppers"), LOAD_TIME)
    out = f"{new_work_dir(spark, 'fact')}/fact_sales"
    write_table(add_customer_key(mart.fact_sales, dim_customer), out)
    return spark.read.parquet(out).select("transaction_id", "customer_id", "customer_key")


def repeat_customer_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_customer_profile(_fact_with_customer_key(spark, tables_dir)[1])


def multi_store_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_store_customers(_fact_with_customer_key(spark, tables_dir)[1])



_RECENT_SQL = MART_SQL + """
, dim_customer as (select row_number() over (order by id) as customer_key, id as customer_id from shoppers)
, recent as (
  select f.*, c.customer_key from fact_sales f join dim_customer c on f.customer_id = c.customer_id
  where f.sale_date > date '2026-09-30' and f.sale_date <= date '2026-12-31'
), activity as (
  select customer_key, any_value(customer_id) as customer_id, count(distinct basket_id) as baskets,
         count(distinct store_key) as stores, count(*) as lines, sum(total_amount) as revenue
  from recent group by customer_key
)
"""

ADD_CUSTOMER_KEY_TO_FACT_SQL = MART_SQL + """
, dim_customer as (select row_number() over (order by id) as customer_key, id as customer_id from shoppers)
select f.transaction_id, f.customer_id, c.customer_key
from fact_sales f left join dim_customer c on f.customer_id = c.customer_id
"""

MULTI_STORE_CUSTOMERS_SQL = _RECENT_SQL + """
select customer_id, baskets, stores, lines, revenue from activity where baskets >= 2 and stores >= 2
"""

REPEAT_CUSTOMER_PROFILE_SQL = _RECENT_SQL + """
select case when a.baskets >= 2 and a.stores >= 2 then 'repeat_multi_store' else 'other' end as cohort,
       count(distinct r.customer_key), count(*), sum(r.total_amount), avg(cast(r.unit_price as double)),
       avg(case when r.unit_price * (select count(*) from recent) > (select sum(unit_price) from recent)
                then 1.0 else 0.0 end)
from recent r join activity a using (customer_key)
group by cohort
"""


def customer_segment_sales(fact_with_key: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales of known customers per age band and city: customers, baskets, lines, revenue
    and mean unit price. Null bands and cities form their own groups; the aggregation is
    partial per task first, so a heavily skewed city costs no single large task."""
    attrs = dim_customer.select("customer_key", "age_group", "city")
    rows = fact_with_key.filter(F.col("customer_key").isNotNull()).join(attrs, "customer_key")
    return rows.groupBy("age_group", "city").agg(
        F.count_distinct("customer_key").alias("customers"), F.count_distinct("basket_id").alias("baskets"),
        F.count(F.lit(1)).alias("lines"), money_sum(F.col("total_amount")).alias("revenue"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"))


def customer_segment_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim_customer = load_dim_customer(read_table(spark, tables_dir, "shoppers"), LOAD_TIME)
    mart = report_mart(spark, tables_dir)
    return customer_segment_sales(add_customer_key(mart.fact_sales, dim_customer), dim_customer)


CUSTOMER_SEGMENT_SALES_SQL = MART_SQL + """
select s.age_group, s.city, count(distinct s.id), count(distinct f.basket_id), count(*), sum(f.total_amount),
       avg(cast(f.unit_price as double))
from fact_sales f join shoppers s on f.customer_id = s.id
group by s.age_group, s.city
"""

CUSTOMER_RETENTION_SQL = """
with people as (
  select id, cast(date_trunc('month', registration_date) as date) as m from shoppers where registration_date is not null
), lines as (
  select m, datediff('month', m, sale_date) as since, t.*
  from (select distinct * from sales_transactions) t join people p on t.customer_id = p.id
)
select m, since, (select count(*) from people p where p.m = l.m), count(distinct customer_id), count(distinct basket_id),
       sum(quantity_sold * unit_price_at_sale)
from lines l where since >= 0 group by m, since
"""
