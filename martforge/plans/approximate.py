"""Approximate reports: distinct buyers, price quantiles and the most sold products.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), quantiles use Spark's
Greenwald-Khanna ``percentile_approx``, and the top products use bounded per-task
Misra-Gries summaries (``operators.sketches``). Each keeps a fixed amount of state per
group or task, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.calendar import month_start
from martforge.operators.sketches import heavy_hitters
from martforge.sources.tables import Catalog, active_products, distinct_sales, read_table

# Binary logarithm of the distinct-count sketch's registers: a standard error of 0.8%.
SKETCH_SIZE = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Counters per task for the top-products summary: error at most N / 2001 lines.
TOP_CAPACITY = 2000
# Partner slices per product when ranking co-purchase partners.
PARTNER_SLICES = 64


def approx_distinct_buyers(stores: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Per (store id, sale month): exact line count and estimated distinct customers.

    Every group, small or large, is estimated by one HyperLogLog sketch.
    """
    # Copies are identical, so dropping guest lines before deduplication is exact.
    lines = (distinct_sales(sales.filter(F.col("customer_id").isNotNull()))
             .join(products.select(F.col("id").alias("product_id"), "store_id"), "product_id")
             .join(stores.select(F.col("id").alias("store_id")), "store_id")
             .select("store_id", month_start(F.col("sale_date")).alias("sale_month"), "customer_id"))
    keys = ["store_id", "sale_month"]
    buyers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)))
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), buyers.cast("double").alias("approx_buyers"))


def approx_price_quantiles(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: active product count and estimated median and 90th percentile price."""
    rows = active_products(products).join(
        categories.select(F.col("id").alias("category_id")), "category_id")
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"), q.alias("_q"))
            .select("category_id", "products", F.col("_q")[0].cast(T.DecimalType(15, 2)).alias("p50"),
                    F.col("_q")[1].cast(T.DecimalType(15, 2)).alias("p90")))


def approx_top_products(sales: DataFrame, k: int = 20, capacity: int = TOP_CAPACITY) -> DataFrame:
    """The ``k`` products with the most distinct sale lines, by bounded summaries."""
    counts = heavy_hitters(distinct_sales(sales), "product_id", capacity)
    return (counts.select(F.col("item").alias("product_id"), F.col("count").alias("est_lines"))
            .orderBy(F.col("est_lines").desc(), "product_id").limit(k))


def bought_together_per_product(products: DataFrame, sales: DataFrame, partners: int = 3) -> DataFrame:
    """For each product, the ``partners`` products sharing the most baskets with it.

    Baskets are reduced to distinct (basket, product) pairs first; each unordered product
    pair of a basket is formed once and counted for both of its products.
    """
    known = products.select(F.col("id").alias("product_id"))
    held = (distinct_sales(sales).join(known, "product_id", "left_semi")
            .select("basket_id", "product_id").distinct())
    other = held.select(F.col("basket_id").alias("_basket"), F.col("product_id").alias("_other"))
    pairs = (held.join(other, (F.col("basket_id") == F.col("_basket")) & (F.col("product_id") < F.col("_other")))
             .groupBy("product_id", "_other").agg(F.count(F.lit(1)).alias("together")))
    both_ways = pairs.select("product_id", F.col("_other").alias("partner_id"), "together").unionByName(
        pairs.select(F.col("_other").alias("product_id"), F.col("product_id").alias("partner_id"), "together"))
    # Exact top partners in two stages: the best few within each (product, partner slice),
    # then the best few among those survivors, so a product bought with almost everything
    # is ranked in many tasks rather than one.
    order = [F.col("together").desc(), "partner_id"]
    sliced = both_ways.withColumn("_slice", F.pmod(F.xxhash64("partner_id"), F.lit(PARTNER_SLICES)))
    survivors = sliced.withColumn("_rank", F.row_number().over(
        Window.partitionBy("product_id", "_slice").orderBy(*order))).filter(F.col("_rank") <= partners)
    ranked = survivors.withColumn("partner_rank", F.row_number().over(
        Window.partitionBy("product_id").orderBy(*order)))
    return ranked.filter(F.col("partner_rank") <= partners).select(
        "product_id", "partner_id", "together", F.col("partner_rank").cast("int"))


def approx_distinct_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return approx_distinct_buyers(c.stores, c.products, c.sales)


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return approx_price_quantiles(c.categories, c.products)


def approx_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_products(read_table(spark, tables_dir, "sales_transactions"))


def bought_together_per_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return bought_together_per_product(c.products, c.sales)


BOUGHT_TOGETHER_PER_PRODUCT_SQL = """
with held as (
  select distinct basket_id, product_id from sales_transactions where product_id in (select id from products)
), pairs as (
  select a.product_id, b.product_id as partner_id, count(*) as together
  from held a join held b on a.basket_id = b.basket_id and a.product_id <> b.product_id
  group by a.product_id, b.product_id
)
select product_id, partner_id, together, rn from (
  select *, row_number() over (partition by product_id order by together desc, partner_id) as rn from pairs)
where rn <= 3
"""
