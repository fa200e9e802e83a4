"""Products for each customer, by what they bought and what is popular.

A customer is taken to pick a category and then a product by its popularity in it. Their own
purchases per category count against the overall shares, which weigh as much as ``prior``
purchases. That weight is estimated from the history: it is small if customers keep to their
categories, and where they don't, popular products win whoever asks.

Only a category that a customer bought from can lift its products above their overall rank. So
the best products of those categories and the best overall, as many as a customer asks for
and already has, hold all that can be recommended, and no two purchases are ever paired.
These candidates and the purchases of a customer meet in one task, with about as many rows in
each task however many customers there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.joins import broadcast_if_small
from martforge.operators.sequence import number_rows
from martforge.plans.mart import written_once
from martforge.sources.tables import active_products, read_table

CUTOFF = dt.date(2026, 12, 1)
RECOMMENDED = 10
#: Weight of the overall shares where customers show no preference for categories.
NO_PREFERENCE = 1e9
#: Candidates and purchases that one task ranks.
TASK_ROWS = 500_000
#: The best products are sent to all tasks if they are no more than this.
BROADCAST_PRODUCTS = 500_000


def known_before(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Sale lines that were made and recorded before a day."""
    return sales.where((F.col("sale_date") < F.lit(cutoff)) & (F.col("recorded_at") < F.lit(cutoff).cast("timestamp_ntz")))


def purchases(sales: DataFrame, shoppers: DataFrame, products: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each product that a known customer bought before ``cutoff``, once, with its category."""
    return (known_before(sales, cutoff).select("customer_id", "product_id").distinct()
            .join(shoppers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
            .join(products.select(F.col("id").alias("product_id"), _category().alias("category"), "status"), "product_id"))


def _category() -> Column:
    """Category of a product as text; products without one share a group."""
    return F.coalesce(F.col("category_id").cast("string"), F.lit("none"))


def category_prior(bought: DataFrame) -> float:
    """How many purchases the overall category shares weigh in a customer's own.

    If shares vary between customers, two purchases of one customer fall into the same category
    more often than two of anybody; the weight is that at which a Dirichlet prior explains by how much.
    Every customer with two purchases counts once, so a very large one doesn't decide.
    """
    per_category = bought.groupBy("customer_id", "category").agg(F.count("*").cast("double").alias("n"))
    n = F.sum("n")
    same = per_category.groupBy("customer_id").agg((F.sum(F.col("n") * (F.col("n") - 1)) / F.nullif(n * (n - 1), F.lit(0.0))).alias("same"))
    shares = bought.groupBy("category").agg(F.count("*").cast("double").alias("n"))
    observed = same.agg(F.avg("same")).first()[0]
    expected = shares.agg(F.sum(F.col("n") * F.col("n")) / F.nullif(F.sum("n") * F.sum("n"), F.lit(0.0))).first()[0]
    if observed is None or observed <= expected:
        return NO_PREFERENCE
    return min((1 - observed) / (observed - expected), NO_PREFERENCE)


def recommend_products(sales: DataFrame, shoppers: DataFrame, products: DataFrame, cutoff: dt.date = CUTOFF,
                       count: int = RECOMMENDED) -> DataFrame:
    """The ``count`` likeliest active products that each customer with a purchase doesn't have yet.

    ``score`` estimates the chance that the customer's next purchase is the product.
    """
    bought = written_once(purchases(sales, shoppers, products, cutoff))
    prior = category_prior(bought)
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    offered = (active_products(products).select(F.col("id").alias("product_id"), _category().alias("category"))
               .join(buyers, "product_id", "left").select("product_id", "category", (F.coalesce("buyers", F.lit(0)) + 1).alias("weight")))
    best_first = [("weight", False), ("product_id", True)]
    ranked = written_once(number_rows(written_once(offered), "overall", best_first))
    ranked = written_once(number_rows(ranked, "within", best_first, ["category"]))
    total = ranked.agg(F.sum("weight")).first()[0] or 1
    shares = ranked.groupBy("category").agg((F.sum("weight") / F.lit(total)).alias("share"))

    # What a customer has takes up places, so as many more are looked at.
    has = F.count_if(F.col("status").eqNullSafe("active"))
    customers = bought.groupBy("customer_id").agg(has.alias("has"))
    tastes = bought.groupBy("customer_id", "category").agg(has.alias("has"))
    places = [df.agg(F.coalesce(F.sum(F.col("has") + count), F.lit(0)).alias("rows"), F.coalesce(F.max("has"), F.lit(0)).alias("most")).first()
              for df in (customers, tastes)]
    ranked = ranked.join(F.broadcast(shares), "category")
    upto = F.explode(F.sequence(F.lit(1).cast("long"), F.col("has") + count))

    def best(place: str, most: int) -> DataFrame:
        """The products that some customer's places reach."""
        return broadcast_if_small(ranked.where(F.col(place) <= most + count), max_rows=BROADCAST_PRODUCTS)

    columns = ["customer_id", "category", "product_id", "owned", "weight", "share"]
    offer = F.lit(0).alias("owned")
    overall = customers.select("customer_id", upto.alias("overall"), offer).join(best("overall", places[0].most), "overall").select(columns)
    within = (tastes.select("customer_id", "category", upto.alias("within"), offer)
              .join(best("within", places[1].most), ["category", "within"]).select(columns))
    have = bought.select("customer_id", "category", "product_id", F.lit(1).alias("owned"), F.lit(None).cast("long").alias("weight"),
                         F.lit(None).cast("double").alias("share"))
    tasks = 1 + (places[0].rows + places[1].rows + bought.count()) // TASK_ROWS
    together = (overall.unionByName(within).unionByName(have).repartition(tasks, "customer_id")
                .sortWithinPartitions("customer_id", "category", "product_id", F.desc("owned")))
    first = Window.partitionBy("customer_id", "category", "product_id").orderBy(F.desc("owned"))
    judged = (together.withColumn("place", F.row_number().over(first))
              .withColumn("in_category", F.sum("owned").over(Window.partitionBy("customer_id", "category")))
              .withColumn("in_all", F.sum("owned").over(Window.partitionBy("customer_id")))
              .where("place = 1 AND owned = 0"))
    own = F.col("in_category") / F.col("share")
    score = F.col("weight") / F.lit(total) * (own + F.lit(prior)) / (F.col("in_all") + F.lit(prior))
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return (judged.select("customer_id", "product_id", score.alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= count).select("customer_id", "rank", "product_id", "score"))


def recommend_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_products(*(read_table(spark, tables_dir, t) for t in ("sales_transactions", "shoppers", "products")))
