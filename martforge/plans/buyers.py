"""How likely each shopper is to buy in the coming month.

A logistic regression learns from the month before the forecast: what was known of a shopper
when that month began, and whether they bought in it. It is then asked with what is known now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.mart import written_once
from martforge.plans.recommendations import known_before
from martforge.sources.tables import read_table

MONTH = dt.date(2026, 12, 1)
#: Days before the forecast whose baskets are counted, besides all of them.
RECENT_DAYS = (30, 90, 365)
FEATURES = ["baskets", *[f"baskets_{d}" for d in RECENT_DAYS], "since_last", "since_first", "member"]


def _month_before(month: dt.date) -> dt.date:
    return (month - dt.timedelta(days=1)).replace(day=1)


def behaviour(sales: DataFrame, shoppers: DataFrame, day: dt.date) -> DataFrame:
    """What is known of every shopper when ``day`` begins: (customer_id, *FEATURES).

    Counts and ages enter as logarithms; a shopper without a sale has the age of the oldest
    possible one. Distinct baskets and dates don't change when a sale is delivered again.
    """
    age = F.date_diff(F.lit(day), "sale_date")
    baskets = (known_before(sales, day).where("customer_id IS NOT NULL").groupBy("customer_id", "basket_id")
               .agg(F.min(age).alias("age"), F.max(age).alias("first_age")))
    seen = baskets.groupBy("customer_id").agg(
        F.count("*").alias("baskets"), *[F.count_if(F.col("age") <= d).alias(f"baskets_{d}") for d in RECENT_DAYS],
        F.min("age").alias("since_last"), F.max("first_age").alias("since_first"))
    oldest = F.lit(10_000)
    member = F.greatest(F.date_diff(F.lit(day), "registration_date"), F.lit(0))
    people = shoppers.select(F.col("id").alias("customer_id"), F.coalesce(member, F.lit(0)).alias("member"))
    known = people.join(seen, "customer_id", "left")
    return known.select("customer_id", *[
        F.log1p(F.coalesce(c, oldest if c.startswith("since") else F.lit(0)).cast("double")).alias(c) for c in FEATURES])


def _buyers(sales: DataFrame, month: dt.date) -> DataFrame:
    """Customers named by a sale dated in the month that begins on ``month``."""
    day = F.col("sale_date")
    return sales.where((day >= F.lit(month)) & (day < F.add_months(F.lit(month), 1))).select("customer_id").distinct()


def _marked(people: DataFrame, buyers: DataFrame, name: str) -> DataFrame:
    marked = people.join(buyers.withColumn("_bought", F.lit(True)), "customer_id", "left")
    return marked.withColumn(name, F.coalesce("_bought", F.lit(False))).drop("_bought")


def predict_buyers(sales: DataFrame, shoppers: DataFrame, month: dt.date = MONTH) -> DataFrame:
    """Every shopper with a score from 0 to 1 for buying in ``month``, and whether they did.

    Only sales made and recorded before ``month`` bear on the scores.
    """
    before = _month_before(month)
    lesson = _marked(behaviour(sales, shoppers, before), _buyers(known_before(sales, month), before), "did")
    lesson = written_once(lesson.withColumn("label", F.col("did").cast("double")))
    asked = _marked(behaviour(sales, shoppers, month), _buyers(sales, month), "bought")
    if lesson.isEmpty():
        return asked.select("customer_id", F.lit(0.0).alias("score"), "bought")
    learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(lesson)
    chance = vector_to_array("probability")[1]
    return model.transform(asked).select("customer_id", chance.alias("score"), "bought")


def predict_next_month_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_buyers(read_table(spark, tables_dir, "sales_transactions"), read_table(spark, tables_dir, "shoppers"))
