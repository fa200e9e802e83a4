"""Scores of customers by how recently, how often and for how much they buy."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.numeric import line_amount, money_sum
from martforge.operators.sequence import running_total
from martforge.plans.customers import AS_OF
from martforge.plans.mart import written_once
from martforge.sources.tables import distinct_sales, read_table

SCORES = 5
RATED = {"recency_score": "last_sale_date", "frequency_score": "baskets", "revenue_score": "revenue"}


def share_score(rows: DataFrame, column: str, scores: int = SCORES) -> Column:
    """Score from 1 to ``scores`` of each row by the share of ``rows`` with a lower value in ``column``.

    A value scores above ``s`` if at least ``s`` of ``scores`` equal parts of all rows lie below it. So
    the lowest such value for each ``s`` is all that has to be known; these are found from the counts
    of distinct values, and the rows are not sorted. Equal values score the same.
    """
    counts = written_once(rows.groupBy(column).agg(F.count("*").alias("_rows")))
    everything = counts.agg(F.sum("_rows")).first()[0] or 0
    below = F.col("_upto") - F.col("_rows")
    steps = running_total(counts, F.col("_rows"), "_upto", [(column, True)]).agg(*[
        F.min(F.when(below * scores >= step * everything, F.col(column))) for step in range(1, scores)]).first()
    return reduce(add, [(F.col(column) >= F.lit(step)).cast("int") for step in steps if step is not None], F.lit(1))


def customer_value_scores(sales: DataFrame, shoppers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Every customer who bought by ``as_of``: last day, baskets and revenue, each with a score."""
    lines = distinct_sales(sales).where((F.col("sale_date") <= F.lit(as_of)) & (F.col("quantity_sold") > 0) & F.col("customer_id").isNotNull())
    baskets = lines.groupBy("customer_id", "basket_id").agg(
        F.max("sale_date").alias("day"), F.sum(line_amount(F.col("quantity_sold"), F.col("unit_price_at_sale"))).alias("amount"))
    found = written_once(baskets.groupBy("customer_id").agg(
        F.max("day").alias("last_sale_date"), F.count("*").alias("baskets"), money_sum(F.col("amount")).alias("revenue"))
        .join(shoppers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
    return found.withColumns({name: share_score(found, column) for name, column in RATED.items()})


def customer_value_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_value_scores(read_table(spark, tables_dir, "sales_transactions"), read_table(spark, tables_dir, "shoppers"))


CUSTOMER_VALUE_SCORES_SQL = """
with found as (
  select customer_id, max(sale_date) as last_sale_date, count(distinct basket_id) as baskets, sum(quantity_sold * unit_price_at_sale) as revenue
  from (select distinct * from sales_transactions)
  where sale_date <= '2026-12-31' and quantity_sold > 0 and customer_id in (select id from shoppers) group by customer_id
)
select *, 1 + 5 * (rank() over (order by last_sale_date) - 1) // count(*) over (), 1 + 5 * (rank() over (order by baskets) - 1) // count(*) over (),
       1 + 5 * (rank() over (order by revenue) - 1) // count(*) over ()
from found
"""
