"""What products lost while they were out of stock, and how much of each to order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.plans.recommendations import known_before
from martforge.sources.tables import active_products, distinct_sales, read_table

FIRST_DAY, LAST_DAY = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
MONTH = dt.date(2026, 12, 1)


def _sold(sales: DataFrame) -> DataFrame:
    return distinct_sales(sales).where("quantity_sold > 0")


def stockout_losses(inventory: DataFrame, sales: DataFrame, products: DataFrame, first: dt.date = FIRST_DAY,
                    last: dt.date = LAST_DAY) -> DataFrame:
    """Units and revenue that products with empty days lost on these, at the pace of their other days.

    A day has the stock known when it begins; days before a product's first stock record count
    neither as empty nor as filled. Stock and sales are brought down to one row per product and day
    first, so what meets in one task is bounded by the days of the period.
    """
    known_at = F.date_add(F.to_date("last_updated"), (F.col("last_updated") > F.date_trunc("day", "last_updated")).cast("int"))
    day = F.greatest(known_at, F.lit(first)).alias("day")
    stock = (inventory.groupBy("product_id", day).agg(F.max_by("quantity", F.struct("last_updated", "id")).alias("stock"))
             .where(F.col("day") <= F.lit(last)))
    units = (_sold(sales).where(F.col("sale_date").between(F.lit(first), F.lit(last)))
             .groupBy("product_id", F.col("sale_date").alias("day")).agg(F.sum("quantity_sold").alias("units")))
    days = (stock.unionByName(units, allowMissingColumns=True)
            .groupBy("product_id", "day").agg(F.max("stock").alias("stock"), F.max("units").alias("units")))
    order = Window.partitionBy("product_id").orderBy("day")
    until = F.coalesce(F.lead("day").over(order), F.date_add(F.lit(last), 1))
    spans = (days.withColumn("length", F.date_diff(until, "day").cast("long"))
             .withColumn("stock", F.last("stock", ignorenulls=True).over(order)))

    def total(value: str, kept: str):
        return F.coalesce(F.sum(F.when(F.expr(kept), F.col(value))), F.lit(0)).cast("long")

    found = spans.groupBy("product_id").agg(total("length", "stock <= 0").alias("days_out"), total("length", "stock > 0").alias("days_in"),
                                            total("units", "stock > 0").alias("units_in")).where("days_out > 0")
    lost = F.col("units_in") / F.nullif("days_in", F.lit(0)) * F.col("days_out")
    return (found.join(products.select(F.col("id").alias("product_id"), "price"), "product_id").withColumn("lost_units", lost.cast("double"))
            .select("product_id", "days_out", "days_in", "units_in", "lost_units",
                    (F.col("lost_units") * F.col("price").cast("double")).alias("lost_revenue")))


def expected_demand(sales: DataFrame, month: dt.date = MONTH) -> DataFrame:
    """Units that each product sold before ``month`` is expected to sell in it: (product_id, expected_units).

    All products together are expected to sell what they sold in that month a year ago, times the
    growth of the eleven months since over the eleven months before; each has its share of the
    history. Where the history is too short for that, the month is expected to be an average one.
    """
    age = F.months_between(F.lit(month), F.trunc("sale_date", "month")).cast("int")
    history = _sold(known_before(sales, month)).groupBy("product_id", age.alias("age")).agg(F.sum("quantity_sold").alias("units"))

    def units(low: int, high: int):
        return F.nullif(F.sum(F.when(F.col("age").between(low, high), F.col("units"))).cast("double"), F.lit(0.0))

    whole = history.agg(F.sum("units").alias("everything"), F.count_distinct("age").alias("months"),
                        (units(12, 12) * units(1, 11) / units(13, 23)).alias("seasonal")).first()
    if not whole.everything:
        return history.select("product_id", F.lit(0.0).alias("expected_units"))
    wanted = whole.seasonal or whole.everything / whole.months
    return history.groupBy("product_id").agg((F.sum("units") * F.lit(wanted / whole.everything)).alias("expected_units"))


def restocking_plan(sales: DataFrame, products: DataFrame, inventory: DataFrame, month: dt.date = MONTH) -> DataFrame:
    """Expected units of every active product in ``month``, its stock before, what to order, and what it sold."""
    begins = F.lit(month).cast("timestamp_ntz")
    stock = (inventory.where(F.col("last_updated") < begins).groupBy("product_id")
             .agg(F.greatest(F.max_by("quantity", F.struct("last_updated", "id")), F.lit(0)).cast("long").alias("stock")))
    sold = (_sold(sales).where((F.col("sale_date") >= F.lit(month)) & (F.col("sale_date") < F.add_months(F.lit(month), 1)))
            .groupBy("product_id").agg(F.sum("quantity_sold").alias("sold_units")))
    rows = active_products(products).select(F.col("id").alias("product_id"))
    for part in (expected_demand(sales, month), stock, sold):
        rows = rows.join(part, "product_id", "left")
    rows = rows.fillna(0, ["expected_units", "stock", "sold_units"])
    order = F.greatest(F.ceil(F.col("expected_units") - F.col("stock")), F.lit(0)).cast("long")
    return rows.select("product_id", "expected_units", "stock", order.alias("order_units"), "sold_units")


def stockout_losses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stockout_losses(*(read_table(spark, tables_dir, t) for t in ("inventory", "sales_transactions", "products")))


def restocking_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restocking_plan(*(read_table(spark, tables_dir, t) for t in ("sales_transactions", "products", "inventory")))


STOCKOUT_LOSSES_SQL = """
with days as (
  select unnest(generate_series(timestamp '2026-01-01', timestamp '2026-12-31', interval 1 day)) as day
), records as (
  select product_id, last_updated, arg_max(quantity, id) as quantity from inventory group by all
), stock as (
  select d.product_id, d.day, r.quantity
  from (select id as product_id, day from products, days) d
  asof join records r on d.product_id = r.product_id and d.day >= r.last_updated
), sold as (
  select product_id, sale_date, sum(quantity_sold) as units
  from (select distinct * from sales_transactions) where quantity_sold > 0 group by all
), found as (
  select s.product_id, count(*) filter (quantity <= 0) as days_out, count(*) filter (quantity > 0) as days_in,
         coalesce(sum(units) filter (quantity > 0), 0) as units_in
  from stock s left join sold on s.product_id = sold.product_id and s.day = sold.sale_date group by s.product_id
)
select f.*, units_in / nullif(days_in, 0) * days_out, units_in / nullif(days_in, 0) * days_out * price
from found f join products p on p.id = f.product_id where days_out > 0
"""

RESTOCKING_PLAN_SQL = """
with sold as (
  select *, datediff('month', sale_date, date '2026-12-01') as age from (select distinct * from sales_transactions) where quantity_sold > 0
), history as (select * from sold where sale_date < '2026-12-01' and recorded_at < '2026-12-01'
), whole as (
  select sum(quantity_sold) as everything, sum(quantity_sold) filter (age = 12) * cast(sum(quantity_sold) filter (age < 12) as double)
         / sum(quantity_sold) filter (age > 12) as wanted
  from history
)
select p.id, coalesce(any_value(h.units), 0) * wanted / everything as expected,
       greatest(coalesce(arg_max(i.quantity, (i.last_updated, i.id)), 0), 0) as stock, greatest(ceil(expected - stock), 0),
       coalesce(any_value(now.units), 0)
from products p cross join whole
left join (select product_id, sum(quantity_sold) as units from history group by all) h on h.product_id = p.id
left join (select product_id, sum(quantity_sold) as units from sold where age = 0 group by all) now on now.product_id = p.id
left join inventory i on i.product_id = p.id and i.last_updated < '2026-12-01'
where p.status = 'active' group by p.id, wanted, everything
"""
