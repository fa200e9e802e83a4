"""The product dimension with every past version of a product, and sales as they were sold.

A product's source row is its first version; each later revision that changes a tracked
attribute opens the next one. Versions of a product follow each other without gaps, so a sale
belongs to exactly one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.sequence import as_of, neighbours, number_rows
from martforge.plans.mart import written_once
from martforge.session import new_work_dir
from martforge.sources.storage import write_table
from martforge.sources.tables import distinct_sales, read_table

TRACKED = ("name", "store_id", "category_id", "price", "status")
#: Stands for the open beginning of a first version where times are compared.
ALWAYS = dt.datetime(1, 1, 1)
_ORDER = [("product_id", True), ("_since", True), ("_place", True)]


def product_history(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per version of each product, numbered from 1 in time order.

    Of revisions with the same time only that with the highest id counts, and one that leaves
    all tracked attributes as they are (two nulls are equal) opens no version. Revisions of
    unknown products are ignored. The first version has no ``valid_from``, the last no ``valid_to``.
    """
    first = products.select(F.col("id").alias("product_id"), F.lit(None).cast("long").alias("revision_id"),
                            F.lit(None).cast("timestamp_ntz").alias("valid_from"), *TRACKED, F.lit(0).alias("_place"))
    latest = F.max_by(F.struct("revision_id", *TRACKED), "revision_id").alias("_latest")
    later = (revisions.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
             .groupBy("product_id", F.col("changed_at").alias("valid_from")).agg(latest)
             .select("product_id", "_latest.revision_id", "valid_from", *[f"_latest.{c}" for c in TRACKED], F.lit(1).alias("_place")))
    rows = written_once(first.unionByName(later).withColumn("_since", F.coalesce("valid_from", F.lit(ALWAYS).cast("timestamp_ntz"))))

    # One order over all products, so that a product with very many revisions is cut into ranges too.
    now = rows.withColumn("_now", F.struct("product_id", *TRACKED))
    opened = neighbours(now, "_now", _ORDER, [], "_previous", "_next").where(~F.col("_now").eqNullSafe(F.col("_previous")))
    opened = written_once(opened.drop("_now", "_previous", "_next"))
    numbered = number_rows(opened, "version", _ORDER[1:], ["product_id"])
    ends = neighbours(numbered.withColumn("_now", F.struct("product_id", "valid_from")), "_now", _ORDER, [], "_previous", "_next",
                      bounds_from=opened)
    follows = F.coalesce(F.col("_next.product_id") == F.col("product_id"), F.lit(False))
    return ends.select("product_id", F.col("version").cast("int"), "revision_id", F.col("name").alias("product_name"), "store_id",
                       "category_id", "price", "status", "valid_from", F.when(follows, F.col("_next.valid_from")).alias("valid_to"),
                       (~follows).alias("is_current"))


def sales_as_sold(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Every sale of a known product with the store, category and list price of its day.

    The version is the one valid when the day of sale begins.
    """
    lines = distinct_sales(sales).select(F.col("id").alias("transaction_id"), "product_id", "sale_date",
                                         F.col("sale_date").cast("timestamp_ntz").alias("_day"))
    versions = history.select("product_id", "version", "store_id", "category_id", F.col("price").alias("list_price"),
                              F.coalesce("valid_from", F.lit(ALWAYS).cast("timestamp_ntz")).alias("_since"))
    return as_of(lines, versions, "product_id", "_day", "_since").select(
        "transaction_id", "product_id", "sale_date", "version", "store_id", "category_id", "list_price")


# Jobs.

def load_product_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the product history table and return it as stored."""
    out = f"{new_work_dir(spark, 'history')}/dim_product_history"
    write_table(product_history(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "product_revisions")), out)
    return spark.read.parquet(out)


def sales_as_sold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_as_sold(read_table(spark, tables_dir, "sales_transactions"), load_product_history_job(spark, tables_dir))


LOAD_PRODUCT_HISTORY_SQL = """
with changes as (
  select id as product_id, null as revision_id, null as valid_from, name, store_id, category_id, price, status from products
  union all
  select product_id, revision_id, changed_at, name, store_id, category_id, price, status
  from product_revisions where product_id in (select id from products)
  qualify row_number() over (partition by product_id, changed_at order by revision_id desc) = 1
), opened as (
  select * from changes
  qualify revision_id is null or (name, store_id, category_id, price, status) is distinct from
          lag((name, store_id, category_id, price, status)) over (partition by product_id order by valid_from nulls first)
)
select product_id, row_number() over w as version, revision_id, name, store_id, category_id, price, status,
       valid_from, lead(valid_from) over w as valid_to, lead(1) over w is null as is_current
from opened window w as (partition by product_id order by valid_from nulls first)
"""

SALES_AS_SOLD_SQL = f"""
with history as ({LOAD_PRODUCT_HISTORY_SQL}),
lines as (select distinct id, product_id, sale_date from sales_transactions)
select l.id, l.product_id, l.sale_date, h.version, h.store_id, h.category_id, h.price
from lines l join history h on h.product_id = l.product_id
 and (h.valid_from is null or h.valid_from <= l.sale_date) and (h.valid_to is null or h.valid_to > l.sale_date)
"""
