"""Product revisions: applying the latest revision to the product dimension, and the
price history of each product."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.sequence import neighbours
from martforge.plans.mart import load_dim_product
from martforge.session import new_work_dir
from martforge.sources.schemas import DIM_PRODUCT
from martforge.sources.storage import VersionedTables
from martforge.sources.tables import Catalog, read_table

REVISED = ("product_name", "price", "status", "store_id", "store_name", "category_id", "category_name")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The latest revision of each product (latest changed_at, then highest revision_id)."""
    latest = F.max_by(F.struct("name", "price", "status", "store_id", "category_id"),
                      F.struct("changed_at", "revision_id"))
    return revisions.groupBy("product_id").agg(latest.alias("_r")).select(
        "product_id", F.col("_r.name").alias("product_name"), F.col("_r.price").alias("price"),
        F.col("_r.status").alias("status"), F.col("_r.store_id").alias("_store_ref"),
        F.col("_r.category_id").alias("_category_ref"))


def apply_product_revisions(dim_product: DataFrame, revisions: DataFrame, stores: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Overwrite revised attributes of existing products; keys and created_at never change.

    Store and category are resolved from the revision's ids (both null when none matches);
    revision nulls overwrite. Revisions of unknown products are ignored.
    """
    store_names = stores.select(F.col("id").alias("_sid"), F.col("name").alias("store_name"))
    cat_names = categories.select(F.col("id").alias("_cid"), F.col("name").alias("category_name"))
    latest = (latest_revisions(revisions)
              .join(store_names, F.col("_store_ref") == F.col("_sid"), "left")
              .join(cat_names, F.col("_category_ref") == F.col("_cid"), "left")
              .select(F.col("product_id").alias("_rev_product"), *[
                  F.col(c).alias(f"_rev_{c}") for c in ("product_name", "price", "status")],
                  F.col("_sid").alias("_rev_store_id"), F.col("store_name").alias("_rev_store_name"),
                  F.col("_cid").alias("_rev_category_id"), F.col("category_name").alias("_rev_category_name"),
                  F.lit(True).alias("_revised")))
    merged = dim_product.join(latest, F.col("product_id") == F.col("_rev_product"), "left")
    cols = [(F.when(F.col("_revised").isNotNull(), F.col(f"_rev_{f.name}")).otherwise(F.col(f.name))
             if f.name in REVISED else F.col(f.name)).cast(f.dataType).alias(f.name) for f in DIM_PRODUCT.fields]
    return merged.select(*cols)


def price_change_log(revisions: DataFrame) -> DataFrame:
    """Each revision with the previous revision's price and whether the price changed.

    A null and a value differ; two nulls are equal. The first revision has no previous
    price and never counts as a change.
    """
    rows = revisions.select("revision_id", "product_id", "changed_at", "price",
                            F.struct(F.col("price").alias("p")).alias("_wrapped"))
    out = neighbours(rows, "_wrapped", [("changed_at", True), ("revision_id", True)], ["product_id"],
                     "_prev", "_next")
    changed = F.col("_prev").isNotNull() & ~F.col("price").eqNullSafe(F.col("_prev.p"))
    return out.select("revision_id", "product_id", "changed_at", "price", F.col("_prev.p").alias("previous_price"),
                      changed.alias("price_changed"))


def apply_product_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish dim_product, then publish the revised dim_product as a new version."""
    c = Catalog.load(spark, tables_dir)
    tables = VersionedTables(spark, new_work_dir(spark, "dim_product"))
    first = uuid.uuid4().hex[:12]
    tables.write(first, "dim_product", lambda: load_dim_product(c.products, c.categories, c.stores))
    tables.publish(first)
    revised = apply_product_revisions(tables.read("dim_product", first), read_table(spark, tables_dir,
                                                                                     "product_revisions"),
                                      c.stores, c.categories)
    second = uuid.uuid4().hex[:12]
    tables.write(second, "dim_product", lambda: revised)
    tables.publish(second)
    return tables.read("dim_product")


def price_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_change_log(read_table(spark, tables_dir, "product_revisions"))


PRICE_CHANGE_LOG_SQL = """
select revision_id, product_id, changed_at, price, prev_price,
       coalesce(has_prev and price is distinct from prev_price, false)
from (select *, lag(price) over w as prev_price, lag(1) over w is not null as has_prev
      from product_revisions window w as (partition by product_id order by changed_at, revision_id))
"""

APPLY_PRODUCT_REVISIONS_SQL = """
with dim as (
  select row_number() over (order by p.id) as product_key, p.id as product_id, p.name as product_name,
         c.name as category_name, s.name as store_name, s.id as store_id, c.id as category_id, p.price, p.status,
         p.created_at
  from products p left join stores s on p.store_id = s.id left join categories c on p.category_id = c.id
), latest as (
  select * from (select *, row_number() over (partition by product_id order by changed_at desc, revision_id desc) rn
                 from product_revisions) where rn = 1
), rev as (
  select l.product_id, l.name, l.price, l.status, s.id as sid, s.name as sname, c.id as cid, c.name as cname
  from latest l left join stores s on l.store_id = s.id left join categories c on l.category_id = c.id
)
select d.product_key, d.product_id,
       case when r.product_id is null then d.product_name else r.name end,
       case when r.product_id is null then d.category_name else r.cname end,
       case when r.product_id is null then d.store_name else r.sname end,
       case when r.product_id is null then d.store_id else r.sid end,
       case when r.product_id is null then d.category_id else r.cid end,
       case when r.product_id is null then d.price else r.price end,
       case when r.product_id is null then d.status else r.status end,
       d.created_at
from dim d left join rev r on d.product_id = r.product_id
"""
