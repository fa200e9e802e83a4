"""Articles that several stores sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.text import plain_name
from martforge.sources.tables import active_products, read_table


def cross_store_offers(products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per article that at least two stores offer, with its cheapest product.

    Active products whose names differ only in case, white space or zero-width non-joiners are one
    article. Offers are summed up per store first, so a name that is everywhere costs no large task.
    """
    offers = (active_products(products).join(stores.select(F.col("id").alias("store_id")), "store_id", "left_semi")
              .select(plain_name(F.col("name")).alias("article"), "store_id", "price", "id").where("article <> ''"))
    cheapest = F.min(F.struct("price", "id")).alias("cheapest")
    per_store = offers.groupBy("article", "store_id").agg(F.count("*").alias("offers"), cheapest, F.max("price").alias("highest_price"))
    return (per_store.groupBy("article").agg(F.count("*").alias("stores"), F.sum("offers").alias("offers"), F.min("cheapest").alias("cheapest"),
                                             F.max("highest_price").alias("highest_price")).where("stores >= 2")
            .select("article", "stores", "offers", F.col("cheapest.price").alias("lowest_price"), "highest_price",
                    F.col("cheapest.id").alias("cheapest_product_id")))


def cross_store_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_store_offers(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "stores"))


CROSS_STORE_OFFERS_SQL = r"""
with offers as (
  select lower(trim(regexp_replace(replace(name, chr(8204), ''), '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) as article, *
  from products where status = 'active' and store_id in (select id from stores)
)
select article, count(distinct store_id), count(*), min(price), max(price), arg_min(id, (price, id))
from offers where article <> '' group by article having count(distinct store_id) >= 2
"""
