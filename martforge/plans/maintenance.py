"""Deleting stores with everything that depends on them.

Products reference stores, and inventory and sale lines reference products; a store
delete cascades along those references. Deleted keys are found with semi-joins and the
remaining rows with anti-joins, so no key list is gathered on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.session import new_work_dir
from martforge.sources.storage import write_table
from martforge.sources.tables import Catalog


def cascade_delete_store(spark: SparkSession, catalog: Catalog, store_ids: list[int], out_dir: str) -> DataFrame:
    """Write stores, products, inventory and sales without the stores and their dependants.

    Returns (table_name, rows_deleted). Every stored copy of a deleted sale line counts.
    """
    doomed_stores = catalog.stores.filter(F.col("id").isin(*store_ids))
    doomed_products = catalog.products.filter(F.col("store_id").isin(*store_ids))
    product_ids = doomed_products.select(F.col("id").alias("product_id"))
    plans = {
        "stores": (catalog.stores, doomed_stores, catalog.stores.filter(~F.coalesce(F.col("id").isin(*store_ids),
                                                                                   F.lit(False)))),
        "products": (catalog.products, doomed_products,
                     catalog.products.filter(~F.coalesce(F.col("store_id").isin(*store_ids), F.lit(False)))),
        "inventory": (catalog.inventory, catalog.inventory.join(product_ids, "product_id", "left_semi"),
                      catalog.inventory.join(product_ids, "product_id", "left_anti")),
        "sales_transactions": (catalog.sales, catalog.sales.join(product_ids, "product_id", "left_semi"),
                               catalog.sales.join(product_ids, "product_id", "left_anti")),
    }
    counts = []
    for name, (_, deleted, kept) in plans.items():
        write_table(kept, f"{out_dir}/{name}")
        counts.append(deleted.agg(F.count(F.lit(1)).alias("rows_deleted")).select(F.lit(name).alias("table_name"),
                                                                                  "rows_deleted"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def cascade_delete_store_job(spark: SparkSession, tables_dir: str, store_ids: list[int] | None = None) -> DataFrame:
    return cascade_delete_store(spark, Catalog.load(spark, tables_dir), [1] if store_ids is None else store_ids,
                                new_work_dir(spark, "cascade"))


CASCADE_DELETE_STORE_SQL = """
select 'stores', count(*) from stores where id in (1)
union all select 'products', count(*) from products where store_id in (1)
union all select 'inventory', count(*) from inventory where product_id in (select id from products where store_id in (1))
union all select 'sales_transactions', count(*) from sales_transactions
  where product_id in (select id from products where store_id in (1))
"""
