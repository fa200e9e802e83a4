"""Load times on mart rows, and what the latest load inserted or changed.

Copies of the mart that are kept elsewhere follow it by this extract instead of by full copies.
Running a load again with the same sources changes no time, so it gives them nothing to do.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.merge import stamp_changes
from martforge.plans.loads import DEFAULT_CUTOFF, append_sales, start_fact
from martforge.plans.mart import (MART_SQL, Mart, build_dim_time, classify_sales, fact_rows, key_fact, load_dim_category, load_dim_product,
                                  load_dim_store, product_lookup, written_once)
from martforge.plans.revisions import APPLY_PRODUCT_REVISIONS_SQL, apply_product_revisions
from martforge.session import new_work_dir
from martforge.sources.schemas import DIM_CATEGORY, DIM_PRODUCT, DIM_STORE
from martforge.sources.storage import VersionedTables, new_version
from martforge.sources.tables import Catalog, read_table

#: Natural key of each stamped table, and whether it also keeps the time of the last change.
STAMPED = {"dim_store": ("store_id", True), "dim_category": ("category_id", False), "dim_product": ("product_id", True)}
_SCHEMAS = {"dim_store": DIM_STORE, "dim_category": DIM_CATEGORY, "dim_product": DIM_PRODUCT}
LOADS = (dt.datetime(2027, 1, 1), dt.datetime(2027, 5, 1))


def load_dimensions(catalog: Catalog, root: str, load_time: dt.datetime, revisions: DataFrame | None = None) -> dict[str, DataFrame]:
    """Load the store, category and product dimensions under ``root`` and stamp their rows.

    Later loads update the stored dimensions; ``revisions`` are then applied to the products, which
    otherwise come from the catalogue. All three are published together.
    """
    tables = VersionedTables(catalog.stores.sparkSession, root)
    old = {n: tables.read(n) if tables.current() else None for n in STAMPED}
    plain = {n: None if df is None else df.select(*_SCHEMAS[n].fieldNames()) for n, df in old.items()}
    loaded = {"dim_store": load_dim_store(catalog.stores, plain["dim_store"]),
              "dim_category": load_dim_category(catalog.categories, plain["dim_category"])}
    if revisions is None or plain["dim_product"] is None:
        loaded["dim_product"] = load_dim_product(catalog.products, catalog.categories, catalog.stores, plain["dim_product"])
    if revisions is not None:
        loaded["dim_product"] = apply_product_revisions(loaded.get("dim_product", plain["dim_product"]), revisions, catalog.stores, catalog.categories)
    version = new_version()
    for name, rows in loaded.items():
        key, updates = STAMPED[name]
        tables.write(version, name, lambda: stamp_changes(rows, old[name], key, load_time, updates))
    tables.publish(version)
    return {n: tables.read(n, version) for n in STAMPED}


def changed_at(tables: dict[str, DataFrame], fact: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Rows of the stamped dimensions and the fact that the load at ``load_time`` inserted or changed."""
    time, none = F.lit(load_time).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")
    parts = []
    for name, rows, (key, updates) in [*((n, tables[n], STAMPED[n]) for n in STAMPED), ("fact_sales", fact, ("transaction_id", False))]:
        updated = F.col("etl_updated_at") if updates else none
        parts.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("natural_id"), "etl_created_at", updated.alias("etl_updated_at"))
                     .where((F.col("etl_created_at") == time) | (F.col("etl_updated_at") == time)))
    return reduce(DataFrame.unionByName, parts)


def mart_change_extract(catalog: Catalog, revisions: DataFrame, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                        loads: tuple[dt.datetime, dt.datetime] = LOADS) -> DataFrame:
    """Load the mart from sales recorded before ``cutoff``, load it again with the product revisions and
    the later sales, and return what the second load inserted or changed."""
    spark, fact_dir = catalog.sales.sparkSession, f"{root}/fact_sales"
    first, second = loads

    def mart(dims: dict[str, DataFrame], sales: DataFrame) -> Mart:
        days = build_dim_time(spark)
        lookup = product_lookup(dims["dim_product"], dims["dim_store"], dims["dim_category"])
        return Mart(days, dims["dim_store"], dims["dim_category"], dims["dim_product"],
                    lambda: key_fact(written_once(fact_rows(classify_sales(sales, lookup, days)))))

    before = catalog.sales.where(F.col("recorded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    # Sales keep the store and category that their products have in the catalogue.
    loaded = mart(load_dimensions(catalog, root, first), before)
    start_fact(loaded, fact_dir, first)
    changed = load_dimensions(catalog, root, second, revisions)
    append_sales(catalog.sales, loaded, fact_dir, cutoff, second)
    return changed_at(changed, spark.read.parquet(fact_dir), second)


def mart_change_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_change_extract(Catalog.load(spark, tables_dir), read_table(spark, tables_dir, "product_revisions"), new_work_dir(spark, "changes"))


MART_CHANGE_EXTRACT_SQL = MART_SQL + f""", revised as (
  select * from ({APPLY_PRODUCT_REVISIONS_SQL})
       as r(product_key, product_id, product_name, category_name, store_name, store_id, category_id, price, status, created_at)
)
select 'dim_product', product_id, timestamp '2027-01-01', timestamp '2027-05-01'
from (select * from revised except select * from dim_product)
union all
select 'fact_sales', transaction_id, timestamp '2027-05-01', null
from fact_sales where transaction_id in (select id from sales_transactions where recorded_at >= timestamp '2027-01-01')
"""
