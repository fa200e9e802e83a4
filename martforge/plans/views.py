"""Stored summaries: build, verify the unique grain, publish atomically, refresh.

A stored summary is a Parquet table plus the DataFrame function that computes it. It
goes stale until refreshed. A full refresh recomputes it into a new version folder,
checks the grain on the written copy, and then switches the pointer, so readers see the
old or the new copy and never a mix. The monthly store summary can also be refreshed
incrementally: a new layer holds only the groups that newly recorded lines touch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.calendar import month_start
from martforge.functions.numeric import line_amount, money_sum
from martforge.plans.inventory import inventory_snapshot_latest
from martforge.plans.mart import MART_SQL, Mart, report_mart
from martforge.plans.sales import monthly_store_category
from martforge.session import new_work_dir
from martforge.sources.storage import VersionedTables, check_unique_grain, new_version, run_together
from martforge.sources.tables import Catalog, active_products, distinct_sales

D38_2 = T.DecimalType(38, 2)
SUMMARY_GRAIN = {
    "mv_store_category_inventory": ["store_id", "category_id"],
    "mv_monthly_sales": ["store_id", "sale_month"],
    "mv_monthly_store_category": ["store_name", "category_name", "year", "month_name"],
}
DEFAULT_CUTOFF = dt.datetime(2027, 1, 1)


def store_category_inventory(catalog: Catalog) -> DataFrame:
    """Active stock per (store id, category id): product count, units and value."""
    stock = catalog.inventory.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    rows = (active_products(catalog.products)
            .select(F.col("id").alias("product_id"), "store_id", "category_id", "price")
            .join(stock, "product_id")
            .join(catalog.stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name")), "store_id")
            .join(catalog.categories.select(F.col("id").alias("category_id"),
                                                        F.col("name").alias("category_name")), "category_id"))
    return rows.groupBy("store_id", "store_name", "category_id", "category_name").agg(
        F.count("product_id").alias("total_products"), F.sum("_units").cast("long").alias("total_stock"),
        money_sum(line_amount(F.col("_units"), F.col("price"))).alias("total_value"))


def resolved_sales(stores: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct sale lines with their product's store (lines without either drop)."""
    return (distinct_sales(sales)
            .join(products.select(F.col("id").alias("product_id"), "store_id"), "product_id")
            .join(stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name")), "store_id")
            .withColumn("sale_month", month_start(F.col("sale_date"))))


def _monthly_measures(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_transactions"), F.sum("quantity_sold").cast("long").alias("total_items_sold"),
        money_sum(line_amount(F.col("quantity_sold"), F.col("unit_price_at_sale"))).alias("total_revenue"))


def monthly_sales(stores: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Per (store id, month): transactions, units and revenue from the normalized tables."""
    lines = resolved_sales(stores, products, sales)
    return _monthly_measures(lines, ["store_id", "store_name", "sale_month"]).select(
        "store_id", "store_name", "sale_month", "total_transactions", "total_items_sold", "total_revenue")


def monthly_store_revenue(stores: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Monthly revenue per store name (namesakes merge) from the normalized tables."""
    lines = resolved_sales(stores, products, sales)
    return lines.groupBy(F.col("store_name").alias("name"), F.col("sale_month").alias("month")).agg(
        money_sum(line_amount(F.col("quantity_sold"), F.col("unit_price_at_sale"))).alias("revenue"))


def materialize(spark: SparkSession, name: str, df: DataFrame, root: str, version: str | None = None,
                sort_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a new version of summary ``name`` under ``root`` and publish it.

    The unique grain is verified on the written copy before the pointer moves, so a
    summary that breaks its grain is never published.
    """
    tables = VersionedTables(spark, f"{root}/{name}")
    version = version or uuid.uuid4().hex[:12]
    tables.write(version, name, lambda: df)
    stored = tables.read(name, version)
    check_unique_grain(stored, SUMMARY_GRAIN[name], name)
    tables.publish(version)
    return stored if not sort_by else stored.orderBy(*sort_by)


def read_summary(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    return VersionedTables(spark, f"{root}/{name}").read(name, version)


def summary_queries(catalog: Catalog, mart: Mart, year: int = 2026) -> dict[str, DataFrame]:
    return {
        "mv_store_category_inventory": store_category_inventory(catalog),
        "mv_monthly_sales": monthly_sales(catalog.stores, catalog.products, catalog.sales),
        "mv_monthly_store_category": monthly_store_category(mart, year),
    }


def refresh_stored_summaries(spark: SparkSession, catalog: Catalog, mart: Mart, root: str,
                             version: str | None = None) -> DataFrame:
    """Recompute the three summaries, replace each stored copy, return their row counts."""
    queries = summary_queries(catalog, mart)
    stored = run_together([lambda n=name, q=query: materialize(spark, n, q, root, version)
                           for name, query in queries.items()])
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
              for name, df in zip(queries, stored)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def store_lookup(summary: DataFrame, store_name: str) -> DataFrame:
    """One store's rows of the monthly store-category summary, by year then month name."""
    return summary.filter(F.col("store_name") == F.lit(store_name)).orderBy("year", "month_name", "category_name")


#: Begins the name of a layer that holds every group, so that readers need none before it.
WHOLE = "whole-"


def newest_groups(layers: VersionedTables, name: str) -> DataFrame:
    """A summary stored in layers: each group as the newest published layer that has it."""
    versions = layers.published()
    start = max(number for number, version in enumerate(versions) if version.startswith(WHOLE))
    rows = reduce(DataFrame.unionByName, [layers.read(name, version).withColumn("_layer", F.lit(number))
                                          for number, version in enumerate(versions[start:])])
    grain = SUMMARY_GRAIN[name]
    values = F.struct(*[c for c in rows.columns if c not in (*grain, "_layer")])
    return rows.groupBy(*grain).agg(F.max_by(values, "_layer").alias("_values")).select(*grain, "_values.*")


def _add_layer(layers: VersionedTables, name: str, rows: DataFrame, whole: bool = False) -> None:
    version = (WHOLE if whole else "") + new_version()
    layers.write(version, name, lambda: rows)
    layers.publish(version)


def store_monthly_sales(catalog: Catalog, root: str) -> None:
    """Store the monthly store summary of all sales of ``catalog`` under ``root``."""
    layers = VersionedTables(catalog.sales.sparkSession, root)
    _add_layer(layers, "mv_monthly_sales", monthly_sales(catalog.stores, catalog.products, catalog.sales), whole=True)


def refresh_monthly_sales(catalog: Catalog, root: str, since: dt.datetime) -> None:
    """Bring a stored monthly store summary up to date with lines recorded from ``since`` on.

    Only the (store, month) groups that these lines fall into are computed again, from the sales of
    their months, and stored as a new layer. Nothing stored is read or rewritten, and a layer
    counts once it is whole, so readers see the summary before or after the refresh.
    """
    late = catalog.sales.where(F.col("recorded_at") >= F.lit(since).cast("timestamp_ntz"))
    touched = (resolved_sales(catalog.stores, catalog.products, late)
               .select(F.col("store_id").alias("_store"), F.col("sale_month").alias("_month")).distinct())
    # One value per calendar month reaches the Spark driver, to narrow the sales scan.
    months = [row[0] for row in touched.select("_month").distinct().collect()]
    if not months:
        return
    day = F.col("sale_date")
    within = reduce(or_, [day.isNull() if month is None else (day >= F.lit(month)) & (day < F.add_months(F.lit(month), 1))
                          for month in months])
    lines = resolved_sales(catalog.stores, catalog.products, catalog.sales.filter(within)).join(
        touched, (F.col("store_id") == F.col("_store")) & F.col("sale_month").eqNullSafe(F.col("_month")), "left_semi")
    _add_layer(VersionedTables(catalog.sales.sparkSession, root), "mv_monthly_sales",
               _monthly_measures(lines, ["store_id", "store_name", "sale_month"]))


def merge_monthly_sales(spark: SparkSession, root: str) -> None:
    """Merge all layers of a stored monthly store summary into one, so that readers read one."""
    layers = VersionedTables(spark, root)
    _add_layer(layers, "mv_monthly_sales", newest_groups(layers, "mv_monthly_sales"), whole=True)


def read_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return newest_groups(VersionedTables(spark, root), "mv_monthly_sales").select(
        "store_id", "store_name", "sale_month", "total_transactions", "total_items_sold", "total_revenue")


def incremental_refresh_monthly_sales(spark: SparkSession, catalog: Catalog, root: str,
                                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the monthly store summary of lines recorded before ``cutoff``, then refresh it for later ones."""
    before = catalog.sales.where(F.col("recorded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    store_monthly_sales(catalog.replace(sales=before), root)
    refresh_monthly_sales(catalog, root, cutoff)
    return read_monthly_sales(spark, root)


# Jobs.

def _summaries_dir(spark: SparkSession) -> str:
    return new_work_dir(spark, "summaries")


def mv_store_category_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return materialize(spark, "mv_store_category_inventory", store_category_inventory(c), _summaries_dir(spark),
                       sort_by=[F.col("total_value").desc(), "store_id", "category_id"])


def mv_monthly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return materialize(spark, "mv_monthly_sales", monthly_sales(c.stores, c.products, c.sales),
                       _summaries_dir(spark), sort_by=["store_name", "sale_month", "store_id"])


def mv_monthly_store_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(spark, "mv_monthly_store_category", monthly_store_category(report_mart(spark, tables_dir)),
                       _summaries_dir(spark))


def mv_store_lookup_job(spark: SparkSession, tables_dir: str, store_name: str | None = None) -> DataFrame:
    """Store the monthly store-category summary, then read one store's rows from it.

    Without a name, the first store (lowest id) is looked up.
    """
    root = _summaries_dir(spark)
    stored = materialize(spark, "mv_monthly_store_category", monthly_store_category(report_mart(spark, tables_dir)),
                         root)
    if store_name is None:
        c = Catalog.load(spark, tables_dir)
        store_name = c.stores.orderBy("id").select("name").first()[0]
    return store_lookup(read_summary(spark, root, "mv_monthly_store_category"), store_name)


def refresh_stored_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return refresh_stored_summaries(spark, c, report_mart(spark, tables_dir), _summaries_dir(spark))


def incremental_refresh_monthly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{_summaries_dir(spark)}/mv_monthly_sales"
    return incremental_refresh_monthly_sales(spark, Catalog.load(spark, tables_dir), path)


def monthly_store_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return monthly_store_revenue(c.stores, c.products, c.sales)



MV_MONTHLY_STORE_CATEGORY_SQL = MART_SQL + """
select s.store_name, c.category_name, t.year, t.month_name, sum(f.total_amount), sum(f.quantity_sold),
       count(distinct f.sales_key)
from fact_sales f join dim_time t using (time_key) join dim_store s using (store_key)
join dim_category c using (category_key)
where t.year = 2026
group by s.store_name, c.category_name, t.year, t.month_name
"""

MV_STORE_LOOKUP_SQL = MART_SQL + """
select s.store_name, c.category_name, t.year, t.month_name, sum(f.total_amount), sum(f.quantity_sold),
       count(distinct f.sales_key)
from fact_sales f join dim_time t using (time_key) join dim_store s using (store_key)
join dim_category c using (category_key)
where t.year = 2026 and s.store_name = (select name from stores order by id limit 1)
group by s.store_name, c.category_name, t.year, t.month_name
"""


MV_STORE_CATEGORY_INVENTORY_SQL = """
select s.id, s.name, c.id, c.name, count(distinct p.id), sum(i.quantity), sum(p.price * i.quantity)
from products p join stores s on p.store_id = s.id join categories c on p.category_id = c.id
join inventory i on i.product_id = p.id
where p.status = 'active'
group by s.id, s.name, c.id, c.name
"""

MV_MONTHLY_SALES_SQL = """
select s.id, s.name, cast(date_trunc('month', t.sale_date) as date) as sale_month, count(distinct t.id), sum(t.quantity_sold),
       sum(t.quantity_sold * t.unit_price_at_sale)
from (select distinct * from sales_transactions) t join products p on t.product_id = p.id
join stores s on p.store_id = s.id
group by s.id, s.name, sale_month
"""

INCREMENTAL_REFRESH_MONTHLY_SALES_SQL = MV_MONTHLY_SALES_SQL

MONTHLY_STORE_REVENUE_SQL = """
select s.name, cast(date_trunc('month', t.sale_date) as date) as month, sum(t.quantity_sold * t.unit_price_at_sale)
from (select distinct * from sales_transactions) t join products p on t.product_id = p.id
join stores s on p.store_id = s.id
group by s.name, month
"""


def store_inventory_turnover(catalog: Catalog) -> DataFrame:
    """Per store and sale month: units sold against the store's current stock.

    Current stock is the sum over the store's products of each product's latest stock
    record. ``turnover`` = units sold / current stock, null when the stock is not positive;
    low values flag slow-moving stock.
    """
    sold = (resolved_sales(catalog.stores, catalog.products, catalog.sales)
            .groupBy("store_id", "store_name", "sale_month")
            .agg(F.sum("quantity_sold").cast("long").alias("units_sold")))
    stock = (inventory_snapshot_latest(catalog.inventory).select("product_id", "quantity")
             .join(catalog.products.select(F.col("id").alias("product_id"), "store_id"), "product_id")
             .groupBy("store_id").agg(F.sum("quantity").cast("long").alias("current_stock")))
    return (sold.join(stock, "store_id", "left")
            .select("store_id", "store_name", "sale_month", "units_sold", "current_stock",
                    F.when(F.col("current_stock") > 0, F.col("units_sold") / F.col("current_stock"))
                    .alias("turnover")))


def store_inventory_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_inventory_turnover(Catalog.load(spark, tables_dir))


STORE_INVENTORY_TURNOVER_SQL = """
with latest as (
  select product_id, quantity from (
    select *, row_number() over (partition by product_id order by last_updated desc, id desc) as rn from inventory)
  where rn = 1
), stock as (
  select p.store_id, sum(l.quantity) as current_stock from latest l join products p on p.id = l.product_id
  group by p.store_id
), sold as (
  select s.id as store_id, s.name as store_name, cast(date_trunc('month', t.sale_date) as date) as sale_month,
         sum(t.quantity_sold) as units_sold
  from (select distinct * from sales_transactions) t join products p on t.product_id = p.id
  join stores s on p.store_id = s.id
  group by all
)
select sold.*, stock.current_stock,
       case when stock.current_stock > 0 then units_sold / stock.current_stock end
from sold left join stock using (store_id)
"""
