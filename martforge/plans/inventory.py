"""Catalogue and stock reports over stores, categories, products and inventory.

"Active" means status exactly 'active'. Inventory rows are stock records: valuation
reports add every record of a product, while the snapshot takes the latest one. Where a
report needs a per-product total, inventory is aggregated per product first (partial
aggregation happens before the shuffle), so the later joins carry one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.numeric import line_amount, money_sum, ratio_half_away
from martforge.operators.sequence import neighbours, number_rows, running_total, running_totals
from martforge.sources.tables import Catalog, active_products, read_table

D38_2 = T.DecimalType(38, 2)
ALL_STORES = "همه فروشگاه‌ها"  # "all stores": label of the grand-total row
ALL_CATEGORIES = "همه دسته‌بندی‌ها"  # "all categories": label of subtotal rows


def _stock_per_product(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def _store_names(stores: DataFrame) -> DataFrame:
    return stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))


def _category_names(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))


def inventory_value_by_store(stores: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store: active products with stock records, units in stock and stock value."""
    per_product = (active_products(products).select(F.col("id").alias("product_id"), "store_id", "price")
                   .join(_stock_per_product(inventory), "product_id"))
    per_store = per_product.groupBy("store_id").agg(
        F.count("product_id").alias("total_active_products"),
        F.sum("units").cast("long").alias("total_items_in_stock"),
        money_sum(line_amount(F.col("units"), F.col("price"))).alias("total_inventory_value"))
    return (per_store.join(_store_names(stores), "store_id")
            .select("store_id", "store_name", "total_active_products", "total_items_in_stock",
                    "total_inventory_value")
            .orderBy(F.col("total_inventory_value").desc_nulls_first(), "store_id"))


def price_rank_in_store(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each store's active products by price, dearest first, with and without gaps.

    Ranks are computed over the distinct prices of each store (with their product counts)
    and joined back, so equal prices share both ranks and a large store is not ranked
    row by row in one task.
    """
    items = (active_products(products).join(_store_names(stores), "store_id")
             .select("store_id", "store_name", F.col("id").alias("product_id"),
                     F.col("name").alias("product_name"), "price"))
    prices = items.groupBy("store_id", "price").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(prices, {"_through": F.col("_n"), "price_dense_rank": F.lit(1).cast("long")},
                            [("price", False)], ["store_id"], ties_share=False,
                            bounds_from=active_products(products).select("store_id", "price").distinct())
    ranked = ranked.select("store_id", "price",
                           (F.col("_through") - F.col("_n") + 1).cast("int").alias("price_rank"),
                           F.col("price_dense_rank").cast("int"))
    return (items.join(ranked, ["store_id", "price"])
            .select("store_id", "store_name", "product_id", "product_name", "price", "price_rank",
                    "price_dense_rank")
            .orderBy("store_name", "price_rank", "product_id"))


def price_neighbours(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Next cheaper and next dearer price of each active product within its category."""
    items = (active_products(products)
             .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price", "category_id")
             .join(_category_names(categories), "category_id"))
    out = neighbours(items, "price", [("price", True), ("product_id", True)], ["category_id"],
                     "cheaper_than_current", "more_expensive_than_current",
                     bounds_from=active_products(products).select("price", F.col("id").alias("product_id")))
    return out.select("category_id", "category_name", "product_id", "product_name", "price",
                      "cheaper_than_current", "more_expensive_than_current")


def product_entry_order(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Number each store's products, any status, by creation time (nulls last, then id)."""
    items = (products.join(_store_names(stores), "store_id")
             .select("store_id", "store_name", F.col("id").alias("product_id"),
                     F.col("name").alias("product_name"), "created_at"))
    out = number_rows(items, "entry_order", [("created_at", True), ("product_id", True)], ["store_id"],
                      bounds_from=products.select("created_at", F.col("id").alias("product_id")))
    return out.withColumn("entry_order", F.col("entry_order").cast("int")).select(
        "store_id", "store_name", "product_id", "product_name", "created_at", "entry_order")


def inventory_moving_average(inventory: DataFrame, steps: int = 3) -> DataFrame:
    """Mean quantity of each stock record and up to ``steps - 1`` records before it.

    Positions and running sums per product are computed range by range; the moving sum
    is the running sum minus the running sum ``steps`` positions earlier, found by an
    equi-join on (product, position), so a product with a long history is spread out.
    """
    order = [("last_updated", True), ("id", True)]
    rows = inventory.select(F.col("id"), "product_id", "quantity", "last_updated")
    run = running_totals(rows, {"_pos": F.lit(1).cast("long"), "_run": F.col("quantity").cast("long")},
                         order, ["product_id"], ties_share=False)
    earlier = run.select(F.col("product_id").alias("_e_product"), (F.col("_pos") + steps).alias("_e_pos"),
                         F.col("_run").alias("_e_run"))
    joined = run.join(earlier, (F.col("product_id") == F.col("_e_product")) & (F.col("_pos") == F.col("_e_pos")),
                      "left")
    window_sum = F.col("_run") - F.coalesce(F.col("_e_run"), F.lit(0))
    return joined.select(
        F.col("id").alias("inventory_id"), "product_id", "quantity", "last_updated",
        (window_sum.cast("double") / F.least(F.col("_pos"), F.lit(steps)).cast("double")).alias("moving_avg_3steps"))


def cumulative_inventory_value(stores: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Running stock value per store in product-id order; a product's records share a total."""
    rows = (active_products(products)
            .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "store_id", "price")
            .join(_store_names(stores), "store_id")
            .join(inventory.select(F.col("id").alias("inventory_id"), "product_id", "quantity"), "product_id")
            .withColumn("inventory_value", line_amount(F.col("quantity"), F.col("price")).cast(D38_2)))
    out = running_total(rows, F.col("inventory_value"), "cumulative_inventory_value",
                        [("product_id", True)], ["store_id"], ties_share=True,
                        bounds_from=products.select(F.col("id").alias("product_id")))
    return out.select("inventory_id", "store_id", "store_name", "product_id", "product_name", "quantity",
                      "inventory_value", F.col("cumulative_inventory_value").cast(D38_2))


def large_store_products(stores: DataFrame, products: DataFrame, more_than: int = 3) -> DataFrame:
    """Every product, any status, of stores with more than ``more_than`` active products."""
    qualifying = (active_products(products).groupBy("store_id").agg(F.count(F.lit(1)).alias("_active"))
                  .filter(F.col("_active") > more_than).select("store_id"))
    return (products.join(qualifying, "store_id", "left_semi")
            .join(_store_names(stores), "store_id")
            .select("store_id", "store_name", F.col("id").alias("product_id"),
                    F.col("name").alias("product_name"), "price")
            .orderBy("store_name", F.col("price").desc_nulls_first(), "product_id"))


def above_category_average(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Products of any status priced above their category's exact mean active price."""
    means = (active_products(products).groupBy("category_id")
             .agg(F.sum("price").cast(D38_2).alias("_sum"), F.count(F.lit(1)).alias("_n"))
             .join(_category_names(categories), "category_id"))
    rows = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                           "category_id", "price").join(means, "category_id")
    scaled_price = F.col("price").cast(D38_2) * F.col("_n").cast(T.DecimalType(20, 0))
    above = rows.filter(scaled_price > F.col("_sum"))
    return (above.select(
        "product_id", "product_name", "category_name", "price",
        ratio_half_away(F.col("_sum"), F.col("_n"), 6).cast(T.DecimalType(21, 6)).alias("avg_price"),
        ratio_half_away((scaled_price - F.col("_sum")) * F.lit(100), F.col("_sum"), 2)
        .cast(D38_2).alias("percentage_above_avg"))
        .orderBy(F.col("percentage_above_avg").desc_nulls_first(), "product_id"))


def inventory_rollup(stores: DataFrame, categories: DataFrame, products: DataFrame, inventory: DataFrame,
                     all_stores: str = ALL_STORES, all_categories: str = ALL_CATEGORIES) -> DataFrame:
    """Active stock by store name and category name, with store subtotals and a grand total.

    The grand total is a global aggregate, which yields its row even for empty input.
    """
    rows = (active_products(products)
            .select(F.col("id").alias("product_id"), "store_id", "category_id", "price")
            .join(_store_names(stores), "store_id")
            .join(_category_names(categories), "category_id")
            .join(_stock_per_product(inventory), "product_id")
            .select("product_id", "store_name", "category_name",
                    F.col("units"), line_amount(F.col("units"), F.col("price")).alias("value")))
    measures = [F.count("product_id").alias("product_count"),
                F.sum("units").cast("long").alias("total_stock_quantity"),
                money_sum(F.col("value")).alias("total_inventory_value")]
    levels = (rows.rollup("store_name", "category_name").agg(*measures, F.grouping_id().alias("_gid"))
              .filter(F.col("_gid") < 3)
              .select(F.col("store_name"),
                      F.when(F.col("_gid") == 1, F.lit(all_categories)).otherwise(F.col("category_name"))
                      .alias("category_name"),
                      F.col("_gid").cast("int").alias("grouping_level"),
                      "product_count", "total_stock_quantity", "total_inventory_value"))
    total = rows.agg(*measures).select(F.lit(all_stores).alias("store_name"),
                                       F.lit(all_categories).alias("category_name"),
                                       F.lit(2).alias("grouping_level"),
                                       "product_count", "total_stock_quantity", "total_inventory_value")
    # Store rows first, each store's subtotal after its details, the grand total last.
    return levels.unionByName(total).orderBy(F.col("grouping_level") == 2, "store_name", "grouping_level",
                                              "category_name")


def inventory_snapshot_latest(inventory: DataFrame) -> DataFrame:
    """The latest stock record of each product (ties: highest id) and its history length."""
    latest = F.max_by(F.struct("id", "quantity", "warehouse_location", "last_updated"),
                      F.struct("last_updated", "id"))
    return (inventory.groupBy("product_id").agg(latest.alias("_r"), F.count(F.lit(1)).alias("history_rows"))
            .select("product_id", F.col("_r.id").alias("inventory_id"), F.col("_r.quantity").alias("quantity"),
                    F.col("_r.warehouse_location").alias("warehouse_location"),
                    F.col("_r.last_updated").alias("last_updated"), "history_rows"))


# Jobs over a folder of source tables.

def inventory_value_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return inventory_value_by_store(c.stores, c.products, c.inventory)


def price_rank_in_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return price_rank_in_store(c.stores, c.products)


def price_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return price_neighbours(c.categories, c.products)


def product_entry_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return product_entry_order(c.stores, c.products)


def inventory_moving_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_moving_average(read_table(spark, tables_dir, "inventory"))


def cumulative_inventory_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return cumulative_inventory_value(c.stores, c.products, c.inventory)


def large_store_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return large_store_products(c.stores, c.products)


def above_category_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return above_category_average(c.categories, c.products)


def inventory_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return inventory_rollup(c.stores, c.categories, c.products, c.inventory)


def inventory_snapshot_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_snapshot_latest(read_table(spark, tables_dir, "inventory"))


# Reference SQL (DuckDB dialect) stating what each report returns, over tables
# registered under their own names. Ratios are rounded with integer arithmetic.

INVENTORY_VALUE_BY_STORE_SQL = """
select s.id as store_id, s.name as store_name, count(distinct p.id) as total_active_products,
       sum(i.quantity) as total_items_in_stock, sum(p.price * i.quantity) as total_inventory_value
from products p join stores s on p.store_id = s.id join inventory i on i.product_id = p.id
where p.status = 'active'
group by s.id, s.name
"""

PRICE_RANK_IN_STORE_SQL = """
select s.id as store_id, s.name as store_name, p.id as product_id, p.name as product_name, p.price,
       rank() over (partition by s.id order by p.price desc) as price_rank,
       dense_rank() over (partition by s.id order by p.price desc) as price_dense_rank
from products p join stores s on p.store_id = s.id
where p.status = 'active'
"""

PRICE_NEIGHBOURS_SQL = """
select c.id as category_id, c.name as category_name, p.id as product_id, p.name as product_name, p.price,
       lag(p.price) over w as cheaper_than_current, lead(p.price) over w as more_expensive_than_current
from products p join categories c on p.category_id = c.id
where p.status = 'active'
window w as (partition by c.id order by p.price, p.id)
"""

PRODUCT_ENTRY_ORDER_SQL = """
select s.id as store_id, s.name as store_name, p.id as product_id, p.name as product_name, p.created_at,
       row_number() over (partition by s.id order by p.created_at asc nulls last, p.id) as entry_order
from products p join stores s on p.store_id = s.id
"""

INVENTORY_MOVING_AVERAGE_SQL = """
select id as inventory_id, product_id, quantity, last_updated,
       avg(quantity) over (partition by product_id order by last_updated, id
                           rows between 2 preceding and current row) as moving_avg_3steps
from inventory
"""

CUMULATIVE_INVENTORY_VALUE_SQL = """
select i.id as inventory_id, s.id as store_id, s.name as store_name, p.id as product_id,
       p.name as product_name, i.quantity, p.price * i.quantity as inventory_value,
       sum(p.price * i.quantity) over (partition by s.id order by p.id
                                       range between unbounded preceding and current row)
         as cumulative_inventory_value
from products p join stores s on p.store_id = s.id join inventory i on i.product_id = p.id
where p.status = 'active'
"""

LARGE_STORE_PRODUCTS_SQL = """
with big as (select store_id from products where status = 'active' group by store_id having count(*) > 3)
select s.id as store_id, s.name as store_name, p.id as product_id, p.name as product_name, p.price
from products p join stores s on p.store_id = s.id
where p.store_id in (select store_id from big)
"""

ABOVE_CATEGORY_AVERAGE_SQL = """
with m as (
  select category_id, sum(price) as s, count(*) as n from products where status = 'active' group by category_id
), r as (
  select p.id as product_id, p.name as product_name, c.name as category_name, p.price,
         cast(m.s * 100 as hugeint) * 10000 as avg_x, m.n as avg_d,
         (cast(p.price * 100 as hugeint) * m.n - cast(m.s * 100 as hugeint)) * 10000 as pct_x,
         cast(m.s * 100 as hugeint) as pct_d
  from products p join m on p.category_id = m.category_id join categories c on c.id = m.category_id
  where p.price * m.n > m.s
)
select product_id, product_name, category_name, price,
       cast(sign(avg_x) * ((2 * abs(avg_x) + avg_d) // (2 * avg_d)) as decimal(38, 0)) / 1000000 as avg_price,
       case when pct_d = 0 then null else
         cast(sign(pct_x) * sign(pct_d) * ((2 * abs(pct_x) + abs(pct_d)) // (2 * abs(pct_d)))
              as decimal(38, 0)) / 100 end as percentage_above_avg
from r
"""

INVENTORY_ROLLUP_SQL = """
with rows as (
  select s.name as store_name, c.name as category_name, p.id as product_id, i.quantity, p.price * i.quantity as v
  from products p join stores s on p.store_id = s.id join categories c on p.category_id = c.id
  join inventory i on i.product_id = p.id
  where p.status = 'active'
)
select store_name, category_name, 0 as grouping_level, count(distinct product_id), sum(quantity), sum(v)
from rows group by store_name, category_name
union all
select store_name, 'همه دسته‌بندی‌ها', 1, count(distinct product_id), sum(quantity), sum(v)
from rows group by store_name
union all
select 'همه فروشگاه‌ها', 'همه دسته‌بندی‌ها', 2, count(distinct product_id), sum(quantity), sum(v) from rows
"""

INVENTORY_SNAPSHOT_LATEST_SQL = """
select product_id, id as inventory_id, quantity, warehouse_location, last_updated, history_rows
from (select *, row_number() over (partition by product_id order by last_updated desc, id desc) as rn,
             count(*) over (partition by product_id) as history_rows
      from inventory)
where rn = 1
"""


def stock_snapshot_mismatch(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products whose catalogue stock differs from their latest stock record.

    The latest record per product comes from one aggregation (no window); a null on
    either side differs from a value. Products without stock records are not listed.
    """
    latest = inventory_snapshot_latest(inventory).select("product_id", "inventory_id",
                                                         F.col("quantity").alias("snapshot_quantity"))
    rows = products.select(F.col("id").alias("product_id"), "store_id", "stock_quantity").join(latest, "product_id")
    return (rows.filter(~F.col("stock_quantity").eqNullSafe(F.col("snapshot_quantity")))
            .select("product_id", "store_id", "stock_quantity", "snapshot_quantity", "inventory_id",
                    (F.col("snapshot_quantity") - F.col("stock_quantity")).alias("difference")))


def stock_snapshot_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    return stock_snapshot_mismatch(c.products, c.inventory)


STOCK_SNAPSHOT_MISMATCH_SQL = """
with latest as (
  select product_id, id, quantity from (
    select *, row_number() over (partition by product_id order by last_updated desc, id desc) as rn from inventory)
  where rn = 1
)
select p.id, p.store_id, p.stock_quantity, l.quantity, l.id, l.quantity - p.stock_quantity
from products p join latest l on l.product_id = p.id
where p.stock_quantity is distinct from l.quantity
"""
