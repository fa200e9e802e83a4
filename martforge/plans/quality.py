"""Data-quality jobs over the source tables: each constraint check and a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.session import new_work_dir
from martforge.sources.storage import run_together, write_table
from martforge.sources.tables import read_table

CHECKED_TABLES = ("stores", "categories", "products", "inventory", "staging_raw_imports", "sales_transactions")


def load_checked_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in CHECKED_TABLES}


def data_quality_report(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                        fail_on: list[str] | None = None) -> DataFrame:
    """Write each check's violation rows under ``out_dir`` and return counts per table and rule.

    Required columns and value rules are checked together, in one scan of each table.
    ``fail_on`` names rules (such as 'not_null:name') that make the run raise when violated.
    """
    checks = {
        "rows": quality.check_rows(tables),
        "unique": quality.check_unique(tables),
        "foreign_key": quality.check_foreign_key(tables),
        "type_bounds": quality.check_type_bounds(tables),
    }
    run_together([lambda n=name, r=rows: write_table(r, f"{out_dir}/{n}") for name, rows in checks.items()])
    stored = {name: spark.read.parquet(f"{out_dir}/{name}") for name in checks}
    counts = [
        stored["rows"].select("table_name", "rule"),
        stored["unique"].select("table_name", F.concat(F.lit("unique:"), "column_name").alias("rule")),
        stored["foreign_key"].select("table_name", F.concat(F.lit("foreign_key:"), "column_name").alias("rule")),
        stored["type_bounds"].select("table_name", F.concat(F.lit("length:"), "column_name").alias("rule")),
    ]
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    report = report.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    if fail_on:
        broken = report.filter(F.col("rule").isin(*fail_on)).limit(1).count()
        if broken:
            raise ValueError(f"data quality rules violated: {fail_on}")
    return report


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(load_checked_tables(spark, tables_dir))


def check_predicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_predicate(load_checked_tables(spark, tables_dir))


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(load_checked_tables(spark, tables_dir))


def check_foreign_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_key(load_checked_tables(spark, tables_dir))


def check_type_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_type_bounds(load_checked_tables(spark, tables_dir))


def data_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality_report(spark, load_checked_tables(spark, tables_dir), new_work_dir(spark, "quality"))


CHECK_NOT_NULL_SQL = """
select 'stores', id, 'name' from stores where name is null
union all select 'categories', id, 'name' from categories where name is null
union all select 'products', id, 'store_id' from products where store_id is null
union all select 'products', id, 'name' from products where name is null
union all select 'products', id, 'price' from products where price is null
union all select 'inventory', id, 'product_id' from inventory where product_id is null
union all select 'inventory', id, 'quantity' from inventory where quantity is null
union all select 'staging_raw_imports', id, 'raw_data' from staging_raw_imports where raw_data is null
union all select distinct 'sales_transactions', id, c from (
  select id, unnest(list_value(
    case when product_id is null then 'product_id' end, case when sale_date is null then 'sale_date' end,
    case when quantity_sold is null then 'quantity_sold' end,
    case when unit_price_at_sale is null then 'unit_price_at_sale' end)) as c
  from sales_transactions) where c is not null
"""

CHECK_PREDICATE_SQL = """
select 'products', id, 'products_price_nonneg' from products where price < 0
union all select 'products', id, 'products_stock_nonneg' from products where stock_quantity < 0
union all select 'products', id, 'products_status_domain' from products
  where status not in ('active', 'inactive', 'out_of_stock')
union all select 'inventory', id, 'inventory_quantity_nonneg' from inventory where quantity < 0
union all select 'staging_raw_imports', id, 'staging_status_domain' from staging_raw_imports
  where status not in ('pending', 'processing', 'success', 'failed')
union all select distinct 'sales_transactions', id, 'sales_quantity_positive' from sales_transactions
  where quantity_sold <= 0
union all select distinct 'sales_transactions', id, 'sales_price_nonneg' from sales_transactions
  where unit_price_at_sale < 0
"""

CHECK_UNIQUE_SQL = """
select 'stores', 'id', cast(id as varchar), count(*) from stores where id is not null group by id having count(*) > 1
union all select 'categories', 'id', cast(id as varchar), count(*) from categories where id is not null
  group by id having count(*) > 1
union all select 'products', 'id', cast(id as varchar), count(*) from products where id is not null
  group by id having count(*) > 1
union all select 'products', 'sku', sku, count(*) from products where sku is not null group by sku having count(*) > 1
union all select 'inventory', 'id', cast(id as varchar), count(*) from inventory where id is not null
  group by id having count(*) > 1
union all select 'staging_raw_imports', 'id', cast(id as varchar), count(*) from staging_raw_imports
  where id is not null group by id having count(*) > 1
union all select 'sales_transactions', 'id', cast(id as varchar), count(*) from sales_transactions
  where id is not null group by id having count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
select 'products', id, 'store_id', store_id from products
  where store_id is not null and store_id not in (select id from stores where id is not null)
union all select 'products', id, 'category_id', category_id from products
  where category_id is not null and category_id not in (select id from categories where id is not null)
union all select 'categories', id, 'parent_id', parent_id from categories
  where parent_id is not null and parent_id not in (select id from categories where id is not null)
union all select 'inventory', id, 'product_id', product_id from inventory
  where product_id is not null and product_id not in (select id from products where id is not null)
union all select distinct 'sales_transactions', id, 'product_id', product_id from sales_transactions
  where product_id is not null and product_id not in (select id from products where id is not null)
"""

CHECK_TYPE_BOUNDS_SQL = """
select 'stores', id, 'name', length(name) from stores where length(name) > 255
union all select 'stores', id, 'phone', length(phone) from stores where length(phone) > 20
union all select 'categories', id, 'name', length(name) from categories where length(name) > 100
union all select 'products', id, 'name', length(name) from products where length(name) > 255
union all select 'products', id, 'status', length(status) from products where length(status) > 20
union all select 'products', id, 'sku', length(sku) from products where length(sku) > 50
union all select 'inventory', id, 'warehouse_location', length(warehouse_location) from inventory
  where length(warehouse_location) > 100
union all select 'staging_raw_imports', id, 'source_system', length(source_system) from staging_raw_imports
  where length(source_system) > 50
union all select 'staging_raw_imports', id, 'status', length(status) from staging_raw_imports
  where length(status) > 20
"""
