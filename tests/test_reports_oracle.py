"""Each report against its reference SQL run by DuckDB over the same Parquet tables.

The odd tables hold nulls, repeated rows and repeated keys; sf0.001 is a clean small
scale. Order is checked separately; here rows are compared as multisets.
"""

import pytest

from martforge.plans import (approximate, catalog_tree, changes, customer_value, customers, erasure, history, inventory, loads, maintenance, mart,
                             offers, operations, quality, restocking, revisions, sales, views, visits)
from tests.oracle import assert_same, duck

CASES = [
    (quality, "check_not_null"), (quality, "check_predicate"), (quality, "check_unique"),
    (quality, "check_foreign_key"), (quality, "check_type_bounds"),
    (inventory, "inventory_value_by_store"), (inventory, "price_rank_in_store"), (inventory, "price_neighbours"),
    (inventory, "product_entry_order"), (inventory, "inventory_moving_average"),
    (inventory, "cumulative_inventory_value"), (inventory, "large_store_products"),
    (inventory, "above_category_average"), (inventory, "inventory_rollup"), (inventory, "inventory_snapshot_latest"),
    (mart, "load_dim_store"), (mart, "load_dim_category"), (mart, "load_dim_product"), (mart, "load_dim_customer"),
    (mart, "load_fact_sales"), (mart, "fact_dropped_sales"), (mart, "mart_full_load"), (mart, "mart_row_counts"),
    (mart, "fact_preview"), (loads, "clustered_fact_layout"),
    (revisions, "apply_product_revisions"), (revisions, "price_change_log"),
    (customers, "add_customer_key_to_fact"), (customers, "repeat_customer_profile"),
    (customers, "multi_store_customers"),
    (operations, "sales_duplicate_report"), (operations, "late_sales_report"), (operations, "least_used_indexes"),
    (operations, "long_running_activity"),
    (views, "monthly_store_revenue"), (views, "mv_store_category_inventory"), (views, "mv_monthly_sales"),
    (views, "mv_monthly_store_category"), (views, "mv_store_lookup"), (views, "incremental_refresh_monthly_sales"),
    (sales, "monthly_category_sales"), (sales, "top_products_month"), (sales, "month_transactions"),
    (sales, "store_growth"), (sales, "category_average_price"), (sales, "weekday_sales"),
    (sales, "price_vs_volume"), (sales, "basket_pairs"), (sales, "revenue_forecast"),
    (sales, "store_revenue_forecast"), (sales, "category_quantity_trend"), (sales, "cumulative_store_revenue"),
    (catalog_tree, "category_descendants"), (catalog_tree, "category_paths"),
    (catalog_tree, "delete_category_subtree"),
    (maintenance, "cascade_delete_store"),
    (customers, "customer_segment_sales"), (inventory, "stock_snapshot_mismatch"),
    (history, "load_product_history"), (history, "sales_as_sold"), (mart, "build_dim_time"), (customers, "customer_retention"),
    (changes, "mart_change_extract"), (visits, "click_visits"), (restocking, "stockout_losses"), (restocking, "restocking_plan"),
    (offers, "cross_store_offers"), (customer_value, "customer_value_scores"), (erasure, "erase_inactive_customers"),
    (approximate, "bought_together_per_product"), (views, "store_inventory_turnover"),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_reference_sql(spark, tables, module, name):
    path, con = tables
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name + "_job")(spark, path), con, sql)


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    path = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(inventory.price_rank_in_store_job(spark, path).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(inventory.price_rank_in_store_job(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
