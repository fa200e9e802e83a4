"""Plan checks: reports stay in the JVM, avoid cartesian products and push filters down."""

import pytest

from martforge.operators.quality import check_rows
from martforge.plans import inventory, sales, views
from martforge.plans.quality import load_checked_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    inventory.inventory_value_by_store_job, inventory.price_rank_in_store_job, inventory.cumulative_inventory_value_job,
    sales.monthly_category_sales_job, sales.basket_pairs_job, sales.store_growth_job, views.mv_monthly_sales_job,
])
def test_no_python_or_cartesian_operators(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_active_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(inventory.inventory_value_by_store_job(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)" in plan
    assert "description" not in plan


def test_month_report_prunes_stored_fact_partitions(spark, data_dir, tmp_path):
    from martforge.plans.mart import Mart, build_mart, write_mart
    from martforge.sources.tables import Catalog

    built, _ = build_mart(spark, Catalog.load(spark, f"{data_dir}/sf0.001"))
    tables = write_mart(spark, built, str(tmp_path / "mart"), "v1")
    plan = _plan(sales.top_products_month(Mart.read(tables), 2026, 8))
    assert "PartitionFilters: [isnotnull(sale_month" in plan and "2026-08-01" in plan


def test_month_filter_reaches_the_sales_scan(spark, data_dir):
    plan = _plan(sales.top_products_month_job(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "sales_transactions" in line)
    assert "GreaterThanOrEqual(sale_date,2026-08-01)" in scan


def test_row_checks_read_the_sales_once(spark, data_dir):
    plan = _plan(check_rows(load_checked_tables(spark, f"{data_dir}/sf0.001")))
    assert sum("FileScan" in line and "sales_transactions" in line for line in plan.splitlines()) == 1


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


@pytest.mark.parametrize("build", ["fact", "entry_order", "moving_average"])
def test_no_single_partition_window_over_growing_data(spark, data_dir, build):
    from martforge.plans.mart import build_mart
    from martforge.sources.tables import Catalog

    path = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = {"fact": lambda: build_mart(spark, Catalog.load(spark, path))[0].fact_sales,
              "entry_order": lambda: inventory.product_entry_order_job(spark, path),
              "moving_average": lambda: inventory.inventory_moving_average_job(spark, path)}[build]()
        plan = df._jdf.queryExecution().executedPlan()
        windows = [n for n in _nodes(plan) if n.getClass().getSimpleName() == "WindowExec"]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert windows
    for window in windows:
        if window.partitionSpec().isEmpty():
            order = window.orderSpec().toString()
            # Only per-range totals and calendar days are ever numbered in one partition.
            assert "_bucket" in order or "full_date" in order, order
