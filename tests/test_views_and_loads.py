"""Stored summaries go stale and refresh exactly; nightly runs resume and new sales append once."""

import datetime as dt

from pyspark.sql import functions as F

from martforge.plans.mart import report_mart
from martforge.plans.loads import insert_new_sales, nightly_refresh
from martforge.plans.views import (incremental_refresh_monthly_sales, materialize, monthly_sales, read_summary,
                                   refresh_stored_summaries, resolved_sales)
from martforge.sources.storage import VersionedTables
from martforge.sources.tables import Catalog
from tests.oracle import rows_of_spark


def test_summary_is_stale_until_refreshed(spark, data_dir, tmp_path):
    catalog = Catalog.load(spark, f"{data_dir}/sf0.001")
    root = str(tmp_path / "summaries")
    older = catalog.replace(sales=catalog.sales.filter(F.col("sale_date") < F.lit(dt.date(2026, 1, 1))))
    materialize(spark, "mv_monthly_sales", monthly_sales(older.stores, older.products, older.sales), root)
    current = monthly_sales(catalog.stores, catalog.products, catalog.sales)
    assert rows_of_spark(read_summary(spark, root, "mv_monthly_sales")) != rows_of_spark(current)
    refresh_stored_summaries(spark, catalog, report_mart(spark, f"{data_dir}/sf0.001"), root)
    assert rows_of_spark(read_summary(spark, root, "mv_monthly_sales")) == rows_of_spark(current)


def test_incremental_refresh_equals_full_recompute(spark, data_dir, tmp_path):
    catalog = Catalog.load(spark, f"{data_dir}/odd")
    got = incremental_refresh_monthly_sales(spark, catalog, str(tmp_path / "mv"), cutoff=dt.datetime(2026, 11, 1))
    want = monthly_sales(catalog.stores, catalog.products, catalog.sales)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_insert_new_sales_appends_each_new_id_once(spark, data_dir, tmp_path):
    catalog = Catalog.load(spark, f"{data_dir}/odd")
    out = insert_new_sales(spark, catalog, str(tmp_path / "fact"), cutoff=dt.datetime(2026, 12, 15))
    rows = out.collect()
    ids = [r.transaction_id for r in rows]
    assert len(ids) == len(set(ids))
    initial = [r for r in rows if r.batch == "initial"]
    appended = sorted((r for r in rows if r.batch == "appended"), key=lambda r: r.transaction_id)
    assert appended and initial
    top = max(r.sales_key for r in initial)
    assert [r.sales_key for r in appended] == list(range(top + 1, top + 1 + len(appended)))


def test_nightly_refresh_rerun_changes_nothing(spark, data_dir, tmp_path):
    root = str(tmp_path / "nightly")
    first = sorted(nightly_refresh(spark, f"{data_dir}/sf0.001", root, "run-1").collect())
    again = sorted(nightly_refresh(spark, f"{data_dir}/sf0.001", root, "run-1").collect())
    assert first == again
    assert {r.stage for r in first} == {"ingest", "mart", "summaries"}


def test_incremental_refresh_stores_only_touched_groups(spark, data_dir, tmp_path):
    catalog = Catalog.load(spark, f"{data_dir}/odd")
    cutoff = dt.datetime(2026, 12, 20)
    incremental_refresh_monthly_sales(spark, catalog, str(tmp_path / "mv"), cutoff=cutoff)
    layers = VersionedTables(spark, str(tmp_path / "mv"))
    first, second = [layers.read("mv_monthly_sales", version) for version in layers.published()]

    def groups(df):
        return {tuple(row) for row in df.select("store_id", "sale_month").distinct().collect()}

    late = catalog.sales.filter(F.col("recorded_at") >= F.lit(cutoff))
    early = catalog.sales.filter(F.col("recorded_at") < F.lit(cutoff))
    touched = groups(resolved_sales(catalog.stores, catalog.products, late))
    assert touched and groups(second) == touched
    # The first layer stays as it was, also for the groups that changed.
    assert rows_of_spark(first) == rows_of_spark(monthly_sales(catalog.stores, catalog.products, early))
