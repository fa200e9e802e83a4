"""Erasure over all tables, forecasts, scores, names and visits beyond what the reference SQL compares."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.functions.text import plain_name
from martforge.plans import customer_value, erasure, restocking, visits
from martforge.sources.schemas import SOURCE_SCHEMAS
from martforge.sources.storage import VersionedTables
from martforge.sources.tables import Catalog, read_table


def test_erased_customers_leave_all_tables(spark, data_dir, tmp_path, monkeypatch):
    path, root = f"{data_dir}/odd", str(tmp_path / "erased")
    catalog, shoppers = Catalog.load(spark, path), read_table(spark, path, "shoppers")
    tables = VersionedTables(spark, root)
    with monkeypatch.context() as patched:
        patched.setattr(VersionedTables, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_inactive_customers(catalog, shoppers, root, run_id="a")
    assert tables.current() is None
    gone = {r.customer_id for r in erasure.erase_inactive_customers(catalog, shoppers, root, run_id="a").collect()}
    assert gone and tables.current() == "a"
    assert {r.id for r in tables.read("shoppers").collect()} == {r.id for r in shoppers.collect()} - gone
    for name in ("sales_transactions", "dim_customer", "fact_sales"):
        assert not gone & {r.customer_id for r in tables.read(name).select("customer_id").distinct().collect()}

    # Only the customer of a sale changes, on repeated rows too.
    named = F.when(~F.col("customer_id").isin(list(gone)), F.col("customer_id"))
    sales = tables.read("sales_transactions")
    want = catalog.sales.withColumn("customer_id", named)
    assert sales.exceptAll(want).isEmpty() and want.exceptAll(sales).isEmpty()
    assert erasure.inactive_customers(sales, tables.read("shoppers")).isEmpty()


def test_forecast_beats_the_average_month(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    sales, products, inventory = (read_table(spark, path, t) for t in ("sales_transactions", "products", "inventory"))
    history = (sales.distinct().where("quantity_sold > 0 AND sale_date < '2026-12-01' AND recorded_at < '2026-12-01'")
               .groupBy("product_id").agg((F.sum("quantity_sold") / 23).alias("average")))
    plan = restocking.restocking_plan(sales, products, inventory).join(history, "product_id", "left").fillna(0)
    ours, plain = plan.agg(F.sum(F.pow(F.col("expected_units") - F.col("sold_units"), F.lit(2))),
                           F.sum(F.pow(F.col("average") - F.col("sold_units"), F.lit(2)))).first()
    assert ours <= 0.8 * plain


def test_forecast_from_a_short_history(spark):
    # Made-up sales of two months: an average month is expected, and nothing without any sale.
    rows = [{"id": i, "product_id": p, "sale_date": dt.date(2026, m, 5), "quantity_sold": q, "recorded_at": dt.datetime(2026, m, 5)}
            for i, (p, m, q) in enumerate([(1, 10, 4), (1, 11, 2), (2, 11, 6), (2, 12, 50)])]
    schema = SOURCE_SCHEMAS["sales_transactions"]
    sales = spark.createDataFrame([{f.name: r.get(f.name) for f in schema} for r in rows], schema)
    assert dict(restocking.expected_demand(sales).collect()) == {1: 3.0, 2: 3.0}
    assert restocking.expected_demand(sales.limit(0)).count() == 0


def test_scores_of_ties_and_few_rows(spark):
    rows = spark.createDataFrame([(v,) for v in [1, 1, 1, 1, 2, 2, 3, 9, 9, 10]], "v int")
    assert [r[0] for r in rows.orderBy("v").select(customer_value.share_score(rows, "v")).collect()] == [1, 1, 1, 1, 3, 3, 4, 4, 4, 5]
    assert rows.limit(0).select(customer_value.share_score(rows.limit(0), "v")).count() == 0


def test_names_that_differ_only_in_spacing(spark):
    names = ["  Red  Lamp ", "red ‌lamp", "RED\t\nLAMP ", "‌  ", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in rows.select(plain_name(F.col("name"))).collect()] == ["red lamp"] * 3 + ["", None]


def test_visits_end_after_the_break(spark):
    # Made-up clicks: 30 minutes go on, a microsecond more opens a visit.
    at = dt.datetime(2026, 1, 1, 23, 45)
    half = dt.timedelta(minutes=30)
    clicks = [(1, at, 5, "view"), (1, at, 5, "view"), (2, at + half, 5, None), (3, at + 2 * half + dt.timedelta(microseconds=1), 5, "purchase"),
              (4, at, 6, "View"), (5, None, 5, "view"), (6, at, None, "view")]
    schema = SOURCE_SCHEMAS["events"]
    events = spark.createDataFrame([(*c, None, None) for c in clicks], schema)
    assert sorted(map(tuple, visits.click_visits(events).collect())) == [
        (5, 1, at, at + half, 2, 1, 0, 0), (5, 2, clicks[3][1], clicks[3][1], 1, 0, 0, 1), (6, 1, at, at, 1, 0, 0, 0)]
    assert visits.click_visits(events.limit(0)).count() == 0
