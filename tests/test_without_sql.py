"""Jobs whose result SQL cannot state: brute-force answers, error bounds and laws."""

import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.operators import quality as checks
from martforge.plans import approximate, catalog_tree, operations, quality, staging
from martforge.plans.mart import build_mart
from martforge.sources.tables import Catalog, distinct_sales, read_table


def _last_wins(pairs):
    return dict(pairs)


def _brute_payload(raw):
    """Plain-Python reading of one payload: (is_object, fields) with the last duplicate key."""
    try:
        value = json.loads(raw, object_pairs_hook=_last_wins, parse_float=lambda t: ("float", t))
    except ValueError:
        return False, {}
    return isinstance(value, dict), value if isinstance(value, dict) else {}


def _whole(value, bits):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        n = value
    elif isinstance(value, str) and value.lstrip("-").isdigit() and value.count("-") <= int(value.startswith("-")):
        n = int(value)
    else:
        return None
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _text(value):
    if value is None:
        return None
    if isinstance(value, tuple):
        return value[1]
    if isinstance(value, str):
        return value
    return json.dumps(value)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_staging_jobs_match_a_plain_json_reading(spark, data_dir, scale):
    table = read_table(spark, f"{data_dir}/{scale}", "staging_raw_imports")
    rows = table.select("id", "raw_data", "status").collect()
    want_clean, want_reason = {}, {}
    for r in rows:
        is_obj, doc = _brute_payload(r.raw_data)
        name = _text(doc.get("product_name")) if is_obj else None
        price, stock = _whole(doc.get("price"), 64), _whole(doc.get("stock"), 32)
        if r.status == "pending":
            want_clean[r.id] = (name, price, stock, None if price is None else max(price, 0),
                                None if stock is None else max(stock, 0))
        if not is_obj:
            reason = "not_json"
        elif name is None or not name.strip():
            reason = "missing_name"
        elif doc.get("price") is not None and price is None:
            reason = "bad_price"
        elif doc.get("stock") is not None and stock is None:
            reason = "bad_stock"
        else:
            reason = None
        if reason:
            want_reason[r.id] = reason
    got_clean = {r.id: tuple(r)[1:] for r in staging.staging_clean_imports(table).collect()}
    assert got_clean == want_clean
    got_reason = {r.id: r.reason for r in staging.staging_quarantine(table).collect()}
    assert got_reason == want_reason


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sketches_stay_within_their_bounds(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    c = Catalog.load(spark, path)
    lines = (distinct_sales(c.sales).filter(F.col("customer_id").isNotNull())
             .join(c.products.select(F.col("id").alias("product_id"), "store_id"), "product_id")
             .join(c.stores.select(F.col("id").alias("store_id")), "store_id"))
    exact = {(r.store_id, r.m): (r.lines, r.buyers) for r in lines.groupBy(
        "store_id", F.trunc("sale_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("buyers")).collect()}
    got = {(r.store_id, r.sale_month): (r.lines, r.approx_buyers)
           for r in approximate.approx_distinct_buyers_job(spark, path).collect()}
    assert got.keys() == exact.keys()
    for k, (n, buyers) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - buyers) <= 0.05 * buyers

    counts = {r.product_id: r.n for r in distinct_sales(c.sales).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    top = approximate.approx_top_products_job(spark, path).collect()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r.est_lines - counts[r.product_id]) <= 0.001 * total
    cut = ranked[min(19, len(ranked) - 1)]
    must = {p for p, n in counts.items() if n > cut + 0.002 * total}
    assert must <= {r.product_id for r in top}

    active = (c.products.filter(F.col("status") == "active")
              .join(c.categories.select(F.col("id").alias("category_id")), "category_id"))
    prices = {}
    for r in active.select("category_id", "price").collect():
        prices.setdefault(r.category_id, []).append(r.price)
    for r in approximate.approx_price_quantiles_job(spark, path).collect():
        ordered = sorted(prices[r.category_id])
        n = len(ordered)
        assert r.products == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            pos, tol = math.ceil(q * n), max(1, math.ceil(0.01 * n))
            assert ordered[max(0, pos - 1 - tol)] <= v <= ordered[min(n - 1, pos - 1 + tol)]


def test_quality_report_counts_the_checks(spark, data_dir, tmp_path):
    tables = quality.load_checked_tables(spark, f"{data_dir}/odd")
    report = {(r.table_name, r.rule): r.violations
              for r in quality.data_quality_report(spark, tables, str(tmp_path / "q")).collect()}
    expected = {}
    for r in checks.check_not_null(tables).collect():
        key = (r.table_name, f"not_null:{r.column_name}")
        expected[key] = expected.get(key, 0) + 1
    for r in checks.check_predicate(tables).collect():
        expected[(r.table_name, r.rule_name)] = expected.get((r.table_name, r.rule_name), 0) + 1
    for r in checks.check_unique(tables).collect():
        key = (r.table_name, f"unique:{r.column_name}")
        expected[key] = expected.get(key, 0) + 1
    for r in checks.check_foreign_key(tables).collect():
        key = (r.table_name, f"foreign_key:{r.column_name}")
        expected[key] = expected.get(key, 0) + 1
    for r in checks.check_type_bounds(tables).collect():
        key = (r.table_name, f"length:{r.column_name}")
        expected[key] = expected.get(key, 0) + 1
    assert report == expected
    with pytest.raises(ValueError):
        quality.data_quality_report(spark, tables, str(tmp_path / "q2"), fail_on=["unique:id"])


def test_reconciliation_adds_up_to_the_source(spark, data_dir):
    c = Catalog.load(spark, f"{data_dir}/odd")
    _, classified = build_mart(spark, c)
    rows = operations.fact_reconciliation(classified).collect()
    lines = distinct_sales(c.sales).select("quantity_sold", "unit_price_at_sale").collect()
    assert sum(r.transactions for r in rows) == len(lines)
    assert sum(r.units for r in rows) == sum(r.quantity_sold for r in lines)
    assert sum(r.amount for r in rows) == sum(Decimal(r.quantity_sold) * r.unit_price_at_sale for r in lines)
    assert "loaded" in {r.outcome for r in rows}


def test_root_subtree_revenue_is_its_subtree_direct_revenue(spark, data_dir):
    path = f"{data_dir}/odd"
    rows = {r.category_id: r for r in catalog_tree.category_subtree_revenue_job(spark, path).collect()}
    pairs = catalog_tree.category_descendants_job(spark, path).collect()
    below = {}
    for p in pairs:
        below.setdefault(p.ancestor_id, set()).add(p.descendant_id)
    for cid, row in rows.items():
        total = row.direct_revenue + sum(rows[d].direct_revenue for d in below.get(cid, ()))
        assert row.subtree_revenue == total
