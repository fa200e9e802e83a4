"""Promoting staged imports: rules, new ids, both changed tables, stops and repeated runs.

All imports, stores and products are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from martforge.plans import promotion
from martforge.plans.staging import staging_clean_imports, staging_quarantine
from martforge.sources.schemas import SOURCE_SCHEMAS
from martforge.sources.storage import VersionedTables
from martforge.sources.tables import read_table

NAMES = ("staging_raw_imports", "import_stores", "stores", "categories", "products")


def _payload(name="Lamp", price=5, stock=2, category="Light", **more):
    return json.dumps({"product_name": name, "price": price, "stock": stock, "category": category} | more)


IMPORTS = {
    1: _payload(), 2: _payload(price=-3, stock=-1, category="light"), 3: _payload(stock=None), 4: _payload(price=None),
    5: _payload(name="x" * 256), 6: _payload(price=10**13), 7: "no json", 8: _payload(), 9: _payload(), 10: _payload(name="y" * 255, price=10**13 - 1),
    11: '{"category": "Other", "product_name": "Cup", "price": 1, "stock": 1, "category": "Light"}', 12: _payload(name=" "), 13: _payload(),
}


@pytest.fixture(scope="module")
def tables(spark):
    def table(name, rows):
        return spark.createDataFrame([{f.name: row.get(f.name) for f in SOURCE_SCHEMAS[name]} for row in rows], SOURCE_SCHEMAS[name])
    staging = [{"id": i, "raw_data": raw, "status": "Pending" if i == 13 else "pending"} for i, raw in IMPORTS.items()]
    senders = [{"import_id": i, "store_id": {8: 99, 9: None}.get(i, 7)} for i in IMPORTS if i != 12]
    return (table(NAMES[0], staging), table(NAMES[1], senders), table(NAMES[2], [{"id": 7, "name": "s"}]),
            table(NAMES[3], [{"id": 30, "name": "Light"}, {"id": 20, "name": "Light"}, {"id": 10, "name": "Other"}]),
            table(NAMES[4], [{"id": 500, "name": "old", "status": "active"}]))


def test_imports_are_promoted_once(spark, tables, tmp_path):
    root = str(tmp_path / "runs")
    rows = sorted(map(tuple, promotion.promote_imports(*tables, root=root, run_id="a").collect()))
    assert [(r[0], r[1], r[3], float(r[5]), r[6]) for r in rows] == [
        (501, 1, 20, 5, 2), (502, 2, None, 0, 0), (503, 3, 20, 5, None), (504, 10, 20, 10**13 - 1, 2), (505, 11, 20, 1, 1)]
    assert all(r[2] == 7 and r[7] == "active" for r in rows)
    # The finished run gives its products again; a new one finds nothing left.
    assert sorted(map(tuple, promotion.promote_imports(*tables, root=root, run_id="a").collect())) == rows
    assert promotion.promote_imports(*tables, root=root).count() == 0

    layers = VersionedTables(spark, root)
    states = {r.id: r for r in promotion.current_imports(tables[0], layers).collect()}
    assert len(states) == len(IMPORTS) and states[13].status == "Pending" and states[13].processed_at is None
    assert {i for i, r in states.items() if r.status == "success"} == {r[1] for r in rows}
    failed = {i: r.error_message for i, r in states.items() if r.status == "failed"}
    assert failed == {4: "no price", 5: "name too long", 6: "price too large", 7: "unreadable payload: not_json", 8: "unknown store",
                      9: "unknown store", 12: "unreadable payload: missing_name"}
    assert all(r.processed_at for i, r in states.items() if i != 13)
    assert sorted(r.id for r in promotion.current_products(tables[4], layers).collect()) == [500, *range(501, 506)]


def test_stopped_run_is_invisible_and_resumes(spark, tables, tmp_path, monkeypatch):
    root = str(tmp_path / "runs")

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(VersionedTables, "publish", stop)
        with pytest.raises(RuntimeError):
            promotion.promote_imports(*tables, root=root, run_id="a")
    layers = VersionedTables(spark, root)
    assert promotion.current_imports(tables[0], layers).where("status = 'success'").isEmpty()
    assert promotion.promote_imports(*tables, root=root, run_id="b").count() == 5
    assert promotion.current_products(tables[4], layers).count() == 6


def test_promotion_follows_cleaning_and_quarantine(spark, data_dir, tmp_path):
    tables = [read_table(spark, f"{data_dir}/odd", name) for name in NAMES]
    made = {r.import_id: r for r in promotion.promote_imports(*tables, root=str(tmp_path / "runs")).collect()}
    bad = {r.id for r in staging_quarantine(tables[0]).collect()}
    stores = {r.id for r in tables[2].select("id").collect()}
    senders = {r.import_id for r in tables[1].collect() if r.store_id in stores}
    clean = {r.id: r for r in staging_clean_imports(tables[0]).collect()}
    assert made.keys() == {i for i, r in clean.items() if i not in bad and i in senders and r.cleaned_price is not None
                           and r.cleaned_price < 10**13 and len(r.product_name) <= 255}
    assert all((r.name, int(r.price), r.stock_quantity) == (c.product_name, c.cleaned_price, c.cleaned_stock)
               for r, c in ((r, clean[i]) for i, r in made.items()))
    top = tables[4].agg(F.max("id")).first()[0]
    assert [made[i].id for i in sorted(made)] == list(range(top + 1, top + 1 + len(made)))
