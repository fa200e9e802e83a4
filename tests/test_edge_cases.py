"""Hand-built edge cases: empty input, ties, cycles, refused deletes, absent columns.

Every table row here is made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.plans.catalog_tree import category_descendants, category_paths, delete_category_subtree
from martforge.plans.ingest import catalog_ingest
from martforge.plans.inventory import above_category_average, inventory_rollup, price_rank_in_store
from martforge.plans.maintenance import cascade_delete_store
from martforge.sources.schemas import CATEGORIES, INVENTORY, PRODUCTS, STORES
from martforge.sources.storage import VersionedTables
from martforge.sources.tables import Catalog, read_table

T0 = dt.datetime(2026, 1, 1)


def _products(spark, rows):
    full = [(i, s, c, n, None, Decimal(p), 1, st, None, T0, T0) for i, s, c, n, p, st in rows]
    return spark.createDataFrame(full, PRODUCTS)


def test_rollup_of_nothing_is_one_total_row(spark):
    stores = spark.createDataFrame([(1, "s", None, None, None, T0, T0)], STORES)
    categories = spark.createDataFrame([(1, "c", None, 1, T0)], CATEGORIES)
    products = _products(spark, [(1, 1, 1, "p", "5.00", "inactive")])
    inventory = spark.createDataFrame([(1, 1, 4, None, T0, None)], INVENTORY)
    rows = inventory_rollup(stores, categories, products, inventory).collect()
    assert len(rows) == 1 and rows[0].grouping_level == 2
    assert rows[0].product_count == 0 and rows[0].total_stock_quantity is None


def test_ties_share_ranks_and_zero_mean_has_no_percentage(spark):
    stores = spark.createDataFrame([(1, "s", None, None, None, T0, T0)], STORES)
    categories = spark.createDataFrame([(1, "c", None, 1, T0)], CATEGORIES)
    products = _products(spark, [(1, 1, 1, "a", "9.00", "active"), (2, 1, 1, "b", "9.00", "active"),
                                 (3, 1, 1, "c", "5.00", "active"), (4, 1, 2, "z", "0.00", "active"),
                                 (5, 1, 2, "y", "3.00", "inactive")])
    ranks = {r.product_id: (r.price_rank, r.price_dense_rank) for r in price_rank_in_store(stores, products).collect()}
    assert ranks == {1: (1, 1), 2: (1, 1), 3: (3, 2), 4: (4, 3)}
    categories = spark.createDataFrame([(1, "c", None, 1, T0), (2, "d", None, 1, T0)], CATEGORIES)
    above = {r.product_id: r for r in above_category_average(categories, products).collect()}
    assert set(above) == {1, 2, 5}
    assert above[1].avg_price == Decimal("7.666667") and above[1].percentage_above_avg == Decimal("17.39")
    assert above[5].percentage_above_avg is None


def test_tree_walks_survive_a_parent_cycle(spark):
    # 1 is a root; 2 and 3 sit below it; 4 and 5 point at each other; 6 hangs below the cycle.
    cats = spark.createDataFrame([(1, "a", None, 1, T0), (2, "b", 1, 2, T0), (3, "c", 2, 9, T0),
                                  (4, "d", 5, 1, T0), (5, "e", 4, 1, T0), (6, "f", 5, 1, T0),
                                  (7, "g", 99, 1, T0)], CATEGORIES)
    pairs = {(r.ancestor_id, r.descendant_id): r.depth for r in category_descendants(cats).collect()}
    assert pairs[(1, 3)] == 2 and pairs[(4, 5)] == 1 and pairs[(5, 4)] == 1 and pairs[(4, 6)] == 2
    assert (4, 4) not in pairs and (5, 5) not in pairs
    paths = {r.category_id: r for r in category_paths(cats).collect()}
    assert set(paths) == {1, 2, 3, 7}
    assert paths[3].path == "a > b > c" and not paths[3].level_matches and paths[7].depth == 1


def test_subtree_delete_is_refused_while_a_product_uses_it(spark, tmp_path):
    cats = spark.createDataFrame([(1, "a", None, 1, T0), (2, "b", 1, 2, T0), (3, "c", 2, 3, T0),
                                  (4, "d", None, 1, T0)], CATEGORIES)
    products = _products(spark, [(1, 1, 3, "p", "1.00", "inactive")])
    refused = delete_category_subtree(cats, products, 1, str(tmp_path / "refused")).collect()
    assert {(r.category_id, r.depth) for r in refused} == {(1, 0), (2, 1), (3, 2)}
    assert not any(r.deleted for r in refused)
    allowed = delete_category_subtree(cats, products, 4, str(tmp_path / "allowed")).collect()
    assert [(r.category_id, r.deleted) for r in allowed] == [(4, True)]
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "allowed")).collect()) == [1, 2, 3]
    assert delete_category_subtree(cats, products, 42).count() == 0


def test_ingest_defaults_absent_columns_and_quarantines_with_reasons(spark, tmp_path):
    src = tmp_path / "src"
    spark.createDataFrame([(1, "s", None, None, "0999", T0, T0), (2, "t", None, None, "x" * 25, T0, T0)],
                          STORES).write.parquet(str(src / "stores.parquet"))
    spark.createDataFrame([(1, "c", None, 1, T0), (2, "d", 1, 2, T0)], CATEGORIES).write.parquet(
        str(src / "categories.parquet"))
    # A products file without status or stock_quantity columns: both take their defaults.
    spark.createDataFrame([(1, 1, 2, "p", Decimal("5.00"), "A1"), (2, 2, 1, "q", Decimal("-1.00"), "A1")],
                          "id long, store_id long, category_id long, name string, price decimal(15,2), sku string"
                          ).write.parquet(str(src / "products.parquet"))
    spark.createDataFrame([(1, 1, 3, None, T0, None), (2, 2, 1, None, T0, None)], INVENTORY).write.parquet(
        str(src / "inventory.parquet"))
    counts = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined)
              for r in catalog_ingest(spark, str(src), str(tmp_path / "out"), version="a").collect()}
    assert counts == {"stores": (2, 1, 1), "categories": (2, 2, 0), "products": (2, 1, 1), "inventory": (2, 1, 1)}
    tables = VersionedTables(spark, str(tmp_path / "out"))
    product = tables.read("products").collect()[0]
    assert product.status == "active" and product.stock_quantity == 0
    reasons = {(r.table_name, r.row_id): set(r.reasons) for r in tables.read("quarantine").collect()}
    assert reasons[("stores", 2)] == {"length:phone"}
    assert reasons[("products", 2)] == {"products_price_nonneg", "unique:sku", "foreign_key:store_id"}
    assert reasons[("inventory", 2)] == {"foreign_key:product_id"}
    again = catalog_ingest(spark, str(src), str(tmp_path / "out2"), version="a")
    assert {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined) for r in again.collect()} == counts
    assert sorted(VersionedTables(spark, str(tmp_path / "out2")).read("products").collect()) == \
        sorted(tables.read("products").collect())


def test_cascade_delete_leaves_no_references(spark, data_dir, tmp_path):
    catalog = Catalog.load(spark, f"{data_dir}/odd")
    out = str(tmp_path / "after")
    counts = {r.table_name: r.rows_deleted for r in cascade_delete_store(spark, catalog, [1, 2], out).collect()}
    assert counts["stores"] == 2 and counts["products"] > 0
    products = spark.read.parquet(f"{out}/products")
    assert products.filter(F.col("store_id").isin(1, 2)).count() == 0
    gone = catalog.products.filter(F.col("store_id").isin(1, 2)).select(F.col("id").alias("product_id"))
    for name in ("inventory", "sales_transactions"):
        assert spark.read.parquet(f"{out}/{name}").join(gone, "product_id", "left_semi").count() == 0
    kept = spark.read.parquet(f"{out}/sales_transactions").count()
    assert kept + counts["sales_transactions"] == read_table(spark, f"{data_dir}/odd", "sales_transactions").count()
