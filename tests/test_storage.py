"""Table creation, appends and versioned publishing."""

from martforge.sources.schemas import STORES
from martforge.sources.storage import VersionedTables, append_table, create_table, insert_rows


def test_create_append_and_insert(spark, tmp_path):
    path = str(tmp_path / "stores")
    create_table(spark, path, STORES)
    create_table(spark, path, STORES)  # already there: nothing changes
    assert spark.read.parquet(path).count() == 0
    insert_rows(spark, [(1, "a", None, None, None, None, None)], STORES, path)
    append_table(spark.read.parquet(path), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 1]


def test_versions_switch_only_when_published(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path / "t"))
    assert tables.current() is None
    tables.write("a", "x", lambda: spark.range(3))
    assert tables.current() is None
    tables.publish("a")
    tables.write("b", "x", lambda: spark.range(5))
    assert tables.current() == "a" and tables.read("x").count() == 3
    tables.publish("b")
    assert tables.current() == "b" and tables.read("x").count() == 5
