"""Loads that run a second time, and inputs at the edge of what a job accepts."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions.numeric import ratio_half_away
from martforge.functions.payload import is_object, parse_payload, whole_number
from martforge.plans.loads import clustered_fact_layout
from martforge.plans.maintenance import cascade_delete_store_job
from martforge.plans.mart import build_mart, mart_full_load
from martforge.sources.storage import VersionedTables
from martforge.sources.tables import Catalog


def test_second_load_has_the_changed_sales(spark, data_dir, tmp_path):
    catalog = Catalog.load(spark, f"{data_dir}/sf0.001")

    def rows(loaded):
        return {r.table_name: r.row_count for r in mart_full_load(spark, loaded, str(tmp_path / "mart")).collect()}["fact_sales"]

    first = rows(catalog)
    half = rows(catalog.replace(sales=catalog.sales.where("id % 2 = 0")))
    assert 0 < half < first


def test_running_an_older_load_again_keeps_the_current_one(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    for version in ("r1", "r2", "r1"):
        tables.write(version, "t", lambda: spark.range(3))
        tables.publish(version)
    assert tables.current() == "r2" and tables.was_published("r1") and not tables.was_published("r3")


@pytest.mark.parametrize("raw, expected", [
    ('{"price": 5}', True), (' {"price": 5}\n', True), ("{}", True), ("{'price': 5}", False), ('{"price": 5} and more', False),
    ('{"price": 5}{"price": 6}', False), ('{"price": 5},{"price": 6}', False), ('{"price": 5}] x', False), ("[]", False),
    ("5", False), ("null", False), ("", False), (None, False)])
def test_payload_is_one_json_object(spark, raw, expected):
    # Payloads made up for the test.
    found = spark.createDataFrame([(raw,)], "raw string").select(is_object(parse_payload(F.col("raw")))).first()[0]
    assert found == expected


def test_number_with_a_line_break_is_none(spark):
    df = spark.createDataFrame([("7\n",), ("7",)], "x string")
    assert [r[0] for r in df.select(whole_number(F.col("x"))).collect()] == [None, 7]


def test_ratio_of_large_amounts(spark):
    df = spark.createDataFrame([(Decimal("9900000000000.00"), 1), (Decimal("-1.00"), 3), (Decimal("2.00"), 3)], "a decimal(15,2), b int")
    got = [r[0] for r in df.select(ratio_half_away(F.col("a"), F.col("b"), 6)).collect()]
    assert got == [Decimal("9900000000000.000000"), Decimal("-0.333333"), Decimal("0.666667")]


def test_deleting_no_store_deletes_nothing(spark, data_dir):
    assert {r.rows_deleted for r in cascade_delete_store_job(spark, f"{data_dir}/sf0.001", []).collect()} == {0}


def test_clustered_layout_grows_with_its_rows(spark, data_dir, tmp_path):
    fact = build_mart(spark, Catalog.load(spark, f"{data_dir}/sf0.001"))[0].fact_sales
    files = []
    for rows in (100_000, 100):
        stored = clustered_fact_layout(fact, str(tmp_path / f"wide{rows}"), str(tmp_path / f"narrow{rows}"), rows)
        files.append(stored.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).distinct().count())
    assert files[0] == 1 and files[1] > 5
