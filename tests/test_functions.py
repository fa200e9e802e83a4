"""Column helpers: exact rounding, byte sizes, calendar names and payload fields."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.functions.calendar import day_name, day_of_week, month_name
from martforge.functions.numeric import ratio_half_away
from martforge.functions.payload import field_text, is_object, parse_payload, whole_number
from martforge.functions.text import size_pretty
from martforge.plans.staging import quarantine_reason


def test_ratio_rounds_half_away_from_zero_once(spark):
    rows = [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("0.00")),
            (Decimal("2.00"), Decimal("3.00")), (Decimal("100.50"), Decimal("-1.00"))]
    df = spark.createDataFrame(rows, "n decimal(15,2), d decimal(15,2)")
    got = [r[0] for r in df.select(ratio_half_away(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), None, Decimal("0.67"), Decimal("-100.50")]


def test_size_pretty(spark):
    sizes = [0, 10239, 10240, 16384, 20478 * 512, 20479 * 512, 10 * 1024 ** 3, 2 ** 62]
    df = spark.createDataFrame([(s,) for s in sizes], "b long")
    got = [r[0] for r in df.select(size_pretty(F.col("b"))).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "16 kB", "10239 kB", "10 MB", "10 GB", "4096 PB"]


def test_calendar_names_are_padded_and_sunday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2026, 5, 3),), (dt.date(2024, 2, 29),)], "d date")
    got = df.select(month_name(F.col("d")), day_name(F.col("d")), day_of_week(F.col("d"))).collect()
    assert got[0] == ("May      ", "Sunday   ", 0)
    assert got[1] == ("February ", "Thursday ", 4)


def test_payload_fields(spark):
    # Made-up payloads covering the dirty forms staged imports arrive in.
    payloads = [
        '{"product_name": "a", "price": 5, "stock": -3}',
        '{"product_name": "b", "price": 5, "price": 7}',
        '{"product_name": null, "price": 1.5, "stock": "12"}',
        '{"product_name": "c", "price": 99999999999999999999, "stock": 3000000000}',
        '{"product_name": "d", "price": "42", "stock": true}',
        '{"product_name": "e", "price": 12',
        'not json: e',
        '{"product_name": " \\t ", "price": 1}',
        '{"product_name": 12, "extra": [1, 2]}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, raw string")
    j = parse_payload(F.col("raw"))
    rows = df.select("id", is_object(j).alias("obj"), field_text(j, "product_name").alias("name"),
                     whole_number(field_text(j, "price"), 64).alias("price"),
                     whole_number(field_text(j, "stock"), 32).alias("stock"),
                     quarantine_reason(F.col("raw")).alias("reason")).orderBy("id").collect()
    assert [(r.obj, r.name, r.price, r.stock, r.reason) for r in rows] == [
        (True, "a", 5, -3, None),
        (True, "b", 7, None, None),
        (True, None, None, 12, "missing_name"),
        (True, "c", None, None, "bad_price"),
        (True, "d", 42, None, "bad_stock"),
        (False, None, None, None, "not_json"),
        (False, None, None, None, "not_json"),
        (True, " \t ", 1, None, "missing_name"),
        (True, "12", None, None, None),
    ]
