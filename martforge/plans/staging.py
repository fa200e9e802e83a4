"""Staged product imports: extraction, clamping and quarantine of JSON payloads.

Payload fields are read by ``martforge.functions.payload`` (last duplicate key wins;
whole numbers only). All three jobs are row-wise projections and filters, so they run
as narrow stages with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.payload import field_text, is_object, parse_payload, whole_number
from martforge.session import new_work_dir
from martforge.sources.storage import write_table
from martforge.sources.tables import read_table

PENDING = "pending"
BLANK_EDGES = r"(?U)^\s+|\s+$"


def pending(staging: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'pending' (case and blanks matter; null is not)."""
    return staging.filter(F.col("status") == F.lit(PENDING))


def staging_pending_extract(staging: DataFrame) -> DataFrame:
    """Pending imports with the payload's product name and whole-number price."""
    j = parse_payload(F.col("raw_data"))
    return pending(staging).select(
        "id", "source_system", field_text(j, "product_name").alias("extracted_name"),
        whole_number(field_text(j, "price"), 64).alias("extracted_price"), "imported_at")


def cleaned_fields(raw: Column) -> list[Column]:
    """product_name, raw and clamped price (64-bit) and stock (32-bit) of a payload column."""
    j = parse_payload(raw)
    price = whole_number(field_text(j, "price"), 64)
    stock = whole_number(field_text(j, "stock"), 32)
    return [field_text(j, "product_name").alias("product_name"), price.alias("raw_price"), stock.alias("raw_stock"),
            F.when(price < 0, F.lit(0).cast("bigint")).otherwise(price).alias("cleaned_price"),
            F.when(stock < 0, F.lit(0).cast("int")).otherwise(stock).alias("cleaned_stock")]


def staging_clean_imports(staging: DataFrame) -> DataFrame:
    """Pending imports with negative prices and stock clamped to zero."""
    return pending(staging).select("id", *cleaned_fields(F.col("raw_data")))


def quarantine_reason(raw: Column) -> Column:
    """First failing reason of a payload, or null when it reads into name, price and stock."""
    j = parse_payload(raw)
    name = field_text(j, "product_name")
    price = field_text(j, "price")
    stock = field_text(j, "stock")
    blank_name = name.isNull() | (F.length(F.regexp_replace(name, BLANK_EDGES, "")) == 0)
    return (F.when(~is_object(j), F.lit("not_json"))
            .when(blank_name, F.lit("missing_name"))
            .when(price.isNotNull() & whole_number(price, 64).isNull(), F.lit("bad_price"))
            .when(stock.isNotNull() & whole_number(stock, 32).isNull(), F.lit("bad_stock")))


def staging_quarantine(staging: DataFrame) -> DataFrame:
    """Imports of any status whose payload fails, with the first failing reason."""
    return (staging.select("id", "status", quarantine_reason(F.col("raw_data")).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def staging_pending_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_pending_extract(read_table(spark, tables_dir, "staging_raw_imports"))


def staging_clean_imports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_clean_imports(read_table(spark, tables_dir, "staging_raw_imports"))


def staging_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined imports to their own table and return it as stored."""
    out = f"{new_work_dir(spark, 'staging')}/staging_quarantine"
    write_table(staging_quarantine(read_table(spark, tables_dir, "staging_raw_imports")), out)
    return spark.read.parquet(out)
