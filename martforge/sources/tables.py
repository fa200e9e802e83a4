"""Reading source tables with their declared schemas.

A table named ``t`` lives at ``{tables_dir}/t.parquet`` (a file or a folder of files).
Reads always pass the declared schema, so no file is opened for inference and Catalyst
can push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.schemas import SOURCE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def distinct_sales(sales: DataFrame) -> DataFrame:
    """Sale lines with redelivered copies removed.

    Rows that share an ``id`` are exact copies, so keeping any one per id is exact.
    Grouping on the product and date as well gives the same rows, and lets a later filter
    on those columns (a month, a product set) reach the Parquet scan instead of waiting
    above the deduplication. The aggregation is partial per task before its shuffle.
    """
    return sales.dropDuplicates(["id", "product_id", "sale_date"])


@dataclass(frozen=True)
class Catalog:
    """The normalized source tables of one data set, as lazy DataFrames."""

    stores: DataFrame
    categories: DataFrame
    products: DataFrame
    inventory: DataFrame
    sales: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Catalog":
        return cls(
            stores=read_table(spark, tables_dir, "stores"),
            categories=read_table(spark, tables_dir, "categories"),
            products=read_table(spark, tables_dir, "products"),
            inventory=read_table(spark, tables_dir, "inventory"),
            sales=read_table(spark, tables_dir, "sales_transactions"),
        )

    def replace(self, **tables: DataFrame) -> "Catalog":
        values = {name: getattr(self, name) for name in ("stores", "categories", "products", "inventory", "sales")}
        values.update(tables)
        return Catalog(**values)


def active_products(products: DataFrame) -> DataFrame:
    """Products whose status is exactly 'active' (case and blanks matter; null is not)."""
    return products.filter(F.col("status") == F.lit("active"))
