"""Constraint checks as distributed data-quality jobs.

Parquet tables accept any value, so the constraints a database would enforce on write
(required columns, value rules, unique keys, foreign keys, text lengths) are checked
here as queries that return the violating rows with the rule they break. Each check is
a filter, an aggregation or an anti-join; none collects rows to the Spark driver.

Every check takes ``tables``: a mapping from table name to DataFrame. Repeated copies of
a sale line are one row for the row-level checks; as copies are equal, only violating lines
are deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.sources.schemas import (FOREIGN_KEYS, PRODUCT_STATUSES, REQUIRED_COLUMNS, STAGING_STATUSES,
                                       TEXT_LIMITS, UNIQUE_COLUMNS)
from martforge.sources.tables import distinct_sales

SALES = "sales_transactions"


def _once(name: str, rows: DataFrame) -> DataFrame:
    return distinct_sales(rows) if name == SALES else rows


def _violations(tables: Mapping[str, DataFrame], name: str, rules: list[tuple[Column, Column]]) -> DataFrame:
    """One row per row of a table and rule that it breaks: table_name, row_id and the rule's fields.

    ``rules`` pairs the condition that marks a violation with a struct that describes it. All
    rules of a table share one scan, and their conditions reach it.
    """
    broken = F.array_compact(F.array(*[F.when(condition, described) for condition, described in rules]))
    rows = tables[name].where(reduce(or_, [condition for condition, _ in rules])).withColumn("_broken", broken)
    return _once(name, rows).select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.inline("_broken"))


def _union(frames: list[DataFrame], empty_schema: str, spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], empty_schema)
    return reduce(DataFrame.unionByName, frames)


def _spark(tables: Mapping[str, DataFrame]):
    return next(iter(tables.values())).sparkSession


def check_not_null(tables: Mapping[str, DataFrame],
                   required: Mapping[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """(table_name, row_id, column_name) for each required column left null."""
    frames = [_violations(tables, table, [(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"))) for c in cols])
              for table, cols in required.items() if table in tables and cols]
    return _union(frames, "table_name string, row_id bigint, column_name string", _spark(tables))


def predicate_rules() -> dict[str, tuple[str, Column]]:
    """rule name -> (table, condition that must hold). A null condition passes."""
    return {
        "products_price_nonneg": ("products", F.col("price") >= 0),
        "products_stock_nonneg": ("products", F.col("stock_quantity") >= 0),
        "products_status_domain": ("products", F.col("status").isin(*PRODUCT_STATUSES)),
        "inventory_quantity_nonneg": ("inventory", F.col("quantity") >= 0),
        "staging_status_domain": ("staging_raw_imports", F.col("status").isin(*STAGING_STATUSES)),
        "sales_quantity_positive": (SALES, F.col("quantity_sold") > 0),
        "sales_price_nonneg": (SALES, F.col("unit_price_at_sale") >= 0),
    }


def check_predicate(tables: Mapping[str, DataFrame], rules: Mapping[str, tuple[str, Column]] | None = None) -> DataFrame:
    """(table_name, row_id, rule_name) for each row whose rule evaluates to false."""
    by_table: dict[str, list[tuple[Column, Column]]] = {}
    for rule, (table, holds) in (rules or predicate_rules()).items():
        if table in tables:
            by_table.setdefault(table, []).append((~holds, F.struct(F.lit(rule).alias("rule_name"))))
    frames = [_violations(tables, table, found) for table, found in by_table.items()]
    return _union(frames, "table_name string, row_id bigint, rule_name string", _spark(tables))


def check_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Both row-level checks in one scan of each table: (table_name, row_id, rule).

    A rule is ``not_null:`` and the column, or the name of the value rule.
    """
    by_table: dict[str, list[tuple[Column, Column]]] = {}
    for table, cols in REQUIRED_COLUMNS.items():
        by_table[table] = [(F.col(c).isNull(), F.struct(F.lit(f"not_null:{c}").alias("rule"))) for c in cols]
    for rule, (table, holds) in predicate_rules().items():
        by_table.setdefault(table, []).append((~holds, F.struct(F.lit(rule).alias("rule"))))
    frames = [_violations(tables, table, found) for table, found in by_table.items() if table in tables and found]
    return _union(frames, "table_name string, row_id bigint, rule string", _spark(tables))


def check_unique(tables: Mapping[str, DataFrame], unique: Mapping[str, list[str]] = UNIQUE_COLUMNS) -> DataFrame:
    """(table_name, column_name, key_value, occurrences) for values held by two or more rows.

    Every stored row counts, identical copies included; nulls never collide.
    """
    frames = []
    for table, cols in unique.items():
        if table not in tables:
            continue
        for col in cols:
            frames.append(tables[table].filter(F.col(col).isNotNull())
                          .groupBy(F.col(col).cast("string").alias("key_value"))
                          .agg(F.count(F.lit(1)).alias("occurrences"))
                          .filter(F.col("occurrences") > 1)
                          .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                  "key_value", "occurrences"))
    return _union(frames, "table_name string, column_name string, key_value string, occurrences bigint",
                  _spark(tables))


def check_foreign_key(tables: Mapping[str, DataFrame], keys: list[tuple[str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """(table_name, row_id, column_name, missing_value) for non-null references with no parent."""
    frames = []
    for child, col, parent in keys:
        if child not in tables or parent not in tables:
            continue
        parents = tables[parent].select(F.col("id").alias("_parent_id")).filter(F.col("_parent_id").isNotNull())
        orphans = _once(child, tables[child].filter(F.col(col).isNotNull())
                        .join(parents, F.col(col) == F.col("_parent_id"), "left_anti"))
        frames.append(orphans.select(F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
                                     F.lit(col).alias("column_name"), F.col(col).alias("missing_value")))
    return _union(frames, "table_name string, row_id bigint, column_name string, missing_value bigint",
                  _spark(tables))


def check_type_bounds(tables: Mapping[str, DataFrame], limits: Mapping[str, dict[str, int]] = TEXT_LIMITS) -> DataFrame:
    """(table_name, row_id, column_name, length) for text longer than its declared limit."""
    frames = [_violations(tables, table, [
        (F.char_length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.char_length(c).cast("int").alias("length")))
        for c, limit in cols.items()]) for table, cols in limits.items() if table in tables and cols]
    return _union(frames, "table_name string, row_id bigint, column_name string, length int", _spark(tables))
