"""Catalogue ingest: declared schemas, column defaults, validation and quarantine.

Each file is read with its declared schema. Columns the file does not have take their
declared defaults (a null the file does hold stays null), which is decided from the
file's own footer schema. A row is bad when it breaks a required-column, value or length
rule, repeats a key (or a sku, where the lowest id keeps it), or references a parent
that is not itself clean; categories whose parent chain leads to a bad category are bad
too, found by repeated anti-joins until nothing changes. Bad rows go to one quarantine
table with all their reasons and the row as JSON; clean rows are written unchanged, and
the four clean tables are published together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.quality import predicate_rules
from martforge.session import checkpoint_root
from martforge.sources.schemas import COLUMN_DEFAULTS, REQUIRED_COLUMNS, SOURCE_SCHEMAS, TEXT_LIMITS
from martforge.sources.storage import VersionedTables, new_version, run_together
from martforge.sources.tables import table_path

CATALOG_TABLES = ("stores", "categories", "products", "inventory")
LOAD_TIME = dt.datetime(2027, 1, 1)


def read_with_defaults(spark: SparkSession, path: str, name: str, load_time: dt.datetime) -> DataFrame:
    """Read a file with the declared schema; absent columns take their declared defaults."""
    present = set(spark.read.parquet(path).columns)
    df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
    fills = {}
    for field in SOURCE_SCHEMAS[name].fields:
        if field.name in present or field.name not in COLUMN_DEFAULTS.get(name, {}):
            continue
        value = COLUMN_DEFAULTS[name][field.name]
        fills[field.name] = (F.lit(load_time) if value == "load_time" else F.lit(value)).cast(field.dataType)
    return df.withColumns(fills) if fills else df


def _own_reasons(df: DataFrame, name: str) -> Column:
    """Array of the rule names a row breaks on its own (no references)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED_COLUMNS.get(name, [])]
    checks += [F.when(F.coalesce(~cond, F.lit(False)), F.lit(rule))
               for rule, (table, cond) in predicate_rules().items() if table == name]
    checks += [F.when(F.char_length(F.col(c)) > limit, F.lit(f"length:{c}"))
               for c, limit in TEXT_LIMITS.get(name, {}).items()]
    return F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")


def _with_key_reasons(df: DataFrame, name: str) -> DataFrame:
    ids = df.groupBy("id").agg(F.count(F.lit(1)).alias("_id_rows"))
    out = df.join(ids, "id", "left").withColumn(
        "_key", F.when(F.col("_id_rows") > 1, F.lit("unique:id")))
    if name == "products":
        first_sku = df.filter(F.col("sku").isNotNull()).groupBy("sku").agg(F.min("id").alias("_sku_owner"))
        out = out.join(first_sku, "sku", "left").withColumn(
            "_sku", F.when(F.col("sku").isNotNull() & (F.col("id") != F.col("_sku_owner")), F.lit("unique:sku")))
    else:
        out = out.withColumn("_sku", F.lit(None).cast("string"))
    return out


def _reference_reason(df: DataFrame, col: str, parents: DataFrame, reason: str) -> DataFrame:
    """Add ``_ref_<col>``: ``reason`` when a non-null ``col`` names no clean parent id."""
    clean_ids = parents.select(F.col("id").alias(f"_p_{col}"), F.lit(True).alias(f"_ok_{col}")).distinct()
    joined = df.join(clean_ids, F.col(col) == F.col(f"_p_{col}"), "left")
    return joined.withColumn(f"_ref_{col}", F.when(F.col(col).isNotNull() & F.col(f"_ok_{col}").isNull(),
                                                   F.lit(reason))).drop(f"_p_{col}", f"_ok_{col}")


def _split(df: DataFrame, name: str, refs: list[tuple[str, DataFrame]]) -> DataFrame:
    """The table with ``_reasons``: every rule a row breaks (empty when clean)."""
    out = _with_key_reasons(df.withColumn("_own", _own_reasons(df, name)), name)
    ref_cols = []
    for col, parents in refs:
        out = _reference_reason(out, col, parents, f"foreign_key:{col}")
        ref_cols.append(F.col(f"_ref_{col}"))
    extra = F.filter(F.array(F.col("_key"), F.col("_sku"), *ref_cols), lambda x: x.isNotNull())
    return out.withColumn("_reasons", F.concat(F.col("_own"), extra))


def _clean_categories(categories: DataFrame) -> DataFrame:
    """Categories with their reasons; a parent that is not clean makes its children bad."""
    base = _split(categories, "categories", []).checkpoint()
    clean = base.filter(F.size("_reasons") == 0).select("id", "parent_id")
    while True:
        ids = clean.select(F.col("id").alias("_pid"))
        orphaned = (clean.filter(F.col("parent_id").isNotNull())
                    .join(ids, F.col("parent_id") == F.col("_pid"), "left_anti").select("id"))
        if orphaned.isEmpty():
            break
        clean = clean.join(orphaned, "id", "left_anti").checkpoint()
    checked = _reference_reason(base, "parent_id", clean, "foreign_key:parent_id")
    reason = F.filter(F.array("_ref_parent_id"), lambda x: x.isNotNull())
    return checked.withColumn("_reasons", F.concat("_reasons", reason)).drop("_ref_parent_id")


def catalog_ingest(spark: SparkSession, source_dir: str, out_root: str, version: str | None = None,
                   load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    """Validate and load the four catalogue tables; return rows read, loaded, quarantined.

    Each load is a new version; name one only to resume a load that was stopped.
    """
    version = version or new_version()
    checkpoint_root(spark)
    raw = {n: read_with_defaults(spark, table_path(source_dir, n), n, load_time) for n in CATALOG_TABLES}
    stores = _split(raw["stores"], "stores", []).checkpoint()
    categories = _clean_categories(raw["categories"]).checkpoint()
    clean_stores = stores.filter(F.size("_reasons") == 0)
    clean_categories = categories.filter(F.size("_reasons") == 0)
    products = _split(raw["products"], "products",
                      [("store_id", clean_stores), ("category_id", clean_categories)]).checkpoint()
    inventory = _split(raw["inventory"], "inventory",
                       [("product_id", products.filter(F.size("_reasons") == 0))]).checkpoint()
    checked = {"stores": stores, "categories": categories, "products": products, "inventory": inventory}

    tables = VersionedTables(spark, out_root)
    quarantine = []
    writes = []
    for name, df in checked.items():
        cols = [f.name for f in SOURCE_SCHEMAS[name].fields]
        writes.append(lambda n=name, d=df, c=cols: tables.write(
            version, n, lambda: d.filter(F.size("_reasons") == 0).select(*c)))
        quarantine.append(df.filter(F.size("_reasons") > 0).select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.col("_reasons").alias("reasons"),
            F.to_json(F.struct(*cols)).alias("record")))
    writes.append(lambda: tables.write(version, "quarantine", lambda: reduce(DataFrame.unionByName, quarantine)))
    run_together(writes)
    tables.publish(version)
    stored_quarantine = tables.read("quarantine", version)
    bad = stored_quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    parts = [raw[name].agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("table_name"), "rows_read")
             .join(tables.read(name, version).agg(F.count(F.lit(1)).alias("rows_loaded"))
                   .select(F.lit(name).alias("table_name"), "rows_loaded"), "table_name")
             for name in CATALOG_TABLES]
    return (reduce(DataFrame.unionByName, parts).join(bad, "table_name", "left")
            .select("table_name", "rows_read", "rows_loaded",
                    F.coalesce(F.col("rows_quarantined"), F.lit(0)).alias("rows_quarantined")))
