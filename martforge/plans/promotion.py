"""Moving staged imports on: clean ones become catalogue products, the others fail with a reason.

One run changes two tables, products and imports. Neither is rewritten: a run stores the new
products and the new import states together as a layer and publishes both with one marker, so
readers see both changes or neither. What a published run judged is no longer pending, and a
run that stopped can be started again, so nothing is promoted twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.payload import field_text, parse_payload
from martforge.operators.merge import assign_new_keys
from martforge.plans.mart import written_once
from martforge.plans.staging import cleaned_fields, pending, quarantine_reason
from martforge.session import new_work_dir
from martforge.sources.schemas import MONEY, PRODUCTS, TEXT_LIMITS
from martforge.sources.storage import VersionedTables, new_version
from martforge.sources.tables import read_table

#: The largest whole price that a product can have.
MAX_PRICE = 10 ** (MONEY.precision - MONEY.scale) - 1
STATE = ("status", "error_message", "processed_at")
RUN_TIME = dt.datetime(2027, 1, 1)


def _layers(layers: VersionedTables, name: str) -> DataFrame | None:
    """Rows that all published runs stored under ``name``."""
    found = [layers.read(name, version) for version in layers.published()]
    return reduce(DataFrame.unionByName, found) if found else None


def current_imports(staging: DataFrame, layers: VersionedTables) -> DataFrame:
    """The staged imports with the states that published runs gave them."""
    judged = _layers(layers, "imports")
    if judged is None:
        return staging
    new = judged.select("id", F.struct(*STATE).alias("_new"))
    state = {c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)) for c in STATE}
    return staging.join(new, "id", "left").withColumns(state).select(*staging.columns)


def current_products(products: DataFrame, layers: VersionedTables) -> DataFrame:
    """The products and all that published runs added to them."""
    added = _layers(layers, "products")
    return products if added is None else products.unionByName(added.drop("import_id"))


def _failure(price: Column, name: Column, store: Column) -> Column:
    """Why an import cannot become a product, or null."""
    return (F.when(F.col("reason").isNotNull(), F.concat(F.lit("unreadable payload: "), "reason"))
            .when(price.isNull(), F.lit("no price")).when(price > MAX_PRICE, F.lit("price too large"))
            .when(F.length(name) > TEXT_LIMITS["products"]["name"], F.lit("name too long"))
            .when(store.isNull(), F.lit("unknown store")))


def judge_imports(imports: DataFrame, import_stores: DataFrame, stores: DataFrame, categories: DataFrame) -> DataFrame:
    """Pending imports as products to be, with ``failure``, the reason against it, or null.

    The category is the one of exactly the payload's name, of namesakes that with the lowest id.
    """
    raw = F.col("raw_data")
    rows = pending(imports).select(F.col("id").alias("import_id"), quarantine_reason(raw).alias("reason"), *cleaned_fields(raw),
                                   field_text(parse_payload(raw), "category").alias("_category"))
    senders = (import_stores.join(stores.select(F.col("id").alias("store_id")), "store_id", "left_semi")
               .groupBy("import_id").agg(F.min("store_id").alias("store_id")))
    named = categories.groupBy(F.col("name").alias("_category")).agg(F.min("id").alias("category_id"))
    found = rows.join(senders, "import_id", "left").join(named, "_category", "left")
    return found.select("import_id", "store_id", "category_id", F.col("product_name").alias("name"), "cleaned_price",
                        F.col("cleaned_stock").alias("stock_quantity"),
                        _failure(F.col("cleaned_price"), F.col("product_name"), F.col("store_id")).alias("failure"))


def promote_imports(staging: DataFrame, import_stores: DataFrame, stores: DataFrame, categories: DataFrame, products: DataFrame,
                    root: str, run_id: str | None = None, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Turn pending imports into products or fail them; return the products that this run added.

    New ids follow the highest product id in ascending import id. Name a run to resume it after a
    stop; a finished run returns its products again and changes nothing.
    """
    layers, run_id = VersionedTables(staging.sparkSession, root), run_id or new_version()
    if not layers.was_published(run_id):
        judged = written_once(judge_imports(current_imports(staging, layers), import_stores, stores, categories))
        now = F.lit(run_time).cast("timestamp_ntz")

        def added() -> DataFrame:
            fresh = (judged.where("failure IS NULL").withColumn("price", F.col("cleaned_price").cast(MONEY))
                     .withColumns({"status": F.lit("active"), "created_at": now, "updated_at": now}))
            keyed = assign_new_keys(fresh, "id", "import_id", after=current_products(products, layers))
            columns = [(F.col(f.name) if f.name in keyed.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in PRODUCTS]
            return keyed.select(*columns, "import_id")

        layers.write(run_id, "products", added)
        state = F.when(F.col("failure").isNull(), F.lit("success")).otherwise(F.lit("failed"))
        layers.write(run_id, "imports", lambda: judged.select(
            F.col("import_id").alias("id"), state.alias("status"), F.col("failure").alias("error_message"), now.alias("processed_at")))
        layers.publish(run_id)
    return layers.read("products", run_id).select("id", "import_id", "store_id", "category_id", "name", "price", "stock_quantity", "status")


def staging_promote_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, t) for t in ("staging_raw_imports", "import_stores", "stores", "categories", "products"))
    return promote_imports(*tables, root=new_work_dir(spark, "promotion"))
