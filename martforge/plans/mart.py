"""The sales star schema: calendar, store, category, product and customer dimensions and
the sales fact.

Dimensions are type 1: a later load overwrites the listed attributes and keeps surrogate
keys, numbering new natural keys after the current maximum (``operators.merge``). The
fact is rebuilt wholly on each load: one row per distinct sale id whose product, store,
category and date resolve, keyed 1..n by transaction id.

Every lookup the fact needs is first folded into one row per product (product, store
and category keys), so the large sales table takes part in a single join with the
product lookup and a broadcast join with the bounded calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.calendar import day_name, day_of_week, month_name, month_start
from martforge.operators.joins import broadcast_if_small
from martforge.operators.merge import upsert
from martforge.operators.sequence import number_rows
from martforge.session import new_work_dir
from martforge.sources.schemas import DIM_CATEGORY, DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, MONEY
from martforge.sources.storage import VersionedTables, new_version, run_together, write_table
from martforge.sources.tables import Catalog, distinct_sales, read_table

CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
WEEKEND_DAYS = (0, 6)  # Sunday and Saturday
#: The four days of the Persian new year that are public holidays.
NEW_YEAR_2026 = tuple(dt.date(2026, 3, day) for day in range(21, 25))
MART_TABLES = ("dim_product", "dim_store", "dim_time", "dim_category", "fact_sales")
DROP_REASONS = ("unknown_product", "unknown_store", "unknown_category", "outside_calendar", "bad_quantity")


def _cols(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


# Dimensions.

def calendar_days(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                  weekend_days: tuple[int, ...] = WEEKEND_DAYS, holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Calendar attributes of every day from ``start`` to ``end`` (no key)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        "full_date", F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        month_name(d).alias("month_name"), F.dayofmonth(d).alias("day"), day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"), day_of_week(d).isin(*weekend_days).alias("is_weekend"),
        d.isin(*holidays).alias("is_holiday"))


def build_dim_time(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                   weekend_days: tuple[int, ...] = WEEKEND_DAYS, existing: DataFrame | None = None,
                   holidays: Iterable[dt.date] = ()) -> DataFrame:
    """One row per day from ``start`` to ``end``; dates already in ``existing`` are kept.

    ``holidays`` are public holidays; repeated ones and those outside the calendar have no effect.

    The calendar has one row per day, so its size is bounded by the date range.
    """
    rows = calendar_days(spark, start, end, weekend_days, holidays)
    offset = 0
    if existing is not None:
        rows = rows.join(existing.select("full_date"), "full_date", "left_anti")
        offset = existing.agg(F.max("time_key")).first()[0] or 0
    # One row per day: the calendar is bounded by its date range, so one window numbers it.
    keyed = rows.withColumn("time_key", (F.row_number().over(Window.orderBy("full_date")) + offset).cast("long"))
    keyed = keyed.select("time_key", "full_date", "year", "quarter", "month", "month_name", "day",
                         "day_of_week", "day_name", "is_weekend", "is_holiday")
    return keyed if existing is None else existing.unionByName(keyed)


def sales_calendar(sales: DataFrame, holidays: Iterable[dt.date] = ()) -> DataFrame:
    """The calendar of all years with sales, from the first day of the first to the last of the last."""
    first, last = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    if first is None:
        return build_dim_time(sales.sparkSession, holidays=holidays).limit(0)
    return build_dim_time(sales.sparkSession, first.replace(month=1, day=1), last.replace(month=12, day=31), holidays=holidays)


def store_attributes(stores: DataFrame) -> DataFrame:
    return stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"),
                         "address", "phone", "created_at")


def category_attributes(categories: DataFrame) -> DataFrame:
    """Categories with their parent's name (null when parent_id is null or names none)."""
    parents = categories.select(F.col("id").alias("_pid"), F.col("name").alias("parent_category_name"))
    return (categories.join(parents, F.col("parent_id") == F.col("_pid"), "left")
            .select(F.col("id").alias("category_id"), F.col("name").alias("category_name"),
                    "parent_category_name", "level"))


def load_dim_store(stores: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert stores on store_id; a later load changes name, address and phone only."""
    source = store_attributes(stores)
    return upsert(existing, source, "store_key", "store_id", ["store_name", "address", "phone"], _cols(DIM_STORE),
                  bounds_from=stores.select(F.col("id").alias("store_id")))


def load_dim_category(categories: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert categories with their parent's name; ``level`` keeps its first loaded value."""
    source = category_attributes(categories)
    return upsert(existing, source, "category_key", "category_id", ["category_name", "parent_category_name"],
                  _cols(DIM_CATEGORY), bounds_from=categories.select(F.col("id").alias("category_id")))


def product_attributes(products: DataFrame, categories: DataFrame, stores: DataFrame) -> DataFrame:
    """Products with their store and category resolved (both null when the id names none)."""
    store_names = stores.select(F.col("id").alias("_sid"), F.col("name").alias("store_name"))
    cat_names = categories.select(F.col("id").alias("_cid"), F.col("name").alias("category_name"))
    return (products.join(store_names, F.col("store_id") == F.col("_sid"), "left")
            .join(cat_names, F.col("category_id") == F.col("_cid"), "left")
            .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_name",
                    "store_name", F.col("_sid").alias("store_id"), F.col("_cid").alias("category_id"),
                    "price", "status", "created_at"))


def load_dim_product(products: DataFrame, categories: DataFrame, stores: DataFrame,
                     existing: DataFrame | None = None) -> DataFrame:
    """Upsert every product, any status; a later load changes all but created_at and the key."""
    source = product_attributes(products, categories, stores)
    updates = [c for c in _cols(DIM_PRODUCT) if c not in ("product_key", "product_id", "created_at")]
    return upsert(existing, source, "product_key", "product_id", updates, _cols(DIM_PRODUCT),
                  bounds_from=products.select(F.col("id").alias("product_id")))


def load_dim_customer(shoppers: DataFrame, load_time: dt.datetime, existing: DataFrame | None = None) -> DataFrame:
    """Upsert shoppers keyed by customer_id; ``etl_created_at`` keeps the first load time."""
    source = shoppers.select(F.col("id").alias("customer_id"), "full_name", "email", "city", "registration_date",
                             "age_group", F.lit(load_time).cast("timestamp_ntz").alias("etl_created_at"))
    updates = ["full_name", "email", "city", "registration_date", "age_group"]
    return upsert(existing, source, "customer_key", "customer_id", updates, _cols(DIM_CUSTOMER),
                  bounds_from=shoppers.select(F.col("id").alias("customer_id")))


# The fact.

def product_lookup(dim_product: DataFrame, dim_store: DataFrame, dim_category: DataFrame) -> DataFrame:
    """One row per product: product, store and category keys (null when unresolved)."""
    store_keys = dim_store.select(F.col("store_id").alias("_sid"), "store_key")
    cat_keys = dim_category.select(F.col("category_id").alias("_cid"), "category_key")
    return (dim_product.select("product_id", "product_key", "store_id", "category_id")
            .join(store_keys, F.col("store_id") == F.col("_sid"), "left")
            .join(cat_keys, F.col("category_id") == F.col("_cid"), "left")
            .select(F.col("product_id").alias("_lookup_product_id"), "product_key", "store_key", "category_key"))


def classify_sales(sales: DataFrame, lookup: DataFrame, dim_time: DataFrame,
                   lookup_size: DataFrame | None = None) -> DataFrame:
    """Distinct sale lines with their dimension keys and the first reason they cannot load.

    The product lookup is broadcast when ``lookup_size`` (the product table it comes
    from) proves it small; otherwise the sales side is shuffled on product id.
    """
    days = F.broadcast(dim_time.select(F.col("full_date").alias("_day"), "time_key"))
    lookup = broadcast_if_small(lookup, lookup_size)
    rows = (distinct_sales(sales)
            .join(lookup, F.col("product_id") == F.col("_lookup_product_id"), "left")
            .join(days, F.col("sale_date") == F.col("_day"), "left"))
    reason = (F.when(F.col("_lookup_product_id").isNull(), F.lit("unknown_product"))
              .when(F.col("store_key").isNull(), F.lit("unknown_store"))
              .when(F.col("category_key").isNull(), F.lit("unknown_category"))
              .when(F.col("time_key").isNull(), F.lit("outside_calendar"))
              .when(F.col("quantity_sold") <= 0, F.lit("bad_quantity")))
    return rows.withColumn("reason", reason).drop("_lookup_product_id", "_day")


def fact_rows(classified: DataFrame) -> DataFrame:
    """Fact rows without ``sales_key``: loaded lines with keys and exact amounts.

    ``total_amount`` is cast to ``decimal(15,2)``; under ANSI mode an amount that does
    not fit raises instead of being stored wrong.
    """
    loaded = classified.filter(F.col("reason").isNull())
    amount = F.col("quantity_sold").cast(T.DecimalType(10, 0)) * F.col("unit_price_at_sale")
    return loaded.select(
        "product_key", "store_key", "time_key", "category_key", "quantity_sold",
        F.col("unit_price_at_sale").cast(MONEY).alias("unit_price"), amount.cast(MONEY).alias("total_amount"),
        F.lit(0).cast(MONEY).alias("discount_amount"), F.col("id").alias("transaction_id"), "sale_date",
        "basket_id", "customer_id")


def written_once(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new work folder and read from there, for plans that use them repeatedly."""
    folder = new_work_dir(rows.sparkSession, "rows")
    write_table(rows, folder)
    return rows.sparkSession.read.parquet(folder)


def key_fact(rows: DataFrame) -> DataFrame:
    """Number fact rows 1..n by ascending transaction id.

    Numbering reads ``rows`` more than once, so they should be stored, not a plan over the sales.
    """
    keyed = number_rows(rows, "sales_key", [("transaction_id", True)])
    return keyed.select("sales_key", "product_key", "store_key", "time_key", "category_key", "quantity_sold",
                        "unit_price", "total_amount", "discount_amount", "transaction_id", "sale_date",
                        "basket_id", "customer_id")


def dropped_sales(classified: DataFrame) -> DataFrame:
    """Sale lines the fact load drops, with the first reason."""
    return (classified.filter(F.col("reason").isNotNull())
            .select(F.col("id").alias("transaction_id"), "product_id", "sale_date", "reason"))


class Mart:
    """The five mart tables as DataFrames (lazy plans or stored tables).

    A table may be given as a zero-argument function; it is built on first use, so a
    report that reads two tables never constructs the other three.
    """

    def __init__(self, dim_time, dim_store, dim_category, dim_product, fact_sales):
        self._tables = {"dim_time": dim_time, "dim_store": dim_store, "dim_category": dim_category,
                        "dim_product": dim_product, "fact_sales": fact_sales}

    def table(self, name: str) -> DataFrame:
        value = self._tables[name]
        if not isinstance(value, DataFrame):
            value = self._tables[name] = value()
        return value

    dim_time = property(lambda self: self.table("dim_time"))
    dim_store = property(lambda self: self.table("dim_store"))
    dim_category = property(lambda self: self.table("dim_category"))
    dim_product = property(lambda self: self.table("dim_product"))
    fact_sales = property(lambda self: self.table("fact_sales"))

    @classmethod
    def read(cls, tables: VersionedTables, version: str | None = None) -> "Mart":
        version = version or tables.current()
        return cls(**{name: (lambda n=name: tables.read(n, version)) for name in MART_TABLES})


def _natural_key_lookup(catalog: Catalog) -> DataFrame:
    """product id -> product, store and category keys when every key is its natural id."""
    store_ids = catalog.stores.select(F.col("id").alias("store_key"))
    cat_ids = catalog.categories.select(F.col("id").alias("category_key"))
    return (catalog.products.select(F.col("id").alias("_lookup_product_id"), "store_id", "category_id")
            .join(store_ids, F.col("store_id") == F.col("store_key"), "left")
            .join(cat_ids, F.col("category_id") == F.col("category_key"), "left")
            .select("_lookup_product_id", F.col("_lookup_product_id").alias("product_key"), "store_key",
                    "category_key"))


def _natural_key_dims(spark: SparkSession, catalog: Catalog, start: dt.date, end: dt.date):
    def dim_time():
        days = calendar_days(spark, start, end)
        return days.select(F.datediff("full_date", F.lit(dt.date(1970, 1, 1))).cast("long").alias("time_key"), "*")

    def dim_store():
        return store_attributes(catalog.stores).select(F.col("store_id").alias("store_key"), "*")

    def dim_category():
        return category_attributes(catalog.categories).select(F.col("category_id").alias("category_key"), "*")

    def dim_product():
        return product_attributes(catalog.products, catalog.categories, catalog.stores).select(
            F.col("product_id").alias("product_key"), "*")
    return dim_time, dim_store, dim_category, dim_product


def build_mart(spark: SparkSession, catalog: Catalog, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END, with_sales_key: bool = True,
               surrogate_keys: bool = True) -> tuple[Mart, DataFrame]:
    """Build the mart from empty as lazy DataFrames; also return the classified sales.

    The rows of a fact with ``sales_key`` are written to a work folder on first use.

    Stored marts number every dimension 1..n by natural key. A report evaluated straight
    from the source tables never shows key values, so it may pass ``surrogate_keys=False``
    (each key equals its natural id, the date key counts days) and ``with_sales_key=False``:
    every row, name and measure stays the same, and no numbering pass runs.
    """
    if surrogate_keys:
        dim_time = build_dim_time(spark, start, end)
        dim_store = load_dim_store(catalog.stores)
        dim_category = load_dim_category(catalog.categories)
        dim_product = load_dim_product(catalog.products, catalog.categories, catalog.stores)
        lookup = product_lookup(dim_product, dim_store, dim_category)
        calendar = dim_time
    else:
        dim_time, dim_store, dim_category, dim_product = _natural_key_dims(spark, catalog, start, end)
        lookup = _natural_key_lookup(catalog)
        calendar = dim_time = dim_time()
    classified = classify_sales(catalog.sales, lookup, calendar, lookup_size=catalog.products)
    fact = (lambda: key_fact(written_once(fact_rows(classified)))) if with_sales_key else fact_rows(classified)
    return Mart(dim_time, dim_store, dim_category, dim_product, fact), classified


def mart_from_tables(spark: SparkSession, tables_dir: str, with_sales_key: bool = True,
                     surrogate_keys: bool = True) -> Mart:
    return build_mart(spark, Catalog.load(spark, tables_dir), with_sales_key=with_sales_key,
                      surrogate_keys=surrogate_keys)[0]


def report_mart(spark: SparkSession, tables_dir: str) -> Mart:
    """The mart's rows for reports that show no key values (no numbering passes)."""
    return mart_from_tables(spark, tables_dir, with_sales_key=False, surrogate_keys=False)


def mart_row_counts(mart: Mart) -> DataFrame:
    """(table_name, row_count) for the five mart tables."""
    parts = [mart.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name in MART_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_preview(mart: Mart, n: int = 5) -> DataFrame:
    """The ``n`` fact rows with the smallest sales_key, with product and store names."""
    head = mart.fact_sales.orderBy("sales_key").limit(n)
    return (head.join(mart.dim_product.select("product_key", "product_name"), "product_key", "left")
            .join(mart.dim_store.select("store_key", "store_name"), "store_key", "left")
            .join(F.broadcast(mart.dim_time.select("time_key", F.col("full_date").alias("day"))), "time_key", "left")
            .select("sales_key", "product_name", "store_name", F.col("day").alias("sale_date"), "quantity_sold",
                    "total_amount")
            .orderBy("sales_key"))


def first_keyed(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows with the keys that they have in the whole numbered fact."""
    head = rows.orderBy("transaction_id").limit(n)
    return head.withColumn("sales_key", F.row_number().over(Window.orderBy("transaction_id")).cast("long"))


def write_mart(spark: SparkSession, mart: Mart, root: str, version: str) -> VersionedTables:
    """Write the five tables into ``version`` and publish it only after all are written.

    A stopped run restarted with the same version skips tables already committed.
    """
    tables = VersionedTables(spark, root)
    for name in MART_TABLES:
        if name == "fact_sales":
            tables.write(version, name, lambda: mart.fact_sales.withColumn("sale_month", month_start(F.col("sale_date"))),
                         partition_by=["sale_month"], sort_within=["sale_month", "store_key", "time_key"])
        else:
            tables.write(version, name, lambda n=name: mart.table(n))
    tables.publish(version)
    return tables


def load_mart(spark: SparkSession, catalog: Catalog, root: str, version: str,
              start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> VersionedTables:
    """Load the mart from empty into ``version`` under ``root`` and publish it.

    Dimensions are written first; the fact is then keyed against the stored dimensions,
    so their numbering runs once and the fact's plan reads four small tables. A stopped
    load restarted with the same version skips every table already committed.
    """
    tables = VersionedTables(spark, root)
    builders = {
        "dim_time": lambda: build_dim_time(spark, start, end),
        "dim_store": lambda: load_dim_store(catalog.stores),
        "dim_category": lambda: load_dim_category(catalog.categories),
        "dim_product": lambda: load_dim_product(catalog.products, catalog.categories, catalog.stores),
    }
    # The four dimension writes are independent jobs; submitting them together lets the
    # scheduler overlap their small stages.
    run_together([lambda n=name, b=build: tables.write(version, n, b) for name, build in builders.items()])
    dims = {name: tables.read(name, version) for name in builders}

    def fact() -> DataFrame:
        lookup = product_lookup(dims["dim_product"], dims["dim_store"], dims["dim_category"])
        classified = classify_sales(catalog.sales, lookup, dims["dim_time"], lookup_size=catalog.products)
        keyed = key_fact(written_once(fact_rows(classified)))
        return keyed.withColumn("sale_month", month_start(F.col("sale_date")))
    tables.write(version, "fact_sales", fact, partition_by=["sale_month"],
                 sort_within=["sale_month", "store_key", "time_key"])
    tables.publish(version)
    return tables


def read_fact(tables: VersionedTables, version: str | None = None) -> DataFrame:
    return tables.read("fact_sales", version).drop("sale_month")


def mart_full_load(spark: SparkSession, catalog: Catalog, root: str, version: str | None = None) -> DataFrame:
    """Rebuild the mart from empty into ``root`` and return each published table's row count.

    Each load is a new version; name one only to resume a load that was stopped.
    """
    version = version or new_version()
    tables = load_mart(spark, catalog, root, version)
    stored = Mart(**{n: (read_fact(tables, version) if n == "fact_sales" else tables.read(n, version))
                     for n in MART_TABLES})
    return mart_row_counts(stored)


# Jobs.

def build_dim_time_job(spark: SparkSession, tables_dir: str, holidays: Iterable[dt.date] = NEW_YEAR_2026) -> DataFrame:
    out = f"{new_work_dir(spark, 'dim')}/dim_time"
    write_table(sales_calendar(read_table(spark, tables_dir, "sales_transactions"), holidays), out)
    return spark.read.parquet(out)


def load_dim_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'dim')}/dim_store"
    write_table(load_dim_store(read_table(spark, tables_dir, "stores")), out)
    return spark.read.parquet(out)


def load_dim_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'dim')}/dim_category"
    write_table(load_dim_category(read_table(spark, tables_dir, "categories")), out)
    return spark.read.parquet(out)


def load_dim_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Catalog.load(spark, tables_dir)
    out = f"{new_work_dir(spark, 'dim')}/dim_product"
    write_table(load_dim_product(c.products, c.categories, c.stores), out)
    return spark.read.parquet(out)


def load_dim_customer_job(spark: SparkSession, tables_dir: str,
                          load_time: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    out = f"{new_work_dir(spark, 'dim')}/dim_customer"
    write_table(load_dim_customer(read_table(spark, tables_dir, "shoppers"), load_time), out)
    return spark.read.parquet(out)


def load_fact_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write fact_sales partitioned by sale month plus the dropped lines; return the fact."""
    catalog = Catalog.load(spark, tables_dir)
    lookup = product_lookup(load_dim_product(catalog.products, catalog.categories, catalog.stores),
                            load_dim_store(catalog.stores), load_dim_category(catalog.categories))
    # Classified lines feed the numbering and two writes.
    classified = written_once(classify_sales(catalog.sales, lookup, build_dim_time(spark), lookup_size=catalog.products))
    work = new_work_dir(spark, "fact")
    fact = key_fact(fact_rows(classified))
    run_together([
        lambda: write_table(fact.withColumn("sale_month", month_start(F.col("sale_date"))), f"{work}/fact_sales",
                            ["sale_month"], ["sale_month", "store_key", "time_key"]),
        lambda: write_table(dropped_sales(classified), f"{work}/fact_dropped_sales")])
    return spark.read.parquet(f"{work}/fact_sales").drop("sale_month")


def fact_dropped_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, classified = build_mart(spark, Catalog.load(spark, tables_dir), with_sales_key=False, surrogate_keys=False)
    return dropped_sales(classified)


def mart_full_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_full_load(spark, Catalog.load(spark, tables_dir), new_work_dir(spark, "mart"))


def mart_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_row_counts(report_mart(spark, tables_dir))


def fact_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = report_mart(spark, tables_dir)
    return fact_preview(Mart(mart.dim_time, mart.dim_store, mart.dim_category, mart.dim_product,
                             first_keyed(mart.fact_sales)))


# Reference SQL (DuckDB dialect): the mart built from empty with defaults, as CTEs that
# report statements extend.

MART_SQL = """
with dim_time as (
  select row_number() over (order by d) as time_key, d as full_date, cast(year(d) as int) as year,
         cast(quarter(d) as int) as quarter, cast(month(d) as int) as month, rpad(monthname(d), 9, ' ') as month_name,
         cast(day(d) as int) as day, cast(dayofweek(d) as int) as day_of_week, rpad(dayname(d), 9, ' ') as day_name,
         dayofweek(d) in (0, 6) as is_weekend
  from (select cast(unnest(generate_series(date '2026-01-01', date '2026-12-31', interval 1 day)) as date) as d)
), dim_store as (
  select row_number() over (order by id) as store_key, id as store_id, name as store_name, address, phone, created_at
  from stores
), dim_category as (
  select row_number() over (order by c.id) as category_key, c.id as category_id, c.name as category_name,
         p.name as parent_category_name, c.level
  from categories c left join categories p on c.parent_id = p.id
), dim_product as (
  select row_number() over (order by p.id) as product_key, p.id as product_id, p.name as product_name,
         c.name as category_name, s.name as store_name, s.id as store_id, c.id as category_id, p.price, p.status,
         p.created_at
  from products p left join stores s on p.store_id = s.id left join categories c on p.category_id = c.id
), distinct_sales as (
  select distinct * from sales_transactions
), classified as (
  select s.*, dp.product_key, ds.store_key, dc.category_key, dt.time_key,
         case when dp.product_id is null then 'unknown_product'
              when ds.store_key is null then 'unknown_store'
              when dc.category_key is null then 'unknown_category'
              when dt.time_key is null then 'outside_calendar'
              when s.quantity_sold <= 0 then 'bad_quantity' end as reason
  from distinct_sales s
  left join dim_product dp on s.product_id = dp.product_id
  left join dim_store ds on dp.store_id = ds.store_id
  left join dim_category dc on dp.category_id = dc.category_id
  left join dim_time dt on s.sale_date = dt.full_date
), fact_sales as (
  select row_number() over (order by id) as sales_key, product_key, store_key, time_key, category_key, quantity_sold,
         unit_price_at_sale as unit_price, cast(quantity_sold * unit_price_at_sale as decimal(15, 2)) as total_amount,
         cast(0 as decimal(15, 2)) as discount_amount, id as transaction_id, sale_date, basket_id, customer_id
  from classified where reason is null
)
"""

LOAD_DIM_STORE_SQL = MART_SQL + "select * from dim_store"
LOAD_DIM_CATEGORY_SQL = MART_SQL + "select * from dim_category"
LOAD_DIM_PRODUCT_SQL = MART_SQL + "select * from dim_product"
LOAD_FACT_SALES_SQL = MART_SQL + "select * from fact_sales"
FACT_DROPPED_SALES_SQL = MART_SQL + (
    "select id as transaction_id, product_id, sale_date, reason from classified where reason is not null")
MART_ROW_COUNTS_SQL = MART_SQL + """
select 'dim_product', count(*) from dim_product union all select 'dim_store', count(*) from dim_store
union all select 'dim_time', count(*) from dim_time union all select 'dim_category', count(*) from dim_category
union all select 'fact_sales', count(*) from fact_sales
"""
MART_FULL_LOAD_SQL = MART_ROW_COUNTS_SQL
FACT_PREVIEW_SQL = MART_SQL + """
select f.sales_key, p.product_name, s.store_name, t.full_date as sale_date, f.quantity_sold, f.total_amount
from fact_sales f join dim_product p using (product_key) join dim_store s using (store_key)
join dim_time t using (time_key)
order by f.sales_key limit 5
"""
LOAD_DIM_CUSTOMER_SQL = """
select row_number() over (order by id) as customer_key, id as customer_id, full_name, email, city, registration_date,
       age_group, timestamp '2027-01-01 00:00:00' as etl_created_at
from shoppers
"""

BUILD_DIM_TIME_SQL = """
with days as (
  select cast(unnest(generate_series(date_trunc('year', min(sale_date)), date_trunc('year', max(sale_date)) + interval 1 year - interval 1 day,
                                     interval 1 day)) as date) as d from sales_transactions
)
select row_number() over (order by d), d, year(d), quarter(d), month(d), rpad(monthname(d), 9, ' '), day(d), dayofweek(d),
       rpad(dayname(d), 9, ' '), dayofweek(d) in (0, 6), d between date '2026-03-21' and date '2026-03-24'
from days
"""
