"""Declared schemas of the source tables and the sales mart.

Money is ``decimal(15,2)``; timestamps carry no zone (``timestamp_ntz``); keys are
``bigint``. Declared text lengths and column defaults are data here so that the
validation and ingest jobs can read them instead of repeating them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STORES = _struct(
    ("id", T.LongType()), ("name", T.StringType()), ("owner_id", T.LongType()),
    ("address", T.StringType()), ("phone", T.StringType()), ("created_at", TS), ("updated_at", TS),
)
CATEGORIES = _struct(
    ("id", T.LongType()), ("name", T.StringType()), ("parent_id", T.LongType()),
    ("level", T.IntegerType()), ("created_at", TS),
)
PRODUCTS = _struct(
    ("id", T.LongType()), ("store_id", T.LongType()), ("category_id", T.LongType()),
    ("name", T.StringType()), ("description", T.StringType()), ("price", MONEY),
    ("stock_quantity", T.IntegerType()), ("status", T.StringType()), ("sku", T.StringType()),
    ("created_at", TS), ("updated_at", TS),
)
PRODUCT_REVISIONS = _struct(
    ("revision_id", T.LongType()), ("product_id", T.LongType()), ("store_id", T.LongType()),
    ("category_id", T.LongType()), ("name", T.StringType()), ("price", MONEY),
    ("stock_quantity", T.IntegerType()), ("status", T.StringType()), ("changed_at", TS),
)
INVENTORY = _struct(
    ("id", T.LongType()), ("product_id", T.LongType()), ("quantity", T.IntegerType()),
    ("warehouse_location", T.StringType()), ("last_updated", TS), ("note", T.StringType()),
)
STAGING_RAW_IMPORTS = _struct(
    ("id", T.LongType()), ("source_system", T.StringType()), ("raw_data", T.StringType()),
    ("status", T.StringType()), ("error_message", T.StringType()), ("imported_at", TS),
    ("processed_at", TS),
)
IMPORT_STORES = _struct(("import_id", T.LongType()), ("store_id", T.LongType()))
SHOPPERS = _struct(
    ("id", T.LongType()), ("full_name", T.StringType()), ("email", T.StringType()),
    ("city", T.StringType()), ("registration_date", T.DateType()), ("age_group", T.StringType()),
)
SALES_TRANSACTIONS = _struct(
    ("id", T.LongType()), ("product_id", T.LongType()), ("sale_date", T.DateType()),
    ("quantity_sold", T.IntegerType()), ("unit_price_at_sale", MONEY), ("basket_id", T.LongType()),
    ("customer_id", T.LongType()), ("recorded_at", TS),
)
QUERY_ACTIVITY = _struct(
    ("pid", T.LongType()), ("user_name", T.StringType()), ("application_name", T.StringType()),
    ("client_addr", T.StringType()), ("backend_start", TS), ("query_start", TS),
    ("state", T.StringType()), ("query", T.StringType()),
)
INDEX_USAGE = _struct(
    ("index_id", T.LongType()), ("schema_name", T.StringType()), ("table_name", T.StringType()),
    ("index_name", T.StringType()), ("scan_count", T.LongType()), ("size_bytes", T.LongType()),
)
EVENTS = _struct(
    ("event_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()), ("event_type", T.StringType()),
    ("value", T.DoubleType()), ("props", T.StringType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "stores": STORES,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "product_revisions": PRODUCT_REVISIONS,
    "inventory": INVENTORY,
    "staging_raw_imports": STAGING_RAW_IMPORTS,
    "import_stores": IMPORT_STORES,
    "shoppers": SHOPPERS,
    "sales_transactions": SALES_TRANSACTIONS,
    "query_activity": QUERY_ACTIVITY,
    "index_usage": INDEX_USAGE,
    "events": EVENTS,
}

# Mart tables.
DIM_TIME = _struct(
    ("time_key", T.LongType()), ("full_date", T.DateType()), ("year", T.IntegerType()),
    ("quarter", T.IntegerType()), ("month", T.IntegerType()), ("month_name", T.StringType()),
    ("day", T.IntegerType()), ("day_of_week", T.IntegerType()), ("day_name", T.StringType()),
    ("is_weekend", T.BooleanType()), ("is_holiday", T.BooleanType()),
)
DIM_STORE = _struct(
    ("store_key", T.LongType()), ("store_id", T.LongType()), ("store_name", T.StringType()),
    ("address", T.StringType()), ("phone", T.StringType()), ("created_at", TS),
)
DIM_CATEGORY = _struct(
    ("category_key", T.LongType()), ("category_id", T.LongType()), ("category_name", T.StringType()),
    ("parent_category_name", T.StringType()), ("level", T.IntegerType()),
)
DIM_PRODUCT = _struct(
    ("product_key", T.LongType()), ("product_id", T.LongType()), ("product_name", T.StringType()),
    ("category_name", T.StringType()), ("store_name", T.StringType()), ("store_id", T.LongType()),
    ("category_id", T.LongType()), ("price", MONEY), ("status", T.StringType()), ("created_at", TS),
)
DIM_CUSTOMER = _struct(
    ("customer_key", T.LongType()), ("customer_id", T.LongType()), ("full_name", T.StringType()),
    ("email", T.StringType()), ("city", T.StringType()), ("registration_date", T.DateType()),
    ("age_group", T.StringType()), ("etl_created_at", TS),
)
FACT_SALES = _struct(
    ("sales_key", T.LongType()), ("product_key", T.LongType()), ("store_key", T.LongType()),
    ("time_key", T.LongType()), ("category_key", T.LongType()), ("quantity_sold", T.IntegerType()),
    ("unit_price", MONEY), ("total_amount", MONEY), ("discount_amount", MONEY),
    ("transaction_id", T.LongType()), ("sale_date", T.DateType()), ("basket_id", T.LongType()),
    ("customer_id", T.LongType()),
)

# Columns that must not be empty, per table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "stores": ["name"],
    "categories": ["name"],
    "products": ["store_id", "name", "price"],
    "inventory": ["product_id", "quantity"],
    "staging_raw_imports": ["raw_data"],
    "sales_transactions": ["product_id", "sale_date", "quantity_sold", "unit_price_at_sale"],
}

# Declared maximum text lengths in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "stores": {"name": 255, "phone": 20},
    "categories": {"name": 100},
    "products": {"name": 255, "status": 20, "sku": 50},
    "inventory": {"warehouse_location": 100},
    "staging_raw_imports": {"source_system": 50, "status": 20},
}

# Allowed values of enumerated text columns (exact, case-sensitive).
PRODUCT_STATUSES = ("active", "inactive", "out_of_stock")
STAGING_STATUSES = ("pending", "processing", "success", "failed")

# Unique columns beside each table's primary key `id`.
UNIQUE_COLUMNS: dict[str, list[str]] = {
    "stores": ["id"],
    "categories": ["id"],
    "products": ["id", "sku"],
    "inventory": ["id"],
    "staging_raw_imports": ["id"],
    "sales_transactions": ["id"],
}

# Foreign keys: (child table, column, parent table). Parents are keyed by `id`.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("products", "store_id", "stores"),
    ("products", "category_id", "categories"),
    ("categories", "parent_id", "categories"),
    ("inventory", "product_id", "products"),
    ("sales_transactions", "product_id", "products"),
]

# Defaults for columns a file may omit; timestamps take the load time.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "stores": {"created_at": "load_time", "updated_at": "load_time"},
    "categories": {"level": 1, "created_at": "load_time"},
    "products": {"stock_quantity": 0, "status": "active", "created_at": "load_time", "updated_at": "load_time"},
    "inventory": {"last_updated": "load_time"},
    "staging_raw_imports": {"status": "pending", "imported_at": "load_time"},
}
