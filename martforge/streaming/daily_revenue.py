"""Daily revenue per store from the sale stream, by sale date, with an allowed lateness.

A line is on time when it is recorded before ``sale_date + lateness + 1`` days; later
lines are left out of the revenue and counted in a side output instead. The rule is per
line, so the result does not depend on arrival order or batch boundaries. Each batch is
read once: its sums per (store, day) go to an exactly-once batch sink, and the late-line
counts among them from there to a second one. No batch is held in memory. The daily totals
are the sums of the partials, which stay exact for decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.functions.numeric import line_amount, money_sum
from martforge.operators.joins import broadcast_if_small
from martforge.streaming.batch_sink import BatchSink
from martforge.streaming.sales_ingest import deduplicated, sales_stream

DEFAULT_LATENESS_DAYS = 30
PARTIAL_SCHEMA = "store_id bigint, sale_date date, lines bigint, units bigint, revenue decimal(38,2), late_lines bigint"
LATE_SCHEMA = "store_id bigint, sale_date date, late_lines bigint"
#: With more products than this, lines and products are joined by sorted keys.
BROADCAST_PRODUCTS = 200_000


def too_late(lateness_days: int):
    deadline = F.date_add(F.col("sale_date"), lateness_days + 1).cast("timestamp_ntz")
    return F.col("recorded_at") >= deadline


def _sinks(spark: SparkSession, out_dir: str) -> tuple[BatchSink, BatchSink]:
    return BatchSink(spark, f"{out_dir}/partials", PARTIAL_SCHEMA), BatchSink(spark, f"{out_dir}/late", LATE_SCHEMA)


def _batch_writer(out_dir: str, lateness_days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        partials, late_sink = _sinks(batch.sparkSession, out_dir)
        late = too_late(lateness_days)
        amount = line_amount(F.col("quantity_sold"), F.col("unit_price_at_sale"))
        days = batch.groupBy("store_id", "sale_date").agg(
            F.count_if(~late).alias("lines"), F.sum(F.when(~late, F.col("quantity_sold"))).cast("long").alias("units"),
            money_sum(F.when(~late, amount)).alias("revenue"), F.count_if(late).alias("late_lines"))
        written = partials.write(days, batch_id)
        late_sink.write(written.where("late_lines > 0").select("store_id", "sale_date", "late_lines"), batch_id)
    return write


def start_daily_store_revenue(spark: SparkSession, landing_dir: str, products: DataFrame, out_dir: str,
                              checkpoint_dir: str, lateness_days: int = DEFAULT_LATENESS_DAYS,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the query. ``products`` is the static product table used to find each store."""
    stores_of = products.filter(F.col("store_id").isNotNull()).select(F.col("id").alias("product_id"), "store_id")
    # Files of products are much smaller than what they hold, so their rows are counted.
    looked_up = broadcast_if_small(stores_of, products, BROADCAST_PRODUCTS)
    if looked_up is stores_of:
        looked_up = stores_of.hint("merge")
    lines = (deduplicated(sales_stream(spark, landing_dir, max_files_per_trigger))
             .select("product_id", "sale_date", "quantity_sold", "unit_price_at_sale", "recorded_at")
             .join(looked_up, "product_id"))
    return (lines.writeStream.foreachBatch(_batch_writer(out_dir, lateness_days))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def daily_store_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final daily totals per (store, sale date) from the written partials."""
    partials = _sinks(spark, out_dir)[0].read().where("lines > 0")
    return partials.groupBy("store_id", "sale_date").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("units").cast("long").alias("units"),
        money_sum(F.col("revenue")).alias("revenue"))


def late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The side output: too-late lines per (store, sale date)."""
    return _sinks(spark, out_dir)[1].read().groupBy("store_id", "sale_date").agg(
        F.sum("late_lines").cast("long").alias("late_lines"))
