"""Route staged imports from a stream to a clean sink or a quarantine sink.

Pending rows whose payload reads into a product name, price and stock go to the clean
sink with clamped values; the others go to quarantine with their first failing reason.
Both sinks are exactly-once batch sinks, so a re-run batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.plans.staging import cleaned_fields, pending, quarantine_reason
from martforge.sources.schemas import STAGING_RAW_IMPORTS
from martforge.streaming.batch_sink import BatchSink

TRIAGE_COLUMNS = ("id", "route", "reason", "product_name", "cleaned_price", "cleaned_stock")
TRIAGE_SCHEMA = "id bigint, route string, reason string, product_name string, cleaned_price bigint, cleaned_stock int"


def _routed(rows: DataFrame) -> DataFrame:
    clean = cleaned_fields(F.col("raw_data"))
    reason = quarantine_reason(F.col("raw_data"))
    out = pending(rows).select("id", reason.alias("reason"), *clean)
    ok = F.col("reason").isNull()
    return out.select(
        "id", F.when(ok, F.lit("clean")).otherwise(F.lit("quarantine")).alias("route"), "reason",
        F.when(ok, F.col("product_name")).alias("product_name"),
        F.when(ok, F.col("cleaned_price")).alias("cleaned_price"),
        F.when(ok, F.col("cleaned_stock")).alias("cleaned_stock"))


def _batch_writer(clean_dir: str, quarantine_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        routed = _routed(batch).persist()
        BatchSink(spark, clean_dir, TRIAGE_SCHEMA).write(routed.filter(F.col("route") == "clean"), batch_id)
        BatchSink(spark, quarantine_dir, TRIAGE_SCHEMA).write(routed.filter(F.col("route") == "quarantine"), batch_id)
        routed.unpersist()
    return write


def start_staging_triage(spark: SparkSession, landing_dir: str, clean_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(STAGING_RAW_IMPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(landing_dir).writeStream.foreachBatch(_batch_writer(clean_dir, quarantine_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def triaged(spark: SparkSession, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Both sinks as one table of routed rows."""
    frames = [BatchSink(spark, d, TRIAGE_SCHEMA).read().select(*TRIAGE_COLUMNS) for d in (clean_dir, quarantine_dir)]
    return frames[0].unionByName(frames[1])
