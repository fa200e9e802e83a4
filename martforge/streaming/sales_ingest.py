"""Ingest sale lines from a landing folder into an append-only table, once per id.

Redelivered copies of a sale id are dropped however late they arrive: the ids already
ingested are kept in the streaming state store (use the RocksDB provider on a cluster so
the id set lives on local disks and in checkpoints, not in executor memory). The
Parquet file sink commits each batch in its metadata log, which makes the output
exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martforge.sources.schemas import SALES_TRANSACTIONS


def sales_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SALES_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def deduplicated(lines: DataFrame) -> DataFrame:
    """Drop repeated sale ids. Every id ever seen stays in the state store, so a copy is dropped,
    and a first delivery kept, however late it comes."""
    return lines.dropDuplicates(["id"])


def start_sales_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest query; it appends each new sale id to ``table_dir`` exactly once."""
    lines = deduplicated(sales_stream(spark, landing_dir, max_files_per_trigger))
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_dir)


def ingested_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table as committed by the file sink."""
    return spark.read.schema(SALES_TRANSACTIONS).parquet(table_dir)
