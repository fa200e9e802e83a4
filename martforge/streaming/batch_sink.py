"""An exactly-once Parquet sink for ``foreachBatch`` outputs that never replaces files.

Each attempt at a micro-batch writes a new folder ``data/batch=<id>/attempt=<n>`` and,
once that write committed, a one-row marker ``commits/batch=<id>/attempt=<n>``. A batch
that Spark runs again after a failure or restart writes another attempt with the same
rows. Readers keep, per batch, only the latest committed attempt, chosen by a join with
the markers, so every batch counts exactly once and nothing is ever deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.storage import path_exists


class BatchSink:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return it as written, so that other outputs need not compute it again."""
        attempt = time.time_ns()
        path = f"{self.root}/data/batch={batch_id}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(path)
        (self.spark.range(1).select(F.lit(True).alias("committed")).write.mode("errorifexists")
         .parquet(f"{self.root}/commits/batch={batch_id}/attempt={attempt}"))
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/commits"):
            return self.spark.createDataFrame([], self.schema)
        commits = (self.spark.read.schema("committed boolean, batch bigint, attempt bigint")
                   .parquet(f"{self.root}/commits")
                   .groupBy("batch").agg(F.max("attempt").alias("attempt")))
        data = self.spark.read.schema(f"{self.schema}, batch bigint, attempt bigint").parquet(f"{self.root}/data")
        return data.join(commits, ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def compact(self, path: str) -> DataFrame:
        """Write the committed rows of every batch so far as one new table at ``path``
        and return it; later readers can start from it instead of many batch folders."""
        self.read().write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

