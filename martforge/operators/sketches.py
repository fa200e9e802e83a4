"""Bounded-memory frequency summaries.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``capacity`` counters per task
(the weighted form: each Arrow batch is counted, merged, and when the summary overflows
every counter drops by the size of the first counter that does not fit). Each count then
underestimates its item's true count in that task by at most ``rows / (capacity + 1)``.
Task summaries are summed per item by one small aggregation, so across tasks the error
stays below ``N / (capacity + 1)`` for ``N`` input rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summarise(column: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            values = batch[column].dropna()
            if values.empty:
                continue
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
                counts = counts - cut
                counts = counts[counts > 0]
        if not counts.empty:
            yield pd.DataFrame({"item": counts.index.astype("int64"), "count": counts.to_numpy(dtype="int64")})
    return run


def heavy_hitters(df: DataFrame, column: str, capacity: int = 2000) -> DataFrame:
    """(item, count): summed per-task Misra-Gries counts of an integer ``column``."""
    summaries = df.select(column).mapInPandas(_summarise(column, capacity), "item long, count long")
    return summaries.groupBy("item").agg(F.sum("count").alias("count"))
