"""Type-1 dimension upserts with stable surrogate keys.

Parquet tables cannot be updated in place, so an upsert computes the merged table as a
DataFrame: a full outer join of the existing rows and the source on the natural key.
Matched rows keep their surrogate key and take the listed columns from the source (a
source null overwrites, so presence is tracked with flags rather than ``coalesce``).
New natural keys are numbered after the current maximum key in ascending natural-key
order. The caller writes the result to a new location and then switches readers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.sequence import number_rows


def assign_new_keys(rows: DataFrame, key_col: str, natural_key: str, after: DataFrame | None = None,
                    bounds_from: DataFrame | None = None) -> DataFrame:
    """Number ``rows`` 1..n by ``natural_key``, offset by the maximum ``key_col`` of ``after``.

    ``bounds_from`` (a DataFrame with a ``natural_key`` column, such as the raw source ids)
    only supplies the key range used to spread the numbering.
    """
    if after is None:
        return number_rows(rows, key_col, [(natural_key, True)], bounds_from=bounds_from)
    # One number reaches the Spark driver: the current maximum key.
    top = after.agg(F.max(key_col)).first()[0] or 0
    return number_rows(rows, key_col, [(natural_key, True)], start=int(top) + 1, bounds_from=bounds_from)


def upsert(existing: DataFrame | None, source: DataFrame, key_col: str, natural_key: str,
           update_cols: Sequence[str], columns: Sequence[str], bounds_from: DataFrame | None = None) -> DataFrame:
    """Merge ``source`` into ``existing`` (both without duplicate natural keys).

    ``columns`` is the output column order (it includes ``key_col`` and ``natural_key``).
    Matched rows change only ``update_cols``; the rest of their columns keep existing values.
    """
    value_cols = [c for c in columns if c not in (key_col, natural_key)]
    if existing is None:
        return assign_new_keys(source.select(natural_key, *value_cols), key_col, natural_key,
                               bounds_from=bounds_from).select(*columns)

    old = existing.select(F.col(key_col).alias("_o_key"), F.col(natural_key).alias("_o_nk"),
                          *[F.col(c).alias(f"_o_{c}") for c in value_cols], F.lit(True).alias("_in_old"))
    new = source.select(F.col(natural_key).alias("_n_nk"),
                        *[F.col(c).alias(f"_n_{c}") for c in value_cols], F.lit(True).alias("_in_new"))
    both = old.join(new, F.col("_o_nk") == F.col("_n_nk"), "full_outer")

    kept = both.filter(F.col("_in_old").isNotNull()).select(
        F.col("_o_key").alias(key_col), F.col("_o_nk").alias(natural_key),
        *[(F.when(F.col("_in_new").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}"))
           if c in update_cols else F.col(f"_o_{c}")).alias(c) for c in value_cols])
    fresh = both.filter(F.col("_in_old").isNull()).select(
        F.col("_n_nk").alias(natural_key), *[F.col(f"_n_{c}").alias(c) for c in value_cols])
    fresh = assign_new_keys(fresh, key_col, natural_key, after=existing, bounds_from=bounds_from)
    return kept.select(*columns).unionByName(fresh.select(*columns))


def stamp_changes(rows: DataFrame, previous: DataFrame | None, key: str, load_time: dt.datetime, updates: bool = True) -> DataFrame:
    """Rows of a load with the times at which they came and, if ``updates``, last changed.

    ``etl_created_at`` is the time of the load that inserted the row. ``etl_updated_at`` is that of
    the last load that inserted it or changed another column; null and a value differ, two nulls
    don't. ``previous`` is the table as the load before stamped it, or null for a first load.
    """
    now = F.lit(load_time).cast("timestamp_ntz")
    if previous is None:
        return rows.withColumns({"etl_created_at": now} | ({"etl_updated_at": now} if updates else {}))
    values = F.struct(*[F.col(c) for c in rows.columns])
    times = ["etl_created_at", *(["etl_updated_at"] if updates else [])]
    old = previous.select(F.col(key).alias("_key"), F.struct(*[F.col(c) for c in rows.columns]).alias("_old"), *[F.col(t).alias(f"_{t}") for t in times])
    joined = rows.withColumn("_new", values).join(old, F.col(key) == F.col("_key"), "left")
    stamped = {"etl_created_at": F.coalesce("_etl_created_at", now)}
    if updates:
        stamped["etl_updated_at"] = F.when(F.col("_new").eqNullSafe(F.col("_old")), F.col("_etl_updated_at")).otherwise(now)
    return joined.withColumns(stamped).select(*rows.columns, *times)
