"""Exact top-k search by integer inner product with MaxScore pruning.

The dimensions of a vector are its terms. A query's terms are ordered by what they can add to
a score; the essential ones are traversed for every row of a shard, and the others are probed
only for rows whose score so far, plus the most that the others can add, still reaches the
k-th best score known. Shards are searched apart and their best rows merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.arrays import group_starts

SHARD_ROWS = 8_192
#: Share of a query's squared length that its essential terms hold.
ESSENTIAL = 0.9

_QUERIES_AT_ONCE = 64
_FIRST_ROWS = 2_048


def usable(vector: Column) -> Column:
    """Whether a vector is not null and holds neither null nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Rows of a list column as a matrix of doubles; shorter rows are filled with zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def best_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of a shard for each query: query ids, row ids and scores.

    A query's own row is left out, and ties go to smaller ids.
    """
    order = np.argsort(-np.abs(queries), axis=1, kind="stable")
    squares = np.take_along_axis(queries, order, 1) ** 2
    total = squares.sum(1, keepdims=True)
    before = np.cumsum(squares, axis=1) - squares
    essential = np.zeros(queries.shape, dtype=bool)
    np.put_along_axis(essential, order, before < ESSENTIAL * total, 1)
    others = np.where(essential, 0, queries)

    known = queries @ rows[:_FIRST_ROWS].T
    known[query_ids[:, None] == ids[None, :_FIRST_ROWS]] = -np.inf
    bar = np.partition(known, -k, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(queries), -np.inf)

    score = np.where(essential, queries, 0) @ rows.T
    most = np.sqrt((~essential).astype(float) @ (rows ** 2).T) * np.sqrt((others ** 2).sum(1))[:, None]
    # The margin covers rounding in the square roots; scores themselves are whole numbers.
    query, row = np.nonzero(score + most * (1 + 1e-9) + 1e-3 >= bar[:, None])
    other = query_ids[query] != ids[row]
    query, row = query[other], row[other]
    full = score[query, row] + np.einsum("ij,ij->i", others[query], rows[row])
    top = np.lexsort((ids[row], -full, query))
    query, row, full = query[top], row[top], full[top]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    keep = place < k
    return query_ids[query[keep]], ids[row[keep]], full[keep]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard's rows come before the queries, which stream past them.
        shard, held, ids, rows = None, [], None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            starts = group_starts(table, ["shard", "is_query"])
            for start, stop in zip(starts, [*starts[1:], table.num_rows]):
                part = table.slice(start, stop - start)
                if part["shard"][0].as_py() != shard:
                    shard, held = part["shard"][0].as_py(), []
                if not part["is_query"][0].as_py():
                    held.append(part)
                    ids = None
                    continue
                if ids is None:
                    all_rows = pa.concat_tables(held) if held else part.slice(0, 0)
                    ids, rows = all_rows["id"].to_numpy(), matrix(all_rows["vector"])
                for at in range(0, part.num_rows, _QUERIES_AT_ONCE):
                    some = part.slice(at, _QUERIES_AT_ONCE)
                    queries = matrix(some["vector"], rows.shape[1])
                    rows = np.pad(rows, ((0, 0), (0, queries.shape[1] - rows.shape[1])))
                    found = best_rows(some["id"].to_numpy(), queries, ids, rows, k)
                    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]),
                                                      pa.array(found[2].astype(np.int64))], ["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
          shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both need vec_id and embedding; other columns are ignored. Components become
    ``floor(scale * x)`` and scores are exact whole numbers while they stay below 2**53.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A row is
    never an answer to a query with its own id. Vectors that are null or hold null or
    non-finite components, and rows without an id, take no part. Missing components count as
    zero. With fewer than k other rows, all are returned; empty tables give no rows.
    """
    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
        return (df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .select(F.col("vec_id").cast("long").alias("id"), numbers.alias("vector")))

    rows, asked = whole(vectors), whole(queries)
    shards = max(1, -(-rows.count() // shard_rows))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("is_query"),
                        "id", "vector")
    everywhere = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("is_query"),
                              "id", "vector")
    found = (dealt.unionByName(everywhere).repartition("shard").sortWithinPartitions("shard", "is_query")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
