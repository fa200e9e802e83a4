"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``t`` are at most ``2 - 2t`` apart in squared distance.
A fixed random rotation spreads every vector over equally wide blocks of dimensions. The
squared distances of the blocks add up to the whole, so at least one block of a linked pair
stays within its proportional share of that budget. Each block is range-joined on a grid over
its first two dimensions, and pairs within some block's share are verified over all dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import group_starts, mix, whole_groups
from martforge.llm.tables import components, forest, sized, stored, tiled
from martforge.llm.topk_search import matrix, usable

COSINE = 0.95
BLOCK_WIDTH = 16
#: Width of a grid cell in multiples of a block's radius.
CELL = 2.5
TILE_ROWS = 8_192

_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 256, 100_000


def rotation(width: int, seed: int = 7) -> np.ndarray:
    """A random orthonormal matrix, the same for the same width and seed."""
    q, r = np.linalg.qr(np.random.default_rng([seed, width]).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def _blocks(width: int) -> list[slice]:
    return [slice(at, min(at + BLOCK_WIDTH, width)) for at in range(0, width, BLOCK_WIDTH)]


def _budget(block: slice, width: int, cosine: float) -> float:
    """The squared distance of a block that is its share; the margin covers rounding."""
    return (2 - 2 * cosine) * (block.stop - block.start) / width + 1e-9


def _units(column: pa.ChunkedArray) -> np.ndarray:
    rows = matrix(column)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def _deal(cosine: float):
    """Put each vector into its grid cell of every block, and into the cells its radius reaches."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for width in np.unique(lengths).tolist():
                some = batch.filter(pa.array(lengths == width))
                turned = _units(pa.chunked_array([some.column("embedding")])) @ rotation(width)
                for number, block in enumerate(_blocks(width)):
                    at = turned[:, block][:, :2] / (CELL * np.sqrt(_budget(block, width, cosine)))
                    home = np.floor(at).astype(np.int64)
                    inside = at - home
                    for step in np.ndindex(*[3] * at.shape[1]):
                        step = np.array(step) - 1
                        near = (step == 0) | np.where(step < 0, inside <= 1 / CELL, inside >= 1 - 1 / CELL)
                        rows = np.flatnonzero(near.all(1))
                        key = mix(np.full(len(rows), width * 65_536 + number, np.uint64))
                        for axis in (home[rows] + step).T:
                            key = mix(key + axis.astype(np.uint64))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key.astype(np.int64)), pa.array(np.full(len(rows), number, np.int32)),
                             pa.array(np.full(len(rows), not step.any())), some.column("vec").take(pa.array(rows))],
                            ["cell", "block", "at_home", "vec"])
    return deal


def _compare(cosine: float):
    """Links found in each tile: per vector the number of others, and the smallest vector of its part
    of the tile's links."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["cell", "tile_a", "tile_b"]
        for table in whole_groups(batches, keys):
            starts = group_starts(table, keys)
            for start, stop in zip(starts, [*starts[1:], table.num_rows]):
                tile = table.slice(start, stop - start)
                if tile.num_rows > 1:
                    yield from _links(tile, cosine)
    return compare


def _near(low: np.ndarray, home: np.ndarray, part: np.ndarray, across: bool,
          budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows within a squared distance, the first of them at home and before the second.

    Rows come in slices, so that what is held stays small even if all of them are close.
    """
    length, one = (low ** 2).sum(1, keepdims=True), np.ones((len(low), 1), np.float32)
    left, right = np.hstack([-2 * low, length, one]), np.hstack([low, one, length])
    everywhere = np.ones(len(low), bool)
    for mine, others in [(part == p, part != p) for p in np.unique(part)] if across else [(everywhere, everywhere)]:
        rows, columns = np.flatnonzero(mine & home), np.flatnonzero(others)
        for at in range(0, len(rows), _ROWS_AT_ONCE):
            some = rows[at:at + _ROWS_AT_ONCE]
            later = columns[np.searchsorted(columns, some[0]):]
            a, b = np.nonzero(left[some] @ right[later].T <= budget)
            a, b = some[a], later[b]
            a, b = a[a < b], b[a < b]
            for start in range(0, len(a), _PAIRS_AT_ONCE):
                yield a[start:start + _PAIRS_AT_ONCE], b[start:start + _PAIRS_AT_ONCE]


def _links(tile: pa.Table, cosine: float) -> Iterator[pa.RecordBatch]:
    # A pair meets in the home cells of both vectors; that of the smaller id counts it.
    order = np.argsort(tile["vec"].to_numpy(), kind="stable")
    ids, weights, home, part = (tile[c].to_numpy()[order] for c in ("vec", "weight", "at_home", "part"))
    units, number = _units(tile["embedding"])[order], tile["block"][0].as_py()
    width = units.shape[1]
    blocks = _blocks(width)
    turned = units @ rotation(width)
    links, edges = np.zeros(len(ids)), []
    for a, b in _near(turned[:, blocks[number]].astype(np.float32), home, part,
                      tile["tile_a"][0].as_py() != tile["tile_b"][0].as_py(), _budget(blocks[number], width, cosine) + 1e-5):
        linked = (ids[a] < ids[b]) & (np.einsum("ij,ij->i", units[a], units[b]) >= cosine)
        a, b = a[linked], b[linked]
        # Of the blocks that find a pair, the first one counts it.
        squares = (turned[a] - turned[b]) ** 2
        close = np.array([squares[:, x].sum(1) <= _budget(x, width, cosine) for x in blocks[:number + 1]])
        first = close[number] & ~close[:number].any(0)
        a, b = a[first], b[first]
        if len(a):
            links += np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
            edges.append(forest(ids[a], ids[b]))
    if edges:
        found = np.flatnonzero(links)
        high, root = forest(*map(np.concatenate, zip(*edges)))
        roots = ids[found].copy()
        moved = np.isin(roots, high)
        roots[moved] = root[np.searchsorted(high, roots[moved])]
        yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found].astype(np.int64)),
                                          pa.array(roots)], ["vec", "links", "root"])


def link_vectors(vectors: DataFrame, cosine: float = COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link all vectors with a cosine of at least ``cosine`` and number their components.

    Needs vec_id and embedding; other columns are ignored. Returns one row per row of
    ``vectors``: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    that links reach) and kept (whether it is that smallest one). All pairs at or above the
    threshold are found. Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing, and vectors of different lengths never link. Equal vectors
    are compared once and count each. Rows that share a vec_id are one vertex; rows without one
    get a null component. An empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    valid = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    groups = stored(valid.groupBy("embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("weight")), "vectors")
    dealt = stored(groups.mapInArrow(_deal(cosine), "cell long, block int, at_home boolean, vec long"), "vector-cells")
    distinct = groups.count()
    keys = ["cell", "tile_a", "tile_b"]
    links = stored(tiled(dealt, "cell", "vec", tile_rows).join(sized(groups, dealt.count()), "vec").repartition(*keys)
                   .sortWithinPartitions(*keys).mapInArrow(_compare(cosine), "vec long, links long, root long"), "vector-links")
    counts = links.groupBy("vec").agg(F.sum("links").alias("links"))
    parts = components(links.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    found = (groups.join(sized(counts, distinct), "vec", "left")
             .join(sized(parts.withColumnRenamed("vertex", "vec"), distinct), "vec", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "vec").alias("component_id")))
    # Every vector is found; a left join never sends the vectors themselves to all tasks.
    usual = valid.join(found, "embedding", "left").select("vec_id", "n_links", "component_id")
    other = (rows.where(~(F.col("vec_id").isNotNull() & usable(F.col("embedding"))
                          & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))))
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return usual.unionByName(other).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
