"""Near-duplicate texts: all pairs whose sets of five-word shingles have a Jaccard similarity of
at least a threshold.

Texts with the same set are one class. Classes that agree on some band of MinHash values are
candidates. Their values are compared a few at a time, and a pair is dropped as soon as the
posterior probability that its similarity reaches the threshold falls below a tolerance. What
is left ties classes into groups, inside which all pairs are verified on the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import (binary, bytes_of, group_starts, mix, ranges, slices, whole_groups, word_hashes,
                                  word_spans)
from martforge.llm.tables import components, forest, sized, stored, tiled

SHINGLE = 5
SIMILARITY = 0.8
#: Bands of ``BAND`` values each: a pair at 0.8 agrees on none of them once in 300,000 times.
BANDS, BAND = 24, 4
#: Pairs less likely than this to reach the threshold are dropped.
TOLERANCE = 1e-6
#: MinHash values compared at a time.
STEP = 16

_CANDIDATE_TILE, _TEXT_TILE = 2_048, 512
_random = np.random.default_rng(5)
_SALTS = _random.integers(0, 1 << 32, BANDS * BAND, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 32, BANDS * BAND, dtype=np.uint32) | np.uint32(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in order, and where each text begins.

    A text of fewer words than a shingle has one, of all its words; one without words has none.
    """
    begin, end, first = word_spans(data, offsets)
    words = np.append(word_hashes(data, begin, end), np.zeros(SHINGLE, np.uint64))
    counts = np.diff(first)
    many = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    at, text = ranges(first[:-1], many), np.repeat(np.arange(len(counts)), many)
    last = first[1:][text]
    run = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        run = run * np.uint64(0x9E3779B97F4A7C15) + np.where(at + i < last, words[at + i], np.uint64(0))
    run = mix(run)
    order = np.lexsort((run, text))
    run, text = run[order], text[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    return run[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def min_hashes(run: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of sets that are not empty, a row for each."""
    low = (run >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, len(_SALTS)), np.uint32)
    for i, (salt, factor) in enumerate(zip(_SALTS, _FACTORS)):
        value = (low ^ salt) * factor
        out[:, i] = np.minimum.reduceat(value ^ (value >> np.uint32(15)), first[:-1])
    return out


def least_matches(similarity: float, tolerance: float, steps: list[int]) -> list[int]:
    """For each number of compared values, the fewest matches with which a pair stays.

    The similarity has a uniform prior; its posterior is summed over a fine grid.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in steps:
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= similarity].sum() / weight.sum() >= tolerance:
                break
        least.append(matches)
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class of each text (a hash of its shingle set, null without words) and its MinHash values."""
    for batch in slices(batches, "text"):
        run, first = shingles(*bytes_of(batch.column("text")))
        filled = np.flatnonzero(np.diff(first))
        values = np.zeros((batch.num_rows, len(_SALTS)), np.uint32)
        name = np.zeros(batch.num_rows, np.uint64)
        if len(filled):
            bounds = np.append(first[filled], first[-1])
            values[filled] = min_hashes(run, bounds)
            name[filled] = mix(np.add.reduceat(mix(run), bounds[:-1]) + np.diff(bounds).astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("key"), pa.array(name.view(np.int64), mask=np.diff(first) == 0),
             binary(values.view(np.uint8).ravel(), np.arange(batch.num_rows + 1) * 4 * len(_SALTS))],
            ["doc_id", "key", "class", "values"])


def _values(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return bytes_of(column)[0].view(np.uint32).reshape(-1, len(_SALTS))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _values(batch.column("values")).astype(np.uint64)
        for band in range(BANDS if len(values) else 0):
            key = np.full(len(values), band + 1, np.uint64)
            for i in range(band * BAND, (band + 1) * BAND):
                key = mix(key + values[:, i])
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("class")], ["band", "class"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop bands that only one class has; batches come sorted by band."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        # The last row waits for the next batch, together with whether it has met another.
        band = batch.column("band").to_numpy()
        same = band[1:] == band[:-1]
        met = np.append(False, same) | np.append(same, False)
        cut = batch.num_rows - 2 if len(same) and same[-1] else batch.num_rows - 1
        cut = max(cut, 0)
        yield batch.slice(0, cut).filter(pa.array(met[:cut]))
        held = batch.slice(cut)
    if held is not None and held.num_rows > 1:
        yield held


def _pairs(table: pa.Table, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that a tile compares, those a fixed distance apart at a time."""
    starts = group_starts(table, keys)
    ends = np.repeat(np.append(starts[1:], table.num_rows), np.diff(starts, append=table.num_rows))
    part, within = table["part"].to_numpy(), table["tile_a"].to_numpy() == table["tile_b"].to_numpy()
    rows = np.arange(table.num_rows)
    for distance in range(1, int((ends - rows).max())):
        rows = rows[rows + distance < ends[rows]]
        yield rows[within[rows] | (part[rows] != part[rows + distance])], distance


def _prune(similarity: float, tolerance: float):
    """Edges between classes that stay after the comparison of their MinHash values."""
    steps = list(range(STEP, len(_SALTS) + 1, STEP))
    least = least_matches(similarity, tolerance, steps)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["band", "tile_a", "tile_b"]
        for table in whole_groups(batches, keys):
            values, names = _values(table["values"]), table["class"].to_numpy()
            found = []
            for row, distance in _pairs(table, keys):
                matches = np.zeros(len(row), np.int64)
                for stop, fewest in zip(steps, least):
                    matches += (values[row, stop - STEP:stop] == values[row + distance, stop - STEP:stop]).sum(1)
                    row, matches = row[matches >= fewest], matches[matches >= fewest]
                found.append((names[row], names[row + distance]))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                if len(a):
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, forest(a, b))), ["a", "b"])
    return prune


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    element, index = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shared = np.bincount(index) > 1
    column = np.cumsum(shared) - 1
    use = shared[index]
    column, owner = column[index[use]], owner[use]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4_096):
        a, b = np.searchsorted(column, [low, low + 4_096])
        part = np.zeros((len(sets), 4_096 if b < len(column) else int(shared.sum()) - low), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _verify(similarity: float):
    """Links of each class in each tile of its group, counted in texts, and its part of the links."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["group", "tile_a", "tile_b"]
        for table in whole_groups(batches, keys, 1_000):
            run, first = shingles(*bytes_of(table["text"].combine_chunks()))
            names, weights, part = (table[c].to_numpy() for c in ("class", "weight", "part"))
            across = table["tile_a"].to_numpy() != table["tile_b"].to_numpy()
            starts = group_starts(table, keys)
            for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                # Equal rows of the input bring their class more than once.
                rows = start + np.unique(names[start:stop], return_index=True)[1]
                if len(rows) < 2:
                    continue
                sizes = np.diff(first)[rows]
                common = common_counts([run[first[i]:first[i + 1]] for i in rows]).astype(np.float64)
                linked = common >= similarity * (sizes[:, None] + sizes[None] - common) - 1e-9
                np.fill_diagonal(linked, False)
                if across[start]:
                    linked &= part[rows, None] != part[None, rows]
                a, b = np.nonzero(linked)
                if len(a):
                    own = names[rows]
                    links = np.bincount(a, weights[rows][b], len(rows)).astype(np.int64)
                    found = np.flatnonzero(links)
                    high, low = forest(own[a], own[b])
                    root = own[found].copy()
                    moved = np.isin(root, high)
                    root[moved] = low[np.searchsorted(high, root[moved])]
                    yield pa.RecordBatch.from_arrays([pa.array(own[found]), pa.array(links[found]), pa.array(root)],
                                                     ["class", "links", "root"])
    return verify


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> DataFrame:
    """Link all texts whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Needs doc_id and text; other columns are ignored. Returns one row per row of ``docs``:
    doc_id, n_links (other texts linked directly, copies included), class_id (the smallest
    doc_id that links reach) and kept (whether it is that one). Texts that are null or hold no
    word link with nothing, not even with each other, and are kept. Rows with the same doc_id
    count each for themselves; a class without any doc_id has a null class_id and is kept. An
    empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).withColumn("key", key)
    signed = stored(rows.mapInArrow(_sign, f"doc_id {kind}, key long, class long, values binary"), "min-hashes")
    classes = stored(signed.where("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.min("key").alias("key"), F.count("*").alias("weight"), F.first("values").alias("values")),
        "text-classes")
    met = stored(classes.select("class", "values").mapInArrow(_bands, "band long, class long").repartition("band")
                 .sortWithinPartitions("band").mapInArrow(_met, "band long, class long"), "shared-bands")
    keys = ["band", "tile_a", "tile_b"]
    likely = (tiled(met, "band", "class", _CANDIDATE_TILE).join(sized(classes.select("class", "values"), met.count()), "class")
              .select(*keys, "part", "class", "values").repartition(*keys).sortWithinPartitions(*keys)
              .mapInArrow(_prune(similarity, tolerance), "a long, b long"))
    groups = components(likely).select(F.col("vertex").alias("class"), F.col("component").alias("group"))
    members = stored(groups.join(classes.drop("values"), "class"), "text-groups")
    keys = ["group", "tile_a", "tile_b"]
    # The members grow with the documents, so they are never sent to every task.
    texts = rows.select("key", "text").join(members.select("key", "class", "group", "weight").hint("merge"), "key")
    tiles = tiled(members.select("class", "group"), "group", "class", _TEXT_TILE).drop("group").join(sized(texts, members.count()), "class")
    links = stored(tiles.select(*keys, "part", "class", "weight", "text").repartition(*keys).sortWithinPartitions(*keys)
                   .mapInArrow(_verify(similarity), "class long, links long, root long"), "text-links")
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    parts = components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    joined = (classes.select("class", "first_id", "weight").join(counts, "class", "left")
              .join(parts.withColumnRenamed("vertex", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = joined.join(smallest, "component").select(
        "class", "class_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    alone = F.col("class").isNull()
    return (signed.select("doc_id", "class").join(found, "class", "left")
            .select("doc_id", F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_id").isNull())))
