"""Remove word passages that an earlier document has too.

Every window of ``WINDOW`` words has an anchor, the smallest hash of the short word runs in it,
so equal windows have equal anchors wherever they stand. Anchors of only one document are
dropped. The others cut texts into runs of neighbouring windows with the same anchor, and all
runs of an anchor meet in one shard. A shard indexes its distinct runs in an FM-index, streams
them through a backward search and reports each window that an earlier document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import binary, bytes_of, mix, ranges, slices, word_hashes, word_spans
from martforge.llm.fm_index import FMIndex

WINDOW = 13
ANCHOR = 4
#: Blocks of anchors from which the windows of an anchor are dealt out one by one.
FREQUENT = 2_000
#: The most neighbouring windows in a run, so that one step of a search serves many runs.
RUN_WINDOWS = 64

_BLOCK_ROWS = 1 << 16
_NEVER = np.iinfo(np.int64).max


def joined_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each word begins."""
    lengths = end - begin
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(starts[-1], 0x20, np.uint8)
    out[ranges(starts[:-1], lengths)] = data[ranges(begin, lengths)]
    return out, starts


def anchors(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and anchor of each window of word hashes; anchors are even numbers."""
    counts = np.maximum(np.diff(first) - WINDOW + 1, 0)
    start, text = ranges(first[:-1], counts), np.repeat(np.arange(len(counts)), counts)
    if not len(start):
        return start, text, np.zeros(0, np.uint64)
    run = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for i in range(ANCHOR):
        run = run * np.uint64(0x9E3779B97F4A7C15) + words[i:len(run) + i]
    run = mix(run)
    width, lowest, at = WINDOW - ANCHOR + 1, run, 1
    while 2 * at <= width:
        lowest, at = np.minimum(lowest[:-at], lowest[at:]), 2 * at
    lowest = np.minimum(lowest[:len(run) - width + 1], lowest[width - at:][:len(run) - width + 1])
    return start, text, lowest[start] & ~np.uint64(1)


def _blocks(shard: np.ndarray, settled: bool, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    if len(shard):
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        bounds = np.append(starts, len(shard)) * 8
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard[starts]), pa.array(np.full(len(starts), settled)),
             *(binary(c[order].view(np.uint8), bounds) for c in columns)], ["shard", "settled", "anchor", "key"])


def _list_anchors(shards: int):
    """Blocks of (anchor, document) for each shard. An anchor that several documents of a slice share
    is settled there: its documents go to a home shard of the slice, and the anchor's shard gets one
    entry that names this home, as a negative number, instead of a document."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = bytes_of(batch.column("text"))
            begin, end, first = word_spans(data, offsets)
            _, text, anchor = anchors(word_hashes(data, begin, end), first)
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            anchor, text = anchor[new], text[new]
            order = np.lexsort((text, anchor))
            anchor, text = anchor[order], text[order]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            anchor, key = anchor[new], batch.column("key").to_numpy()[text[new]]
            _, head, count = np.unique(anchor, return_index=True, return_counts=True)
            shared = np.repeat(count > 1, count)
            marks = anchor[head[count > 1]]
            home = batch.column("key")[0].as_py() % shards
            open_anchor = np.concatenate([anchor[~shared], marks])
            open_key = np.concatenate([key[~shared], np.full(len(marks), -1 - home)])
            yield from _blocks((open_anchor % np.uint64(shards * 2) // np.uint64(2)).astype(np.int64), False, open_anchor, open_key)
            yield from _blocks(np.full(int(shared.sum()), home), True, anchor[shared], key[shared])
    return listed


def _share(frequent: int):
    """Blocks of the anchors that several documents have, odd if the anchor is frequent. Homes of
    settled documents get a block of the frequent anchors among theirs, which is not settled."""
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            yield batch.filter(batch.column("settled"))
            rows = batch.filter(pc.invert(batch.column("settled")))
            for shard, anchor, key in zip(*(rows.column(c).to_pylist() for c in ("shard", "anchor", "key"))):
                held.append((np.frombuffer(anchor, np.uint64), np.frombuffer(key, np.int64)))
        if held:
            anchor, key = map(np.concatenate, zip(*held))
            order = np.lexsort((key, anchor))
            anchor, key = anchor[order], key[order]
            _, head, count = np.unique(anchor, return_index=True, return_counts=True)
            marked = key[head] < 0
            keep = np.repeat((count > 1) | marked, count) & (key > 0)
            often = np.repeat(count >= frequent, count)
            home = often & (key < 0)
            home[1:] &= (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1])
            yield from _blocks(-1 - key[home], False, anchor[home], key[home])
            anchor, key = (anchor | often.astype(np.uint64))[keep], key[keep]
            for at in range(0, len(key), _BLOCK_ROWS):
                some = slice(at, at + _BLOCK_ROWS)
                yield from _blocks(np.full(len(key[some]), shard), True, anchor[some], key[some])
    return share


def _mark_settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, anchor) of all blocks. The frequent anchors of a home come first and mark its settled rows."""
    often = np.zeros(0, np.uint64)
    held = []
    for batch in batches:
        for settled, anchor, key in zip(*(batch.column(c).to_pylist() for c in ("settled", "anchor", "key"))):
            anchor = np.frombuffer(anchor, np.uint64)
            if not settled:
                held.append(anchor)
                continue
            if held:
                often, held = np.unique(np.concatenate(held)), []
            if len(often):
                at = np.minimum(np.searchsorted(often, anchor), len(often) - 1)
                anchor = anchor | (often[at] == anchor).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(key, np.int64)), pa.array(anchor.view(np.int64))], ["key", "anchor"])


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with a shared anchor: (route, id, key, start, run)."""
    for batch in slices(batches, "text", 2 << 20):
        data, offsets = bytes_of(batch.column("text"))
        begin, end, first = word_spans(data, offsets)
        hashes = word_hashes(data, begin, end)
        start, text, anchor = anchors(hashes, first)
        lists = batch.column("anchors")
        listed = lists.flatten().to_numpy().view(np.uint64)
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())).astype(np.uint64)
        known = np.sort(mix((listed & ~np.uint64(1)) + owner))
        shared = np.isin(mix(anchor + text.astype(np.uint64)), known)
        start, text, anchor = start[shared], text[shared], anchor[shared]
        if not len(start):
            continue
        frequent = np.isin(anchor, listed[listed % np.uint64(2) == 1] - np.uint64(1))
        new = np.ones(len(start), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (np.diff(start) != 1) | frequent[1:]
        place = np.arange(len(start))
        heads = np.maximum.accumulate(np.where(new, place, 0))
        new |= (place - heads) % RUN_WINDOWS == 0
        heads = np.flatnonzero(new)
        words = np.diff(heads, append=len(start)) + WINDOW - 1
        start, text, anchor, frequent = start[heads], text[heads], anchor[heads], frequent[heads]
        # Windows of a frequent anchor are dealt by all their words.
        for i in range(WINDOW if frequent.any() else 0):
            anchor = np.where(frequent, mix(anchor + hashes[start + i]), anchor)
        flat, at = joined_words(data, begin, end)
        lengths = at[start + words] - at[start]
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), batch.column("doc_id").cast(pa.int64()).fill_null(_NEVER).take(pa.array(text)), batch.column("key").take(pa.array(text)),
             pa.array(start - first[text]), binary(flat[ranges(at[start], lengths)], np.concatenate([[0], np.cumsum(lengths)]))],
            ["route", "id", "key", "start", "run"])


def repeated_windows(runs: list[bytes], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of distinct runs that an owner with a smaller number has too: run and place in it."""
    data = np.frombuffer(b"".join(runs), np.uint8)
    begin, end, first = word_spans(data, np.cumsum([0, *map(len, runs)]))
    _, number = np.unique(word_hashes(data, begin, end), return_inverse=True)
    counts = np.diff(first)
    text = np.zeros(len(number) + len(runs), np.int64)
    starts = first[:-1] + np.arange(len(runs))
    text[ranges(starts, counts)] = number + 1
    index = FMIndex(text)
    group = index.groups(WINDOW)
    heads = np.flatnonzero(group == np.arange(len(group)))
    after = np.append(heads, len(group))
    owners = np.repeat(owner, counts + 1)[index.order]
    earliest = np.minimum.reduceat(owners, heads)
    # All runs are searched from their last word on. A match longer than a window is cut back to
    # the suffixes that share the window.
    order = np.argsort(-counts, kind="stable")
    low, high = np.zeros(len(runs), np.int64), np.full(len(runs), len(text))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(int(counts.max())):
        active = order[:np.searchsorted(-counts[order], -step, "left")]
        place = counts[active] - 1 - step
        symbol = text[starts[active] + place]
        low[active], high[active] = index.extend(symbol, low[active]), index.extend(symbol, high[active])
        if step >= WINDOW - 1:
            which = np.searchsorted(heads, low[active], "right") - 1
            low[active], high[active] = heads[which], after[which + 1]
            hit = earliest[which] < owner[active]
            found.append((active[hit], place[hit]))
    run, place = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((place, run))
    return run[order], place[order]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated words: (key, start, stop). Rows come sorted by run and id, so only the first
    row of a run is held; later documents repeat all of it."""
    runs: list[bytes] = []
    owner, rows = [], []
    for batch in batches:
        key, start, stop = [], [], []
        for i, k, s, run in zip(*(batch.column(c).to_pylist() for c in ("id", "key", "start", "run"))):
            if not runs or run != runs[-1]:
                runs.append(run)
                owner.append(i)
            if i > owner[-1]:
                key.append(k)
                start.append(s)
                stop.append(s + run.count(b" "))
            else:
                rows.append((len(runs) - 1, k, s))
        if key:
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(start), pa.array(stop)], ["key", "start", "stop"])
    if runs:
        run, place = repeated_windows(runs, np.array(owner, np.int64))
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (np.diff(place) != 1)
        heads = np.flatnonzero(new)
        span_run, begin, size = run[heads], place[heads], np.diff(heads, append=len(run)) + WINDOW - 1
        index, key, start = np.array(rows, np.int64).T
        left, right = np.searchsorted(span_run, index), np.searchsorted(span_run, index, "right")
        row, span = np.repeat(np.arange(len(index)), right - left), ranges(left, right - left)
        yield pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array(start[row] + begin[span]),
                                          pa.array(start[row] + begin[span] + size[span])], ["key", "start", "stop"])


def _remove(kept_columns: list[str], as_is: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = bytes_of(batch.column("text"))
            begin, end, first = word_spans(data, offsets)
            spans = batch.column("spans")
            text = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
            start, stop = (c.to_numpy() for c in spans.flatten().flatten())
            change = np.zeros(len(begin) + 1, np.int64)
            np.add.at(change, first[text] + start, 1)
            np.add.at(change, first[text] + stop, -1)
            stays = np.cumsum(change)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(stays)])[first]
            flat, at = joined_words(data, begin[stays], end[stays])
            # The space after a text's last word goes.
            bounds, filled = at[before], np.diff(before) > 0
            inner = np.ones(len(flat), bool)
            inner[bounds[1:][filled] - 1] = False
            left = binary(flat[inner], bounds - np.concatenate([[0], np.cumsum(filled)]))
            removed = np.diff(first) - np.diff(before)
            if as_is:
                left = pc.if_else(pa.array(removed == 0), batch.column("text"), left)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept_columns), pa.array(np.diff(first)), pa.array(removed), left],
                                             [*kept_columns, "n_words", "n_removed", "kept"])
    return remove


def remove_repeated(docs: DataFrame, also: tuple[str, ...] = (), as_is: bool = False,
                    frequent: int = FREQUENT) -> DataFrame:
    """Take out every word that lies in a window which a document with a smaller doc_id has too.

    Needs doc_id and text; other columns are ignored. Windows are judged on the texts as given.
    Returns one row per row of ``docs``: doc_id, the columns ``also``, n_words, n_removed and
    kept, the words left, joined by single spaces; with ``as_is``, texts that lose nothing keep
    their white space. A null text has no words. A null doc_id counts as the largest.
    Rows with the same doc_id do not remove anything from each other. Texts shorter than a
    window stay whole, and an empty table gives no rows.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # A row is known by a positive hash of its id and text, as ids may repeat.
    rows = docs.select("doc_id", *also, text.alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text").bitwiseAND(F.lit(_NEVER - 1)) + 1)
    blocks = "shard long, settled boolean, anchor binary, key binary"
    shared = (rows.select("key", "text").mapInArrow(_list_anchors(shards), blocks)
              .repartition(shards, "shard").mapInArrow(_share(frequent), blocks)
              .repartition(shards, "shard").sortWithinPartitions("settled").mapInArrow(_mark_settled, "key long, anchor long")
              .groupBy("key").agg(F.collect_set("anchor").alias("anchors")))
    dealt = rows.repartition(shards, "key")
    # Both joins read the same columns, so that the texts are shuffled once.
    columns = ["doc_id", *also]
    runs = dealt.join(shared, "key").select(*columns, "key", "text", "anchors").mapInArrow(
        _cut_runs, "route long, id long, key long, start long, run binary")
    spans = (runs.repartition(shards, "route").sortWithinPartitions("run", "id")
             .mapInArrow(_search, "key long, start long, stop long")
             .groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return (dealt.join(spans, "key", "left").select(*columns, "text", F.coalesce("spans", none).alias("spans"))
            .mapInArrow(_remove(columns, as_is), f"{types}, n_words long, n_removed long, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))
