"""Word n-gram model of order three with interpolated modified Kneser-Ney smoothing.

Words are counted first and numbered, frequent ones lowest. Tasks then count word triples of
their texts and send each shard of the model one sorted, compressed block of numbers, so a frequent
triple is a single entry per block. Triples are merged by their first two words, then pairs, which
count the words seen before them, then words. Pairs and triples of numbers are scrambled without
loss into evenly spread keys; a shard writes its sorted keys to the shared work folder and
leaves out what their place in the file tells. Scoring tasks map these files into memory and look
up the keys of a slice of text at a time; a file's pages are shared by all workers of a machine and
never copied into them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import bytes_of, ranges, slices, word_hashes, word_spans
from martforge.session import new_work_dir

COUNT_SLICE = 16 << 20
SCORE_SLICE = 4 << 20

_START, _END = np.uint64(1), np.uint64(2)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word before each token, the token, and where each text begins; the last token is an end mark."""
    data = _LOWER[data]
    begin, end, first = word_spans(data, offsets)
    counts = np.diff(first) + 1
    starts = np.concatenate([[0], np.cumsum(counts)])
    word = np.full(starts[-1], _END)
    word[ranges(starts[:-1], counts - 1)] = word_hashes(data, begin, end)
    return _previous(word, starts, _START), word, starts


def _previous(words: np.ndarray, starts: np.ndarray, mark: np.uint64) -> np.ndarray:
    """What comes before each token of its text; the mark comes before the first."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[starts[:-1]] = mark
    return before


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Rows with the hashes of two words."""
    return np.stack([before, word], axis=1)


def _totals(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, and the sums of the values of each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    return [keys[starts], *(np.add.reduceat(v[order], starts, dtype=np.int64) if len(starts) else v for v in values)]


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards own equal ranges of hashes, so sorted hashes lie in shard order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _low(bits: int) -> np.uint64:
    """A mask of the lowest bits."""
    return np.uint64((1 << bits) - 1)


_FACTORS = (0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15)


def spread(x: np.ndarray, bits: int) -> np.ndarray:
    """Scramble numbers below 2**bits into others below it, no two of them into the same."""
    for factor in _FACTORS:
        x = x * np.uint64(factor) & _low(bits)
        x = x ^ (x >> np.uint64((bits + 1) // 2))
    return x


def gather(x: np.ndarray, bits: int) -> np.ndarray:
    """The numbers that ``spread`` scrambled."""
    for factor in reversed(_FACTORS):
        x = x ^ (x >> np.uint64((bits + 1) // 2))
        x = x * np.uint64(pow(factor, -1, 1 << 64)) & _low(bits)
    return x


def _packed(values: np.ndarray) -> bytes:
    """Compress numbers: all lowest bytes, then all second ones and so on, as high bytes are much alike."""
    return pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * rows, "zstd"), np.uint8).reshape(8, rows)
    return np.ascontiguousarray(planes.T).view("<u8")[:, 0]


def _blocks(shard: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per shard with its part of each column. Rows come sorted by shard and then by the first column."""
    if len(shard):
        bounds = [*np.flatnonzero(np.diff(shard, prepend=-1)).tolist(), len(shard)]
        steps = [np.diff(columns[0][a:b], prepend=columns[0].dtype.type(0)) for a, b in pairwise(bounds)]
        parts = [[_packed(v) for v in steps], *([_packed(c[a:b]) for a, b in pairwise(bounds)] for c in columns[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard[bounds[:-1]].astype(np.int64)), pa.array(np.diff(bounds)), *(pa.array(p, pa.binary()) for p in parts)],
            ["shard", "rows", *(f"c{n}" for n in range(len(parts)))])


def _block_schema(columns: int) -> str:
    return ", ".join(["shard long", "rows long", *(f"c{n} binary" for n in range(columns))])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each shard of a partition sorted by shard, with its blocks joined."""
    shard, held = None, []
    for batch in batches:
        for number, rows, first, *others in zip(*(c.to_pylist() for c in batch.columns)):
            if number != shard and held:
                yield shard, [np.concatenate(c) for c in zip(*held)]
                held = []
            shard = number
            held.append([np.cumsum(_unpacked(first, rows), dtype=np.uint64), *(_unpacked(c, rows) for c in others)])
    if held:
        yield shard, [np.concatenate(c) for c in zip(*held)]


def _write(folder: str, name: str, shard: int, array: np.ndarray) -> None:
    """Write an array so that a repeated task replaces the same file as a whole."""
    part = f"{folder}/{name}-{shard}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, np.ascontiguousarray(array))
    os.replace(part, f"{folder}/{name}-{shard}.npy")


def _narrow(values: np.ndarray, width: int | None = None) -> np.ndarray:
    """The lowest bytes of numbers along a new last axis, by default as many as the largest number needs."""
    width = width or max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(values).astype("<u8").view(np.uint8).reshape(*values.shape, 8)[..., :width]


def _wide(data: np.ndarray) -> np.ndarray:
    """The numbers of which ``_narrow`` kept the lowest bytes."""
    out = np.zeros((*data.shape[:-1], 8), np.uint8)
    out[..., :data.shape[-1]] = data
    return out.view("<u8")[..., 0]


#: Empty rows at the end of a column of keys, so that eight bytes can be read at each key.
_SPARE = 8


def _overlapping(data: np.ndarray) -> np.ndarray:
    """A column of keys as numbers, which have bytes of the next keys on top of their own."""
    return np.ndarray(len(data) - _SPARE, "<u8", data, strides=(data.shape[1],))


def _ranks(counts: np.ndarray, most: int = 4) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, most + 1), minlength=most + 2)[1:most + 1].astype(np.int64)


def _kinds(counts: np.ndarray) -> list[np.ndarray]:
    """Which counts are 1, 2, and 3 or more."""
    return [counts == 1, counts == 2, counts >= 3]


def _once(width: int) -> np.ndarray:
    """Counts of what was seen once: a total of one and one word that came once."""
    return np.array([1, 1, 0, 0][:width])


def _write_table(folder: str, name: str, shard: int, keys: np.ndarray, bits: int, rows: np.ndarray) -> None:
    """Write sorted keys below 2**bits with their counts.

    Keys with equal high bits form a bucket. Only where it starts and the low bytes of its keys are
    kept. Most keys were seen once, and only the others have a row of counts; flags tell which.
    """
    low = next(n for n in range(8, 64, 8) if bits - n <= max(8, len(keys).bit_length() - 3))
    buckets = np.arange((1 << max(bits - low, 0)) + 1, dtype=np.uint64)
    _write(folder, f"{name}_starts", shard, np.searchsorted(keys >> np.uint64(low), buckets).astype(np.uint32))
    _write(folder, name, shard, np.pad(_narrow(keys & _low(low), low // 8), ((0, _SPARE), (0, 0))))
    more = (rows != _once(rows.shape[1])).any(1)
    flags = np.zeros(len(more) // 64 + 1, [("more", "<u8"), ("before", "<u4")])
    flags["more"] = np.packbits(np.pad(more, (0, 64 * len(flags) - len(more))), bitorder="little").view("<u8")
    flags["before"][1:] = np.cumsum(np.bitwise_count(flags["more"][:-1]), dtype=np.int64)
    _write(folder, f"{name}_more", shard, flags)
    _write(folder, f"{name}_stats", shard, _narrow(rows[more]))


def discounts(ranks: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, from the numbers of counts 1 to 4."""
    n1, n2, n3, n4 = (max(n, 1) for n in ranks)
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), n - 0.05) for n, d in enumerate(raw, 1))])


@dataclass
class Model:
    """Totals of a trained model and the folder of its arrays; workers open the files they need.

    Words have numbers below 2**bits: a shard's words have every ``shards``-th number in order of
    falling counts, 0 is the start mark, and the highest number stands for all unknown words.
    """

    folder: str
    shards: int
    tokens: int
    words: int
    bits: int
    pairs: int = 0
    word_ranks: list[int] = field(default_factory=list)
    word_many: int = 0
    pair_ranks: list[int] = field(default_factory=list)
    triple_ranks: list[int] = field(default_factory=list)
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _file(self, name: str, shard: int) -> np.ndarray | None:
        if (name, shard) not in self._open:
            path = f"{self.folder}/{name}-{shard}.npy"
            # A plain array on top of the mapped file is much faster to index.
            self._open[name, shard] = np.asarray(np.load(path, mmap_mode="r")) if os.path.exists(path) else None
        return self._open[name, shard]

    @property
    def share(self) -> int:
        """How many pair keys a shard owns; sorted keys lie in shard order."""
        return -(-(1 << 2 * self.bits) // self.shards)

    def key(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Key of two numbered words."""
        return spread(before << np.uint64(self.bits) | word, 2 * self.bits)

    def words_of(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two numbers in a key."""
        both = gather(key, 2 * self.bits)
        return both >> np.uint64(self.bits), both & _low(self.bits)

    def triple_key(self, place: np.ndarray, word: np.ndarray, contexts: int) -> tuple[np.ndarray, int]:
        """Key of a numbered word after the context at a place of its shard, and the bits of such keys."""
        bits = self.bits + contexts.bit_length()
        return spread(place.astype(np.uint64) << np.uint64(self.bits) | word, bits), bits

    def numbers(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each hashed word, and its count in training."""
        names, at = np.unique(word, return_inverse=True)
        number, seen = np.full(len(names), _low(self.bits)), np.zeros(len(names), np.int64)
        for shard, some in _parts(_shard(names, self.shards)):
            known = self._file("word", shard)
            if known is not None:
                place = np.minimum(np.searchsorted(known, names[some]), len(known) - 1)
                hit = known[place] == names[some]
                rank, seen[some][hit] = _wide(self._file("word_stats", shard)[place[hit]]).T
                number[some][hit] = (rank + np.uint64(1)) * np.uint64(self.shards) + np.uint64(shard)
        number[names == _START] = 0
        return number[at], seen[at]

    def _neighbours(self, number: np.ndarray) -> np.ndarray:
        """Rows of counts for numbered words: those of a context of one word, and the words seen before it."""
        out = np.zeros((len(number), 5), np.int64)
        shard = (number % np.uint64(self.shards)).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard, kind="stable")
        for owner, some in _parts(shard[order]):
            rows, stats = order[some], self._file("neighbours", owner)
            if stats is not None:
                place = number[rows] // np.uint64(self.shards)
                known = (place < len(stats)) & (number[rows] != _low(self.bits))
                out[rows[known]] = _wide(stats.take(place[known].astype(np.int64), axis=0))
        return out

    def _find(self, name: str, shard: int, keys: np.ndarray) -> np.ndarray:
        """Place of each key in a table, -1 for those it lacks."""
        rest = self._file(name, shard)
        if rest is None:
            return np.full(len(keys), -1)
        low, rest = 8 * rest.shape[1], _overlapping(rest)
        starts, bucket = self._file(f"{name}_starts", shard), (keys >> np.uint64(low)).astype(np.int64)
        left, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
        # Shifted to the top, a key's own bytes decide; those of the next key fall out.
        up = np.uint64(64 - low)
        keys, size = keys << up, end - left
        last = len(rest) - 1
        for _ in range(int(size.max(initial=0)).bit_length()):
            half = size >> 1
            middle = left + half
            less = (rest[np.minimum(middle, last)] << up < keys) & (size > 0)
            left += less * (half + 1)
            size = half - less * (1 - (size & 1))
        return np.where((left < end) & (rest[np.minimum(left, last)] << up == keys), left, -1)

    def _counts(self, name: str, shard: int, place: np.ndarray, width: int) -> np.ndarray:
        """Rows of counts at places of a table."""
        out = np.tile(_once(width), (len(place), 1))
        if not len(place):
            return out
        flags, bit = self._file(f"{name}_more", shard).take(place >> 6), (place & 63).astype(np.uint64)
        more = np.flatnonzero(flags["more"] >> bit & np.uint64(1))
        flags, bit = flags[more], bit[more]
        earlier = np.bitwise_count(flags["more"] & ((np.uint64(1) << bit) - np.uint64(1)))
        out[more] = _wide(self._file(f"{name}_stats", shard)[flags["before"].astype(np.int64) + earlier])
        return out

    def _pair_counts(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """How many words were seen before each pair."""
        keys, out = self.key(before, word), np.zeros(len(word), np.int64)
        order = np.argsort(keys)
        for shard, some in _parts(keys[order] // np.uint64(self.share)):
            rows = order[some]
            place = self._find("pair", shard, keys[rows] - np.uint64(shard * self.share))
            known = place >= 0
            out[rows[known]] = self._counts("pair", shard, place[known], 1)[:, 0]
        return out

    def _triple_counts(self, earlier: np.ndarray, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of counts for the two words before each word, and the count of all three."""
        keys, context, out = self.key(earlier, before), np.zeros((len(word), 4), np.int64), np.zeros(len(word), np.int64)
        order = np.argsort(keys)
        for shard, some in _parts(keys[order] // np.uint64(self.share)):
            rows = order[some]
            place = self._find("context", shard, keys[rows] - np.uint64(shard * self.share))
            rows, place = rows[place >= 0], place[place >= 0]
            if len(rows):
                context[rows] = self._counts("context", shard, place, 4)
                triple, _ = self.triple_key(place, word[rows], len(self._file("context", shard)) - _SPARE)
                place = self._find("triple", shard, triple)
                known = place >= 0
                out[rows[known]] = self._counts("triple", shard, place[known], 1)[:, 0]
        return context, out

    def chance(self, earlier: np.ndarray | None, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 probability of each numbered word after the one or two words before it."""
        near = self._neighbours(word)[:, 4]
        cut = discounts(self.word_ranks)
        kinds = [self.word_ranks[0], self.word_ranks[1], self.word_many]
        spare = (cut[1:] @ kinds) / self.pairs if self.pairs else 1.0
        chance = np.maximum(near - cut[np.minimum(near, 3)], 0) / max(self.pairs, 1) + spare / (self.words + 1)
        chance = _blend(self.pair_ranks, self._neighbours(before)[:, :4], self._pair_counts(before, word), chance)
        if earlier is not None:
            chance = _blend(self.triple_ranks, *self._triple_counts(earlier, before, word), chance)
        return np.log10(chance)

    def score(self, before: np.ndarray, word: np.ndarray, context: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each hashed token after the words before it, and its count in training.

        ``context`` has the keys of the two words before; without it only the last one counts.
        """
        number, seen = self.numbers(word)
        earlier = None if context is None else self.numbers(context[:, 0])[0]
        return self.chance(earlier, self.numbers(before)[0], number), seen


def _parts(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard of a sorted column with its rows."""
    bounds = [*np.flatnonzero(shard[1:] != shard[:-1]) + 1, len(shard)]
    start = 0
    for stop in bounds if len(shard) else []:
        yield int(shard[start]), slice(start, int(stop))
        start = int(stop)


def _blend(ranks: list[int], context: np.ndarray, times: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of words after their contexts, interpolated with that of the next lower order."""
    total, cut = context[:, 0], discounts(ranks)
    left = np.where(total > 0, (context[:, 1:] @ cut[1:]) / np.maximum(total, 1), 1.0)
    return np.maximum(times - cut[np.minimum(times, 3)], 0) / np.maximum(total, 1) + left * lower


def _count_words(shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", COUNT_SLICE):
            word, times = np.unique(tokens(*bytes_of(batch.column("text")))[1], return_counts=True)
            yield from _blocks(_shard(word, shards), word, times)
    return count


def _merge_words(folder: str):
    """Write the words of each shard with their ranks and counts."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        for shard, (word, times) in _joined(batches):
            word, times = _totals(word, times)
            rank = np.empty_like(times)
            rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
            _write(folder, "word", shard, word)
            _write(folder, "word_stats", shard, _narrow(np.stack([rank, times], axis=1)))
            yield pa.RecordBatch.from_arrays([pa.array([int(times.sum())]), pa.array([len(word)])], ["tokens", "words"])
    return merge


def _count_triples(model: Model):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", COUNT_SLICE):
            _, word, starts = tokens(*bytes_of(batch.column("text")))
            word, _ = model.numbers(word)
            before = _previous(word, starts, np.uint64(0))
            context, at = np.unique(model.key(_previous(before, starts, np.uint64(0)), before), return_inverse=True)
            triple, times = np.unique(at.astype(np.uint64) << np.uint64(32) | word, return_counts=True)
            context = context[triple >> np.uint64(32)]
            yield from _blocks(context // np.uint64(model.share), context, triple & _low(32), times)
    return count


def _merge_triples(model: Model):
    """Write the triples and the pairs before them; pass on each pair with the number of words before it."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (context, word, times) in _joined(batches):
            context, at = np.unique(context, return_inverse=True)
            triple, times = _totals(at.astype(np.uint64) << np.uint64(32) | word, times)
            place, word = triple >> np.uint64(32), triple & _low(32)
            heads = np.searchsorted(place, np.arange(len(context), dtype=np.uint64))
            counts = [np.add.reduceat(c, heads, dtype=np.int64) for c in (times, *_kinds(times))]
            _write_table(model.folder, "context", shard, context - np.uint64(shard * model.share), model.share.bit_length(),
                         np.stack(counts, axis=1))
            keys, bits = model.triple_key(place, word, len(context))
            order = np.argsort(keys)
            _write_table(model.folder, "triple", shard, keys[order], bits, times[order, None])
            _write(model.folder, "triple_ranks", shard, _ranks(times))
            pair, near = np.unique(model.key(model.words_of(context)[1][place], word), return_counts=True)
            yield from _blocks(pair // np.uint64(model.share), pair, near)
    return merge


def _merge_pairs(model: Model):
    """Write the pairs and the words before them; pass on what they tell of each of their words."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (pair, near) in _joined(batches):
            pair, near = _totals(pair, near)
            _write_table(model.folder, "pair", shard, pair - np.uint64(shard * model.share), model.share.bit_length(),
                         near[:, None])
            _write(model.folder, "pair_ranks", shard, _ranks(near))
            none = np.zeros_like(near)
            number, *counts = _totals(np.concatenate(model.words_of(pair)), np.concatenate([near, none]),
                                      *(np.concatenate([c, none]) for c in _kinds(near)), np.concatenate([none, none + 1]))
            owner = number % np.uint64(model.shards)
            order = np.argsort(owner, kind="stable")
            yield from _blocks(owner[order].astype(np.int64), *(c[order] for c in (number, *counts)))
    return merge


def _merge_neighbours(model: Model):
    """Write for each word the counts of a context of one word and the number of words before it."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, columns in _joined(batches):
            number, *counts = _totals(*columns)
            place = number // np.uint64(model.shards)
            rows = np.zeros((int(place[-1]) + 1, len(counts)), np.int64)
            rows[place] = np.stack(counts, axis=1)
            _write(model.folder, "neighbours", shard, _narrow(rows))
            near = counts[-1]
            yield pa.RecordBatch.from_arrays([pa.array([int(v)]) for v in (near.sum(), *_ranks(near), (near >= 3).sum())], _SUMS)
    return merge


_SUMS = ["pairs", "w1", "w2", "w3", "w4", "w3_up"]


def train(docs: DataFrame, shards: int | None = None) -> Model:
    """Count the triples of all texts of ``docs`` and store the model in the shared work folder.

    Needs text, which is read twice; null texts count as empty, and every text ends in an end mark.
    The folder in ``spark.checkpoint.dir`` must be mounted on all machines, as only files can be
    mapped into memory. ``shards`` is the number of files of each kind, by default that of shuffle
    partitions. More than about four billion distinct words are refused.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    scheme, _, path = new_work_dir(spark, "ngram-model").rpartition(":")
    if scheme not in ("", "file"):
        raise ValueError(f"the model needs a mounted folder in spark.checkpoint.dir, not one in {scheme}:")
    folder = "/" + path.lstrip("/")
    texts = docs.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def by_shard(blocks: DataFrame) -> DataFrame:
        return blocks.repartition(shards, "shard").sortWithinPartitions("shard")

    found = (by_shard(texts.mapInArrow(_count_words(shards), _block_schema(2)))
             .mapInArrow(_merge_words(folder), "tokens long, words long")
             .agg(*(F.coalesce(f(n), F.lit(0)).alias(a) for f, n, a in
                    ((F.sum, "tokens", "tokens"), (F.sum, "words", "words"), (F.max, "words", "most")))).first())
    bits = ((found.most + 1) * shards).bit_length()
    if bits > 32:
        raise ValueError(f"{found.words} distinct words are too many to be numbered")
    model = Model(folder, shards, found.tokens, found.words, bits)
    triples = texts.mapInArrow(_count_triples(model), _block_schema(3))
    pairs = by_shard(triples).mapInArrow(_merge_triples(model), _block_schema(2))
    words = by_shard(pairs).mapInArrow(_merge_pairs(model), _block_schema(6))
    sums = (by_shard(words).mapInArrow(_merge_neighbours(model), ", ".join(f"{n} long" for n in _SUMS))
            .agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in _SUMS)).first())

    def ranks(name: str) -> list[int]:
        files = [f"{folder}/{name}-{number}.npy" for number in range(shards)]
        return sum((np.load(file) for file in files if os.path.exists(file)), np.zeros(4, np.int64)).tolist()

    return replace(model, pairs=sums.pairs, word_ranks=[sums.w1, sums.w2, sums.w3, sums.w4], word_many=sums.w3_up,
                   pair_ranks=ranks("pair_ranks"), triple_ranks=ranks("triple_ranks"))


def _score(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SCORE_SLICE):
            _, word, starts = tokens(*bytes_of(batch.column("text")))
            word, seen = model.numbers(word)
            before = _previous(word, starts, np.uint64(0))
            chance = model.chance(_previous(before, starts, np.uint64(0)), before, word)
            base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
            at = starts[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(np.add.reduceat((seen > 0).astype(np.int64), at)),
                 pa.array(np.add.reduceat(base, at)), pa.array(np.add.reduceat(chance, at))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return score


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: doc_id, n_tokens, n_known, base_score, score and perplexity.

    Needs doc_id and text; other columns are ignored. Tokens are lower-cased (A-Z) words and an
    end mark, so a null or empty text has one token. ``n_known`` counts tokens seen in training,
    ``base_score`` is the log10 probability by smoothed word counts alone, ``score`` that of the
    model. A model of no texts gives all words the same probability. Equal rows stay apart.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
            .mapInArrow(_score(model), f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
