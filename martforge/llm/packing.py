"""Pack documents into as few training sequences of a fixed size as best fit can.

Documents are encoded, and only the number of pieces of each length reaches the Spark driver:
at most one count for each length up to the sequence size. Best fit runs over these counts,
longest pieces first, and yields slots for runs of equally long pieces. Each piece then takes
the slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import SPACE, bytes_of, ranges, slices, word_hashes
from martforge.llm.tables import stored, with_total_before

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"

_RANK_BITS = 48
_BUCKETS = 512
_KNOWN_RUNS = 1_000_000
#: First bytes of the characters among which are white space beyond ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
#: Signs that often follow a word; no token, a special one neither, has one after a letter.
_SIGN = np.isin(np.arange(256), [*b".,;:!?"])


def read_definition(folder: str | None = None) -> str:
    """The tokenizer file's text; its folder is named by ``TOKENIZER_DIR`` unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def run_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of runs of text that encode to the same ids alone and in their text.

    A run starts at every text, at white space that follows another character, and at a full
    stop or the like after a letter, as no token goes from the one to the other. Where the
    character before may be wide white space there is no cut.
    """
    starts = SPACE[data]
    starts[1:] &= ~SPACE[data[:-1]]
    for back in (2, 3):
        starts[back:] &= ~_WIDE_SPACE[data[:-back]]
    starts[1:] |= _SIGN[data[1:]] & _LETTER[data[:-1]]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


class RunEncoder:
    """Token ids by the ``tokenizers`` library, which sees each distinct run of text once.

    Runs that were seen are known by 64-bit digests.
    """

    def __init__(self, definition: str):
        # Spark runs one task per core, so the library's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids before each text."""
        begin = run_starts(data, offsets)
        end = np.append(begin[1:], len(data))[:len(begin)]
        keys, first, run = np.unique(word_hashes(data, begin, end), return_index=True, return_inverse=True)
        if len(self.known) > _KNOWN_RUNS:
            self._forget()
        number = np.fromiter(map(self.known.get, keys.tolist(), repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(number < 0)
        number[new] = np.arange(len(self.known), len(self.known) + len(new))
        self.known.update(zip(keys[new].tolist(), number[new].tolist()))
        raw = data.tobytes()
        texts = [raw[b:e].decode("utf-8", "replace") for b, e in zip(begin[first[new]].tolist(), end[first[new]].tolist())]
        coded = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.uint32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in coded], dtype=np.int64))
        number = number[run]
        lengths = self.ends[number + 1] - self.ends[number]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ranges(self.ends[number], lengths)], before[np.searchsorted(begin, offsets)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> RunEncoder:
    """One encoder for all tasks of a worker, with the runs it has seen."""
    return RunEncoder(definition)


def _pieces(definition: str, size: int):
    """Map batches of (doc_id, text) to the pieces of their documents."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, before = _encoder(definition).encode(*bytes_of(batch.column("text")))
            totals = np.diff(before) + 1
            counts = -(-totals // size)
            row, piece = np.repeat(np.arange(len(totals)), counts), ranges(np.zeros_like(counts), counts)
            # The first piece is the shorter one.
            over = counts * size - totals
            start = np.maximum(piece * size - over[row], 0)
            end = (piece + 1) * size - over[row]
            last = piece == counts[row] - 1
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes() + (END_ID.to_bytes(4, "little") if closes else b""))
                    for a, b, closes in zip((before[row] + start).tolist(), (before[row] + end - last).tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(end - start),
                 pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def plan_slots(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit over counts of pieces by length: rows (length, rank, sequence, each, offset).

    From its ``rank`` on, up to the next row's, pieces of ``length`` fill sequences from
    ``sequence`` on, ``each`` in one, from ``offset`` on. Sequences with equally much room are
    kept as ranges; a range that takes pieces is left with under half its room, so there are
    at most a few rows for each length, however many pieces there are.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0

        def fill(first: int, sequences: int, each: int, space: int) -> None:
            nonlocal left, rank
            pieces = min(left, sequences * each)
            rows.append((length, rank, first, each, size - space))
            rank, left = rank + pieces, left - pieces
            full, more = divmod(pieces, each)
            if full:
                room[space - each * length].append((first, full))
            if more:
                room[space - more * length].append((first + full, 1))

        for space in sorted(s for s in room if s >= length):
            each, open_ranges = space // length, room.pop(space)
            while open_ranges and left:
                first, sequences = open_ranges.pop()
                used = min(sequences, -(-left // each))
                fill(first, used, each, space)
                if used < sequences:
                    open_ranges.append((first + used, sequences - used))
            room[space] += open_ranges
            if not left:
                break
        if left:
            each = size // length
            first, opened = opened, opened - (-left // each)
            fill(first, opened - first, each, size)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed(slots: np.ndarray):
    """Map batches of pieces with their rank among those of their length to their slots."""
    keys = slots[:, 0] << _RANK_BITS | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, sequence, each, offset = slots[np.searchsorted(keys, length << _RANK_BITS | rank, "right") - 1].T
            nth = rank - first
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                                             [*kept.schema.names, "sequence_id", "offset"])
    return place


def pack(docs: DataFrame, definition: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each document's tokens go: one row per piece of a document.

    Needs doc_id (an integer) and text; other columns are ignored. A document is its text's
    ids and a closing 0, so null and empty texts have one token. Only documents longer than
    ``size`` are cut, into pieces of that length after a first one that may be shorter.
    Returns doc_id, piece, start (ids of the document before it), length, ids_crc32 (of the
    ids as little-endian 32-bit integers), sequence_id and offset (place in the sequence).
    Repeated rows, and rows without an id, are packed each for itself. No rows give none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    pieces = stored(texts.mapInArrow(_pieces(definition or read_definition(), size),
                                     "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    counts = dict(map(tuple, pieces.groupBy("length").count().collect()))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_BUCKETS)))
    ranked = with_total_before(dealt, "length", "bucket", ["doc_id", "piece", "ids_crc32"], F.lit(1), "rank")
    return ranked.drop("bucket").mapInArrow(_placed(plan_slots(counts, size)),
                                            f"{pieces._jdf.schema().toDDL()}, sequence_id long, offset long")
