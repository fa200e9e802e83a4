"""Toxic texts by a support vector machine over a string subsequence kernel.

The kernel compares two short strings by the ordered triples of letters that they share,
gaps allowed: a triple that spans ``s`` letters counts ``DECAY**s``. So an insult still
matches with letters put in, and signs between its letters are dropped beforehand. Landmarks,
letter runs typical of texts labelled toxic and pieces of clean ones, give the Nyström
features on which the machine is trained. As the kernel's triples can be listed, the trained
machine is one table of triple weights; a text's score is that of its worst piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import bytes_of, ranges, slices, word_spans

PIECE = 8
DECAY = 0.5
LANDMARKS = 96
#: The most labelled texts of each kind that training reads.
SAMPLE = 2_000
#: How much worse it is to reject a share of the clean texts than to miss the same share of the toxic ones.
CAUTION = 3.0
#: Slope of the logistic curve that turns margins into probabilities.
STEEPNESS = 4.0

#: Bytes to letters: 1 to 26 for a-z in either case, 27 to 31 for bytes of other scripts, 0 for signs.
LETTERS = np.zeros(256, np.uint8)
LETTERS[ord("a"):ord("z") + 1] = LETTERS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
LETTERS[0x80:] = 27 + np.arange(128) % 5

_TRIPLES = [(i, j, k, DECAY ** (k - i + 1)) for i, j, k in combinations(range(PIECE), 3)]


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts as rows of letters, filled with zeros, and the text of each.

    A word gives every run of ``PIECE`` letters, or itself if it is shorter; signs and digits
    in it are skipped. Neighbouring words of one letter are read as one word.
    """
    begin, end, first = word_spans(data, offsets)
    if not len(begin):
        return np.zeros((0, PIECE), np.uint8), np.zeros(0, np.int64)
    letters = LETTERS[data]
    kept = letters > 0
    before = np.concatenate([[0], np.cumsum(kept)])
    sizes = before[end] - before[begin]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    alone = sizes == 1
    joined = alone.copy()
    joined[0] = False
    joined[1:] &= alone[:-1] & (text[1:] == text[:-1])
    heads = np.flatnonzero(~joined)
    sizes, text, starts = np.add.reduceat(sizes, heads), text[heads], before[begin[heads]]
    full = sizes >= 3
    sizes, text, starts = sizes[full], text[full], starts[full]
    letters = np.append(letters[kept], np.zeros(PIECE, np.uint8))
    counts = np.maximum(sizes - PIECE, 0) + 1
    at = ranges(starts, counts)
    rows = np.lib.stride_tricks.sliding_window_view(letters, PIECE)[at] if len(at) else np.zeros((0, PIECE), np.uint8)
    short = np.repeat(np.minimum(sizes, PIECE), counts)
    return np.where(np.arange(PIECE) < short[:, None], rows, 0).astype(np.uint8), np.repeat(text, counts)


def _lengths_scale() -> np.ndarray:
    """One over the norm of the triples of a piece with distinct letters, for each length."""
    squares = [sum(w * w for _, _, k, w in _TRIPLES if k < n) for n in range(PIECE + 1)]
    return np.array([0 if s == 0 else s ** -0.5 for s in squares], np.float32)


_SCALE = _lengths_scale()


def respond(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Kernel expansion of each piece: the weights of its triples, which ``table`` lists by their letters."""
    columns = [c.astype(np.int32) for c in np.ascontiguousarray(rows.T)]
    total = np.zeros((len(rows), *table.shape[1:]), np.float32)
    for i, j, k, weight in _TRIPLES:
        total += np.float32(weight) * table.take(columns[i] << 10 | columns[j] << 5 | columns[k], 0)
    scale = _SCALE[(rows > 0).sum(1)]
    return total * (scale if total.ndim == 1 else scale[:, None])


def triples(rows: np.ndarray) -> np.ndarray:
    """Triple weights of each piece: a column of 32**3 letters for each row."""
    table = np.zeros((1 << 15, len(rows)), np.float32)
    for i, j, k, weight in _TRIPLES:
        codes = rows[:, i].astype(np.int64) << 10 | rows[:, j].astype(np.int64) << 5 | rows[:, k]
        table[codes, np.arange(len(rows))] += np.where(rows[:, k] > 0, weight, 0).astype(np.float32)
    return table * _SCALE[(rows > 0).sum(1)]


@dataclass
class Machine:
    """Weights of letter triples, and what is added to a piece's response; toxic is above zero."""

    table: np.ndarray
    offset: float


def _typical(rows: np.ndarray, text: np.ndarray, toxic: np.ndarray, count: int) -> np.ndarray:
    """Letter runs that mark toxic texts, each chosen for the toxic texts that earlier ones miss."""
    chosen = []
    pairs = []
    for size in (4, 5, 6):
        code = np.zeros(len(rows), np.int64)
        for i in range(size):
            code = code << 5 | rows[:, i]
        whole = rows[:, size - 1] > 0
        pairs.append((code[whole] << 3 | size) * len(toxic) + text[whole])
    code, where = np.divmod(np.unique(np.concatenate(pairs)), max(len(toxic), 1))
    names, index = np.unique(code, return_inverse=True)
    bad, clean = np.bincount(index, toxic[where]), np.bincount(index, ~toxic[where])
    pure = (bad >= 3) & ((clean + 0.5) / max((~toxic).sum(), 1) < 0.02 * bad / max(toxic.sum(), 1))
    use = pure[index] & toxic[where]
    index, where = index[use], where[use]
    need = np.where(toxic, 1.0, 0)
    while len(chosen) < count and len(index):
        gain = np.bincount(index, need[where])
        # Longer runs say more, so they win near ties.
        best = int((gain * (1 + 0.1 * (names[:len(gain)] & 7))).argmax())
        if gain[best] < 1:
            break
        need[where[index == best]] *= 0.4
        chosen.append(names[best])
        keep = index != best
        index, where = index[keep], where[keep]
    out = np.zeros((len(chosen), PIECE), np.uint8)
    for row, name in zip(out, chosen):
        size = int(name & 7)
        row[:size] = [int(name) >> 3 + 5 * (size - 1 - i) & 31 for i in range(size)]
    return out


def train(texts: list[bytes], toxic: np.ndarray, landmarks: int = LANDMARKS, seed: int = 3) -> Machine:
    """Fit the machine to labelled texts.

    How high a text must score to be toxic is decided on texts that were not learned from: each half
    of them is scored by a machine of the other half.
    """
    rows, text = pieces(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    half = np.random.default_rng(seed).permutation(len(texts)) % 2 == 0
    margin = np.full(len(texts), -np.inf)
    for learned in (half, ~half):
        own = learned[text]
        part = _fit(rows[own], (np.cumsum(learned) - 1)[text[own]], toxic[learned], landmarks, seed)
        np.maximum.at(margin, text[~own], respond(rows[~own], part.table) + part.offset)
    machine = _fit(rows, text, toxic, landmarks, seed)
    return Machine(machine.table, machine.offset - _bar(margin, toxic)) if machine.table.any() else machine


def _bar(margin: np.ndarray, toxic: np.ndarray) -> float:
    """The margin that parts toxic from clean texts best; halfway between the two texts next to it."""
    order = np.argsort(-margin, kind="stable")
    margin, toxic = margin[order], toxic[order]
    gain = np.cumsum(toxic) / max(toxic.sum(), 1) - CAUTION * np.cumsum(~toxic) / max((~toxic).sum(), 1)
    ends = np.flatnonzero(np.isfinite(margin[1:]) & (margin[1:] < margin[:-1]))
    if not len(ends) or gain[ends].max() <= 0:
        return 0.0
    best = ends[gain[ends].argmax()]
    return float(margin[best] + margin[best + 1]) / 2


def _fit(rows: np.ndarray, text: np.ndarray, toxic: np.ndarray, landmarks: int, seed: int) -> Machine:
    """Fit a machine to the pieces of labelled texts.

    A toxic text does not say which of its pieces is toxic, so in each of a few passes the worst
    piece of every text stands for it while the hinge loss is lowered. Both kinds weigh the same.
    """
    rng = np.random.default_rng(seed)
    typical = _typical(rows, text, toxic, landmarks * 2 // 3)
    clean = np.flatnonzero(~toxic[text])
    if not len(typical) or not len(clean):
        return Machine(np.zeros(1 << 15, np.float32), 4.0 if len(toxic) and toxic.all() else -4.0)
    table = triples(np.vstack([typical, rows[rng.choice(clean, landmarks // 3)]]))
    value, vector = np.linalg.eigh(table.T @ table)
    root = (vector / np.sqrt(np.maximum(value, 1e-3))) @ vector.T
    score = respond(rows, table[:, :len(typical)].sum(1))
    weights, offset = np.zeros(table.shape[1]), 0.0
    for _ in range(6):
        order = np.lexsort((-score, text))
        worst = order[np.diff(text[order], prepend=-1) != 0]
        features, bad = respond(rows[worst], table) @ root, toxic[text[worst]]
        sign, share = np.where(bad, 1, -1), np.where(bad, 0.5 / max(bad.sum(), 1), 0.5 / max((~bad).sum(), 1))
        for step in range(800):
            push = share * sign * (sign * (features @ weights + offset) < 1)
            rate = 2 / (1 + 0.01 * step)
            weights += rate * (push @ features - 1e-4 * weights)
            offset += rate * push.sum()
        combined = (table @ (root @ weights)).astype(np.float32)
        score = respond(rows, combined)
    return Machine(combined, float(offset))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """Train on texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    At most ``sample`` toxic and as many other labels are used, chosen by a hash of the id, with
    their whole texts. Null labels and texts are left out.
    """
    ids = labels.select(F.xxhash64("doc_id").alias("order"), "doc_id", (F.col("toxic") == 1).alias("toxic"))
    chosen = [ids.where(F.col("toxic") == kind).orderBy("order", "doc_id").limit(sample) for kind in (True, False)]
    # The sample has a fixed size, so it can go to every task and only its texts come back.
    rows = (docs.where("text IS NOT NULL").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("order", "toxic", F.col("text").cast("binary").alias("text")).collect())
    rows.sort(key=lambda r: (r.order, bytes(r.text)))
    return train([bytes(r.text) for r in rows], np.array([r.toxic for r in rows], bool))


def _score(machine: Machine, kept: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 18):
            rows, text = pieces(*bytes_of(batch.column("text").fill_null(b"")))
            worst = np.full(batch.num_rows, -1.0 - abs(machine.offset))
            np.maximum.at(worst, text, respond(rows, machine.table))
            chance = 1 / (1 + np.exp(-STEEPNESS * (worst + machine.offset)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(chance)], [*kept, "score"])
    return score


def rate(docs: DataFrame, machine: Machine, also: tuple[str, ...] = ()) -> DataFrame:
    """Toxicity of every whole text: doc_id, the columns ``also``, and score, from 0 to 1; toxic from 0.5.

    Needs doc_id and text; other columns are ignored. Null texts count as empty; a text without a
    word of three letters is not toxic. Rows stay apart even if equal.
    """
    kept = ["doc_id", *also]
    rows = docs.select(*dict.fromkeys([*kept, "text"])).withColumn("text", F.col("text").cast("binary"))
    found = rows.mapInArrow(_score(machine, kept), ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept) + ", score double")
    return found.withColumn("text", F.col("text").cast("string")) if "text" in also else found
