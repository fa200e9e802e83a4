"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide over the bytes of
a window, each keeps its highest response, and a softmax layer turns the responses into
probabilities. Filters weigh single bytes, so applying one is adding table entries. The
network is trained in numpy on a bounded sample of labelled texts and applied to every
window of every text; a text has the mean of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import bytes_of, slices

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
#: About how many labelled texts training reads, and how many of a language that has few among them.
SAMPLE = 6_000
LEAST = 500
#: Windows that training sees at least, again and again if the texts have fewer.
TRAINED_WINDOWS = 50_000
UNKNOWN = "und"

_WINDOWS_AT_ONCE = 256


@dataclass
class Network:
    """Filter tables (width x 256 x filters) per width, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter in each window, and the places of these."""
        best, places = [], []
        for table in self.tables:
            span = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :span]]
            for i in range(1, len(table)):
                total += table[i][windows[:, i:i + span]]
            places.append(total.argmax(1))
            best.append(np.take_along_axis(total, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.hstack(best) + self.bias, 0), places

    def highest(self, windows: np.ndarray) -> np.ndarray:
        """The responses alone, from tables of byte pairs, which halve the look-ups."""
        pairs = windows[:, :-1].astype(np.uint16) << 8 | windows[:, 1:]
        best = []
        for table, joined in zip(self.tables, self._pair_tables()):
            span = windows.shape[1] - len(table) + 1
            total = joined[0].take(pairs[:, :span], 0)
            for i in range(1, len(joined)):
                total += joined[i].take(pairs[:, 2 * i:2 * i + span], 0)
            if len(table) % 2:
                total += table[-1].take(windows[:, len(table) - 1:], 0)
            best.append(total.max(1))
        return np.maximum(np.hstack(best) + self.bias, 0)

    def _pair_tables(self) -> list[list[np.ndarray]]:
        if not hasattr(self, "_joined"):
            self._joined = [[(t[i][:, None] + t[i + 1][None]).reshape(65_536, -1) for i in range(0, len(t) - 1, 2)]
                            for t in self.tables]
        return self._joined

    def probabilities(self, responses: np.ndarray) -> np.ndarray:
        score = responses @ self.weights + self.offset
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last one of a text filled with zeros, and their number per text."""
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // WINDOW), 1)
    first = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(first * WINDOW - offsets[:-1], lengths)] = data
    return out.reshape(-1, WINDOW), counts


def train(texts: list[bytes], labels: list[str], epochs: int | None = None, batch: int = 64, rate: float = 4e-3,
          seed: int = 1) -> Network:
    """Fit a network to all windows of the texts by Adam on the cross entropy; rare languages weigh more."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, counts = cut(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    target = np.repeat(np.searchsorted(languages, labels), counts)
    sizes = np.bincount(target)
    importance = np.sqrt(sizes.max() / sizes)[target]
    epochs = epochs or max(1, round(TRAINED_WINDOWS / len(windows)))
    net = Network(languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(FILTERS * len(WIDTHS), np.float32),
                  rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32))
    values = [*net.tables, net.bias, net.weights, net.offset]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            hidden, places = net.responses(windows[some])
            error = net.probabilities(hidden)
            error[np.arange(len(some)), target[some]] -= 1
            error *= importance[some, None] / len(some)
            back = (error @ net.weights.T) * (hidden > 0)
            changes = []
            for k, (table, place) in enumerate(zip(net.tables, places)):
                change, part = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(table)):
                    seen = np.take_along_axis(windows[some], place + i, 1)
                    np.add.at(change[i], (seen, np.arange(FILTERS)[None]), part)
                changes.append(change)
            changes += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for value, change, m, v in zip(values, changes, first, second):
                m += 0.1 * (change - m)
                v += 0.001 * (change ** 2 - v)
                value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Train on about ``sample`` whole texts of (doc_id, text, lang), chosen by a hash of the id.

    A language that would have fewer than ``LEAST`` texts among them gets about that many, or all it
    has. Only chosen rows leave their tasks, so what training reads does not grow with the table.
    Rows without a language or text are left out; without any row left there is no network.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(F.xxhash64("doc_id").alias("place"), "lang", "text")
    sizes = dict(rows.groupBy("lang").count().collect())
    everything = sum(sizes.values())
    # Hashes spread evenly over 64 bits, so a share of them is a share of the rows.
    shares = {lang: max(sample / everything, LEAST / size) for lang, size in sizes.items()}
    chosen = [(F.col("lang") == lang) & (F.col("place") < F.lit(int((share - 0.5) * 2**64)) if share < 1 else F.lit(True))
              for lang, share in shares.items()]
    if not chosen:
        return None
    taken = rows.where(reduce(or_, chosen)).select("place", "lang", F.col("text").cast("binary").alias("text")).collect()
    taken = sorted((r.place, r.lang, bytes(r.text)) for r in taken)
    return train([text for _, _, text in taken], [lang for _, lang, _ in taken]) if taken else None


def _predict(net: Network):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            windows, counts = cut(*bytes_of(batch.column("text")))
            chances = np.vstack([net.probabilities(net.highest(windows[at:at + _WINDOWS_AT_ONCE]))
                                 for at in range(0, len(windows), _WINDOWS_AT_ONCE)])
            mean = np.add.reduceat(chances, np.cumsum(counts) - counts) / counts[:, None]
            best = mean.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([net.languages[i] for i in best], pa.string()),
                 pa.array(mean[np.arange(len(best)), best].astype(float))], ["doc_id", "lang_pred", "score"])
    return predict


def identify(docs: DataFrame, net: Network | None) -> DataFrame:
    """Predicted language of every whole text: doc_id, lang_pred and score (its probability).

    Needs doc_id and text; other columns are ignored. Texts that are null or hold no letter are
    ``und`` with score 0, as are all texts if there is no network. Rows stay apart even if equal.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    legible = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(net is not None)
    known = docs.where(legible).select("doc_id", F.col("text").cast("binary").alias("text"))
    rest = docs.where(~legible).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return rest
    return known.mapInArrow(_predict(net), f"doc_id {kind}, lang_pred string, score double").unionByName(rest)
