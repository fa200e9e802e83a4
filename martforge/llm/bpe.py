"""Byte-pair encoding in batched numpy rounds, and decoding.

The vocabulary file is a ``tokenizers`` JSON file of the kind that splits lower-cased text
into runs of letters, single digits and runs of other signs, and marks the end of each word.
Distinct words of a slice of text are encoded together: their symbols lie in one flat array,
every round looks up all new neighbouring pairs by binary search over the sorted pair keys,
and each word merges its pair of lowest rank.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import binary, ranges, slices

WORD_END = "</w>"
_NO_RANK = np.int64(1 << 40)
_KNOWN_PIECES = 400_000

# Tokenizers take their letters and numbers from Unicode 16 and lower case from Unicode 17. Python's
# tables may be older, so what these versions added stands here: letters, numbers, and capitals with their small letters.
_NEW_LETTERS = regex.compile(
    r"[\u1C89-\u1C8A\uA7CB-\uA7CD\uA7DA-\uA7DC\U000105C0-\U000105F3\U00010D4A-\U00010D65\U00010D6F-\U00010D85"
    r"\U00010EC2-\U00010EC4\U00011380-\U00011389\U0001138B\U0001138E\U00011390-\U000113B5\U000113B7\U000113D1"
    r"\U000113D3\U00011BC0-\U00011BE0\U00013460-\U000143FA\U00016100-\U0001611D\U00016D40-\U00016D6C\U00018CFF"
    r"\U0001E5D0-\U0001E5ED\U0001E5F0]")
_NEW_NUMBERS = regex.compile(
    r"[\U00010D40-\U00010D49\U000116D0-\U000116E3\U00011BF0-\U00011BF9\U00016130-\U00016139\U00016D70-\U00016D79"
    r"\U0001CCF0-\U0001CCF9\U0001E5F1-\U0001E5FA]")
_NEW_CAPITALS = ({0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
                 | {c: c + 0x20 for c in range(0x10D50, 0x10D66)} | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)})


def _printable_bytes() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Vocabulary:
    """Tables of a tokenizer file: ids, merges as sorted pair keys, and special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: f"{t} ".encode() for t, i in (vocab | self.special).items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        signs = _printable_bytes()
        self.inner = np.array([vocab[c] for c in signs], np.int64)
        self.final = np.array([vocab[c + WORD_END] for c in signs], np.int64)
        pairs = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in merges], np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, pairs[order, 2]
        # Names of all tokens, each with a space after it.
        names = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.names = np.frombuffer(b"".join(names), np.uint8)
        self.name_ends = np.concatenate([[0], np.cumsum([len(n) for n in names])])
        self._forget()

    def _forget(self) -> None:
        """Drop the known pieces of text: their numbers, and the ids of piece i up to ends[i + 1]."""
        self.known: dict[str, int] = {}
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return np.where(hit, self.ranks[at], _NO_RANK), self.merged[at]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each word begins in it."""
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[data[ends]]
        done_ids, done_owner = [], []
        rank = np.full(len(symbols), _NO_RANK)
        made = np.zeros(len(symbols), np.int64)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside], made[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(owner))
            finished = np.repeat(lowest == _NO_RANK, sizes)
            if finished.any():
                done_ids.append(symbols[finished])
                done_owner.append(owner[finished])
                going = ~finished
                symbols, owner, rank, made = symbols[going], owner[going], rank[going], made[going]
                lowest, sizes = lowest[lowest != _NO_RANK], sizes[lowest != _NO_RANK]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run of overlapping pairs, such as "aaa", every second one merges.
            run = np.cumsum(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.searchsorted(run, run)
            hit = hit[place % 2 == 0]
            symbols[hit] = made[hit]
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            new = np.cumsum(stays) - 1
            symbols, owner, rank, made = symbols[stays], owner[stays], rank[stays], made[stays]
            changed = new[hit]
            stale = np.zeros(len(symbols), bool)
            stale[changed] = True
            stale[changed[changed > 0] - 1] = True
            changed = np.flatnonzero(stale)
            rank[changed] = _NO_RANK
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed], made[changed] = self._rank(symbols[changed], symbols[changed + 1])
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        ids = ids[np.argsort(owner, kind="stable")]
        return ids, np.cumsum(np.bincount(owner, minlength=len(words))) - np.bincount(owner, minlength=len(words))

    def split(self, text: str) -> list[str]:
        """Words of a piece of text, special tokens among them."""
        if text.isalpha():
            word = text.lower() if text.isascii() else self._fold(text)
            if word.isalpha():
                return [word]
        if not self.specials or not self.specials.search(text):
            return self._split(text)
        out: list[str] = []
        for piece in self.specials.split(text):
            out += [piece] if piece in self.special else self._split(piece)
        return out

    @staticmethod
    def _fold(text: str) -> str:
        # Lower-casing is by single characters, so a final sigma has no form of its own.
        return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self.words.findall(text.lower())
        text = self._fold(text)
        # All characters below Armenian are old.
        if max(text) < "\u0530":
            return self.words.findall(text)
        text = text.translate(_NEW_CAPITALS)
        # Each new character is split like an old one of its kind; those that came still later are signs.
        known = _NEW_NUMBERS.sub("0", _NEW_LETTERS.sub("a", text))
        known = "".join(["\u2020" if unicodedata.category(c) == "Cn" else c for c in known])
        return [text[m.start():m.end()] for m in self.words.finditer(known)]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces of text that are not known yet."""
        if len(self.known) > _KNOWN_PIECES:
            self._forget()
        new = [p for p in pieces if p not in self.known]
        if not new:
            return
        split = [self.split(p) for p in new]
        words = list({w for ws in split for w in ws}.difference(self.special))
        place = {w: i for i, w in enumerate([*words, *self.special])}
        ids, starts = self.merge([w.encode() for w in words]) if words else (np.zeros(0, np.int64),) * 2
        starts = np.append(starts, len(ids) + np.arange(len(self.special)))
        lengths = np.diff(starts, append=len(ids) + len(self.special))
        ids = np.append(ids, [*self.special.values()]).astype(np.int32)
        used = np.fromiter((place[w] for ws in split for w in ws), np.int64)
        per_piece = np.fromiter(map(len, split), np.int64)
        totals = np.concatenate([[0], np.cumsum(lengths[used])])[np.cumsum(per_piece)]
        self.known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new))))
        self.ends = np.append(self.ends, self.ends[-1] + totals)
        self.ids = np.append(self.ids, ids[ranges(starts[used], lengths[used])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of ids before each text."""
        # No word crosses a space or a line break, so what lies between them is coded once.
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self.learn({piece for pieces in split for piece in pieces})
        used = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        lengths = self.ends[used + 1] - self.ends[used]
        before = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, split)])]
        return self.ids[ranges(self.ends[used], lengths)], before

    def decode(self, ids: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in one array, tokens joined by spaces, and where each text begins."""
        lengths = self.name_ends[ids + 1] - self.name_ends[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])[before]
        data = self.names[ranges(self.name_ends[ids], lengths)]
        filled = before[1:] > before[:-1]
        keep = np.ones(len(data), bool)
        keep[ends[1:][filled] - 1] = False
        return data[keep], ends - np.concatenate([[0], np.cumsum(filled)])


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _encode(definition: str, column: str, kept: list[str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        for batch in slices(batches, column):
            ids, before = vocabulary.encode([t.decode("utf-8", "replace") for t in batch.column(column).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), binary(ids.astype("<u4"), 4 * before),
                 binary(*vocabulary.decode(ids, before))], [*kept, "ids", "decoded"])
    return encode


def read_definition(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file; without a path, of ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every text and the text that they decode to.

    Needs doc_id and text; other columns are ignored. Returns doc_id, ids (little-endian
    unsigned 32-bit integers in one binary value), decoded and n_tokens. Decoding joins the
    tokens by single spaces, as the vocabulary names no decoder. Special tokens written out in
    a text get their own ids. A null text counts as empty and has no tokens; bytes that are not
    UTF-8 are read as replacement characters. ``definition`` is the content of the tokenizer file.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return (rows.mapInArrow(_encode(definition, "text", ["doc_id"]),
                            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
            .withColumn("decoded", F.col("decoded").cast("string"))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))
