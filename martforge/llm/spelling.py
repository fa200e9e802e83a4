"""Group spelling variants: link each word of a vocabulary to the frequent word one letter away.

Two words that differ by one inserted, deleted or replaced letter agree in all but one quarter.
So each word is dealt to one shard for every quarter that may differ, keyed by the rest of it,
and near words meet there whatever the size of the vocabulary. A shard indexes its words,
delimited, in an FM-index and in a second one of the mirrored text. A search matches the half
without the error exactly and extends across the other half allowing one error, backwards in
one index or forwards in the other, on ranges of suffix ranks for all words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import whole_groups
from martforge.llm.fm_index import FMIndex
from martforge.llm.tables import stored

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times as frequent a near word must be to be a word's form.
FORM_RATIO = 10

_QUARTERS = 4
_SHARD_ROWS = 50_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """One row (doc_id, word) for each run of at least ``min_letters`` Latin letters, with A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _branches(index: FMIndex, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """All letters in front of ranges of suffixes: the range's number, the letter, and its own range."""
    at, letter = np.arange(len(low)), np.zeros(len(low), np.int64)
    for rows, zeros in index.levels:
        low_ones, high_ones = rows.ones(low), rows.ones(high)
        at, letter = np.tile(at, 2), np.concatenate([letter << 1, letter << 1 | 1])
        low = np.concatenate([low - low_ones, zeros + low_ones])
        high = np.concatenate([high - high_ones, zeros + high_ones])
        some = low < high
        at, letter, low, high = at[some], letter[some], low[some], high[some]
    shift = index.smaller[letter] - index.first[letter]
    real = letter > 0
    return at[real], letter[real], (low + shift)[real], (high + shift)[real]


def search(index: FMIndex, text: np.ndarray, last: np.ndarray, length: np.ndarray, first_error: np.ndarray,
           last_error: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the words of ``text`` at one error from patterns in it, from their last letters on.

    A pattern ends at ``last`` and has ``length`` letters. The error comes after ``first_error``
    to ``last_error`` letters have been matched. It is a missing letter where ``shorter``, and a
    replaced or additional one elsewhere. Returns pattern numbers and where in the text the
    delimiter before each found word lies.
    """
    low, high = (index.extend(np.zeros(1, np.int64), np.array([end]))[0] for end in (0, len(text)))
    pattern = np.arange(len(last))
    low, high = np.full(len(last), low), np.full(len(last), high)
    wrong = np.zeros(len(last), bool)
    found = []
    for matched in range(int(length.max(initial=0)) + 1):
        due = np.flatnonzero(~wrong & (first_error[pattern] <= matched) & (matched <= last_error[pattern]))
        longer = due[~shorter[pattern[due]]]
        at, letter, new_low, new_high = _branches(index, low[longer], high[longer])
        other = pattern[longer][at]
        # An additional letter of the found word leaves the pattern where it is.
        pattern, wrong = np.concatenate([pattern, other]), np.concatenate([wrong, np.ones(len(other), bool)])
        due = due[shorter[pattern[due]] & (matched < length[pattern[due]])]
        skipped = pattern[due], low[due], high[due]
        low, high = np.concatenate([low, new_low]), np.concatenate([high, new_high])

        ended = matched == length[pattern]
        done = ended & wrong
        if done.any():
            front = index.extend(np.zeros(int(done.sum()), np.int64), low[done])
            behind = index.extend(np.zeros(int(done.sum()), np.int64), high[done])
            hit = front < behind
            found.append((pattern[done][hit], index.order[front[hit]]))

        more = matched < length[other]
        replaced = np.flatnonzero(more)
        replaced = replaced[letter[replaced] != text[last[other[replaced]] - matched]]
        pattern, low, high, wrong = pattern[~ended], low[~ended], high[~ended], wrong[~ended]
        expected = text[last[pattern] - matched]
        low, high = index.extend(expected, low), index.extend(expected, high)
        stays = (low < high) & (wrong | (matched < last_error[pattern]))
        errors = len(replaced) + len(skipped[0])
        pattern = np.concatenate([pattern[stays], other[replaced], skipped[0]])
        low = np.concatenate([low[stays], new_low[replaced], skipped[1]])
        high = np.concatenate([high[stays], new_high[replaced], skipped[2]])
        wrong = np.concatenate([wrong[stays], np.ones(errors, bool)])
        if not len(pattern):
            break
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def near_words(words: list[str], word: np.ndarray, common: np.ndarray, quarter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, near word) of rows that each ask for one kind of error.

    Row i asks for words at one error from ``words[word[i]]`` such that the shorter of the two
    has ``common[i]`` letters and the first difference lies in its ``quarter[i]``.
    """
    signs = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.unique(signs, return_inverse=True)[1].astype(np.int64)
    breaks = np.flatnonzero(text == 0)
    begin, length = (breaks[:-1] + 1)[word], (np.diff(breaks) - 1)[word]
    low, high = common * quarter // _QUARTERS, common * (quarter + 1) // _QUARTERS
    shorter, late = length > common, quarter >= _QUARTERS // 2
    pairs = []
    for rows, mirrored in ((np.flatnonzero(~late), False), (np.flatnonzero(late), True)):
        if not len(rows):
            continue
        b, n = begin[rows], length[rows]
        if mirrored:
            side = text[::-1]
            row, at = search(FMIndex(side), side, len(text) - 1 - b, n, low[rows], high[rows], shorter[rows])
            # The delimiter in front of a mirrored word is the one after it.
            near = np.searchsorted(breaks, len(text) - 1 - at) - 1
        else:
            row, at = search(FMIndex(text), text, b + n - 1, n, n - high[rows], n - low[rows], shorter[rows])
            near = np.searchsorted(breaks, at)
        pairs.append((rows[row], near))
    row, near = (np.concatenate(c) for c in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    # Each pair counts in the quarter of its first difference only, and once.
    place, same, step = np.zeros(len(row), np.int64), np.arange(len(row)), 0
    while len(same):
        same = same[text[begin[row[same]] + step] == text[breaks[near[same]] + 1 + step]]
        place[same] += 1
        step += 1
    here = (low[row] <= place) & ((place < high[row]) | (quarter[row] == _QUARTERS - 1))
    here &= np.minimum(length[row], (np.diff(breaks) - 1)[near]) == common[row]
    both = np.unique(row[here] * len(words) + near[here])
    return both // len(words), both % len(words)


def _summaries(shard_rows: int):
    """Map rows sorted by key to what each word finds there: how many near words, and the most frequent."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"], shard_rows):
            key = table.column("key").to_numpy()
            alone = np.ones(len(key), bool)
            alone[1:] &= key[1:] != key[:-1]
            alone[:-1] &= key[1:] != key[:-1]
            table = table.filter(pa.array(~alone))
            if not table.num_rows:
                continue
            coded = table.column("word").combine_chunks().dictionary_encode()
            words, word = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
            counts = np.zeros(len(words), np.int64)
            counts[word] = table.column("n").to_numpy()
            row, near = near_words(words, word, table.column("common").to_numpy(), table.column("quarter").to_numpy())
            # Words in order of their frequency, equal ones by code points.
            order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
            rank = np.empty(len(words), np.int64)
            rank[order] = np.arange(len(words))
            best = np.full(len(words), len(words))
            np.minimum.at(best, word[row], rank[near])
            n_near = np.bincount(word[row], minlength=len(words))
            some = np.flatnonzero(n_near)
            form = np.array(order, np.int64)[best[some]]
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary.take(pa.array(some)), pa.array(n_near[some]), coded.dictionary.take(pa.array(form)),
                 pa.array(counts[form])], ["word", "n_near", "form", "form_n"])
    return find


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add the last word that is reached from each word's form; every round doubles the steps."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(roots.join(further, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next IS NOT NULL").isEmpty():
            return forms.join(roots, "word")


def group_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO,
                   shard_rows: int = _SHARD_ROWS) -> DataFrame:
    """The frequent form of every word of a corpus.

    Needs word, one row per occurrence; other columns are ignored. Null words, words of fewer
    than ``min_letters`` letters and words that occur fewer than ``min_count`` times take no part.
    Returns word, form (its near word with the largest count, the first in code-point order of
    several, if it is ``ratio`` times as frequent; else null), root (the last word reached by
    following forms, or the word itself), n (occurrences), n_near (near words) and form_n.
    """
    counts = stored(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count),
                    "words")
    letters, common, quarter = F.length("word"), F.col("common"), F.col("quarter")
    head = F.floor(common * quarter / _QUARTERS).cast("int")
    tail = common - F.floor(common * (quarter + 1) / _QUARTERS).cast("int")
    key = F.xxhash64("common", "quarter", F.left("word", head), F.right("word", tail))
    dealt = (counts.withColumn("common", F.explode(F.array(letters, letters - 1))).where(common >= min_letters)
             .withColumn("quarter", F.explode(F.array(*map(F.lit, range(_QUARTERS)))))
             .select(key.alias("key"), "word", "n", common.cast("long").alias("common"), quarter.cast("long").alias("quarter")))
    shards = dealt.repartition("key").sortWithinPartitions("key")
    found = shards.mapInArrow(_summaries(shard_rows), "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    judged = stored(counts.join(near, "word", "left").withColumn("frequent", -F.col("best.less") >= F.col("n") * ratio).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.expr("IF(frequent, best.form, NULL)").alias("form"),
        F.expr("IF(frequent, -best.less, NULL)").alias("form_n")), "forms")
    roots = _with_roots(judged.where("form IS NOT NULL").select("word", "form")).select("word", "root")
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
