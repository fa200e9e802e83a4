"""Mix sources to target weights with a low-discrepancy schedule.

Every source's documents are laid on a line of words in shuffled order and the line is cut
into blocks of equal length. Slots of the training stream are given to sources by the van der
Corput sequence: point ``j`` lies in [0, 1), where each source owns a range as wide as its
share, so every stretch of the stream is close to the wanted mix. The r-th slot of a source
takes the r-th block of its line; a source that is wanted more than once starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.arrays import word_count
from martforge.llm.tables import stored, with_total_before

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2.0
BLOCK_WORDS = 512

_CELLS = 1024
_DOCUMENT_BUCKETS = 4096
_SLOT_BUCKET = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   repeats: float = REPEATS) -> DataFrame:
    """Words wanted of each source: (source, source_no, source_size, target).

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all words. No source gives more than ``repeats`` times its own words; what it
    cannot give is shared again by weight. ``sizes`` has source and size.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(ordered))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * F.lit(repeats))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    # The level is the words per unit of weight at which all shares add up; sources that are
    # full below it give all they can.
    filled = Window.orderBy("full_at", "source_no")
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * F.lit(share)
    given = F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = (wanted - given) / weight_left
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "source_no", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .select("source", "source_no", "source_size", "target"))


def _point(slot: Column) -> Column:
    """Van der Corput point of a slot: its binary digits mirrored behind the point."""
    mirrored = F.reverse(F.lpad(F.bin(slot), 52, "0"))
    return F.conv(mirrored, 2, 10).cast("double") / F.lit(float(1 << 52))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the stream: (slot, source_no, block, upto).

    ``block`` is the block of the source's line that the slot takes, up to word ``upto`` of
    the line. The few blocks by which the sequence leaves a source short come last.
    """
    spark = targets.sparkSession
    size = F.lit(block_words)
    lines = (targets.withColumn("take", F.floor("target")).where("take > 0")
             .withColumn("blocks", F.ceil(F.col("source_size") / size))
             .withColumn("passes", F.floor(F.col("take") / F.col("source_size")))
             .withColumn("rest", F.col("take") - F.col("passes") * F.col("source_size"))
             .withColumn("needed", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / size)))
    whole, before = Window.partitionBy(), Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    lines = (lines.withColumn("all", F.sum("needed").over(whole).cast("double"))
             .withColumn("low", F.coalesce(F.sum("needed").over(before), F.lit(0)) / F.col("all"))
             .withColumn("high", F.sum("needed").over(Window.orderBy("source_no")) / F.col("all")))
    slots = lines.agg(F.coalesce(F.sum("needed"), F.lit(0)).cast("long")).first()[0]
    cells = lines.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))).alias("cell"))
    points = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", _point(F.col("slot")))
              .withColumn("cell", F.floor(F.col("point") * _CELLS)))
    owned = (points.join(cells, "cell").where("point >= low AND point < high")
             .select("slot", "source_no", F.floor(F.col("slot") / _SLOT_BUCKET).alias("bucket")))
    ranked = with_total_before(owned, "source_no", "bucket", ["slot"], F.lit(1), "rank").select("slot", "source_no", "rank")
    dealt = ranked.groupBy("source_no").agg(F.count("*").alias("dealt"))
    missing = (lines.join(dealt, "source_no", "left").withColumn("dealt", F.coalesce("dealt", F.lit(0)))
               .where("dealt < needed")
               .select("source_no", F.explode(F.sequence(F.col("dealt"), F.col("needed") - 1)).alias("rank"))
               .select((F.lit(slots) + F.col("rank")).alias("slot"), "source_no", "rank"))
    last_pass = F.floor(F.col("rank") / F.col("blocks")) == F.col("passes")
    return (ranked.unionByName(missing).join(lines, "source_no").where("rank < needed")
            .select("slot", "source_no", F.pmod("rank", "blocks").alias("block"),
                    F.when(last_pass, F.col("rest")).otherwise(F.col("source_size")).alias("upto")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                repeats: float = REPEATS, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: one row per row of ``docs``.

    Needs doc_id, text and source; other columns are ignored. Returns doc_id, source, size
    (words), source_size, target (of its source), taken (words, repeats counted) and slots,
    the slots of the stream that hold parts of it. A null text has no words; texts without
    words are never taken. Null sources are one source. Repeated rows count each for itself.
    An empty table gives no rows. The same rows give the same mix in any partitioning.
    """
    return mix_sizes(docs.select("doc_id", "source", word_count("text").alias("size")), weights, share, repeats, block_words, seed)


def mix_sizes(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
              repeats: float = REPEATS, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The same for documents whose words are counted: rows (doc_id, source, size)."""
    # Equal rows are told apart by a number, which is stored with them.
    sized = stored(sizes.select("doc_id", "source", "size", F.xxhash64(F.lit(seed), F.col("doc_id")).alias("place"),
                                F.monotonically_increasing_id().alias("row"))
                   .withColumn("bucket", F.pmod(F.col("place"), F.lit(_DOCUMENT_BUCKETS))), "mix-sizes")
    targets = stored(source_targets(sized, weights, share, repeats), "mix-targets")
    numbered = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    line = with_total_before(numbered, "source_no", "bucket", ["place", "doc_id", "size"], "size", "start")
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / block_words)
    pieces = line.withColumn("block", F.explode(F.sequence(first, last)))
    dealt = schedule(targets, block_words)
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words, F.col("upto"))
    row = ["row", "doc_id", "source", "size", "source_size", "target"]
    return (pieces.join(dealt, ["source_no", "block"], "left")
            .withColumn("words", F.greatest(F.coalesce(end - begin, F.lit(0)), F.lit(0)))
            .withColumn("words", F.when(F.col("upto").isNotNull(), F.col("words")).otherwise(0))
            .groupBy(*row).agg(F.sum("words").alias("taken"),
                               F.sort_array(F.collect_list(F.when(F.col("words") > 0, F.col("slot")))).alias("slots"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "slots"))
