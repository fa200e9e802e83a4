"""From raw documents to token ids for training, in stages that are each written and read again.

Toxic documents go, one document of each group of near duplicates stays, passages that earlier
documents have are cut out, sources are mixed to their weights, and the mix is encoded.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import bpe, jaccard_join, mixing, substring_dedup, toxicity
from martforge.llm.arrays import word_count
from martforge.session import new_work_dir

COLUMNS = ("text", "lang", "source", "n_chars")
#: Documents that go to a Python worker at a time; many long ones would take much memory at once.
BATCH_ROWS = 1_000


def once(docs: DataFrame) -> DataFrame:
    """One row for each doc_id; rows without one all stay."""
    apart = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return docs.withColumn("_apart", apart).dropDuplicates(["doc_id", "_apart"]).drop("_apart")


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage with the session set to hand Python workers few documents at a time."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, tables_dir)
    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not reject."""
    machine = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.rate(docs, machine, COLUMNS).where("score < 0.5").drop("score")


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Of rows with one id one stays, and so do all documents without an id.
    """
    found = jaccard_join.near_duplicates(docs)
    return once(docs.join(found.where("NOT kept").select("doc_id").hint("merge"), "doc_id", "left_anti"))


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those that had nothing else go."""
    found = substring_dedup.remove_repeated(docs, also=COLUMNS[1:], as_is=True)
    return (found.where("n_removed = 0 OR n_removed < n_words")
            .select("doc_id", F.col("kept").alias("text"), "lang", "source", F.length("kept").cast("long").alias("n_chars")))


@in_small_batches
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them; a last part is cut to its words.

    Rows with one id are one document; those without an id are left out.
    """
    sizes = once(docs.select("doc_id", "source", word_count("text").alias("size")).where("doc_id IS NOT NULL"))
    taken = mixing.mix_sizes(sizes).where("taken > 0").select("doc_id", "size", "taken")
    rounds = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size"))))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    left = F.col("taken") - F.col("round") * F.col("size")
    part = F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")
    return (once(docs).join(taken.withColumn("round", rounds), "doc_id")
            .withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(part))
            .select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document of the mix, as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, bpe.read_definition()).select("doc_id", "n_tokens", "ids")


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("repeated passages", cut_repeated_passages),
          ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
