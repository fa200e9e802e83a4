"""The package's jobs over a folder of tables, each with the parameters of a production run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (bpe, jaccard_join, language_id, mixing, ngram_model, packing, substring_dedup, topk_search, toxicity,
                           url_templates, vector_dedup)

#: Hosts with path beginnings that are decided beforehand.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A stable number from 0 to ``folds`` - 1 for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are taken out."""
    found = substring_dedup.remove_repeated(_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    coded = bpe.encode(_documents(spark, tables_dir), bpe.read_definition())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of the documents."""
    docs = _documents(spark, tables_dir)
    model = ngram_model.train(docs.where(_fold(5) != 1))
    return ngram_model.score(docs, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents are held out from training."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    return (toxicity.rate(docs, toxicity.fit(docs, labels.where(_fold(5) != 0)))
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents are held out from training."""
    docs = _documents(spark, tables_dir)
    found = language_id.identify(docs, language_id.fit(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    return url_templates.judge(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of all documents that share four fifths of their five-word shingles."""
    return jaccard_join.near_duplicates(_documents(spark, tables_dir))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.95."""
    return vector_dedup.link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return topk_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a 5:2:1 mix of the sources takes of each document."""
    return mixing.mix_sources(_documents(spark, tables_dir)).drop("slots", "source")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document go in training sequences of 2048 tokens."""
    return packing.pack(_documents(spark, tables_dir))
