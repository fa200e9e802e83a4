"""Each stage of the corpus pipeline on odd documents. All texts are made up."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(30)}
    texts |= {i: texts[i - 30] for i in range(30, 35)} | {40: "", 41: None, 42: "\n" * 50, 43: "long " * 60_000}
    made = [(i, t, "en", None if i % 5 == 0 else f"s{i % 2}", 1) for i, t in texts.items()]
    # Some rows come again.
    return made + made[:4] + [made[-4]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tables(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.sparkSession.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_clean_documents_stay(spark, docs, rows, tables):
    assert sorted(map(repr, corpus_pipeline.drop_toxic(spark, docs, tables).collect())) == sorted(map(repr, docs.collect()))


def test_one_of_each_group_of_copies_stays(spark, docs, tables):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert kept.columns == COLUMNS and sorted(r.doc_id for r in kept.collect()) == [*range(30), 40, 41, 42, 43]


def test_repeated_passages_go(spark, docs, tables):
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, tables)
    assert kept.columns == COLUMNS and {r.doc_id for r in kept.collect()} >= {*range(30), 40, 41, 42, 43}
    assert not {r.doc_id for r in kept.collect()} & set(range(30, 35))


def test_no_document_is_mixed_in_more_than_twice(spark, docs, tables):
    mixed = corpus_pipeline.mix(spark, docs, tables)
    found = [r.doc_id for r in mixed.collect()]
    assert mixed.columns == COLUMNS and 0 < len(found) and all(found.count(i) <= 2 for i in set(found))


def test_pipeline_of_repeated_rows_gives_the_same_tokens(spark, docs, tables, tmp_path):
    doubled = str(tmp_path / "tables")
    docs.unionByName(docs).write.parquet(f"{doubled}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{doubled}/labels.parquet")
    once, twice = (sorted((r.doc_id, r.n_tokens) for r in corpus_pipeline.run(spark, folder).collect()) for folder in (tables, doubled))
    assert once == twice and once


def test_pipeline_without_documents(spark, docs, tables, tmp_path):
    empty = str(tmp_path / "tables")
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
