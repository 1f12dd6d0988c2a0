"""All stages of the corpus pipeline over small tables with odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory):
    """A folder with documents and labels, and the documents' rows. Columns of the
    user's own bear names that the stages use inside."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = {1000 + k: prose(k, 60) for k in range(120)}
    # Texts made up to be of poor quality.
    poor = {2000 + k: f"{k} $$$ click ### !!! {k * 7} " * 12 for k in range(60)}
    near = {3000 + k: prose(0, 60) + f" tail{k}" for k in range(20)}
    every = good | poor | near | {4000 + i: t for i, t in texts.items()} | {5000 + k: good[1003] for k in range(30)}
    rows = [(i, t, "tiny" if i % 40 == 0 else None if i % 9 == 0 else "main", 999, "keep", i * 0.5, f"c{i}") for i, t in every.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target string, source_size double, copies string").repartition(4)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in poor] + [(None, 1, 0), (7, None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r for r in rows}


def test_each_stage_keeps_clean_rows_as_they_are(spark, corpus, scratch):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        found = docs.collect()
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        assert all(tuple(r) == rows[r["doc_id"]] for r in found), name
        kept[name] = Counter(r["doc_id"] for r in found)
    good = set(range(1000, 1120))
    assert len(good & set(kept["quality"])) > 110 and not set(range(2000, 2060)) & set(kept["quality"])
    assert not set(range(5000, 5030)) & set(kept["exact copies"])
    assert len({1000, *range(3000, 3020)} & set(kept["near copies"])) == 1
    assert len(good & set(kept["near copies"])) > 110
    assert max(kept["source mix"].values()) > 1

    pieces = defaultdict(list)
    for r in corpus_pipeline.pieces(spark, docs, folder).collect():
        assert r["lossless"]
        pieces[r["doc_id"]].append(tuple(r["ids"]))
    assert {i: len(p) for i, p in pieces.items()} == kept["source mix"]
    assert all(len(set(p)) == len(p) for i, p in pieces.items() if len((rows[i][1] or "").split()) > 20)


def test_stages_take_an_empty_table(spark, corpus):
    folder, _ = corpus
    none = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, folder).count() == 0, name
