"""Shards, mixes, searches and components against plain Python."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tractwise.llm import components, pivot_search, shuffle_shards, source_mix, workers


def test_permutation_is_one_to_one_and_invertible():
    for size in (1, 2, 3, 17, 1000):
        own = shuffle_shards.Permutation(size, seed=3)
        placed = own(np.arange(size))
        assert sorted(placed) == list(range(size))
        assert (own.inverse(placed) == np.arange(size)).all()


def test_shards_are_even_gapless_and_repeatable(docs, no_docs):
    def placed(df):
        return {r["doc_id"]: (r["shard"], r["slot"]) for r in shuffle_shards.shard_rows(df, F.col("doc_id"), shards=4).collect()}

    first = placed(docs)
    assert first == placed(docs.repartition(7))
    for shard in range(4):
        slots = sorted(slot for s, slot in first.values() if s == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(first) // 4, len(first) // 4 + 1)
    assert placed(no_docs) == {}


def test_mix_comes_near_its_targets(spark, no_docs):
    sizes = {"a": 4000, "b": 100, "c": 900, None: 300}
    # Made-up sources of ten-word documents; one source holds most of them.
    rows = [(1000 * i + k, s, "w " * 10, -1) for i, (s, n) in enumerate(sizes.items()) for k in range(n // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    mix = source_mix.mix_sources(docs)
    found = {r["source"]: r for r in mix.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()}
    # By weight a to null get 5, 2, 1, 5 parts of 5300; b and null stop at three times their size.
    expected = {"b": 300, None: 900, "a": 4100 * 5 / 6, "c": 4100 / 6}
    for source, target in expected.items():
        row = found[source]
        assert row["size"] == sizes[source] and abs(row["target"] - target) < 1e-6
        assert abs(row["taken"] - target) <= 10 and row["most"] <= 3
    assert sorted(mix.select("doc_id", "copies").collect()) == sorted(source_mix.mix_sources(docs.repartition(6)).select("doc_id", "copies").collect())
    assert source_mix.mix_sources(no_docs).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(0, 1, 8).tolist() for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 900)}  # one vector many times
    vectors |= {1001: None, 1002: [float("nan")] * 8, 1003: [None] * 8, 1050: [0.5, 0.25], 1100: []}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    rows = df.select("vec_id", pivot_search.quantized(F.col("embedding")).alias("vector"))
    whole = {i: np.pad(np.floor(256 * np.array(v)), (0, 8 - len(v))) for i, v in vectors.items() if i not in (1001, 1002, 1003)}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in pivot_search.top_k(rows, F.col("vec_id") % 50 == 0, 5).collect()} == expected
    assert pivot_search.top_k(rows.limit(0), F.lit(True), 5).count() == 0


def test_search_stops_at_the_first_bound_out_of_reach():
    # Half of all bounds pass what the first batch finds, few what the second does.
    bound = np.arange(8000, 0, -1.0)
    scores = np.where(np.arange(8000) == pivot_search.FIRST + 5, 7000.0, 4000.0)
    seen: list[int] = []

    def evaluate(batch: np.ndarray) -> float:
        seen.extend(batch.tolist())
        return scores[seen].max()

    assert pivot_search.in_bound_order(bound, evaluate) == len(seen) == 1001
    assert seen == list(range(1001))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (-5, 3)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 150)} | {-5: -5, 3: -5}


def test_tables_are_added_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(workers, "ADDED", 3)
    rows = [(np.array([k, 1 << k % 5], dtype="int64").tobytes(),) for k in range(40)]
    tables = spark.createDataFrame(rows, "table binary").repartition(20)
    assert workers.add_tables(tables, "int64", 2).tolist() == [780, 8 * 31]
    assert workers.add_tables(tables, "int64", 2, np.bitwise_or).tolist() == [63, 31]
    assert workers.add_tables(tables.limit(0), "int64", 2).tolist() == [0, 0]
