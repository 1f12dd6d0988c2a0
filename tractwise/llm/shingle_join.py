"""Group documents whose word shingles are nearly the same.

Similar sets meet under a common key (:mod:`shingles`). The smallest set under
a key leads it, and the sets a leader has anywhere form a block. Every two
similar sets are in a block together, where a T-occurrence search links them.
Texts with equal sets are one node from the start, so copies cost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm.components import connected_components
from tractwise.llm.occurrence_search import connected
from tractwise.llm.row_marks import split_by_marks
from tractwise.llm.shingles import MeetingKeys, shingle_sets
from tractwise.llm.words import slices
from tractwise.llm.workers import add_tables, map_batches
from tractwise.session import scratch_path

#: Shingles in a chunk of a block; a task compares two chunks at a time.
CHUNK = 2_000_000
#: Bits that tell which nodes are in any block. More nodes than bits only means more sets sent.
MARKS = 1 << 25


def _mark() -> Column:
    """Tells different texts of one id apart."""
    return F.xxhash64("text")


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(rows: pa.RecordBatch, size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each text's node, null for an empty set, and its shingles."""
    hashes, bounds = shingle_sets(rows["text"], size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield (_node(hashes[a:b]) if b > a else None), hashes[a:b]


def _sized(size: int):
    def sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            nodes, counts = zip(*((node, len(s)) for node, s in _sets(rows, size)), strict=True)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["mark"], pa.array(counts, pa.int64()), pa.array(nodes, pa.int64())], names=["doc_id", "mark", "n_shingles", "node"])

    return sized


def _keyed(size: int, percent: int):
    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting = MeetingKeys(percent)
        for rows in slices(batches, "text"):
            keys = {node: meeting.keys(s) for node, s in _sets(rows, size) if node is not None}
            counts = [len(k) for k in keys.values()]
            if counts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(list(keys.values())).view(np.int64)), pa.array(np.repeat(np.array(list(keys)), counts))], names=["key", "node"])

    return keyed


def _marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(MARKS, dtype=bool)
    for rows in batches:
        bits[rows["node"].to_numpy().view(np.uint64) % MARKS] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["table"])


def _chosen(size: int, marks: np.ndarray):
    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(marks)
        for rows in slices(batches, "text"):
            sets = {node: s for node, s in _sets(rows, size) if node is not None and bits[node % MARKS]}
            yield pa.RecordBatch.from_arrays([pa.array(list(sets), pa.int64()), pa.array([s.tobytes() for s in sets.values()], pa.binary())], names=["node", "shingles"])

    return chosen


def _node_sets(texts: DataFrame, size: int, marks: np.ndarray) -> DataFrame:
    """The shingles of each marked node, once however many copies its text has."""
    sets = map_batches(texts.select("text"), _chosen(size, marks), "node long, shingles binary")
    return sets.groupBy("node").agg(F.first("shingles").alias("shingles"))


def _linked(percent: int):
    def linked(cell: pa.Table) -> pa.Table:
        """Each set of two chunks with the first one it is connected with."""
        sets = dict(zip(cell["node"].to_pylist(), cell["shingles"].to_pylist(), strict=True))
        nodes = np.array(sorted(sets))
        group = connected([np.frombuffer(sets[n], dtype=np.uint64) for n in nodes.tolist()], percent)
        joined = np.flatnonzero(group != np.arange(len(nodes)))
        return pa.table({"a": nodes[joined], "b": nodes[group[joined]]})

    return linked


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, the ``mark`` of its text, ``n_shingles``,
    ``component_id`` and ``stays``, true for the text that stands for its group."""
    spark, root = docs.sparkSession, scratch_path(docs.sparkSession, "shingle_join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    texts = docs.select("doc_id", "text")
    sized = stored(map_batches(texts.withColumn("mark", _mark()), _sized(size), "doc_id long, mark long, n_shingles long, node long"), "sized")
    keys = map_batches(texts, _keyed(size, percent), "key long, node long")
    lead = F.min("node").over(Window.partitionBy("key"))
    followers = keys.withColumn("lead", lead).where("node != lead").select("lead", "node").distinct()
    members = stored(followers, "followers")
    members = members.union(members.select("lead", "lead").distinct())

    marks = add_tables(map_batches(members.select("node"), _marked, "table binary"), "uint8", MARKS // 8, np.bitwise_or)
    sets = _node_sets(texts, size, marks)
    sizes = sized.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"))
    chunks = members.join(sizes, "node").groupBy("lead").agg((F.floor(F.sum("n") / CHUNK) + 1).cast("int").alias("chunks"))
    own, other = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    cells = members.join(chunks, "lead").withColumn("own", own).withColumn("other", other)
    cells = cells.select("lead", "node", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    links = cells.join(sets, "node").groupBy("lead", "x", "y").applyInArrow(_linked(percent), "a long, b long")

    components = connected_components(stored(links, "links")).withColumnRenamed("component", "label")
    labelled = sizes.join(components, "node", "left").select("node", "first_id", F.coalesce("label", "node").alias("label"))
    # Different texts can share an id, so a group is known by its label and led by one node.
    head = F.min(F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "node")).alias("head")
    named = labelled.join(labelled.groupBy("label").agg(head), "label").select("node", F.col("head.first_id").alias("component_id"), (F.col("node") == F.col("head.node")).alias("leads"))
    stays = F.col("node").isNull() | (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("component_id")))
    return sized.join(named, "node", "left").select("doc_id", "mark", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), stays.alias("stays"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id reachable over links.

    A-Z is lower-cased; a document's set is its distinct shingles of ``size``
    words, with fewer words the whole sequence. Two documents link when their
    sets' Jaccard similarity is at least ``percent`` / 100. Null and empty texts
    link with nothing. Rows that repeat id and text are one in the graph and stay
    in the result; null ids never name a group that has another. Other columns
    are ignored; an empty table gives no rows.
    """
    return _grouped(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the
    smallest id. Rows with a null id stay. Different texts that share an id are
    judged each by itself."""
    path, keys = scratch_path(docs.sparkSession, "similar"), ["doc_id", "__mark"]
    _grouped(docs, size, percent).where("not stays and doc_id is not null").select("doc_id", F.col("mark").alias("__mark")).distinct().write.parquet(path)
    dropped = docs.sparkSession.read.parquet(path)
    some, others = split_by_marks(docs.withColumn("__mark", _mark()), dropped, *keys)
    return some.join(dropped, keys, "left_anti").unionByName(others).select(docs.columns)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{base_dir}/documents.parquet"), size=3, percent=90)
