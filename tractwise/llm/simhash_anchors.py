"""Group documents whose SimHash fingerprints differ in at most three bits.

The words of a perfect Hamming code serve as anchors for half a fingerprint: any
31 bits are within one bit of exactly one anchor, their home. Of two fingerprints
with at most three differing bits, one half differs in one bit at most, so the
second fingerprint is within two bits of the first one's home there. Each
fingerprint therefore goes to its two homes and to all anchors within two bits of
its halves, and those at one anchor are compared with the ones at home in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.components import connected_components
from tractwise.llm.words import slices
from tractwise.llm.workers import map_batches
from tractwise.session import scratch_path

#: Differing bits of linked fingerprints; the halves and anchors are made for this number.
DISTANCE = 3
#: Bits of an anchor. Bits 62 and 63 of a fingerprint belong to neither half.
HALF = 31
SEED = 42
#: Shingles hashed, and links thinned out, at a time.
PORTION = 100_000
LINKS = 1_000_000
#: Tasks that share the documents of one fingerprint.
SPREAD = 32

_FLIP = np.array([0, *(1 << k for k in range(HALF))], dtype=np.uint64)
_PARITIES = [np.bitwise_or.reduce(_FLIP[[p for p in range(1, HALF + 1) if p >> t & 1]]) for t in range(5)]


def fingerprint(text: str | None, size: int = 3) -> int:
    """The SimHash of a text's shingles of ``size`` words, repeats included: a bit is
    set if it is in more than half of their hashes. Fewer words are one shingle; a
    text without words has fingerprint zero. A-Z is lower-cased."""
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum(np.fromiter(map(len, own), dtype=np.int64, count=len(own)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: max(len(own) - size + 1, 1)]
    ends = ends[min(size, len(own)) - 1 :]
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(starts), PORTION):
        places = zip(starts[k : k + PORTION].tolist(), ends[k : k + PORTION].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little")


def anchors(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Groups of anchors near the fingerprints: places in the array, the anchor for
    each of them, and whether these are the fingerprints' homes."""
    for half in range(2):
        bits = fingerprints >> np.uint64(half * HALF) & np.uint64((1 << HALF) - 1)
        # The parities spell the place of the bit that leads to the home; zero, if the bits are an anchor.
        wrong = np.zeros(len(bits), dtype=np.int64)
        for t, mask in enumerate(_PARITIES):
            wrong |= (np.bitwise_count(bits & mask).astype(np.int64) & 1) << t
        bits = bits | np.uint64(half << HALF)
        yield np.arange(len(bits)), bits ^ _FLIP[wrong], True
        for first in range(1, HALF + 1):  # two flips lead to an anchor if their places combine to the wrong one
            at = np.flatnonzero(first < (first ^ wrong))
            yield at, bits[at] ^ _FLIP[first] ^ _FLIP[first ^ wrong[at]], False


def _fingerprinted(size: int):
    def fingerprinted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = np.array([fingerprint(text.as_py(), size) for text in rows["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return fingerprinted


def _anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        own = rows["fingerprint"].to_numpy()
        for at, anchor, home in anchors(own.view(np.uint64)):
            columns = [anchor.view(np.int64), own[at], np.full(len(at), home)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "fingerprint", "home"])


def thinned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as those from ``a`` to ``b``, fewer than there are nodes."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    group = np.arange(len(nodes))
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        for end in (group[a], group[b]):
            np.minimum.at(group, end, low)
        while (group[group] != group).any():
            group = group[group]
    joined = np.flatnonzero(group != np.arange(len(nodes)))
    return nodes[joined], nodes[group[joined]]


def _few_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def few() -> pa.RecordBatch:
        ends = thinned(*(np.concatenate([rows[c].to_numpy() for rows in held]) for c in ("a", "b")))
        return pa.RecordBatch.from_arrays([pa.array(end) for end in ends], names=["a", "b"])

    for rows in batches:
        held.append(rows)
        size += rows.num_rows
        if size >= LINKS:
            yield few()
            held, size = [], 0
    if size:
        yield few()


def similar_fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its text's ``fingerprint`` (:func:`fingerprint`,
    16 hexadecimal digits) and ``component_id``, the smallest id reachable over links.

    Null and empty texts have fingerprint zero and link like any other. Rows that
    share an id are judged each by its own text. A null id never names a group that
    has another one. Other columns are ignored; an empty table gives no rows.
    """
    spark, root = docs.sparkSession, scratch_path(docs.sparkSession, "simhash")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    marked = stored(map_batches(docs.select("doc_id", "text"), _fingerprinted(size), "doc_id long, fingerprint long"), "documents")
    # Equal fingerprints are one node from the start.
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "nodes")

    near = map_batches(nodes.select("fingerprint"), _anchored, "anchor long, fingerprint long, home boolean")
    home = near.where("home").select("anchor", F.col("fingerprint").alias("own"))
    close = (F.col("own") < F.col("fingerprint")) & (F.bit_count(F.col("own").bitwiseXOR(F.col("fingerprint"))) <= DISTANCE)
    pairs = home.join(near.hint("merge"), "anchor").where(close).select(F.col("own").alias("a"), F.col("fingerprint").alias("b"))
    components = connected_components(map_batches(pairs, _few_links, "a long, b long"))

    # Sorted joins keep all of these out of the memory of Spark's driver, which would have to broadcast them.
    linked = nodes.join(components.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").where("copies > 1 or component is not null")
    labelled = linked.withColumn("label", F.coalesce("component", "fingerprint"))
    named = labelled.join(labelled.groupBy("label").agg(F.min("first_id").alias("component_id")).hint("merge"), "label")
    # A fingerprint may be that of a third of all documents.
    everywhere = named.select("fingerprint", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"))
    shared = marked.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).join(everywhere.hint("merge"), ["fingerprint", "share"], "left")
    return shared.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with nearly the same SimHash."""
    return similar_fingerprints(spark.read.parquet(f"{base_dir}/documents.parquet"))
