"""Find license statements in whole texts with ordered signature rules."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import license_rules
from tractwise.llm.words import ALPHANUMERIC, slices, words
from tractwise.llm.workers import map_batches

FINDING = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("priority", pa.int32()), ("confidence", pa.float64())])
SCAN_SCHEMA = "doc_id long, n_words long, findings array<struct<label: string, first_word: long, n_words: long, priority: int, confidence: double>>"


@cache
def _rules() -> tuple[dict[str, list[license_rules.Rule]], pa.Array]:
    """The rules under that of their keywords which the fewest rules have, and all keywords."""
    found = license_rules.rules()
    uses = Counter(w for r in found for w in r.keywords)
    under: dict[str, list[license_rules.Rule]] = {}
    for rule in found:
        under.setdefault(min(rule.keywords, key=lambda w: (uses[w], w)), []).append(rule)
    return under, pa.array(sorted(w.encode() for w in uses), pa.binary())


def _tried(keywords: set[str]) -> list[license_rules.Rule]:
    return [rule for word in keywords for rule in _rules()[0].get(word, ()) if rule.keywords <= keywords]


def findings(text: str, keywords: set[str]) -> list[dict]:
    """What the rules find in words parted by single spaces, strongest first.

    Only rules whose keywords all occur are tried. A match that lies wholly
    inside a stronger one, or inside an equally strong longer one, is dropped;
    base phrases always stay.
    """
    hits = set()
    for rule in _tried(keywords):
        for m in rule.pattern.finditer(text):
            hits.add((rule.priority, m.start() - m.end(), m.start(), m.end(), rule.label, rule.confidence))
    # From left to right, longer ones first: a match lies inside another if an earlier one of its strength or more reaches its end.
    reach, kept = [0] * (max((h[0] for h in hits), default=0) + 1), []
    for hit in sorted(hits, key=lambda h: (h[2], h[1], h[0], h[4], h[5])):
        priority, end = hit[0], hit[3]
        if priority == 0 or max(reach[: priority + 1]) < end:
            kept.append(hit)
        reach[priority] = max(reach[priority], end)
    kept.sort()
    spaces = np.array([m.start() for m in re.finditer(" ", text)] if kept else [], dtype=np.int64)
    first, last = (np.searchsorted(spaces, [hit[side] for hit in kept]).tolist() for side in (2, 3))
    return [{"label": hit[4], "first_word": a, "n_words": b - a + 1, "priority": hit[0], "confidence": hit[5]} for hit, a, b in zip(kept, first, last, strict=True)]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "text"):
        found = words(rows["text"], ALPHANUMERIC)
        keys = _rules()[1]
        key = pc.fill_null(pc.index_in(found.distinct, keys), -1).to_numpy(zero_copy_only=False)[found.index]
        at = np.flatnonzero(key >= 0)
        edges = np.searchsorted(at, found.first)
        out: list[list[dict]] = []
        for i in range(rows.num_rows):
            present = {keys[int(k)].as_py().decode() for k in np.unique(key[at[edges[i] : edges[i + 1]]])}
            if _tried(present):
                own = found.distinct.take(pa.array(found.index[found.first[i] : found.first[i + 1]]))
                out.append(findings(b" ".join(own.to_pylist()).decode(), present))
            else:
                out.append([])
        yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(np.diff(found.first)), pa.array(out, pa.list_(FINDING))], names=["doc_id", "n_words", "findings"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` and ``findings``, the license statements in it.

    A-Z is lower-cased; words are runs of digits, letters and characters beyond
    ASCII. Null and empty texts have no words and no findings. Repeated rows are
    scanned each, other columns are ignored, an empty table gives no rows.
    """
    return map_batches(docs.select("doc_id", "text"), _scan, SCAN_SCHEMA)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license labels of every document, and where its base phrases stand."""
    found = F.col("findings")
    base = F.filter(found, lambda x: x["priority"] == 0)

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ",")

    starts = F.transform(base, lambda x: x["first_word"])
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["confidence"])), F.lit(0.0)).alias("score"),
    )
