"""Text quality classifier on pooled random-indexing word vectors.

Random indexing gives every word a fixed sparse random vector and describes a
word by the sum of its neighbours' vectors over the whole corpus. Words share a
table of fixed size by hash, so the vectors stay small however many words there
are. A document is the mean of its words' vectors; a small two-layer network
turns that into a probability, which a temperature calibrates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.words import Words, flat, hash_pieces, slices, words
from tractwise.llm.workers import add_tables, map_batches
from tractwise.session import scratch_path

#: Word vectors in the shared table, numbers in a vector, and how many of them are set in a random one.
SLOTS, DIM, NONZERO = 1 << 14, 32, 4
#: Slots for how words look: their case and signs.
LOOKS = 1 << 10
#: Labelled rows that the network learns from, at most.
MAX_TRAINING_ROWS = 40_000

_AS_IS = np.arange(256, dtype=np.uint8)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True


def random_vectors(slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Per slot, where its sparse random vector is set and with which sign."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, DIM, (slots, NONZERO)), rng.choice([-1.0, 1.0], (slots, NONZERO))


def dense(places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    out = np.zeros((len(places), DIM), dtype=np.float32)
    np.add.at(out, (np.arange(len(places))[:, None], places), signs)
    return out / np.sqrt(NONZERO).astype(np.float32)


def _slots(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's slot by its letters, any case, and by its look."""
    data, cuts = flat(found.distinct)
    letter = _LETTER[data]
    kept = np.concatenate([[0], np.cumsum(letter)])[cuts]
    stems = hash_pieces(data[letter] | 32, kept)
    upper = np.concatenate([[0], np.cumsum(_UPPER[data])])[cuts]
    signs = np.where(letter, np.uint8(0), data)
    others = np.concatenate([[0], np.cumsum(~letter)])[cuts]
    looks = hash_pieces(signs[~letter], others) + np.minimum(np.diff(upper), 2).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (stems % np.uint64(SLOTS)).astype(np.int32)[found.index], ((looks >> np.uint64(7)) % np.uint64(LOOKS)).astype(np.int32)[found.index]


def _same_text(first: np.ndarray) -> np.ndarray:
    """For each word but the last, whether the next one is in the same text."""
    same = np.ones(max(int(first[-1]) - 1, 0), dtype=bool)
    ends = first[1:-1]
    same[ends[(ends > 0) & (ends < first[-1])] - 1] = False
    return same


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = random_vectors(SLOTS, seed=1)
    total = np.zeros(SLOTS * DIM)
    for rows in slices(batches, "text"):
        found = words(rows["text"], lower=_AS_IS)
        slot = _slots(found)[0]
        near = np.flatnonzero(_same_text(found.first))
        for own, other in ((slot[near], slot[near + 1]), (slot[near + 1], slot[near])):
            for k in range(NONZERO):
                total += np.bincount(own * DIM + places[other, k], signs[other, k], SLOTS * DIM)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["table"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Every slot's vector: its own random one and the direction of its neighbours' sum over all documents."""
    sums = add_tables(map_batches(docs.select("text"), _contexts, "table binary"), "float64", SLOTS * DIM).reshape(SLOTS, DIM)
    sums = sums - sums.mean(axis=0)
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    return dense(*random_vectors(SLOTS, seed=1)) + (sums / np.maximum(lengths, 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray, looks: np.ndarray) -> np.ndarray:
    """Per text: the mean vector of its words and of their looks, how alike
    neighbouring words are, and its length; all zero for texts without words."""
    found = words(texts, lower=_AS_IS)
    slot, look = _slots(found)
    out = np.zeros((len(texts), 2 * DIM + 3), dtype=np.float32)
    n = np.diff(found.first)
    filled = np.flatnonzero(n)
    same = _same_text(found.first)
    repeated = np.zeros(len(slot), dtype=np.float32)
    repeated[1:] = same & (slot[1:] == slot[:-1])
    starts = found.first[:-1][filled]
    step = 1 << 16  # words whose vectors are in memory at a time
    for column, (table, index) in enumerate(((vectors, slot), (looks, look))):
        sums = np.zeros((len(filled), DIM), dtype=np.float64)
        for at in range(0, len(index), step):
            to = min(at + step, len(index))
            low, high = np.searchsorted(starts, at, side="right") - 1, np.searchsorted(starts, to)
            cuts = np.maximum(starts[low:high], at) - at
            sums[low:high] += np.add.reduceat(table[index[at:to]], cuts, axis=0)
        out[filled, column * DIM : (column + 1) * DIM] = sums / n[filled, None]
    if len(filled):
        out[filled, -3] = np.add.reduceat(repeated, starts) / n[filled]
    out[:, -2] = np.linalg.norm(out[:, :DIM], axis=1)
    out[:, -1] = np.log1p(n) / 10
    return out


class Network(NamedTuple):
    """Two layers and the scale of their inputs; ``temperature`` divides the logit."""

    center: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.center) / self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 0) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest.

    Without rows every probability is one half; with one class only, near that class.
    """
    rng = np.random.default_rng(seed)
    dim = x.shape[1]
    center, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(dim), np.ones(dim))
    weights = [rng.normal(0, np.sqrt(2 / dim), (dim, hidden)), np.zeros(hidden), rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    if not len(x):
        weights[2][:] = 0
        return Network(center, scale, *weights[:3], 0.0, 1.0)
    order = rng.permutation(len(x))
    held, fit = order[: len(x) // 5], order[len(x) // 5 :]
    z = (x - center) / scale
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step, size = 0, 256
    for epoch in range(epochs):
        rate = 0.003 * (1 - epoch / epochs) + 1e-4
        for at in np.array_split(rng.permutation(fit), max(1, len(fit) // size)):
            w1, b1, w2, b2 = weights
            h = np.maximum(z[at] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -50, 50))) - y[at]) / len(at)
            back = np.outer(error, w2) * (h > 0)
            step += 1
            for w, g, m in zip(weights, (z[at].T @ back + 1e-5 * w1, back.sum(axis=0), h.T @ error + 1e-5 * w2, error.sum(keepdims=True)), moments, strict=True):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    net = Network(center, scale, *weights[:3], float(weights[3][0]), 1.0)
    if not len(held):
        return net
    logits, sign = net.logits(x[held]), 2 * y[held] - 1
    losses = {t: np.logaddexp(0, -sign * logits / t).mean() for t in np.geomspace(0.25, 8, 41)}
    return net._replace(temperature=float(min(losses, key=losses.get)))


class QualityModel(NamedTuple):
    """Word vectors of a corpus and the network that reads their means."""

    vectors: np.ndarray
    looks: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.network.probability(pooled(texts, self.vectors, self.looks))


def _features(vectors: np.ndarray, looks: np.ndarray):
    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            x = pooled(rows["text"], vectors, looks)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array([r.tobytes() for r in x], pa.binary())], names=["doc_id", "features"])

    return pool


def _scores(net: Network):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x = np.frombuffer(b"".join(rows["features"].to_pylist()), dtype=np.float32).reshape(rows.num_rows, len(net.center))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(net.probability(x))], names=["doc_id", "score"])

    return score


def fit_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> tuple[QualityModel, DataFrame]:
    """A model fitted to ``labels`` (``doc_id``, ``quality``), and all documents' features.

    Null labels are ignored. Word vectors come from all documents. The network
    learns from at most ``max_training_rows`` labelled documents, those with the
    smallest hashed id.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "quality_features")
    vectors, looks = word_vectors(docs), dense(*random_vectors(LOOKS, seed=2))
    map_batches(docs.select("doc_id", "text"), _features(vectors, looks), "doc_id long, features binary").write.parquet(path)
    features = spark.read.parquet(path)
    known = labels.where("quality is not null").select("doc_id", "quality")
    sample = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "quality").limit(max_training_rows).select("features", "quality").toArrow()
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), dtype=np.float32).reshape(-1, 2 * DIM + 3)
    network = train(x.astype(np.float64), sample["quality"].to_numpy().astype(np.float64))
    return QualityModel(vectors, looks, network), features


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and ``score``, the probability that its ``quality`` is 1.

    Null and empty texts get the score of a text without words; repeated rows
    score alike; other columns are ignored; an empty table gives no rows.
    """
    model, features = fit_quality(docs, labels)
    return map_batches(features, _scores(model.network), "doc_id long, score double")


def keep_quality(docs: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``least`` or more."""
    model, _ = fit_quality(docs, labels)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            yield rows.filter(pa.array(model.score(rows["text"]) >= least))

    return map_batches(docs, keep, docs.schema)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score; labels of a fifth of the ids are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    scores = score_quality(spark.read.parquet(f"{base_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
