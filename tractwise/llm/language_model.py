"""Score texts with a log-bilinear language model of word vectors.

Every frequent word has a vector of its own. Linear maps of the two words before a
token give a predicted vector, which is compared with those of all units: the most
frequent words, each a unit, and classes of rarer ones, within which a word has its
share of the class. Tasks train on all training texts with noise-contrastive
estimation, starting from the same vectors, and their results are averaged by how
often each task met a word. Scores are normalised over all units, in batched matrix
products. Word counts are exact: common words' counts travel to the tasks, and rare
words meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.words import Words, hash_words, slices, words
from tractwise.llm.workers import add_tables, map_batches
from tractwise.session import scratch_path

END_HASH = np.int64(0x5EED0E4D)
#: Common words whose counts travel to every task, at most.
COMMON_WORDS = 1 << 20
#: Words with vectors of their own, at most; the vectors that rarer ones share by hash.
OWN_VECTORS, SHARED_VECTORS = 1 << 16, 1 << 10
#: Words that are units of their own, at most; the classes of all others.
OWN_UNITS, CLASSES = 383, 128
DIM = 32
#: Times that all tasks pass over their texts, with an average after each.
ROUNDS = 1
#: Tokens and noise units of a training step.
STEP, NOISE = 2048, 128
#: Pairs of words scored at a time; their scores fit a processor's cache.
SCORED = 512


class Vocabulary(NamedTuple):
    """Words by hash, ascending, with each one's unit; the training counts of all units."""

    hashes: np.ndarray
    units: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words_: np.ndarray, counts: np.ndarray, class_counts: np.ndarray) -> Vocabulary:
        """From common words and their counts, and the counts of all words by class.
        The text's end is always a unit; of equally frequent words the smaller hashes go first."""
        order = np.lexsort((words_, -counts, words_ != END_HASH))[:OWN_VECTORS]
        own = order[:OWN_UNITS]
        units = np.concatenate([np.arange(len(own)), len(own) + words_[order[len(own) :]] % CLASSES])
        rest = class_counts - np.bincount(words_[own] % CLASSES, counts[own], CLASSES)
        by_hash = np.argsort(words_[order])
        return cls(words_[order][by_hash], units[by_hash], np.append(counts[own], rest))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words' vectors, and their units."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), dtype=bool)
        vector = np.where(known, at, len(self.hashes) + hashes % SHARED_VECTORS)
        units = self.units[at] if len(self.hashes) else 0
        return vector, np.where(known, units, len(self.counts) - CLASSES + hashes % CLASSES)


class Weights(NamedTuple):
    """Word vectors, the last one for places before a text; maps of the word two before
    and one before; vectors and biases of units."""

    words: np.ndarray
    far: np.ndarray
    near: np.ndarray
    units: np.ndarray
    bias: np.ndarray

    @classmethod
    def first(cls, vocabulary: Vocabulary) -> Weights:
        rng = np.random.default_rng(0)
        n = len(vocabulary.hashes) + SHARED_VECTORS + 1
        share = (vocabulary.counts + 0.5) / (vocabulary.counts + 0.5).sum()
        made = rng.normal(0, 0.3, (n, DIM)), np.eye(DIM) * 0.5, np.eye(DIM), np.zeros((len(share), DIM)), np.log(share)
        return cls(*(w.astype(np.float32) for w in made))

    def joined(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self])

    def parted(self, flat: np.ndarray) -> Weights:
        ends = np.cumsum([w.size for w in self])
        return Weights(*(part.reshape(w.shape) for part, w in zip(np.split(flat, ends[:-1]), self, strict=True)))


def _with_ends(found: Words, of_word: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """A value for each token, a text's end after its words, and the tokens' bounds."""
    bounds = found.first + np.arange(len(found.first))
    out = np.full(int(bounds[-1]), end, dtype=np.int64)
    inside = np.ones(len(out), dtype=bool)
    inside[bounds[1:] - 1] = False
    out[inside] = of_word[found.index]
    return out, bounds


def tokens(found: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token the vectors of the two words before it and its unit; the texts' bounds."""
    vector, unit = vocabulary.find(np.append(hash_words(found.distinct).view(np.int64), END_HASH))
    own, bounds = _with_ends(found, vector, int(vector[-1]))
    units, _ = _with_ends(found, unit, int(unit[-1]))
    start = len(vocabulary.hashes) + SHARED_VECTORS
    one = np.concatenate([[start], own[:-1]])
    one[bounds[:-1]] = start
    two = np.concatenate([[start], one[:-1]])
    two[bounds[:-1]] = start
    return two, one, units, bounds


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of this task's words and ends."""
    parts = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]

    def merged() -> tuple[np.ndarray, np.ndarray]:
        hashes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return hashes, np.bincount(place, np.concatenate([p[1] for p in parts]), len(hashes)).astype(np.int64)

    for batch in slices(batches, "text"):
        found = words(batch["text"])
        hashes = np.append(hash_words(found.distinct).view(np.int64), END_HASH)
        parts.append((hashes, np.append(np.bincount(found.index, minlength=len(found.distinct)), batch.num_rows)))
        if sum(len(p[0]) for p in parts) > 2_000_000:  # what a task holds stays bounded
            parts = [merged()]
            if len(parts[0][0]) > 1_000_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, parts.pop())], names=["word", "n"])
    if parts:
        yield pa.RecordBatch.from_arrays([*map(pa.array, merged())], names=["word", "n"])


class Trainer:
    """Noise-contrastive steps from ``weights`` on. Each row's steps shrink with the
    gradients that it has met."""

    def __init__(self, weights: Weights, vocabulary: Vocabulary, rate: float):
        self.weights = Weights(*(w.copy() for w in weights))
        self.met = [np.full(len(w), 1e-3, dtype=np.float32) for w in weights]
        self.uses = [np.zeros(len(w), dtype=np.float32) for w in weights]
        share = (vocabulary.counts + 0.5) / (vocabulary.counts + 0.5).sum()
        self.edges, self.rate = np.cumsum(share), rate
        self.odds = np.log(NOISE * share).astype(np.float32)
        self.rng = np.random.default_rng(1)

    def _step(self, rows: np.ndarray, gradients: dict[int, np.ndarray]) -> None:
        """Move the weights' ``rows`` by their gradients, which are summed where rows repeat."""
        order = np.argsort(rows)
        heads = np.flatnonzero(np.diff(rows[order], prepend=-1))
        at, uses = rows[order][heads], np.diff(heads, append=len(rows))
        for which, gradient in gradients.items():
            self._move(which, at, np.add.reduceat(gradient[order], heads, axis=0), uses)

    def _move(self, which: int, at: np.ndarray | slice, total: np.ndarray, uses: np.ndarray | int) -> None:
        self.met[which][at] += np.vecdot(total, total) / DIM if total.ndim > 1 else total**2
        self.uses[which][at] += uses
        scale = self.rate / np.sqrt(self.met[which][at])
        self.weights[which][at] -= total * (scale[:, None] if total.ndim > 1 else scale)

    def learn(self, two: np.ndarray, one: np.ndarray, unit: np.ndarray) -> None:
        """One step: real units against units drawn by frequency."""
        vectors, far, near, units, bias = self.weights
        noise = np.minimum(np.searchsorted(self.edges, self.rng.random(NOISE)), len(self.edges) - 1)
        before = vectors[np.concatenate([two, one])]
        before_two, before_one = before[: len(two)], before[len(two) :]
        predicted = before_two @ far + before_one @ near
        met, level = units[unit], bias - self.odds
        with np.errstate(over="ignore"):  # a probability of zero is right there
            miss = -1 / (1 + np.exp(np.vecdot(predicted, met) + level[unit]))
            fooled = predicted @ -units[noise].T
            fooled -= level[noise]
            np.exp(fooled, out=fooled)
        fooled += 1
        np.reciprocal(fooled, out=fooled)
        back = miss[:, None] * met + fooled @ units[noise]
        maps = before_two.T @ back, before_one.T @ back
        both = np.concatenate([back @ far.T, back @ near.T])
        self._step(np.concatenate([unit, noise]), {3: np.concatenate([miss[:, None] * predicted, fooled.T @ predicted]), 4: np.concatenate([miss, fooled.sum(axis=0)])})
        self._step(np.concatenate([two, one]), {0: both})
        for which, gradient in zip((1, 2), maps, strict=True):
            self._move(which, slice(None), gradient, 1)


def _trained(weights: Weights, vocabulary: Vocabulary, rate: float):
    def trained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How far each row has moved times its uses in this task, and the uses."""
        trainer = Trainer(weights, vocabulary, rate)
        for rows in slices(batches, "text"):
            two, one, unit, _ = tokens(words(rows["text"]), vocabulary)
            order = trainer.rng.permutation(len(unit))
            for k in range(0, len(order), STEP):
                at = order[k : k + STEP]
                trainer.learn(two[at], one[at], unit[at])
        moved = [(new - old) * (uses if new.ndim == 1 else uses[:, None]) for new, old, uses in zip(trainer.weights, weights, trainer.uses, strict=True)]
        table = np.concatenate([*(m.ravel() for m in moved), *trainer.uses]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], names=["table"])

    return trained


def train(texts: DataFrame, vocabulary: Vocabulary) -> Weights:
    """Weights from all rows of ``texts``."""
    weights = Weights.first(vocabulary)
    size, rows = weights.joined().size, [len(w) for w in weights]
    for k in range(ROUNDS):
        moved = add_tables(map_batches(texts, _trained(weights, vocabulary, 0.1 / (k + 1)), "table binary"), "float32", size + sum(rows))
        uses = np.split(moved[size:], np.cumsum(rows)[:-1])
        change = weights.parted(moved[:size])
        weights = Weights(*(w + c / np.maximum(u if w.ndim == 1 else u[:, None], 1) for w, c, u in zip(weights, change, uses, strict=True)))
    return weights


def _totals(predicted: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Log of the summed exponentials of all units' scores, for each row of ``predicted``."""
    scores = predicted @ units
    with np.errstate(over="ignore"):
        total = np.exp(scores).sum(axis=1)
    far_off = ~((total > 1e-20) & (total < 1e30))  # beyond what single precision can sum
    out = np.log(np.where(far_off, 1, total))
    if far_off.any():
        top = scores[far_off].max(axis=1)
        out[far_off] = np.log(np.exp(scores[far_off] - top[:, None]).sum(axis=1)) + top
    return out


def unit_logs(weights: Weights, two: np.ndarray, one: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token's unit among all units. What the same two
    words predict is summed once for all places where they stand in a row."""
    # The last column of what is predicted is 1 and meets the biases.
    far, near = (np.pad(weights.words @ w, ((0, 0), (0, 1)), constant_values=last) for w, last in ((weights.far, 0), (weights.near, 1)))
    units = np.concatenate([weights.units, weights.bias[:, None]], axis=1)
    pairs = two * len(far) + one
    order = np.argsort(pairs)
    heads = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    totals = [_totals(far[two[at]] + near[one[at]], units.T) for at in np.split(order[heads], range(SCORED, len(heads), SCORED))]
    out = np.empty(len(unit))
    out[order] = -np.repeat(np.concatenate(totals), np.diff(heads, append=len(order)))
    for k in range(0, len(unit), STEP):
        at = slice(k, k + STEP)
        out[at] += np.vecdot(far[two[at]] + near[one[at]], units[unit[at]])
    return out


def _scored(weights: Weights, vocabulary: Vocabulary, mass: np.ndarray, common: np.ndarray, common_logs: np.ndarray):
    """``mass``: log of each unit's words' smoothed counts; ``common``: sorted hashes of common words."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = words(rows["text"])
            two, one, unit, bounds = tokens(found, vocabulary)
            model = np.add.reduceat(unit_logs(weights, two, one, unit) - mass[unit], bounds[:-1]) / np.log(10)
            hashes = np.append(hash_words(found.distinct).view(np.int64), END_HASH)
            at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
            known = common[at] == hashes if len(common) else np.zeros(len(hashes), dtype=bool)
            token, _ = _with_ends(found, np.arange(len(found.distinct)), len(found.distinct))
            value = np.where(known, common_logs[at] if len(common) else 0.0, 0.0)
            rare = np.flatnonzero(~known[token])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(hashes[token[rare]]))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(np.diff(bounds)), pa.array(np.add.reduceat(known[token].astype(np.int64), bounds[:-1])), pa.array(np.add.reduceat(value[token], bounds[:-1])), pa.array(model), lists],
                names=["doc_id", "n_tokens", "n_common", "common_logs", "model_logs", "rare"],
            )

    return score


def score_texts(docs: DataFrame, in_training: Column) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed single-word model) and ``score``, both log10.

    A-Z is lower-cased; tokens are the words between ASCII white space and one
    end. Null and empty texts are an end alone. ``in_training`` selects the rows
    to learn from; with none, every word is new. Repeated rows count each time;
    other columns are ignored. Words are told apart by a 64-bit hash.
    """
    spark, root = docs.sparkSession, scratch_path(docs.sparkSession, "language_model")
    training = docs.where(in_training).select("text")
    map_batches(training, _counted, "word long, n long").write.parquet(f"{root}/parts")
    spark.read.parquet(f"{root}/parts").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0").write.parquet(f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")

    found = {r["class"]: r for r in counts.groupBy(F.pmod("word", F.lit(CLASSES)).alias("class")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()}
    class_words, class_counts = (np.array([found[c][name] if c in found else 0 for c in range(CLASSES)]) for name in ("words", "n"))
    train_tokens, vocabulary_size = int(class_counts.sum()), int(class_words.sum())

    # Common words are those above a power of two that leaves at most COMMON_WORDS of them.
    power, least, room = F.floor(F.log2("n")), 1 << 62, COMMON_WORDS
    for r in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = 1 << r["power"]
    common = counts.where(F.col("n") >= least).select("word", "n").toArrow().sort_by("word")
    common_words, common_counts = common["word"].to_numpy(), common["n"].to_numpy()
    common_logs = np.log10(common_counts + 0.5)

    vocabulary = Vocabulary.of(common_words, common_counts, class_counts)
    weights = train(training, vocabulary)
    # A unit's words and their counts; each class has room for one new word besides.
    own = vocabulary.hashes[vocabulary.units < len(vocabulary.counts) - CLASSES]
    members = np.append(np.ones(len(own)), class_words - np.bincount(own % CLASSES, minlength=CLASSES) + 1)
    mass = np.log(vocabulary.counts + 0.5 * members)

    schema = "doc_id long, n_tokens long, n_common long, common_logs double, model_logs double, rare array<long>"
    scored = map_batches(docs.select("doc_id", "text"), _scored(weights, vocabulary, mass, common_words, common_logs), schema)
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word", "left")
    sums = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
    word_logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (word_logs - F.col("n_tokens") * float(np.log10(train_tokens + 0.5 * (vocabulary_size + 1)))).alias("base_score"),
        (word_logs + F.col("model_logs")).alias("score"),
    )


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log-probability; a fifth of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
