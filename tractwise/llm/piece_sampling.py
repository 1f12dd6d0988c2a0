"""Reproducible sampled SentencePiece segmentations, and their exact decoding.

All ways to cut a text into pieces form a lattice. Forward filtering sums the
weight of all paths up to each position, backward sampling then draws a path
from the end, each with its exact probability. Draws depend on the row's key
alone, so reruns, other partitionings and other machines cut a text alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.memo import Memo
from tractwise.llm.words import distinct, flat, gather, mix64, slices
from tractwise.llm.workers import map_batches

SCHEMA = "doc_id long, ids array<int>, n_pieces long, lossless boolean"
#: The sign that stands for a space in piece files.
SPACE = "▁"
#: Slices are smaller than elsewhere: a text has several times more pieces than words.
SLICE_BYTES = 2 << 20
#: Edges of lattices that a worker remembers, about, whatever the number and length of its words.
EDGES = 4_000_000

EDGE = np.dtype([("below", np.float32), ("piece", np.int32), ("next", np.int32)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_samplers: dict[tuple[str, float], PieceSampler] = {}


class PieceSampler:
    """Cuts texts into the pieces of a model file.

    A piece's weight falls with its rank r in the file as ``r ** -sharpness``.
    Characters without a piece are spelled in byte pieces.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.bytes_of = [b""] * count
        self.byte_piece = np.zeros(256, dtype=np.int32)
        normal = []
        for i in range(count):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_piece[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
                normal.append(i)
        scores = np.array([model.get_score(i) for i in range(count)])
        self.weight = -sharpness * np.log(np.clip(-scores, 0, count) + 2)
        self.piece_bytes = np.frombuffer(b"".join(self.bytes_of), dtype=np.uint8)
        self.piece_length = np.array([len(b) for b in self.bytes_of])
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        #: Which two bytes ever stand side by side in a piece; texts may be cut anywhere else.
        self.joined = np.zeros((256, 256), dtype=bool)
        by_length: dict[int, list[int]] = {}
        for i in normal:
            b = np.frombuffer(self.bytes_of[i], dtype=np.uint8)
            self.joined[b[:-1], b[1:]] = True
            by_length.setdefault(len(b), []).append(i)
        self.tables = {}
        for length, ids in sorted(by_length.items()):
            data = np.frombuffer(b"".join(self.bytes_of[i] for i in ids), dtype=np.uint8)
            hashes = self._window_hashes(data, length)[::length]
            order = np.argsort(hashes)
            self.tables[length] = hashes[order], np.array(ids, dtype=np.int32)[order]
        self.memo = Memo(self.lattices, limit=400_000, room=EDGES)

    @staticmethod
    def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
        """A hash of the ``length`` bytes from each place on."""
        out = np.zeros(max(len(data) - length + 1, 0), dtype=np.uint64)
        for k in range(length):
            out = (out ^ data[k : len(data) - length + 1 + k]) * _BASE
            out ^= out >> np.uint64(29)
        return out

    def _edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces that fit somewhere: their first byte, length and id. ``ends`` has
        for each byte where its text ends."""
        room = ends - np.arange(len(data))
        places, lengths, ids = [], [], []
        spelled = np.ones(len(data) + 1, dtype=bool)
        size = np.select([data >= 0xF0, data >= 0xE0, data >= 0xC0], [4, 3, 2], 1)
        live = np.arange(len(data))
        running = np.zeros(len(data), dtype=np.uint64)
        for length in range(1, max(self.tables) + 1):
            live = live[room[live] >= length]
            if not len(live):
                break
            h = (running[live] ^ data[live + length - 1]) * _BASE
            running[live] = h = h ^ (h >> np.uint64(29))
            if length not in self.tables:
                continue
            hashes, pieces = self.tables[length]
            at = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            hit = hashes[at] == h
            start = live[hit]
            places.append(start)
            lengths.append(np.full(len(start), length))
            ids.append(pieces[at[hit]])
            single = start[size[start] == length]
            for k in range(length):
                spelled[single + k] = False
        rest = np.flatnonzero(spelled[:-1])
        return np.concatenate([*places, rest]), np.concatenate([*lengths, np.ones(len(rest), dtype=np.int64)]), np.concatenate([*ids, self.byte_piece[data[rest]]])

    def lattices(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The filtered lattice of each text as a run of edges.

        The edges into a position stand together, the most probable first, and
        those into the text's end come first of all. ``below`` is the summed
        probability up to and with an edge, ``next`` where the edges into its
        own start begin (-1 at the text's start).
        """
        if not texts:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=EDGE)
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        text_end = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(texts)), sizes)
        start, length, piece = self._edges(data, text_end[owner])
        text = owner[start]
        source = start + text  # positions are numbered on end, one more than bytes for each text
        target, depth = source + length, start + length - (text_end - sizes)[text]
        order = np.argsort(depth * (len(data) + len(texts)) + target)
        source, target, depth, piece, text = (x[order] for x in (source, target, depth, piece, text))
        weight = np.where(self.piece_length[piece] > 0, self.weight[piece], 0.0)
        total = np.full(len(data) + len(texts), -np.inf)
        total[text_end - sizes + np.arange(len(texts))] = 0
        heads = np.flatnonzero(np.diff(target, prepend=-1))
        steps = np.flatnonzero(np.diff(depth[heads], prepend=0))
        for low, high in zip(steps, [*steps[1:], len(heads)], strict=True):
            a, b = heads[low], heads[high] if high < len(heads) else len(target)
            total[target[heads[low:high]]] = np.logaddexp.reduceat(total[source[a:b]] + weight[a:b], heads[low:high] - a)
        chance = np.exp(total[source] + weight - total[target])
        # By text, then from its end to its start, then by falling chance, in one number.
        from_end = (text_end - sizes)[text] + text + sizes[text] - depth
        order = np.argsort((from_end << 24) + ((1 - np.minimum(chance, 1)) * (2**24 - 1)).astype(np.int64))
        source, target, chance, piece, text = (x[order] for x in (source, target, chance, piece, text))
        heads = np.flatnonzero(np.diff(target, prepend=-1))
        summed = np.cumsum(chance)
        before = np.repeat(summed[heads] - chance[heads], np.diff(np.append(heads, len(target))))
        out = np.zeros(len(target), dtype=EDGE)
        out["below"], out["piece"] = summed - before, piece
        out["below"][np.append(heads[1:], len(target)) - 1] = 2  # the last edge takes what rounding has left
        counts = np.bincount(text, minlength=len(texts))
        first = np.full(len(total), -1)
        first[target[heads]] = heads - (np.cumsum(counts) - counts)[text[heads]]
        out["next"] = first[source]
        return counts, out

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all texts on end, and where each text's begin and end."""
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        data, bounds = flat(texts)
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(bounds), dtype=np.int64)
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        parts, index = distinct(data, cuts)
        starts, _, edges = self.memo(parts)
        entry = starts[index]
        first = np.searchsorted(cuts, bounds)
        n = np.diff(first)
        within = (np.arange(len(index)) - np.repeat(first[:-1], n)).astype(np.uint64)
        seed = mix64(np.repeat(mix64(keys.astype(np.uint64)), n) + within * _BASE)
        live, at, drawn = np.arange(len(index)), entry, []
        while len(live):
            seed = mix64(seed + _BASE)
            u = (seed >> np.uint64(40)).astype(np.float32) * np.float32(2**-24)
            edge = at.copy()
            late = np.flatnonzero(u >= edges["below"][edge])
            while len(late):
                edge[late] += 1
                late = late[u[late] >= edges["below"][edge[late]]]
            drawn.append((live, edges["piece"][edge]))
            onward = edges["next"][edge]
            more = onward >= 0
            live, seed = live[more], seed[more]
            at = entry[live] + onward[more]
        counts = np.zeros(len(index), dtype=np.int64)
        for who, _ in drawn:
            counts[who] += 1
        ends = np.cumsum(counts)
        out = np.zeros(int(ends[-1]), dtype=np.int32)
        for step, (who, ids) in enumerate(drawn):
            out[ends[who] - 1 - step] = ids
        return out, np.append(0, ends)[first]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that the ids between ``bounds`` spell, without the space before each."""
        data = self.piece_bytes[gather(self.piece_start[ids], self.piece_length[ids])]
        ends = np.append(0, np.cumsum(self.piece_length[ids]))[bounds]
        keep = np.ones(len(data), dtype=bool)
        keep[ends[:-1][ends[:-1] < ends[1:]]] = False
        ends = np.append(0, np.cumsum(keep))[ends]
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep])])


def sampler(path: str, sharpness: float) -> PieceSampler:
    """The worker's sampler for a model file; it and the lattices it knows outlive a task."""
    if (path, sharpness) not in _samplers:
        _samplers[path, sharpness] = PieceSampler(path, sharpness)
    return _samplers[path, sharpness]


def _encoded(path: str, sharpness: float, seed: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sampler(path, sharpness)
        for rows in slices(batches, "text", SLICE_BYTES):
            keys = pc.fill_null(rows["doc_id"], -1).to_numpy(zero_copy_only=False).astype(np.int64) ^ np.int64(seed)
            keys ^= mix64(rows["repeat"].to_numpy().astype(np.uint64)).view(np.int64)  # 0 for 0
            ids, bounds = own.encode(rows["text"], keys)
            same = pc.equal(own.decode(ids, bounds), pc.fill_null(rows["text"], "").cast(pa.large_string()))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], lists, pa.array(np.diff(bounds)), same], names=["doc_id", "ids", "n_pieces", "lossless"])

    return encode


def encode_pieces(docs: DataFrame, model: str, sharpness: float = 1.0, seed: int = 0, repeat: Column | None = None) -> DataFrame:
    """Per document: ``doc_id``, sampled piece ``ids``, ``n_pieces``, and whether
    decoding them gives back the text byte by byte (``lossless``).

    Null and empty texts have no pieces and decode to an empty text. Rows that
    repeat id and text are cut alike, unless ``repeat``, a whole number from 0 on,
    tells them apart; rows with a null id share one key; other columns are ignored;
    an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text", (F.lit(0) if repeat is None else repeat).cast("long").alias("repeat"))
    return map_batches(rows, _encoded(model, sharpness, seed), SCHEMA)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with piece ``ids``; null ids give an empty text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sampler(model, 1.0)
        for rows in batches:
            counts = pc.fill_null(pc.list_value_length(rows["ids"]), 0).to_numpy(zero_copy_only=False)
            texts = own.decode(rows["ids"].flatten().to_numpy(), np.append(0, np.cumsum(counts)))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], texts.cast(pa.string())], names=["doc_id", "text"])

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, text string")


def sampled_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sampled segmentation of every document, with its check against the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(spark.read.parquet(f"{base_dir}/documents.parquet"), model)
