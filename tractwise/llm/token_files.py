"""Token ids of whole texts in packed binary files, ordered by document.

A file row is one run of documents: their ids and token counts, and all their
token ids, an end id after each document, packed by :mod:`simple8b`. Rows of a
part follow each other, parts follow by number, so a reader can find any token
by its place in the whole corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm import simple8b
from tractwise.llm.memo import Memo, runs
from tractwise.llm.words import LOWER, distinct, flat, slices
from tractwise.llm.workers import map_batches
from tractwise.session import scratch_path

FILE_SCHEMA = "part int, run long, before long, doc_ids array<long>, counts array<long>, starts array<long>, words binary"
READ_SCHEMA = "part int, doc_id long, place long, n_tokens long, ids_crc32 long"

#: Kinds of bytes: white space, letter, digit, other ASCII, beyond ASCII, apostrophe.
_KIND = np.full(256, 3, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[65:91] = _KIND[97:123] = 1
_KIND[48:58] = 2
_KIND[128:] = 4
_KIND[39] = 5
#: Where a text may be cut without changing its tokens, by the kinds on both
#: sides: before white space, between letters, digits and signs, before an apostrophe.
_CUT = np.zeros((8, 8), dtype=bool)
_CUT[1:6, 0] = True
for _left, _right in ((1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2), (1, 5), (2, 5)):
    _CUT[_left, _right] = True

#: A-Z to a-z and all white space, which tokens never hold, to a blank: fewer distinct pieces.
_PLAIN = LOWER.copy()
_PLAIN[[9, 10, 11, 12, 13]] = 32

#: Distinct pieces a worker remembers, about 150 MB.
KNOWN_PIECES = 1_000_000
#: Bytes of text encoded at a time.
SLICE_BYTES = 8 << 20

_BREAK = "~"
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts with a word-level BPE tokenizer file, each distinct piece of text once.

    The tokenizer must drop white space, ignore case and split letters, digits
    and signs from each other, as word-end BPE vocabularies do.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        (self.break_id,) = self.ids(_BREAK)
        self.memo = Memo(self.encode_pieces, KNOWN_PIECES)

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces in one call, a break sign between them; pieces that hold the sign go alone."""
        texts = [p.decode() for p in pieces]
        alone = {i: self.ids(t) for i, t in enumerate(texts) if _BREAK in t}
        for i in alone:
            texts[i] = ""
        ids = np.array(self.ids(f" {_BREAK} ".join(texts)), dtype=np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        cuts = np.flatnonzero(ids == self.break_id)
        lengths = np.diff(np.concatenate([[-1], cuts, [len(ids)]]))[: len(texts)] - 1
        ids = np.delete(ids, cuts)
        if alone:
            each = np.split(ids, np.cumsum(lengths)[:-1])
            for i, own in alone.items():
                each[i] = np.array(own, dtype=ids.dtype)
                lengths[i] = len(own)
            ids = np.concatenate(each)
        return lengths, ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and how many each text has."""
        data, bounds = flat(texts)
        whole = {i for s in self.special for i in np.flatnonzero(np.asarray(pa.compute.fill_null(pa.compute.match_substring(texts, s), False)))}
        data = _PLAIN[data]
        kinds = _KIND[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = _CUT[kinds[:-1], kinds[1:]]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        pieces, index = distinct(data, cuts) if len(data) else distinct(data, cuts[:1])
        ids, counts = runs(*self.memo(pieces), index)
        ends = np.concatenate([[0], np.cumsum(counts)])
        edges = ends[np.searchsorted(cuts, bounds)] if len(data) else np.zeros(len(bounds), dtype=np.int64)
        totals = np.diff(edges)
        if whole:  # texts that spell a special token are rare and encoded as they are
            each = np.split(ids, edges[1:-1])
            for i in whole:
                each[i] = np.array(self.ids(texts[int(i)].as_py()), dtype=ids.dtype)
                totals[i] = len(each[i])
            ids = np.concatenate(each)
        return ids, totals


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it and the pieces it knows outlive a task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _packed(path: str, end_id: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, schema = 0, None
        for run, rows in enumerate(slices(batches, "text", SLICE_BYTES)):
            ids, counts = encoder(path)(rows["text"])
            ends = np.cumsum(counts + 1)
            out = np.full(int(ends[-1]), end_id, dtype=np.uint64)
            inside = np.ones(len(out), dtype=bool)
            inside[ends - 1] = False
            out[inside] = ids
            words, starts = simple8b.pack(out)
            schema = schema or pa.schema([("part", pa.int32()), ("run", pa.int64()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("words", pa.binary())])
            yield pa.RecordBatch.from_arrays([pa.array([x], t.type) for x, t in zip([rows["part"][0].as_py(), run, before, rows["doc_id"].to_pylist(), counts + 1, starts, words.tobytes()], schema, strict=True)], schema=schema)
            before += len(out)

    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of every row and write packed ids to ``path`` in ascending ``doc_id`` order.

    Null and empty texts have the end id only. Rows with a null ``doc_id`` come
    first; rows that share one stand together. Other columns are ignored; an
    empty table writes an empty file.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered.withColumn("part", F.spark_partition_id()), _packed(tokenizer, end_id), FILE_SCHEMA).write.parquet(path)


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            part, before, doc_ids, counts, starts, words = (batch[c][i] for c in ("part", "before", "doc_ids", "counts", "starts", "words"))
            n = counts.values.to_numpy()
            ids = simple8b.unpack(np.frombuffer(words.as_buffer(), dtype=np.uint64), starts.values.to_numpy(), int(n.sum())).astype("<u4")
            ends = np.cumsum(n)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - n, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(n), pa.int32()), doc_ids.values, pa.array(ends - n + before.as_py()), pa.array(n), pa.array(crc, pa.int64())], names=["part", "doc_id", "place", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` with its end id, and ``ids_crc32`` of the
    unpacked ids as little-endian unsigned 32-bit integers."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each part of the files; nothing here grows with the documents.
    sizes = files.groupBy("part").agg(F.max(F.col("before") + F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    docs = map_batches(files.select("part", "before", "doc_ids", "counts", "starts", "words"), _unpacked, READ_SCHEMA)
    return docs.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of all documents, written and read back: one row for each document."""
    path = scratch_path(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return read_token_index(spark, path)
