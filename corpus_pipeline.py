"""From raw documents to sampled token pieces, one written table after another.

Each stage takes the documents that the stage before has left and gives its own
to the next; the last one gives their piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm.exact_dedup import drop_copies
from tractwise.llm.piece_sampling import encode_pieces
from tractwise.llm.quality import keep_quality
from tractwise.llm.row_marks import split_by_marks
from tractwise.llm.shingle_join import drop_similar
from tractwise.llm.source_mix import mix_sources
from tractwise.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the table's labels, does not
    reject. Null and empty texts are judged as texts without words, repeated rows alike."""
    return keep_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), least=0.3)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts; null and empty texts are equal."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.
    Texts without words have none and stay."""
    return drop_similar(docs, size=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the numbers that bring every source near its target; a
    document taken more than once has as many rows. A null source is one of its own;
    texts without words count nothing towards a target and stay or go by chance."""
    mix = mix_sources(docs.select("doc_id", "source", "text", F.struct("*").alias("__row"))).where("copies > 0")
    return mix.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("__row.*")


def pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sampled piece ids of every document, cut anew for each row that repeats it.
    Null and empty texts have no pieces."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    some, others = split_by_marks(docs.select("doc_id", "text"), repeated, "doc_id")
    numbered = some.withColumn("__repeat", F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("doc_id")) - 1)
    rows = numbered.unionByName(others.withColumn("__repeat", F.lit(0)))
    return encode_pieces(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), repeat=F.col("__repeat"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("pieces", pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table's documents, each written and read again."""
    root = scratch_path(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
