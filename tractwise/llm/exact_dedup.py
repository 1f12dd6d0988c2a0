"""Exact deduplication of texts with disk-backed streaming state.

Texts are equal when they are identical without their ASCII white space. A
stream of digests keeps, for every digest ever seen, which document stands for
it and in which file its text lies. The state never expires and lives in
RocksDB, so a later run with the same state folder also finds copies of what
came before. A digest only proposes a match: texts that share one are compared
in full before a copy is dropped. For that, a state folder that is meant to last
also keeps the texts that stayed, whatever becomes of the files they came from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.row_marks import split_by_marks
from tractwise.session import scratch_path

#: Many small state stores share a disk: they keep what they need and no room ahead.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def without_space(text: Column) -> Column:
    """The text without ``[\\x20\\x09-\\x0D]``; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        out = F.replace(out, F.lit(space))
    return out


def _rank() -> Column:
    """Smallest for the row that stays: most code points, then the smallest id, null last."""
    return F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file")


def stream_representatives(spark: SparkSession, digests: str, state: str) -> DataFrame:
    """Run the stream over the files at ``digests`` that ``state`` has not seen.

    Returns per digest ``first`` (rank, id and file of the row that stands for
    it) and ``group_size``, over everything this state has ever seen. After a
    stop, the next run goes on from the last finished batch; a repeated batch
    overwrites its own output.
    """
    stream = spark.readStream.schema(spark.read.parquet(digests).schema).parquet(digests)
    groups = stream.groupBy("digest").agg(F.min(_rank()).alias("first"), F.count("*").alias("group_size"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/groups/batch={number}")

    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        run = groups.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).foreachBatch(write).start()
        run.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if run.exception():
        raise run.exception()
    schema = "digest string, first struct<less: bigint, no_id: boolean, doc_id: bigint, file: string>, group_size bigint, batch bigint"
    seen = spark.read.schema(schema).parquet(f"{state}/groups")
    return seen.groupBy("digest").agg(F.max_by(F.struct("first", "group_size"), "batch").alias("g")).select("digest", "g.*")


def _stayed(spark: SparkSession, state: str, batch: str) -> DataFrame:
    """Digest, id and text without white space of all rows that batches other than ``batch`` kept."""
    schema = "digest string, doc_id bigint, bare string"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{state}/stayed/batch=none")  # so that the folder is there
    return spark.read.schema(f"{schema}, batch string").parquet(f"{state}/stayed").where(F.col("batch") != batch)


def exact_groups(docs: DataFrame, digest: Column | None = None, state: str | None = None, batch: str | None = None) -> DataFrame:
    """Per row: ``doc_id``, ``digest``, ``keep_id`` (the row of its group that
stays), ``group_size`` and ``kept``.

    With a ``state`` folder, texts that an earlier run on it has kept are not kept
    again: ``keep_id`` then names the earlier row. ``group_size`` counts rows of
    ``docs`` alone. Name each run's ``batch`` (letters, digits, ``-`` and ``_``): when its
    result is lost, run it again under the same name, and it keeps the same rows.

    ``digest`` is an expression over ``text``, SHA-256 of the text without white
    space by default. All null and empty texts form one group. Rows that repeat
    both id and text are marked alike. Other columns are ignored; an empty table
    gives no rows.
    """
    spark, root = docs.sparkSession, scratch_path(docs.sparkSession, "exact_dedup")
    batch = batch or uuid.uuid4().hex
    bare = without_space(F.col("text"))
    digest = F.sha2(bare, 256) if digest is None else digest.cast("string")
    rows = docs.select("doc_id", digest.alias("digest"), F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"), F.input_file_name().alias("file"))
    folder = state or f"{root}/state"
    own = f"{folder}/digests/{uuid.uuid4().hex}"  # the stream can only go on below the same folder
    rows.write.parquet(own)
    seen = stream_representatives(spark, f"{folder}/digests/*", folder)
    seen.where("group_size > 1").write.parquet(f"{root}/hits")
    hits = spark.read.parquet(f"{root}/hits")

    # Full texts meet only where a digest has come more than once.
    texts = docs.select("doc_id", digest.alias("digest"), bare.alias("bare"), F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"), F.input_file_name().alias("file"))
    texts, _ = split_by_marks(texts, hits, "digest")
    copies = texts.join(hits.select("digest", F.col("first.doc_id").alias("first_id"), F.col("first.file").alias("first_file")), "digest")
    stands = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("file") == F.col("first_file"))
    firsts = copies.where(stands).groupBy("digest").agg(F.min("bare").alias("first_bare"))
    other = F.when(F.col("bare") == F.col("first_bare"), F.lit("")).otherwise(F.concat(F.lit("="), "bare"))
    copies = copies.join(firsts, "digest", "left")
    if state:
        before = _stayed(spark, state, batch).join(hits.select("digest"), "digest", "left_semi").groupBy("digest", "bare").agg(F.struct(F.min("doc_id").alias("id")).alias("before"))
        copies = copies.join(before, ["digest", "bare"], "left")
    else:
        copies = copies.withColumn("before", F.lit(None).cast("struct<id: bigint>"))
    copies.select("doc_id", "digest", "n_chars", "file", other.alias("other"), "before").write.parquet(f"{root}/compared")
    compared = spark.read.parquet(f"{root}/compared")
    groups = compared.groupBy("digest", "other").agg(F.min(_rank()).alias("first"), F.count("*").alias("group_size")).select("digest", "other", F.col("first.doc_id").alias("keep_id"), "group_size")
    is_new = F.col("before").isNull()
    keep_id = F.when(is_new, F.col("keep_id")).otherwise(F.col("before.id"))
    grouped = compared.join(groups, ["digest", "other"]).select("doc_id", "digest", keep_id.alias("keep_id"), "group_size", is_new.alias("is_new"))
    single = spark.read.parquet(own).join(hits, "digest", "left_anti").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("is_new"))
    found = single.unionByName(grouped).withColumn("kept", F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).drop("is_new")
    if state:
        kept = found.where("kept").select(F.col("doc_id").alias("id"), F.col("digest").alias("of"))
        stay = docs.select(digest.alias("digest"), "doc_id", bare.alias("bare"))
        stay.join(kept, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").write.mode("overwrite").parquet(f"{state}/stayed/batch={batch}")
    return found


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``exact_groups`` does not keep; of rows that
    repeat id and text, one stays. Rows with a null id stay but for such repeats."""
    path, keys = scratch_path(docs.sparkSession, "copies"), ["doc_id", "__digest"]
    exact_groups(docs).where("group_size > 1").select("doc_id", F.col("digest").alias("__digest"), "kept").write.parquet(path)
    copies = docs.sparkSession.read.parquet(path)
    some, alone = split_by_marks(docs.withColumn("__digest", F.sha2(without_space(F.col("text")), 256)), copies, "__digest")
    dropped = copies.where("not kept and doc_id is not null").select(keys).distinct()
    return some.join(dropped, keys, "left_anti").dropDuplicates(keys).unionByName(alone).select(docs.columns)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for each document of the table."""
    groups = exact_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
