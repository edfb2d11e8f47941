"""Structured Streaming versions of the ingest jobs.

Every job reads a folder of arriving files with an explicit schema, keeps its
progress in a checkpoint folder, and writes with exactly-once effect:

* ``foreachBatch`` sinks write each micro-batch into its own
  ``batch_id=<n>`` folder with overwrite, so a batch replayed after a restart
  replaces its own output instead of adding to it;
* final tables are *views* over those folders that keep the newest row per key
  by the data's own order (event time and id, or write sequence), so a late
  or repeated arrival never wins over a newer one, whatever the arrival order.

``trigger(availableNow=True)`` processes what has arrived in bounded
micro-batches and stops; a later start resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.functions import event_number
from feedkeep.model import KV_SCHEMA
from feedkeep.operators import kv
from feedkeep.operators.latest import latest_per_key
from feedkeep.sinks.event_store import ingest_lines, read_if_exists, read_status

LATENESS = "3 days"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LINES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("raw", T.StringType())]
)
WRITES_SCHEMA = T.StructType([
    T.StructField("write_seq", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("written_at", T.TimestampType()),
])


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _changes(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    found = read_if_exists(spark, folder)
    if found is None:
        return spark.createDataFrame([], schema)
    return found


def _folded_upto(spark: SparkSession, compacted: str) -> int | None:
    """The last batch id folded into a complete compacted snapshot, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(compacted)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("upto=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(done) if done else None


def read_view(
    spark: SparkSession, changes: str, keys: list[str], newest_first: list, schema: str
) -> DataFrame:
    """Newest row per key over the change batches: the latest compacted snapshot plus later batches.

    Batches already folded are skipped by partition pruning on ``batch_id``.
    """
    rows = _changes(spark, changes, schema + ", batch_id int")
    compacted = changes.rstrip("/") + "_compacted"
    upto = _folded_upto(spark, compacted)
    if upto is not None:
        base = spark.read.parquet(f"{compacted}/upto={upto}")
        rows = base.unionByName(rows.where(F.col("batch_id") > upto))
    return latest_per_key(rows, keys, newest_first).drop("batch_id")


def compact(spark: SparkSession, changes: str, keys: list[str], newest_first: list, schema: str) -> None:
    """Fold every change batch so far into one snapshot of the newest row per key.

    Earlier snapshots and batch folders are left in place; readers move to the
    new snapshot once its write has completed.
    """
    rows = _changes(spark, changes, schema + ", batch_id int")
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None or last == _folded_upto(spark, changes.rstrip("/") + "_compacted"):
        return
    view = read_view(spark, changes, keys, newest_first, schema).withColumn("batch_id", F.lit(last))
    view.write.mode("overwrite").parquet(f"{changes.rstrip('/')}_compacted/upto={last}")


# ------------------------------------------------------------------ raw event files


def stream_ingest_lines(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Ingest raw event files as they land: the same restartable file ingest per micro-batch.

    Returns the status of every ingested record (one row per file and line).
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Records of a replayed batch are either committed already (and skipped)
        # or written anew, so every record gets exactly one status row.
        ingest_lines(batch, target)

    _run(_source(spark, landing, LINES_SCHEMA, files_per_batch).writeStream.foreachBatch(ingest), checkpoint)
    return read_status(spark, target).select("file_name", "line_no", "status", "event_id")


# ------------------------------------------------------------------ the feed


def stream_issues_table(
    spark: SparkSession, landing: str, feed_schema: T.StructType, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the Issues table at the newest snapshot of each issue as the feed arrives."""
    changes = os.path.join(target, "issue_changes")
    feed = _source(spark, landing, feed_schema, files_per_batch).where(F.col("payload.issue.id").isNotNull())
    snaps = feed.select(
        F.col("payload.issue.id").alias("issue_id"),
        F.col("repo.id").alias("repo_id"),
        F.col("payload.issue.state").alias("state"),
        F.col("payload.issue.comments").alias("comments_count"),
        F.col("payload.issue.updated_at").alias("updated_at"),
        F.col("payload.issue.closed_at").alias("closed_at"),
        F.col("payload.issue.title").alias("title"),
        F.col("created_at").alias("event_at"),
        event_number("event_id").alias("event_num"),
    )
    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, "issue_id", _issue_newest()).write.mode("overwrite").parquet(
            os.path.join(changes, f"batch_id={batch_id}")
        )

    _run(snaps.writeStream.foreachBatch(upsert), checkpoint)
    compact(spark, changes, ["issue_id"], _issue_newest(), ISSUE_CHANGE_SCHEMA)
    return read_issues_table(spark, changes)


ISSUE_CHANGE_SCHEMA = (
    "issue_id bigint, repo_id bigint, state string, comments_count int, updated_at timestamp, "
    "closed_at timestamp, title string, event_at timestamp, event_num bigint"
)
def _issue_newest() -> list:
    return [F.col("event_at").desc(), F.col("event_num").desc()]


def read_issues_table(spark: SparkSession, changes: str) -> DataFrame:
    """The Issues table: the newest snapshot per issue over the compacted snapshot and later batches."""
    newest = read_view(spark, changes, ["issue_id"], _issue_newest(), ISSUE_CHANGE_SCHEMA)
    return newest.select("issue_id", "repo_id", "state", "comments_count", "updated_at", "closed_at", "title")


def stream_event_counts(
    spark: SparkSession, landing: str, feed_schema: T.StructType, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Distinct events per UTC hour and type; repeats dropped, arrivals up to three days late counted.

    Deduplication keeps event ids in state until the watermark (three days
    behind the newest event time seen) passes them; the hourly counts are
    emitted in update mode and the newest count per window wins.
    """
    changes = os.path.join(target, "count_changes")
    feed = _source(spark, landing, feed_schema, files_per_batch)
    events = feed.select("event_id", "event_type", "created_at").withWatermark("created_at", LATENESS)
    unique = events.dropDuplicates(["event_id", "created_at"])
    counts = unique.groupBy(F.window("created_at", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    out = counts.select(F.col("w.start").alias("window_start"), "event_type", "events")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("seen_in", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(changes, f"batch_id={batch_id}")
        )

    _run(out.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    keys, schema = ["window_start", "event_type"], "window_start timestamp, event_type string, events bigint, seen_in bigint"
    compact(spark, changes, keys, [F.col("seen_in").desc()], schema)
    latest = read_view(spark, changes, keys, [F.col("seen_in").desc()], schema)
    return latest.select("window_start", "event_type", "events")


def stream_dedupe_events(
    spark: SparkSession, landing: str, feed_schema: T.StructType, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Pass each event on once, however late its first delivery or a repeat arrives.

    Ids stay in checkpointed state for good, on disk in the RocksDB state store,
    and the file sink's commit log makes each output file count exactly once.
    """
    out_dir = os.path.join(target, "unique_events")
    feed = _source(spark, landing, feed_schema, files_per_batch)
    rows = feed.select(
        "event_id", "event_type", F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"), "created_at"
    )
    unique = rows.dropDuplicates(["event_id"]).withColumn("event_id", event_number("event_id"))
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        _run(unique.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    return spark.read.parquet(out_dir)


# ------------------------------------------------------------------ key-value writes


def stream_kv_updates(
    spark: SparkSession, landing: str, stored: DataFrame, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Apply the key-value write log as it lands: the largest write_seq per key wins even when it arrives first."""
    changes = os.path.join(target, "kv_changes")
    writes = _source(spark, landing, WRITES_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("key").agg(
            F.max_by("value", "write_seq").alias("value"), F.max("write_seq").alias("write_seq")
        )
        best.write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}"))

    _run(writes.writeStream.foreachBatch(write), checkpoint)
    applied = _changes(spark, changes, "key string, value string, write_seq bigint")
    return kv.apply_writes(stored.select(*KV_SCHEMA.fieldNames()), applied)

