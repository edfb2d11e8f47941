"""Ingest of raw event records into a nested events table and a quarantine.

Each run writes its records as one numbered batch: the events, the quarantine
and the per-record status go to folders of that number, and the number enters
the list of complete batches only after all three. A run that stops part-way is
finished by running it again: its number was never listed, so its folders are
written anew, and records with a status in a complete batch are skipped. A file
may therefore arrive in several parts. An event delivered twice is kept once,
at its first position. Readers see complete batches only.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.operators.latest import latest_per_key
from feedkeep.sources import raw_events
from feedkeep.sources.repair import split_objects
from feedkeep.workspace import cut_lineage, path_exists

EVENTS = "events"
QUARANTINE = "quarantine"
STATUS = "status"
COMPLETE = "complete_batches"
RECOVERY = "recovery"
RECOVERY_SCHEMA = "file_name string, line_no bigint, object_no int, outcome string, event_id bigint"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, raw string, reason string"
STATUS_SCHEMA = "file_name string, line_no bigint, status string, reason string, event_id bigint"


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def last_batch(spark: SparkSession, target: str) -> int:
    """Number of the last complete batch, 0 before the first."""
    done = read_if_exists(spark, os.path.join(target, COMPLETE), "batch int")
    return (done.agg(F.max("batch")).first()[0] or 0) if done is not None else 0


def read_batches(spark: SparkSession, target: str, name: str, upto: int | None = None) -> DataFrame | None:
    """One of the tables ``events``, ``quarantine`` and ``status``, or None before the first complete batch."""
    upto = last_batch(spark, target) if upto is None else upto
    if not upto:
        return None
    return spark.read.parquet(os.path.join(target, name)).where(F.col("batch") <= upto).drop("batch")


def _complete(spark: SparkSession, target: str, batch: int, unused: dict[str, str]) -> None:
    """List a batch as complete. Tables it does not write may hold a stopped run's rows of its number, which are emptied first."""
    for name, schema in unused.items():
        path = os.path.join(target, name, f"batch={batch}")
        if path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(batch,)], "batch int").write.mode("append").parquet(os.path.join(target, COMPLETE))


def ingest_lines(lines: DataFrame, target: str) -> DataFrame:
    """Ingest raw records ``(file_name, line_no, raw)`` into ``target``; returns the status table.

    Records that a complete batch has a status for are skipped.
    """
    spark = lines.sparkSession
    last = last_batch(spark, target)
    done = read_batches(spark, target, STATUS, last)
    todo = lines if done is None else lines.join(done.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    classified = raw_events.classify(todo).persist(StorageLevel.MEMORY_AND_DISK)

    def write(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(target, name, f"batch={last + 1}"))

    try:
        events = raw_events.nested_events(classified)
        first = latest_per_key(events, "event_id", [F.col("file_name").asc(), F.col("line_no").asc()])
        stored = read_batches(spark, target, EVENTS, last)
        if stored is not None:
            # A copy may come with another time or none, so every stored id counts; only that column is read.
            first = first.join(stored.select("event_id"), "event_id", "left_anti")
        write(first, EVENTS)
        malformed = raw_events.rows_with_status(classified, raw_events.STATUS_MALFORMED)
        write(malformed.select("file_name", "line_no", "raw", "reason"), QUARANTINE)
        write(classified.select("file_name", "line_no", "status", "reason", "event_id"), STATUS)
        _complete(spark, target, last + 1, {RECOVERY: RECOVERY_SCHEMA})
    finally:
        classified.unpersist()
    return read_status(spark, target)


def read_status(spark: SparkSession, target: str) -> DataFrame:
    """The status of every ingested record: file, line, ok or malformed, the first problem, the event id."""
    found = read_batches(spark, target, STATUS)
    if found is None:
        return spark.createDataFrame([], STATUS_SCHEMA)
    return found.select("file_name", "line_no", "status", "reason", "event_id")


def read_recovery(spark: SparkSession, target: str) -> DataFrame:
    """What became of each object that malformed records held: recovered, duplicate or unrecoverable."""
    found = read_if_exists(spark, os.path.join(target, RECOVERY), f"{RECOVERY_SCHEMA}, batch int")
    if found is None:
        return spark.createDataFrame([], RECOVERY_SCHEMA)
    return found.where(F.col("batch") <= last_batch(spark, target)).drop("batch")


def recover_events(spark: SparkSession, target: str) -> DataFrame:
    """Replay the quarantine of ``target``: add the events that its records still hold, one per event id.

    The events and what became of each object form one batch, as in
    :func:`ingest_lines`; records that a complete batch has replayed are skipped.
    Of several objects with one id, the first by file, line and place is taken.
    """
    last = last_batch(spark, target)
    quarantine = read_batches(spark, target, QUARANTINE, last)
    if quarantine is None:
        return read_recovery(spark, target)
    place = ["file_name", "line_no", "object_no"]
    todo = quarantine.join(read_recovery(spark, target).select(*place[:2]), place[:2], "left_anti")
    classified = cut_lineage(raw_events.classify(split_objects(todo)))
    first = classified.where("event_id IS NOT NULL").groupBy("event_id").agg(F.min(F.struct(*place)).alias("first"))
    stored = read_batches(spark, target, EVENTS, last).select("event_id")
    new = cut_lineage(first.join(stored, "event_id", "left_anti").select("event_id", "first.*"))

    def write(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(target, name, f"batch={last + 1}"))

    write(raw_events.nested_events(classified.join(new.select(*place), place, "left_semi")), EVENTS)
    outcome = F.when(F.col("event_id").isNull(), "unrecoverable").when(F.col("taken"), "recovered").otherwise("duplicate")
    marked = classified.join(new.select(*place, F.lit(True).alias("taken")), place, "left")
    write(marked.select(*place, outcome.alias("outcome"), "event_id"), RECOVERY)
    _complete(spark, target, last + 1, {QUARANTINE: QUARANTINE_SCHEMA, STATUS: STATUS_SCHEMA})
    return read_recovery(spark, target)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame | None:
    """Records still in quarantine, with their text: those not replayed yet and those with nothing, or not all, recovered."""
    quarantine = read_batches(spark, target, QUARANTINE)
    if quarantine is None:
        return None
    lost = F.count_if(F.col("outcome") == "unrecoverable") == 0
    whole = read_recovery(spark, target).groupBy("file_name", "line_no").agg(lost.alias("whole")).where("whole")
    return quarantine.join(whole, ["file_name", "line_no"], "left_anti")
