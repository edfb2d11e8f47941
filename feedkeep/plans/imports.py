"""Import of raw event files into the relational, document and key-value stores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.plans.keyvalue import write_users_as_documents, write_users_as_pairs
from feedkeep.plans.loads import run_relational_load
from feedkeep.sinks.event_store import EVENTS, ingest_lines, read_batches
from feedkeep.sinks.relational import RelationalStore
from feedkeep.sources.event_files import read_event_folder


def imported_feed(spark: SparkSession, target: str) -> DataFrame:
    """The events ingested into ``target`` in the shape of the landed feed."""
    events = read_batches(spark, target, EVENTS)
    return events.select(
        F.col("event_id").cast("string").alias("event_id"), F.col("type").alias("event_type"),
        "actor", "repo", "payload", "public", "created_at",
    )


def import_event_files(folder: str, store: RelationalStore, stored_pairs: DataFrame, run_dir: str) -> DataFrame:
    """Bring the records of a landing folder into all three stores; returns counts per store and table.

    Malformed records go to ``quarantine`` below ``run_dir`` with their file, line and
    text, each store's rejected rows to ``rejects`` with the rules they break. An event id counts once,
    at its first file and line. Records that ``run_dir`` already holds are not
    ingested again, and the relational store never takes a key twice.
    """
    spark = store.spark
    ingest_lines(read_event_folder(spark, folder), run_dir)
    rejects = os.path.join(run_dir, "rejects")
    loads, counts = run_relational_load(imported_feed(spark, run_dir), store, os.path.join(rejects, "relational"))
    relational = counts.select(
        F.lit("relational").alias("store"), "table_name", "candidates", F.col("inserted").alias("written"), "rejected",
        F.col("already_stored").alias("already_present"),
    )
    users = loads["users"].checked
    others = write_users_as_documents(users, os.path.join(run_dir, "document"), os.path.join(rejects, "document"))
    others = others.unionByName(write_users_as_pairs(users, stored_pairs, os.path.join(run_dir, "keyvalue")))
    return relational.unionByName(others.withColumnRenamed("target", "store").withColumn("table_name", F.lit("users")))
