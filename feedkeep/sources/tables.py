"""Readers for the landed tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads are
lazy: Catalyst prunes nested columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "activity_events"
ISSUE_UPDATES = "issue_updates"
EVENT_LINES = "event_lines"
STORED_USERS = "stored_users"
STORED_REPOSITORIES = "stored_repositories"
USER_DOCUMENTS = "user_documents"
KV_WRITES = "kv_writes"
KV_STORE = "kv_store"
REQUIRED_OBJECTS = "required_objects"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity feed as landed: one row per delivered event, copies included."""
    return read_table(spark, data_dir, FEED)
