"""Store jobs: provision the targets, audit required objects, read and preview
tables, look a row up, and export the feed partitioned by event date."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.functions import normalized_name, utc_date
from feedkeep.model import LOAD_ORDER, TABLES
from feedkeep.plans.documents import USERS_COLLECTION, USERS_VALIDATOR
from feedkeep.sinks.documents import DocumentStore
from feedkeep.workspace import path_exists
from feedkeep.sinks.keyvalue import KeyValueStore
from feedkeep.sinks.relational import RelationalStore
from feedkeep.sources.jdbc import slice_report, sliced_read
from feedkeep.sources.tables import REQUIRED_OBJECTS, STORED_REPOSITORIES, STORED_USERS, read_feed, read_table, table_path
from feedkeep.workspace import new_run_dir

_TABLE_NAME = re.compile(r"^[a-z0-9_]+$")
PREVIEW_ROWS = 20


def table_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Whether each required object exists among the data set's tables, and its row count.

    Names are compared trimmed and lower-cased. The list of required objects
    is a small configuration table, so its distinct names are read to the
    driver to probe the catalog; each count is a distributed job. With
    ``strict`` a missing object raises ``ValueError``.
    """
    required = read_table(spark, data_dir, REQUIRED_OBJECTS).select(
        "store", normalized_name("object_name").alias("object_name")
    ).distinct()
    names = sorted({r.object_name for r in required.select("object_name").distinct().collect()})
    counts = []
    for name in names:
        path = table_path(data_dir, name)
        if _TABLE_NAME.match(name) and path_exists(spark, path):
            counts.append((name, spark.read.parquet(path).count()))
    found = spark.createDataFrame(counts, "object_name string, row_count bigint")
    audit = required.join(found, "object_name", "left").select(
        "store", "object_name", F.col("row_count").isNotNull().alias("present"), "row_count"
    )
    if strict:
        missing = [n for n in names if n not in {c[0] for c in counts}]
        if missing:
            raise ValueError(f"required objects missing: {', '.join(missing)}")
    return audit


def table_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` rows of the Users table with the smallest keys; the schema is printed."""
    users = read_table(spark, data_dir, STORED_USERS)
    users.printSchema()
    return users.orderBy("user_id").limit(n)


def row_lookup(spark: SparkSession, data_dir: str, user_id: int = 100002) -> DataFrame:
    """The stored Users row with the given key; the equality is pushed into the scan."""
    return read_table(spark, data_dir, STORED_USERS).where(F.col("user_id") == F.lit(user_id).cast("bigint"))


def relational_table_read(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """The whole Users table read as parallel slices over user_id; schema and a preview are printed."""
    users = sliced_read(read_table(spark, data_dir, STORED_USERS), "user_id", slices)
    users.printSchema()
    users.show(PREVIEW_ROWS, truncate=False)
    return users


def relational_read_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key ranges in which Users and Repositories are read in parallel, and the rows of each."""
    users = slice_report(read_table(spark, data_dir, STORED_USERS), "user_id").withColumn("table_name", F.lit("users"))
    repositories = slice_report(read_table(spark, data_dir, STORED_REPOSITORIES), "repo_id").withColumn("table_name", F.lit("repositories"))
    return users.unionByName(repositories).select("table_name", "slice", "lower_key", "upper_key", "row_count")


def provision_targets(spark: SparkSession, root: str) -> tuple[RelationalStore, DocumentStore, KeyValueStore]:
    """Create the database and the five tables, the Users collection with its validator and
    unique index, and the key-value target, each only when absent."""
    relational = RelationalStore(spark=spark, namespace="feedkeep_" + os.path.basename(root).replace("-", "_"),
                                 location=os.path.join(root, "relational"))
    relational.provision(LOAD_ORDER)
    documents = DocumentStore(spark, os.path.join(root, "document"))
    documents.provision(USERS_COLLECTION, USERS_VALIDATOR, ["user_id"])
    keyvalue = KeyValueStore(spark, os.path.join(root, "keyvalue"))
    if not keyvalue.versions():
        keyvalue.write_snapshot(spark.createDataFrame([], "key string, value string"))
    return relational, documents, keyvalue


def provision_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision all three targets, then report each required object (trimmed, lower-cased) and
    every provisioned object with whether the targets now hold it."""
    root = new_run_dir(spark, "provision")
    relational, documents, keyvalue = provision_targets(spark, root)
    held = [("relational", t, relational.table_exists(t)) for t in TABLES]
    held.append(("document", USERS_COLLECTION, documents.exists(USERS_COLLECTION)))
    held.append(("keyvalue", "pairs", bool(keyvalue.versions())))
    targets = spark.createDataFrame(held, "store string, object_name string, present boolean")
    required = read_table(spark, data_dir, REQUIRED_OBJECTS).select(
        "store", normalized_name("object_name").alias("object_name")
    ).distinct()
    wanted = required.join(targets, ["store", "object_name"], "left").select(
        "store", "object_name", F.coalesce("present", F.lit(False)).alias("present")
    )
    return targets.unionByName(wanted).distinct()


def export_events_by_date(feed: DataFrame, target: str, max_records_per_file: int = 1_000_000) -> None:
    """Write one row per event id, full nested rows, into one folder per UTC event date.

    Only the dates present in ``feed`` are replaced (dynamic partition
    overwrite), so rewriting an export never doubles it. Copies of an event
    are identical, so any one of them is kept; the deduplication is combined
    map-side before the shuffle.
    """
    events = feed.dropDuplicates(["event_id"])
    (
        events.withColumn("event_date", utc_date("created_at"))
        .hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy("event_date")
        .parquet(target)
    )


def partitioned_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events written to one folder per UTC event date; the folders' event counts."""
    target = os.path.join(new_run_dir(spark, "event_export"), "events")
    export_events_by_date(read_feed(spark, data_dir), target)
    written = spark.read.parquet(target)
    return written.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))


TABLE_PREVIEW_SQL = "SELECT * FROM stored_users ORDER BY user_id LIMIT 20"
ROW_LOOKUP_SQL = "SELECT * FROM stored_users WHERE user_id = 100002"
RELATIONAL_TABLE_READ_SQL = "SELECT * FROM stored_users"
PARTITIONED_EVENT_EXPORT_SQL = """
SELECT CAST(created_at AS DATE) AS event_date, count(DISTINCT event_id) AS events FROM activity_events GROUP BY 1
"""
