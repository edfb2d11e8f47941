"""Key-value jobs: apply the write log, look keys up, list changes, export
Users rows as pairs, and load the feed's users into all three targets at once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedkeep.model import INT32_MAX, INT32_MIN, RULE_ID_RANGE, RULE_NOT_NULL, USERS
from feedkeep.operators import kv
from feedkeep.operators import relational_load as rl
from feedkeep.operators.checks import VIOLATIONS
from feedkeep.plans.documents import USERS_COLLECTION, USERS_VALIDATOR
from feedkeep.plans.loads import LOAD_USERS_TABLE_SQL, _users_sql, load_users_table, open_store
from feedkeep.sinks.documents import DocumentStore
from feedkeep.sinks.keyvalue import KeyValueStore
from feedkeep.sources.tables import KV_STORE, KV_WRITES, STORED_USERS, read_feed, read_table
from feedkeep.workspace import cut_lineage, new_run_dir


def _kv_store(spark: SparkSession, data_dir: str) -> KeyValueStore:
    """A key-value target holding the stored pairs of ``data_dir``."""
    store = KeyValueStore(spark, os.path.join(new_run_dir(spark, "keyvalue"), "pairs"))
    store.write_snapshot(read_table(spark, data_dir, KV_STORE))
    return store


def kv_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs after applying the write log: the largest write_seq wins; unwritten keys keep their value."""
    store = _kv_store(spark, data_dir)
    return store.put(read_table(spark, data_dir, KV_WRITES))


KV_PUT_SQL = """
SELECT key, value FROM kv_store WHERE key NOT IN (SELECT key FROM kv_writes)
UNION ALL
SELECT key, arg_max(value, write_seq) FROM kv_writes GROUP BY key
"""


def kv_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of 'user:<id>' for every stored user, NULL on a miss."""
    pairs = kv.apply_writes(read_table(spark, data_dir, KV_STORE), read_table(spark, data_dir, KV_WRITES))
    keys = read_table(spark, data_dir, STORED_USERS).select(
        F.concat(F.lit("user:"), F.col("user_id").cast("string")).alias("key")
    )
    return kv.lookup(keys, pairs)


KV_GET_SQL = f"""
SELECT 'user:' || CAST(user_id AS VARCHAR) AS key, p.value
FROM stored_users LEFT JOIN ({KV_PUT_SQL}) p ON p.key = 'user:' || CAST(user_id AS VARCHAR)
"""


def kv_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the write log adds or changes relative to the stored pairs."""
    old = read_table(spark, data_dir, KV_STORE)
    new = kv.apply_writes(old, read_table(spark, data_dir, KV_WRITES))
    return kv.changes(old, new)


KV_CHANGES_SQL = f"""
SELECT n.key, o.value AS old_value, n.value AS new_value,
       CASE WHEN o.key IS NULL THEN 'added' ELSE 'changed' END AS change
FROM ({KV_PUT_SQL}) n LEFT JOIN kv_store o USING (key)
WHERE o.key IS NULL OR o.value <> n.value
"""


def kv_export_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded Users row as the pair ('users:<id>', row as JSON), written to the key-value target."""
    users = load_users_table(spark, data_dir)
    pairs = kv.rows_as_pairs(users, "users", "user_id", USERS.columns)
    store = KeyValueStore(spark, os.path.join(new_run_dir(spark, "kv_export"), "pairs"))
    store.write_snapshot(pairs)
    return store.read()


KV_EXPORT_USERS_SQL = f"""
SELECT 'users:' || CAST(user_id AS VARCHAR) AS key,
       to_json(struct_pack(user_id := user_id, login := login, gravatar_id := gravatar_id, url := url,
                           avatar_url := avatar_url)) AS value
FROM ({LOAD_USERS_TABLE_SQL})
"""


COUNTS = "target string, candidates long, written long, rejected long, already_present long"


def write_users_as_documents(users: DataFrame, location: str, reject_dir: str) -> DataFrame:
    """Write Users rows to a new document collection under its own rules; returns the counts, taken during the write."""
    in_range = F.col("user_id").between(INT32_MIN, INT32_MAX)
    fits = in_range & F.col("login").isNotNull()
    documents = DocumentStore(users.sparkSession, location)
    documents.provision(USERS_COLLECTION, USERS_VALIDATOR, ["user_id"])
    seen = Observation()
    counted = users.observe(seen, F.count(F.lit(1)).alias("candidates"), F.count_if(fits).alias("written"))
    documents.write(
        USERS_COLLECTION,
        counted.where(fits).select(F.col("user_id").cast("int").alias("user_id"), "login", "gravatar_id", "url", "avatar_url"),
    )
    rule = F.when(~in_range, F.lit(RULE_ID_RANGE)).otherwise(F.lit(RULE_NOT_NULL))
    users.where(~fits).withColumn("rule", rule).write.mode("overwrite").parquet(reject_dir)
    total, written = seen.get["candidates"], seen.get["written"]
    return users.sparkSession.createDataFrame([("document", total, written, total - written, 0)], COUNTS)


def write_users_as_pairs(users: DataFrame, stored: DataFrame, location: str) -> DataFrame:
    """Write Users rows over the stored pairs as a key-value snapshot; returns the counts, taken during the write."""
    merged = kv.merge_pairs(stored, kv.rows_as_pairs(users, "users", "user_id", USERS.columns))
    seen = Observation()
    counted = merged.observe(
        seen, F.count_if("is_new").alias("written"), F.count_if(F.col("is_new") & F.col("was_stored")).alias("already_present")
    )
    KeyValueStore(users.sparkSession, location).write_snapshot(counted)
    written = seen.get["written"]
    return users.sparkSession.createDataFrame([("keyvalue", written, written, 0, seen.get["already_present"])], COUNTS)


def multi_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's users loaded into the relational, document and key-value targets in one job.

    The newest user snapshots are checked once and checkpointed; each target
    applies its own contract to the same rows, writes its accepted rows and its
    rejects, and a row valid in one target is never cut to fit another. Each
    write counts its own rows.
    """
    run_dir = new_run_dir(spark, "multi_store_sync")
    relational, _ = open_store(spark, data_dir, os.path.join(run_dir, "relational"))
    load = rl.load_users(read_feed(spark, data_dir), read_table(spark, data_dir, STORED_USERS), materialize=cut_lineage)
    inserted, checked = Observation(), Observation()
    relational.append("users", load.inserted.observe(inserted, F.count(F.lit(1)).alias("rows")))
    bad = F.size(VIOLATIONS) > 0
    counted = load.checked.observe(checked, F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("rejected"))
    counted.where(bad).write.mode("overwrite").parquet(os.path.join(run_dir, "rejects", "relational"))
    total, written, rejected = checked.get["rows"], inserted.get["rows"], checked.get["rejected"]
    counts = spark.createDataFrame([("relational", total, written, rejected, total - written - rejected)], COUNTS)
    documents = write_users_as_documents(load.checked, os.path.join(run_dir, "document"), os.path.join(run_dir, "rejects", "document"))
    pairs = write_users_as_pairs(load.checked, read_table(spark, data_dir, KV_STORE), os.path.join(run_dir, "keyvalue"))
    return counts.unionByName(documents).unionByName(pairs)


MULTI_STORE_SYNC_SQL = f"""
WITH u AS ({_users_sql("SELECT * FROM activity_events")})
SELECT 'relational' AS target, count(*) AS candidates,
       count(*) FILTER (WHERE NOT nn_bad AND NOT len_bad AND user_id NOT IN (SELECT user_id FROM stored_users)) AS written,
       count(*) FILTER (WHERE nn_bad OR len_bad) AS rejected,
       count(*) FILTER (WHERE NOT nn_bad AND NOT len_bad AND user_id IN (SELECT user_id FROM stored_users)) AS already_present
FROM u
UNION ALL
SELECT 'document', count(*),
       count(*) FILTER (WHERE user_id BETWEEN -2147483648 AND 2147483647 AND login IS NOT NULL),
       count(*) FILTER (WHERE NOT (user_id BETWEEN -2147483648 AND 2147483647 AND login IS NOT NULL)), 0
FROM u
UNION ALL
SELECT 'keyvalue', count(*), count(*), 0,
       count(*) FILTER (WHERE 'users:' || CAST(user_id AS VARCHAR) IN (SELECT key FROM kv_store))
FROM u
"""
