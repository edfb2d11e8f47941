"""Document jobs: validate submitted user documents against the collection's
rules and unique index, store the accepted ones, look them up, export loaded
Users rows as documents, and find users missing from a store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.model import DOCUMENT_FIELDS, INT32_MAX, INT32_MIN, RULE_ID_RANGE, RULE_NOT_NULL, RULE_UNIQUE
from feedkeep.operators.documents import unique_index, validate_documents
from feedkeep.plans.loads import LOAD_USERS_TABLE_SQL, load_users_table
from feedkeep.sinks.documents import DocumentStore
from feedkeep.sources.tables import STORED_USERS, USER_DOCUMENTS, read_feed, read_table
from feedkeep.workspace import cut_lineage, new_run_dir

USERS_COLLECTION = "users"
# The collection's validator: an object with user_id and login; user_id a
# 32-bit int, login a string, the other three string or null.
USERS_VALIDATOR = {
    "bsonType": "object",
    "required": ["user_id", "login"],
    "properties": {
        "user_id": {"bsonType": "int"},
        "login": {"bsonType": "string"},
        "gravatar_id": {"bsonType": ["string", "null"]},
        "url": {"bsonType": ["string", "null"]},
        "avatar_url": {"bsonType": ["string", "null"]},
    },
}
STORED_DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("user_id", T.IntegerType()), T.StructField("doc_seq", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in DOCUMENT_FIELDS[1:]]
)
STORED_COLUMNS = ["user_id", "doc_seq", "login", "gravatar_id", "url", "avatar_url"]


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_documents(read_table(spark, data_dir, USER_DOCUMENTS))


def _listed(validated: DataFrame, fields: str) -> DataFrame:
    """One row per listed field. A plain ``explode`` would have Spark test the list first, and parse each document again for it."""
    return validated.select("doc_seq", F.explode_outer(fields).alias("field")).where("field IS NOT NULL")


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted documents that are not one JSON object ('$') or lack user_id or login."""
    return _listed(_validated(spark, data_dir), "missing")


def check_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present fields of submitted documents whose JSON type the collection does not allow."""
    return _listed(_validated(spark, data_dir), "mistyped")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid documents whose user_id an earlier valid document already holds."""
    keys = cut_lineage(_validated(spark, data_dir).select("doc_seq", "user_id", "valid")).where("valid")
    return unique_index(keys).where(F.col("doc_seq") > F.col("holder")).select(
        "doc_seq", "user_id", F.col("holder").alias("holder_doc_seq")
    )


def store_user_documents(spark: SparkSession, data_dir: str, store: DocumentStore, reject_dir: str) -> DataFrame:
    """Validate and store the submitted documents; rejected ones are listed with their rule."""
    store.provision(USERS_COLLECTION, USERS_VALIDATOR, ["user_id"])
    checked = cut_lineage(_validated(spark, data_dir))
    indexed = unique_index(checked.where("valid"))
    stored = indexed.where(F.col("doc_seq") == F.col("holder")).select(*STORED_COLUMNS)
    existing = store.read(USERS_COLLECTION, STORED_DOCUMENT_SCHEMA).select("user_id")
    store.write(USERS_COLLECTION, stored.join(existing, "user_id", "left_anti"))
    rule = (
        F.when(F.size("missing") > 0, F.lit("required"))
        .when(F.size("mistyped") > 0, F.lit("type"))
        .otherwise(F.lit(RULE_UNIQUE))
    )
    dup = indexed.where(F.col("doc_seq") > F.col("holder")).select("doc_seq")
    rejected = checked.where(~F.col("valid")).select("doc_seq", "doc", "missing", "mistyped")
    rejected = rejected.unionByName(
        checked.join(dup, "doc_seq", "left_semi").select("doc_seq", "doc", "missing", "mistyped")
    ).withColumn("rule", rule)
    rejected.write.mode("overwrite").parquet(os.path.join(reject_dir, USERS_COLLECTION))
    return store.read(USERS_COLLECTION, STORED_DOCUMENT_SCHEMA)


def _document_store(spark: SparkSession) -> tuple[DocumentStore, str]:
    run_dir = new_run_dir(spark, "documents")
    return DocumentStore(spark, os.path.join(run_dir, "collections")), run_dir


def load_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Users collection after storing the valid submitted documents, first per user_id."""
    store, run_dir = _document_store(spark)
    return store_user_documents(spark, data_dir, store, os.path.join(run_dir, "rejects"))


def document_lookup(spark: SparkSession, data_dir: str, user_id: int = 100001) -> DataFrame:
    """The stored user document with the given user_id, or none."""
    docs = load_user_documents(spark, data_dir)
    return docs.where(F.col("user_id") == F.lit(user_id).cast("int"))


def export_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded Users rows written as documents when the collection accepts them; others are rejected, never narrowed."""
    users = load_users_table(spark, data_dir)
    ok = users.where(F.col("user_id").between(INT32_MIN, INT32_MAX) & F.col("login").isNotNull())
    rejected = users.where(~F.coalesce(F.col("user_id").between(INT32_MIN, INT32_MAX), F.lit(False)) | F.col("login").isNull())
    store, run_dir = _document_store(spark)
    store.provision(USERS_COLLECTION, USERS_VALIDATOR, ["user_id"])
    store.write(USERS_COLLECTION, ok.select(F.col("user_id").cast("int").alias("user_id"), *DOCUMENT_FIELDS[1:]))
    rule = F.when(F.col("login").isNull(), F.lit(RULE_NOT_NULL)).otherwise(F.lit(RULE_ID_RANGE))
    rejected.withColumn("rule", rule).write.mode("overwrite").parquet(os.path.join(run_dir, "rejects", "users"))
    schema = T.StructType([T.StructField("user_id", T.IntegerType())] + [T.StructField(f, T.StringType()) for f in DOCUMENT_FIELDS[1:]])
    return store.read(USERS_COLLECTION, schema)


def missing_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Users acting in the feed that the relational store or the document collection lacks.

    With ``strict`` a missing user raises ``ValueError`` (one ``isEmpty`` job).
    """
    expected = read_feed(spark, data_dir).select(F.col("actor.id").alias("user_id")).where("user_id IS NOT NULL").distinct()
    relational = read_table(spark, data_dir, STORED_USERS).select("user_id")
    documents = load_user_documents(spark, data_dir).select(F.col("user_id").cast("bigint").alias("user_id"))
    missing = expected.join(relational, "user_id", "left_anti").select(F.lit("relational").alias("store"), "user_id").unionByName(
        expected.join(documents, "user_id", "left_anti").select(F.lit("document").alias("store"), "user_id")
    )
    if strict and not missing.isEmpty():
        raise ValueError("users missing from a store")
    return missing


# ------------------------------------------------------------------ SQL statements of the results

_DOC_TYPES = """
WITH d AS (
  SELECT doc_seq, CASE WHEN json_valid(trim(doc)) THEN
           json_type(trim(doc)) = 'OBJECT'
           AND len(json_keys(trim(doc))) = len(list_distinct(json_keys(trim(doc)))) ELSE false END AS single,
         CASE WHEN json_valid(trim(doc)) THEN trim(doc) END AS doc
  FROM user_documents),
t AS (
  SELECT doc_seq, single, CASE WHEN single THEN doc END AS doc,
         CASE WHEN single THEN json_type(doc, '$.user_id') END AS t_uid,
         CASE WHEN single THEN json_type(doc, '$.login') END AS t_login,
         CASE WHEN single THEN json_type(doc, '$.gravatar_id') END AS t_g,
         CASE WHEN single THEN json_type(doc, '$.url') END AS t_u,
         CASE WHEN single THEN json_type(doc, '$.avatar_url') END AS t_a,
         CASE WHEN single AND json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(doc, '$.user_id') AS HUGEINT) END AS uid
  FROM d)
"""

CHECK_REQUIRED_FIELDS_SQL = _DOC_TYPES + """
SELECT doc_seq, '$' AS field FROM t WHERE NOT single
UNION ALL SELECT doc_seq, 'user_id' FROM t WHERE single AND t_uid IS NULL
UNION ALL SELECT doc_seq, 'login' FROM t WHERE single AND t_login IS NULL
"""

_TYPE_FLAGS = """
  SELECT doc_seq, single, doc,
         t_uid IS NOT NULL AND NOT coalesce(uid BETWEEN -2147483648 AND 2147483647, false) AS bad_uid,
         t_login IS NOT NULL AND t_login <> 'VARCHAR' AS bad_login,
         t_g IS NOT NULL AND t_g NOT IN ('VARCHAR', 'NULL') AS bad_g,
         t_u IS NOT NULL AND t_u NOT IN ('VARCHAR', 'NULL') AS bad_u,
         t_a IS NOT NULL AND t_a NOT IN ('VARCHAR', 'NULL') AS bad_a,
         t_uid IS NULL OR t_login IS NULL AS lacks
  FROM t
"""

CHECK_FIELD_TYPES_SQL = _DOC_TYPES + f""", f AS ({_TYPE_FLAGS})
SELECT doc_seq, 'user_id' AS field FROM f WHERE single AND bad_uid
UNION ALL SELECT doc_seq, 'login' FROM f WHERE single AND bad_login
UNION ALL SELECT doc_seq, 'gravatar_id' FROM f WHERE single AND bad_g
UNION ALL SELECT doc_seq, 'url' FROM f WHERE single AND bad_u
UNION ALL SELECT doc_seq, 'avatar_url' FROM f WHERE single AND bad_a
"""

_VALID_DOCS = _DOC_TYPES + f""", f AS ({_TYPE_FLAGS}),
v AS (
  SELECT doc_seq, TRY_CAST(json_extract_string(doc, '$.user_id') AS INTEGER) AS user_id,
         json_extract_string(doc, '$.login') AS login, json_extract_string(doc, '$.gravatar_id') AS gravatar_id,
         json_extract_string(doc, '$.url') AS url, json_extract_string(doc, '$.avatar_url') AS avatar_url
  FROM (SELECT CASE WHEN single AND NOT (bad_uid OR bad_login OR bad_g OR bad_u OR bad_a OR lacks) THEN doc END AS doc,
               doc_seq FROM f)
  WHERE doc IS NOT NULL),
h AS (SELECT *, min(doc_seq) OVER (PARTITION BY user_id) AS holder FROM v)
"""

CHECK_UNIQUE_KEY_SQL = _VALID_DOCS + "SELECT doc_seq, user_id, holder AS holder_doc_seq FROM h WHERE doc_seq > holder"

LOAD_USER_DOCUMENTS_SQL = _VALID_DOCS + (
    "SELECT user_id, doc_seq, login, gravatar_id, url, avatar_url FROM h WHERE doc_seq = holder"
)

DOCUMENT_LOOKUP_SQL = f"SELECT * FROM ({LOAD_USER_DOCUMENTS_SQL}) WHERE user_id = 100001"

EXPORT_USER_DOCUMENTS_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS user_id, login, gravatar_id, url, avatar_url
FROM ({LOAD_USERS_TABLE_SQL}) WHERE user_id BETWEEN -2147483648 AND 2147483647 AND login IS NOT NULL
"""

MISSING_RECORDS_SQL = f"""
WITH e AS (SELECT DISTINCT actor.id AS user_id FROM activity_events WHERE actor.id IS NOT NULL)
SELECT 'relational' AS store, user_id FROM e WHERE user_id NOT IN (SELECT user_id FROM stored_users)
UNION ALL
SELECT 'document', user_id FROM e WHERE user_id NOT IN (SELECT user_id FROM ({LOAD_USER_DOCUMENTS_SQL}))
"""
