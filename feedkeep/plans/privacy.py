"""Where the feed and the stores hold each user's data, to answer requests for access or erasure."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.functions import normalized_name
from feedkeep.sources.raw_events import parse_records
from feedkeep.sources.tables import (
    EVENT_LINES, FEED, ISSUE_UPDATES, KV_STORE, KV_WRITES, STORED_USERS, USER_DOCUMENTS, read_table,
)
from feedkeep.workspace import new_run_dir

# Where an event holds a user: place, path of the user object.
EVENT_PLACES = (
    ("actor", "actor"), ("issue.user", "payload.issue.user"), ("comment.user", "payload.comment.user"),
    ("issue.assignee", "payload.issue.assignee"),
)
ASSIGNEE = "payload.issue.assignee"
USER_KEY = "^users?:([0-9]+)$"


def json_user_id(path: str) -> Column:
    """The id at ``path`` of a parsed record: a number of integer value or a string of digits, within 64 bits, else null."""
    value = f"try_variant_get(__record, '{path}', 'variant')"
    text, number = f"try_variant_get({value}, '$', 'string')", f"try_variant_get({value}, '$', 'double')"
    return F.expr(f"""
        CASE substring_index(schema_of_variant({value}), '(', 1)
          WHEN 'BIGINT' THEN try_variant_get({value}, '$', 'bigint')
          WHEN 'STRING' THEN CASE WHEN {text} RLIKE '^[0-9]+$' THEN try_cast({text} AS BIGINT) END
          WHEN 'DECIMAL' THEN CASE WHEN {text} RLIKE '^-?[0-9]+([.]0*)?$' THEN try_cast(substring_index({text}, '.', 1) AS BIGINT) END
          WHEN 'DOUBLE' THEN CASE WHEN {number} = rint({number}) AND {number} < 9223372036854775808D THEN try_cast({number} AS BIGINT) END
        END""")


def _held(rows: DataFrame, table: str, places: dict[str, Column]) -> DataFrame:
    """Counts of the rows that hold each id, per place.

    An outer ``inline`` keeps one parse of a row's text: Spark would evaluate the list of a plain one in a filter first.
    """
    found = F.array(*[F.struct(user_id.alias("user_id"), F.lit(place).alias("place")) for place, user_id in places.items()])
    ids = rows.select(F.inline_outer(found)).where("user_id IS NOT NULL")
    return ids.groupBy("user_id", F.lit(table).alias("table_name"), "place").agg(F.count(F.lit(1)).alias("held_rows"))


def in_events(events: DataFrame, table: str) -> DataFrame:
    """Users in landed events. The assignee is JSON text, and only events that have one are parsed."""
    direct = {place: F.col(f"{path}.id") for place, path in EVENT_PLACES if path != ASSIGNEE}
    assigned = parse_records(events.select(F.col(ASSIGNEE).alias("text")).where("text IS NOT NULL"), "text")
    return _held(events, table, direct).unionByName(_held(assigned, table, {"issue.assignee": json_user_id("$.id")}))


def in_pairs(pairs: DataFrame, table: str) -> DataFrame:
    """Users named by keys such as ``user:7``, in any case and with white space around."""
    digits = F.regexp_extract(normalized_name("key"), USER_KEY, 1)
    return _held(pairs, table, {"key": digits.try_cast("bigint")})


def unreadable(texts: DataFrame, table: str, *reference: str) -> DataFrame:
    """Texts that are not exactly one JSON object, with what finds their row again."""
    parsed = parse_records(texts, "text").select(*reference, "text", F.col("__single").alias("readable"))
    return parsed.where(~F.col("readable")).select(
        F.lit(table).alias("table_name"), F.to_json(F.struct(*reference)).alias("reference"), "text"
    )


def personal_data_index(spark: SparkSession, data_dir: str, inspect_dir: str | None = None) -> DataFrame:
    """How many rows of each table hold each user, by place; text that cannot be read is written to ``inspect_dir``."""
    inspect_dir = inspect_dir or os.path.join(new_run_dir(spark, "personal_data_index"), "unreadable")
    tables = {name: read_table(spark, data_dir, name) for name in (
        FEED, ISSUE_UPDATES, EVENT_LINES, STORED_USERS, USER_DOCUMENTS, KV_STORE, KV_WRITES
    )}
    texts = [
        unreadable(tables[EVENT_LINES].withColumnRenamed("raw", "text"), EVENT_LINES, "file_name", "line_no"),
        unreadable(tables[USER_DOCUMENTS].withColumnRenamed("doc", "text"), USER_DOCUMENTS, "doc_seq"),
        *[unreadable(tables[t].select("event_id", F.col(ASSIGNEE).alias("text")).where("text IS NOT NULL"), t, "event_id")
          for t in (FEED, ISSUE_UPDATES)],
    ]
    reduce(DataFrame.unionByName, texts).write.mode("overwrite").parquet(inspect_dir)
    parts = [
        in_events(tables[FEED], FEED),
        in_events(tables[ISSUE_UPDATES], ISSUE_UPDATES),
        _held(parse_records(tables[EVENT_LINES]), EVENT_LINES, {p: json_user_id(f"$.{path}.id") for p, path in EVENT_PLACES}),
        _held(tables[STORED_USERS], STORED_USERS, {"user_id": F.col("user_id")}),
        _held(parse_records(tables[USER_DOCUMENTS], "doc"), USER_DOCUMENTS, {"user_id": json_user_id("$.user_id")}),
        in_pairs(tables[KV_STORE], KV_STORE),
        in_pairs(tables[KV_WRITES], KV_WRITES),
    ]
    return reduce(DataFrame.unionByName, parts)
