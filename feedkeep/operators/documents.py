"""The Users document collection's rules, as DataFrame operations on JSON text.

A document is accepted when it is one JSON object without repeated field
names, holds ``user_id`` and ``login`` (an explicit null counts as present),
``user_id`` is a JSON integer within 32 bits, ``login`` is a string, and
``gravatar_id``, ``url`` and ``avatar_url`` are strings or null when present.
Extra fields are allowed; nothing is coerced. A unique index on ``user_id``
keeps the earliest submitted document of each id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeep.model import DOCUMENT_OPTIONAL, DOCUMENT_REQUIRED, INT32_MAX, INT32_MIN
from feedkeep.sources.raw_events import json_kind, parse_records

ROOT = "$"


def _field(name: str) -> Column:
    return F.try_variant_get(F.col("__record"), f"$.{name}", "variant")


def _missing_fields() -> Column:
    """'$' for a document that is not one object, else the required fields that are absent."""
    absent = F.array_compact(F.array(*[F.when(_field(f).isNull(), F.lit(f)) for f in DOCUMENT_REQUIRED]))
    return F.when(~F.col("__single"), F.array(F.lit(ROOT))).otherwise(absent)


def _mistyped_fields() -> Column:
    """Present fields whose JSON type the collection does not allow."""
    uid = _field("user_id")
    uid_ok = (json_kind(uid) == "integer") & F.try_variant_get(uid, "$", "bigint").between(INT32_MIN, INT32_MAX)
    checks = [F.when(_field("user_id").isNotNull() & ~F.coalesce(uid_ok, F.lit(False)), F.lit("user_id"))]
    checks.append(F.when(_field("login").isNotNull() & (json_kind(_field("login")) != "string"), F.lit("login")))
    for f in DOCUMENT_OPTIONAL:
        checks.append(F.when(_field(f).isNotNull() & ~json_kind(_field(f)).isin("string", "null"), F.lit(f)))
    return F.when(F.col("__single"), F.array_compact(F.array(*checks))).otherwise(F.array().cast("array<string>"))


def validate_documents(docs: DataFrame, text_col: str = "doc") -> DataFrame:
    """Add ``missing`` and ``mistyped`` field lists and ``valid`` to each submitted document."""
    parsed = parse_records(docs, text_col=text_col)
    checked = parsed.withColumn("missing", _missing_fields()).withColumn("mistyped", _mistyped_fields())
    valid = (F.size("missing") == 0) & (F.size("mistyped") == 0)
    fields = [
        F.when(valid, F.try_variant_get(F.col("__record"), "$.user_id", "int")).alias("user_id"),
        *[F.when(valid, F.try_variant_get(F.col("__record"), f"$.{f}", "string")).alias(f)
          for f in ("login",) + DOCUMENT_OPTIONAL],
    ]
    return checked.select(*docs.columns, "missing", "mistyped", valid.alias("valid"), *fields)


def unique_index(valid_docs: DataFrame, key: str = "user_id", order: str = "doc_seq") -> DataFrame:
    """Each valid document with ``holder``: the smallest ``order`` among valid documents of its key.

    The holder comes from a grouped ``min`` combined map-side, so one id in
    many documents costs one row per partition before the shuffle.
    """
    holders = valid_docs.groupBy(key).agg(F.min(order).alias("holder"))
    return valid_docs.join(holders, key, "inner")
