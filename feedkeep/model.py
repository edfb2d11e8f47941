"""Table and document contracts: one declaration per entity drives its schema,
its checks and the load order.

The relational tables are Users and Repositories (live) and Issues, Comments
and Payloads; the Users document collection has its own, different rules.
Keys are 64-bit in the tables and 32-bit in the collection; a login longer
than 255 characters fits a document but not a row. Both contracts are kept
as they are, and rows are never cut or narrowed to fit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A relational table: columns, key, NOT NULL columns, text limits, foreign keys."""

    name: str
    schema: T.StructType
    key: str
    not_null: tuple[str, ...] = ()
    char_limits: dict[str, int] = field(default_factory=dict)
    byte_limits: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that may not be NULL: the key and the NOT NULL columns."""
        return (self.key,) + tuple(c for c in self.not_null if c != self.key)

    def sql_type(self, column: str) -> str:
        """The declared type: ``VARCHAR(n)`` or ``TEXT`` for text, else the name of the column's type."""
        if column in self.char_limits:
            return f"VARCHAR({self.char_limits[column]})"
        return "TEXT" if column in self.byte_limits else self.schema[column].dataType.simpleString().upper()

    def parent(self, column: str) -> str | None:
        """The table that a foreign key column refers to."""
        return next((fk.parent for fk in self.foreign_keys if fk.column == column), None)

    def ddl(self, with_limits: bool = False) -> str:
        """Columns for Spark's catalog.

        With limits, text columns are ``VARCHAR(n)``: Spark then refuses longer text, and
        cuts spaces at its end to the limit as databases do. It knows no TEXT.
        """
        if not with_limits:
            return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        return ", ".join(f"`{c}` {self.sql_type(c).replace('TEXT', 'STRING')}" for c in self.columns)

    def jdbc_schema(self) -> T.StructType:
        """The schema from which Spark creates the table in a database, NOT NULL columns included."""
        return T.StructType([T.StructField(f.name, f.dataType, f.name not in self.required) for f in self.schema.fields])

    def jdbc_column_types(self) -> str:
        """What the JDBC option ``createTableColumnTypes`` takes; a database's own text type serves for TEXT."""
        return ", ".join(f"{c} {self.sql_type(c)}" for c in self.columns if c not in self.byte_limits)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()

# Text limits of the relational tables: VARCHAR(n) counts characters, TEXT counts bytes.
VARCHAR_255 = 255
STATE_LIMIT = 20
ACTION_LIMIT = 50
TEXT_BYTES = 65_535

USERS = TableSpec(
    name="users",
    schema=_schema(("user_id", L), ("login", S), ("gravatar_id", S), ("url", S), ("avatar_url", S)),
    key="user_id",
    not_null=("login",),
    char_limits={"login": VARCHAR_255, "gravatar_id": VARCHAR_255, "url": VARCHAR_255, "avatar_url": VARCHAR_255},
)

REPOSITORIES = TableSpec(
    name="repositories",
    schema=_schema(("repo_id", L), ("name", S), ("url", S)),
    key="repo_id",
    not_null=("name", "url"),
    char_limits={"name": VARCHAR_255, "url": VARCHAR_255},
)

ISSUES = TableSpec(
    name="issues",
    schema=_schema(
        ("issue_id", L), ("issue_number", I), ("title", S), ("body", S), ("state", S), ("locked", B),
        ("html_url", S), ("comments_count", I), ("created_at", TS), ("updated_at", TS), ("closed_at", TS),
        ("user_id", L), ("repo_id", L),
    ),
    key="issue_id",
    char_limits={"title": VARCHAR_255, "html_url": VARCHAR_255, "state": STATE_LIMIT},
    byte_limits={"body": TEXT_BYTES},
    foreign_keys=(ForeignKey("user_id", "users", "user_id"), ForeignKey("repo_id", "repositories", "repo_id")),
)

COMMENTS = TableSpec(
    name="comments",
    schema=_schema(
        ("comment_id", L), ("issue_id", L), ("user_id", L), ("body", S), ("created_at", TS), ("updated_at", TS),
    ),
    key="comment_id",
    byte_limits={"body": TEXT_BYTES},
    foreign_keys=(ForeignKey("issue_id", "issues", "issue_id"), ForeignKey("user_id", "users", "user_id")),
)

PAYLOADS = TableSpec(
    name="payloads",
    schema=_schema(("payload_id", L), ("action", S), ("issue_id", L), ("comment_id", L)),
    key="payload_id",
    char_limits={"action": ACTION_LIMIT},
    foreign_keys=(ForeignKey("issue_id", "issues", "issue_id"), ForeignKey("comment_id", "comments", "comment_id")),
)

# Foreign-key order: parents before children.
LOAD_ORDER = (USERS, REPOSITORIES, ISSUES, COMMENTS, PAYLOADS)
TABLES = {t.name: t for t in LOAD_ORDER}

# The Users document collection: an object holding user_id and login; user_id a
# 32-bit integer, login a string, the other three string or null.
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
DOCUMENT_REQUIRED = ("user_id", "login")
DOCUMENT_OPTIONAL = ("gravatar_id", "url", "avatar_url")
DOCUMENT_FIELDS = DOCUMENT_REQUIRED + DOCUMENT_OPTIONAL

KV_SCHEMA = _schema(("key", S), ("value", S))

# Rule labels used in violation arrays and reject reports.
RULE_NOT_NULL = "not_null"
RULE_LENGTH = "length"
RULE_FOREIGN_KEY = "foreign_key"
RULE_UNIQUE = "unique"
RULE_ID_RANGE = "id_range"
