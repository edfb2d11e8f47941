"""Find passwords, keys and tokens in whole texts, with Spark's own functions only.

Each kind of secret is a regular expression. Running them all over every text is
what makes such scans slow, so a trigram index comes first. From each expression
follows a Boolean query: which runs of three characters must be in a text for
the expression to match at all. The index holds, for each document, the postings
of the trigrams that any query names. It is kept with the documents, so postings
are intersected in place and the text of a candidate needs no join to be fetched.
Only candidates are verified with the expression. An expression that no trigram
is certain for, such as a long run of hexadecimal digits, scans every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.llm.frames import without
from feedkeep.sources.tables import read_table

BREAK = "\0"
MOST_SPELLINGS = 64
MOST_LETTERS = 5


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` count if ``group`` of them has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _spellings(items) -> set[str]:
    """Every way the certain characters of an expression can be spelled, with a break where others may stand."""
    out = {""}
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "IN":
            letters = {chr(v).lower() if str(k) == "LITERAL" else BREAK for k, v in value}
            options = letters if len(letters) <= MOST_LETTERS and BREAK not in letters else {BREAK}
        elif name == "BRANCH":
            options = set().union(*map(_spellings, value[1]))
        elif name == "SUBPATTERN":
            options = _spellings(value[3])
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, body = value
            once = _spellings(body)
            options = {""} | once if (least, most) == (0, 1) else {s + BREAK for s in once} if least else {BREAK}
        elif name == "AT":
            options = {""}
        else:
            options = {BREAK}
        out = {a + b for a in out for b in options} if len(out) * len(options) <= MOST_SPELLINGS else {a + BREAK for a in out}
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of which a text must hold at least one set whole; empty if the pattern calls for none."""
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2) if BREAK not in s[i : i + 3]) for s in _spellings(syntax.parse(pattern))}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def _quoted(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(rule: SecretRule, order: int) -> str:
    """SQL for the spans of a rule's matches: lengths of matches and of the text between them, added up."""
    pattern = _quoted(rule.pattern)
    found = f"regexp_extract_all(__text, {pattern}, 0)"
    value = found if not rule.group else f"regexp_extract_all(__text, {pattern}, {rule.group})"
    start = "done.at + length(x.`0`)"
    end = f"{start} + length(x.`1`)"
    span = f"named_struct('start', {start}, 'rule', {order}, 'end', {end})"
    return f"""aggregate(
        arrays_zip(split(__text, {pattern}, -1), {found}, {value}),
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, rule: int, end: int>>)),
        (done, x) -> IF(x.`1` IS NULL, done, named_struct('at', {end},
            'spans', IF(length(x.`2`) >= {rule.least}, concat(done.spans, array({span})), done.spans))),
        done -> done.spans)"""


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Every row with ``secrets``: kind, start and end of each match, in code points, in order of their start.

    Matches of one kind do not overlap; those of different kinds may. A null text has none.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({t for q in queries for s in q for t in s})
    indexed = without(docs, ["secrets", "__text", "__postings"]).withColumn("__text", F.coalesce("text", F.lit("")))
    lowered = indexed.withColumn("__lower", F.lower("__text"))
    postings = F.array_compact(F.array(*[F.when(F.contains(F.col("__lower"), F.lit(t)), F.lit(t)) for t in trigrams]).cast("array<string>"))
    indexed = lowered.withColumn("__postings", postings)
    spans = []
    for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        may = " OR ".join("(" + " AND ".join(f"array_contains(__postings, {_quoted(t)})" for t in sorted(s)) + ")" for s in query)
        found = _spans(rule, order)
        may = may or f"__text RLIKE {_quoted(rule.pattern)}"
        spans.append(f"IF({may}, {found}, CAST(array() AS array<struct<start: int, rule: int, end: int>>))")
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    every = F.array_sort(F.expr(f"concat({', '.join(spans)})"))
    named = F.transform(every, lambda x: F.struct(F.get(kinds, x["rule"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return indexed.withColumn("secrets", named).drop("__text", "__lower", "__postings")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = [r.kind for r in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
