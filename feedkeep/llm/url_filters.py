"""Allow or block pages by rules over their URLs.

A rule is a regular expression together with words that every URL it fits must
contain. Trying thousands of expressions on every URL would be hopeless, so each
rule is filed under the one of its words that is rarest among the URLs at hand.
The words of a URL fetch the rules filed under them, by a join, and only those
expressions are run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeep.llm.frames import without
from feedkeep.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is run on host and path; ``site`` marks rules for a site, which outrank all others."""

    name: str
    action: str
    pattern: str
    site: bool

    @property
    def words(self) -> list[str]:
        return sorted(set(re.findall("[a-z0-9]+", self.name.lower())))


def site_rule(name: str, action: str) -> UrlRule:
    """A rule such as ``example.com/en/``: the host and all its subdomains, for paths that start with the rule's."""
    host, _, path = name.partition("/")
    return UrlRule(name, action, rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", True)


def phrase_rule(name: str, action: str) -> UrlRule:
    """A rule for words that follow each other anywhere in a URL, with one sign between them."""
    body = "[^a-z0-9]".join(re.findall("[a-z0-9]+", name.lower()))
    return UrlRule(name, action, f"(?i)(?:^|[^a-z0-9]){body}(?:[^a-z0-9]|$)", False)


RULES = (
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
    *(phrase_rule(name, "block") for name in (
        "spam-farm", "cheap-pills", "free-casino", "online-casino", "adult-dating", "payday-loans", "replica-watches", "link-farm",
    )),
)

_RESULT = ["host", "path", "rule", "verdict", "phrase"]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased. Path: then up to ``?`` or ``#``."""
    at = F.when(F.col("url").contains("://"), F.regexp_extract("url", r"(?s)^.*?://([^?#]*)", 1)).otherwise(F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return without(pages, _RESULT).withColumns({
        "host": F.translate(F.regexp_extract(at, "(?s)^([^/]*)", 1), upper, lower),
        "path": F.regexp_extract(at, "(?s)^[^/]*(.*)$", 1),
    })


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Every row with host, path, the site rule that decides, the phrase rule that does, and the verdict.

    Of the site rules that fit, the longest wins. Where none fits, a page is
    blocked if a phrase rule fits, else allowed. A null url, or one without
    ``://``, has an empty host and path, which no rule fits.
    """
    spark = pages.sparkSession
    located = with_host_and_path(pages).withColumn("__target", F.concat("host", "path"))
    listed = [(i, r.name, r.action, r.pattern, r.site, w) for i, r in enumerate(rules) for w in r.words]
    known = spark.createDataFrame(listed, "id int, name string, action string, pattern string, site boolean, word string")

    targets = located.select(F.col("__target").alias("target")).where("target <> ''").distinct()
    worded = targets.select("target", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("target"), F.lit("[a-z0-9]+"), F.lit(0)))).alias("word"))
    counts = worded.join(known.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("urls"))
    rarest = Window.partitionBy("id").orderBy(F.coalesce("urls", F.lit(0)), "word")
    index = known.join(counts, "word", "left").withColumn("place", F.row_number().over(rarest)).where("place = 1").drop("place", "urls", "id")

    fitting = worded.join(index, "word").where(F.regexp_like("target", F.col("pattern")))
    best = fitting.groupBy("target").agg(
        F.max_by(F.struct("name", "action", "site"), F.struct("site", F.length("name"), "name")).alias("best")
    )
    decided = best.select(
        F.col("target").alias("__judged"),
        F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
        F.col("best.action").alias("verdict"),
        F.when(~F.col("best.site"), F.col("best.name")).alias("phrase"),
    )
    joined = located.join(decided, F.col("__target") == F.col("__judged"), "left").drop("__target", "__judged")
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", *_RESULT)
