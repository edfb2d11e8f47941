"""Quality rules learnt as a decision list and applied as one Spark conditional expression.

Rules come from labelled statistics by sequential covering. Each rule is a
conjunction of thresholds on a document's ratios: it is grown one condition at
a time on one part of the labelled rows while that separates bad texts from
good ones, pruned on the other part, and kept only if what it covers is nearly
all bad. The rows it covers are then set aside and the next rule is learnt
from the rest. A reader sees plain sentences such as
``symbols_per_word > 0.31 and echo_share <= 0.02``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.llm.labelled import training_rows
from feedkeep.llm.statistics import RATIOS, with_ratios, with_statistics
from feedkeep.sources.tables import read_table

TRAINING_ROWS = 20_000
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
CUTS = 64


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.ratio].to_numpy(float)
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _grow(rows: pd.DataFrame, most_conditions: int) -> Rule:
    """Add the condition of the largest information gain until no good text is covered."""
    rule: list[Condition] = []
    while len(rule) < most_conditions and (bad := int((rows.quality == 0).sum())) < len(rows):
        start, best, gain = np.log2(max(bad, 1e-9) / len(rows)), None, 0.0
        is_bad = (rows.quality == 0).to_numpy()
        for ratio in RATIOS:
            values = rows[ratio].to_numpy(float)
            order = np.argsort(values, kind="stable")
            ordered, bad_below = values[order], np.cumsum(is_bad[order])
            for cut in np.unique(np.linspace(0, len(rows) - 2, CUTS).astype(int)) if len(rows) > 1 else ():
                at = int(np.searchsorted(ordered, ordered[cut], side="right"))
                if at == len(rows):
                    continue
                threshold = float((ordered[at - 1] + ordered[at]) / 2)
                below = int(bad_below[at - 1])
                for above, hits, total in ((False, below, at), (True, bad - below, len(rows) - at)):
                    if hits and (g := hits * (np.log2(hits / total) - start)) > gain:
                        best, gain = Condition(ratio, above, threshold), g
        if best is None:
            break
        rule.append(best)
        rows = rows[best.holds(rows)]
    return tuple(rule)


def _worth(rule: Rule, rows: pd.DataFrame) -> float:
    hit = rows.quality[covered(rule, rows)]
    return float(((hit == 0).sum() - (hit == 1).sum()) / max(len(hit), 1))


def learn(rows: pd.DataFrame, precision: float = 0.97, least_covered: int = 3, most_rules: int = 24, most_conditions: int = 5) -> list[Rule]:
    """An ordered list of rules that mark bad texts; empty where the rows hold no bad or no good text."""
    rows = rows[rows.quality.notna()].sort_values("doc_id").reset_index(drop=True)
    rules: list[Rule] = []
    while len(rules) < most_rules and rows.quality.nunique() == 2:
        pruning = np.arange(len(rows)) % 3 == 2
        rule = _grow(rows[~pruning], most_conditions)
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _worth(r, rows[pruning]), default=())
        hit = covered(rule, rows)
        if not rule or hit.sum() < least_covered or (rows.quality[hit] == 0).mean() < precision:
            break
        rules.append(rule)
        rows = rows[~hit].reset_index(drop=True)
    return rules


def verdict(rules: list[Rule]) -> F.Column:
    """False for a text that a rule marks as bad, true for one that none does; rules are tried in order."""
    branches = [f"WHEN {' AND '.join(map(str, rule))} THEN false" for rule in rules]
    return F.expr(f"CASE {' '.join(branches)} ELSE true END") if branches else F.lit(True)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form counts of every document, whether it fails the fixed base rules, and whether it is kept.

    The base rules refuse texts of fewer than ``LEAST_WORDS`` words and texts of
    which more than ``MOST_REPEATED_PERCENT`` percent lie in repeated passages;
    the learnt rules judge the others. A null text has no words.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn(training_rows(docs, read_table(spark, data_dir, "labels"), TRAINING_ROWS))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = with_ratios(with_statistics(docs)).withColumn("base_failed", failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & verdict(rules)).alias("kept"),
    )
