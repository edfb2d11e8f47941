"""Quality scores learnt from trusted good documents and unlabelled web text.

Labels of bad documents are scarce and cover only the kinds of junk somebody
looked at, so the classifier does without them. It minimises the non-negative
unbiased risk of positive-unlabelled learning: the loss of the unlabelled
texts taken as bad, less the part that good texts among them must contribute
by the class prior. That difference estimates the loss on truly bad texts; a
step that would take it below zero is shortened, which is what keeps the fit
from memorising.

The unlabelled side is every document outside the held-out fold. Its texts are
counted once; each step then sums the risk, its slope and its curvature over the
counts in Spark. Only the trusted documents, of a bounded number, are held by the
driver. The class prior is estimated from both sides: no threshold can let
through a smaller share of the unlabelled texts than the prior's part of the
share it lets through of the good ones, and the best threshold comes close.

The model is a logistic function of about a dozen ratios of a text's counts,
each also as its excess over a few knots, so that both too little and too much
can count against a text. Scoring is one Spark expression over those counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.llm.frames import folded, unfolded
from feedkeep.llm.labelled import fold
from feedkeep.llm.statistics import RATIOS, with_ratios, with_statistics
from feedkeep.sources.tables import read_table
from feedkeep.workspace import cut_lineage

TRUSTED_ROWS = 20_000
KEEP_FROM = 0.3
KNOTS = (0.02, 0.25, 0.75, 0.98)
DEFAULT_PRIOR = 0.8
DECAY = 1e-3
STEPS = 20


@dataclass(frozen=True)
class QualityModel:
    """Weights of ``(ratio, knot)`` terms: a ratio less its centre, or its excess over a knot, by its scale."""

    bias: float
    terms: tuple[tuple[str, float, float, bool, float], ...]

    def score(self) -> F.Column:
        total = F.lit(self.bias)
        for ratio, knot, scale, excess, weight in self.terms:
            value = (F.col(ratio) - F.lit(knot)) / F.lit(scale)
            value = F.greatest(value, F.lit(0.0)) if excess else value
            total = total + F.lit(weight) * F.least(F.greatest(value, F.lit(-8.0)), F.lit(8.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def find_terms(web: DataFrame) -> list[tuple[str, float, float, bool]]:
    """Centre, scale and knots of each ratio over all rows of ``web``."""
    found = web.agg(*[
        F.struct(F.avg(r).alias("centre"), F.stddev_pop(r).alias("scale"), F.percentile_approx(r, list(KNOTS), 10_000).alias("knots")).alias(r)
        for r in RATIOS
    ]).first()
    terms = []
    for ratio in RATIOS:
        of = found[ratio]
        terms.append((ratio, of.centre, of.scale or 1.0, False))
        terms += [(ratio, knot, of.scale or 1.0, True) for knot in sorted(set(of.knots))]
    return terms


def _design(values: pd.DataFrame, terms: list[tuple[str, float, float, bool]]) -> np.ndarray:
    columns = []
    for ratio, knot, scale, excess in terms:
        value = (values[ratio].to_numpy(float) - knot) / scale
        columns.append(np.clip(np.maximum(value, 0) if excess else value, -8, 8))
    return np.column_stack([np.ones(len(values)), *columns])


def total(rows: DataFrame, measure: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray | float:
    """The sum of ``measure`` over batches of ``rows``: one array per task, then one for each of at most 16 groups of tasks."""
    def packed(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        result = sum(arrays)
        if isinstance(result, np.ndarray):
            yield pa.RecordBatch.from_pydict({"sums": [result.astype("<f8").tobytes()]})

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(measure(batch.to_pandas()) for batch in batches if batch.num_rows)

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(np.frombuffer(value.as_py(), "<f8") for batch in batches for value in batch["sums"])

    sums = rows.mapInArrow(of_rows, "sums binary").repartition(16).mapInArrow(of_sums, "sums binary").collect()
    return sum(np.frombuffer(row.sums, "<f8") for row in sums)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass(frozen=True)
class Risk:
    """The risk at some weights, the part of it due to bad texts, and its slope and curvature."""

    value: float
    bad: float
    slope: np.ndarray
    curvature: np.ndarray


def risk(web: DataFrame, trusted: np.ndarray, terms: list, weights: np.ndarray, prior: float) -> Risk:
    """The unbiased risk over all rows of ``web`` and the design matrix of trusted texts.

    With the logistic loss, what good texts lose when taken as good and what they lose
    when taken as bad differ by the score itself, so the risk is convex.
    """
    def measure(values: pd.DataFrame) -> np.ndarray:
        x = _design(values, terms)
        z = x @ weights
        p = _sigmoid(z)
        return np.concatenate(([len(z), np.logaddexp(0, z).sum()], x.T @ p, ((x.T * (p * (1 - p))) @ x).ravel()))

    sums = total(web, measure)
    size, n = len(weights), sums[0]
    z = trusted @ weights
    shrink = DECAY * np.concatenate(([0.0], weights[1:]))
    bad = sums[1] / n - prior * np.logaddexp(0, z).mean()
    return Risk(
        bad + prior * np.logaddexp(0, -z).mean() + shrink @ weights / 2, bad,
        sums[2 : 2 + size] / n - prior * trusted.mean(axis=0) + shrink, sums[2 + size :].reshape(size, size) / n + DECAY * np.eye(size),
    )


def minimise(web: DataFrame, trusted: np.ndarray, terms: list, prior: float, weights: np.ndarray) -> np.ndarray:
    """Weights of the least risk, by Newton steps that are halved where they would raise it or take the bad part below zero."""
    at, length = risk(web, trusted, terms, weights, prior), 1.0
    for _ in range(STEPS):
        there = weights - length * np.linalg.solve(at.curvature, at.slope)
        new = risk(web, trusted, terms, there, prior)
        if new.value > at.value or new.bad < 0:
            length /= 2
            continue
        gain, weights, at, length = at.value - new.value, there, new, min(1.0, 2 * length)
        if gain < 1e-5:
            break
    return weights


def estimate_prior(web: DataFrame, trusted: np.ndarray, terms: list, weights: np.ndarray) -> float:
    """The share of good texts in ``web``: the least ratio of what a threshold lets through of both sides.

    The threshold is chosen with a margin for chance, which is wide where few trusted texts pass.
    With less than about a thousand trusted texts the estimate tends to be low, by up to a tenth.
    """
    scores = np.sort(trusted @ weights)
    edges = np.unique(np.quantile(scores, np.linspace(0, 0.99, 100)))

    def measure(values: pd.DataFrame) -> np.ndarray:
        z = np.sort(_design(values, terms) @ weights)
        return np.append(len(z) - np.searchsorted(z, edges), len(z)).astype(float)

    *above, n = total(web, measure)
    good = 1 - np.searchsorted(scores, edges) / len(scores)
    ratio = np.array(above) / n / good
    margin = (np.sqrt(np.log(40) / 2 / n) + np.sqrt(np.log(40) / 2 / len(scores))) / good
    return float(np.clip(ratio[np.argmin(ratio + margin)], 0.01, 0.99))


def fit(web: DataFrame, trusted: pd.DataFrame, prior: float | None = None) -> QualityModel:
    """Fit on the ratios of all unlabelled texts and of trusted ones.

    ``prior`` is the share of good texts among the unlabelled ones, estimated
    where it is not given. Without trusted or without unlabelled texts there is
    nothing to learn, and every text scores the prior, or ``DEFAULT_PRIOR``.
    """
    if trusted.empty or web.isEmpty():
        prior = prior or DEFAULT_PRIOR
        return QualityModel(float(np.log(prior / (1 - prior))), ())
    terms = find_terms(web)
    good = _design(trusted, terms)
    start = np.zeros(good.shape[1])
    if prior is None:
        # Texts that a model was fitted on score too well to measure it, so every other one is kept for that.
        fitted, kept = (good[::2], good[1::2]) if len(good) > 1 else (good, good)
        prior = estimate_prior(web, kept, terms, minimise(web, fitted, terms, 0.5, start))
    weights = minimise(web, good, terms, prior, start)
    return QualityModel(float(weights[0]), tuple((*t, float(x)) for t, x in zip(terms, weights[1:], strict=True)))


def ratios_of(docs: DataFrame) -> DataFrame:
    """The id and the ratios of every document, kept in the shared folder; null and empty texts are texts of no words."""
    counted = with_ratios(with_statistics(docs.select("doc_id", "text")))
    return cut_lineage(counted.select("doc_id", *RATIOS))


def train(measured: DataFrame, labels: DataFrame, rows: int = TRUSTED_ROWS) -> QualityModel:
    """A model from all documents outside the held-out fold and at most ``rows`` of those labelled good.

    The trusted documents with the smallest hashes of their ids are taken, so reruns take the same ones.
    """
    trainable = (fold() != 0) & F.col("doc_id").isNotNull()
    good = labels.where(trainable & (F.col("quality") == 1)).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    trusted = measured.join(F.broadcast(good), "doc_id", "left_semi").orderBy("doc_id").limit(rows)
    return fit(measured.where(trainable).select(*RATIOS), trusted.select(*RATIOS).toPandas())


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, whether it was held out of training, and the verdict at ``KEEP_FROM``."""
    measured = ratios_of(read_table(spark, data_dir, "documents"))
    scored = measured.withColumn("score", train(measured, read_table(spark, data_dir, "labels")).score())
    return scored.select(
        "doc_id",
        F.coalesce(fold() == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast(T.IntegerType()).alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents the classifier does not reject, with their own columns."""
    model = train(ratios_of(docs), labels)
    counted = with_ratios(with_statistics(folded(docs)))
    return unfolded(counted.where(model.score() >= KEEP_FROM), docs.columns)
