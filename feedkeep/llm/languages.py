"""Tell the language of a text by its words, and by ever shorter pieces of the words it does not know.

A known word counts with the logarithm of its frequency in each language. A word
that was never learnt is looked up by its runs of four characters, if none of
them is known by those of three, and so on down to single characters. The language
with the largest sum wins.

Frequencies come from texts of a stated language. Of each language about
``TEXTS`` are taken, chosen by a hash of their id, so that a rare language is learnt as well
as a common one and the cost does not grow with the corpus. ``LANGUAGES`` bounds the number of
languages, so that their list can go to every task; the rarest are left out. Spark counts; only
the features that are most frequent in any language go to the tasks. Runs of over 64
letters are no words to learn.

Words are runs of letters and their marks, lower-cased, whatever the script.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.llm.frames import map_texts
from feedkeep.llm.portions import portions
from feedkeep.llm.text import Hasher, text_bytes, word_ranges
from feedkeep.sources.tables import read_table
from feedkeep.workspace import cut_lineage

UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2
TEXTS = 2000
LANGUAGES = 1000
WORDS = 100_000
PIECES = 50_000
LONGEST_PIECE = 4
LONGEST_WORD = 64
NO_WORD = r"[^\p{L}\p{M}]+"
UNSEEN = 0.1

_WITHIN = np.ones(256, bool)
_WITHIN[32] = False
_GUESS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


class Words(NamedTuple):
    """The different words of a portion of text, and where each occurrence belongs."""

    hashes: np.ndarray
    which: np.ndarray
    text: np.ndarray
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hasher: Hasher


class Model(NamedTuple):
    """Log frequencies of features per language: one table for words (size 0) and one for each length of pieces."""

    languages: list[str]
    features: dict[int, np.ndarray]
    logs: dict[int, np.ndarray]


def held_out(column: str = "doc_id") -> F.Column:
    """Documents that are never learnt from. It depends on the id alone."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def _words(texts: pa.Array):
    """The words of all texts, a portion at a time."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), NO_WORD, " ")
    for data, offsets, first in portions(letters, _WITHIN):
        starts, ends, before = word_ranges(data, offsets)
        hasher = Hasher(data)
        hashes, at, which = np.unique(hasher.ranges(starts, ends), return_index=True, return_inverse=True)
        text = first + np.repeat(np.arange(len(before) - 1), np.diff(before))
        yield Words(hashes, which, text, data, starts[at], ends[at], hasher)


def _pieces(words: Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``size`` characters of the chosen words, and the position in ``chosen`` of each."""
    begins = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    first, last = np.searchsorted(begins, words.begin[chosen]), np.searchsorted(begins, words.end[chosen])
    count = np.maximum(last - first - size + 1, 0)
    owner = np.repeat(np.arange(len(chosen)), count)
    at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return words.hasher.ranges(begins[at], begins[at + size]), owner


def count_features(texts: DataFrame) -> DataFrame:
    """``(lang, size, feature, times)``: how often each language has each word (size 0) and each run of characters.

    The runs are counted from the different words of a language, not from its texts.
    """
    words = texts.select("lang", F.explode(F.split(F.lower("text"), NO_WORD)).alias("feature"))
    words = words.where(F.char_length("feature").between(1, LONGEST_WORD)).groupBy("lang", "feature").agg(F.count("*").alias("times"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_PIECE), F.char_length("feature")))
    sized = words.select("lang", "feature", "times", F.explode(sizes).alias("size"))
    begins = F.explode(F.sequence(F.lit(1), F.char_length("feature") - F.col("size") + 1))
    runs = sized.select("lang", "feature", "times", "size", begins.alias("begin"))
    runs = runs.select("lang", "size", F.substring("feature", F.col("begin"), F.col("size")).alias("feature"), "times")
    runs = runs.groupBy("lang", "size", "feature").agg(F.sum("times").alias("times"))
    return words.select("lang", F.lit(0).alias("size"), "feature", "times").unionByName(runs)


def learn(docs: DataFrame, texts: int = TEXTS, words: int = WORDS, pieces: int = PIECES) -> Model:
    """Learn from the columns text and lang; doc_id only picks the texts. Rows without any of the three are not used."""
    stated = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    shares = stated.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").limit(LANGUAGES)
    shares = F.broadcast(shares.select("lang", (F.lit(texts) / F.col("texts")).alias("share")))
    place = F.pmod(F.xxhash64("doc_id", F.lit("lang")), F.lit(1 << 30)) / (1 << 30)
    chosen = stated.join(shares, "lang").where(place < F.col("share")).select("lang", "text")
    counts = cut_lineage(count_features(chosen))
    rates = counts.join(counts.groupBy("lang", "size").agg(F.sum("times").alias("total")), ["lang", "size"])
    features = rates.groupBy("size", "feature").agg(
        F.sum(F.col("times") / F.col("total")).alias("weight"), F.collect_list(F.struct("lang", "times", "total")).alias("languages")
    )
    order = Window.partitionBy("size").orderBy(F.desc("weight"), "feature")
    kept = features.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.when(F.col("size") == 0, words).otherwise(pieces))
    table = kept.select("size", "feature", F.inline("languages")).toPandas()
    names = sorted(table.lang.unique())
    known, logs = {}, {}
    for size, rows in table.groupby("size"):
        data, offsets = text_bytes(pa.array(rows.feature, pa.string()))
        known[size], at = np.unique(Hasher(data).ranges(offsets[:-1], offsets[1:]), return_inverse=True)
        language = np.searchsorted(names, rows.lang)
        times = np.full((len(known[size]), len(names)), UNSEEN)
        times[at, language] += rows.times
        total = np.zeros(len(names))
        total[language] = rows.total
        logs[size] = np.log(times / (total + UNSEEN * len(known[size])))
    return Model(names, known, logs)


def _look_up(model: Model, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are features of the model, and their places."""
    known = model.features.get(size, np.zeros(0, np.uint64))
    if not len(known):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return known[at] == hashes, at


def _evidence(model: Model, words: Words) -> np.ndarray:
    """For each different word, what it says for each language."""
    out = np.zeros((len(words.hashes), len(model.languages)))
    known, at = _look_up(model, 0, words.hashes)
    out[known] = model.logs[0][at[known]] if known.any() else 0
    left = np.flatnonzero(~known)
    for size in range(LONGEST_PIECE, 0, -1):
        if not len(left):
            break
        hashes, owner = _pieces(words, left, size)
        hit, at = _look_up(model, size, hashes)
        if hit.any():
            times = np.bincount(owner[hit], minlength=len(left))
            for language, logs in enumerate(model.logs[size].T):
                sums = np.bincount(owner[hit], weights=logs[at[hit]], minlength=len(left))
                out[left, language] += np.where(times > 0, sums / np.maximum(times, 1), 0)
            left = left[times == 0]
    return out


def guesser(model: Model):
    """A function from texts to their languages and how sure each answer is."""

    def guess(texts: pa.Array) -> list[pa.Array]:
        sums = np.zeros((len(texts), len(model.languages)))
        for words in _words(texts):
            evidence = _evidence(model, words)
            for language in range(len(model.languages)):
                sums[:, language] += np.bincount(words.text, weights=evidence[words.which, language], minlength=len(texts))
        lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
        if not model.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        chances = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = sums.argmax(axis=1)
        names = np.where(lettered, np.array(model.languages, object)[best], UNKNOWN)
        return [pa.array(names, pa.string()), pa.array(np.where(lettered, chances.max(axis=1) / chances.sum(axis=1), 0.0))]

    return guess


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the columns lang_pred and score; columns of these names are replaced.

    The score is the chance of the language if all words were independent. A text
    that is null or has no letter is ``und`` with a score of 0, and so is every text if nothing was learnt.
    """
    return map_texts(docs, _GUESS, guesser(model))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")
