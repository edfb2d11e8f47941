"""Counts that describe a document's form: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.llm.frames import map_texts
from feedkeep.llm.text import Hasher, segment_sums, text_bytes, windows, word_ranges

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_exclaims", "n_digits", "n_echo_words", "n_distinct_words", "n_stops",
)
SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _table("#*$%&|<>")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _table("0123456789")


def _first_seen(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are the first of their kind in their text, and how often the text holds each."""
    order = np.lexsort((values, text))
    v, t = values[order], text[order]
    new = np.ones(len(v), bool)
    new[1:] = (v[1:] != v[:-1]) | (t[1:] != t[:-1])
    kind = np.cumsum(new) - 1
    first, times = np.zeros(len(v), bool), np.zeros(len(v), np.int64)
    first[order] = new
    times[order] = np.bincount(kind, minlength=1)[kind] if len(v) else 0
    return first, times


def count_texts(texts: pa.Array) -> list[pa.Array]:
    """The columns of ``COUNTS`` for each text.

    ``n_repeat_words`` counts the words that lie in a window of five words which
    the text holds at least twice, its first occurrence included; ``n_dup_lines``
    counts lines with a word that equal an earlier line of the text.
    """
    data, offsets = text_bytes(texts)
    starts, ends, before = word_ranges(data, offsets)
    hasher = Hasher(data)
    words = hasher.ranges(starts, ends)
    n_words = np.diff(before)
    word_text = np.repeat(np.arange(len(n_words)), n_words)

    breaks = np.flatnonzero(data == 10)
    line_from = np.union1d(offsets[:-1], breaks + 1)
    line_from = line_from[line_from < len(data)]
    line_to = np.minimum(np.append(line_from[1:], len(data)), len(data))
    line_to = np.where(data[line_to - 1] == 10, line_to - 1, line_to) if len(line_from) else line_to
    worded = np.searchsorted(starts, line_to) > np.searchsorted(starts, line_from)
    line_from, line_to = line_from[worded], line_to[worded]
    line_text = np.searchsorted(offsets, line_from, side="right") - 1
    new_line, _ = _first_seen(hasher.ranges(line_from, line_to), line_text)

    values, ahead = windows(words, before, 5)
    whole = np.repeat(n_words >= 5, np.diff(ahead))
    at = np.arange(len(values)) - np.repeat(ahead[:-1] - before[:-1], np.diff(ahead))
    _, times = _first_seen(values, np.repeat(np.arange(len(n_words)), np.diff(ahead)))
    repeated = at[whole & (times > 1)]
    cover = np.zeros(len(words) + 6, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + 5, -1)
    covered = np.cumsum(cover)[: len(words)] > 0

    echo = np.zeros(len(words), bool)
    echo[1:] = (words[1:] == words[:-1]) & (word_text[1:] == word_text[:-1])
    new_word, _ = _first_seen(words, word_text)
    n = len(n_words)
    columns = {
        "n_words": n_words,
        "word_chars": segment_sums(((data & 0xC0) != 0x80), offsets) - segment_sums(np.isin(data, (9, 10, 11, 12, 13, 32)), offsets),
        "n_symbols": segment_sums(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_text[~new_line], minlength=n),
        "n_repeat_words": segment_sums(covered, before),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_upper": segment_sums(_UPPER[data], offsets),
        "n_exclaims": segment_sums(data == ord("!"), offsets),
        "n_digits": segment_sums(_DIGITS[data], offsets),
        "n_echo_words": segment_sums(echo, before),
        "n_distinct_words": segment_sums(new_word, before),
        "n_stops": segment_sums(data == ord("."), offsets),
    }
    return [pa.array(columns[c].astype(np.int64)) for c in COUNTS]


def with_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """Every row with the counts of its whole text; a null text counts as empty."""
    return map_texts(docs, SCHEMA, count_texts, column)


#: Ratios of the counts on which quality rules and the quality classifier decide, as SQL.
RATIOS = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "exclaims_per_word": "n_exclaims / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "echo_share": "n_echo_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "log_words": "ln(1 + n_words)",
}


def with_ratios(counted: DataFrame) -> DataFrame:
    """The ratios of ``RATIOS`` beside the counts of ``with_statistics``."""
    return counted.withColumns({name: F.expr(sql).cast("double") for name, sql in RATIOS.items()})
