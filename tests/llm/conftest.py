"""Small corpora that the tests build, odd rows included."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark, scratch):
    """Write documents (and other tables) to a fresh folder and return its path."""
    count = iter(range(10**6))

    def write(texts, **tables):
        folder = os.path.join(scratch, f"corpus-{next(count)}")
        rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
        for name, (data, schema) in tables.items():
            spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


@pytest.fixture(scope="session")
def odd_texts():
    # Made up for the tests: empty, tiny, repeated, multi-byte and long texts.
    line = "one two three four five six seven eight nine ten eleven twelve"
    return [
        None, "", " \n \n", "a", "a b c", "A B C", line, line, line.upper(), line + " extra", "é🙂 ü\x0bz",
        "\n".join([line, "x y", line, "", "x y"]), "w " * 3000, " ".join(f"u{i}" for i in range(9000)), None, "",
    ]
