"""Events that malformed records still hold: several objects in one record, text after an object, ids sent as strings."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedkeep.sources.raw_events import EVENT_WIRE_SCHEMA, WHITESPACE

OBJECTS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("object_no", T.IntegerType()), T.StructField("raw", T.StringType()),
])


class _Number(str):
    """A number as it was written."""


class _Fields(list):
    """An object's fields in order, repeated names included."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_Fields, parse_int=_Number, parse_float=_Number, parse_constant=_refuse)


def _text(value, expected: T.DataType | None) -> str:
    """``value`` as JSON, with digits in quotes turned to a number where an integer is expected."""
    if isinstance(value, _Number):
        return value
    if isinstance(value, str):
        if isinstance(expected, (T.LongType, T.IntegerType)) and re.fullmatch("[0-9]+", value):
            digits = value.lstrip("0") or "0"
            if len(digits) < 19 or (len(digits) == 19 and int(digits) < 2**63):
                return digits
        return json.dumps(value)
    if isinstance(value, _Fields):
        known = {f.name: f.dataType for f in expected} if isinstance(expected, T.StructType) else {}
        parts = [f"{json.dumps(k)}:{_text(v, known.get(k))}" for k, v in value]
        return "{" + ",".join(parts) + "}"
    if isinstance(value, list):
        element = expected.elementType if isinstance(expected, T.ArrayType) else None
        return "[" + ",".join(_text(v, element) for v in value) + "]"
    return json.dumps(value)


def objects_in(raw: str | None) -> list[str]:
    """The complete JSON objects that ``raw`` begins with, with only white space between them, repaired."""
    found, at, raw = [], 0, raw or ""
    while True:
        while at < len(raw) and raw[at] in WHITESPACE:
            at += 1
        if not raw.startswith("{", at):
            return found
        try:
            value, at = _DECODER.raw_decode(raw, at)
            found.append(_text(value, EVENT_WIRE_SCHEMA))
        except (ValueError, RecursionError):
            return found


def split_objects(records: DataFrame) -> DataFrame:
    """One row per object of each record, numbered from 1; a record without any gives one row with number 0 and no text.

    Spark's JSON functions read one value and do not tell where it ends, so the
    cut is made in Arrow batches. Only malformed records come here.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (file_name, line_no, number, text)
                for file_name, line_no, raw in batch.itertuples(index=False)
                for number, text in (list(enumerate(objects_in(raw), 1)) or [(0, None)])
            ]
            yield pd.DataFrame(rows, columns=OBJECTS.names)

    return records.select("file_name", "line_no", "raw").mapInPandas(split, OBJECTS)
