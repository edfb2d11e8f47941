"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.llm.text import release_memory, slices


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that new ones of these names would clash with."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def map_texts(
    df: DataFrame, schema: T.StructType, compute: Callable[[pa.Array], list[pa.Array]], column: str = "text", keep: bool = True
) -> DataFrame:
    """Add the columns of ``schema``, computed per task from whole texts, to every row.

    ``compute`` gets a string array and returns one array per field. Existing
    columns of the same names are replaced, as ``withColumn`` does. Without
    ``keep`` the texts themselves do not come back from the tasks.
    """
    kept = without(df, schema.names)
    fields = [f for f in kept.schema.fields if keep or f.name != column]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for part in slices(batch, column):
                others = [c for c, name in zip(part.columns, part.schema.names, strict=True) if keep or name != column]
                yield pa.RecordBatch.from_arrays([*others, *compute(part.column(column))], [*names, *schema.names])
        release_memory()

    return kept.mapInArrow(run, T.StructType([*fields, *schema.fields]))


def document_key(df: DataFrame) -> F.Column:
    """What a row is known by in joins: its doc_id, or a hash of its text where that is null.

    Rows that share a doc_id, and id-less rows that share a text, count as one document.
    """
    return F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.sha2(F.coalesce("text", F.lit("")), 256)))


def folded(df: DataFrame, column: str = "text") -> DataFrame:
    """``df`` as its text column and one struct ``row`` of all others, so that new columns clash with none."""
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(F.struct(F.lit(True).alias("_"), *others).alias("row"), column)


def unfolded(df: DataFrame, columns: list[str], column: str = "text") -> DataFrame:
    """The rows of ``folded`` with their first columns in their first order."""
    return df.select(*[F.col(column) if c == column else F.col(f"row.`{c}`").alias(c) for c in columns])
