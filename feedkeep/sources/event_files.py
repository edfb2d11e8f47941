"""Raw event files, as rows that name the file and line of each record.

Events arrive in two forms: files with one record per line, and pretty-printed
files that hold one record over several lines. Read in the wrong form, the first
gives one unreadable record and the second one per line, so the caller says
which is which. Nothing is parsed here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeep.workspace import path_exists

LINES, RECORDS = "lines", "records"


def read_event_files(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """``(file_name, line_no, raw)`` of all files below ``path``: one row per file if ``multiline``, else one per line.

    Spark reads a large file in several blocks, so lines are counted per block
    first and each block goes on where the one before it ended.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if multiline:
        files = reader.text(path, wholetext=True)
        return files.select(F.col("_metadata.file_path").alias("file_name"), F.lit(1).cast("long").alias("line_no"), F.col("value").alias("raw"))
    place = [F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block")]
    lines = reader.text(path, lineSep="\n").select(*place, F.monotonically_increasing_id().alias("at"), F.col("value").alias("raw"))
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("ahead", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    numbered = lines.join(blocks, ["file_name", "block"])
    return numbered.select("file_name", (F.col("at") - F.col("first") + F.col("ahead") + 1).alias("line_no"), "raw")


def read_event_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a landing folder: line files below ``lines``, pretty-printed ones below ``records``. Either may be absent."""
    paths = {form: os.path.join(folder, form) for form in (LINES, RECORDS)}
    found = [read_event_files(spark, path, form == RECORDS) for form, path in paths.items() if path_exists(spark, path)]
    if not found:
        return spark.createDataFrame([], "file_name string, line_no long, raw string")
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])
