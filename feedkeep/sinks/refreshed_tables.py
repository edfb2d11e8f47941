"""Users, repositories and user documents that follow the feed: stored rows take its newest values.

Each refresh writes all tables anew as one numbered version, and the number
enters the list of complete versions last. Readers see the last complete
version, so a refresh that stops between two tables changes nothing, and running
it again completes it. A table's rows carry what the refresh did to them, so
the merge of stored and new rows is made once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.operators.checks import VIOLATIONS
from feedkeep.workspace import path_exists

COMPLETE, REJECTS = "complete_versions", "rejects"
ACTION, HELD = "action", "held"


def merge_newest(stored: DataFrame, checked: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Stored rows with the feed's accepted rows in place of those of their keys.

    ``checked`` holds one row per key with its violated rules. Adds ``action``
    (inserted, updated, unchanged, rejected or kept) and ``held``, false where
    the table holds no row of the key.
    """
    values = F.struct(*columns)
    old = stored.select(F.col(key).cast("bigint").alias(key), values.alias("old"))
    new = checked.select(key, values.alias("new"), (F.size(VIOLATIONS) > 0).alias("bad"))
    merged = old.join(new, key, "full")
    action = (
        F.when(F.col("new").isNull(), "kept").when(F.col("bad"), "rejected").when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == F.col("new"), "unchanged").otherwise("updated")
    )
    after = F.when(F.col("new").isNull() | F.col("bad"), F.col("old")).otherwise(F.col("new"))
    rows = merged.select(key, action.alias(ACTION), after.alias("after"))
    return rows.select(key, ACTION, F.col("after").isNotNull().alias(HELD), "after.*")


@dataclass
class RefreshedTables:
    """Tables below ``location`` that are replaced together. One writer at a time."""

    spark: SparkSession
    location: str

    def last_version(self) -> int:
        """The number of the last complete version, 0 before the first."""
        path = os.path.join(self.location, COMPLETE)
        if not path_exists(self.spark, path):
            return 0
        return self.spark.read.schema("number int").parquet(path).agg(F.max("number")).first()[0] or 0

    def path(self, version: int, *name: str) -> str:
        return os.path.join(self.location, f"version-{version:08d}", *name)

    def report(self, table: str) -> DataFrame:
        """Each key of the last version with what its refresh did and what the table holds since."""
        return self.spark.read.parquet(self.path(self.last_version(), table))

    def read(self, table: str) -> DataFrame:
        return self.report(table).where(HELD).drop(ACTION, HELD)

    def write(self, version: int, table: str, stored: DataFrame, checked: DataFrame, key: str, columns: list[str]) -> DataFrame:
        """Write one table of a version, and beside it the rejected rows with their rules; returns the table's rows."""
        merge_newest(stored, checked, key, columns).write.mode("overwrite").parquet(self.path(version, table))
        checked.where(F.size(VIOLATIONS) > 0).write.mode("overwrite").parquet(self.path(version, REJECTS, table))
        return self.spark.read.parquet(self.path(version, table)).where(HELD).drop(ACTION, HELD)

    def complete(self, version: int) -> None:
        self.spark.createDataFrame([(version,)], "number int").write.mode("append").parquet(os.path.join(self.location, COMPLETE))
