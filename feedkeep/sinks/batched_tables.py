"""The five relational tables as batches that all of them take together.

A batch writes its new rows to a folder of its number in each table. The number
enters the list of complete batches only after every table, the rejected rows
and the report are written, and readers see complete batches only. A load that
stops between two tables therefore leaves all of them as they were. Loading
the batch again writes the same folders anew, so nothing is lost or repeated.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.model import LOAD_ORDER, TABLES
from feedkeep.operators import relational_load as rl
from feedkeep.workspace import cut_lineage, path_exists

COMPLETE, REJECTS, REPORT = "complete_batches", "rejects", "report"
COUNTS = "batch int, table_name string, candidates long, inserted long, rejected long, already_stored long"


@dataclass
class BatchedTables:
    """Users, Repositories, Issues, Comments and Payloads below ``location``. One writer at a time."""

    spark: SparkSession
    location: str

    def _write(self, rows: DataFrame, batch: int, *path: str) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.location, *path, f"batch={batch}"))

    def _complete(self, batch: int) -> None:
        self.spark.createDataFrame([(batch,)], "number int").write.mode("append").parquet(os.path.join(self.location, COMPLETE))

    def last_batch(self) -> int:
        """The number of the last complete batch: 0 for the rows at the start, -1 for new tables."""
        path = os.path.join(self.location, COMPLETE)
        if not path_exists(self.spark, path):
            return -1
        last = self.spark.read.schema("number int").parquet(path).agg(F.max("number")).first()[0]
        return -1 if last is None else last

    def start(self, stored: dict[str, DataFrame]) -> None:
        """Give new tables their first rows; tables that ``stored`` lacks begin empty. Does nothing after the first time."""
        if self.last_batch() >= 0:
            return
        for table in LOAD_ORDER:
            rows = stored.get(table.name, self.spark.createDataFrame([], table.schema))
            self._write(rows.select([F.col(f.name).cast(f.dataType) for f in table.schema]), 0, table.name)
        self._complete(0)

    def read(self, table: str) -> DataFrame:
        """The rows of all complete batches."""
        schema = T.StructType([*TABLES[table].schema, T.StructField("batch", T.IntegerType())])
        rows = self.spark.read.schema(schema).parquet(os.path.join(self.location, table))
        return rows.where(F.col("batch") <= self.last_batch()).select(TABLES[table].columns)

    def load(self, events: DataFrame) -> int:
        """Load the next batch of events and return its number.

        Only keys that a table lacks are added. Rows refer to parents as they
        stand with this batch; what is rejected here may be inserted by a later batch.
        """
        batch = self.last_batch() + 1
        keys = {t.name: self.read(t.name).select(t.key) for t in LOAD_ORDER}
        loads = rl.plan_relational_load(events, keys["users"], keys["repositories"], materialize=cut_lineage, stored_children=keys)
        report = None
        for table in LOAD_ORDER:
            load = loads[table.name]
            inserted = load.inserted.select([F.col(f.name).cast(f.dataType) for f in table.schema])
            self._write(inserted, batch, table.name)
            self._write(load.rejected, batch, REJECTS, table.name)
            counts = rl.load_counts(load)
            report = counts if report is None else report.unionByName(counts)
        self._write(report, batch, REPORT)
        self._complete(batch)
        return batch

    def report(self) -> DataFrame:
        """What each batch did to each table: candidates, and how many were inserted, rejected or already stored."""
        path = os.path.join(self.location, REPORT)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COUNTS)
        rows = self.spark.read.schema(COUNTS).parquet(path)
        return rows.where(F.col("batch") <= self.last_batch()).select("batch", "table_name", "candidates", "inserted", "rejected", "already_stored")
