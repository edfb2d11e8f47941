"""The relational target: typed tables keyed by their primary key.

Two back ends share one interface:

* a catalog namespace whose tables are Parquet folders under ``location``
  (what runs here, and on any Spark cluster with shared storage); ``with_limits``
  gives their text columns the declared limits, which Spark enforces on insert;
* a JDBC database (MySQL or any other), through Spark's JDBC source with
  the caller's URL, driver and credentials.

Loads are insert-only: the caller anti-joins the stored keys first, so a rerun
after a partial write inserts only the missing rows and never duplicates one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.model import TableSpec


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class RelationalStore:
    """A relational database: catalog ``namespace`` over Parquet folders, or JDBC ``options``."""

    spark: SparkSession
    namespace: str
    location: str | None = None
    jdbc: dict[str, str] | None = None
    write_batch_size: int = 10_000
    with_limits: bool = False
    specs: dict[str, TableSpec] = field(default_factory=dict)

    # ------------------------------------------------------------ provisioning

    def provision(self, specs: list[TableSpec] | tuple[TableSpec, ...]) -> None:
        """Create the database and each table if absent (never replaces an existing one)."""
        for spec in specs:
            self.specs[spec.name] = spec
        if self.jdbc is not None:
            for spec in specs:
                if not self.table_exists(spec.name):
                    empty = self.spark.createDataFrame([], spec.jdbc_schema())
                    types = spec.jdbc_column_types()
                    self._jdbc_writer(empty, spec.name).option("createTableColumnTypes", types).mode("append").save()
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.namespace)}")
        for spec in specs:
            path = os.path.join(self.location, spec.name)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.ddl(self.with_limits)}) "
                f"USING parquet LOCATION '{path}'"
            )

    def qualified(self, table: str) -> str:
        return f"{_quote(self.namespace)}.{_quote(table)}"

    def table_exists(self, table: str) -> bool:
        if self.jdbc is not None:
            reader = self.spark.read.format("jdbc").options(**self.jdbc)
            try:
                reader.option("query", f"SELECT 1 AS one FROM {table} WHERE 1 = 0").load()
                return True
            except Exception:
                # A database that cannot be reached fails here as well, and does not pass for one without the table.
                reader.option("query", "SELECT 1 AS one").load()
                return False
        return self.spark.catalog.tableExists(table, self.namespace)

    def database_exists(self) -> bool:
        if self.jdbc is not None:
            return True
        return self.spark.catalog.databaseExists(self.namespace)

    # ------------------------------------------------------------ reads and writes

    def read(self, table: str, partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
        """The whole table; a JDBC read is split into ``num_partitions`` slices over ``partition_column``."""
        if self.jdbc is None:
            self.spark.catalog.refreshTable(self.qualified(table))
            return self.spark.table(self.qualified(table))
        from feedkeep.sources.jdbc import jdbc_scan

        return jdbc_scan(self.spark, self.jdbc, table, partition_column, num_partitions)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows (already checked and free of stored keys) in the table's column order."""
        spec = self.specs.get(table)
        if spec is not None:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        if self.jdbc is not None:
            self._jdbc_writer(rows, table).mode("append").save()
        else:
            rows.write.insertInto(self.qualified(table))

    def seed(self, table: str, rows: DataFrame) -> None:
        """Give an empty table its initial rows (the stored state of an existing database)."""
        if self.count(table) == 0:
            self.append(table, rows)

    def count(self, table: str) -> int:
        return self.read(table).count()

    def _jdbc_writer(self, df: DataFrame, table: str):
        return (
            df.write.format("jdbc")
            .options(**self.jdbc)
            .option("dbtable", table)
            .option("batchsize", str(self.write_batch_size))
        )
