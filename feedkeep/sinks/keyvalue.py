"""The key-value target: string keys to string values.

Here the pairs are kept as numbered Parquet snapshots; a put writes the next
snapshot and readers take the newest one that finished writing, so a failed
put leaves the previous state readable. With a key-value connector on the
classpath, ``fmt`` and ``options`` send the pairs to it instead.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedkeep.model import KV_SCHEMA
from feedkeep.operators.kv import apply_writes

PREFIX = "snapshot="


@dataclass
class KeyValueStore:
    spark: SparkSession
    location: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Snapshot numbers whose write completed."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.location)
        if not fs.exists(root):
            return []
        done = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith(PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(int(name[len(PREFIX):]))
        return sorted(done)

    def read(self) -> DataFrame:
        if self.fmt != "parquet":
            return self.spark.read.format(self.fmt).options(**self.options).schema(KV_SCHEMA).load()
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], KV_SCHEMA)
        return self.spark.read.schema(KV_SCHEMA).parquet(os.path.join(self.location, f"{PREFIX}{versions[-1]:08d}"))

    def write_snapshot(self, pairs: DataFrame) -> int:
        """Write all pairs as the next snapshot; returns its number."""
        if self.fmt != "parquet":
            pairs.write.format(self.fmt).options(**self.options).mode("append").save()
            return 0
        versions = self.versions()
        nxt = (versions[-1] + 1) if versions else 1
        pairs.select("key", "value").write.mode("overwrite").parquet(os.path.join(self.location, f"{PREFIX}{nxt:08d}"))
        return nxt

    def put(self, writes: DataFrame, order: str = "write_seq") -> DataFrame:
        """Apply ``writes`` to the current pairs, store the result, and return it."""
        merged = apply_writes(self.read(), writes, order)
        self.write_snapshot(merged)
        return self.read()
