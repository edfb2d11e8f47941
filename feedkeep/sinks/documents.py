"""The document target: a collection of JSON documents.

Here a collection is a folder of JSON-lines files with a small metadata file
naming its validator and unique index; with a document-store connector on the
classpath, ``fmt`` and ``options`` send the same rows to it instead. Null
fields are written as explicit nulls (``ignoreNullFields=false``), so an
absent field and a null one stay distinct for readers.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedkeep.workspace import path_exists

META = "_collection"


@dataclass
class DocumentStore:
    spark: SparkSession
    location: str
    fmt: str = "json"
    options: dict[str, str] = field(default_factory=dict)

    def path(self, collection: str) -> str:
        return os.path.join(self.location, collection)

    def exists(self, collection: str) -> bool:
        return path_exists(self.spark, os.path.join(self.path(collection), META))

    def provision(self, collection: str, validator: dict, unique: list[str]) -> None:
        """Create the collection with its validator and unique index when absent."""
        if self.exists(collection):
            return
        meta = json.dumps({"validator": validator, "unique_index": unique}, sort_keys=True)
        self.spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("ignore").text(
            os.path.join(self.path(collection), META)
        )

    def write(self, collection: str, docs: DataFrame, replace: bool = False) -> None:
        """Append documents, or replace all that the collection holds, keeping null fields."""
        writer = docs.write.mode("overwrite" if replace else "append").option("ignoreNullFields", "false").options(**self.options)
        if self.fmt == "json":
            writer.json(os.path.join(self.path(collection), "docs"))
        else:
            writer.format(self.fmt).save()

    def read(self, collection: str, schema: T.StructType) -> DataFrame:
        """The collection with an explicit schema (filters on it reach the JSON scan)."""
        if self.fmt != "json":
            return self.spark.read.format(self.fmt).options(**self.options).schema(schema).load()
        docs = os.path.join(self.path(collection), "docs")
        if not path_exists(self.spark, docs):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.options(**self.options).schema(schema).json(docs)

    def count(self, collection: str, schema: T.StructType) -> int:
        return self.read(collection, schema).count()
