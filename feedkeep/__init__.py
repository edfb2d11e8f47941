"""feedkeep: turn a nested activity feed into checked, keyed tables with Spark.

The package reads the event feed (as landed Parquet or as raw JSON records),
projects it into the Users, Repositories, Issues, Comments and Payloads
entities, enforces the relational and document contracts as DataFrame
operations, loads the accepted rows into relational, document and key-value
targets, and reads them back for lookups and completeness checks.

Sub-packages:

* ``functions`` - column expressions shared by every job (event order, UTC
  dates, text limits, JSON-type tests).
* ``sources``   - readers: the feed, raw event records, stored tables, JDBC.
* ``operators`` - reusable DataFrame operators (newest row per key, entity
  projections, constraint checks, key-value merge, histories, components,
  sketches).
* ``sinks``     - relational, document and key-value targets.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
