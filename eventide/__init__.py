"""eventide: clickstream and event-time analytics on Spark.

Plain functions from DataFrame to DataFrame for log ingestion, windowed and
rolling aggregates, window and interval joins, payment reconciliation, rule
matching, late-data handling, timers, changelogs and batched writes to
external stores. Batch jobs use the DataFrame API; stream jobs use
Structured Streaming with the same operators.

Sub-packages:

- ``sources``: table schemas and readers, click-log and JSON parsing, JDBC.
- ``functions``: column expressions (time arithmetic, word splitting,
  record text forms).
- ``operators``: reusable operators (windows, ordered scans, joins, late
  data, timers, ranking, changelogs).
- ``plans``: the named queries, each a function of (spark, data folder).
- ``streaming``: streaming jobs and stateful processors.
- ``sinks``: file, buffered, key-value, wide-column and warehouse writers.
"""

__all__ = ["session"]
