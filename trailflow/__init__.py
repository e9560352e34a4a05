"""Clickstream path analysis and the data jobs around it, as PySpark DataFrame operators.

The package turns screen hits into navigation graphs, finds and ranks the paths that lead to a
target screen, reshapes and validates tables, rolls up billing costs, and moves data through
catalog tables, Parquet folders, JDBC, downloads, zip archives and message sinks, in batch or
incrementally with Structured Streaming.

Layout:

- ``operators``: DataFrame -> DataFrame building blocks (shaping, checks, navigation, walks,
  graph measures, costs, archives, approximate statistics, models).
- ``sources``: readers and writers (catalog tables, Parquet, JDBC, objects, messages).
- ``functions``: column expressions shared by the operators.
- ``plans``: whole jobs that read the raw tables from a folder and return a result.
- ``streaming``: incremental and streaming versions of the jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
