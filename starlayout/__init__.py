"""starlayout: Spark-native analytics for match statistics.

A data team loads raw match feeds (matches, player rows, medal rows and two
small lookups), stores the fact tables bucketed on ``match_id`` so they join
without a shuffle, enriches them through size-checked broadcast lookups, and
answers ranking, quality, activity, streaming and modelling questions with
DataFrame jobs that scale with the cluster.

Sub-packages:

- ``sources``: readers for the raw tables, CSV ingest and the bucketed store.
- ``operators``: reusable DataFrame operators (joins, measures, layouts,
  ordered sequences, graph algorithms, de-duplication).
- ``functions``: column expressions (durations, calendar, text folding).
- ``plans``: the jobs, each a function of ``(spark, folder)`` returning a
  DataFrame.
- ``streaming``: Structured Streaming jobs over the match feed.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming"]
