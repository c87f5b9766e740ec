"""bookwise: Spark-native analytics for an event-booking marketplace.

The package turns raw booking sheets (reservations, events, services,
providers, evaluations, complaints and their companions) into a star-schema
warehouse, scores and repairs data quality, and builds demand-forecast and
cancellation-risk reports on top of it.  Every job is a chain of DataFrame
transformations so Catalyst can prune, push down and pick join strategies;
Python runs inside tasks only where a per-group model fit needs it.

Layout:
  sources/    reading source tables, workbooks, delimited files, JDBC, snapshots
  functions/  scalar Column expressions (parsing, cleaning, calendar)
  operators/  generic DataFrame operators (dedupe, lookups, dense keys,
              windows, statistics, metrics, models, imputers, quality)
  plans/      the business jobs: warehouse loads, demand and cancellation marts,
              forecasts, regressions, quality and imputation reports
  streaming/  incremental Structured Streaming versions of the reservation jobs
"""

__all__ = ["session"]
