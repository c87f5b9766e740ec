"""Incremental jobs over the reservation feed with Structured Streaming.

Both jobs read a folder of Parquet files that grows as reservation rows
arrive, process micro-batches with ``foreachBatch`` and keep their results as
versioned snapshots named by batch id.  The streaming checkpoint records
which batches committed; after a stop, Spark replays the last uncommitted
batch with the same id, and the job rewrites that same version, so nothing
is counted twice.
"""
