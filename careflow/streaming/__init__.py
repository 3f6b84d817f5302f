"""The change-driven jobs as Structured Streaming queries.

Each query reads new Parquet files of a feed with its declared schema and
handles every micro-batch in ``foreachBatch`` with the same DataFrame
operators as the batch jobs. Outputs are keyed by batch id or versioned, so
a replayed batch rewrites its own rows, and the checkpoint lets a stopped
query resume where it left off.
"""
