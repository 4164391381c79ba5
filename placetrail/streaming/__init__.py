"""Structured Streaming versions of the incremental jobs.

Every job reads raw feed files as a stream, keeps its progress (and any
running state) in a checkpoint folder, and publishes to a Parquet table.
Running state lives in Spark's state store; tables are updated by
``foreachBatch`` upserts of absolute values, so replaying a micro-batch
after a restart rewrites the same rows and never double-counts.
"""
