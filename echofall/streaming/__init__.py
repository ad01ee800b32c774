"""Real-time products built with Structured Streaming.

Spark deduplicates rays, aggregates and joins using checkpointed state, and emits the rows updated
by each micro-batch. These are written to plain Parquet tables partitioned by hour, so a batch
rewrites only the affected partitions.

Rays can arrive out of order, duplicated, or hours late. By default no late data is dropped, so state
is never evicted. Start long-running products with a ``horizon`` (watermark delay) instead, beyond
which Spark evicts state and drops late rows.

Each product can run on any stream with the required columns. The ``stream_*`` jobs replay stored
tables through it. The ``sql`` directory has DuckDB queries for the results the products converge to.
"""
