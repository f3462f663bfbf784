"""Streaming queries that update tables incrementally. Each resumes from its checkpoint on restart.

A watermark drops rows depending on read order, so a replay or backfill would produce different
results from the live run. These queries therefore use no watermarks. They measure lateness by each
row's ``received_at`` and keep their state in their output tables: each micro-batch is aggregated
first, then merged into only the affected buckets. Results are independent of both row order and
batch boundaries.

``buckets`` is the number of hash buckets, or of time buckets per day, for a new table; see
``sources.tables.resolve_bucket_count``.
"""
