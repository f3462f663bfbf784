"""DataFrame-to-DataFrame transformations with no side effects on the caller's tables.

Most are lazy and only build a query plan. Those that iterate or reuse an intermediate result
materialize it eagerly in the shared scratch directory: see ``sources.scratch``.

Data may be heavily skewed, with a third of all rows under a single key. Window functions therefore
run only over rows pre-aggregated to one per date or time bucket, or as a top-k that Spark applies
before the shuffle. Broadcast hints are used only for tables with a few rows per calendar day.
"""
