"""Dashboard values over a stream of metric points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambist.operators import dashboards
from cambist.operators.watchers import ALLOWED_LATENESS_S
from cambist.sources.tables import Table, resolve_bucket_count, partition_by_hash
from cambist.streaming.runner import for_each_batch, merge_idempotently


def dashboard_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> Table:
    """Return the output table of :func:`stream_dashboard`, with one row per tile."""
    schema = (
        "tile_id bigint, account_id bigint, title string, period_start timestamp, value double, "
        "batch_id bigint"
    )
    partitioning = partition_by_hash(
        "tile_id", buckets=resolve_bucket_count(spark, path, buckets)
    )
    return Table(spark, path, schema, partitioning, key=("tile_id",))


def stream_dashboard(
    points: DataFrame,
    tiles: DataFrame,
    path: str,
    allowed_delay_s: int = ALLOWED_LATENESS_S,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain each tile's sum for its latest period. An older period never overwrites it.

    A batch rewrites only the buckets of the tiles for which it has points.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = dashboard_table(batch.sparkSession, path, buckets)
        values = dashboards.tile_values_excluding_late(batch, tiles, allowed_delay_s)
        if not table.is_new():
            existing = table.read().select("tile_id", F.lit(True).alias("is_stored"))
            needs_merge = F.isnotnull("period_start") | F.isnull("is_stored")
            values = (
                values.join(existing, "tile_id", "left")
                .filter(needs_merge)
                .drop("is_stored")
            )
        merge_idempotently(table, values, batch_id, dashboards.latest_sums)

    return for_each_batch(points, process_batch, path, every)
