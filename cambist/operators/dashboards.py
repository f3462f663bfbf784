"""Compute the value displayed on each dashboard tile."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambist.functions.times import truncate_to_period
from cambist.functions.values import is_finite
from cambist.operators.watchers import (
    SERIES_KEYS,
    join_points_to_watchers,
    period_start_time,
    watched_values,
)
from cambist.sources.scratch import materialize


def tile_values(
    points: DataFrame, tiles: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the sum of each tile's latest non-empty period, using points before ``as_of``.

    Tiles without points get a null period and value, since missing data is not zero. A first pass
    finds each series' latest timestamp, so only the periods around it are summed and shuffled.
    """
    points = points.filter(is_finite("value"))
    if as_of is not None:
        points = points.filter(F.col("ts") < F.lit(as_of))
    latest_timestamps = points.groupBy(*SERIES_KEYS).agg(F.max("ts").alias("last_ts"))
    tiles_with_data = (
        join_points_to_watchers(latest_timestamps, tiles)
        .groupBy("tile_id", *SERIES_KEYS, "period_s")
        .agg(
            truncate_to_period(F.max("last_ts"), F.col("period_s")).alias("needed_from")
        )
    )
    return _latest_tile_values(
        watched_values(points, materialize(tiles_with_data)), tiles
    )


def tile_values_excluding_late(
    points: DataFrame, tiles: DataFrame, allowed_delay_s: int
) -> DataFrame:
    """Compute tile values for a micro-batch in a single pass, dropping late-arriving points."""
    return _latest_tile_values(watched_values(points, tiles, allowed_delay_s), tiles)


def latest_sums(parts: DataFrame) -> DataFrame:
    """Sum ``value`` per tile and ``period_start``, and keep each tile's latest period.

    Any other columns are treated as tile attributes and preserved.
    """
    tile_cols = parts.drop("period_start", "value").columns
    by_period = parts.repartition("tile_id").groupBy(*tile_cols, "period_start")
    return (
        by_period.agg(F.sum("value").alias("value"))
        .groupBy(*tile_cols)
        .agg(
            F.max("period_start").alias("period_start"),
            F.max_by("value", "period_start").alias("value"),
        )
    )


def _latest_tile_values(parts: DataFrame, tiles: DataFrame) -> DataFrame:
    latest = latest_sums(parts.select("tile_id", period_start_time("period"), "value"))
    return tiles.select("tile_id", "account_id", "title").join(
        latest, "tile_id", "left"
    )
