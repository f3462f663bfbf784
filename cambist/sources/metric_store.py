"""Storage for metric points, partitioned by event date."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.functions.values import is_finite, sum_if
from cambist.sources.tables import IdempotentAppendTable, partition_by_day

logger = logging.getLogger(__name__)


class MetricStore:
    """Stores metric points with a finite value in ``points`` and all others in ``rejected``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.points, self.rejected = (
            IdempotentAppendTable(
                spark,
                posixpath.join(folder, name),
                schemas.METRIC_POINTS,
                partition_by_day("ts"),
            )
            for name in ("points", "rejected")
        )

    def append(self, points_df: DataFrame, delivery_id: str) -> bool:
        """Append a batch of points, including late arrivals, and return whether it succeeded.

        Failures are logged rather than raised so that monitoring cannot break the pipeline.
        The write is idempotent: retrying with the same ``delivery_id`` adds no duplicates.
        """
        is_accepted = is_finite("value").eqNullSafe(True)
        try:
            self.points.append(points_df.filter(is_accepted), delivery_id)
            self.rejected.append(points_df.filter(~is_accepted), delivery_id)
        except Exception:
            logger.exception(
                "Could not store delivery %s in %s", delivery_id, self.points.path
            )
            return False
        return True

    def daily_totals(self) -> DataFrame:
        """Count accepted and rejected points and sum accepted values by day, account and metric."""
        accepted_df = self.points.scan().withColumn("accepted", F.lit(True))
        all_df = accepted_df.unionByName(
            self.rejected.scan().withColumn("accepted", F.lit(False))
        )
        is_accepted = F.col("accepted")
        day = F.col("day").cast("date").alias("day")
        return all_df.groupBy(day, "account_id", "namespace", "metric_name").agg(
            F.count_if(is_accepted).alias("points"),
            sum_if(is_accepted, "value").alias("total"),
            F.count_if(~is_accepted).alias("rejected"),
        )
