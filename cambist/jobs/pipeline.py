"""The daily pipeline as one Spark application: ingest, transform, query and validate."""

import logging
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import presets
from cambist.jobs.ingest import ingest
from cambist.jobs.transform import transform_all, find_pending_documents
from cambist.jobs.validate import publish_validation_results
from cambist.operators import validation
from cambist.operators.metrics import with_count_metric
from cambist.sources.catalog import register_rates
from cambist.sources.metric_store import MetricStore
from cambist.sources.processed_zone import ProcessedZone
from cambist.sources.raw_zone import raw_table
from cambist.sources.results import ResultStore
from cambist.sources.tables import Table
from cambist.sources.transports import Transport

# Smoke test query that verifies the table is readable and non-empty.
SAMPLE_QUERY = "SELECT * FROM exchange_rates LIMIT 100;"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineConfig:
    """Pipeline settings, including the four zone paths and the metric labels."""

    raw_path: str
    processed_path: str
    results_path: str
    monitoring_path: str
    file_format: str = "parquet"
    database: str = "cambist"
    account_id: int = 0
    pipeline: str = validation.DEFAULT_PIPELINE
    workgroup: str = validation.DEFAULT_WORKGROUP
    query_namespace: str = presets.EMPTY_RESULTS.namespace
    sample_query: str = SAMPLE_QUERY
    strict: bool = False
    buckets: int | None = None

    @classmethod
    def under(cls, lake: str, **overrides) -> "PipelineConfig":
        """Create a config with each zone in a subdirectory of ``lake``."""
        zones = ("raw", "processed", "queries", "monitoring")
        return cls(*(posixpath.join(lake, zone) for zone in zones), **overrides)

    def raw_zone(self, spark: SparkSession) -> Table:
        """Return the raw document table."""
        return raw_table(spark, self.raw_path, self.buckets)

    def processed_zone(
        self, spark: SparkSession, whole_keys: bool = True
    ) -> ProcessedZone:
        """Return the processed zone. Raw keys are not paths; any slash comes from the request."""
        return ProcessedZone(
            spark, self.processed_path, self.file_format, self.buckets, whole_keys
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the ``pipeline`` and ``workgroup`` columns used as metric dimensions."""
        labels = {"pipeline": F.lit(self.pipeline), "workgroup": F.lit(self.workgroup)}
        return df.withColumns(labels)

    def failure_series(self, stage: str) -> list[presets.MetricSeries]:
        """Return the stage's failure metric series, if any, plus the run-level failure series."""
        series_by_stage = {
            "ingest": [presets.INGEST_ERRORS],
            "transform": [presets.FAILED_TASKS],
            "query": [presets.FAILED_QUERIES._replace(namespace=self.query_namespace)],
        }
        return [*series_by_stage.get(stage, []), presets.FAILED_RUNS]


def run_pipeline(
    requests: DataFrame, transport: Transport, config: PipelineConfig, now: datetime
) -> DataFrame:
    """Run all four stages and return one summary row with stage counts and the validation result.

    ``now`` identifies the run: retrying with the same value after any interruption is idempotent.
    Failed requests and invalid documents don't abort the run, and an empty sample returns a
    ``FAILED`` result for the caller to handle. An exception in any stage aborts the run.
    """
    spark = requests.sparkSession
    raw_zone = config.raw_zone(spark)
    processed_zone = config.processed_zone(spark)
    result_store = ResultStore(spark, config.results_path)

    with _report_stage_failure(spark, "ingest", config, now):
        receipts = ingest(requests, transport, config.raw_path, now, config.buckets)
    with _report_stage_failure(spark, "transform", config, now):
        transform_all(
            find_pending_documents(raw_zone, processed_zone, now),
            processed_zone,
            config.strict,
        )
    with _report_stage_failure(spark, "query", config, now):
        rates = register_rates(
            spark,
            config.database,
            processed_zone.rates.path,
            processed_zone.file_format,
        )
        execution = result_store.execute(
            config.sample_query, config.database, now, timedelta(0)
        )
    with _report_stage_failure(spark, "validate", config, now):
        validation_result = validation.validate_non_empty(
            result_store.read(execution.id)
        )
        publish_validation_results(
            _with_run_metadata(validation_result, config, now).withColumn(
                "query_execution_id", F.lit(execution.id)
            ),
            config.monitoring_path,
            _run_name(config, now),
            config.pipeline,
            config.query_namespace,
        )

    return validation_result.select(
        receipts.agg(F.count("*")).scalar().alias("requests"),
        receipts.agg(F.count_if(F.col("status") != "ok"))
        .scalar()
        .alias("failed_requests"),
        raw_zone.read().agg(F.count("*")).scalar().alias("documents"),
        rates.agg(F.count("*")).scalar().alias("table_rows"),
        *validation_result.columns,
    )


@contextmanager
def _report_stage_failure(
    spark: SparkSession, name: str, config: PipelineConfig, now: datetime
) -> Iterator[None]:
    """If the stage raises, publish failure metrics for the standard alarms and re-raise."""
    logger.info("Run %s: %s", _run_name(config, now), name)
    try:
        yield
    except Exception:
        logger.error("Run %s failed in its %s stage", _run_name(config, now), name)
        metric_store = MetricStore(spark, config.monitoring_path)
        run_df = _with_run_metadata(spark.range(1), config, now).withColumn(
            "received_at", F.col("ts")
        )
        for series in config.failure_series(name):
            batch_id = f"{_run_name(config, now)}-{series.metric_name}"
            metric_store.append(with_count_metric(run_df, series, F.lit(1)), batch_id)
        raise


def _with_run_metadata(
    df: DataFrame, config: PipelineConfig, now: datetime
) -> DataFrame:
    account_id = F.lit(config.account_id).cast("bigint")
    return config.labelled(df).withColumns({"account_id": account_id, "ts": F.lit(now)})


def _run_name(config: PipelineConfig, now: datetime) -> str:
    return (
        f"{config.pipeline}-{config.account_id}-{now.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"
    )
