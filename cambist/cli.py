"""The command line: one command per job. Spark's own settings come from ``spark-submit``."""

import argparse
import dataclasses
import logging
import posixpath
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.jobs import curate, monitor, retention, transform, watch
from cambist.jobs.ingest import ingest
from cambist.jobs.pipeline import PipelineConfig, run_pipeline
from cambist.operators import fetches
from cambist.plans import all_plans
from cambist.session import build_session
from cambist.sources import files
from cambist.sources.catalog import register_rates, register_rates_by_month
from cambist.sources.inputs import read_table, stream_table
from cambist.sources.processed_zone import FORMATS
from cambist.sources.raw_zone import receipt_table
from cambist.sources.results import ResultStore
from cambist.sources.scratch import short_lived_tables
from cambist.sources.transports import Transport, http_transport, recorded_transport
from cambist.streaming.alarms import stream_alarms
from cambist.streaming.audit import stream_audit_table, stream_unauthorized_sums
from cambist.streaming.closed_periods import append_notifications, append_period_sums
from cambist.streaming.dashboard import stream_dashboard
from cambist.streaming.rates import stream_latest_rates, stream_rates
from cambist.streaming.requests import stream_requests
from cambist.streaming.workflow import stream_overdue_steps

# Each stream, the table that it follows, and the tables that it reads once.
STREAMS = {
    "rates": (stream_rates, "raw_documents"),
    "latest-rates": (stream_latest_rates, "exchange_rates"),
    "alarms": (stream_alarms, "metric_points", "alarm_rules"),
    "dashboard": (stream_dashboard, "metric_points", "dashboard_tiles"),
    "unauthorized-sums": (stream_unauthorized_sums, "audit_log"),
    "audit-table": (stream_audit_table, "audit_log"),
    "overdue-steps": (stream_overdue_steps, "workflow_events"),
}
# Those that also follow the clock, and so have work to do when nothing arrives.
CLOSING_STREAMS = {
    "period-sums": (append_period_sums, "metric_points"),
    "notifications": (append_notifications, "metric_points", "alarm_rules"),
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch ranges of rates and land them in the lake's raw zone."""
    requests = _load_requests(spark, args)
    transport = _build_transport(spark, args)
    receipts = ingest(
        requests, transport, _build_config(args).raw_path, args.now, args.buckets
    )
    receipts.groupBy("status").count().show()


def _receipts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the health of the lake's feeds and their latest failures, without fetching anything."""
    receipts = receipt_table(spark, _build_config(args).raw_path).read()
    fetches.feed_health(receipts).orderBy(F.desc("month"), "source").show(
        truncate=False
    )
    fetches.failed_requests(receipts).orderBy(F.desc("requested_at")).show(
        truncate=False
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch, land and load the requests that have arrived since the last run, or keep doing so."""
    requests = stream_table(spark, args.data, "fetch_requests")
    stream_requests(
        requests, _build_transport(spark, args), _build_config(args), args.every
    ).awaitTermination()


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the lake's raw zone, or a folder of JSON files, into the rate table."""
    config = _build_config(args)
    zone = config.processed_zone(spark, whole_keys=not args.files)
    for _ in _iter_run_times(spark, args):
        raw = args.files or config.raw_zone(spark).read()
        with short_lived_tables():
            if args.changed_only or args.every:
                transform.load_changed(raw, zone).groupBy("action").count().show()
            else:
                transform.transform_all(raw, zone, config.strict).groupBy(
                    "outcome"
                ).count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the rate table by month, for SQL on exchange_rates_by_month that names a month."""
    config = _build_config(args)
    curate.compact_by_month(
        config.processed_zone(spark).rates.read(), _by_month_path(config)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the lake's rate table as plain four-column CSV."""
    print(
        curate.export_csv(
            _build_config(args).processed_zone(spark).rates.read(), args.out
        )
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on the lake's exchange_rates table, or serve a recent result of it."""
    config = _build_config(args)
    zone = config.processed_zone(spark)
    register_rates(spark, config.database, zone.rates.path, zone.file_format)
    if files.exists(spark, _by_month_path(config)):
        register_rates_by_month(spark, config.database, _by_month_path(config))
    results = ResultStore(spark, config.results_path)
    max_age = timedelta(minutes=args.max_age_minutes)
    execution = results.execute(args.statement, config.database, args.now, max_age)
    print(execution)
    results.read(execution.id).show(truncate=False)


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire the lake's stored query results."""
    ResultStore(spark, _build_config(args).results_path).expire(
        args.now, timedelta(hours=args.hours)
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the standard alarms and tiles to the lake's own metric points, and to its logs."""
    if args.data:
        names = ("workflow_events", "query_executions", "audit_log")
        watched = watch.monitor_logs(
            *(read_table(spark, args.data, n) for n in names), _build_config(args)
        )
    else:
        watched = watch.monitor_metric_store(spark, _build_config(args))
    watched.summary().orderBy(F.desc("alerts")).show(truncate=False)


def _pipeline(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch, land, flatten, query and validate; exit with 1 if the rate table is empty."""
    requests = _load_requests(spark, args)
    transport = _build_transport(spark, args)
    summary = run_pipeline(requests, transport, _build_config(args), args.now).first()
    print(summary.asDict())
    return int(summary.is_empty)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the alert, dashboard and rollup tables."""
    names = ("metric_points", "alarm_rules", "dashboard_tiles")
    points, rules, tiles = (read_table(spark, args.data, name) for name in names)
    log = args.audit_files or read_table(spark, args.data, "audit_log")
    monitor.write_alarm_alerts(points, rules, posixpath.join(args.out, "alarm_alerts"))
    monitor.write_unauthorized_alerts(
        log, posixpath.join(args.out, "unauthorized_alerts")
    )
    monitor.write_dashboard(
        points, tiles, posixpath.join(args.out, "dashboard"), args.now
    )
    monitor.write_rollups(points, posixpath.join(args.out, "rollups"))


def _retain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the query results and logs that have not expired; without --data, only expire."""
    if not args.data:
        retention.delete_expired_rows(spark, args.out, args.now)
        return
    tables = {
        name: read_table(spark, args.data, name) for name in retention.RETENTION_DAYS
    }
    retention.apply_retention(tables, args.out, args.now).groupBy(
        "table_name"
    ).sum().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream over what has arrived since its last run, or keep it running."""
    run, followed, *others = (STREAMS | CLOSING_STREAMS)[args.name]
    inputs = [read_table(spark, args.data, name) for name in others]
    arrivals = stream_table(spark, args.data, followed)
    if args.name in STREAMS:
        run(
            arrivals, *inputs, args.out, every=args.every, buckets=args.buckets
        ).awaitTermination()
        return
    for now in _iter_run_times(spark, args):
        run(arrivals, *inputs, args.out, now, buckets=args.buckets)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or store all of them."""
    result = all_plans()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _iter_run_times(
    spark: SparkSession, args: argparse.Namespace
) -> Iterator[datetime]:
    """The time of the first run and, with ``--every``, of another after each pause."""
    yield args.now
    while args.every:
        pause = F.timestamp_seconds(F.lit(0)) + F.lit(args.every).cast("interval")
        time.sleep(spark.range(1).select(pause.cast("double")).first()[0])
        yield datetime.now(UTC)


def _build_config(args: argparse.Namespace) -> PipelineConfig:
    """The lake's configuration, with those of its settings that the command was given."""
    settings = {field.name for field in dataclasses.fields(PipelineConfig)}
    given = {
        name: value for name, value in vars(args).items() if name in settings and value
    }
    return PipelineConfig.under(args.lake, **given)


def _by_month_path(config: PipelineConfig) -> str:
    return posixpath.join(config.processed_path, "by_month")


def _load_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.requests:
        return spark.read.schema(schemas.FETCH_REQUESTS).parquet(args.requests)
    request = (1, args.now, args.api_url, args.base, args.start, args.end, args.source)
    return spark.createDataFrame([request], schemas.FETCH_REQUESTS)


def _build_transport(spark: SparkSession, args: argparse.Namespace) -> Transport:
    if not args.replay:
        return http_transport()
    return recorded_transport(
        spark.read.schema(schemas.API_RESPONSES).parquet(args.replay)
    )


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _add_lake_commands(command: Callable[[Callable], argparse.ArgumentParser]) -> None:
    pipeline, fetch, follow, load = map(
        command, (_pipeline, _ingest, _follow, _transform)
    )
    sql, compact, export, expire = map(command, (_sql, _compact, _export, _expire))
    receipts, own = map(command, (_receipts, _watch))
    for parser in (
        pipeline,
        fetch,
        follow,
        load,
        sql,
        compact,
        export,
        expire,
        receipts,
        own,
    ):
        parser.add_argument(
            "--lake", required=True, help="the folder with the lake's zones"
        )
    for parser in (pipeline, follow, load, sql, compact, export):
        parser.add_argument(
            "--format", dest="file_format", type=str.lower, choices=FORMATS
        )
    for parser in (pipeline, fetch, follow, load):
        parser.add_argument(
            "--buckets", type=int, help="how many each month of a new table has"
        )
    for parser in (pipeline, fetch, follow):
        parser.add_argument(
            "--replay", help="a Parquet table of responses to use instead of HTTP"
        )
    for parser in (pipeline, sql):
        parser.add_argument("--database", help="the database that holds the rate table")
    for parser in (pipeline, fetch):
        wanted = parser.add_mutually_exclusive_group(required=True)
        wanted.add_argument("--requests", help="a Parquet table of fetch requests")
        wanted.add_argument(
            "--api-url", help="a rate service, to be asked for one range"
        )
        parser.add_argument("--base", default="EUR")
        parser.add_argument("--start", default="2024-01-01")
        parser.add_argument("--end", default="2024-12-31")
        parser.add_argument(
            "--source", default="api", help="the label stored with the document"
        )

    pipeline.add_argument("--account-id", type=int)
    for parser in (pipeline, own):
        labels = parser.add_argument_group("labels of the metric points")
        for option in ("--pipeline", "--workgroup", "--query-namespace"):
            labels.add_argument(option)

    mode = load.add_mutually_exclusive_group()
    for parser in (pipeline, mode):
        parser.add_argument(
            "--strict", action="store_true", help="fail on an invalid document"
        )
    mode.add_argument(
        "--changed-only", action="store_true", help="skip what is loaded already"
    )
    mode.add_argument(
        "--every", help='keep loading what has changed, every "1 minute", say'
    )
    load.add_argument("--files", help="a folder of JSON files")

    sql.add_argument("statement")
    sql.add_argument("--max-age-minutes", type=float, default=10)
    follow.add_argument(
        "--data", required=True, help="the folder with the table of requests"
    )
    follow.add_argument(
        "--every", help='keep running, with a batch every "1 minute", say'
    )
    export.add_argument("--out", required=True, help="the folder to write to")
    expire.add_argument(
        "--hours", type=float, default=24, help="how long a result is kept"
    )
    own.add_argument("--data", help="a folder with the workflow, query and audit logs")


def _add_table_commands(command: Callable[[Callable], argparse.ArgumentParser]) -> None:
    fleet, retain, stream, query = map(command, (_monitor, _retain, _stream, _query))
    for parser in (fleet, retain, stream, query):
        parser.add_argument(
            "--data", required=parser is not retain, help="the folder of tables"
        )
        parser.add_argument(
            "--out", required=parser is not query, help="the folder to write to"
        )

    fleet.add_argument(
        "--audit-files", help="a folder of JSON lines to use as the audit log"
    )
    stream.add_argument("name", choices=STREAMS | CLOSING_STREAMS)
    stream.add_argument(
        "--buckets", type=int, help="how many a new table, or each day of it, has"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch every "1 minute", say'
    )

    plans = all_plans()
    query.add_argument("name", choices=plans, metavar="name")
    query.epilog = "\n".join(
        f"{name}\n    {plan.__doc__}" for name, plan in plans.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cambist", description="Exchange rates on Spark."
    )
    parser.add_argument(
        "--now", type=_instant, default=datetime.now(UTC), help="the run's time"
    )
    parser.add_argument("--log-level", type=str.upper, default="INFO")
    commands = parser.add_subparsers(required=True)

    def command(run: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        return added

    _add_lake_commands(command)
    _add_table_commands(command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cambist").setLevel(args.log_level)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
