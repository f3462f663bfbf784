"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import json
import random

import pytest

from cambist.plans import audit, metrics
from cambist.plans.shared_sql import DENIALS_CTE
from tests.awkward_tables import append_parquet_file
from tests.builders import at
from tests.compare import connect


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write synthetic calls and durations whose cardinality is too high for exact sketches."""
    rng = random.Random(1)
    output_dir = tmp_path_factory.mktemp("crowded")
    weights = {"just heavy": 0.0105, "just light": 0.0045, "hot": 0.3, None: 0.685}
    for _ in range(4):
        calls, points = [], []
        for address in rng.choices(list(weights), list(weights.values()), k=25_000):
            message = {
                "errorCode": "AccessDenied",
                "sourceIPAddress": address or str(rng.random()),
                "userIdentity": {"principalId": str(rng.randrange(30_000))},
            }
            account_id = rng.randint(1, 2)
            duration = rng.lognormvariate(5, 1)
            calls.append((0, account_id, at(rng.choice([-1, 1])), json.dumps(message)))
            points.append(
                (account_id, at(0), "Jobs", "Duration", None, duration, "Milliseconds")
            )
        append_parquet_file(output_dir, "audit_log", calls)
        append_parquet_file(output_dir, "metric_points", points)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_distinct_callers_within_five_percent(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        f"""WITH {DENIALS_CTE}
        SELECT account_id, month, count(DISTINCT principal), count(DISTINCT address)
        FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM calls)
        GROUP BY CUBE (account_id, month)""",
    )
    rows = audit.approx_distinct_callers(spark, data_dir).collect()
    estimates = {row[:2]: row[2:] for row in rows}
    assert len(estimates) == len(expected)
    for row in expected:
        assert estimates[row[:2]] == pytest.approx(row[2:], rel=0.05)


def test_approx_percentiles_within_rank_error_bound(spark, data_dir):
    reference_rows = run_reference_sql(
        data_dir,
        """SELECT namespace, metric_name, account_id, list(value ORDER BY value)
        FROM metric_points WHERE unit = 'Milliseconds' AND isfinite(value)
        GROUP BY namespace, metric_name, ROLLUP (account_id)""",
    )
    values_by_group = {row[:3]: row[3] for row in reference_rows}
    estimates = metrics.approx_metric_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row[:3]]
        assert row.points == len(values)
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def test_heavy_hitters_include_frequent_addresses_and_exclude_rare_ones(
    spark, data_dir
):
    sql = f"WITH {DENIALS_CTE} SELECT address, count(*) FROM denials WHERE address NOT NULL GROUP BY 1"
    exact_counts = dict(run_reference_sql(data_dir, sql))
    total = sum(exact_counts.values())
    estimates = audit.approx_heavy_denied_addresses(spark, data_dir).collect()
    heavy_hitters = {
        address for address, count in exact_counts.items() if count >= 0.01 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.address for row in estimates}
    for address, denials, total_denials in estimates:
        assert total_denials == total
        assert exact_counts[address] >= 0.005 * total
        assert abs(denials - exact_counts[address]) <= 0.005 * total
