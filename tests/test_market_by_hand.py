"""Tests for exchange rate analytics, using hand-computed boundary and tie-breaking cases."""

import math
from datetime import date

import pytest

from cambist import schemas
from cambist.operators import (
    consistency,
    conversions,
    documents,
    quality,
    quotes,
    risk,
    timeseries,
)
from tests.builders import at, make_rate_document, make_df, raw_zone
from tests.compare import assert_same_rows, collect_sorted_rows

LN2 = math.log(2)


def day(day_of_month: int) -> str:
    return f"2024-01-{day_of_month:02d}"


@pytest.fixture
def market(spark):
    """Return a quote factory: ``AB=[1, None, 2]`` creates A/B quotes for 1 and 3 January."""

    def make_quotes(**rates_by_pair: list):
        rows = [
            (*pair, float(rate), day(day_of_month), "a.json", at(0))
            for pair, rates in rates_by_pair.items()
            for day_of_month, rate in enumerate(rates, 1)
            if rate is not None
        ]
        return make_df(spark, schemas.EXCHANGE_RATES, rows)

    return make_quotes


def assert_result_rows(actual, expected: list[tuple], *columns: str) -> None:
    assert_same_rows(collect_sorted_rows(actual, *columns), expected)


def test_quotes_deduplicate_by_latest_load_then_highest_rate(spark):
    loads = [(9.0, 0), (1.0, 5), (2.0, 5), (math.nan, 9), (0.0, 9)]
    rows = [
        ("A", "B", rate, day(1), f"{n}.json", at(s))
        for n, (rate, s) in enumerate(loads)
    ]
    rates = make_df(spark, schemas.EXCHANGE_RATES, rows)
    assert_result_rows(quotes.get_current_quotes(rates), [(2.0,)], "rate")
    snapshots = [
        collect_sorted_rows(quotes.get_quotes_as_of(rates, at(s)), "rate")
        for s in (-1, 4.999999, 5)
    ]
    assert snapshots == [[], [(9.0,)], [(2.0,)]]


def test_latest_rates(market):
    assert_result_rows(
        timeseries.latest_rates(market(AB=[9, 2, None, 3], AC=[5])),
        [
            ("A", "B", day(4), 3.0, day(2), 1.5, 0),
            ("A", "C", day(1), 5.0, None, None, 3),
        ],
    )


def test_rolling_stats_are_null_until_window_is_full(market):
    assert_result_rows(
        timeseries.compute_rolling_stats(market(AB=[1, 2, None, 8]), length=2),
        [
            (day(1), None, None, None),
            (day(2), LN2, 1.5, None),
            (day(4), 2 * LN2, 5.0, LN2 / math.sqrt(2)),
        ],
        *("date", "log_return", "mean_2", "volatility_2"),
    )


def test_monthly_bars(market):
    bars = timeseries.compute_monthly_bars(market(AB=[2, 7, None, 1, 4]))
    assert_result_rows(bars, [("A", "B", "2024-01", 2.0, 7.0, 1.0, 4.0, 3.5, 4)])


def test_forward_fill_only_fills_gaps_between_quotes(market):
    assert_result_rows(
        timeseries.forward_fill_rates(market(AB=[None, 1, None, None, 2, None])),
        [(day(2), 1.0, 0), (day(3), 1.0, 1), (day(4), 1.0, 2), (day(5), 2.0, 0)],
        *("date", "rate", "age_days"),
    )


def test_top_movers_break_ties_by_currency_code(market):
    movers = timeseries.get_top_movers(
        market(BA=[2, 3], AC=[2, 1], AB=[2, 3], ZZ=[1, 2]), count=3
    )
    expected = [(1, "Z", "Z", 1.0), (2, "A", "B", 0.5), (3, "A", "C", -0.5)]
    assert_result_rows(movers, expected, "position", *quotes.PAIR_KEYS, "change")


def test_max_drawdown_picks_earliest_tie_and_recovers_at_prior_peak(market):
    assert_result_rows(
        timeseries.compute_max_drawdowns(
            market(AB=[4, 4, 2, 4, 8, 4], AC=[1, 1, 2], AD=[4, 1, 3])
        ),
        [
            ("A", "B", 0.5, day(1), day(3), day(4)),
            ("A", "C", 0.0, None, None, None),
            ("A", "D", 0.75, day(1), day(2), None),
        ],
    )


def test_correlations_require_matching_return_intervals(market):
    rates = market(AB=[1, 2, 1, 4], AC=[16, 4, 16, 1], AD=[3, 3, 3], AE=[1, None, 1, 4])
    assert_result_rows(
        timeseries.compute_return_correlations(rates, ("A", "B"), min_days=2),
        [("A", "B", 3, 1.0, 1.0), ("A", "C", 3, -1.0, -2.0), ("A", "D", 2, None, None)],
    )


def test_inverse_mismatches_exclude_deviation_equal_to_tolerance(market):
    rates = market(AB=[2, 2, 2, 2], BA=[0.625, 0.75, 0.25], AA=[9])
    actual = consistency.inverse_mismatches(rates, tolerance=0.25)
    assert_result_rows(
        actual, [("A", "B", day(2), 2.0, 0.75, 1.5), ("A", "B", day(3), 2.0, 0.25, 0.5)]
    )


def test_triangle_mismatches_count_all_routes_without_inverting_quotes(market):
    rates = market(
        AC=[4, 4], AB=[2, 2], BC=[2.5, 2.5], AD=[3], DC=[2, 2], EA=[1], EC=[99]
    )
    actual = consistency.triangle_mismatches(rates, tolerance=0.25)
    assert_result_rows(
        actual,
        [("A", "C", day(1), 4.0, 2, 1, 0.5), ("E", "C", day(1), 99.0, 1, 1, 95 / 99)],
    )


def test_triangle_mismatches_require_all_three_quotes_on_same_date(market):
    rates = market(AB=[None, 2, 2, 2], BC=[3, None, 3, 3], AC=[4, 4, None, 4])
    assert_result_rows(
        consistency.triangle_mismatches(rates), [("A", "C", day(4), 4.0, 1, 1, 0.5)]
    )


def test_triangle_mismatches_across_months_with_duplicates_and_nulls(spark):
    def make_triangle(
        a: str | None, b: str | None, c: str | None, quote_date: str | None, rate
    ) -> list:
        return [
            (a, b, 2.0, quote_date),
            (b, c, 3.0, quote_date),
            (a, c, rate, quote_date),
        ]

    def find_mismatches(rows: list[tuple]):
        rates = make_df(spark, schemas.EXCHANGE_RATES, rows)
        return consistency.triangle_mismatches(quotes.get_current_quotes(rates))

    direct_rates = {
        "0001-01-01": 1.0,
        "2023-01-31": 2.0,
        "2024-01-31": 3.0,
        "2024-02-29": 4.0,
    }
    rows = [
        row
        for quote_date, rate in direct_rates.items()
        for row in make_triangle("A", "", "C", quote_date, rate)
    ]
    rows += make_triangle("A", None, "C", day(2), 1.0) + make_triangle(
        "A", "B", None, day(3), 1.0
    )
    rows += make_triangle("A", "B", "C", None, 1.0) + make_triangle(
        "A", "B", "C", "2024-02-30", 1.0
    )
    rows += make_triangle("A", "B", "C", day(4), None)
    expected = [
        ("A", "C", quote_date, rate, 1, 1, 6 / rate - 1)
        for quote_date, rate in direct_rates.items()
    ]
    assert_result_rows(find_mismatches(rows * 2), expected)
    assert_result_rows(find_mismatches([]), [])


def test_rebase_prefers_direct_quote_then_lowest_base_code(market):
    rates = market(UX=[7], AU=[2], AX=[6], AY=[8, 8], BU=[4], BY=[4], UU=[3])
    expected = [("A", 0.5, "A"), ("B", 0.25, "B"), ("X", 7.0, "U"), ("Y", 4.0, "A")]
    assert_result_rows(
        conversions.rebase(rates, "U"), [(day(1), *row) for row in expected]
    )


def test_convert_as_of_uses_latest_quote_on_or_before_date(spark, market):
    rows = [(date(2024, 1, day_of_month), 10.0) for day_of_month in (1, 2, 3, 4)]
    amounts = make_df(spark, "day date, value double", rows)
    converted = conversions.convert_as_of(
        amounts, market(AB=[None, 2, None, 3]), "A", ["B"]
    )
    assert [
        row[1:] for row in collect_sorted_rows(converted, "day", "quote_date", "amount")
    ] == [
        (None, None),
        (day(2), 20.0),
        (day(2), 20.0),
        (day(4), 30.0),
    ]


def test_forecast_trains_only_on_data_before_test_date(market):
    # Training returns are 0.04, 0.02, 0.01 and the test return is 0.02; the last, 1, is an outlier.
    rates = market(
        AB=[math.exp(log_rate) for log_rate in (0, 0.04, 0.06, 0.07, 0.09, 1.09)],
        AC=[1] * 6,
    )
    assert_result_rows(
        risk.forecast_returns(rates, day(5), 2), [("A", "B", 2, 1, 0.5, 0.015, 0.02)]
    )
    assert_result_rows(risk.forecast_returns(rates, day(5), 3), [])


def test_quality_report(spark):
    rows = [("A", "B", rate, day(1)) for rate in (1.0, 1.0, 2.0, None, math.nan, 0.0)]
    rows += [
        ("A", "b", 1.0, "2024-02-30"),
        ("A", "b", -1.0, "2024-02-30"),
        (None, "B\n", 1.0, ""),
    ]
    report = quality.build_quality_report(make_df(spark, schemas.RATES, rows))
    assert_result_rows(
        report, [("A", 8, 1, 3, 2, 2, 6, 1), (None, 1, 0, 0, 1, 1, 0, 0)]
    )


def test_gaps_and_backfills_count_market_days_only(spark, market):
    rates = market(AB=[1, None, None, None, 1], CD=[1, 1, None, 1, 1, 1])
    assert_result_rows(quality.find_rate_gaps(rates), [("A", "B", day(2), day(4), 2)])

    ranges = [("A", day(2), day(5)), ("A", day(4), day(6)), ("Z", day(2), day(1))]
    requests = make_df(
        spark, schemas.FETCH_REQUESTS, [(1, at(0), "url", *params) for params in ranges]
    )
    backfills = quality.build_backfill_requests(requests, rates).drop("raw_key")
    assert_result_rows(backfills, [("A", day(2), day(4), 2), ("A", day(6), day(6), 1)])


def test_spike_requires_four_neighbours_and_ratio_outside_bounds(market):
    rates = market(AB=[4, 4, 6, 4, 4], AC=[4, 4, 7, 5, 5], AD=[4, 99, 4, 4])
    assert_result_rows(
        quality.find_rate_spikes(rates, (0.5, 1.5)),
        [("A", "C", day(3), 7.0, 4.5, 7 / 4.5)],
    )


def test_constant_rate_runs_span_missing_dates(market):
    actual = quality.find_constant_rate_runs(
        market(AB=[1, 1, None, 1, 2, 2, 1, 1, 1]), min_quotes=3
    )
    expected = [(day(1), day(4), 1.0, 3, False), (day(7), day(9), 1.0, 3, True)]
    assert_result_rows(actual.drop(*quotes.PAIR_KEYS), expected)


def test_reconciliation_uses_null_and_nan_safe_equality(spark):
    bodies = {
        "same.json": make_rate_document({"d": {"X": None, "Y": math.nan}}),
        "other.json": make_rate_document({"d": {"X": 1, "Y": 1}}),
        "new.json": make_rate_document({"d": {"X": 1}}),
        "empty.json": "{}",
    }
    stored_rates = [("X", None, "same"), ("Y", math.nan, "same")]
    stored_rates += [("X", 2.0, "other"), ("Z", 1.0, "other")]
    rows = [
        ("EUR", code, rate, "d", f"{name}.json") for code, rate, name in stored_rates
    ]
    rates = make_df(
        spark, schemas.EXCHANGE_RATES, [*rows, ("EUR", "X", 1.0, "d", "lost.json")]
    )
    assert_result_rows(
        documents.reconcile_with_table(
            documents.parse_documents(raw_zone(spark, bodies)), rates
        ),
        [
            ("same.json", "equal", 0, 0, 0),
            ("other.json", "different", 1, 1, 1),
            ("new.json", "not_loaded", 1, 0, 0),
            ("empty.json", "equal", 0, 0, 0),
            ("lost.json", "no_document", 0, 1, 0),
        ],
    )
