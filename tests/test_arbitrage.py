"""Tests for arbitrage detection in an otherwise consistent synthetic market with injected anomalies."""

import math
import random
from collections import defaultdict
from itertools import permutations

import pytest

from cambist import schemas
from cambist.operators.arbitrage import arbitrage_cycles
from cambist.plans import market as market_plans
from cambist.plans.shared_sql import QUOTES_CTE
from tests.builders import make_df
from tests.compare import connect

RING = [f"R{index}" for index in range(9)]
PAIRS = [
    *permutations(["EUR", "USD", "GBP", "JPY"], 2),
    *zip(RING, RING[1:] + RING[:1]),
    ("EUR", "LEAF"),
    ("SELF", "SELF"),
]
# Day of month -> (mispriced pair, multiplier applied to its true rate).
RATE_ANOMALIES = {
    3: (("EUR", "USD"), 10.0),
    5: (("GBP", "JPY"), 0.99),
    7: (("R1", "R2"), 0.1),
    9: (("EUR", "LEAF"), 10.0),
    11: (("SELF", "SELF"), 1.02),
    13: (("USD", "GBP"), 1.0005),
}
FROZEN_DAY, FROZEN_PAIR = 15, ("R6", "R7")


@pytest.fixture(scope="module")
def market() -> tuple[dict, dict]:
    """Return the true and quoted rates, each keyed by (day, pair)."""
    rng = random.Random(4)
    prices = {
        code: rng.uniform(0.5, 50)
        for code in sorted({c for pair in PAIRS for c in pair})
    }
    true_rates = {}
    for day in range(1, 21):
        prices = {
            code: price * rng.uniform(0.99, 1.01) for code, price in prices.items()
        }
        true_rates |= {
            (day, (base, target)): prices[target] / prices[base]
            for base, target in PAIRS
        }
    quoted_rates = true_rates | {
        (day, pair): true_rates[day, pair] * factor
        for day, (pair, factor) in RATE_ANOMALIES.items()
    }
    quoted_rates[FROZEN_DAY, FROZEN_PAIR] = true_rates[FROZEN_DAY - 1, FROZEN_PAIR]
    return true_rates, quoted_rates


@pytest.fixture(scope="module")
def cycles(spark, market) -> list:
    rows = [
        (*pair, rate, f"2024-01-{day:02d}") for (day, pair), rate in market[1].items()
    ]
    return arbitrage_cycles(make_df(spark, schemas.RATES, rows)).collect()


def get_cycle_day(cycle) -> int:
    return int(cycle.date[-2:])


def test_flags_exactly_the_profitable_anomalies(cycles):
    flagged = {
        (get_cycle_day(c), c.blamed_base, c.blamed_target, c.evidence) for c in cycles
    }
    assert flagged == {
        (3, "EUR", "USD", "spike"),
        (5, "GBP", "JPY", "cycles"),
        (7, "R1", "R2", "spike"),
        (11, "SELF", "SELF", "cycles"),
        (FROZEN_DAY, *FROZEN_PAIR, "frozen"),
    }


def test_finds_long_cycle_in_disconnected_component(cycles):
    (cycle,) = (c for c in cycles if get_cycle_day(c) == 7)
    assert (cycle.legs, cycle.suspects, cycle.gain) == (9, 9, pytest.approx(9.0))
    assert cycle.route == " > ".join(["R0", *reversed(RING)])


def test_fair_rate_matches_true_rate(cycles, market):
    for cycle in cycles:
        true_rate = market[0][
            get_cycle_day(cycle), (cycle.blamed_base, cycle.blamed_target)
        ]
        assert cycle.fair_rate == pytest.approx(true_rate)


def test_trading_each_route_yields_reported_gain(cycles, market):
    quoted_rates = market[1]

    def get_best_rate(day: int, start: str, end: str) -> float:
        inverse = 1 / quoted_rates.get((day, (end, start)), math.inf)
        return max(quoted_rates.get((day, (start, end)), 0), inverse)

    for cycle in cycles:
        path = cycle.route.split(" > ")
        assert path[0] == path[-1] and len(set(path)) == cycle.legs
        proceeds = math.prod(
            get_best_rate(get_cycle_day(cycle), *leg) for leg in zip(path, path[1:])
        )
        assert proceeds == pytest.approx(1 + cycle.gain)


@pytest.mark.parametrize(
    ("gain_per_leg", "found"), [(0.0009, 5), (0.00021, 5), (0.00019, 0)]
)
def test_chain_gain_compounds_over_all_legs_of_ring_around_hub(
    spark, gain_per_leg, found
):
    ring = RING[:5]
    rows = [("HUB", code, 1.0, "2024-01-02") for code in ring]
    rows += [
        (a, b, 1 + gain_per_leg, "2024-01-02")
        for a, b in zip(ring, ring[1:] + ring[:1])
    ]
    reported = arbitrage_cycles(make_df(spark, schemas.RATES, rows)).collect()
    assert [c.chain_gain for c in reported] == pytest.approx(
        [(1 + gain_per_leg) ** 5 - 1] * found
    )


def find_simple_cycles(
    rates_by_pair: dict[tuple[str, str], list[float]],
) -> dict[tuple, list[float]]:
    """Map every simple cycle to the possible proceeds of trading one unit around it."""
    proceeds_by_cycle = {}

    def extend_path(path: tuple, amounts: list[float]) -> None:
        for (start, end), rates in rates_by_pair.items():
            if start == path[-1] and end not in path[1:]:
                next_amounts = [amount * rate for amount in amounts for rate in rates]
                if end == path[0]:
                    proceeds_by_cycle[*path, end] = next_amounts
                else:
                    extend_path((*path, end), next_amounts)

    for currency in {start for start, _ in rates_by_pair}:
        extend_path((currency,), [1.0])
    return proceeds_by_cycle


def test_cycles_in_dirty_data_agree_with_brute_force(spark, awkward_dir):
    rates_by_date = defaultdict(lambda: defaultdict(list))
    with connect(awkward_dir) as connection:
        for base, target, date, rate, *_ in connection.sql(
            f"WITH {QUOTES_CTE} FROM quotes"
        ).fetchall():
            rates_by_date[date][base, target].append(rate)
            rates_by_date[date][target, base].append(1 / rate)
    all_cycles = {
        date: find_simple_cycles(edges) for date, edges in rates_by_date.items()
    }

    reported = market_plans.arbitrage_cycles(spark, awkward_dir).collect()

    for cycle in reported:
        path = tuple(cycle.route.split(" > "))
        assert cycle.chain_gain > 0.001 and {
            cycle.blamed_base,
            cycle.blamed_target,
        } <= set(path)
        assert pytest.approx(1 + cycle.gain) in all_cycles[cycle.date][path]
    profitable_dates = {
        date
        for date, routes in all_cycles.items()
        if max(map(max, routes.values())) > 1.001
    }
    assert profitable_dates and profitable_dates <= {cycle.date for cycle in reported}


def test_number_of_passes_is_independent_of_cycle_length(spark, shared):
    def count_tables_written(legs: int) -> int:
        initial_count = len(list(shared.iterdir()))
        rows = [(f"C{n}", f"C{(n + 1) % legs}", 1.1, "2024-01-02") for n in range(legs)]
        (cycle,) = arbitrage_cycles(make_df(spark, schemas.RATES, rows)).collect()
        assert (cycle.legs, cycle.gain) == (legs, pytest.approx(1.1**legs - 1))
        return len(list(shared.iterdir())) - initial_count

    assert count_tables_written(12) == count_tables_written(3)


def test_join_fallback_for_large_dates_matches_single_task_results(spark):
    rng = random.Random(7)
    codes = [*"ABCDEFGH", "a", "É", "Ａ", "\U0001d400", " A", ""]
    pairs = [(base, target) for base in [*codes, None] for target in codes]
    rows = [
        (*pair, rng.choice([1.0, 1.0, 1.0004, 1.2]), f"2024-01-{day:02d}")
        for day in range(1, 13)
        for pair in rng.sample(pairs, 6 + 3 * day)
    ]
    quotes = make_df(spark, schemas.RATES, rows)
    task_results = sorted(arbitrage_cycles(quotes).collect())
    assert len(task_results) > 50
    fallback_results = sorted(arbitrage_cycles(quotes, task_quotes=12).collect())
    for actual, expected in zip(fallback_results, task_results, strict=True):
        # Only chain_gain needs a tolerance: its last digits depend on floating-point summation order.
        chain_gain = pytest.approx(expected.chain_gain, rel=1e-12, abs=0)
        assert actual.asDict() == expected.asDict() | {"chain_gain": chain_gain}
