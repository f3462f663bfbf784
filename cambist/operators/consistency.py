"""Inverse and triangular consistency checks for same-day quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambist.functions.times import format_month
from cambist.operators.generic.joins import splittable_join
from cambist.operators.generic.shuffles import repartition_by_size
from cambist.operators.quotes import PAIR_KEYS
from cambist.sources.scratch import materialize

TOLERANCE = 0.001


def inverse_mismatches(quotes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Find pairs and dates whose round-trip rate differs from 1 by more than ``tolerance``."""
    base = F.col("base_currency")
    target = F.col("target_currency")
    pair_rates = quotes.groupBy(
        F.least(base, target).alias("currency_a"),
        F.greatest(base, target).alias("currency_b"),
        "date",
    ).agg(
        F.max(F.when(base < target, F.col("rate"))).alias("rate_ab"),
        F.max(F.when(base > target, F.col("rate"))).alias("rate_ba"),
    )
    round_trips = pair_rates.withColumn(
        "round_trip", F.col("rate_ab") * F.col("rate_ba")
    )
    return round_trips.filter(F.abs(F.col("round_trip") - 1) > tolerance)


def triangle_mismatches(quotes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Find direct quotes from A to C that deviate from a same-day cross rate via B.

    Triangles are enumerated once over the distinct pairs, then joined to the rates. Rates are
    packed into one row per month, as per-rate currency codes and dates would dominate the shuffle.
    """
    non_identity_quotes = quotes.filter(
        F.col("base_currency") != F.col("target_currency")
    )
    routes = _daily_routes(materialize(_rates_by_month(non_identity_quotes)))
    deviation = F.abs(F.col("cross_rate") / F.col("rate") - 1)
    route_stats = routes.groupBy("a", "c", "month", "day", "rate").agg(
        F.count("*").alias("routes"),
        F.count_if(deviation > tolerance).alias("mismatches"),
        F.max(deviation).alias("worst_deviation"),
    )
    return route_stats.filter(F.col("mismatches") > 0).select(
        F.col("a").alias("base_currency"),
        F.col("c").alias("target_currency"),
        F.format_string("%s-%02d", "month", "day").alias("date"),
        "rate",
        "routes",
        "mismatches",
        "worst_deviation",
    )


def _rates_by_month(quotes: DataFrame) -> DataFrame:
    """Return one row per pair and month, with ``rates`` as a map by day (at most 31 entries)."""
    day = F.dayofmonth("date").cast("tinyint").alias("day")
    daily_rates = quotes.select(
        "rate", day, format_month("date").alias("month"), *PAIR_KEYS
    )
    rates = F.map_from_entries(F.sort_array(F.collect_list(F.struct("day", "rate"))))
    by_pair = repartition_by_size(daily_rates, *PAIR_KEYS, widening=2)
    return by_pair.groupBy(*PAIR_KEYS, "month").agg(rates.alias("rates"))


def _daily_routes(monthly_rates: DataFrame) -> DataFrame:
    """Return each route's daily ``cross_rate`` and the direct ``rate``, which is null if missing."""
    pairs = materialize(monthly_rates.select(*PAIR_KEYS).distinct())
    triangles = materialize(_find_triangles(pairs))
    # All three legs reuse this shuffle. It determines the parallelism of their joins, so scale
    # the partition count with the number of routes per pair.
    routes_per_pair = triangles.count() // max(pairs.count(), 1)
    shuffled = repartition_by_size(
        monthly_rates, *PAIR_KEYS, "month", widening=3 + routes_per_pair
    )

    def select_leg(start: str, end: str) -> DataFrame:
        return shuffled.toDF(start, end, "month", f"rates_{start}{end}")

    cross_rates = F.transform_values(
        "rates_ab", lambda day, rate: rate * F.col("rates_bc")[day]
    )
    monthly_routes = (
        triangles.join(monthly_rates.drop("rates").toDF("a", "c", "month"), ["a", "c"])
        .join(select_leg("a", "b"), ["a", "b", "month"])
        .join(select_leg("b", "c"), ["b", "c", "month"])
        .select("a", "c", "month", cross_rates.alias("cross_rates"))
        .join(select_leg("a", "c"), ["a", "c", "month"])
    )
    # The maps are never empty, but a plain explode would recompute the cross rates to check that.
    return (
        monthly_routes.select(
            "*", F.explode_outer("cross_rates").alias("day", "cross_rate")
        )
        .filter(F.isnotnull("cross_rate"))
        .withColumn("rate", F.col("rates_ac")[F.col("day")])
        .select("a", "c", "month", "day", "rate", "cross_rate")
    )


def _find_triangles(pairs: DataFrame) -> DataFrame:
    """Find all ``a, b, c`` for which a-c, a-b and b-c are quoted pairs.

    Joining on ``b`` would produce the Cartesian product of a hub's incoming and outgoing pairs.
    Instead, each pair a-c takes candidates from the smaller of a's targets and c's bases, and a
    semi join keeps those that close the triangle. For m pairs that is at most about m**1.5 rows.
    """
    pairs_ab = pairs.toDF("a", "b")
    pairs_bc = pairs.toDF("b", "c")
    pairs_ac = (
        pairs.toDF("a", "c")
        .transform(
            splittable_join,
            pairs_ab.groupBy("a").agg(F.count("*").alias("targets")),
            ["a"],
        )
        .transform(
            splittable_join,
            pairs_bc.groupBy("c").agg(F.count("*").alias("bases")),
            ["c"],
        )
    )
    fewer_targets = F.col("targets") <= F.col("bases")
    forward = (
        pairs_ac.filter(fewer_targets)
        .join(pairs_ab, "a")
        .join(pairs_bc, ["b", "c"], "left_semi")
    )
    backward = (
        pairs_ac.filter(~fewer_targets)
        .join(pairs_bc, "c")
        .join(pairs_ab, ["a", "b"], "left_semi")
    )
    return forward.unionByName(backward).select("a", "b", "c")
