"""Currency conversion using as-of rates, cross rates and multi-hop routes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.times import format_month
from cambist.functions.values import explode_rows
from cambist.operators.generic.graphs import connected_components, shortest_path_forest
from cambist.operators.generic.joins import splittable_join
from cambist.operators.quotes import newest_quotes, filter_valid_rates
from cambist.sources.scratch import materialize


def convert_as_of(
    amounts: DataFrame, quotes: DataFrame, base: str, targets: Sequence[str]
) -> DataFrame:
    """Convert each row's ``value`` from ``base`` into every target, at the rate as of its ``day``.

    Uses the latest quote on or before the day, regardless of age. The result has one row per input
    row and target, with ``target_currency``, ``quote_date``, ``rate`` and ``amount``; the last
    three are null if there is no such quote.

    Rates are looked up once per distinct day. The lookup table has one row per calendar day and
    target and is broadcast, so the amounts are never shuffled.
    """
    amounts_by_target = amounts.withColumn(
        "target_currency", F.explode(F.lit(list(targets)))
    )
    matching_quotes = quotes.filter(
        (F.col("base_currency") == base) & F.col("target_currency").isin(*targets)
    ).select(
        "target_currency",
        F.to_date("date").alias("day"),
        F.struct(F.col("date").alias("quote_date"), "rate").alias("quote"),
    )
    keys = ["target_currency", "day"]
    timeline = (
        amounts_by_target.select(*keys)
        .distinct()
        .unionByName(matching_quotes, allowMissingColumns=True)
    )
    as_of_window = Window.partitionBy("target_currency").orderBy("day")
    as_of_rates = (
        timeline.withColumn("latest", F.max("quote").over(as_of_window))
        .filter(F.isnull("quote"))
        .select(*keys, "latest.*")
    )
    joined = amounts_by_target.join(F.broadcast(as_of_rates), keys, "left")
    return joined.withColumn("amount", F.col("value") * F.col("rate"))


def rebase(quotes: DataFrame, unit: str = "USD") -> DataFrame:
    """Restate every currency against ``unit`` on each date, via a base that quotes both.

    Returns ``date``, ``currency``, ``per_unit`` and ``via_base``. A direct quote is preferred;
    otherwise the alphabetically first base is used.
    """
    base = F.col("base_currency")
    target = F.col("target_currency")
    non_identity_quotes = quotes.filter(base != target)
    unit_rates = non_identity_quotes.filter(target == unit).select(
        "base_currency", "date", F.col("rate").alias("unit_rate")
    )
    unit_rate = F.when(base == unit, 1.0).otherwise(F.col("unit_rate"))
    # The base currency itself is priced by inverting its quote to the unit currency.
    target_is_unit = target == unit
    cross_rates = non_identity_quotes.join(
        unit_rates, ["base_currency", "date"], "left"
    ).select(
        "date",
        F.when(target_is_unit, base).otherwise(target).alias("currency"),
        (base != unit).alias("is_indirect"),
        base.alias("via_base"),
        (F.when(target_is_unit, 1.0).otherwise(F.col("rate")) / unit_rate).alias(
            "per_unit"
        ),
    )
    return (
        cross_rates.filter(F.isnotnull("per_unit"))
        .groupBy("date", "currency")
        .agg(F.min(F.struct("is_indirect", "via_base", "per_unit")).alias("best"))
        .select("date", "currency", "best.per_unit", "best.via_base")
    )


def conversion_edges(quotes: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each quote into a forward and an ``inverted`` edge from ``node`` to ``neighbour``."""
    directions = [
        {
            "node": "base_currency",
            "neighbour": "target_currency",
            "inverted": F.lit(False),
        },
        {
            "node": "target_currency",
            "neighbour": "base_currency",
            "inverted": F.lit(True),
        },
    ]
    return quotes.select(*extra_cols, "rate", explode_rows(directions))


def convert_along_edge(amount_col: str) -> Column:
    """Convert ``amount_col`` along one edge from :func:`conversion_edges`."""
    rate = F.col("rate")
    return F.when(F.col("inverted"), F.col(amount_col) / rate).otherwise(
        F.col(amount_col) * rate
    )


def conversion_routes(rates: DataFrame, unit: str = "EUR") -> DataFrame:
    """Price every currency reachable from ``unit`` along the shortest path of latest quotes.

    Returns ``currency``, ``hops``, ``via`` and ``per_unit``. A quote is inverted only where the
    pair is not quoted in the direction of traversal.
    """
    edges = materialize(conversion_edges(newest_quotes(rates)))
    root_state = {"node": unit, "rank": 0, "arrived_inverted": False, "per_unit": 1.0}
    roots = rates.sparkSession.range(1).withColumns(
        {k: F.lit(v) for k, v in root_state.items()}
    )
    edge_updates = {
        "arrived_inverted": F.col("inverted"),
        "per_unit": convert_along_edge("per_unit"),
    }
    routes = shortest_path_forest(edges, roots, [], edge_updates)
    return routes.select(F.col("node").alias("currency"), "hops", "via", "per_unit")


def currency_groups(rates: DataFrame) -> DataFrame:
    """Find each month's connected components of mutually convertible currencies."""
    edges = filter_valid_rates(rates).select(
        format_month("date").alias("month"),
        F.col("base_currency").alias("a"),
        F.col("target_currency").alias("b"),
    )
    members = connected_components(edges, ["month"]).toDF(
        "month", "currency", "group_code"
    )
    sizes = members.groupBy("month", "group_code").agg(F.count("*").alias("group_size"))
    return splittable_join(members, sizes, ["month", "group_code"])
