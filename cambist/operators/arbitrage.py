"""Detect arbitrage: chains of same-day conversions that yield a profit.

Enumerating every cycle for a date is infeasible, so this module uses a cycle basis. A spanning
forest of the date's quotes assigns one price to each currency. Each non-tree quote forms exactly
one fundamental cycle, and every other cycle is a sum of those. A date is therefore arbitrage-free
if and only if all its fundamental cycles are, and there are fewer of them than quotes. The gain
of any route is bounded by the combined gain of its fundamental cycles, however small each is.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.operators.consistency import TOLERANCE
from cambist.operators.conversions import conversion_edges
from cambist.operators.generic.graphs import (
    local_shortest_path_forest,
    shortest_path_forest,
)
from cambist.operators.generic.joins import splittable_join
from cambist.operators.generic.shuffles import repartition_by_size
from cambist.operators.quality import is_spike, with_local_median
from cambist.operators.quotes import PAIR_KEYS, pair_date_window
from cambist.sources.scratch import materialize

# Maximum relative rounding error of a quote with five significant digits.
ROUNDING_ERROR = 5e-5

# Dates with up to this many quotes build their forest in a single task; larger dates use joins.
MAX_QUOTES_PER_TASK = 1_000_000

_QUOTE_KEY = ["date", *PAIR_KEYS]
_TREE_POSITION_TYPE = (
    "struct<via: string, inverted: boolean, log_price: double, path: array<string>>"
)
_BATCH_ROWS = 10_000


def arbitrage_cycles(
    quotes: DataFrame,
    tolerance: float = TOLERANCE,
    rounding_error: float = ROUNDING_ERROR,
    task_quotes: int = MAX_QUOTES_PER_TASK,
) -> DataFrame:
    """Return one row per fundamental cycle in a chain whose gain exceeds ``tolerance``.

    Quotes can be used in both directions. A cycle above the tolerance is a chain on its own.
    Cycles within the tolerance are combined into one more chain per connected component, and
    ``chain_gain`` is the total gain of the row's chain. Every date with a route above the
    tolerance is therefore reported. Gains of up to ``rounding_error`` per leg are treated as noise.

    ``route`` lists the currencies in the profitable direction, ``legs`` counts the conversions
    and ``gain`` is the profit per unit. ``suspects`` counts the cycle's quotes that appear in no
    consistent cycle. One of them is blamed as the likely cause, and ``evidence`` gives the reason:

    * ``spike``: it is an outlier relative to the pair's neighbouring dates;
    * ``frozen``: it is unchanged since the pair's previous date;
    * ``cycles``: it has the highest count of profitable cycles, with ties broken by movement.

    ``fair_rate`` is the rate of the blamed quote at which the cycle would break even.
    ``task_quotes`` limits a date's quotes held in one task and does not affect the result.
    """
    quotes = materialize(quotes.select(*_QUOTE_KEY, "rate"))
    classified_edges = materialize(
        _classify_edges(_with_tree_positions(quotes, task_quotes))
    )
    forest = classified_edges.where(F.isnotnull("branch")).select("date", "branch.*")
    non_tree_edges = classified_edges.where(F.isnull("branch")).select(
        "date", "closes.*"
    )
    fundamental_cycles = _with_chain_gain(non_tree_edges, tolerance, rounding_error)
    legs = _legs_of_profitable_cycles(fundamental_cycles, forest, tolerance)
    cycle_counts = legs.groupBy(*_QUOTE_KEY).agg(
        F.count("*").alias("profitable_cycles")
    )

    evidence = F.col("evidence")
    log_gain = F.col("cycle.log_gain")
    suspect_rank = F.struct(
        "is_suspect",
        (evidence == "spike").alias("is_spike"),
        (evidence == "frozen").alias("is_frozen"),
        "profitable_cycles",
        "movement",
        *PAIR_KEYS,
        "rate",
        evidence,
        (F.col("rate") / F.exp(_signed_log(log_gain))).alias("fair_rate"),
    )
    cycles = (
        splittable_join(legs, _with_history_evidence(cycle_counts, quotes), _QUOTE_KEY)
        .groupBy("date", "cycle")
        .agg(
            F.count("*").alias("legs"),
            F.count_if("is_suspect").alias("suspects"),
            F.max(suspect_rank).alias("blamed"),
        )
    )
    return cycles.select(
        "date",
        "cycle.route",
        "legs",
        F.expm1(F.abs(log_gain)).alias("gain"),
        F.expm1("cycle.chain_log_gain").alias("chain_gain"),
        "suspects",
        F.col("blamed.base_currency").alias("blamed_base"),
        F.col("blamed.target_currency").alias("blamed_target"),
        F.col("blamed.rate").alias("blamed_rate"),
        "blamed.fair_rate",
        "blamed.evidence",
    )


def _with_tree_positions(quotes: DataFrame, task_quotes: int) -> DataFrame:
    """Return each quote's ``log_rate`` and the tree positions of its ``base`` and ``target``.

    Join-based traversal shuffles the edges once per hop, so it is only used for oversized dates.
    """
    degrees = materialize(conversion_edges(quotes).groupBy("node").count())
    quote_counts = materialize(quotes.groupBy("date").count())
    fits_in_task = F.col("count") <= task_quotes
    small_dates = quote_counts.where(fits_in_task)
    large_dates = quote_counts.where(~fits_in_task)
    positions = _tree_positions_in_tasks(
        quotes.join(small_dates, "date", "left_semi"), degrees
    )
    if large_dates.isEmpty():
        return positions
    return positions.unionByName(
        _tree_positions_by_joins(quotes.join(large_dates, "date", "left_semi"), degrees)
    )


def _tree_positions_in_tasks(quotes: DataFrame, degrees: DataFrame) -> DataFrame:
    log_rates = quotes.select(*_QUOTE_KEY, F.log("rate").alias("log_rate"))
    position_cols = dict.fromkeys(
        ("base", "target"), F.lit(None).cast(_TREE_POSITION_TYPE)
    )
    return (
        log_rates.join(degrees.toDF("base_currency", "base_links"), "base_currency")
        .join(degrees.toDF("target_currency", "target_links"), "target_currency")
        .transform(repartition_by_size, "date")
        .groupBy("date")
        .applyInArrow(
            _tree_positions_for_date, log_rates.withColumns(position_cols).schema
        )
    )


def _tree_positions_for_date(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute tree positions for one date's quotes, as defined by :func:`_build_price_forest`."""
    quotes = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(
        [chunk for name in PAIR_KEYS for chunk in quotes[name].chunks]
    )
    codes = endpoints.unique().sort()
    # The edge list holds all forward edges, followed by all inverted edges.
    node_ids = pc.index_in(endpoints, codes).to_numpy()
    log_rates = np.concatenate([quotes["log_rate"], pc.negate(quotes["log_rate"])])
    degrees = np.zeros(len(codes), np.int64)
    degrees[node_ids] = np.concatenate([quotes["base_links"], quotes["target_links"]])
    rank = np.argsort(np.argsort(-degrees, kind="stable"))
    hops, parent_edge = local_shortest_path_forest(
        node_ids, np.roll(node_ids, len(quotes)), rank
    )

    parent = node_ids[parent_edge]
    log_price = np.zeros(len(codes))
    offsets = np.concatenate([[0], np.cumsum(hops + 1)])
    path_nodes = np.empty(offsets[-1], np.int32)
    ancestor = np.arange(len(codes))
    for level in range(hops.max() + 1):
        at_next_level = hops == level + 1
        has_ancestor = hops >= level
        log_price[at_next_level] = (
            log_price[parent[at_next_level]] + log_rates[parent_edge[at_next_level]]
        )
        path_nodes[offsets[1:][has_ancestor] - 1 - level] = ancestor[has_ancestor]
        ancestor = parent[ancestor]
    position_fields = {
        "via": codes.take(pa.array(parent, mask=parent_edge < 0)),
        "inverted": pa.array(parent_edge >= len(quotes)),
        "log_price": pa.array(log_price, from_pandas=True),
        "path": pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), codes.take(path_nodes)
        ),
    }
    positions = pa.StructArray.from_arrays(
        list(position_fields.values()), list(position_fields)
    )

    for start in range(0, len(quotes), _BATCH_ROWS):
        batch = quotes.select([*_QUOTE_KEY, "log_rate"]).slice(start, _BATCH_ROWS)
        for name, indices in zip(("base", "target"), np.split(node_ids, 2)):
            batch = batch.append_column(
                name, positions.take(indices[start : start + _BATCH_ROWS])
            )
        yield from batch.combine_chunks().to_batches()


def _tree_positions_by_joins(quotes: DataFrame, degrees: DataFrame) -> DataFrame:
    forest = materialize(_build_price_forest(quotes, degrees))

    def select_positions(currency_col: str, position_col: str) -> DataFrame:
        position = F.struct("via", "inverted", "log_price", "path")
        return forest.select(
            "date", F.col("node").alias(currency_col), position.alias(position_col)
        )

    joined = quotes.join(
        select_positions("base_currency", "base"), ["date", "base_currency"]
    )
    joined = joined.join(
        select_positions("target_currency", "target"), ["date", "target_currency"]
    )
    return joined.select(*_QUOTE_KEY, F.log("rate").alias("log_rate"), "base", "target")


def _build_price_forest(quotes: DataFrame, degrees: DataFrame) -> DataFrame:
    """Compute each currency's ``path`` from its root and ``log_price`` relative to it, per date.

    ``inverted`` is true if the edge from the parent (``via``) runs against the quote's direction.
    Each component is rooted at its most quoted currency, which keeps paths and cycles short.
    """
    edges = conversion_edges(quotes, "date")
    candidate_roots = (
        edges.join(degrees.toDF("neighbour", "rival"), "neighbour")
        .groupBy("date", "node")
        .agg(F.max("rival").alias("rival"))
        .join(degrees, "node")
        .where(F.col("count") >= F.col("rival"))
    )
    root_state = {
        "rank": F.struct((-F.col("count")).alias("rarity"), "node"),
        "came_inverted": F.lit(False),
        "log_price": F.lit(0.0),
        "path": F.array("node"),
    }
    edge_updates = {
        "came_inverted": F.col("inverted"),
        "log_price": F.col("log_price") + _signed_log(F.log("rate")),
        "path": F.concat("path", F.array("neighbour")),
    }
    forest = shortest_path_forest(
        edges, candidate_roots.withColumns(root_state), ["date"], edge_updates
    )
    return forest.drop("rank", "hops").withColumnRenamed("came_inverted", "inverted")


def _classify_edges(positioned_quotes: DataFrame) -> DataFrame:
    """Classify each quote as a tree edge (``branch``) or a cycle-closing edge (``closes``).

    A cycle runs from the lowest common ancestor (``fork``) along ``way_out`` to the base, across
    the quote, and along ``way_back`` from the target to that ancestor. Both paths exclude it.
    """

    def build_tree_edge(currency_col: str, side: str) -> Column:
        return F.struct(
            F.col(currency_col).alias("node"), f"{side}.via", f"{side}.inverted"
        )

    reaches_target = F.col("target.via").eqNullSafe(F.col(PAIR_KEYS[0])) & ~F.col(
        "target.inverted"
    )
    reaches_base = F.col("base.via").eqNullSafe(F.col(PAIR_KEYS[1])) & F.col(
        "base.inverted"
    )
    cycle = F.struct(
        *PAIR_KEYS,
        F.element_at("base.path", 1).alias("root"),
        F.element_at(F.array_intersect("base.path", "target.path"), -1).alias("fork"),
        F.array_except("base.path", "target.path").alias("way_out"),
        F.reverse(F.array_except("target.path", "base.path")).alias("way_back"),
        (F.col("base.log_price") + F.col("log_rate") - F.col("target.log_price")).alias(
            "log_gain"
        ),
    )
    return positioned_quotes.select(
        "date",
        F.when(reaches_target, build_tree_edge(PAIR_KEYS[1], "target"))
        .when(reaches_base, build_tree_edge(PAIR_KEYS[0], "base"))
        .alias("branch"),
        F.when(~reaches_target & ~reaches_base, cycle).alias("closes"),
    )


def _with_chain_gain(
    cycles: DataFrame, tolerance: float, rounding_error: float
) -> DataFrame:
    """Add ``chain_log_gain``, summing gains between rounding error and tolerance per component."""
    abs_log_gain = F.abs("log_gain")
    leg_count = F.size("way_out") + F.size("way_back") + 1
    is_low_gain = (abs_log_gain > leg_count * rounding_error) & (
        abs_log_gain <= math.log1p(tolerance)
    )
    totals = (
        cycles.where(is_low_gain)
        .groupBy("date", "root")
        .agg(F.sum(abs_log_gain).alias("together"))
    )
    low_gain_cycles = splittable_join(
        cycles.where(is_low_gain), totals, ["date", "root"]
    )
    other_cycles = cycles.where(~is_low_gain.eqNullSafe(True)).withColumn(
        "together", abs_log_gain
    )
    return low_gain_cycles.unionByName(other_cycles).withColumnRenamed(
        "together", "chain_log_gain"
    )


def _legs_of_profitable_cycles(
    cycles: DataFrame, forest: DataFrame, tolerance: float
) -> DataFrame:
    """Return one row per profitable ``cycle`` and quote, with ``inverted`` and ``is_suspect``."""
    log_gain, node = F.col("log_gain"), F.col("node")
    cycle_nodes = F.concat(F.array("fork"), "way_out", "way_back", F.array("fork"))
    route = F.concat_ws(
        " > ", F.when(log_gain > 0, cycle_nodes).otherwise(F.reverse(cycle_nodes))
    )
    is_profitable = F.col("chain_log_gain") > math.log1p(tolerance)
    cycle = F.when(
        is_profitable,
        F.struct(*PAIR_KEYS, log_gain, "chain_log_gain", route.alias("route")),
    )

    # Each node identifies its incoming tree edge; a null node identifies the cycle-closing edge.
    # Consistent cycles get a null key, so they deduplicate to at most two rows per date and node.
    cycle_edges = materialize(
        cycles.withColumn("cycle", cycle)
        .withColumn(
            "node", F.explode(F.concat("way_out", "way_back", F.array(F.lit(None))))
        )
        .select(
            "date", "cycle", node, F.array_contains("way_back", node).alias("backwards")
        )
        .distinct()
    )
    consistent_edges = (
        cycle_edges.where(F.isnull("cycle")).groupBy("date", "node").count()
    )
    tree_edges = forest.join(consistent_edges, ["date", "node"], "left")
    legs = splittable_join(
        cycle_edges.where(F.isnotnull("cycle")), tree_edges, ["date", "node"], "left"
    )

    inverted, via = F.col("inverted"), F.col("via")
    leg_quotes = legs.select(
        "date",
        "cycle",
        F.coalesce(
            F.when(inverted, node).otherwise(via), f"cycle.{PAIR_KEYS[0]}"
        ).alias(PAIR_KEYS[0]),
        F.coalesce(
            F.when(inverted, via).otherwise(node), f"cycle.{PAIR_KEYS[1]}"
        ).alias(PAIR_KEYS[1]),
        (inverted != F.col("backwards")).eqNullSafe(True).alias("inverted"),
        F.isnull("count").alias("is_suspect"),
    )
    return materialize(leg_quotes)


def _with_history_evidence(cycle_counts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``evidence`` and ``movement`` from rate history to each quote in a profitable cycle."""
    # Unlike a join, union and aggregate needs no shuffle beyond the one for the window functions.
    quotes_with_counts = (
        quotes.unionByName(cycle_counts, allowMissingColumns=True)
        .transform(repartition_by_size, *PAIR_KEYS)
        .groupBy(*_QUOTE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("rate", "profitable_cycles")))
    )
    is_frozen = F.col("rate") == F.lag("rate").over(pair_date_window())
    evidence = F.when(is_spike(), "spike").when(is_frozen, "frozen").otherwise("cycles")
    quotes_with_evidence = with_local_median(quotes_with_counts).select(
        *quotes_with_counts.columns,
        evidence.alias("evidence"),
        F.abs(F.log("ratio")).alias("movement"),
    )
    return quotes_with_evidence.where(F.isnotnull("profitable_cycles"))


def _signed_log(log_value: Column) -> Column:
    """Negate ``log_value`` when the quote is used in the inverted direction."""
    return F.when(F.col("inverted"), -log_value).otherwise(log_value)
