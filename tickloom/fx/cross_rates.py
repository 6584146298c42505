"""Cross rates for unquoted pairs, triangulated through the base currency.

A pair `AAABBB` quotes units of BBB per AAA.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import is_positive, nan_to_null, positive_or_null
from tickloom.fx.conversion import (
    attach_rules,
    attach_spots,
    outright_price,
    select_spot_rates,
)
from tickloom.fx.spot_feed import sample_rates_hourly
from tickloom.operators.grid import Grid
from tickloom.operators.lookup import prune_unmatched
from tickloom.operators.series import keys_not_null, top_n_per_group
from tickloom.sources.scratch import materialize

BASE_CURRENCY = "ORV"
_PAIR_CODE_PATTERN = r"\A[A-Z]{6}\z"


def cross_rate_fallback(
    prices: DataFrame, rules: DataFrame, spots: DataFrame, base_ccy: str = BASE_CURRENCY
) -> DataFrame:
    """Convert prices that have no spot rate using a cross rate through the base currency.

    Each currency uses its direct quote against the base, falling back to the inverse quote.
    """
    first_ccy, second_ccy = _split_currency_pair()
    includes_base = (first_ccy == base_ccy) | (second_ccy == base_ccy)
    cross_rules = rules.where(F.col("convert_price") & _is_pair_code() & ~includes_base)
    cross_spots = prune_unmatched(spots, cross_rules.select("ccy_pair"), ["ccy_pair"])
    enriched_prices = attach_spots(
        attach_rules(prices, cross_rules, "inner"), cross_spots
    )
    price_cols = ["price_id", "ccy_pair", "ts", "price", "conversion_factor"]
    unmatched_prices = materialize(
        enriched_prices.where(~keys_not_null("spot_mid_rate")).select(*price_cols),
        "stranded",
    )

    base_lit = F.lit(base_ccy)
    leg_pairs = [
        F.concat(*pair)
        for c in (first_ccy, second_ccy)
        for pair in ((c, base_lit), (base_lit, c))
    ]
    legs = unmatched_prices.select(
        F.struct(*price_cols).alias("stranded"),
        "ts",
        F.posexplode(F.array(*leg_pairs)).alias("leg", "leg_pair"),
    ).withColumnRenamed("leg_pair", "ccy_pair")

    def rate_to_base(direct_leg: int) -> Column:
        direct_rate, inverse_rate = (
            F.max(F.when(F.col("leg") == leg, positive_or_null("spot_mid_rate")))
            for leg in (direct_leg, direct_leg + 1)
        )
        return F.coalesce(direct_rate, 1 / inverse_rate)

    return (
        attach_spots(legs, spots.where(includes_base))
        .select("stranded.*", "leg", "spot_mid_rate")
        .groupBy(*price_cols)
        .agg(nan_to_null(rate_to_base(0) / rate_to_base(2)).alias("cross_rate"))
        .withColumn("new_price", outright_price("cross_rate"))
        .drop("price", "conversion_factor")
    )


def find_routes_to_base(
    spots: DataFrame, hours: Grid, base_ccy: str = BASE_CURRENCY
) -> DataFrame:
    """Compute each currency's hourly rate to the base via the shortest path of non-stale quotes.

    A breadth-first search runs outwards from the base for all hours at once, with one join per
    hop, until no new currency is reached. Ties between shortest paths are broken alphabetically.
    """
    edges = materialize(
        _build_exchange_edges(spots, hours).where(F.col("currency") != base_ccy),
        "steps",
    )
    node_keys = ["at_hour", "currency"]
    frontier = edges.where(F.col("target") == base_ccy).select(
        *node_keys,
        F.array("currency", "target").alias("route"),
        F.array("step").alias("steps"),
    )
    routes_by_depth = [frontier]
    while not frontier.isEmpty():
        visited = reduce(DataFrame.unionByName, routes_by_depth).select(*node_keys)
        candidate_routes = edges.join(visited, node_keys, "left_anti").join(
            frontier.withColumnRenamed("currency", "target"), ["at_hour", "target"]
        )
        next_frontier = top_n_per_group(candidate_routes, node_keys, ["target"]).select(
            *node_keys,
            F.array_prepend("route", F.col("currency")).alias("route"),
            F.array_prepend("steps", F.col("step")).alias("steps"),
        )
        frontier = materialize(next_frontier, "routes")
        routes_by_depth.append(frontier)

    def apply_rate(amount: Column, step: Column) -> Column:
        return F.when(step["inverse"], amount / step["rate"]).otherwise(
            amount * step["rate"]
        )

    return reduce(DataFrame.unionByName, routes_by_depth).select(
        *node_keys,
        F.size("steps").alias("hops"),
        F.array_join("route", ">").alias("route"),
        F.aggregate("steps", F.lit(1.0), apply_rate).alias("base_rate"),
    )


def find_triangulation_breaks(
    spots: DataFrame, hours: Grid, max_gap: float = 0.02, base_ccy: str = BASE_CURRENCY
) -> DataFrame:
    """Find hourly rates whose relative difference from the implied cross rate exceeds `max_gap`.

    A break means one of the three rates is wrong or stale, even if each looks valid in isolation.
    """
    edges = materialize(_build_exchange_edges(spots, hours), "steps")
    rate = F.col("step.rate")
    is_inverse = F.col("step.inverse")
    base_rates = edges.where(F.col("target") == base_ccy).select(
        "at_hour",
        "currency",
        F.when(is_inverse, 1 / rate).otherwise(rate).alias("value"),
    )
    target_base_rates = base_rates.withColumnsRenamed(
        {"currency": "target", "value": "target_value"}
    )
    implied_rate = F.col("value") / F.col("target_value")
    return (
        edges.where(~is_inverse)
        .join(base_rates, ["at_hour", "currency"])
        .join(target_base_rates, ["at_hour", "target"])
        .select(
            "at_hour",
            F.concat("currency", "target").alias("ccy_pair"),
            rate.alias("spot_mid_rate"),
            implied_rate.alias("implied_rate"),
            (F.try_divide(rate, implied_rate) - 1).alias("gap"),
        )
        .where(F.abs("gap") > max_gap)
    )


def _build_exchange_edges(spots: DataFrame, hours: Grid) -> DataFrame:
    """Build hourly edges from `currency` to `target`, preferring direct quotes to inverse ones."""
    valid_rates = sample_rates_hourly(
        select_spot_rates(spots.where(_is_pair_code())), hours
    ).where(is_positive("spot_mid_rate"))
    first_ccy, second_ccy = _split_currency_pair()
    is_inverse = F.col("inverse")
    edges = valid_rates.withColumn("inverse", F.explode(F.lit([False, True]))).select(
        "at_hour",
        F.when(is_inverse, second_ccy).otherwise(first_ccy).alias("currency"),
        F.when(is_inverse, first_ccy).otherwise(second_ccy).alias("target"),
        F.struct(is_inverse, F.col("spot_mid_rate").alias("rate")).alias("step"),
    )
    return edges.groupBy("at_hour", "currency", "target").agg(
        F.min("step").alias("step")
    )


def _split_currency_pair() -> tuple[Column, Column]:
    return F.substring("ccy_pair", 1, 3), F.substring("ccy_pair", 4, 3)


def _is_pair_code() -> Column:
    return F.col("ccy_pair").rlike(_PAIR_CODE_PATTERN)
