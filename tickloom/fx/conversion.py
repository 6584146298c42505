"""FX price conversion.

Some pairs are quoted in forward points, which are converted to an outright price as
`price / conversion_factor + spot_mid_rate`. Others are already outright and pass through.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR
from tickloom.functions.values import as_column, nan_to_null
from tickloom.operators.asof import asof_join
from tickloom.operators.lookup import lookup_join

SPOT_TOLERANCE = HOUR
PRICE_COLUMNS = ("price_id", "ts", "ccy_pair", "price")
RULE_COLUMNS = ("convert_price", "conversion_factor")

# Published reasons for a missing price. Downstream consumers match on these exact strings.
UNSUPPORTED = "ccy_pair not supported"
NO_SPOT = "no preceding data for spot rates"


def select_spot_rates(spots: DataFrame) -> DataFrame:
    """Select each spot's pair, timestamp and rate, replacing NaN rates with null."""
    return spots.select(
        "ccy_pair", "ts", nan_to_null("spot_mid_rate").alias("spot_mid_rate")
    )


def normalise_rules(rules: DataFrame) -> DataFrame:
    """Replace NaN conversion factors with null."""
    return rules.withColumn("conversion_factor", nan_to_null("conversion_factor"))


def attach_spots(
    prices: DataFrame,
    spots: DataFrame,
    tolerance: timedelta | None = SPOT_TOLERANCE,
    spot_time: str | None = None,
) -> DataFrame:
    """Add `spot_mid_rate` with an as-of join to the pair's latest spot within `tolerance`.

    The latest spot is used even if its rate is null, and ties resolve to the highest rate.
    `spot_time` names an optional output column for the matched spot's timestamp.
    """
    return asof_join(
        prices, select_spot_rates(spots), ["ccy_pair"], "ts", tolerance, spot_time
    )


def attach_rules(prices: DataFrame, rules: DataFrame, how: str = "left") -> DataFrame:
    """Add `convert_price` and `conversion_factor`, assuming at most one rule per pair."""
    rule_lookup = normalise_rules(rules).select("ccy_pair", *RULE_COLUMNS)
    return lookup_join(prices, rule_lookup, ["ccy_pair"], how)


def outright_price(rate: Column | str = "spot_mid_rate") -> Column:
    """Add scaled forward points to `rate`, returning null for a missing operand or zero factor."""
    return nan_to_null(F.try_divide("price", "conversion_factor") + as_column(rate))


def new_price() -> Column:
    """Return the original price if the rule disables conversion, otherwise the outright price."""
    return F.when(~F.col("convert_price"), nan_to_null("price")).otherwise(
        outright_price()
    )


def conversion_comment(flag_every_missing_spot: bool = False) -> Column:
    """Return the reason a price could not be converted, or an empty string.

    By default, a missing spot is flagged only when the conversion requires one.
    """
    is_spot_missing = F.col("spot_mid_rate").isNull()
    if not flag_every_missing_spot:
        is_spot_missing &= F.col("convert_price")
    is_unsupported = F.col("convert_price").isNull()
    return (
        F.when(is_unsupported, UNSUPPORTED).when(is_spot_missing, NO_SPOT).otherwise("")
    )


def convert_prices(
    prices: DataFrame,
    rules: DataFrame,
    spots: DataFrame,
    tolerance: timedelta = SPOT_TOLERANCE,
    for_analysts: bool = False,
) -> DataFrame:
    """Return every price with its rule, spot rate, `new_price` and `comments`.

    With `for_analysts`, also include the spot's timestamp as `timestamp_preceding` and flag
    missing spots even for prices that need no conversion.
    """
    spot_time = "timestamp_preceding" if for_analysts else None
    prices = prices.withColumn("price", nan_to_null("price"))
    # Join the rules after the as-of join so that it shuffles fewer columns.
    enriched_prices = attach_rules(
        attach_spots(prices, spots, tolerance, spot_time), rules
    )
    return enriched_prices.select(
        *(f"`{name}`" for name in prices.columns),
        *RULE_COLUMNS,
        "spot_mid_rate",
        *([spot_time] if spot_time else []),
        new_price().alias("new_price"),
        conversion_comment(flag_every_missing_spot=for_analysts).alias("comments"),
    )
