"""Run individual conversion steps on a data folder to trace how a price was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.fx.conversion import (
    attach_rules,
    attach_spots,
    convert_prices,
    outright_price,
    select_spot_rates,
)
from tickloom.fx.parsing import parse_text_prices
from tickloom.operators.sorting import sort_nulls_last
from tickloom.sources.readers import read_fx, read_table, read_tables


def feed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed timestamp of each entry in the text price feed."""
    parsed = parse_text_prices(read_table(spark, folder, "fx_text_prices"))
    return parsed.select("entry_id", "ts_text", "ts")


def quoted_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spot columns used in conversion, plus the analyst-facing `timestamp_preceding`."""
    spots = select_spot_rates(read_table(spark, folder, "fx_spots"))
    return spots.withColumn("timestamp_preceding", F.col("ts"))


def prices_in_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices sorted by publication time and `price_id`, with nulls last."""
    prices = read_table(spark, folder, "fx_prices").select("price_id", "ts", "ccy_pair")
    return sort_nulls_last(prices, ["ts", "price_id"])


def prices_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price with its pair's rule, if any."""
    prices, rules = read_tables(spark, folder, "fx_prices", "fx_rules")
    return attach_rules(prices.select("price_id", "ccy_pair"), rules)


def prices_with_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price with its pair's latest spot rate from the preceding hour."""
    return prices_with_spot_times(spark, folder).drop("timestamp_preceding")


def prices_with_spot_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price with the rate and timestamp of its matched spot."""
    prices, spots = read_tables(spark, folder, "fx_prices", "fx_spots")
    price_keys = prices.select("price_id", "ccy_pair", "ts")
    return attach_spots(price_keys, spots, spot_time="timestamp_preceding")


def formula_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the outright price formula to every price, regardless of `convert_price`."""
    return _load_and_convert_prices(spark, folder).select(
        "price_id", outright_price().alias("formula_price")
    )


def final_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the original and new prices, which are equal where no conversion is needed."""
    return _load_and_convert_prices(spark, folder).select(
        "price_id", "convert_price", "price", "new_price"
    )


def price_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversion comment for each price."""
    return _load_and_convert_prices(spark, folder).select("price_id", "comments")


def analyst_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the analyst-facing comment for each price, which flags every missing spot."""
    return convert_prices(*read_fx(spark, folder), for_analysts=True).select(
        "price_id", "comments"
    )


def unexplained_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices with a null `new_price` and no comment explaining why."""
    meets_spot_requirement = (
        ~F.col("convert_price") | F.col("spot_mid_rate").isNotNull()
    )
    is_unexplained = F.col("convert_price").isNotNull() & meets_spot_requirement
    gaps = _load_and_convert_prices(spark, folder).where(
        F.col("new_price").isNull() & is_unexplained
    )
    return gaps.select(
        "price_id", "ccy_pair", "price", "conversion_factor", "spot_mid_rate"
    )


def _load_and_convert_prices(spark: SparkSession, folder: str) -> DataFrame:
    return convert_prices(*read_fx(spark, folder))
