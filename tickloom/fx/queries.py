"""Predefined FX reports that read their inputs from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import REPORT_HOURS
from tickloom.fx import covariance, cross_rates, outcomes, rules, spot_choice, spot_feed
from tickloom.fx.conversion import convert_prices
from tickloom.sources.readers import read_fx, read_table, read_tables


def fx_conversion_dated_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each price using the rule in effect at its timestamp."""
    changes = read_table(spark, folder, "fx_rule_changes")
    converted = rules.convert_by_effective_rules(*read_fx(spark, folder), changes)
    return converted.select(
        "price_id", "change_id", "spot_mid_rate", "new_price", "comments"
    )


def fx_late_spot_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices that need restating because of a late-arriving spot."""
    return spot_choice.late_spot_restatements(*read_fx(spark, folder))


def latest_spot_any_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price with its pair's latest spot and that spot's age, without an age limit."""
    return spot_choice.spot_ages(*read_tables(spark, folder, "fx_prices", "fx_spots"))


def spot_tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count each pair's prices that match a spot rate at different as-of join tolerances."""
    return spot_choice.tolerance_sweep(*read_fx(spark, folder))


def price_preceding_hour_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the spot rates in the hour preceding each price."""
    return spot_choice.preceding_spots(
        *read_tables(spark, folder, "fx_prices", "fx_spots")
    )


def approx_spot_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate age percentiles and the maximum age of each pair's matched spots."""
    return spot_choice.spot_age_quantiles(
        *read_tables(spark, folder, "fx_prices", "fx_spots")
    )


def fx_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count conversion outcomes per pair and day, with totals."""
    return outcomes.summarise_outcomes(convert_prices(*read_fx(spark, folder)))


def unsupported_pairs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return unsupported pairs with their price counts and suggested matches."""
    return outcomes.find_unsupported_pairs(*read_fx(spark, folder))


def converted_price_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly OHLC bars from each pair's converted prices."""
    return outcomes.build_hourly_bars(convert_prices(*read_fx(spark, folder)))


def converted_price_rolling_stdev(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling standard deviation of each pair's hourly closes."""
    return outcomes.compute_close_deviations(converted_price_hourly_bars(spark, folder))


def conversion_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of each pair's converted prices for manual review."""
    return outcomes.draw_audit_sample(*read_fx(spark, folder)).select(
        "price_id",
        "ccy_pair",
        "ts",
        "price",
        "spot_mid_rate",
        "new_price",
        "pair_prices",
    )


def spot_outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's spot feed outages with the number of prices left without a spot."""
    return spot_feed.outage_impact(*read_tables(spark, folder, "fx_spots", "fx_prices"))


def spot_hourly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample spot ticks to a dense hourly series with time-weighted rates."""
    return spot_feed.hourly_rates(
        *read_tables(spark, folder, "fx_spots", "fx_rules"), REPORT_HOURS
    )


def sigma_clipped_spot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pair's daily spot rate mean and standard deviation, excluding outliers."""
    return spot_feed.sigma_clipped_daily_stats(read_table(spark, folder, "fx_spots"))


def fx_cross_rate_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Convert prices that lack a spot rate using a cross rate through the base currency."""
    return cross_rates.cross_rate_fallback(*read_fx(spark, folder))


def currency_routes_to_base(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each currency's hourly rate to the base currency via the shortest path of pairs."""
    return cross_rates.find_routes_to_base(
        read_table(spark, folder, "fx_spots"), REPORT_HOURS
    )


def spot_return_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily realised covariances and correlations of five-minute returns.

    Only pairs with a rule are included.
    """
    return covariance.realised_covariances(
        *read_tables(spark, folder, "fx_spots", "fx_rules")
    )
