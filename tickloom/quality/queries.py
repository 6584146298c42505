"""Predefined data quality checks over a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import REPORT_HOURS
from tickloom.fx.conversion import convert_prices
from tickloom.fx.cross_rates import find_triangulation_breaks
from tickloom.fx.parsing import parse_rule_lines
from tickloom.operators.series import drop_null_keys
from tickloom.quality import gate, keys, spots
from tickloom.sources.readers import read_fx, read_snaps, read_table, read_tables
from tickloom.volatility.hourly import compute_hourly_deviations
from tickloom.volatility.snapshots import DEVIATIONS, QUOTES, SNAPSHOT_KEY

NATURAL_KEYS = {
    "fx_rules": ("ccy_pair",),
    "fx_prices": ("ccy_pair", "ts"),
    "fx_spots": ("ccy_pair", "ts"),
    "price_snaps": SNAPSHOT_KEY,
}
FEED_TIMES = {"fx_prices": "ts", "fx_spots": "ts", "price_snaps": "snap_time"}
ROW_ID_COLUMNS = {
    "fx_prices": ("price_id",),
    "price_snaps": ("snap_id",),
    "snap_corrections": ("correction_id",),
    "stdev_requests": ("request_id",),
}


def input_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the input checks for both jobs and return one result per check."""
    return gate.run_input_checks(*read_fx(spark, folder), read_snaps(spark, folder))


def key_uniqueness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each input's natural key is unique."""
    return _profile_table_keys(spark, folder, NATURAL_KEYS)


def label_uniqueness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each feed's row ids are unique. Redelivered messages cause duplicate ids."""
    return _profile_table_keys(spark, folder, ROW_ID_COLUMNS)


def repeated_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate pairs in each rule file and count the extra price rows they would produce."""
    lines, prices = read_tables(spark, folder, "fx_rule_lines", "fx_prices")
    rules = drop_null_keys(parse_rule_lines(lines), "ccy_pair")
    duplicates = keys.repeated_keys(rules, ["file_name", "ccy_pair"])
    extra_rows = F.zeroifnull("count") * (F.col("row_count") - 1)
    return duplicates.join(
        prices.groupBy("ccy_pair").count(), "ccy_pair", "left"
    ).select(*duplicates.columns, extra_rows.alias("surplus_prices"))


def resent_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices that duplicate an earlier row's pair, timestamp and value under a new id."""
    prices = read_table(spark, folder, "fx_prices")
    duplicates = keys.repeated_rows(prices, ["ts", "ccy_pair", "price"], "price_id")
    return duplicates.select(
        "price_id", "occurrence", F.col("first.price_id").alias("first_price_id")
    )


def check_conflicting_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Find timestamps with conflicting spot rates and count the affected prices."""
    return spots.find_conflicting_spots(
        *read_tables(spark, folder, "fx_spots", "fx_prices")
    )


def check_spot_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find isolated spot rates that spike above or below both neighbours."""
    return spots.find_spot_spikes(read_table(spark, folder, "fx_spots"))


def check_rate_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours where a cross rate deviates from the rate implied through the base currency."""
    return find_triangulation_breaks(
        read_table(spark, folder, "fx_spots"), REPORT_HOURS
    )


def feed_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize arrival delays per feed and day."""
    return _union_reports(
        {
            table: gate.summarize_arrival_delays(
                read_table(spark, folder, table), time_column
            )
            for table, time_column in FEED_TIMES.items()
        }
    )


def _profile_table_keys(
    spark: SparkSession, folder: str, keys_by_table: dict[str, tuple[str, ...]]
) -> DataFrame:
    return _union_reports(
        {
            name: keys.profile_key(read_table(spark, folder, name), keys_by_table[name])
            for name in keys_by_table
        }
    )


def _union_reports(reports_by_table: dict[str, DataFrame]) -> DataFrame:
    labelled_reports = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in reports_by_table.items()
    )
    return reduce(DataFrame.unionByName, labelled_reports)
