"""Tests for the physical plan properties that let the jobs scale on a cluster."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_df
from tickloom.defaults import REPORT_HOURS
from tickloom.functions.times import HOUR, MINUTE, timestamp_literal
from tickloom.fx.conversion import attach_spots, convert_prices
from tickloom.operators.lookup import BROADCAST_BYTES, fits_broadcast
from tickloom.sources.readers import read_fx, read_snaps
from tickloom.sources.sizes import SMALL_INPUT_BYTES
from tickloom.volatility.hourly import compute_hourly_deviations
from tickloom.volatility.queries import security_stdev_head
from tickloom.volatility.snapshots import get_mid_series


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@pytest.fixture(scope="module", params=["small input", "large input"])
def calculations(request, spark, sample_folder):
    if request.param == "large input":
        spark = spark.newSession()
        spark.conf.set(SMALL_INPUT_BYTES, -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return {
        "conversion": convert_prices(*read_fx(spark, sample_folder)),
        "deviations": compute_hourly_deviations(
            read_snaps(spark, sample_folder), REPORT_HOURS
        ),
    }


@pytest.mark.parametrize("name", ["conversion", "deviations"])
def test_main_calculations_sort_once_and_avoid_expensive_operators(calculations, name):
    plan = get_query_plan(calculations[name])
    assert plan.count("- Sort [") == 1
    for operator in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "SortMergeJoin",
        "SinglePartition",
    ):
        assert operator not in plan


def test_conversion_shuffles_once(calculations):
    assert (
        get_query_plan(calculations["conversion"]).count("Exchange hashpartitioning")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_folder):
    plan = get_query_plan(security_stdev_head(spark, sample_folder), "formatted")
    assert "EqualTo(security_id,id_44)" in plan
    assert "LessThanOrEqual(snap_time," in plan
    assert "received_at" not in plan


@pytest.mark.parametrize(
    "minutes",
    ["id", "0", "nullif(0, 0)"],
    ids=["spread out", "at one instant", "without a time"],
)
def test_skewed_pair_is_distributed_across_partitions(crowded_spark, minutes):
    ticks = crowded_spark.range(20_000).withColumns(
        {
            "ccy_pair": F.lit("AAABBB"),
            "ts": timestamp_literal(at(0)) + F.lit(MINUTE) * F.expr(minutes),
        }
    )
    matched_df = attach_spots(ticks, ticks.withColumn("spot_mid_rate", F.lit(1.0)))
    partition_stats = matched_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum("spot_mid_rate")
    )
    crowded_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_sizes = [row_count for _, row_count, _ in partition_stats.collect()]
    finally:
        crowded_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000


def test_high_volume_security_is_reduced_to_two_rows_per_hour(crowded_spark):
    snaps = crowded_spark.range(20_000).select(
        F.col("id").alias("snap_id"),
        F.lit("id_0").alias("security_id"),
        (timestamp_literal(at(0)) + F.lit(HOUR / 400) * F.col("id")).alias("snap_time"),
        F.lit(1.0).alias("mid"),
    )
    assert get_mid_series(snaps).count() == 2 * 50


def test_broadcast_eligibility_uses_size_in_bytes(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 10_000)
    assert fits_broadcast(create_df(session, "key string", [("short",)] * 100))
    assert not fits_broadcast(create_df(session, "key string", [("long" * 1000,)] * 3))
    assert not fits_broadcast(session.range(1000))
