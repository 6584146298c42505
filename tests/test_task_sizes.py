"""Tests that the rows sorted per task stay bounded as tick volume per pair and hour grows."""

import pytest
from pyspark.sql import functions as F

from tests.builders import at
from tests.test_physical_plans import get_query_plan
from tickloom.functions.times import HOUR, timestamp_literal
from tickloom.fx.conversion import attach_spots
from tickloom.fx.spot_choice import preceding_spots
from tickloom.operators.skew import SMALL_GROUP_ROWS
from tickloom.sources.sizes import SMALL_INPUT_BYTES

TASK_ROWS = 500


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, -1)
    session.conf.set(SMALL_GROUP_ROWS, 50)
    session.conf.set("spark.tickloom.taskRows", TASK_ROWS)
    return session


def make_ticks(spark, per_hour, hours=4):
    """Build one pair's prices and spots at the same evenly spaced times, using row IDs as spot rates."""
    ticks = spark.range(per_hour * hours).withColumns(
        {
            "ccy_pair": F.lit("AAABBB"),
            "ts": timestamp_literal(at(0)) + F.lit(HOUR / per_hour) * F.col("id"),
        }
    )
    spots = ticks.withColumn("spot_mid_rate", F.col("id").cast("double"))
    return ticks.withColumnRenamed("id", "price_id"), spots


@pytest.mark.parametrize("calculate", [preceding_spots, attach_spots])
@pytest.mark.parametrize("per_hour", [1000, 4000])
def test_partition_size_stays_bounded_as_tick_volume_grows(
    session, calculate, per_hour
):
    df = calculate(*make_ticks(session, per_hour)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = df.toArrow()["task"].value_counts().field("counts").to_pylist()
    assert sum(partition_sizes) == 4 * per_hour
    assert max(partition_sizes) < 2 * TASK_ROWS


def test_hour_spanning_many_buckets_is_aggregated_without_join(session):
    stats_df = preceding_spots(*make_ticks(session, per_hour=1000))
    assert "Join" not in get_query_plan(stats_df)
    window_bounds = [(max(last - 1000, 0), last) for last in range(4000)]
    assert sorted(stats_df.collect()) == [
        (last, last - first + 1, first, last, (first + last) / 2)
        for first, last in window_bounds
    ]
