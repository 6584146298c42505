"""Tests for parsing and bucketing timezone-naive timestamps in a session time zone with DST."""

from datetime import datetime

from tests.awkward_market import TIMESTAMP_STRINGS
from tests.builders import create_df
from tickloom.functions.times import (
    HOUR,
    from_event_time,
    is_aligned,
    parse_time,
    slot,
    bucket_start,
    to_event_time,
)


def test_parses_only_complete_and_valid_timestamps(crowded_spark):
    strings_df = create_df(
        crowded_spark, "text string", [(text,) for text in TIMESTAMP_STRINGS]
    )
    assert dict(
        strings_df.select("text", parse_time("text").alias("ts")).dropna().collect()
    ) == {
        "2021-11-20": datetime(2021, 11, 20),
        " 2021/11/20T05:06 ": datetime(2021, 11, 20, 5, 6),
        "2021-11-20 05:06:07.999999999": datetime(2021, 11, 20, 5, 6, 7, 999999),
        "2021-03-14 02:30:00.5": datetime(2021, 3, 14, 2, 30, 0, 500000),
        "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
    }


def test_hourly_bucketing_is_consistent_before_epoch_and_across_dst(crowded_spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2021, 3, 14, 2),
        datetime(2021, 3, 14, 2, 0, 0, 1),
        datetime(2021, 11, 7, 1, 30),
    ]
    timestamps_df = create_df(
        crowded_spark, "t timestamp_ntz", [(ts,) for ts in timestamps]
    )
    result = timestamps_df.select(
        bucket_start(slot("t", HOUR), HOUR),
        is_aligned("t"),
        from_event_time(to_event_time("t")),
    )
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert result.collect() == [
        (hour, hour == ts, ts) for hour, ts in zip(hours, timestamps)
    ]
