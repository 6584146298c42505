"""The general operators against brute-force versions."""

import statistics
from datetime import timedelta
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import at, create_df
from tests.comparison import assert_same_rows, approx_values
from tickloom.functions.times import HOUR, MINUTE
from tickloom.operators.asof import asof_join, asof_lookup
from tickloom.operators.known_asof import known_asof_join
from tickloom.operators.lookup import lookup_join
from tickloom.operators.median import exact_median
from tickloom.operators.ordered import (
    OrderedGroups,
    last_known,
    previous,
    running_max,
    running_min,
    running_sum,
)
from tickloom.operators.rolling import with_rolling_moments
from tickloom.operators.series import Series, fill_forward
from tickloom.operators.skew import Crowding
from tickloom.operators.slices import plan_slices, candidate_slice_widths
from tickloom.operators.trailing import with_trailing_summary

LEFT_SCHEMA = "id long, key string, ts timestamp_ntz, arrived timestamp_ntz"
RIGHT_SCHEMA = "key string, ts timestamp_ntz, arrived timestamp_ntz, value double"


def generate_ticks(hours):
    """Two tables of mostly one key, spread over so many hours that no instant is crowded."""
    random = Random(hours)

    def tick():
        time = at(-6) + random.randrange(600) * (hours * HOUR / 600)
        key = random.choice(["busy"] * 20 + ["rare", None])
        return key, time, time + random.choice([-90, 0, 0, 1, 5, 30]) * MINUTE

    left = [(label, *tick()) for label in range(900)]
    left += [(label, "busy", None, at(0)) for label in range(-60, 0)]
    return left, [
        (*tick(), random.choice([None, *map(float, range(9))])) for _ in range(900)
    ]


def within(right, key, time, span):
    if key is None or time is None:
        return []
    same_key = [row for row in right if row[0] == key and row[1] is not None]
    return [row for row in same_key if timedelta(0) <= time - row[1] <= span]


def best(rows):
    matches = [(time, value) for _, time, _, value in rows]
    return max(matches, key=lambda m: (m[0], m[1] is not None, m[1] or 0), default=None)


def assert_asof_matches_reference(spark, left, right, tolerance):
    quotes = create_df(spark, RIGHT_SCHEMA, right).drop("arrived")
    joined = asof_join(
        create_df(spark, LEFT_SCHEMA, left), quotes, ["key"], "ts", tolerance, "matched"
    )
    span = timedelta.max if tolerance is None else tolerance
    expected = [
        (row[0], *(best(within(right, *row[1:3], span)) or (None, None)))
        for row in left
    ]
    assert sorted(joined.select("id", "matched", "value").collect()) == sorted(expected)


KEYS = st.sampled_from(["a", "b", None])
TIMES = st.none() | st.integers(0, 8).map(lambda half_hours: at(half_hours / 2))


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    asks=st.lists(st.tuples(KEYS, TIMES), max_size=25),
    right=st.lists(
        st.tuples(KEYS, TIMES, st.none(), st.none() | st.floats(-9, 9)), max_size=25
    ),
    tolerance=st.sampled_from([None, timedelta(0), HOUR]),
)
def test_asof_join_keeps_every_row_and_never_looks_ahead(spark, asks, right, tolerance):
    assert_asof_matches_reference(
        spark, [(label, *ask, None) for label, ask in enumerate(asks)], right, tolerance
    )


@pytest.mark.parametrize(
    "hours, tolerance, width",
    [
        (6000, 11 * HOUR, 11 * HOUR),
        (4000, HOUR, 16 * HOUR),
        (200, HOUR, HOUR),
        (200, None, HOUR),
        (3, HOUR, HOUR / 64),
    ],
)
def test_asof_join_is_the_same_at_any_slice_width(
    crowded_spark, hours, tolerance, width
):
    left, right = generate_ticks(hours)
    sides = [
        create_df(crowded_spark, LEFT_SCHEMA, left),
        create_df(crowded_spark, RIGHT_SCHEMA, right),
    ]
    assert (
        plan_slices(
            sides, ["key"], "ts", candidate_slice_widths(tolerance or HOUR)
        ).width
        == width
    )
    assert_asof_matches_reference(crowded_spark, left, right, tolerance)


@pytest.mark.parametrize("versions", [30, 900])
def test_asof_lookup_equals_the_join_for_few_and_for_many_versions(spark, versions):
    left, right = generate_ticks(hours=3)
    sides = create_df(spark, LEFT_SCHEMA, left), create_df(
        spark, RIGHT_SCHEMA, right[:versions]
    ).drop("arrived")
    assert_same_rows(
        asof_lookup(*sides, ["key"], "ts"), asof_join(*sides, ["key"], "ts")
    )


def test_asof_join_refuses_clashing_columns(spark):
    with pytest.raises(ValueError, match="arrived"):
        asof_join(
            create_df(spark, LEFT_SCHEMA, []),
            create_df(spark, RIGHT_SCHEMA, []),
            ["key"],
            "ts",
        )


def test_known_asof_join_sees_only_what_had_arrived(any_spark):
    left, right = generate_ticks(hours=3)
    joined = known_asof_join(
        create_df(any_spark, LEFT_SCHEMA, left),
        create_df(any_spark, RIGHT_SCHEMA, right),
        ["key"],
        "ts",
        "arrived",
        HOUR,
    ).collect()
    assert len(joined) == len(left)
    for row in joined:
        quotes = within(right, row.key, row.ts, HOUR)
        assert row.final == best(quotes)
        assert row.known == best([quote for quote in quotes if quote[2] <= row.arrived])


def test_trailing_summary_covers_both_ends_of_its_span(any_spark):
    left, right = generate_ticks(hours=3)
    summarized = with_trailing_summary(
        create_df(any_spark, LEFT_SCHEMA, left),
        create_df(any_spark, RIGHT_SCHEMA, right),
        ["key"],
        "ts",
        "value",
        HOUR,
    ).collect()
    assert len(summarized) == len(left)
    for row in summarized:
        values = [
            tick[3]
            for tick in within(right, row.key, row.ts, HOUR)
            if tick[3] is not None
        ]
        extremes = (
            (min(values), max(values), statistics.mean(values))
            if values
            else (None,) * 3
        )
        assert tuple(row.summary) == pytest.approx((len(values), *extremes))


def make_skewed_df(spark):
    random = Random(1)
    keys = ["busy"] * 12 + [None] * 4 + list("abcdefgh")
    rows = [
        (
            random.choice(keys),
            label,
            random.choice([None] * 9 + [float(random.randrange(50))]),
        )
        for label in range(600)
    ]
    return create_df(spark, "key string, id long, value double", rows)


def test_segments_give_the_result_of_one_window(crowded_spark):
    values = make_skewed_df(crowded_spark)
    split = OrderedGroups.of(values, ["key"], ["id"])
    whole = OrderedGroups.of(values, ["key"], ["id"], Crowding())
    assert (
        split.segmented.where("key = 'busy'").select("_segment").distinct().count() > 4
    )

    def walk(groups):
        kinds = (running_sum, running_min, running_max, last_known, previous)
        forwards = groups.add(**{kind.__name__: kind("value") for kind in kinds})
        return (
            forwards.reversed()
            .add(**{f"back_{k.__name__}": k("value") for k in kinds})
            .rows()
        )

    assert_same_rows(walk(split), walk(whole))


def test_filling_forward_twice_changes_nothing(spark):
    filled = fill_forward(make_skewed_df(spark), Series("key", "id"), ["value"])
    assert_same_rows(fill_forward(filled, Series("key", "id"), ["value"]), filled)


def test_exact_median_of_crowded_groups(crowded_spark):
    groups = {
        "odd": [float(v) for v in range(101)],
        "even": [float(v * v) for v in range(100)],
        "two values": [1.0] * 50 + [5.0] * 50,
        "ties": [1.0] * 49 + [2.0] * 2 + [9.0] * 50,
        "small": [3.0, 4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        create_df(crowded_spark, "key string, v double", rows), ["key"], "v"
    )
    assert dict(medians.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_a_salted_lookup_equals_a_plain_join(crowded_spark, how):
    facts = make_skewed_df(crowded_spark)
    entries = [("busy", 1), ("busy", 2), ("a", 3), (None, 4)]
    lookup = create_df(crowded_spark, "key string, n long", entries)
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_rolling_moments_stay_exact_for_any_length_on_large_flat_prices(spark):
    random = Random(2)
    lengths = (2, 7, 23, 131)
    step = 5 * MINUTE
    values = [1e9 + random.randrange(100) / 1e4 for _ in range(160)] + [0.1] * 30
    rows = [("k", at(0) + index * step, value) for index, value in enumerate(values)]
    table = create_df(spark, "key string, ts timestamp_ntz, x double", rows)
    rolled = with_rolling_moments(table, Series("key", "ts", step=step), ["x"], lengths)
    for end, row in enumerate(sorted(rolled.collect()), start=1):
        for length in lengths:
            window = values[end - length : end] if end >= length else None
            expected = (
                window and statistics.mean(window),
                window and statistics.stdev(window),
            )
            assert [row[f"x_mean_{length}"], row[f"x_stdev_{length}"]] == approx_values(
                expected
            )


def test_a_burst_at_one_instant_is_reported_rather_than_sliced_ever_finer(
    crowded_spark,
):
    burst = create_df(
        crowded_spark, LEFT_SCHEMA, [(label, "k", at(0), None) for label in range(500)]
    )
    slicing = plan_slices([burst], ["key"], "ts", candidate_slice_widths(HOUR))
    assert slicing.width is None and len(slicing.crowding.hashes) == 1
