"""Test rolling standard deviations on series with closed-form results."""

import math
from random import Random

import pytest

from tests.builders import at, create_df, squares_deviation, make_quadratic_series
from tests.comparison import approx_values
from tickloom.defaults import REPORT_HOURS
from tickloom.operators.grid import Grid
from tickloom.volatility.hourly import compute_deviations_at, compute_hourly_deviations
from tickloom.volatility.measures import compute_ewma_volatility

ALL_HOURS = range(-19, 82)
# Per security: its snapshot hours and a function mapping a report hour to the expected window end.
CASES = {
    "full": (ALL_HOURS, lambda h: h),
    "gap": ([h for h in ALL_HOURS if h != 11], lambda h: 10 if 11 <= h <= 30 else h),
    "stale": (range(-60, -40), lambda h: -41),
    "short": (range(19), lambda h: None),
    "future": (range(90, 121), lambda h: None),
    "late start": (range(50, 82), lambda h: h if h >= 69 else None),
    "extra row": ([*ALL_HOURS, 10.5], lambda h: 10 if 11 <= h <= 29 else h),
    "off the hour": ([h + 0.5 for h in range(41)], lambda h: None),
    "off-hour seed": ([h + 0.5 for h in range(-21, 41)], lambda h: -0.5),
    "shown later": (
        [*(h + 0.5 for h in range(25)), 40],
        lambda h: 24.5 if h >= 40 else None,
    ),
    "repeat": ([*ALL_HOURS, *[10] * 300], lambda h: 10 if 10 <= h <= 28 else h),
}
SNAPS = make_quadratic_series(
    {security: hours for security, (hours, _) in CASES.items()}
)


def make_single_series(mids):
    return [(h, "one", at(h), 1.0, mid, 2.0 * h, at(h)) for h, mid in enumerate(mids)]


@pytest.fixture(scope="module")
def hourly(any_spark):
    deviations = compute_hourly_deviations(
        create_df(any_spark, "price_snaps", SNAPS), REPORT_HOURS
    )
    return sorted(deviations.collect())


@pytest.mark.parametrize("security", CASES)
def test_each_hour_uses_latest_complete_window(hourly, security):
    rows = [row for row in hourly if row.security_id == security]
    assert [row.snap_time for row in rows] == REPORT_HOURS.times
    for hour, row in enumerate(rows):
        window_end = CASES[security][1](hour)
        expected = [
            None if window_end is None else k * squares_deviation(window_end)
            for k in (1, 2, 3)
        ]
        assert list(row[2:]) == approx_values(expected)


def test_point_in_time_query_includes_off_hour_windows(spark):
    rows = compute_deviations_at(
        create_df(spark, "price_snaps", SNAPS), at(30)
    ).collect()
    bid_stdevs = {row.security_id: row.bid_stdev for row in rows}
    assert bid_stdevs.keys() == CASES.keys()
    assert bid_stdevs["off the hour"] == pytest.approx(squares_deviation(29.5))
    assert bid_stdevs["future"] is None


@pytest.mark.parametrize("bad", [None, math.nan, -math.inf])
def test_invalid_price_affects_only_its_own_column(spark, bad):
    snaps = create_df(
        spark, "price_snaps", make_single_series([1.0, 2.0, 3.0, bad, 5.0, 7.0, 9.0])
    )
    rows = sorted(
        compute_hourly_deviations(snaps, Grid(at(2), at(6)), length=3).collect()
    )
    assert [row.mid_stdev for row in rows] == [1.0, 1.0, 1.0, 1.0, 2.0]
    assert {(row.bid_stdev, row.ask_stdev) for row in rows} == {(0.0, 2.0)}


@pytest.mark.parametrize("start, end", [(at(2), at(1)), (at(0.5), at(3))])
def test_time_grid_rejects_reversed_or_unaligned_bounds(start, end):
    with pytest.raises(ValueError):
        Grid(start, end)


@pytest.mark.parametrize("decay, hours", [(0.94, 13_000), (1e-30, 40)])
def test_ewma_volatility_matches_recurrence_on_long_series(spark, decay, hours):
    rng = Random(0)
    mids = [rng.uniform(1, 2) for _ in range(hours)] + [1.5] * 8
    squared_returns = [
        math.log(mid / prev_mid) ** 2 for prev_mid, mid in zip(mids, mids[1:])
    ]
    variances = [squared_returns[0]]
    for squared_return in squared_returns[1:]:
        variances.append(decay * variances[-1] + (1 - decay) * squared_return)

    result = compute_ewma_volatility(
        create_df(spark, "price_snaps", make_single_series(mids)), decay
    )
    actual = [row.volatility**2 for row in sorted(result.collect())]
    assert actual == pytest.approx(variances, rel=1e-9, abs=0)
