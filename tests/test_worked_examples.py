"""Tests for the more complex reports, using examples small enough to verify by hand."""

import pytest

from tests.builders import at, create_df, squares_deviation, make_quadratic_series
from tickloom.functions.times import MICROSECOND, MINUTE
from tickloom.fx.cross_rates import find_routes_to_base
from tickloom.fx.rules import rule_history
from tickloom.fx.spot_feed import sigma_clipped_daily_stats, hourly_rates
from tickloom.operators.grid import Grid
from tickloom.volatility.as_known import compute_point_in_time_mid_deviations


def make_spots_df(spark, *spots):
    return create_df(
        spark, "fx_spots", [(at(hour), pair, rate, at(0)) for pair, hour, rate in spots]
    )


def test_rule_history_skips_noop_changes_and_adds_version_after_delete(spark):
    changes = [
        (1, "AB", at(1), "upsert", True, 10.0),
        (3, "AB", at(2), "upsert", True, 100.0),
        (2, "AB", at(2), "delete", None, None),
        (4, "AB", at(3), "delete", None, None),
        (5, "AB", at(4), "delete", None, None),
        (6, "AB", at(5), "upsert", True, 100.0),
    ]
    rules = create_df(spark, "fx_rules", [("AB", True, 10.0)])
    assert sorted(
        rule_history(rules, create_df(spark, "fx_rule_changes", changes)).collect()
    ) == [
        ("AB", 1, None, at(2), True, 10.0),
        ("AB", 2, at(2), at(3), True, 100.0),
        ("AB", 3, at(5), None, True, 100.0),
    ]


def test_routes_are_shortest_then_alphabetical_and_prefer_direct_quotes(spark):
    rates = {
        "AAAORV": 2.0,
        "ORVAAA": 9.0,
        "ORVBBB": 4.0,
        "CCCBBB": 7.0,
        "AAACCC": 8.0,
        "DDDCCC": 3.0,
        "DDDORV": -1.0,
        "YYYZZZ": 1.0,
    }
    spots = make_spots_df(spark, *((pair, 0, rate) for pair, rate in rates.items()))
    assert sorted(find_routes_to_base(spots, Grid(at(1), at(2))).collect()) == [
        (at(1), "AAA", 1, "AAA>ORV", 2.0),
        (at(1), "BBB", 1, "BBB>ORV", 0.25),
        (at(1), "CCC", 2, "CCC>AAA>ORV", 0.25),
        (at(1), "DDD", 3, "DDD>CCC>AAA>ORV", 0.75),
    ]


def test_rate_is_forward_filled_until_next_spot_for_at_most_one_hour(spark):
    spots = make_spots_df(
        spark, ("AB", -0.75, 1.0), ("AB", 0.5, 4.0), ("AB", 1.25, None)
    )
    rules = create_df(spark, "fx_rules", [("AB", True, 10.0)])
    micros_per_minute = MINUTE // MICROSECOND
    assert sorted(hourly_rates(spots, rules, Grid(at(0), at(2))).collect()) == [
        ("AB", at(0), 1.0, 45 * micros_per_minute, 3.0),
        ("AB", at(1), 4.0, 15 * micros_per_minute, 4.0),
        ("AB", at(2), None, 0, None),
    ]


@pytest.mark.parametrize("max_passes, removed", [(10, 3), (2, 2)])
def test_each_sigma_clipping_pass_removes_next_outlier(spark, max_passes, removed):
    spots = make_spots_df(
        spark, *(("AB", 1, rate) for rate in [0.1] * 30 + [2.0, 1e3, 1e6])
    )
    (stats,) = sigma_clipped_daily_stats(spots, max_passes=max_passes).collect()
    assert (stats.spot_count, stats["rounds"], stats.kept_count) == (
        33,
        removed,
        33 - removed,
    )
    assert (stats.rate_stdev == 0) == (removed == 3)


def test_late_snapshots_complete_or_invalidate_point_in_time_windows(spark):
    snaps = make_quadratic_series({"a": range(25)})
    snaps[22] = (*snaps[22][:-1], at(30))
    snaps.append((99, "a", at(20.5), 1.0, 1.0, 1.0, at(40)))
    # Map each request's as-of hour to the end hour of the window available at that time.
    window_ends = {10: None, 26: 21, 30: 24, 40: 20}
    requests = create_df(
        spark,
        "stdev_requests",
        [(as_of, "a", at(50), at(as_of)) for as_of in window_ends],
    )

    results = compute_point_in_time_mid_deviations(
        requests, create_df(spark, "price_snaps", snaps)
    ).collect()
    assert sorted(results) == [
        (
            (
                as_of,
                at(end),
                list(range(end - 19, end + 1)),
                pytest.approx(2 * squares_deviation(end)),
            )
            if end
            else (as_of, None, None, None)
        )
        for as_of, end in window_ends.items()
    ]
