"""Test that sketches and samples match exact results within their stated error bounds."""

from datetime import timedelta

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_sql
from tickloom.fx import queries as fx
from tickloom.fx.outcomes import draw_audit_sample
from tickloom.fx.sql import CONVERSION_CTES, LATEST_SPOTS_OF_ANY_AGE
from tickloom.sources.readers import read_fx
from tickloom.volatility import queries as snaps
from tickloom.volatility.sql import COMPLETE_MID_WINDOWS, ON_THE_HOUR, QUOTES


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values, quantiles, rank_error):
    values, count = np.sort(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        ranks = 1 + np.flatnonzero(np.isclose(values, estimate, rtol=1e-9, atol=0))
        assert np.abs(ranks - quantile * count).min() <= rank_error * count + 1


def test_spot_age_quantiles(spark, folder):
    exact = run_sql(
        folder, f"FROM ({LATEST_SPOTS_OF_ANY_AGE}) WHERE age_micros <= 3600000000"
    )
    ages = dict(iter(exact.to_pandas().groupby("ccy_pair").age_micros))
    rows = fx.approx_spot_age_quantiles(spark, folder).collect()
    assert sorted(row.ccy_pair for row in rows) == sorted(ages)
    for pair, count, max_age, *estimates in rows:
        assert (count, max_age) == (len(ages[pair]), ages[pair].max())
        assert_quantiles(estimates, ages[pair], (0.5, 0.9, 0.99), rank_error=0.002)


def test_deviation_quantiles(spark, folder):
    exact = run_sql(folder, f"{COMPLETE_MID_WINDOWS} AND {ON_THE_HOUR}")
    deviations = dict(iter(exact.to_pandas().groupby("snap_time").mid_stdev))
    rows = snaps.approx_stdev_quantiles(spark, folder).collect()
    assert sorted(row.snap_time for row in rows) == sorted(deviations)
    for hour, count, *estimates in rows:
        assert count == len(deviations[hour])
        assert_quantiles(
            estimates, deviations[hour], (0.05, 0.5, 0.95), rank_error=0.005
        )


def test_active_securities(spark, folder):
    quotes = run_sql(
        folder, f"SELECT snap_time::DATE AS day, security_id FROM {QUOTES}"
    ).to_pandas()
    rows = snaps.approx_active_securities(spark, folder).collect()
    assert {
        row.snap_date: row.snap_count for row in rows
    } == quotes.day.value_counts().to_dict()
    for day, _, *estimates in rows:
        for estimate, lookback_days in zip(estimates, (0, 6, 100_000), strict=True):
            exact = quotes[
                quotes.day.between(day - timedelta(lookback_days), day)
            ].security_id.nunique()
            assert estimate == pytest.approx(exact, rel=0.02, abs=0.5)


def test_audit_sample_has_correct_conversions_for_every_pair_with_a_rule(spark, folder):
    sample = fx.conversion_audit_sample(spark, folder).toArrow()
    population = run_sql(
        folder,
        f"""{CONVERSION_CTES}
        SELECT *, count(*) OVER pair AS pair_prices,
            (row_number() OVER (pair ORDER BY price_id) - 0.5) / count(*) OVER pair AS place
        FROM converted SEMI JOIN rules USING (ccy_pair) WINDOW pair AS (PARTITION BY ccy_pair)""",
    )
    matched = population.join(
        sample.select(["price_id"]), "price_id", join_type="left semi"
    )
    assert_same_rows(sample, matched.select(sample.column_names))
    expected_counts = population.to_pandas().ccy_pair.value_counts().clip(upper=20)
    assert (
        sample.to_pandas().ccy_pair.value_counts().to_dict()
        == expected_counts.to_dict()
    )
    assert np.mean(matched["place"]) == pytest.approx(0.5, abs=0.06)


def test_audit_sample_is_independent_of_partitioning(spark, awkward_folder):
    prices, rules, spots = read_fx(spark, awkward_folder)
    repartitioned = prices.repartition(7)
    assert_same_rows(
        draw_audit_sample(repartitioned, rules, spots),
        draw_audit_sample(prices, rules, spots),
    )
