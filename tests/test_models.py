"""Evaluate models against held-out data, synthetic ground truth or exhaustive search."""

import math
import statistics
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_df
from tests.comparison import assert_same_rows, run_sql
from tickloom.defaults import TRAINING_CUTOFF
from tickloom.functions.times import HOUR, timestamp_literal
from tickloom.models import correction_risk, forecast, queries
from tickloom.models.peer_groups import assign_peer_groups
from tickloom.models.regimes import volatility_regimes
from tickloom.models.rule_suggestions import suggest_rules
from tickloom.sources.readers import read_fx, read_snaps
from tickloom.volatility.sql import COMPLETE_MID_WINDOWS, LOG_RETURNS, QUOTES, windows

CUTOFF = f"TIMESTAMP '{TRAINING_CUTOFF}'"
SOON_AFTER_CUTOFF = TRAINING_CUTOFF + 10 * HOUR


def perturb_future_mids(snaps):
    is_future = F.col("snap_time") > timestamp_literal(SOON_AFTER_CUTOFF)
    return snaps.withColumn(
        "mid", F.when(is_future, F.hash("snap_id") % 9).otherwise(F.col("mid"))
    )


def garch_losses(returns, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance, total_loss = long_run_variance, 0.0
    for log_return in returns:
        total_loss += np.log(variance / long_run_variance) + log_return**2 / variance
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * log_return**2
            + beta * variance
        )
    return total_loss / len(returns)


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_garch_loss_is_no_worse_than_grid_search(request, spark, data):
    folder = request.getfixturevalue(data)
    rows = run_sql(
        folder, f"FROM ({LOG_RETURNS}) WHERE log_return IS NOT NULL ORDER BY snap_time"
    )
    series = {
        key: r.to_numpy()
        for key, r in rows.to_pandas().groupby("security_id").log_return
    }
    param_grid = np.array(
        [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    ).T

    fits = queries.garch_volatility_fit(spark, folder).collect()
    eligible_ids = [
        key for key, returns in series.items() if len(returns) >= 100 and returns.any()
    ]
    assert sorted(fit.security_id for fit in fits) == sorted(eligible_ids)
    for fit in fits:
        returns = series[fit.security_id]
        assert fit.return_count == len(returns)
        assert fit.long_run_variance == pytest.approx(
            np.mean(returns**2), rel=1e-9, abs=0
        )
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.loss == pytest.approx(garch_losses(returns, fit.alpha, fit.beta))
        assert fit.loss <= garch_losses(returns, *param_grid).min() + 1e-9


def test_forecasts_beat_persistence_baseline_on_held_out_days(spark, sample_folder):
    result = queries.stdev_forecast(spark, sample_folder).toArrow()
    expected_sql = f"""
        WITH w AS ({COMPLETE_MID_WINDOWS})
        SELECT w.security_id, w.snap_time, w.mid_stdev AS current_stdev, n.mid_stdev AS actual_stdev
        FROM w LEFT JOIN w n
            ON n.security_id = w.security_id AND n.snap_time = w.snap_time + INTERVAL 20 HOUR
        WHERE w.snap_time >= {CUTOFF} AND w.mid_stdev > 0"""
    assert_same_rows(
        result.drop("predicted_stdev"), run_sql(sample_folder, expected_sql)
    )

    pdf = result.to_pandas()
    assert pdf.predicted_stdev.between(0, math.inf, inclusive="neither").all()
    log_stdevs = np.log(pdf[pdf.actual_stdev > 0].filter(like="_stdev"))
    mse = log_stdevs.sub(log_stdevs.actual_stdev, axis=0).pow(2).mean()
    assert len(log_stdevs) > 1000
    assert mse.predicted_stdev < 0.8 * mse.current_stdev


def test_forecasts_have_no_lookahead_bias(spark, awkward_folder, tmp_path):
    def compute_early_forecasts(snaps, model_name):
        features = forecast.forecast_features(snaps)
        forecast.train_forecaster(features, TRAINING_CUTOFF, str(tmp_path / model_name))
        result = forecast.forecast_deviations(
            features, TRAINING_CUTOFF, str(tmp_path / model_name)
        )
        return result.where(
            F.col("snap_time") <= timestamp_literal(SOON_AFTER_CUTOFF)
        ).drop("actual_stdev")

    snaps = read_snaps(spark, awkward_folder)
    baseline = compute_early_forecasts(snaps, "one").toArrow()
    assert len(baseline) > 0
    assert_same_rows(
        compute_early_forecasts(perturb_future_mids(snaps), "other"), baseline
    )


def test_corrected_snapshots_have_higher_risk_on_held_out_days(spark, sample_folder):
    result = queries.snap_correction_risk(spark, sample_folder).toArrow()
    expected_sql = f"""
        SELECT snap_id, security_id, snap_time, EXISTS (FROM snap_corrections c
            WHERE c.security_id = s.security_id AND c.snap_time = s.snap_time
                AND change_kind IN ('upsert', 'delete')) AS corrected
        FROM {QUOTES} s WHERE snap_time >= {CUTOFF}"""
    assert_same_rows(result.drop("risk"), run_sql(sample_folder, expected_sql))

    pdf = result.to_pandas()
    assert pdf.risk.between(0, 1).all()
    margins = np.subtract.outer(
        pdf.risk[pdf.corrected].values, pdf.risk[~pdf.corrected].values
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.8


def test_risk_is_defined_without_any_corrections(
    crowded_spark, awkward_folder, tmp_path
):
    snaps = read_snaps(crowded_spark, awkward_folder)
    model_path = str(tmp_path / "model")
    no_corrections = create_df(crowded_spark, "snap_corrections", [])
    features = correction_risk.build_risk_features(snaps, no_corrections)
    correction_risk.train_risk_model(features, TRAINING_CUTOFF, model_path)
    scores = correction_risk.score_risk(features, TRAINING_CUTOFF, model_path).collect()
    assert scores and all(0 <= row.risk < 0.1 for row in scores)


def test_profiles_are_exact_medians(any_spark, awkward_folder):
    expected_sql = f"""
        SELECT security_id, ln(deviation) AS log_volatility, ln(spread) AS log_spread FROM (
            SELECT security_id, median(mid_stdev / mid_mean) FILTER (mid_mean > 0) AS deviation,
                median((ask - bid) / mid) FILTER (mid > 0) AS spread
            FROM {windows()} GROUP BY 1)
        WHERE deviation > 0 AND spread > 0"""
    clusters = queries.volatility_clusters(any_spark, awkward_folder)
    assert_same_rows(clusters.drop("cluster_id"), run_sql(awkward_folder, expected_sql))


@pytest.mark.parametrize("count", [2, 8])
def test_peer_groups_match_brute_force_optimum(spark, count):
    points = np.random.default_rng(count).normal(size=(count, 2))
    all_assignments = np.array(list(product(range(4), repeat=count)))

    def compute_inertia(labels):
        members = labels[:, None, :] == np.arange(4)[:, None]
        explained = ((members @ points) ** 2).sum(axis=2) / members.sum(axis=2).clip(
            min=1
        )
        return (points**2).sum() - explained.sum(axis=1)

    rows = [(row_id, *point) for row_id, point in enumerate(points.tolist())]
    profiles = create_df(
        spark, "id long, log_volatility double, log_spread double", rows
    )
    assignment = np.array(
        [[row.cluster_id for row in sorted(assign_peer_groups(profiles).collect())]]
    )
    assert compute_inertia(assignment)[0] == pytest.approx(
        compute_inertia(all_assignments).min(), abs=1e-9
    )


def test_regimes_recover_simulated_turbulence_despite_gaps_and_bad_quotes(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(600)
    is_turbulent = hours // 100 % 3 == 1
    volatilities = {
        "switching": np.where(is_turbulent, 0.02, 0.004),
        "steady": 0.01,
        "frozen": 0.0,
    }
    rows = []
    for security_id, volatility in volatilities.items():
        mids = 50 * np.exp(np.cumsum(volatility * rng.normal(size=len(hours))))
        mids[[40, 250]] *= [math.nan, 1 if security_id == "frozen" else 100]
        observed_hours = hours[
            (hours % 97 > 5) & (hours < (600 if security_id == "switching" else 400))
        ]
        rows += [
            (security_id, at(int(hour)), None, mids[hour], None, at(0))
            for hour in observed_hours
        ]
    snaps = create_df(
        spark, "price_snaps", [(snap_id, *row) for snap_id, row in enumerate(rows)]
    )

    result = volatility_regimes(snaps).toArrow().to_pandas().sort_values("snap_time")
    switching = result[result.security_id == "switching"]
    ground_truth = is_turbulent[(switching.snap_time - at(0)) // HOUR]
    assert ((switching.regime == "turbulent") == ground_truth).mean() > 0.95
    assert 4 <= switching.regime_changed.sum() <= 6
    assert sorted(set(switching.regime_volatility)) == pytest.approx(
        [0.004, 0.02], rel=0.25
    )
    non_switching = result[result.security_id != "switching"]
    assert set(non_switching.security_id) == {"steady", "frozen"}
    assert (non_switching.regime == "calm").mean() > 0.99


def test_short_history_requires_clear_volatility_shift_for_two_regimes(spark):
    abs_returns = {
        "clear": [0.001] * 20 + [0.03] * 10,
        "even": [0.01] * 30,
        "single": [0.02],
    }
    rows = []
    for security_id, magnitudes in abs_returns.items():
        mids = np.exp(
            np.cumsum(
                [0, *(magnitude * (-1) ** n for n, magnitude in enumerate(magnitudes))]
            )
        )
        rows += [
            (security_id, at(hour), None, mid, None, at(0))
            for hour, mid in enumerate(mids)
        ]
    snaps = create_df(
        spark, "price_snaps", [(snap_id, *row) for snap_id, row in enumerate(rows)]
    )
    turbulent_rows = volatility_regimes(snaps).where("regime = 'turbulent'").collect()
    assert sorted(row[:2] for row in turbulent_rows) == [
        ("clear", at(n)) for n in range(21, 31)
    ]


def test_assigns_regime_to_every_return_regardless_of_history_length(
    spark, awkward_folder
):
    expected_sql = f"SELECT security_id, snap_time FROM ({LOG_RETURNS}) WHERE log_return IS NOT NULL"
    labelled_df = volatility_regimes(read_snaps(spark, awkward_folder)).dropna()
    assert_same_rows(
        labelled_df.select("security_id", "snap_time"),
        run_sql(awkward_folder, expected_sql),
    )


@pytest.mark.parametrize("split", range(3))
def test_suggestions_recover_held_out_rules(spark, sample_folder, split):
    prices, rules, spots = read_fx(spark, sample_folder)
    valid_rules = rules.where(
        "NOT convert_price OR (convert_price AND conversion_factor > 0)"
    ).collect()
    held_out = {rule.ccy_pair: rule for rule in sorted(valid_rules)[split::3]}
    train_df = rules.where(~F.col("ccy_pair").isin(list(held_out)))

    suggestions = (
        suggest_rules(prices, train_df, spots).where("basis = 'learned'").collect()
    )
    matches = [
        (row, held_out[row.ccy_pair]) for row in suggestions if row.ccy_pair in held_out
    ]
    pairs_with_data = (
        prices.select("ccy_pair").intersect(spots.select("ccy_pair")).collect()
    )
    assert {row.ccy_pair for row, _ in matches} == held_out.keys() & {
        row[0] for row in pairs_with_data
    }
    assert all(row.convert_price == rule.convert_price for row, rule in matches)
    conversion_matches = [(row, rule) for row, rule in matches if rule.convert_price]
    train_rules = [
        rule
        for rule in valid_rules
        if rule.convert_price and rule.ccy_pair not in held_out
    ]
    most_common_factor = statistics.mode(rule.conversion_factor for rule in train_rules)
    accuracy = np.mean(
        [
            row.conversion_factor == rule.conversion_factor
            for row, rule in conversion_matches
        ]
    )
    assert accuracy >= 0.6
    assert accuracy > np.mean(
        [most_common_factor == rule.conversion_factor for _, rule in conversion_matches]
    )


def test_points_as_large_as_spot_rate_are_not_classified_as_outright(
    spark, sample_folder
):
    prices, rules, spots = read_fx(spark, sample_folder)
    points = [
        (-index, at(1), "NEWONE", price, at(1))
        for index, price in enumerate([0.5, -8.0])
    ]
    prices = prices.union(create_df(spark, "fx_prices", points))
    spots = spots.union(create_df(spark, "fx_spots", [(at(1), "NEWONE", 2.0, at(1))]))
    assert (
        suggest_rules(prices, rules, spots)
        .where("ccy_pair = 'NEWONE'")
        .first()
        .convert_price
    )


def test_suggestions_report_their_basis(spark, awkward_folder):
    prices, rules, spots = read_fx(spark, awkward_folder)
    suggestions = {
        row.ccy_pair: row for row in suggest_rules(prices, rules, spots).collect()
    }
    assert suggestions["aaaorv"].basis == "misspelt"
    assert suggestions["aaaorv"].conversion_factor == 100
    assert (
        suggestions["FFFORV"].basis == "learned"
        and 0 < suggestions["FFFORV"].confidence <= 1
    )
    assert "AAAORV" not in suggestions
    untrained_suggestions = suggest_rules(prices, rules.limit(0), spots).collect()
    assert {(row.basis, row.convert_price) for row in untrained_suggestions} == {
        ("no_evidence", None)
    }
