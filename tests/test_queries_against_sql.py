"""Tests that every query with an exact result matches its reference SQL."""

import pytest

from tests.ahead import computed_ahead
from tests.comparison import assert_same_rows, run_sql
from tickloom.fx import queries as fx
from tickloom.fx import sql as fx_sql
from tickloom.fx import steps as fx_steps
from tickloom.plans import queries as jobs
from tickloom.plans import sql as jobs_sql
from tickloom.quality import queries as checks
from tickloom.quality import sql as checks_sql
from tickloom.streaming import queries as streams
from tickloom.streaming import sql as streams_sql
from tickloom.volatility import queries as snaps
from tickloom.volatility import sql as snaps_sql
from tickloom.volatility import steps as snap_steps

SQL_BY_QUERY = {
    jobs.load_rule_files: jobs_sql.RULE_LINE_VALIDATION,
    jobs.load_text_prices: jobs_sql.TYPED_FEED,
    jobs.fx_rules_upsert: jobs_sql.AMENDED_RULES,
    jobs.fx_rule_history: jobs_sql.RULE_HISTORY,
    jobs.fx_conversion_daily_upsert: jobs_sql.CONVERTED_PRICE_TABLE,
    jobs.snap_corrections_merge: jobs_sql.MERGED_SNAPSHOTS,
    jobs.archive_old_snapshots: jobs_sql.SNAPSHOT_TIERS,
    jobs.stdev_save_state: jobs_sql.SAVED_STATE,
    jobs.stdev_resume_from_state: jobs_sql.RESUMED_DEVIATIONS,
    jobs.stdev_hourly_runs: jobs_sql.SCHEDULED_DEVIATIONS,
    jobs.stdev_restate_after_corrections: jobs_sql.RESTATED_DEVIATIONS,
    jobs.stdev_repair_late_snaps: jobs_sql.REPROCESSED_DEVIATIONS,
    fx.fx_conversion_dated_rules: fx_sql.PRICES_BY_DATED_RULES,
    fx.fx_late_spot_restatement: fx_sql.LATE_SPOT_RESTATEMENTS,
    fx.latest_spot_any_age: fx_sql.LATEST_SPOTS_OF_ANY_AGE,
    fx.spot_tolerance_sweep: fx_sql.TOLERANCE_SWEEP,
    fx.price_preceding_hour_spots: fx_sql.PRECEDING_HOUR_SPOTS,
    fx.fx_outcome_summary: fx_sql.OUTCOME_SUMMARY,
    fx.unsupported_pairs_report: fx_sql.UNSUPPORTED_PAIRS,
    fx.converted_price_hourly_bars: fx_sql.HOURLY_BARS,
    fx.converted_price_rolling_stdev: fx_sql.CLOSE_DEVIATIONS,
    fx.spot_outage_impact: fx_sql.OUTAGE_IMPACT,
    fx.spot_hourly_grid: fx_sql.HOURLY_RATES,
    fx.sigma_clipped_spot_stats: fx_sql.CLIPPED_DAILY_STATS,
    fx.fx_cross_rate_fallback: fx_sql.CROSS_RATE_FALLBACK,
    fx.currency_routes_to_base: fx_sql.ROUTES_TO_BASE,
    fx.spot_return_covariance: fx_sql.REALISED_COVARIANCES,
    snaps.stdev_at_hour: snaps_sql.DEVIATIONS_AT_HOUR,
    snaps.security_stdev_head: snaps_sql.WATCHED_DEVIATIONS,
    snaps.rolling_stdev_all_snaps: snaps_sql.SNAPSHOT_DEVIATIONS,
    snaps.stdev_on_request: snaps_sql.REQUESTED_DEVIATIONS,
    snaps.stdev_request_as_known: snaps_sql.POINT_IN_TIME_MID_DEVIATIONS,
    snaps.snap_contiguous_runs: snaps_sql.CONTIGUOUS_RUNS,
    snaps.snap_coverage_by_security: snaps_sql.HISTORY_COVERAGE,
    snaps.stdev_staleness: snaps_sql.STALENESS,
    snaps.stdev_window_sweep: snaps_sql.WINDOW_SWEEP,
    snaps.top_volatile_securities: snaps_sql.MOST_VOLATILE,
    snaps.mid_band_breaches: snaps_sql.BAND_BREACHES,
    snaps.ewma_volatility: snaps_sql.EWMA_VOLATILITY,
    snaps.security_market_beta: snaps_sql.MARKET_BETAS,
    checks.input_quality_gate: checks_sql.INPUT_CHECK_RESULTS,
    checks.key_uniqueness_report: checks_sql.KEY_UNIQUENESS,
    checks.label_uniqueness_report: checks_sql.ROW_ID_UNIQUENESS,
    checks.resent_prices: checks_sql.DUPLICATE_PRICES,
    checks.repeated_rule_impact: checks_sql.DUPLICATE_RULE_IMPACT,
    checks.check_conflicting_spots: checks_sql.CONFLICTING_SPOTS,
    checks.check_spot_spikes: checks_sql.SPOT_SPIKES,
    checks.check_rate_triangles: checks_sql.TRIANGLE_BREAKS,
    checks.feed_delay_report: checks_sql.FEED_DELAYS,
    streams.backfilled_hourly_stdev: streams_sql.TIMELY_HOURLY_DEVIATIONS,
    streams.stream_hourly_stdev: streams_sql.TIMELY_HOURLY_DEVIATIONS,
    streams.stream_fx_conversion: streams_sql.TIMELY_CONVERTED_PRICES,
    streams.stream_stdev_repaired: jobs_sql.HOURLY_DEVIATIONS,
    streams.stream_fx_repaired: jobs_sql.CONVERTED_PRICE_TABLE,
    streams.stream_snap_ingest: streams_sql.INGEST_STATUSES,
    streams.stream_gap_alerts: streams_sql.GAP_ALERTS,
    streams.stream_latest_spot: streams_sql.LATEST_SPOTS,
    streams.stream_spot_hourly_stats: streams_sql.SLIDING_SPOT_STATS,
    streams.stream_spot_coverage: streams_sql.SPOT_COVERAGE,
    jobs.delivered_snapshots: jobs_sql.DELIVERED_SNAPSHOTS,
    fx_steps.feed_times: fx_sql.FEED_TIMES,
    fx_steps.quoted_spots: fx_sql.QUOTED_SPOTS,
    fx_steps.prices_in_time_order: fx_sql.PRICES_IN_TIME_ORDER,
    fx_steps.prices_with_rules: fx_sql.PRICES_WITH_RULES,
    fx_steps.prices_with_spots: fx_sql.PRICES_WITH_SPOTS,
    fx_steps.prices_with_spot_times: fx_sql.PRICES_WITH_SPOT_TIMES,
    fx_steps.formula_prices: fx_sql.FORMULA_PRICES,
    fx_steps.final_prices: fx_sql.FINAL_PRICES,
    fx_steps.price_comments: fx_sql.PRICE_COMMENTS,
    fx_steps.analyst_comments: fx_sql.ANALYST_COMMENTS,
    fx_steps.unexplained_gaps: fx_sql.UNEXPLAINED_GAPS,
    snap_steps.snapshots_in_range: snaps_sql.SNAPSHOTS_IN_RANGE,
    snap_steps.watched_snapshots: snaps_sql.WATCHED_SNAPSHOTS,
    snap_steps.first_watched_snapshots: snaps_sql.FIRST_WATCHED_SNAPSHOTS,
    snap_steps.snapshots_in_series_order: snaps_sql.SNAPSHOTS_IN_SERIES_ORDER,
    snap_steps.snapshot_timing: snaps_sql.SNAPSHOT_TIMING,
    snap_steps.snapshot_gaps: snaps_sql.SNAPSHOT_GAPS,
    snap_steps.series_breaks: snaps_sql.SERIES_BREAKS,
    snap_steps.run_spans: snaps_sql.RUN_SPANS,
    snap_steps.complete_mid_windows: snaps_sql.COMPLETE_MID_WINDOWS,
    snap_steps.deviations_carried_forward: snaps_sql.FORWARD_FILLED_DEVIATIONS,
    snap_steps.range_seeds: snaps_sql.RANGE_SEEDS,
    snap_steps.securities: snaps_sql.SECURITIES,
    snap_steps.reporting_hours: snaps_sql.REPORTING_HOURS,
    snap_steps.security_hours: snaps_sql.SECURITY_HOURS,
    snap_steps.security_hours_with_snapshots: snaps_sql.SECURITY_HOURS_WITH_SNAPSHOTS,
    snap_steps.seeded_snapshots: snaps_sql.SEEDED_SNAPSHOTS,
    snap_steps.valued_hours: snaps_sql.NON_NULL_HOUR_COUNTS,
    snap_steps.correction_reasons: snaps_sql.CORRECTION_REASONS,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, crowded_spark, sample_folder, awkward_folder):
    datasets = {
        "sample": (spark, sample_folder),
        "awkward": (crowded_spark, awkward_folder),
    }

    def run_query_and_reference_sql(data, query):
        session, folder = datasets[data]
        return query(session, folder).toArrow(), run_sql(folder, SQL_BY_QUERY[query])

    with computed_ahead(request, run_query_and_reference_sql) as results:
        yield results


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_reference_sql(request, outcomes, data, query):
    actual, expected = outcomes[request.node.name].result()
    assert_same_rows(actual, expected)
    if data == "awkward":
        assert len(actual) > 0


@pytest.mark.parametrize(
    "query, order",
    [
        (fx_steps.prices_in_time_order, ["ts", "price_id"]),
        (snap_steps.snapshots_in_series_order, ["security_id", "snap_time"]),
    ],
)
def test_sorted_queries_preserve_order_with_nulls_last(
    spark, awkward_folder, query, order
):
    sort_keys = query(spark, awkward_folder).toArrow().select(order)
    assert sort_keys[order[0]].null_count > 0
    assert sort_keys.equals(sort_keys.sort_by([(name, "ascending") for name in order]))
