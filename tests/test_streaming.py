"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import datetime
from random import Random
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.ahead import computed_ahead
from tests.awkward_market import generate_market_tables
from tests.builders import at, create_df, make_quadratic_series, write_table
from tests.comparison import assert_same_rows, run_sql
from tests.stops import inject_commit_failure
from tickloom.defaults import REPORT_HOURS
from tickloom.plans.sql import CONVERTED_PRICE_TABLE, HOURLY_DEVIATIONS
from tickloom.quality.verdicts import QualityError
from tickloom.sources.readers import read_table, stream_table
from tickloom.sources.store import QUARANTINE
from tickloom.streaming import sql
from tickloom.streaming.conversion import StreamingConversion
from tickloom.streaming.deviations import StreamingDeviations
from tickloom.streaming.gaps import GapAlerts
from tickloom.streaming.ingest import SnapshotIngest
from tickloom.streaming.replay import replay
from tickloom.streaming.spots import LatestSpots, SlidingSpotStats, SpotCoverage

MARKET = generate_market_tables(Random(5))
# A row with an event time years after its arrival time must not cause later rows to be marked late.
MARKET["fx_spots"].append((datetime(2030, 1, 1), "AAAORV", 2.0, at(0)))
SQL_BY_JOB = {
    StreamingDeviations: sql.TIMELY_HOURLY_DEVIATIONS,
    StreamingConversion: sql.TIMELY_CONVERTED_PRICES,
    SlidingSpotStats: sql.SLIDING_SPOT_STATS,
    SpotCoverage: sql.SPOT_COVERAGE,
    SnapshotIngest: sql.INGEST_STATUSES,
    GapAlerts: sql.GAP_ALERTS,
    LatestSpots: sql.LATEST_SPOTS,
}
BATCH_SQL_BY_JOB = {
    StreamingDeviations: HOURLY_DEVIATIONS,
    StreamingConversion: CONVERTED_PRICE_TABLE,
}
# The batch boundaries split both the burst of ticks and the burst of duplicate snapshots.
BATCH_BOUNDARIES = [datetime.min, at(10.01), at(35.01), datetime.max]
ORDERED_BATCHES = list(zip(BATCH_BOUNDARIES, BATCH_BOUNDARIES[1:]))
DELIVERY_ORDERS = {
    "in order": ORDERED_BATCHES,
    "shuffled": [ORDERED_BATCHES[2], ORDERED_BATCHES[0], ORDERED_BATCHES[1]],
}


def create_job(spark, job_class, folder):
    extra_args_by_job = {
        StreamingDeviations: [REPORT_HOURS],
        StreamingConversion: [create_df(spark, "fx_rules", MARKET["fx_rules"])],
    }
    return job_class(spark, folder / "job", *extra_args_by_job.get(job_class, []))


def feeds(spark, job_class, folder):
    return [stream_table(spark, str(folder), table) for table in job_class.feeds]


def write_input_batch(folder, job_class, start, end):
    for table in job_class.feeds:
        write_table(
            folder, table, [row for row in MARKET[table] if start <= row[-1] < end]
        )


def deliver_and_stop(spark, folder, job_class, order):
    """Process three batches, injecting failures before the first commit and just after the second."""
    for table in MARKET.keys() - set(job_class.feeds):
        write_table(folder, table, MARKET[table])
    for batch_idx, (start, end) in enumerate(DELIVERY_ORDERS[order]):
        write_input_batch(folder, job_class, start, end)
        if batch_idx < 2:
            job = create_job(spark, job_class, folder)
            inject_commit_failure(
                job.store, batch_idx + 1, once_published=batch_idx == 1
            )
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.catch_up(*feeds(spark, job_class, folder))

    job = create_job(spark, job_class, folder)
    result = job.run_to_end(*feeds(spark, job_class, folder))
    assert job.store.notes["batch"] >= 2
    assert (
        create_job(spark, job_class, folder).run_to_end().inputFiles()
        == result.inputFiles()
    )
    if job_class is SnapshotIngest:
        result = job.verdicts().drop("received_at")
    assert_same_rows(result, run_sql(folder, SQL_BY_JOB[job_class]))


def deliver_and_repair(spark, folder, job_class, order):
    """Process three batches, running a repair after each one before the stream is finalized."""
    write_table(folder, "fx_rules", MARKET["fx_rules"])
    job = create_job(spark, job_class, folder)
    for start, end in DELIVERY_ORDERS[order]:
        write_input_batch(folder, job_class, start, end)
        job.catch_up(*feeds(spark, job_class, folder))
        job.repair(read_table(spark, str(folder), job_class.feeds[-1]))
    result = job.run_to_end(*feeds(spark, job_class, folder))
    assert job.store.read(QUARANTINE).isEmpty()
    assert_same_rows(result, run_sql(folder, BATCH_SQL_BY_JOB[job_class]))


def deliver_overlapping_files(spark, folder, job_class, order):
    """Process four files per feed, one per micro-batch, each spanning the full time range."""
    for table, rows in MARKET.items():
        num_files = 4 if table in job_class.feeds else 1
        for file_idx in range(num_files):
            write_table(folder, table, rows[file_idx::num_files])
    job = create_job(spark, job_class, folder)
    result = job.run_to_end(
        *(stream_table(spark, str(folder), table, 1) for table in job.feeds)
    )
    assert job.store.notes["batch"] == 3
    assert_same_rows(result, run_sql(folder, SQL_BY_JOB[job_class]))
    if job_class in BATCH_SQL_BY_JOB:
        assert {row.problem for row in job.store.read(QUARANTINE).collect()} == {"late"}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_scenario(scenario, job_class, order):
        scenario(spark.newSession(), root / uuid4().hex, job_class, order)

    with computed_ahead(request, run_scenario) as results:
        yield results


@pytest.mark.parametrize(
    "scenario, job_class, order",
    [
        *(
            (deliver_and_repair, job, order)
            for job in BATCH_SQL_BY_JOB
            for order in DELIVERY_ORDERS
        ),
        *(
            (deliver_and_stop, job, order)
            for job in SQL_BY_JOB
            for order in DELIVERY_ORDERS
        ),
        *(
            (deliver_overlapping_files, job, "interleaved")
            for job in list(SQL_BY_JOB)[:4]
        ),
    ],
)
def test_results_are_independent_of_batching_and_restarts(
    request, outcomes, scenario, job_class, order
):
    outcomes[request.node.name].result()


def test_unordered_archive_is_replayed_in_arrival_order(
    spark, awkward_folder, tmp_path
):
    job = create_job(spark, StreamingConversion, tmp_path)
    inject_commit_failure(job.store, 2)
    with pytest.raises(StreamingQueryException):
        replay(job, awkward_folder, deliveries=3)

    job = create_job(spark, StreamingConversion, tmp_path)
    result = replay(job, awkward_folder)
    assert job.store.notes["batch"] == 2
    assert_same_rows(result, run_sql(awkward_folder, sql.TIMELY_CONVERTED_PRICES))


def test_gap_alert_opens_before_snapshots_resume(spark, tmp_path):
    job = create_job(spark, GapAlerts, tmp_path)
    for hours_by_security, resumed_at in (
        ({"a": [0], "b": [0, 1, 2]}, None),
        ({"a": [3], "b": [3]}, at(3)),
    ):
        write_table(tmp_path, "price_snaps", make_quadratic_series(hours_by_security))
        job.catch_up(*feeds(spark, GapAlerts, tmp_path))
        assert [row[:3] for row in job.result().collect()] == [("a", at(0), resumed_at)]


def test_deviations_use_bounded_state_and_quarantine_late_rows(spark, tmp_path):
    job = create_job(spark, StreamingDeviations, tmp_path)
    write_table(
        tmp_path,
        "price_snaps",
        make_quadratic_series({"a": range(-300, 11), "silent": [-5]}),
    )
    job.catch_up(*feeds(spark, StreamingDeviations, tmp_path))
    assert dict(job.result().groupBy("security_id").count().collect()) == {
        "a": 7,
        "silent": 7,
    }
    assert (
        job.store.read("state").count() + job.store.read("waiting").count()
        == 19 + 1 + 4
    )

    late_rows = [
        (-1, "a", at(1), 1.0, 1.0, 1.0, at(10)),
        (-2, "a", at(1), 1.0, 1.0, 1.0, at(1)),
    ]
    write_table(tmp_path, "price_snaps", late_rows)
    job.catch_up(*feeds(spark, StreamingDeviations, tmp_path))
    quarantine_reasons = dict(
        job.store.read(QUARANTINE).select("snap_id", "problem").collect()
    )
    assert quarantine_reasons == {-1: "late", -2: "out_of_order"}


def test_prices_are_buffered_while_spot_feed_lags(spark, tmp_path):
    job = create_job(spark, StreamingConversion, tmp_path)
    write_table(
        tmp_path, "fx_prices", [(h, at(h), "AAAORV", 100.0, at(h)) for h in (1, 30)]
    )
    write_table(tmp_path, "fx_spots", [])
    job.catch_up(*feeds(spark, StreamingConversion, tmp_path))
    assert job.result().isEmpty()

    write_table(tmp_path, "fx_spots", [(at(h), "AAAORV", 2.0, at(h)) for h in (0.5, 9)])
    job.catch_up(*feeds(spark, StreamingConversion, tmp_path))
    assert job.result().select("price_id", "new_price").collect() == [(1, 3.0)]


def test_out_of_order_spot_merges_two_coverage_intervals(spark, tmp_path):
    job = create_job(spark, SpotCoverage, tmp_path)
    for hours in ([1, 3, 50], [2]):
        write_table(
            tmp_path, "fx_spots", [(at(hour), "AB", 1.0, at(hour)) for hour in hours]
        )
        job.catch_up(*feeds(spark, SpotCoverage, tmp_path))
    assert sorted(job.result().collect()) == [
        ("AB", at(1), at(4), 3),
        ("AB", at(50), at(51), 1),
    ]


def test_repair_with_new_rules_preserves_unaffected_prices_and_partitions(
    any_spark, tmp_path
):
    write_table(
        tmp_path, "fx_prices", [(h, at(h), "AB", 100.0, at(h)) for h in (1, 9, 30)]
    )
    spots = [(at(hour), "AB", 2.0, at(hour)) for hour in (0.5, 9, 30)]
    write_table(tmp_path, "fx_spots", [*spots, (at(0.75), "AB", 3.0, at(20))])

    def create_conversion_job(factor):
        rules = create_df(any_spark, "fx_rules", [("AB", True, factor)])
        return StreamingConversion(any_spark, tmp_path / "job", rules)

    original_df = create_conversion_job(100.0).run_to_end(
        *feeds(any_spark, StreamingConversion, tmp_path)
    )
    repaired_df = create_conversion_job(10.0).repair(
        read_table(any_spark, str(tmp_path), "fx_spots")
    )
    assert dict(repaired_df.select("price_id", "new_price").collect()) == {
        1: 13.0,
        9: 3.0,
        30: 3.0,
    }
    unaffected_files = {
        file for file in original_df.inputFiles() if "2021-11-21" in file
    }
    assert unaffected_files and unaffected_files <= set(repaired_df.inputFiles())


def test_conversion_rejects_duplicate_rules_at_startup(spark, tmp_path):
    with pytest.raises(QualityError, match="AB"):
        StreamingConversion(
            spark, tmp_path, create_df(spark, "fx_rules", [("AB", True, 1.0)] * 2)
        )
