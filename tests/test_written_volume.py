"""Incremental jobs write in proportion to what changed, and their storage stays bounded."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import at, create_df, make_quadratic_series, write_table
from tests.comparison import assert_same_rows, run_sql
from tickloom.operators.grid import Grid
from tickloom.plans import daily_conversion
from tickloom.plans.daily_conversion import CONVERTED_TABLE, load_deliveries
from tickloom.plans.sql import CONVERTED_PRICE_TABLE
from tickloom.sources.readers import read_fx, read_snaps, stream_table
from tickloom.sources.store import CHANGE, DELETE, INSERT, UPDATE, TableStore
from tickloom.streaming import sql
from tickloom.streaming.conversion import StreamingConversion
from tickloom.streaming.deviations import StreamingDeviations
from tickloom.streaming.gaps import GapAlerts
from tickloom.streaming.ingest import SnapshotIngest
from tickloom.streaming.revisions import UpsertTable
from tickloom.streaming.spots import SlidingSpotStats, SpotCoverage
from tickloom.volatility.hourly import compute_hourly_deviations


def count_rows_on_disk(store, *tables):
    files = (
        file
        for table in tables
        for file in Path(store.folder, table).rglob("*.parquet")
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


def run_micro_batch(job, folder, tracked_tables=("state", "waiting"), **tables):
    """Stream rows through a job and return the number of rows written to the tracked tables."""
    count_before = count_rows_on_disk(job.store, *tracked_tables)
    for table, rows in tables.items():
        write_table(folder, table, rows)
    job.catch_up(*open_input_streams(job, folder))
    return count_rows_on_disk(job.store, *tracked_tables) - count_before


def open_input_streams(job, folder):
    return [stream_table(job.store.spark, str(folder), table) for table in job.feeds]


def test_snapshot_batch_write_volume_is_independent_of_state_size(spark, tmp_path):
    job = StreamingDeviations(spark, tmp_path / "job", Grid(at(0), at(9)))
    snaps = make_quadratic_series(
        {**{f"id_{n}": range(-30, 1) for n in range(100)}, "a": range(-30, 4)}
    )
    assert run_micro_batch(job, tmp_path, price_snaps=snaps[:-3]) > 19 * 100
    assert [
        run_micro_batch(job, tmp_path, price_snaps=[snap]) for snap in snaps[-3:]
    ] == [1, 1, 1]
    expected = compute_hourly_deviations(read_snaps(spark, str(tmp_path)), job.hours)
    assert_same_rows(job.run_to_end(*open_input_streams(job, tmp_path)), expected)


def test_snapshot_log_is_compacted_before_exceeding_state_size(spark, tmp_path):
    hours = Grid(at(0), at(13))
    rows_written = 0
    log_sizes = []
    snaps = make_quadratic_series(
        {"a": range(14), "gappy": [0, 1, 2, 6, 8, 9, 10], "new": range(9, 14)}
    )
    for hour in range(0, 14, 2):
        job = StreamingDeviations(spark, tmp_path / "job", hours, length=3)
        batch = [snap for snap in snaps if at(hour) <= snap[2] < at(hour + 2)]
        rows_written += run_micro_batch(job, tmp_path, price_snaps=batch)
        log_sizes.append(job.store.read("waiting").count())
    assert rows_written < 2 * len(snaps) and log_sizes != sorted(log_sizes)
    expected = compute_hourly_deviations(read_snaps(spark, str(tmp_path)), hours, 3)
    assert_same_rows(job.run_to_end(*open_input_streams(job, tmp_path)), expected)


def test_tick_batch_writes_only_new_rows_and_evicts_expired_rows(spark, tmp_path):
    write_table(tmp_path, "fx_rules", rules := [("AB", True, 10.0)])
    rules = create_df(spark, "fx_rules", rules)
    job = StreamingConversion(spark, tmp_path / "job", rules, keep_versions=1)

    def process_ticks(*hours):
        prices = [(round(1000 * hour), at(hour), "AB", 1.0, at(hour)) for hour in hours]
        spots = [(at(hour), "AB", float(hour), at(hour)) for hour in hours]
        return run_micro_batch(job, tmp_path, fx_prices=prices, fx_spots=spots)

    assert process_ticks(*(i / 100 for i in range(200))) == 400
    assert [process_ticks(2.2), process_ticks(2.4)] == [2, 2]
    process_ticks(9)
    assert count_rows_on_disk(job.store, "waiting") == 2
    result = job.run_to_end(*open_input_streams(job, tmp_path))
    assert_same_rows(result, run_sql(tmp_path, sql.TIMELY_CONVERTED_PRICES))


def test_daily_loads_have_low_write_amplification(spark, sample_folder, tmp_path):
    store = TableStore(spark, tmp_path)
    expected = run_sql(sample_folder, CONVERTED_PRICE_TABLE)
    assert_same_rows(load_deliveries(store, *read_fx(spark, sample_folder)), expected)
    assert (
        len(expected)
        < count_rows_on_disk(store, CONVERTED_TABLE)
        < 1.02 * len(expected)
    )


def test_revisions_resolve_identically_before_and_after_compaction(any_spark, tmp_path):
    store = TableStore(any_spark, tmp_path)
    days = [date(2021, 11, 20), date(2021, 11, 21), None]

    def commit_changes(*changes):
        rows = [(key, at(hour), value, change) for change, key, hour, value in changes]
        rows = create_df(
            any_spark, f"id long, ts timestamp_ntz, v string, {CHANGE} string", rows
        )
        with store.commit() as commit:
            commit.revise("t", rows, "id", "ts", days)

    def read_values():
        return "".join(
            row.v for row in sorted(TableStore(any_spark, tmp_path).read("t").collect())
        )

    commit_changes(
        (INSERT, 1, 0, "a"),
        (INSERT, 2, 0, "b"),
        (INSERT, 3, None, "c"),
        (INSERT, 4, 1, "d"),
    )
    commit_changes(
        (DELETE, 1, 0, None),
        (INSERT, 1, 30, "A"),
        (UPDATE, 3, None, "C"),
        (DELETE, 4, 1, None),
    )
    commit_changes((DELETE, 2, 0, None), (INSERT, 2, 0, "B"), (INSERT, 5, 30, "e"))
    assert read_values() == "ABCe"
    store.compact()
    assert read_values() == "ABCe"
    commit_changes((UPDATE, 5, 30, "E"))
    assert read_values() == "ABCE"


def test_merging_small_folders_preserves_revisions_and_other_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.store._FOLDERS_PER_MERGE", 3)
    store = TableStore(spark, tmp_path)
    schema = f"id long, ts timestamp_ntz, v int, {CHANGE} string"
    for value, (key, hour) in enumerate([(2, 30), (1, 0), (1, 0), (1, 0)]):
        with store.commit() as commit:
            update_df = create_df(spark, schema, [(key, at(hour), value, UPDATE)])
            commit.revise("t", update_df, "id", "ts", [at(hour).date()])
            commit.merge_small_folders()
    table = TableStore(spark, tmp_path).read("t")
    assert sorted(table.collect()) == [(1, at(0), 3), (2, at(30), 0)]
    assert len(table.inputFiles()) == 2


def test_store_rejects_retaining_zero_versions(spark, tmp_path):
    with pytest.raises(ValueError, match="present version"):
        TableStore(spark, tmp_path, keep_versions=0)


def test_gap_alerts_do_not_rewrite_inactive_securities(any_spark, tmp_path):
    job = GapAlerts(any_spark, tmp_path / "job")

    def process_snapshots(histories):
        snaps = make_quadratic_series(histories)
        return run_micro_batch(job, tmp_path, ("periods", "results"), price_snaps=snaps)

    assert (
        process_snapshots({**{f"id_{n}": [-9] for n in range(500)}, "a": [0], "b": [0]})
        == 1002
    )
    # Both batches extend the period for "a". The second also opens an alert for "b".
    assert [process_snapshots({"a": [1]}), process_snapshots({"a": [2]})] == [1, 2]
    expected = run_sql(tmp_path, sql.GAP_ALERTS)
    assert_same_rows(job.result(), expected)
    job.run_to_end(*open_input_streams(job, tmp_path))
    assert_same_rows(job.store.read("results"), expected)


@pytest.mark.parametrize(
    "job_class, statement, rows",
    [
        (SlidingSpotStats, sql.SLIDING_SPOT_STATS, 4),
        (SpotCoverage, sql.SPOT_COVERAGE, 2),
    ],
    ids=["statistics", "coverage"],
)
def test_single_spot_writes_only_affected_periods(
    spark, tmp_path, job_class, statement, rows
):
    for table in ("fx_prices", "fx_rules"):
        write_table(tmp_path, table, [])
    job = job_class(spark, tmp_path / "job")
    spots = [
        (at(hour), f"P{pair}", 1.0, at(hour))
        for pair in range(50)
        for hour in (1, 4, 7)
    ]
    assert run_micro_batch(job, tmp_path, ["results"], fx_spots=spots) >= 150
    assert (
        run_micro_batch(
            job, tmp_path, ["results"], fx_spots=[(at(4.5), "P0", 2.0, at(5))]
        )
        == rows
    )
    assert (
        run_micro_batch(
            job, tmp_path, ["results"], fx_spots=[(at(4), None, 2.0, at(5))]
        )
        == 0
    )
    assert_same_rows(job.result(), run_sql(tmp_path, statement))


def test_earlier_arrival_replaces_snapshot_without_rewriting_partition(spark, tmp_path):
    job = SnapshotIngest(spark, tmp_path / "job")
    snaps = make_quadratic_series({f"id_{n}": range(5) for n in range(40)})
    assert run_micro_batch(job, tmp_path, ["results"], price_snaps=snaps) == 200
    duplicates = [
        (-1, "id_1", at(2), 1.0, 1.0, 1.0, at(2)),
        (-2, "id_2", at(2), 1.0, 1.0, 1.0, at(3)),
    ]
    assert run_micro_batch(job, tmp_path, ["results"], price_snaps=duplicates) == 1
    assert_same_rows(
        job.verdicts().drop("received_at"), run_sql(tmp_path, sql.INGEST_STATUSES)
    )


def test_partition_is_rewritten_once_revisions_exceed_its_size(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    table = UpsertTable("t", "id", "ts")

    def make_df(*rows):
        return create_df(spark, "id long, ts timestamp_ntz, v int", rows).coalesce(1)

    with store.commit() as commit:
        table.add(commit, make_df((1, at(0), 0), (1, None, 0), (2, None, None)))
    rows_scanned = []
    for value in (1, 2, 3):
        with store.commit() as commit:
            table.exchange(
                commit, table.since(commit, at(1)), make_df((1, None, value))
            )
        files = store.read("t").inputFiles()
        rows_scanned.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert rows_scanned == [5, 6, 2]
    assert set(store.read("t").collect()) == {(1, at(0), 0), (1, None, 3)}


def test_daily_load_uses_only_last_hour_of_previous_day(spark, tmp_path, monkeypatch):
    original_convert = daily_conversion.convert_prices
    captured_spot_times = []

    def convert_spy(prices, rules, spots):
        captured_spot_times.append(sorted(row.ts for row in spots.collect()))
        return original_convert(prices, rules, spots)

    monkeypatch.setattr(daily_conversion, "convert_prices", convert_spy)
    spots = create_df(
        spark, "fx_spots", [(at(-age), "AB", age, at(-age)) for age in range(1, 24)]
    )
    prices = create_df(spark, "fx_prices", [(1, at(0), "AB", 5.0, at(0))])
    rules = create_df(spark, "fx_rules", [("AB", True, 10.0)])
    table = load_deliveries(TableStore(spark, tmp_path), prices, rules, spots)
    assert [row.new_price for row in table.collect()] == [1.5]
    assert captured_spot_times[-1] == [at(-1)]
