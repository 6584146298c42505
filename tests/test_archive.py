"""Test that archiving old snapshots preserves all rows and rolling standard deviations."""

import pytest

from tests.builders import at, create_df, make_quadratic_series, write_table
from tests.comparison import assert_same_rows
from tests.stops import inject_commit_failure
from tests.test_file_jobs import read_export_records
from tickloom import cli
from tickloom.operators.grid import Grid
from tickloom.plans.archive import SnapshotArchive
from tickloom.sources.readers import read_snaps
from tickloom.sources.store import TableStore
from tickloom.volatility.hourly import compute_hourly_deviations


def ids(snaps):
    return sorted(row.snap_id for row in snaps.select("snap_id").collect())


def test_advancing_cutoff_after_failed_commit_preserves_results(
    spark, awkward_folder, tmp_path
):
    snaps = read_snaps(spark, awkward_folder)
    archive = SnapshotArchive(TableStore(spark, tmp_path))
    archive.add(snaps)
    inject_commit_failure(archive.store, 1)
    with pytest.raises(InterruptedError):
        archive.archive_before(at(0))

    row_counts = [snaps.count()]
    for cutoff in (at(0), at(40)):
        archive = SnapshotArchive(TableStore(spark, tmp_path))
        grid = Grid(cutoff, at(90))
        archive.archive_before(cutoff)
        live_df = archive.read_live(cutoff)
        assert_same_rows(
            compute_hourly_deviations(live_df, grid),
            compute_hourly_deviations(snaps, grid),
        )
        assert ids(archive.tiers()) == ids(snaps)
        row_counts.append(live_df.count())
    assert row_counts[0] > row_counts[1] > row_counts[2]

    files = set(archive.tiers().inputFiles())
    archive.add(snaps)
    archive.archive_before(at(40))
    assert set(archive.tiers().inputFiles()) == files
    with pytest.raises(ValueError, match="already archived"):
        archive.archive_before(at(39))


def test_late_row_invalidating_latest_window_restores_older_window(spark, tmp_path):
    rows = make_quadratic_series({"a": [0, 1, 2, 5, 6, 7, 6.5], "b": range(8)})
    archive = SnapshotArchive(TableStore(spark, tmp_path), length=3)
    late_row = rows.pop(6)
    for batch, live_ids in ((rows, [3, 4, 5]), ([late_row], range(7))):
        archive.add(create_df(spark, "price_snaps", batch))
        archive.archive_before(at(10))
        assert ids(archive.read_live(at(10))) == [*live_ids, 12, 13, 14]


def test_deviation_jobs_accept_live_table_only_from_cutoff(spark, tmp_path, caplog):
    write_table(
        tmp_path, "price_snaps", make_quadratic_series({"a": [-9, -8, 0, 1, 2]})
    )
    store_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "out")
    cutoff, window_arg = "2021-11-20T05", "--window=3"
    assert cli.main(["archive", cutoff, str(tmp_path), store_dir, window_arg]) == 0
    assert cli.main(["at-hour", cutoff, store_dir, output_dir, window_arg]) == 0
    assert [
        row["bid_stdev"][:5]
        for row in read_export_records(f"{output_dir}/stdev_at_hour")
    ] == ["202.0"]
    assert (
        cli.main(["deviations", store_dir, output_dir, f"--start={cutoff}", window_arg])
        == 0
    )

    assert cli.main(["deviations", store_dir, output_dir, window_arg]) == cli.FAILED
    assert cli.main(["at-hour", cutoff, store_dir, output_dir]) == cli.FAILED
    assert "need the archive" in caplog.text and "length=3" in caplog.text
