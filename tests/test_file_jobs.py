"""End-to-end tests for the file-based conversion and deviation jobs and the CLI."""

import csv
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import at, make_quadratic_series, write_table
from tickloom import cli
from tickloom.defaults import REPORT_HOURS
from tickloom.sources.store import TableStore

VENDOR_FILES = ["--prices", "p.parq.gzip", "--spots", "s.parq.gzip", "--rules", "r.csv"]


def read_export_records(export_dir):
    """Read all records from an export's CSV part files in filename order."""
    records = []
    for part_file in sorted(Path(export_dir).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def status(export_dir):
    return json.loads((export_dir / "_STATUS.json").read_text())


@pytest.fixture
def inbox(spark, tmp_path):
    """Create a vendor input directory with CSV rules, string timestamps and no price IDs."""
    folder = tmp_path / "in"
    write_table(folder, "price_snaps", make_quadratic_series({"a": [0, 1, 2, 3, 3]}))
    (folder / "r.csv").write_text(
        "ccy_pair,convert_price,conversion_factor\nAB,True,10\n"
    )
    prices = {
        "timestamp": ["2021-11-20 12:00", "2021-11-20 10:30"],
        "price": [5.0, 20.0],
    }
    pq.write_table(
        pa.table({**prices, "ccy_pair": ["AB", "AB"]}), folder / "p.parq.gzip"
    )
    spots = {"timestamp": [at(10)], "ccy_pair": ["AB"], "spot_mid_rate": [1.5]}
    pq.write_table(pa.table(spots), folder / "s.parq.gzip")
    return folder


def test_duplicate_rule_fails_both_jobs_before_writing(inbox, tmp_path, caplog):
    with (inbox / "r.csv").open("a") as file:
        file.write("AB,False,\n")
    assert (
        cli.main(["both", str(inbox), str(tmp_path / "out"), *VENDOR_FILES])
        == cli.FAILED
    )
    assert "'AB'" in caplog.text
    assert not (tmp_path / "out").exists()


def test_land_command_logs_all_duplicate_pairs_and_writes_nothing(
    inbox, tmp_path, caplog
):
    with (inbox / "r.csv").open("a") as file:
        file.writelines(f"PAIR{i},False,\n" for i in [*range(15)] * 2)
    assert (
        cli.main(["land", str(inbox), str(tmp_path / "out"), *VENDOR_FILES])
        == cli.FAILED
    )
    assert all(f"'PAIR{i}'" in caplog.text for i in range(15))
    assert not (tmp_path / "out").exists()


def test_quality_gate_accepts_same_files_as_conversion(inbox, caplog):
    assert cli.main(["gate", str(inbox), *VENDOR_FILES]) == 0
    assert (
        cli.main(["gate", str(inbox), *VENDOR_FILES, "--spots=p.parq.gzip"])
        == cli.FAILED
    )
    assert "spot_mid_rate" in caplog.text


def test_daily_and_schedule_commands_accept_vendor_files(spark, inbox, tmp_path):
    assert cli.main(["daily", str(inbox), str(tmp_path / "daily"), *VENDOR_FILES]) == 0
    converted = TableStore(spark, tmp_path / "daily").read("converted")
    assert [row.new_price for row in sorted(converted.collect())] == [None, 3.5]

    snaps = pq.read_table(inbox / "price_snaps.parquet").drop("snap_id")
    vendor_snaps = snaps.set_column(
        1, "snap_time", snaps["snap_time"].cast(pa.string())
    )
    pq.write_table(vendor_snaps, inbox / "q.parq.gzip")
    options = ["--start=2021-11-20T02", "--end=2021-11-20T02", "--window=3"]
    command = [
        "schedule",
        str(inbox),
        str(tmp_path / "hourly"),
        "--snapshots=q.parq.gzip",
    ]
    assert cli.main([*command, *options]) == 0
    published = TableStore(spark, tmp_path / "hourly").read("results")
    assert published.first().bid_stdev == pytest.approx(202, rel=1e-4)


def test_report_fails_on_missing_column(inbox, tmp_path, caplog):
    pq.write_table(pa.table({"ccy_pair": ["AB"]}), inbox / "fx_spots.parquet")
    assert (
        cli.main(["report", "quoted_spots", str(inbox), str(tmp_path / "out")])
        == cli.FAILED
    )
    assert "spot_mid_rate" in caplog.text


def test_at_hour_output_is_sorted_by_security_id(inbox, tmp_path):
    write_table(
        inbox, "price_snaps", make_quadratic_series({f"id_{n}": [0] for n in range(40)})
    )
    assert cli.main(["at-hour", "2021-11-20T02:00", str(inbox), str(tmp_path)]) == 0
    securities = [
        record["security_id"]
        for record in read_export_records(tmp_path / "stdev_at_hour")
    ]
    assert len(securities) == 41 and securities == sorted(securities)


def test_missing_input_fails_both_jobs(inbox, tmp_path, caplog):
    assert cli.main(["both", str(inbox), str(tmp_path / "out")]) == cli.FAILED
    assert "Missing input" in caplog.text
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command, options, table, rows",
    [
        (["daily"], ["--through=2021-11-20"], "converted", 1),
        (["schedule"], ["--start=2021-11-20T02", "--end=2021-11-20T02"], "results", 1),
        (["stream", "conversion"], ["--until=ended"], "results", 2),
        (
            ["stream", "ingest"],
            ["--until=caught-up", "--files-per-batch=1"],
            "results",
            4,
        ),
    ],
)
def test_stateful_jobs_run_from_cli(
    spark, inbox, tmp_path, command, options, table, rows
):
    write_table(inbox, "fx_rules", [("AB", False, None)])
    write_table(
        inbox, "fx_prices", [(hour, at(hour), "AB", 1.0, at(hour)) for hour in (1, 25)]
    )
    write_table(inbox, "fx_spots", [])
    assert cli.main([*command, str(inbox), str(tmp_path / "out"), *options]) == 0
    assert TableStore(spark, tmp_path / "out").read(table).count() == rows


def test_quality_gate_fails_on_invalid_input(spark, awkward_folder, caplog):
    assert cli.main(["gate", awkward_folder]) == cli.FAILED
    assert "spot_bad_rate" in caplog.text
