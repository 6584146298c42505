"""Tests for source readers, CSV export, and table storage."""

import csv
import math
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import at, create_df
from tickloom import cli
from tickloom.sources import schemas
from tickloom.sources.files import Location
from tickloom.sources.readers import read_delivery, read_rules
from tickloom.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tickloom.sources.store import TableStore

SAMPLE_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 123456)
# Synthetic strings that a misconfigured CSV dialect would corrupt.
TEXTS = [
    " a ",
    "a,b",
    '"',
    '""',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "#a",
    "\tж\xa0",
]


def test_reads_rules_csv_with_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_bytes(
        b"ccy_pair,convert_price,conversion_factor\r\nAB,True,10\r\nCD,False,\r\n"
    )
    assert read_rules(spark, path).collect() == [
        ("AB", True, 10.0),
        ("CD", False, None),
    ]

    path.write_bytes(b"ccy_pair,convert_price,conversion_factor\r\nAB,maybe,10\r\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_rules(spark, path).collect()


def test_reads_rules_csv_with_reordered_and_extra_columns(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text(
        'conversion_factor,desk,ccy_pair,convert_price\n10,"a,b",AB,True\n,,CD,False\n'
    )
    assert read_rules(spark, path).collect() == [
        ("AB", True, 10.0),
        ("CD", False, None),
    ]


def write_vendor_prices(folder, timestamps):
    path = folder / "prices.parq.gzip"
    columns = {
        "timestamp": timestamps,
        "ccy_pair": ["AB"] * 2,
        "price": [1, 2],
        "venue": ["x", "y"],
    }
    pq.write_table(pa.table(columns), path, compression="gzip")
    return path


@pytest.mark.parametrize(
    "times",
    [
        pa.array(["2021-03-14 02:30:00.123456789", None]),
        pa.array([SAMPLE_TIMESTAMP, None], pa.timestamp("us")),
        pa.array([SAMPLE_TIMESTAMP, None], pa.timestamp("us", "UTC")),
        pa.array([SAMPLE_TIMESTAMP, None], pa.timestamp("ns")),
    ],
    ids=lambda times: str(times.type),
)
def test_vendor_file_is_cast_to_declared_schema(crowded_spark, tmp_path, times):
    prices = read_delivery(
        crowded_spark, write_vendor_prices(tmp_path, times), schemas.PRICES
    )
    assert prices.columns == ["price_id", "ts", "ccy_pair", "price", "venue"]
    rows = sorted(prices.collect())
    assert [row[1:] for row in rows] == [
        (SAMPLE_TIMESTAMP, "AB", 1.0, "x"),
        (None, "AB", 2.0, "y"),
    ]


def test_files_with_same_name_get_ids_in_path_order(any_spark, tmp_path):
    for day, name in enumerate(["day=1", "day=2 +%20ü", "day=3"], start=1):
        (tmp_path / name).mkdir()
        write_vendor_prices(tmp_path / name, [at(day), at(day + 0.5)])
    rows = sorted(read_delivery(any_spark, tmp_path, schemas.PRICES).collect())
    assert len({row.price_id for row in rows}) == 6
    assert [row.ts for row in rows] == [
        at(half_hours / 2) for half_hours in range(2, 8)
    ]


def test_rejects_invalid_delivery(spark, tmp_path):
    path = write_vendor_prices(tmp_path, ["2021-11-20", "pending"])
    with pytest.raises(Exception, match="Unreadable time: pending"):
        read_delivery(spark, path, schemas.PRICES).collect()
    with pytest.raises(ValueError, match="no column spot_mid_rate"):
        read_delivery(spark, path, schemas.SPOTS)
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, tmp_path / "absent", schemas.SPOTS)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_temp_dirs(spark):
    outer_dir = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_dir = scratch_folder(spark, "test")
        retained_dir = scratch_folder(spark, "test", keep=True)
    folders = outer_dir, scoped_dir, retained_dir, scratch_folder(spark, "test")
    assert [Location(spark, folder).exists() for folder in folders] == [
        True,
        False,
        True,
        True,
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def make_timestamped_df(spark, *rows):
    return create_df(
        spark,
        "id long, ts timestamp_ntz, v string",
        [(i, at(h), v) for i, h, v in rows],
    )


def test_upsert_rewrites_only_affected_date_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit() as commit:
        commit.upsert(
            "t",
            make_timestamped_df(spark, (1, 0, "a"), (2, 30, "b"), (3, None, "c")),
            ["id"],
            "ts",
        )
    first_day_files = store.read("t", [date(2021, 11, 20)]).inputFiles()
    with store.commit() as commit:
        commit.upsert(
            "t", make_timestamped_df(spark, (4, 31, "D"), (3, None, "C")), ["id"], "ts"
        )

    reopened_store = TableStore(spark, tmp_path)
    assert [row.v for row in sorted(reopened_store.read("t").collect())] == [
        "a",
        "b",
        "C",
        "D",
    ]
    assert (
        reopened_store.read("t", [date(2021, 11, 20)]).inputFiles() == first_day_files
    )


def test_aborted_commit_preserves_existing_tables_and_metadata(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit(step=1) as commit:
        commit.replace("t", spark.range(1))
    with pytest.raises(InterruptedError), store.commit(step=2) as commit:
        commit.replace("t", spark.range(5))
        commit.append("u", spark.range(5))
        raise InterruptedError
    for reader in (store, TableStore(spark, tmp_path)):
        assert (reader.notes, reader.read("t").count(), "u" in reader) == (
            {"step": 1},
            1,
            False,
        )
    assert [
        spark.read.parquet(folder).count() for folder in store.unused_folders()
    ] == [5]


def test_compaction_preserves_rows_and_skips_unfragmented_partitions(
    spark, tmp_path, capsys
):
    store = TableStore(spark, tmp_path)
    rows = [(1, 0, "a"), (2, 1, "b"), (3, 30, "c")]
    with store.commit(batch=7) as commit:
        for row in rows:
            commit.append("daily", make_timestamped_df(spark, row), by_day="ts")
            commit.append("whole", make_timestamped_df(spark, row))
    assert cli.main(["compact", str(tmp_path)]) == 0

    compacted_store = TableStore(spark, tmp_path)
    assert compacted_store.notes == {"batch": 7}
    unused_dirs = capsys.readouterr().out.split()
    assert len(unused_dirs) == 2 + 3
    for table in ("daily", "whole"):
        assert (
            sorted(compacted_store.read(table).collect())
            == make_timestamped_df(spark, *rows).collect()
        )
        assert not any(
            path in file
            for path in unused_dirs
            for file in compacted_store.read(table).inputFiles()
        )


def test_rejects_conflicting_commit_from_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    with first_writer.commit(writer=1):
        pass
    with pytest.raises(FileExistsError), second_writer.commit(writer=2):
        pass
    assert TableStore(spark, tmp_path).notes == {"writer": 1}
