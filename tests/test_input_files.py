"""Tests for per-file schema validation and content digests. All data is synthetic."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import at, make_quadratic_series, write_table
from tickloom import cli
from tickloom.fx.queries import latest_spot_any_age
from tickloom.plans.input_files import load_and_audit_files
from tickloom.sources import footers, schemas
from tickloom.sources.deliveries import Delivery, IncompleteFiles
from tickloom.sources.readers import (
    is_standard,
    read_delivery,
    read_table,
    stream_table,
)
from tickloom.streaming.replay import replay
from tickloom.streaming.spots import LatestSpots

SAMPLE_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 123456)
TIME_TYPES = (
    pa.string(),
    pa.timestamp("us"),
    pa.timestamp("us", "UTC"),
    pa.timestamp("ns"),
)
HOUR = "2021-11-20T02"
HOUR_RANGE_ARGS = f"--start={HOUR}", f"--end={HOUR}"


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, compression="none")
    return path


def write_prices(path, prices, **extra_columns):
    num_rows = len(prices)
    return write(
        path,
        timestamp=[at(1)] * num_rows,
        ccy_pair=["AB"] * num_rows,
        price=prices,
        **extra_columns,
    )


@pytest.fixture
def data(spark, tmp_path):
    folder = tmp_path / "data"
    write_table(folder, "fx_rules", [("AB", True, 10.0)])
    write_table(folder, "fx_prices", [(1, at(1), "AB", 5.0, at(1))])
    write_table(folder, "fx_spots", [(at(0.5), "AB", 1.0, at(1))])
    write_table(folder, "price_snaps", make_quadratic_series({"a": [0, 1]}))
    return folder


def test_files_with_different_schemas_load_as_one_table(any_spark, tmp_path):
    for index, time_type in enumerate(TIME_TYPES):
        file = tmp_path / f"{index}[a]*.gz"
        timestamps = pa.array([SAMPLE_TIMESTAMP]).cast(time_type)
        write(file, timestamp=timestamps, ccy_pair=["AB"], price=[index], lot=[7])
    write(
        tmp_path / "own/0",
        lot=["x"],
        price=[4.0],
        ccy_pair=["AB"],
        ts=[SAMPLE_TIMESTAMP],
        price_id=[0],
    )

    prices = read_delivery(any_spark, tmp_path, schemas.PRICES)
    assert prices.columns == ["price_id", "ts", "ccy_pair", "price", "lot"]
    rows = prices.orderBy("price").collect()
    assert [row[1:] for row in rows] == [
        (SAMPLE_TIMESTAMP, "AB", n, lot) for n, lot in enumerate("7777x")
    ]
    assert len({row.price_id for row in rows}) == 5 and rows[-1].price_id == 0


def test_audit_reports_each_file_separately(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    write_prices(feed_dir / "whole", [1.0, float("nan")])
    write_prices(feed_dir / "all-null", pa.array([None], pa.float64()))
    write_prices(feed_dir / "no-rows", pa.array([], pa.float64()))
    write(feed_dir / "short", timestamp=[at(9)] * 3)
    (feed_dir / "cut-off").write_bytes((feed_dir / "whole").read_bytes()[:-9])
    (feed_dir / "blank").touch()
    assert sorted(
        load_and_audit_files(spark, str(feed_dir), "fx_prices").collect()
    ) == [
        ("feed/all-null", "", 1, 1, 0, at(1)),
        ("feed/blank", "ccy_pair,price,ts", 0, 0, 0, None),
        ("feed/cut-off", "ccy_pair,price,ts", 0, 0, 0, None),
        ("feed/no-rows", "", 0, 0, 0, None),
        ("feed/short", "ccy_pair,price", 3, 0, 0, None),
        ("feed/whole", "", 2, 2, 1, at(1)),
    ]


def test_partition_column_is_inferred_from_path(spark, tmp_path):
    write(tmp_path / "ccy_pair=AB/0", timestamp=[at(1)], spot_mid_rate=[1.0])
    write(
        tmp_path / "ccy_pair=CD/0", timestamp=["2021-11-20 02:00"], spot_mid_rate=[2.0]
    )
    spots = read_delivery(spark, tmp_path, schemas.SPOTS)
    assert sorted(spots.collect()) == [(at(1), "AB", 1.0), (at(2), "CD", 2.0)]


def test_job_count_scales_with_schemas_not_files(spark, tmp_path):
    for index in range(150):
        write_prices(tmp_path / f"null-{index}", pa.array([None], pa.float64()))
        write(tmp_path / f"short-{index}", timestamp=[at(1)], ccy_pair=["AB"])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "footers")
    try:
        rejected_files = Delivery.at(spark, tmp_path, schemas.PRICES).refused
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(rejected_files) == 150 and all(
        "short" in file for file in rejected_files
    )
    assert len(sc.statusTracker().getJobIdsForGroup("footers")) <= 5


def test_validates_files_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.vendor.link./in", tmp_path.as_uri()
    )
    write_prices(tmp_path / "feed/0", [1.0])
    write(tmp_path / "feed/1", timestamp=["2021-11-20"], ccy_pair=["AB"], price=[2.0])
    write(tmp_path / "feed/2", timestamp=[at(1)], price=[3.0])
    delivery = Delivery.at(spark, "viewfs://vendor/in/feed", schemas.PRICES)
    assert delivery.refused == {"viewfs://vendor/in/feed/2": ["ccy_pair"]}
    assert sorted(
        row.price for row in delivery.complete().read("price_id").collect()
    ) == [1, 2]


def test_read_timeout_is_not_treated_as_corrupt_file(spark, tmp_path, monkeypatch):
    def raise_timeout(stream):
        raise TimeoutError

    monkeypatch.setattr(footers, "_footer_bytes", raise_timeout)
    with pytest.raises(TimeoutError):
        Delivery.at(spark, write_prices(tmp_path / "whole", [1.0]), schemas.PRICES)


@pytest.mark.parametrize(
    "command, table",
    [
        *(
            (command, "fx_spots")
            for command in ("convert", "both", "daily", "stream conversion")
        ),
        *(
            (command, "price_snaps")
            for command in ("deviations", f"at-hour {HOUR}", "schedule")
        ),
        (f"archive {HOUR}", "price_snaps"),
        ("report securities", "price_snaps"),
    ],
)
def test_job_reports_file_with_missing_column_and_publishes_nothing(
    data, caplog, command, table
):
    value_col = schemas.COLUMN_ROLES[table].value
    feed_dir = data / f"{table}.parquet"
    pq.write_table(
        pq.read_table(feed_dir / "0.parquet").drop(value_col), feed_dir / "last.parquet"
    )
    assert cli.main([*command.split(), str(data), str(data / "out")]) == cli.FAILED
    assert f"last.parquet has no column {value_col}" in caplog.text
    assert {path.name for path in data.glob("out/*")} <= {"landed"}


@pytest.mark.parametrize("column", ["spot_mid_rate", "ccy_pair", "ts"])
def test_stream_fails_on_missing_column_and_resumes_after_file_is_replaced(
    spark, data, column
):
    def run_stream():
        job = LatestSpots(spark, data / "job")
        job.catch_up(stream_table(spark, str(data), "fx_spots"))
        return [row.spot_mid_rate for row in job.result().collect()]

    write_table(data, "fx_spots", [(at(2), "AB", 2.0, at(2))])
    valid_table = pq.read_table(file := data / "fx_spots.parquet/1.parquet")
    pq.write_table(valid_table.drop(column), file)
    with pytest.raises(
        StreamingQueryException, match=f"1.parquet has no column {column}"
    ):
        run_stream()
    pq.write_table(valid_table, file)
    assert run_stream() == [2.0]


def test_digest_depends_on_null_position_and_duplicate_count(spark, tmp_path):
    non_null = pa.array([1.0])
    null = pa.array([None], pa.float64())
    write_prices(tmp_path / "a", non_null, size=null)
    write_prices(tmp_path / "same-as-a", non_null, size=null)
    write_prices(tmp_path / "b", null, size=non_null)
    for copies in (2, 3, 4):
        write_prices(
            tmp_path / f"c{copies}", [1.0] * copies, tags=[{"venue": "x"}] * copies
        )
    contents = Delivery.at(spark, tmp_path, schemas.PRICES).contents().collect()
    assert (len(contents), len({row.digest for row in contents})) == (6, 5)


@pytest.mark.parametrize("column", ["spot_mid_rate", "received_at"])
def test_python_api_reports_file_with_missing_column(spark, data, column):
    feed_dir = data / "fx_spots.parquet"
    pq.write_table(
        pq.read_table(feed_dir / "0.parquet").drop(column), feed_dir / "last.parquet"
    )
    with pytest.raises(IncompleteFiles, match=f"last.parquet has no column {column}"):
        latest_spot_any_age(spark, str(data))


def test_rejects_single_file_table_with_missing_column(spark, tmp_path):
    write(tmp_path / "fx_rules.parquet", ccy_pair=["AB"], convert_price=[True])
    with pytest.raises(IncompleteFiles, match="has no column conversion_factor"):
        read_table(spark, str(tmp_path), "fx_rules")


def test_reads_and_replays_table_with_mixed_timestamp_types(spark, tmp_path):
    for index, time_type in enumerate(TIME_TYPES):
        file = tmp_path / f"fx_spots.parquet/{index}"
        timestamps = pa.array([SAMPLE_TIMESTAMP]).cast(time_type)
        write(
            file,
            ts=timestamps,
            ccy_pair=["AB"],
            spot_mid_rate=[index],
            received_at=timestamps,
        )
    spots = read_table(spark, str(tmp_path), "fx_spots")
    assert sorted(spots.collect()) == [
        (SAMPLE_TIMESTAMP, "AB", rate, SAMPLE_TIMESTAMP) for rate in range(4)
    ]
    latest_df = replay(LatestSpots(spark, tmp_path / "job"), str(tmp_path))
    assert latest_df.collect() == [("AB", SAMPLE_TIMESTAMP, 3.0, 4)]


def test_reads_files_in_non_partition_subdirectories(spark, data):
    feed_dir = data / "fx_spots.parquet"
    write(
        feed_dir / "later/0.parquet",
        **pq.read_table(feed_dir / "0.parquet").to_pydict(),
    )
    assert read_table(spark, str(data), "fx_spots").count() == 2


def test_detects_standard_schema_regardless_of_writer(spark, data, sample_folder):
    assert all(is_standard(spark, sample_folder, table) for table in schemas.BY_TABLE)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.own.link./in", data.as_uri()
    )
    for table in ("fx_prices", "fx_rules"):
        read_table(spark, str(data), table).write.parquet(
            f"{data}/copy/{table}.parquet"
        )
        for folder in (str(data), f"{data}/copy", "viewfs://own/in"):
            assert is_standard(spark, folder, table)
