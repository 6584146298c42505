"""Tests that ingestion and publishing do not repeat expensive operations unnecessarily."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import at
from tests.test_physical_plans import get_query_plan
from tickloom.sources import schemas
from tickloom.sources.deliveries import FILE_NAME, Delivery
from tickloom.volatility.hourly import compute_hourly_deviations

NAMES = sorted(["plain", "a b", "a+b", "a+ b", "a%20b", "100%"])


@pytest.fixture
def delivery(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    prices = pa.table(
        {"timestamp": [at(0), at(1)], "ccy_pair": ["AB", None], "price": [1.0, 2.0]}
    )
    for name in NAMES:
        with (feed_dir / name).open("wb") as file:
            pq.write_table(prices, file)
    return Delivery.at(spark, str(feed_dir), schemas.PRICES)


def test_digest_resolves_file_name_once_per_file(delivery):
    contents = delivery.contents()
    _, per_row_plan = get_query_plan(contents).split("partial_bit_xor", 1)
    assert "Join" not in per_row_plan and "decode" not in per_row_plan

    file_names, row_counts, digests = zip(*sorted(contents.collect()))
    assert list(file_names) == [f"feed/{name}" for name in NAMES]
    assert set(row_counts) == {2} and len(set(digests)) == 1


def test_row_ids_are_assigned_without_per_row_regex(delivery):
    row_ids_df = delivery.read("price_id", named=True).select("price_id", FILE_NAME)
    assert "regexp" not in get_query_plan(row_ids_df)
    assert sorted(row_ids_df.collect()) == [
        ((file_idx << 32) + row_idx, f"feed/{name}")
        for file_idx, name in enumerate(NAMES)
        for row_idx in (0, 1)
    ]
