"""Test FX price conversion against hand-calculated expected values."""

import math
from datetime import datetime

import pytest

from tests.builders import create_df
from tickloom.fx.conversion import NO_SPOT, UNSUPPORTED, convert_prices

RULES = [
    ("POINTS", True, 10.0),
    ("DIRECT", False, None),
    ("HOLLOW", True, 100.0),
    ("TIEDUP", True, 1000.0),
    ("NOFACT", True, None),
    ("ZEROFA", True, 0.0),
    ("NOFLAG", None, 10.0),
]
SPOTS = [
    ("POINTS", "09:00", 1.0),
    ("POINTS", "10:00", 2.0),
    ("POINTS", None, 8.0),
    (None, "10:00", 8.0),
    ("DIRECT", "10:00", 7.0),
    ("HOLLOW", "10:00", 3.0),
    ("HOLLOW", "10:30", None),
    ("TIEDUP", "10:00", 5.0),
    ("TIEDUP", "10:00", 4.0),
    ("TIEDUP", "10:00", math.nan),
    ("NORULE", "10:00", 9.0),
    ("NOFACT", "10:00", 1.0),
    ("ZEROFA", "10:00", 1.0),
    ("NOFLAG", "10:00", 1.0),
]
# Each case holds the input pair, time and price, then the expected spot rate, new price and comment.
CASES = {
    "never looks ahead": ("POINTS", "08:59:59", 100.0, None, None, NO_SPOT),
    "looks back, not to the nearest": ("POINTS", "09:59:59", 100.0, 1.0, 11.0, ""),
    "spot at the same instant": ("POINTS", "10:00", 100.0, 2.0, 12.0, ""),
    "spot exactly an hour old": ("POINTS", "11:00", 100.0, 2.0, 12.0, ""),
    "spot just too old": ("POINTS", "11:00:00.000001", 100.0, None, None, NO_SPOT),
    "passes through with its spot": ("DIRECT", "10:15", 100.0, 7.0, 100.0, ""),
    "passes through without a spot": ("DIRECT", "12:00", 100.0, None, 100.0, ""),
    "unknown pair": ("NORULE", "10:15", 100.0, 9.0, None, UNSUPPORTED),
    "unsupported outranks no spot": ("NORULE", "12:00", 100.0, None, None, UNSUPPORTED),
    "pairs do not mix": ("HOLLOW", "10:15", 100.0, 3.0, 4.0, ""),
    "no fallback to an older rate": ("HOLLOW", "10:45", 100.0, None, None, NO_SPOT),
    "missing price": ("POINTS", "10:15", math.nan, 2.0, None, ""),
    "missing factor": ("NOFACT", "10:15", 100.0, 1.0, None, ""),
    "zero factor": ("ZEROFA", "10:15", 100.0, 1.0, None, ""),
    "factor without a flag": ("NOFLAG", "10:15", 100.0, 1.0, 11.0, UNSUPPORTED),
    "greatest of tied rates": ("TIEDUP", "10:15", 100.0, 5.0, 5.1, ""),
    "case matters": ("points", "10:15", 100.0, None, None, UNSUPPORTED),
    "null time": ("POINTS", None, 100.0, None, None, NO_SPOT),
    "null pair": (None, "10:15", 100.0, None, None, UNSUPPORTED),
}


def parse_time_of_day(text):
    return text and datetime.fromisoformat(f"2021-11-20 {text}")


def convert(spark, **options):
    prices = [
        (price_id, parse_time_of_day(time), pair, price, None)
        for price_id, (pair, time, price, *_) in enumerate(CASES.values())
    ]
    spots = [(parse_time_of_day(time), pair, rate, None) for pair, time, rate in SPOTS]
    tables = {"fx_prices": prices, "fx_rules": RULES, "fx_spots": spots}
    converted_df = convert_prices(
        *(create_df(spark, *table) for table in tables.items()), **options
    )
    return dict(zip(CASES, converted_df.orderBy("price_id").collect(), strict=True))


@pytest.fixture(scope="module")
def converted(spark):
    return convert(spark)


@pytest.mark.parametrize("case", CASES)
def test_conversion(converted, case):
    row = converted[case]
    assert (row.spot_mid_rate, row.new_price, row.comments) == CASES[case][3:]


def test_analyst_output_includes_spot_timestamps_and_flags_all_missing_spots(spark):
    rows = convert(spark, for_analysts=True)
    assert rows["passes through without a spot"].comments == NO_SPOT
    assert rows["passes through without a spot"].new_price == 100.0
    assert rows[
        "no fallback to an older rate"
    ].timestamp_preceding == parse_time_of_day("10:30")
    assert rows["spot just too old"].timestamp_preceding is None
