"""Tests that quality checks detect injected errors, pass valid data, and raise in strict mode."""

import math

import pytest

from tests.builders import at, create_df, make_quadratic_series
from tickloom.quality.gate import run_input_checks
from tickloom.quality.verdicts import QualityError
from tickloom.volatility.snapshots import DEVIATIONS

CONVERTED_SCHEMA = """expected string, convert_price boolean, price double, spot_mid_rate double,
    new_price double, comments string"""


def test_strict_mode_error_lists_failed_checks(spark):
    tables = {
        "fx_prices": [(1, at(0), "AB", 1.0, at(0))],
        "fx_rules": [("AB", True, 10.0)],
        "fx_spots": [(at(0), "AB", 1.0, at(0))],
        "price_snaps": make_quadratic_series({"a": [0]}),
    }
    run_input_checks(
        *(create_df(spark, *table) for table in tables.items()), strict=True
    )

    tables.update(
        fx_rules=[("AB", True, 0.0)], price_snaps=make_quadratic_series({"a": [0.5]})
    )
    with pytest.raises(
        QualityError, match="rule_bad_factor.*snap_off_hour"
    ) as exc_info:
        run_input_checks(
            *(create_df(spark, *table) for table in tables.items()), strict=True
        )
    assert exc_info.value.count == 2
