"""Tests for reconciling a synthetic external CSV against a recomputed conversion."""

import pytest

from tests.builders import at, write_table
from tickloom import cli
from tickloom.plans.reconciliation import reconcile

HEADER = "comments,new_price,ccy_pair,price,timestamp"
MATCHING_LINES = [
    ",2.5,AB,5.0,2021-11-20 01:00:00",
    ",2.5,AB,5,2021-11-20 01:00:00.000000000",
    ",inf,AB,inf,2021-11-20 01:00:00.000036",
    "ccy_pair not supported,,,,",
    'ccy_pair not supported,," A,""\nB ",0.30000000000000004,2021-11-20',
]


@pytest.fixture
def data(spark, tmp_path):
    prices = [(1, "AB", 5.0), (1, "AB", 5.0), (1.00000001, "AB", float("inf"))]
    prices += [(None, "", float("nan")), (0, ' A,"\nB ', 0.1 + 0.2)]
    rows = [
        (price_id, at(hour), *rest, at(2))
        for price_id, (hour, *rest) in enumerate(prices)
    ]
    write_table(tmp_path, "fx_prices", rows)
    write_table(tmp_path, "fx_rules", [("AB", True, 10.0)])
    write_table(tmp_path, "fx_spots", [(at(0.5), "AB", 2.0, at(1))])
    return tmp_path


def publish(folder, lines, line_end="\n"):
    (folder / "theirs.csv").write_text(line_end.join([*lines, ""]), newline="")
    return str(folder / "theirs.csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_equal_prices_match_regardless_of_order_and_formatting(data, capsys, line_end):
    csv_path = publish(data, [HEADER, *reversed(MATCHING_LINES)], line_end)
    assert cli.main(["reconcile", csv_path, str(data), str(data / "out")]) == 0
    assert (
        capsys.readouterr().out.split()
        == "agreeing 4 missing 0 surplus 0 changed 0".split()
    )


def test_reports_and_counts_each_mismatch_type(spark, data):
    lines = [
        HEADER,
        MATCHING_LINES[0],
        ",,AB,inf,2021-11-20 01:00:00.000036",
        *MATCHING_LINES[3:],
        ",,,NaN,",
    ]
    result = reconcile(spark, str(data), publish(data, lines), str(data / "out"))
    assert not result.is_valid
    assert result.findings == {"agreeing": 1, "missing": 1, "surplus": 1, "changed": 1}
    assert sorted(row[3:] for row in result.read_back().collect()) == [
        ("changed", 1, 1, None, float("inf")),
        ("missing", 1, 2, 2.5, 2.5),
        ("surplus", 2, 1, None, None),
    ]


def test_rejects_csv_without_new_price_column(data, caplog):
    csv_path = publish(data, ["timestamp,ccy_pair,price"])
    assert cli.main(["reconcile", csv_path, str(data), str(data / "out")]) == cli.FAILED
    assert "has no column new_price" in caplog.text
