"""Declared schemas of the input tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_NUMBER, _TIME = DoubleType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


PRICES = _build_schema(
    price_id=_ID, ts=_TIME, ccy_pair=_TEXT, price=_NUMBER, received_at=_TIME
)
SPOTS = _build_schema(
    ts=_TIME, ccy_pair=_TEXT, spot_mid_rate=_NUMBER, received_at=_TIME
)
TEXT_PRICES = _build_schema(entry_id=_ID, ts_text=_TEXT, ccy_pair=_TEXT, price=_NUMBER)
RULES = _build_schema(ccy_pair=_TEXT, convert_price=_FLAG, conversion_factor=_NUMBER)
RULE_LINES = _build_schema(file_name=_TEXT, line_no=_ID, line_text=_TEXT)
RULE_CHANGES = _build_schema(
    change_id=_ID,
    ccy_pair=_TEXT,
    valid_from=_TIME,
    change_kind=_TEXT,
    convert_price=_FLAG,
    conversion_factor=_NUMBER,
)
SNAPSHOTS = _build_schema(
    snap_id=_ID,
    security_id=_TEXT,
    snap_time=_TIME,
    bid=_NUMBER,
    mid=_NUMBER,
    ask=_NUMBER,
    received_at=_TIME,
)
CORRECTIONS = _build_schema(
    correction_id=_ID,
    security_id=_TEXT,
    snap_time=_TIME,
    change_kind=_TEXT,
    bid=_NUMBER,
    mid=_NUMBER,
    ask=_NUMBER,
    issued_at=_TIME,
    reason=_TEXT,
)
REQUESTS = _build_schema(
    request_id=_ID, security_id=_TEXT, wanted_time=_TIME, asked_at=_TIME
)

BY_TABLE = {
    "fx_prices": PRICES,
    "fx_spots": SPOTS,
    "fx_text_prices": TEXT_PRICES,
    "fx_rules": RULES,
    "fx_rule_lines": RULE_LINES,
    "fx_rule_changes": RULE_CHANGES,
    "price_snaps": SNAPSHOTS,
    "snap_corrections": CORRECTIONS,
    "stdev_requests": REQUESTS,
}


class ColumnRoles(NamedTuple):
    """Names of a vendor table's row ID, key, main value and timestamp columns."""

    label: str
    key: str
    value: str
    time: str | None


COLUMN_ROLES = {
    "fx_rules": ColumnRoles("rule_id", "ccy_pair", "conversion_factor", None),
    "fx_prices": ColumnRoles("price_id", "ccy_pair", "price", "ts"),
    "fx_spots": ColumnRoles("spot_id", "ccy_pair", "spot_mid_rate", "ts"),
    "price_snaps": ColumnRoles("snap_id", "security_id", "mid", "snap_time"),
}
