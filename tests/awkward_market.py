"""Generate a small synthetic market dataset that covers edge cases.

It includes timestamps on and around every boundary, ties, duplicate rows and nulls in every
nullable column. It is also skewed: one currency pair and one security account for over a third of
their tables, and a burst of ticks shares a single timestamp.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import write_table
from tickloom.functions.times import HOUR, MICROSECOND, MINUTE

START = datetime(2021, 11, 20)
RULES = [
    ("AAAORV", True, 100.0),
    ("ORVBBB", True, 10.0),
    ("BBBORV", False, None),
    ("AAABBB", True, 1000.0),
    ("CCCAAA", True, 100.0),
    ("CCCBBB", False, 10.0),
    ("DDDCCC", True, 0.0),
    ("EEEDDD", True, math.nan),
    ("YYYZZZ", None, 100.0),
    ("ORVAAA", None, None),
    ("BBBAAA", True, 10.0),
    ("UNUSED", True, 10.0),
]
_QUOTED_PAIRS = [pair for pair, _, _ in RULES[:-2]] + ["FFFORV"]
_MALFORMED_KEYS = [
    None,
    "",
    "aaaorv",
    " AAAORV ",
    "AAA/ORV\xa0",
    'a,"b"\\\r\nc\ré',
    "#x",
    '"',
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
_TIME_JITTERS = [-MICROSECOND, timedelta(0), timedelta(0), MICROSECOND]
_ARRIVAL_DELAYS = [
    -MINUTE,
    10 * MINUTE,
    HOUR,
    2 * HOUR,
    2 * HOUR + MICROSECOND,
    5 * HOUR,
    27 * HOUR,
]
_CHANGE_TYPES = ["upsert"] * 5 + ["delete", "delete", "UPSERT", None]

# Synthetic rule lines and timestamp strings, including deliberately malformed values.
RULE_LINES = [
    "AAAORV,True,100\r",
    '"A,""B""",FALSE,""\r',
    " AAAORV ,,-1.5e+3",
    "AAAORV,false,",
    '#A\\B,"true","+7"',
    "",
    "\r",
    "\r\r",
    '"",True,1',
    'A"B,True,1',
    '"AB"C,True,1',
    '"AB,True,1',
    "AB,True",
    "AB,True,1,",
    "AB, True,1",
    "AB,True,NaN",
    "AB,True,1d",
    '"' + 'x""' * 5000 + '",True,1',
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "   ",
    "2021-11-20",
    " 2021/11/20T05:06 ",
    "2021-11-20 05:06:07.999999999",
    "2021-03-14 02:30:00.5",
    "2020-02-29 23:59:59",
    "2021-02-29",
    "2021-11-31 00:00",
    "2021-11-20 24:00",
    "2021-11-20 23:59:60",
    "2021-11/20",
    "2021-11-20 05",
    "2021-1-2",
    "2021-11-20 05:06:07.",
    "2021-11-20 05:06:07.1234567890",
    "2021-11-20 05:06:07Z",
    "2021-11-20\n",
    "\t2021-11-20",
    "２０２１-11-20",
]


def write_market_tables(folder: Path, seed: int = 1) -> None:
    """Write all standard tables to a folder, each randomly ordered and split into two files."""
    random = Random(seed)
    for table, rows in generate_market_tables(random).items():
        random.shuffle(rows)
        write_table(folder, table, rows[::2])
        write_table(folder, table, rows[1::2])


def generate_market_tables(random: Random) -> dict[str, list[tuple]]:
    """Generate rows for every standard table, keyed by table name."""
    snapshots = _generate_snapshots(random)
    return {
        "fx_rules": list(RULES),
        "fx_prices": _assign_ids(
            random, _generate_ticks(random, 1200, _QUOTED_PAIRS + ["BBBAAA"])
        ),
        "fx_spots": _generate_ticks(random, 1500, _QUOTED_PAIRS),
        "fx_rule_changes": _generate_rule_changes(random),
        "fx_rule_lines": _generate_rule_lines(),
        "fx_text_prices": _assign_ids(
            random, [(t, "AB", _generate_number(random)) for t in TIMESTAMP_STRINGS * 2]
        ),
        "price_snaps": snapshots,
        "snap_corrections": _generate_corrections(random, snapshots),
        "stdev_requests": _generate_requests(random, snapshots),
    }


def _maybe_inject_edge_case(
    random: Random, probability: float, edge_cases: list, default
):
    return random.choice(edge_cases) if random.random() < probability else default


def _generate_number(random: Random, edge_case_rate: float = 0.08) -> float | None:
    mean = _maybe_inject_edge_case(random, 0.03, [0.5, 1.5, 1.9, 3.0, 40.0], 2.0)
    return _maybe_inject_edge_case(
        random, edge_case_rate, _EDGE_CASE_NUMBERS, round(random.gauss(mean, 0.01), 4)
    )


def _generate_arrival_time(
    random: Random, event_time: datetime | None, edge_case_rate: float
) -> datetime:
    normal_delay = timedelta(seconds=random.randrange(90))
    return (event_time or START) + _maybe_inject_edge_case(
        random, edge_case_rate, _ARRIVAL_DELAYS, normal_delay
    )


def _assign_ids(random: Random, rows: list[tuple]) -> list[tuple]:
    row_ids = random.sample(range(2**40), len(rows))
    return [(row_id, *row) for row_id, row in zip(row_ids, rows)]


def _add_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    return rows + random.sample(rows, len(rows) // 10)


def _generate_ticks(random: Random, count: int, pairs: list[str]) -> list[tuple]:
    rows = []
    for _ in range(count):
        draw = random.random()
        if draw < 0.12:
            pair, event_time = "AAAORV", START + 10 * HOUR
        elif draw < 0.45:
            pair = "AAAORV"
            event_time = START + 9 * HOUR + timedelta(seconds=random.randrange(9000))
        else:
            pair = _maybe_inject_edge_case(
                random, 0.05, _MALFORMED_KEYS, random.choice(pairs + ["BBBORV"] * 3)
            )
            event_time = (
                START
                + random.randrange(-12, 112) * 15 * MINUTE
                + random.choice(_TIME_JITTERS)
            )
        event_time = _maybe_inject_edge_case(random, 0.02, [None], event_time)
        rows.append(
            (
                event_time,
                pair,
                _generate_number(random),
                _generate_arrival_time(random, event_time, 0.2),
            )
        )
    return _add_duplicates(random, rows)


def _generate_rule_changes(random: Random) -> list[tuple]:
    timestamps = [None, *(START + hour * HOUR for hour in (-50, 0, 5, 10, 20, 81, 82))]
    rows = [
        (
            random.choice([None, "AAAORV", "ORVBBB", "CCCBBB", "FFFORV", "NOVELX"]),
            random.choice(timestamps),
            random.choice(_CHANGE_TYPES),
            random.choice([True, True, False, None]),
            random.choice([100.0, 100.0, 10.0, None, math.nan]),
        )
        for _ in range(70)
    ]
    return _add_duplicates(random, _assign_ids(random, rows))


def _generate_rule_lines() -> list[tuple]:
    header = "ccy_pair,convert_price,conversion_factor\r"
    files = {
        "bad": RULE_LINES,
        "good": RULE_LINES[:3],
        "repeat": RULE_LINES[:4],
        "bare": [],
    }
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate([header, *lines], start=1)
    ]


def _generate_snapshots(random: Random) -> list[tuple]:
    # Per security: hour offsets from the start of the range, and the edge case rate per hour.
    histories = {
        "id_44": (range(-60, 106), 0.03),
        "id_0": (range(-30, 106), 0.02),
        "shaky": (range(-25, 90), 0.07),
        "ancient": ([*range(-2400, -2375), *range(-1100, -1070), *range(70, 84)], 0.01),
        "half": ([hour + 0.5 for hour in range(-30, 70)] + [30, 75], 0.01),
        "newcomer": (range(50, 84), 0.0),
        "future": (range(104, 130), 0.0),
        "frozen": (range(-5, 60), 0.02),
        "huge": (range(10, 85), 0.01),
        "steady": (range(-45, 85), 0.0),
        "": (range(0, 19), 0.0),
        None: (range(0, 25), 0.0),
    }
    rows = []
    for security, (hours, edge_case_rate) in histories.items():
        for hour in hours:
            minutes = _maybe_inject_edge_case(
                random, edge_case_rate, [[], [0, 0], [0, 0, 0], [0, 20], [0, None]], [0]
            )
            if security == "id_0" and hour in (-8, -7, 14, 35, 56, 77):
                minutes = [0] * (200 if hour == 35 else 40) + [20, 40] * (hour < 0)
            for minute in minutes:
                snap_time = (
                    None if minute is None else START + hour * HOUR + minute * MINUTE
                )
                prices = [
                    _generate_number(random, edge_case_rate / 2) for _ in range(3)
                ]
                if security == "frozen":
                    prices = [None, 0.1, 0.3]
                elif security == "huge":
                    prices = [1e6 + random.randrange(100) / 1e4 for _ in prices]
                late_rate = 0.6 if len(minutes) > 1 else edge_case_rate
                rows.append(
                    (
                        security,
                        snap_time,
                        *prices,
                        _generate_arrival_time(random, snap_time, late_rate),
                    )
                )
    return _assign_ids(random, rows)


def _generate_corrections(random: Random, snapshots: list[tuple]) -> list[tuple]:
    keys = [snapshot[1:3] for snapshot in random.sample(snapshots, 25)]
    keys += [
        ("unknown", START),
        ("id_44", START + 30 * MINUTE),
        ("", START + 19 * HOUR),
    ]
    rows = [
        (
            *random.choice(keys),
            random.choice(_CHANGE_TYPES),
            *(_generate_number(random) for _ in range(3)),
            random.choice([None, START, START + HOUR]),
            random.choice([None, "typo"]),
        )
        for _ in range(70)
    ]
    return _add_duplicates(random, _assign_ids(random, rows))


def _generate_requests(random: Random, snapshots: list[tuple]) -> list[tuple]:
    rows = []
    for _, security, snap_time, *_, received_at in random.sample(snapshots, 300):
        delay = random.choice([0, 0, 1, 3, 30, 1500]) * HOUR
        target_time = snap_time and snap_time + random.choice([delay, *_TIME_JITTERS])
        rows.append(
            (
                security,
                target_time,
                received_at + random.choice([delay, *_TIME_JITTERS]),
            )
        )
    return _add_duplicates(
        random, _assign_ids(random, [*rows, ("unknown", START, START)])
    )
