"""Regex-based PII detectors for email addresses, IP addresses, card numbers and phone numbers.

The regexes use possessive quantifiers and start only at the beginning of a run of matching
characters. They match the same text as their backtracking equivalents, but take linear time and
constant stack space on runs of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.arrays import bind
from tickloom.llm.spans import find_spans


@dataclass(frozen=True)
class Detector:
    kind: str
    pattern: str
    accept: Callable[[Column], Column] = lambda match: F.lit(True)


def _is_ip(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos: Column) -> Column:
            weighted = F.substring(digits, -pos, 1).cast("int") * (2 - pos % 2)
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_digits(match), passes_luhn)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
# Detects a card number adjacent to another number, where the card regex above would merge the two.
UNSEPARATED_CARD_DETECTOR = Detector("card", r"[0-9]{16,}+", _is_card)


def may_hold_identifier(text: Column) -> Column:
    """Check for a digit or an at sign, which every identifier has, to cheaply rule out most texts."""
    return text.rlike("[0-9@]")


def detect_spans(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the detected spans, ordered by detector and then by start offset."""
    return F.concat(*(find_spans(text, d.kind, d.pattern, d.accept) for d in detectors))
