"""Parse raw text into typed rules and prices, with a validation status for each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import is_blank, parse_time
from tickloom.functions.values import nan_to_null
from tickloom.sources.csv_files import DIALECT
from tickloom.sources.schemas import RULES

# A well-formed rule line: a non-empty pair, then an optional flag and an optional decimal number,
# each unquoted or quoted per RFC 4180. The CSV reader alone would accept malformed quoting.
_PAIR_PATTERN = r'"(?:[^"]|"")++"|[^",\r\n]++'
_FLAG_PATTERN = r"(?i:true|false)?"
_NUMBER_PATTERN = r"(?:[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)?"
_RULE_LINE_PATTERN = rf'\A(?:{_PAIR_PATTERN}),(?:"{_FLAG_PATTERN}"|{_FLAG_PATTERN}),(?:"{_NUMBER_PATTERN}"|{_NUMBER_PATTERN})\z'


def parse_rule_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate the lines of CSV rule files, skipping headers and empty lines.

    `status` is 'malformed', 'repeated' (the pair appears earlier in the file) or 'ok'. `file_valid`
    is true only if every line is 'ok', since a duplicate pair would fan out the conversion join.
    """
    text = F.regexp_replace("line_text", r"\r\z", "")
    rule = F.from_csv(text, RULES.toDDL(), {**DIALECT, "lineSep": "\n"})
    parsed = (
        lines.where((F.col("line_no") != 1) & (text != ""))
        .withColumn("rule", F.when(text.rlike(_RULE_LINE_PATTERN), rule))
        .select("file_name", "line_no", "line_text", "rule.*")
    )
    pair_stats = parsed.groupBy("file_name", "ccy_pair").agg(
        F.min("line_no").alias("first_line"), F.count("*").alias("lines")
    )
    file_validity = pair_stats.groupBy("file_name").agg(
        F.every(F.col("ccy_pair").isNotNull() & (F.col("lines") == 1)).alias(
            "file_valid"
        )
    )
    status = (
        F.when(F.col("ccy_pair").isNull(), "malformed")
        .when(F.col("line_no") > F.col("first_line"), "repeated")
        .otherwise("ok")
    )
    joined = parsed.join(pair_stats, ["file_name", "ccy_pair"], "left").join(
        file_validity, "file_name"
    )
    return joined.select(
        "file_name",
        "line_no",
        *RULES.names,
        status.alias("status"),
        "file_valid",
        "line_text",
    )


def parse_text_prices(feed: DataFrame) -> DataFrame:
    """Parse a text feed's timestamps into `ts`. `status` is 'ok', 'missing' or 'unreadable'."""
    status = (
        F.when(is_blank("ts_text"), "missing")
        .when(F.col("ts").isNull(), "unreadable")
        .otherwise("ok")
    )
    return feed.withColumn("ts", parse_time("ts_text")).select(
        "entry_id",
        "ts",
        "ccy_pair",
        nan_to_null("price").alias("price"),
        status.alias("status"),
        "ts_text",
    )
