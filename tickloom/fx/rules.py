"""Effective-dated conversion rules: changes, version history and point-in-time conversion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.fx.conversion import (
    RULE_COLUMNS,
    attach_rules,
    attach_spots,
    conversion_comment,
    new_price,
    normalise_rules,
)
from tickloom.operators.asof import asof_lookup
from tickloom.operators.changes import UPSERT, is_upsert, split_changes
from tickloom.operators.series import top_n_per_group

_RULE_VERSION_KEY = ("ccy_pair", "valid_from")


def find_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a missing `ccy_pair` or `valid_from`, or an unknown `change_kind`."""
    return split_changes(changes, _RULE_VERSION_KEY)[1]


def get_rules_as_of(rules: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rules in effect at `as_of`, each with the `change_id` that set it, if any."""
    effective_changes = changes.where(F.col("valid_from") <= timestamp_literal(as_of))
    latest = top_n_per_group(
        _build_rule_events(rules, effective_changes),
        ["ccy_pair"],
        [F.desc("valid_from")],
    )
    return latest.where(is_upsert()).select("ccy_pair", *RULE_COLUMNS, "change_id")


def rule_history(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each pair's SCD Type 2 rule history, with versions valid over `[valid_from, valid_to)`.

    A null bound means unbounded. No-op changes do not create a new version.
    """
    pair_window = Window.partitionBy("ccy_pair").orderBy("valid_from")
    rule_values = F.when(is_upsert(), F.struct(*RULE_COLUMNS))
    return (
        _build_rule_events(rules, changes)
        .withColumn(
            "changes_nothing",
            rule_values.eqNullSafe(F.lag(rule_values).over(pair_window)),
        )
        .where(~F.col("changes_nothing"))
        .withColumn("valid_to", F.lead("valid_from").over(pair_window))
        .where(is_upsert())
        .withColumn("version_no", F.row_number().over(pair_window))
        .select("ccy_pair", "version_no", "valid_from", "valid_to", *RULE_COLUMNS)
    )


def convert_by_effective_rules(
    prices: DataFrame, rules: DataFrame, spots: DataFrame, changes: DataFrame
) -> DataFrame:
    """Convert each price using the rule in effect at its timestamp.

    `change_id` identifies the change that set that rule, and is null if the original rule applies.
    """
    rule_values = F.struct(*RULE_COLUMNS)
    change_events = _get_latest_valid_changes(changes).select(
        "ccy_pair",
        F.col("valid_from").alias("ts"),
        "change_id",
        F.when(is_upsert(), rule_values).alias("amended"),
    )
    matched = asof_lookup(
        attach_spots(prices, spots), change_events, ["ccy_pair"], "ts"
    )
    effective_rule = F.when(F.col("change_id").isNull(), rule_values).otherwise(
        F.col("amended")
    )
    return (
        attach_rules(matched, rules)
        .withColumns({name: effective_rule[name] for name in RULE_COLUMNS})
        .withColumns({"new_price": new_price(), "comments": conversion_comment()})
        .drop("amended")
    )


def _get_latest_valid_changes(changes: DataFrame) -> DataFrame:
    """Return valid changes deduplicated by pair and time, keeping the highest `change_id`."""
    valid_changes, _ = split_changes(changes, _RULE_VERSION_KEY)
    return normalise_rules(
        top_n_per_group(valid_changes, _RULE_VERSION_KEY, [F.desc("change_id")])
    )


def _build_rule_events(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """The amendments, and before them the original rules as upserts without a time."""
    initial_events = normalise_rules(rules).withColumn("change_kind", F.lit(UPSERT))
    return _get_latest_valid_changes(changes).unionByName(
        initial_events, allowMissingColumns=True
    )
