"""Maintain the stored conversion rules and their history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.fx.rules import find_rejected_changes, rule_history, get_rules_as_of
from tickloom.quality.keys import require_one_rule_per_pair
from tickloom.sources.store import QUARANTINE, TableStore

RULES = "rules"
RULE_HISTORY = "rule_history"
_CHANGES = "changes"


def update_rules(
    store: TableStore, rules: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Store the rules with changes applied up to `as_of`, and quarantine rejected changes.

    The store retains every change, including deletes and future-dated ones. Changes can therefore
    arrive out of order, one at a time or more than once, and `rules` may be the stored table itself.
    """
    require_one_rule_per_pair(rules)
    with store.commit(rules_as_of=as_of.isoformat()) as commit:
        commit.replace(_CHANGES, commit.with_stored(_CHANGES, changes).distinct())
        commit.replace(RULES, get_rules_as_of(rules, commit.read(_CHANGES), as_of))
        commit.upsert(QUARANTINE, find_rejected_changes(changes), ["change_id"])
    return store.read(RULES)


def publish_rule_history(
    store: TableStore, rules: DataFrame, changes: DataFrame
) -> DataFrame:
    """Overwrite the rule history table with every version of every rule."""
    require_one_rule_per_pair(rules)
    with store.commit() as commit:
        commit.replace(RULE_HISTORY, rule_history(rules, changes))
    return store.read(RULE_HISTORY)
