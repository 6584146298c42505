"""Load raw text feeds into typed tables and quarantine records that cannot be parsed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.fx.parsing import parse_rule_lines, parse_text_prices
from tickloom.operators.lookup import anti_join_by_keys
from tickloom.sources.scratch import materialize
from tickloom.sources.store import QUARANTINE, TableStore, collect_distinct_days

log = logging.getLogger(__name__)

DELIVERED_RULES_TABLE = "delivered_rules"
TYPED_PRICES_TABLE = "typed_prices"


def load_rule_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Store rules from fully valid files, quarantine invalid lines, and return each line's status.

    A redelivered file replaces its previous version.
    """
    parsed = materialize(parse_rule_lines(lines), "rule-lines")
    accepted = parsed.where("file_valid").drop("status", "file_valid", "line_text")
    rejected = parsed.where(F.col("status") != "ok")
    rejected = rejected.select("file_name", "line_no", "status", "line_text")
    file_names = parsed.select("file_name").distinct()
    with store.commit() as commit:
        for table, df in ((DELIVERED_RULES_TABLE, accepted), (QUARANTINE, rejected)):
            if table in commit:
                df = df.unionByName(
                    commit.read(table).join(file_names, "file_name", "left_anti")
                )
            commit.replace(table, df)
    return parsed.drop("line_text")


def load_text_feed(store: TableStore, feed: DataFrame) -> int:
    """Upsert a feed's prices by `entry_id` and return the total number of quarantined rows.

    Prices with a missing timestamp are kept; those with an unparseable one are quarantined with
    the raw text. A resent entry is removed from the table or day partition that previously held it.
    """
    parsed = parse_text_prices(feed)
    is_unparseable = F.col("status") == "unreadable"
    accepted = parsed.where(~is_unparseable).drop("ts_text")
    rejected = parsed.where(is_unparseable)
    days = None
    if TYPED_PRICES_TABLE in store:
        resent = store.read(TYPED_PRICES_TABLE).join(feed, "entry_id", "left_semi")
        days = collect_distinct_days(
            accepted.select("ts").union(resent.select("ts")), "ts"
        )
        accepted = accepted.unionByName(
            anti_join_by_keys(store.read(TYPED_PRICES_TABLE, days), feed, ["entry_id"])
        )
        rejected = rejected.unionByName(
            anti_join_by_keys(store.read(QUARANTINE), feed, ["entry_id"])
        )
    with store.commit() as commit:
        commit.replace(TYPED_PRICES_TABLE, accepted, by_day="ts", days=days)
        commit.replace(QUARANTINE, rejected)
    quarantined_count = store.read(QUARANTINE).count()
    if quarantined_count:
        log.warning(
            "%d prices have unreadable times: see %s", quarantined_count, store.folder
        )
    return quarantined_count
