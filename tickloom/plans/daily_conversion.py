"""Incrementally update converted prices from daily deliveries, including late-arriving rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import nan_to_null
from tickloom.fx import reach
from tickloom.fx.conversion import (
    PRICE_COLUMNS,
    RULE_COLUMNS,
    SPOT_TOLERANCE,
    convert_prices,
    select_spot_rates,
)
from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import drop_null_keys
from tickloom.quality.keys import require_one_rule_per_pair
from tickloom.sources.files import Location
from tickloom.sources.readers import get_date_column
from tickloom.sources.scratch import materialize, scratch_folder, scratch_scope
from tickloom.sources.store import (
    CHANGE,
    DELETE,
    INSERT,
    UPDATE,
    Commit,
    Day,
    TableStore,
    with_previous_days,
)

CONVERTED_TABLE = "converted"
SPOTS_TABLE = "spots"
_RESULT_COLUMNS = "spot_mid_rate", "new_price", "comments"


@dataclass
class _DeliverySummary:
    """Summary of the data received on one arrival date."""

    prices: int = 0
    spots: int = 0
    days: set[Day] = field(default_factory=set)
    """The output day partitions affected by this delivery."""


def load_deliveries(
    store: TableStore,
    prices: DataFrame,
    rules: DataFrame,
    spots: DataFrame,
    through: date | None = None,
) -> DataFrame:
    """Load each pending `received_at` date and return the converted prices table.

    `through` is the last complete day; later days are skipped. If it is omitted, all days are
    loaded, but a day stays open until both feeds have a later one, and is reloaded if it grows.
    Each load commits atomically with its progress metadata, so an interrupted job resumes from the
    first unfinished load. For feeds partitioned by `received_date`, finished days are pruned.
    """
    require_one_rule_per_pair(rules)
    finished_days = [
        date.fromisoformat(day) for day in store.notes.get("finished_loads", [])
    ]

    def filter_pending(feed: DataFrame) -> DataFrame:
        day = get_date_column(feed, "received_at")
        return feed.where((day <= (through or date.max)) & ~day.isin(finished_days))

    prices, spots = filter_pending(prices), filter_pending(
        drop_null_keys(spots, "ccy_pair", "ts")
    )
    deliveries = _summarise_deliveries(prices, spots)
    last_price_day = max(
        (day for day, summary in deliveries.items() if summary.prices), default=date.min
    )
    last_spot_day = max(
        (day for day, summary in deliveries.items() if summary.spots), default=date.min
    )
    readers = [
        _make_day_reader(feed, is_backlog=len(deliveries) > 1)
        for feed in (prices, spots)
    ]

    for day, delivery in sorted(deliveries.items()):
        load_key = day.isoformat()
        size = delivery.prices + delivery.spots
        is_complete = through is not None or day < min(last_price_day, last_spot_day)
        previous_size = store.notes.get("load_sizes", {}).get(load_key)
        if size == previous_size and not is_complete:
            continue
        with scratch_scope(), store.commit() as commit:
            if size != previous_size:
                day_feeds = (reader(day) for reader in readers)
                _load_delivery(
                    commit,
                    *day_feeds,
                    rules,
                    delivery.days,
                    is_repeat=previous_size is not None,
                )
            commit.notes.setdefault("load_sizes", {})[load_key] = size
            if is_complete:
                commit.notes.setdefault("finished_loads", []).append(load_key)
    if CONVERTED_TABLE not in store:
        return _convert(prices.select(*PRICE_COLUMNS), rules, spots)
    return store.read(CONVERTED_TABLE)


def _summarise_deliveries(
    prices: DataFrame, spots: DataFrame
) -> dict[date, _DeliverySummary]:
    validity_bounds = F.explode(F.array("ts", F.col("ts") + F.lit(SPOT_TOLERANCE)))
    events = prices.select(F.lit(True).alias("is_price"), "received_at", "ts").union(
        spots.select(F.lit(False), "received_at", validity_bounds)
    )
    date_cols = (F.col(name).cast("date") for name in ("received_at", "ts"))
    deliveries = defaultdict(_DeliverySummary)
    for is_price, arrival_date, day, row_count in (
        events.groupBy("is_price", *date_cols).count().collect()
    ):
        deliveries[arrival_date].days.add(day)
        deliveries[arrival_date].prices += row_count if is_price else 0
        deliveries[arrival_date].spots += 0 if is_price else row_count
    return deliveries


def _make_day_reader(feed: DataFrame, is_backlog: bool) -> Callable[[date], DataFrame]:
    """Return a function that reads the rows received on a given date.

    A backlog is first partitioned by date, so each load is planned against only its own rows.
    """
    spark = feed.sparkSession
    arrival_date = get_date_column(feed, "received_at")
    if not is_backlog or "received_date" in feed.columns:
        return lambda day: feed.where(arrival_date == day)
    staging_dir = Location(spark, scratch_folder(spark, "deliveries")) / "rows"
    feed.withColumn("received_date", arrival_date).write.partitionBy(
        "received_date"
    ).parquet(staging_dir.path)
    names = staging_dir.names()

    def read_day(day: date) -> DataFrame:
        paths = (
            (staging_dir / name).path
            for name in names
            if name == f"received_date={day}"
        )
        return spark.read.schema(feed.schema).parquet(*paths)

    return read_day


def _load_delivery(
    commit: Commit,
    prices: DataFrame,
    spots: DataFrame,
    rules: DataFrame,
    days: set[Day],
    is_repeat: bool,
) -> None:
    """Convert a delivery's prices, and reconvert stored prices in the hours its spot rates affect.

    Only new prices and those whose result changed are written. Unaffected days are not read.
    """
    prices = prices.select(*PRICE_COLUMNS)
    spots = select_spot_rates(spots)
    if is_repeat:
        spots = spots.subtract(commit.read(SPOTS_TABLE, days))
    commit.append(SPOTS_TABLE, spots, by_day="ts", days=days)
    stored_spots = _read_spots_for_days(commit, days)
    if CONVERTED_TABLE not in commit:
        commit.append(
            CONVERTED_TABLE,
            _convert(prices, rules, stored_spots),
            by_day="ts",
            days=days,
        )
        return

    prices, stored, deletes = _reconcile_resent_prices(
        prices, commit.read(CONVERTED_TABLE, days)
    )
    affected = reach.within(
        stored, materialize(reach.get_affected_price_hours(spots), "reached")
    )
    affected = affected.select(
        *PRICE_COLUMNS, F.struct(*_RESULT_COLUMNS).alias("earlier")
    )
    converted = _convert(
        prices.unionByName(affected, allowMissingColumns=True), rules, stored_spots
    )
    change_type = F.when(F.col("earlier").isNull(), INSERT).otherwise(UPDATE)
    changes = converted.where(~F.col("earlier").eqNullSafe(F.struct(*_RESULT_COLUMNS)))
    changes = changes.withColumn(CHANGE, change_type).drop("earlier")
    changes = changes.unionByName(deletes, allowMissingColumns=True)
    commit.revise(CONVERTED_TABLE, changes, "price_id", by_day="ts", days=days)
    commit.merge_small_folders()


def _read_spots_for_days(commit: Commit, days: set[Day]) -> DataFrame:
    """Read the spot rates usable on `days`, including the last hour of each preceding day."""
    valid_from = F.col("ts")
    valid_to = F.col("ts") + F.lit(SPOT_TOLERANCE)
    overlaps_days = valid_from.cast("date").isin(days) | valid_to.cast("date").isin(
        days
    )
    return commit.read(SPOTS_TABLE, with_previous_days(days)).where(overlaps_days)


def _reconcile_resent_prices(
    prices: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the new or changed prices, the stored rows to keep, and deletes for superseded rows.

    A price that is resent unchanged is dropped as a duplicate; a changed one replaces its stored
    row. Only stored IDs within the delivery's ID range are compared. If IDs increase across loads,
    Parquet min/max statistics then avoid scanning and shuffling the stored rows.
    """
    min_id, max_id = prices.agg(F.min("price_id"), F.max("price_id")).first()
    in_range = stored.where(F.col("price_id").between(min_id, max_id))
    payload = F.struct("ts", "ccy_pair", nan_to_null("price").alias("price"))
    incoming = prices.select("price_id", payload.alias("offered"))
    is_same = (payload == F.col("offered")).alias("is_same")
    resent = in_range.join(incoming, "price_id").select("price_id", "ts", is_same)
    resent = materialize(resent, "resent")
    duplicates = resent.where("is_same")
    superseded = resent.where("NOT is_same")
    if not resent.isEmpty():
        prices = lookup_join(
            prices, duplicates.select("price_id"), ["price_id"], "left_anti"
        )
        stored = lookup_join(
            stored, superseded.select("price_id"), ["price_id"], "left_anti"
        )
    return (
        prices,
        stored,
        superseded.select("price_id", "ts", F.lit(DELETE).alias(CHANGE)),
    )


def _convert(prices: DataFrame, rules: DataFrame, spots: DataFrame) -> DataFrame:
    return convert_prices(prices, rules, spots).drop(*RULE_COLUMNS)
