"""Streaming FX conversion of prices using a live spot rate stream."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.functions.values import holds
from tickloom.fx import reach
from tickloom.fx.conversion import (
    PRICE_COLUMNS,
    RULE_COLUMNS,
    SPOT_TOLERANCE,
    convert_prices,
)
from tickloom.quality.keys import require_one_rule_per_pair
from tickloom.sources.schemas import SPOTS
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.store import (
    QUARANTINE,
    RESULTS,
    Commit,
    StoreView,
    collect_distinct_days,
)
from tickloom.streaming.clock import (
    advance_watermark,
    is_out_of_order,
    quarantine_reason,
)
from tickloom.streaming.job import StreamingJob, excerpt

_PENDING = "waiting"


class StreamingConversion(StreamingJob):
    """Converts each on-time price once, as soon as no on-time spot can still change its rate.

    Consumes the price and spot feeds. A stream-stream join would match every price with every spot
    in its hour, on one task per currency pair. Instead, the few hours of ticks still needed are
    buffered in a table, and each batch runs the time-sliced as-of join on prices behind the spot
    watermark. Batches only append to the buffer; expired ticks are evicted once they are the
    majority. On-time rows from out-of-order files are quarantined until a repair or end of input.
    """

    feeds = ("fx_prices", "fx_spots")

    def __init__(
        self, spark: SparkSession, folder: str, rules: DataFrame, **options: Any
    ) -> None:
        require_one_rule_per_pair(rules)
        super().__init__(spark, folder, **options)
        self.rules = rules

    def repair(self, spots: DataFrame) -> DataFrame:
        """Reprocess quarantined rows and return the result. The query must be stopped.

        Quarantined prices, and published prices in hours affected by quarantined spots, are
        converted using `spots`, the full feed to date. Prices still awaiting spots remain pending.
        """
        spot_watermark = (
            datetime.max if self.has_ended else self.store.noted_time("spots_in")
        )
        quarantined = self.store.read(QUARANTINE)
        is_ready = F.col("is_price") & (F.col("ts") < timestamp_literal(spot_watermark))
        with scratch_scope(), self.store.commit() as commit:
            self._revise(
                commit,
                quarantined.where(is_ready | ~F.col("is_price")),
                spots,
                quarantined.limit(0),
            )
            commit.append(_PENDING, quarantined.where(~is_ready).drop("problem"))
        return self.result()

    def _plan(self, prices: DataFrame, spots: DataFrame) -> DataFrame:
        return prices.withColumn("is_price", F.lit(True)).unionByName(
            spots.withColumn("is_price", F.lit(False)), allowMissingColumns=True
        )

    def _absorb(self, commit: Commit, batch: DataFrame) -> None:
        is_price = F.col("is_price")
        price_watermark, spot_watermark = _get_watermarks(commit)
        reason = F.when(
            is_price, quarantine_reason("ts", min(price_watermark, spot_watermark))
        ).otherwise(quarantine_reason("ts", spot_watermark))
        arrival_aggs = (
            F.max(F.when(in_feed, F.col("received_at")))
            for in_feed in (is_price, ~is_price)
        )
        last_price_arrival, last_spot_arrival, rejected_count = batch.agg(
            *arrival_aggs, F.count(reason)
        ).first()
        if rejected_count or QUARANTINE not in commit:
            commit.append(
                QUARANTINE, batch.withColumn("problem", reason).dropna(subset="problem")
            )
        accepted = batch.where(reason.isNull())
        buffered = commit.read(_PENDING) if _PENDING in commit else accepted.limit(0)
        ticks = accepted.unionByName(buffered.where(_is_pending(commit)))

        commit.notes["prices_in"] = advance_watermark(
            price_watermark, last_price_arrival, self.slack
        ).isoformat()
        commit.notes["spots_in"] = advance_watermark(
            spot_watermark, last_spot_arrival, self.slack
        ).isoformat()
        is_pending = _is_pending(commit)
        self._deliver(commit, ticks.where(~(is_price & is_pending)))
        expired_count, pending_count = buffered.agg(
            F.count_if(~is_pending), F.count_if(is_pending)
        ).first()
        if expired_count > pending_count:
            commit.replace(_PENDING, ticks.where(is_pending))
        else:
            commit.append(_PENDING, accepted.where(is_pending))

    def _flush(self, commit: Commit, prices: DataFrame, spots: DataFrame) -> None:
        self._deliver(commit, commit.read(_PENDING).where(_is_pending(commit)))
        quarantined = commit.read(QUARANTINE)
        if not (out_of_order := quarantined.where(is_out_of_order())).isEmpty():
            self._revise(
                commit, out_of_order, spots, quarantined.where(~is_out_of_order())
            )

    def _revise(
        self,
        commit: Commit,
        released: DataFrame,
        spots: DataFrame,
        remaining: DataFrame,
    ) -> None:
        """Reprocess ticks released from quarantine, using only the affected days and spots."""
        affected_hours = materialize(
            reach.get_affected_price_hours(released.where(~F.col("is_price"))),
            "reached",
        )
        published = reach.within(
            commit.read(
                RESULTS, collect_distinct_days(affected_hours, reach.HOUR_START)
            ),
            affected_hours,
        )
        prices = published.unionByName(
            released.where("is_price"), allowMissingColumns=True
        )
        prices = materialize(prices.select(*PRICE_COLUMNS), "revised")
        usable_spots = excerpt(
            spots, lambda df: reach.within(df, reach.get_required_spot_hours(prices))
        )
        usable_spots = usable_spots.select(SPOTS.names).subtract(
            remaining.where("NOT is_price").select(SPOTS.names)
        )
        converted = materialize(self._convert(prices, usable_spots), "repaired")
        commit.upsert(RESULTS, converted, ["price_id"], by_day="ts")
        commit.replace(QUARANTINE, remaining)

    def _deliver(self, commit: Commit, ticks: DataFrame) -> None:
        prices = ticks.where("is_price").select(*PRICE_COLUMNS)
        converted = self._convert(prices, ticks.where(~F.col("is_price")))
        commit.append(
            RESULTS, converted, by_day="ts", days=collect_distinct_days(prices, "ts")
        )

    def _convert(self, prices: DataFrame, spots: DataFrame) -> DataFrame:
        return convert_prices(prices, self.rules, spots).drop(*RULE_COLUMNS)


def _get_watermarks(store: StoreView) -> list[datetime]:
    """Return the price and spot watermarks. Either feed may lag behind the other."""
    return [store.noted_time(key) or datetime.min for key in ("prices_in", "spots_in")]


def _is_pending(store: StoreView) -> Column:
    """Check whether a tick is a price awaiting spots, or a spot that prices may still need."""
    (price_watermark, spot_watermark), event_time = _get_watermarks(store), F.col("ts")
    is_spot_needed = event_time + F.lit(SPOT_TOLERANCE) >= timestamp_literal(
        min(price_watermark, spot_watermark)
    )
    return holds(
        F.when(
            F.col("is_price"), event_time >= timestamp_literal(spot_watermark)
        ).otherwise(is_spot_needed)
    )
