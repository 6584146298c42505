"""Format chat logs with tool calls as canonical JSON.

Tool results are logged on arrival and may be late, duplicated or missing. A hash join on the call
id matches each result to its call. Entries are then sorted topologically: by turn, with each call
before its result and each result before any call that depends on it. Text is shuffled once for
non-skewed conversations. Skewed conversations are spread over many tasks and may be of any length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_column
from tickloom.llm.tool_calls import (
    CALL,
    ENTRY_TYPE,
    MESSAGE,
    RESULT,
    message_to_entries,
    validate_schema_keywords,
)
from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordered import OrderedGroups, running_sum
from tickloom.operators.skew import Crowding, detect_skew
from tickloom.sources.scratch import materialize

TOOL_COLUMNS = {
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Match tool results to their calls, returning one row per text, call and result.

    `messages` must have `conv_id`, `turn`, `role` and `text`; the `TOOL_COLUMNS` are optional.
    Results have the role `tool`. `tools` maps each tool to the JSON Schema of its arguments. The
    output columns are `conv_id`, `position`, `kind`, `call_id`, `json` and `problems`.

    Invalid entries are kept and flagged in `problems`. Identical rows are deduplicated. Ties on
    `turn` are broken by a content hash, and null turns sort last. Rows with a null `conv_id` form
    one conversation. Null roles and texts are written as JSON nulls, and empty or very long texts
    are written unchanged. Other columns are ignored, and empty input returns no rows.
    """
    return reduce(DataFrame.unionByName, _assign_positions(messages, tools))


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping], part_entries: int = 256
) -> DataFrame:
    """Aggregate `link_tool_calls` entries into JSON arrays, with counts and distinct `problems`.

    Conversations with more than `part_entries` entries are split into rows numbered by `part`.
    """
    part = F.floor(F.col("position") / part_entries).alias("part")
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json"))).json
    agg_exprs = (
        F.count("*").alias("n_entries"),
        F.count_if(F.col("kind") == CALL).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias("json"),
    )
    # Aggregate before the union so that non-skewed conversations reuse their partitioning.
    parts = (
        rows.groupBy("conv_id", part).agg(*agg_exprs)
        for rows in _assign_positions(messages, tools)
    )
    return reduce(DataFrame.unionByName, parts)


def _assign_positions(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> Iterator[DataFrame]:
    """Yield deduplicated entries with `position`: skewed conversations (if any), then the rest."""

    def add_position(rows: DataFrame, skew: Crowding) -> DataFrame:
        groups = OrderedGroups.of(rows.distinct(), ["conv_id"], ["order"], skew)
        numbered = groups.add(count=running_sum(F.lit(1))).rows()
        position = (F.col("count") - 1).alias("position")
        return numbered.select(
            "conv_id", position, "kind", "call_id", "json", "problems"
        )

    entries = materialize(_explode_entries(messages, tools), "chat-entries")
    rows = _link_and_validate_entries(entries)
    if skew := detect_skew(entries, ["conv_id"]):
        rows, skewed_rows = skew.split(rows, ["conv_id"])
        yield add_position(skewed_rows, skew)
    yield add_position(rows.repartition("conv_id"), Crowding())


def _link_and_validate_entries(entries: DataFrame) -> DataFrame:
    """Append linking errors to `problems` and add the sort key `order`. Duplicates stay equal."""
    links = materialize(_match_calls_to_results(entries), "call-links")
    is_text = F.col("kind") == MESSAGE
    rows = lookup_join(entries.where(~is_text), links, ["link"])
    rows = lookup_join(
        rows, _find_unmet_dependencies(entries, links), ["conversation", "place"]
    )
    rows = rows.unionByName(entries.where(is_text), allowMissingColumns=True)

    is_call = F.col("kind") == CALL
    is_result = F.col("kind") == RESULT
    log_pos = F.col("place")
    call_pos = F.col(CALL)
    result_pos = F.col(RESULT)
    link_errors = F.array(
        F.when((is_call | is_result) & F.col("call_id").isNull(), "missing_id"),
        F.when(
            is_call,
            F.when(log_pos != call_pos, "repeated_id").when(
                result_pos.isNull(), "unanswered"
            ),
        ),
        F.when(F.col("unmet"), "unmet_dependency"),
        F.when(is_result & call_pos.isNull(), "orphan_result"),
        F.when(is_result & (log_pos != result_pos), "repeated_result"),
    )
    is_matched_result = is_result & call_pos.isNotNull()
    sort_pos = F.when(is_matched_result, call_pos).otherwise(log_pos)
    return rows.select(
        "conv_id",
        F.struct(
            sort_pos.message, sort_pos.wave, is_matched_result, sort_pos.index, log_pos
        ).alias("order"),
        "kind",
        "call_id",
        "json",
        F.concat("problems", F.array_compact(link_errors)).alias("problems"),
    )


def _explode_entries(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Explode messages into entries with a log position (`place`) and call join key (`link`)."""
    for schema in tools.values():
        validate_schema_keywords(schema)

    def parse_messages(contents: pa.Array) -> Iterator[Sequence]:
        yield [
            message_to_entries(json.loads(content), tools)
            for content in contents.to_pylist()
        ]

    optional_cols = (
        (
            F.col(name)
            if name in messages.columns
            else F.lit(None).cast(data_type).alias(name)
        )
        for name, data_type in TOOL_COLUMNS.items()
    )
    content = F.to_json(
        F.struct("role", "text", *optional_cols), {"ignoreNullFields": "false"}
    )
    rows = messages.select("conv_id", "turn", content.alias("content"))
    message_key = F.struct(
        F.col("turn").isNull().alias("last"), "turn", F.xxhash64("content").alias("tie")
    )
    rows = rows.select("conv_id", message_key.alias("message"), "content")
    rows = map_column(rows, "content", parse_messages, f"entries array<{ENTRY_TYPE}>")
    return rows.select("conv_id", "message", F.inline("entries")).select(
        "conv_id",
        F.struct("conv_id").alias("conversation"),
        F.struct("message", "wave", "index").alias("place"),
        _call_join_key(F.col("call_id")).alias("link"),
        *("kind", "call_id", "needs", "json", "problems"),
    )


def _call_join_key(call_id: Column) -> Column:
    return F.when(call_id.isNotNull(), F.struct("conv_id", call_id.alias("call_id")))


def _match_calls_to_results(entries: DataFrame) -> DataFrame:
    """Return the log positions of the first call and first result for each join key (`link`).

    Both sides are first aggregated to one row per key, so a reused id cannot cause join fan-out.
    """
    calls, results = (
        entries.where((F.col("kind") == kind) & F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.min("place").alias(kind))
        for kind in (CALL, RESULT)
    )
    return calls.join(results.hint("shuffle_hash"), "link", "full")


def _find_unmet_dependencies(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Return the calls that depend on a call that is missing, unanswered or not yet made."""
    deps = entries.select(
        "conv_id", "conversation", "place", F.explode("needs").alias("need")
    )
    deps = lookup_join(
        deps.withColumn("link", _call_join_key(F.col("need"))), links, ["link"]
    )
    is_met = (F.col(CALL) < F.col("place")) & F.col(RESULT).isNotNull()
    unmet = deps.where(~F.coalesce(is_met, F.lit(False)))
    unmet = unmet.select("conversation", "place", F.lit(True).alias("unmet")).distinct()
    return materialize(unmet, "unmet-needs")
