"""Repair conversations into an optional system turn followed by user/assistant turn pairs.

Each turn is classified by the first defect that applies: blank, duplicate (same role and text as an
earlier turn), or truncated (its last non-whitespace character is not one of `.!?`). Edit costs are
0 to keep a turn, 1 to change its role, 2 to delete it and 5 to insert an empty turn. Blank and
duplicate turns must be deleted, and retaining a truncated turn costs an extra 5. The audit string
encodes the minimum-cost edit sequence, with ties broken by ASCII order.

Spark reduces each conversation to a signature of roles and defects. Only distinct signatures are
passed to `repair_automaton`, and the resulting repairs are joined back. Long conversations are
split into chunks from the end, each with its own signature. Chunk repairs are combined by a tree
reduction with bounded fan-in, so no task holds a whole conversation and the result stays optimal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.llm import repair_automaton as automaton
from tickloom.llm.arrays import bind
from tickloom.llm.batches import Batches, map_batches, map_column
from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordered import OrderedGroups, previous, running_sum
from tickloom.sources.scratch import materialize

TURNS_PER_CHUNK = 256
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
# For chunk sizing, each full multiple of this many bytes in a turn counts as one extra turn.
_BYTES_PER_WEIGHT_UNIT = 4096
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_BLANK, _DUPLICATE = "_", "="
_REPAIRS_FIELD = (
    "repairs array<struct<before: int, after: int, cost: long, audit: string>>"
)
_SYMBOLS_PER_BATCH = 1 << 16
_GROUPS_PER_BATCH = 64


def repair_conversations(
    conversations: DataFrame, chunk_size: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return repaired turns: `conv_id`, `position`, `role`, `text`, `edit` and original `turn`.

    Positions define the order within a conversation but are not consecutive.

    Turns are ordered by `turn` (nulls first), then role, then text. A null role or text is replaced
    with a single space, so null and empty texts are blank. Repeated rows count as duplicates. Texts
    are processed in full regardless of length. Rows with a null `conv_id` form one conversation.
    Extra columns are ignored, and empty input returns no rows. `chunk_size` sets the number of
    turns per chunk and affects only the position values.
    """
    turns = _repair_chunks(conversations, chunk_size).select(
        "conversation.conv_id",
        "part",
        F.posexplode("repaired").alias("place", "repaired"),
    )
    # A chunk has at most two insertions before each turn and two at its end.
    position = F.col("place") - F.col("part") * 3 * (chunk_size + 1)
    return turns.select("conv_id", position.alias("position"), "repaired.*")


def audit_conversations(
    conversations: DataFrame, chunk_size: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return defect counts and the repair's `cost`, `audit` and `repaired_sha256` per `conv_id`.

    `gaps` counts missing turn numbers (null on 64-bit overflow). `illegal` counts adjacent turn
    pairs whose role initials are not su, ua or au. The digest covers the repaired `role:text`
    lines. See `repair_conversations` for edge case handling.
    """
    chunks = _repair_chunks(conversations, chunk_size)
    totals = chunks.groupBy("conversation").agg(
        *(F.sum(name).try_cast("long").alias(name) for name in COUNT_COLUMNS)
    )
    lines = F.transform("repaired", lambda turn: F.concat_ws(":", turn.role, turn.text))
    chunks = chunks.withColumn("lines", F.array_join(lines, "\n").cast("binary"))
    short_digests = chunks.where("NOT is_long").select(
        "conversation", "audit", F.sha2("lines", 256).alias("repaired_sha256")
    )
    # Partial SHA-256 digests cannot be merged, so hash a long conversation's chunks sequentially.
    long_chunks = chunks.where("is_long").select(
        "conversation", "part", "audit", "lines"
    )
    long_chunks = long_chunks.repartition("conversation").sortWithinPartitions(
        "conversation", F.desc("part")
    )
    schema = to_arrow_schema(short_digests.schema)
    long_digests = map_batches(
        long_chunks,
        lambda batches: _compute_digests(batches, schema),
        short_digests.schema,
    )
    report = totals.join(short_digests.union(long_digests), "conversation")
    return report.select(
        "conversation.conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"
    )


def _repair_chunks(conversations: DataFrame, chunk_size: int) -> DataFrame:
    """Return counts, `audit` and `repaired` turns per chunk. `part` 0 is the last chunk."""
    if chunk_size < 2:
        raise ValueError("A stretch must hold at least two turns")
    chunks = _with_signatures(
        materialize(_stretches(conversations, chunk_size), "stretches")
    )
    chunks = lookup_join(
        chunks, _compute_repairs(chunks.select("signature")), ["signature"]
    )

    boundaries = {"before": F.lit(automaton.START), "after": F.lit(automaton.ANSWERED)}
    long_chunks = chunks.where("is_long").select("conversation", "part", "repairs")
    if not long_chunks.isEmpty():
        states = materialize(
            _resolve_boundary_states(long_chunks, chunk_size), "states"
        )
        chunks = lookup_join(chunks, states, ["conversation", "part"])
        boundaries = {
            name: F.coalesce(name, default) for name, default in boundaries.items()
        }
    chunks = chunks.withColumns(boundaries).withColumn("repair", _select_repair())
    chunks = chunks.withColumns(
        {name: F.col("repair")[name] for name in ("cost", "audit")}
    )
    return chunks.withColumn("repaired", _apply_turn_edits())


def _stretches(conversations: DataFrame, chunk_size: int) -> DataFrame:
    """Build chunks with their `turns`, `symbols`, `digests`, and `gaps` and `illegal` counts."""
    turns = conversations.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        "turn",
        *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")),
    )
    initial = F.left("role", F.lit(1))
    weight = 1 + F.floor(F.octet_length("text") / _BYTES_PER_WEIGHT_UNIT)
    reversed_turns = OrderedGroups.of(
        turns, ["conversation"], ["turn", "role", "text"]
    ).reversed()
    turns = reversed_turns.add(
        depth=running_sum(weight),
        next=previous(F.struct("turn", initial.alias("initial"))),
    ).rows()

    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(automaton.OTHER_ROLE)

    def to_symbol(char: Column) -> Column:
        return (
            F.when(char == "", _BLANK)
            .when(char.isin(*".!?"), role)
            .otherwise(F.upper(role))
        )

    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    annotated_turn = F.struct(
        "depth",
        bind(last_char, to_symbol).alias("symbol"),
        digest.alias("digest"),
        F.struct("turn", "role", "text").alias("turn"),
    )
    gap_size = F.col("next.turn").cast("decimal(20, 0)") - F.col("turn") - 1
    chunk_index = F.call_function("div", F.col("depth") - weight, F.lit(chunk_size))
    chunks = turns.groupBy("conversation", chunk_index.alias("part")).agg(
        F.sort_array(F.collect_list(annotated_turn), asc=False).alias("described"),
        F.sum(F.greatest(gap_size, F.lit(0))).alias("gaps"),
        F.count_if(~F.concat(initial, "next.initial").isin("su", "ua", "au")).alias(
            "illegal"
        ),
    )
    columns = {
        f"{name}s": F.col("described")[name] for name in ("symbol", "digest", "turn")
    }
    return chunks.withColumns(columns).drop("described")


def _with_signatures(chunks: DataFrame) -> DataFrame:
    """Add the `signature`, defect counts and an `is_long` flag for multi-chunk conversations."""
    long_conversations = chunks.where("part > 0").select(
        "conversation", F.lit(True).alias("is_long")
    )
    long_conversations = materialize(
        long_conversations.distinct(), "long-conversations"
    )
    chunks = lookup_join(chunks, long_conversations, ["conversation"]).fillna(
        {"is_long": False}
    )
    chunks = lookup_join(
        chunks, _find_cross_chunk_duplicates(chunks), ["conversation", "part"]
    )

    def mark_duplicate(symbol: Column, index: Column) -> Column:
        digest = F.col("digests")[index]
        is_duplicate = F.array_position("digests", digest) <= index
        is_duplicate |= F.array_contains("said_before", digest)
        return F.when((symbol != _BLANK) & is_duplicate, _DUPLICATE).otherwise(symbol)

    chunks = chunks.withColumn(
        "faults", F.array_join(F.transform("symbols", mark_duplicate), "")
    )
    patterns = {"blank": _BLANK, "duplicate": _DUPLICATE, "truncated": "[A-Z]"}
    counts = {
        name: F.regexp_count("faults", F.lit(pattern))
        for name, pattern in patterns.items()
    }
    normalised = F.translate("faults", _BLANK + _DUPLICATE, 2 * automaton.UNUSABLE)
    signature = F.concat(
        normalised, F.when(F.col("part") == 0, automaton.END).otherwise("")
    )
    return chunks.withColumns({**counts, "signature": signature})


def _find_cross_chunk_duplicates(chunks: DataFrame) -> DataFrame:
    """Return each chunk's digests that also occur in an earlier chunk of the same conversation."""
    digests = chunks.where("is_long").select(
        "conversation", "part", F.explode(F.array_distinct("digests")).alias("digest")
    )
    repeated = digests.groupBy("conversation", "digest").agg(
        F.max("part").alias("earliest"), F.count("*").alias("stretches")
    )
    repeated = materialize(repeated.where("stretches > 1"), "repeated-turns")
    digests = lookup_join(digests, repeated, ["conversation", "digest"], "inner")
    duplicates = digests.where("part < earliest").groupBy("conversation", "part")
    return materialize(
        duplicates.agg(F.collect_list("digest").alias("said_before")), "said-before"
    )


def _compute_repairs(signatures: DataFrame) -> DataFrame:
    """Compute the `repairs` for each distinct `signature`.

    Each task processes one range of the suffix graph. The only work duplicated across tasks is the
    path to a task's first signature, which is at most one chunk long.
    """
    graph = automaton.SuffixGraph()

    def compute_batch(batch: pa.Array) -> Sequence[Sequence]:
        return [
            [
                _repairs_to_list(graph.repairs(signature))
                for signature in batch.to_pylist()
            ]
        ]

    sorted_signatures = signatures.distinct().orderBy(F.reverse("signature"))
    sorted_signatures = sorted_signatures.withColumn("symbols", F.col("signature"))
    repairs = map_column(
        sorted_signatures, "symbols", compute_batch, _REPAIRS_FIELD, _SYMBOLS_PER_BATCH
    )
    return materialize(repairs, "repairs")


def _resolve_boundary_states(chunks: DataFrame, fan_in: int) -> DataFrame:
    """Return the states `before` and `after` each chunk in its conversation's optimal repair."""

    def compute_routes(chains: pa.Array) -> Sequence[Sequence]:
        return [
            [
                _repairs_to_list(automaton.routes(map(_repairs_to_dict, chain)))
                for chain in chains.to_pylist()
            ]
        ]

    group = F.call_function("div", F.col("part"), F.lit(fan_in))
    members = F.sort_array(F.collect_list(F.struct("part", "repairs")), asc=False)
    groups = chunks.groupBy("conversation", group.alias("group")).agg(
        members.alias("members")
    )
    groups = groups.selectExpr(
        "conversation",
        "group AS part",
        "members.part AS members",
        "members.repairs AS chain",
    )
    groups = materialize(
        map_column(groups, "chain", compute_routes, _REPAIRS_FIELD, fan_in), "routes"
    )
    if groups.where("part > 0").isEmpty():
        boundaries = {
            "before": F.lit(automaton.START),
            "after": F.lit(automaton.ANSWERED),
        }
        groups = groups.withColumns(boundaries)
    else:
        groups = groups.join(
            _resolve_boundary_states(groups, fan_in), ["conversation", "part"]
        )

    def get_state_after(n_chunks: Column) -> Column:
        decoded_state = F.ascii(F.substring("route", n_chunks, 1)) % len(
            automaton.STATES
        )
        return F.when(n_chunks == 0, F.col("before")).otherwise(decoded_state)

    groups = groups.withColumn("route", _select_repair().audit)
    chunks = groups.select("conversation", "before", "route", F.posexplode("members"))
    return chunks.select(
        "conversation",
        F.col("col").alias("part"),
        get_state_after(F.col("pos")).alias("before"),
        get_state_after(F.col("pos") + 1).alias("after"),
    )


def _select_repair() -> Column:
    """Select the entry in `repairs` that transitions from state `before` to state `after`."""
    return F.expr("filter(repairs, r -> r.before = before AND r.after = after)[0]")


def _apply_turn_edits() -> Column:
    """Apply the `audit` edits to `turns`. New roles alternate backwards from state `after`."""

    def build_step(edit: Column, index: Column) -> Column:
        source_index = F.length(F.replace(F.left("audit", index), F.lit("I")))
        source_turn = F.when(edit != "I", F.get("turns", source_index))
        return F.struct(edit.alias("edit"), source_turn.alias("old"))

    def assign_roles(steps: Column) -> Column:
        def build_turn(step: Column, index: Column) -> Column:
            matches_last_role = (F.size(steps) - index) % 2 == 1
            is_user = matches_last_role == (F.col("after") == automaton.ASKED)
            role = F.when(step.edit == "K", step.old.role).when(is_user, "user")
            return F.struct(
                role.otherwise("assistant").alias("role"),
                F.coalesce(step.old.text, F.lit("")).alias("text"),
                step.edit.alias("edit"),
                step.old.turn.alias("turn"),
            )

        return F.transform(steps, build_turn)

    steps = F.transform(F.split("audit", ""), build_step)
    return bind(F.filter(steps, lambda step: step.edit != "D"), assign_roles)


def _repairs_to_list(repairs: automaton.Repairs) -> list[tuple]:
    return [(*boundaries, *repair) for boundaries, repair in repairs.items()]


def _repairs_to_dict(entries: list[dict]) -> automaton.Repairs:
    return {
        (entry["before"], entry["after"]): (entry["cost"], entry["audit"])
        for entry in entries
    }


def _compute_digests(batches: Batches, schema: pa.Schema) -> Batches:
    """Compute each conversation's full audit string and digest from its ordered chunks."""

    def iter_conversations() -> Iterator[dict]:
        chunk_rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, chunks in groupby(
            chunk_rows, lambda row: row["conversation"]
        ):
            digest = hashlib.sha256()
            audit = []
            separator = b""
            for chunk in chunks:
                audit.append(chunk["audit"])
                if chunk["lines"]:
                    digest.update(separator + chunk["lines"])
                    separator = b"\n"
            yield dict(
                zip(schema.names, (conversation, "".join(audit), digest.hexdigest()))
            )

    results = iter_conversations()
    while rows := list(islice(results, _GROUPS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)
