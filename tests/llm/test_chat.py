"""Test tool call linking, ordering and validation. All conversations are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tickloom.llm.chat import TOOL_COLUMNS, format_conversations, link_tool_calls
from tickloom.llm.corpus import read_conversations
from tickloom.llm.queries import chat_transcripts
from tickloom.llm.tool_calls import (
    canonical,
    message_to_entries,
    validate_schema_keywords,
    violations,
)

SCHEMA = "conv_id long, turn long, role string, text string, " + ", ".join(
    f"{name} {data_type}" for name, data_type in TOOL_COLUMNS.items()
)
WEATHER = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "units": {
            "type": ["array", "null"],
            "maxItems": 2,
            "items": {"enum": ["C", "F", 1]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER, "any": {}}


def make_tool_call(call_id, *deps):
    return call_id, "any", json.dumps([{"$result": dep} for dep in deps])


def make_assistant_turn(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def answers(turn, call_id, conv_id=1):
    return conv_id, turn, "tool", f"answer at {turn}", None, call_id


def collect_linked_entries(spark, rows):
    messages_df = spark.createDataFrame(rows, SCHEMA)
    conflicting_df = messages_df.withColumns(
        {name: F.lit(0) for name in ("content", "place", "json", "link")}
    )
    return (
        link_tool_calls(conflicting_df, TOOLS).orderBy("conv_id", "position").collect()
    )


def group_calls_by_dependency_level(calls):
    """Yield each level of independent calls as (id, external dependencies, is_cyclic) tuples."""
    ids = [call_id for call_id, *_ in calls]
    deps = [
        [item["$result"] for item in json.loads(arguments)] for *_, arguments in calls
    ]
    internal_deps = [
        {ids.index(dep) for dep in call_deps if dep in ids} for call_deps in deps
    ]
    resolved = []
    while ready := [
        n
        for n in range(len(calls))
        if n not in resolved and internal_deps[n] <= set(resolved)
    ]:
        resolved += ready
        yield [(ids[n], set(deps[n]) - set(ids), False) for n in ready]
    yield [
        (ids[n], set(deps[n]) - set(ids), True)
        for n in range(len(calls))
        if n not in resolved
    ]


def reference_link_tool_calls(messages):
    """Yield (kind, call id, text, problems) for each entry of one sorted conversation."""
    call_ids = {call_id for *_, calls, _ in messages for call_id, *_ in calls or ()} - {
        None
    }
    replies = [
        (call_id, text) for _, _, role, text, _, call_id in messages if role == "tool"
    ]
    first_replies = dict(reversed(replies))
    seen = set()

    def make_entry(kind, call_id, text, **flags):
        flags["missing_id"] = call_id is None and kind != "message"
        return kind, call_id, text, {name for name, is_set in flags.items() if is_set}

    def make_result_entry(call_id, text):
        is_duplicate = call_id is not None and text != first_replies[call_id]
        is_orphan = call_id not in call_ids
        return make_entry(
            "tool_result",
            call_id,
            text,
            repeated_result=is_duplicate,
            orphan_result=is_orphan,
        )

    def emit_calls_then_results(level):
        results = []
        for call_id, deps, is_cyclic in level:
            flags = {
                "cyclic_dependency": is_cyclic,
                "repeated_id": call_id in seen,
                "unanswered": call_id not in seen | (call_ids & first_replies.keys()),
                "unmet_dependency": not deps <= seen & first_replies.keys(),
            }
            yield make_entry("tool_call", call_id, None, **flags)
            if call_id in call_ids - seen:
                results += [
                    make_result_entry(*reply)
                    for reply in replies
                    if reply[0] == call_id
                ]
                seen.add(call_id)
        yield from results

    for _, _, role, text, calls, tool_call_id in messages:
        if role == "user":
            yield make_entry("message", None, text)
        elif role == "tool" and tool_call_id not in call_ids:
            yield make_result_entry(tool_call_id, text)
        for level in group_calls_by_dependency_level(calls or ()):
            yield from emit_calls_then_results(level)


def test_linking_matches_reference_on_random_conversations(any_spark):
    random, ids = Random(2), [*"abcdefgh", None]

    def generate_message(conv_id, turn):
        deps = (
            random.sample(ids[:-1], random.randrange(3))
            for _ in range(random.randint(1, 4))
        )
        assistant_turn = make_assistant_turn(
            turn,
            *(make_tool_call(random.choice(ids), *call_deps) for call_deps in deps),
            conv_id=conv_id,
        )
        tool_turn = answers(turn, random.choice(ids), conv_id)
        return random.choice(
            [
                assistant_turn,
                tool_turn,
                tool_turn,
                (conv_id, turn, "user", "Hi", None, None),
            ]
        )

    conversations = [
        [generate_message(conv_id, turn) for turn in range(1 + conv_id % 16)]
        for conv_id in range(90)
    ]
    rows = [row for messages in conversations for row in messages]
    actual = [
        (row.kind, row.call_id, json.loads(row.json).get("content"), set(row.problems))
        for row in collect_linked_entries(any_spark, random.sample(rows, len(rows)))
    ]
    assert actual == [
        entry
        for messages in conversations
        for entry in reference_link_tool_calls(messages)
    ]


def test_sample_conversations_round_trip_through_json(spark, sample_folder):
    rows = chat_transcripts(spark, sample_folder).orderBy("conv_id", "part").collect()
    actual = [
        (row.conv_id, e["role"], e["content"])
        for row in rows
        for e in json.loads(row.json)
    ]
    turns_df = read_conversations(spark, sample_folder).orderBy("conv_id", "turn")
    assert actual == turns_df.drop("turn").collect()


def test_results_follow_calls_and_calls_follow_dependencies(spark):
    weather_call = "a", "weather", '{"days":2.0, "city":"Ulm"}'
    rows = [
        answers(0, "b"),
        (1, 1, "user", 'Grüße "x"\n', None, None),
        (1, 2, "assistant", "Wait", [make_tool_call("b", "a"), weather_call], None),
        (1, 3, "user", "", None, None),
        answers(4, "a"),
    ]
    (row,) = format_conversations(spark.createDataFrame(rows, SCHEMA), TOOLS).collect()
    assert (row.n_entries, row.n_calls, row.problems) == (7, 2, [])
    entries = json.loads(row.json)
    assert row.json == canonical(entries)
    assert [entry.get("call_id") for entry in entries] == [
        None,
        None,
        "a",
        "a",
        "b",
        "b",
        None,
    ]
    assert row.json.startswith(
        r'[{"content":"Grüße \"x\"\n","role":"user","type":"message"},'
    )
    assert (
        '{"arguments":{"city":"Ulm","days":2},"call_id":"a","name":"weather",'
        in row.json
    )


def test_reports_all_problems_without_dropping_entries(any_spark):
    rows = [
        make_assistant_turn(
            1,
            make_tool_call("a"),
            make_tool_call("a"),
            make_tool_call(None),
            make_tool_call("silent"),
            make_tool_call("early", "later"),
        ),
        make_assistant_turn(
            2,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("later", "a"),
            make_tool_call("z", "silent"),
        ),
        *(answers(3, call_id) for call_id in ("a", "early", "x", "y", "later", "z")),
        answers(4, "a"),
        answers(5, None),
        answers(6, "a", conv_id=2),
    ]
    entries = collect_linked_entries(any_spark, rows)
    assert len(entries) == 18
    assert [(row.call_id, *row.problems) for row in entries if row.problems] == [
        ("a", "repeated_id"),
        (None, "missing_id", "unanswered"),
        ("silent", "unanswered"),
        ("early", "unmet_dependency"),
        ("a", "repeated_result"),
        ("z", "unmet_dependency"),
        ("x", "cyclic_dependency"),
        ("y", "cyclic_dependency"),
        (None, "missing_id", "orphan_result"),
        ("a", "orphan_result"),
    ]


def test_long_shuffled_conversation_is_sorted_topologically(any_spark):
    random, rows = Random(1), []
    ids = [f"c{i}" for i in range(400)]
    deps = {
        call_id: random.sample(ids[max(0, n - 6) : n], min(n, 2))
        for n, call_id in enumerate(ids)
    }
    for turn in range(80):
        shuffled = random.sample(ids[5 * turn : 5 * turn + 5], 5)
        rows.append(
            make_assistant_turn(
                turn,
                *(make_tool_call(call_id, *deps[call_id]) for call_id in shuffled),
                conv_id=None,
            )
        )
    rows += [answers(random.randrange(80), call_id, conv_id=None) for call_id in ids]
    entries = collect_linked_entries(any_spark, rows)
    assert [row.position for row in entries] == list(range(800))
    assert not any(row.problems for row in entries)
    positions = {(row.kind, row.call_id): row.position for row in entries}
    for call_id, call_deps in deps.items():
        assert positions["tool_call", call_id] < positions["tool_result", call_id]
        assert all(
            positions["tool_result", dep] < positions["tool_call", call_id]
            for dep in call_deps
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 2, "user", "long " * 100_000),
    ]
    rows += [(1, 1, "user", text) for text in ("tie", "other", "tie")]
    results = []
    for input_rows in (rows, rows[::-1]):
        turns_df = spark.createDataFrame(
            input_rows, "conv_id long, turn long, role string, text string"
        )
        results.append(
            format_conversations(turns_df, {}, part_entries=2).orderBy("part").collect()
        )
    assert results[0] == results[1]
    texts = [entry["content"] for row in results[0] for entry in json.loads(row.json)]
    assert [texts[0], *sorted(texts[1:3]), *texts[3:]] == [
        None,
        "other",
        "tie",
        rows[2][3],
        "last",
    ]
    assert [row.problems for row in results[0]] == [["missing_role"], [], []]


def test_deduplicates_calls_and_results_in_skewed_and_normal_conversations(any_spark):
    def make_exchange(conv_id):
        return [
            make_assistant_turn(1, make_tool_call("a"), conv_id=conv_id),
            answers(2, "a", conv_id=conv_id),
        ]

    messages_df = any_spark.createDataFrame(
        make_exchange(1) * 200 + make_exchange(2) * 2 + make_exchange(3), SCHEMA
    )
    rows = format_conversations(messages_df, TOOLS).orderBy("conv_id").collect()
    assert [row[:5] for row in rows] == [
        (conv_id, 0, 2, 1, []) for conv_id in (1, 2, 3)
    ]
    assert len({row.json for row in rows}) == 1


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA), TOOLS).isEmpty()


@pytest.mark.parametrize(
    "value, expected",
    [
        ({"city": "Ulm", "days": 7, "units": None}, []),
        ({"city": {"$result": "a"}}, []),
        ([], ["$:type"]),
        ({"days": True, "x": 1}, ["$.city:required", "$.days:type", "$.x:unexpected"]),
        (
            {"city": "u", "days": 8},
            ["$.city:minLength", "$.city:pattern", "$.days:maximum"],
        ),
        (
            {"city": "Ulm", "units": ["C", True, 1]},
            ["$.units:maxItems", "$.units[1]:enum"],
        ),
    ],
)
def test_validates_arguments_against_schema(value, expected):
    assert list(violations(value, WEATHER)) == expected


@pytest.mark.parametrize(
    "text",
    ['{"a":', '{"a":1,"a":2}', "NaN", "1e999", r'"\ud800"', "[" * 50_000],
    ids=lambda text: text[:9],
)
def test_malformed_arguments_are_kept_as_text(text):
    calls = [{"id": "a", "name": "gone", "arguments": text}]
    (entry,) = message_to_entries(
        {"role": "assistant", "text": None, "tool_calls": calls}, TOOLS
    )
    assert entry["problems"] == ["malformed_arguments", "unknown_tool"]
    assert json.loads(entry["json"])["arguments"] == text


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        validate_schema_keywords({"properties": {"a": {"items": {"oneOf": []}}}})
