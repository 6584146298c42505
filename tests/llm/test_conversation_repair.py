"""Test conversation repair against a reference edit script search. All chat turns are synthetic."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.llm.repair_by_hand import reference_audit, find_min_cost_repair, in_order
from tests.llm.texts import collect_multiset
from tickloom.llm.conversation_repair import audit_conversations, repair_conversations
from tickloom.llm.corpus import read_conversations
from tickloom.llm.queries import conversation_audits
from tickloom.llm.repair_automaton import ANSWERED, START, SuffixGraph

CONFLICTING_COLUMNS = (
    "conversation",
    "part",
    "next",
    "depth",
    "audit",
    "cost",
    "signature",
    "turns",
    "a.b",
)


def conversations(spark, rows):
    turns_df = create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    return turns_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_edge_case_turns(random):
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\x0b\n",
        "Yes.",
        "Yes.\r\n ",
        "\xa0",
        "No",
        "Why?\x85",
        "漢字 𝒳!",
    ]

    def generate_turn(conv_id, turn_limit):
        text = (
            random.choice(texts)
            if random.random() < 0.3
            else f"Point {random.randrange(300)}."
        )
        return (
            conv_id,
            random.choice([None, *range(turn_limit)]),
            random.choice(roles),
            text,
        )

    rows = [
        generate_turn(conv_id, 12)
        for conv_id in range(150)
        for _ in range(random.randint(1, 9))
    ]
    rows += [generate_turn(-7, 600) for _ in range(400)] + [
        generate_turn(None, 9) for _ in range(11)
    ]
    rows += [(200, n, "user", "") for n in range(30)] + [
        (201, 3, "assistant", "Again.")
    ] * 40
    rows += [(202, -(2**63), "user", "Early."), (202, 2**63 - 1, "assistant", "Late.")]
    rows += [
        (203, 0, "user", "Long " * 300_000 + "?"),
        (203, 1, "user", "Short."),
        *rows[:25],
    ]
    return random.sample(rows, len(rows))


def test_short_signatures_get_min_cost_repair_with_lexicographic_tie_break():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
    graph = SuffixGraph()
    signatures = [
        "".join(s) for size in range(5) for s in product("suaoSUA-", repeat=size)
    ]
    for signature in sorted(signatures, key=lambda symbols: symbols[::-1]):
        turns = [
            (
                n,
                roles.get(s.lower(), "user"),
                "" if s == "-" else f"{n}{'.' * s.islower()}",
            )
            for n, s in enumerate(signature)
        ]
        assert (
            graph.repairs(signature + "$")[START, ANSWERED]
            == find_min_cost_repair(turns)[:2]
        )
    assert graph.nodes == len(signatures)


@pytest.mark.parametrize(
    "session, stretch_turns", [("spark", 256), ("crowded_spark", 5)]
)
def test_audits_match_reference(request, session, stretch_turns):
    rows = generate_edge_case_turns(Random(stretch_turns))
    turns_df = conversations(request.getfixturevalue(session), rows)
    actual_df = audit_conversations(turns_df, stretch_turns)
    assert collect_multiset(actual_df, "*") == Counter(
        reference_audit(*item) for item in in_order(rows).items()
    )


def test_repaired_turns_stay_ordered_across_segments(spark):
    rows = generate_edge_case_turns(Random(1))
    actual = defaultdict(list)
    for turn in (
        repair_conversations(conversations(spark, rows), 24)
        .orderBy("position")
        .collect()
    ):
        actual[turn.conv_id].append((turn.role, turn.text))
        assert (turn.edit == "I") == (turn.text == "")
    expected = {
        conv_id: find_min_cost_repair(turns)[2]
        for conv_id, turns in in_order(rows).items()
    }
    assert actual == {conv_id: turns for conv_id, turns in expected.items() if turns}


def test_sample_conversation_audits_match_reference(spark, sample_folder):
    turns = in_order(read_conversations(spark, sample_folder).collect())
    expected = Counter(reference_audit(*item) for item in turns.items())
    assert collect_multiset(conversation_audits(spark, sample_folder), "*") == expected


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(conversations(spark, [])).collect() == []
