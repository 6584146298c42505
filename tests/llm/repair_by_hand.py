"""Reference implementation of conversation repair using uniform-cost search over edit scripts."""

import hashlib
import heapq
import re
from collections import defaultdict


def detect_faults(turns):
    seen = set()
    for _, role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0d]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(turns):
    """Return the minimum cost, edit script and repaired (role, text) pairs for sorted turns."""
    faults = list(detect_faults(turns))
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edit_script, index, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (index, initials[-1:]) in visited:
            continue
        visited.add((index, initials[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edit_script, list(repaired)
        steps = [(5, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        if index < len(turns):
            steps.append((2, "D", 1, ()))
        if index < len(turns) and faults[index] in (None, "truncated"):
            (_, role, text), penalty = turns[index], 5 if faults[index] else 0
            steps.append((penalty, "K", 1, ((role, text),)))
            steps += [
                (1 + penalty, "R", 1, ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        for step_cost, edit, consumed, added in steps:
            heapq.heappush(
                heap,
                (
                    cost + step_cost,
                    edit_script + edit,
                    index + consumed,
                    repaired + added,
                ),
            )


def in_order(rows):
    """Group rows by conversation into sorted lists of (turn, role, text)."""
    turns = defaultdict(list)
    for conv_id, turn, *fields in rows:
        turns[conv_id].append(
            (turn, *(" " if value is None else value for value in fields))
        )
    return {
        conv_id: sorted(
            conv_turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, conv_turns in turns.items()
    }


def reference_audit(conv_id, turns):
    turn_numbers = {turn for turn, *_ in turns} - {None}
    faults = list(detect_faults(turns))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    transitions = (prev[1][:1] + curr[1][:1] for prev, curr in zip(turns, turns[1:]))
    invalid_transitions = sum(
        initials not in ("su", "ua", "au") for initials in transitions
    )
    cost, edit_script, repaired = find_min_cost_repair(turns)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        conv_id,
        gaps if gaps < 2**63 else None,
        *fault_counts,
        invalid_transitions,
        cost,
        edit_script,
        digest,
    )
