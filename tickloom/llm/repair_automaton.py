"""Minimum-cost repairs of conversation signatures, computed once per shared suffix.

A signature has one symbol per turn, encoding everything a repair depends on. Merging the common
suffixes of the signatures gives a directed acyclic word graph with one node per distinct suffix.
For every state of the role grammar, each node stores the cost-to-go and the best audit suffix (edit
script). Both depend only on the node's own symbol and its successor.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from os.path import commonprefix

# Role grammar: either empty, or an optional system turn followed by user/assistant pairs.
STATES = START, INSTRUCTED, ASKED, ANSWERED = range(4)
_TRANSITIONS = {
    (START, "s"): INSTRUCTED,
    (START, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# A turn is encoded as its role's initial (uppercase if truncated) or as one of these symbols.
OTHER_ROLE, UNUSABLE, END = "o", "-", "$"
# Costs of the Keep, Rerole, Delete and Insert edits, and the penalty for retaining a truncated turn.
_EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
_TRUNCATED_COST = 5
# A third consecutive insertion would only cycle back to the state after the first.
_MAX_INSERTIONS = 2

Repairs = dict[tuple[int, int], tuple[int, str]]
"""Maps (start state, end state) to (minimum cost, edit script), breaking ties lexicographically."""


class SuffixGraph:
    """Traverses the suffix graph of signatures supplied in order of their reversed strings.

    In that order, signatures that share a suffix are adjacent. Each node is therefore computed
    once, and only the path of the most recent signature has to be kept in memory.
    """

    def __init__(self) -> None:
        self._steps = {
            symbol: _repairs_for_symbol(symbol) for symbol in f"suaoSUAO{UNUSABLE}{END}"
        }
        self._path: list[Repairs] = [{(state, state): (0, "") for state in STATES}]
        self._backwards = ""
        self.nodes = 0

    def repairs(self, signature: str) -> Repairs:
        reversed_signature = signature[::-1]
        common_suffix_len = len(commonprefix([reversed_signature, self._backwards]))
        del self._path[common_suffix_len + 1 :]
        for symbol in reversed_signature[common_suffix_len:]:
            self._path.append(followed_by(self._steps[symbol], self._path[-1]))
            self.nodes += 1
        self._backwards = reversed_signature
        return self._path[-1]


def followed_by(first: Repairs, rest: Repairs) -> Repairs:
    """Compose the repairs of two consecutive segments, keeping the cheapest per state pair."""
    best: Repairs = {}
    for (mid_state, end_state), (rest_cost, rest_script) in rest.items():
        for start_state in STATES:
            if first_repair := first.get((start_state, mid_state)):
                candidate = first_repair[0] + rest_cost, first_repair[1] + rest_script
                best[start_state, end_state] = min(
                    candidate, best.get((start_state, end_state), candidate)
                )
    return best


def routes(segments: Iterable[Repairs]) -> Repairs:
    """Compose the repairs of consecutive segments, encoding each edit script as one character.

    The characters sort in the same order as the edit scripts, and each code point modulo 4 is the
    segment's end state.
    """

    def encode_segment(segment: Repairs) -> Repairs:
        sorted_pairs = sorted(segment, key=lambda state_pair: segment[state_pair][1])
        return {
            state_pair: (
                segment[state_pair][0],
                chr(len(STATES) * (rank + 1) + state_pair[1]),
            )
            for rank, state_pair in enumerate(sorted_pairs)
        }

    return reduce(followed_by, map(encode_segment, segments))


def _repairs_for_symbol(symbol: str) -> Repairs:
    """Return the cheapest repairs for one symbol: optional insertions followed by its own edit.

    END always transitions to ANSWERED.
    """
    best: Repairs = {}
    for start_state in STATES:
        state = start_state
        for n_insertions in range(_MAX_INSERTIONS + 1):
            for edit, end_state in _allowed_edits(symbol, state):
                edit_script = "I" * n_insertions + edit
                penalty = _TRUNCATED_COST if symbol.isupper() and edit != "D" else 0
                candidate = (
                    sum(map(_EDIT_COSTS.get, edit_script)) + penalty,
                    edit_script,
                )
                best[start_state, end_state] = min(
                    candidate, best.get((start_state, end_state), candidate)
                )
            state = _state_after_expected_role(state)
    return best


def _allowed_edits(symbol: str, state: int) -> list[tuple[str, int]]:
    if symbol == END:
        return [("", ANSWERED)] if state in (START, ANSWERED) else []
    if symbol == UNUSABLE:
        return [("D", state)]
    edits = [("D", state), ("R", _state_after_expected_role(state))]
    next_state = _TRANSITIONS.get((state, symbol.lower()))
    return edits if next_state is None else [*edits, ("K", next_state)]


def _state_after_expected_role(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED
