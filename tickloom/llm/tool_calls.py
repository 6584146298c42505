"""Per-message chat processing: canonical JSON, argument validation and tool call ordering."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"
ENTRY_TYPE = (
    "struct<kind: string, call_id: string, wave: int, index: int, needs: array<string>,"
    " json: string, problems: array<string>>"
)
# An argument `{"$result": "<call id>"}` references the result of another call.
REFERENCE_KEY = "$result"

# JSON Schema type names, and the constraint keywords with the types they apply to.
_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda text, min_length: len(text) >= min_length),
    "maxLength": ("string", lambda text, max_length: len(text) <= max_length),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, min_items: len(items) >= min_items),
    "maxItems": ("array", lambda items, max_items: len(items) <= max_items),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def validate_schema_keywords(schema: Mapping[str, Any] | bool) -> None:
    """Raise ValueError for unsupported schema keywords, which would otherwise be ignored."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _BOUND_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported JSON Schema keywords: {sorted(unknown)}")
    subschemas = schema.get("items", True), schema.get("additionalProperties", True)
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        validate_schema_keywords(subschema)


def violations(
    value: Any, schema: Mapping[str, Any] | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each schema violation as `path:keyword`. Result references match any schema."""
    if schema is True or _get_reference_target(value) is not None:
        return
    if schema is False:
        yield f"{path}:unexpected"
        return
    types = (
        [declared]
        if isinstance(declared := schema.get("type", _JSON_TYPES), str)
        else declared
    )
    if not any(type(value) in _JSON_TYPES[type_name] for type_name in types):
        yield f"{path}:type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}:enum"
    for keyword, (type_name, check) in _BOUND_KEYWORDS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[type_name]
            and not check(value, schema[keyword])
        ):
            yield f"{path}:{keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
    elif isinstance(value, dict):
        yield from (
            f"{path}.{key}:required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from violations(value[key], subschema, f"{path}.{key}")


def canonical(value: Any) -> str:
    """Serialise a value to compact JSON with sorted keys and minimal escaping."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def message_to_entries(
    message: Mapping[str, Any], tools: Mapping[str, Mapping]
) -> list[dict]:
    """Convert a message to `ENTRY_TYPE` entries: its text, followed by each tool call."""
    role, text = message["role"], message["text"]
    calls = [call for call in message["tool_calls"] or () if call is not None]
    entries = []
    if role == "tool":
        call_id = message["tool_call_id"]
        body = {"type": RESULT, "role": role, "call_id": call_id, "content": text}
        entries.append(
            {
                "kind": RESULT,
                "call_id": call_id,
                "json": canonical(body),
                "problems": [],
            }
        )
    elif text or not calls:
        body = {"type": MESSAGE, "role": role, "content": text}
        errors = ["missing_role"] if role is None else []
        entries.append({"kind": MESSAGE, "json": canonical(body), "problems": errors})
    return entries + _assign_dependency_waves(
        [_build_call_entry(call, role, tools) for call in calls]
    )


def _build_call_entry(
    call: Mapping[str, Any], role: str | None, tools: Mapping[str, Mapping]
) -> dict:
    body = {"type": CALL, "role": role, "call_id": call["id"], "name": call["name"]}
    try:
        arguments = json.loads(
            call["arguments"] or "{}",
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_parse_canonical_number,
            parse_constant=_parse_canonical_number,
        )
        # Reject escaped lone surrogates, which parse as JSON but cannot be encoded as UTF-8.
        canonical(arguments).encode()
        deps = sorted(set(_iter_references(arguments)))
        errors = [
            f"invalid:{v}" for v in violations(arguments, tools.get(call["name"], True))
        ]
    except (ValueError, RecursionError):
        arguments, deps, errors = call["arguments"], [], ["malformed_arguments"]
    if call["name"] not in tools:
        errors.append("unknown_tool")
    serialised = canonical({**body, "arguments": arguments})
    return dict(
        kind=CALL, call_id=call["id"], needs=deps, json=serialised, problems=errors
    )


def _assign_dependency_waves(calls: Sequence[dict]) -> list[dict]:
    """Assign each call a `wave` (topological level) so it depends only on earlier waves.

    Calls in or downstream of a cycle go in the last wave. `needs` retains only the ids that must
    be resolved from earlier messages.
    """
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    sorter = TopologicalSorter()
    for index, call in enumerate(calls):
        sorter.add(
            index, *(index_by_id[dep] for dep in call["needs"] if dep in index_by_id)
        )
        call.update(
            index=index, needs=[dep for dep in call["needs"] if dep not in index_by_id]
        )
    with suppress(CycleError):
        sorter.prepare()
    wave = 0
    while ready := sorter.get_ready():
        for index in ready:
            calls[index]["wave"] = wave
        sorter.done(*ready)
        wave += 1
    for call in calls:
        if "wave" not in call:
            call.update(wave=wave, problems=[*call["problems"], "cyclic_dependency"])
    return list(calls)


def _get_reference_target(value: Any) -> str | None:
    target = (
        value.get(REFERENCE_KEY)
        if isinstance(value, dict) and len(value) == 1
        else None
    )
    return target if isinstance(target, str) else None


def _iter_references(value: Any) -> Iterator[str]:
    if (target := _get_reference_target(value)) is not None:
        yield target
    elif isinstance(value, (dict, list)):
        for item in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(item)


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("An object repeats a key")
    return members


def _parse_canonical_number(text: str) -> int | float:
    """Parse a finite number, normalising whole values so that 1.0 and 1e0 serialise as 1."""
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is no JSON number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
