"""Parse tool call and tool result markup in a single chat turn.

Assistant turns contain `<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>`, and
`tool` turns contain `<tool_result>{"id": ..., "content": ...}</tool_result>`. Arguments may also
be a JSON-encoded string, and may reference another call's result as `{"$ref": "<call id>"}`.
"""

import heapq
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from barsieve.llm.json_schema import Validator
from barsieve.llm.json_values import canonical, children, parse, get_referenced_call_id

MESSAGE = "message"
CALL = "call"
RESULT = "result"
ROLE_TO_TAG = {"assistant": "tool_call", "tool": "tool_result"}
JSON_STRING = r'"[^"\\\n]*(?:\\.[^"\\\n]*)*"'


@dataclass
class Event:
    kind: str
    json: str
    call_id: str | None = None
    needs: list[str] = field(default_factory=list)
    faults: list[str] = field(default_factory=list)


def parse_turn_events(
    role: str | None, text: str, tools: Mapping[str, Validator]
) -> list[Event]:
    """Parse a turn into its message, followed by its tool results or dependency-ordered calls.

    Malformed markup stays in the message. A call's `needs` lists only dependencies outside the turn.
    """
    text_parts = []
    events = []
    errors = [] if role else ["no_role"]
    for segment, body in _split_segments(text, ROLE_TO_TAG.get(role)):
        try:
            if body is not None:
                events.append(
                    _parse_call(body, tools)
                    if role == "assistant"
                    else _parse_result(body)
                )
                continue
        except (ValueError, RecursionError):
            errors.append(f"unreadable_{ROLE_TO_TAG[role]}")
        text_parts.append(segment)
    content = "".join(text_parts).strip() if events else text
    message = Event(
        MESSAGE, canonical({"role": role, "content": content}), faults=errors
    )
    ordered = _topological_sort(events) if role == "assistant" else events
    return [message, *ordered] if content or not events else ordered


def _split_segments(text: str, tag: str | None) -> Iterator[tuple[str, str | None]]:
    """Yield `(raw segment, tag body)` pairs. The body is None for plain text."""
    if tag is None:
        yield text, None
        return
    # Tags inside JSON strings are literal text. Any other `<` ends a body, which limits rescanning.
    pattern = re.compile(rf'<{tag}>([^"<]*(?:{JSON_STRING}[^"<]*)*)(</{tag}>)?')
    pos = 0
    while match := pattern.search(text, pos):
        yield text[pos : match.start()], None
        pos = match.end() if match[2] else match.start(1)
        yield text[match.start() : pos], match[1] if match[2] else ""
    yield text[pos:], None


def _parse_body_with_id(body: str) -> dict:
    fields = parse(body)
    if not isinstance(fields, dict) or not isinstance(fields.get("id"), str):
        raise ValueError("no id")
    if not fields["id"].isprintable():
        raise ValueError("the id is not printable")
    return fields


def _parse_result(body: str) -> Event:
    fields = _parse_body_with_id(body)
    message = {"role": "tool", "id": fields["id"], "content": fields.get("content")}
    return Event(RESULT, canonical(message), fields["id"])


def _parse_call(body: str, tools: Mapping[str, Validator]) -> Event:
    fields = _parse_body_with_id(body)
    call_id = fields["id"]
    name = fields.get("name")
    arguments = fields.get("arguments", {})
    if isinstance(arguments, str):
        arguments = parse(arguments)
    if isinstance(name, str) and name in tools:
        violations = tools[name].violations(arguments)
        errors = [
            f"bad_argument {call_id} {canonical(path)[1:-1]}" for path in violations
        ]
    else:
        errors = [f"unknown_tool {call_id}"]
    message = {"role": "assistant", "id": call_id, "name": name, "arguments": arguments}
    return Event(
        CALL,
        canonical(message),
        call_id,
        sorted(set(_iter_references(arguments))),
        errors,
    )


def _iter_references(value: object) -> Iterator[str]:
    queue = [value]
    for node in queue:
        queue += children(node)
        if (call_id := get_referenced_call_id(node)) is not None:
            yield call_id if call_id.isprintable() else canonical(call_id)


def _topological_sort(calls: list[Event]) -> list[Event]:
    """Sort calls with Kahn's algorithm, breaking ties by input order.

    Calls in or downstream of a cycle come last and are flagged with `circular_reference`.
    """
    index_by_id = {call.call_id: idx for idx, call in reversed(list(enumerate(calls)))}
    dependents, in_degree = [[] for _ in calls], []
    for idx, call in enumerate(calls):
        local_deps = [index_by_id[dep] for dep in call.needs if dep in index_by_id]
        call.needs = [dep for dep in call.needs if dep not in index_by_id]
        in_degree.append(len(local_deps))
        for dep in local_deps:
            dependents[dep].append(idx)
    ready = [idx for idx, degree in enumerate(in_degree) if not degree]
    ordered = []
    while ready:
        idx = heapq.heappop(ready)
        ordered.append(calls[idx])
        for dependent in dependents[idx]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    unresolved = [call for call, degree in zip(calls, in_degree) if degree]
    for call in unresolved:
        call.faults.append(f"circular_reference {call.call_id}")
    return ordered + unresolved
