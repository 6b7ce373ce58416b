"""Tests for linking, ordering, validating and serialising tool calls. All turns are synthetic."""

import json
import random

import pytest

from barsieve.llm.chat_format import format_conversations
from barsieve.llm.inputs import SCHEMAS
from barsieve.llm.json_schema import Validator
from barsieve.llm.json_values import canonical, parse
from barsieve.llm.tool_markup import parse_turn_events
from barsieve.operators.segments import SEGMENT_ROWS_SETTING
from tests.build import make_df
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

SCHEMA = {
    "type": "object",
    "required": ["n"],
    "additionalProperties": False,
    "properties": {
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "tags": {
            "type": "array",
            "maxItems": 1,
            "items": {"type": "string", "pattern": "^a"},
        },
        "mode": {"enum": [1, "fast"]},
    },
}


def make_tool_call(call_id, n=1, name="f"):
    body = json.dumps({"name": name, "id": call_id, "arguments": {"n": n}})
    return f"<tool_call>{body}</tool_call>"


def result(call_id, content="ok"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def collect_formatted(spark, rows, **options):
    turns = with_conflicting_columns(
        make_df(spark, rows[::-1], SCHEMAS["conversations"])
    )
    parts = format_conversations(turns, {"f": SCHEMA}, **options)
    return parts.orderBy(
        "conv_id", parts.first_turn.asc_nulls_last(), "part_no"
    ).collect()


def outline(part):
    """List a part's messages: text as its content, tool calls as `id?` and results as `id!`."""
    messages = json.loads(part.transcript)["messages"]
    return [
        m["id"] + "!?"["name" in m] if "id" in m else m["content"] for m in messages
    ]


def test_orders_results_after_calls_and_calls_after_dependencies(spark):
    (part,) = collect_formatted(
        spark,
        [
            (1, 0, "user", "go"),
            (
                1,
                1,
                "assistant",
                f"on it {make_tool_call('b', {'$ref': 'a'})} {make_tool_call('a')}{make_tool_call('c')}",
            ),
            (1, 2, "tool", result("c") + result("b")),
            (1, 3, "assistant", make_tool_call("d", {"$ref": "b"})),
            (1, 4, "tool", result("d") + "\n" + result("a")),
        ],
    )
    assert outline(part) == ["go", "on it", *"a? a! b? b! c? c! d? d!".split()]
    assert (part.n_messages, part.n_calls, part.n_linked, part.valid) == (
        10,
        4,
        4,
        True,
    )
    assert part.transcript == canonical(parse(part.transcript))


def test_reports_all_faults_without_dropping_messages(spark):
    circular_calls = make_tool_call("x", {"$ref": "y"}) + make_tool_call(
        "y", {"$ref": "x"}
    )
    first, second = collect_formatted(
        spark,
        [
            (
                1,
                0,
                "assistant",
                make_tool_call("a", 10)
                + make_tool_call("u", name="g")
                + make_tool_call("r", {"$ref": "x"}),
            ),
            (1, 1, "tool", "".join(map(result, "aaurxyz"))),
            (
                1,
                2,
                "assistant",
                circular_calls + make_tool_call("a") + "<tool_call>{</tool_call>",
            ),
            (2, 0, "assistant", make_tool_call("z")),
        ],
    )
    assert first.faults == [
        "bad_argument a $.n maximum",
        "circular_reference x",
        "circular_reference y",
        "dangling_reference r x",
        "orphan_result z",
        "repeated_call a",
        "repeated_result a",
        "unknown_tool u",
        "unreadable_tool_call",
    ]
    expected_order = "a? a! u? u! r? r! a! z! <tool_call>{</tool_call> a? x? x! y? y!"
    assert outline(first) == expected_order.split()
    assert second.faults == ["unanswered_call z"] and not second.valid


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"n": 2.0, "tags": ["ab"], "mode": 1}', []),
        ('{"n": true, "mode": true}', ["$.n type", "$.mode enum"]),
        ('{"x": 1}', ["$.n required", "$.x additionalProperties"]),
        (
            '{"n": 0, "tags": ["a", "b"]}',
            ["$.n minimum", "$.tags maxItems", "$.tags[1] pattern"],
        ),
        ("[]", ["$ type"]),
    ],
)
def test_schema_violations(arguments, expected):
    assert Validator(SCHEMA).violations(parse(arguments)) == expected


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"anyOf": [{"type": "integer"}, {"type": "null"}]}, None, "x"),
        ({"oneOf": [{"multipleOf": 0.1}, {"exclusiveMinimum": 1}]}, 0.3, 2),
        ({"allOf": [{"const": 1.0}], "title": "one"}, 1, True),
        (
            {"$ref": "#/$defs/a~1b", "$defs": {"a/b": {"not": {"type": "string"}}}},
            1,
            "x",
        ),
        (
            {"items": True, "uniqueItems": True, "contains": {"const": 2}},
            [1, True, 2],
            [1],
        ),
        ({"prefixItems": [{"type": "string"}], "items": False}, ["a"], ["a", "b"]),
        (
            {"patternProperties": {"^x": {}}, "additionalProperties": False},
            {"x1": 1},
            {"y": 1},
        ),
        ({"if": {"minimum": 5}, "then": {"maximum": 6}, "else": {"$ref": "#"}}, 6, 4),
    ],
)
def test_enforces_schema_keywords(schema, good, bad):
    assert Validator(schema).violations(good) == [] != Validator(schema).violations(bad)


@pytest.mark.parametrize(
    "schema", [{"minContains": 2}, {"$ref": "a.json"}, {"type": "text"}, 5]
)
def test_rejects_unsupported_schema(schema):
    with pytest.raises(ValueError):
        Validator({"properties": {"n": schema}})


def test_parses_and_validates_deeply_nested_arguments():
    nested_call = make_tool_call("a").replace('{"n": 1}', "[" * 600 + "1" + "]" * 600)
    tools = {"f": Validator({"type": "array", "items": {"$ref": "#"}})}
    (event,) = parse_turn_events("assistant", nested_call, tools)
    assert event.faults == [f"bad_argument a ${'[0]' * 600} type"]


def test_random_conversations_match_reference_linker(spark):
    rng, rows, expected = random.Random(0), [], []
    tagged_text = 'a "<tool_call>" </tool_result> <tool_result>\\'
    for conv_id in range(150):
        messages = []
        for turn in sorted(rng.sample(range(5000), rng.randint(1, 8))):
            role, ids = rng.choice(["user", "assistant", "tool"]), rng.sample(
                "abcdef", 2
            )
            markup = [
                (
                    make_tool_call(n, tagged_text)
                    if role == "assistant"
                    else result(n, tagged_text)
                )
                for n in ids
            ]
            rows.append(
                (conv_id, turn, role, str(turn) if role == "user" else "".join(markup))
            )
            messages += (
                [rows[-1][3]]
                if role == "user"
                else [n + "?!"[role == "tool"] for n in ids]
            )
        linked_ids = [
            n for n in "abcdef" if f"{n}?" in messages and f"{n}!" in messages
        ]
        for n in linked_ids:
            messages.remove(f"{n}!")
            messages.insert(messages.index(f"{n}?") + 1, f"{n}!")
        expected.append((messages, len(linked_ids)))
    assert [
        (outline(part), part.n_linked) for part in collect_formatted(spark, rows)
    ] == expected


def test_canonicalises_json_and_rejects_invalid_input():
    canonical_json = canonical(
        parse('{ "b": [1.0, 1e2, -0.0, 0.5], "a": "\\u00e9\\n\\ud800" }')
    )
    assert canonical_json == '{"a":"é\\n\\ud800","b":[1,100,0,0.5]}'
    for text in ('{"a": 1, "a": 2}', "NaN", "1e999", "[" * 100_000):
        with pytest.raises(ValueError):
            parse(text)


def test_splitting_long_conversation_keeps_calls_with_results(spark):
    rows = [(1, n, "assistant", make_tool_call(f"c{n}")) for n in range(40)]
    rows += [(1, 100 - n, "tool", result(f"c{n}")) for n in range(40)]
    parts = collect_formatted(
        spark, rows + [(2, 0, "user", str(n)) for n in range(20)], part_turns=8
    )
    assert [part.n_messages for part in parts] == [16] * 5 + [8, 8, 4]
    assert sum(map(outline, parts[:5]), []) == [
        f"c{n}{suffix}" for n in range(40) for suffix in "?!"
    ]


def test_sparse_turn_numbers_produce_single_transcript(spark):
    (part,) = collect_formatted(
        spark, [(1, 1000 * n, "user", str(n)) for n in range(4)]
    )
    assert (outline(part), part.part_no, part.n_parts) == (list("0123"), 0, 1)


@pytest.mark.parametrize("segment_rows", [70, 1000])
def test_duplicate_turn_numbers_split_into_bounded_ordered_parts(
    spark, configure, segment_rows
):
    configure(SEGMENT_ROWS_SETTING, segment_rows)
    rows = [
        (None, turn, "user", f"{turn} {n}") for turn in (0, 3, None) for n in range(250)
    ]
    parts = collect_formatted(spark, rows, part_turns=100)
    assert [(part.part_no, part.n_parts) for part in parts] == [
        (n, 8) for n in range(8)
    ]
    assert [part.n_messages for part in parts] == [100] * 7 + [50]
    unsplit = collect_formatted(spark, rows, part_turns=1000)
    assert sum(map(outline, parts), []) == sum(map(outline, unsplit), [])


def test_edge_case_turns(spark):
    rows = [
        (None, 0, "assistant", make_tool_call("a")),
        (None, 1, "tool", result("a")),
    ] * 2
    rows += [
        (1, -1, None, None),
        (1, -2, "user", LONG_TEXT),
        (1, None, "user", make_tool_call("quoted")),
    ]
    assert [
        (part.conv_id, outline(part), part.faults)
        for part in collect_formatted(spark, rows)
    ] == [
        (None, ["a?", "a!"], []),
        (1, [LONG_TEXT, "", make_tool_call("quoted")], ["no_role", "no_turn"]),
    ]
    assert collect_formatted(spark, []) == []
