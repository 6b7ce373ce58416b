"""Convert logged chat turns to canonical JSON transcripts, pairing tool calls with their results.

Calls and results are hash-joined on conversation and call id. Events are ordered topologically:
turns keep their order, a call follows the calls it references, and a result directly follows its
call. Every result therefore precedes its uses, no matter how late it was logged.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from barsieve.llm.frames import text_of, with_arrow_columns
from barsieve.llm.json_schema import Validator
from barsieve.llm.tool_markup import CALL, MESSAGE, RESULT, parse_turn_events
from barsieve.operators.joins import lookup_join
from barsieve.operators.segments import with_preceding_aggregate
from barsieve.operators.series import Series
from barsieve.sources.scratch import spill

DEFAULT_PART_TURNS = 512

EVENTS_SCHEMA = (
    "events array<struct<kind: string, json: string, call_id: string, needs: array<string>, "
    "faults: array<string>>>"
)
ORDERED_EVENT_COLUMNS = ["conv_id", "place", "answers", "kind", "json", "faults"]


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], part_turns: int = DEFAULT_PART_TURNS
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`. `tools` maps names to JSON Schemas.

    Returns `conv_id`, `first_turn`, `part_no` (zero-based), `n_parts`, `transcript` (as
    `{"messages":[...]}`), `n_messages`, `n_calls`, `n_linked` (calls with a result), the sorted
    `faults`, and `valid` (true if there are no faults). Each conversation produces one row,
    regardless of how its turns are numbered, unless it has more than `part_turns` turns. It is then
    split into parts of that size to bound the row size. A schema with an unknown keyword is
    rejected up front.

    Only exact duplicate rows are dropped. Orphan and duplicate results stay where they were logged.
    Calls with no result, a duplicate id, invalid arguments or an unresolved reference are also
    kept. Each of these is reported as a fault, as is a null role or turn. Null turns sort last, and
    ties are broken by a content hash. Null text is treated as empty, and long text is never
    truncated. Rows with a null `conv_id` form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    events = spill(
        _extract_events(
            turns, {name: Validator(schema) for name, schema in tools.items()}
        )
    )
    call_index = spill(_build_call_index(events))
    messages = events.filter(col("kind") == MESSAGE).withColumn("answers", lit(False))
    event_dfs = [
        messages,
        _match_results_to_calls(events, call_index),
        _find_unresolved_references(events, call_index),
    ]
    messages, tool_events, unresolved = (
        df.select(ORDERED_EVENT_COLUMNS) for df in event_dfs
    )
    return _build_transcripts(messages.union(tool_events).union(unresolved), part_turns)


def _extract_events(turns: DataFrame, validators: Mapping[str, Validator]) -> DataFrame:
    """Return one row per message, call and result. `place` is the sort key in a conversation."""

    def parse_batch(texts: pa.Array, roles: pa.Array) -> list:
        pairs = zip(roles.to_pylist(), texts.to_pylist())
        return [
            [
                list(map(vars, parse_turn_events(role, text, validators)))
                for role, text in pairs
            ]
        ]

    turn = col("turn").cast("long")
    role = make_valid_utf8(col("role").cast("string"))
    normalized = turns.select(
        "conv_id", turn, role.alias("role"), text_of("text").alias("text")
    )
    parsed = with_arrow_columns(
        normalized.distinct(), EVENTS_SCHEMA, parse_batch, col("text"), col("role")
    )
    exploded = parsed.select(
        "conv_id", "turn", xxhash64("role", "text").alias("tie"), posexplode("events")
    )
    position = struct(turn.isNull().alias("unnumbered"), "turn", "tie", "pos")
    events = exploded.select("conv_id", position.alias("place"), "col.*")
    return _append_fault(events, when(col("place.unnumbered"), "no_turn"))


def _call_join_key(id_column: str) -> Column:
    """Build a null-safe join key. Structs compare equal even when they contain null fields."""
    return struct("conv_id", col(id_column).alias("call_id")).alias("link")


def _build_call_index(events: DataFrame) -> DataFrame:
    """Return the positions of the first call and first result for each conversation and call id."""

    def get_first_positions(kind: str) -> DataFrame:
        by_id = events.filter(col("kind") == kind).groupBy(_call_join_key("call_id"))
        return by_id.agg(F.min("place").alias(f"{kind}_place"))

    return get_first_positions(CALL).join(
        get_first_positions(RESULT).hint("shuffle_hash"), "link", "left"
    )


def _match_results_to_calls(events: DataFrame, call_index: DataFrame) -> DataFrame:
    """Return calls and results, with each matched result moved to the position of its call."""
    position, call_position, result_position = map(
        col, ("place", "call_place", "result_place")
    )
    is_call = col("kind") == CALL
    fault = (
        when(is_call & (position != call_position), "repeated_call")
        .when(is_call & result_position.isNull(), "unanswered_call")
        .when(~is_call & call_position.isNull(), "orphan_result")
        .when(~is_call & (position != result_position), "repeated_result")
    )
    keyed = events.filter(col("kind") != MESSAGE).select("*", _call_join_key("call_id"))
    joined = keyed.join(call_index.hint("shuffle_hash"), "link", "left")
    is_matched = ~is_call & fault.isNull()
    flagged = _append_fault(joined, concat(fault, lit(" "), "call_id"))
    return flagged.withColumns(
        {
            "answers": is_matched,
            "place": when(is_matched, call_position).otherwise(position),
        }
    )


def _find_unresolved_references(events: DataFrame, call_index: DataFrame) -> DataFrame:
    """Return a fault row with null JSON for each reference that matches no earlier call."""
    references = events.select(
        "conv_id", "place", "call_id", explode("needs").alias("needed")
    )
    joined = references.select("*", _call_join_key("needed")).join(
        call_index.hint("shuffle_hash"), "link", "left"
    )
    unresolved = joined.filter(
        col("call_place").isNull() | (col("call_place") > col("place"))
    )
    fault = concat_ws(" ", lit("dangling_reference"), "call_id", "needed")
    null_string = lit(None).cast("string")
    return unresolved.withColumns(
        {
            "answers": lit(False),
            "kind": null_string,
            "json": null_string,
            "faults": array(fault),
        }
    )


def _append_fault(events: DataFrame, fault: Column) -> DataFrame:
    return events.withColumn("faults", array_compact(array_append("faults", fault)))


def _split_long_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return `part_no` and `n_parts` for each turn of conversations longer than `part_turns`.

    In `turns`, `whole` is the conversation key and `order` is the turn's sort key.
    """
    counts = turns.groupBy("whole").count().filter(col("count") > part_turns)
    turns_to_split = spill(
        lookup_join(turns, counts, ["whole"]).withColumn("one", lit(1).cast("long"))
    )
    ranked = with_preceding_aggregate(
        turns_to_split, Series(("whole",), ("order",)), "rank", F.sum, "one"
    )
    part_no = floor(zeroifnull("rank") / part_turns).alias("part_no")
    n_parts = ceil(col("count") / part_turns).alias("n_parts")
    return ranked.select("whole", "order", part_no, n_parts)


def _build_transcripts(events: DataFrame, part_turns: int) -> DataFrame:
    turn = col("place.turn")
    turn_order = col("place").dropFields("pos")
    keyed = events.withColumns({"whole": struct("conv_id"), "order": turn_order})
    part_lookup = _split_long_conversations(
        keyed.select("whole", "order").distinct(), part_turns
    )
    with_parts = keyed.join(part_lookup, ["whole", "order"], "left").fillna(
        {"part_no": 0, "n_parts": 1}
    )
    sorted_json = sort_array(collect_list(struct("place", "answers", "json")))["json"]
    transcript = concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}"))
    parts = with_parts.groupBy("conv_id", "part_no", "n_parts").agg(
        F.min(turn).alias("first_turn"),
        transcript.alias("transcript"),
        count("json").alias("n_messages"),
        count_if(col("kind") == CALL).alias("n_calls"),
        count_if("answers").alias("n_linked"),
        sort_array(flatten(collect_list("faults"))).alias("faults"),
    )
    count_columns = ["n_messages", "n_calls", "n_linked"]
    valid = (size("faults") == 0).alias("valid")
    return parts.select(
        "conv_id",
        "first_turn",
        "part_no",
        "n_parts",
        "transcript",
        *count_columns,
        "faults",
        valid,
    )
