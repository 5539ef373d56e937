"""Format tool-use chats as canonical JSON using only built-in DataFrame functions.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. An ``assistant`` turn may contain calls:

    <tool_call>{"id": "b", "name": "fetch", "arguments": {"page": 2}, "depends_on": ["a"]}</tool_call>

``arguments`` may also be a JSON-encoded string. A ``tool`` turn is one result: ``{"tool_call_id": "b", "content": ...}``.
Logs record calls and results in arrival order. In the output, each result follows its call, and each call follows the
results it depends on. Canonical JSON has recursively sorted keys, no whitespace, and decimals without trailing zeros.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    inline,
    least,
    length,
    lit,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cartmill.llm.expressions import let, null_to_empty
from cartmill.llm.json_schema import (
    collect_matching_labels,
    has_type,
    find_schema_violations,
)
from cartmill.llm.lookups import join_lookup
from cartmill.operators.numbering import add_row_numbers
from cartmill.runtime import checkpoint_dataframe, evaluate_once

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"


def link_tool_calls(turns: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    """Validate tool calls and link them to their results, returning one row per message.

    The output columns are ``conv_id``, ``place`` (the sort key within a conversation), ``kind`` (``text``, ``call`` or
    ``result``), ``message`` and ``problems``. ``tool_schemas`` maps each tool name to the JSON Schema of its arguments.
    Invalid messages are kept, with their validation errors listed in ``problems``:

    - calls: ``malformed_call``, ``unknown_tool``, ``invalid_arguments:<keyword>:<path>``, ``duplicate_call_id`` (the
      first call keeps the id), ``unanswered_call``, ``missing_dependency`` (not found in the same or an earlier turn)
      and ``cyclic_dependency`` (the call is part of a cycle or depends on one, and sorts last in its turn);
    - results, which then stay in their original turn: ``malformed_result``, ``orphan_result`` and ``duplicate_result``.

    Null text is treated as empty, null roles are preserved, turns with a null ``conv_id`` form one conversation and
    null turn numbers sort first. Ties on turn number are broken by a content hash. Duplicate rows produce duplicate
    messages with the same ``place``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    role = col("role")
    prepared_turns = _prepare_turns(turns)
    has_calls = role.eqNullSafe("assistant") & col("text").contains("<tool_call>")
    calls = checkpoint_dataframe(
        _parse_calls(prepared_turns.filter(has_calls), tool_schemas)
    )
    results = checkpoint_dataframe(
        _parse_results(prepared_turns.filter(role == "tool"))
    )

    def get_first_occurrences(messages: DataFrame, output_col: str) -> DataFrame:
        return (
            messages.filter(col("key.id").isNotNull())
            .groupBy("key")
            .agg(F.min("place").alias(output_col))
        )

    # One row per id prevents join fan-out, and reading from a checkpoint lets Spark split skewed join keys.
    pairs = get_first_occurrences(calls, "call").join(
        get_first_occurrences(results, "result").hint("shuffle_hash"), "key", "full"
    )
    links = checkpoint_dataframe(pairs).hint("shuffle_hash")

    content = when(
        has_calls, btrim(regexp_replace("text", _TOOL_CALL_PATTERN, ""), lit(" \t\r\n"))
    ).otherwise(col("text"))
    text_messages = prepared_turns.filter(
        ~role.eqNullSafe("tool") & (~has_calls | (content != ""))
    ).select(
        "conv_id",
        _message_sort_key(lit(-1), lit(0)).alias("place"),
        lit("text").alias("kind"),
        _to_sorted_json(content=content, role=role).alias("message"),
        collect_matching_labels().alias("problems"),
    )
    return text_messages.unionByName(_link_calls(calls, links)).unionByName(
        _link_results(results, links)
    )


def format_chats(
    turns: DataFrame, tool_schemas: Mapping[str, Mapping], turns_per_part: int = 1024
) -> DataFrame:
    """Aggregate the messages from ``link_tool_calls`` into one JSON document, ``chat``, per conversation.

    Also returns ``conv_id``, ``part``, ``piece``, ``n_messages``, ``n_calls``, the distinct ``problems`` and ``valid``.
    To bound row size, a conversation is split into a new ``part`` every ``turns_per_part`` turn numbers. If duplicate
    turn numbers give a part more distinct rows than that, it is further split into a new ``piece`` every
    ``turns_per_part`` distinct rows. Concatenating chats in ``part`` and ``piece`` order reconstructs the conversation.
    A result stays with its call, so piece numbers may have gaps. Input rows are deduplicated. Null turn numbers form a
    null part, which sorts first.
    """
    origin = _origin_key(col("place.turn"), col("place.row"))
    messages = link_tool_calls(turns, tool_schemas).select(
        "*", _part_key(col("place.turn"), turns_per_part), origin
    )
    with_pieces = join_lookup(
        messages,
        _assign_overflow_pieces(_prepare_turns(turns), turns_per_part),
        ["origin"],
        ["place"],
    )
    grouped = with_pieces.groupBy(
        "part_key", coalesce("piece", lit(0)).alias("piece")
    ).agg(
        sort_array(collect_set(struct("place", "kind", "message", "problems"))).alias(
            "messages"
        )
    )
    problems = sort_array(array_distinct(flatten("messages.problems")))
    return grouped.select(
        "part_key.*",
        "piece",
        size("messages").alias("n_messages"),
        size(F.filter("messages.kind", lambda kind: kind == "call")).alias("n_calls"),
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
        concat(
            lit('{"messages":['), array_join("messages.message", ","), lit("]}")
        ).alias("chat"),
    )


def _prepare_turns(turns: DataFrame) -> DataFrame:
    text = null_to_empty("text")
    return turns.select(
        "conv_id",
        "turn",
        "role",
        text.alias("text"),
        xxhash64("role", text).alias("row"),
    )


def _assign_overflow_pieces(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the ``origin`` and ``piece`` of each distinct row that overflows the first piece of its part.

    A cheap count that includes duplicates filters out most parts. Distinct rows in the remaining parts are numbered
    with a single range-partitioned sort, since a window function would put an entire part in one task.
    """
    keys = turns.select(
        _part_key(col("turn"), turns_per_part), _origin_key(col("turn"), col("row"))
    )
    oversized_parts = (
        keys.groupBy("part_key").count().filter(col("count") > turns_per_part)
    )
    candidates = join_lookup(keys, oversized_parts, ["part_key"], ["origin"]).filter(
        col("count").isNotNull()
    )
    numbered = add_row_numbers(
        candidates.select("part_key", "origin").distinct(), ["origin"], "number"
    )
    part_offsets = numbered.groupBy("part_key").agg(F.min("number").alias("first"))
    piece = floor((col("number") - col("first")) / turns_per_part).alias("piece")
    return (
        join_lookup(numbered, part_offsets, ["part_key"], ["origin"])
        .select("origin", piece)
        .filter(col("piece") > 0)
    )


def _origin_key(turn: Column, row_hash: Column) -> Column:
    """Build a key that identifies a distinct input row and sorts consistently with ``place`` within a conversation."""
    return struct("conv_id", turn.alias("turn"), row_hash.alias("row")).alias("origin")


def _part_key(turn: Column, turns_per_part: int) -> Column:
    return struct("conv_id", floor(turn / turns_per_part).alias("part")).alias(
        "part_key"
    )


def _call_key(call_id: Column) -> Column:
    return struct("conv_id", call_id.alias("id")).alias("key")


def _message_sort_key(step: Column, index: Column) -> Column:
    """Build a sort key. ``step`` is -1 for turn text, 2n for calls at dependency level n, 2n + 1 for their results."""
    return struct("turn", "row", step.alias("step"), index.alias("index"))


def _to_sorted_json(**fields: Column) -> Column:
    return to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )


def _parse_calls(turns: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    def parse_call(raw: Column, call: Column) -> Column:
        raw_arguments = try_variant_get(call, "$.arguments", "variant")
        arguments = when(
            has_type(raw_arguments, "string"),
            try_parse_json(raw_arguments.cast("string")),
        ).otherwise(raw_arguments)
        depends_on = try_variant_get(call, "$.depends_on", "variant")
        dependency_ids = array_compact(
            try_variant_get(depends_on, "$", "array<string>")
        )
        return struct(
            raw.alias("raw"),
            try_variant_get(call, "$.id", "string").alias("id"),
            try_variant_get(call, "$.name", "string").alias("name"),
            when(has_type(raw_arguments, "null"), parse_json(lit("{}")))
            .otherwise(arguments)
            .alias("arguments"),
            when(has_type(depends_on, "null"), array())
            .otherwise(array_distinct(dependency_ids))
            .alias("needs"),
        )

    blocks = regexp_extract_all("text", lit(_TOOL_CALL_PATTERN), 1)
    parsed = transform(
        blocks, lambda raw: let(try_parse_json(raw), lambda call: parse_call(raw, call))
    )
    calls_per_turn = turns.select(
        "conv_id", "turn", "row", evaluate_once(parsed).alias("calls")
    )
    exploded_calls = calls_per_turn.select(
        "conv_id", "turn", "row", inline(_topological_sort_calls(col("calls")))
    )

    call = col("call")
    is_malformed = (
        call["id"].isNull()
        | call["name"].isNull()
        | call["arguments"].isNull()
        | call["needs"].isNull()
    )
    errors = when(is_malformed, array(lit("malformed_call")))
    error_prefix = lit("invalid_arguments:")
    for name, schema in tool_schemas.items():
        violations = find_schema_violations(call["arguments"], schema)
        errors = errors.when(
            call["name"] == name,
            transform(violations, lambda violation: concat(error_prefix, violation)),
        )
    problems = concat(
        errors.otherwise(array(lit("unknown_tool"))),
        collect_matching_labels((col("stuck"), "cyclic_dependency")),
    )

    fields = {
        "arguments": call["arguments"],
        "depends_on": sort_array(call["needs"]),
        "id": call["id"],
    }
    tool_call = struct(
        *(value.alias(name) for name, value in fields.items()),
        call["name"].alias("name"),
    )
    role = lit("assistant")
    message = when(
        is_malformed, _to_sorted_json(content=call["raw"], role=role)
    ).otherwise(_to_sorted_json(role=role, tool_call=tool_call))
    return exploded_calls.select(
        "conv_id",
        _call_key(when(~is_malformed, call["id"])),
        _message_sort_key(2 * col("wave"), col("index")).alias("place"),
        message.alias("message"),
        problems.alias("problems"),
        call["needs"].alias("needs"),
    )


def _topological_sort_calls(calls: Column) -> Column:
    """Topologically sort a turn's calls with Kahn's algorithm.

    Returns each ``call`` with its ``index``, dependency level (``wave``) and whether a cycle blocks it (``stuck``).
    Each level holds the calls with no pending dependencies. Only dependencies within the turn count, since earlier
    turns have completed. The sort stops soon after an empty level, so it costs O(calls * longest dependency chain).
    """

    def make_pending_entry(index: Column, unresolved_ids: Column) -> Column:
        return struct(index.alias("index"), unresolved_ids.alias("waits"))

    def assign_level(entries: Column, level: Column, blocked_by_cycle: bool) -> Column:
        fields = level.alias("wave"), lit(blocked_by_cycle).alias("stuck")
        return transform(
            entries, lambda entry: struct(entry["index"].alias("index"), *fields)
        )

    def make_state(pending: Column, resolved: Column, made_progress: Column) -> Column:
        return struct(
            pending.alias("left"), resolved.alias("done"), made_progress.alias("moving")
        )

    def resolve_ready_calls(
        state: Column, level: Column, ready: Column, ready_ids: Column
    ) -> Column:
        blocked = F.filter(state["left"], lambda entry: size(entry["waits"]) > 0)
        pending = transform(
            blocked,
            lambda entry: make_pending_entry(
                entry["index"], array_except(entry["waits"], ready_ids)
            ),
        )
        return make_state(
            pending,
            concat(state["done"], assign_level(ready, level, False)),
            size(ready_ids) > 0,
        )

    def process_level(state: Column, level: Column) -> Column:
        ready = F.filter(state["left"], lambda entry: size(entry["waits"]) == 0)
        ready_ids = transform(ready, lambda entry: calls[entry["index"]]["id"])
        return let(
            ready_ids,
            lambda ready_ids: resolve_ready_calls(state, level, ready, ready_ids),
        )

    def process_level_batch(state: Column, exponent: Column) -> Column:
        # Spark copies the state at every step, even a no-op, so process levels in exponentially growing batches.
        batch_size = F.pow(2, exponent).cast("int")
        levels = sequence(batch_size - 1, least(2 * batch_size - 2, size(calls) - 1))
        return when(state["moving"], aggregate(levels, state, process_level)).otherwise(
            state
        )

    def init_pending(external_ids: Column) -> Column:
        return transform(
            dependencies,
            lambda ids, i: make_pending_entry(
                i, F.filter(ids, lambda call_id: ~array_contains(external_ids, call_id))
            ),
        )

    def finalize(state: Column) -> Column:
        sorted_entries = concat(
            state["done"], assign_level(state["left"], size(calls), True)
        )
        return transform(
            sorted_entries, lambda entry: entry.withField("call", calls[entry["index"]])
        )

    empty_entries = array().cast("array<struct<index: int, wave: int, stuck: boolean>>")
    dependencies = transform(calls, lambda call: coalesce(call["needs"], array()))
    initial_state = make_state(
        let(array_except(flatten(dependencies), calls["id"]), init_pending),
        empty_entries,
        lit(True),
    )
    return aggregate(
        sequence(lit(0), length(F.bin(size(calls))) - 1),
        initial_state,
        process_level_batch,
        finalize,
    )


def _parse_results(turns: DataFrame) -> DataFrame:
    result = col("result")
    call_id = try_variant_get(result, "$.tool_call_id", "string")
    content = try_variant_get(result, "$.content", "variant")
    valid_message = _to_sorted_json(
        content=content, role=col("role"), tool_call_id=call_id
    )
    message = when(
        call_id.isNull(), _to_sorted_json(content=col("text"), role=col("role"))
    ).otherwise(valid_message)
    parsed = turns.withColumn("result", try_parse_json("text"))
    return parsed.select(
        "conv_id",
        _call_key(call_id),
        _message_sort_key(lit(-1), lit(0)).alias("place"),
        message.alias("message"),
    )


def _link_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    caller = struct("conv_id", "place").alias("caller")
    dependencies = calls.select(
        "conv_id", caller, explode("needs").alias("needed")
    ).select("caller", _call_key(col("needed")))
    is_missing = col("call").isNull() | (col("call.turn") > col("caller.place.turn"))
    calls_with_missing_deps = (
        dependencies.join(links, "key", "left")
        .filter(is_missing)
        .select("caller", lit(True).alias("lacking"))
        .distinct()
    )
    problems = collect_matching_labels(
        (col("place") != col("call"), "duplicate_call_id"),
        ((col("place") == col("call")) & col("result").isNull(), "unanswered_call"),
        (col("lacking"), "missing_dependency"),
    )
    linked = calls.join(links, "key", "left").select("*", caller)
    return join_lookup(linked, calls_with_missing_deps, ["caller"], ["message"]).select(
        "conv_id",
        "place",
        lit("call").alias("kind"),
        "message",
        concat("problems", problems).alias("problems"),
    )


def _link_results(results: DataFrame, links: DataFrame) -> DataFrame:
    call_sort_key = col("call")
    is_first = col("place") == col("result")
    problems = collect_matching_labels(
        (col("key.id").isNull(), "malformed_result"),
        (is_first & call_sort_key.isNull(), "orphan_result"),
        (~is_first, "duplicate_result"),
    )
    sort_key = coalesce(
        when(is_first, call_sort_key.withField("step", call_sort_key["step"] + 1)),
        "place",
    )
    return results.join(links, "key", "left").select(
        "conv_id",
        sort_key.alias("place"),
        lit("result").alias("kind"),
        "message",
        problems.alias("problems"),
    )
