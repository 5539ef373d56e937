"""Tests for tool call linking and chat formatting. All chat turns defined here are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, explode, lit, parse_json, sequence

from cartmill.llm.json_schema import find_schema_violations
from cartmill.llm.tables import read_table
from cartmill.llm.tool_calls import format_chats, link_tool_calls
from cartmill.runtime import create_local_dataframe
from tests.llm.support import (
    get_executed_plan,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.checks import read_rows
from tests.support.task_metrics import find_skewed_stages

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
    "any": {},
}


def make_tool_call(call_id, *deps, name="any", **extra_fields) -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'depends_on': deps, **extra_fields}, indent=1)}</tool_call>"


def result(call_id, content="ok") -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def make_assistant_turn(*parts: str) -> tuple[str, str]:
    return "assistant", " ".join(parts)


def random_graph() -> dict[str, list[str]]:
    rng = random.Random(0)
    adjacency_list = [
        (f"c{n}", [f"c{dep}" for dep in rng.sample(range(n), min(n, 2))])
        for n in range(150)
    ]
    return dict(rng.sample(adjacency_list, len(adjacency_list)))


CHATS = {
    "reordered": [
        ("user", "Hi"),
        make_assistant_turn(
            "So", make_tool_call("b", "a"), make_tool_call("a"), make_tool_call("c")
        ),
        *map(result, "bca"),
        make_assistant_turn("Done"),
    ],
    "across_turns": [
        result("b"),
        make_assistant_turn(make_tool_call("a")),
        make_assistant_turn(make_tool_call("b", "a")),
        result("a"),
    ],
    "canonical": [
        make_assistant_turn(
            make_tool_call(
                7, arguments='{"z": [1.50, {"b": null, "a": "\\u00e9"}], "a": 1}'
            )
        ),
        result(7, {"y": 1, "x": 2}),
    ],
    "random_graph": [
        make_assistant_turn(
            *(
                make_tool_call(call_id, *deps)
                for call_id, deps in random_graph().items()
            )
        ),
        *map(result, random_graph()),
    ],
    "cyclic_dependency": [
        make_assistant_turn(
            make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")
        ),
        *map(result, "abc"),
    ],
    "missing_dependency": [
        make_assistant_turn(make_tool_call("a", "b")),
        make_assistant_turn(make_tool_call("b")),
        *map(result, "ab"),
    ],
    "unknown_tool": [
        make_assistant_turn(make_tool_call("a", name="other")),
        result("a"),
    ],
    "invalid_arguments:type:$.n": [
        make_assistant_turn(make_tool_call("a", name="add", arguments={"n": "1"})),
        result("a"),
    ],
    "invalid_arguments:required:$.n": [
        make_assistant_turn(make_tool_call("a", name="add")),
        result("a"),
    ],
    "malformed_call": [
        make_assistant_turn(
            "<tool_call>[1]</tool_call>",
            make_tool_call(None),
            make_tool_call("a", arguments="{"),
            '<tool_call>{"id"',
        )
    ],
    "duplicate_call_id": [
        make_assistant_turn(make_tool_call("a"), make_tool_call("a")),
        result("a"),
    ],
    "unanswered_call": [make_assistant_turn(make_tool_call("a"))],
    "malformed_result": [("tool", "not json"), ("tool", None)],
    "orphan_result": [result("a")],
    "duplicate_result": [
        make_assistant_turn(make_tool_call("a")),
        result("a", 1),
        result("a", 2),
    ],
}


def get_message_labels(row) -> list[str]:
    def get_label(message: dict) -> str:
        if "tool_call" in message:
            return f"call {message['tool_call']['id']}"
        return (
            f"result {message['tool_call_id']}"
            if "tool_call_id" in message
            else message["content"]
        )

    return [get_label(message) for message in json.loads(row.chat)["messages"]]


@pytest.fixture(scope="module")
def chats(spark) -> dict:
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(CHATS.values())
        for turn, message in enumerate(turns)
    ]
    turns = with_conflicting_columns(
        create_local_dataframe(spark, rows[::-1], TURNS_SCHEMA),
        "call",
        "message",
        "part",
    )
    formatted = format_chats(turns, TOOLS)
    assert not uses_python_udf(formatted) and "ShuffledHashJoin" in get_executed_plan(
        formatted
    )
    return {list(CHATS)[row.conv_id]: row for row in formatted.collect()}


def test_orders_calls_and_results_topologically(chats):
    assert get_message_labels(
        chats["reordered"]
    ) == "Hi,So,call a,call c,result a,result c,call b,result b,Done".split(",")
    assert get_message_labels(chats["across_turns"]) == [
        "call a",
        "result a",
        "call b",
        "result b",
    ]
    index_of = get_message_labels(chats["random_graph"]).index
    for call_id, deps in random_graph().items():
        assert all(
            index_of(f"result {dep}")
            < index_of(f"call {call_id}")
            < index_of(f"result {call_id}")
            for dep in deps
        )
    assert (chats["reordered"].n_messages, chats["reordered"].n_calls) == (9, 3)


def test_json_is_canonical(chats):
    assert chats["canonical"].chat == (
        '{"messages":[{"role":"assistant","tool_call":{"arguments":{"a":1,"z":[1.5,{"a":"é","b":null}]},'
        '"depends_on":[],"id":"7","name":"any"}},{"content":{"x":2,"y":1},"role":"tool","tool_call_id":"7"}]}'
    )
    for row in chats.values():
        assert row.chat == json.dumps(
            json.loads(row.chat), sort_keys=True, separators=",:", ensure_ascii=False
        )


def test_reports_validation_errors_without_dropping_messages(chats):
    valid_cases = list(CHATS)[:4]
    assert {name: row.problems for name, row in chats.items()} == {
        case: [] if case in valid_cases else [case] for case in CHATS
    }
    assert {name for name, row in chats.items() if row.valid} == set(valid_cases)
    assert get_message_labels(chats["cyclic_dependency"]) == [
        "call c",
        "result c",
        "call a",
        "call b",
        "result a",
        "result b",
    ]
    assert [
        chats[name].n_messages
        for name in ("malformed_call", "malformed_result", "duplicate_result")
    ] == [4, 2, 3]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = prose(50_000)
    rows = [
        (None, 2, *make_assistant_turn(make_tool_call("a"))),
        (None, 3, *result("a")),
        (None, None, None, None),
        (None, 1, "user", long_text),
    ]
    (row,) = (
        format_chats(
            create_local_dataframe(spark, rows * 2, TURNS_SCHEMA),
            TOOLS,
            turns_per_part=10,
        )
        .filter("part = 0")
        .collect()
    )
    assert row.valid and get_message_labels(row) == [long_text, "call a", "result a"]


def test_splits_large_conversation_without_losing_messages(spark, as_if_huge):
    rows = [(1, turn, "user", f"a{turn}") for turn in range(200)] + [
        (1, None, None, f"b{n}") for n in range(200)
    ]
    parts = (
        format_chats(
            create_local_dataframe(spark, rows, TURNS_SCHEMA), TOOLS, turns_per_part=50
        )
        .orderBy("part", "piece")
        .collect()
    )
    texts = [text for row in parts for text in get_message_labels(row)]
    assert sorted(texts) == sorted(row[3] for row in rows) and texts[200:] == [
        row[3] for row in rows[:200]
    ]
    assert max(row.n_messages for row in parts) < 75


def test_duplicate_turns_do_not_change_formatted_chat(spark):
    rows = [
        (n_copies, turn, *message)
        for n_copies in (1, 5000)
        for turn, message in enumerate(CHATS["reordered"])
    ]
    turns = create_local_dataframe(spark, rows, TURNS_SCHEMA).withColumn(
        "copy", explode(sequence(lit(1), "conv_id"))
    )
    baseline, *deduplicated = (
        format_chats(turns, TOOLS).orderBy("conv_id").drop("conv_id").collect()
    )
    assert len(deduplicated) == 1 and deduplicated == [baseline]


@pytest.mark.parametrize("huge", [False, True])
def test_concatenated_pieces_reconstruct_conversation(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    exchanges = [
        [
            ("user", f"Ask {n}"),
            make_assistant_turn(make_tool_call(f"c{n}")),
            result(f"c{n}"),
            make_assistant_turn(f"Answer {n}"),
        ]
        for n in range(30)
    ]
    turn_rows = [
        (turn, *msg) for exchange in exchanges for turn, msg in enumerate(exchange, 8)
    ]
    turn_rows += [(None, "system", f"Rule {n}") for n in range(25)]
    turns = create_local_dataframe(
        spark,
        [
            (conv_id, *msg)
            for conv_id in (None, 1)
            for msg in turn_rows + turn_rows[:7] * 20
        ],
        TURNS_SCHEMA,
    )
    pieces = (
        format_chats(turns, TOOLS, turns_per_part=10).orderBy("part", "piece").collect()
    )
    messages = link_tool_calls(turns, TOOLS).distinct().orderBy("place").collect()
    for conv_id in (None, 1):
        concatenated = [
            msg
            for row in pieces
            if row.conv_id == conv_id
            for msg in json.loads(row.chat)["messages"]
        ]
        assert len(concatenated) == len(turn_rows)
        assert concatenated == [
            json.loads(row.message) for row in messages if row.conv_id == conv_id
        ]
    for row in pieces:
        call_ids, result_ids = (
            [
                msg.split()[1]
                for msg in get_message_labels(row)
                if msg.startswith(prefix)
            ]
            for prefix in ("call", "result")
        )
        assert (
            row.valid
            and call_ids == result_ids
            and row.n_messages - len(result_ids) <= 10
        )


def test_hot_turn_key_does_not_cause_task_skew(spark, as_if_huge):
    turns = spark.range(9000).selectExpr(
        "1L AS conv_id", "0L AS turn", "'user' AS role", "string(id) AS text"
    )
    assert not find_skewed_stages(
        spark, lambda: format_chats(turns, {}, turns_per_part=20).toArrow(), 9000
    )


def test_handles_turn_with_many_tool_calls(spark):
    call_ids = [f"c{i}" for i in range(20_000)]
    turn = make_assistant_turn(
        *(make_tool_call(call_id, "first") for call_id in call_ids),
        make_tool_call("first"),
    )
    (row,) = format_chats(
        create_local_dataframe(spark, [(1, 1, *turn)], TURNS_SCHEMA), TOOLS
    ).collect()
    assert get_message_labels(row) == [
        f"call {call_id}" for call_id in ("first", *call_ids)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(create_local_dataframe(spark, [], TURNS_SCHEMA), {}).collect()
        == []
    )


def test_preserves_all_turns_in_sample_data(spark, sample_dir):
    formatted = format_chats(
        read_table(spark, sample_dir, "conversations"), TOOLS
    ).orderBy("conv_id", "part")
    messages = [
        (row.conv_id, msg)
        for row in formatted.collect()
        for msg in json.loads(row.chat)["messages"]
    ]
    turns = sorted(
        read_rows(sample_dir, "conversations"),
        key=lambda msg: (msg["conv_id"], msg["turn"]),
    )
    assert messages == [
        (msg["conv_id"], {"content": msg["text"] or "", "role": msg["role"]})
        for msg in turns
    ]


def test_validates_json_schema_keywords(spark):
    point_schema = {"required": ["x"], "properties": {"x": {"type": "boolean"}}}
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
            "mode": {"enum": ["a", 2, None]},
            "code": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^x"},
            "points": {"minItems": 1, "maxItems": 2, "items": point_schema},
        },
    }
    expected = {
        '{"n": 2.0, "mode": null, "code": "xé", "points": [{"x": true}]}': [],
        '{"n": null, "mode": 2}': [],
        "[]": ["type:$"],
        '{"n": 0.5, "more": 1}': ["additionalProperties:$", "type:$.n", "minimum:$.n"],
        '{"n": 6, "mode": "2", "code": 5}': [
            "maximum:$.n",
            "enum:$.mode",
            "type:$.code",
        ],
        '{"code": "y", "points": []}': [
            "minLength:$.code",
            "pattern:$.code",
            "minItems:$.points",
        ],
        '{"code": "xxxx"}': ["maxLength:$.code"],
        '{"points": [{}, {}, {"x": 1}]}': [
            "maxItems:$.points",
            "required:$.points[].x",
            "type:$.points[].x",
        ],
    }
    json_df = create_local_dataframe(spark, zip(expected), "json string")
    assert (
        dict(
            json_df.select(
                "json", find_schema_violations(parse_json("json"), schema)
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(col("json"), {"oneOf": []})
