"""Tests for chat formatting. All conversations, tools and results are synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import col, parse_json

from airledger.llm.chat_format import format_chats
from airledger.llm.queries import read_corpus_table
from airledger.llm.tool_schemas import conforms_to_schema
from tests.llm.support import with_conflicting_columns, generate_text, read_table_rows
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CALLS_SCHEMA = "conv_id bigint, turn bigint, call_id string, name string, arguments string, depends_on array<string>"
RESULTS_SCHEMA = "conv_id bigint, call_id string, content string"
TOOLS = {"any": {}, "weather": {"type": "object", "required": ["city"]}}


def run_format_chats(spark, turns, calls, results, **options):
    tables = (
        with_conflicting_columns(make_dataframe(spark, *table))
        for table in (
            (TURNS_SCHEMA, turns),
            (CALLS_SCHEMA, calls),
            (RESULTS_SCHEMA, results),
        )
    )
    return format_chats(*tables, TOOLS, **options)


def to_canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def summarize_messages(chat: str) -> list[str]:
    """Return each message's content, or for a tool call, its id followed by a question mark."""
    return [
        f"{m['tool_call']['id']}?" if "tool_call" in m else m["content"]
        for m in json.loads(chat)["messages"]
    ]


def test_conversations_without_tools_serialize_to_canonical_json(spark, tables):
    expected = {}
    for row in sorted(
        read_table_rows(tables, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append(
            {"role": row["role"], "content": row["text"]}
        )
    chats = dict(
        collect_sorted_rows(
            format_chats(read_corpus_table(spark, tables, "conversations")),
            "conv_id",
            "chat",
        )
    )
    assert chats == {
        conv_id: to_canonical_json({"messages": messages})
        for conv_id, messages in expected.items()
    }


def test_orders_calls_by_dependency_depth_and_canonicalizes_arguments(spark):
    turns = [
        (1, 1, "assistant", 'It is "warm"\né'),
        (1, 0, "user", "Weather?"),
        (1, 3, "assistant", "Bye"),
    ]
    dependencies = {"a": ["d", "b"], "b": ["c"], "c": None, "d": []}
    arguments = '{ "z": [1.50, {"y": null, "x": true}],\n"city": "\\u00e9" }'
    calls = [
        (1, 1, call_id, "weather", arguments, dependencies[call_id])
        for call_id in dependencies
    ]
    calls.append((1, 3, "0", "any", "[]", ["a"]))
    results = [(1, call[2], call[2].upper()) for call in calls]
    result = run_format_chats(spark, turns * 2, calls * 2, results * 2)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))

    ((_, part, chat, n_messages, problems, valid),) = collect_sorted_rows(result)
    assert (part, n_messages, problems, valid) == (
        0,
        13,
        "",
        True,
    ) and chat == to_canonical_json(json.loads(chat))
    assert summarize_messages(chat) == [
        "Weather?",
        "c?",
        "d?",
        "C",
        "D",
        "b?",
        "B",
        "a?",
        "A",
        turns[0][3],
        "0?",
        "0",
        "Bye",
    ]
    assert (
        '{"arguments":{"city":"é","z":[1.5,{"x":true,"y":null}]},"id":"c","name":"weather"}'
        in chat
    )
    assert '{"content":"C","name":"weather","role":"tool","tool_call_id":"c"}' in chat


def test_reports_validation_errors_without_dropping_conversations(spark):
    def make_call(
        conv_id, call_id="a", name="any", arguments="{}", depends_on=(), turn=1
    ):
        return conv_id, turn, call_id, name, arguments, list(depends_on)

    calls = [
        make_call(None),
        make_call(1),
        make_call(3),
        make_call(3, arguments="1"),
        make_call(4),
        make_call(5, name=None),
        make_call(6, name="weather"),
    ]
    calls += [
        make_call(7, arguments="{oops"),
        make_call(8, depends_on=["b"]),
        make_call(8, "b", turn=2),
        make_call(9, depends_on=[None]),
    ]
    calls += [
        make_call(10, depends_on="b"),
        make_call(10, "b", depends_on="a"),
        make_call(10, "c", depends_on="a"),
        make_call(10, "d"),
    ]
    calls += [
        make_call(11, None),
        make_call(11, None, arguments="1"),
        make_call(13, arguments=None),
    ]
    results = [(row[0], row[2], "done") for row in calls if row[0] != 1] + [
        (2, "a", None),
        (4, "a", "again"),
    ]
    turns = [
        (2, 0, "user", "first"),
        (12, 0, "robot", "beep"),
        (12, None, "user", None),
    ]
    rows_by_id = {
        row.conv_id: row
        for row in run_format_chats(spark, turns, calls, results).collect()
    }
    assert {conv_id: row.problems for conv_id, row in rows_by_id.items()} == {
        None: "",
        1: "missing_result",
        2: "orphan_result",
        3: "conflicting_calls",
        4: "conflicting_results",
        5: "unknown_tool",
        6: "invalid_arguments",
        7: "malformed_arguments",
        8: "unmet_dependency",
        9: "unmet_dependency",
        10: "dependency_cycle",
        11: "missing_result,orphan_result",
        12: "missing_text,missing_turn,unknown_role",
        13: "malformed_arguments",
    }
    for row in rows_by_id.values():
        assert row.chat == to_canonical_json(
            json.loads(row.chat)
        ) and row.valid != bool(row.problems)
    assert (
        summarize_messages(rows_by_id[2].chat) == ["first", None]
        and '"arguments":"{oops"' in rows_by_id[7].chat
    )
    assert summarize_messages(rows_by_id[10].chat)[:5] == [
        "d?",
        "done",
        "a?",
        "b?",
        "c?",
    ]
    assert summarize_messages(rows_by_id[11].chat) == [
        "None?",
        "None?",
        "done",
    ] and summarize_messages(rows_by_id[12].chat) == [None, "beep"]


def test_splits_long_conversation_across_rows_even_within_one_turn(spark):
    texts = [f"{n:04d}" for n in range(2500)]
    turns = [(1, max(n - 2000, 0), "user", text) for n, text in enumerate(texts)] + [
        (2, 0, "user", generate_text(200_000))
    ]
    parts = collect_sorted_rows(
        format_chats(
            make_dataframe(spark, TURNS_SCHEMA, turns[::-1]), max_messages=1000
        ),
        "conv_id",
        "part",
        "chat",
    )
    assert [row[:2] for row in parts] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert [text for row in parts for text in summarize_messages(row[2])] == [
        *texts,
        turns[-1][3],
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_format_chats(spark, [], [], []).isEmpty()


def test_schema_keywords_accept_valid_and_reject_invalid_values(spark):
    cases = [
        (
            {"type": "integer", "minimum": 1, "exclusiveMaximum": 5},
            ["1", "4.0"],
            ["0", "5", "1.5", '"2"', "null"],
        ),
        (
            {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
            ['"aé"', "null"],
            ['"abc"', '"b"', "true"],
        ),
        (
            {"enum": ["on", 1, {"b": 1, "a": 2}]},
            ['"on"', "1.0", '{"a": 2, "b": 1}'],
            ['"1"', "true", "{}"],
        ),
        (
            {"items": {"type": "boolean"}, "minItems": 1},
            ["[true, false]", '"no array"'],
            ["[]", "[true, null]"],
        ),
        ({"anyOf": [{"const": 0}, {"type": "array"}]}, ["0", "[1]"], ["1", "{}"]),
        (
            {"oneOf": [{"type": "integer"}, {"minimum": 2}]},
            ["1", "2.5", '"a"'],
            ["3", "1.5"],
        ),
        (
            {"allOf": [{"maxProperties": 1}, {"not": {"const": {}}}]},
            ['{"a": 1}', "[]"],
            ["{}", '{"a": 1, "b": 2}'],
        ),
        ({"const": 1, "enum": [2]}, [], ["1", "2"]),
        (
            {"uniqueItems": True},
            ['[1, "1", null]', "[]", "7"],
            ["[1, 1.0]", '[{"a": 1, "b": 2}, {"b": 2, "a": 1}]'],
        ),
        (
            {
                "$defs": {"a/b": {"type": "string"}},
                "items": {"$ref": "#/$defs/a~1b", "minLength": 1},
            },
            ['["x", "y"]'],
            ['["x", 1]', '[""]'],
        ),
        (
            {
                "properties": {"a.b": {"required": ["c"]}},
                "required": ["a.b"],
                "additionalProperties": False,
            },
            ['{"a.b": {"c": null}}', '{"a.b": null}'],
            ["{}", '{"a.b": {}}', '{"a.b": 1, "x": 1}'],
        ),
    ]
    for schema, valid, invalid in cases:
        values = make_dataframe(
            spark, "value string", [(value,) for value in [*valid, *invalid]]
        )
        actual = dict(
            collect_sorted_rows(
                values.select("value", conforms_to_schema(parse_json("value"), schema))
            )
        )
        assert actual == dict.fromkeys(valid, True) | dict.fromkeys(
            invalid, False
        ), schema


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"items": {"patternProperties": {}}}, "patternProperties"),
        ({"$ref": "#/$defs/absent"}, "no part"),
        ({"$ref": "https://schemas.example/place"}, "no part"),
        ({"properties": {"next": {"$ref": "#"}}}, "itself"),
    ],
)
def test_unsupported_schema_raises(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        conforms_to_schema(col("value"), schema)
