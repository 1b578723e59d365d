"""Tool calls are linked, ordered, validated and serialized. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from offermill.frames import create_literal_df
from offermill.llm.json_schema import violations
from offermill.llm.tables import stored_with_total
from offermill.llm.tool_calls import format_conversations, link_tool_calls
from tests.llm.corpus import assert_no_python_udfs

SCHEMA = (
    "conv_id long, turn long, role string, text string, call_id string, tool string, "
    "arguments string, depends_on array<string>"
)
TOOLS = {
    "any": {},
    "add": {"required": ["n"], "properties": {"n": {"type": "integer"}}},
}


def say(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None, None, None


def call(conv_id, turn, call_id, *deps, tool="any", arguments=None):
    return conv_id, turn, "assistant", None, call_id, tool, arguments, list(deps)


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, call_id, None, None, None


def make_call_and_result(conv_id, turn, call_id, *deps, **kwargs):
    return [
        call(conv_id, turn, call_id, *deps, **kwargs),
        result(conv_id, turn + 1, call_id),
    ]


def records(spark, rows, **limits):
    df = create_literal_df(spark, rows, SCHEMA)
    df = df.withColumns({name: lit(1) for name in ("call", "json", "place", "count")})
    formatted_df = format_conversations(df, TOOLS, **limits)
    assert_no_python_udfs(formatted_df)
    return formatted_df.orderBy("conv_id", "part").collect()


def steps(formatted_rows):
    """List the messages in order, as ``>id`` for a call, ``<id`` for a result, or else the text."""
    return [
        (
            f">{message['tool_calls'][0]['id']}"
            if "tool_calls" in message
            else (
                f"<{message['tool_call_id']}"
                if "tool_call_id" in message
                else message.get("content")
            )
        )
        for row in formatted_rows
        for message in json.loads(row.json)["messages"]
    ]


def test_records_are_canonical_json(spark):
    arguments = ' { "z": [1.50, {"b": null, "a": "\\u00e9\\n"}], "n" : 2 } '
    rows = [
        say(1, 0, 'é "😀"\n'),
        *make_call_and_result(1, 1, "c", tool="add", arguments=arguments),
    ]
    (row,) = records(spark, rows)
    tool_call = {"id": "c", "name": "add", "arguments": json.loads(arguments)}
    messages = [
        {"role": "user", "content": 'é "😀"\n'},
        {"role": "assistant", "tool_calls": [tool_call]},
        {"role": "tool", "tool_call_id": "c", "content": "ok"},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert row.json == json.dumps({"messages": messages}, **json_options)
    assert (row.n_messages, row.n_calls, row.valid) == (3, 1, True)


def test_calls_in_random_dag_are_topologically_sorted(spark):
    rng = random.Random(3)
    deps = {
        f"c{i}": [f"c{rng.randrange(i)}" for _ in range(min(i, 2))] for i in range(14)
    }
    rows = [
        call(1, rng.randrange(6), call_id, *dep_ids)
        for call_id, dep_ids in deps.items()
    ]
    rows += [result(1, rng.randrange(9), call_id) for call_id in deps]
    formatted_rows = records(spark, rows, part_turns=2, part_messages=4)
    order = steps(formatted_rows)
    assert len(order) == len(rows) and all(row.valid for row in formatted_rows)
    for call_id, dep_ids in deps.items():
        assert order.index(f"<{call_id}") == order.index(f">{call_id}") + 1
        assert all(
            order.index(f"<{dep_id}") < order.index(f">{call_id}") for dep_id in dep_ids
        )


def expected_topological_levels(turns, deps):
    """Compute each call's (turn, level) by topological sort, omitting calls blocked by a cycle."""
    resolved = {}
    while ready := [
        call_id
        for call_id in deps.keys() - resolved.keys()
        if resolved.keys() >= set(deps[call_id])
    ]:
        for call_id in ready:
            lower_bounds = [
                (resolved[dep_id][0], resolved[dep_id][1] + 1)
                for dep_id in deps[call_id]
            ]
            resolved[call_id] = max([(turns[call_id], 0), *lower_bounds])
    return resolved


def test_ordering_converges_quickly_on_reversed_chains_and_cyclic_graphs(
    spark, monkeypatch
):
    rng, store_calls = random.Random(5), []
    deps = {f"chain{i}": [f"chain{i - 1}"] if i else [] for i in range(200)}
    deps |= {f"ring{i}": [f"ring{(i - 1) % 50}"] for i in range(50)}
    deps |= {
        f"net{i}": [f"net{rng.randrange(90)}" for _ in range(i % 3)] for i in range(90)
    }
    deps["behind"] = ["ring7", "chain3"]
    turns = {call_id: rng.randrange(5) for call_id in deps} | {
        f"chain{i}": -i for i in range(200)
    }

    def store_spy(*arguments):
        store_calls.append(arguments)
        return stored_with_total(*arguments)

    monkeypatch.setattr("offermill.llm.tool_calls.stored_with_total", store_spy)
    rows = [call(1, turns[call_id], call_id, *deps[call_id]) for call_id in deps]
    linked_rows = link_tool_calls(
        create_literal_df(spark, rows, SCHEMA), TOOLS
    ).collect()
    positions = [
        row.place for row in linked_rows if "cyclic_dependency" not in row.problems
    ]
    assert {
        pos.call_id: (pos.turn, pos.level) for pos in positions
    } == expected_topological_levels(turns, deps)
    assert len(linked_rows) == len(rows) and len(store_calls) < 20


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = [
        ([call(0, 0, "a")], ["no_result"]),
        ([result(1, 0, "a")], ["orphan_result"]),
        (make_call_and_result(2, 0, "a") * 2, ["duplicate_id", "duplicate_result"]),
        (
            make_call_and_result(3, 0, None),
            ["missing_id", "no_result", "orphan_result"],
        ),
        (make_call_and_result(4, 0, "a", "gone", None), ["unknown_dependency"]),
        (
            make_call_and_result(5, 0, "a", "b") + make_call_and_result(5, 2, "b", "a"),
            ["cyclic_dependency"],
        ),
        (make_call_and_result(6, 0, "a", "a"), ["cyclic_dependency"]),
        (make_call_and_result(7, 0, "a", tool="nope"), ["unknown_tool"]),
        (
            make_call_and_result(8, 0, "a", tool="add", arguments='{"n":1} x'),
            ["invalid_arguments"],
        ),
        (
            make_call_and_result(9, 0, "a", tool="add", arguments='{"n":1,"n":2}'),
            ["invalid_arguments"],
        ),
        (
            make_call_and_result(10, 0, "a", tool="add", arguments='{"n":"1"}'),
            ["$.n: type"],
        ),
        (make_call_and_result(11, 0, "a", tool="add"), ["$.n: required"]),
    ]
    formatted_rows = records(spark, [row for rows, _ in cases for row in rows])
    assert [
        (len(json.loads(row.json)["messages"]), row.problems) for row in formatted_rows
    ] == [(len(rows), problems) for rows, problems in cases]


def test_long_and_skewed_conversations_are_split_into_bounded_records(spark):
    long_rows = [say(1, turn, str(turn)) for turn in range(500)]
    skewed_rows = [say(None, None, f"tie {i}", None) for i in range(500)]
    edge_cases = [
        say(2, 0, None),
        say(2, 0, None),
        say(2, 1, ""),
        say(2, 2, "x" * 500_000),
    ]
    parts = records(
        spark, long_rows + skewed_rows + edge_cases, part_turns=40, part_messages=50
    )
    assert max(row.n_messages for row in parts) <= 100 and len(steps(parts)) == 1004
    assert steps(row for row in parts if row.conv_id == 1) == [
        str(turn) for turn in range(500)
    ]


def test_handles_missing_tool_columns_and_empty_input(spark):
    text_only_df = create_literal_df(
        spark, [(1, 0, "user", "hi")], SCHEMA.partition(", call_id")[0]
    )
    assert steps(format_conversations(text_only_df, {}).collect()) == ["hi"]
    assert records(spark, []) == []


def test_json_schema_validates_nested_fields(spark):
    item_schema = {
        "type": "object",
        "required": ["k"],
        "additionalProperties": {"type": "boolean"},
    }
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 3},
            "a.b": {"type": "string", "pattern": "^x", "maxLength": 2},
            "mode": {"enum": ["on", 1, None]},
            "list": {"type": "array", "minItems": 1, "items": item_schema},
        },
    }
    cases = {
        '{"n":2.0,"a.b":"x😀","mode":null,"list":[{"k":true}]}': [],
        '{"n":null,"mode":1}': [],
        '{"n":0.5,"mode":"1"}': ["$.n: type", "$.n: minimum", "$.mode: enum"],
        '{"n":"9","a.b":"yyy"}': ["$.n: type", "$.a.b: pattern", "$.a.b: maxLength"],
        '{"list":[],"more":null}': ["$.list: minItems", "$: additionalProperties"],
        '{"list":[{},null,{"k":1}]}': [
            "$.list[].k: required",
            "$.list[]: type",
            "$.list[].*: type",
        ],
        '{"a.b":null}': ["$.a.b: type"],
        "[1]": ["$: type"],
    }
    df = create_literal_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(df.select("text", violations(parse_json("text"), schema)).collect())
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations(parse_json("text"), {"oneOf": []})
