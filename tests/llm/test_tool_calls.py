"""Tool calls and results; all chats here are made up for the test."""

from __future__ import annotations

import json

from fhirlake.llm.tool_calls import linked_tool_calls

TOOLS = [("add", "a", "number", True), ("add", "b", "integer", True), ("add", "note", "string", False)]
CALLS = [
    (1, 1, "x", "add", '{"b": 2, "a": 1.5, "note": "é\\n"}', ["y"]),
    (1, 2, "y", "add", '{"b":1,"a":1}', []),
    (1, 3, "y", "add", '{"b":9,"a":9}', []),
    (1, 4, "z", "add", '{"a": "1", "b": 2}', ["gone"]),
    (1, 5, "m", "add", '{"a": 1}', None),
    (1, 6, "u", "add", '{"a": 1, "b": 2, "c": {"z": 1, "y": [2, {"b": 1, "a": 2}]}}', []),
    (1, 7, "n", "sub", "{}", []),
    (1, 8, "j", "add", "{", []),
    (1, 8, None, "add", "{}", []),
    (2, 1, "p", "add", '{"a":1,"b":1}', ["q"]),
    (2, 2, "q", "add", '{"a":1,"b":1}', ["p"]),
    (2, 3, "r", "add", '{"a":1,"b":1}', []),
]
RESULTS = [(1, 9, "x", "3.5"), (1, 9, "y", "2"), (1, 9, "z", ""), (1, 9, "lost", "?"), (2, 9, "p", "2"), (3, 1, None, "?")]


def tables(spark, calls=CALLS, results=RESULTS):
    return (
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string, waits_for array<string>"),
        spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"),
        spark.createDataFrame(TOOLS, "name string, parameter string, type string, required boolean"),
    )


def test_links_order_and_checks(spark):
    rows = linked_tool_calls(*tables(spark)).collect()
    apart = [r for r in rows if r.problem in ("no identifier", "repeated identifier")]
    assert sorted((r.conv_id, r.call_id or "", r.problem) for r in apart) == [(1, "", "no identifier"), (1, "y", "repeated identifier"), (3, "", "no identifier")]
    got = {(r.conv_id, r.call_id): r for r in rows if r not in apart}
    assert len(got) + len(apart) == len(rows)
    assert {k: r.problem for k, r in got.items()} == {
        (1, "x"): None, (1, "y"): None, (1, "z"): "wrong type: a", (1, "m"): "missing: b", (1, "u"): "undeclared: c", (1, "n"): "unknown tool",
        (1, "j"): "arguments are no object", (1, "lost"): "result without call", (2, "p"): "waits for itself", (2, "q"): "waits for itself", (2, "r"): "no result",
    }
    assert got[1, "y"].step < got[1, "x"].step and got[1, "y"].step == 1
    assert got[1, "x"].message == json.dumps({"arguments": {"a": 1.5, "b": 2, "note": "é\n"}, "id": "x", "name": "add", "result": "3.5"}, ensure_ascii=False, separators=(",", ":"))
    assert '"c":{"y":[2,{"a":2,"b":1}],"z":1}' in got[1, "u"].message
    assert '"b":1' in got[1, "y"].message


def test_equal_numbers_are_written_alike(spark):
    written = {
        '{"a":1e2,"b":100.0}': '{"a":100,"b":100}', '{"a":1.50,"b":-0.0}': '{"a":1.5,"b":0}', '{"a":2.5E7,"b":10}': '{"a":25000000,"b":10}',
        '{"a":0.05,"b":1,"note":"1e2 \\" 3.0"}': '{"a":0.05,"b":1,"note":"1e2 \\" 3.0"}', '{"a":1e-12,"b":1}': '{"a":1.0E-12,"b":1}',
    }
    calls = [(1, i, str(i), "add", text, []) for i, text in enumerate(written)]
    got = linked_tool_calls(*tables(spark, calls, [(1, 9, c[2], "1.0") for c in calls])).collect()
    assert {int(r.call_id): (r.message.split(',"id"')[0], r.problem) for r in got} == {i: ('{"arguments":' + w, None) for i, w in enumerate(written.values())}
    assert all('"result":"1.0"' in r.message for r in got)


def test_tool_without_parameters(spark):
    calls = [(1, 1, "a", "now", "{}", []), (1, 2, "b", "now", '{"zone": 1}', [])]
    one, two, tools = tables(spark, calls, [(1, 3, "a", "noon"), (1, 3, "b", "noon")])
    tools = tools.union(spark.createDataFrame([("now", None, None, None)], tools.schema))
    assert {r.call_id: r.problem for r in linked_tool_calls(one, two, tools).collect()} == {"a": None, "b": "undeclared: zone"}


def test_empty_and_repeated_rows(spark):
    assert linked_tool_calls(*tables(spark, [], [])).count() == 0
    once, twice = linked_tool_calls(*tables(spark)), linked_tool_calls(*tables(spark, CALLS * 2, RESULTS * 2))
    assert set(once.collect()) == set(twice.collect()) and twice.count() == once.count()


def test_every_call_and_result_has_a_row(spark):
    calls = [(1, 1, "a", "add", '{"a":1,"b":1}', []), (1, None, "a", "add", '{"a":2,"b":2}', []), (1, None, None, "add", '{"a":3,"b":3}', []), (None, 1, "a", "add", '{"a":4,"b":4}', [])]
    results = [(1, 2, "a", "first"), (1, 3, "a", "second"), (1, 3, "a", "second"), (1, None, None, "third"), (None, None, "a", "fourth")]
    got = linked_tool_calls(*tables(spark, calls, results)).collect()
    said = {(json.loads(r.message).get("arguments", {}).get("a"), json.loads(r.message).get("result")): (r.conv_id, r.call_id, r.problem) for r in got}
    assert len(got) == 7 and said == {
        (1, "first"): (1, "a", None), (2, None): (1, "a", "repeated identifier"), (3, None): (1, None, "no identifier"), (4, None): (None, "a", "no identifier"),
        (None, "second"): (1, "a", "repeated identifier"), (None, "third"): (1, None, "no identifier"), (None, "fourth"): (None, "a", "no identifier"),
    }
    assert sorted(r.step for r in got if r.conv_id) == [1, 2, 3, 4, 5] and all(r.step is None for r in got if r.conv_id is None)
