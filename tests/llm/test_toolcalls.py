"""Tool calls made up for the tests."""

import json

from mercato.llm.toolcalls import link_tool_calls

CALLS = "conv_id bigint, turn bigint, call_id string, name string, arguments string, needs array<string>, level string"
SCHEMA = {"type": "object", "properties": {"city": {"type": "string"}, "days": {"type": "integer"}, "share": {"type": "number"}},
          "required": ["city"], "additionalProperties": False}


def link(spark, calls, results):
    tools = spark.createDataFrame([("weather", json.dumps(SCHEMA)), ("free", "{}")], "name string, parameters string")
    rows = link_tool_calls(spark.createDataFrame([(*c, "clash") for c in calls], CALLS),
                           spark.createDataFrame(results, "conv_id bigint, call_id string, content string"), tools).collect()
    return {(r["conv_id"], r["call_id"], r["turn"]): r for r in rows}


def test_links_orders_and_validates(spark):
    calls = [
        (1, 1, "a", "weather", '{ "days": 2, "city": "Rome"}', None),
        (1, 2, "b", "weather", '{"city": 5, "share": 1.5, "x": null}', ["a"]),
        (1, 0, "c", "free", '{"z": [1, {"b": "é", "a": true}]}', ["b", "a"]),
        (1, 4, "d", "weather", '{"days": "2"}', ["e"]),
        (1, 5, "e", "none", "[1]", ["d"]),
        (2, 1, "a", "free", "{broken", ["zz"]),
        (2, 1, "b", "free", None, None), (2, 1, "b", "free", None, None), (2, 3, "b", "free", "{}", None),
        (None, 1, None, "free", "{}", None),
    ]
    rows = link(spark, calls, [(1, "a", "sunny"), (1, "b", "y"), (1, "b", "x"), (1, "c", ""), (2, "q", "lost"), (None, None, "no")])
    assert len(rows) == 9
    found = {k: (r["level"], r["errors"]) for k, r in rows.items()}
    lost, apart = "no result", "needs can't be met"
    assert found == {
        (1, "a", 1): (0, []), (1, "b", 2): (1, ["wrong type city", "unexpected x", "several results"]), (1, "c", 0): (2, []),
        (1, "d", 4): (None, ["missing city", "wrong type days", lost, apart]), (1, "e", 5): (None, ["unknown tool", lost, apart]),
        (2, "a", 1): (None, ["arguments are no object", lost, apart]), (2, "b", 1): (0, ["arguments are no object", lost, "repeated id"]),
        (2, "b", 3): (0, [lost, "repeated id"]), (None, None, 1): (None, [lost, apart])}
    assert rows[1, "a", 1]["message"] == '{"arguments":{"city":"Rome","days":2},"content":"sunny","id":"a","name":"weather"}'
    assert rows[1, "c", 0]["message"] == '{"arguments":{"z":[1,{"a":true,"b":"é"}]},"content":"","id":"c","name":"free"}'


def test_empty_tables(spark):
    assert link(spark, [], []) == {}


def test_nested_arguments_are_validated(spark):
    schema = {"properties": {
        "place": {"type": "object", "properties": {"zip": {"type": "string", "pattern": "^[0-9]+$"}}, "required": ["zip"]},
        "unit": {"enum": ["C", "F", 1, None]}, "days": {"type": ["integer", "null"], "minimum": 1},
        "tags": {"type": "array", "items": {"type": "string"}, "maxItems": 2}}, "additionalProperties": False}
    tools = spark.createDataFrame([("nested", json.dumps(schema)), ("odd", '{"not": {}}')], "name string, parameters string")
    expected = {
        '{"place": {"zip": "123"}, "unit": "C", "days": 2.0, "tags": ["a"]}': [], '{"days": null, "unit": 1.0}': [],
        '{"place": {}}': ["missing place.zip"], '{"place": {"zip": "x"}}': ["pattern place.zip"], '{"unit": "K"}': ["enum unit"],
        '{"days": 1.5}': ["wrong type days"], '{"days": 0}': ["minimum days"], '{"tags": ["a", 1]}': ["wrong type tags[]"],
        '{"tags": ["a", "b", "c"], "more": 1}': ["maxItems tags", "unexpected more"]}
    calls = [(1, i, str(i), "nested", text, None, "") for i, text in enumerate(expected)] + [(1, 99, "99", "odd", "{}", None, "")]
    results = spark.createDataFrame([(1, c[2], "") for c in calls], "conv_id bigint, call_id string, content string")
    found = {r["turn"]: r["errors"] for r in link_tool_calls(spark.createDataFrame(calls, CALLS), results, tools).collect()}
    assert found == dict(enumerate(expected.values())) | {99: ["unsupported not arguments"]}


def test_equal_numbers_are_written_alike(spark):
    texts = ['{"n": 100, "s": "1e2 \\\\"}', '{"n": 1e2, "s": "1e2 \\\\"}', '{"s": "1e2 \\\\", "n": 100.00}',
             '{"n": [1e7, -0.50, 12345678901234567890, 2.5e-9], "s": "a\\"1.0"}']
    rows = link(spark, [(1, i, str(i), "free", t, None) for i, t in enumerate(texts)], [(1, str(i), "7.0") for i in range(4)])
    said = [rows[1, str(i), i]["message"] for i in range(4)]
    assert said[:3] == ['{"arguments":{"n":100,"s":"1e2 \\\\"},"content":"7.0","id":"%d","name":"free"}' % i for i in range(3)]
    assert said[3] == ('{"arguments":{"n":[10000000,-0.5,12345678901234567890,2.5E-9],"s":"a\\"1.0"},'
                       '"content":"7.0","id":"3","name":"free"}')
