import json

from rivulet.llm.tool_calls import link_tool_calls

SCHEMAS = {"add": {"a": "integer", "b": "number?"}, "show": {"what": "string"}}
TURNS = "conv_id long, turn int, role string, text string, tool_calls string, tool_call_id string, json int"


def calls(*items):
    return json.dumps([{"id": i, "name": n, "arguments": a} for i, n, a in items])


def test_links_orders_and_checks(spark):
    """Made-up turns: calls listed out of order, bad arguments, a circle and stray results."""
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, calls(("c", "show", '{"what":"$b"}'), ("b", "add", '{"b":1.5,"a":"$a"}'), ("a", "add", '{"a": 1}')), None),
        (1, 2, "tool", "2", None, "b"),
        (1, 3, "tool", "1", None, "a"),
        (1, 4, "tool", "late", None, "a"),
        (1, 5, "tool", "?", None, "zz"),
        (2, 0, "assistant", "x", calls(("p", "show", '{"what":"$q"}'), ("q", "show", '{"what":"$p"}'), ("r", "add", '{"a":"1","z":2}')), None),
        (2, 1, "assistant", "x", calls(("s", "none", "{}"), ("t", "add", "oops"), ("u", "add", "{}")), None),
        (3, 0, None, None, "no json", None),
        (None, None, "user", "", None, None),
    ]
    got = link_tool_calls(spark.createDataFrame([(*r, 1) for r in rows], TURNS), SCHEMAS).collect()
    by_call = {r.call_id: r for r in got if r.kind == "call"}
    assert {k: r.step for k, r in by_call.items()} == dict(a=0, b=1, c=2, p=None, q=None, r=0, s=0, t=0, u=0)
    assert {k: sorted(r.problems) for k, r in by_call.items() if r.problems} == {
        "r": ["unexpected z", "wrong type a"],
        "s": ["unknown tool"],
        "t": ["not an object"],
        "u": ["missing a"],
    }
    assert by_call["b"].json == '{"arguments":{"a":"$a","b":1.5},"id":"b","name":"add","result":"2"}'
    assert json.loads(by_call["a"].json)["result"] == "1" and json.loads(by_call["c"].json)["result"] is None
    assert sorted((r.kind, r.json) for r in got if r.kind != "call") == [
        ("message", '{"content":"","role":"user"}'),
        ("message", '{"content":"hi","role":"user"}'),
        ("message", '{"content":"x","role":"assistant"}'),
        ("message", '{"content":"x","role":"assistant"}'),
        ("message", '{"content":null,"role":"assistant"}'),
        ("message", '{"content":null,"role":null}'),
        ("orphan", '{"content":"?","role":"tool"}'),
    ]


def test_empty_table(spark):
    assert link_tool_calls(spark.createDataFrame([], TURNS), SCHEMAS).count() == 0
