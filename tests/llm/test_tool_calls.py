"""Linking, order and checks of tool calls; all chats are made up for the test."""

import json

from changeflow.llm.tool_calls import link_tool_calls

SCHEMA = ("conv_id long, turn long, role string, text string, tool_call_id string, name string, depth string, "
          "tool_calls array<struct<id: string, name: string, arguments: string, after: string>>")
TOOLS = {"find": {"query": ("string", True), "limit": ("integer", False)}, "sum": {"of": ("array", True)}}


def events(spark, rows):
    made = [(c, t, role, text, answers, "x", "y", calls) for c, t, role, text, answers, calls in rows]
    return link_tool_calls(spark.createDataFrame(made, SCHEMA), TOOLS).orderBy(
        "conv_id", "root_turn", "depth", "stage", "turn", "place").collect()


def test_calls_follow_the_results_they_need(spark):
    rows = [(1, 0, "user", "hi", None, None),
            (1, 3, "tool", "r2", "b", None), (1, 2, "tool", "r1", "a", None),
            (1, 1, "assistant", None, None, [("b", "sum", '{"of": [2, 1]}', "a"), ("a", "find", '{"query":"x","limit":1}', None)]),
            (1, 4, "tool", "lost", "nowhere", None),
            (2, 1, "assistant", "", None, [(f"c{i}", "find", '{"limit": 1.5, "more": {"b": 1, "a": "é"}}', f"c{i - 1}") for i in range(20)])]
    got = events(spark, rows)
    assert [r.json for r in got if r.conv_id == 1] == [
        '{"content":"hi","role":"user"}', '{"role":"assistant"}',
        '{"arguments":{"limit":1,"query":"x"},"id":"a","name":"find","type":"call"}',
        '{"content":"r1","id":"a","name":"find","type":"result"}',
        '{"arguments":{"of":[2,1]},"id":"b","name":"sum","type":"call"}',
        '{"content":"r2","id":"b","name":"sum","type":"result"}',
        '{"content":"lost","id":"nowhere","type":"result"}']
    assert [r.linked for r in got if r.conv_id == 1] == [None, None, True, True, True, True, False]
    chain = [r for r in got if r.conv_id == 2 and r.stage == 1]
    assert [(r.call_id, r.depth, r.linked) for r in chain] == [(f"c{i}", i, False) for i in range(20)]
    assert sorted(chain[0].problems) == ["limit is not integer", "missing query", "unknown more"]
    assert chain[0].json == '{"arguments":{"limit":1.5,"more":{"a":"é","b":1}},"id":"c0","name":"find","type":"call"}'


def test_odd_rows(spark):
    rows = [(1, 1, "assistant", "x", None, [("a", "find", "no json", "b"), ("b", "find", None, "a"), ("d", "none", "{}", "b")]),
            (1, 2, None, None, None, None), (1, 3, "tool", None, None, None), (None, 1, "tool", "t", "a", None),
            (1, 4, "assistant", "", None, [("a", "sum", '{"of":"x"}', None), (None, None, None, None)]),
            (1, 5, "tool", "long " * 50_000, "a", None), (1, 5, "tool", "again", "a", None)]
    got = events(spark, rows)
    assert len(got) == 3 + 5 + 4
    assert {r.call_id: r.depth for r in got if r.stage == 1 and r.call_id} == {"a": -1, "b": -1, "d": -1}
    assert all(json.loads(r.json) is not None for r in got)
    assert events(spark, []) == []
