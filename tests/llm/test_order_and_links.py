"""Source mixing, nearest neighbours and tool calls."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.mixing import in_mixed_order, mix_sources, schedule
from vitrine.llm.neighbours import nearest_neighbours
from vitrine.llm.tool_calls import canonical_json, link_tool_calls, violations


def test_schedule_stays_within_one_block_of_every_share():
    rng = random.Random(1)
    for _ in range(60):
        weights = {f"s{k}": rng.randrange(1, 60) for k in range(rng.randrange(1, 12))}
        slots, total = schedule(weights), sum(weights.values())
        for source, weight in weights.items():
            done = 0
            for n, slot in enumerate(slots, 1):
                done += slot == source
                assert abs(done - n * weight / total) < 1
            assert done == weight


def test_mix_keeps_all_rows_and_follows_the_weights(spark):
    rows = [(k, "big" if k % 3 else "small", "old", "t") for k in range(9000)] + [(k, None, "old", None) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot string, text string")
    found = mix_sources(docs, {"big": 3, "small": 2}, block_rows=10).orderBy("mix_order").collect()
    assert sorted((r.doc_id, str(r.source)) for r in found) == sorted((k, str(s)) for k, s, *_ in rows)
    assert len({r.mix_order for r in found}) == len(rows)
    done = {}
    for n, r in enumerate(found[:300], 1):  # all three are still there
        done[r.mix_source] = done.get(r.mix_source, 0) + 1
        assert abs(done["big"] - n * 3 / 6) < 20 and abs(done.get("small", 0) - n * 2 / 6) < 20
    ordered = in_mixed_order(docs, weights={"big": 3, "small": 2}, block_rows=10)
    assert ordered.columns == docs.columns and [r.source for r in ordered.collect()] == [r.source for r in found]


def test_every_source_keeps_its_weight_however_many_there_are(spark):
    sizes = {f"s{k:03}": 40 * (1 + k % 9) ** 2 for k in range(150)}
    rows = [(k, name, "kept") for k, name in enumerate(name for name, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mix_sources(docs, block_rows=4, scheduled=10).orderBy("mix_order").collect()
    assert sorted((r.doc_id, r.source, r.text) for r in found) == rows and len({r.mix_order for r in found}) == len(rows)
    assert len({r.mix_source for r in found}) == 11
    done, total = dict.fromkeys(sizes, 0), sum(n ** 0.5 for n in sizes.values())
    for n, r in enumerate(found[:4000], 1):  # no source has run out yet
        done[r.source] += 1
        if n % 500 == 0:
            assert all(abs(done[name] - n * size ** 0.5 / total) < 10 for name, size in sizes.items())


def test_mix_of_nothing_and_of_repeated_rows(spark):
    schema = "doc_id long, source string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    same = mix_sources(spark.createDataFrame([(1, "a")] * 70 + [(None, "a")], schema)).collect()
    assert sorted(r.mix_order for r in same) == list(range(71))


@pytest.mark.parametrize("shard_rows", [10_000, 90])
def test_neighbours_with_factor_one_equal_brute_force(spark, shard_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6)).round(1)
    vectors[50:60] = vectors[0]  # ties
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    bad = [(1000, None, "x"), (1010, [0.0] * 6, "x"), (1020, [math.nan] * 6, "x"), (1030, [None] + [1.0] * 5, "x"),
           (1040, [math.inf] * 6, "x"), (None, [1.0] * 6, "x")]
    table = spark.createDataFrame(rows + bad + rows[:20], "vec_id long, embedding array<float>, score string")
    found = nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=7, shard_rows=shard_rows).collect()
    exact = vectors.astype(np.float32).astype(float)
    expected = {}
    for q in range(0, 400, 10):
        away = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        order = sorted((k for k in range(400) if k != q), key=lambda k: (away[k], k))[:7]
        expected |= {(q, n): (k, away[k]) for n, k in enumerate(order, 1)}
    assert {(r.query_id, r["rank"]): r.vec_id for r in found} == {k: v[0] for k, v in expected.items()}
    assert all(math.isclose(r.score, expected[r.query_id, r["rank"]][1], abs_tol=1e-12) for r in found)


def test_neighbours_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    few = nearest_neighbours(spark.createDataFrame([(1, [1.0]), (2, [3.0]), (3, [1.0, 2.0])], schema), F.lit(True)).collect()
    assert sorted(tuple(r) for r in few) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]


SCHEMAS = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 5}}}}


def call(call_id, arguments, after=None, name="find"):
    return {"id": call_id, "name": name, "arguments": arguments, "after": after}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up chats
    said = [(1, 0, "user", "hello"), (1, 1, "assistant", json.dumps({"tool_calls": [call("b", {"q": "x", "n": 9}, "a"), call("a", {"q": "y"})]})),
            (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": {"z": 1.0, "k": [1, "é"]}})), (1, 3, "tool", '{"tool_call_id": "ghost", "content": "?"}'),
            (1, 4, "assistant", json.dumps({"tool_calls": [call("a", {"q": "again"}), call("c", "not json", "b"), call("d", {}, "e", "nope"), call("e", {}, "d")]})),
            (2, 1, "assistant", json.dumps({"tool_calls": [call("a", '{"q": "text"}', "missing")]})), (2, 2, "assistant", None), (None, 1, "tool", "{}"),
            (2, 3, "tool", "broken {")]
    messages = spark.createDataFrame([(*row, "extra") for row in said + said[2:3]], "conv_id long, turn long, role string, text string, step string")
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(messages, SCHEMAS).collect()}
    assert {k: (r.step, r.status, r.times) for k, r in found.items()} == {
        (1, "a"): (0, "answered", 2), (1, "b"): (1, "unanswered", 1), (1, "c"): (2, "unanswered", 1), (1, "d"): (None, "unanswered", 1),
        (1, "e"): (None, "unanswered", 1), (1, "ghost"): (None, "stray", 0), (2, "a"): (0, "unanswered", 1)}
    assert found[1, "a"].record == '{"arguments":{"q":"y"},"id":"a","name":"find","result":{"k":[1,"é"],"z":1}}'
    assert found[1, "b"].errors == ["$.n: out of range"] and found[1, "c"].errors == ["$: not of type object"]
    assert found[1, "d"].errors == ["unknown tool"] and found[2, "a"].errors == [] and found[1, "ghost"].errors == []


def test_long_chains_of_calls_are_ordered(spark):
    calls = [(1, k, "assistant", json.dumps({"tool_calls": [call(f"c{k}", {"q": "x"}, f"c{k - 1}")]})) for k in range(300)]
    found = link_tool_calls(spark.createDataFrame(calls, "conv_id long, turn long, role string, text string"), SCHEMAS).collect()
    assert {r.call_id: r.step for r in found} == {f"c{k}": k for k in range(300)}


def test_schema_violations_and_canonical_json():
    schema = {"type": "object", "additionalProperties": False, "properties": {"a": {"type": "array", "items": {"enum": [1, 2]}}, "b": {"type": "boolean"}}}
    assert violations({"a": [1, 3], "b": 1, "c": 0}, schema) == ["$.a[1]: not an allowed value", "$.b: not of type boolean", "$.c: unknown"]
    assert violations(True, {"type": "integer"}) and not violations(None, {"type": "null"})
    assert canonical_json({"b": [2.0, 0.5], "a": {"y": None, "x": True}}) == '{"a":{"x":true,"y":null},"b":[2,0.5]}'


def test_odd_arguments_leave_the_other_calls_alone(spark):
    # made-up calls, some of them odd on purpose
    odd = ['{"q": "x", "n": 1e999}', '{"q": "\\ud800", "n": 5.0}', "[" * 3000 + "]" * 3000, '{"q": "x", "n": ' + "9" * 5000 + "}", '{"\\ud800": 1, "q": "x"}', "NaN"]
    messages = [(1, k, "assistant", json.dumps({"tool_calls": [call(f"c{k}", arguments)]})) for k, arguments in enumerate(odd)]
    messages += [(1, k, "tool", json.dumps({"tool_call_id": f"c{k}", "content": arguments})) for k, arguments in enumerate(odd)]
    found = {r.call_id: r for r in link_tool_calls(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"), SCHEMAS).collect()}
    assert {k: r.errors for k, r in found.items()} == {
        "c0": ["$.n: not of type integer"], "c1": [], "c2": ["$: not of type object"], "c3": ["$: not of type object"], "c4": [], "c5": ["$: not of type object"]}
    assert found["c1"].record == '{"arguments":{"n":5,"q":"\ufffd"},"id":"c1","name":"find","result":{"n":5,"q":"\ufffd"}}'
    assert violations(None, {"type": ["object", "null"]}) == [] and violations(1, {"type": ["object", "null"]}) == ["$: not of type object or null"]
