from __future__ import annotations

import gzip
import io
import json

import pytest

from examlake.llm.tool_calls import faults, link_tool_calls
from examlake.llm.warc import digest, read_archives, read_records, record, write_archives

# Pages, calls and damaged archives made up for these tests.
PAGES = [(1, "http://a/1 2", "same"), (2, None, "same"), (3, "http://a", None), (4, "x", ""), (5, "y", "é" * 40_000), (6, "z", "\r\n\r\nWARC/1.1")]


def test_archives_round_trip(spark, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2), folder)
    got = {r["record_id"][10:-1]: r for r in read_archives(spark, folder).collect()}
    texts = {str(i): (h or "").encode() for i, _, h in PAGES}
    assert {i: (r["payload_bytes"], r["payload_digest"]) for i, r in got.items()} == {i: (len(h), digest(h)) for i, h in texts.items()}
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {"1": "<urn:page:2>", "3": "<urn:page:4>"}
    assert all(bytes(r["payload"]) == texts[i] for i, r in got.items() if r["record_type"] == "response")


def test_every_record_is_a_gzip_member_and_damage_is_found():
    data = record("1", "u", b"abc", None, "2020-01-01T00:00:00Z")
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
    assert len(list(read_records(io.BytesIO(data * 3)))) == 3
    broken = gzip.compress(gzip.decompress(data).replace(b"abc", b"abd"))
    with pytest.raises(ValueError, match="digest"):
        list(read_records(io.BytesIO(broken)))
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(data[:-30])))


def test_large_payload_keeps_the_archive_readable(spark, tmp_path):
    folder = str(tmp_path / "large")
    rows = [(1, "u", "ab" * (9 << 20)), (2, "v", "c")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    assert sorted(r[0] for r in read_archives(spark, folder).select("payload_bytes").collect()) == [1, 18 << 20]


def test_tool_calls(spark):
    schema = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}
    calls = [
        (1, 0, "a", "find", '{"q": "x", "b": 1}', None), (1, 2, "b", "find", '{"q": 3}', "a"), (1, 4, "c", "find", "{", "b"),
        (1, 6, "a", "find", '{"q": "y"}', None), (1, 8, None, "other", None, None),
        (2, 0, "r", "find", '{"q": "x"}', "s"), (2, 1, "s", "find", '{"q": "x"}', "r"), (2, 2, "t", "find", '{"q": "x"}', "gone"),
    ]
    results = [(1, 1, "a", "one"), (1, 3, "a", "two"), (2, 9, "t", None), (3, 0, "a", "elsewhere")]
    got = {(r["conv_id"], r["turn"]): r for r in link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), {"find": schema}).collect()}
    assert len(got) == len(calls)
    assert got[1, 0]["json"] == '{"arguments":{"b":1,"q":"x"},"id":"a","name":"find","result":"one"}'
    assert [got[1, t]["level"] for t in (0, 2, 4)] == [0, 1, 2]
    assert got[1, 2]["faults"] == "arguments.q is no string" and got[1, 4]["faults"] == "arguments are no JSON"
    assert got[1, 6]["faults"] == "repeated identifier" and json.loads(got[1, 6]["json"])["result"] is None
    assert got[1, 8]["faults"] == "no identifier; unknown tool"
    assert got[2, 0]["level"] is None and got[2, 0]["faults"] == "circular" and got[2, 2]["level"] == 0


def test_arguments_without_canonical_json(spark):
    texts = ['{"q": "\\ud800"}', "[" * 100_000, '{"q": NaN}', '{"q": 1e999}', None, ""]
    calls = spark.createDataFrame(
        [(1, i, f"c{i}", "find", t, None) for i, t in enumerate(texts)], "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    got = [r for r in link_tool_calls(calls, results, {"find": {"type": "object"}}).orderBy("turn").collect()]
    assert [r["faults"] for r in got] == [
        "arguments hold half a character", "arguments nest too deeply", "arguments are no JSON", "arguments are no JSON", None, None]
    assert [json.loads(r["json"])["arguments"] for r in got] == texts[:4] + [{}, {}]
    assert link_tool_calls(calls.limit(0), results, {}).isEmpty()


def test_schema_faults():
    schema = {"type": "object", "additionalProperties": False, "properties": {"n": {"type": "integer"}, "l": {"type": "array", "items": {"enum": [1]}}}}
    assert faults({"n": True, "l": [1, 2], "z": 0}, schema) == ["arguments.z is unknown", "arguments.l[1] is not allowed", "arguments.n is no integer"]
