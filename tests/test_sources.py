"""Source readers round-trip what was written, and fail on malformed input."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import types as T
from martforge.sources.http_api import read_api
from martforge.sources.json_stream import json_records

SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()),
                       T.StructField("region", T.StringType())])


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_http_source_fetches_each_url(spark):
    folder = tempfile.mkdtemp(prefix="http-")
    # Made-up endpoint bodies served from local files.
    first = _write(folder, "p1.json", json.dumps([{"customer_id": 1, "region": "A"}]))
    second = _write(folder, "p2.json", json.dumps({"customer_id": 2, "region": "B"}))
    urls = [f"file://{first}", f"file://{second}"]
    df = read_api(spark, urls, SCHEMA)
    assert df.rdd.getNumPartitions() == 2
    got = sorted((r.customer_id, r.region, r._source) for r in df.collect())
    assert got == [(1, "A", urls[0]), (2, "B", urls[1])]


def test_json_records_do_not_depend_on_the_pieces():
    # Made-up records with text that looks like the end of one.
    records = [{"a": "},{ \"]", "b": [1, {"c": None}]}, {}, {"n": -12.5e3, "t": True, "u": "ü😀"}]
    for body in (json.dumps(records), json.dumps(records, ensure_ascii=False, indent=2), " [ ] ",
                 json.dumps(records[0])):
        given = json.loads(body)
        for size in (1, 2, 3, 7, 1000):
            pieces = (body[i:i + size] for i in range(0, len(body), size))
            assert list(json_records(pieces)) == (given if isinstance(given, list) else [given])


@pytest.mark.parametrize("body", ["", "[", "[{}", "[{},]", "[{} {}]", "[1]", "[[]]", "7", '[{"a": }]',
                                  "[{}] x", "{} {}", '[{"a": "b]', "[,{}]"])
def test_malformed_json_responses_fail(body):
    with pytest.raises(ValueError):
        list(json_records(iter(body)))


def test_long_json_responses_are_read_as_needed():
    read = []

    def endless():
        yield "["
        while True:
            read.append(1)
            yield '{"a": 1},'

    found = json_records(endless())
    for _ in range(1000):
        assert next(found) == {"a": 1}
    assert len(read) < 1100

    def broken():  # an error early on is told without reading the rest
        yield '[{"a": oops}, '
        while True:
            yield '{"a": 1}, ' * 10

    with pytest.raises(ValueError):
        next(json_records(broken()))


def test_http_source_fails_on_missing_url(spark):
    with pytest.raises(Exception):
        read_api(spark, ["file:///nonexistent/payload.json"], SCHEMA).collect()


def test_command_line_lists_the_jobs():
    from martforge.__main__ import job_names

    names = job_names()
    assert {"gold_sales", "full_refresh", "register_sales", "price_drift"} <= set(names)
    assert not any(n.startswith("_") for n in names)
