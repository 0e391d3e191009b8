"""Unwrapping polled HTTP bodies into records."""

from __future__ import annotations

import datetime as dt
import json

from tidewater.sources.http_feed import unwrap_polls


def test_shapes(spark):
    # Poll bodies, including broken JSON and an error page, made up for the test.
    rec = {"common": {"mid": "m1"}, "ts": 1}
    bodies = [
        (1, 200, "[{},{}]"),
        (2, 200, '{"data":[{}]}'),
        (3, 200, '{"data":1,"logs":[{},{}]}'),
        (4, 200, '{"a":1}'),
        (5, 200, '{"data":[]}'),
        (6, 502, "<html>bad gateway</html>"),
        (7, 204, ""),
        (8, 200, "42"),
        (9, 200, "[1,{}]"),
        (10, 200, '{"rows":[{}]}'),
        (11, 200, json.dumps([rec, {"common": {"mid": 5}}])),
        (12, 200, '{"data":[{"x":1'),
    ]
    df = json_polls(spark, bodies)
    out = unwrap_polls(df)
    counts = {}
    for r in out.records.collect():
        counts[r.poll_id] = counts.get(r.poll_id, 0) + 1
    assert counts == {1: 2, 2: 1, 3: 2, 4: 1, 10: 1, 11: 2}
    keys = {(r.poll_id, r.idx): r.key for r in out.records.filter("poll_id = 11").collect()}
    assert keys == {(11, 0): "m1", (11, 1): None}
    rejected = {r.poll_id: r.reason for r in out.rejects.collect()}
    # An empty wrapper list is a valid poll with no records, not a failure.
    assert rejected == {6: "bad_status", 7: "empty_body", 8: "scalar", 9: "non_object_record", 12: "not_json"}


def json_polls(spark, bodies):
    rows = [(pid, dt.datetime(2026, 3, 2), status, body) for pid, status, body in bodies]
    return spark.createDataFrame(rows, "poll_id bigint, fetched_at timestamp, status int, body string")
