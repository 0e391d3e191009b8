"""Versions of dimension rows, and lookups that go back in blocks."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import changes as C
from tidewater.operators import history as H
from tidewater.operators.carried import with_last


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_last_value_is_the_same_for_any_block(spark, size):
    rng = random.Random(size)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice([None, 1, 2, 3])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, i int, v int").repartition(4)
    last, want = {}, {}
    for k, i, v in rows:
        want[i] = last.get(k)
        last[k] = v if v is not None else last.get(k)
    got = with_last(df, ["k"], ["i"], F.floor(F.col("i") / size), ["v"])
    assert got.columns == ["k", "i", "v", "last_v"]
    assert {r.i: r.last_v for r in got.collect()} == want


def test_versions_open_when_a_row_changes(spark):
    """Made-up changes of one row: the same again, a new column, a null, an older value again."""
    data = [{"id": 1, "a": "x"}, {"id": 1, "a": "x"}, {"id": 1, "b": 2.50}, {"id": 1, "a": None}, {"id": 1, "a": "x"}, {"id": None, "a": "y"}, {"id": 2}]
    start = dt.datetime(2026, 3, 2)
    rows = [(i, start + dt.timedelta(hours=i), json.dumps({"table": "t", "type": "update", "data": d}).replace("2.5}", "2.50}")) for i, d in enumerate(data)]
    rules = spark.createDataFrame([("t", "update", "hbase", "D", None, "id", None)], ", ".join(f"{c} string" for c in C.RULE_COLUMNS))
    got = H.dimension_history(spark.createDataFrame(rows, "seq long, arrival_ts timestamp, value string"), rules).collect()
    assert {r.seq: (r.pk, r.valid_to, json.loads(r.data)) for r in got} == {
        0: ("1", start + dt.timedelta(hours=2), {"id": "1", "a": "x"}),
        2: ("1", start + dt.timedelta(hours=3), {"id": "1", "a": "x", "b": "2.50"}),
        3: ("1", start + dt.timedelta(hours=4), {"id": "1", "a": None, "b": "2.50"}),
        4: ("1", None, {"id": "1", "a": "x", "b": "2.50"}),
        6: ("2", None, {"id": "2"})}
    assert all(r.valid_from == start + dt.timedelta(hours=r.seq) for r in got)


@pytest.mark.parametrize("block", [50, H.BLOCK])
def test_versions_equal_a_plain_replay(spark, odd_dir, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK", block)
    changes, rules = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("db_changes", "route_rules"))
    rows, want = {}, {}
    for r in sorted(C.dimension_changes(changes, rules).collect(), key=lambda r: r.seq):
        former = rows.get((r.sink_table, r.pk))
        latest = {**(former or {}), **r.cells}
        if latest != former:
            want[r.seq] = (r.sink_table, r.pk, latest)
        rows[r.sink_table, r.pk] = latest
    got = H.dimension_history(changes, rules).collect()
    assert {r.seq: (r.sink_table, r.pk, json.loads(r.data)) for r in got} == want
    current = sum(len(json.loads(r.data)) for r in got if r.valid_to is None)
    assert current == C.dimension_upsert(changes, rules).count()
