"""Log validation, flag repair and the split, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from tidewater.operators import logs as L

D1 = 1772409600000  # 2026-03-02 00:00:00 UTC in epoch ms
DAY = 86_400_000


def lines(spark, values):
    rows = [(i + 1, dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, value string")


def rec(mid="m1", ts=D1, is_new="0", page=True, start=False, err=False, displays=0, last=None):
    parts = [f'"common":{{"mid":"{mid}","is_new":"{is_new}","ch":"web"}}', f'"ts":{ts}']
    if page:
        lp = f',"last_page_id":"{last}"' if last is not None else ""
        parts.append(f'"page":{{"page_id":"home","during_time":10{lp}}}')
    if start:
        parts.append('"start":{"entry":"icon","loading_time":5}')
    if err:
        parts.append('"err":{"error_code":1001,"msg":"x"}')
    if displays:
        items = ",".join(f'{{"display_type":"promotion","item":"{i}","item_type":"sku_id"}}' for i in range(displays))
        parts.append(f'"displays":[{items}]')
    return "{" + ",".join(parts) + "}"


def test_rejects_give_first_reason(spark):
    # Broken and incomplete lines below are made up for the test.
    df = lines(spark, [
        "{bad", "null", "", "[1]",
        '{"ts":1,"page":{}}',
        '{"common":{"mid":""},"ts":1,"page":{}}',
        '{"common":{"mid":5},"ts":1,"page":{}}',
        '{"common":{"mid":"a"},"page":{}}',
        '{"common":{"mid":"a"},"ts":"x","page":{}}',
        '{"common":{"mid":"a"},"ts":1}',
        '{"common":{"mid":" "},"ts":"123","page":{}}',
        '{"common":{"mid":"a"},"ts":"2026-03-02 01:00:00","start":{}}',
    ])
    got = {r.seq: r.reason for r in L.log_rejects(df).collect()}
    assert got == {
        1: "not_object", 2: "not_object", 3: "not_object", 4: "not_object",
        5: "no_common", 6: "no_mid", 7: "no_mid", 8: "bad_ts", 9: "bad_ts", 10: "no_start_or_page",
    }
    valid = {r.seq: r.ts for r in L.valid_records(df).collect()}
    assert valid == {11: 123, 12: D1 + 3_600_000}


def test_split_kinds(spark):
    df = lines(spark, [
        rec(page=True, displays=2, err=True),
        rec(page=True, start=True, displays=2, err=True),
    ])
    out = L.app_log_split(df).collect()
    kinds = sorted((r.seq, r.kind, r.pos) for r in out)
    assert kinds == [
        (1, "display", 1), (1, "display", 2), (1, "error", 0), (1, "page", 0),
        (2, "error", 0), (2, "start", 0),
    ]
    shown = {r.item for r in out if r.kind == "display"}
    assert shown == {"0", "1"}


@pytest.mark.parametrize(
    "days, flags, expected",
    [
        ([0, 0, 1], ["1", "1", "1"], ["1", "1", "0"]),
        ([0, 1], ["0", "1"], ["0", "1"]),
        ([1, 0, 1], ["1", "1", "1"], ["1", "0", "1"]),
    ],
)
def test_repair_is_new(spark, days, flags, expected):
    df = lines(spark, [rec(ts=D1 + d * DAY, is_new=f) for d, f in zip(days, flags)])
    got = [r.is_new for r in L.repair_is_new(L.valid_records(df)).orderBy("seq").collect()]
    assert got == expected


def test_copies_count_once(spark):
    line = rec()
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2), line)] * 3, "seq bigint, arrival_ts timestamp, value string"
    )
    assert L.app_log_split(df).count() == 1


def test_law_valid_plus_rejected_is_distinct(spark, odd_dir):
    app_log = spark.read.parquet(f"{odd_dir}/app_log.parquet")
    distinct = app_log.select("seq").distinct().count()
    assert L.valid_records(app_log).count() + L.log_rejects(app_log).count() == distinct


def test_split_runs_without_python(spark, small_dir):
    """The whole split is JVM expressions: no Python evaluation in the plan."""
    app_log = spark.read.parquet(f"{small_dir}/app_log.parquet")
    plan = L.app_log_split(app_log)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
