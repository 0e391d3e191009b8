"""Metric events checked against a plain-Python reading of every line."""

from __future__ import annotations

import json
import re

from tidewater.operators import metrics as M


def _int(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and re.fullmatch(r"-?[0-9]+", x):
        return int(x)
    return None


def _text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return json.dumps(x, separators=(",", ":"))
    return str(x)


def brute_force_events(value):
    """The events of one line, written directly from the rules."""
    if re.fullmatch(r"\s*", value):
        return []
    try:
        obj = json.loads(value)
    except ValueError:
        return [("dirty_data", "json_parse_error", 0)]
    if not isinstance(obj, dict):
        return [("dirty_data", "json_parse_error", 0)]
    out = []

    def add(name, key, val=0):
        if key is not None and val is not None:
            out.append((name, _text(key), val))

    def section(name):
        return obj.get(name)

    c = section("common")
    if c is not None:
        if not isinstance(c, dict):
            return out + [("dirty_data", "json_parse_error", 0)]
        for name, f in (("channel_count", "ch"), ("brand_count", "ba"), ("area_count", "ar"), ("new_user_count", "is_new")):
            add(name, c.get(f))
    p = section("page")
    if p is not None:
        if not isinstance(p, dict) or (p.get("during_time") is not None and _int(p.get("during_time")) is None):
            return out + [("dirty_data", "json_parse_error", 0)]
        add("page_pv", p.get("page_id"))
        add("page_duration", p.get("page_id"), _int(p.get("during_time")))
    for sec, name, f in (("actions", "action_count", "action_id"), ("displays", "display_count", "display_type")):
        arr = section(sec)
        if arr is not None:
            if not isinstance(arr, list) or not all(isinstance(a, dict) for a in arr):
                return out + [("dirty_data", "json_parse_error", 0)]
            for a in arr:
                add(name, a.get(f))
    s = section("start")
    if s is not None:
        if not isinstance(s, dict) or (s.get("loading_time") is not None and _int(s.get("loading_time")) is None):
            return out + [("dirty_data", "json_parse_error", 0)]
        add("start_count", s.get("entry"))
        add("start_loading_time", s.get("entry"), _int(s.get("loading_time")))
    e = section("err")
    if e is not None:
        if not isinstance(e, dict) or (e.get("error_code") is not None and _int(e.get("error_code")) is None):
            return out + [("dirty_data", "json_parse_error", 0)]
        code = e.get("error_code")
        add("error_count", _text(code) if code is not None else None)
    return out


def test_events_match_brute_force(spark, odd_dir):
    app_log = spark.read.parquet(f"{odd_dir}/app_log.parquet")
    lines = {r.seq: r.value for r in app_log.select("seq", "value").collect()}
    want = sorted((seq, i, *ev) for seq, v in lines.items() for i, ev in enumerate(brute_force_events(v)))
    got = sorted(tuple(r) for r in M.metric_events(app_log).select(*M.EVENT_COLUMNS).collect())
    assert [(g[0], g[1], g[2], g[3], g[4]) for g in got] == want


def test_hand_cases(spark):
    import datetime as dt

    # Blank, broken and unreadable lines made up for the test.
    vals = ["", "{}", "{bad", "null",
            '{"common":{"ch":"a","ba":"b","ar":"c","is_new":"1"},"page":{"page_id":"home","during_time":"x"}}']
    df = spark.createDataFrame([(i, dt.datetime(2026, 3, 2), v) for i, v in enumerate(vals)],
                               "seq bigint, arrival_ts timestamp, value string")
    got = sorted((r.seq, r.metric_name) for r in M.metric_events(df).collect())
    assert got == [(2, "dirty_data"), (3, "dirty_data"), (4, "area_count"), (4, "brand_count"),
                   (4, "channel_count"), (4, "dirty_data"), (4, "new_user_count")]


def test_window_example(spark):
    events = spark.createDataFrame(
        [("page_duration", "home", 100, 0), ("page_duration", "home", 300, 4999), ("page_duration", "home", 50, 5000)],
        "metric_name string, metric_key string, value bigint, event_ms bigint",
    )
    got = sorted(tuple(r) for r in M.metric_windows(events).collect())
    assert got == [
        ("page_duration", "home", 0, 5000, 2, 400, 200.0),
        ("page_duration", "home", 5000, 10000, 1, 50, 50.0),
    ]


def test_totals_equal_window_sums(spark, small_dir):
    app_log = spark.read.parquet(f"{small_dir}/app_log.parquet")
    ev = M.metric_events(app_log, with_time=True)
    totals = {(r.metric_name, r.metric_key): (r.cnt, r.value_sum) for r in M.metric_totals(ev).collect()}
    sums = {}
    for r in M.metric_windows(ev).collect():
        c, v = sums.get((r.metric_name, r.metric_key), (0, 0))
        sums[(r.metric_name, r.metric_key)] = (c + r.cnt, v + r.value_sum)
    assert totals == sums
