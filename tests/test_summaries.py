"""Windowed summaries and page views over small built lines, value by value.

All log lines and change records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.operators import changes as C
from tidewater.operators import metrics as M
from tidewater.operators import orders as O
from tidewater.operators import summaries as S
from tidewater.sources.archive import archive_rows

#: 2026-03-02 00:00:00 UTC, the start of a window.
DAY = 1_772_409_600_000


def lines(spark, values):
    """A topic's rows; each value is a line's object or its text."""
    rows = [(i + 1, v if isinstance(v, str) else json.dumps(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, value string").select(
        "seq", F.timestamp_millis(F.lit(DAY)).alias("arrival_ts"), "value")


def page(ms, mid="a", page_id="home", last=None, is_new="0", displays=None, **fields):
    line = {"ts": DAY + ms, "common": {"mid": mid, "is_new": is_new, "ch": "web", "vc": "1", "ar": "10"},
            "page": {"page_id": page_id, "last_page_id": last, **fields}}
    return line | ({"displays": displays} if displays is not None else {})


def insert(table, ms=0, **data):
    at = dt.datetime.fromtimestamp((DAY + ms) / 1000, dt.UTC).strftime("%Y-%m-%d %H:%M:%S")
    return {"database": "shop", "table": table, "type": "insert", "data": {"create_time": at, **data}}


def by_window(df, *columns):
    """Rows keyed by their window's start in seconds after ``DAY``."""
    start = ((F.unix_millis("stt") - DAY) / 1000).cast("int")
    return sorted(tuple(r) for r in df.select(start, *columns).collect())


def test_product_stats(spark):
    shown = [{"display_type": "query", "item_type": "sku_id", "item": "7"}, {"display_type": "query", "item_type": "sku_id", "item": "x"},
             {"display_type": "promotion", "item_type": "activity_id", "item": "7"}]
    logs = lines(spark, [
        page(0, displays=shown), page(1_000, page_id="good_detail", item_type="sku_id", item="7", displays=shown),
        page(2_000, page_id="good_detail", item_type="keyword", item="7"), page(3_000, page_id="cart", item_type="sku_id", item="7"),
        page(12_000, page_id="good_detail", item_type="sku_id", item="8", displays=[]), "broken {",
    ])
    line = insert("order_detail", 2_000, id=1, order_id=5, sku_id=7, sku_name="tea", split_total_amount="12.50")
    changes = lines(spark, [
        insert("favor_info", id=1, sku_id=7), insert("favor_info", id=1, sku_id=7), insert("favor_info", id=2, sku_id=7),
        insert("cart_info", id=1, sku_id=7, sku_name="tea, green"), insert("comment_info", 10_000, id=1, sku_id=7),
        insert("order_info", 1_000, id=5, total_amount=20), line, line,
        insert("order_detail", 3_000, id=2, order_id=5, sku_id=7, split_total_amount=7.5),
        insert("payment_info", 25_000, id=1, order_id=5), insert("payment_info", 26_000, id=2, order_id=5),
        insert("cart_info", id=2, sku_id=None), insert("cart_info", sku_id=7),
    ])
    got = by_window(S.product_stats(logs, changes), "sku_id", "sku_name", *S.PRODUCT_MEASURES, "order_amount")
    assert got == [
        # display, click, favor, cart, order, paid order, comment
        (0, 7, "tea", 2, 1, 2, 1, 1, 0, 0, Decimal("20.00")),
        (10, 7, "tea", 0, 0, 0, 0, 0, 0, 1, Decimal("0.00")),
        (10, 8, None, 0, 1, 0, 0, 0, 0, 0, Decimal("0.00")),
        (20, 7, "tea", 0, 0, 0, 0, 0, 1, 0, Decimal("0.00")),
    ]


def test_keyword_stats(spark):
    logs = lines(spark, [
        page(0, page_id="good_list", item_type="keyword", item=" Red　tea red "), page(9_999, item_type="keyword", item="RED"),
        page(10_000, item_type="keyword", item="red"), page(0, item_type="sku_id", item="red"), page(0, item_type="keyword", item=" "),
    ])
    assert by_window(S.keyword_stats(logs), "keyword", "source", "ct") == [
        (0, "red", "SEARCH", 3), (0, "tea", "SEARCH", 1), (10, "red", "SEARCH", 1)]


def test_visitor_stats(spark):
    day = 86_400_000
    logs = lines(spark, [
        page(0, is_new="1", during_time=500), page(1_000, page_id="cart", last="home", is_new="1", during_time=700),
        page(2_000, mid="b"), page(day, is_new="1"),  # device a is no longer new on its second day
    ])
    got = by_window(S.visitor_stats(logs), "is_new", "pv_ct", "uv_ct", "sv_ct", "uj_ct", "dur_sum")
    # Unique visitors are pages opened from home; an entry without a next page bounces.
    assert got == [(0, "0", 1, 0, 1, 1, 0), (0, "1", 2, 1, 1, 0, 1200), (86_400, "0", 1, 0, 1, 1, 0)]


def test_page_views_hourly(spark):
    hour = 3_600_000
    logs = lines(spark, [
        page(0, during_time=1_000), page(hour - 1, during_time="2000"), page(5, mid="b"),
        page(hour, during_time=10), page(hour, page_id="cart"), "not json",
    ])
    rows = M.page_views_hourly(M.metric_events(logs, with_time=True)).collect()
    got = sorted((r.page_id, r.views, r.avg_dur_ms) for r in rows)
    assert got == [("cart", 1, None), ("home", 1, 10), ("home", 3, 1500)]


def test_orders_get_their_province_name(spark):
    changes = lines(spark, [insert("order_info", id=1, province_id=3, order_status="paid"), insert("order_info", id=2, province_id=99)])
    rules = spark.createDataFrame([("order_info", "insert", "kafka", "orders", None, None, None)], ", ".join(f"{c} string" for c in C.RULE_COLUMNS))
    names = spark.createDataFrame([(3, "North")], "id long, name string")
    rows = O.dim_enrich(C.route(C.valid_changes(changes), rules), names).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 3, "North", "paid"), (2, 2, 99, None, None)]


def test_archive_keeps_lines_as_read(spark):
    logs = lines(spark, ["", " {broken", page(0)])
    rows = archive_rows(logs.union(logs)).orderBy("seq").collect()
    assert [(r.seq, r.dt, r.value) for r in rows[:2]] == [(1, dt.date(2026, 3, 2), ""), (2, dt.date(2026, 3, 2), " {broken")]
    assert len(rows) == 3
