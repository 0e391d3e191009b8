"""The written warehouse holds what the single jobs return, however often it is built."""

from __future__ import annotations

from unittest import mock

from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.plans import queries as q
from tidewater.plans.warehouse import build_warehouse, built_tables


def test_tables_hold_the_rows_of_their_jobs(spark, odd_dir, scratch_dir):
    first = {(r.layer, r.table_name): r.row_count for r in build_warehouse(spark, odd_dir, scratch_dir).collect()}
    build_warehouse(spark, odd_dir, scratch_dir)
    tables = {(r.layer, r.table_name): r for r in built_tables(spark, scratch_dir).collect()}
    assert {k: r.row_count for k, r in tables.items()} == first

    want = {(layer, name): getattr(q, job)(spark, odd_dir).count() for layer, name, job in [
        ("ods", "log_archive", "log_archive"), ("ods", "http_feed_ingest", "http_feed_ingest"),
        *[("dwm", n, n) for n in ("daily_unique_visitors", "bounces", "order_latest", "order_wide", "payment_wide")],
        *[("dws", n, f"build_{n}") for n in ("visitor_stats", "product_stats", "province_stats", "keyword_stats")],
        *[("rejects", n, n) for n in ("log_rejects", "change_rejects", "unrouted_changes", "http_feed_rejects")],
    ]}
    kinds = {r.kind: r.n for r in q.app_log_split(spark, odd_dir).groupBy("kind").agg(F.count("*").alias("n")).collect()}
    want |= {("dwd", k): kinds.get(k, 0) for k in ("error", "start", "display", "page")}
    facts = q.change_routing(spark, odd_dir).filter("kind = 'fact' and trim(sink_table) <> ''")
    want |= {("fact", r.sink_table): r.n for r in facts.groupBy("sink_table").agg(F.count("*").alias("n")).collect()}
    keys = {r.sink_table: r.n for r in q.dimension_upsert(spark, odd_dir).groupBy("sink_table").agg(F.count_distinct("pk").alias("n")).collect()}
    want |= {("dim", r.sink_table): keys.get(r.sink_table, 0) for r in q.dimension_table_specs(spark, odd_dir).collect()}
    assert first == want

    pages = spark.read.parquet(tables["dwd", "page"].path)
    assert pages.filter("get_json_object(value, '$.common.mid') = mid and get_json_object(value, '$.displays') is null").count() == pages.count()
    assert all(t == "string" for n, r in tables.items() if n[0] == "dim" for _, t in spark.read.parquet(r.path).dtypes)


def test_lines_are_parsed_once(spark, odd_dir, scratch_dir):
    with mock.patch.object(J, "with_parsed", wraps=J.with_parsed) as parsed:
        build_warehouse(spark, odd_dir, scratch_dir)
    assert sorted(call.args[1] for call in parsed.call_args_list) == ["_text", "body", "value"]  # log lines, polls, changes
