"""Streams equal their batch forms, also when input arrives in parts with a restart."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tidewater.operators import logs as L
from tidewater.operators import orders as O
from tidewater.operators import summaries as S
from tidewater.operators import visitors as V
from tidewater.operators.metrics import with_line_events
from tidewater.plans import streams
from tidewater.streaming import orders as SO
from tidewater.streaming import visitors as SV
from tidewater.streaming.metrics import metric_windows_stream
from tidewater.streaming.runner import finish, run_to_parquet
from tidewater.sources.tables import APP_LOG_SCHEMA, DB_CHANGES_SCHEMA, read_stream_path, read_stream_table


def _parts(spark, src, dest, name, n=2):
    """Copy a table into ``dest`` as ``n`` files split by seq, oldest first."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    cuts = df.approxQuantile("seq", [i / n for i in range(1, n)], 0.0) if n > 1 else []
    bounds = [None, *cuts, None]
    paths = []
    for i in range(n):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.col("seq") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("seq") <= bounds[i + 1])
        tmp = f"{dest}/staging-{i}"
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        paths.append(tmp)
    return paths


def _arrive(staging, inbox, i):
    """Move one staged file into the stream's input folder."""
    os.makedirs(inbox, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.link(os.path.join(staging, f), os.path.join(inbox, f"part-{i}.parquet"))


def test_unique_visitors_stream_across_restart(spark, small_dir, scratch_dir):
    inbox = f"{scratch_dir}/app_log"
    staged = _parts(spark, small_dir, scratch_dir, "app_log")
    out, ck = f"{scratch_dir}/uv", f"{scratch_dir}/uv-ck"
    for i, st in enumerate(staged):
        _arrive(st, inbox, i)
        stream = SV.unique_visitors_stream(read_stream_path(spark, inbox, APP_LOG_SCHEMA))
        finish(run_to_parquet(stream, out, ck))
    got = spark.read.parquet(out)
    assert got.count() == got.select("mid", "dt").distinct().count()
    batch = V.uv_candidates(L.page_rows(spark.read.parquet(f"{small_dir}/app_log.parquet")))
    want = {(r.mid, r.dt) for r in batch.select("mid", "dt").distinct().collect()}
    assert {(r.mid, r.dt) for r in got.collect()} == want


def test_order_wide_stream_equals_batch(spark, small_dir, scratch_dir):
    inbox = f"{scratch_dir}/db"
    staged = _parts(spark, small_dir, scratch_dir, "db_changes", n=1)
    _arrive(staged[0], inbox, 0)
    stream = SO.order_wide_stream(read_stream_path(spark, inbox, DB_CHANGES_SCHEMA), delay="1000 days")
    finish(run_to_parquet(stream, f"{scratch_dir}/wide", f"{scratch_dir}/wide-ck"))
    got = spark.read.parquet(f"{scratch_dir}/wide").select("detail_id", "order_id")
    want = O.order_wide(spark.read.parquet(f"{small_dir}/db_changes.parquet")).select("detail_id", "order_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_metric_windows_lose_nothing_to_clocks_months_off(spark, mid_dir, scratch_dir):
    """Five parts in order, then two lines that arrive much later and close every window."""
    inbox = f"{scratch_dir}/app_log.parquet"  # a table stored as a folder
    log = spark.read.parquet(f"{mid_dir}/app_log.parquet")
    staged = _parts(spark, mid_dir, scratch_dir, "app_log", n=5)
    for days in (30, 60):
        staged.append(f"{scratch_dir}/closing-{days}")
        last = log.agg((F.max("seq") + days).alias("seq"), (F.max("arrival_ts") + F.expr(f"INTERVAL {days} DAYS")).alias("arrival_ts"))
        last.withColumn("value", F.lit("{}")).coalesce(1).write.parquet(staged[-1])
    for i, part in enumerate(staged):
        _arrive(part, inbox, i)
        lines = read_stream_table(spark, scratch_dir, "app_log", APP_LOG_SCHEMA)
        finish(run_to_parquet(metric_windows_stream(lines), f"{scratch_dir}/m", f"{scratch_dir}/m-ck"))
    seen = spark.read.parquet(f"{scratch_dir}/m").agg(F.sum("cnt")).first()[0]
    assert seen == with_line_events(log.dropDuplicates(["seq"])).select(F.inline("events")).count()


def test_finished_runs_return_open_windows_and_waiting_entries(spark, small_dir):
    """The same as over the stored table at once, though nothing later closes the last days."""
    log = spark.read.parquet(f"{small_dir}/app_log.parquet").dropDuplicates(["seq"])
    events = with_line_events(log).select(SV.credible_time(F.col("line_ms")).alias("t"), F.inline("events"))
    want = events.groupBy(F.unix_millis(F.window("t", "5 seconds")["start"]), "metric_name", "metric_key").agg(F.count("*"), F.sum("value"))
    got = streams.metric_windows_watermarked(spark, small_dir).select("window_start", "metric_name", "metric_key", "cnt", "value_sum")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect())))

    got = streams.visitor_stats_stream(spark, small_dir)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, S.visitor_stats(log).collect())))

    want = V.bounces(L.page_rows(log)).select("seq", "mid", "ts", "dt", "page_id")
    got = streams.bounces_stream(spark, small_dir).select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
