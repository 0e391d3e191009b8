"""Tables that streams keep up to date equal the batch jobs, wherever the input is cut."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from tidewater.operators import changes as C
from tidewater.operators import logs as L
from tidewater.operators import orders as O
from tidewater.operators import summaries as S
from tidewater.operators import visitors as V
from tidewater.operators.changes import valid_changes
from tidewater.streaming.changes import ChangeRouting
from tidewater.streaming.enriched import EnrichedFacts


def rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def parts(table, n):
    """``table`` in ``n`` parts by ``seq``, each after the first with some lines of the one before again."""
    cuts = [None, *(table.approxQuantile("seq", [i / n for i in range(1, n)], 0.0) if n > 1 else []), None]
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = table if high is None else table.filter(F.col("seq") <= high)
        yield part if low is None else part.filter((F.col("seq") > low) | ((F.col("seq") % 50 == 0) & (F.col("seq") > low - 2000)))


def test_facts_wait_for_their_province(spark, scratch_dir):
    start = dt.datetime(2026, 3, 2)

    def line(seq, minutes, province):
        data = {"id": 10 * seq, "province_id": province, "order_status": "1001"}
        return seq, start + dt.timedelta(minutes=minutes), json.dumps({"table": "order_info", "type": "insert", "data": data})

    rules = spark.createDataFrame([("order_info", "insert", "kafka", "F", None, None, None)], ", ".join(f"{c} string" for c in C.RULE_COLUMNS))
    known = []
    provinces = lambda: spark.createDataFrame([(i, f"p{i}") for i in known], "id long, name string")
    new = lambda: EnrichedFacts(spark, scratch_dir, lambda: rules, provinces)
    steps = [([1], [line(1, 0, 1), line(2, 0, 2), line(3, 0, 3), line(4, 0, None)], {1: "p1", 4: None}),
             ([1, 2], [line(5, 30, 3), line(1, 0, 1)], {1: "p1", 4: None, 2: "p2"}),
             ([1, 2], [line(6, 70, 1)], {1: "p1", 4: None, 2: "p2", 6: "p1", 3: None}),
             ([1, 2, 3], [line(7, 80, 1)], {1: "p1", 4: None, 2: "p2", 6: "p1", 3: None, 5: "p3", 7: "p1"})]
    for batch, (there, lines, left) in enumerate(steps):
        known[:] = there
        for facts in (new(), new()):  # repeated after a restart
            facts.update(batch, spark.createDataFrame(lines, "seq long, arrival_ts timestamp, value string"))
        got = facts.left.read().collect()
        assert len(got) == len(left) and {r.seq: r.province_name for r in got} == left
    assert facts.current().count() == 7


def test_dimension_tables_equal_the_batch_job(spark, small_dir, scratch_dir):
    changes, rules = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("db_changes", "route_rules"))
    routing = ChangeRouting(spark, scratch_dir, lambda: rules)
    cut = list(parts(changes, 3))
    for batch, i in enumerate([1, 0, 2]):
        routing.update(batch, cut[i])
    assert rows(routing.cells().drop("seq")) == rows(C.dimension_upsert(changes, rules))
    facts = spark.read.option("basePath", f"{scratch_dir}/facts").parquet(f"{scratch_dir}/facts/batch=*")
    assert set(facts.columns) == {"value", "topic", "batch"}  # a fact's data alone
    keys = routing.cells().select("sink_table", "pk").distinct().join(C.dimension_specs_ok(rules), "sink_table")
    assert sum(t.count() for t in routing.tables().values()) == keys.count()


def test_a_repeated_batch_goes_by_the_rules_it_first_saw(spark, scratch_dir):
    def line(seq):
        return spark.createDataFrame([(seq, dt.datetime(2026, 3, 2), json.dumps({"table": "t", "type": "insert", "data": {"id": seq}}))],
                                     "seq long, arrival_ts timestamp, value string")

    topic = ["A"]
    table = lambda: spark.createDataFrame([("t", "insert", None, topic[0], None, None, None)], ", ".join(f"{c} string" for c in C.RULE_COLUMNS))
    new = lambda: ChangeRouting(spark, scratch_dir, table)
    went = lambda batch: [r.topic for r in spark.read.parquet(f"{scratch_dir}/facts/batch={batch}").collect()]
    new().update(0, line(1))
    topic[0] = "B"
    restarted = new()
    restarted.update(0, line(1))
    assert went(0) == ["A"]
    restarted.update(1, line(2))
    assert went(1) == ["B"]


def board_of(log, changes):
    """The board from the batch jobs over everything."""
    pages = L.page_rows(log).persist()
    traffic = pages.groupBy("dt").agg(F.count("*").alias("pv"), F.count_if(L.is_visit_entry(F.col("last_page_id"))).alias("visits"))
    visitors = V.uv_candidates(pages).groupBy("dt").agg(F.count_distinct("mid").alias("uv"))
    bounces = V.bounces(pages).groupBy("dt").agg(F.count("*").alias("bounces"))
    funnel = V.conversion_funnel(pages).groupBy("dt").agg(
        F.max(F.when(F.col("step_no") == 1, F.col("devices"))).alias("viewed"), F.max(F.when(F.col("step_no") == 4, F.col("devices"))).alias("paid"))
    days = {}
    for table in (traffic, visitors, bounces, funnel, O.gmv(O.order_latest(changes))):
        for r in table.collect():
            days.setdefault(r.dt, {}).update(r.asDict())
    share = lambda d, a, b: (d.get(a) or 0) / d[b] if d.get(b) else 0.0
    return sorted(str((day, d.get("pv", 0), d.get("uv", 0), d.get("visits", 0), d.get("bounces", 0), share(d, "bounces", "visits"),
                       d.get("orders", 0), d.get("gmv", 0) or 0, share(d, "paid", "viewed"))).replace("Decimal('0.00')", "0") for day, d in days.items())
