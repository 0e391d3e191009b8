"""Change validation, routing, column keeping and dimension upserts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators import changes as C

RULE_SCHEMA = ", ".join(f"{c} string" for c in C.RULE_COLUMNS)


def changes(spark, values):
    rows = [(i + 1, dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, value string")


def rules(spark, rows):
    return spark.createDataFrame(rows, RULE_SCHEMA)


def env(table, op, data):
    return json.dumps({"database": "shop", "table": table, "type": op, "data": data})


def test_reject_reasons(spark):
    # Broken change records below are made up for the test.
    df = changes(spark, ["", "null", "[1]", '{"table":"a","type":"insert"}', '{"table":"a","type":"insert","data":[1]}',
                         '{"table":"a","data":{}}', '{"table":null,"type":"x","data":{}}', '{"table":"a","type":"x","data":{}}'])
    got = {r.seq: r.reason for r in C.change_rejects(df).collect()}
    assert got == {1: "not_object", 2: "not_object", 3: "not_object", 4: "no_data", 5: "no_data",
                   6: "no_table_or_type", 7: "no_table_or_type"}


def test_keep_columns_and_kinds(spark):
    data = {"id": 1, "a": "x", "b": None}
    df = changes(spark, [env("t1", "insert", data), env("t2", "insert", data), env("t3", "insert", data),
                         env("t4", "insert", data), env("t5", "insert", data)])
    r = rules(spark, [
        ("t1", "insert", "hbase", "D1", " id, a", "id", None),
        ("t2", "insert", "HBASE", "F2", None, None, None),
        ("t3", "insert", "kafka", "F3", "", None, None),
        ("t4", "insert", None, "F4", " , ", None, None),
        ("t5", "delete", "kafka", "F5", None, None, None),
    ])
    out = {row.seq: (row.kind, json.loads(row.data)) for row in C.change_routing(df, r).collect()}
    assert out == {
        1: ("dimension", {"id": 1, "a": "x"}),
        2: ("fact", {"id": 1, "a": "x", "b": None}),
        3: ("fact", {"id": 1, "a": "x", "b": None}),
        4: ("fact", {}),
    }
    assert [row.seq for row in C.unrouted_changes(df, r).collect()] == [5]


def test_upsert_latest_present_value(spark):
    r = rules(spark, [("t", "insert", "hbase", "D", None, "id", None), ("t", "update", "hbase", "D", None, "id", None)])
    df = changes(spark, [
        env("t", "insert", {"id": 1, "a": "x", "b": "y"}),
        env("t", "update", {"id": 1, "a": "z"}),
        env("t", "update", {"id": 1, "b": None}),
        env("t", "update", {"a": "no key"}),
        '{"table":"t","type":"update","data":{"id":2,"p":0.0,"q":true,"r":7506.5}}',
    ])
    got = {(x.pk, x.column_name): x.value for x in C.dimension_upsert(df, r).collect()}
    assert got == {("1", "id"): "1", ("1", "a"): "z", ("1", "b"): None,
                   ("2", "id"): "2", ("2", "p"): "0.0", ("2", "q"): "true", ("2", "r"): "7506.5"}
    assert [x.seq for x in C.dimension_rejects(df, r).collect()] == [4]


def test_upsert_is_order_free_and_idempotent(spark, odd_dir):
    db = spark.read.parquet(f"{odd_dir}/db_changes.parquet")
    rr = spark.read.parquet(f"{odd_dir}/route_rules.parquet")
    cells = C.dimension_cells(db, rr)
    whole = C.upsert_cells(None, cells)
    cut = cells.approxQuantile("seq", [0.5], 0.0)[0]
    first = C.upsert_cells(None, cells.filter(F.col("seq") <= cut))
    split = C.upsert_cells(first, cells.filter(F.col("seq") > cut))
    twice = C.upsert_cells(whole, cells)
    key = ["sink_table", "pk", "column_name", "value"]
    want = sorted(tuple(x) for x in whole.select(*key).collect())
    assert sorted(tuple(x) for x in split.select(*key).collect()) == want
    assert sorted(tuple(x) for x in twice.select(*key).collect()) == want


def test_routed_plus_unrouted_is_valid(spark, odd_dir):
    db = spark.read.parquet(f"{odd_dir}/db_changes.parquet")
    rr = spark.read.parquet(f"{odd_dir}/route_rules.parquet")
    valid = C.valid_changes(db).count()
    assert C.change_routing(db, rr).count() + C.unrouted_changes(db, rr).count() == valid
    assert valid + C.change_rejects(db).count() == db.count()


def test_rule_join_is_broadcast(spark, small_dir):
    db = spark.read.parquet(f"{small_dir}/db_changes.parquet")
    rr = spark.read.parquet(f"{small_dir}/route_rules.parquet")
    plan = C.change_routing(db, rr)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_specs(spark):
    r = rules(spark, [
        ("b", "insert", "hbase", "DIM_A", "id, name ,", " ", "SALT_BUCKETS = 3"),
        ("a", "update", "hbase", "DIM_A", "id,other", "id", None),
        ("c", "insert", "hbase", "DIM B", "id", "id", None),
        ("d", "insert", "hbase", "DIM_C", "name", "id", None),
        ("e", "insert", "kafka", "topic", "id", "id", None),
    ])
    specs = {x.sink_table: (x.pk, list(x.columns), x.error) for x in C.dimension_table_specs(r).collect()}
    assert specs == {
        "DIM_A": ("id", ["id", "other"], None),
        "DIM B": ("id", ["id"], "bad_table_name"),
        "DIM_C": ("id", ["name"], "pk_not_in_columns"),
    }


@pytest.mark.parametrize("lst, keys", [(" id, a", {"id", "a"}), (None, {"id", "a", "b"}), ("", {"id", "a", "b"}), (" , ", set())])
def test_keep_columns_lists(spark, lst, keys):
    df = spark.createDataFrame([(lst,)], "l string").select(
        C.keep_columns(F.create_map(*[F.lit(x) for k in ("id", "a", "b") for x in (k, k)]), F.col("l")).alias("m")
    )
    assert set(df.collect()[0].m.keys()) == keys
