"""Rule cleaning, edits and search."""

from __future__ import annotations

import pytest

from tidewater.operators import changes as C
from tidewater.operators import rules as RU

SCHEMA = ", ".join(f"{c} string" for c in C.RULE_COLUMNS)
EDIT_SCHEMA = "edit_id bigint, action string, old_source_table string, old_operate_type string, " + SCHEMA


def test_normalize(spark):
    df = spark.createDataFrame([(" t ", "insert", " hbase", "D", " id, ,a ", " ", "")], SCHEMA)
    r = RU.rules_normalize(df).collect()[0]
    assert (r.source_table, r.sink_type, r.sink_columns, r.sink_pk, r.sink_extend) == ("t", "hbase", "id,a", "id", None)
    df2 = spark.createDataFrame([("t", "insert", None, None, " , ", None, None)], SCHEMA)
    assert RU.rules_normalize(df2).collect()[0].sink_columns == ""


def test_normalize_rejects_shared_keys(spark):
    df = spark.createDataFrame([("t ", "insert", None, None, None, None, None),
                                ("t", "insert", None, None, None, None, None)], SCHEMA)
    with pytest.raises(Exception):
        RU.rules_normalize(df).collect()


def test_edits(spark):
    rules = spark.createDataFrame([
        ("a", "insert", "kafka", "ta", None, "id", None),
        ("b", "insert", "kafka", "tb", None, "id", None),
        ("c", "insert", "kafka", "tc", None, "id", None),
    ], SCHEMA)
    edits = spark.createDataFrame([
        (1, "insert", None, None, "d", "insert", "hbase", "D", " id ,x", None, None),
        (2, "update", "a", "insert", "a", "update", "kafka", "ta2", None, None, None),
        (3, "delete", "b", "insert", None, None, None, None, None, None, None),
        (4, "delete", "zz", "insert", None, None, None, None, None, None, None),
        (5, "update", "d", "insert", "d", "insert", "hbase", "D2", "id", "id", None),
    ], EDIT_SCHEMA)
    got = {(r.source_table, r.operate_type): (r.sink_table, r.sink_columns, r.sink_pk)
           for r in RU.apply_rule_edits(spark, rules, edits).collect()}
    assert got == {
        ("a", "update"): ("ta2", None, "id"),
        ("c", "insert"): ("tc", None, "id"),
        ("d", "insert"): ("D2", "id", "id"),
    }


def test_edit_creating_a_duplicate_key_fails(spark):
    rules = spark.createDataFrame([("a", "insert", None, None, None, None, None)], SCHEMA)
    edits = spark.createDataFrame([(1, "insert", None, None, "a", "insert", None, None, None, None, None)], EDIT_SCHEMA)
    with pytest.raises(ValueError):
        RU.apply_rule_edits(spark, rules, edits)


def test_search(spark):
    rules = spark.createDataFrame([
        ("order_info", "insert", None, None, None, None, None),
        ("ORDER_INFO", "update", None, None, None, None, None),
        ("cart", "insert", None, None, None, None, None),
        (None, "x", None, None, None, None, None),
    ], SCHEMA)
    assert [r.source_table for r in RU.rule_search(rules, "source_table", " Info ").collect()] == ["ORDER_INFO", "order_info"]
    assert RU.rule_search(rules, "source_table", "  ").count() == 4
    assert [r.source_table for r in RU.rule_search(rules, "source_table", "c_r%").collect()] == ["cart"]
    assert [r.source_table for r in RU.rule_search(rules, "source_table", "c%x").collect()] == []
    assert [r.source_table for r in RU.rule_search(rules, "source_table", "er_i").collect()] == ["ORDER_INFO", "order_info"]
