"""Odd JSON text: broken off, followed by more, or with numbers that must stay as written."""

from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators import logs as L
from tidewater.operators import summaries as S


def test_text_after_a_value_is_not_json(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "", None, "[1]", "nul"]
    rows = J.with_parsed(spark.createDataFrame([(t,) for t in texts], "value string"), "value").select("value", F.col("_v").isNotNull()).collect()
    assert {r[0] for r in rows if r[1]} == {'{"a":1}', ' {"a":1}\n', "[1]"}


def test_numbers_stay_as_written(spark):
    text = r'{"a": 12345678901234567.89,"b":12.50 , "c":"x\" ,\"d\":7.10","e":-1E5,"f":{"g":0.0},"h":null,"i":"' + "é\\n" * 3000 + '"}'
    texts = J.texts_as_written(F.col("t"), "map<string,string>")
    m = spark.createDataFrame([(text,)], "t string").select(F.transform_values(texts, lambda _, v: J.as_written(v)).alias("m")).first().m
    assert (m["a"], m["b"], m["c"], m["e"], m["h"]) == ("12345678901234567.89", "12.50", 'x" ,"d":7.10', "-1E5", None)
    assert m["f"] == '{"g":0.0}'


def test_numbers_inside_values_stay_numbers(spark):
    text = r'{"a":{"a":1.50,"b":"2.0"},"b":[{"w":2.0},3.10,"4"],"c":true,"d":"1.50","e":[],"f":"\u0001"}'
    texts = J.texts_as_written(F.col("t"), "map<string,string>")
    m = spark.createDataFrame([(text,)], "t string").select(F.transform_values(texts, lambda _, v: J.as_written(v)).alias("m")).first().m
    assert (m["a"], m["b"], m["c"], m["d"]) == ('{"a":1.50,"b":"2.0"}', '[{"w":2.0},3.10,"4"]', "true", "1.50")


def test_the_last_of_repeated_keys_counts(spark):
    rows = J.with_parsed(spark.createDataFrame([('{"a":1,"a":2}',)], "value string"), "value")
    assert rows.select(J.text(J.field(F.col("_v"), "$.a"))).first()[0] == "2"


def test_nanosecond_times_end_no_job(spark):
    line = '{"ts":1772409600000000000,"common":{"mid":"m","is_new":"1"},"page":{"page_id":"home"}}'
    logs = spark.createDataFrame([(1, line)], "seq long, value string").withColumn("arrival_ts", F.current_timestamp())
    row = L.log_records(logs).first()
    assert row.reason is None and row.dt is None
    assert S.visitor_stats(logs).collect()[0].stt is None
