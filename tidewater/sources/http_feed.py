"""Polled HTTP bodies unwrapped into single log records keyed by device.

A log endpoint returns 1-10 records per poll, either as a top-level JSON
array, as an object wrapping them in ``data``, ``list`` or ``logs`` (the
first of those holding an array wins), or as one bare record.  Each record
becomes one row keyed by its device id, ready for the raw log topic; polls
that cannot be unwrapped are reported with a reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J

# Keys that may wrap a record list, in the order they are tried.
WRAPPER_KEYS = ["data", "list", "logs"]


class Unwrapped(NamedTuple):
    records: DataFrame  # poll_id, idx, key, value
    rejects: DataFrame  # poll_id, reason, body


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def unwrap_polls(polls: DataFrame) -> Unwrapped:
    """Split polls into records and rejected polls."""
    body, v = F.col("body"), F.col("_v")
    is_arr = v.isNotNull() & F.coalesce(body.rlike(r"^[ \t\r\n]*\["), F.lit(False))
    is_obj = v.isNotNull() & J.looks_like_object(body)
    wrapped = F.coalesce(*[F.when(J.is_array(J.field(v, f"$.{k}")), _as_array(J.field(v, f"$.{k}"))) for k in WRAPPER_KEYS])
    items = (
        F.when(is_arr, _as_array(v))
        .when(is_obj, F.coalesce(wrapped, F.array(v)))
    )
    ok_status = F.col("status").between(200, 299)
    blank = F.coalesce(body.rlike(r"^\s*$"), F.lit(True))
    all_objects = F.forall(items, lambda x: J.is_object(x))
    reason = (
        F.when(~ok_status, F.lit("bad_status"))
        .when(blank, F.lit("empty_body"))
        .when(v.isNull(), F.lit("not_json"))
        .when(items.isNull(), F.lit("scalar"))
        .when(~all_objects, F.lit("non_object_record"))
    )
    checked = J.with_parsed(polls, "body").select("poll_id", "body", reason.alias("reason"), items.alias("items"))
    records = checked.filter(F.col("reason").isNull()).select(
        "poll_id", F.posexplode("items").alias("idx", "rec")
    )
    mid = J.field(F.col("rec"), "$.common.mid")
    key = F.when(J.is_object(J.field(F.col("rec"), "$.common")) & J.is_string(mid), J.string(mid))
    records = records.select(
        "poll_id", F.col("idx").cast("int").alias("idx"), key.alias("key"), F.to_json("rec").alias("value")
    )
    rejects = checked.filter(F.col("reason").isNotNull()).select("poll_id", "reason", "body")
    return Unwrapped(records, rejects)
