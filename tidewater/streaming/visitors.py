"""Visitor jobs over the raw log stream.

* :func:`unique_visitors_stream` emits each device-day once, whenever its
  first qualifying page arrives — late, out of order or with a device clock
  far off.  Its state holds one key per device-day and never expires, because
  a late page must still not emit a device-day twice; run it with the RocksDB
  state store on a cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators.logs import valid_records
from tidewater.operators.visitors import is_uv_candidate


def credible_time(ms: Column, arrival_column: str = "arrival_ts") -> Column:
    """The time that a line counts at in a stream: its own, or that of its
    arrival when its clock is missing, over an hour ahead or over two days behind.

    The largest time seen moves the watermark for all devices, so one clock
    months ahead would make everything after it late.  With a watermark delay of
    three days, nothing is late that is read in order of arrival.
    """
    own, arrival = J.timestamp(ms), F.col(arrival_column)
    credible = own.between(arrival - F.expr("INTERVAL 2 DAYS"), arrival + F.expr("INTERVAL 1 HOUR"))
    return F.when(credible, own).otherwise(arrival)


def page_stream(lines: DataFrame) -> DataFrame:
    """Valid page records (without ``start``) of a raw line stream."""
    recs = valid_records(lines, dedupe=False)
    return recs.filter(F.col("has_page") & ~F.col("has_start"))


def unique_visitors_stream(lines: DataFrame, entry: str = "after_home") -> DataFrame:
    """One row ``(mid, dt, seq)`` per device and UTC day among candidate pages."""
    cands = page_stream(lines).filter(is_uv_candidate(F.col("last_page_id"), entry))
    return cands.select("mid", "dt", "seq").dropDuplicates(["mid", "dt"])
