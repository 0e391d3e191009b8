"""Raw log lines as archived: unchanged, with the day they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J


def archive_rows(app_log: DataFrame) -> DataFrame:
    """One row per distinct ``seq``: ``seq, dt`` (UTC day of arrival) and the
    line exactly as read, blank and broken lines included."""
    rows = app_log.select("seq", J.utc_date(F.unix_millis("arrival_ts")).alias("dt"), "value")
    return rows.dropDuplicates(["seq"])
