"""Metric windows over the raw log stream, written to a topic, a table and a file.

Two clocks are offered:

* event time (:func:`metric_windows_stream`): windows on each line's ``ts``
  close when the watermark passes their end; events arriving after that are
  dropped, and each window is emitted exactly once.
* processing time (:func:`processing_time_windows`): windows on the wall-clock
  time at which a micro-batch is processed, as a job that counts what it
  reads every few seconds does.  Results depend on when lines are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.metrics import average, results_as_json_lines, with_line_events
from tidewater.streaming.visitors import credible_time

RESULT_COLUMNS = ["metric_name", "metric_key", "cnt", "value_sum", "avg_value", "window_start", "window_end"]


def events_stream(lines: DataFrame, delay: str = "3 days") -> DataFrame:
    """Metric events of a raw line stream with ``event_time`` and a watermark.

    Copies of a line carry the same ``seq`` and time and are dropped within
    the watermark before the events are unpivoted.
    """
    ev = with_line_events(lines.select("seq", "arrival_ts", "value"))
    per_line = ev.select(
        "seq",
        "events",
        credible_time(F.col("line_ms")).alias("event_time"),
    )
    per_line = per_line.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["seq"])
    return per_line.select("event_time", F.inline("events"))


def metric_windows_stream(lines: DataFrame, size: str = "5 seconds", delay: str = "3 days") -> DataFrame:
    """Count, sum and average per metric, key and event-time window, emitted
    once per window when the watermark passes its end."""
    ev = events_stream(lines, delay)
    agg = ev.groupBy(F.window("event_time", size), "metric_name", "metric_key").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("value_sum")
    )
    return window_results(agg)


def window_results(totals: DataFrame) -> DataFrame:
    """The result columns from ``window, metric_name, metric_key, cnt, value_sum``."""
    return totals.select(
        "metric_name", "metric_key", "cnt", "value_sum",
        average(F.col("value_sum"), F.col("cnt")).alias("avg_value"),
        F.unix_millis("window.start").alias("window_start"),
        F.unix_millis("window.end").alias("window_end"),
    )


def processing_time_windows(batch: DataFrame, processed_at_ms: int, size_ms: int = 5000) -> DataFrame:
    """Totals of one micro-batch's events in the processing-time window holding
    ``processed_at_ms``."""
    ev = with_line_events(batch.select("seq", "arrival_ts", "value")).dropDuplicates(["seq"])
    start = (processed_at_ms // size_ms) * size_ms
    agg = ev.select(F.inline("events")).groupBy("metric_name", "metric_key").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("value_sum")
    )
    return agg.select(
        "metric_name", "metric_key", "cnt", "value_sum",
        average(F.col("value_sum"), F.col("cnt")).alias("avg_value"),
        F.lit(start).cast("bigint").alias("window_start"),
        F.lit(start + size_ms).cast("bigint").alias("window_end"),
    )


def write_results(results: DataFrame, batch_id: int, topic_path: str, table_path: str, json_path: str,
                  jdbc_url: str | None = None, jdbc_table: str | None = None,
                  jdbc_props: dict | None = None) -> None:
    """Fan one micro-batch of window results out to three sinks.

    * the metric topic: each result as JSON text (a folder per batch here; the
      Kafka sink takes the same ``value`` column),
    * a relational table with columns ``metric_name, metric_key, cnt,
      value_sum, avg_value, window_start, window_end`` — JDBC append when a URL
      is given, else a Parquet table,
    * JSON lines with the camel-case keys of the file output.

    Folder outputs are overwritten per batch id, so a replayed batch leaves
    them unchanged; the JDBC append is at least once.
    """
    results = results.select(*RESULT_COLUMNS).persist()
    try:
        results.select(F.to_json(F.struct("*")).alias("value")).write.mode("overwrite").text(
            f"{topic_path}/batch={batch_id}"
        )
        if jdbc_url:
            results.write.jdbc(jdbc_url, jdbc_table or "metric_results", mode="append", properties=jdbc_props or {})
        else:
            results.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        results_as_json_lines(results).write.mode("overwrite").text(f"{json_path}/batch={batch_id}")
    finally:
        results.unpersist()
