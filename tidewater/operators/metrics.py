"""Metric events from raw log lines, and their totals per key and time window.

Every raw line (valid or not) is unpivoted into ``(metric_name, metric_key,
value)`` events, then counted and summed per metric, key and window.  The
unpivot is one expression per line: an array of candidate events is built
from the line's sections and ``inline`` turns it into rows, so the whole job is
a single scan, one exchange for de-duplication and one for the aggregate
(partially aggregated before the shuffle).

Sections are read in a fixed order — ``common``, ``page``, ``actions``,
``displays``, ``start``, ``err``.  A section holding an unreadable field stops
the line: it and every later section emit nothing and a ``dirty_data`` event
is added instead.  A line that is not a JSON object yields only
``dirty_data``; a blank line yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J

# Metric names, in the order a line emits them.
METRIC_NAMES = [
    "channel_count",
    "brand_count",
    "area_count",
    "new_user_count",
    "page_pv",
    "page_duration",
    "action_count",
    "display_count",
    "start_count",
    "start_loading_time",
    "error_count",
    "dirty_data",
]
# Key of the event added for a line that is broken or holds unreadable fields.
DIRTY_KEY = "json_parse_error"

EVENT_COLUMNS = ["seq", "ord", "metric_name", "metric_key", "value"]


def _event(name: str, key: Column, value: Column | None = None) -> Column:
    return F.struct(
        F.lit(name).alias("metric_name"),
        key.cast("string").alias("metric_key"),
        (value if value is not None else F.lit(0)).cast("bigint").alias("value"),
    )


METRIC_FIELDS = {
    "_common": "$.common",
    "_page": "$.page",
    "_actions": "$.actions",
    "_displays": "$.displays",
    "_start": "$.start",
    "_err": "$.err",
    "_during": "$.page.during_time",
    "_loading": "$.start.loading_time",
    "_code": "$.err.error_code",
    "_ts": "$.ts",
}


def with_line_events(lines: DataFrame) -> DataFrame:
    """Add ``events``, the array of events of each raw line in emission order,
    and ``line_ms``, the line's ``ts`` in epoch ms when readable.

    The line is parsed once; each section and its JSON type are projected once
    and the events are built from those columns.
    """
    c = F.col
    parsed = J.with_parsed(lines, "value", fixed=False)
    f = J.with_fields(parsed, "_v", METRIC_FIELDS, untyped=("_actions", "_displays"))
    f = f.select(
        "*",
        # Typed casts that succeed exactly when the value is an array of objects.
        F.try_variant_get(c("_actions"), "$", "array<struct<action_id:variant>>").alias("_action_items"),
        F.try_variant_get(c("_displays"), "$", "array<struct<display_type:variant>>").alias("_display_items"),
        J.k_integer(c("_during"), c("_during__k")).alias("_during_i"),
        J.k_integer(c("_loading"), c("_loading__k")).alias("_loading_i"),
        J.k_integer(c("_code"), c("_code__k")).alias("_code_i"),
    )

    def readable(k: str, value: str) -> Column:
        """Absent, JSON null, or readable as an integer."""
        return J.k_absent(c(f"{k}__k")) | c(value).isNotNull()

    absent = {n: J.k_absent(c(f"{n}__k")) for n in ("_common", "_page", "_start", "_err")}
    absent.update({n: J.is_absent(c(n)) for n in ("_actions", "_displays")})
    ok_common = absent["_common"] | J.k_object(c("_common__k"))
    ok_page = absent["_page"] | (J.k_object(c("_page__k")) & readable("_during", "_during_i"))
    ok_actions = absent["_actions"] | c("_action_items").isNotNull()
    ok_displays = absent["_displays"] | c("_display_items").isNotNull()
    ok_start = absent["_start"] | (J.k_object(c("_start__k")) & readable("_loading", "_loading_i"))
    ok_err = absent["_err"] | (J.k_object(c("_err__k")) & readable("_code", "_code_i"))

    # Each section emits only when it and every earlier section are readable.
    g_common = ok_common
    g_page = g_common & ok_page
    g_actions = g_page & ok_actions
    g_displays = g_actions & ok_displays
    g_start = g_displays & ok_start
    g_err = g_start & ok_err

    def when_ok(gate: Column, name: str, events: Column) -> Column:
        return F.when(gate & ~absent[name], events).otherwise(F.array())

    text = J.text
    common_events = F.array(
        _event("channel_count", text(J.field(c("_common"), "$.ch"))),
        _event("brand_count", text(J.field(c("_common"), "$.ba"))),
        _event("area_count", text(J.field(c("_common"), "$.ar"))),
        _event("new_user_count", text(J.field(c("_common"), "$.is_new"))),
    )
    page_id = text(J.field(c("_page"), "$.page_id"))
    page_events = F.array(
        _event("page_pv", page_id),
        _event("page_duration", page_id, c("_during_i")),
    )
    action_events = F.transform(c("_action_items"), lambda a: _event("action_count", text(a["action_id"])))
    display_events = F.transform(c("_display_items"), lambda d: _event("display_count", text(d["display_type"])))
    entry = text(J.field(c("_start"), "$.entry"))
    start_events = F.array(
        _event("start_count", entry),
        _event("start_loading_time", entry, c("_loading_i")),
    )
    err_events = F.array(_event("error_count", F.when(c("_code_i").isNotNull(), text(c("_code")))))
    dirty = F.array(_event("dirty_data", F.lit(DIRTY_KEY)))

    object_events = F.concat(
        when_ok(g_common, "_common", common_events),
        when_ok(g_page, "_page", page_events),
        when_ok(g_actions, "_actions", action_events),
        when_ok(g_displays, "_displays", display_events),
        when_ok(g_start, "_start", start_events),
        when_ok(g_err, "_err", err_events),
        F.when(~g_err, dirty).otherwise(F.array()),
    )
    is_object = c("_v").isNotNull() & J.looks_like_object(c("value"))
    events = (
        F.when(c("value").rlike(r"^\s*$"), F.array())
        .when(~is_object, dirty)
        .otherwise(object_events)
    )
    kept = F.filter(events, lambda e: e["metric_key"].isNotNull() & e["value"].isNotNull())
    helper = [x for x in f.columns if x.startswith("_")]
    return f.select(
        "*", kept.alias("events"), J.k_epoch_ms(c("_ts"), c("_ts__k")).alias("line_ms")
    ).drop(*helper)


def metric_events(app_log: DataFrame, with_time: bool = False) -> DataFrame:
    """One row per event of every distinct line: ``seq, ord, metric_name,
    metric_key, value`` (``ord`` numbers a line's events from 0), plus
    ``event_ms`` with ``with_time``: the line's ``ts``, or its arrival time
    when ``ts`` is unreadable."""
    lines = app_log.select("seq", "arrival_ts", "value")
    ev = with_line_events(lines)
    cols = [F.col("seq"), F.col("events")]
    if with_time:
        cols.append(F.coalesce(F.col("line_ms"), F.unix_millis("arrival_ts")).alias("event_ms"))
    per_line = ev.select(*cols).dropDuplicates(["seq"])
    keep = ["seq"] + (["event_ms"] if with_time else [])
    exploded = per_line.select(*keep, F.posexplode("events").alias("ord", "e"))
    return exploded.select(
        "seq",
        F.col("ord").cast("int").alias("ord"),
        "e.metric_name",
        "e.metric_key",
        "e.value",
        *(["event_ms"] if with_time else []),
    )


def _totals(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("value").alias("value_sum"),
    )


def average(sum_col: Column, count_col: Column) -> Column:
    """``sum / count`` as a double, 0.0 when the count is 0."""
    return F.coalesce(F.try_divide(sum_col.cast("double"), count_col.cast("double")), F.lit(0.0))


def metric_totals(events: DataFrame) -> DataFrame:
    """Count, sum and average of events per metric and key, over all time."""
    t = _totals(events.groupBy("metric_name", "metric_key"))
    return t.select(
        "metric_name", "metric_key", "cnt", "value_sum",
        average(F.col("value_sum"), F.col("cnt")).alias("avg_value"),
    )


def metric_windows(events: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Count, sum and average per metric, key and epoch-aligned window of
    ``size_ms`` on ``event_ms``; windows are half-open and empty ones absent."""
    w = J.window_start_ms(F.col("event_ms"), size_ms)
    t = _totals(events.withColumn("window_start", w).groupBy("metric_name", "metric_key", "window_start"))
    return t.select(
        "metric_name",
        "metric_key",
        "window_start",
        (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
        "cnt",
        "value_sum",
        average(F.col("value_sum"), F.col("cnt")).alias("avg_value"),
    )


def page_views_hourly(events: DataFrame, size_ms: int = 3_600_000) -> DataFrame:
    """Views and average stay of each page per window (an hour by default).

    ``avg_dur_ms`` divides the summed stay by the number of stay events and is
    null when the page had none in that window.
    """
    pages = events.filter(F.col("metric_name").isin("page_pv", "page_duration"))
    w = J.window_start_ms(F.col("event_ms"), size_ms)
    is_pv = F.col("metric_name") == F.lit("page_pv")
    is_dur = F.col("metric_name") == F.lit("page_duration")
    agg = (
        pages.withColumn("window_start", w)
        .groupBy(F.col("metric_key").alias("page_id"), "window_start")
        .agg(
            F.count_if(is_pv).alias("views"),
            F.sum(F.when(is_dur, F.col("value"))).alias("dur_sum"),
            F.count_if(is_dur).alias("dur_n"),
        )
    )
    return agg.filter(F.col("views") > 0).select(
        "page_id",
        "window_start",
        "views",
        F.coalesce(F.col("dur_sum"), F.lit(0).cast("bigint")).alias("dur_sum"),
        F.try_divide(F.col("dur_sum").cast("double"), F.col("dur_n").cast("double")).alias("avg_dur_ms"),
    )


def results_as_json_lines(results: DataFrame) -> DataFrame:
    """Window results as JSON text with the file sink's camel-case keys."""
    return results.select(
        F.to_json(
            F.struct(
                F.col("metric_name").alias("metricName"),
                F.col("metric_key").alias("metricKey"),
                F.col("cnt").alias("count"),
                F.col("value_sum").alias("valueSum"),
                F.col("avg_value").alias("avgValue"),
                F.col("window_start").alias("windowStart"),
                F.col("window_end").alias("windowEnd"),
            )
        ).alias("value")
    )
