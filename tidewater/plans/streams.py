"""Streaming jobs run over the stored tables read as streams.

Each function starts its query with an available-now trigger, so it drains
what is in ``folder`` and stops, then returns what the sink holds.  The
checkpoint and outputs live under the session's checkpoint folder, keyed by
job and source: running the job again resumes from its checkpoint and emits
nothing twice.  Metric windows wait for a watermark; those still open are
returned as well, with their totals so far.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.queries import _t
from tidewater.streaming import metrics as SM
from tidewater.streaming import orders as SO
from tidewater.streaming import visitors as SV
from tidewater.streaming.changes import ChangeRouting
from tidewater.streaming.enriched import EnrichedFacts
from tidewater.streaming.live import Board, Bounces, PaidOrders, Sales, VisitorSummary
from tidewater.streaming.logs import LogArchive, LogSplit
from tidewater.streaming.products import ProductSummary
from tidewater.streaming.runner import app_log_stream, db_changes_stream, finish, run_to_parquet, still_open, stream_home


def _run(spark: SparkSession, job: str, folder: str, result: DataFrame, mode: str = "append") -> DataFrame:
    home = stream_home(spark, job, folder)
    finish(run_to_parquet(result, f"{home}/out", f"{home}/checkpoint", mode=mode))
    return spark.read.parquet(f"{home}/out")


def _open(spark: SparkSession, job: str, folder: str, values: str) -> DataFrame:
    return still_open(spark, f"{stream_home(spark, job, folder)}/checkpoint", values)


def daily_unique_visitors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each device-day once, from the log stream."""
    out = _run(spark, "daily_unique_visitors", folder, SV.unique_visitors_stream(app_log_stream(spark, folder)))
    return out.select("mid", "dt", "seq")


def _each_batch(lines: DataFrame, checkpoint: str, handle: Callable[[int, DataFrame], None]) -> None:
    """Hands every micro-batch of ``lines`` with its number to ``handle`` until the input is drained."""
    finish(lines.writeStream.option("checkpointLocation", checkpoint)
           .foreachBatch(lambda batch, number: handle(number, batch)).trigger(availableNow=True).start())


def visitor_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The visitor summary with all its measures, up to date after every batch."""
    home = stream_home(spark, "visitor_stats", folder)
    summary = VisitorSummary(spark, f"{home}/summary")
    _each_batch(app_log_stream(spark, folder), f"{home}/checkpoint", summary.update)
    return summary.current()


def bounces_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Visit entries after which the device left, or has sent no page since."""
    home = stream_home(spark, "bounces", folder)
    bounces = Bounces(spark, f"{home}/bounces")
    _each_batch(app_log_stream(spark, folder), f"{home}/checkpoint", bounces.update)
    return bounces.current()


def gmv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders and sales, each order counted as last changed."""
    home = stream_home(spark, "gmv", folder)
    sales = Sales(spark, f"{home}/sales")
    _each_batch(db_changes_stream(spark, folder), f"{home}/checkpoint", sales.update)
    return sales.current()


def product_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The product summary with all its measures, from both streams."""
    home = stream_home(spark, "product_stats", folder)
    summary = ProductSummary(spark, f"{home}/summary")
    _each_batch(app_log_stream(spark, folder), f"{home}/checkpoint-lines", summary.add_lines)
    _each_batch(db_changes_stream(spark, folder), f"{home}/checkpoint-changes", summary.add_changes)
    return summary.current()


def dim_enrich_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts with their province's name; facts wait a while for provinces to come."""
    home = stream_home(spark, "dim_enrich", folder)
    facts = EnrichedFacts(spark, f"{home}/facts", lambda: _t(spark, folder, "route_rules"), lambda: _t(spark, folder, "provinces"))
    _each_batch(db_changes_stream(spark, folder), f"{home}/checkpoint", facts.update)
    return facts.current()


def payment_wide_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with the lines of their orders, and a row for each order left unpaid."""
    home = stream_home(spark, "payment_wide", folder)
    paid = PaidOrders(spark, f"{home}/paid")
    _each_batch(db_changes_stream(spark, folder), f"{home}/checkpoint", paid.update)
    return paid.current()


def live_board(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's daily headline figures: traffic, visitors, bounces, orders, sales, conversion."""
    home = stream_home(spark, "live_board", folder)
    board = Board(spark, f"{home}/board")
    _each_batch(app_log_stream(spark, folder), f"{home}/checkpoint-lines", board.add_lines)
    _each_batch(db_changes_stream(spark, folder), f"{home}/checkpoint-changes", board.add_changes)
    return board.current()


def order_wide_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "order_wide", folder, SO.order_wide_stream(db_changes_stream(spark, folder)))


def _metric_sinks(spark: SparkSession, job: str, folder: str):
    home = stream_home(spark, job, folder)
    return home, f"{home}/topic", f"{home}/table", f"{home}/json"


def metric_windows_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time metric windows closed by a watermark, written to the three sinks;
    returns the relational table's rows and the windows still open."""
    home, topic, table, js = _metric_sinks(spark, "metric_windows_watermarked", folder)
    results = SM.metric_windows_stream(app_log_stream(spark, folder))
    q = (
        results.writeStream.outputMode("append")
        .option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(lambda df, bid: SM.write_results(df, bid, topic, table, js))
        .trigger(availableNow=True)
        .start()
    )
    finish(q)
    closed = _read_or_empty(spark, table)
    if not closed.inputFiles():  # no batch was run yet
        return closed
    return closed.unionByName(SM.window_results(_open(spark, "metric_windows_watermarked", folder, "cnt: long, value_sum: long")))


def metric_windows_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Metric windows on the wall-clock time each micro-batch is processed."""
    home, topic, table, js = _metric_sinks(spark, "metric_windows_processing_time", folder)

    def handle(batch: DataFrame, bid: int) -> None:
        now_ms = int(time.time() * 1000)
        SM.write_results(SM.processing_time_windows(batch, now_ms), bid, topic, table, js)

    q = (
        app_log_stream(spark, folder).writeStream.option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    finish(q)
    return _read_or_empty(spark, table)


def app_log_split_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The log split as a stream: four outputs and a quarantine; returns the
    split rows of every output."""
    home = stream_home(spark, "app_log_split", folder)
    split = LogSplit(spark, f"{home}/split")
    _each_batch(app_log_stream(spark, folder), f"{home}/checkpoint", split.update)
    return spark.read.option("basePath", f"{split.path}/out").parquet(f"{split.path}/out/kind=*/batch=*").drop("value", "batch")


def log_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line as archived in text files: ``value`` and its day of arrival ``dt``."""
    home = stream_home(spark, "log_archive", folder)
    archive = LogArchive(spark, f"{home}/archive")
    _each_batch(app_log_stream(spark, folder), f"{home}/checkpoint", archive.update)
    return spark.read.schema("value string, dt date").text(archive.days).select("value", "dt")


def change_routing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Change routing as a stream; returns the cells of all dimension tables."""
    home = stream_home(spark, "change_routing", folder)
    routing = ChangeRouting(spark, f"{home}/routing", lambda: _t(spark, folder, "route_rules"))
    _each_batch(db_changes_stream(spark, folder), f"{home}/checkpoint", routing.update)
    return routing.cells().select("sink_table", "pk", "column_name", "value")


def _read_or_empty(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path).select(*SM.RESULT_COLUMNS)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # no batch was written yet
            raise
        return spark.createDataFrame(
            [], "metric_name string, metric_key string, cnt long, value_sum long, avg_value double, "
                "window_start long, window_end long"
        )
