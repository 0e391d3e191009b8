"""Order lines joined to orders as two streams with a time bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import orders as O
from tidewater.operators.changes import valid_changes


def _inserts(changes: DataFrame, table: str) -> DataFrame:
    return changes.filter(
        (F.col("source_table") == F.lit(table)) & (F.col("operate_type") == F.lit("insert"))
    )


def order_wide_stream(db_lines: DataFrame, bound_s: int = 5, delay: str = "12 hours") -> DataFrame:
    """Wide order lines emitted as soon as both an order and its line have
    arrived with create times within ``bound_s`` seconds.

    Both sides carry a watermark of ``delay`` on their create time, which lets
    Spark drop join state once no partner can still arrive; a resent insert
    (same id) is dropped within the watermark.  The default covers changes that
    arrive up to half a day late.
    """
    ch = valid_changes(db_lines)
    orders = (
        _inserts(ch, "order_info")
        .select(
            O.d_int("id").alias("o_id"),
            O.d_time("create_time").alias("order_time"),
            O.d_int("user_id").alias("user_id"),
            O.d_int("province_id").alias("province_id"),
            O.d_money("total_amount").alias("total_amount"),
        )
        .filter(F.col("o_id").isNotNull() & F.col("order_time").isNotNull())
        .withWatermark("order_time", delay)
        .dropDuplicatesWithinWatermark(["o_id"])
    )
    lines = (
        _inserts(ch, "order_detail")
        .select(
            O.d_int("id").alias("detail_id"),
            O.d_int("order_id").alias("order_id"),
            O.d_int("sku_id").alias("sku_id"),
            O.d_text("sku_name").alias("sku_name"),
            O.d_int("sku_num").alias("sku_num"),
            O.d_money("split_total_amount").alias("split_total_amount"),
            O.d_time("create_time").alias("detail_time"),
        )
        .filter(F.col("detail_id").isNotNull() & F.col("detail_time").isNotNull())
        .withWatermark("detail_time", delay)
        .dropDuplicatesWithinWatermark(["detail_id"])
    )
    cond = (
        (F.col("order_id") == F.col("o_id"))
        & (F.col("detail_time") >= F.col("order_time") - F.expr(f"INTERVAL {bound_s} SECONDS"))
        & (F.col("detail_time") <= F.col("order_time") + F.expr(f"INTERVAL {bound_s} SECONDS"))
    )
    return lines.join(orders, cond, "inner").select(
        "detail_id", "order_id", "sku_id", "sku_name", "sku_num", "split_total_amount",
        "detail_time", "order_time", "user_id", "province_id", "total_amount",
    )
