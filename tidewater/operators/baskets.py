"""What led to a sale, and what sells together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators.carried import with_last
from tidewater.operators.changes import valid_changes
from tidewater.operators.logs import valid_records
from tidewater.operators.orders import MONEY, d_int, first_inserts

NO_VIEW = "no_view"


def sales_by_source(app_log: DataFrame, wide: DataFrame) -> DataFrame:
    """Daily sales by what led the buyer to the product.

    Each line of ``wide`` is credited to the buyer's last view of its product up
    to the order, on any device and however old; ``source_type`` is that view's,
    or ``no_view``.  Columns: ``dt, source_type, lines, orders, amount``.
    """
    v = F.col("_v")
    records = valid_records(app_log, more={"uid": J.integer(J.field(v, "$.common.uid")), "source_type": J.text(J.field(v, "$.page.source_type"))})
    views = records.filter("has_page AND NOT has_start AND page_id = 'good_detail' AND item_type = 'sku_id'").select(
        F.col("uid").alias("user_id"), F.when(F.col("item").rlike(J.INTEGER_TEXT), F.col("item").try_cast("bigint")).alias("sku_id"),
        F.col("ts").alias("ms"), F.lit(0).alias("kind"), "seq", F.struct("source_type").alias("view")).filter("user_id IS NOT NULL AND sku_id IS NOT NULL")
    # Views at the time of the order stand before it.
    lines = wide.select("user_id", "sku_id", F.unix_millis("order_time").alias("ms"), F.lit(1).alias("kind"), F.col("detail_id").alias("seq"),
                        "order_id", "split_total_amount")
    day = F.floor(F.col("ms") / F.lit(J.MS_PER_DAY))
    both = with_last(views.unionByName(lines, allowMissingColumns=True), ["user_id", "sku_id"], ["ms", "kind", "seq"], day, ["view"])
    source = F.when(F.col("last_view").isNull(), F.lit(NO_VIEW)).otherwise(F.col("last_view.source_type"))
    return both.filter("kind = 1").groupBy(J.utc_date(F.col("ms")).alias("dt"), source.alias("source_type")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(MONEY).alias("amount"))


def bought_together(db_changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products most often in the same orders as each product.

    Columns: ``sku_id, other_sku_id, rank, orders_both`` and ``share``, of the
    orders that hold ``sku_id``.  Ties go to the smaller ``other_sku_id``.
    """
    lines = first_inserts(valid_changes(db_changes), ["order_detail"], order_id=d_int("order_id"), sku_id=d_int("sku_id"))
    held = lines.select("order_id", "sku_id").dropna().distinct()
    # Each pair is counted once, then read from both sides.
    pairs = held.join(held.withColumnRenamed("sku_id", "other_sku_id"), "order_id").filter("sku_id < other_sku_id").groupBy(
        "sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders_both"))
    sides = pairs.select(F.inline(F.array(
        F.struct("sku_id", "other_sku_id", "orders_both"), F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id"), "orders_both"))))
    rank = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("orders_both"), "other_sku_id"))
    top = sides.withColumn("rank", rank).filter(F.col("rank") <= n)
    orders = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    return top.join(orders, "sku_id").select(
        "sku_id", "other_sku_id", "rank", "orders_both", (F.col("orders_both").cast("double") / F.col("orders").cast("double")).alias("share"))
