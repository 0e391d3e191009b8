"""Orders from change records: current state, GMV, wide order lines and payments.

Orders, order lines and payments arrive as separate change streams.  These
jobs read them from valid change records (see
:mod:`tidewater.operators.changes`), keep one version per row, and join them
on order id with a time bound, as an interval join would in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators.changes import valid_changes

# A line belongs to its order when their create times are this close (ms).
LINE_BOUND_MS = 5_000
# A payment belongs to an order line when it comes this soon after the order (ms).
PAYMENT_BOUND_MS = 1_800_000
MONEY = "decimal(18,2)"
ORDER_CHANGE_TYPES = ["insert", "update", "delete"]


def _d(name: str) -> Column:
    """A field of the change's ``data`` as a VARIANT."""
    return F.try_element_at(F.col("data"), F.lit(name))


def d_int(name: str) -> Column:
    return J.integer(_d(name))


def d_text(name: str) -> Column:
    return J.text(_d(name))


def d_money(name: str) -> Column:
    return J.text(_d(name)).try_cast(MONEY)


def d_time(name: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` field read as a UTC timestamp."""
    return J.datetime_utc(J.string(_d(name)))


def first_inserts(changes: DataFrame, tables: list[str], **fields: Column) -> DataFrame:
    """``source_table, row_id, seq`` and ``fields`` of the insert changes of
    ``tables``, one per table and ``data.id``: the smallest ``seq`` (a record
    resent with a new ``seq`` counts once).

    The fields are read before the shuffle, so a row's other data, long notes
    included, never crosses it.
    """
    ins = changes.filter(F.col("source_table").isin(tables) & (F.col("operate_type") == F.lit("insert")))
    ins = ins.select("source_table", d_int("id").alias("row_id"), "seq", F.struct(*[c.alias(n) for n, c in fields.items()]).alias("row"))
    firsts = ins.filter(F.col("row_id").isNotNull()).groupBy("source_table", "row_id").agg(
        F.min("seq").alias("seq"), F.min_by("row", "seq").alias("row"))
    return firsts.select("source_table", "row_id", "seq", "row.*")


def order_latest(db_changes: DataFrame, **more: Column) -> DataFrame:
    """Current state of every order: the change with the largest ``seq`` per id.

    Columns: ``id, user_id, province_id, order_status, total_amount,
    create_time, operate_time, deleted, last_seq``, and ``more`` fields of the
    same change.  Taking the largest ``seq`` per key is order-free, so replaying
    changes leaves the result as it was.
    """
    ch = valid_changes(db_changes).filter(
        (F.col("source_table") == F.lit("order_info")) & F.col("operate_type").isin(ORDER_CHANGE_TYPES)
    )
    typed = ch.select(
        d_int("id").alias("id"),
        F.col("seq"),
        F.struct(
            d_int("user_id").alias("user_id"),
            d_int("province_id").alias("province_id"),
            d_text("order_status").alias("order_status"),
            d_money("total_amount").alias("total_amount"),
            d_time("create_time").alias("create_time"),
            d_time("operate_time").alias("operate_time"),
            (F.col("operate_type") == F.lit("delete")).alias("deleted"),
            F.col("seq").alias("last_seq"),
            *[c.alias(n) for n, c in more.items()],
        ).alias("s"),
    ).filter(F.col("id").isNotNull())
    latest = typed.groupBy("id").agg(F.max_by("s", "seq").alias("s"))
    return latest.select("id", "s.*")


def gmv(orders: DataFrame) -> DataFrame:
    """Orders and gross merchandise value per UTC day of ``create_time``,
    from the latest version of each order, deleted orders left out."""
    live = orders.filter(~F.col("deleted"))
    day = J.utc_date(F.unix_millis(F.col("create_time")))
    return live.groupBy(day.alias("dt")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("gmv"),
    )


def new_orders(changes: DataFrame) -> DataFrame:
    """Orders as first inserted, by ``order_id``, from valid changes."""
    return first_inserts(
        changes, ["order_info"],
        order_time=d_time("create_time"),
        user_id=d_int("user_id"),
        province_id=d_int("province_id"),
        total_amount=d_money("total_amount"),
    ).withColumnRenamed("row_id", "order_id")


def new_lines(changes: DataFrame) -> DataFrame:
    """Order lines as first inserted, by ``detail_id``, from valid changes."""
    return first_inserts(
        changes, ["order_detail"],
        order_id=d_int("order_id"),
        sku_id=d_int("sku_id"),
        sku_name=d_text("sku_name"),
        sku_num=d_int("sku_num"),
        split_total_amount=d_money("split_total_amount"),
        detail_time=d_time("create_time"),
    ).withColumnRenamed("row_id", "detail_id")


def order_wide(db_changes: DataFrame, bound_ms: int = LINE_BOUND_MS) -> DataFrame:
    """Order lines joined to their order when the create times are within
    ``bound_ms`` of each other (either way)."""
    ch = valid_changes(db_changes)
    return lines_of_orders(new_lines(ch), new_orders(ch), bound_ms)


def lines_of_orders(lines: DataFrame, orders: DataFrame, bound_ms: int = LINE_BOUND_MS) -> DataFrame:
    """:func:`order_wide` from its two sides.

    An equi-join on order id with the time bound as a join condition; each
    line finds at most one order, so the output never exceeds the lines.
    """
    lines, orders = lines.drop("source_table", "seq"), orders.drop("source_table", "seq")
    gap = F.abs(F.unix_millis("detail_time") - F.unix_millis("order_time"))
    joined = lines.join(orders, "order_id").filter(gap <= F.lit(bound_ms))
    return joined.select(
        "detail_id", "order_id", "sku_id", "sku_name", "sku_num", "split_total_amount",
        "detail_time", "order_time", "user_id", "province_id", "total_amount",
    )


def new_payments(changes: DataFrame) -> DataFrame:
    """Payments as first inserted, by ``payment_id``, from valid changes."""
    return first_inserts(
        changes, ["payment_info"],
        order_id=d_int("order_id"),
        payment_type=d_text("payment_type"),
        payment_time=d_time("create_time"),
    ).withColumnRenamed("row_id", "payment_id")


def payments(db_changes: DataFrame) -> DataFrame:
    return new_payments(valid_changes(db_changes)).select("payment_id", "order_id", "payment_type", "payment_time")


def payment_wide(pays: DataFrame, wide: DataFrame, bound_ms: int = PAYMENT_BOUND_MS) -> DataFrame:
    """Each payment joined to every wide line of its order when it comes 0 to
    ``bound_ms`` after the order (both ends included)."""
    lag_ms = F.unix_millis("payment_time") - F.unix_millis("order_time")
    joined = pays.join(wide.select(
        "order_id", "detail_id", "sku_id", "split_total_amount", "order_time", "province_id"
    ), "order_id").filter((lag_ms >= F.lit(0)) & (lag_ms <= F.lit(bound_ms)))
    return joined.select(
        "payment_id", "detail_id", "order_id", "sku_id", "split_total_amount",
        "payment_type", "payment_time", "order_time", "province_id",
    )


def order_reconcile(db_changes: DataFrame, late_ms: int = PAYMENT_BOUND_MS) -> DataFrame:
    """Every order beside its lines and payments, with the first thing that does
    not match: ``order_id, line_ct, payment_ct, lines_amount, paid_amount,
    total_amount, finding``.

    ``finding`` is ``no_order`` (deleted ones included), ``no_lines``,
    ``lines_differ`` (from the order's original amount), ``unpaid``,
    ``paid_differ`` (from its total), ``paid_late`` (a payment more than
    ``late_ms`` after the order) or ``ok``.  An order without an amount differs
    from any sum; a missing time is never late.
    """
    orders = order_latest(db_changes, original=d_money("original_total_amount")).filter(~F.col("deleted"))
    orders = orders.select(F.col("id").alias("order_id"), "total_amount", "original", "create_time")
    rows = first_inserts(
        valid_changes(db_changes), ["order_detail", "payment_info"],
        order_id=d_int("order_id"), split=d_money("split_total_amount"), total=d_money("total_amount"), created=d_time("create_time"),
    )
    is_line = F.col("source_table") == F.lit("order_detail")
    sums = rows.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_if(is_line).alias("line_ct"), F.count_if(~is_line).alias("payment_ct"),
        F.sum(F.when(is_line, F.col("split"))).alias("lines_amount"), F.sum(F.when(~is_line, F.col("total"))).alias("paid_amount"),
        F.max(F.when(~is_line, F.col("created"))).alias("last_paid"),
    )
    both = orders.withColumn("known", F.lit(True)).join(sums, "order_id", "full").fillna(0, ["line_ct", "payment_ct"])
    lines_amount, paid_amount = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("lines_amount", "paid_amount"))
    finding = (
        F.when(F.col("known").isNull(), F.lit("no_order"))
        .when(F.col("line_ct") == 0, F.lit("no_lines"))
        .when(~lines_amount.eqNullSafe(F.col("original")), F.lit("lines_differ"))
        .when(F.col("payment_ct") == 0, F.lit("unpaid"))
        .when(~paid_amount.eqNullSafe(F.col("total_amount")), F.lit("paid_differ"))
        .when(F.unix_millis("last_paid") - F.unix_millis("create_time") > F.lit(late_ms), F.lit("paid_late"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "order_id", "line_ct", "payment_ct", lines_amount.alias("lines_amount"), paid_amount.alias("paid_amount"), "total_amount",
        finding.alias("finding"))


def dim_enrich(routed: DataFrame, provinces: DataFrame) -> DataFrame:
    """Routed order facts with the current province name; facts without a
    match keep their row with a null name.  ``seq, order_id, province_id,
    province_name, order_status``."""
    facts = routed.filter(
        (F.col("kind") == F.lit("fact")) & (F.col("source_table") == F.lit("order_info"))
    )
    kept = F.col("kept")
    typed = facts.select(
        "seq",
        J.integer(F.try_element_at(kept, F.lit("id"))).alias("order_id"),
        J.integer(F.try_element_at(kept, F.lit("province_id"))).alias("province_id"),
        J.text(F.try_element_at(kept, F.lit("order_status"))).alias("order_status"),
    )
    names = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    return typed.join(names, "province_id", "left").select(
        "seq", "order_id", "province_id", "province_name", "order_status"
    )
