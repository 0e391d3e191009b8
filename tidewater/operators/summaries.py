"""The four summaries behind the dashboard, built from raw logs and changes.

Each summary counts items per epoch-aligned window (10 s by default) of the
item's own time and per dimension set.  Windows are computed arithmetically on
epoch milliseconds, so they do not depend on the session time zone, and every
measure is a sum or a distinct count with partial aggregation before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.text import keyword_words
from tidewater.operators import orders as O
from tidewater.operators.changes import valid_changes
from tidewater.operators.logs import is_visit_entry, repair_is_new, valid_records
from tidewater.operators.visitors import bounces, daily_unique_visitors
from tidewater.session import work_dir

WINDOW_MS = 10_000
MONEY = "decimal(18,2)"
# Source label of keyword counts taken from search pages.
SEARCH_SOURCE = "SEARCH"


def window_bounds(ms: Column, size_ms: int = WINDOW_MS) -> list[Column]:
    """``stt`` and ``edt`` timestamps of the window of ``size_ms`` holding ``ms``."""
    start = J.window_start_ms(ms, size_ms)
    return [J.timestamp(start).alias("stt"), J.timestamp(start + F.lit(size_ms)).alias("edt")]


def visitor_stats(app_log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Page views, unique visitors, visits, bounces and stay per window and
    ``vc, ch, ar, is_new`` (``is_new`` repaired).

    Every counted item is a page row, so the unique-visitor and bounce outputs
    are flagged back onto their page rows by ``seq`` and one grouped aggregate
    produces all five measures.
    """
    recs = repair_is_new(valid_records(app_log))
    # The page rows feed three computations; they are written once, narrow,
    # so the raw lines are parsed once and the lineage is cut here.
    work_dir(app_log.sparkSession)
    pages = (
        recs.filter(F.col("has_page") & ~F.col("has_start"))
        .select("seq", "mid", "ts", "dt", "vc", "ch", "ar", "is_new", "page_id", "last_page_id", "during_time")
        .checkpoint(eager=True)
    )
    uv = daily_unique_visitors(pages).select("seq", F.lit(1).alias("is_uv"))
    uj = bounces(pages).select("seq", F.lit(1).alias("is_uj"))
    flagged = pages.join(uv, "seq", "left").join(uj, "seq", "left")
    return (
        flagged.select(
            *window_bounds(F.col("ts"), size_ms),
            "vc", "ch", "ar", "is_new",
            F.coalesce("is_uv", F.lit(0)).alias("is_uv"),
            F.coalesce("is_uj", F.lit(0)).alias("is_uj"),
            is_visit_entry(F.col("last_page_id")).cast("int").alias("is_sv"),
            "during_time",
        )
        .groupBy("stt", "edt", "vc", "ch", "ar", "is_new")
        .agg(
            F.count(F.lit(1)).alias("pv_ct"),
            F.sum("is_uv").cast("bigint").alias("uv_ct"),
            F.sum("is_sv").cast("bigint").alias("sv_ct"),
            F.sum("is_uj").cast("bigint").alias("uj_ct"),
            F.coalesce(F.sum("during_time"), F.lit(0).cast("bigint")).alias("dur_sum"),
        )
    )


def keyword_stats(app_log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Search words per window: page rows whose ``item_type`` is exactly
    ``keyword``; the item lower-cased and split on white space."""
    pages = valid_records(app_log).filter(F.col("has_page") & ~F.col("has_start"))
    kw = pages.filter(F.col("item_type") == F.lit("keyword"))
    words = kw.select(*window_bounds(F.col("ts"), size_ms), F.explode(keyword_words(F.col("item"))).alias("keyword"))
    return words.groupBy("stt", "edt", "keyword").agg(F.count(F.lit(1)).alias("ct")).select(
        "stt", "edt", "keyword", F.lit(SEARCH_SOURCE).alias("source"), "ct"
    )


def province_stats(wide: DataFrame, provinces: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Order amount and distinct orders per province and window of order time."""
    agg = (
        wide.select(*window_bounds(F.unix_millis("order_time"), size_ms), "province_id", "order_id", "split_total_amount")
        .filter(F.col("stt").isNotNull())
        .groupBy("stt", "edt", "province_id")
        .agg(
            F.sum("split_total_amount").cast(MONEY).alias("order_amount"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    names = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    return agg.join(names, "province_id", "left").select(
        "stt", "edt", "province_id", "province_name", "order_amount", "order_count"
    )


PRODUCT_MEASURES = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_ct", "paid_order_ct", "comment_ct"]


#: Change tables whose inserts count for a product, and as what.
COUNTED_INSERTS = {"favor_info": "favor", "cart_info": "cart", "comment_info": "comment", "order_detail": "order"}


def items_in_pages(pages: DataFrame) -> DataFrame:
    """Displays and clicks of products: ``ms, sku_id, measure``."""
    def seen(item: Column, measure: str) -> Column:
        return F.struct(item.alias("item"), F.lit(measure).alias("measure"))

    is_click = (F.col("page_id") == F.lit("good_detail")) & (F.col("item_type") == F.lit("sku_id"))
    displayed = F.filter("displays", lambda d: d["item_type"] == F.lit("sku_id"))
    return pages.select("ts", F.inline(F.concat(
        F.coalesce(F.transform(displayed, lambda d: seen(d["item"], "display")), F.array()),
        F.filter(F.array(seen(F.col("item"), "click")), lambda _: is_click),
    ))).select(
        F.col("ts").alias("ms"),
        F.when(F.col("item").rlike(J.INTEGER_TEXT), F.col("item").try_cast("bigint")).alias("sku_id"),
        "measure",
    )


def items_in_changes(changes: DataFrame) -> DataFrame:
    """Favourites, carts, comments and order lines of products, each as first
    inserted: ``source_table, row_id, seq, ms, sku_id, measure, name, order_id, amount``."""
    inserted = O.first_inserts(
        changes, list(COUNTED_INSERTS),
        created=O.d_time("create_time"), sku_id=O.d_int("sku_id"), name=O.d_text("sku_name"),
        order_id=O.d_int("order_id"), amount=O.d_money("split_total_amount"),
    )
    measure = F.coalesce(*[F.when(F.col("source_table") == F.lit(t), F.lit(m)) for t, m in COUNTED_INSERTS.items()])
    return inserted.select("source_table", "row_id", "seq", F.unix_millis("created").alias("ms"), "sku_id",
                           measure.alias("measure"), "name", "order_id", "amount")


def product_stats(app_log: DataFrame, db_changes: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per SKU and window: displays and clicks from logs; favourites, carts and
    comments from insert changes; distinct orders, order amount and distinct
    paid orders from order lines and payments.

    All items are brought to one long shape and counted by one grouped aggregate.
    Logs are read once for displays and clicks, changes once for the four tables
    whose rows count directly.  A SKU's name is the smallest its changes carry.
    """
    from_logs = items_in_pages(valid_records(app_log).filter(F.col("has_page") & ~F.col("has_start")))
    from_changes = items_in_changes(valid_changes(db_changes)).drop("source_table", "row_id", "seq")
    paid = O.payment_wide(O.payments(db_changes), O.order_wide(db_changes)).select(
        F.unix_millis("payment_time").alias("ms"), "sku_id", F.lit("paid").alias("measure"), "order_id")
    items = (
        from_changes.unionByName(from_logs, allowMissingColumns=True)
        .unionByName(paid, allowMissingColumns=True)
        .filter(F.col("sku_id").isNotNull() & F.col("ms").isNotNull())
    )

    def of(measure: str, value: Column) -> Column:
        return F.when(F.col("measure") == F.lit(measure), value)

    def times(measure: str) -> Column:
        return F.count(of(measure, F.lit(1))).alias(f"{measure}_ct")

    counts = items.select(*window_bounds(F.col("ms"), size_ms), "*").groupBy("stt", "edt", "sku_id").agg(
        *map(times, ("display", "click", "favor", "cart", "comment")),
        F.count_distinct(of("order", F.col("order_id"))).alias("order_ct"),
        F.count_distinct(of("paid", F.col("order_id"))).alias("paid_order_ct"),
        F.coalesce(F.sum(of("order", F.col("amount"))), F.lit(0)).cast(MONEY).alias("order_amount"),
        F.min("name").alias("name"),
    )
    # Over counted rows: however often a SKU is seen, it has one per window.
    named = counts.withColumn("sku_name", F.min("name").over(Window.partitionBy("sku_id")))
    return named.select("stt", "edt", "sku_id", "sku_name", *PRODUCT_MEASURES, "order_amount")
