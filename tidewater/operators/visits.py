"""Visits, display clicks and retention: what devices do over time.

A device may send a large share of all pages.  The jobs here cut its time into
fixed blocks, look at neighbours inside a block, and carry only a few rows per
block across its edges, so no task sorts a whole device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators.logs import is_visit_entry

# A page this long after the one before it (ms) starts a new visit.
VISIT_GAP_MS = 1_800_000
# A detail view is credited to a display shown at most this long before it (ms).
CLICK_BOUND_MS = 1_800_000
BLOCK_MS = 3_600_000


def visits(pages: DataFrame, gap_ms: int = VISIT_GAP_MS, block_ms: int = BLOCK_MS) -> DataFrame:
    """One row per visit: ``seq, mid, start_ts, end_ts, landing_page, exit_page,
    pages, dur_sum``.

    Per device, pages are ordered by ``ts`` then ``seq``.  A visit starts at the
    first page, at every page opened from outside the app, and at a page more
    than ``gap_ms`` after the one before it.

    Pages are first grouped into parts inside blocks of ``block_ms``.  Only a
    block's first part, when it may go on from an earlier block, and its last
    one, which a later block may go on from, are then compared across blocks.
    """
    in_block = Window.partitionBy("mid", "block").orderBy("ts", "seq")
    starts = is_visit_entry(F.col("last_page_id")) | F.coalesce(F.col("ts") - F.lag("ts").over(in_block) > F.lit(gap_ms), F.lit(False))
    numbered = (
        pages.select("seq", "mid", "ts", "page_id", "last_page_id", "during_time", F.floor(F.col("ts") / F.lit(block_ms)).alias("block"))
        .withColumn("starts", starts.cast("int"))
        .withColumn("part", F.sum("starts").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    )
    at = F.struct("ts", "seq", "page_id")
    parts = numbered.groupBy("mid", "block", "part").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("pages"), F.sum("during_time").alias("dur_sum"))

    # Part 0 began with no start of its own.  Parts inside a block stand alone.
    last_part = F.max("part").over(Window.partitionBy("mid", "block"))
    at_edge = (F.col("part") == 0) | (F.col("part") == last_part)
    keyed = parts.withColumn("alone", F.when(~at_edge, F.struct("block", "part")))
    across = Window.partitionBy("mid", "alone").orderBy("first")
    goes_on = (F.col("part") == 0) & F.coalesce(F.col("first.ts") - F.lag("last.ts").over(across) <= F.lit(gap_ms), F.lit(False))
    joined = keyed.withColumn("starts", (~goes_on).cast("int")).withColumn(
        "visit", F.sum("starts").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    whole = joined.groupBy("mid", "alone", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pages").alias("pages"),
        F.coalesce(F.sum("dur_sum"), F.lit(0)).cast("bigint").alias("dur_sum"))
    return whole.select(
        "first.seq", "mid", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"),
        F.col("first.page_id").alias("landing_page"), F.col("last.page_id").alias("exit_page"), "pages", "dur_sum")


def display_clicks(pages: DataFrame, bound_ms: int = CLICK_BOUND_MS) -> DataFrame:
    """Click rate per day and display type: ``dt, display_type, displays, clicks,
    click_rate``.

    A product's detail view is credited to the latest display of the same SKU to
    the same device before it, at most ``bound_ms`` earlier; of displays at the
    same time, the one with the larger ``seq``, then the later position.  The
    click counts on the display's day.

    Each display is looked for in its own block of ``bound_ms`` and in the next
    one, where every view it may be credited with lies.
    """
    block = F.floor(F.col("ts") / F.lit(bound_ms))
    shown = F.transform(F.coalesce("displays", F.array()), lambda d, i: F.struct(
        (i + 1).alias("pos"), d["item_type"].alias("item_type"), d["item"].alias("item"), d["display_type"].alias("display_type"),
        F.array(block, block + 1).alias("blocks")))
    # A view has position 0, no display type, and is looked for in one block.
    none = F.lit(None).cast("string")
    viewed = F.filter(F.array(F.struct(
        F.lit(0).alias("pos"), F.col("item_type").alias("item_type"), F.col("item").alias("item"), none.alias("display_type"),
        F.array(block).alias("blocks"))), lambda _: F.col("page_id") == F.lit("good_detail"))
    items = pages.select("mid", "seq", "ts", "dt", F.inline(F.concat(shown, viewed)))
    items = items.filter((F.col("item_type") == F.lit("sku_id")) & F.col("item").rlike(J.INTEGER_TEXT))
    items = items.withColumn("sku_id", F.col("item").try_cast("bigint")).filter(F.col("sku_id").isNotNull())
    placed = items.select("mid", "seq", "ts", "dt", "sku_id", "pos", "display_type", F.posexplode("blocks").alias("copy", "block"))

    is_display = F.col("pos") > 0
    # A view comes before displays of its own time: only earlier ones count.
    before = Window.partitionBy("mid", "sku_id", "block").orderBy("ts", is_display, "seq", "pos").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(is_display, F.struct("ts", "dt", "display_type")), ignorenulls=True).over(before)
    credited = placed.withColumn("by", latest).filter(
        (is_display & (F.col("copy") == 0)) | (~is_display & (F.col("ts") - F.col("by.ts") <= F.lit(bound_ms))))
    counts = credited.groupBy(F.col("by.dt").alias("dt"), F.col("by.display_type").alias("display_type")).agg(
        F.count_if(is_display).alias("displays"), F.count_if(~is_display).alias("clicks"))
    return counts.withColumn("click_rate", F.col("clicks") / F.col("displays"))


def device_retention(records: DataFrame) -> DataFrame:
    """How many of a day's new devices are active again on later days:
    ``first_day, day_no, devices, rate``.

    A device's first day is the date of its first record (by ``seq``) claiming
    to be new, as the flag repair has it.  Devices that never claim it are left
    out, and so is what a device did before that day.  ``rate`` is the share of
    the first day's devices.
    """
    claimed = F.min(F.when(F.col("is_new") == F.lit("1"), F.col("seq"))).alias("claimed")
    days = records.filter(F.col("dt").isNotNull()).groupBy("mid", "dt").agg(claimed)
    first_day = F.min_by("dt", "claimed").over(Window.partitionBy("mid"))
    active = days.withColumn("first_day", first_day).filter(F.col("dt") >= F.col("first_day"))
    counts = active.groupBy("first_day", F.date_diff("dt", "first_day").alias("day_no")).agg(F.count(F.lit(1)).alias("devices"))
    on_first = F.max(F.when(F.col("day_no") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("rate", F.col("devices") / on_first)
