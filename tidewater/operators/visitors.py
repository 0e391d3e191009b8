"""Visitor jobs over the page, start and error outputs of the log split.

All take the typed records of :mod:`tidewater.operators.logs`.  Jobs that look
at a device's previous or next page use
:func:`tidewater.operators.sequence.with_neighbours`, which spreads a hot
device over several tasks; counting jobs are grouped aggregates with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.logs import is_visit_entry, repair_is_new
from tidewater.operators.sequence import with_neighbours

# A device that shows no further page within this time after a visit entry
# has bounced (30 minutes, in ms).
BOUNCE_TIMEOUT_MS = 1_800_000

# Pages of the purchase funnel, in order.
FUNNEL_STEPS = ["good_detail", "cart", "trade", "payment"]


def is_uv_candidate(last_page_id: Column, entry: str = "after_home") -> Column:
    """Which page views may count as a unique visit.

    ``after_home`` keeps pages opened from the home page (``last_page_id`` is
    exactly ``home``), the rule the unique-visitor stream applies;
    ``visit_start`` keeps pages opened from outside the app instead.
    """
    if entry == "after_home":
        return F.coalesce(last_page_id == F.lit("home"), F.lit(False))
    if entry == "visit_start":
        return is_visit_entry(last_page_id)
    raise ValueError(f"unknown entry rule {entry!r}")


def uv_candidates(pages: DataFrame, entry: str = "after_home") -> DataFrame:
    return pages.filter(is_uv_candidate(F.col("last_page_id"), entry))


def daily_unique_visitors(pages: DataFrame, entry: str = "after_home") -> DataFrame:
    """Per device in ``seq`` order, keep a candidate page when its UTC day differs
    from the day of the device's previous candidate (the first is always kept).

    A device seen on days d1, d2, d1 is kept three times: the rule remembers
    only the last day, as a keyed state holding one date would.
    Columns: ``seq, mid, dt, ts, page_id``.
    """
    cands = uv_candidates(pages, entry).select("seq", "mid", "dt", "ts", "page_id")
    nb = with_neighbours(cands, ["mid"], ["seq"], ["dt"], nxt=False)
    kept = nb.filter(~F.col("has_prev") | ~F.col("prev_dt").eqNullSafe(F.col("dt")))
    return kept.select("seq", "mid", "dt", "ts", "page_id")


def daily_visitors_by_channel(pages: DataFrame, entry: str = "after_home") -> DataFrame:
    """Distinct devices per UTC day and channel among unique-visit candidates."""
    cands = uv_candidates(pages, entry)
    return cands.groupBy("dt", "ch").agg(F.count_distinct("mid").alias("devices"))


def new_devices_daily(records: DataFrame) -> DataFrame:
    """Distinct devices per day and channel whose repaired ``is_new`` is ``'1'``."""
    new = repair_is_new(records).filter(F.col("is_new") == F.lit("1"))
    return new.groupBy("dt", "ch").agg(F.count_distinct("mid").alias("new_devices"))


def error_codes_daily(records: DataFrame) -> DataFrame:
    """Error records per day and error code, with the devices reporting them."""
    errs = records.filter(F.col("has_err"))
    return errs.groupBy("dt", "error_code").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("mid").alias("devices"),
    )


def start_loading_daily(records: DataFrame) -> DataFrame:
    """App starts per day and entry point with their loading times.

    ``loading_ms_avg`` averages the readable loading times and is null when a
    group has none.
    """
    starts = records.filter(F.col("has_start"))
    return starts.groupBy("dt", "entry").agg(
        F.count(F.lit(1)).alias("starts"),
        F.coalesce(F.sum("loading_time"), F.lit(0).cast("bigint")).alias("loading_ms_sum"),
        F.avg("loading_time").alias("loading_ms_avg"),
    )


def bounces(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Visit entries after which the device left.

    Per device, pages are ordered by ``ts`` then ``seq``.  An entry bounces when
    the device's next page is missing, comes more than ``timeout_ms`` later, or
    is itself an entry.  Columns: ``seq, mid, ts, dt, page_id``.
    """
    p = pages.select(
        "seq", "mid", "ts", "dt", "page_id",
        is_visit_entry(F.col("last_page_id")).alias("entry"),
    )
    nb = with_neighbours(p, ["mid"], ["ts", "seq"], ["ts", "entry"], prev=False)
    left = (
        ~F.col("has_next")
        | ((F.col("next_ts") - F.col("ts")) > F.lit(timeout_ms))
        | F.col("next_entry")
    )
    return nb.filter(F.col("entry") & left).select("seq", "mid", "ts", "dt", "page_id")


def funnel_moves(pages: DataFrame, steps: list[str] | None = None) -> DataFrame:
    """What each minute of a device-day does to its place in the funnel.

    Columns: ``mid, dt, minute, moves``.  ``moves[i]`` is the step that a device
    is at after that minute if it was at step ``i`` before it (0: none yet).
    Moves of successive minutes can be applied in turn, so no device's pages
    come together anywhere, whatever share of all pages it sends.
    """
    steps = steps or FUNNEL_STEPS
    step = F.coalesce(*[F.when(F.col("page_id") == F.lit(name), F.lit(k)) for k, name in enumerate(steps, start=1)])
    seen = pages.select("mid", "dt", "ts", step.alias("step")).filter(F.col("step").isNotNull())
    minutes = seen.groupBy("mid", "dt", F.floor(F.col("ts") / F.lit(60_000)).alias("minute")).agg(
        F.array_sort(F.collect_set(F.struct("ts", "step"))).alias("pages"))
    # Pages of one time count in the order of the steps.
    moves = F.aggregate(
        "pages", F.array(*map(F.lit, range(len(steps) + 1))),
        lambda moves, page: F.transform(moves, lambda at: F.when(at == page["step"] - 1, page["step"]).otherwise(at)))
    return minutes.select("mid", "dt", "minute", moves.alias("moves"))


def funnel_reached(moves: DataFrame) -> DataFrame:
    """The last step that each device-day reaches in order: ``mid, dt, step``."""
    days = moves.groupBy("mid", "dt").agg(F.array_sort(F.collect_list(F.struct("minute", "moves"))).alias("day"))
    return days.select("mid", "dt", F.aggregate("day", F.lit(0), lambda at, minute: F.get(minute["moves"], at)).alias("step"))


def conversion_funnel(pages: DataFrame, steps: list[str] | None = None) -> DataFrame:
    """Device-days reaching each step of the funnel in order, with step rates.

    Step 1 is reached at the device-day's earliest page of the first kind;
    step k at its earliest page of kind k at or after step k-1.  Columns: ``dt,
    step_no, page_id, devices, rate``; one row per step for each day with any
    step-1 device-day.
    """
    steps = steps or FUNNEL_STEPS
    reached = funnel_reached(funnel_moves(pages, steps)).filter(F.col("step") > 0)
    per_day = reached.groupBy("dt").agg(*[F.count_if(F.col("step") >= k).alias(f"d{k}") for k in range(1, len(steps) + 1)])
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("step_no"),
                F.lit(step).alias("page_id"),
                F.col(f"d{k}").alias("devices"),
                (
                    F.lit(1.0)
                    if k == 1
                    else F.coalesce(
                        F.try_divide(F.col(f"d{k}").cast("double"), F.col(f"d{k - 1}").cast("double")),
                        F.lit(0.0),
                    )
                ).alias("rate"),
            )
            for k, step in enumerate(steps, start=1)
        ]
    )
    return per_day.select("dt", F.inline(rows)).select(
        "dt", F.col("step_no").cast("int"), "page_id", "devices", "rate"
    )


def approx_daily_uv(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per day and channel (HyperLogLog++)."""
    return records.groupBy("dt", "ch").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("uv_approx")
    )


def approx_page_duration_quantiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of page stay per page.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy``) and merges sketches across tasks.
    """
    timed = pages.filter(F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "page_id", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )

