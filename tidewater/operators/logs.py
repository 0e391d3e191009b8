"""App-log cleaning: validate raw lines, repair new-visitor flags, split by kind.

Raw lines arrive on the log topic as ``(seq, arrival_ts, value)``; the same
line can be read twice and then carries the same ``seq``.  The jobs here turn
them into typed records:

* :func:`log_records` parses each line once and keeps one row per ``seq`` with
  the fields every downstream job needs, plus the first reason it is invalid.
* :func:`log_rejects` lists the invalid lines with that reason.
* :func:`repair_is_new` corrects devices that claim to be new on a later day.
* :func:`split_rows` turns valid records into error, start, display and page
  rows in a single pass.

Parsing happens before the one shuffle (the de-duplication on ``seq``) and
only the narrow typed columns cross it, never the raw line unless asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J

# Reasons a raw log line is rejected, in the order they are tested.
REJECT_REASONS = ["not_object", "no_common", "no_mid", "bad_ts", "no_start_or_page"]

DISPLAY_TYPE = "array<struct<display_type:string,item_type:string,item:string>>"


LOG_FIELDS = {
    "_common": "$.common",
    "_mid": "$.common.mid",
    "_ts": "$.ts",
    "_page": "$.page",
    "_start": "$.start",
    "_err": "$.err",
    "_during": "$.page.during_time",
    "_loading": "$.start.loading_time",
    "_code": "$.err.error_code",
}


def log_records(app_log: DataFrame, keep_value: bool = False, dedupe: bool = True,
                more: dict[str, Column] | None = None) -> DataFrame:
    """Parse raw log lines into one typed row per distinct ``seq``.

    Columns: ``seq, arrival_ts, reason`` (null when valid), device and page
    fields, ``ts`` (epoch ms), ``dt`` (its UTC date) and ``displays``.  With
    ``keep_value`` the raw line is kept too, for outputs that carry it.
    Streams pass ``dedupe=False`` and drop copies with a watermark instead.
    ``more`` names further columns, read from the parsed line ``_v``.

    The line is parsed once; section fields and their JSON types are projected
    once each and every typed value is read from those columns.  Lines that this
    function has parsed before, with all that is asked for, pass as they are.
    """
    if "reason" in app_log.columns:
        return app_log if keep_value else app_log.drop("value")
    base = ["seq", "arrival_ts"] + (["value"] if keep_value else [])
    parsed = J.with_parsed(app_log.select(*base, F.col("value").alias("_text")), "_text")
    f = J.with_fields(parsed, "_v", LOG_FIELDS)
    c = F.col
    ts = J.k_epoch_ms(c("_ts"), c("_ts__k"))
    mid_s = J.k_string(c("_mid"), c("_mid__k"))
    has_start = J.k_object(c("_start__k"))
    has_page = J.k_object(c("_page__k"))
    reason = (
        F.when(c("_v").isNull() | ~J.looks_like_object(c("_text")), F.lit("not_object"))
        .when(~J.k_object(c("_common__k")), F.lit("no_common"))
        .when(F.coalesce(F.length(mid_s), F.lit(0)) == 0, F.lit("no_mid"))
        .when(ts.isNull(), F.lit("bad_ts"))
        .when(~(has_start | has_page), F.lit("no_start_or_page"))
    )
    v = c("_v")
    cols = [
        *base,
        reason.alias("reason"),
        mid_s.alias("mid"),
        ts.alias("ts"),
        J.text_at(v, "$.common.is_new").alias("is_new"),
        J.text_at(v, "$.common.ch").alias("ch"),
        J.text_at(v, "$.common.vc").alias("vc"),
        J.text_at(v, "$.common.ar").alias("ar"),
        has_start.alias("has_start"),
        has_page.alias("has_page"),
        J.k_object(c("_err__k")).alias("has_err"),
        J.text_at(v, "$.page.page_id").alias("page_id"),
        J.text_at(v, "$.page.last_page_id").alias("last_page_id"),
        J.k_integer(c("_during"), c("_during__k")).alias("during_time"),
        J.text_at(v, "$.page.item_type").alias("item_type"),
        J.text_at(v, "$.page.item").alias("item"),
        J.text_at(v, "$.start.entry").alias("entry"),
        J.k_integer(c("_loading"), c("_loading__k")).alias("loading_time"),
        J.k_integer(c("_code"), c("_code__k")).alias("error_code"),
        # Null unless displays is an array of objects.
        F.try_variant_get(v, "$.displays", DISPLAY_TYPE).alias("displays"),
        *[column.alias(name) for name, column in (more or {}).items()],
    ]
    typed = f.select(*cols).withColumn("dt", J.utc_date(F.col("ts")))
    if not dedupe:
        return typed
    # Copies of a line share seq and content; partial aggregation drops local
    # copies before the shuffle, so even a heavily repeated line stays cheap.
    return typed.dropDuplicates(["seq"])


def valid_records(app_log: DataFrame, keep_value: bool = False, dedupe: bool = True,
                  more: dict[str, Column] | None = None) -> DataFrame:
    """Records that pass validation (see :data:`REJECT_REASONS`)."""
    return log_records(app_log, keep_value, dedupe, more).filter(F.col("reason").isNull()).drop("reason")


def log_rejects(app_log: DataFrame) -> DataFrame:
    """Every distinct line that fails validation: ``seq, reason, value``."""
    recs = log_records(app_log, keep_value=True)
    return recs.filter(F.col("reason").isNotNull()).select("seq", "reason", "value")


def first_new_dates(records: DataFrame) -> DataFrame:
    """Per device, the UTC date of its first record (by ``seq``) claiming ``is_new = '1'``.

    A grouped aggregate with map-side partial aggregation, so a device sending
    a large share of all lines does not funnel its rows through one task.
    """
    return (
        records.filter(F.col("is_new") == F.lit("1"))
        .groupBy("mid")
        .agg(F.min_by("dt", "seq").alias("new_dt"))
    )


def repair_is_new(records: DataFrame) -> DataFrame:
    """Correct ``is_new``: per device in ``seq`` order, the first record claiming
    ``'1'`` fixes the device's first-visit date, and any later ``'1'`` on another
    date becomes ``'0'``.  Other values pass unchanged.

    Equivalent to the keyed-state form (store the date of the first ``'1'``,
    compare every later ``'1'`` with it), written as an aggregate and a join.
    The join is left outer on the large side, which adaptive execution can
    split when one device is hot.
    """
    firsts = first_new_dates(records)
    repaired = F.when(
        (F.col("is_new") == F.lit("1")) & (F.col("new_dt") != F.col("dt")), F.lit("0")
    ).otherwise(F.col("is_new"))
    return (
        records.join(firsts, "mid", "left")
        .withColumn("is_new", repaired)
        .drop("new_dt")
    )


SPLIT_COLUMNS = ["kind", "seq", "pos", "mid", "ts", "is_new", "page_id", "display_type", "item"]


def split_rows(repaired: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per output element of each valid record, in one pass.

    * ``error`` for a record carrying an ``err`` object,
    * ``start`` for a record with a ``start`` object,
    * for page records without ``start``: one ``display`` row per element of
      ``displays`` (``pos`` is its 1-based position) and one ``page`` row.

    ``pos`` is 0 except on display rows; ``display_type`` and ``item`` belong
    to the display.  ``extra`` names further record columns to carry along.
    """
    extra = extra or []

    def out(kind: str, pos: Column, dtype: Column, item: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            pos.cast("int").alias("pos"),
            dtype.alias("display_type"),
            item.alias("item"),
        )

    none = F.lit(None).cast("string")
    zero = F.lit(0)
    page_only = F.col("has_page") & ~F.col("has_start")
    parts = F.concat(
        F.when(F.col("has_err"), F.array(out("error", zero, none, none))).otherwise(F.array()),
        F.when(F.col("has_start"), F.array(out("start", zero, none, none))).otherwise(F.array()),
        F.when(
            page_only,
            F.transform(
                F.coalesce(F.col("displays"), F.array()),
                lambda d, i: out("display", i + 1, d["display_type"], d["item"]),
            ),
        ).otherwise(F.array()),
        F.when(page_only, F.array(out("page", zero, none, none))).otherwise(F.array()),
    )
    base = ["seq", "mid", "ts", "is_new", "page_id", *extra]
    exploded = repaired.select(*base, F.inline(parts))
    return exploded.select(*SPLIT_COLUMNS, *extra)


def record_without(value: Column, *sections: str) -> Column:
    """The whole record as JSON text, less some of its sections."""
    whole = F.try_variant_get(J.parse(value), "$", "map<string,variant>")
    return F.to_json(F.map_filter(whole, lambda k, _: ~k.isin(*sections)))


def output_record(kind: Column, value: Column) -> Column:
    """What a split row keeps of its record: errors the whole of it, starts all
    but ``err``, pages all but ``err`` and ``displays``.  A display has its own
    columns and keeps none."""
    return (
        F.when(kind == F.lit("error"), value)
        .when(kind == F.lit("start"), record_without(value, "err"))
        .when(kind == F.lit("page"), record_without(value, "err", "displays"))
    )


def app_log_split(app_log: DataFrame) -> DataFrame:
    """Validated, repaired and split app-log rows (see :func:`split_rows`)."""
    return split_rows(repair_is_new(valid_records(app_log)))


def page_rows(app_log: DataFrame, repaired: bool = False) -> DataFrame:
    """Valid page records without ``start`` — the page output of the split, as
    full typed records (one per distinct ``seq``)."""
    recs = valid_records(app_log)
    if repaired:
        recs = repair_is_new(recs)
    return recs.filter(F.col("has_page") & ~F.col("has_start"))


def is_visit_entry(last_page_id: Column) -> Column:
    """A page opened from outside the app: no previous page."""
    return last_page_id.isNull() | (last_page_id == F.lit(""))
