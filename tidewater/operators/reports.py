"""Dashboard reports over the four summaries.

Each report is a grouped aggregate, and the rankings end in
``orderBy(...).limit(n)``, which Spark plans as a per-task top-n followed by a
merge of at most ``n`` rows per task — never a full sort.  Ties are broken by
the group keys ascending with nulls last, so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.regions import short_region_name

MONEY = "decimal(18,2)"
VISITOR_MEASURES = {"pv": "pv_ct", "uv": "uv_ct", "sv": "sv_ct", "uj": "uj_ct", "dur_sum": "dur_sum"}
PRODUCT_SUMS = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_ct", "paid_order_ct", "comment_ct"]


def _sum0(col: str, alias: str | None = None) -> Column:
    """Sum ignoring nulls, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint")).cast("bigint").alias(alias or col)


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0.0 when ``den`` is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


# ------------------------------------------------------------------ visitors


def visitor_total(vs: DataFrame) -> DataFrame:
    """Five global sums: ``pv, uv, sv, uj, dur_sum`` (``uv`` adds ``uv_ct``)."""
    return vs.agg(*[_sum0(src, name) for name, src in VISITOR_MEASURES.items()])


def _with_kpis(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_dur_ms", ratio(F.col("dur_sum"), F.col("sv"))).withColumn(
        "bounce_rate", ratio(F.col("uj"), F.col("sv"))
    )


def visitor_kpis(vs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Visitor totals with average stay (ms) and bounce rate, overall or per ``by``."""
    by = by or []
    sums = [_sum0(src, name) for name, src in VISITOR_MEASURES.items()]
    agg = vs.groupBy(*by).agg(*sums) if by else vs.agg(*sums)
    return _with_kpis(agg)


def visitor_recent(vs: DataFrame, n: int = 50) -> DataFrame:
    keys = ["stt", "edt", "vc", "ch", "ar", "is_new"]
    agg = vs.groupBy(*keys).agg(*[_sum0(src, name) for name, src in VISITOR_MEASURES.items()])
    return agg.orderBy(F.col("stt").desc(), *_asc(keys[1:])).limit(n)


# ------------------------------------------------------------------ products


def product_recent(ps: DataFrame, n: int = 50) -> DataFrame:
    keys = ["stt", "edt", "sku_id", "sku_name"]
    agg = ps.groupBy(*keys).agg(*[_sum0(m) for m in PRODUCT_SUMS])
    return agg.orderBy(F.col("stt").desc(), *_asc(keys[1:])).limit(n)


def product_groups(ps: DataFrame) -> DataFrame:
    """Per ``(sku_id, sku_name)``: every measure summed, nulls as 0."""
    return ps.groupBy("sku_id", "sku_name").agg(
        *[_sum0(m) for m in PRODUCT_SUMS],
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("order_amount"),
    )


def product_top(ps: DataFrame, n: int = 20) -> DataFrame:
    """SKUs with the most clicks, then displays."""
    top = product_groups(ps).orderBy(
        F.col("click_ct").desc(), F.col("display_ct").desc(), *_asc(["sku_id", "sku_name"])
    ).limit(n)
    return top.select("sku_id", "sku_name", *PRODUCT_SUMS[:-1])


def product_amount_rank(ps: DataFrame, top_n: int = 20, n: int = 10) -> DataFrame:
    """Among the ``top_n`` most clicked SKUs, the ``n`` with the largest order amount."""
    top = product_groups(ps).orderBy(
        F.col("click_ct").desc(), F.col("display_ct").desc(), *_asc(["sku_id", "sku_name"])
    ).limit(top_n)
    ranked = top.orderBy(F.col("order_amount").desc(), *_asc(["sku_id", "sku_name"])).limit(n)
    return ranked.select("sku_id", "sku_name", "click_ct", "order_ct", "order_amount")


def product_behaviour(ps: DataFrame, n: int = 8) -> DataFrame:
    """Cart, favourite and comment counts of the ``n`` leaders of the amount ranking."""
    top = product_groups(ps).orderBy(
        F.col("click_ct").desc(), F.col("display_ct").desc(), *_asc(["sku_id", "sku_name"])
    ).limit(20)
    ranked = top.orderBy(F.col("order_amount").desc(), *_asc(["sku_id", "sku_name"])).limit(n)
    return ranked.select("sku_id", "sku_name", "cart_ct", "favor_ct", "comment_ct")


# ------------------------------------------------------------------ provinces


def province_groups(ps: DataFrame) -> DataFrame:
    """Per province: the smallest non-null name and summed amount and orders."""
    return ps.groupBy("province_id").agg(
        F.min("province_name").alias("province_name"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("order_amount"),
        _sum0("order_count"),
    )


def province_top(ps: DataFrame, n: int = 50) -> DataFrame:
    return province_groups(ps).orderBy(F.col("order_amount").desc(), F.col("province_id").asc()).limit(n)


def province_rank(ps: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` provinces by amount, with short names for the map."""
    top = province_top(ps, 50)
    ranked = top.orderBy(F.col("order_amount").desc(), F.col("province_id").asc()).limit(n)
    return ranked.select(
        "province_id", short_region_name(F.col("province_name")).alias("province_name"),
        "order_amount", "order_count",
    )


def region_names_clean(ps: DataFrame) -> DataFrame:
    """Each distinct province name (null included) with its short form."""
    names = ps.select("province_name").distinct()
    return names.select("province_name", short_region_name(F.col("province_name")).alias("short_name"))


# ------------------------------------------------------------------ keywords


def keyword_top(ks: DataFrame, n: int = 50) -> DataFrame:
    agg = ks.groupBy("keyword", "source").agg(_sum0("ct"))
    return agg.orderBy(F.col("ct").desc(), *_asc(["keyword", "source"])).limit(n)


def keyword_source_share(ks: DataFrame, n: int = 50) -> DataFrame:
    """Share of the top ``n`` keywords' counts by source (null or empty: ``unknown``)."""
    top = keyword_top(ks, n)
    src = F.when(F.col("source").isNull() | (F.col("source") == F.lit("")), F.lit("unknown")).otherwise(
        F.col("source")
    )
    by_source = top.groupBy(src.alias("source")).agg(_sum0("ct"))
    # At most n rows reach this window, so one partition is enough.
    total = F.sum("ct").over(Window.partitionBy())
    return by_source.select("source", "ct", ratio(F.col("ct"), total).alias("share"))
