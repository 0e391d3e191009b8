"""One dashboard refresh: every panel's numbers in one long table.

Each panel is a small ranked report (at most 50 rows), so numbering rows with
a window over a whole panel is bounded by the panel size, not by the data.
Columns: ``panel, position, label, metric, value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import reports as R

PANEL_SCHEMA = ["panel", "position", "label", "metric", "value"]


def _panel(name: str, df: DataFrame, order: list[Column], label: Column, metrics: list[str]) -> DataFrame:
    numbered = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    cols = ["position", label.alias("label")] + [F.col(m).cast("double").alias(m) for m in metrics]
    wide = numbered.select(*cols)
    long = wide.unpivot(["position", "label"], metrics, "metric", "value")
    return long.select(F.lit(name).alias("panel"), *["position", "label", "metric", "value"])


def desc(c: str) -> Column:
    return F.col(c).desc()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _label(*cols: str) -> Column:
    return F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def dashboard_refresh(visitors: DataFrame, products: DataFrame, provinces: DataFrame, keywords: DataFrame) -> DataFrame:
    """KPI row, province map, product rankings, behaviour chart, keyword ranking
    and source shares, computed from the four summaries."""
    kpi = R.visitor_kpis(visitors).withColumn("position_key", F.lit(1))
    panels = [
        _panel("kpi", kpi, [asc("position_key")], F.lit("all"),
               ["pv", "uv", "sv", "uj", "dur_sum", "avg_dur_ms", "bounce_rate"]),
        _panel("province_map", R.province_rank(provinces), [desc("order_amount"), asc("province_id")],
               F.col("province_name"), ["order_amount", "order_count"]),
        _panel("product_clicks", R.product_top(products), [desc("click_ct"), desc("display_ct"), asc("sku_id"), asc("sku_name")],
               _label("sku_id", "sku_name"), ["click_ct", "display_ct", "order_ct"]),
        _panel("product_amount", R.product_amount_rank(products), [desc("order_amount"), asc("sku_id"), asc("sku_name")],
               _label("sku_id", "sku_name"), ["order_amount", "click_ct"]),
        _panel("product_behaviour", R.product_behaviour(products), [asc("sku_id"), asc("sku_name")],
               _label("sku_id", "sku_name"), ["cart_ct", "favor_ct", "comment_ct"]),
        _panel("keyword_rank", R.keyword_top(keywords, 10), [desc("ct"), asc("keyword"), asc("source")],
               _label("keyword", "source"), ["ct"]),
        _panel("source_share", R.keyword_source_share(keywords), [desc("ct"), asc("source")],
               F.col("source"), ["ct", "share"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
