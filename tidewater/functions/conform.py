"""Conforming summary rows for reporting: missing measures and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placeholders shown for missing labels.
UNKNOWN_PRODUCT = "未知商品"
UNKNOWN_KEYWORD = "未知关键词"
UNKNOWN_SOURCE = "unknown"

PRODUCT_MEASURES = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_ct", "paid_order_ct", "comment_ct"]


def _blank_to(col: str, placeholder: str):
    c = F.col(col)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(placeholder)).otherwise(c)


def conform_product_stats(df: DataFrame) -> DataFrame:
    """Null measures become 0; a null or empty ``sku_name`` gets a placeholder."""
    return df.select(
        "stt", "edt", "sku_id",
        _blank_to("sku_name", UNKNOWN_PRODUCT).alias("sku_name"),
        *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in PRODUCT_MEASURES],
        F.coalesce(F.col("order_amount"), F.lit(0).cast("decimal(18,2)")).alias("order_amount"),
    )


def conform_keyword_stats(df: DataFrame) -> DataFrame:
    """Null ``ct`` becomes 0; null or empty keyword and source get placeholders."""
    return df.select(
        "stt", "edt",
        _blank_to("keyword", UNKNOWN_KEYWORD).alias("keyword"),
        _blank_to("source", UNKNOWN_SOURCE).alias("source"),
        F.coalesce(F.col("ct"), F.lit(0).cast("bigint")).alias("ct"),
    )
