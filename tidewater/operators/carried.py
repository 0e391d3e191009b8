"""What was last known before each row, without sending a whole key to one task.

An as-of lookup goes through the rows of a key in order.  Keys may be hot, so the
rows of a key are cut into blocks of that order.  Each block is read on its own,
and what earlier blocks last knew comes from a summary with one row per block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last(rows: DataFrame, keys: list[str], order: list[str], block: Column, values: list[str]) -> DataFrame:
    """Adds ``last_<v>`` for each column ``v`` of ``values``: its last value that
    isn't null among earlier rows of the same ``keys``.

    Rows go by ``order``, which makes them distinct, and ``block`` must not fall
    in that order.  ``rows`` is read twice.  Keys may be null.
    """
    rows = rows.withColumn("_block", block)
    place = F.struct(*order)
    ends = rows.groupBy(*keys, "_block").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in values])
    blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate([*keys, "_block"])],
                         *[F.last(v, ignorenulls=True).over(blocks).alias(f"_before_{v}") for v in values])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate([*keys, "_block"])])
    inside = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    known = rows.withColumns({f"_inside_{v}": F.last(v, ignorenulls=True).over(inside) for v in values}).join(before, same, "left")
    return known.select(*rows.drop("_block").columns, *[F.coalesce(f"_inside_{v}", f"_before_{v}").alias(f"last_{v}") for v in values])
