"""Neighbouring rows within a key, without sending a whole key to one task.

Several jobs compare each record with the previous or next record of the same
device (unique visitors, bounces).  ``Window.partitionBy(device)`` would do it,
but places every row of a device in one task, and one device may send a third
of all traffic.  Here rows are instead range-partitioned on ``(key, order)``:
Spark samples the boundaries, so a hot key is cut into several contiguous
ranges handled by different tasks.  Neighbours are found inside each range by
an ordinary window, and the rows at the edges of a range look across to the
adjacent range through a summary holding one row per range partition, whose
size is bounded by the partition count rather than by the data.

Range boundaries come from sampling, and two reads of the same lineage could
sample differently; the range-partitioned rows (only the columns needed) are
therefore written once with a reliable ``checkpoint()`` under the session's
checkpoint folder, and both the window and the edge summary read that copy.
This also cuts the lineage, so a lost executor does not recompute the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_dir

PART = "_range_part"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    prev: bool = True,
    nxt: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` and/or ``next_<c>`` for each column ``c`` in ``cols``.

    They hold ``c`` from the previous / next row of the same ``keys`` when rows
    are ordered by ``order`` (which must make rows of one key distinct), and
    null on the first / last row of a key.  ``has_prev`` / ``has_next`` tell a
    missing neighbour from a neighbour whose value is null.
    """
    n = _partition_count(df, partitions)
    work_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *[F.col(c) for c in keys + order])
        .withColumn(PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_part = Window.partitionBy(PART).orderBy(*[F.col(c) for c in keys + order])

    carried = list(dict.fromkeys(keys + cols))
    row = F.struct(*[F.col(c) for c in carried])
    position = F.struct(*[F.col(c) for c in keys + order])

    # First and last row of every range partition; one row per partition.
    edges = ranged.groupBy(PART).agg(
        F.min_by(row, position).alias("first_row"),
        F.max_by(row, position).alias("last_row"),
    )
    across = Window.orderBy(PART)
    edges = edges.select(
        PART,
        F.lag("last_row").over(across).alias("before"),
        F.lead("first_row").over(across).alias("after"),
    )

    out = ranged
    if prev:
        out = out.withColumn("_lag", F.lag(row).over(in_part))
    if nxt:
        out = out.withColumn("_lead", F.lead(row).over(in_part))
    out = out.join(F.broadcast(edges), PART, "left")

    def same_key(other: Column) -> Column:
        cond = F.lit(True)
        for k in keys:
            cond = cond & other[k].eqNullSafe(F.col(k))
        return other.isNotNull() & cond

    if prev:
        near = F.when(F.col("_lag").isNotNull(), F.col("_lag")).otherwise(F.col("before"))
        out = out.withColumn("_prev", F.when(same_key(near), near))
        out = out.withColumn("has_prev", F.col("_prev").isNotNull())
        for c in cols:
            out = out.withColumn(f"prev_{c}", F.col("_prev")[c])
    if nxt:
        near = F.when(F.col("_lead").isNotNull(), F.col("_lead")).otherwise(F.col("after"))
        out = out.withColumn("_next", F.when(same_key(near), near))
        out = out.withColumn("has_next", F.col("_next").isNotNull())
        for c in cols:
            out = out.withColumn(f"next_{c}", F.col("_next")[c])
    return out.drop(PART, "_lag", "_lead", "_prev", "_next", "before", "after")
