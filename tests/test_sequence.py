"""Neighbour lookup across range partitions equals a plain per-key window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import with_neighbours


def test_matches_window_with_hot_key_split(spark):
    rnd = random.Random(7)
    rows = []
    seq = 0
    for _ in range(3000):
        seq += rnd.randint(1, 3)
        # One key takes about half of all rows, so it spans many range partitions.
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 40)}"
        rows.append((key, seq, rnd.randint(0, 3) if rnd.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "k string, s bigint, v int")
    got = with_neighbours(df, ["k"], ["s"], ["v"], partitions=37)
    w = Window.partitionBy("k").orderBy("s")
    want = df.select(
        "k", "s", "v",
        F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
        F.lag("s").over(w).isNotNull().alias("has_prev"), F.lead("s").over(w).isNotNull().alias("has_next"),
    )
    cols = ["k", "s", "v", "prev_v", "next_v", "has_prev", "has_next"]
    g = sorted(tuple(r) for r in got.select(*cols).collect())
    e = sorted(tuple(r) for r in want.select(*cols).collect())
    assert g == e
    parts = df.repartitionByRange(37, "k", "s").select(F.spark_partition_id().alias("p"), "k")
    assert parts.filter(F.col("k") == "hot").select("p").distinct().count() > 5


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, s bigint, v int")
    assert with_neighbours(df, ["k"], ["s"], ["v"], partitions=4).count() == 0
