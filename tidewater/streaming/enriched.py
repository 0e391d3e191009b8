"""Order facts with their province, also when the province's row comes later."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changes as C
from tidewater.operators import orders as O
from tidewater.streaming.keyed import KeyedTable
from tidewater.streaming.logs import SeenLines

#: How long a fact waits for its dimension row, on the clock of arriving lines.
PATIENCE = "INTERVAL 1 HOUR"


class EnrichedFacts:
    """Each order fact once: with its province's name if that came in time, else without.

    ``rules`` and ``provinces`` read these tables as they are now.  A fact whose
    province has no row yet waits; every batch looks again for all that wait, and
    writes down who still does.
    """

    COLUMNS = ["seq", "order_id", "province_id", "province_name", "order_status"]

    def __init__(self, spark: SparkSession, path: str, rules: Callable[[], DataFrame], provinces: Callable[[], DataFrame], patience: str = PATIENCE):
        self.rules, self.provinces, self.patience = rules, provinces, patience
        self.seen = SeenLines(spark, f"{path}/seen")
        fact = "seq long, order_id long, province_id long, province_name string, order_status string, arrival_ts timestamp, batch long"
        self.left = KeyedTable(spark, f"{path}/left", fact, ["seq"], lambda rows: rows)
        self.waiting = KeyedTable(spark, f"{path}/waiting", fact, [], self._last, bucket=F.lit(0))

    @staticmethod
    def _last(rows: DataFrame) -> DataFrame:
        """Who waited after the last batch; it wrote all of them."""
        last = rows.agg(F.max("batch").alias("last"))
        return rows.join(last, F.col("batch") == F.col("last"), "left_semi")

    def update(self, batch: int, lines: DataFrame) -> None:
        """Lets go of all facts that a batch of raw change lines completes or outlasts."""
        arrivals = lines.select("seq", "arrival_ts")
        fresh = lines.join(self.seen.unseen(batch, lines), "seq", "left_semi")
        routed = C.route(C.valid_changes(fresh), self.rules())
        new = O.dim_enrich(routed, self.provinces()).join(arrivals.dropDuplicates(["seq"]), "seq")
        # Batch numbers follow each other: whoever still waits is in the last one's rows.
        earlier = self.waiting.read(before=batch).filter(F.col("batch") == batch - 1).drop("province_name", "batch")
        names = self.provinces().select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
        facts = new.unionByName(earlier.join(names, "province_id", "left")).withColumn("batch", F.lit(batch).cast("long")).persist()
        now = lines.agg(F.max("arrival_ts")).first()[0]
        goes = F.col("province_name").isNotNull() | F.col("province_id").isNull() | (F.col("arrival_ts") < F.lit(now) - F.expr(self.patience))
        self.left.write(batch, facts.filter(goes))
        self.waiting.write(batch, facts.filter(~F.coalesce(goes, F.lit(False))))
        facts.unpersist()

    def current(self) -> DataFrame:
        """All facts so far, those that still wait without a name."""
        left = self.left.read()
        return left.unionByName(self.waiting.read().join(left.select("seq"), "seq", "left_anti")).select(*self.COLUMNS)
