"""Change routing as a stream.

Each batch is validated, routed and split: rejected lines go to a quarantine
folder, unrouted changes to a report, facts to one topic folder per sink table,
and dimension cells into a table that a batch changes only where its own rows lie.

Every batch reads the rule table anew, so edited rules hold from the next batch
on, without a restart.  The rules that a batch first saw are kept: when it is
repeated after a stop, its changes go where they went before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import changes as C
from tidewater.streaming.keyed import KeyedTable, newest


def last_version(rows: DataFrame) -> DataFrame:
    """The rules of the latest batch; a rule table is small."""
    latest = F.max("batch").over(Window.partitionBy())
    return rows.withColumn("latest", latest).filter("batch = latest").drop("latest")


class ChangeRouting:
    """Facts, dimensions and what is left out of a change stream, below ``path``.

    ``rules`` reads the rule table as it is now.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Callable[[], DataFrame]):
        self.path, self.rules = path, rules
        columns = ", ".join(f"{c} string" for c in C.RULE_COLUMNS)
        self.versions = KeyedTable(spark, f"{path}/rules", f"{columns}, batch long", [], last_version, bucket=F.lit(0))
        # The cells of one dimension row lie in one bucket.
        self.dimensions = KeyedTable(
            spark, f"{path}/dimensions", "seq long, sink_table string, pk string, column_name string, value string",
            ["sink_table", "pk"], newest("seq", "sink_table", "pk", "column_name"))

    def rules_of(self, batch: int) -> DataFrame:
        """The rules that a batch first saw."""
        self.versions.write(batch, self.rules().withColumn("batch", F.lit(batch).cast("long")))
        return self.versions.read(before=batch + 1).drop("batch")

    def update(self, batch: int, lines: DataFrame) -> None:
        """Routes one batch of raw change lines."""
        lines = lines.persist()
        try:
            rules = self.rules_of(batch)
            C.change_rejects(lines).write.mode("overwrite").parquet(f"{self.path}/rejects/batch={batch}")
            C.unrouted_changes(lines, rules).write.mode("overwrite").parquet(f"{self.path}/unrouted/batch={batch}")
            facts = C.fact_messages(C.route(C.valid_changes(lines), rules)).select("topic", "value")
            facts.write.mode("overwrite").partitionBy("topic").parquet(f"{self.path}/facts/batch={batch}")
            self.dimensions.write(batch, C.dimension_cells(lines, rules))
        finally:
            lines.unpersist()

    def cells(self) -> DataFrame:
        """The newest value of every column of every dimension row, with its ``seq``."""
        return self.dimensions.read()

    def tables(self) -> dict[str, DataFrame]:
        """Each dimension table by name, all columns text."""
        specs = C.dimension_specs_ok(self.rules()).collect()  # no more than there are rules
        return {s.sink_table: C.dimension_snapshot(self.cells(), s.sink_table, list(s.columns), s.pk) for s in specs}
