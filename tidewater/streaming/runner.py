"""Starting streaming queries with checkpoints under the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import work_dir
from tidewater.sources.tables import APP_LOG_SCHEMA, DB_CHANGES_SCHEMA, read_stream_table


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source: its checkpoint and outputs.

    Running the same job on the same source again resumes from the checkpoint.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{job}-{tag}"


def app_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream_table(spark, folder, "app_log", APP_LOG_SCHEMA, max_files_per_trigger)


def db_changes_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream_table(spark, folder, "db_changes", DB_CHANGES_SCHEMA, max_files_per_trigger)


def run_to_parquet(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                   available_now: bool = True, partition_by: list[str] | None = None) -> StreamingQuery:
    """Write a streaming result to Parquet files (exactly once through the
    file sink's log) and start the query."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def finish(q: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, however long its
    backlog; raise its error."""
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def still_open(spark: SparkSession, checkpoint: str, values: str) -> DataFrame:
    """What a stopped query's aggregate has not emitted yet.

    One row per key, with the key's columns and the state's, which ``values``
    names and types in order (a DDL string).
    """
    held = spark.read.format("state-metadata").load(checkpoint).filter(F.col("operatorName") == "stateStoreSave").first()
    state = spark.read.format("statestore").option("operatorId", held.operatorId).load(checkpoint)
    return state.select("key.*", F.col("value").cast(f"struct<{values}>").alias("_v")).select("*", "_v.*").drop("_v")
