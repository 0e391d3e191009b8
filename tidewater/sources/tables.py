"""Reading the warehouse's stored tables.

Each table is Parquet under one folder, named ``<folder>/<name>.parquet``.
Reads go through ``spark.read.parquet`` so projections and filters reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_LOG_SCHEMA = "seq BIGINT, arrival_ts TIMESTAMP, value STRING"
DB_CHANGES_SCHEMA = "seq BIGINT, arrival_ts TIMESTAMP, value STRING"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Raw topic tables whose rows are parsed from JSON text.  Parsing is the most
# expensive step, so these are spread over every core even when they arrive in
# fewer file splits than that (a single large row group, say).
RAW_TABLES = {"app_log", "db_changes", "http_polls"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    if name in RAW_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the default parallelism when the scan yields
    fewer partitions; large inputs already have more splits than cores and are
    left as they are."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_stream_table(spark: SparkSession, folder: str, name: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, a file or a folder of part files,
    read as a stream; new part files are picked up as they arrive.

    The path is given as a pattern because Spark streams a plain path only when
    it is a folder.
    """
    return read_stream_path(spark, f"{folder.rstrip('/')}/{name}[.]parquet", schema, max_files_per_trigger)


def read_stream_path(spark: SparkSession, path: str, schema: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A directory of Parquet files read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
