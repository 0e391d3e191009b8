"""The whole warehouse, written layer by layer from the raw tables.

Every build writes its tables into a folder of its own and lists them in the
catalog last.  Readers take the newest listed build (:func:`built_tables`), so
they never see half a build, and building again replaces the tables instead of
adding to them.  Older builds stay until the folder's owner removes them.

A later layer reads the tables of an earlier one where those hold what it needs.
"""

from __future__ import annotations

import hashlib
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators import changes as C
from tidewater.operators import logs as L
from tidewater.operators import orders as O
from tidewater.operators import summaries as S
from tidewater.operators import visitors as V
from tidewater.session import work_dir
from tidewater.sources.archive import archive_rows
from tidewater.sources.http_feed import unwrap_polls
from tidewater.sources.stored import stored
from tidewater.sources.tables import read_table

CATALOG = "layer string, table_name string, row_count bigint, path string"
RECORD_KINDS = ["error", "start", "display", "page"]


def build_warehouse(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write all tables from the raw ones in ``folder`` below ``target``; returns
    the build's catalog: ``layer, table_name, row_count, path``, rows counted as
    read back.

    * ``ods``: raw lines by arrival day, and polled records with their key.
    * ``dwd``: error records whole, start records without ``err``, page records
      without ``err`` and ``displays``, and displays.
    * ``fact``: a table per topic with the kept data alone.
    * ``dim``: a table per dimension, all columns text.
    * ``dwm``: unique visitors, bounces and joined orders.
    * ``dws``: the four summaries by day.
    * ``rejects``: whatever the other layers leave out, with the reason.
    """
    logs, changes, polls, rules, provinces = (
        read_table(spark, folder, t) for t in ("app_log", "db_changes", "http_polls", "route_rules", "provinces"))
    # Every layer reads the lines as parsed once.
    lines, changes = stored(L.log_records(logs, keep_value=True), "log-records"), stored(C.change_records(changes), "change-records")
    build = f"build={time.time_ns()}"
    root = f"{target}/tables/{build}"
    counts: list[DataFrame] = []

    def count(layer: str, name: str, path: str, rows: DataFrame) -> None:
        counts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", F.lit(path).alias("path")))

    def save(layer: str, name: str, df: DataFrame, *by: str, mode: str = "error") -> DataFrame:
        path = f"{root}/{layer}/{name}"
        df.write.mode(mode).partitionBy(*by).parquet(path)
        rows = spark.read.schema(df.schema).parquet(path)
        count(layer, name, path, rows)
        return rows

    polled = unwrap_polls(polls)
    save("ods", "log_archive", archive_rows(logs), "dt")
    save("ods", "http_feed_ingest", polled.records)

    # All kinds of records leave one pass over the lines, a folder for each.
    records = L.repair_is_new(L.valid_records(lines, keep_value=True))
    split = L.split_rows(records, extra=["value", "dt", "last_page_id"]).withColumn("value", L.output_record(F.col("kind"), F.col("value")))
    split.write.partitionBy("kind").parquet(f"{root}/dwd")
    split = spark.read.schema(split.schema).parquet(f"{root}/dwd")
    for kind in RECORD_KINDS:
        count("dwd", kind, f"{root}/dwd/kind={kind}", split.filter(F.col("kind") == kind))
    pages = split.filter(F.col("kind") == "page")

    facts = C.fact_messages(C.route(C.valid_changes(changes), rules)).select("topic", "value")
    facts.write.partitionBy("topic").parquet(f"{root}/fact")
    counts.append(spark.read.schema(facts.schema).parquet(f"{root}/fact").groupBy("topic").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("fact").alias("layer"), F.col("topic").alias("table_name"), "row_count", F.lit(f"{root}/fact").alias("path")))

    cells = stored(C.dimension_upsert(changes, rules), "dimension-cells")
    for spec in C.dimension_specs_ok(rules).collect():  # no more than there are rules
        table = C.dimension_snapshot(cells, spec.sink_table, list(spec.columns), spec.pk)
        # The table exists with its columns before its first rows.
        spark.createDataFrame([], table.schema).write.parquet(f"{root}/dim/{spec.sink_table}")
        save("dim", spec.sink_table, table, mode="append")

    save("dwm", "daily_unique_visitors", V.daily_unique_visitors(pages))
    save("dwm", "bounces", V.bounces(pages))
    save("dwm", "order_latest", O.order_latest(changes))
    wide = save("dwm", "order_wide", O.order_wide(changes))
    save("dwm", "payment_wide", O.payment_wide(O.payments(changes), wide))

    summaries = {
        "visitor_stats": S.visitor_stats(lines), "product_stats": S.product_stats(lines, changes),
        "province_stats": S.province_stats(wide, provinces), "keyword_stats": S.keyword_stats(lines),
    }
    for name, summary in summaries.items():
        save("dws", name, summary.withColumn("dt", J.utc_date(F.unix_millis("stt"))), "dt")

    save("rejects", "log_rejects", L.log_rejects(lines))
    save("rejects", "change_rejects", C.change_rejects(changes))
    save("rejects", "unrouted_changes", C.unrouted_changes(changes, rules))
    save("rejects", "http_feed_rejects", polled.rejects)

    catalog = f"{target}/catalog/{build}"
    reduce(DataFrame.unionByName, counts).coalesce(1).write.parquet(catalog)
    return spark.read.schema(CATALOG).parquet(catalog)


def built_tables(spark: SparkSession, target: str) -> DataFrame:
    """The catalog of the newest complete build below ``target``."""
    builds = spark.read.schema(f"{CATALOG}, build bigint").parquet(f"{target}/catalog")
    newest = builds.agg(F.max("build")).first()[0]
    return builds.filter(F.col("build") == newest).drop("build")


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse of ``folder`` in the shared work folder and report
    each table's rows: ``layer, table_name, row_count``."""
    tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return build_warehouse(spark, folder, f"{work_dir(spark)}/warehouse-{tag}").drop("path")
