"""Database change records: validation, rule-driven routing and dimension upserts.

A change record is a JSON envelope ``{database, table, type, data, old, ...}``
read from the binlog topic.  Valid records are matched to the routing rule of
their exact ``(table, type)``; the rule says which ``data`` keys to keep and
whether the record feeds a dimension table (``sink_type = 'hbase'``) or a fact
topic (anything else, null included).

The rule table is small and configuration-sized; it is joined without a
broadcast hint so Spark picks a broadcast only when its measured size is under
the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J

# Reasons a change line is rejected, in the order they are tested.
CHANGE_REJECT_REASONS = ["not_object", "no_data", "no_table_or_type"]
# Sink type naming a dimension table; every other value routes to a fact topic.
DIMENSION_SINK = "hbase"
# Allowed dimension table names (they become folder and table names).
TABLE_NAME = r"^[A-Za-z0-9_]+$"

RULE_COLUMNS = [
    "source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend",
]


def change_records(db_changes: DataFrame) -> DataFrame:
    """Parse change lines: ``seq, arrival_ts, reason`` (null when valid),
    ``source_table, operate_type``, ``data`` as ``map<string,variant>`` and
    ``value`` (the line).  Lines parsed before pass as they are."""
    if "reason" in db_changes.columns:
        return db_changes
    parsed = J.with_parsed(db_changes.select("seq", "arrival_ts", "value"), "value")
    # The data object is read as a map once; the cast succeeds exactly when
    # ``data`` is a JSON object, which is also the validity test.
    parts = parsed.select(
        "seq", "arrival_ts", "value", "_v",
        F.try_variant_get(F.col("_v"), "$.data", "map<string,variant>").alias("data"),
        J.field(F.col("_v"), "$.table").alias("_table"),
        J.field(F.col("_v"), "$.type").alias("_type"),
    )
    reason = (
        F.when(F.col("_v").isNull() | ~J.looks_like_object(F.col("value")), F.lit("not_object"))
        .when(F.col("data").isNull(), F.lit("no_data"))
        .when(J.is_absent(F.col("_table")) | J.is_absent(F.col("_type")), F.lit("no_table_or_type"))
    )
    return parts.select(
        "seq",
        "arrival_ts",
        "value",
        reason.alias("reason"),
        J.text(F.col("_table")).alias("source_table"),
        J.text(F.col("_type")).alias("operate_type"),
        "data",
    )


def valid_changes(db_changes: DataFrame) -> DataFrame:
    return change_records(db_changes).filter(F.col("reason").isNull()).drop("reason")


def change_rejects(db_changes: DataFrame) -> DataFrame:
    """Every change line that fails validation: ``seq, reason, value``."""
    recs = change_records(db_changes)
    return recs.filter(F.col("reason").isNotNull()).select("seq", "reason", "value")


def rule_keys(rules: DataFrame) -> DataFrame:
    """Rules as stored, one row per key (copies of a row collapse)."""
    return rules.select(*RULE_COLUMNS).dropDuplicates(["source_table", "operate_type"])


def column_list(sink_columns: Column) -> Column:
    """The kept column names: split on commas, trimmed, empty entries dropped."""
    parts = F.transform(F.split(sink_columns, ","), lambda c: F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda c: c != F.lit(""))


def keep_columns(data: Column, sink_columns: Column) -> Column:
    """Keep the ``data`` keys listed in ``sink_columns`` (case-sensitive).

    A null or empty list keeps every key; a list of only blanks and commas
    keeps none.
    """
    keep_all = sink_columns.isNull() | (sink_columns == F.lit(""))
    cols = column_list(sink_columns)
    return F.when(keep_all, data).otherwise(F.map_filter(data, lambda k, _: F.array_contains(cols, k)))


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Valid changes matched to their rule by exact ``(table, type)``.

    Adds ``kind`` (``dimension`` or ``fact``), the rule's ``sink_table``,
    ``sink_pk`` and ``sink_columns``, and ``kept``: the data restricted to the
    listed columns.
    """
    r = rule_keys(rules)
    joined = changes.join(r, ["source_table", "operate_type"], "inner")
    kind = F.when(F.col("sink_type").eqNullSafe(DIMENSION_SINK), F.lit("dimension")).otherwise(F.lit("fact"))
    return joined.withColumn("kind", kind).withColumn("kept", keep_columns(F.col("data"), F.col("sink_columns")))


def change_routing(db_changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Routed changes: ``seq, source_table, operate_type, kind, sink_table, data``
    with ``data`` the kept object as JSON text (explicit nulls kept)."""
    routed = route(valid_changes(db_changes), rules)
    return routed.select(
        "seq", "source_table", "operate_type", "kind", "sink_table",
        F.to_json(F.col("kept")).alias("data"),
    )


def unrouted_changes(db_changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Valid changes that no rule matches: ``seq, source_table, operate_type``."""
    keys = rule_keys(rules).select("source_table", "operate_type")
    valid = valid_changes(db_changes).select("seq", "source_table", "operate_type")
    return valid.join(keys, ["source_table", "operate_type"], "left_anti").select(
        "seq", "source_table", "operate_type"
    )


def fact_messages(routed: DataFrame) -> DataFrame:
    """Fact rows as topic messages: ``topic`` (the rule's sink table) and ``value``,
    the kept data alone as JSON.  Rows with a null or blank topic are skipped."""
    facts = routed.filter((F.col("kind") == F.lit("fact")) & F.col("kept").isNotNull())
    facts = facts.filter(F.col("sink_table").isNotNull() & (F.trim(F.col("sink_table")) != F.lit("")))
    return facts.select("seq", F.col("sink_table").alias("topic"), F.to_json("kept").alias("value"))


# ---------------------------------------------------------------- dimensions


def dimension_table_specs(rules: DataFrame) -> DataFrame:
    """Each dimension table's key, columns and options, with an ``error`` column.

    One row per distinct ``sink_table`` among ``hbase`` rules; when several
    rules name a table, the one with the smallest ``(source_table,
    operate_type)`` decides.  ``pk`` is its trimmed ``sink_pk`` (``id`` when
    blank); ``columns`` its column list.  ``error`` is set when the name is not
    made of ASCII letters, digits and underscores, or the key is not a column.
    """
    dims = rule_keys(rules).filter(F.col("sink_type").eqNullSafe(DIMENSION_SINK))
    first = dims.groupBy("sink_table").agg(
        F.min_by(
            F.struct("sink_pk", "sink_columns", "sink_extend"),
            F.struct("source_table", "operate_type"),
        ).alias("r")
    )
    pk = F.regexp_replace(F.col("r.sink_pk"), r"^\s+|\s+$", "")
    pk = F.when(pk.isNull() | (pk == F.lit("")), F.lit("id")).otherwise(pk)
    specs = first.select(
        "sink_table",
        pk.alias("pk"),
        F.coalesce(column_list(F.col("r.sink_columns")), F.array().cast("array<string>")).alias("columns"),
        F.col("r.sink_extend").alias("extend"),
    )
    error = (
        F.when(~F.coalesce(F.col("sink_table").rlike(TABLE_NAME), F.lit(False)), F.lit("bad_table_name"))
        .when(~F.array_contains("columns", F.col("pk")), F.lit("pk_not_in_columns"))
    )
    return specs.withColumn("error", error)


def dimension_specs_ok(rules: DataFrame) -> DataFrame:
    """The usable dimension specs: ``sink_table, pk, columns, extend``."""
    return dimension_table_specs(rules).filter(F.col("error").isNull()).drop("error")


def dimension_changes(db_changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Routed dimension changes: ``seq, arrival_ts, sink_table, pk, cells``.

    ``cells`` maps each kept column to the text of its value as written in the
    line (strings as they are, numbers as written, booleans ``true``/``false``;
    null for an explicit JSON null).  Changes whose key is missing or null are
    left out (see :func:`dimension_rejects`).
    """
    routed = route(valid_changes(db_changes), rules).filter(F.col("kind") == F.lit("dimension"))
    pk_name = F.regexp_replace(F.col("sink_pk"), r"^\s+|\s+$", "")
    pk_name = F.when(pk_name.isNull() | (pk_name == F.lit("")), F.lit("id")).otherwise(pk_name)
    # Value text comes from a parse that leaves numbers as written; the variant
    # map gives the kept key set.
    texts = J.texts_as_written(F.col("value"), "struct<data:map<string,string>>")["data"]
    kept_keys = F.map_keys(F.col("kept"))
    cells = F.transform_values(F.map_filter(texts, lambda k, _: F.array_contains(kept_keys, k)), lambda _, v: J.as_written(v))
    kept = routed.select("seq", "arrival_ts", "sink_table", pk_name.alias("_pk"), cells.alias("cells"))
    return kept.select("seq", "arrival_ts", "sink_table", F.try_element_at("cells", "_pk").alias("pk"), "cells").filter(F.col("pk").isNotNull())


def dimension_cells(db_changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Routed dimension changes as one row per column that they bring:
    ``seq, sink_table, pk, column_name, value``."""
    changes = dimension_changes(db_changes, rules)
    return changes.select("seq", "sink_table", "pk", F.explode("cells").alias("column_name", "value"))


def dimension_rejects(db_changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Routed dimension changes without a usable key."""
    routed = route(valid_changes(db_changes), rules).filter(F.col("kind") == F.lit("dimension"))
    pk_name = F.regexp_replace(F.col("sink_pk"), r"^\s+|\s+$", "")
    pk_name = F.when(pk_name.isNull() | (pk_name == F.lit("")), F.lit("id")).otherwise(pk_name)
    key = F.try_variant_get(F.try_element_at(F.col("kept"), pk_name), "$", "string")
    return routed.filter(key.isNull()).select("seq", "sink_table", F.lit("no_key").alias("reason"))


def upsert_cells(current: DataFrame | None, cells: DataFrame) -> DataFrame:
    """Merge new cells into the current ones: per ``(sink_table, pk, column_name)``
    the value of the largest ``seq`` wins.

    Keeping ``seq`` with every cell makes the merge order-free: applying changes
    in two batches split anywhere, or one batch twice, gives the same rows.
    """
    cols = ["seq", "sink_table", "pk", "column_name", "value"]
    allc = cells.select(*cols) if current is None else current.select(*cols).unionByName(cells.select(*cols))
    latest = allc.groupBy("sink_table", "pk", "column_name").agg(
        F.max_by(F.struct("value", "seq"), F.col("seq")).alias("w")
    )
    return latest.select("w.seq", "sink_table", "pk", "column_name", "w.value")


def dimension_upsert(db_changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Latest value of every column of every dimension row:
    ``sink_table, pk, column_name, value``."""
    return upsert_cells(None, dimension_cells(db_changes, rules)).drop("seq")


def dimension_snapshot(cells: DataFrame, sink_table: str, columns: list[str], pk: str) -> DataFrame:
    """One dimension table as a wide all-string table: one row per key and one
    column per spec column."""
    t = cells.filter(F.col("sink_table") == F.lit(sink_table))
    wide = t.groupBy("pk").pivot("column_name", columns).agg(F.first("value"))
    others = [c for c in columns if c != pk]
    return wide.select(F.col("pk").alias(pk), *[F.col(c).cast("string") for c in others])
