"""The routing rule table: cleaning, edits and search, as the rule editor does them.

Rules are keyed by ``(source_table, operate_type)``.  The functions work on a
keyed table of any size; an edit batch touches only the rows it names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changes import RULE_COLUMNS, column_list

KEY = ["source_table", "operate_type"]
# Default key column of a dimension table.
DEFAULT_PK = "id"
EDIT_ACTIONS = ["insert", "update", "delete"]


def _trim_to_null(c: Column) -> Column:
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t == F.lit(""), F.lit(None)).otherwise(t)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Clean the seven rule fields the way a saved rule is cleaned.

    Every field is trimmed and an empty field becomes null; then a null
    ``sink_pk`` becomes ``id``, and ``sink_columns`` entries are trimmed, empty
    entries dropped and the rest joined with ``,`` (so ``" , "`` becomes
    ``""``; a null list stays null).  Letter case is kept.
    """
    out = df
    for c in RULE_COLUMNS:
        out = out.withColumn(c, _trim_to_null(F.col(c)))
    out = out.withColumn("sink_pk", F.coalesce(F.col("sink_pk"), F.lit(DEFAULT_PK)))
    out = out.withColumn(
        "sink_columns",
        F.when(F.col("sink_columns").isNotNull(), F.array_join(column_list(F.col("sink_columns")), ",")),
    )
    return out


def check_unique_keys(df: DataFrame, what: str = "rules") -> DataFrame:
    """Fail the job when two rows share a key.

    A grouped count joined back on the key; the error surfaces when the result
    is computed, from the task that finds the duplicate.
    """
    dup = df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    flagged = df.join(dup, KEY, "left").withColumn(
        "_check",
        F.when(
            F.col("_n").isNotNull(),
            F.raise_error(F.concat(F.lit(f"two {what} share the key "), F.col(KEY[0]), F.lit(":"), F.col(KEY[1]))),
        ),
    )
    return flagged.filter(F.col("_check").isNull()).drop("_n", "_check")


def rules_normalize(rules: DataFrame) -> DataFrame:
    """Cleaned rules, one per input rule; two rules with one key is an error."""
    return check_unique_keys(normalize_columns(rules.select(*RULE_COLUMNS)))


def rule_search(rules: DataFrame, column: str, keyword: str | None) -> DataFrame:
    """Rules whose ``column`` contains ``keyword``, ignoring letter case.

    The keyword is trimmed; ``%`` and ``_`` in it act as wildcards.  A blank
    keyword returns every rule; a null value never matches.  Sorted by key.
    """
    out = rules.select(*RULE_COLUMNS)
    kw = (keyword or "").strip()
    if kw:
        out = out.filter(F.coalesce(F.col(column).ilike(f"%{kw}%"), F.lit(False)))
    return out.orderBy(*[F.col(k).asc_nulls_last() for k in KEY])


def rule_lookup(rules: DataFrame, keys: DataFrame) -> DataFrame:
    """Rules with the given full keys (a semi join)."""
    return rules.join(keys.select(*KEY), KEY, "left_semi")


def apply_rule_edits(spark: SparkSession, rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply a batch of rule edits in ``edit_id`` order.

    ``insert`` adds its row; ``update`` replaces the row at the old key with its
    new row, which may carry another key; ``delete`` removes the row at the old
    key.  Updating or deleting a missing key does nothing.  New and updated
    rows are cleaned as in :func:`normalize_columns`; untouched rows stay as
    stored.  An edit that would leave two rows with one key raises ValueError.

    Only the rows an edit names (at most two keys per edit) are brought
    together with the edit batch and replayed in order; the rest of the table
    passes through a single anti join.
    """
    cleaned = normalize_columns(
        edits.select("edit_id", "action", "old_source_table", "old_operate_type", *RULE_COLUMNS)
    ).withColumn("action", F.lower(F.regexp_replace("action", r"^\s+|\s+$", "")))
    # Old keys are addresses, matched as written.
    cleaned = cleaned.drop("old_source_table", "old_operate_type").join(
        edits.select("edit_id", "old_source_table", "old_operate_type"), "edit_id"
    )
    batch = sorted(cleaned.collect(), key=lambda r: r["edit_id"])

    touched = set()
    for e in batch:
        if e["action"] in ("update", "delete"):
            touched.add((e["old_source_table"], e["old_operate_type"]))
        if e["action"] in ("insert", "update"):
            touched.add((e["source_table"], e["operate_type"]))
    touched = {k for k in touched if k[0] is not None and k[1] is not None}
    key_df = spark.createDataFrame(sorted(touched), "source_table string, operate_type string")
    current = {(r["source_table"], r["operate_type"]): r.asDict() for r in rule_lookup(rules, key_df).collect()}

    for e in batch:
        action = e["action"]
        new_key = (e["source_table"], e["operate_type"])
        new_row = {c: e[c] for c in RULE_COLUMNS}
        if action == "insert":
            if new_key in current:
                raise ValueError(f"edit {e['edit_id']}: a rule with key {new_key} already exists")
            current[new_key] = new_row
        elif action == "update":
            old_key = (e["old_source_table"], e["old_operate_type"])
            if old_key in current:
                del current[old_key]
                if new_key in current:
                    raise ValueError(f"edit {e['edit_id']}: a rule with key {new_key} already exists")
                current[new_key] = new_row
        elif action == "delete":
            current.pop((e["old_source_table"], e["old_operate_type"]), None)
        else:
            raise ValueError(f"edit {e['edit_id']}: unknown action {action!r}")

    untouched = rules.select(*RULE_COLUMNS).join(key_df, KEY, "left_anti")
    final = spark.createDataFrame(
        [tuple(r[c] for c in RULE_COLUMNS) for r in current.values()],
        ", ".join(f"{c} string" for c in RULE_COLUMNS),
    )
    return untouched.unionByName(final)
