"""Repeating and leaving out documents so that sources reach target weights.

A source's target divided by its size says how often each of its documents is
taken on average, rarely a whole number.  The fractions are settled by pivotal
rounding: two documents trade words, one gaining what the other gives, until
one of them is taken or left out for good; chance decides the direction such
that every document keeps its expected share.  The source's sum never changes.

Documents trade within small blocks.  At most one per block stays undecided and
meets those of other blocks on the next level, so the tree of levels is as deep
as the logarithm of the largest source, however large one source is.  At its
root, the few documents still undecided and some that were held back for this
are rounded in turn, longest first, each so that the words taken stay nearest to
the words due.  What is left over is then a fraction of a short document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import free_name
from tidewater.sources.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix for each word of the sources, and the most that a source
#: gives for each of its own.
TOTAL = 1.5
MOST = 2.0
BLOCK = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """``source, source_size, documents, target`` from ``source, size``.

    Sources in the order of their code points, null last, take ``weights`` in
    turn and share ``total`` times all words.  No target exceeds ``most`` times
    its source; the excess goes to the others by weight.  That is the level at
    which the capped shares add up to the total, found in one pass over the
    sources by growing cap per weight.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    each = each.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place - 1, F.lit(len(weights))) + 1))
    each = each.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    tightest = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing)
    everything = tightest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = (F.sum("source_size").over(everything) * total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    each = each.withColumn("share", share)
    level = F.first(F.when(F.col("cap") >= F.col("share") * F.col("weight"), F.col("share")), ignorenulls=True).over(everything)
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return each.select("source", "source_size", "documents", target.alias("target"))


def _chance(*parts: Column | str) -> Column:
    """A fixed number from 0 to 1 for each row."""
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def _trade(state: Column, new: Column) -> Column:
    """One pivotal step between the undecided document and the next one."""
    a, b = state["open"], new
    a_more, a_less = (1 - a["part"]) * a["size"], a["part"] * a["size"]
    b_more, b_less = (1 - b["part"]) * b["size"], b["part"] * b["size"]
    gain, loss = F.least(a_more, b_less), F.least(a_less, b_more)
    rises = b["chance"] * (gain + loss) < loss
    decided = (a["part"] == 0) | (a["part"] == 1)
    a_part = (F.when(decided, a["part"])
              .when(rises, F.when(a_more <= b_less, 1.0).otherwise(a["part"] + gain / a["size"]))
              .otherwise(F.when(a_less <= b_more, 0.0).otherwise(a["part"] - loss / a["size"])))
    b_part = (F.when(decided, b["part"])
              .when(rises, F.when(b_less <= a_more, 0.0).otherwise(b["part"] - gain / b["size"]))
              .otherwise(F.when(b_more <= a_less, 1.0).otherwise(b["part"] + loss / b["size"])))
    a, b = a.withField("part", a_part), b.withField("part", b_part)
    done = (a["part"] == 0) | (a["part"] == 1)
    return F.struct(F.when(done, b).otherwise(a).alias("open"),
                    F.concat(state["closed"], F.array(F.when(done, a).otherwise(b))).alias("closed"))


def _round(state: Column, new: Column) -> Column:
    """Take or leave the next document, whichever leaves fewer words due."""
    due = state["due"] + new["part"] * new["size"]
    part = F.when(due * 2 >= new["size"], 1.0).otherwise(0.0)
    return F.struct((due - part * new["size"]).alias("due"), F.concat(state["closed"], F.array(new.withField("part", part))).alias("closed"))


def _in_blocks(rows: DataFrame, blocks: Column, decide) -> DataFrame:
    """``decide`` on the rows of each of so many ``blocks`` of a source, given as
    an array, longest documents first; the same columns with new ``part``s."""
    columns = [c for c in rows.columns if c != "source"]
    home = F.pmod(F.xxhash64(F.lit("block"), "chance"), blocks)
    row = F.struct((-F.col("size")).alias("longest"), *columns)
    packed = rows.groupBy("source", home.alias("home")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    decided = packed.select("source", F.explode(decide(F.col("rows"))).alias("r"))
    return decided.select("source", *(F.col(f"r.{c}").alias(c) for c in columns))


def trade(rows: Column) -> Column:
    """At most one of the documents is undecided afterwards."""
    start = F.struct(F.element_at(rows, 1).alias("open"), F.filter(rows, lambda r: F.lit(False)).alias("closed"))
    others = F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0)))
    return F.aggregate(others, start, _trade, lambda s: F.concat(s["closed"], F.array(s["open"])))


def round_in_turn(rows: Column) -> Column:
    start = F.struct(F.lit(0.0).alias("due"), F.filter(rows, lambda r: F.lit(False)).alias("closed"))
    return F.aggregate(rows, start, _round, lambda s: s["closed"])


def _identities(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``identity``, another one for each row.

    It comes from what a row holds, so that it does not depend on the order of
    reading; only rows that hold the same are told apart by their ``row``.
    """
    repeated = sizes.groupBy("content").count().filter("count > 1").select(F.col("content").alias("_repeated"))
    marked = sizes.join(repeated, F.col("content") == F.col("_repeated"), "left")
    tie = F.when(F.col("_repeated").isNotNull(), F.col("row"))
    return marked.withColumn("identity", F.xxhash64("content", tie)).drop("content", "_repeated")


def _mix_rows(docs: DataFrame, row: Column, key: str, source: str, text: str,
              weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST, seed: int = 0) -> DataFrame:
    """``row, key, size, source_size, target, copies``: one row per document."""
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(row.alias("row"), F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"),
                               F.xxhash64(key, source, text).alias("content")), "sizes")
    targets = stored(source_targets(sizes, weights, total, most), "targets")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    rows = (_identities(sizes).join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
            .select("source", "size", _chance(F.lit(seed), "identity").alias("chance"), "row", "key", "source_size", "target",
                    "documents", F.floor(rate).alias("whole"),
                    F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("part")))
    undecided = (F.col("part") > 0) & (F.col("part") < 1)
    # A few documents, an eighth at most, are kept to come near the target with.
    last = undecided & (_chance(F.lit("last"), "chance") * F.col("documents") < F.least(F.lit(BLOCK), F.col("documents") / 8))
    decided, held_back, open_rows = rows.filter(~undecided), rows.filter(last), rows.filter(undecided & ~last)
    per_block, left = BLOCK, targets.agg(F.max("documents")).first()[0] or 0
    while left > BLOCK:
        traded = stored(_in_blocks(open_rows, F.ceil(F.col("documents") / F.lit(float(per_block))), trade), "traded")
        decided, open_rows = decided.unionByName(traded.filter(~undecided)), traded.filter(undecided)
        per_block, left = per_block * BLOCK, -(-left // BLOCK)
    decided = decided.unionByName(_in_blocks(open_rows.unionByName(held_back), F.lit(1), round_in_turn))
    return decided.select("row", "key", "size", "source_size", "target", (F.col("whole") + F.col("part").cast("long")).alias("copies"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **how) -> DataFrame:
    """``key, size, source_size, target, copies, taken``: one row per document.

    ``size`` counts words, none in a null text; ``taken`` is ``copies`` times
    ``size``.  A source's taken words differ from its target by a fraction of one
    document.  Reruns agree.  Repeated rows and rows without a key are separate
    documents; a null source is a source of its own.  ``how`` may give
    ``weights``, ``total``, ``most`` and ``seed``.
    """
    mix = _mix_rows(docs, F.monotonically_increasing_id(), key, source, text, **how)
    return mix.select(F.col("key").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **how) -> DataFrame:
    """``docs`` with each document repeated as often as the mix takes it.

    The documents are stored with a number for each row, by which they meet
    their copies again: keys may be missing or repeated.
    """
    row, copies = free_name(docs, "row"), free_name(docs, "copies")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    taken = _mix_rows(numbered, F.col(row), key, source, text, **how).select(F.col("row").alias(row), F.col("copies").alias(copies))
    time = free_name(docs, "time")
    times = F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int"))).alias(time)
    return numbered.join(taken, row).select(*docs.columns, times).drop(time)
