"""One training example for every assistant turn of a conversation.

A turn is written as ``<|role|>text<|end|>``.  An example is everything up to and
including one assistant turn, and only that turn's text is trained on.
``prefix_examples`` gives what each example adds to the one before, which is
compact to keep; ``with_context`` writes the examples out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without ``<|`` and ``|>``, so that it can't imitate the template."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                    role: str = "role", text: str = "text", trained: str = "assistant") -> DataFrame:
    """``conversation, example, added, loss_start, loss_chars, context_chars``.

    One row per turn of the role ``trained``, counted from 1 by ``turn``.  The
    trained text lies in ``added`` from the character ``loss_start`` (from 0)
    on; ``context_chars`` is the length of everything before ``added``.  Turns
    after the last reply follow in a row without trained text (``loss_chars``
    null).  Null roles and texts count as empty; turns with equal numbers go by
    role and text; null numbers come first; repeated rows are separate turns.
    """
    # The names that rows go by here can't meet those of other columns.
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    replies = F.col("role") == trained
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = rows.select(
        "conv", replies.alias("replies"), F.row_number().over(order).alias("place"),
        F.coalesce(F.sum(replies.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>")).alias("head"), escaped(F.col("text")).alias("body"))
    turns_added = F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("written"))))
    added = rows.groupBy("conv", (F.col("before") + 1).alias("example")).agg(
        F.array_join(F.transform(turns_added, lambda t: t["written"]), "").alias("added"),
        F.max(F.when(F.col("replies"), F.char_length("body"))).cast("long").alias("loss_chars"))
    so_far = Window.partitionBy("conv").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    return added.select(
        F.col("conv").alias(conversation), "example", "added",
        (F.char_length("added") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars",
        F.coalesce(F.sum(F.char_length("added").cast("long")).over(so_far), F.lit(0)).alias("context_chars"))


def with_context(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``conversation, example, text, loss_start, loss_chars``: the examples written out.

    ``text`` begins with the conversation's first turn, so the result grows with
    the square of a conversation's turns.  What follows the last reply is one
    more text, with nothing to train on (``loss_chars`` null).
    """
    before = Window.partitionBy(conversation).orderBy("example").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return examples.select(
        conversation, "example", F.array_join(F.collect_list("added").over(before), "").alias("text"),
        (F.col("context_chars") + F.col("loss_start")).alias("loss_start"), "loss_chars")


def read_back(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of each conversation, read from its written examples alone.

    ``n_turns`` and ``turns_sha256`` cover every turn (role, line break, text,
    line break); ``loss_chars`` and ``loss_sha256`` the trained texts, each
    once; ``formatted_chars`` the length of all examples.
    """
    trained = F.expr("substring(text, cast(loss_start + 1 as int), cast(loss_chars as int))")
    is_example = F.col("loss_chars").isNotNull()
    rows = examples.select(
        F.col(conversation).alias("conv"), "example", "text", F.when(is_example, unescaped(trained)).alias("reply"),
        F.when(is_example, F.char_length("text")).alias("whole"))
    joined = rows.groupBy("conv").agg(
        F.max_by("text", "example").alias("text"), F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.coalesce(F.sum("whole"), F.lit(0)).alias("formatted_chars"))
    turns = F.filter(F.split("text", r"<\|end\|>"), lambda t: t != "")
    spoken = F.array_join(F.transform(turns, lambda t: F.concat(
        unescaped(F.substring_index(F.substring(t, 3, 2**31 - 1), "|>", 1)), F.lit("\n"),
        unescaped(F.regexp_replace(t, r"(?s)^<\|.*?\|>", "")), F.lit("\n"))), "")
    replies = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    return joined.select(
        F.col("conv").alias(conversation), F.size(turns).cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length(replies).cast("long").alias("loss_chars"), F.sha2(replies, 256).alias("loss_sha256"), "formatted_chars")
