"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on everything that the one
before it kept.  All but the last return the columns of ``documents``; every
result is written as Parquet in the shared work folder and read again, so that a
stage never recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.jobs import packed
from tidewater.llm.mixing import mixed_documents
from tidewater.llm.near_duplicates import keep_one_of_each
from tidewater.llm.quality_classifier import classify_quality
from tidewater.llm.secrets import redact_secrets
from tidewater.llm.texts import free_name
from tidewater.sources.stored import stored
from tidewater.sources.tables import read_table


def reject_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out what the classifier takes for junk or toxic text."""
    quality = free_name(docs, "quality")
    judged = classify_quality(docs, read_table(spark, folder, "labels"), into=quality)
    return judged.filter(F.col(quality)["kept"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts; keeps every document."""
    return redact_secrets(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their targets."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of one length, a row for each piece of a document."""
    return packed(docs)


STAGES = [
    ("reject bad documents", reject_bad_documents),
    ("drop near-duplicates", drop_near_duplicates),
    ("remove secrets", remove_secrets),
    ("mix sources", mix_to_target_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
