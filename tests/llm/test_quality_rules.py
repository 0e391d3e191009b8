"""Text measures by a plain reading, and the likelihood-ratio verdict on held-out rows."""

import os
import random
import re

from pyspark.sql import functions as F

from tidewater.llm import quality_rules as Q


def plain(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, earlier, dup = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in earlier
            earlier.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_measures_equal_a_plain_reading():
    rng = random.Random(3)
    parts = ["a", "b", "é", "\x85", " x", "##", "<|>", " ", "  ", "\n", "\n", "\t", "\x1c"]
    for _ in range(400):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60)))
        assert Q.measure(text) == plain(text), repr(text)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (3, "x"), (None, "word " * 40)], "doc_id long, text string")
    docs = docs.withColumn("quality", F.lit("clash"))
    out = Q.judge_quality(docs, docs.select("doc_id").limit(0)).select("doc_id", "quality.*").collect()
    assert len(out) == 5 and not any(r.kept for r in out)
    assert Q.judge_quality(docs.limit(0), docs.select("doc_id")).count() == 0


def test_every_trusted_document_is_counted(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    trusted = Q.trusted_documents(docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))
    extra = spark.createDataFrame([(None, "word")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in Q.count_ngrams(docs.union(extra), trusted).collect()] == [(30_001, 30_000)]


def test_clean_held_out_documents_stay_and_junk_goes(spark, large_dir):
    docs = spark.read.parquet(os.path.join(large_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(large_dir, "labels.parquet"))
    trusted = Q.trusted_documents(labels.filter("doc_id % 2 = 0"))
    good, bad = labels["quality"] == 1, labels["quality"] == 0
    kept = F.col("q.kept").cast("int")
    out = Q.judge_quality(docs, trusted, into="q").join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("q.n_words >= 10")
    r = out.agg(F.avg(F.when(good & (F.col("toxic") == 0), kept)).alias("clean"), F.avg(F.when(bad, kept)).alias("junk")).first()
    assert r.clean > 0.98 and r.junk < 0.1, r
