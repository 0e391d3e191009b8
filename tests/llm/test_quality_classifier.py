"""The weak-label model, and the classifier on held-out annotations."""

import os

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import quality_classifier as Q


def test_labellers_are_weighed_by_how_often_they_agree():
    rng = np.random.default_rng(6)
    true = rng.random(5000) < 0.3
    say = lambda right: np.where(rng.random(5000) < right, np.where(true, Q.BAD, Q.GOOD), np.where(true, Q.GOOD, Q.BAD))
    noted = np.where(rng.random(5000) < 0.2, say(0.97), Q.ABSTAINS)
    answers = np.stack([say(0.9), say(0.85), say(0.8), say(0.55), noted], 1)
    found = Q.labeller_posterior(answers) > 0.5
    majority = (answers[:, :4] == Q.BAD).sum(1) > 2
    assert (found == true).mean() > max(0.93, (majority == true).mean())


def test_annotated_toxic_texts_stay_toxic():
    answers = np.array([[Q.GOOD] * 5] * 150 + [[Q.GOOD] * 4 + [Q.TOXIC]] * 12)
    bad = Q.labeller_posterior(answers)
    assert bad[:150].max() < 0.05 and bad[150:].min() > 0.9


def test_held_out_documents(spark, large_dir):
    docs = spark.read.parquet(os.path.join(large_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(large_dir, "labels.parquet"))
    out = Q.classify_quality(docs, labels.filter("doc_id % 4 > 0"), into="q").join(labels.filter("doc_id % 4 = 0"), "doc_id")
    kept = F.avg(F.col("q.kept").cast("int"))
    r = {(x.quality, x.toxic): x.kept for x in out.groupBy("quality", "toxic").agg(kept.alias("kept")).collect()}
    assert r[1, 0] > 0.99 and r[0, 0] < 0.05 and r[1, 1] < 0.3, r


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "word", "x"), (3, "word", "x"), (None, "w " * 9, "x")], "doc_id long, text string, quality string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    out = Q.classify_quality(docs, none).collect()
    assert len(out) == 5 and all(0 <= r.quality.bad <= 1 for r in out)
    odd = spark.createDataFrame([(1, None, None), (2, 0, None), (2, 0, None), (3, 1, 1), (9, 1, 0)], none.schema)
    assert Q.classify_quality(docs, odd).count() == 5
    assert Q.classify_quality(docs.limit(0), odd).count() == 0
