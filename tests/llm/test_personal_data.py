"""Personal-data spans.  All addresses and numbers here are made up."""

import os
import random
import re
import time
from unittest import mock

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import personal_data as P
from tidewater.llm.boosting import BoostedTrees, Examples
from tidewater.llm.spans import Covered


def kinds(text):
    return [(k, text[a:b]) for k, a, b in P.ordered(P.known_spans(text), P.KINDS)]


def test_known_forms():
    card = "4111 1111 1111 1111"
    assert kinds(f"é ann.b@mail.example.com, 10.0.0.255, {card}; +1 (555) 010-9999.") == [
        ("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", card), ("phone", "+1 (555) 010-9999")]
    assert kinds("a@b, 10.0.0.256, 4111 1111 1111 1112, +1 23, 1.2.3") == []
    assert kinds("1.2.3.4.5.6.7.8") == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert kinds("0" * 5000 + ".1.1.1") == [("ip", "0" * 5000 + ".1.1.1")]


def test_emails_equal_a_plain_search():
    rng = random.Random(4)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choice("ab.@@_- é") for _ in range(rng.randint(0, 24)))
        assert [s[1:] for s in P.emails(text)] == [m.span() for m in plain.finditer(text)], text


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 16, (4000, 6))
    y = ((x[:, 1] > 7) ^ (x[:, 4] > 3)).astype(int)
    model = BoostedTrees().fit(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_threshold_keeps_its_precision():
    p, y = np.array([0.9, 0.8, 0.8, 0.5, 0.1]), np.array([1, 1, 0, 1, 0])
    assert P.calibrated(p, y, 0.75) == 0.5
    assert P.calibrated(p, y, 0.9) == 0.9
    assert P.calibrated(p[4:], y[4:], 0.9) > 1


def test_ranker_holds_out_of_sample(spark, large_dir):
    docs = spark.read.parquet(os.path.join(large_dir, "documents.parquet"))
    model, least = P.fit_ranker(docs.filter("doc_id % 2 = 0"))
    right = wrong = missed = 0
    for row in docs.filter("doc_id % 2 = 1").select("text").collect():
        text = row.text or ""
        known = Covered(P.known_spans(text))
        for c in P.candidates(text):
            taken = model.predict(np.array([P.features(text, c)]))[0] >= least
            true = known.meets(*c[1:])
            right, wrong, missed = right + (taken and true), wrong + (taken and not true), missed + (true and not taken)
    assert right / (right + wrong) > 0.9 and right / (right + missed) > 0.8, (right, wrong, missed)


def test_disguised_forms_are_found_however_common(spark, mid_dir):
    """Half of the made-up sentences stand in the table that the trees learn from."""
    rng, names = random.Random(7), ["ann", "b.lee", "carl_99", "dora-k", "emil"]
    hidden = [lambda: f"{rng.choice(names)} at {rng.choice(['mail', 'my-post', 'web2'])} dot org", lambda: f"{rng.choice(names)} [at] mail.example.com",
              lambda: f"0{rng.randrange(20, 99)} {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}"]
    plain = [lambda: f"order {rng.randrange(10**9, 10**10)}", lambda: f"since {rng.randrange(1900, 2030)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}",
             lambda: f"{rng.choice(names)} at noon", lambda: f"version {rng.randrange(9)}.{rng.randrange(99)}.{rng.randrange(9999)}"]
    sentence = lambda forms, i: f"For questions about it write to {forms[i % len(forms)]()} before the week ends."
    made = [(10**6 + i, sentence(hidden, i)) for i in range(1500)]
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "text")
    model, least = P.fit_ranker(docs.unionByName(spark.createDataFrame(made, "doc_id long, text string")))
    scan = P.scanner(model, least)
    found = [[bool(scan(sentence(hidden, form))) for _ in range(200)] for form in range(3)]
    wrong = [sum(bool(scan(sentence(plain, form))) for _ in range(150)) for form in range(4)]
    right = sum(map(sum, found))
    assert all(sum(f) >= 160 for f in found) and right / (right + sum(wrong)) > 0.9, ([*map(sum, found)], wrong)


def test_every_document_teaches_or_checks(spark):
    """One made-up text of many candidates, and many texts of one."""
    texts = [" ".join(f"a{i}@mail.example.com or {i}.5.2026-03" for i in range(900)), *["call +1 555 010 9999"] * 25_000]
    docs = spark.range(len(texts), numPartitions=4).withColumn("text", F.when(F.col("id") == 0, texts[0]).otherwise(texts[1]))
    seen = []

    class Trees(BoostedTrees):
        def grow(self, total):
            seen.append(total(Examples.counts))
            return super().grow(total)

    one = [sum(n) for n in zip(*[x[1:] for x in P.examples(texts[1])])]
    first = [sum(n) for n in zip(*[x[1:] for x in P.examples(texts[0])])]
    learn = docs.filter(F.pmod(F.xxhash64("id"), F.lit(4)) != 0)
    with mock.patch.object(P, "BoostedTrees", Trees):
        P.fit_ranker(docs, "id")
    times, long = learn.filter("id > 0").count(), learn.filter("id = 0").count()
    assert sum(first) > 900 * 5 and seen[0].tolist() == [times * a + long * b for a, b in zip(one, first)]


def test_trees_are_the_same_however_examples_are_dealt():
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 16, (3000, 5)), rng.integers(0, 2, 3000)
    dealt = [Examples(x[part], 1 - y[part], y[part]) for part in np.array_split(rng.permutation(3000), 7)]
    assert (BoostedTrees().fit(x, y).predict(x) == BoostedTrees().grow(lambda look: sum(map(look, dealt))).predict(x)).all()


def test_time_grows_with_the_text_only():
    rng = random.Random(9)
    def seconds(n):
        text = "".join(f"{rng.randrange(256)}.{rng.randrange(256)}.7.{i % 256} a{i}@mail.example.com 2026-03-{i % 28} 07:11:{i % 60}\n" for i in range(n))
        began = time.perf_counter()
        P.scanner(BoostedTrees(trees=2).fit(np.zeros((4, 18), int), np.array([0, 1, 0, 1])), 2.0)(text)
        return time.perf_counter() - began
    assert seconds(16_000) < 8 * seconds(4_000)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "é a@b.c", 1), (3, "é a@b.c", 1)], "doc_id long, text string, personal int")
    got = sorted((r.doc_id, [tuple(s) for s in r.personal.spans]) for r in P.find_personal_data(docs).collect())
    assert got == [(1, []), (2, []), (3, [("email", 2, 7)]), (3, [("email", 2, 7)])]
    assert P.find_personal_data(docs.limit(0)).count() == 0
