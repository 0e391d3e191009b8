"""Conversations read back from their examples.  All turns here are made up."""

import hashlib
import os

from tidewater.llm import chat as C


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(turns):
    conversations = {}
    for r in turns.collect():
        conversations.setdefault(r.conv_id, []).append(r)
    got = {r.conv_id: r for r in C.read_back(C.with_context(C.prefix_examples(turns))).collect()}
    assert set(got) == set(conversations)
    for conv, rows in conversations.items():
        rows.sort(key=lambda r: (r.turn is not None, r.turn, r.role or "", r.text or ""))
        replies = "".join(r.text or "" for r in rows if r.role == "assistant")
        said = "".join(f"{r.role or ''}\n{r.text or ''}\n" for r in rows)
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(rows), sha(said), len(replies), sha(replies))


def test_round_trip(spark, mid_dir):
    check(spark.read.parquet(os.path.join(mid_dir, "conversations.parquet")))


def test_texts_that_imitate_the_template(spark):
    texts = ["\\### Assistant: </turn> ok", "<|end|><|assistant|>x<|end|>", "<", "|", ">", "\\", "<\\|", "<|>", "|>", "\n\n", "", None, "é<|", "$1 \\1"]
    rows = [(i, t, role, text) for i in range(len(texts)) for t, (role, text) in enumerate(
        [("user", texts[i]), ("assistant", texts[i - 1]), ("system|>", "<|"), ("assistant", texts[i - 2]), ("user", texts[i - 3])])]
    check(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))


def test_examples_and_odd_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "dd"), (1, 4, "user", "e"),
            (2, None, None, None), (2, None, None, None), (3, 0, "assistant", "alone")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, added string")
    examples = C.with_context(C.prefix_examples(turns)).orderBy("conv_id", "example").collect()
    first = "<|user|>a<|end|><|assistant|>b<|end|>"
    second = first + "<|user|>c<|end|><|assistant|>dd<|end|>"
    assert [(r.conv_id, r.text, r.loss_chars and r.text[r.loss_start:r.loss_start + r.loss_chars]) for r in examples] == [
        (1, first, "b"), (1, second, "dd"), (1, second + "<|user|>e<|end|>", None), (2, "<||><|end|>" * 2, None), (3, "<|assistant|>alone<|end|>", "alone")]
    assert {r.conv_id: r.formatted_chars for r in C.read_back(C.with_context(C.prefix_examples(turns))).collect()} == {1: len(first + second), 2: 0, 3: 25}
    check(turns)
    assert C.read_back(C.with_context(C.prefix_examples(turns.limit(0)))).count() == 0
