"""Text measures, and a verdict from an n-gram log-likelihood ratio.

Two multinomials over hashed character n-grams describe the corpus: one of the
documents a team trusts, one of everything.  A text's score is the mean log
ratio of the two over its n-grams, so long and short texts compare.  One
threshold decides every document, and nothing is drawn at random: it is the
score that all but a few trusted documents reach which the counts left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import SPACES, with_text_result

NGRAM = 4
BUCKETS = 1 << 16
#: Rows in which a task passes on its counts.
PARTS = 16
WINDOW = 5
#: Share of the held-out trusted documents that may score below the threshold.
MISSED_SHARE = 0.005
SYMBOLS = "#*$%&|<>"
#: Bits of the filter of trusted keys, and how many of them a key sets.
FILTER_BITS, FILTER_HASHES = 1 << 26, 3

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def buckets(text: str) -> np.ndarray:
    """The hash bucket of every run of four UTF-8 bytes."""
    b = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(b) < NGRAM:
        return np.empty(0, np.uint32)
    gram = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return (gram * np.uint32(2654435761)) >> np.uint32(16)


def with_texts(docs: DataFrame, keys: DataFrame, key: str, text: str) -> DataFrame:
    """``key, text`` of the documents named in ``keys``.

    Whole texts would be much to shuffle for a join.  A filter of fixed size
    holds the keys first, and hardly any texts but theirs reach the join, at
    every size of the tables.
    """
    spark = docs.sparkSession
    keys = keys.select(F.col(key).cast(docs.schema[key].dataType).alias(key))
    bits = keys.select(F.explode(F.array(*[F.xxhash64(F.lit(i), key) for i in range(FILTER_HASHES)])).alias("h")).select(
        F.pmod("h", F.lit(FILTER_BITS)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    table[words.word.to_numpy(np.int64)] = words.bits.to_numpy(np.uint32)
    held = spark.sparkContext.broadcast(table)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held.value
        for batch in batches:
            found = np.ones(batch.num_rows, bool)
            for column in batch.columns[2:]:
                bit = column.to_numpy(zero_copy_only=False)
                found &= (table[bit >> 5] >> (bit & 31).astype(np.uint32) & 1).astype(bool)
            yield batch.select([0, 1]).filter(pa.array(found))

    hashed = docs.filter(F.col(key).isNotNull()).select(
        F.col(key), F.col(text), *[F.pmod(F.xxhash64(F.lit(i), key), F.lit(FILTER_BITS)).alias(f"h{i}") for i in range(FILTER_HASHES)])
    near = hashed.mapInArrow(passing, docs.select(key, text).schema)
    return near.join(keys.select(key).distinct().hint("merge"), key, "left_semi")


def count_ngrams(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``bucket, raw, target``: n-grams of all documents and of the trusted ones.

    The trusted texts are read a second time, so that documents without a key
    take no part in the join.  Each task adds up its own texts first.
    """
    texts = docs.select(key, text)
    of_trusted = with_texts(docs, trusted, key, text)
    marked = texts.select(text, F.lit(False).alias("trusted")).union(of_trusted.select(text, F.lit(True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text_, is_target in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = buckets(text_ or "")
                side = counts[int(is_target)]
                if len(found) < BUCKETS // 8:
                    np.add.at(side, found, 1)
                else:
                    side += np.bincount(found, minlength=BUCKETS)
        parts = counts.reshape(2, PARTS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PARTS), pa.int32()), *[pa.array([part.tobytes() for part in side], pa.binary()) for side in parts]],
            names=["part", "raw", "target"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, *sides in zip(*(column.to_pylist() for column in batch.columns)):
                total[part] = total.get(part, 0) + np.array([np.frombuffer(side, np.int64) for side in sides])
        for part, counts in total.items():
            seen = np.flatnonzero(counts.any(axis=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array((seen + part * counts.shape[1]).astype(np.int32)), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                names=["bucket", "raw", "target"])

    # A task's counts travel as few rows, so that many tasks don't make many.
    each = marked.mapInArrow(run, "part int, raw binary, target binary")
    return each.repartition("part").mapInArrow(add, "bucket int, raw long, target long")


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log P(bucket | trusted) - log P(bucket | corpus).

    The trusted counts are smoothed towards the corpus, so the fewer there are,
    the less they tell apart; with none, every ratio is zero.
    """
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, r, t in counts.select("bucket", "raw", "target").collect():
        raw[bucket], target[bucket] = r, t
    corpus = (raw + 1) / (raw.sum() + BUCKETS)
    return np.log((target + BUCKETS * corpus) / (target.sum() + BUCKETS)) - np.log(corpus)


def score(text: str, ratio: np.ndarray) -> float:
    """The mean log ratio of a text's n-grams; zero without any."""
    found = buckets(text)
    return float(ratio[found].mean()) if len(found) else 0.0


def threshold(held_out: DataFrame, ratios: Broadcast, text: str = "text",
              missed_share: float = MISSED_SHARE) -> float:
    """The score that all but ``missed_share`` of the held-out trusted texts reach."""
    scored = with_text_result(held_out.select(text), text, "_r", "score double",
                              lambda: lambda t: (score(t, ratios.value),))
    # Counted by ten-thousandths, so that the result doesn't depend on the order of rows.
    counts = sorted(scored.groupBy(F.floor(F.col("_r.score") * 10_000).alias("at")).count().collect())
    below, least = 0, missed_share * sum(n for _, n in counts)
    for at, n in counts:
        below += n
        if below > least:
            return at / 10_000
    return float("-inf")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered[at:at + WINDOW] = b"\1" * WINDOW
    return sum(covered)


def measure(text: str) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of one text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def judge_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                  into: str = "quality", missed_share: float = MISSED_SHARE) -> DataFrame:
    """Add ``into``: the measures of each text, ``base_failed``, ``score``, ``kept``.

    ``base_failed`` marks texts of fewer than ten words, or with over a fifth
    of their words in repeated windows.  Other texts are kept when their score
    reaches the threshold.  ``trusted`` holds keys of documents; a fifth of
    them, chosen by hash, sets the threshold and the rest the target counts.
    A null text counts as empty and fails; a text too short for an n-gram
    scores zero.  Repeated rows get equal results.  Without trusted documents
    only ``base_failed`` decides.
    """
    fold = F.pmod(F.xxhash64(F.lit("threshold"), F.col(key)), F.lit(5))
    counts = count_ngrams(docs, trusted.filter(fold != 0), key, text)
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(counts))
    held_out = with_texts(docs, trusted.filter(fold == 0), key, text)
    least = threshold(held_out, ratios, text, missed_share)

    def prepare():
        ratio = ratios.value

        def judge(t: str) -> tuple:
            measures = measure(t)
            n_words, repeats = measures[0], measures[4]
            failed = n_words < 10 or 100 * repeats > 20 * n_words
            found = score(t, ratio)
            return *measures, failed, found, not failed and found >= least

        return judge

    return with_text_result(docs, text, into, f"{MEASURES}, base_failed boolean, score double, kept boolean", prepare)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Keys of all documents labelled good and harmless."""
    return labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")
