"""Aligning two tokenizers over the same texts.

Both split a text into tokens; where tokens of both end at the same byte, the text
falls into groups.  Within a group, tokens whose byte ranges overlap are linked.
How many documents link a pair of ids tells which token of the one vocabulary
stands for which of the other.

Texts are read once.  Each leaves its pairs of ids, from which Spark counts the
documents of every pair; the counts then go back over the pairs of each document.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.llm.packing import byte_letters
from tidewater.sources.stored import stored

#: Ids and byte lengths of a text's tokens; None if they don't spell the text.
Split = Callable[[str], tuple[np.ndarray, np.ndarray] | None]

#: Pair counts that go to every task at once.
PIECE = 4_000_000
#: Characters from which a text is long.
LONG = 200_000
#: Ends of the shorter list that are sought together.
STRIDE = 256

LINKS = "array<struct<a int, b int, times int>>"
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def ranks(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, the index of the first one in ``long`` that isn't smaller.

    Both are in ascending order, and the last of ``long`` is the largest value.
    A stretch of values is sought from where the one before ended: in steps that
    double until they reach past it, then by halving between the last two.
    """
    found, at = np.empty(len(short), np.int64), 0
    for start in range(0, len(short), STRIDE):
        values = short[start:start + STRIDE]
        step = len(values)
        while at + step < len(long) and long[at + step] < values[-1]:
            step *= 2
        found[start:start + STRIDE] = at + np.searchsorted(long[at:at + step + 1], values)
        at = found[min(start + STRIDE, len(short)) - 1]
    return found


@dataclass(slots=True)
class Aligned:
    """Linked tokens of A and B by index, and the group that each token is in."""

    linked_a: np.ndarray
    linked_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Aligned:
    """Aligns tokens with these byte lengths, whose sums are equal."""
    if len(sizes_a) > len(sizes_b):
        other = align(sizes_b, sizes_a)
        return Aligned(other.linked_b, other.linked_a, other.group_b, other.group_a)
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    last = ranks(ends_a, ends_b)  # the last token of B that each token of A overlaps
    common = ends_b[last] == ends_a
    first = np.append(0, (last + common)[:-1])
    times = last - first + 1
    starts = np.cumsum(times) - times
    linked_b = np.arange(times.sum()) + np.repeat(first - starts, times)
    ends = np.zeros(len(ends_b), np.int64)
    ends[last[common]] = 1
    return Aligned(np.repeat(np.arange(len(ends_a)), times), linked_b, np.cumsum(common) - common, np.cumsum(ends) - ends)


class Writer:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``, from texts of ids with their mark."""

    def __init__(self, ids: int = 1 << 16):
        self.ids = ids
        self.texts = np.array([f"{i}{mark}" for mark in ",|;" for i in range(ids)], object)

    def write(self, a: np.ndarray, b: np.ndarray, aligned: Aligned) -> str:
        """Every token moves behind those of the other side that come before its group ends."""
        group_a, group_b = aligned.group_a, aligned.group_b
        top = max(int(a.max()), int(b.max()))
        if top >= self.ids:
            self.__init__(top + 1)
        marked = np.empty(len(a) + len(b), np.int64)
        marked[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + self.ids * np.append(group_a[1:] != group_a[:-1], True)
        marked[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + 2 * self.ids * np.append(group_b[1:] != group_b[:-1], True)
        return "".join(self.texts[marked].tolist())[:-1]


def byte_level_split(definition: str) -> Split:
    """Tokens of a space and the text by a byte-level tokenizer, from its JSON definition.

    Its ids must follow the order in which it merges.  Special tokens are plain text.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    thorough = Tokenizer.from_str(definition)
    thorough.encode_special_tokens = True
    model = json.loads(definition)["model"]
    letters = {letter: byte for byte, letter in byte_letters().items()}
    spelled = {bytes(map(letters.get, token)): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary don't follow its merges")
    words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = Encoding("byte-level", pat_str=words, mergeable_ranks=spelled, special_tokens={})
    sizes = np.zeros(max(spelled.values()) + 1, np.int64)
    sizes[list(spelled.values())] = [*map(len, spelled)]

    def split(text: str) -> tuple[np.ndarray, np.ndarray] | None:
        # The faster encoder runs out of stack on very long white space.
        found = encoding.encode_ordinary(" " + text) if len(text) < LONG else thorough.encode(" " + text, add_special_tokens=False).ids
        ids = np.array(found, np.int64)
        return (ids, sizes[ids]) if sizes[ids].sum() == len(text.encode()) + 1 else None

    return split


def piece_split(model: bytes) -> Split:
    """Tokens of the text by a SentencePiece model, which adds the space itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    spelled = [bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
               for i in range(processor.get_piece_size()) for piece in [processor.id_to_piece(i)]]
    sizes = np.array([*map(len, spelled)])

    def split(text: str) -> tuple[np.ndarray, np.ndarray] | None:
        found = processor.encode(text)
        if b"".join(map(spelled.__getitem__, found)) != b" " + text.encode():
            return None
        ids = np.array(found, np.int64)
        return ids, sizes[ids]

    return split


def _pairs(docs: DataFrame, splits: Callable[[], tuple[Split, Split]], text: str) -> DataFrame:
    """The other columns of ``docs`` as ``row``, the numbers of each text, and its linked pairs of ids."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(None).alias("none")])
    rows = docs.select(F.col(text).alias("text"), others.alias("row"))
    schema = T.StructType([rows.schema["row"], *[T.StructField(n, T.LongType()) for n in NUMBERS],
                           T.StructField("groups_sha256", T.StringType()), T.StructField("links", T._parse_datatype_string(LINKS))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (split_a, split_b), writer = splits(), Writer()
        for batch in batches:
            numbers, digests, keys, times = [], [], [], []
            for text_ in batch.column(0).to_pylist():
                a, b = (split_a(text_), split_b(text_)) if text_ else (None, None)
                if a is None or b is None:
                    numbers.append((0, 0, 0, 0))
                    digests.append("")
                    keys.append(np.empty(0, np.int64))
                    times.append(np.empty(0, np.int64))
                    continue
                aligned = align(a[1], b[1])
                pairs, n = np.unique(a[0][aligned.linked_a] << 32 | b[0][aligned.linked_b], return_counts=True)
                numbers.append((len(a[0]), len(b[0]), int(aligned.group_a[-1]) + 1, len(aligned.linked_a)))
                digests.append(hashlib.sha256(writer.write(a[0], b[0], aligned).encode()).hexdigest())
                keys.append(pairs)
                times.append(n)
            ends = np.cumsum([0, *map(len, keys)])
            pairs = np.concatenate([np.empty(0, np.int64), *keys])
            links = pa.StructArray.from_arrays(
                [pa.array(c.astype(np.int32)) for c in (pairs >> 32, pairs & 0xFFFFFFFF, np.concatenate([np.empty(0, np.int64), *times]))], names=["a", "b", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), *[pa.array(c, pa.int64()) for c in (zip(*numbers) if numbers else [()] * 4)], pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), links)], names=schema.names)

    return rows.mapInArrow(measure, schema)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``a, b, docs, best``: how many documents link the ids ``a`` and ``b``.

    ``best`` marks the pairs with the highest count of their ``a``, ties included.
    """
    counts = pairs.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def _weighed(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """``pairs`` with what the links found in ``counts`` add to ``n_best`` and ``count_sum``."""
    table = counts.toPandas().sort_values(["a", "b"])
    keys = np.append(table.a.to_numpy(np.int64) << 32 | table.b.to_numpy(np.int64), np.iinfo(np.int64).max)
    held = pairs.sparkSession.sparkContext.broadcast((keys, np.append(table.docs.to_numpy(np.int64), 0), np.append(table.best.to_numpy(bool), False)))
    names = pairs.columns
    types = [to_arrow_type(f.dataType) for f in pairs.schema]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, best = held.value
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            links = columns["links"]
            a, b, times = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in links.flatten().flatten())
            at = np.searchsorted(keys, a << 32 | b)
            known = times * (keys[at] == (a << 32 | b))
            ends = np.append(0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False)))
            for name, weight in (("n_best", best[at]), ("count_sum", docs[at])):
                total = np.append(0, np.cumsum(known * weight))
                columns[name] = pa.array(columns[name].to_numpy(zero_copy_only=False) + total[ends[1:]] - total[ends[:-1]])
            yield pa.RecordBatch.from_arrays([columns[n].cast(t) if n in ("n_best", "count_sum") else columns[n] for n, t in zip(names, types)], names=names)

    return pairs.mapInArrow(weigh, pairs.schema)


def align_tokenizers(docs: DataFrame, splits: Callable[[], tuple[Split, Split]], text: str = "text", into: str = "alignment") -> DataFrame:
    """The columns of ``docs`` but ``text``, and a struct ``into`` that aligns tokenizers A and B over it.

    * ``n_a, n_b`` tokens, ``n_groups`` groups between common ends, ``n_links``
      pairs of tokens that share bytes
    * ``groups_sha256`` SHA-256 of the groups as ``a1,a2|b1;a3|b2,b3`` (ids)
    * ``n_best`` links whose pair of ids is the commonest of its A id over all
      documents, ties included; ``count_sum`` the links' document counts summed

    ``splits`` gives both tokenizers and runs once per task.  The counts reach
    every task; a table of more than ``PIECE`` pairs does so in pieces.  A text
    that is null or empty, or that a tokenizer doesn't spell out byte by byte,
    has no tokens: zeros and an empty string.  Repeated rows each count as a
    document.
    """
    pairs = stored(_pairs(docs.drop(into) if into != text else docs, splits, text), "token-pairs")
    counts = stored(pair_counts(pairs), "token-pair-counts")
    weighed = pairs.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    pieces = max(1, -(-counts.count() // PIECE))
    for piece in range(pieces):
        weighed = _weighed(weighed, counts.filter(F.pmod(F.xxhash64("a", "b"), F.lit(pieces)) == piece))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text, into)]
    return weighed.select(*others, F.struct(*NUMBERS, "n_best", "count_sum", "groups_sha256").alias(into))
