"""Packing documents into token sequences of one length, by first-fit decreasing.

Documents are dealt into groups at random and each group is packed on its own.
A document becomes token ids and an end mark; what exceeds a sequence is cut
off in whole sequences.  The pieces of a group go, longest first, each into the
first sequence with room for it.  That sequence is found in a tournament tree,
whose nodes hold the most room below them, in logarithmic time.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

LENGTH = 1024
END = 0
#: Characters of text in a group, on average: enough pieces to fill sequences
#: well, few enough to hold their ids in memory.
GROUP_CHARS = 24_000_000

PIECES = ("{key} {type}, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Tokens(dict):
    """The ids of a unit of text as little-endian 32-bit integers.

    Byte-level vocabularies never join letters or digits with a mark or a space
    after them, so a text is the sequence of its units: runs of letters and
    digits and runs that begin with a mark, each with the space before it, and
    the remaining white space.  Units seen before are looked up.
    """

    UNITS = re.compile(r" ?[^\W_]+| ?\S+|\s+(?!\S)|\s+")
    #: White space to Python but not to the tokenizer: such texts go whole.
    ODD = "\x1c\x1d\x1e\x1f"

    def __init__(self, encode: Callable[[str], list[int]], whole: tuple[str, ...] = (), remembered: int = 500_000):
        super().__init__()
        self.encode, self.whole, self.remembered = encode, whole, remembered

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
        found = self[unit] = struct.pack(f"<{len(ids := self.encode(unit))}I", *ids)
        return found

    def of(self, text: str) -> bytes:
        if any(w in text for w in (*self.ODD, *self.whole)):
            return np.array(self.encode(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, self.UNITS.findall(text)))


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters are their own, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def byte_level_tokens(definition: str) -> Tokens:
    """Tokens by a byte-level tokenizer, from its JSON definition."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    model, letters = tokenizer.model, byte_letters()
    special = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())

    def encode(text: str) -> list[int]:
        if text.removeprefix(" ").isalpha():  # one word: nothing for the tokenizer to split before its model
            return [t.id for t in model.tokenize(text.encode().decode("latin-1").translate(letters))]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return Tokens(encode, special)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every piece, taken in the given order."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # node i has children 2i and 2i + 1
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for piece, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        node //= 2
        while node and room[node] != (most := max(room[2 * node], room[2 * node + 1])):
            room[node] = most
            node //= 2
    return bins, offsets


def pack_documents(docs: DataFrame, tokens: Callable[[], Tokens], key: str = "doc_id", text: str = "text",
                   length: int = LENGTH, end: int = END, group_chars: int = GROUP_CHARS) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``ids`` holds the piece's token ids, four little-endian bytes each.  The
    sequences of ``length`` tokens are the rows of one ``sequence_id`` by
    ``offset``, padded at their end.  A null text counts as empty: its document
    is the mark ``end`` alone.  Repeated rows are packed each on their own.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    total = docs.agg(F.sum(F.char_length("text") + 1)).first()[0] or 0
    groups = max(1, -(-total // group_chars))
    # Equal rows have to part as well: each goes by its place in the table.
    dealt = docs.repartition(groups, F.xxhash64("key", F.monotonically_increasing_id()))
    mark = np.array([end], "<u4").tobytes()
    key_type = to_arrow_type(docs.schema["key"].dataType)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = tokens()
        keys, starts, ids, totals = [], [], [], []
        for batch in batches:
            for key_, text_ in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = ids_of.of(text_ or "") + mark
                for at in range(0, len(found), 4 * length):
                    keys.append(key_)
                    starts.append(at // 4)
                    ids.append(found[at:at + 4 * length])
                    totals.append(len(found) // 4)
        if not keys:
            return
        lengths = np.array([len(i) // 4 for i in ids])
        order = sorted(range(len(keys)), key=lambda i: (-lengths[i], keys[i] is None, keys[i] or 0, starts[i], ids[i]))
        bins, offsets = first_fit_decreasing(lengths[order], length)
        sequences = (TaskContext.get().partitionId() << 32) + bins
        for at in range(0, len(order), 4096):
            some = order[at:at + 4096]
            yield pa.RecordBatch.from_arrays([
                pa.array([keys[i] for i in some], key_type), pa.array([starts[i] for i in some], pa.int64()),
                pa.array(lengths[some]), pa.array([ids[i] for i in some], pa.binary()),
                pa.array([totals[i] for i in some], pa.int64()), pa.array(sequences[at:at + 4096]), pa.array(offsets[at:at + 4096]),
            ], names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return dealt.mapInArrow(pack, PIECES.format(key=f"`{key}`", type=docs.schema["key"].dataType.simpleString()))
