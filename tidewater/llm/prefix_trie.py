"""Shared beginnings of conversations, as a trie of turns.

A node stands for one sequence of first turns; the conversations that start with
it are its members.  The trie shows how much text a prefix cache would save.

Conversations travel as chains of 128-bit digests, one per prefix, never as
texts.  Prefixes with many members form a small upper trie.  Below them, every
subtree has a bounded number of members and is worked out whole in one task: its
distinct digests get the slots of a minimal perfect hash, counts are scattered
into flat arrays by slot, and totals move up from slot to parent slot, deepest
nodes first.  The upper trie is then completed the same way from the totals of
the subtrees below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidewater.llm.runs import runs
from tidewater.sources.stored import stored

#: A prefix with more members than this, and more than its share of all turns,
#: belongs to the upper trie, which thus has at most UPPER_NODES nodes.
MEMBERS = 1000
UPPER_NODES = 1_000_000
#: Prefixes that a task works out at once, unless one subtree alone has more.
ENTRIES = 500_000
#: Conversation ids joined into one text before the ids of a hot node meet.
IDS = 20_000

WIDTH = 16
ROOT = bytes(WIDTH)
NO_IDS = hashlib.sha256(b"").hexdigest()

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


class NodeTable:
    """A minimal perfect hash from distinct digests to the slots 0, 1, 2, ...

    Digests that meet no other in a bit array take the next slots; the rest try
    again in a smaller array.  Every slot keeps its digest, so that a lookup
    tells known digests (their slot) from others (-1).
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.known = np.empty_like(digests)
        left, taken = digests, 0
        while len(left):
            at = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            slots = np.cumsum(alone) - 1 + taken
            placed = alone[at]
            self.known[slots[at[placed]]] = left[placed]
            self.levels.append((alone, slots))
            left, taken = left[~placed], taken + int(placed.sum())

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        odd = np.uint64(0x9E3779B97F4A7C15)
        mixed = (digests[:, 0] + np.uint64(level + 1)) * odd
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ digests[:, 1]) * odd
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            at = self._places(digests[left], level, len(alone))
            hit = alone[at]
            found[left[hit]] = slots[at[hit]]
            left = left[~hit]
        if len(self.known):
            found[(self.known[found] != digests).any(axis=1)] = -1
        return found


def distinct(digests: np.ndarray) -> np.ndarray:
    ordered = digests[np.lexsort((digests[:, 1], digests[:, 0]))]
    return ordered[np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))] if len(ordered) else ordered


def words(digests: bytes | list[bytes]) -> np.ndarray:
    """Digests as rows of two unsigned integers."""
    return np.frombuffer(digests if isinstance(digests, bytes) else b"".join(digests), np.uint64).reshape(-1, 2)


def add_up(parent: np.ndarray, depth: np.ndarray, *totals: np.ndarray) -> None:
    """Adds every slot's totals to its parent's, deepest slots first."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for total in totals:
            np.add.at(total, parent[level], total[level])


def _shared(rows: list[tuple]) -> pa.RecordBatch:
    """The nodes of whole subtrees, from their members' remaining prefixes."""
    convs = np.array([r[0] for r in rows])
    sizes = np.array([len(r[3]) // WIDTH for r in rows])
    last = np.cumsum(sizes) - 1
    first = last - sizes + 1
    digests = words([r[3] for r in rows])
    above = np.empty_like(digests)
    above[1:] = digests[:-1]
    above[first] = words([r[2] or ROOT for r in rows])
    conv = np.repeat(convs, sizes)
    deep = np.arange(len(digests)) - np.repeat(first - np.array([r[1] for r in rows]), sizes)
    table = NodeTable(distinct(digests))
    slot, up = table.slots(digests), table.slots(above)
    up[first] = -1  # the parents of the subtrees' tops lie in the upper trie
    n = len(table.known)
    depth, chars, parent = np.empty(n, np.int64), np.empty(n, np.int64), np.empty(n, np.int64)
    depth[slot], parent[slot] = deep, up
    chars[slot] = np.frombuffer(b"".join(r[4] for r in rows), np.int64)
    n_convs = np.bincount(slot, minlength=n)
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, conv)
    above_conv = smallest[parent]
    above_conv[slot[first]] = [-1 if r[5] is None else r[5] for r in rows]
    n_children = np.bincount(parent[parent >= 0], minlength=n)
    leaves, saved = (n_children == 0).astype(np.int64), (n_convs - 1) * chars
    add_up(parent, depth, leaves, saved)

    ends = np.full(n, NO_IDS, object)
    order = np.lexsort((convs, slot[last]))
    for same in np.split(order, np.flatnonzero(np.diff(slot[last][order])) + 1):
        ends[slot[last[same[0]]]] = hashlib.sha256(",".join(map(str, convs[same].tolist())).encode()).hexdigest()
    under = np.full(n, None, object)
    under[slot[first]] = [r[2] for r in rows]
    return pa.RecordBatch.from_arrays([
        pa.array(smallest), pa.array(depth), pa.array(above_conv, mask=depth == 0), pa.array(n_convs), pa.array(n_children),
        pa.array(leaves), pa.array(saved), pa.array(ends, pa.string()), pa.array(under, pa.binary()),
    ], names=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "under"])


def _chains(turns: DataFrame) -> DataFrame:
    """``conv, digests, chars``: each conversation's prefixes, the empty one first."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convs, digests, chars, held = [], [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(convs, pa.int64()), pa.array(map(bytes, digests), pa.binary()),
                 pa.array([np.array(c, np.int64).tobytes() for c in chars], pa.binary())], names=["conv", "digests", "chars"])

        for conv, piece in runs(batches):
            if not convs or conv != convs[-1]:
                if held > 100_000:
                    yield batch()
                    convs, digests, chars, held = [], [], [], 0
                convs.append(conv)
                digests.append(bytearray(ROOT))
                chars.append([0])
                so_far = ROOT
            for said, length in zip(piece.column(3).to_pylist(), piece.column(4).to_pylist()):
                if said is not None:
                    so_far = hashlib.blake2b(so_far + said, digest_size=WIDTH).digest()
                    digests[-1] += so_far
                    chars[-1].append(length)
            held += piece.num_rows
        if convs:
            yield batch()

    dealt = turns.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "said")
    return dealt.mapInArrow(chain, "conv long, digests binary, chars binary")


def _below(chains: DataFrame, upper: Broadcast) -> DataFrame:
    """What each conversation has below the upper trie, and where it leaves it.

    ``digests`` is empty for a conversation that ends in the upper trie, at ``top``.
    ``upper`` gives the smallest member of every upper node.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = upper.value
        for batch in batches:
            rows = []
            for conv, digests, chars in zip(*(c.to_pylist() for c in batch.columns)):
                at, n = 0, len(digests) // WIDTH
                while at < n and digests[WIDTH * at:WIDTH * (at + 1)] in members:
                    at += 1
                parent = digests[WIDTH * (at - 1):WIDTH * at] if at else None
                top = digests[WIDTH * at:WIDTH * (at + 1)] or parent
                rows.append((top, conv, at, parent, digests[WIDTH * at:], chars[8 * at:], members.get(parent)))
            columns = zip(*rows) if rows else [()] * 7
            types = [pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["top", "conv", "depth", "parent", "digests", "chars", "parent_conv"])

    return chains.mapInArrow(cut, "top binary, conv long, depth long, parent binary, digests binary, chars binary, parent_conv long")


def _subtrees(below: DataFrame) -> DataFrame:
    """The nodes below the upper trie; ``under`` names the upper parent of a top."""

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, top = [], 0, None
        for batch in batches:
            for next_top, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if held >= ENTRIES and next_top != top:
                    yield _shared(rows)
                    rows, held = [], 0
                top = next_top
                rows.append(tuple(row))
                held += len(row[3]) // WIDTH
        if rows:
            yield _shared(rows)

    open_ = below.filter(F.length("digests") > 0)
    return open_.repartition("top").sortWithinPartitions("top").mapInArrow(work_out, f"{NODES}, under binary")


def _ends(below: DataFrame) -> DataFrame:
    """``top, ends``: a digest of the ids of all conversations that end at an upper node.

    The ids of one node may be a large part of all: they are joined into long
    texts first, over many tasks, which then go through one hash in order.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, convs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [i for i in range(len(tops)) if i == 0 or tops[i] != tops[i - 1]]
            cuts = [i for a, b in zip(starts, [*starts[1:], len(tops)]) for i in range(a, b, IDS)]
            texts = [",".join(map(str, convs[a:min(b, a + IDS)])) for a, b in zip(cuts, [*cuts[1:], len(tops)])]
            yield pa.RecordBatch.from_arrays([pa.array([tops[i] for i in cuts], pa.binary()), pa.array([convs[i] for i in cuts], pa.int64()),
                                              pa.array(texts, pa.string())], names=["top", "conv", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, so_far = None, None
        for batch in batches:
            done = []
            for next_top, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if next_top == top:
                    so_far.update(b",")
                else:
                    done += [(top, so_far.hexdigest())] if top is not None else []
                    top, so_far = next_top, hashlib.sha256()
                so_far.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["top", "ends"])
        if top is not None:
            yield pa.RecordBatch.from_arrays([pa.array([top], pa.binary()), pa.array([so_far.hexdigest()])], names=["top", "ends"])

    ended = below.filter(F.length("digests") == 0).select("top", "conv")
    pieces = ended.repartitionByRange("top", "conv").sortWithinPartitions("top", "conv").mapInArrow(joined, "top binary, conv long, ids string")
    return pieces.repartition("top").sortWithinPartitions("top", "conv").mapInArrow(hashed, "top binary, ends string")


def _crowded(chains: DataFrame, members: int) -> list[Row]:
    """The upper trie: prefixes with more than ``members`` members.

    All of them together have at most as many members as there are prefixes, so
    there are fewer than the number of prefixes divided by ``members``.
    """
    at = F.explode(F.expr(f"sequence(0, cast(length(digests) / {WIDTH} as int) - 1)")).alias("depth")
    prefixes = chains.select("conv", "digests", "chars", at).selectExpr(
        "conv", "cast(depth as long) AS depth", f"substring(digests, {WIDTH} * depth + 1, {WIDTH}) AS digest",
        f"CASE WHEN depth > 0 THEN substring(digests, {WIDTH} * depth - {WIDTH - 1}, {WIDTH}) END AS parent", "substring(chars, 8 * depth + 1, 8) AS chars")
    return prefixes.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("chars").alias("chars")).filter(F.col("n_convs") > members).collect()


def _upper_nodes(crowded: list[Row], below: list[Row]) -> list[tuple]:
    """The upper trie's nodes, without their ends, from the totals of the subtrees below each."""
    if not crowded:
        return []
    digests = words([bytes(r.digest) for r in crowded])
    table = NodeTable(digests)
    slot = table.slots(digests)
    n = len(digests)
    parent, depth, n_convs, conv, chars = (np.empty(n, np.int64) for _ in range(5))
    parent[slot] = np.where([r.parent is None for r in crowded], -1, table.slots(words([bytes(r.parent or ROOT) for r in crowded])))
    depth[slot], n_convs[slot], conv[slot] = ([r[c] for r in crowded] for c in ("depth", "n_convs", "conv_id"))
    chars[slot] = np.frombuffer(b"".join(bytes(r.chars) for r in crowded), np.int64)
    n_children = np.bincount(parent[parent >= 0], minlength=n)
    leaves, saved = np.zeros(n, np.int64), (n_convs - 1) * chars
    if below:
        at = table.slots(words([bytes(r.under) for r in below]))
        for total, column in ((n_children, "n"), (leaves, "leaves"), (saved, "saved")):
            total[at] += [r[column] for r in below]
    leaves[n_children == 0] = 1
    add_up(parent, depth, leaves, saved)
    above = [None if p < 0 else int(conv[p]) for p in parent]
    numbers = zip(*(a[slot].tolist() for a in (conv, depth)), [above[i] for i in slot], *(a[slot].tolist() for a in (n_convs, n_children, leaves, saved)))
    return [(*row, bytes(r.digest)) for row, r in zip(numbers, crowded)]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text", members: int = MEMBERS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    * ``conv_id`` the smallest member, ``depth`` the number of turns (0 for the
      root, of which every conversation is a member), ``parent_conv_id`` the
      parent's ``conv_id`` (null for the root)
    * ``n_convs`` members, ``n_children`` longer beginnings by one turn,
      ``n_leaves`` beginnings at or below this one that nothing continues
    * ``saved_tokens`` characters of last turns that members repeat, over this
      node and all below it
    * ``ends_sha256`` SHA-256 of the ids of members with just these turns, in
      order, comma-joined

    ``conversations`` may add ids (its column ``conversation``, repeats allowed)
    of conversations that have no turns.  Ids are integers; rows without one
    belong to no conversation and are left out.  Null roles and texts count as
    empty.  Null turn numbers come first; equal ones go by role, then by text in
    a fixed order of its digests.  Repeated rows are separate turns.  No
    conversations give no rows.  ``members`` only moves work between tasks.
    """
    said = F.coalesce(text, F.lit(""))
    spoken = F.coalesce(role, F.lit(""))
    rows = turns.select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"), spoken.alias("role"),
        F.unhex(F.md5(F.concat_ws(":", F.char_length(spoken), spoken, said))).alias("said"), F.char_length(said).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).cast("long").alias("conv")), allowMissingColumns=True)
    chains = stored(_chains(rows.filter("conv IS NOT NULL")), "conversation-prefixes")

    total = chains.agg(F.sum(F.length("digests") / WIDTH)).first()[0] or 0
    crowded = _crowded(chains, max(members, int(total) // UPPER_NODES))
    spark = turns.sparkSession
    below = _below(chains, spark.sparkContext.broadcast({bytes(r.digest): r.conv_id for r in crowded}))
    nodes = stored(_subtrees(below), "conversation-nodes")
    totals = nodes.filter("under IS NOT NULL").groupBy("under").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).collect()
    upper = spark.createDataFrame(_upper_nodes(crowded, totals), f"{NODES.rpartition(',')[0]}, top binary")
    return upper.join(_ends(below), "top", "left").select(
        *upper.columns[:-1], F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256")).unionByName(nodes.drop("under"))
