"""Greedy word-piece counts in one pass over each word.

Longest-match tokenization normally restarts after every piece and may read
characters again and again.  Here the vocabulary is a trie whose nodes carry a
failure link and the number of pieces given up on the way: when the next byte
has no child, those pieces are certain, so their count is added and matching
goes on from the linked node.  Each byte is read once and no piece is built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tidewater.llm.texts import with_text_result

ROOT = 0
NO_MATCH = -1


class PieceCounter(dict):
    """Maps a word's bytes to its number of greedy longest-match pieces.

    A word that cannot be cut into pieces counts as one unknown piece.  Counts
    of earlier words are remembered, up to ``remembered`` of them.
    """

    def __init__(self, pieces: Iterable[bytes], remembered: int = 500_000):
        super().__init__()
        self.remembered = remembered
        self.child: dict[int, int] = {}
        ends, parents = [False], [(NO_MATCH, 0)]
        for piece in pieces:
            node = ROOT
            for byte in piece:
                step = node << 8 | byte
                if step not in self.child:
                    self.child[step] = len(ends)
                    ends.append(False)
                    parents.append((node, byte))
                node = self.child[step]
            ends[node] = node != ROOT
        self.link = [NO_MATCH] * len(ends)
        self.popped = [0] * len(ends)
        depth = [0] * len(ends)
        for node in range(1, len(ends)):
            depth[node] = depth[parents[node][0]] + 1
        for node in sorted(range(1, len(ends)), key=depth.__getitem__):
            if ends[node]:
                self.link[node], self.popped[node] = ROOT, 1
                continue
            parent, byte = parents[node]
            self.link[node], self.popped[node] = self._step(self.link[parent], byte, self.popped[parent])

    def _step(self, node: int, byte: int, count: int) -> tuple[int, int]:
        """From ``node``, give up pieces until ``byte`` has a child."""
        while node != NO_MATCH:
            following = self.child.get(node << 8 | byte)
            if following is not None:
                return following, count
            count += self.popped[node]
            node = self.link[node]
        return NO_MATCH, count

    def count(self, word: bytes) -> int:
        child, link, popped = self.child, self.link, self.popped
        node, count = ROOT, 0
        for byte in word:
            following = child.get(node << 8 | byte)
            if following is None:
                node, count = self._step(link[node], byte, count + popped[node])
                if node == NO_MATCH:
                    return 1
            else:
                node = following
        while node != ROOT:
            count += popped[node]
            node = link[node]
            if node == NO_MATCH:
                return 1
        return count

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
        found = self[word] = self.count(b" " + word)
        return found


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, pieces: list[bytes], text: str = "text", into: str = "tokens") -> DataFrame:
    """Add ``into``: a struct of ``n_words`` and ``n_tokens`` of each whole text.

    A word is matched with one space before it, as byte-level vocabularies
    write the start of a word.  Null and blank texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def prepare():
        counts = PieceCounter(shared.value)

        def measure(t: str) -> tuple[int, int]:
            words = t.encode().split()
            return len(words), sum(map(counts.__getitem__, words))

        return measure

    return with_text_result(docs, text, into, "n_words long, n_tokens long", prepare)


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level rank file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
