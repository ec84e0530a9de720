"""Token counts by greedy longest match against a vocabulary, in one pass over each word's bytes.

The vocabulary becomes a trie. Where a word leaves the trie, a failure link leads to the node of what
is still unmatched after the longest pieces have been taken, and the number of pieces taken on the
way is stored with the link. So a word's pieces are counted without building them and without ever
reading a byte twice.
"""

from __future__ import annotations

import json
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import free_name, parts

#: Words are runs of letters, single digits and runs of other signs; some English endings stand alone.
WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
_LAST = 256  # added to the last byte of a word, since pieces that end words differ from the others


def load_vocabulary(path: str) -> list[tuple[int, ...]]:
    """The pieces of a tokenizer file (JSON, byte-level, with ``</w>`` after word ends) as symbols."""
    with open(path, encoding="utf-8") as file:
        names = json.load(file)["model"]["vocab"]
    # byte-level files show a byte by its own character if that is printable, else by one from 256 on
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    pieces = []
    for name in names:
        end = name.endswith("</w>")
        piece = [byte[c] for c in name.removesuffix("</w>") if c in byte]
        if piece and len(piece) == len(name.removesuffix("</w>")):
            pieces.append((*piece[:-1], piece[-1] + _LAST * end))
    return pieces


class PieceCounter(dict):
    """Pieces of each word, kept for words seen before; call it with a text for the text's total."""

    def __init__(self, pieces: list[tuple[int, ...]], remember: int = 500_000):
        super().__init__()
        self.remember = remember
        self.next: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                node = self.next[node][symbol]
            whole.add(node)
        # the root has no link: a symbol that starts no piece makes the word unknown
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.next[parent].items():
                queue.append(node)
                if node in whole:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at >= 0 and symbol not in self.next[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.next[at][symbol], popped

    def __missing__(self, word: str) -> int:
        symbols = list(word.encode("utf-8", "replace"))
        symbols[-1] += _LAST
        node = count = 0
        for symbol in symbols:
            while node >= 0 and symbol not in self.next[node]:
                count += self.popped[node]
                node = self.link[node]
            if node < 0:
                break
            node = self.next[node][symbol]
        while node > 0:
            count += self.popped[node]
            node = self.link[node]
        if node < 0:
            count = 1
        if len(self) >= self.remember:
            self.clear()
        self[word] = count
        return count

    def __call__(self, text: str) -> tuple[int, int]:
        words = WORDS.findall(text.lower())
        return len(words), sum(map(self.__getitem__, words))


def count_tokens(docs: DataFrame, pieces: list[tuple[int, ...]], text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with ``into`` (n_words, n_tokens) of each whole text, both 0 for null and empty ones.

    A word that no pieces make up counts as one unknown token. ``into`` gains underscores if the name
    is taken.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)
    counters: list[PieceCounter] = []

    def count(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(PieceCounter(sent.value))
        pairs = [counters[0](t or "") for part in parts(texts) for t in part.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["n_words", "n_tokens"])

    kind = "struct<n_words: bigint, n_tokens: bigint>"
    return docs.withColumn(free_name(docs, into), F.arrow_udf(count, kind)(F.col(text).cast("string")))
