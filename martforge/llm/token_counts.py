"""Token counts that follow edits without encoding whole documents again.

A document's text is cut into leaves that end after white space, where no token reaches across.  A
segment tree over the leaves holds sums of characters and tokens.  An edit finds its leaves by the
character sums, encodes them alone again, and updates the sums above.  If it removes the white space
that ended a leaf, the next leaf is encoded with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.llm.bpe import WordEncoder, encoder
from martforge.llm.documents import pieces

LEAF = re.compile(r"(?s).{0,255}[^ \t\n\r\f\v]*(?:[ \t\n\r\f\v]|\Z)")
BLANKS = " \t\n\r\f\v"
TREE = "chars array<int>, tokens array<int>"
COUNTS = "n_tokens long, n_tokens_after long, n_chars_after long, n_chars_encoded long"


def sums(leaves: np.ndarray) -> np.ndarray:
    """A segment tree: the root at 1, the children of i at 2i and 2i+1, the leaves last."""
    size = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * size, np.int64)
    tree[size:size + len(leaves)] = leaves
    while size > 1:
        tree[size // 2:size] = tree[size:2 * size].reshape(-1, 2).sum(1)
        size //= 2
    return tree


class CountedText:
    """A text with the segment trees of its leaves' characters and tokens."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray, bpe: WordEncoder):
        self.text, self.bpe, self.encoded = text, bpe, 0
        self.leaves, self.chars, self.tokens = len(chars), sums(chars), sums(tokens)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it begins; the last leaf for the text's end."""
        node, before, size = 1, 0, len(self.chars) // 2
        while node < size:
            node *= 2
            if place - before >= self.chars[node] and self.chars[node + 1]:
                before += int(self.chars[node])
                node += 1
        return node - size, before

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + len(self.chars) // 2
        more = np.array([chars - self.chars[node], tokens - self.tokens[node]])
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start``; both are held to the text's bounds."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first, begin = self.leaf_at(start)
        last, last_begin = self.leaf_at(max(start, end - 1))
        stop = last_begin + int(self.chars[last + len(self.chars) // 2])
        region = self.text[begin:start] + new + self.text[end:stop]
        while stop < len(self.text) and region[-1:] not in BLANKS:
            last, last_begin = self.leaf_at(stop)
            more = int(self.chars[last + len(self.chars) // 2])
            region, stop = region + self.text[stop:stop + more], stop + more
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        self.put(first, len(region), self.bpe.count(region))
        self.text = self.text[:begin] + region + self.text[stop:]
        self.encoded += len(region)


def leaf_counts(texts: pa.Array, bpe: WordEncoder) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Each text with the characters and tokens of its leaves; a NULL text is empty."""
    for piece in pieces(texts):
        own = piece.to_pylist()
        leaves = [[leaf for leaf in LEAF.findall(text) if leaf] for text in own]
        chars = np.fromiter((len(leaf) for some in leaves for leaf in some), np.int64)
        tokens = np.diff(bpe.encode(pa.array([leaf for some in leaves for leaf in some], pa.large_string()))[1])
        at = 0
        for text, some in zip(own, leaves):
            yield text, chars[at:at + len(some)], tokens[at:at + len(some)]
            at += len(some)


def token_tree(text: str | Column, path: str) -> Column:
    """A struct of the leaves' characters and tokens, to be stored beside the text."""
    @F.arrow_udf(TREE)
    def trees(texts: pa.Array) -> pa.Array:
        found = [(chars, tokens) for _, chars, tokens in leaf_counts(texts, encoder(path))]
        return pa.StructArray.from_arrays([pa.array([row[i] for row in found], pa.list_(pa.int32())) for i in (0, 1)], ["chars", "tokens"])

    return trees(text)


def edited(now: CountedText, edits: list[dict | None] | None) -> tuple[int, int, int, int]:
    """Tokens before and after some edits, characters after them, and how many characters were encoded for them."""
    before = int(now.tokens[1])
    for change in edits or []:
        if change is not None and None not in change.values():
            now.edit(change["start"], change["length"], change["new"])
    return before, int(now.tokens[1]), len(now.text), now.encoded


def as_counts(rows: list[tuple[int, int, int, int]]) -> pa.Array:
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], COUNTS.replace(" long", "").split(", "))


def counts_after_edits(text: str | Column, tree: str | Column, edits: str | Column, path: str) -> Column:
    """Token counts before and after each document's edits, and the number of characters encoded for them.

    ``edits`` is an array of (start, length, new) structs, each in terms of the text that the ones before
    it leave.  NULL edits and NULL members change nothing.
    """
    @F.arrow_udf(COUNTS)
    def counted(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        bpe = encoder(path)
        return as_counts([edited(CountedText(text.as_py() or "", *(np.array(leaves[k].as_py(), np.int64) for k in ("chars", "tokens")), bpe), own.as_py())
                          for text, leaves, own in zip(texts, trees, changes)])

    return counted(text, tree, edits)


def counts_with_edits(text: str | Column, edits: str | Column, path: str) -> Column:
    """As ``counts_after_edits`` for documents without a stored tree: it is built and edited in one pass."""
    @F.arrow_udf(COUNTS)
    def counted(texts: pa.Array, changes: pa.Array) -> pa.Array:
        bpe = encoder(path)
        return as_counts([edited(CountedText(text, chars, tokens, bpe), own.as_py())
                          for (text, chars, tokens), own in zip(leaf_counts(texts, bpe), changes)])

    return counted(text, edits)
