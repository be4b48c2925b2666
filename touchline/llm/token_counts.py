"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its pre-tokens: leaves hold runs of
them with their length and token count, inner nodes hold sums.  An edit
encodes only the leaves it touches plus a little context and updates the sums
above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 32  # pre-tokens in one leaf
BLANK_RUN = re.compile(r" (?:\s|\Z)")
CACHED = 500_000  # counts of pre-tokens that one task remembers


class TokenCounter:
    """Pre-tokens of a text and their token counts under a byte-pair vocabulary given as rank lines."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        self.pieces = regex.compile(PATTERN)
        self.known: dict[str, int] = {}
        self.after_blank: dict[str, int] = {}

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            if len(self.known) >= CACHED:
                self.known.clear()
            n = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return n

    def leaves(self, pieces: list[str], size: int = LEAF) -> tuple[list[int], list[int]]:
        """Characters and tokens of successive runs of ``size`` pre-tokens."""
        known = self.known
        counts = [known[p] if p in known else self.count(p) for p in pieces]
        cuts = range(0, len(pieces), size)
        return [len("".join(pieces[i:i + size])) for i in cuts], [sum(counts[i:i + size]) for i in cuts]


    def text_leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Leaves of a whole text, cut before blanks.

        A blank before a visible character always starts a pre-token, so what
        lies between such blanks can be counted by itself and remembered.
        Texts with runs of blanks are cut by the pattern instead.
        """
        if not text or BLANK_RUN.search(text):
            return self.leaves(self.pieces.findall(text))
        words, known = text.split(" "), self.after_blank
        if len(known) > CACHED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = len(self.encoding.encode_ordinary(" " + word))
        counts = [known[word] for word in words]
        counts[0] = len(self.encoding.encode_ordinary(words[0]))
        cuts = range(0, len(words), LEAF)
        chars = [len(" ".join(words[i:i + LEAF])) + 1 for i in cuts]
        chars[0] -= 1
        return chars, [sum(counts[i:i + LEAF]) for i in cuts]


class PieceTree:
    """Segment tree in one array per sum: node 1 is the root, node i has children 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = []
        for values in (chars, tokens):
            tree = np.zeros(2 * self.width, np.int64)
            tree[self.width:self.width + len(values)] = values
            level = self.width
            while level > 1:
                tree[level // 2:level] = tree[level:2 * level].reshape(-1, 2).sum(axis=1)
                level //= 2
            self.sums.append(tree)

    @classmethod
    def load(cls, chars: np.ndarray, tokens: np.ndarray) -> PieceTree:
        tree = cls.__new__(cls)
        tree.width, tree.sums = len(chars) // 2, [np.array(chars, np.int64), np.array(tokens, np.int64)]
        return tree

    @property
    def tokens(self) -> int:
        return int(self.sums[1][1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Leaf that holds character ``position`` and the offset at which the leaf starts."""
        chars, node, start = self.sums[0], 1, 0
        while node < self.width:
            node *= 2
            if position - start >= chars[node] and chars[node + 1]:
                start += int(chars[node])
                node += 1
        return node - self.width, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        for tree, value in zip(self.sums, (chars, tokens)):
            node = leaf + self.width
            change = value - tree[node]
            while node:
                tree[node] += change
                node //= 2


def apply_edit(counter: TokenCounter, tree: PieceTree, text: str, start: int, end: int, new: str
               ) -> tuple[PieceTree, str, int]:
    """Replace text[start:end] by ``new``; returns the tree, the new text and how many characters were encoded.

    Encoding starts at a leaf boundary with a word and some room before the
    edit, since a pre-token depends on the blanks and letters just after it.
    It ends at the first old leaf boundary behind the edit that is also a
    boundary now; from there on all pre-tokens are the old ones.
    """
    start, end = max(0, min(start, len(text))), max(0, min(end, len(text)))
    end = max(start, end)
    edited = text[:start] + new + text[end:]
    shift = len(edited) - len(text)
    first, at = tree.leaf_at(start)
    while first > 0 and (start - at < 8 or not text[at:start - 4].strip()):
        first -= 1
        at -= int(tree.sums[0][first + tree.width])
    last, stop = tree.leaf_at(end)
    stop += int(tree.sums[0][last + tree.width])
    pieces, position = [], at
    for piece in counter.pieces.finditer(edited, at):
        while position > stop + shift and last + 1 < tree.width:
            last += 1
            stop += int(tree.sums[0][last + tree.width])
        if position == stop + shift and position >= start + len(new):
            break
        pieces.append(piece.group())
        position = piece.end()
    else:
        last = tree.width - 1
    slots = last - first + 1
    size = max(LEAF, -(-len(pieces) // slots))
    if size > 4 * LEAF:  # the leaves would grow too large: lay the tree out anew from leaf sums
        grown = counter.leaves(pieces)
        old = [t[tree.width:].tolist() for t in tree.sums]
        merged = [o[:first] + g + o[last + 1:] for o, g in zip(old, grown)]
        used = [i for i, n in enumerate(merged[0]) if n]
        return PieceTree([merged[0][i] for i in used], [merged[1][i] for i in used]), edited, position - at
    chars, tokens = counter.leaves(pieces, size)
    for i in range(slots):
        tree.put(first + i, *((chars[i], tokens[i]) if i < len(chars) else (0, 0)))
    return tree, edited, position - at


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Add n_tokens and the document's tree (tree_chars, tree_tokens) to ``docs``; a null text has no tokens.

    ``ranks`` is the content of a rank file (a token in base64 and its rank
    on each line), about a megabyte that every task receives.
    """
    def trees(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(shared.value)
        for texts in batches:
            made = [PieceTree(*counter.text_leaves(text or "")) for text in texts]
            yield pd.DataFrame({"n_tokens": [t.tokens for t in made], "tree_chars": [t.sums[0] for t in made],
                                "tree_tokens": [t.sums[1] for t in made]})

    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    trees.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    made = F.pandas_udf(trees, "n_tokens long, tree_chars array<long>, tree_tokens array<long>")
    name = "_tree" + "_" * max(map(len, docs.columns))  # no column of the table has this name
    return docs.select("*", made("text").alias(name)).select(*docs.columns, f"{name}.*")


def recount_edits(counted: DataFrame, ranks: str) -> DataFrame:
    """Token counts after edits: doc_id, n_edits, tokens_before, tokens_after, encoded_chars, text and tree.

    ``counted`` holds doc_id, text, the columns of ``count_tokens`` and
    ``edits``, an array of (start, end, insert) applied in turn, each against
    the text that the one before left.  Positions outside the text are moved to
    its ends; null edits change nothing; a null text counts as empty.
    """
    def recount(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                tree, text, encoded = PieceTree.load(row.tree_chars, row.tree_tokens), row.text or "", 0
                edits = [e for e in (row.edits if row.edits is not None else []) if e is not None]
                for edit in edits:
                    tree, text, n = apply_edit(counter, tree, text, edit["start"] or 0, edit["end"] or 0,
                                               edit["insert"] or "")
                    encoded += n
                rows.append((row.doc_id, len(edits), row.n_tokens, tree.tokens, encoded, text, *tree.sums))
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "n_edits", "tokens_before", "tokens_after", "encoded_chars", "text", "tree_chars", "tree_tokens"]
    shared = counted.sparkSession.sparkContext.broadcast(ranks)
    return (counted.select("doc_id", "text", "n_tokens", "tree_chars", "tree_tokens", "edits")
            .mapInPandas(recount, "doc_id long, n_edits long, tokens_before long, tokens_after long, "
                                  "encoded_chars long, text string, tree_chars array<long>, tree_tokens array<long>"))
