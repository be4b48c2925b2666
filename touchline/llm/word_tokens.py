"""Byte-pair token ids of whole tables of texts, encoding each distinct word of a batch only once.

In a vocabulary split by ``PATTERN``, a token never reaches over a blank that
stands between two visible characters.  Texts are therefore cut at such
blanks, the distinct words are encoded as one text, and Arrow puts the ids of
the words together again.  Texts with other blanks are encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from touchline.llm.token_counts import PATTERN

SPACES = r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
LOOSE_BLANK = rf"^ | $| [{SPACES}]|[{SPACES}] "


def byte_letters() -> dict[str, int]:
    """The letters that a byte-level vocabulary writes for bytes: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def text_slices(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``most_bytes`` of its column ``text``, so that long texts don't add up."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(total // most_bytes)) + 1
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(low, high - low)


def distinct_words(texts: pa.Array, loose: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of each word of all texts, and where each text starts among them, with the end.

    A text that is empty or ``loose`` counts as one empty word.
    """
    words = pc.split_pattern(pc.if_else(loose, "", texts), " ")
    coded = words.flatten().dictionary_encode()
    return (coded.dictionary, coded.indices.to_numpy().astype(np.int64),
            words.offsets.to_numpy() - words.offsets[0].as_py())


def joined_lists(table: pa.LargeListArray, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the lists that ``codes`` name, one after another, and where each group from ``starts`` begins."""
    sizes = np.diff(table.offsets.to_numpy())[codes]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return table.take(pa.array(codes)).flatten().to_numpy(zero_copy_only=False), ends[starts]


class WordTokens:
    """Encoder for the content of a ``tokenizer.json`` that holds a byte-level vocabulary in order of merging."""

    def __init__(self, tokenizer: str, special: bool = True):
        """With ``special``, the strings of special tokens inside a text get their own ids."""
        made, letters = json.loads(tokenizer), byte_letters()
        self.special = {t["content"]: t["id"] for t in made["added_tokens"]} if special else {}
        added = {t["content"] for t in made["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in made["model"]["vocab"].items()
                       if token not in added}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, special_tokens=self.special,
                                          mergeable_ranks={token: i for i, token in self.tokens.items()})

    @cached_property
    def sizes(self) -> np.ndarray:
        """Bytes of each token."""
        sizes = np.zeros(max(self.tokens) + 1, np.int64)
        sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        return sizes

    def whole(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array and the place where each text starts in it, with the end; null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        loose = pc.match_substring_regex(texts, LOOSE_BLANK)
        for token in self.special:
            loose = pc.or_(loose, pc.match_substring(texts, token))
        known, codes, starts = distinct_words(texts, loose)

        # The first word of a text has no blank before it, so it is encoded by itself.
        firsts = pc.if_else(loose, texts, known.take(pa.array(codes[starts[:-1]])))
        alone = [self.whole(text) for text in firsts.to_pylist()]
        codes[starts[:-1]] = len(known) + np.arange(len(texts))
        ids, ends = self.encode_words(known)
        lengths = np.cumsum([0, *map(len, alone)])
        table = pa.LargeListArray.from_arrays(np.concatenate([ends, ends[-1] + lengths[1:]]),
                                              np.concatenate([ids, *alone]).astype(np.uint32))
        return joined_lists(table, codes, starts)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word with a blank before it, in one array, and where each word starts in it, with the end."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        line = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type))[0].as_py()
        ids = self.encoding.encode_to_numpy(" " + line, disallowed_special=())
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        return ids, np.concatenate([[0], np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1])
