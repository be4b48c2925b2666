"""Pack documents into training sequences together with their lexical neighbours.

The table is cut into shards that fit into a task.  Each shard has an inverted
index over the token ids of its documents with BM25 weights.  A seed document
opens a window, and the unused documents that match it best fill the room that
is left.  The one that no longer fits is cut, and what remains of it seeds the
next window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.llm.word_tokens import WordTokens, text_slices
from touchline.sources.tables import read_table

WINDOW = 2048
END_ID = 1  # stands behind each document
SHARD_TOKENS = 4_000_000  # tokens of documents that are indexed together
BATCH_BYTES = 64_000_000  # text that is encoded at once
QUERY_TERMS = 32  # a seed is looked up by its terms of the highest weight
SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual BM25 parameters

Piece = tuple[int, int, int]  # document number, first id, number of ids


class LexicalIndex:
    """Inverted index over documents given as arrays of ids: for each id its documents with their BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        n, lengths = len(documents), np.array([len(d) for d in documents])
        pairs = np.concatenate(documents).astype(np.int64) * n + np.repeat(np.arange(n), lengths)
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        times = np.diff(first, append=len(pairs))
        terms, self.owners = np.divmod(pairs[first], n)
        self.bounds = np.searchsorted(terms, np.arange(terms[-1] + 2))
        found_in = np.diff(self.bounds)
        self.rarity = np.log1p((n - found_in + 0.5) / (found_in + 0.5))
        room = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / lengths.mean())
        self.weights = self.rarity[terms] * times * (SATURATION + 1) / (times + room[self.owners])
        self.documents = documents

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the rarest shared terms of ``seed``."""
        terms = np.unique(self.documents[seed])
        terms = terms[self.bounds[terms + 1] - self.bounds[terms] > 1]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.rarity[terms], QUERY_TERMS)[:QUERY_TERMS]]
        lists = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms]
        if not lists:
            return np.zeros(len(self.documents))
        return np.bincount(np.concatenate([self.owners[s] for s in lists]),
                           np.concatenate([self.weights[s] for s in lists]), len(self.documents))


def neighbour_windows(documents: list[np.ndarray], window: int) -> Iterator[list[Piece]]:
    """Windows of pieces: a seed, then its best unused neighbours; only the last window may have room left."""
    index = LexicalIndex(documents)
    unused, placed = np.ones(len(documents), bool), [0] * len(documents)
    seed, following = None, 0
    while True:
        if seed is None:
            while following < len(documents) and not unused[following]:
                following += 1
            if following == len(documents):
                return
            seed = following
        pieces, room, opened, ranked = [], window, seed, None
        while True:
            taken = min(room, len(documents[seed]) - placed[seed])
            pieces.append((seed, placed[seed], taken))
            placed[seed] += taken
            room -= taken
            if placed[seed] < len(documents[seed]):
                break  # the rest of this document seeds the next window
            unused[seed], seed = False, None
            if not room:
                break
            if ranked is None:
                left = np.flatnonzero(unused)
                ranked = iter(left[np.argsort(-index.scores(opened)[left], kind="stable")].tolist())
            seed = next(ranked, None)
            if seed is None:
                break
        yield pieces


def cut_sequences(pieces: list[Piece], sizes: list[int]) -> Iterator[list[Piece]]:
    """Cut a run of pieces into sequences of the given sizes."""
    pieces = list(reversed(pieces))
    for size in sizes:
        sequence = []
        while size:
            document, start, length = pieces.pop()
            taken = min(size, length)
            sequence.append((document, start, taken))
            size -= taken
            if taken < length:
                pieces.append((document, start + taken, length - taken))
        yield sequence


def powers_of_two(n: int) -> list[int]:
    return [1 << bit for bit in range(n.bit_length() - 1, -1, -1) if n >> bit & 1]


def pack_sequences(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the content of a ``tokenizer.json``.  ``ids`` holds the
    piece's token ids as little-endian 32-bit numbers; each document ends with
    ``end_id``.  All sequences hold ``window`` ids but for the last documents
    of a task, whose rest is dealt to sequences of powers of two, so that no
    sequence needs padding.

    Every row is a document of its own, also when its doc_id is null or occurs
    again; a null or empty text consists of ``end_id``; an empty table gives no
    pieces.  Rows are packed where they are read, without a shuffle: sort the
    table by subject beforehand to bring more related documents together.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)] + [
        T.StructField(name, T.BinaryType() if name == "ids" else T.LongType())
        for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")])
    names = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokens(shared.value)
        sequence_id = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # (doc_id, ids, number of ids before these) of documents not packed yet
        size = 0

        def rows(sequences: Iterator[list[Piece]], documents: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence_id
            out = []
            for sequence in sequences:
                offset = 0
                for document, start, length in sequence:
                    doc_id, ids, before, total = documents[document]
                    out.append((doc_id, before + start, length, ids[start:start + length].tobytes(), total, sequence_id, offset))
                    offset += length
                sequence_id += 1
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(
                zip(*out) if out else [[]] * len(names), names)], schema=names)

        def fill(documents: list[tuple]) -> Iterator[list[Piece]]:
            """Full windows; the documents of a last window with room stay for later."""
            nonlocal size
            last = []
            waiting.clear()
            for pieces in neighbour_windows([ids for _, ids, _, _ in documents], window):
                if sum(length for _, _, length in pieces) == window:
                    yield pieces
                else:
                    last = pieces
            for document, start, length in last:
                doc_id, ids, before, total = documents[document]
                waiting.append((doc_id, ids[start:start + length], before + start, total))
            size = sum(length for _, _, length in last)

        for batch in (part for whole in batches for part in text_slices(whole, BATCH_BYTES)):
            ids, starts = encoder.encode(batch.column("text"))
            long = []
            for doc_id, start, stop in zip(batch.column("doc_id").to_pylist(), starts[:-1], starts[1:]):
                own = np.append(ids[start:stop], np.uint32(end_id)).astype("<u4")
                alone = len(own) // window * window  # full windows of a long document need no neighbours
                if alone:
                    long.append((doc_id, own[:alone], 0, len(own)))
                if alone < len(own):
                    waiting.append((doc_id, own[alone:], alone, len(own)))
                    size += len(own) - alone
                if size >= SHARD_TOKENS:
                    documents = list(waiting)
                    yield rows(fill(documents), documents)
            yield rows((s for i, d in enumerate(long) for s in cut_sequences(
                [(i, 0, len(d[1]))], [window] * (len(d[1]) // window))), long)
        if waiting:
            documents = list(waiting)
            yield rows(fill(documents), documents)
        if waiting:
            yield rows(cut_sequences([(i, 0, len(d[1])) for i, d in enumerate(waiting)], powers_of_two(size)), waiting)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table lies in the packed sequences, with a checksum of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = pack_sequences(read_table(spark, data_dir, "documents"), file.read())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
