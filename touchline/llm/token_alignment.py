"""How the tokens of two vocabularies meet in a corpus: links between tokens that end at the same byte.

Each batch of documents becomes one sorted run of pair-document records, cut
by the second vocabulary's ids into a few ranges and compressed.  Runs are
merged with a heap until each range has one, which counts every pair.  Since
pairs are sorted by their second id, its most frequent partner is known as soon
as the id has passed.  The counts then go back to the documents of each run.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.llm.word_tokens import LOOSE_BLANK, WordTokens, distinct_words, joined_lists, text_slices
from touchline.llm.work import compressed, restored, stored
from touchline.sources.tables import read_table

RANGES = 16  # parts of the second vocabulary that are counted apart
MERGED_RUNS = 64  # runs that one task merges
RUN_BYTES = 16_000_000  # text of one run
ALIGNED_WORDS = 50_000  # words that are Python objects at the same time
HASHED_TEXTS = 500  # documents whose groups are written out at once


class WordLinks:
    """Tokens of both vocabularies for words and their links; a word has none where a vocabulary changes its bytes."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.first = WordTokens(byte_vocabulary, special=False)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.piece_sizes = np.array([len(piece) for piece in self.pieces])
        self.width = len(self.first.sizes)  # a pair is numbered second id * width + first id

    def align(self, words: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """For each word, with a blank before it: valid, tokens_a, tokens_b, n_links, and the pairs and groups of all links."""
        parts = [self.align_some(words.slice(low, ALIGNED_WORDS).to_pylist())
                 for low in range(0, max(len(words), 1), ALIGNED_WORDS)]
        return {name: pa.concat_arrays([part[name] for part in parts]) if name == "groups"
                else np.concatenate([part[name] for part in parts]) for name in parts[0]}

    def align_some(self, words: list[str]) -> dict[str, np.ndarray | pa.Array]:
        own_b = self.second.encode(words, num_threads=1)
        valid = np.array([b"".join([self.pieces[i] for i in ids]) == b" " + word.encode()
                          for word, ids in zip(words, own_b)], bool)
        own_b = [ids if ok else [] for ids, ok in zip(own_b, valid)]
        own_a = [self.first.encoding.encode_ordinary(" " + word) if ok else [] for word, ok in zip(words, valid)]
        tokens_a, tokens_b = (np.array([len(ids) for ids in own], np.int64) for own in (own_a, own_b))
        a, b = (np.fromiter(chain.from_iterable(own), np.int64) for own in (own_a, own_b))
        end_a, end_b = np.cumsum(self.first.sizes[a]), np.cumsum(self.piece_sizes[b])
        at = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[at] == end_a) if len(a) else at
        last_b = at[last_a]

        def listed(ids: np.ndarray, last: np.ndarray) -> pa.Array:
            lists = pa.ListArray.from_arrays(np.concatenate([[0], last + 1]).astype(np.int32), pa.array(ids).cast(pa.string()))
            return pc.binary_join(lists, ",")

        return {"valid": valid, "tokens_a": tokens_a, "tokens_b": tokens_b,
                "n_links": np.diff(np.searchsorted(last_a, np.cumsum(tokens_a)), prepend=0), "pairs": b[last_b] * self.width + a[last_a],
                "groups": pc.binary_join_element_wise(listed(a, last_a), listed(b, last_b), "|")}


def aligned_batch(links: WordLinks, texts: pa.Array) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Counts and checksums of each text, then the pair of every link and where each text's links start, with the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    loose = pc.match_substring_regex(texts, LOOSE_BLANK)
    words, codes, starts = distinct_words(texts, loose)
    whole = texts.filter(loose)  # these are aligned as if they were one word
    codes[starts[:-1][loose.to_numpy(zero_copy_only=False)]] = len(words) + np.arange(len(whole))
    made = links.align(pa.concat_arrays([words, whole]))

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values[codes])])[starts])

    bad = per_text(~made["valid"]) > 0
    bounds = np.concatenate([[0], np.cumsum(made["n_links"])])
    kept = np.where(np.repeat(bad, np.diff(starts)), len(made["valid"]), codes)  # the last word of the table is empty
    table = pa.LargeListArray.from_arrays(np.append(bounds, bounds[-1]), made["pairs"])
    pairs, ends = joined_lists(table, kept, starts)
    written = pc.binary_join(pa.ListArray.from_arrays(bounds.astype(np.int32), made["groups"]), ";")
    sums = []
    for low in range(0, len(texts), HASHED_TEXTS):
        part = starts[low:low + HASHED_TEXTS + 1]
        own = pa.ListArray.from_arrays((part - part[0]).astype(np.int32), written.take(pa.array(codes[part[0]:part[-1]])).cast(pa.large_string()))
        sums += [hashlib.sha256(text.encode()).hexdigest() for text in pc.binary_join(own, pa.scalar(";", pa.large_string())).to_pylist()]
    return pd.DataFrame({"n_a": np.where(bad, 0, per_text(made["tokens_a"])), "n_b": np.where(bad, 0, per_text(made["tokens_b"])),
                         "n_links": np.diff(ends), "groups_sha256": np.where(bad, "", sums)}), pairs, ends


def sorted_run(pairs: np.ndarray, ends: np.ndarray, width: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes, bytes]]:
    """Pair-document records by range of second ids: pairs, their links, their documents' number, documents, links there."""
    documents = len(ends) - 1
    known, numbers = np.unique(pairs, return_inverse=True)
    records = numbers * documents + np.repeat(np.arange(documents), np.diff(ends))
    records.sort()
    first = np.flatnonzero(np.diff(records, prepend=-1))
    times = np.diff(first, append=len(records))
    numbers, owners = np.divmod(records[first], max(documents, 1))
    place = known // width % RANGES
    for part in range(RANGES):
        chosen = place == part
        mine = chosen[numbers]
        spread = np.bincount(numbers[mine], minlength=len(known))[chosen]
        links = np.bincount(numbers[mine], times[mine], minlength=len(known))[chosen]
        yield (part, *map(compressed, (known[chosen], links, spread, owners[mine], times[mine])))


def merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """One run of pairs and their links from several, by a heap over the next pair of each."""
    streams = [zip(restored(pairs).tolist(), restored(links).tolist()) for pairs, links in zip(runs["pairs"], runs["links"])]
    merged = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*streams), key=lambda record: record[0])]
    pairs, links = np.array(merged, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"part": runs["part"].iloc[:1], "run": runs["into"].iloc[:1],
                         "pairs": [compressed(pairs)], "links": [compressed(links)]})


def most_frequent(pairs: np.ndarray, links: np.ndarray, width: int) -> np.ndarray:
    """Whether each pair, in order of second ids, has as many links as any other pair of its second id."""
    if not len(pairs):
        return np.zeros(0, bool)
    starts = np.flatnonzero(np.diff(pairs // width, prepend=-1))
    return links == np.repeat(np.maximum.reduceat(links, starts), np.diff(starts, append=len(pairs)))


def link_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> tuple[DataFrame, DataFrame]:
    """Align two vocabularies over ``docs``: (documents, pairs).

    ``byte_vocabulary`` is the content of a byte-level ``tokenizer.json`` and
    ``piece_model`` that of a sentencepiece model; both read a blank before each
    text.  Documents: doc_id, n_a, n_b, n_groups, n_links, n_best (links to the
    most frequent partner of their second id), count_sum (corpus-wide links of
    their pairs, added up) and groups_sha256.  Pairs: a_id, b_id, links, best.

    Every row is a document of its own, also when its doc_id is null or occurs
    again.  Null and empty texts, and texts that a vocabulary doesn't give back
    byte by byte, have zeros and an empty checksum.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField(name, kind) for name, kind in {
        "run": T.LongType(), "place": T.IntegerType(), "doc_id": id_type, "n_a": T.LongType(), "n_b": T.LongType(),
        "n_links": T.LongType(), "groups_sha256": T.StringType(), "part": T.IntegerType(), "pairs": T.BinaryType(),
        "links": T.BinaryType(), "spread": T.BinaryType(), "owners": T.BinaryType(), "times": T.BinaryType()}.items()])
    names = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))
    width = len(WordTokens(byte_vocabulary).sizes)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = WordLinks(*shared.value)
        run = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in text_slices(whole, RUN_BYTES) if part.num_rows):
            counts, pairs, ends = aligned_batch(links, batch.column("text"))
            columns = {name: pa.array(counts[name], names.field(name).type) for name in counts}
            columns |= {"run": pa.array([run] * len(counts)), "place": pa.array(range(len(counts)), pa.int32()),
                        "doc_id": batch.column("doc_id")}
            yield pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(len(counts), f.type)
                                              for f in names], schema=names)
            rows = list(zip(*sorted_run(pairs, ends, links.width)))
            columns = dict(zip(names.names[-6:], rows)) | {"run": [run] * RANGES}
            yield pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * RANGES), f.type) for f in names],
                                             schema=names)
            run += 1

    made = stored(docs.select("doc_id", "text").mapInArrow(align, schema), "token-links")
    runs = made.where("part is not null").select("run", *names.names[-6:])
    left = made.where("part = 0").count()
    groups = first_groups = max(1, -(-left // MERGED_RUNS))
    totals = runs.select("part", "run", "pairs", "links")
    while True:
        into = F.pmod(F.xxhash64("run"), F.lit(groups))
        totals = (totals.withColumn("into", into).groupBy("part", "into")
                  .applyInPandas(merge_runs, "part int, run long, pairs binary, links binary"))
        if groups == 1:
            break
        groups = -(-groups // MERGED_RUNS)
    totals = stored(totals, "token-pairs")

    def give_back(own: pd.DataFrame, total: pd.DataFrame) -> pd.DataFrame:
        """Counts and best links of each document of some runs for one range of second ids."""
        pairs, links = restored(total["pairs"].iloc[0]), restored(total["links"].iloc[0])
        best, out = most_frequent(pairs, links, width), []
        for row in own.itertuples(index=False):
            found = np.repeat(np.searchsorted(pairs, restored(row.pairs)), restored(row.spread))
            owners, times = restored(row.owners), restored(row.times)
            sums = np.zeros((2, owners.max(initial=-1) + 1), np.int64)
            np.add.at(sums[0], owners, times * best[found])
            np.add.at(sums[1], owners, times * links[found])
            place = np.flatnonzero(sums[1])
            out.append(pd.DataFrame({"run": row.run, "place": place, "n_best": sums[0][place], "count_sum": sums[1][place]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["run", "place", "n_best", "count_sum"])

    spread_out = totals.select("part", "pairs", "links", F.explode(F.sequence(F.lit(0), F.lit(first_groups - 1))).alias("into"))
    shares = (runs.withColumn("into", F.pmod(F.xxhash64("run"), F.lit(first_groups)).cast("int")).groupBy("part", "into")
              .cogroup(spread_out.groupBy("part", "into"))
              .applyInPandas(give_back, "run long, place int, n_best long, count_sum long")
              .groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    documents = (made.where("part is null").select("run", "place", "doc_id", "n_a", "n_b", "n_links", "groups_sha256")
                 .join(shares.hint("merge"), ["run", "place"], "left")
                 .select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
                         F.coalesce("n_best", F.lit(0)).alias("n_best"),
                         F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                pairs, links = restored(row.pairs), restored(row.links)
                yield pd.DataFrame({"a_id": pairs % width, "b_id": pairs // width, "links": links,
                                    "best": most_frequent(pairs, links, width)})

    return documents, totals.select("pairs", "links").mapInPandas(rows, "a_id int, b_id int, links long, best boolean")


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of each document of the ``documents`` table link a byte-level and a piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_vocabulary = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    return link_tokens(read_table(spark, data_dir, "documents"), byte_vocabulary, piece_model)[0]
