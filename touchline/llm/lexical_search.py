"""Ranked lexical search of all documents for a set of queries, exact to the last place.

Documents are read once and turned into shards of posting lists for the terms
of the queries.  In each shard, a query's short lists are summed up term at a
time.  The sums then act as one more list, with its highest sum as bound, in a
document-at-a-time pass over the long lists that skips every document whose
bounds can't reach the best ones found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.llm.word_tokens import text_slices
from touchline.llm.work import compressed, restored, stored
from touchline.sources.tables import read_table

BEST = 20
SHARD_BYTES = 16_000_000  # text whose posting lists form one shard
QUERY_CHARS = 20_000_000  # text of the queries that are searched in one pass
STEP = 4096  # documents of a shard that are looked at together
SHORT_SHARE = 8  # short lists hold at most one posting for so many documents of a shard, all together
NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which sorts last

# Terms are runs of digits, letters and non-ASCII characters; only A-Z are lower-cased.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


def term_weight(documents: int, found_in: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * found_in + 1)))


class Shard:
    """Posting lists of some documents: for each term its documents in order, and what each adds per unit of weight."""

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, found_in: np.ndarray,
                 owners: np.ndarray, times: np.ndarray, documents: int, words: int):
        """``documents`` and ``words`` are those of the whole corpus."""
        self.doc_ids, self.owners = doc_ids, owners
        length = 100 - 25 + 25 * sizes * documents // max(words, 1)
        self.impacts = 1_000_000_000 * times // (1000 * times + 12 * length[owners])
        ends = np.cumsum(found_in)
        self.lists = {term: slice(end - n, end) for term, n, end in zip(terms.tolist(), found_in.tolist(), ends.tolist())}
        highest = np.maximum.reduceat(self.impacts, ends - found_in) if len(terms) else ends
        self.highest = dict(zip(terms.tolist(), highest.tolist()))


class Ranking:
    """The best documents of one query so far: highest score first, then lowest id."""

    def __init__(self, most: int):
        self.most, self.scores, self.doc_ids = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """Lowest score that may still enter; a tie can, by its id."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.concatenate([self.scores, scores]), np.concatenate([self.doc_ids, doc_ids])
        order = np.lexsort((doc_ids, -scores))[:self.most]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_shard(shard: Shard, query: dict[int, int], ranking: Ranking) -> None:
    """Add the best documents of ``shard`` to ``ranking``; ``query`` gives the weight of each term."""
    documents = len(shard.doc_ids)
    found = sorted((t for t, weight in query.items() if weight and t in shard.lists),
                   key=lambda t: shard.lists[t].stop - shard.lists[t].start)
    sums, room, short = np.zeros(documents, np.int64), documents // SHORT_SHARE, 0
    for term in found:  # term at a time
        own = shard.lists[term]
        room -= own.stop - own.start
        if room < 0:
            break
        sums[shard.owners[own]] += query[term] * shard.impacts[own]
        short += 1
    summed = np.flatnonzero(sums)
    streams = [(int(query[t] * shard.highest[t]), shard.owners[shard.lists[t]], shard.impacts[shard.lists[t]], query[t])
               for t in found[short:]]
    if len(summed):
        streams.append((int(sums.max()), summed, sums[summed], 1))
    streams.sort(key=lambda stream: -stream[0])
    beyond = np.cumsum([0, *(stream[0] for stream in reversed(streams))])[::-1]  # most that a stream and those after it add

    for low in range(0, documents, STEP):  # document at a time, a step of them together
        needed = int(np.count_nonzero(beyond[:-1] >= ranking.least))  # a document only in later streams can't enter
        if not needed:
            return
        scores = np.zeros(min(STEP, documents - low), np.int64)
        for _, owners, impacts, weight in streams[:needed]:
            own = slice(*np.searchsorted(owners, [low, low + STEP]))
            scores[owners[own] - low] += weight * impacts[own]
        chosen = np.flatnonzero(scores)
        for (_, owners, impacts, weight), most in zip(streams[needed:], beyond[needed:]):
            chosen = chosen[scores[chosen] + most >= ranking.least]
            at = np.minimum(np.searchsorted(owners, chosen + low), len(owners) - 1)
            hit = owners[at] == chosen + low
            scores[chosen[hit]] += weight * impacts[at[hit]]
        chosen = chosen[scores[chosen] >= ranking.least]
        if len(chosen):
            ranking.add(scores[chosen], shard.doc_ids[chosen + low])


def posting_lists(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Shards of ``docs`` with the posting lists of the terms in ``vocabulary``, and their counts of documents and words."""
    schema = T.StructType([T.StructField(name, kind) for name, kind in {
        "documents": T.LongType(), "words": T.LongType(), "terms": T.ArrayType(T.IntegerType()),
        "found_in": T.ArrayType(T.IntegerType()), "doc_ids": T.BinaryType(), "sizes": T.BinaryType(),
        "owners": T.BinaryType(), "times": T.BinaryType()}.items()])
    names = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in (part for whole in batches for part in text_slices(whole, SHARD_BYTES) if part.num_rows):
            sizes, known = [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                sizes.append(len(terms))
                known.append(np.array([i for i in map(number, terms) if i is not None], np.int64))
            places = np.repeat(np.arange(len(sizes)), [len(own) for own in known])
            records = np.concatenate(known) * len(sizes) + places
            records.sort()
            first = np.flatnonzero(np.diff(records, prepend=-1))
            terms, owners = np.divmod(records[first], len(sizes))
            terms, found_in = np.unique(terms, return_counts=True)
            doc_ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            row = (np.count_nonzero(sizes), sum(sizes), terms, found_in, compressed(doc_ids), compressed(np.array(sizes)),
                   compressed(owners), compressed(np.diff(first, append=len(records))))
            yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, names)], schema=names)

    return docs.select("doc_id", "text").mapInArrow(build, schema)


def search(docs: DataFrame, queries: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` best documents of each query: item_id, rank (from 1), doc_id, score.

    ``docs`` has whole-number ids and texts, ``queries`` item_id and text.  A
    term weighs more the fewer documents hold it, and counts less in longer
    documents and for each further time; terms that a query repeats count again.
    Equal scores rank by doc_id.

    Every row of ``docs`` is a document of its own, also when its doc_id is null
    (these come last among equals) or occurs again.  Null texts hold no terms.
    Repeated rows of ``queries`` count once; queries without a known term, and
    empty tables, give no rows.  Queries are read in blocks of bounded length,
    so that any number of them fits; each block passes over the documents once.
    """
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    blocks = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    parts = [_search_block(docs, queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i), most)
             for i in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def _search_block(docs: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """``search`` for queries that fit into the memory of every task."""
    items = [(row.item_id, Counter(terms_of(row.text))) for row in queries.collect()]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for _, terms in items for term in terms))}
    shards = stored(posting_lists(docs, vocabulary), "posting-lists")
    documents, words = shards.agg(F.sum("documents"), F.sum("words")).first()
    counts = (shards.select(F.explode(F.arrays_zip("terms", "found_in")).alias("t"))
              .groupBy("t.terms").agg(F.sum("t.found_in").alias("found_in")).collect())
    weights = {row.terms: term_weight(documents, row.found_in) for row in counts}
    weighed = [{vocabulary[term]: n * weights.get(vocabulary[term], 0) for term, n in terms.items()} for _, terms in items]
    schema = T.StructType([T.StructField("query", T.LongType()), queries.schema["item_id"],
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    names = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast((weighed, [item_id for item_id, _ in items]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighed, item_ids = shared.value
        rankings = [Ranking(most) for _ in weighed]
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(restored(row["doc_ids"]), restored(row["sizes"]), np.array(row["terms"], np.int64),
                              np.array(row["found_in"], np.int64), restored(row["owners"]), restored(row["times"]),
                              documents, words)
                for query, ranking in zip(weighed, rankings):
                    search_shard(shard, query, ranking)
        for i, ranking in enumerate(rankings):
            n = len(ranking.scores)
            if n:
                columns = [[i] * n, [item_ids[i]] * n, ranking.doc_ids, ranking.scores]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, names)], schema=names)

    found = shards.select("terms", "found_in", "doc_ids", "sizes", "owners", "times").mapInArrow(rank, schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", F.when(F.col("doc_id") != F.lit(int(NO_ID)), F.col("doc_id")).alias("doc_id"), "score"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the ``documents`` table that match each item of the ``benchmark`` table best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
