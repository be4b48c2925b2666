"""Near-duplicate documents: a Jaccard join on word n-grams with MinHash banding.

Equal texts are joined first, so each text is compared once.  Signatures are
cut into bands; texts that share a band are candidates.  Candidate groups are
then compared on their full n-gram sets, in blocks, so that neither a popular
text nor a large group has to fit into one task, and no pair is written out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.work import connected_groups, stored
from touchline.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999  # of pairs exactly at the similarity; more similar pairs are found more surely
BLOCK = 512  # texts of a group that one task holds on either side
COLUMNS = 4096  # n-grams compared at a time
WORD = re.compile(r"[^\W_]+")


def band_plan(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows: the most rows, hence the fewest false candidates, that reach ``recall`` at ``similarity``."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        hit = similarity ** rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-hit)) if hit < 1 else 1
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


class Shingler:
    """Hashed n-gram sets; word hashes are remembered between texts."""

    def __init__(self, size: int = SHINGLE, remembered: int = 500_000):
        self.size, self.remembered, self.known = size, remembered, {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes of the distinct n-grams; a shorter text is one n-gram, one without words has none."""
        words, known = WORD.findall((text or "").lower()), self.known
        if len(known) > self.remembered:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.size, len(hashes))
        if not width:
            return hashes
        n = len(hashes) - width + 1
        grams = np.zeros(n, np.uint64)
        for k in range(width):
            grams = (grams ^ hashes[k:n + k]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(32)
        return np.unique(grams)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the MinHash signature."""
    draw = np.random.default_rng(7)
    factors = draw.integers(1, 2 ** 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 2 ** 63, bands * rows, dtype=np.uint64)
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 2048):
        mixed = grams[at:at + 2048, None] * factors + shifts
        lowest = np.minimum(lowest, (mixed ^ (mixed >> np.uint64(31))).min(axis=0))
    out = np.arange(bands, dtype=np.uint64)
    for row in lowest.reshape(bands, rows).T:
        out = (out ^ row) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out.view(np.int64)


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which texts of two lists reach the Jaccard similarity, as a matrix; exact for sets of any size."""
    sizes = [np.array(list(map(len, side))) for side in (left, right)]
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    shared = np.zeros((len(left), len(right)), np.float32)

    def place(side: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row, gram = np.repeat(np.arange(len(side)), list(map(len, side))), np.concatenate(side)
        column = np.minimum(np.searchsorted(both, gram), max(len(both) - 1, 0))
        known = both[column] == gram
        order = np.argsort(column[known], kind="stable")
        return row[known][order], column[known][order]

    if len(both):
        places = place(left), place(right)
        for at in range(0, len(both), COLUMNS):
            parts = []
            for side, (row, column) in zip((left, right), places):
                a, b = np.searchsorted(column, (at, at + COLUMNS))
                part = np.zeros((len(side), min(COLUMNS, len(both) - at)), np.float32)
                part[row[a:b], column[a:b] - at] = 1
                parts.append(part)
            shared += parts[0] @ parts[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    return shared >= threshold * union - 1e-6


def _links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of one pair of blocks: per text how many it has there, and the smallest text they join it to."""
    sides = [rows[rows["side"] == s] for s in (0, 1)]
    own = sides[1].empty  # a block against itself
    left, right = sides[0], sides[0] if own else sides[1]
    sets = [[np.frombuffer(g, np.uint64) for g in side["grams"]] for side in (left, right)]
    linked = similar(*sets, threshold)
    if own:
        np.fill_diagonal(linked, False)
    ids = [side["rep"].to_numpy(np.int64) for side in (left, right)]
    out = []
    for me, other, hit in ((ids[0], ids[1], linked), (ids[1], ids[0], linked.T))[:1 if own else 2]:
        counts = hit.sum(axis=1)
        some = counts > 0
        out.append(pd.DataFrame({"rep": me[some], "links": counts[some]}))
    found = pd.concat(out)
    return found.assign(root=_joined(ids, linked, found["rep"].to_numpy()))


def _joined(ids: list[np.ndarray], linked: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Smallest text that each wanted text reaches over the links of a block pair."""
    nodes, where = np.unique(np.concatenate(ids), return_inverse=True)
    a, b = (where[:len(ids[0])], where[len(ids[0]):])
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        ahead = np.where(linked, root[b][None, :], len(nodes)).min(axis=1)
        np.minimum.at(root, a, ahead)
        back = np.where(linked, root[a][:, None], len(nodes)).min(axis=0)
        np.minimum.at(root, b, back)
        root = root[root]
        if (root == before).all():
            return nodes[root[np.searchsorted(nodes, wanted)]]


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and links of every document: doc_id, class_id, copy_of and n_links.

    Texts are sets of five-word runs of their lower-case words.  ``copy_of`` is
    the smallest id with the same text, ``n_links`` the number of different
    texts with a Jaccard similarity of at least ``similarity``, and
    ``class_id`` the smallest id that links lead to.  Texts without words are
    copies of each other only if they are equal, and have no links.  Rows
    without an id are left out, as nothing can name them; a repeated id counts once.
    """
    bands, rows = band_plan(similarity, recall)
    keys = docs.where("doc_id is not null").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    copies = stored(keys.groupBy("h1", "h2").agg(F.min("doc_id").alias("rep"), F.count("*").alias("n")), "equal-texts")
    repeated = copies.where("n > 1").drop("n")
    members = stored(keys.join(repeated, ["h1", "h2"], "left").groupBy("doc_id")
                     .agg(F.min(F.coalesce("rep", "doc_id")).alias("rep")), "copies")
    # Copies and groups grow with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(members.where("doc_id != rep").select("doc_id").hint("merge"), "doc_id",
                                               "left_anti")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for batch in batches:
            found = [(rep, grams) for rep, grams in zip(batch["doc_id"], map(shingle, batch["text"])) if len(grams)]
            if found:
                yield pd.DataFrame({"rep": np.repeat([rep for rep, _ in found], bands), "band": np.concatenate(
                    [band_hashes(grams, bands, rows) for _, grams in found])})

    signed = stored(texts.where("doc_id is not null").mapInPandas(sign, "rep long, band long"), "bands")
    shared = signed.groupBy("band").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last")
    groups = stored(connected_groups(signed.join(shared, "band").select(F.col("rep").alias("a"), F.col("first").alias("b"))),
                    "candidate-groups")
    links = stored(_verified(texts, groups, similarity), "links")
    classes = stored(connected_groups(links.select(F.col("rep").alias("a"), F.col("root").alias("b"))), "classes")
    counts = links.groupBy("rep").agg(F.sum("links").alias("n_links"))
    found = stored(counts.join(classes.withColumnRenamed("node", "rep"), "rep"), "linked-texts")
    return members.join(found, "rep", "left").select(
        "doc_id", F.coalesce("root", "rep").alias("class_id"), F.col("rep").alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _verified(texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of each candidate group: rep, links and root for each pair of blocks.

    A group is dealt into blocks of about ``BLOCK`` texts and every pair of
    blocks is one task's work, so a text is copied once per block of its group.
    """
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (groups.join(sizes, "root").withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .select(F.col("node").alias("doc_id"), "root", "own", "blocks"))

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for batch in batches:
            yield pd.DataFrame({"rep": batch["doc_id"], "root": batch["root"], "own": batch["own"],
                                "blocks": batch["blocks"], "grams": [shingle(t).tobytes() for t in batch["text"]]})

    sets = texts.join(stored(dealt, "group-blocks").hint("merge"), "doc_id").dropDuplicates(["doc_id"]).mapInPandas(
        shingles, "rep long, root long, own int, blocks int, grams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = sets.select("rep", "root", "own", "grams", other).select(
        "rep", "root", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "grams")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows["a"].iloc[0], rows["b"].iloc[0]
        if a != b and rows["side"].nunique() < 2:  # the other block is empty
            return pd.DataFrame({"rep": [], "links": [], "root": []})
        return _links(rows, similarity)

    return tasks.groupBy("root", "a", "b").applyInPandas(compare, "rep long, links long, root long")


def one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest id.

    Rows without an id stay; of rows that repeat an id, all stay or go together.
    """
    others = near_duplicates(docs, similarity).where("doc_id != class_id").select("doc_id")
    return docs.join(stored(others, "near-duplicates"), "doc_id", "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
