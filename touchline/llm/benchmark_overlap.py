"""Benchmark items inside documents: size-partitioned MinHash containment search with exact verification.

Items are short and documents long, so whole-document signatures would drown
an item.  Items are therefore partitioned by size, and for each partition the
documents are cut into blocks short enough that a contained item must cover
one whole block.  The MinHash of that block is then among the MinHashes of the
item's own windows of the same length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.work import stored
from touchline.sources.tables import read_table

SHINGLE = 5  # words
CONTAINMENT = 0.8  # share of an item's shingles that a document must hold
GROWTH = 4  # largest size of a partition over its smallest


def words_of(text: str) -> Column:
    """Lower-case words (letters and digits) of a text column."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: str) -> Column:
    """Hash of every run of ``SHINGLE`` words in an array column; empty when it has fewer words."""
    n = F.size(words) - SHINGLE
    return F.when(n >= 0, F.transform(
        F.sequence(F.lit(0), n), lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(SHINGLE)])
    )).otherwise(F.array().cast("array<bigint>"))


def shingle_texts(words: str) -> Column:
    """Distinct runs of ``SHINGLE`` words themselves."""
    n = F.size(words) - SHINGLE
    return F.when(n >= 0, F.array_distinct(F.transform(
        F.sequence(F.lit(1), n + 1), lambda i: F.array_join(F.slice(F.col(words), i, SHINGLE), " ")
    ))).otherwise(F.array().cast("array<string>"))


def block_length(smallest: int, containment: float = CONTAINMENT) -> int:
    """Longest block that every contained item of at least ``smallest`` shingles covers at least once.

    Changing words loses at most (1 - containment) of the shingles, and a
    change inside the item loses SHINGLE of them, which bounds the number of
    intact runs and so the length of the longest.  A run of 2b - 1 shingles
    covers a whole block of b wherever the blocks start.
    """
    lost = (1 - containment) * smallest
    run = math.ceil(containment * smallest / (lost / SHINGLE + 1) - 1e-9)
    return max(1, (run + 1) // 2)


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item whose shingles it holds to ``containment`` or more.

    Columns: doc_id, item_id, n_shingles (distinct, of the item), n_found and
    containment.  Case and punctuation do not matter.  Items of fewer than five
    words, null texts and rows without an id take no part; rows that repeat an
    id count as one, with the best match of any of them.
    """
    items = stored(items.where("item_id is not null").select("item_id", words_of("text").alias("words"))
                   .select("item_id", shingle_hashes("words").alias("hashes"), shingle_texts("words").alias("shingles"))
                   .where("size(shingles) > 0"), "benchmark-items")
    part = F.floor(F.log(float(GROWTH), F.size("hashes"))).cast("int")
    smallest = items.groupBy(part.alias("part")).agg(F.min(F.size("hashes")).alias("n")).collect()  # a few sizes
    blocks = {row.part: block_length(row.n, containment) for row in smallest}
    if not blocks:
        return _verified(docs, items, docs.select("doc_id", F.lit(None).cast("long").alias("item_id")).where("false"),
                         containment)

    def minima(hashes: str, length: int, step: int) -> Column:
        last = F.size(hashes) - length
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last, F.lit(step)),
                                             lambda i: F.array_min(F.slice(F.col(hashes), i + 1, length))))

    def signatures(table: DataFrame, key: str, sliding: bool) -> DataFrame:
        parts = [F.struct(F.lit(p).alias("part"), minima("hashes", b, 1 if sliding else b).alias("minima"))
                 for p, b in sorted(blocks.items())]
        return (table.select(key, *(["part"] if sliding else []), F.explode(F.array(*parts)).alias("s"))
                .where("s.part = part" if sliding else "true").select(key, "s.part", F.explode("s.minima").alias("minimum")))

    probes = stored(signatures(items.withColumn("part", part), "item_id", True).distinct(), "item-signatures")
    hashed = docs.where("doc_id is not null").select("doc_id", words_of("text").alias("words")).select(
        "doc_id", shingle_hashes("words").alias("hashes"))
    found = signatures(hashed, "doc_id", False).join(probes, ["part", "minimum"]).select("doc_id", "item_id").distinct()
    return _verified(docs, items, stored(found, "benchmark-candidates"), containment)


def _verified(docs: DataFrame, items: DataFrame, candidates: DataFrame, containment: float) -> DataFrame:
    texts = (docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id")
             .select("doc_id", words_of("text").alias("words")).select("doc_id", shingle_texts("words").alias("own")))
    share = F.col("n_found") / F.col("n_shingles")
    return (texts.join(candidates, "doc_id").join(items.select("item_id", "shingles"), "item_id")
            .select("doc_id", "item_id", F.size("shingles").cast("long").alias("n_shingles"),
                    F.size(F.array_intersect("shingles", "own")).cast("long").alias("n_found"))
            .withColumn("containment", share).where(F.col("containment") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("n_shingles", "n_found", "containment"), "containment").alias("m"))
            .select("doc_id", "item_id", "m.*"))


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    return docs.join(contained_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leak of the ``benchmark`` table into the ``documents`` table."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
