"""Mix sources to target weights in fixed-length blocks.

The words of each source form one long stream, cut into blocks of equal
length.  Every output shard draws how many of its slots go to each source (a
multinomial draw, conditioned on each source's total so that the whole mix
meets its targets), and a pseudorandom permutation per source and pass maps
slots to block numbers.  Texts meet their slots by joining on block number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.work import stored
from touchline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in code-point order, repeating; null comes last
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
GROUP_SHARDS = 100_000  # shards that share one draw, together less than a billion slots
PACK_DOCUMENTS = 5_000  # documents whose positions one task adds up


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    A source gives at most ``most`` times its own size; what it cannot give is
    dealt again among the others by weight until every target fits.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, total, targets = set(names), share * sum(sizes.values()), dict.fromkeys(names, 0.0)
    while left:
        unit = total / sum(weight[name] for name in left)
        full = {name for name in left if unit * weight[name] > most * sizes[name]}
        targets |= {name: unit * weight[name] for name in left - full}
        if not full:
            break
        targets |= {name: most * sizes[name] for name in full}
        total -= sum(most * sizes[name] for name in full)
        left -= full
    return targets


def draw_counts(slots: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of each source ``shard`` holds, and how many earlier shards hold.

    The shards are halved again and again.  Each half draws its slots at
    random from those of both, so any shard can work out its own counts alone
    and all counts add up to ``slots``.  The exact draw takes a bounded number
    of slots, so shards come in groups, and each group gets its even part.
    """
    low = shard // GROUP_SHARDS * GROUP_SHARDS
    high = min(low + GROUP_SHARDS, shards)
    before, after = (np.array([int(n) * cut // shards for n in slots], np.int64) for cut in (low, high))
    counts = after - before
    while high - low > 1:
        middle = (low + high) // 2
        total = int(counts.sum())
        first = total * (middle - low) // (high - low)
        taken = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, first, method="marginals")
        if shard < middle:
            counts, high = taken, middle
        else:
            counts, before, low = counts - taken, before + taken, middle
    return counts, before


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1 without a table: a keyed four-round Feistel network.

    Numbers that leave the range are mapped again until they are back in it.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 2 ** 63, size=4, dtype=np.uint64) | np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * k
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo[todo] = out[todo] >= size
    return out.astype(np.int64)


def mix_slots(spark: SparkSession, sources: pd.DataFrame, seed: int) -> DataFrame:
    """Every slot of the mix: shard, slot, source_no and the number of the block that fills it.

    ``sources`` has one row per source: source_no, size (words), target, blocks.
    """
    blocks = sources["blocks"].to_numpy(np.int64)
    share = np.divide(sources["target"], sources["size"], out=np.zeros(len(sources)), where=sources["size"] > 0)
    slots = np.rint(share * blocks).astype(np.int64)
    shards = max(1, -(-int(slots.sum()) // SHARD_BLOCKS))
    numbers = sources["source_no"].to_numpy()

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                counts, before = draw_counts(slots, shards, shard, seed)
                parts = []
                for s in np.flatnonzero(counts):
                    at = before[s] + np.arange(counts[s])
                    turn = at // blocks[s]
                    found = np.empty_like(at)
                    for n in np.unique(turn):  # another order in each pass over the source
                        found[turn == n] = permuted(at[turn == n] % blocks[s], int(blocks[s]),
                                                    hash((seed, int(s), int(n))) & (2 ** 63 - 1))
                    parts.append(pd.DataFrame({"source_no": numbers[s], "block": found}))
                if parts:
                    rows = pd.concat(parts, ignore_index=True)
                    order = np.random.default_rng([seed, shard]).permutation(len(rows))
                    yield rows.assign(shard=shard, slot=order)

    # Each shard yields thousands of slots, which the planner can't know: join the result without broadcasting it.
    return (spark.range(0, shards, numPartitions=min(shards, 10_000))
            .mapInPandas(fill, "source_no int, block long, shard long, slot long"))


def packed(sized: DataFrame, documents: int) -> DataFrame:
    """Add ``start``, the place of each document's first word in its source's stream.

    Positions are added up inside groups of about ``PACK_DOCUMENTS`` documents
    and then over the groups, so no source has to fit into one task.
    """
    groups = max(1, documents // PACK_DOCUMENTS)
    sized = sized.withColumn("pack", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    inside = Window.partitionBy("source_no", "pack").orderBy("doc_id", "text_key").rowsBetween(
        Window.unboundedPreceding, -1)
    over = Window.partitionBy("source_no").orderBy("pack").rowsBetween(Window.unboundedPreceding, -1)
    bases = (sized.groupBy("source_no", "pack").agg(F.sum("size").alias("words"))
             .withColumn("base", F.coalesce(F.sum("words").over(over), F.lit(0))).drop("words"))
    return (sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(bases, ["source_no", "pack"])
            .withColumn("start", F.col("base") + F.col("within")).drop("base", "within", "pack"))


def cut_text(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
    """Pieces of each text that fall into successive blocks, white space kept after its word."""
    word = re.compile(WORD + r"[\x20\x09-\x0D]*")
    out = []
    for text, start, size in zip(texts, starts, sizes):
        words = word.findall(text or "")
        out.append(["".join(words[max(cut, 0):cut + size]) for cut in range(-(start % size), len(words), size)])
    return pd.Series(out)


def mix_sources(docs: DataFrame, with_text: bool = True, block_words: int = BLOCK_WORDS,
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 20) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan a mix of ``docs``: its slots, the pieces of text that fill its blocks, and the documents.

    Slots: shard, slot, source_no, block.  Pieces: source_no, source, block,
    start (place in the source's stream), doc_id, text_key, words and, if asked
    for, text.  Documents: doc_id, text_key, source, size, source_size, target.
    ``text_key`` tells documents with one id apart: by a hash of their text, or
    without texts by a number of their row, which also parts repeated rows.
    A null text has no words and gives no piece; an empty table gives an empty
    mix.
    Only one row per source reaches the driver.
    """
    spark = docs.sparkSession
    key = F.xxhash64("text") if with_text else F.monotonically_increasing_id()
    sized = docs.select("doc_id", "source", key.alias("text_key"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        *(["text"] if with_text else []))
    if not with_text:
        sized = stored(sized, "document-sizes")  # count words and number rows once
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    sizes = {row.source: row["size"] for row in totals}
    targets = source_targets(sizes, weights, share, most)
    table = pd.DataFrame({"source_no": range(len(targets)), "size": [sizes[s] for s in targets],
                          "target": list(targets.values())})
    table["blocks"] = -(-table["size"] // block_words)
    sources = spark.createDataFrame([(i, s, sizes[s], float(t)) for i, (s, t) in enumerate(targets.items())],
                                    "source_no int, source string, source_size long, target double")
    documents = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    placed = packed(documents.where("size > 0").drop("source_size", "target"), sum(row["documents"] for row in totals))
    size, start = F.lit(block_words), F.col("start")
    first = F.floor(start / size)
    if with_text:
        cut = F.pandas_udf(cut_text, "array<string>")("text", start, size)
        pieces = placed.withColumn("texts", cut).drop("text").select("*", F.posexplode("texts").alias("i", "text"))
    else:
        last = F.floor((start + F.col("size") - 1) / size)
        pieces = placed.select("*", F.explode(F.sequence(F.lit(0), last - first)).alias("i"))
    pieces = pieces.withColumn("block", first + F.col("i"))
    words = F.least(start + F.col("size"), (F.col("block") + 1) * size) - F.greatest(start, F.col("block") * size)
    pieces = pieces.select("source_no", "source", "block", "start", "doc_id", "text_key", words.alias("words"),
                           *(["text"] if with_text else []))
    return mix_slots(spark, table, seed), pieces, documents.drop("source_no", "text")


def mixed_blocks(docs: DataFrame, **settings) -> DataFrame:
    """The mix as training blocks: shard, slot, source, doc_ids, words and text, in the order of the stream."""
    slots, pieces, _ = mix_sources(docs, **settings)
    parts = F.array_sort(F.collect_list(F.struct("start", "doc_id", "text")))  # at most one piece for each word
    blocks = (pieces.groupBy("source_no", "block")
              .agg(F.first("source").alias("source"), parts.alias("parts"), F.sum("words").alias("words"))
              .select("source_no", "block", "source", F.col("parts.doc_id").alias("doc_ids"), "words",
                      F.array_join("parts.text", "\n").alias("text")))  # a block holds one piece of a document
    return slots.hint("merge").join(blocks, ["source_no", "block"]).select("shard", "slot", "source", "doc_ids", "words", "text")


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """How many words of each row of ``docs`` the mix takes: doc_id, size, source_size, target, taken."""
    slots, pieces, documents = mix_sources(docs, with_text=False, **settings)
    taken = slots.hint("merge").join(pieces, ["source_no", "block"]).groupBy("doc_id", "text_key").agg(F.sum("words").alias("taken"))
    return (documents.alias("d")
            .join(taken.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id"))
                  & (F.col("d.text_key") == F.col("t.text_key")), "left")
            .select("d.doc_id", "d.size", "d.source_size", "d.target",
                    F.coalesce("t.taken", F.lit(0)).cast("long").alias("taken")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of the ``documents`` table takes."""
    return taken_words(read_table(spark, data_dir, "documents"))
