"""Work tables and connected groups shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.store import work_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that outlive a lost executor, and the
    planner knows their real size when it chooses a join.  The shuffle files of
    the write are of no more use afterwards and are removed at once.
    """
    spark = df.sparkSession
    path = work_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def compressed(values: np.ndarray) -> bytes:
    """Whole numbers as a zstd frame."""
    return zstandard.compress(np.ascontiguousarray(values, "<i8").tobytes(), 1)


def restored(frame: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(frame), "<i8")


def connected_groups(edges: DataFrame) -> DataFrame:
    """Smallest member of the connected group of every node that ``edges`` (a, b) names: (node, root).

    Alternates "every neighbour points to the smallest one" on larger and on
    smaller neighbours, so a chain halves in each pass and a star of any size
    costs one row per member.  Edges are stored between passes.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))

    def summary(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = summary(pairs)
    while before[0]:
        both = pairs.union(pairs.select("b", "a"))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small = large.join(smallest(large), "a")
        pairs = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(small.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "edges")
        after = summary(pairs)
        if after == before:
            break
        before = after
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(pairs.select("b", "b")).distinct())


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` for lambdas inside ``use`` that would otherwise compute ``value`` again for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """Sum of an array of whole numbers up to each place.

    Spark has no running sum over an array, and adding to a list copies it.  So
    the array is cut into parts: sums inside each part first, then the parts'
    totals are carried on.  Parts of the cube root's length copy the least.
    """
    def sums(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, n: F.concat(
            done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + n)))

    def in_parts(all_numbers: Column) -> Column:
        width = F.greatest(F.ceil(F.cbrt(F.size(all_numbers))).cast("int"), F.lit(1))
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), width)
        return F.transform(starts, lambda start: sums(F.slice(all_numbers, start, width)))

    def carried(parts: Column) -> Column:
        totals = sums(F.transform(parts, lambda part: F.coalesce(F.try_element_at(part, F.lit(-1)), F.lit(0))))
        return computed_once(totals, lambda t: F.flatten(F.transform(parts, lambda part, i: F.transform(
            part, lambda n: n + F.coalesce(F.get(t, i - 1), F.lit(0))))))

    return computed_once(computed_once(numbers, in_parts), carried)


def match_places(text: Column, pattern: str | Column, group: int = 0, length=F.length) -> Column:
    """Every match of ``pattern`` from left to right: array of (start, end, part).

    ``length`` measures a string (characters by default) and ``part`` is the
    length of ``group``.  Spark returns matches without places, so places are
    added up from the texts between matches.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    gaps = F.transform(F.split(text, pattern, -1), lambda s: length(s))
    hits = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda s: length(s))
    parts = F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), lambda s: length(s)) if group else hits
    found = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), parts.alias("part")), lambda m: m["hit"].isNotNull())
    ended = computed_once(found, lambda matches: F.arrays_zip(
        matches.alias("match"), running_sums(F.transform(matches, lambda m: m["gap"] + m["hit"])).alias("end")))
    return F.transform(ended, lambda m: F.struct(
        (m["end"] - m["match"]["hit"]).alias("start"), m["end"].alias("end"), m["match"]["part"].alias("part")))
