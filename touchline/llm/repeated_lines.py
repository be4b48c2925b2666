"""Delete repeated runs of lines: a suffix array over line numbers, built by prefix doubling.

Every line is a symbol.  The rank of a suffix for its first 2^k lines is the
place of the first suffix that starts with the same lines, so suffixes with
one rank form an interval of the suffix array whose common prefix is at least
that long.  Two ranks of 2^(k-1) lines give the rank of 2^k lines.  Any longer
common prefix is told by the two ranks that cover it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.source_mix import WORD
from touchline.llm.work import stored
from touchline.sources.tables import read_table

LEAST_WORDS = 50  # words of a repeated run that make it worth deleting
BLANKS = " \t\n\x0b\x0c\r"  # what parts words


def document_key() -> Column:
    """Id and text hash, which tell texts with one id apart."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc")


def line_table(docs: DataFrame) -> DataFrame:
    """Lines of all texts: doc, line (from 0), words, and a 128-bit number of the line in two columns.

    White space at the ends of a line does not tell lines apart.
    """
    lines = docs.where("doc_id is not null and text is not null").select(
        document_key(), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    trimmed = F.trim(F.col("text"), F.lit(BLANKS))
    return lines.select("doc", "line", F.regexp_count("text", F.lit(WORD)).alias("words"), F.xxhash64(trimmed).alias("h1"),
                        F.xxhash64(F.lit(1), trimmed).alias("h2"))


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``, the first place (doc, line) with the same ``keys``, and drop rows whose keys occur once.

    The sums per key are formed before the shuffle, and a key that holds a
    large share of all rows meets one row in the join, so Spark can split it.
    """
    first = (rows.groupBy(*keys).agg(F.min(F.struct("doc", "line")).alias("rank"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return rows.join(first, keys).drop(*keys)


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Later copies of repeated line runs: (doc, first, last) in line numbers; runs may overlap.

    A run counts from ``least_words`` words.  It is enough to look at the
    shortest such run starting at each line and the shortest ending at each
    line: together they cover every longer repeated run.
    """
    lines = stored(_ranked(line_table(docs), ["h1", "h2"]), "repeated-lines")

    # Neighbouring repeated lines form islands; only inside them can longer runs repeat.
    place = Window.partitionBy("doc").orderBy("line")
    island = F.col("line") - F.row_number().over(place)
    lines = lines.dropDuplicates(["doc", "line"]).withColumn("island", island)
    so_far = Window.partitionBy("doc", "island").orderBy("line")
    lines = stored(lines.withColumn("total", F.sum("words").over(so_far)), "line-islands")
    # The shortest run from a line ends where the running total first reaches its own start plus the least words.
    before = F.col("total") - F.col("words")
    forward = lines.withColumn("start_total", before)
    totals = (forward.select("doc", "island", F.col("start_total").alias("at"), "line", F.lit(1).alias("starts"))
              .withColumn("at", F.col("at") + least_words)
              .union(lines.select("doc", "island", F.col("total").alias("at"), "line", F.lit(0).alias("starts"))))
    reach = (Window.partitionBy("doc", "island").orderBy("at", F.desc("starts"), "line")
             .rowsBetween(1, Window.unboundedFollowing))
    runs_from = (totals.withColumn("last", F.min(F.when(F.col("starts") == 0, F.col("line"))).over(reach))
                 .where("starts = 1 and last is not null").select("doc", F.col("line").alias("first"), "last"))
    back = (lines.select("doc", "island", (F.col("total") - least_words).alias("at"), "line", F.lit(1).alias("ends"))
            .union(lines.select("doc", "island", before.alias("at"), "line", F.lit(0).alias("ends"))))
    behind = (Window.partitionBy("doc", "island").orderBy("at", "ends", "line")
              .rowsBetween(Window.unboundedPreceding, -1))
    runs_to = (back.withColumn("first", F.max(F.when(F.col("ends") == 0, F.col("line"))).over(behind))
               .where("ends = 1 and first is not null").select("doc", "first", F.col("line").alias("last")))
    runs = stored(runs_from.union(runs_to).where("first <= last").distinct()
                  .withColumn("lines", F.col("last") - F.col("first") + 1), "short-runs")
    longest = runs.agg(F.max("lines")).first()[0] or 0

    ranks, found, size = lines.select("doc", "line", "rank"), None, 1
    while size <= longest:
        # Runs of size..2 size - 1 lines are equal when the ranks of their first and last ``size`` lines are.
        own = runs.where(F.col("lines").between(size, 2 * size - 1))
        starts = ranks.select("doc", F.col("line").alias("first"), F.col("rank").alias("head"))
        stops = ranks.select("doc", F.col("line").alias("tail_line"), F.col("rank").alias("tail"))
        named = (own.withColumn("tail_line", F.col("last") - size + 1).join(starts, ["doc", "first"])
                 .join(stops, ["doc", "tail_line"])
                 .select("doc", F.col("first").alias("line"), "last", "lines", "head", "tail"))
        copies = (_ranked(named, ["lines", "head", "tail"])
                  .where(F.struct("doc", "line") > F.col("rank")).select("doc", F.col("line").alias("first"), "last"))
        copies = stored(copies, "later-copies")
        found = copies if found is None else found.union(copies)
        size *= 2
        if size <= longest:
            after = ranks.select("doc", (F.col("line") - size // 2).alias("line"), F.col("rank").alias("next_rank"))
            pairs = ranks.join(after, ["doc", "line"]).withColumnRenamed("rank", "own_rank")
            ranks = stored(_ranked(pairs, ["own_rank", "next_rank"]), "line-ranks")
    return found if found is not None else runs.select("doc", "first", "last").where("false")


def drop_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated runs cut out of ``text``, plus n_lines and n_deleted.

    The first copy in order of doc_id, text hash and line stays, so no line
    vanishes from the corpus.  Texts that share a doc_id are documents of their
    own; rows that repeat both count as one and end up equal.  Texts that are
    null, or whose doc_id is null, stay as they are.  A copy that fills a whole
    text leaves it empty.  Columns named n_lines and n_deleted are replaced.
    """
    runs = repeated_runs(docs, least_words)
    gone = (runs.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
            .select("doc", F.array_distinct(F.flatten(
                F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))).alias("gone")))
    rows = docs.select(document_key(), F.struct(*docs.columns).alias("row"))
    changed, lines = F.col("gone").isNotNull(), F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    cut = F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    text = F.when(changed, cut).otherwise(F.col("row.text")).alias("text")
    # The deletions grow with the corpus, so they are never broadcast.  Texts are split after they have moved.
    return (rows.join(stored(gone, "deleted-lines").hint("merge"), "doc", "left")
            .withColumn("lines", F.when(changed, lines))
            .select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_deleted")],
                    F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("n_deleted")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without later copies of repeated line runs."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_deleted", "text")
