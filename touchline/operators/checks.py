"""Data contracts: each check returns ``(check, violations)`` rows.

Every named check always appears, with 0 when clean, so a job can raise on
any non-zero count with ``raise_on_violations``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.constants import EVENT_COORDINATES, FEATURES, KEPT_EVENT_TYPES, SPLITS


def _rows(named: Sequence[tuple[str, Column]]) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(name).alias("check"), value.cast("bigint").alias("violations"))
                              for name, value in named]))


def check_splits(splits: DataFrame) -> DataFrame:
    """Missing split names, matches listed more than once, rows with an unknown split name."""
    per_match = splits.groupBy("match_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_match.agg(F.count_if(F.col("_n") > 1).alias("repeated_match"))
    names = splits.agg(
        *[F.count_if(F.col("data_split") == s).alias(f"_has_{s}") for s in SPLITS],
        F.count_if(~F.coalesce(F.col("data_split").isin(SPLITS), F.lit(False))).alias("unknown_split"))
    missing = sum((F.col(f"_has_{s}") == 0).cast("int") for s in SPLITS)
    return names.crossJoin(repeated).select(_rows([
        ("missing_split", missing), ("repeated_match", F.col("repeated_match")),
        ("unknown_split", F.col("unknown_split"))]))


def leaked_column_names(columns: Sequence[str]) -> list[str]:
    banned = set(EVENT_COORDINATES) | {f"e.{c}" for c in EVENT_COORDINATES}
    return [c for c in columns if c in banned]


def check_model_table(table: DataFrame, target: str = "is_pass") -> DataFrame:
    """Missing required columns, leaked event coordinates, and a target that is not exactly 0 and 1."""
    required = [*FEATURES, target, "data_split"]
    missing = sum(1 for c in required if c not in table.columns)
    leaked = len(leaked_column_names(table.columns))
    if target in table.columns:
        t = F.col(target)
        stats = table.agg(F.count_if(t.isNotNull() & ~t.isin(0, 1)).alias("_bad"),
                          F.count_if(t == 0).alias("_zeros"), F.count_if(t == 1).alias("_ones"))
        bad = F.col("_bad") + ((F.col("_zeros") == 0) | (F.col("_ones") == 0)).cast("int")
    else:
        stats = table.sparkSession.range(1)
        bad = F.lit(1)
    return stats.select(_rows([("missing_columns", F.lit(missing)), ("leaked_columns", F.lit(leaked)),
                               ("bad_target", bad)]))


def check_row_counts(frames: DataFrame, master: DataFrame, paired: DataFrame) -> DataFrame:
    """Raw frame lines against master rows per paired match, plus a total row with a null match id."""
    raw = frames.join(paired, "match_id", "left_semi").groupBy("match_id").agg(
        F.count(F.lit(1)).alias("raw_frames"))
    out = master.groupBy("match_id").agg(F.count(F.lit(1)).alias("master_rows"))
    per = raw.join(out, "match_id", "full").select(
        "match_id", F.coalesce(F.col("raw_frames"), F.lit(0)).alias("raw_frames"),
        F.coalesce(F.col("master_rows"), F.lit(0)).alias("master_rows"))
    total = per.agg(F.lit(None).cast("string").alias("match_id"),
                    F.coalesce(F.sum("raw_frames"), F.lit(0)).alias("raw_frames"),
                    F.coalesce(F.sum("master_rows"), F.lit(0)).alias("master_rows"))
    both = per.unionByName(total)
    return both.select("match_id", F.col("raw_frames").cast("bigint"), F.col("master_rows").cast("bigint"),
                       (F.col("raw_frames") == F.col("master_rows")).alias("ok"))


def check_master_table(master: DataFrame, summary: DataFrame) -> DataFrame:
    """Attached types, event rows against the summary, distance placement, repeated frames."""
    has_event = F.col("event_type_name").isNotNull() | F.col("event_id").isNotNull() | F.col("event_seq").isNotNull()
    dist = F.col("nearest_timestamp_distance_sec")
    rows = master.agg(
        F.count_if(has_event & ~F.coalesce(F.col("event_type_name").isin(KEPT_EVENT_TYPES), F.lit(False)))
        .alias("bad_type"),
        F.count_if((has_event & dist.isNull()) | (~has_event & dist.isNotNull())).alias("distance_misplaced"))
    per_match = master.groupBy("match_id").agg(F.count_if(has_event).alias("_events"))
    mismatch = per_match.join(summary.select("match_id", "matched_events"), "match_id", "full").agg(
        F.count_if(~F.coalesce(F.col("_events"), F.lit(0)).eqNullSafe(F.coalesce(F.col("matched_events"), F.lit(0))))
        .alias("summary_mismatch"))
    repeated = master.groupBy("match_id", "period", "frame").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count_if(F.col("_n") > 1).alias("repeated_frame"))
    return rows.crossJoin(mismatch).crossJoin(repeated).select(_rows([
        ("bad_type", F.col("bad_type")), ("summary_mismatch", F.col("summary_mismatch")),
        ("distance_misplaced", F.col("distance_misplaced")), ("repeated_frame", F.col("repeated_frame"))]))


def raise_on_violations(report: DataFrame) -> DataFrame:
    """Raise when any check has violations; otherwise return the report."""
    failing = [(r["check"], r["violations"]) for r in report.where(F.col("violations") > 0).collect()]
    if failing:
        raise ValueError(f"data contract violated: {failing}")
    return report
