"""Stage tables built from a data folder, shared by the query plans.

Each function returns a lazy DataFrame.  The narrow stages (lines, clocks,
master, labels) carry only keys and times; wide payloads such as the player
lists are reduced to per-row features before any shuffle, so exchanges move
tens of bytes per frame line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import align, features, frames
from touchline.sources import tables

FEATURE_SOURCE_COLUMNS = ["match_id", "line_no", "period", "frame", "Videotimestamp", "match_clock", "ball", "data"]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow frame lines: keys, period, frame, video time and whole-second clock."""
    return tables.tracking_frames(spark, data_dir).select(
        "match_id", "line_no", "period", "frame", F.col("Videotimestamp").alias("video_time"),
        "match_clock")


def clocked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.tracking_clock(lines(spark, data_dir), tables.tracking_headers(spark, data_dir))


def large_periods(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame | None:
    """Periods too large for one task, or None (the usual case); decided from a count per period.

    The lines are counted at each call, so the plan follows data that grows.
    """
    from touchline.operators import split_periods

    return split_periods.find_large_periods(tables.tracking_frames(spark, data_dir), min_rows)


def tasks(spark: SparkSession, data_dir: str) -> int | None:
    """Number of partitions for the frame lines when they are sorted by period; None leaves it to Spark."""
    from touchline.operators import split_periods

    return split_periods.tasks_for(tables.tracking_frames(spark, data_dir))


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame lines and kept events of paired matches, aligned in one partitioned pass."""
    return align.aligned_rows(lines(spark, data_dir), tables.tracking_headers(spark, data_dir),
                              tables.match_events(spark, data_dir), tasks=tasks(spark, data_dir))


def master(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame:
    """Narrow master table of paired matches (one row per frame line)."""
    from touchline.operators import split_periods

    large = large_periods(spark, data_dir, min_rows)
    return split_periods.master_table(lines(spark, data_dir), tables.tracking_headers(spark, data_dir),
                                      tables.match_events(spark, data_dir), large, tasks=tasks(spark, data_dir))


def labels(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame:
    """Narrow pre-training table: paired frame lines with their event label."""
    from touchline.operators import split_periods

    large = large_periods(spark, data_dir, min_rows)
    return split_periods.labelled_lines(
        lines(spark, data_dir), tables.tracking_headers(spark, data_dir), tables.match_events(spark, data_dir), large,
        tasks=tasks(spark, data_dir)).select(
        "match_id", "line_no", "period", "frame", "video_time", "event_label")


def frame_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working frame table of every tracking line."""
    return frames.frame_table(tables.tracking_frames(spark, data_dir).select(*FEATURE_SOURCE_COLUMNS))


def proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line ball position, player counts and closest players, without the player list.

    Computed inside each row, so the wide player data is read and reduced
    before anything is shuffled.
    """
    from touchline.functions.columns import number_element

    raw = tables.tracking_frames(spark, data_dir).select(
        "match_id", "line_no", "period", "frame", F.col("Videotimestamp").alias("video_time"), "match_clock",
        number_element("ball", 0).alias("ball_x"), number_element("ball", 1).alias("ball_y"),
        number_element("ball", 2).alias("ball_z"), "data")
    return features.proximity(raw).drop("data")


def featured_lines(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame:
    """Every frame line with all 26 model features (one exchange on match and period)."""
    from touchline.operators import split_periods

    large = large_periods(spark, data_dir, min_rows)
    return features.row_flags(split_periods.motion_features(proximity(spark, data_dir), large, tasks(spark, data_dir)))


def training_rows(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame:
    """Labelled, featured lines of paired matches with split, targets and position, not yet sampled.

    The per-line proximity features ride along through the alignment, so the
    lines are shuffled once by match and period; labelling and every motion
    window reuse that partitioning.  Periods too large for one task go
    through the segmented path instead.
    """
    from touchline.operators import split_periods

    large = large_periods(spark, data_dir, min_rows)
    moving = split_periods.labelled_lines(
        proximity(spark, data_dir), tables.tracking_headers(spark, data_dir), tables.match_events(spark, data_dir),
        large, moving=True, tasks=tasks(spark, data_dir))
    with_split = features.assign_splits(features.row_flags(moving), tables.match_splits(spark, data_dir))
    return features.encode_targets(with_split)


def training_table(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame:
    """Every fifth labelled line per period (positions 0, 5, 10, ...) with split, targets and features."""
    rows = training_rows(spark, data_dir, min_rows)
    return rows.where(F.col("position") % F.lit(features.STRIDE) == 0)


def sampled_labels(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame:
    """Every fifth labelled line per period, with targets and split only."""
    from touchline.operators import split_periods

    large = large_periods(spark, data_dir, min_rows)
    labelled = features.encode_targets(labels(spark, data_dir, min_rows))
    sampled = split_periods.stride(labelled, large, features.STRIDE)
    return features.assign_splits(sampled, tables.match_splits(spark, data_dir))
