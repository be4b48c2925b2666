"""Periods too large for one task, processed in segments.

Every sequence step is a window over one (match, period).  When a period
holds a large share of all rows, that window would run in one task.  Here
such periods are cut into segments along the step's own ordering (clock
time, video time or frame), so every segment is a separate task, and each
segment receives the few rows from outside it that its windows need:

- nearest-time steps get the last qualifying row before the segment and the
  first after it (carried over empty neighbours by a window over the small
  per-segment summary);
- row-offset windows get the last 8 rows before and the first 7 rows after;
- positions get the row count of all earlier segments.

The extra rows are dropped after the windows, so results equal the
single-window plan row for row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import DEFAULT_FPS, KEPT_EVENT_TYPES, LABEL_TOLERANCE_SEC
from touchline.functions.columns import whole_second
from touchline.operators import align, features

K = ["match_id", "period"]
SEGMENT_SEC = 600.0
SEGMENT_FRAMES = 6000
# An hour of play has 36,000 lines at 10 Hz; a task sorts its rows about eight times, at some 500 bytes each.
LARGE_PERIOD_ROWS = 200_000
ROWS_PER_TASK = 100_000
# Rows of context the motion windows read: the 15-row mean of a step needs
# 7 rows each side and the step itself one more row before.
HALO_BEFORE, HALO_AFTER = 8, 7


def large_periods(lines: DataFrame, min_rows: int = LARGE_PERIOD_ROWS) -> DataFrame:
    """(match_id, period) keys with more than ``min_rows`` lines (null periods stay whole)."""
    counts = lines.where(F.col("period").isNotNull()).groupBy(*K).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > F.lit(min_rows)).select(*K)


def _neighbours(rows: DataFrame, seg: str, qualifies: Column, fields: list[Column],
                keys: Sequence[str] = K) -> DataFrame:
    """Per segment, the last qualifying row of earlier segments and the first of later ones.

    ``fields`` start with the ordering columns, so struct order is row order.
    Returns ``K, seg`` and the neighbours as rows (one or two per segment).
    """
    keys = list(keys)
    point = F.when(qualifies, F.struct(*fields))
    summary = rows.groupBy(*keys, seg).agg(F.max(point).alias("_last"), F.min(point).alias("_first"))
    before = Window.partitionBy(*keys).orderBy(F.col(seg).asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(seg).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, seg, F.last("_last", ignorenulls=True).over(before).alias("_prev"),
                           F.last("_first", ignorenulls=True).over(after).alias("_next"))
    both = F.filter(F.array("_prev", "_next"), lambda p: p.isNotNull())
    return carry.select(*keys, seg, F.inline(both))


def split_master(lines: DataFrame, headers: DataFrame, events: DataFrame,
                 type_names: Sequence[str] | None = KEPT_EVENT_TYPES, segment_sec: float | None = None) -> DataFrame:
    """Master rows (as ``align.master_rows``) of paired lines of large periods."""
    from touchline.operators.frames import frame_rates

    segment_sec = segment_sec or SEGMENT_SEC
    kept = align.with_event_time(align.filter_event_types(events, type_names)).where(F.col("period_id").isNotNull())
    second = Window.partitionBy(*K, "whole_second").orderBy("line_no")
    line_rows = (lines.join(frame_rates(headers), "match_id", "left")
                 .withColumn("whole_second", whole_second("match_clock"))
                 .withColumn("_fps", F.coalesce(F.col("fps"), F.lit(DEFAULT_FPS))).drop("fps")
                 .withColumn("rank_in_second", (F.row_number().over(second) - 1).cast("int")))
    line_rows = line_rows.withColumn(
        "frame_clock", F.col("whole_second").cast("double") + F.col("rank_in_second").cast("double") / F.col("_fps"))

    # Nearest line of each event, segment by segment of clock time.
    points = line_rows.where(F.col("frame_clock").isNotNull()).select(
        *K, "frame", "line_no", F.col("frame_clock").alias("_t"), F.lit(align.LINE).alias("_side"))
    event_rows = kept.select("match_id", F.col("period_id").alias("period"), "event_seq",
                             F.col("event.id").alias("event_id"),
                             F.col("event.event_type_name").alias("event_type_name"),
                             F.col("event_time").alias("_t"), F.lit(align.EVENT).alias("_side")).where(
        F.col("_t").isNotNull())
    timed = points.unionByName(event_rows, allowMissingColumns=True).withColumn(
        "_seg", F.floor(F.col("_t") / F.lit(float(segment_sec))).cast("long"))
    halo = _neighbours(timed, "_seg", F.col("_side") == align.LINE,
                       [F.col("_t"), F.col("frame"), F.col("line_no")]).select(
        *K, "_seg", "_t", "frame", "line_no", F.lit(align.LINE).alias("_side"))
    segments = timed.unionByName(halo, allowMissingColumns=True).repartition(*K, "_seg")
    matched = align.nearest_line(segments, [*K, "_seg"]).where(
        (F.col("_side") == align.EVENT) & F.col("_line").isNotNull())

    # Per picked line the nearest event wins, then the earliest in the file.
    contest = Window.partitionBy(*K, "_target").orderBy("distance_sec", "event_seq")
    winners = (matched.withColumn("_target", F.col("_line.line_no"))
               .withColumn("_rank", F.row_number().over(contest)).where(F.col("_rank") == 1)
               .select(*K, F.col("_target").alias("line_no"), "event_id", "event_seq", "event_type_name",
                       F.col("distance_sec").alias("nearest_timestamp_distance_sec")))
    return line_rows.drop("_fps").join(winners, [*K, "line_no"], "left")


def split_labels(master: DataFrame, tolerance_sec: float = LABEL_TOLERANCE_SEC,
                 segment_sec: float | None = None) -> DataFrame:
    """``align.label_frames`` over large periods, segment by segment of video time."""
    segment_sec = segment_sec or SEGMENT_SEC
    rows = master.withColumn("_seg", F.floor(F.col("video_time") / F.lit(float(segment_sec))).cast("long"))
    anchor = F.col("event_type_name").isNotNull() & F.col("period").isNotNull()
    halo = _neighbours(rows, "_seg", anchor, [F.col("video_time"), F.col("frame"), F.col("line_no"),
                                              F.col("event_type_name")]).withColumn("_halo", F.lit(True))
    segments = (rows.withColumn("_halo", F.lit(False)).unionByName(halo, allowMissingColumns=True)
                .repartition(*K, "_seg"))
    labelled = align.label_frames(segments, tolerance_sec, keys=[*K, "_seg"])
    return labelled.where(~F.col("_halo")).drop("_seg", "_halo")


MOTION_INPUTS = ["frame", "line_no", "ball_x", "ball_y", "ball_z", "closest_player_id", "closest_player_team_id",
                 "closest_player_distance_to_ball"]


def split_motion(rows: DataFrame, segment_frames: int | None = None) -> DataFrame:
    """Motion and sequence features plus ``position`` over large periods, segment by segment of frames."""
    segment_frames = segment_frames or SEGMENT_FRAMES
    seg = F.floor(F.col("frame") / F.lit(segment_frames)).cast("long")
    inside = Window.partitionBy(*K, "_seg").orderBy("frame", "line_no")
    rows = (rows.withColumn("_seg", seg).repartition(*K, "_seg")
            .withColumn("_pos", F.row_number().over(inside))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*K, "_seg"))))
    ctx = F.struct(*[F.col(c) for c in MOTION_INPUTS])
    summary = rows.groupBy(*K, "_seg").agg(
        F.max("_n").alias("_n"),
        F.sort_array(F.collect_list(F.when(F.col("_pos") > F.col("_n") - HALO_BEFORE, ctx))).alias("_tail"),
        F.sort_array(F.collect_list(F.when(F.col("_pos") <= HALO_AFTER, ctx))).alias("_head"))
    by_seg = Window.partitionBy(*K).orderBy("_seg")
    pre = F.flatten(F.collect_list("_tail").over(by_seg.rowsBetween(-HALO_BEFORE, -1)))
    post = F.flatten(F.collect_list("_head").over(by_seg.rowsBetween(1, HALO_AFTER)))
    carry = summary.select(
        *K, "_seg", F.coalesce(F.sum("_n").over(by_seg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_prefix"),
        F.slice(pre, F.greatest(F.size(pre) - HALO_BEFORE + 1, F.lit(1)), HALO_BEFORE).alias("_pre"),
        F.slice(post, 1, HALO_AFTER).alias("_post"))
    halo = carry.select(*K, "_seg", F.inline(F.concat("_pre", "_post"))).withColumn("_halo", F.lit(True))
    segments = (rows.withColumn("_halo", F.lit(False)).unionByName(halo, allowMissingColumns=True)
                .repartition(*K, "_seg"))
    keys = [*K, "_seg"]
    moved = features.sequence_features(features.ball_motion(segments, keys), keys).where(~F.col("_halo"))
    with_prefix = moved.join(carry.select(*K, "_seg", "_prefix"), [*K, "_seg"])
    return with_prefix.withColumn("position", (F.col("_prefix") + F.col("_pos") - 1).cast("bigint")).drop(
        "_seg", "_pos", "_n", "_halo", "_prefix")


def find_large_periods(lines: DataFrame, min_rows: int | None = None) -> DataFrame | None:
    """The large periods of ``lines``, or None when every period fits one task (one job).

    Each has more than ``min_rows`` lines, so their keys are few and are kept as a local table.
    """
    large = large_periods(lines.select(*K), LARGE_PERIOD_ROWS if min_rows is None else min_rows)
    keys = large.collect()
    return lines.sparkSession.createDataFrame(keys, large.schema) if keys else None


def tasks_for(*tables: DataFrame) -> int | None:
    """Tasks that sort the rows of ``tables`` by period, so that the memory of each stays the same as tables grow.

    None leaves the number to Spark, which spreads tables that small over all cores.
    """
    rows = sum(table.count() for table in tables)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return -(-rows // ROWS_PER_TASK) if rows > ROWS_PER_TASK * cores else None


def split_rows(df: DataFrame, large: DataFrame, period_col: str = "period") -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary periods and rows of large ones."""
    flags = large.select(F.col("match_id"), F.col("period").alias(period_col), F.lit(True).alias("_large"))
    marked = df.join(F.broadcast(flags), ["match_id", period_col], "left")
    return (marked.where(F.col("_large").isNull()).drop("_large"), marked.where(F.col("_large")).drop("_large"))


def master_table(lines: DataFrame, headers: DataFrame, events: DataFrame, large: DataFrame | None,
                 type_names: Sequence[str] | None = KEPT_EVENT_TYPES, tasks: int | None = None,
                 paired_with: DataFrame | None = None) -> DataFrame:
    """``align.master_table``, with large periods processed in segments."""
    paired_with = events if paired_with is None else paired_with
    if large is None:
        return align.master_table(lines, headers, events, type_names, paired_with=paired_with, tasks=tasks)
    paired = align.paired_lines(lines, paired_with)
    small_lines, big_lines = split_rows(paired, large)
    small_events, big_events = split_rows(events, large, "period_id")
    small = align.master_table(small_lines, headers, small_events, type_names, paired_with=paired_with, tasks=tasks)
    big = split_master(big_lines, headers, big_events, type_names)
    return small.unionByName(big.select(*small.columns))


def labelled_lines(lines: DataFrame, headers: DataFrame, events: DataFrame, large: DataFrame | None,
                   moving: bool = False, tasks: int | None = None) -> DataFrame:
    """Master rows of paired lines with their label, and with the motion features if ``moving``.

    Large periods are set apart once, before the first step, so each line is
    read once for the ordinary periods and never labelled in both ways.
    """
    def whole(rows: DataFrame, own_events: DataFrame) -> DataFrame:
        labelled = align.label_frames(align.master_table(rows, headers, own_events, paired_with=events, tasks=tasks))
        return motion_features(labelled, None) if moving else labelled

    if large is None:
        return whole(lines, events)
    small_lines, big_lines = split_rows(lines, large)
    small_events, big_events = split_rows(events, large, "period_id")
    small = whole(small_lines, small_events)
    big = split_labels(split_master(align.paired_lines(big_lines, events), headers, big_events))
    return small.unionByName((split_motion(big) if moving else big).select(*small.columns))


def label_frames(master: DataFrame, large: DataFrame | None,
                 tolerance_sec: float = LABEL_TOLERANCE_SEC) -> DataFrame:
    """``align.label_frames``, with large periods processed in segments."""
    if large is None:
        return align.label_frames(master, tolerance_sec)
    small, big = split_rows(master, large)
    whole = align.label_frames(small, tolerance_sec)
    return whole.unionByName(split_labels(big, tolerance_sec).select(*whole.columns))


def motion_features(rows: DataFrame, large: DataFrame | None, tasks: int | None = None) -> DataFrame:
    """Motion and sequence features plus ``position`` (0-based, null for a null period)."""
    def whole(df: DataFrame) -> DataFrame:
        df = df.repartition(tasks, *K) if tasks else df
        moved = features.sequence_features(features.ball_motion(df))
        order = Window.partitionBy(*K).orderBy("frame", "line_no")
        return moved.withColumn("position", F.when(F.col("period").isNotNull(),
                                                   (F.row_number().over(order) - 1).cast("bigint")))

    if large is None:
        return whole(rows)
    small, big = split_rows(rows, large)
    done = whole(small)
    return done.unionByName(split_motion(big).select(*done.columns))


def previous_row(df: DataFrame, large: DataFrame | None, order: Sequence[str], columns: Sequence[str],
                 segment_width: float | None = None, keys: Sequence[str] = K) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of the period in ``order``.

    ``order[0]`` must be numeric; large periods are cut into segments of
    ``segment_width`` along it (frames for frame order, seconds for time
    order), and each segment receives the row just before it.
    """
    order, columns, keys = list(order), list(columns), list(keys)

    def plain(d: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*order)
        return d.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in columns])

    if large is None:
        return plain(df)
    width = segment_width or (SEGMENT_FRAMES if order[0] == "frame" else SEGMENT_SEC)
    small, big = split_rows(df, large)
    rows = big.withColumn("_seg", F.floor(F.col(order[0]) / F.lit(float(width))).cast("long"))
    fields = [F.col(c) for c in order] + [F.col(c) for c in columns if c not in order]
    halo = _neighbours(rows, "_seg", F.lit(True), fields, keys).withColumn("_halo", F.lit(True))
    segments = (rows.withColumn("_halo", F.lit(False)).unionByName(halo, allowMissingColumns=True)
                .repartition(*keys, "_seg"))
    w = Window.partitionBy(*keys, "_seg").orderBy(*order)
    out = segments.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in columns]).where(
        ~F.col("_halo")).drop("_seg", "_halo")
    done = plain(small)
    return done.unionByName(out.select(*done.columns))


def positions(df: DataFrame, large: DataFrame | None, segment_frames: int | None = None) -> DataFrame:
    """Add ``position``: 0-based row number of the period in (frame, line_no) order; null period rows get null.

    Large periods count rows per frame segment and add the counts of earlier segments.
    """
    def plain(d: DataFrame) -> DataFrame:
        order = Window.partitionBy(*K).orderBy("frame", "line_no")
        return d.withColumn("position", F.when(F.col("period").isNotNull(),
                                               (F.row_number().over(order) - 1).cast("bigint")))

    if large is None:
        return plain(df)
    width = segment_frames or SEGMENT_FRAMES
    small, big = split_rows(df, large)
    rows = (big.withColumn("_seg", F.floor(F.col("frame") / F.lit(width)).cast("long")).repartition(*K, "_seg")
            .withColumn("_pos", F.row_number().over(Window.partitionBy(*K, "_seg").orderBy("frame", "line_no"))))
    counts = rows.groupBy(*K, "_seg").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*K).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    prefix = counts.select(*K, "_seg", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prefix"))
    placed = rows.join(prefix, [*K, "_seg"]).withColumn(
        "position", (F.col("_prefix") + F.col("_pos") - 1).cast("bigint")).drop("_seg", "_pos", "_prefix")
    done = plain(small)
    return done.unionByName(placed.select(*done.columns))


def stride(df: DataFrame, large: DataFrame | None, every: int = 5) -> DataFrame:
    """Rows at positions 0, every, 2*every, ... of each period (null periods dropped)."""
    return positions(df.where(F.col("period").isNotNull()), large).where(F.col("position") % F.lit(every) == 0)


def running_last(df: DataFrame, large: DataFrame | None, order: Sequence[str], value: str, out: str,
                 segment_width: float | None = None, keys: Sequence[str] = K) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the period in ``order``.

    ``order[0]`` must be numeric; large periods are cut into segments along
    it and each segment receives the last row with a value from before it.
    """
    order, keys = list(order), list(keys)
    running = (Window.unboundedPreceding, Window.currentRow)

    def plain(d: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*running)
        return d.withColumn(out, F.last(value, ignorenulls=True).over(w))

    if large is None:
        return plain(df)
    width = segment_width or (SEGMENT_FRAMES if order[0] == "frame" else SEGMENT_SEC)
    small, big = split_rows(df, large)
    rows = big.withColumn("_seg", F.floor(F.col(order[0]) / F.lit(float(width))).cast("long"))
    fields = [F.col(c) for c in order] + ([F.col(value)] if value not in order else [])
    halo = _neighbours(rows, "_seg", F.col(value).isNotNull(), fields, keys).withColumn("_halo", F.lit(True))
    segments = (rows.withColumn("_halo", F.lit(False)).unionByName(halo, allowMissingColumns=True)
                .repartition(*keys, "_seg"))
    w = Window.partitionBy(*keys, "_seg").orderBy(*order).rowsBetween(*running)
    done = plain(small)
    filled = segments.withColumn(out, F.last(value, ignorenulls=True).over(w)).where(~F.col("_halo"))
    return done.unionByName(filled.select(*done.columns))
