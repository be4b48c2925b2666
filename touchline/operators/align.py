"""Aligning events with frame lines and labelling frames.

Everything here works on narrow key tables (ids, period, frame, times); wide
payloads such as player lists are attached afterwards, so the shuffles move
tens of bytes per frame instead of kilobytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import DEFAULT_FPS, KEPT_EVENT_TYPES, LABEL_TOLERANCE_SEC, NO_EVENT
from touchline.functions.columns import event_time, whole_second


def filter_event_types(events: DataFrame, type_names: Sequence[str] | None = KEPT_EVENT_TYPES) -> DataFrame:
    """Keep events whose type name equals a listed name exactly.

    ``None`` selects the default seven types; an empty list keeps every row.
    Null type names never match a list.
    """
    if type_names is None:
        type_names = KEPT_EVENT_TYPES
    if len(type_names) == 0:
        return events
    return events.where(F.col("event.event_type_name").isin(list(type_names)))


def with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", event_time("min", "sec", "milisec"))


LINE, EVENT, PASSENGER = 0, 1, 2
PERIOD_KEYS = ["match_id", "period"]


def aligned_rows(lines: DataFrame, headers: DataFrame, events: DataFrame,
                 type_names: Sequence[str] | None = KEPT_EVENT_TYPES, passengers: DataFrame | None = None,
                 paired_only: bool = True, paired_with: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Frame lines and kept events of paired matches in one table, aligned.

    Both sides are unioned and hash-partitioned once by ``(match_id, period)``;
    every later step is a window whose keys extend that pair, so none of them
    shuffles again.  Line rows (``_side`` 0) get the rebuilt clock and, when
    picked, their winning event; event rows (``_side`` 1) get their nearest
    line and distance.  ``lines`` need ``match_id, line_no, period, frame,
    match_clock``; any other line columns ride along unchanged.

    ``passengers`` (``_side`` 2) are rows keyed by match and period, such as
    detector scores, that travel in the same partitions without taking part;
    with ``paired_only=False`` lines of matches without events stay too and
    ``_paired`` tells them apart.  ``paired_with`` (match ids) decides pairing
    when ``events`` is only part of the event table.  ``tasks`` is the number
    of partitions; without it Spark chooses one from the size of the shuffled data.
    """
    from touchline.operators.frames import frame_rates

    kept = with_event_time(filter_event_types(events, type_names)).where(F.col("period_id").isNotNull())
    with_events = (paired_with if paired_with is not None else events).select("match_id").distinct().withColumn(
        "_paired", F.lit(True))
    flagged = lines.join(with_events, "match_id", "left").withColumn(
        "_paired", F.coalesce(F.col("_paired"), F.lit(False)))
    paired = flagged.where("_paired") if paired_only else flagged
    line_rows = (paired.join(frame_rates(headers), "match_id", "left")
                 .withColumn("whole_second", whole_second("match_clock"))
                 .withColumn("_fps", F.coalesce(F.col("fps"), F.lit(DEFAULT_FPS))).drop("fps")
                 .withColumn("_side", F.lit(LINE)))
    event_rows = kept.select(
        "match_id", F.col("period_id").alias("period"), "event_seq", F.col("event.id").alias("event_id"),
        F.col("event.event_type_name").alias("event_type_name"), "event_time", F.lit(EVENT).alias("_side"))
    both = line_rows.unionByName(event_rows, allowMissingColumns=True)
    if passengers is not None:
        both = both.unionByName(passengers.withColumn("_side", F.lit(PASSENGER)), allowMissingColumns=True)
    both = both.repartition(tasks, *PERIOD_KEYS) if tasks else both.repartition(*PERIOD_KEYS)
    is_line, is_event = F.col("_side") == LINE, F.col("_side") == EVENT

    # Clock: 0-based rank by line_no among lines of one period and whole second.
    second = Window.partitionBy(*PERIOD_KEYS, "_side", "whole_second").orderBy("line_no")
    rank = F.when(is_line, F.row_number().over(second) - 1).cast("int")
    both = both.withColumn("rank_in_second", rank).withColumn(
        "frame_clock", F.when(is_line, F.col("whole_second").cast("double")
                              + F.col("rank_in_second").cast("double") / F.col("_fps")))
    both = both.withColumn("_t", F.when(is_line, F.col("frame_clock")).otherwise(F.col("event_time")))

    both = nearest_line(both, PERIOD_KEYS)

    # Per picked line the nearest event wins, then the earliest in the file; it is copied to the line row.
    both = both.withColumn("_target", F.when(is_line, F.col("line_no")).otherwise(F.col("_line.line_no")))
    contest = Window.partitionBy(*PERIOD_KEYS, "_target", "_side").orderBy("distance_sec", "event_seq")
    both = both.withColumn("_rank", F.when(is_event & F.col("_line").isNotNull(), F.row_number().over(contest)))
    winner = F.when(F.col("_rank") == 1, F.struct(
        F.col("event_id").alias("event_id"), F.col("event_seq").alias("event_seq"),
        F.col("event_type_name").alias("event_type_name"), F.col("distance_sec").alias("distance_sec")))
    return both.withColumn("_won", F.max(winner).over(Window.partitionBy(*PERIOD_KEYS, "_target")))


def nearest_line(both: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give each event row (``_side`` 1, time ``_t``) its nearest line row of the same ``keys``.

    Two running windows find the last line at or before the event in
    ``(_t, _side, frame, line_no)`` order and the first line after it; equal
    distance goes to the earlier line.  Adds ``_line`` (time, frame, line_no)
    and ``distance_sec``.
    """
    keys = list(keys)
    is_line, is_event = F.col("_side") == LINE, F.col("_side") == EVENT
    point = F.when(is_line & F.col("_t").isNotNull(),
                   F.struct(F.col("_t").alias("time"), F.col("frame").alias("frame"),
                            F.col("line_no").alias("line_no")))
    asc = [F.col("_t").asc(), F.col("_side").asc(), F.col("frame").asc(), F.col("line_no").asc()]
    desc = [F.col("_t").desc(), F.col("_side").desc(), F.col("frame").desc(), F.col("line_no").desc()]
    running = (Window.unboundedPreceding, Window.currentRow)
    back = F.last(point, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(*asc).rowsBetween(*running))
    fwd = F.last(point, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(*desc).rowsBetween(*running))
    both = both.withColumn("_back", back).withColumn("_fwd", fwd)
    d_back = F.abs(F.col("_t") - F.col("_back.time"))
    d_fwd = F.abs(F.col("_fwd.time") - F.col("_t"))
    nearest = (F.when(F.col("_fwd").isNull(), F.col("_back")).when(F.col("_back").isNull(), F.col("_fwd"))
               .when(d_back <= d_fwd, F.col("_back")).otherwise(F.col("_fwd")))
    both = both.withColumn("_line", F.when(is_event & F.col("_t").isNotNull(), nearest)).drop("_back", "_fwd")
    return both.withColumn("distance_sec", F.abs(F.col("_t") - F.col("_line.time")))


def nearest_frame_join(aligned: DataFrame) -> DataFrame:
    """Every kept event that found a line in its period, with that line and the distance."""
    return aligned.where((F.col("_side") == EVENT) & F.col("_line").isNotNull()).select(
        "match_id", "period", "event_seq", "event_id", "event_type_name", "event_time",
        F.col("_line.line_no").alias("line_no"), F.col("_line.frame").alias("frame"),
        F.col("_line.time").alias("frame_clock"), "distance_sec")


def one_event_per_frame(aligned: DataFrame) -> DataFrame:
    """Per picked line the winning event; losers are dropped, not moved to another line."""
    return aligned.where((F.col("_side") == EVENT) & (F.col("_rank") == 1)).select(
        "match_id", F.col("_line.line_no").alias("line_no"), "event_seq", "event_id", "distance_sec")


def paired_lines(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Frame lines of matches that also have event rows."""
    with_events = events.select("match_id").distinct()
    return lines.join(with_events, "match_id", "left_semi")


EVENT_COLUMNS = ["event_id", "event_seq", "event_type_name", "nearest_timestamp_distance_sec"]


def master_rows(aligned: DataFrame) -> DataFrame:
    """Line rows of the aligned table with their attached event (or nulls)."""
    internal = {"_side", "_fps", "_t", "_line", "_target", "_rank", "_won", "distance_sec", "event_time",
                "event_id", "event_seq", "event_type_name", "_paired"}
    keep = [c for c in aligned.columns if c not in internal]
    return aligned.where(F.col("_side") == LINE).select(
        *keep, F.col("_won.event_id").alias("event_id"), F.col("_won.event_seq").alias("event_seq"),
        F.col("_won.event_type_name").alias("event_type_name"),
        F.col("_won.distance_sec").alias("nearest_timestamp_distance_sec"))


def labelled_passengers(aligned: DataFrame, tolerance_sec: float = LABEL_TOLERANCE_SEC) -> DataFrame:
    """Passenger rows with the video time and label of the first line of their (match, period, frame).

    The first line is the one with the lowest ``line_no``; its label is null
    when its match has no events.  Everything stays in the partitions of the
    aligned table.
    """
    rows = aligned.where(F.col("_side") != EVENT).select(
        "*", F.col("_won.event_id").alias("_eid"), F.col("_won.event_seq").alias("_eseq"),
        F.col("_won.event_type_name").alias("_etype"), F.col("_won.distance_sec").alias("_edist"))
    rows = (rows.drop("event_id", "event_seq", "event_type_name")
            .withColumnRenamed("_eid", "event_id").withColumnRenamed("_eseq", "event_seq")
            .withColumnRenamed("_etype", "event_type_name")
            .withColumnRenamed("_edist", "nearest_timestamp_distance_sec"))
    labelled = label_frames(rows, tolerance_sec)
    first = Window.partitionBy(*PERIOD_KEYS, "frame").orderBy("_side", "line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    info = F.first(F.when(F.col("_side") == LINE, F.struct(
        F.col("line_no").alias("line_no"), F.col("video_time").alias("time"),
        F.when(F.col("_paired"), F.col("event_label")).alias("label"))), ignorenulls=True).over(first)
    return labelled.withColumn("_first", info).where(F.col("_side") == PASSENGER)


def master_table(lines: DataFrame, headers: DataFrame, events: DataFrame,
                 type_names: Sequence[str] | None = KEPT_EVENT_TYPES, paired_with: DataFrame | None = None,
                 tasks: int | None = None) -> DataFrame:
    """Every frame line of paired matches with at most one kept event and its distance."""
    return master_rows(aligned_rows(lines, headers, events, type_names, paired_with=paired_with, tasks=tasks))


def label_frames(master: DataFrame, tolerance_sec: float = LABEL_TOLERANCE_SEC,
                 time_col: str = "video_time", keys: Sequence[str] = ("match_id", "period")) -> DataFrame:
    """Label each line with the type of the nearest event-bearing line in time.

    Anchors are the master's own rows with an event, at their line's video
    time, so two running windows over the master rows find them: the last
    anchor at or before each line in ``(time, frame, line_no)`` order and the
    first after it.  Equal distance goes to the earlier anchor.  Within
    ``tolerance_sec`` (inclusive, a double difference) the label is the
    anchor's type, otherwise 'no event'; lines with a null period are 'no
    event'.  Event columns are dropped.
    """
    t = F.col(time_col)
    anchor = F.when(F.col("event_type_name").isNotNull() & F.col("period").isNotNull(),
                    F.struct(t.alias("time"), F.col("event_type_name").alias("type")))
    running = (Window.unboundedPreceding, Window.currentRow)
    asc = Window.partitionBy(*keys).orderBy(t.asc(), F.col("frame").asc(),
                                            F.col("line_no").asc()).rowsBetween(*running)
    desc = Window.partitionBy(*keys).orderBy(t.desc(), F.col("frame").desc(),
                                             F.col("line_no").desc()).rowsBetween(*running)
    rows = master.withColumn("_back", F.last(anchor, ignorenulls=True).over(asc)).withColumn(
        "_fwd", F.last(anchor, ignorenulls=True).over(desc))
    d_back = F.abs(t - F.col("_back.time"))
    d_fwd = F.abs(F.col("_fwd.time") - t)
    pick = (F.when(F.col("_fwd").isNull(), F.struct(F.col("_back.type").alias("type"), d_back.alias("d")))
            .when(F.col("_back").isNull(), F.struct(F.col("_fwd.type").alias("type"), d_fwd.alias("d")))
            .when(d_back <= d_fwd, F.struct(F.col("_back.type").alias("type"), d_back.alias("d")))
            .otherwise(F.struct(F.col("_fwd.type").alias("type"), d_fwd.alias("d"))))
    label = (F.when(F.col("period").isNotNull() & (pick["d"] <= F.lit(float(tolerance_sec))), pick["type"])
             .otherwise(F.lit(NO_EVENT)))
    return rows.withColumn("event_label", label).drop("_back", "_fwd", *EVENT_COLUMNS)
