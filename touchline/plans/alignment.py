"""Queries of the alignment stage: clocks, nearest-frame join, master and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import round_half_even
from touchline.operators import align
from touchline.plans import stages
from touchline.sources import tables


def tracking_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-second match clock of every frame line."""
    return stages.clocked_lines(spark, data_dir).select(
        "match_id", "line_no", "period", "frame", "whole_second", "rank_in_second", "frame_clock")


def filter_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the seven detector types."""
    return align.filter_event_types(tables.match_events(spark, data_dir)).select(
        "match_id", "event_seq", F.col("event.id").alias("event_id"),
        F.col("event.event_type_name").alias("event_type_name"))


def event_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time in match-clock seconds."""
    return align.with_event_time(tables.match_events(spark, data_dir)).select(
        "match_id", "event_seq", "period_id", "event_time")


def nearest_frame_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept event with its nearest frame line by match clock."""
    pairs = align.nearest_frame_join(stages.aligned(spark, data_dir))
    return pairs.select("match_id", "period", "event_seq", "event_id", "event_time", "line_no", "frame",
                        "frame_clock", "distance_sec")


def one_event_per_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame lines picked by events, each keeping its nearest event."""
    return align.one_event_per_frame(stages.aligned(spark, data_dir))


def master_join(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                type_names: Sequence[str] | None = None) -> DataFrame:
    """Master table: one row per frame line of paired matches, with its event.

    ``type_names`` lists the event types to attach (the detectors' seven by
    default, all if empty); give other types an ``output_dir`` of their own.
    The table and its per-match join summary are stored partitioned by match;
    the stored rows are returned.
    """
    return master_join_stored(spark, data_dir, output_dir, type_names)


def pre_training_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every frame line of paired matches labelled with its nearest event type, stored by match."""
    from touchline.sources import store

    out = output_dir or store.data_work_path(spark, data_dir, "stages")
    store.write_partitioned(stages.labels(spark, data_dir), f"{out}/pre_training", ["match_id"])
    matches = tables.match_events(spark, data_dir).select("match_id").distinct()
    return stored_labels(spark, out).join(matches, "match_id", "left_semi").select(
        "match_id", "line_no", "period", "frame", "video_time", "event_label")


def frames_per_action_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match, how many frames belong to each kind of action."""
    from pyspark.sql import Window

    counts = stages.labels(spark, data_dir).groupBy("match_id", "event_label").agg(F.count(F.lit(1)).alias("frames"))
    total = F.sum("frames").over(Window.partitionBy("match_id"))
    return counts.select("match_id", "event_label", "frames",
                         round_half_even(F.col("frames") * F.lit(100.0) / total, 2).alias("pct"))


# DuckDB restatements over views named after the stored tables.  They rank
# explicit candidate pairs per event and per line instead of running windows.
_KEPT_TYPES_SQL = "('PASS', 'BALL TOUCH', 'AERIAL', 'TACKLE', 'BALL RECOVERY', 'FOUL', 'TAKEON')"

CLOCKED_LINES_CTES = """
hdr AS (SELECT match_id, coalesce(FPS, 10.0) AS fps FROM tracking_headers),
ln AS (
  SELECT match_id, line_no, period, frame, Videotimestamp AS video_time,
         match_clock[1] * 60 + match_clock[2] AS whole_second
  FROM tracking_frames),
clk AS (
  SELECT ln.*, CAST(row_number() OVER (PARTITION BY ln.match_id, ln.period, ln.whole_second
                                       ORDER BY ln.line_no) - 1 AS INTEGER) AS rank_in_second,
         CAST(ln.whole_second AS DOUBLE)
           + CAST(row_number() OVER (PARTITION BY ln.match_id, ln.period, ln.whole_second
                                     ORDER BY ln.line_no) - 1 AS DOUBLE) / coalesce(hdr.fps, 10.0) AS frame_clock
  FROM ln LEFT JOIN hdr USING (match_id))
"""

NEAREST_PAIRS_CTES = CLOCKED_LINES_CTES + """,
ev AS (
  SELECT row_number() OVER () AS eid, match_id, period_id AS period, event_seq,
         event.id AS event_id, event.event_type_name AS event_type_name,
         CAST(min AS DOUBLE) * 60.0 + CAST(sec AS DOUBLE) + coalesce(CAST(milisec AS DOUBLE), 0.0) / 1000.0 AS event_time
  FROM match_events
  WHERE event.event_type_name IN """ + _KEPT_TYPES_SQL + """ AND period_id IS NOT NULL),
cand AS (
  SELECT ev.*, clk.line_no, clk.frame, clk.frame_clock, abs(ev.event_time - clk.frame_clock) AS distance_sec,
         CASE WHEN clk.frame_clock <= ev.event_time THEN 0 ELSE 1 END AS is_after
  FROM ev JOIN clk ON clk.match_id = ev.match_id AND clk.period = ev.period
  WHERE ev.event_time IS NOT NULL AND clk.frame_clock IS NOT NULL),
pairs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT cand.*, row_number() OVER (
      PARTITION BY eid ORDER BY distance_sec, is_after,
        CASE WHEN is_after = 0 THEN frame END DESC, CASE WHEN is_after = 0 THEN line_no END DESC,
        frame, line_no) AS rn
    FROM cand) WHERE rn = 1),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT pairs.*, row_number() OVER (PARTITION BY match_id, line_no ORDER BY distance_sec, event_seq) AS rn
    FROM pairs) WHERE rn = 1)
"""

MASTER_CTES = NEAREST_PAIRS_CTES + """,
master AS (
  SELECT clk.match_id, clk.line_no, clk.period, clk.frame, clk.video_time, clk.frame_clock,
         w.event_id, w.event_seq, w.event_type_name, w.distance_sec AS nearest_timestamp_distance_sec
  FROM clk LEFT JOIN winners w ON w.match_id = clk.match_id AND w.line_no = clk.line_no
  WHERE clk.match_id IN (SELECT match_id FROM match_events))
"""

LABELS_CTES = MASTER_CTES + """,
anchors AS (SELECT match_id, period, frame, line_no, video_time, event_type_name FROM master
            WHERE event_type_name IS NOT NULL AND period IS NOT NULL),
acand AS (
  SELECT m.match_id, m.line_no, a.event_type_name, abs(m.video_time - a.video_time) AS d,
         CASE WHEN a.video_time < m.video_time
                OR (a.video_time = m.video_time AND (a.frame < m.frame
                    OR (a.frame = m.frame AND a.line_no <= m.line_no))) THEN 0 ELSE 1 END AS is_after,
         a.video_time AS avt, a.frame AS aframe, a.line_no AS aline
  FROM master m JOIN anchors a ON a.match_id = m.match_id AND a.period = m.period),
apick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT acand.*, row_number() OVER (
      PARTITION BY match_id, line_no ORDER BY d, is_after,
        CASE WHEN is_after = 0 THEN avt END DESC, CASE WHEN is_after = 0 THEN aframe END DESC,
        CASE WHEN is_after = 0 THEN aline END DESC, avt, aframe, aline) AS rn
    FROM acand) WHERE rn = 1),
labels AS (
  SELECT m.match_id, m.line_no, m.period, m.frame, m.video_time,
         CASE WHEN m.period IS NOT NULL AND p.d <= 1.0 THEN p.event_type_name ELSE 'no event' END AS event_label
  FROM master m LEFT JOIN apick p ON p.match_id = m.match_id AND p.line_no = m.line_no)
"""

TRACKING_CLOCK_SQL = "WITH " + CLOCKED_LINES_CTES + """
SELECT match_id, line_no, period, frame, whole_second, rank_in_second, frame_clock FROM clk"""

NEAREST_FRAME_JOIN_SQL = "WITH " + NEAREST_PAIRS_CTES + """
SELECT match_id, period, event_seq, event_id, event_time, line_no, frame, frame_clock, distance_sec FROM pairs"""

ONE_EVENT_PER_FRAME_SQL = "WITH " + NEAREST_PAIRS_CTES + """
SELECT match_id, line_no, event_seq, event_id, distance_sec FROM winners"""

MASTER_JOIN_SQL = "WITH " + MASTER_CTES + """
SELECT match_id, line_no, period, frame, frame_clock, event_id, event_seq, event_type_name,
       nearest_timestamp_distance_sec FROM master"""

PRE_TRAINING_TABLE_SQL = "WITH " + LABELS_CTES + """
SELECT match_id, line_no, period, frame, video_time, event_label FROM labels"""

FRAMES_PER_ACTION_KIND_SQL = "WITH " + LABELS_CTES + """,
counts AS (SELECT match_id, event_label, count(*) AS frames FROM labels GROUP BY ALL),
totals AS (SELECT match_id, count(*) AS total FROM labels GROUP BY ALL)
SELECT c.match_id, c.event_label, c.frames, round_even(c.frames * 100.0 / t.total, 2) AS pct
FROM counts c JOIN totals t USING (match_id)"""

EVENT_CLOCK_SQL = """
SELECT match_id, event_seq, period_id,
       CAST(min AS DOUBLE) * 60.0 + CAST(sec AS DOUBLE) + coalesce(CAST(milisec AS DOUBLE), 0.0) / 1000.0 AS event_time
FROM match_events"""

FILTER_EVENT_TYPES_SQL = """
SELECT match_id, event_seq, event.id AS event_id, event.event_type_name AS event_type_name
FROM match_events WHERE event.event_type_name IN """ + _KEPT_TYPES_SQL


# ------------------------------------------------------------ stored outputs

MASTER_SCHEMA = ("line_no bigint, period int, frame bigint, video_time double, frame_clock double, "
                 "event_id string, event_seq bigint, event_type_name string, "
                 "nearest_timestamp_distance_sec double, match_id string")
LABEL_SCHEMA = "line_no bigint, period int, frame bigint, video_time double, event_label string, match_id string"
SUMMARY_SCHEMA = ("frames bigint, raw_events bigint, selected_events bigint, matched_events bigint, "
                  "event_types string, output_rows bigint, median_distance_sec double, p95_distance_sec double, "
                  "match_id string")


def _only(df: DataFrame, match_ids) -> DataFrame:
    return df if match_ids is None else df.where(F.col("match_id").isin(list(match_ids)))


def build_outputs(spark: SparkSession, data_dir: str, output_dir: str | None = None, match_ids=None,
                  with_labels: bool = True, type_names: Sequence[str] | None = None) -> str:
    """Write the master table, its join summary and the pre-training table, partitioned by match.

    With ``match_ids`` only those matches are read (the filter reaches the
    scans) and only their partitions are replaced, by empty ones where a match
    has no rows any more; other matches' files are not touched.  Without, whole
    tables are replaced.  Rerunning after an interruption rewrites the same
    partitions.
    """
    from touchline.operators import split_periods
    from touchline.plans.profiling import summarize_join
    from touchline.sources import store

    out = output_dir or store.data_work_path(spark, data_dir, "stages")
    frames = _only(stages.lines(spark, data_dir), match_ids)
    events = _only(tables.match_events(spark, data_dir), match_ids)
    large = split_periods.find_large_periods(frames)
    replace = "all" if match_ids is None else "dynamic"

    def write(df: DataFrame, name: str) -> None:
        store.write_partitioned(df, f"{out}/{name}", ["match_id"], replace)
        store.empty_partitions(df, f"{out}/{name}", "match_id", unpaired)

    unpaired = []
    if match_ids is not None:
        paired = align.paired_lines(frames.select("match_id"), events).distinct()
        unpaired = sorted(set(match_ids) - {row.match_id for row in paired.collect()})
    master = split_periods.master_table(frames, tables.tracking_headers(spark, data_dir), events, large, type_names)
    write(master.drop("match_clock", "whole_second", "rank_in_second"), "master")
    stored = spark.read.schema(MASTER_SCHEMA).parquet(f"{out}/master")
    stored = _only(stored, match_ids)
    summary = summarize_join(stored, events)
    write(summary, "join_summary")
    store.write_report(spark.read.schema(SUMMARY_SCHEMA).parquet(f"{out}/join_summary"), f"{out}/join_summary_csv",
                       "csv")
    if with_labels:
        labels = split_periods.label_frames(stored, large).select("match_id", "line_no", "period", "frame",
                                                                  "video_time", "event_label")
        write(labels, "pre_training")
    return out


def stored_master(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(MASTER_SCHEMA).parquet(f"{out}/master")


def stored_labels(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{out}/pre_training")


def master_join_stored(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       type_names: Sequence[str] | None = None) -> DataFrame:
    """Build and store the master table and summary, and return the stored master rows."""
    out = build_outputs(spark, data_dir, output_dir, with_labels=False, type_names=type_names)
    matches = tables.match_events(spark, data_dir).select("match_id").distinct()
    return stored_master(spark, out).join(matches, "match_id", "left_semi").select(
        "match_id", "line_no", "period", "frame", "frame_clock", "event_id", "event_seq", "event_type_name",
        "nearest_timestamp_distance_sec")


def refresh_match_outputs(spark: SparkSession, data_dir: str, match_ids=None,
                          output_dir: str | None = None) -> DataFrame:
    """Rebuild the stored master and pre-training rows of chosen matches (of every match by default) and count them.

    A chosen match that lost its events or frames ends without stored rows.
    """
    from touchline.sources import store

    out = output_dir or store.data_work_path(spark, data_dir, "stages")
    build_outputs(spark, data_dir, out, match_ids)
    ids = (tables.match_events(spark, data_dir).select("match_id").distinct() if match_ids is None
           else spark.createDataFrame([(m,) for m in match_ids], "match_id string"))
    counts = [_only(rows, match_ids).groupBy("match_id").agg(F.count(F.lit(1)).alias(name))
              for rows, name in ((stored_master(spark, out), "master_rows"), (stored_labels(spark, out), "labelled_rows"))]
    return ids.join(counts[0], "match_id", "left").join(counts[1], "match_id", "left").select(
        "match_id", *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
                      for name in ("master_rows", "labelled_rows")])


def wide_master_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export layout: ``t.``-prefixed frame columns, ``e.``-prefixed event columns as text.

    Nested values are serialised as JSON text.  Event columns of a line
    without an event read 'no event'; the distance stays a number.  Events
    meet the narrow master rows first, so that the wide lines are shuffled once,
    by line: by event, all lines of a match without one would go to one task.
    """
    from pyspark.sql import types as T

    master = stages.master(spark, data_dir).select("match_id", "line_no", "event_seq",
                                                   "nearest_timestamp_distance_sec")
    frames = tables.tracking_frames(spark, data_dir)
    events = tables.match_events(spark, data_dir).dropDuplicates(["match_id", "event_seq"])

    def as_text(field: T.StructField, prefix: str, source: str):
        c = F.col(f"{source}.{field.name}")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(c, {"ignoreNullFields": "false"})
        return c.cast("string")

    t_cols = [(as_text(f, "t", "f") if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
               else F.col(f"f.{f.name}")).alias(f"t.{f.name}") for f in frames.schema.fields]
    e_cols = [F.when(F.col("m.event_seq").isNull(), F.lit("no event")).otherwise(as_text(f, "e", "e"))
              .alias(f"e.{f.name}") for f in events.schema.fields]
    with_events = master.alias("m").join(events.alias("e"), (F.col("m.match_id") == F.col("e.match_id"))
                                         & (F.col("m.event_seq") == F.col("e.event_seq")), "left").select(
        "m.match_id", "m.line_no", "m.nearest_timestamp_distance_sec", *e_cols)
    tasks = stages.tasks(spark, data_dir)
    if tasks:
        with_events, frames = (rows.repartition(tasks, "match_id", "line_no") for rows in (with_events, frames))
    joined = with_events.join(frames.alias("f"), ["match_id", "line_no"])
    return joined.select(*t_cols, *[F.col(f"`e.{f.name}`") for f in events.schema.fields], "nearest_timestamp_distance_sec")
