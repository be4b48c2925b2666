"""Queries of the frame and feature stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.constants import FEATURES, SPLITS
from touchline.functions.columns import round_half_even
from touchline.operators import features, frames
from touchline.plans import stages
from touchline.sources import tables

FRAME_TABLE_COLUMNS = ["match_id", "line_no", "period", "frame", "video_time", "ball_x", "ball_y", "ball_z",
                       "player_count", "visible_player_count", "players"]


def build_frame_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working frame table: ball coordinates, ordered players and counts, stored by match."""
    return build_frame_table_stored(spark, data_dir)


def ball_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.ball_positions(tables.tracking_frames(spark, data_dir))


def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.player_positions(tables.tracking_frames(spark, data_dir))


def camera_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.camera_points(tables.tracking_frames(spark, data_dir))


def player_slots(spark: SparkSession, data_dir: str, slots: int | None = None) -> DataFrame:
    """Wide export layout of the frame table; slot count is the largest player count unless capped."""
    table = stages.frame_table(spark, data_dir).select(*FRAME_TABLE_COLUMNS)
    if slots is None:
        slots = frames.max_player_slots(table)
    return frames.player_slots(table, slots)


def assign_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.tracking_frames(spark, data_dir).select("match_id", "line_no")
    return features.assign_splits(lines, tables.match_splits(spark, data_dir))


def closest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.proximity(spark, data_dir).select(
        "match_id", "line_no", "closest_player_id", "closest_player_team_id",
        "closest_player_distance_to_ball", "second_closest_player_distance", "second_closest_same_team")


def _motion(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.featured_lines(spark, data_dir)


def ball_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return _motion(spark, data_dir).select("match_id", "line_no", "ball_speed_raw")


def rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _motion(spark, data_dir).select("match_id", "line_no", "ball_speed_avg_xy", "ball_speed_avg_15f")


def ball_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _motion(spark, data_dir).select("match_id", "line_no", "ball_direction_x_5f", "ball_direction_y_5f",
                                           "ball_z_change_5f", "ball_distance_5f")


def first_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.featured_lines(spark, data_dir).select(
        "match_id", "line_no", "ball_acceleration_xy", "closest_player_distance_change")


def closest_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.featured_lines(spark, data_dir).select(
        "match_id", "line_no", "closest_player_changed", "closest_team_changed")


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.featured_lines(spark, data_dir).select(
        "match_id", "line_no", "ball_position_missing", "ball_z_missing", "ball_speed_missing",
        "closest_player_missing")


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.featured_lines(spark, data_dir).select("match_id", "line_no", "ball_speed_ratio", "distance_gap")


def encode_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.encode_targets(stages.labels(spark, data_dir)).select(
        "match_id", "line_no", "event_label", "is_pass", "class_id")


def stride_sample(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame:
    """Every fifth labelled line of each period by position in frame order."""
    from touchline.operators import split_periods

    large = stages.large_periods(spark, data_dir, min_rows)
    sampled = split_periods.stride(stages.labels(spark, data_dir, min_rows), large, features.STRIDE)
    return sampled.select("match_id", "line_no", "period", "frame", "position")


TRAINING_TABLE_COLUMNS = (["match_id", "line_no", "period", "frame", "video_time", "data_split", "event_label",
                           "is_pass", "class_id", "closest_player_id"] + FEATURES)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled training table: keys, split, targets and the 26 features in model order."""
    return stages.training_table(spark, data_dir).select(*TRAINING_TABLE_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split of the sampled rows: pass and other rows, rates, no-event rows, matches, periods."""
    rows = stages.sampled_labels(spark, data_dir).where(F.col("data_split").isin(SPLITS))
    return rows.groupBy("data_split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_pass") == 1).alias("pass_rows"),
        F.count_if(F.col("is_pass") != 1).alias("other_rows"),
        F.avg(F.col("is_pass").cast("double")).alias("pass_rate"),
        F.count_if(F.col("event_label") == F.lit("no event")).alias("no_event_rows"),
        F.countDistinct("match_id").alias("matches"),
        F.countDistinct("match_id", "period").alias("periods"),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """sqrt(largest train class count / class count) for classes 0-7; an absent class counts 1."""
    from touchline.operators.training import class_weight_table

    rows = stages.sampled_labels(spark, data_dir).where(F.col("data_split") == "train")
    return class_weight_table(rows)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_splits(spark, data_dir).groupBy("data_split").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("match_id").alias("matches"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and percent per label, for all lines and for each split."""
    labelled = features.assign_splits(stages.labels(spark, data_dir), tables.match_splits(spark, data_dir))
    counts = (labelled.groupBy("data_split", "event_label").agg(F.count(F.lit(1)).alias("frames")))
    per_split = counts.select(F.col("data_split").alias("scope"), "event_label", "frames")
    overall = counts.groupBy("event_label").agg(F.sum("frames").alias("frames")).select(
        F.lit("all").alias("scope"), "event_label", "frames")
    both = per_split.unionByName(overall)
    from pyspark.sql import Window

    total = F.sum("frames").over(Window.partitionBy("scope"))
    return both.select("scope", "event_label", F.col("frames").cast("bigint").alias("frames"),
                       round_half_even(F.col("frames") * F.lit(100.0) / total, 2).alias("pct"))


def label_transitions(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame:
    """Lines whose label and the previous line's label are two different real events."""
    from touchline.operators import split_periods

    large = stages.large_periods(spark, data_dir, min_rows)
    rows = split_periods.previous_row(stages.labels(spark, data_dir, min_rows), large,
                                      ["video_time", "frame", "line_no"], ["event_label"])
    rows = rows.withColumnRenamed("prev_event_label", "previous_label")
    return rows.where((F.col("event_label") != "no event") & (F.col("previous_label") != "no event")
                      & (F.col("event_label") != F.col("previous_label"))).select(
        "match_id", "period", "line_no", "frame", "video_time", "previous_label", "event_label")


def frame_gap_audit(spark: SparkSession, data_dir: str, expected_gap: float = 0.1,
                    tolerance: float = 0.001, min_rows: int | None = None) -> DataFrame:
    """Per period: frames, irregular video-time gaps, their share and distinct values."""
    from touchline.operators import split_periods

    large = stages.large_periods(spark, data_dir, min_rows)
    lines = tables.tracking_frames(spark, data_dir).where(F.col("period").isNotNull()).select(
        "match_id", "period", "frame", "line_no", "Videotimestamp")
    rows = split_periods.previous_row(lines, large, ["frame", "line_no"], ["Videotimestamp"]).select(
        "match_id", "period", round_half_even(F.col("Videotimestamp") - F.col("prev_Videotimestamp"), 4).alias("gap"))
    irregular = F.abs(F.col("gap") - F.lit(expected_gap)) > F.lit(tolerance)
    grouped = rows.groupBy("match_id", "period").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(irregular).alias("irregular_gaps"),
        F.array_sort(F.collect_set(F.when(irregular, round_half_even("gap", 3)))).alias("irregular_values"))
    return grouped.select(
        "match_id", "period", "frames", "irregular_gaps",
        round_half_even(F.try_divide(F.col("irregular_gaps") * F.lit(100.0), F.col("frames") - 1), 2)
        .alias("irregular_pct"),
        "irregular_values")


def time_slice(spark: SparkSession, data_dir: str, radius_sec: float = 1.0,
               type_name: str = "PASS") -> DataFrame:
    """Frame lines within ``radius_sec`` of the clock of each event of one type.

    A range join on match and period: Spark plans it as an equi-join on the
    keys with the time bounds as a filter.  Lines are bucketed by whole second
    so each instant meets only the lines of the few seconds it spans.
    """
    from touchline.operators.align import with_event_time

    events = with_event_time(tables.match_events(spark, data_dir)).where(
        (F.col("event.event_type_name") == type_name) & F.col("period_id").isNotNull())
    return range_slice(events.select("match_id", F.col("period_id").alias("period"), "event_seq",
                                     F.col("event_time").alias("instant")),
                       stages.clocked_lines(spark, data_dir), radius_sec)


def range_slice(instants: DataFrame, clocked: DataFrame, radius_sec: float) -> DataFrame:
    """Pairs of instants and lines of the same match and period with ``|clock - t| <= r``."""
    r = float(radius_sec)
    # Each instant is copied to every whole-second bucket its interval touches;
    # lines sit in one bucket, so the equi-join never forms far-apart pairs.
    span = F.sequence(F.floor(F.col("instant") - F.lit(r)).cast("long"),
                      F.floor(F.col("instant") + F.lit(r)).cast("long"))
    probes = instants.where(F.col("instant").isNotNull()).select("*", F.explode(span).alias("_bucket"))
    lines = clocked.where(F.col("period").isNotNull()).select(
        "match_id", "period", "line_no", "frame", "frame_clock",
        F.floor("frame_clock").cast("long").alias("_bucket"))
    joined = probes.join(lines, ["match_id", "period", "_bucket"])
    lo = F.col("instant") - F.lit(r)
    hi = F.col("instant") + F.lit(r)
    return joined.where((F.col("frame_clock") >= lo) & (F.col("frame_clock") <= hi)).select(
        "match_id", "period", "event_seq", "instant", "line_no", "frame", "frame_clock")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 model features as a vector with the pass label, for every sampled row."""
    from touchline.operators.training import fit_feature_encoder

    table = training_table(spark, data_dir)
    encoder = fit_feature_encoder(table.where(F.col("data_split") == "train"))
    return encoder.transform(table).select("match_id", "line_no", "data_split", "is_pass", "class_id",
                                           "features")


def build_frame_table_stored(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The frame table written partitioned by match and read back."""
    from touchline.sources import store

    path = output_dir or store.data_work_path(spark, data_dir, "stages", "frame_table")
    table = stages.frame_table(spark, data_dir).select(*FRAME_TABLE_COLUMNS)
    store.write_partitioned(table, path, ["match_id"], replace="all")
    schema = table.select(*[c for c in FRAME_TABLE_COLUMNS if c != "match_id"], "match_id").schema
    return spark.read.schema(schema).parquet(path).select(*FRAME_TABLE_COLUMNS)


def split_table_io(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the sampled training table as one partition per split, then count what was stored.

    'unassigned' rows are not written; a rewrite replaces the whole table.
    """
    from touchline.sources import store

    path = output_dir or store.data_work_path(spark, data_dir, "stages", "training_splits")
    table = training_table(spark, data_dir).where(F.col("data_split").isin(SPLITS))
    store.write_partitioned(table, path, ["data_split"], replace="all")
    stored = read_split(spark, path, None, table.schema)
    return stored.groupBy("data_split").agg(F.count(F.lit(1)).alias("rows"),
                                            F.countDistinct("match_id").alias("matches"))


def read_split(spark: SparkSession, path: str, split: str | None, schema=None) -> DataFrame:
    """Read one split (or all) of a split-partitioned table; the filter prunes partitions."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df if split is None else df.where(F.col("data_split") == split)


# DuckDB restatements over views named after the stored tables.  Players are
# unnested to one row per entry and ranked, instead of sorted inside arrays.
_NUM = "CASE WHEN isnan({v}) THEN NULL ELSE {v} END"

FRAME_CTES = f"""
ft AS (
  SELECT match_id, line_no, period, frame, Videotimestamp AS video_time,
         {_NUM.format(v="ball[1]")} AS ball_x, {_NUM.format(v="ball[2]")} AS ball_y,
         {_NUM.format(v="ball[3]")} AS ball_z
  FROM tracking_frames),
teams AS (SELECT match_id, line_no, unnest(map_entries(data)) AS e FROM tracking_frames),
pl AS (
  SELECT match_id, line_no, e.key AS team_id, generate_subscripts(e.value, 1) - 1 AS slot,
         unnest(e.value) AS p
  FROM teams),
cand AS (
  SELECT pl.match_id, pl.line_no, pl.team_id, pl.slot, pl.p.id AS id,
         sqrt(({_NUM.format(v="pl.p.x")} - ft.ball_x) * ({_NUM.format(v="pl.p.x")} - ft.ball_x)
              + ({_NUM.format(v="pl.p.y")} - ft.ball_y) * ({_NUM.format(v="pl.p.y")} - ft.ball_y)) AS d
  FROM pl JOIN ft USING (match_id, line_no)
  WHERE coalesce(pl.p.vis, false) AND {_NUM.format(v="pl.p.x")} IS NOT NULL
    AND {_NUM.format(v="pl.p.y")} IS NOT NULL AND ft.ball_x IS NOT NULL AND ft.ball_y IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, line_no ORDER BY d, team_id, slot) AS rn FROM cand),
cp AS (
  SELECT ft.match_id, ft.line_no, a.id AS closest_player_id, a.team_id AS closest_player_team_id,
         a.d AS closest_player_distance_to_ball, b.d AS second_closest_player_distance,
         CASE WHEN b.id IS NULL AND b.team_id IS NULL THEN NULL
              WHEN a.team_id = b.team_id THEN 1 ELSE 0 END AS second_closest_same_team
  FROM ft
  LEFT JOIN ranked a ON a.match_id = ft.match_id AND a.line_no = ft.line_no AND a.rn = 1
  LEFT JOIN ranked b ON b.match_id = ft.match_id AND b.line_no = ft.line_no AND b.rn = 2),
mv AS (
  SELECT ft.*, sqrt((ball_x - lag(ball_x) OVER w) * (ball_x - lag(ball_x) OVER w)
                    + (ball_y - lag(ball_y) OVER w) * (ball_y - lag(ball_y) OVER w)) AS ball_speed_raw,
         ball_x - lag(ball_x, 5) OVER w AS ball_direction_x_5f,
         ball_y - lag(ball_y, 5) OVER w AS ball_direction_y_5f,
         ball_z - lag(ball_z, 5) OVER w AS ball_z_change_5f
  FROM ft WINDOW w AS (PARTITION BY match_id, period ORDER BY frame, line_no)),
mv2 AS (
  SELECT mv.*, sqrt(ball_direction_x_5f * ball_direction_x_5f + ball_direction_y_5f * ball_direction_y_5f)
           AS ball_distance_5f,
         avg(ball_speed_raw) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS ball_speed_avg_xy,
         avg(ball_speed_raw) OVER (w ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) AS ball_speed_avg_15f
  FROM mv WINDOW w AS (PARTITION BY match_id, period ORDER BY frame, line_no)),
feat AS (
  SELECT mv2.*, cp.* EXCLUDE (match_id, line_no),
         ball_speed_avg_xy - lag(ball_speed_avg_xy) OVER w AS ball_acceleration_xy,
         closest_player_distance_to_ball - lag(closest_player_distance_to_ball) OVER w
           AS closest_player_distance_change,
         coalesce(CAST(closest_player_id <> lag(closest_player_id) OVER w AS INTEGER), 0) AS closest_player_changed,
         coalesce(CAST(closest_player_team_id <> lag(closest_player_team_id) OVER w AS INTEGER), 0)
           AS closest_team_changed
  FROM mv2 JOIN cp USING (match_id, line_no)
  WINDOW w AS (PARTITION BY match_id, period ORDER BY frame, line_no))
"""

CLOSEST_PLAYERS_SQL = "WITH " + FRAME_CTES + """
SELECT match_id, line_no, closest_player_id, closest_player_team_id, closest_player_distance_to_ball,
       second_closest_player_distance, second_closest_same_team FROM cp"""

BALL_STEP_SQL = "WITH " + FRAME_CTES + "SELECT match_id, line_no, ball_speed_raw FROM mv"

ROLLING_SPEED_SQL = "WITH " + FRAME_CTES + "SELECT match_id, line_no, ball_speed_avg_xy, ball_speed_avg_15f FROM mv2"

BALL_DISPLACEMENT_SQL = "WITH " + FRAME_CTES + """
SELECT match_id, line_no, ball_direction_x_5f, ball_direction_y_5f, ball_z_change_5f, ball_distance_5f FROM mv2"""

FIRST_DIFFERENCES_SQL = "WITH " + FRAME_CTES + """
SELECT match_id, line_no, ball_acceleration_xy, closest_player_distance_change FROM feat"""

CLOSEST_CHANGE_FLAGS_SQL = "WITH " + FRAME_CTES + """
SELECT match_id, line_no, closest_player_changed, closest_team_changed FROM feat"""

MISSING_FLAGS_SQL = "WITH " + FRAME_CTES + """
SELECT match_id, line_no, CAST(ball_x IS NULL OR ball_y IS NULL AS INTEGER) AS ball_position_missing,
       CAST(ball_z IS NULL AS INTEGER) AS ball_z_missing, CAST(ball_speed_avg_xy IS NULL AS INTEGER) AS ball_speed_missing,
       CAST(closest_player_id IS NULL AS INTEGER) AS closest_player_missing FROM feat"""

RATIO_FEATURES_SQL = "WITH " + FRAME_CTES + """
SELECT match_id, line_no, ball_speed_avg_xy / nullif(ball_speed_avg_15f, 0) AS ball_speed_ratio,
       second_closest_player_distance - closest_player_distance_to_ball AS distance_gap FROM feat"""

BALL_POSITIONS_SQL = """
SELECT match_id, line_no, period, frame, match_clock[1] AS clock_min, match_clock[2] AS clock_sec,
       CASE WHEN isnan(ball[1]) THEN NULL ELSE ball[1] END AS ball_x,
       CASE WHEN isnan(ball[2]) THEN NULL ELSE ball[2] END AS ball_y,
       CASE WHEN isnan(ball[3]) THEN NULL ELSE ball[3] END AS ball_z,
       CASE WHEN NOT isnan(ball[1]) THEN greatest(0.0, least(100.0, ball[1] / 105.0 * 100.0)) END AS x_norm,
       CASE WHEN NOT isnan(ball[2]) THEN greatest(0.0, least(100.0, ball[2] / 68.0 * 100.0)) END AS y_norm
FROM tracking_frames"""

PLAYER_POSITIONS_SQL = """
WITH teams AS (SELECT match_id, line_no, period, frame, unnest(map_entries(data)) AS e FROM tracking_frames),
pl AS (SELECT match_id, line_no, period, frame, e.key AS team_id, generate_subscripts(e.value, 1) - 1 AS slot,
              unnest(e.value) AS p FROM teams),
v AS (SELECT *, CASE WHEN isnan(p.x) THEN NULL ELSE p.x END AS x, CASE WHEN isnan(p.y) THEN NULL ELSE p.y END AS y
      FROM pl)
SELECT match_id, line_no, period, frame, team_id, CAST(slot AS INTEGER) AS slot, p.id AS player_id,
       coalesce(p.vis, false) AS visible, x, y,
       CASE WHEN x IS NOT NULL THEN greatest(0.0, least(100.0, x / 105.0 * 100.0)) END AS x_norm,
       CASE WHEN y IS NOT NULL THEN greatest(0.0, least(100.0, y / 68.0 * 100.0)) END AS y_norm
FROM v"""

CAMERA_POINTS_SQL = """
WITH c AS (SELECT match_id, line_no, period, frame, generate_subscripts(cam, 1) - 1 AS point_index,
                  unnest(cam) AS pt FROM tracking_frames)
SELECT match_id, line_no, period, frame, CAST(point_index AS INTEGER) AS point_index, pt[1] AS x, pt[2] AS y FROM c"""

SPLIT_CTE = """
sp AS (
  SELECT match_id, CASE min(CASE data_split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 WHEN 'test' THEN 2 END)
                    WHEN 0 THEN 'train' WHEN 1 THEN 'validation' WHEN 2 THEN 'test' END AS data_split
  FROM match_splits WHERE data_split IN ('train', 'validation', 'test') GROUP BY match_id)
"""

ASSIGN_SPLITS_SQL = "WITH " + SPLIT_CTE + """
SELECT f.match_id, f.line_no, coalesce(sp.data_split, 'unassigned') AS data_split
FROM tracking_frames f LEFT JOIN sp USING (match_id)"""

SPLIT_SUMMARY_SQL = "WITH " + SPLIT_CTE + """
SELECT coalesce(sp.data_split, 'unassigned') AS data_split, count(*) AS rows, count(DISTINCT f.match_id) AS matches
FROM tracking_frames f LEFT JOIN sp USING (match_id) GROUP BY 1"""

_CLASS_CASE = """CASE event_label WHEN 'no event' THEN 0 WHEN 'PASS' THEN 1 WHEN 'BALL TOUCH' THEN 2 WHEN 'AERIAL' THEN 3
  WHEN 'TACKLE' THEN 4 WHEN 'BALL RECOVERY' THEN 5 WHEN 'FOUL' THEN 6 WHEN 'TAKEON' THEN 7 ELSE 0 END"""


def _with_labels(tail: str) -> str:
    from touchline.plans.alignment import LABELS_CTES

    return "WITH " + LABELS_CTES + "," + SPLIT_CTE + "," + tail


SAMPLED_CTES = f"""
coded AS (SELECT labels.*, CAST(coalesce(event_label = 'PASS', false) AS INTEGER) AS is_pass,
                 {_CLASS_CASE} AS class_id FROM labels),
sampled AS (
  SELECT * FROM (SELECT coded.*, row_number() OVER (PARTITION BY match_id, period ORDER BY frame, line_no) - 1
                        AS position FROM coded WHERE period IS NOT NULL) WHERE position % 5 = 0),
sampled_split AS (SELECT sampled.*, coalesce(sp.data_split, 'unassigned') AS data_split
                  FROM sampled LEFT JOIN sp USING (match_id))
"""

ENCODE_TARGETS_SQL = _with_labels(SAMPLED_CTES + "SELECT match_id, line_no, event_label, is_pass, class_id FROM coded")

STRIDE_SAMPLE_SQL = _with_labels(SAMPLED_CTES + "SELECT match_id, line_no, period, frame, position FROM sampled")

CLASS_BALANCE_SQL = _with_labels(SAMPLED_CTES + """
SELECT data_split, count(*) AS rows, count_if(is_pass = 1) AS pass_rows, count_if(is_pass <> 1) AS other_rows,
       avg(is_pass) AS pass_rate, count_if(event_label = 'no event') AS no_event_rows,
       count(DISTINCT match_id) AS matches, count(DISTINCT (match_id, period)) AS periods
FROM sampled_split WHERE data_split IN ('train', 'validation', 'test') GROUP BY data_split""")

CLASS_WEIGHTS_SQL = _with_labels(SAMPLED_CTES + """,
cnt AS (SELECT c.class_id, coalesce(n, 0) AS train_rows
        FROM range(8) AS c(class_id)
        LEFT JOIN (SELECT class_id, count(*) AS n FROM sampled_split WHERE data_split = 'train' GROUP BY 1) USING (class_id))
SELECT CAST(class_id AS INTEGER) AS class_id, train_rows,
       sqrt(CAST((SELECT max(train_rows) FROM cnt) AS DOUBLE) / greatest(train_rows, 1)) AS weight FROM cnt""")

LABEL_DISTRIBUTION_SQL = _with_labels("""
ls AS (SELECT labels.*, coalesce(sp.data_split, 'unassigned') AS data_split FROM labels LEFT JOIN sp USING (match_id)),
c AS (SELECT data_split AS scope, event_label, count(*) AS frames FROM ls GROUP BY ALL
      UNION ALL SELECT 'all', event_label, count(*) FROM ls GROUP BY ALL)
SELECT scope, event_label, frames, round_even(frames * 100.0 / sum(frames) OVER (PARTITION BY scope), 2) AS pct FROM c""")

LABEL_TRANSITIONS_SQL = _with_labels("""
t AS (SELECT labels.*, lag(event_label) OVER (PARTITION BY match_id, period ORDER BY video_time, frame, line_no)
             AS previous_label FROM labels)
SELECT match_id, period, line_no, frame, video_time, previous_label, event_label FROM t
WHERE event_label <> 'no event' AND previous_label <> 'no event' AND event_label <> previous_label""")

FRAME_GAP_AUDIT_SQL = """
WITH g AS (
  SELECT match_id, period,
         round_even(Videotimestamp - lag(Videotimestamp) OVER (PARTITION BY match_id, period ORDER BY frame, line_no), 4)
           AS gap
  FROM tracking_frames WHERE period IS NOT NULL),
a AS (SELECT match_id, period, count(*) AS frames, count_if(abs(gap - 0.1) > 0.001) AS irregular_gaps,
             list_sort(list_distinct(list(round_even(gap, 3)) FILTER (WHERE abs(gap - 0.1) > 0.001)))
               AS irregular_values
      FROM g GROUP BY ALL)
SELECT match_id, period, frames, irregular_gaps,
       CASE WHEN frames > 1 THEN round_even(irregular_gaps * 100.0 / (frames - 1), 2) END AS irregular_pct,
       coalesce(irregular_values, []) AS irregular_values
FROM a"""

TIME_SLICE_SQL = """
WITH hdr AS (SELECT match_id, coalesce(FPS, 10.0) AS fps FROM tracking_headers),
clk AS (
  SELECT f.match_id, f.period, f.line_no, f.frame,
         CAST(f.match_clock[1] * 60 + f.match_clock[2] AS DOUBLE)
           + CAST(row_number() OVER (PARTITION BY f.match_id, f.period, f.match_clock[1] * 60 + f.match_clock[2]
                                     ORDER BY f.line_no) - 1 AS DOUBLE) / coalesce(hdr.fps, 10.0) AS frame_clock
  FROM tracking_frames f LEFT JOIN hdr USING (match_id)),
ev AS (
  SELECT match_id, period_id AS period, event_seq,
         CAST(min AS DOUBLE) * 60.0 + CAST(sec AS DOUBLE) + coalesce(CAST(milisec AS DOUBLE), 0.0) / 1000.0 AS instant
  FROM match_events WHERE event.event_type_name = 'PASS' AND period_id IS NOT NULL)
SELECT ev.match_id, ev.period, ev.event_seq, ev.instant, clk.line_no, clk.frame, clk.frame_clock
FROM ev JOIN clk ON clk.match_id = ev.match_id AND clk.period = ev.period
WHERE clk.frame_clock >= ev.instant - 1.0 AND clk.frame_clock <= ev.instant + 1.0"""
