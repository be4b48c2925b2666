"""Raw-data diagnostics over every match in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import align, features, frames, profile
from touchline.operators.quantiles import quantile_columns
from touchline.plans import stages
from touchline.sources import feeds, tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.match_events(spark, data_dir)


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.tracking_frames(spark, data_dir)


def coerce_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.coerce_coordinates(_events(spark, data_dir)).select(
        "match_id", "event_seq", "x", "y", "x_start", "y_start", "x_end", "y_end")


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type counts over stored events plus the events recovered from raw feeds."""
    stored = _events(spark, data_dir).select(F.col("event.event_type_name").alias("event_type_name"))
    recovered = feeds.ingest_events(tables.event_feeds(spark, data_dir)).select("event_type_name")
    defined = tables.event_types(spark, data_dir).agg(F.count(F.lit(1)).alias("_defined"))
    dist = profile.type_distribution(stored.unionByName(recovered), 0)
    return dist.drop("defined_types").crossJoin(defined).select(
        "rank", "event_type_name", "count", "percent", "cumulative_percent",
        F.col("_defined").cast("bigint").alias("defined_types"))


def coordinate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    fr = _frames(spark, data_dir)
    return profile.coordinate_ranges(_events(spark, data_dir), frames.ball_positions(fr), frames.player_positions(fr))


def coordinate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    fr = _frames(spark, data_dir)
    return profile.coordinate_stats(frames.ball_positions(fr), frames.player_positions(fr))


def shot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.shot_summary(_events(spark, data_dir))


def period_clock_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.period_clock_spans(_events(spark, data_dir), _frames(spark, data_dir))


def outcome_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outcome_variability(_events(spark, data_dir))


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outcome_rates(_events(spark, data_dir))


def ball_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ball_coverage(_frames(spark, data_dir))


def player_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.player_visibility(_frames(spark, data_dir))


def sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sampling_rate(_frames(spark, data_dir))


def team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.team_rosters(tables.tracking_headers(spark, data_dir), _events(spark, data_dir))


def team_event_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.team_event_crosstab(_events(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(_events(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_events(_events(spark, data_dir))


def frame_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.frame_field_census(_frames(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 event types and top 5 closest teams."""
    types = _events(spark, data_dir).select(F.col("event.event_type_name").alias("value"))
    teams = stages.proximity(spark, data_dir).select(F.col("closest_player_team_id").alias("value"))
    return profile.top_values(types, "event_type", 10).unionByName(profile.top_values(teams, "closest_team", 5))


def first_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.first_examples(_frames(spark, data_dir), _events(spark, data_dir))


def enrich_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its type's category, names and description.

    The dimension is a fixed table of a few dozen types, so it is broadcast.
    """
    dim = tables.event_types(spark, data_dir)
    events = _events(spark, data_dir).select("match_id", "event_seq",
                                             F.col("event.event_type_id").alias("event_type_id"))
    joined = events.join(F.broadcast(dim), events["event_type_id"] == dim["event_id"], "left")
    return joined.select("match_id", "event_seq", "event_type_id", "category_id", "name_eng", "name_esp", "des_eng")


def player_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.player_id_overlap(tables.tracking_headers(spark, data_dir), _events(spark, data_dir))


def asset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match id: whether an event source and a tracking source exist."""
    files = feeds.feed_files(tables.event_feeds(spark, data_dir)).select(
        "match_id", F.lit(True).alias("e"), F.lit(False).alias("t"))
    stored = _events(spark, data_dir).select("match_id", F.lit(True).alias("e"), F.lit(False).alias("t"))
    lines = _frames(spark, data_dir).select("match_id", F.lit(False).alias("e"), F.lit(True).alias("t"))
    heads = tables.tracking_headers(spark, data_dir).select("match_id", F.lit(False).alias("e"),
                                                            F.lit(True).alias("t"))
    both = reduce(DataFrame.unionByName, [files, stored, lines, heads])
    return both.groupBy("match_id").agg(F.bool_or("e").alias("has_events"), F.bool_or("t").alias("has_tracking"))


def paired_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return asset_inventory(spark, data_dir).where("has_events AND has_tracking").select("match_id")


def read_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.match_headers(tables.tracking_headers(spark, data_dir))


def read_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.event_types(spark, data_dir).select("event_id", "category_id", "name_eng", "name_esp",
                                                      "des_eng", "des_esp")


def join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paired match: frame and event counts, attached types and distance quantiles."""
    master = stages.master(spark, data_dir)
    events = _events(spark, data_dir)
    return summarize_join(master, events)


def summarize_join(master: DataFrame, events: DataFrame) -> DataFrame:
    per_match = master.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col("event_type_name").isNotNull()).alias("matched_events"),
        F.array_join(F.array_sort(F.collect_set("event_type_name")), ", ").alias("event_types"))
    raw = events.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("raw_events"),
        F.count_if(F.col("event.event_type_name").isin(align.KEPT_EVENT_TYPES)).alias("selected_events"))
    dist = quantile_columns(master.where(F.col("event_type_name").isNotNull()), ["match_id"],
                            "nearest_timestamp_distance_sec", {"median_distance_sec": 0.5, "p95_distance_sec": 0.95})
    return (per_match.join(raw, "match_id").join(dist, "match_id", "left")
            .select("match_id", F.col("output_rows").alias("frames"), "raw_events", "selected_events",
                    "matched_events", "event_types", "output_rows", "median_distance_sec", "p95_distance_sec"))


def approx_join_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p95 of attached distances per match (rank error under 1/accuracy)."""
    master = stages.master(spark, data_dir)
    attached = master.where(F.col("event_type_name").isNotNull())
    q = F.percentile_approx("nearest_timestamp_distance_sec", [0.5, 0.95], accuracy)
    per = attached.groupBy("match_id").agg(F.count(F.lit(1)).alias("attached"), q.alias("_q"))
    ids = master.select("match_id").distinct()
    return ids.join(per, "match_id", "left").select(
        "match_id", F.coalesce(F.col("attached"), F.lit(0)).cast("bigint").alias("attached"),
        F.get("_q", 0).alias("approx_median"), F.get("_q", 1).alias("approx_p95"))


def approx_ball_speed_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000,
                                  min_rows: int | None = None) -> DataFrame:
    """Approximate ball-step percentiles per match and period."""
    from touchline.operators import split_periods

    large = stages.large_periods(spark, data_dir, min_rows)
    balls = frames.ball_positions(_frames(spark, data_dir)).select("match_id", "period", "frame", "line_no",
                                                                  "ball_x", "ball_y")
    prev = split_periods.previous_row(balls, large, ["frame", "line_no"], ["ball_x", "ball_y"])
    dx = F.col("ball_x") - F.col("prev_ball_x")
    dy = F.col("ball_y") - F.col("prev_ball_y")
    steps = prev.select("match_id", "period", F.sqrt(dx * dx + dy * dy).alias("ball_speed_raw"))
    q = F.percentile_approx("ball_speed_raw", [0.5, 0.9, 0.99], accuracy)
    per = steps.groupBy("match_id", "period").agg(F.count("ball_speed_raw").alias("steps"), q.alias("_q"))
    has = F.col("steps") > 0
    return per.select("match_id", "period", "steps", F.when(has, F.get("_q", 0)).alias("p50"),
                      F.when(has, F.get("_q", 1)).alias("p90"), F.when(has, F.get("_q", 2)).alias("p99"))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw-data diagnostics as one long table of (section, key, metric, value) rows."""
    def long(df: DataFrame, section: str, keys: list[str], metrics: list[str]) -> DataFrame:
        key = F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in metrics])
        return df.select(F.lit(section).alias("section"), key.alias("key"), F.inline(entries))

    parts = [
        long(event_type_distribution(spark, data_dir), "event_types", ["event_type_name"],
             ["count", "percent", "cumulative_percent"]),
        long(coordinate_ranges(spark, data_dir), "coordinate_ranges", ["dataset", "coordinate"],
             ["min", "max", "non_null", "outside", "matches"]),
        long(shot_summary(spark, data_dir), "shots", ["match_id", "team_name", "period_id"],
             ["shots", "x_median", "x_min", "x_max", "y_median"]),
        long(period_clock_spans(spark, data_dir), "clock_spans", ["match_id", "period"],
             ["event_min_first", "event_min_last", "frames"]),
        long(outcome_variability(spark, data_dir).withColumn("always_true", (F.col("status") == "always_true")
                                                             .cast("int"))
             .withColumn("varies", (F.col("status") == "varies").cast("int")),
             "outcomes", ["event_type_name"], ["always_true", "varies"]),
        long(ball_coverage(spark, data_dir), "ball_coverage", ["match_id"],
             ["frames", "pct_with_ball", "pct_without_ball", "pct_live", "pct_ball_in_live"]),
        long(player_visibility(spark, data_dir), "visibility", ["match_id"], ["observed", "imputed", "pct_imputed"]),
        long(sampling_rate(spark, data_dir), "sampling_rate", ["match_id", "period"], ["frames", "fps"]),
        long(team_rosters(spark, data_dir).withColumn("event_names", F.size("event_team_names")), "rosters",
             ["match_id", "team_id"], ["roster_size", "event_names"]),
        long(player_id_overlap(spark, data_dir), "player_ids", ["match_id"], ["roster_ids", "event_ids", "common"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# DuckDB restatements over views named after the stored tables.
_PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{_PLAIN}') THEN CAST(trim({c}) AS DOUBLE) END"


COERCE_COORDINATES_SQL = "SELECT match_id, event_seq, " + ", ".join(
    f"{_num_sql(c)} AS {c}" for c in ("x", "y", "x_start", "y_start", "x_end", "y_end")) + " FROM match_events"

ENRICH_EVENT_TYPES_SQL = """
SELECT e.match_id, e.event_seq, e.event.event_type_id AS event_type_id, d.category_id, d.name_eng, d.name_esp, d.des_eng
FROM match_events e LEFT JOIN event_types d ON d.event_id = e.event.event_type_id"""

OUTCOME_RATES_SQL = """
SELECT event.event_type_name AS event_type_name,
       round_even(100.0 * count_if(outcome) / nullif(count(outcome), 0), 1) AS success_pct
FROM match_events WHERE event.event_type_name IS NOT NULL GROUP BY 1"""

OUTCOME_VARIABILITY_SQL = """
WITH v AS (SELECT event.event_type_name AS event_type_name,
                  count(DISTINCT outcome) + CAST(count_if(outcome IS NULL) > 0 AS INTEGER) AS n_values,
                  bool_or(coalesce(outcome, false)) AS any_true
           FROM match_events WHERE event.event_type_name IS NOT NULL GROUP BY 1)
SELECT event_type_name, CASE WHEN n_values > 1 THEN 'varies' WHEN any_true THEN 'always_true' ELSE 'other' END AS status
FROM v"""

BALL_COVERAGE_SQL = """
WITH c AS (SELECT match_id, count(*) AS frames,
                  count_if(coalesce(len(list_filter(ball, lambda v: v IS NOT NULL AND NOT isnan(v))) > 0, false)) AS wb,
                  count_if(cam IS NOT NULL) AS live,
                  count_if(coalesce(len(list_filter(ball, lambda v: v IS NOT NULL AND NOT isnan(v))) > 0, false)
                           AND cam IS NOT NULL) AS wbl
           FROM tracking_frames GROUP BY 1)
SELECT match_id, frames, 100.0 * wb / frames AS pct_with_ball, 100.0 - 100.0 * wb / frames AS pct_without_ball,
       100.0 * live / frames AS pct_live, CASE WHEN live > 0 THEN 100.0 * wbl / live END AS pct_ball_in_live FROM c"""

PLAYER_VISIBILITY_SQL = """
WITH teams AS (SELECT match_id, unnest(map_values(data)) AS ps FROM tracking_frames),
pl AS (SELECT match_id, unnest(ps) AS p FROM teams),
c AS (SELECT match_id, count_if(coalesce(p.vis, false)) AS observed, count(*) AS n FROM pl GROUP BY 1),
m AS (SELECT DISTINCT match_id FROM tracking_frames)
SELECT m.match_id, coalesce(observed, 0) AS observed, coalesce(n - observed, 0) AS imputed,
       CASE WHEN n > 0 THEN 100.0 * (n - observed) / n END AS pct_imputed
FROM m LEFT JOIN c USING (match_id)"""

SAMPLING_RATE_SQL = """
WITH s AS (SELECT match_id, period, count(*) AS frames,
                  (list(match_clock[1] * 60 + match_clock[2] ORDER BY frame, line_no))[1] AS first_second,
                  (list(match_clock[1] * 60 + match_clock[2] ORDER BY frame DESC, line_no DESC))[1] AS last_second
           FROM tracking_frames WHERE period IS NOT NULL GROUP BY ALL)
SELECT match_id, period, frames, first_second, last_second,
       CASE WHEN last_second <> first_second THEN frames / CAST(last_second - first_second AS DOUBLE) END AS fps FROM s"""

TEAM_EVENT_CROSSTAB_SQL = """
WITH n AS (SELECT team.team_name AS team_name, event.event_type_name AS event_type_name FROM match_events
           WHERE team.team_name IS NOT NULL AND event.event_type_name IS NOT NULL),
cells AS (SELECT t.team_name, y.event_type_name FROM (SELECT DISTINCT team_name FROM n) t,
                                                   (SELECT DISTINCT event_type_name FROM n) y),
c AS (SELECT team_name, event_type_name, count(*) AS cnt FROM n GROUP BY ALL),
tot AS (SELECT team_name, count(*) AS total FROM n GROUP BY 1)
SELECT cells.team_name, cells.event_type_name, coalesce(cnt, 0) AS count,
       round_even(100.0 * coalesce(cnt, 0) / total, 1) AS row_pct
FROM cells LEFT JOIN c USING (team_name, event_type_name) JOIN tot USING (team_name)"""

DUPLICATE_EVENTS_SQL = """
WITH g AS (SELECT match_id, count(*) AS c FROM match_events
           GROUP BY match_id, period_id, min, sec, milisec, x, y, x_start, y_start, x_end, y_end, outcome,
                    possession_id, xa, xg, xt, event, team, player)
SELECT match_id, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c) - count(*) AS BIGINT) AS duplicates FROM g GROUP BY 1"""

SHOT_SUMMARY_SQL = "WITH s AS (SELECT match_id, team.team_name AS team_name, period_id, " + _num_sql("x") + " AS x, " \
    + _num_sql("y") + """ AS y FROM match_events
   WHERE event.event_type_name IN ('GOAL', 'SAVED SHOT', 'MISSED SHOT', 'SHOT ON POST'))
SELECT match_id, team_name, period_id, count(*) AS shots, median(x) AS x_median, min(x) AS x_min, max(x) AS x_max,
       median(y) AS y_median FROM s GROUP BY ALL"""

PERIOD_CLOCK_SPANS_SQL = """
WITH e AS (SELECT match_id, period_id AS period, min(min) AS event_min_first, max(min) AS event_min_last
           FROM match_events WHERE period_id IS NOT NULL GROUP BY ALL),
f AS (SELECT match_id, period, count(*) AS frames, (list(match_clock ORDER BY frame, line_no))[1] AS first_clock,
             (list(match_clock ORDER BY frame DESC, line_no DESC))[1] AS last_clock
      FROM tracking_frames WHERE period IS NOT NULL GROUP BY ALL)
SELECT match_id, period, event_min_first, event_min_last, coalesce(frames, 0) AS frames, first_clock, last_clock
FROM e FULL JOIN f USING (match_id, period)"""

COORDINATE_STATS_SQL = """
WITH b AS (SELECT CASE WHEN isnan(ball[1]) THEN NULL ELSE ball[1] END AS bx,
                  CASE WHEN isnan(ball[2]) THEN NULL ELSE ball[2] END AS bly,
                  CASE WHEN isnan(ball[3]) THEN NULL ELSE ball[3] END AS bz FROM tracking_frames),
teams AS (SELECT unnest(map_values(data)) AS ps FROM tracking_frames),
pl AS (SELECT unnest(ps) AS p FROM teams),
long AS (SELECT 'ball_x' AS coordinate, bx AS v FROM b UNION ALL SELECT 'ball_y', bly FROM b
         UNION ALL SELECT 'ball_z', bz FROM b
         UNION ALL SELECT 'player_x', CASE WHEN isnan(p.x) THEN NULL ELSE p.x END FROM pl
         UNION ALL SELECT 'player_y', CASE WHEN isnan(p.y) THEN NULL ELSE p.y END FROM pl)
SELECT coordinate, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY 1"""


def _join_summary_sql() -> str:
    from touchline.plans.alignment import MASTER_CTES

    return "WITH " + MASTER_CTES + """,
pm AS (SELECT match_id, count(*) AS output_rows, count_if(event_type_name IS NOT NULL) AS matched_events,
              array_to_string(list_sort(list_distinct(list(event_type_name))), ', ') AS event_types,
              quantile_cont(nearest_timestamp_distance_sec, 0.5) AS median_distance_sec,
              quantile_cont(nearest_timestamp_distance_sec, 0.95) AS p95_distance_sec
       FROM master GROUP BY 1),
raw AS (SELECT match_id, count(*) AS raw_events,
               count_if(event.event_type_name IN ('PASS', 'BALL TOUCH', 'AERIAL', 'TACKLE', 'BALL RECOVERY', 'FOUL',
                                                 'TAKEON')) AS selected_events
        FROM match_events GROUP BY 1)
SELECT match_id, output_rows AS frames, raw_events, selected_events, matched_events, event_types, output_rows,
       median_distance_sec, p95_distance_sec FROM pm JOIN raw USING (match_id)"""


JOIN_SUMMARY_SQL = _join_summary_sql()

READ_MATCH_HEADERS_SQL = """
SELECT match_id, coalesce(FPS, 10.0) AS fps, match_data, CAST(cardinality(players_data) AS INTEGER) AS team_count,
       CAST(coalesce(list_sum(list_transform(map_values(players_data), lambda m: cardinality(m))), 0) AS INTEGER)
         AS roster_size
FROM tracking_headers"""

READ_EVENT_TYPES_SQL = "SELECT event_id, category_id, name_eng, name_esp, des_eng, des_esp FROM event_types"

PLAYER_ID_OVERLAP_SQL = """
WITH teams AS (SELECT match_id, unnest(map_values(players_data)) AS r FROM tracking_headers),
ro AS (SELECT DISTINCT match_id, unnest(map_keys(r)) AS player_id FROM teams),
ev AS (SELECT DISTINCT match_id, player.player_id AS player_id FROM match_events WHERE player.player_id IS NOT NULL),
ids AS (SELECT match_id FROM tracking_headers UNION SELECT match_id FROM match_events)
SELECT ids.match_id,
       (SELECT count(*) FROM ro WHERE ro.match_id = ids.match_id AND ro.player_id IS NOT NULL) AS roster_ids,
       (SELECT count(*) FROM ev WHERE ev.match_id = ids.match_id) AS event_ids,
       (SELECT count(*) FROM ro JOIN ev USING (match_id, player_id) WHERE ro.match_id = ids.match_id) AS common
FROM ids"""

FIRST_EXAMPLES_SQL = """
WITH ids AS (SELECT match_id FROM tracking_frames UNION SELECT match_id FROM match_events)
SELECT ids.match_id,
       (SELECT min(line_no) FROM tracking_frames f WHERE f.match_id = ids.match_id
          AND len(list_filter(ball, lambda v: v IS NOT NULL)) > 0) AS first_ball_line,
       (SELECT min(event_seq) FROM match_events e WHERE e.match_id = ids.match_id AND len(qualifiers) > 0)
         AS first_qualified_seq
FROM ids"""

TEAM_ROSTERS_SQL = """
WITH t AS (SELECT match_id, unnest(map_keys(players_data)) AS team_id, unnest(map_values(players_data)) AS r
           FROM tracking_headers),
ev AS (SELECT match_id, team.team_id AS team_id, list_sort(list_distinct(list(team.team_name))) AS names
       FROM match_events WHERE team.team_name IS NOT NULL GROUP BY ALL)
SELECT t.match_id, t.team_id, CAST(cardinality(t.r) AS INTEGER) AS roster_size,
       list_transform(list_slice(list_sort(map_keys(t.r)), 1, 3), lambda k: t.r[k].name) AS sample_names,
       coalesce(ev.names, []) AS event_team_names
FROM t LEFT JOIN ev USING (match_id, team_id)"""

ASSET_INVENTORY_SQL = """
WITH src AS (
  SELECT split_part(file_name, '_', 1) AS match_id, true AS e, false AS t FROM event_feeds
  WHERE regexp_matches(file_name, '.*_events\\.json$')
  UNION ALL SELECT match_id, true, false FROM match_events
  UNION ALL SELECT match_id, false, true FROM tracking_frames
  UNION ALL SELECT match_id, false, true FROM tracking_headers)
SELECT match_id, bool_or(e) AS has_events, bool_or(t) AS has_tracking FROM src GROUP BY 1"""

PAIRED_MATCHES_SQL = "WITH a AS (" + ASSET_INVENTORY_SQL + ") SELECT match_id FROM a WHERE has_events AND has_tracking"


def _top_values_sql() -> str:
    from touchline.plans.features import FRAME_CTES

    return "WITH " + FRAME_CTES + """,
ty AS (SELECT event.event_type_name AS value, count(*) AS c FROM match_events
       WHERE event.event_type_name IS NOT NULL GROUP BY 1),
tm AS (SELECT closest_player_team_id AS value, count(*) AS c FROM cp WHERE closest_player_team_id IS NOT NULL
       GROUP BY 1),
r AS (SELECT 'event_type' AS kind, value, c, row_number() OVER (ORDER BY c DESC, value) AS rank FROM ty
      UNION ALL SELECT 'closest_team', value, c, row_number() OVER (ORDER BY c DESC, value) FROM tm)
SELECT kind, CAST(rank AS INTEGER) AS rank, value, c AS count FROM r
WHERE (kind = 'event_type' AND rank <= 10) OR (kind = 'closest_team' AND rank <= 5)"""


TOP_VALUES_SQL = _top_values_sql()

COORDINATE_RANGES_SQL = """
WITH ev AS (SELECT """ + ", ".join(f"{_num_sql(c)} AS {c}" for c in ("x", "y", "x_start", "y_start", "x_end", "y_end")) \
    + """ FROM match_events),
b AS (SELECT CASE WHEN isnan(ball[1]) THEN NULL ELSE ball[1] END AS bx,
             CASE WHEN isnan(ball[2]) THEN NULL ELSE ball[2] END AS bly FROM tracking_frames),
teams AS (SELECT unnest(map_values(data)) AS ps FROM tracking_frames),
pl AS (SELECT CASE WHEN isnan(p.x) THEN NULL ELSE p.x END AS px, CASE WHEN isnan(p.y) THEN NULL ELSE p.y END AS py
       FROM (SELECT unnest(ps) AS p FROM teams)),
long AS (
  SELECT 'events' AS dataset, 'x' AS coordinate, 'percent' AS unit, x AS v FROM ev
  UNION ALL SELECT 'events', 'y', 'percent', y FROM ev UNION ALL SELECT 'events', 'x_start', 'percent', x_start FROM ev
  UNION ALL SELECT 'events', 'y_start', 'percent', y_start FROM ev UNION ALL SELECT 'events', 'x_end', 'percent', x_end FROM ev
  UNION ALL SELECT 'events', 'y_end', 'percent', y_end FROM ev
  UNION ALL SELECT 'tracking', 'ball_x', 'metres', bx FROM b UNION ALL SELECT 'tracking', 'ball_y', 'metres', bly FROM b
  UNION ALL SELECT 'tracking', 'ball_x_norm', 'percent', CASE WHEN bx IS NOT NULL THEN greatest(0.0, least(100.0, bx / 105.0 * 100.0)) END FROM b
  UNION ALL SELECT 'tracking', 'ball_y_norm', 'percent', CASE WHEN bly IS NOT NULL THEN greatest(0.0, least(100.0, bly / 68.0 * 100.0)) END FROM b
  UNION ALL SELECT 'tracking', 'player_x', 'metres', px FROM pl UNION ALL SELECT 'tracking', 'player_y', 'metres', py FROM pl
  UNION ALL SELECT 'tracking', 'player_x_norm', 'percent', CASE WHEN px IS NOT NULL THEN greatest(0.0, least(100.0, px / 105.0 * 100.0)) END FROM pl
  UNION ALL SELECT 'tracking', 'player_y_norm', 'percent', CASE WHEN py IS NOT NULL THEN greatest(0.0, least(100.0, py / 68.0 * 100.0)) END FROM pl),
m AS (SELECT 'events' AS dataset, count(DISTINCT match_id) AS matches FROM match_events
      UNION ALL SELECT 'tracking', count(DISTINCT match_id) FROM tracking_frames)
SELECT dataset, coordinate, unit, min(v) AS min, max(v) AS max, count(v) AS non_null,
       count_if(v < 0 OR v > 100) AS outside, any_value(matches) AS matches
FROM long JOIN m USING (dataset) GROUP BY ALL"""

_EVENT_LEAVES = ["match_id", "event_seq", "period_id", "min", "sec", "milisec", "x", "y", "x_start", "y_start",
                 "x_end", "y_end", "outcome", "qualifiers", "possession_id", "xa", "xg", "xt",
                 "event", "event.id", "event.event_type_id", "event.event_type_name",
                 "team", "team.team_id", "team.team_name", "player", "player.player_id", "player.player_name"]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count_if({c} IS NULL) AS nulls, "
    f"round_even(100.0 * count_if({c} IS NULL) / count(*), 2) AS pct FROM match_events" for c in _EVENT_LEAVES)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with nested objects spread over flat columns; lists stay lists."""
    events = _events(spark, data_dir)
    flat = []
    for field in events.schema.fields:
        if field.dataType.typeName() == "struct":
            flat += [F.col(f"{field.name}.{sub.name}").alias(
                sub.name if sub.name.startswith(field.name) else f"{field.name}_{sub.name}")
                for sub in field.dataType.fields]
        else:
            flat.append(F.col(field.name))
    return events.select(*flat)
