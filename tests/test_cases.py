"""Small hand-worked cases for ties, boundaries and nulls.

All inputs are made up for the tests.  Sequence cases are repeated in a
second match or period to show that nothing crosses the (match, period) key.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.functions.columns import event_time, x_percent
from touchline.operators import align, features, frames, metrics, profile, temporal
from touchline.operators.asof import nearest_asof
from touchline.operators.quantiles import quantile_columns

LINE_SCHEMA = "match_id string, line_no bigint, period int, frame bigint, video_time double, match_clock array<int>"
EVENT_SCHEMA = ("match_id string, event_seq bigint, period_id int, min int, sec int, milisec int, "
                "event struct<id:string,event_type_id:int,event_type_name:string>")


def headers(spark, matches, fps=10.0):
    return spark.createDataFrame([(m, fps) for m in matches], "match_id string, FPS double")


def test_event_clock(spark):
    df = spark.createDataFrame([(45, 2, 500), (45, 2, None)], "min int, sec int, milisec int")
    assert [r[0] for r in df.select(event_time()).collect()] == [2702.5, 2702.0]


def test_pitch_scaling_clips_and_keeps_null(spark):
    df = spark.createDataFrame([(-1.0,), (52.5,), (110.0,), (None,)], "x double")
    assert [r[0] for r in df.select(x_percent("x")).collect()] == [0.0, 50.0, 100.0, None]


def test_team_keys_sort_as_text(spark):
    df = spark.createDataFrame([({"9": [("a", 1.0, 1.0, True)], "10": [("b", 2.0, 2.0, None)]},)],
                               "data map<string,array<struct<id:string,x:double,y:double,vis:boolean>>>")
    players = df.select(frames.ordered_players("data").alias("p")).first().p
    assert [(p.team_id, p.id, p.visible) for p in players] == [("10", "b", False), ("9", "a", True)]


@pytest.mark.parametrize("match", ["m1", "m2"])
def test_clock_ranks_within_second(spark, match):
    rows = [(match, i, 1, i, float(i), [0, 2]) for i in range(4)] + [("other", 9, 1, 0, 0.0, [0, 2])]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = [r.frame_clock for r in frames.tracking_clock(lines, headers(spark, [match, "other"]))
           .where(F.col("match_id") == match).orderBy("line_no").collect()]
    assert got == [2.0, 2.1, 2.2, 2.3]


def test_nearest_ties_and_ends(spark):
    # Lines 0-3 at times 1, 1, 3, 3; events at 0, 1, 2, 2.5, 3, 9, in two periods.
    right = spark.createDataFrame([(p, f, t) for p in (1, 2) for f, t in enumerate([1.0, 1.0, 3.0, 3.0])],
                                  "period int, frame bigint, t double")
    left = spark.createDataFrame([(p, i, t) for p in (1, 2) for i, t in enumerate([0.0, 1.0, 2.0, 2.5, 3.0, 9.0])],
                                 "period int, i int, et double")
    got = nearest_asof(left, right, ["period"], "et", "t", ["frame"], ["frame"]).select(
        "period", "i", F.col("nearest.frame").alias("f")).orderBy("period", "i").collect()
    assert [r.f for r in got] == [0, 1, 1, 2, 3, 3] * 2


def test_closer_event_wins_a_line(spark):
    # Lines at 2.0 and 2.1; events at 2.02 (first in file) and 2.01.
    lines = spark.createDataFrame([(m, i, 1, i, float(i), [0, 2]) for m in ("a", "b") for i in range(2)],
                                  LINE_SCHEMA)
    kept = ("e", 1, "PASS")
    events = spark.createDataFrame([(m, 0, 1, 0, 2, 20, kept) for m in ("a", "b")]
                                   + [(m, 1, 1, 0, 2, 10, kept) for m in ("a", "b")], EVENT_SCHEMA)
    master = align.master_table(lines, headers(spark, ["a", "b"]), events)
    got = sorted((r.match_id, r.line_no, r.event_seq) for r in master.collect())
    assert got == [("a", 0, 1), ("a", 1, None), ("b", 0, 1), ("b", 1, None)]


def _labels(spark, anchors, times):
    rows = [("m", i, 1, i, t, None) for i, t in enumerate(times)]
    rows += [("m", 100 + i, 1, 100 + i, t, typ) for i, (t, typ) in enumerate(anchors)]
    rows += [("n", i, 2, i, t, None) for i, t in enumerate(times)]
    master = spark.createDataFrame(rows, "match_id string, line_no bigint, period int, frame bigint, "
                                         "video_time double, event_type_name string").withColumn(
        "event_id", F.lit(None).cast("string")).withColumn("event_seq", F.lit(None).cast("bigint")).withColumn(
        "nearest_timestamp_distance_sec", F.lit(None).cast("double"))
    out = align.label_frames(master).where("match_id = 'm' AND line_no < 100").orderBy("line_no").collect()
    other = align.label_frames(master).where("match_id = 'n'").collect()
    assert all(r.event_label == "no event" for r in other)
    return [r.event_label for r in out]


def test_label_nearest_anchor_ties_to_earlier(spark):
    assert _labels(spark, [(45.2, "PASS"), (46.0, "BALL TOUCH")], [45.5, 45.6, 45.7]) == [
        "PASS", "PASS", "BALL TOUCH"]


def test_label_tolerance_is_inclusive_in_doubles(spark):
    assert _labels(spark, [(10.0, "PASS")], [9.0, 11.0, 11.1]) == ["PASS", "PASS", "no event"]
    assert _labels(spark, [(1.2, "PASS")], [2.2]) == ["no event"]


def _motion_rows(spark, balls):
    rows = [(m, i, 1, i, b[0] if b else None, b[1] if b else None, None) for m in ("a", "b")
            for i, b in enumerate(balls)]
    df = spark.createDataFrame(rows, "match_id string, line_no bigint, period int, frame bigint, ball_x double, "
                                     "ball_y double, ball_z double")
    return features.ball_motion(df).where("match_id = 'a'").orderBy("line_no").collect()


def test_ball_step_and_rolling_means(spark):
    out = _motion_rows(spark, [(0.0, 0.0), (3.0, 4.0), None, (6.0, 8.0), (6.0, 8.0)])
    assert [r.ball_speed_raw for r in out] == [None, 5.0, None, None, 0.0]
    assert all(r.ball_speed_avg_xy == 2.5 and r.ball_speed_avg_15f == 2.5 for r in out)


def test_still_ball_ratio_is_null(spark):
    out = _motion_rows(spark, [(1.0, 1.0)] * 4)
    flagged = features.row_flags(spark.createDataFrame(
        [(r.ball_speed_avg_xy, r.ball_speed_avg_15f) for r in out],
        "ball_speed_avg_xy double, ball_speed_avg_15f double").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("ball_x", "double"), ("ball_y", "double"), ("ball_z", "double"), ("closest_player_id", "string"),
            ("second_closest_player_distance", "double"), ("closest_player_distance_to_ball", "double"))]))
    assert [r.ball_speed_ratio for r in flagged.collect()][1:] == [None, None, None]


def test_closest_players_ties_to_list_order(spark):
    data = {"A": [("hidden", 1.0, 0.0, False), ("a1", 3.0, 4.0, True)], "B": [("b1", 4.0, 3.0, True)]}
    df = spark.createDataFrame([("m", 1, 0.0, 0.0, data)], "match_id string, line_no bigint, ball_x double, "
                               "ball_y double, data map<string,array<struct<id:string,x:double,y:double,vis:boolean>>>")
    listed = features.closest_players(df.withColumn("players", frames.ordered_players("data"))).first()
    folded = features.proximity(df).first()
    for r in (listed, folded):
        assert (r.closest_player_id, r.closest_player_team_id, r.closest_player_distance_to_ball,
                r.second_closest_player_distance, r.second_closest_same_team) == ("a1", "A", 5.0, 5.0, 0)


def test_closest_change_flags(spark):
    rows = [("m", i, 1, i, pid) for i, pid in enumerate(["a", "a", "b", None, "c"])]
    df = spark.createDataFrame(rows, "match_id string, line_no bigint, period int, frame bigint, "
                                     "closest_player_id string")
    df = df.select("*", F.col("closest_player_id").alias("closest_player_team_id"),
                   F.lit(None).cast("double").alias("ball_speed_avg_xy"),
                   F.lit(None).cast("double").alias("closest_player_distance_to_ball"))
    got = [r.closest_player_changed for r in features.sequence_features(df).orderBy("line_no").collect()]
    assert got == [0, 0, 1, 0, 0]


def test_stride_keeps_positions_not_frame_numbers(spark):
    rows = [(m, f, p, f) for m in ("a", "b") for p in (1, 2) for f in range(3, 15)]
    df = spark.createDataFrame(rows, "match_id string, line_no bigint, period int, frame bigint")
    got = sorted({r.frame for r in features.stride_sample(df).collect()})
    assert got == [3, 8, 13]
    assert features.stride_sample(df).count() == 12


def test_true_event_clusters(spark):
    rows = [(m, 1, t) for m in ("a", "b") for t in (0.0, 0.5, 1.5, 3.0)]
    df = spark.createDataFrame(rows, "match_id string, period int, time_sec double")
    got = sorted((r.true_event_time, r.true_frames) for r in
                 temporal.cluster_true_events(df, ["match_id", "period"]).where("match_id = 'a'").collect())
    assert got == [(0.5, 3), (3.0, 1)]


def test_suppression_case(spark):
    rows = [(m, 1, i, t, s) for m in ("a", "b") for i, (t, s) in enumerate([(0.0, 0.9), (1.0, 0.8), (2.0, 0.7),
                                                                            (5.0, 0.5)])]
    df = spark.createDataFrame(rows, "match_id string, period int, frame bigint, time_sec double, score double")
    kept = temporal.temporal_nms(df, ["match_id", "period"], 0.5, 1.0).where("kept = 1")
    assert sorted((r.match_id, r.time_sec) for r in kept.collect()) == [
        ("a", 0.0), ("a", 2.0), ("b", 0.0), ("b", 2.0)]


def test_greedy_matching_is_not_optimal(spark):
    det = spark.createDataFrame([("a", 1, 0.75, 0), ("a", 1, 2.0, 1)],
                                "match_id string, period int, time_sec double, frame bigint")
    tru = spark.createDataFrame([("a", 1, 0.0), ("a", 1, 1.25)], "match_id string, period int, true_event_time double")
    r = temporal.detections_match(det, tru, ["match_id", "period"]).first()
    assert (r.tp, r.fp, r.fn) == (1, 1, 1)


def test_frame_metrics_and_auc(spark):
    df = spark.createDataFrame([("s", 0.9, 1), ("s", 0.5, 1), ("s", 0.5, 0), ("s", 0.1, 0)],
                               "data_split string, score double, is_true int")
    r = metrics.binary_counts(df, ["data_split"], 0.5).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (1, 0, 1, 2)
    assert metrics.roc_auc(df, ["data_split"]).first().auc == pytest.approx(0.875)


def test_distance_quantiles(spark):
    df = spark.createDataFrame([("m", d) for d in (1.0, 2.0, 4.0, 10.0)], "match_id string, d double")
    r = quantile_columns(df, ["match_id"], "d", {"median": 0.5, "p95": 0.95}).first()
    assert r.median == pytest.approx(3.0) and r.p95 == pytest.approx(9.1)


def test_only_paired_matches_enter(spark):
    lines = spark.createDataFrame([(m, 1, 1, 0, 0.0, [0, 0]) for m in ("2", "3")], LINE_SCHEMA)
    events = spark.createDataFrame([(m, 0, 1, 0, 0, 0, ("e", 1, "PASS")) for m in ("1", "2")], EVENT_SCHEMA)
    assert [r.match_id for r in align.paired_lines(lines, events).collect()] == ["2"]


def test_outcome_status(spark):
    rows = [("A", True), ("A", True), ("B", True), ("B", None), ("C", False), ("D", None)]
    df = spark.createDataFrame([(("x", 1, t), o) for t, o in rows],
                               "event struct<id:string,event_type_id:int,event_type_name:string>, outcome boolean")
    got = {r.event_type_name: r.status for r in profile.outcome_variability(df).collect()}
    assert got == {"A": "always_true", "B": "varies", "C": "other", "D": "other"}


def test_player_slots_round_trip(spark):
    data = {"10": [("a", 1.0, 2.0, True)], "9": [("b", None, 3.0, None), ("c", 4.0, 5.0, False)]}
    df = spark.createDataFrame([("m", 1, data), ("m", 2, {})],
                               "match_id string, line_no bigint, "
                               "data map<string,array<struct<id:string,x:double,y:double,vis:boolean>>>")
    table = df.select("match_id", "line_no", frames.ordered_players("data").alias("players"))
    wide = frames.player_slots(table, 4)
    assert wide.columns[2:7] == ["player_00_team_id", "player_00_id", "player_00_x", "player_00_y",
                                 "player_00_visible"]
    back = frames.players_from_slots(wide, 4)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))


def test_export_view_fills_only_unmatched_lines(spark):
    from conftest import sf_dir
    from touchline.plans import alignment

    wide = alignment.wide_master_view(spark, sf_dir("odd"))
    attached = wide.where(F.col("nearest_timestamp_distance_sec").isNotNull())
    empty = wide.where(F.col("nearest_timestamp_distance_sec").isNull())
    assert attached.count() > 0 and empty.count() > 0
    assert empty.where(F.col("`e.xg`") != "no event").count() == 0
    assert attached.where(F.col("`e.xg`") == "no event").count() == 0
    assert attached.where(F.col("`e.xg`").isNull()).count() > 0


def test_model_table_check_counts(spark):
    from touchline.constants import FEATURES
    from touchline.operators import checks

    cols = {f: 0.0 for f in FEATURES[:-1]}
    rows = [dict(cols, is_pass=v, data_split="train", x=1.0, **{"e.y": "1"}) for v in (0, 1, 2)]
    df = spark.createDataFrame(rows)
    got = {r.check: r.violations for r in checks.check_model_table(df).collect()}
    assert got == {"missing_columns": 1, "leaked_columns": 2, "bad_target": 1}
    ok = spark.createDataFrame([dict({f: 0.0 for f in FEATURES}, is_pass=v, data_split="train") for v in (0, 1)])
    assert {r.violations for r in checks.check_model_table(ok).collect()} == {0}
