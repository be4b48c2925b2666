"""Queries without a SQL restatement, against small made-up rows or plain Python over the same tables."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from test_event_metrics import pass_rows, pooled
from touchline.constants import CATEGORICAL_FEATURES, CLASS_NMS_THRESHOLDS, FEATURES
from touchline.operators import profile
from touchline.plans import alignment, checks, evaluation, features, profiling, stages
from touchline.sources import tables

SMALL = "sf0.001"


def test_frame_table_lists_players_by_team(spark, tmp_path):
    player = "array<struct<id:string,x:double,y:double,vis:boolean>>"
    # Made-up lines: team keys sort as text, NaN and short positions are missing.
    rows = [("m", 2, 1, 7, 0.5, [0, 1], [1.0, math.nan, 3.0], {"9": [("a", 1.0, math.nan, True)], "10": [("b", 2.0, 2.0, None), ("c", 3.0, 3.0, True)]}, None),
            ("m", 3, 1, 8, 0.6, [0, 1], [1.0, 2.0], None, [[0.0, 1.0]])]
    spark.createDataFrame(rows, "match_id string, line_no bigint, period int, frame bigint, Videotimestamp double, match_clock array<int>, "
                                f"ball array<double>, data map<string,{player}>, cam array<array<double>>").write.parquet(f"{tmp_path}/tracking_frames.parquet")
    first, second = features.build_frame_table(spark, str(tmp_path)).orderBy("line_no").collect()
    assert (first.ball_x, first.ball_y, first.ball_z, first.player_count, first.visible_player_count) == (1.0, None, 3.0, 3, 2)
    assert [tuple(p) for p in first.players] == [("10", "b", 2.0, 2.0, False), ("10", "c", 3.0, 3.0, True), ("9", "a", 1.0, None, True)]
    assert (second.ball_y, second.ball_z, second.player_count, second.players) == (2.0, None, 0, [])


def test_field_census_reads_first_lines(spark):
    rows = [("a", 5, 1, [1.0]), ("a", 9, None, [1.0, 2.0, 3.0]), ("b", 2, None, [1.0, 2.0]), ("b", 3, 7, None)]
    found = {r.field: r for r in profile.frame_field_census(
        spark.createDataFrame(rows, "match_id string, line_no bigint, period int, ball array<double>")).collect()}
    assert (found["period"].matches, found["period"].example, found["period"].max_nested_size) == (1, "1", None)
    assert (found["ball"].matches, found["ball"].max_nested_size, found["ball"].example) == (2, 2, "[1.0]")


def test_approximate_quantiles_are_near_their_ranks(spark):
    d = sf_dir("sf0.01")
    distances = {}
    for r in stages.master(spark, d).where("event_type_name is not null").collect():
        distances.setdefault(r.match_id, []).append(r.nearest_timestamp_distance_sec)
    found = profiling.approx_join_quantiles(spark, d).collect()
    assert {r.match_id for r in found} >= distances.keys() != set()
    for r in found:
        own = sorted(distances.get(r.match_id, []))
        assert r.attached == len(own)
        for share, value in ((0.5, r.approx_median), (0.95, r.approx_p95)):
            if own:
                low, high = sum(x < value for x in own), sum(x <= value for x in own)
                assert value in own and low - 1 - 0.01 * len(own) <= share * len(own) <= high + 1 + 0.01 * len(own)


def test_raw_profile_repeats_its_parts(spark):
    d = sf_dir(SMALL)
    found = {(r.section, r.key, r.metric): r.value for r in profiling.raw_profile(spark, d).collect()}
    assert len({section for section, _, _ in found}) == (9 if profiling.shot_summary(spark, d).isEmpty() else 10)
    for r in profiling.ball_coverage(spark, d).collect():
        assert found["ball_coverage", r.match_id, "frames"] == r.frames
        assert found["ball_coverage", r.match_id, "pct_with_ball"] == r.pct_with_ball


def test_feature_matrix_and_stored_splits(spark, tmp_path):
    d = sf_dir("sf0.01")
    table = {(r.match_id, r.line_no): r for r in features.training_table(spark, d).collect()}
    matrix = features.feature_matrix(spark, d).collect()
    assert {(r.match_id, r.line_no) for r in matrix} == table.keys() and len(matrix) == len(table)
    for r in matrix[::50]:
        for name, value in zip(FEATURES, r.features.toArray()):
            if name not in CATEGORICAL_FEATURES:
                assert value == float(table[r.match_id, r.line_no][name] or 0)
    for _ in range(2):  # writing again replaces what was there
        stored = features.split_table_io(spark, d, str(tmp_path / "splits")).collect()
        counts = Counter(r.data_split for r in table.values() if r.data_split != "unassigned")
        assert {r.data_split: r.rows for r in stored} == counts
    back = features.read_split(spark, str(tmp_path / "splits"), "train").select("match_id", "line_no").collect()
    assert sorted(map(tuple, back)) == sorted(k for k, r in table.items() if r.data_split == "train")


def test_changed_summary_or_row_is_a_violation(spark, tmp_path):
    d, out = sf_dir(SMALL), str(tmp_path / "stages")
    alignment.build_outputs(spark, d, out, with_labels=False)

    def found(folder):
        return {r["check"]: r.violations for r in checks.check_master_table(spark, d, folder).collect()}

    assert found(out)["summary_mismatch"] == found(out)["distance_misplaced"] == found(out)["bad_type"] == 0
    changed = str(tmp_path / "changed")
    master, summary = alignment.stored_master(spark, out), spark.read.schema(alignment.SUMMARY_SCHEMA).parquet(f"{out}/join_summary")
    event = master.where("event_id is not null").first()
    hit = (F.col("match_id") == event.match_id) & (F.col("line_no") == event.line_no)
    master.select(*[F.when(~hit, F.col(c)).alias(c) if c.startswith("event_") else F.col(c) for c in master.columns]).write.parquet(f"{changed}/master")
    summary.write.parquet(f"{changed}/join_summary")
    assert (found(changed)["summary_mismatch"], found(changed)["distance_misplaced"]) == (1, 1)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_pass_evaluation_uses_the_tuned_point_and_writes_a_report(spark, tmp_path, folder):
    report = str(tmp_path / "report")
    found = evaluation.evaluate_pass_detector(spark, sf_dir(folder), report).collect()
    chosen = evaluation.tune_nms(spark, sf_dir(folder)).where("chosen = 1").first()
    want = pooled(pass_rows(spark, folder), chosen.threshold, chosen.window_sec)
    assert {r.data_split for r in found} == {"validation", "test"}
    for r in found:
        assert (r.threshold, r.window_sec) == (chosen.threshold, chosen.window_sec)
        assert [r.true_events, r.detections, r.tp] == want[r.data_split]
    written = [json.loads(r.value) for r in spark.read.text(report).collect()]
    assert sorted((w["data_split"], w["tp"]) for w in written) == sorted((r.data_split, r.tp) for r in found)


def test_event_evaluation_reports_each_class_at_its_tuned_point(spark, tmp_path):
    d = sf_dir("odd")
    found = evaluation.evaluate_event_detector(spark, d, str(tmp_path / "report")).collect()
    chosen = {r.class_id: (r.threshold, r.window_sec) for r in evaluation.tune_nms_per_class(spark, d).where("chosen = 1").collect()}
    assert {r.class_id: (r.threshold, r.window_sec) for r in found} == chosen and len(chosen) == 7
    assert all(r.threshold in CLASS_NMS_THRESHOLDS for r in found)
    rows = evaluation.event_predictions(spark, d).where("data_split = 'test' and class_id >= 1").collect()
    for r in found:
        own = [(0, x.match_id, x.period, x.frame, x.time_sec, x.score, x.is_true) for x in rows if x.class_id == r.class_id]
        assert [r.true_events, r.detections, r.tp] == pooled(own, r.threshold, r.window_sec)[0]
