"""Physical-plan properties that matter at scale, and equal results of equivalent operators."""

from __future__ import annotations

import re

from conftest import sf_dir
from touchline.functions.columns import number_element
from touchline.operators import features, frames
from touchline.plans import alignment, evaluation, stages
from touchline.sources import tables


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hash_exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


def test_training_table_shuffles_frames_once(spark):
    plan = executed_plan(stages.training_table(spark, sf_dir("sf0.01")))
    keyed = hash_exchanges(plan)
    by_period = [k for k in keyed if re.match(r"match_id#\d+, period#\d+, \d+$", k)]
    assert len(by_period) == 1, keyed
    assert all(re.match(r"match_id#\d+, \d+$", k) for k in keyed if k not in by_period), keyed
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_labels_shuffle_once(spark):
    keyed = hash_exchanges(executed_plan(stages.labels(spark, sf_dir("sf0.01"))))
    assert len([k for k in keyed if "period" in k]) == 1, keyed


def test_python_only_in_greedy_steps(spark):
    plan = executed_plan(evaluation.event_metrics(spark, sf_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    plan = executed_plan(evaluation.threshold_sweep(spark, sf_dir("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_prunes_columns(spark):
    plan = executed_plan(stages.labels(spark, sf_dir("sf0.01")))
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    frame_scans = [s for s in scans if "match_clock#" in s]
    assert frame_scans, scans
    assert all("data#" not in s and "cam#" not in s and "ball#" not in s for s in frame_scans), frame_scans


def test_proximity_fold_equals_sorted_list(spark):
    tf = tables.tracking_frames(spark, sf_dir("odd"))
    raw = tf.select("match_id", "line_no", "data", number_element("ball", 0).alias("ball_x"),
                    number_element("ball", 1).alias("ball_y"))
    folded = features.proximity(raw).drop("data", "ball_x", "ball_y")
    listed = features.closest_players(frames.frame_table(tf)).select(*folded.columns)
    assert folded.exceptAll(listed).count() == 0
    assert listed.exceptAll(folded).count() == 0


def test_wide_view_shuffles_wide_lines_by_line(spark):
    plan = alignment.wide_master_view(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join " in line)
    assert "line_no" in last_join and "event_seq" not in last_join


def test_class_scores_are_chosen_before_the_shuffle(spark, monkeypatch):
    from touchline.sources import store

    monkeypatch.setattr(store, "cut_lineage", lambda df: df)
    plan = evaluation._class_predictions(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    shuffle = plan.index("RepartitionByExpression")
    assert "= event)" in plan[shuffle:] and "= event)" not in plan[:shuffle]
