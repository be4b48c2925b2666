"""Large periods processed in segments give the same rows as one window per period."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from touchline.operators import split_periods
from touchline.plans import stages


def same_rows(a, b):
    b = b.select(*a.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder,segment_sec,segment_frames", [("sf0.01", 5.0, 37), ("odd", 0.7, 3)])
def test_segmented_equals_whole(spark, monkeypatch, folder, segment_sec, segment_frames):
    monkeypatch.setattr(split_periods, "SEGMENT_SEC", segment_sec)
    monkeypatch.setattr(split_periods, "SEGMENT_FRAMES", segment_frames)
    d = sf_dir(folder)
    assert stages.large_periods(spark, d) is None
    assert stages.large_periods(spark, d, min_rows=0) is not None
    same_rows(stages.master(spark, d, min_rows=0), stages.master(spark, d))
    same_rows(stages.labels(spark, d, min_rows=0), stages.labels(spark, d))
    whole = stages.training_table(spark, d)
    split = stages.training_table(spark, d, min_rows=0).select(*whole.columns)
    same_rows(split, whole)


def test_only_large_periods_take_the_segmented_path(spark, monkeypatch):
    monkeypatch.setattr(split_periods, "SEGMENT_SEC", 5.0)
    monkeypatch.setattr(split_periods, "SEGMENT_FRAMES", 37)
    d = sf_dir("sf0.01")
    mixed = stages.training_table(spark, d, min_rows=1000)
    whole = stages.training_table(spark, d)
    same_rows(mixed.select(*whole.columns), whole)


@pytest.mark.parametrize("folder", ["odd"])
def test_prediction_frame_with_large_periods(spark, monkeypatch, folder):
    from touchline.plans import evaluation

    monkeypatch.setattr(split_periods, "SEGMENT_SEC", 5.0)
    monkeypatch.setattr(split_periods, "SEGMENT_FRAMES", 37)
    d = sf_dir(folder)
    same_rows(evaluation.prediction_frame(spark, d, min_rows=0), evaluation.prediction_frame(spark, d))


def test_previous_row_queries_with_large_periods(spark, monkeypatch):
    from touchline.plans import features, profiling

    monkeypatch.setattr(split_periods, "SEGMENT_SEC", 0.7)
    monkeypatch.setattr(split_periods, "SEGMENT_FRAMES", 3)
    d = sf_dir("odd")
    for query in (features.label_transitions, features.frame_gap_audit):
        same_rows(query(spark, d, min_rows=0), query(spark, d))
    split = profiling.approx_ball_speed_percentiles(spark, d, min_rows=0).select("match_id", "period", "steps")
    whole = profiling.approx_ball_speed_percentiles(spark, d).select("match_id", "period", "steps")
    same_rows(split, whole)


def test_stride_positions_with_large_periods(spark, monkeypatch):
    from touchline.plans import features

    monkeypatch.setattr(split_periods, "SEGMENT_FRAMES", 3)
    d = sf_dir("odd")
    same_rows(features.stride_sample(spark, d, min_rows=0), features.stride_sample(spark, d))
    same_rows(stages.sampled_labels(spark, d, min_rows=0), stages.sampled_labels(spark, d))


def test_true_events_and_event_metrics_with_large_periods(spark, monkeypatch):
    from touchline.plans import evaluation

    monkeypatch.setattr(split_periods, "SEGMENT_SEC", 5.0)
    monkeypatch.setattr(split_periods, "SEGMENT_FRAMES", 37)
    d = sf_dir("odd")
    same_rows(evaluation.cluster_true_events(spark, d, min_rows=0), evaluation.cluster_true_events(spark, d))
    same_rows(evaluation.event_metrics(spark, d, min_rows=0), evaluation.event_metrics(spark, d))


def test_memory_of_a_task_does_not_grow_with_the_tables(spark):
    """A period of several hours is cut, and more lines make more tasks instead of larger ones."""
    match = F.when(F.col("id") < 210_000, "long").otherwise(F.concat(F.lit("m"), (F.col("id") / 30_000).cast("int")))
    lines = spark.range(2_100_000).select(match.alias("match_id"), F.lit(1).alias("period"))
    large = split_periods.find_large_periods(lines)
    assert [tuple(r) for r in large.collect()] == [("long", 1)]
    assert split_periods.tasks_for(lines) == (21 if spark.sparkContext.defaultParallelism < 21 else None)
