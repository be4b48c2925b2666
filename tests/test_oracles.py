"""Every query with a DuckDB restatement agrees with it on the test tables.

The restatements are written in a different form from the Spark plans (for
example as explicit candidate pairs ranked per row instead of running windows),
so agreement checks the semantics rather than the code.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import sf_dir
from oracle import assert_same, duck

CASES = [
    ("alignment", "event_clock"),
    ("alignment", "filter_event_types"),
    ("alignment", "frames_per_action_kind"),
    ("alignment", "master_join"),
    ("alignment", "nearest_frame_join"),
    ("alignment", "one_event_per_frame"),
    ("alignment", "pre_training_table"),
    ("alignment", "tracking_clock"),
    ("features", "assign_splits"),
    ("features", "ball_displacement"),
    ("features", "ball_positions"),
    ("features", "ball_step"),
    ("features", "camera_points"),
    ("features", "class_balance"),
    ("features", "class_weights"),
    ("features", "closest_change_flags"),
    ("features", "closest_players"),
    ("features", "encode_targets"),
    ("features", "first_differences"),
    ("features", "frame_gap_audit"),
    ("features", "label_distribution"),
    ("features", "label_transitions"),
    ("features", "missing_flags"),
    ("features", "player_positions"),
    ("features", "ratio_features"),
    ("features", "rolling_speed"),
    ("features", "split_summary"),
    ("features", "stride_sample"),
    ("features", "time_slice"),
    ("evaluation", "binary_metrics"),
    ("evaluation", "classification_report"),
    ("evaluation", "cluster_true_events"),
    ("evaluation", "confusion_matrix"),
    ("evaluation", "prediction_frame"),
    ("evaluation", "roc_auc"),
    ("evaluation", "roc_curve"),
    ("evaluation", "threshold_sweep"),
    ("profiling", "asset_inventory"),
    ("profiling", "null_profile"),
    ("profiling", "ball_coverage"),
    ("profiling", "coerce_coordinates"),
    ("profiling", "coordinate_ranges"),
    ("profiling", "coordinate_stats"),
    ("profiling", "duplicate_events"),
    ("profiling", "enrich_event_types"),
    ("profiling", "first_examples"),
    ("profiling", "join_summary"),
    ("profiling", "outcome_rates"),
    ("profiling", "outcome_variability"),
    ("profiling", "paired_matches"),
    ("profiling", "period_clock_spans"),
    ("profiling", "player_id_overlap"),
    ("profiling", "player_visibility"),
    ("profiling", "read_event_types"),
    ("profiling", "read_match_headers"),
    ("profiling", "sampling_rate"),
    ("profiling", "shot_summary"),
    ("profiling", "team_event_crosstab"),
    ("profiling", "team_rosters"),
    ("profiling", "top_values"),
    ("checks", "check_row_counts"),
    ("checks", "check_splits"),
]


@pytest.fixture(scope="module")
def connections():
    return {name: duck(sf_dir(name)) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query", CASES)
def test_query_matches_restatement(spark, connections, folder, module, query):
    mod = importlib.import_module(f"touchline.plans.{module}")
    assert_same(getattr(mod, query)(spark, sf_dir(folder)), connections[folder], getattr(mod, f"{query.upper()}_SQL"))
