"""Greedy suppression, greedy matching and clustering against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.operators import temporal


def brute_nms(rows, threshold, window):
    """Reference greedy suppression: scan candidates best first, compare with every kept row."""
    cand = [r for r in rows if r[1] is not None and r[0] is not None and r[1] > threshold]
    cand.sort(key=lambda r: (-r[1], r[0], r[2]))
    kept = []
    for r in cand:
        if all(abs(k[0] - r[0]) > window for k in kept):
            kept.append(r)
    return {r[2] for r in kept}


def brute_match(dets, truth, tol):
    used = [False] * len(truth)
    order = sorted(truth)
    tp = 0
    for d in sorted(dets):
        best, best_dist = -1, None
        for j, t in enumerate(order):
            if used[j]:
                continue
            dist = abs(t - d[0])
            if dist <= tol and (best_dist is None or dist < best_dist):
                best, best_dist = j, dist
        if best >= 0:
            used[best] = True
            tp += 1
    return tp


times = st.lists(st.tuples(st.integers(0, 60).map(lambda v: v / 10.0), st.integers(0, 20).map(lambda v: v / 20.0)),
                 max_size=40)


@settings(max_examples=200, deadline=None)
@given(times, st.sampled_from([0.25, 0.5]), st.sampled_from([0.3, 1.0, 1.5]))
def test_suppression_matches_brute_force(rows, threshold, window):
    data = [(t, s, i) for i, (t, s) in enumerate(rows)]
    t = np.array([r[0] for r in data], dtype=float)
    s = np.array([r[1] for r in data], dtype=float)
    f = np.array([r[2] for r in data], dtype=float)
    kept = temporal.greedy_suppression(t, s, f, threshold, window)
    assert {int(i) for i in np.nonzero(kept)[0]} == brute_nms(data, threshold, window)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 80).map(lambda v: v / 10.0), max_size=25),
       st.lists(st.integers(0, 80).map(lambda v: v / 10.0), max_size=25))
def test_matching_matches_brute_force(dets, truth):
    d = np.array(dets, dtype=float)
    fr = np.arange(len(dets), dtype=float)
    got = temporal.greedy_match_count(d, fr, np.array(truth, dtype=float), 1.0)
    assert got == brute_match([(x, i) for i, x in enumerate(dets)], truth, 1.0)


def test_suppressed_rows_suppress_nothing():
    # Times 0.0, 0.9, 1.8 with falling scores: 0.9 is suppressed by 0.0, so 1.8 survives.
    t = np.array([0.0, 0.9, 1.8])
    s = np.array([0.9, 0.8, 0.7])
    kept = temporal.greedy_suppression(t, s, np.arange(3.0), 0.5, 1.0)
    assert kept.tolist() == [True, False, True]


def test_temporal_nms_on_spark_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for period in (1, 2):
        for frame in range(300):
            t = None if frame % 97 == 0 else round(frame * 0.5 + rng.normal() * 0.01, 3)
            rows.append(("m1", period, frame, t, float(np.round(rng.random(), 2))))
    df = spark.createDataFrame(rows, "match_id string, period int, frame bigint, time_sec double, score double")
    got = {(r.period, r.frame) for r in temporal.temporal_nms(df, ["match_id", "period"], 0.5, 1.0)
           .where("kept = 1").collect()}
    want = set()
    for period in (1, 2):
        data = [(r[3], r[4], r[2]) for r in rows if r[1] == period]
        want |= {(period, f) for f in brute_nms(data, 0.5, 1.0)}
    assert got == want


def test_cluster_true_events_gap_is_strict(spark):
    # Gaps of exactly 1.0 stay in one event; 1.1 starts a new one.  Made-up times.
    rows = [("m", 1, t) for t in (0.0, 1.0, 2.0, 3.1, 3.2)] + [("m", 2, 5.0)]
    df = spark.createDataFrame(rows, "match_id string, period int, time_sec double")
    got = sorted(tuple(r) for r in temporal.cluster_true_events(df, ["match_id", "period"]).collect())
    assert got == [("m", 1, 1.0, 0.0, 2.0, 3), ("m", 1, 3.1500000000000004, 3.1, 3.2, 2), ("m", 2, 5.0, 5.0, 5.0, 1)]


def test_match_grid_counts_groups_with_one_side(spark):
    det = spark.createDataFrame([("m", 1, 0.5, 1.0, 10.0, 1)],
                                "match_id string, period int, threshold double, window_sec double, time_sec double, "
                                "frame bigint")
    truth = spark.createDataFrame([("m", 1, 10.4), ("m", 2, 3.0)], "match_id string, period int, true_event_time double")
    got = sorted(tuple(r) for r in temporal.match_grid(det, truth, ["match_id", "period"], [(0.5, 1.0)]).collect())
    assert got == [("m", 1, 0.5, 1.0, 1, 1, 1), ("m", 2, 0.5, 1.0, 1, 0, 0)]


def test_nearest_asof_matches_pandas(spark):
    from touchline.operators.asof import nearest_asof

    rng = np.random.default_rng(5)
    left = pd.DataFrame({"k": rng.integers(0, 3, 300), "t": np.round(rng.random(300) * 50, 1), "id": range(300)})
    right = pd.DataFrame({"k": rng.integers(0, 3, 200), "rt": np.round(rng.random(200) * 50, 1),
                          "seq": range(200)})
    ldf = spark.createDataFrame(left.astype({"k": "int64"}))
    rdf = spark.createDataFrame(right.astype({"k": "int64"}))
    got = nearest_asof(ldf, rdf, ["k"], "t", "rt", ["seq"], ["seq"]).select(
        "id", F.col("nearest.seq").alias("seq"), "distance").toPandas().set_index("id").sort_index()
    for _, row in left.iterrows():
        cands = right[right.k == row.k]
        if cands.empty:
            assert pd.isna(got.loc[row.id, "seq"])
            continue
        d = (cands.rt - row.t).abs()
        best = d.min()
        back = cands[(d == best) & (cands.rt <= row.t)].sort_values(["rt", "seq"])
        pick = back.iloc[-1] if len(back) else cands[d == best].sort_values(["rt", "seq"]).iloc[0]
        assert got.loc[row.id, "seq"] == pick.seq
        assert abs(got.loc[row.id, "distance"] - best) < 1e-9


def scored_run(n, seed, ramp=0.0):
    """An unbroken run of candidates twice a second with scores made up at random."""
    rng = np.random.default_rng(seed)
    times = np.round(np.arange(n) * 0.5 + rng.integers(0, 3, n) * 0.1, 1)
    scores = np.round(rng.random(n) * (1 - ramp) + ramp * np.arange(n) / n, 4)
    return pd.DataFrame({"match_id": "m", "period": 1, "frame": range(n), "time_sec": times, "score": scores})


def test_long_run_is_suppressed_in_segments(spark, monkeypatch):
    rows = scored_run(100_000, 1)
    settle_in_rounds = temporal.settle_in_rounds

    def bounded(rows, keys, time_col, reach, settle):
        def settle_few(pdf, first, last):
            assert len(pdf) < 2000  # a segment and its surroundings, of a run of 100,000
            return settle(pdf, first, last)
        return settle_in_rounds(rows, keys, time_col, reach, settle_few)

    monkeypatch.setattr(temporal, "settle_in_rounds", bounded)
    kept = temporal.temporal_nms(spark.createDataFrame(rows), ["match_id", "period"], -1.0, 1.5).where("kept = 1")
    want = temporal.greedy_suppression(*(rows[c].to_numpy(float) for c in ("time_sec", "score", "frame")), -1.0, 1.5)
    assert {r.frame for r in kept.select("frame").collect()} == set(np.flatnonzero(want).tolist())


def test_decisions_pass_through_many_segments(spark, monkeypatch):
    monkeypatch.setattr(temporal, "SEGMENT_SEC", 10.0)
    monkeypatch.setattr(temporal, "SIGHT", 2)
    level = scored_run(150, 2).assign(score=0.5, period=2)  # each decision hangs on the one before it
    rows = pd.concat([scored_run(150, 3, ramp=0.9), level])
    found = temporal.temporal_nms(spark.createDataFrame(rows), ["match_id", "period"], 0.0, 1.0).where("kept = 1").collect()
    for period, own in rows.groupby("period"):
        assert {r.frame for r in found if r.period == period} == brute_nms(
            list(own[["time_sec", "score", "frame"]].itertuples(index=False)), 0.0, 1.0)


def test_matching_in_segments_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(temporal, "SEGMENT_SEC", 5.0)
    monkeypatch.setattr(temporal, "SIGHT", 2)
    rng = np.random.default_rng(4)
    keys, grid = ["match_id", "period"], [(0.1, 1.0), (0.2, 1.0)]
    det = pd.DataFrame([("m", p, t, 1.0, round(x * 0.7 + rng.integers(0, 4) * 0.1, 1), x)
                        for p in (1, 2) for t, _ in grid for x in range(120)],
                       columns=["match_id", "period", "threshold", "window_sec", "time_sec", "frame"])
    truth = pd.DataFrame([("m", p, round(x * 0.8 + rng.integers(0, 5) * 0.1, 1)) for p in (1, 3) for x in range(100)],
                         columns=["match_id", "period", "true_event_time"])
    got = {(r.period, r.threshold): (r.true_events, r.detections, r.tp) for r in temporal.match_grid(
        spark.createDataFrame(det), spark.createDataFrame(truth), keys, grid).collect()}
    assert len(got) == 6
    for (period, threshold), found in got.items():
        own = det[(det.period == period) & (det.threshold == threshold)]
        true = truth[truth.period == period].true_event_time.tolist()
        assert found == (len(true), len(own), brute_match(list(zip(own.time_sec, own.frame)), true, 1.0))
