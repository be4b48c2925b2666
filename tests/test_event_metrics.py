"""Event-level queries against a plain-Python evaluation of the same predictions."""

from __future__ import annotations

from collections import defaultdict

import pytest

from conftest import sf_dir
from test_temporal import brute_match, brute_nms
from touchline.constants import CLASS_NMS_THRESHOLDS, NMS_WINDOWS_SEC, PASS_NMS_THRESHOLDS
from touchline.plans import evaluation


def clusters(times, gap=1.0):
    out, cur = [], []
    for t in sorted(times):
        if cur and t - cur[-1] > gap:
            out.append(cur)
            cur = []
        cur.append(t)
    if cur:
        out.append(cur)
    med = []
    for c in out:
        n = len(c)
        med.append(c[n // 2] if n % 2 else (c[n // 2 - 1] + c[n // 2]) / 2)
    return med


def pooled(rows, threshold, window, tol=1.0):
    """rows: (group, match, period, frame, time, score, truth) -> per group (true, det, tp)."""
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r[0], r[1], r[2])].append(r)
    out = defaultdict(lambda: [0, 0, 0])
    for (g, _m, _p), rs in by_key.items():
        truth = clusters([r[4] for r in rs if r[6] == 1 and r[4] is not None])
        kept = brute_nms([(r[4], r[5], r[3]) for r in rs], threshold, window)
        dets = sorted((r[4], r[3]) for r in rs if r[3] in kept and r[4] is not None and r[5] is not None
                      and r[5] > threshold)
        out[g][0] += len(truth)
        out[g][1] += len(dets)
        out[g][2] += brute_match(dets, truth, tol)
    return out


def pass_rows(spark, folder):
    pf = evaluation.pass_predictions(spark, sf_dir(folder)).collect()
    return [(r.data_split, r.match_id, r.period, r.frame, r.time_sec, r.score, r.is_true) for r in pf]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_metrics(spark, folder):
    want = pooled(pass_rows(spark, folder), 0.5, 1.0)
    got = {r.data_split: (r.true_events, r.detections, r.tp)
           for r in evaluation.event_metrics(spark, sf_dir(folder)).collect()}
    for split, (t, d, tp) in want.items():
        assert got[split] == (t, d, tp), split


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tune_nms(spark, folder):
    rows = [r for r in pass_rows(spark, folder) if r[0] == "validation"]
    got = {(r.threshold, r.window_sec): (r.detections, r.tp, r.chosen)
           for r in evaluation.tune_nms(spark, sf_dir(folder)).collect()}
    assert len(got) == len(PASS_NMS_THRESHOLDS) * len(NMS_WINDOWS_SEC)
    assert sum(v[2] for v in got.values()) == 1
    for t in PASS_NMS_THRESHOLDS:
        for w in NMS_WINDOWS_SEC:
            _true, det, tp = pooled(rows, t, w)["validation"]
            assert got[(t, w)][:2] == (det, tp), (t, w)


@pytest.mark.parametrize("folder", ["odd"])
def test_tune_nms_per_class(spark, folder):
    ep = evaluation.event_predictions(spark, sf_dir(folder)).where("data_split = 'validation' AND class_id >= 1")
    rows = [(r.class_id, r.match_id, r.period, r.frame, r.time_sec, r.score, r.is_true) for r in ep.collect()]
    got = {(r.class_id, r.threshold, r.window_sec): (r.detections, r.tp)
           for r in evaluation.tune_nms_per_class(spark, sf_dir(folder)).collect()}
    for t in CLASS_NMS_THRESHOLDS:
        for w in NMS_WINDOWS_SEC:
            want = pooled(rows, t, w)
            for c in range(1, 8):
                _tr, det, tp = want.get(c, (0, 0, 0))
                assert got[(c, t, w)] == (det, tp), (c, t, w)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_match_detections(spark, folder):
    rows = pass_rows(spark, folder)
    by_period = defaultdict(list)
    for r in rows:
        by_period[(r[1], r[2])].append(("x",) + r[1:])
    got = {(r.match_id, r.period): (r.true_events, r.detections, r.tp)
           for r in evaluation.match_detections(spark, sf_dir(folder)).collect()}
    for key, rs in by_period.items():
        t, d, tp = pooled(rs, 0.5, 1.0)["x"]
        if t or d:
            assert got[key] == (t, d, tp), key
        else:
            assert key not in got


def test_class_detections_use_tuned_point(spark):
    d = sf_dir("odd")
    chosen = {r.class_id: (r.threshold, r.window_sec) for r in
              evaluation.tune_nms_per_class(spark, d).where("chosen = 1").collect()}
    ep = evaluation.event_predictions(spark, d).where("class_id >= 1").collect()
    by_key = defaultdict(list)
    for r in ep:
        by_key[(r.class_id, r.match_id, r.period)].append((r.time_sec, r.score, r.frame))
    want = set()
    for (c, m, p), rs in by_key.items():
        t, w = chosen[c]
        want |= {(c, m, p, f) for f in brute_nms(rs, t, w)}
    got = {(r.class_id, r.match_id, r.period, r.frame) for r in evaluation.class_detections(spark, d).collect()}
    assert got == want
