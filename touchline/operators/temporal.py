"""Time-series steps of event-level evaluation.

Clustering positive frames into true events is a sessionisation and stays in
Spark (``lag`` and a running sum).  Greedy suppression and greedy matching
depend on their own earlier decisions, so no window expresses them.  They are
settled in rounds over short segments of time: each segment also sees some rows
beyond its borders and decides every row whose outcome doesn't hang on what
lies out of sight.  Rows left open go into another round, which knows what the
segments next to them have decided.  No task ever holds a whole period.
"""

from __future__ import annotations

import bisect
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import CLUSTER_GAP_SEC, MATCH_TOLERANCE_SEC

# The grouped pandas functions below travel to the executors by value, so the
# Python workers need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- clustering


def cluster_true_events(positives: DataFrame, keys: Sequence[str], time_col: str = "time_sec",
                        max_gap_sec: float = CLUSTER_GAP_SEC, large: DataFrame | None = None) -> DataFrame:
    """Group positive rows into events: a gap above ``max_gap_sec`` starts a new one.

    Returns per event its median, first and last time and row count.  Rows with
    a null time are ignored.  The gap is a double difference, compared
    strictly.  An event is identified by its first time (the last start at or
    before each row), so ``large`` periods (see ``split_periods``) can be
    sessionised segment by segment.
    """
    from touchline.operators import split_periods

    keys = list(keys)
    rows = positives.where(F.col(time_col).isNotNull()).select(*keys, F.col(time_col).alias("_t"))
    prev = split_periods.previous_row(rows, large, ["_t"], ["_t"], keys=keys)
    starts = prev.withColumn("_start_here", F.when(
        F.col("prev__t").isNull() | (F.col("_t") - F.col("prev__t") > F.lit(float(max_gap_sec))), F.col("_t")))
    started = split_periods.running_last(starts.drop("prev__t"), large, ["_t"], "_start_here", "_start",
                                         keys=keys)
    return started.groupBy(*keys, "_start").agg(
        F.median("_t").alias("true_event_time"),
        F.min("_t").alias("true_start_time"),
        F.max("_t").alias("true_end_time"),
        F.count(F.lit(1)).alias("true_frames"),
    ).drop("_start")


SEGMENT_SEC = 600.0  # time that one task settles at once
SIGHT = 16  # a segment sees this many times the reach of a decision beyond its borders
SLACK = 1e-6  # seconds; keeps rounding from hiding a neighbour behind the border of sight


def settle_in_rounds(rows: DataFrame, keys: Sequence[str], time_col: str, reach: float,
                     settle: Callable[[pd.DataFrame, float, float], pd.DataFrame]) -> DataFrame:
    """Settle every row of ``rows``, whose boolean column ``open`` tells what is left to do.

    ``settle`` gets the rows of a segment and its surroundings, with the first
    and last time in sight, and closes the rows that it can decide.  A decision
    depends on earlier ones within ``reach`` seconds.  Every round settles at
    least the first open segment of a period; usually one round is enough.
    """
    from touchline.sources import store

    keys, columns, schema = list(keys), rows.columns, rows.schema
    sight = SIGHT * reach
    width = max(SEGMENT_SEC, 4 * sight)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        segment = int(pdf["_segment"].iloc[0])
        own = (pdf["_own"] == segment).to_numpy()
        return settle(pdf[columns], segment * width - sight, (segment + 1) * width + sight)[own]

    own = F.floor(F.col(time_col) / F.lit(width)).cast("long")
    inside = F.col(time_col) - F.col("_own") * F.lit(width)
    seen_by = F.array(F.col("_own"), F.when(inside <= sight, F.col("_own") - 1),
                      F.when(inside >= width - sight, F.col("_own") + 1))
    while True:
        spread = rows.withColumn("_own", own).withColumn("_segment", F.explode(F.array_compact(seen_by)))
        rows = store.cut_lineage(spread.groupBy(*keys, "_segment").applyInPandas(run, schema))
        if rows.where("open").isEmpty():
            return rows.drop("open")


# ----------------------------------------------------------------- suppression

UNDECIDED, KEPT, REMOVED = 0, 1, 2


def near(sorted_times: list[float], t: float, window_sec: float) -> bool:
    """Whether one of ``sorted_times`` lies within ``window_sec`` (inclusive) of ``t``."""
    at = bisect.bisect_left(sorted_times, t)
    return ((at < len(sorted_times) and abs(sorted_times[at] - t) <= window_sec)
            or (at > 0 and abs(sorted_times[at - 1] - t) <= window_sec))


def settle_suppression(times: np.ndarray, order: np.ndarray, fates: np.ndarray, window_sec: float,
                       first: float = -np.inf, last: float = np.inf) -> np.ndarray:
    """Decide candidates in ``order`` (best first) where everything that bears on them is in sight.

    A candidate is removed if a kept one lies within the window.  It stays
    undecided if a better undecided one does, or if the window reaches out of
    ``first`` to ``last``.  Otherwise it is kept.  Removed ones remove nothing.
    """
    fates = fates.copy()
    kept, undecided = sorted(times[fates == KEPT].tolist()), []
    for i in order[fates[order] == UNDECIDED]:
        t = times[i]
        if near(kept, t, window_sec):
            fates[i] = REMOVED
        elif t - window_sec <= first + SLACK or t + window_sec >= last - SLACK or near(undecided, t, window_sec):
            bisect.insort(undecided, t)
        else:
            bisect.insort(kept, t)
            fates[i] = KEPT
    return fates


def best_first(times: np.ndarray, scores: np.ndarray, frames: np.ndarray) -> np.ndarray:
    """Order of suppression: best score, then the earlier time, then the lower frame."""
    return np.lexsort((frames, times, -scores))


def greedy_suppression(times: np.ndarray, scores: np.ndarray, frames: np.ndarray, threshold: float,
                       window_sec: float) -> np.ndarray:
    """Kept flags of greedy non-maximum suppression over a whole series; candidates score above ``threshold``."""
    kept = np.zeros(len(times), dtype=bool)
    found = np.flatnonzero((scores > threshold) & ~np.isnan(times) & ~np.isnan(scores))
    order = best_first(times[found], scores[found], frames[found])
    kept[found] = settle_suppression(times[found], order, np.zeros(len(found), np.int8), window_sec) == KEPT
    return kept


def suppress(candidates: DataFrame, keys: Sequence[str], windows: Sequence[float], time_col: str = "time_sec",
             score_col: str = "score", frame_col: str = "frame") -> DataFrame:
    """Add ``fates`` to candidates with a time: for each window, 1 where it keeps the row and 2 where it removes it."""
    def settle(pdf: pd.DataFrame, first: float, last: float) -> pd.DataFrame:
        times, scores, frames = (pdf[c].to_numpy("float64", na_value=np.nan) for c in (time_col, score_col, frame_col))
        order, fates = best_first(times, scores, frames), np.stack(pdf["fates"]).astype(np.int8)
        for i, window in enumerate(windows):
            fates[:, i] = settle_suppression(times, order, fates[:, i], window, first, last)
        return pdf.assign(fates=list(fates.astype(np.int32)), open=(fates == UNDECIDED).any(axis=1))

    rows = candidates.withColumn("fates", F.array(*[F.lit(UNDECIDED)] * len(windows))).withColumn("open", F.lit(True))
    return settle_in_rounds(rows, keys, time_col, max(windows), settle)


def is_candidate(score_col: str, time_col: str, threshold: float) -> Column:
    return F.coalesce((F.col(score_col) > F.lit(float(threshold))) & ~F.isnan(score_col) & F.col(time_col).isNotNull()
                      & ~F.isnan(time_col), F.lit(False))


def temporal_nms(preds: DataFrame, keys: Sequence[str], threshold: float, window_sec: float,
                 time_col: str = "time_sec", score_col: str = "score", frame_col: str = "frame") -> DataFrame:
    """Flag every input row with ``kept`` 1 or 0 after suppression per group.

    Only candidate rows (score above the threshold, time set) go to Python; all
    other rows are flagged 0 in Spark.  ``preds`` should already be narrow:
    every column of a candidate travels.
    """
    candidate = is_candidate(score_col, time_col, threshold)
    settled = suppress(preds.where(candidate), keys, [float(window_sec)], time_col, score_col, frame_col)
    flagged = settled.withColumn("kept", (F.col("fates")[0] == KEPT).cast("int")).drop("fates")
    return flagged.unionByName(preds.where(~candidate).withColumn("kept", F.lit(0)))


def suppressed_detections(preds: DataFrame, keys: Sequence[str], thresholds: Sequence[float],
                          windows: Sequence[float], time_col: str = "time_sec",
                          score_col: str = "score", frame_col: str = "frame") -> DataFrame:
    """Detections for every (threshold, window) point of a grid.

    Lower scores never change the fate of higher ones, so suppression runs once
    per window at the lowest threshold; a higher threshold keeps the subset of
    those detections that score above it.  Only candidate rows reach Python.
    Returns ``keys, threshold, window_sec, time_sec, score, frame``.
    """
    keys, windows = list(keys), [float(w) for w in windows]
    candidates = preds.where(is_candidate(score_col, time_col, min(thresholds))).select(
        *keys, F.col(time_col).alias("time_sec"), F.col(score_col).alias("score"), F.col(frame_col).alias("frame"))
    settled = suppress(candidates, keys, windows)
    kept_by = F.array_compact(F.array(*[F.when(F.col("fates")[i] == KEPT, F.lit(w)) for i, w in enumerate(windows)]))
    grid = F.array(*[F.lit(float(t)) for t in sorted(thresholds)])
    return (settled.select(*keys, "time_sec", "score", "frame", F.explode(kept_by).alias("window_sec"))
            .select("*", F.explode(F.filter(grid, lambda th: F.col("score") > th)).alias("threshold")))


# -------------------------------------------------------------------- matching

FREE, TAKEN, UNCLEAR = 0, 1, 2
COUNTS = ["true_events", "detections", "tp"]


def settle_matching(times: np.ndarray, partners: np.ndarray, undecided: np.ndarray, truth: np.ndarray,
                    tolerance_sec: float, first: float = -np.inf, last: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Match detections in time order with ascending true events where everything that bears on them is in sight.

    Each detection takes the free true event nearest in time if within
    ``tolerance_sec`` (inclusive); ties go to the earlier one.  ``partners``
    holds the time of the event taken (NaN for none).  A detection stays
    undecided if it hangs on an event that an undecided one may have taken, or
    if its reach leaves the times from ``first`` to ``last``.
    """
    partners, undecided = partners.copy(), undecided.copy()
    state = np.where(truth - tolerance_sec <= first + SLACK, UNCLEAR, FREE)
    for i, d in enumerate(times):
        if not undecided[i]:
            for j in range(*np.searchsorted(truth, [partners[i], partners[i] + SLACK])):  # none if it is out of sight
                if truth[j] == partners[i] and state[j] != TAKEN:
                    state[j] = TAKEN
                    break
            continue
        low, high = np.searchsorted(truth, [d - tolerance_sec - SLACK, d + tolerance_sec + SLACK])
        reach = sorted((abs(truth[j] - d), j) for j in range(low, high) if abs(truth[j] - d) <= tolerance_sec)
        unclear = d - tolerance_sec <= first + SLACK or d + tolerance_sec >= last - SLACK
        for _, j in reach:
            if state[j] == TAKEN:
                continue
            unclear |= state[j] == UNCLEAR
            if state[j] == FREE:
                state[j] = UNCLEAR if unclear else TAKEN
                partners[i] = np.nan if unclear else truth[j]
                break
        undecided[i] = unclear
    return partners, undecided


def greedy_match_count(det_times: np.ndarray, det_frames: np.ndarray, true_times: np.ndarray,
                       tolerance_sec: float) -> int:
    """Matched detections of greedy one-to-one matching of two whole series, in order of time, then frame."""
    times = det_times[np.lexsort((det_frames, det_times))]
    partners, _ = settle_matching(times, np.full(len(times), np.nan), np.ones(len(times), bool), np.sort(true_times),
                                  tolerance_sec)
    return int(np.count_nonzero(~np.isnan(partners)))


def match_grid(detections: DataFrame, true_events: DataFrame, keys: Sequence[str],
               grid: Sequence[tuple[float, float]], tolerance_sec: float = MATCH_TOLERANCE_SEC) -> DataFrame:
    """Per group and grid point: true events, detections and matched detections.

    ``detections`` come from ``suppressed_detections`` (``threshold, window_sec,
    time_sec, frame``); ``true_events`` carry ``true_event_time``.  A group with
    only one side still gives rows, one for each grid point.
    """
    keys = list(keys)
    rows = detections.select(*keys, "threshold", "window_sec", "time_sec", "frame", F.lit(True).alias("open")).unionByName(
        true_events.select(*keys, F.col("true_event_time").alias("time_sec"), F.lit(False).alias("open")),
        allowMissingColumns=True).withColumn("partner", F.lit(None).cast("double"))

    def settle(pdf: pd.DataFrame, first: float, last: float) -> pd.DataFrame:
        pdf = pdf.reset_index(drop=True)
        truth = np.sort(pdf.loc[pdf["threshold"].isna(), "time_sec"].to_numpy("float64"))
        for _, own in pdf.sort_values(["time_sec", "frame"]).groupby(["threshold", "window_sec"]):
            partners, undecided = settle_matching(
                *(own[c].to_numpy(t) for c, t in (("time_sec", "float64"), ("partner", "float64"), ("open", bool))),
                truth, tolerance_sec, first, last)
            pdf.loc[own.index, "partner"], pdf.loc[own.index, "open"] = partners, undecided
        return pdf

    settled = settle_in_rounds(rows, keys, "time_sec", tolerance_sec, settle)
    points = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.lit(float(w)).alias("window_sec")) for t, w in grid])
    counted = (settled.groupBy(*keys, "threshold", "window_sec")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("partner").isNotNull() & ~F.isnan("partner")).alias("tp")))
    found = F.col("threshold").isNotNull()
    per_key = counted.where(~found).select(*keys, F.col("n").alias("true_events"), F.lit(0).alias("detections"), F.lit(0).alias("tp"))
    none = counted.where(found).select(*keys).distinct().select(*keys, *[F.lit(0).alias(c) for c in COUNTS])
    return (per_key.unionByName(none).select("*", F.inline(points))
            .unionByName(counted.where(found).select(*keys, "threshold", "window_sec", F.lit(0).alias("true_events"),
                                                     F.col("n").alias("detections"), "tp"))
            .groupBy(*keys, "threshold", "window_sec").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS]))


def detections_match(detections: DataFrame, true_events: DataFrame, keys: Sequence[str],
                     tolerance_sec: float = MATCH_TOLERANCE_SEC) -> DataFrame:
    """Matching of one detection set: per group true events, detections, TP, FP and FN."""
    det = detections.select(*keys, F.lit(0.0).alias("threshold"), F.lit(0.0).alias("window_sec"),
                            "time_sec", "frame")
    out = match_grid(det, true_events, keys, [(0.0, 0.0)], tolerance_sec)
    return out.select(*keys, "true_events", "detections", "tp",
                      (F.col("detections") - F.col("tp")).alias("fp"),
                      (F.col("true_events") - F.col("tp")).alias("fn"))
