"""Queries that evaluate detector scores on held-out matches.

Scores of a deployed detector are placed on frame lines (``prediction_frame``);
frame-level metrics are aggregations over it, event-level metrics suppress,
cluster and match per ``(match_id, period)`` and pool per split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.constants import (CLASS_NMS_THRESHOLDS, CLUSTER_GAP_SEC, EVENT_CLASSES, MATCH_TOLERANCE_SEC,
                                 NMS_THRESHOLD, NMS_WINDOW_SEC, NMS_WINDOWS_SEC, PASS_NMS_THRESHOLDS,
                                 SWEEP_START, SWEEP_STEP, SWEEP_STEPS)
from touchline.functions.columns import round_half_even
from touchline.operators import features, metrics, temporal
from touchline.plans import stages
from touchline.sources import tables

FRAME_KEYS = ["match_id", "period", "frame"]


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (match, period, frame) the frame line with the lowest line_no and its video time."""
    lines = tables.tracking_frames(spark, data_dir).where(F.col("period").isNotNull()).select(
        *FRAME_KEYS, "line_no", "Videotimestamp")
    first = lines.groupBy(*FRAME_KEYS).agg(F.min(F.struct("line_no", "Videotimestamp")).alias("_first"))
    return first.select(*FRAME_KEYS, F.col("_first.line_no").alias("line_no"),
                        F.col("_first.Videotimestamp").alias("time_sec"))




def _class_map():
    return F.create_map(*[x for i, name in enumerate(EVENT_CLASSES) for x in (F.lit(name), F.lit(i))])


PREDICTION_COLUMNS = ["match_id", "period", "frame", "model", "class_id", "time_sec", "data_split", "is_true",
                      "score"]


def prediction_frame(spark: SparkSession, data_dir: str, min_rows: int | None = None,
                     model: str | None = None) -> DataFrame:
    """Every score row with its line's video time, the match's split and the truth.

    Score rows travel with the frame lines and events through the single
    (match, period) pass that aligns and labels the lines, so the frame
    lines are shuffled once.  Scores of periods too large for one task are
    placed by joins on the segmented labels instead.
    """
    from touchline.operators import align, split_periods

    scores = tables.frame_scores(spark, data_dir)
    if model is not None:  # before any shuffle
        scores = scores.where(F.col("model") == model)
    lines, events = stages.lines(spark, data_dir), tables.match_events(spark, data_dir)
    headers = tables.tracking_headers(spark, data_dir)
    tasks = split_periods.tasks_for(lines, scores)
    large = stages.large_periods(spark, data_dir, min_rows)
    apart = [] if large is None else [
        split_periods.split_rows(df, large, period) for df, period in
        ((lines, "period"), (events, "period_id"), (scores, "period"))]
    small_lines, small_events, small_scores = [small for small, _ in apart] or [lines, events, scores]
    aligned = align.aligned_rows(small_lines, headers, small_events, passengers=small_scores, paired_only=False,
                                 paired_with=events, tasks=tasks)
    placed = align.labelled_passengers(aligned).select(
        "match_id", "period", "frame", "model", "class_id", "score",
        F.col("_first.time").alias("time_sec"), F.col("_first.label").alias("event_label"))
    if large is not None:
        big_lines, big_events, big_scores = [big for _, big in apart]
        labels = split_periods.split_labels(split_periods.split_master(
            align.paired_lines(big_lines, events), headers, big_events)).select("match_id", "line_no", "event_label")
        first = big_lines.groupBy(*FRAME_KEYS).agg(F.min(F.struct("line_no", "video_time")).alias("_first")).select(
            *FRAME_KEYS, "_first.line_no", F.col("_first.video_time").alias("time_sec"))
        placed = placed.unionByName(big_scores.join(first, FRAME_KEYS, "left").join(labels, ["match_id", "line_no"], "left")
                                    .select(*placed.columns))
    label_class = F.coalesce(F.try_element_at(_class_map(), F.col("event_label")), F.lit(0))
    truth = (F.when(F.col("event_label").isNull(), F.lit(0))
             .when(F.col("model") == "pass", (F.col("event_label") == "PASS").cast("int"))
             .otherwise((label_class == F.col("class_id")).cast("int")))
    with_truth = placed.withColumn("is_true", truth)
    return features.assign_splits(with_truth, tables.match_splits(spark, data_dir)).select(*PREDICTION_COLUMNS)


def pass_predictions(spark: SparkSession, data_dir: str, min_rows: int | None = None) -> DataFrame:
    """Pass-model rows of the prediction frame, stored once for the several passes over them."""
    from touchline.sources import store

    return store.cut_lineage(prediction_frame(spark, data_dir, min_rows, "pass"))


def event_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-model rows of the prediction frame, stored once for the several passes over them."""
    from touchline.sources import store

    return store.cut_lineage(prediction_frame(spark, data_dir, model="event"))


# ------------------------------------------------------------ frame-level


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = NMS_THRESHOLD) -> DataFrame:
    counts = metrics.binary_counts(pass_predictions(spark, data_dir), ["data_split"], threshold)
    return counts.select("data_split", "tn", "fp", "fn", "tp", "accuracy", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(pass_predictions(spark, data_dir), ["data_split"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(pass_predictions(spark, data_dir), ["data_split"])


def threshold_sweep(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    preds = pass_predictions(spark, data_dir).where(F.col("data_split") == split)
    return metrics.threshold_sweep(preds, metrics.threshold_grid(SWEEP_START, SWEEP_STEPS, SWEEP_STEP))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(event_predictions(spark, data_dir), [*FRAME_KEYS, "data_split"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(confusion_matrix(spark, data_dir))


# ------------------------------------------------------------ event-level

EVENT_METRIC_COLUMNS = ["true_events", "detections", "tp", "fp", "fn", "precision", "recall", "f1"]


def temporal_nms(spark: SparkSession, data_dir: str, threshold: float = NMS_THRESHOLD,
                 window_sec: float = NMS_WINDOW_SEC) -> DataFrame:
    """Every pass score row flagged kept or suppressed."""
    scores = tables.frame_scores(spark, data_dir).where(F.col("model") == "pass")
    placed = scores.join(first_lines(spark, data_dir), FRAME_KEYS, "left").select(
        "match_id", "period", "frame", "time_sec", "score")
    return temporal.temporal_nms(placed, ["match_id", "period"], threshold, window_sec)


def list_detections(spark: SparkSession, data_dir: str, threshold: float = NMS_THRESHOLD,
                    window_sec: float = NMS_WINDOW_SEC) -> DataFrame:
    kept = temporal_nms(spark, data_dir, threshold, window_sec).where(F.col("kept") == 1)
    return kept.select("match_id", "period", F.col("time_sec").alias("pred_event_time"),
                       F.col("score").alias("pred_score"), "frame").orderBy("match_id", "period", "pred_event_time")


def cluster_true_events(spark: SparkSession, data_dir: str, max_gap_sec: float = CLUSTER_GAP_SEC,
                        min_rows: int | None = None) -> DataFrame:
    """True pass events from the sampled labelled lines."""
    from touchline.operators import split_periods

    large = stages.large_periods(spark, data_dir, min_rows)
    sampled = split_periods.stride(stages.labels(spark, data_dir, min_rows), large, features.STRIDE)
    positives = sampled.where(F.col("event_label") == "PASS").select("match_id", "period",
                                                                    F.col("video_time").alias("time_sec"))
    return temporal.cluster_true_events(positives, ["match_id", "period"], "time_sec", max_gap_sec, large).select(
        "match_id", "period", "true_event_time", "true_start_time", "true_end_time", "true_frames")


def match_detections(spark: SparkSession, data_dir: str, threshold: float = NMS_THRESHOLD,
                     window_sec: float = NMS_WINDOW_SEC, tolerance_sec: float = MATCH_TOLERANCE_SEC) -> DataFrame:
    """TP, FP and FN per period of the pass detections against the pass truth."""
    keys = ["match_id", "period"]
    preds = pass_predictions(spark, data_dir)
    truth = temporal.cluster_true_events(preds.where(F.col("is_true") == 1), keys, "time_sec", CLUSTER_GAP_SEC,
                                         stages.large_periods(spark, data_dir))
    det = temporal.suppressed_detections(preds, keys, [threshold], [window_sec])
    out = temporal.detections_match(det, truth, keys, tolerance_sec)
    return out.select(*keys, "true_events", "detections", "tp", "fp", "fn")


def grid_event_metrics(preds: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float],
                       windows: Sequence[float], tolerance_sec: float = MATCH_TOLERANCE_SEC,
                       max_gap_sec: float = CLUSTER_GAP_SEC, large: DataFrame | None = None) -> DataFrame:
    """Pooled event metrics per group and (threshold, window) point.

    Every group present in ``preds`` gets every grid point, with zeros where it
    has no true events or detections.  ``raw_positives`` counts rows above the
    threshold.
    """
    group_cols = list(group_cols)
    keys = [*group_cols, "match_id", "period"]
    grid = [(float(t), float(w)) for t in thresholds for w in windows]
    truth = temporal.cluster_true_events(preds.where(F.col("is_true") == 1), keys, "time_sec", max_gap_sec, large)
    det = temporal.suppressed_detections(preds, keys, thresholds, windows)
    per_group = temporal.match_grid(det, truth, keys, grid, tolerance_sec)
    pooled = per_group.groupBy(*group_cols, "threshold", "window_sec").agg(
        F.sum("true_events").alias("true_events"), F.sum("detections").alias("detections"), F.sum("tp").alias("tp"))
    grid_col = F.array(*[F.struct(F.lit(t).alias("threshold"), F.lit(w).alias("window_sec")) for t, w in grid])
    points = preds.select(*group_cols).distinct().select(*group_cols, F.inline(grid_col))
    tgrid = F.array(*[F.lit(float(t)) for t in thresholds])
    raw = (preds.where(F.col("score").isNotNull())
           .select(*group_cols, F.explode(F.filter(tgrid, lambda t: F.col("score") > t)).alias("threshold"))
           .groupBy(*group_cols, "threshold").agg(F.count(F.lit(1)).alias("raw_positives")))
    counts = (points.join(pooled, [*group_cols, "threshold", "window_sec"], "left")
              .join(raw, [*group_cols, "threshold"], "left")
              .select(*group_cols, "threshold", "window_sec",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("true_events", "raw_positives", "detections", "tp")]))
    return metrics.event_rates(counts)


def event_metrics(spark: SparkSession, data_dir: str, threshold: float = NMS_THRESHOLD,
                  window_sec: float = NMS_WINDOW_SEC, tolerance_sec: float = MATCH_TOLERANCE_SEC,
                  min_rows: int | None = None) -> DataFrame:
    large = stages.large_periods(spark, data_dir, min_rows)
    out = grid_event_metrics(pass_predictions(spark, data_dir, min_rows), ["data_split"], [threshold], [window_sec],
                             tolerance_sec, large=large)
    return out.select("data_split", "true_events", "raw_positives", "detections", "tp", "fp", "fn",
                      "precision", "recall", "f1")


def _pass_grid(preds: DataFrame, large: DataFrame | None = None) -> DataFrame:
    return grid_event_metrics(preds, ["data_split"], PASS_NMS_THRESHOLDS, NMS_WINDOWS_SEC, large=large)


def _choose_pass(grid: DataFrame) -> DataFrame:
    order = Window.orderBy(F.col("f1").desc(), F.col("precision").desc(), F.col("threshold").asc(),
                           F.col("window_sec").asc())
    return grid.select("*", (F.row_number().over(order) == 1).cast("int").alias("chosen"))


def tune_nms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass event metrics on validation over the threshold x window grid, with the chosen point."""
    preds = pass_predictions(spark, data_dir).where(F.col("data_split") == "validation")
    grid = _pass_grid(preds.withColumn("data_split", F.lit("validation")), stages.large_periods(spark, data_dir))
    base = _grid_points(["validation"], PASS_NMS_THRESHOLDS, NMS_WINDOWS_SEC, spark)
    full = base.join(grid, ["data_split", "threshold", "window_sec"], "left").select(
        "threshold", "window_sec",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("detections", "tp", "fp", "fn")],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")])
    return _choose_pass(full)


def _grid_points(splits: Sequence[str], thresholds, windows, spark: SparkSession) -> DataFrame:
    rows = [(s, float(t), float(w)) for s in splits for t in thresholds for w in windows]
    return spark.createDataFrame(rows, "data_split string, threshold double, window_sec double")


def evaluate_pass_detector(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Tune suppression on validation, then report event metrics on validation and test."""
    preds = pass_predictions(spark, data_dir).where(F.col("data_split").isin("validation", "test"))
    grid = _pass_grid(preds, stages.large_periods(spark, data_dir))
    base = _grid_points(["validation", "test"], PASS_NMS_THRESHOLDS, NMS_WINDOWS_SEC, spark)
    full = base.join(grid, ["data_split", "threshold", "window_sec"], "left").select(
        "data_split", "threshold", "window_sec",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("true_events", "detections", "tp",
                                                                           "fp", "fn")],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")])
    chosen = _choose_pass(full.where(F.col("data_split") == "validation")).where("chosen = 1").select(
        "threshold", "window_sec")
    out = full.join(chosen, ["threshold", "window_sec"]).select("data_split", "threshold", "window_sec",
                                                                *EVENT_METRIC_COLUMNS)
    return _with_report(spark, out, report_path, "pass_detector_evaluation")


def _class_grid(preds: DataFrame, splits: Sequence[str], spark: SparkSession,
                large: DataFrame | None = None) -> DataFrame:
    grid = grid_event_metrics(preds, ["class_id", "data_split"], CLASS_NMS_THRESHOLDS, NMS_WINDOWS_SEC, large=large)
    rows = [(c, s, float(t), float(w)) for c in range(1, len(EVENT_CLASSES)) for s in splits
            for t in CLASS_NMS_THRESHOLDS for w in NMS_WINDOWS_SEC]
    base = spark.createDataFrame(rows, "class_id int, data_split string, threshold double, window_sec double")
    return base.join(grid, ["class_id", "data_split", "threshold", "window_sec"], "left").select(
        "class_id", "data_split", "threshold", "window_sec",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("true_events", "detections", "tp",
                                                                           "fp", "fn")],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")])


def _choose_per_class(grid: DataFrame) -> DataFrame:
    order = Window.partitionBy("class_id").orderBy(round_half_even("f1", 4).desc(), F.col("threshold").asc(),
                                                   F.col("window_sec").asc())
    return grid.select("*", (F.row_number().over(order) == 1).cast("int").alias("chosen"))


def _class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.sources import store

    events = prediction_frame(spark, data_dir, model="event").where(F.col("class_id").between(1, len(EVENT_CLASSES) - 1))
    return store.cut_lineage(events)


def tune_nms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per real class, event metrics on validation over its grid, with the chosen point."""
    preds = _class_predictions(spark, data_dir).where(F.col("data_split") == "validation")
    grid = _class_grid(preds, ["validation"], spark, stages.large_periods(spark, data_dir))
    return _choose_per_class(grid).select("class_id", "threshold", "window_sec", "detections", "tp", "fp", "fn",
                                          "f1", "chosen")


def evaluate_event_detector(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Tune each class on validation, then report its event metrics on test."""
    preds = _class_predictions(spark, data_dir).where(F.col("data_split").isin("validation", "test"))
    grid = _class_grid(preds, ["validation", "test"], spark, stages.large_periods(spark, data_dir))
    chosen = _choose_per_class(grid.where(F.col("data_split") == "validation")).where("chosen = 1").select(
        "class_id", "threshold", "window_sec")
    out = (grid.where(F.col("data_split") == "test").join(chosen, ["class_id", "threshold", "window_sec"])
           .select("class_id", "threshold", "window_sec", *EVENT_METRIC_COLUMNS))
    return _with_report(spark, out, report_path, "event_detector_evaluation")


def _with_report(spark: SparkSession, out: DataFrame, report_path: str | None, name: str) -> DataFrame:
    """Write the (small) report as JSON and return it read back from storage."""
    from touchline.sources import store

    path = report_path or store.work_path(spark, "reports", name)
    store.write_report(out, path)
    return spark.read.schema(out.schema).json(path)


# DuckDB restatements over views named after the stored tables.  Curves and
# sweeps are written as plain joins and windows over the placed scores.
def _placed_sql(tail: str) -> str:
    from touchline.plans.alignment import LABELS_CTES
    from touchline.plans.features import SPLIT_CTE, _CLASS_CASE

    return "WITH " + LABELS_CTES + "," + SPLIT_CTE + f""",
fl AS (SELECT match_id, period, frame, min(line_no) AS line_no, arg_min(Videotimestamp, line_no) AS time_sec
       FROM tracking_frames WHERE period IS NOT NULL GROUP BY ALL),
pf AS (
  SELECT s.match_id, s.period, s.frame, s.model, s.class_id, fl.time_sec,
         coalesce(sp.data_split, 'unassigned') AS data_split,
         CASE WHEN l.event_label IS NULL THEN 0
              WHEN s.model = 'pass' THEN CAST(l.event_label = 'PASS' AS INTEGER)
              ELSE CAST(({_CLASS_CASE.replace("event_label", "l.event_label")}) = s.class_id AS INTEGER) END AS is_true,
         s.score
  FROM frame_scores s
  LEFT JOIN fl ON fl.match_id = s.match_id AND fl.period = s.period AND fl.frame = s.frame
  LEFT JOIN labels l ON l.match_id = s.match_id AND l.line_no = fl.line_no
  LEFT JOIN sp ON sp.match_id = s.match_id),
pp AS (SELECT * FROM pf WHERE model = 'pass'),
ep AS (SELECT * FROM pf WHERE model = 'event'),
""" + tail


PREDICTION_FRAME_SQL = _placed_sql("""
dummy AS (SELECT 1)
SELECT match_id, period, frame, model, class_id, time_sec, data_split, is_true, score FROM pf""")

BINARY_METRICS_SQL = _placed_sql("""
c AS (SELECT data_split, count_if(score <= 0.5 AND is_true <> 1) AS tn, count_if(score > 0.5 AND is_true <> 1) AS fp,
             count_if(score <= 0.5 AND is_true = 1) AS fn, count_if(score > 0.5 AND is_true = 1) AS tp
      FROM pp GROUP BY data_split)
SELECT data_split, tn, fp, fn, tp, CAST(tp + tn AS DOUBLE) / (tp + tn + fp + fn) AS accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c""")

ROC_AUC_SQL = _placed_sql("""
sc AS (SELECT data_split, score, count_if(is_true = 1) AS pos, count_if(is_true <> 1) AS neg
       FROM pp WHERE score IS NOT NULL GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY data_split ORDER BY score
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM sc)
SELECT data_split, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM cum GROUP BY data_split""")

ROC_CURVE_SQL = _placed_sql("""
sc AS (SELECT data_split, score, count_if(is_true = 1) AS pos, count_if(is_true <> 1) AS neg
       FROM pp WHERE score IS NOT NULL GROUP BY ALL),
tot AS (SELECT data_split, sum(pos) AS p, sum(neg) AS n FROM sc GROUP BY ALL HAVING sum(pos) > 0 AND sum(neg) > 0),
cum AS (SELECT sc.*, sum(neg) OVER w AS neg_ge, sum(pos) OVER w AS pos_ge FROM sc
        WINDOW w AS (PARTITION BY data_split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT cum.data_split, score AS threshold, neg_ge / n AS fpr, pos_ge / p AS tpr FROM cum JOIN tot USING (data_split)
UNION ALL SELECT data_split, 'inf'::DOUBLE, 0.0, 0.0 FROM tot""")

THRESHOLD_SWEEP_SQL = _placed_sql("""
th AS (SELECT round(1e-1 + 1e-2 * k, 2) AS threshold FROM range(51) AS r(k)),
c AS (SELECT th.threshold, count_if(score <= threshold AND is_true <> 1) AS tn,
             count_if(score > threshold AND is_true <> 1) AS fp, count_if(score <= threshold AND is_true = 1) AS fn,
             count_if(score > threshold AND is_true = 1) AS tp
      FROM th, pp WHERE pp.data_split = 'validation' GROUP BY th.threshold),
m AS (SELECT *, CAST(tp + tn AS DOUBLE) / (tp + tn + fp + fn) AS accuracy,
             CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c)
SELECT threshold, tn, fp, fn, tp, accuracy, f1,
       CAST(row_number() OVER (ORDER BY f1 DESC, accuracy DESC, threshold) = 1 AS INTEGER) AS best FROM m""")

_CONFUSION_CTES = """
fr AS (SELECT match_id, period, frame, data_split, coalesce(max(class_id) FILTER (WHERE is_true = 1), 0) AS actual,
              (list(class_id ORDER BY score DESC, class_id))[1] AS predicted
       FROM ep GROUP BY ALL),
cells AS (SELECT s.data_split, CAST(a.i AS INTEGER) AS actual, CAST(p.i AS INTEGER) AS predicted
          FROM (SELECT DISTINCT data_split FROM fr) s, range(8) a(i), range(8) p(i)),
cm AS (SELECT cells.data_split, cells.actual, cells.predicted, count(fr.frame) AS count
       FROM cells LEFT JOIN fr USING (data_split, actual, predicted) GROUP BY ALL)
"""

CONFUSION_MATRIX_SQL = _placed_sql(_CONFUSION_CTES + "SELECT data_split, actual, predicted, count FROM cm")

CLASSIFICATION_REPORT_SQL = _placed_sql(_CONFUSION_CTES + """,
pc AS (SELECT data_split, CAST(k.i AS INTEGER) AS k,
              sum(count) FILTER (WHERE actual = k.i AND predicted = k.i) AS tp,
              sum(count) FILTER (WHERE predicted = k.i) AS pred_n, sum(count) FILTER (WHERE actual = k.i) AS support
       FROM cm, range(8) k(i) GROUP BY ALL),
r AS (SELECT data_split, CAST(k AS VARCHAR) AS label,
             CASE WHEN pred_n > 0 THEN tp / pred_n ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support, tp FROM pc),
r2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END
              AS f1 FROM r)
SELECT data_split, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM r2
UNION ALL SELECT data_split, 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support),
                 CAST(sum(support) AS BIGINT) FROM r2 GROUP BY data_split
UNION ALL SELECT data_split, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
          FROM r2 GROUP BY data_split
UNION ALL SELECT data_split, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM r2 GROUP BY data_split""")


def _cluster_sql() -> str:
    from touchline.plans.alignment import LABELS_CTES

    return "WITH " + LABELS_CTES + """,
smp AS (SELECT * FROM (SELECT labels.*, row_number() OVER (PARTITION BY match_id, period ORDER BY frame, line_no) - 1
                              AS position FROM labels WHERE period IS NOT NULL) WHERE position % 5 = 0),
pos AS (SELECT match_id, period, video_time AS t FROM smp WHERE event_label = 'PASS' AND video_time IS NOT NULL),
brk AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1.0 THEN 1 ELSE 0 END AS nb FROM pos
        WINDOW w AS (PARTITION BY match_id, period ORDER BY t)),
grp AS (SELECT *, sum(nb) OVER (PARTITION BY match_id, period ORDER BY t ROWS UNBOUNDED PRECEDING) AS g FROM brk)
SELECT match_id, period, median(t) AS true_event_time, min(t) AS true_start_time, max(t) AS true_end_time,
       count(*) AS true_frames FROM grp GROUP BY match_id, period, g"""


CLUSTER_TRUE_EVENTS_SQL = _cluster_sql()


def class_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed detections of each real class on every split, at the class's tuned point.

    Thresholds and windows are tuned per class on validation (as in
    ``tune_nms_per_class``); each class is then suppressed on its own
    probability over all frames, and its kept rows listed in time order.
    """
    from touchline.sources import store

    preds = _class_predictions(spark, data_dir)
    validation = preds.where(F.col("data_split") == "validation")
    chosen = _choose_per_class(_class_grid(validation, ["validation"], spark, stages.large_periods(spark, data_dir))
                               ).where("chosen = 1").select(
        "class_id", F.col("threshold").alias("_t"), F.col("window_sec").alias("_w"))
    keys = ["class_id", "match_id", "period"]
    det = temporal.suppressed_detections(preds, keys, CLASS_NMS_THRESHOLDS, NMS_WINDOWS_SEC)
    picked = det.join(F.broadcast(chosen), (det["class_id"] == chosen["class_id"]) & (det["threshold"] == chosen["_t"])
                      & (det["window_sec"] == chosen["_w"]), "left_semi")
    labels = F.array(*[F.lit(name) for name in EVENT_CLASSES])
    out = picked.select("match_id", "period", "class_id", F.get(labels, F.col("class_id")).alias("label"),
                        F.col("time_sec").alias("pred_event_time"), F.col("score").alias("pred_score"), "frame",
                        "threshold", "window_sec")
    return store.cut_lineage(out).orderBy("match_id", "period", "class_id", "pred_event_time")
