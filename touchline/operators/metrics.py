"""Frame-level and event-level quality metrics.

Everything here is an aggregation.  Frame counts are grouped once; curves are
built from per-score counts with running sums that are split into score
buckets, so no single task ever sorts a whole split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import EVENT_CLASSES

SCORE_BUCKETS = 1024


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn)


def binary_counts(preds: DataFrame, group_cols: Sequence[str], threshold: float,
                  truth_col: str = "is_true", score_col: str = "score") -> DataFrame:
    """tn, fp, fn, tp, accuracy and F1 per group; positive when score > threshold."""
    pred = F.col(score_col) > F.lit(float(threshold))
    truth = F.col(truth_col) == 1
    counts = preds.groupBy(*group_cols).agg(
        F.count_if(~pred & ~truth).alias("tn"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & truth).alias("fn"),
        F.count_if(pred & truth).alias("tp"),
    )
    return with_rates(counts)


def with_rates(counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select("*", safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                         f1_from_counts(tp, fp, fn).alias("f1"))


def score_counts(preds: DataFrame, group_cols: Sequence[str], truth_col: str = "is_true",
                 score_col: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score (null scores left out)."""
    return preds.where(F.col(score_col).isNotNull()).groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.count_if(F.col(truth_col) == 1).alias("pos"),
        F.count_if(F.coalesce(F.col(truth_col), F.lit(0)) != 1).alias("neg"))


def at_or_above(counts: DataFrame, group_cols: Sequence[str], buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add ``pos_ge`` and ``neg_ge``: counts with a score at or above each row's score.

    Scores are spread over ``buckets`` ranges; bucket totals are summed over a
    small table, and only rows of one bucket are sorted together.
    """
    group_cols = list(group_cols)
    clipped = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    with_bucket = counts.withColumn("_b", F.floor(clipped * F.lit(buckets)).cast("int"))
    totals = with_bucket.groupBy(*group_cols, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*group_cols).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_b",
                            F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"))
    inside = Window.partitionBy(*group_cols, "_b").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    running = with_bucket.select("*", F.sum("pos").over(inside).alias("_rp"), F.sum("neg").over(inside).alias("_rn"))
    return (running.join(offsets, [*group_cols, "_b"])
            .select(*group_cols, "score", "pos", "neg",
                    (F.col("_rp") + F.col("_op")).cast("bigint").alias("pos_ge"),
                    (F.col("_rn") + F.col("_on")).cast("bigint").alias("neg_ge")))


def roc_auc(preds: DataFrame, group_cols: Sequence[str], truth_col: str = "is_true",
            score_col: str = "score") -> DataFrame:
    """Area under the ROC curve per group (Mann-Whitney form, ties count one half)."""
    group_cols = list(group_cols)
    curve = at_or_above(score_counts(preds, group_cols, truth_col, score_col), group_cols)
    totals = preds.where(F.col(score_col).isNotNull()).groupBy(*group_cols).agg(
        F.count_if(F.col(truth_col) == 1).alias("positives"),
        F.count_if(F.coalesce(F.col(truth_col), F.lit(0)) != 1).alias("negatives"))
    below = curve.join(totals, group_cols).select(
        *group_cols, "positives", "negatives",
        (F.col("pos").cast("double") * ((F.col("negatives") - F.col("neg_ge")).cast("double")
                                        + F.lit(0.5) * F.col("neg").cast("double"))).alias("_w"))
    area = below.groupBy(*group_cols, "positives", "negatives").agg(F.sum("_w").alias("_w"))
    return area.select(*group_cols, "positives", "negatives",
                       F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                              F.col("_w") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
                       .alias("auc"))


def roc_curve(preds: DataFrame, group_cols: Sequence[str], truth_col: str = "is_true",
              score_col: str = "score") -> DataFrame:
    """Exact ROC points per group with both classes: one per distinct score plus the origin."""
    group_cols = list(group_cols)
    curve = at_or_above(score_counts(preds, group_cols, truth_col, score_col), group_cols)
    totals = curve.groupBy(*group_cols).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")).where(
        (F.col("_P") > 0) & (F.col("_N") > 0))
    points = curve.join(totals, group_cols).select(
        *group_cols, F.col("score").alias("threshold"),
        (F.col("neg_ge") / F.col("_N")).alias("fpr"), (F.col("pos_ge") / F.col("_P")).alias("tpr"))
    origin = totals.select(*group_cols, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"),
                           F.lit(0.0).alias("tpr"))
    return points.unionByName(origin)


def threshold_grid(start: float, steps: int, step: float) -> list[float]:
    return [round(start + step * k, 2) for k in range(steps)]


def threshold_sweep(preds: DataFrame, thresholds: Sequence[float], truth_col: str = "is_true",
                    score_col: str = "score") -> DataFrame:
    """Confusion counts, accuracy and F1 at every threshold; ``best`` marks the top F1.

    Each row is counted once, at the number of thresholds strictly below its
    score; a suffix sum over that small table gives the positives at every
    threshold, so the work does not grow with the grid.
    """
    ts = sorted(float(t) for t in thresholds)
    grid = F.array(*[F.lit(t) for t in ts])
    scored = preds.select(
        F.coalesce(F.col(truth_col), F.lit(0)).alias("_y"),
        F.when(F.col(score_col).isNull(), F.lit(0)).otherwise(
            F.size(F.filter(grid, lambda t: F.col(score_col) > t))).alias("_k"))
    per_k = scored.groupBy("_k").agg(F.count_if(F.col("_y") == 1).alias("_p"),
                                     F.count_if(F.col("_y") != 1).alias("_n"))
    # Threshold j (0-based) calls a row positive when j < k.
    exploded = per_k.select("_k", "_p", "_n", F.posexplode(grid).alias("_j", "threshold"))
    counts = exploded.groupBy("_j", "threshold").agg(
        F.sum(F.when(F.col("_j") < F.col("_k"), F.col("_p")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(F.col("_j") < F.col("_k"), F.col("_n")).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(F.col("_j") >= F.col("_k"), F.col("_p")).otherwise(0)).cast("bigint").alias("fn"),
        F.sum(F.when(F.col("_j") >= F.col("_k"), F.col("_n")).otherwise(0)).cast("bigint").alias("tn"))
    rated = with_rates(counts.select("threshold", "tn", "fp", "fn", "tp"))
    order = Window.orderBy(F.col("f1").desc(), F.col("accuracy").desc(), F.col("threshold").asc())
    return rated.select("threshold", "tn", "fp", "fn", "tp", "accuracy", "f1",
                        (F.row_number().over(order) == 1).cast("int").alias("best"))


def class_pairs() -> Column:
    """All (actual, predicted) pairs of the eight classes, as an array of structs."""
    n = len(EVENT_CLASSES)
    return F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                     for a in range(n) for p in range(n)])


def frame_classes(preds: DataFrame, frame_keys: Sequence[str]) -> DataFrame:
    """Per frame: the true class (0 without one) and the arg-max class (ties to the lowest id)."""
    return preds.groupBy(*frame_keys).agg(
        F.coalesce(F.max(F.when(F.col("is_true") == 1, F.col("class_id"))), F.lit(0)).alias("actual"),
        (-F.max(F.struct(F.col("score"), (-F.col("class_id")).alias("neg_class")))["neg_class"]).alias("predicted"))


def confusion_matrix(preds: DataFrame, frame_keys: Sequence[str], group_col: str = "data_split") -> DataFrame:
    """8 x 8 counts per group, zero cells included."""
    classes = frame_classes(preds, frame_keys)
    counts = classes.groupBy(group_col, "actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    cells = classes.select(group_col).distinct().select(group_col, F.inline(class_pairs()))
    return (cells.join(counts, [group_col, "actual", "predicted"], "left")
            .select(group_col, F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def classification_report(matrix: DataFrame, group_col: str = "data_split") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    classes = F.explode(F.sequence(F.lit(0), F.lit(len(EVENT_CLASSES) - 1))).alias("label_id")
    per_cell = matrix.select(group_col, "actual", "predicted", "count", classes)
    per_class = per_cell.groupBy(group_col, "label_id").agg(
        F.sum(F.when((F.col("actual") == F.col("label_id")) & (F.col("predicted") == F.col("label_id")),
                     F.col("count")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("predicted") == F.col("label_id"), F.col("count")).otherwise(0)).alias("predicted_n"),
        F.sum(F.when(F.col("actual") == F.col("label_id"), F.col("count")).otherwise(0)).alias("support"))
    precision = safe_ratio(F.col("tp"), F.col("predicted_n"))
    recall = safe_ratio(F.col("tp"), F.col("support"))
    rows = per_class.select(group_col, F.col("label_id").cast("string").alias("label"),
                            precision.alias("precision"), recall.alias("recall"),
                            F.col("support").cast("bigint").alias("support"), "tp")
    rows = rows.withColumn("f1", safe_ratio(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                            F.col("precision") + F.col("recall")))
    totals = rows.groupBy(group_col).agg(
        F.sum("tp").alias("_correct"), F.sum("support").alias("_total"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        safe_ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("_wp"),
        safe_ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("_wr"),
        safe_ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("_wf"))
    acc = safe_ratio(F.col("_correct"), F.col("_total"))
    summary = totals.select(group_col, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("_total").cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"),
                 F.col("_mf").alias("f1"), F.col("_total").cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("_wp").alias("precision"),
                 F.col("_wr").alias("recall"), F.col("_wf").alias("f1"),
                 F.col("_total").cast("bigint").alias("support")))))
    return rows.select(group_col, "label", "precision", "recall", "f1", "support").unionByName(summary)


def event_rates(counts: DataFrame) -> DataFrame:
    """Add fp, fn, precision, recall and F1 to ``true_events, detections, tp`` counts."""
    tp, det, tru = F.col("tp"), F.col("detections"), F.col("true_events")
    p = safe_ratio(tp, det)
    r = safe_ratio(tp, tru)
    return counts.select("*", (det - tp).alias("fp"), (tru - tp).alias("fn"), p.alias("precision"),
                         r.alias("recall")).withColumn(
        "f1", safe_ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
