"""Exact, interpolated quantiles that never gather a group into one task.

``percentile`` keeps every value of a group in one aggregation buffer, which
fails when one match or one coordinate holds a large share of the rows.  Here
values are first counted per distinct value (map-side combined), the distinct
values of each group are spread over value-range buckets, and ranks come from
bucket offsets plus running counts inside one bucket.  The value at a rank is
then a filter, and linear interpolation between the two neighbouring order
statistics gives the same result as NumPy's default method.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_BUCKETS = 1024


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float],
                    buckets: int = VALUE_BUCKETS) -> DataFrame:
    """Per group and probability ``p`` the interpolated quantile of non-null values.

    Returns ``group_cols, p, n, quantile``; groups without values give no rows.
    """
    g = list(group_cols)
    values = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = values.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranges = counts.groupBy(*g).agg(F.sum("_c").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width > 0, F.least(F.floor((F.col("_v") - F.col("_lo")) / width * F.lit(buckets)),
                                       F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")
    placed = counts.join(ranges, g).withColumn("_b", bucket)
    totals = placed.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_b", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (placed.select("*", F.sum("_c").over(inside).alias("_run"))
              .join(offsets, [*g, "_b"])
              .select(*g, "_v", "_n", (F.col("_off") + F.col("_run")).alias("_le"), "_c"))
    # 0-based ranks held by a distinct value: [le - c, le - 1]
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    with_p = ranked.select("*", F.explode(probs_col).alias("p"))
    k = F.col("p") * (F.col("_n") - 1).cast("double")
    first_rank = F.col("_le") - F.col("_c")
    last_rank = F.col("_le") - 1

    def holds(rank):
        return (first_rank <= rank) & (rank <= last_rank)

    picked = with_p.select(*g, "p", "_n", k.alias("_k"), "_v",
                           holds(F.floor(k)).alias("_has_lo"), holds(F.ceil(k)).alias("_has_hi")).where(
        F.col("_has_lo") | F.col("_has_hi"))
    out = picked.groupBy(*g, "p", "_n", "_k").agg(
        F.max(F.when(F.col("_has_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_has_hi"), F.col("_v"))).alias("_vhi"))
    frac = F.col("_k") - F.floor(F.col("_k"))
    return out.select(*g, "p", F.col("_n").alias("n"),
                      (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"))


def quantile_columns(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     named_probs: dict[str, float]) -> DataFrame:
    """Exact quantiles as one column per name, one row per group with values."""
    g = list(group_cols)
    long = exact_quantiles(df, g, value_col, list(named_probs.values()))
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name)
            for name, p in named_probs.items()]
    return long.groupBy(*g).agg(*aggs)
