"""Nearest-time (as-of) join expressed with windows.

Spark has no public as-of operator.  Both sides are narrowed, tagged and
unioned; within each key group two running ``last(ignorenulls)`` windows find,
for every left row, the closest right row at or before it and the closest
right row after it.  The plan is one hash exchange on the keys and two sorts,
and no pair of rows is ever formed, so work is linear in the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIDE = "_asof_side"
_TIME = "_asof_time"
_LEFT = "_asof_left"
_RIGHT = "_asof_right"
_RIGHT_TIME = "_asof_rtime"


def nearest_asof(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                 right_time: str, order: Sequence[str], payload: Sequence[str],
                 by_position: bool = False, match_col: str = "nearest",
                 distance_col: str = "distance") -> DataFrame:
    """Attach to each left row the right row of the same keys nearest in time.

    ``keys`` name columns present on both sides.  Right rows are ranked by
    ``(right_time, *order)``.  Equal distances go to the earlier right row.

    With ``by_position=False`` the backward candidate is the last right row whose
    time is at or before the left time, and the forward candidate the first
    right row with a later time; among right rows of one time the backward
    match takes the last and the forward match the first in ``order``.

    With ``by_position=True`` the left rows carry the ``order`` columns too and
    the candidates are the right rows ranked at or before, and after, the left
    row in ``(time, *order)``; a row present on both sides matches itself.

    Left rows with a null time, or without any right row, get a null match.
    Returns every left column plus ``match_col`` (a struct of ``payload`` and
    the right time as ``time``) and ``distance_col`` (absolute difference).
    """
    keys = list(keys)
    order = list(order)
    payload = list(payload)
    right_fields = [F.col(c) for c in payload] + [F.col(right_time).alias("time")]
    right_struct = right.select(F.struct(*right_fields).alias("s")).schema["s"].dataType
    left_struct = T.StructType(list(left.schema.fields))
    order_types = {c: right.schema[c].dataType for c in order}

    def _order_cols(frame: DataFrame, present: bool) -> list[Column]:
        if present:
            return [F.col(c).cast(order_types[c]).alias(f"_asof_o{i}") for i, c in enumerate(order)]
        return [F.lit(None).cast(order_types[c]).alias(f"_asof_o{i}") for i, c in enumerate(order)]

    lhs = left.select(
        *[F.col(k) for k in keys],
        F.col(left_time).cast("double").alias(_TIME),
        F.lit(1).alias(_SIDE),
        *_order_cols(left, by_position),
        F.struct(*[F.col(c) for c in left.columns]).alias(_LEFT),
        F.lit(None).cast(right_struct).alias(_RIGHT),
    )
    rhs = right.where(F.col(right_time).isNotNull()).select(
        *[F.col(k) for k in keys],
        F.col(right_time).cast("double").alias(_TIME),
        F.lit(0).alias(_SIDE),
        *_order_cols(right, True),
        F.lit(None).cast(left_struct).alias(_LEFT),
        F.struct(*right_fields).alias(_RIGHT),
    )
    both = lhs.unionByName(rhs)
    order_names = [f"_asof_o{i}" for i in range(len(order))]
    if by_position:
        asc = [_TIME, *order_names, _SIDE]
    else:
        asc = [_TIME, _SIDE, *order_names]
    running = (Window.unboundedPreceding, Window.currentRow)
    w_back = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in asc]).rowsBetween(*running)
    w_fwd = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in asc]).rowsBetween(*running)
    both = both.select(
        "*",
        F.last(_RIGHT, ignorenulls=True).over(w_back).alias("_asof_back"),
        F.last(_RIGHT, ignorenulls=True).over(w_fwd).alias("_asof_fwd"),
    ).where(F.col(_SIDE) == 1)
    d_back = F.abs(F.col(_TIME) - F.col("_asof_back.time"))
    d_fwd = F.abs(F.col("_asof_fwd.time") - F.col(_TIME))
    chosen = (F.when(F.col(_TIME).isNull(), F.lit(None).cast(right_struct))
              .when(F.col("_asof_fwd").isNull(), F.col("_asof_back"))
              .when(F.col("_asof_back").isNull(), F.col("_asof_fwd"))
              .when(d_back <= d_fwd, F.col("_asof_back"))
              .otherwise(F.col("_asof_fwd")))
    out = both.select(F.col(f"{_LEFT}.*"), chosen.alias(match_col), F.col(_TIME).alias(_RIGHT_TIME))
    return out.withColumn(distance_col, F.abs(F.col(_RIGHT_TIME) - F.col(f"{match_col}.time"))).drop(_RIGHT_TIME)
