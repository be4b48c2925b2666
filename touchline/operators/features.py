"""Per-frame model features: proximity, ball motion, flags and targets.

Proximity features are computed inside each row with higher-order array
functions, so they need no shuffle.  Motion features are windows over
``(match_id, period)`` ordered by ``(frame, line_no)``; all of them share one
exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import (DISPLACEMENT_LAG, EVENT_CLASSES, SPEED_HALF_WINDOW_LONG, SPEED_HALF_WINDOW_SHORT,
                                 SPLITS, STRIDE, UNASSIGNED)

PERIOD_KEYS = ["match_id", "period"]
PERIOD_ORDER = ["frame", "line_no"]


def period_window(keys: Sequence[str] = PERIOD_KEYS) -> Window:
    """Rows of one match and period in frame order (a null period is one group)."""
    return Window.partitionBy(*keys).orderBy(*PERIOD_ORDER)


def closest_players(frame_table_df: DataFrame) -> DataFrame:
    """Two nearest visible players to the ball in each row.

    Candidates are players with ``visible`` true and both coordinates set.
    Ties on distance go to the earlier list position.  Everything is null when
    the ball has no x or y or there is no candidate; second-player columns are
    null with one candidate.
    """
    bx, by = F.col("ball_x"), F.col("ball_y")
    ranked = F.array_sort(F.filter(
        F.transform("players", lambda p, i: F.struct(
            F.sqrt((p["x"] - bx) * (p["x"] - bx) + (p["y"] - by) * (p["y"] - by)).alias("d"),
            i.alias("slot"), p["id"].alias("id"), p["team_id"].alias("team"),
            (p["visible"] & p["x"].isNotNull() & p["y"].isNotNull()).alias("ok"))),
        lambda c: c["ok"]))
    ranked = F.when(bx.isNotNull() & by.isNotNull(), ranked)
    first, second = F.get(ranked, 0), F.get(ranked, 1)
    return (frame_table_df
            .withColumn("_first", first)
            .withColumn("_second", second)
            .withColumn("closest_player_id", F.col("_first.id"))
            .withColumn("closest_player_team_id", F.col("_first.team"))
            .withColumn("closest_player_distance_to_ball", F.col("_first.d"))
            .withColumn("second_closest_player_distance", F.col("_second.d"))
            .withColumn("second_closest_same_team",
                        F.when(F.col("_second").isNotNull(),
                               (F.col("_second.team") == F.col("_first.team")).cast("int")))
            .drop("_first", "_second"))


def proximity(df: DataFrame, data: str = "data") -> DataFrame:
    """Player counts and the two nearest visible players to the ball, read from the raw player map.

    Teams are visited in key order as text and players in list order, the
    same order as the working frame table.  Distances are taken once per visible
    player, and only in lines with a ball.  Results equal ``closest_players`` on
    the frame table.
    """
    bx, by = F.col("ball_x"), F.col("ball_y")
    players = "array<struct<id:string,x:double,y:double,vis:boolean>>"
    teams = F.sort_array(F.transform(
        F.coalesce(F.map_entries(F.col(data)), F.array().cast(f"array<struct<key:string,value:{players}>>")),
        lambda e: F.struct(e["key"].alias("team"), F.coalesce(e["value"], F.array().cast(players)).alias("players"))))

    def placed(p: Column) -> Column:
        return p["vis"] & p["x"].isNotNull() & p["y"].isNotNull() & ~F.isnan(p["x"]) & ~F.isnan(p["y"])

    def distance(p: Column) -> Column:
        return F.sqrt((p["x"] - bx) * (p["x"] - bx) + (p["y"] - by) * (p["y"] - by))

    near = F.sort_array(F.flatten(F.transform("_teams", lambda team, i: F.transform(
        F.filter(team["players"], placed), lambda p, j: F.struct(
            distance(p).alias("d"), i.alias("i"), j.alias("j"), p["id"].alias("id"), team["team"].alias("team"))))))
    return (df.withColumn("_teams", teams)
            .withColumn("_near", F.when(bx.isNotNull() & by.isNotNull(), F.slice(near, 1, 2)))
            .withColumn("player_count", F.aggregate("_teams", F.lit(0), lambda n, team: n + F.size(team["players"])))
            .withColumn("visible_player_count", F.aggregate(
                "_teams", F.lit(0), lambda n, team: n + F.size(F.filter(team["players"], lambda p: p["vis"]))))
            .withColumn("_first", F.get("_near", 0))
            .withColumn("_second", F.get("_near", 1))
            .withColumn("closest_player_id", F.col("_first.id"))
            .withColumn("closest_player_team_id", F.col("_first.team"))
            .withColumn("closest_player_distance_to_ball", F.col("_first.d"))
            .withColumn("second_closest_player_distance", F.col("_second.d"))
            .withColumn("second_closest_same_team",
                        F.when(F.col("_second").isNotNull(),
                               (F.col("_second.team") == F.col("_first.team")).cast("int")))
            .drop("_teams", "_near", "_first", "_second"))


def ball_motion(df: DataFrame, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Ball step, centred rolling means and five-row displacement per period.

    Needs ``ball_x, ball_y, ball_z`` (NaN already null).  The step is null on a
    period's first row or when either row lacks x or y; rolling means skip
    nulls; displacements are null with fewer than five earlier rows.
    """
    w = period_window(keys)
    x, y, z = F.col("ball_x"), F.col("ball_y"), F.col("ball_z")
    dx = x - F.lag(x).over(w)
    dy = y - F.lag(y).over(w)
    lag = DISPLACEMENT_LAG
    ddx = x - F.lag(x, lag).over(w)
    ddy = y - F.lag(y, lag).over(w)
    out = df.select(
        "*",
        F.sqrt(dx * dx + dy * dy).alias("ball_speed_raw"),
        ddx.alias("ball_direction_x_5f"),
        ddy.alias("ball_direction_y_5f"),
        (z - F.lag(z, lag).over(w)).alias("ball_z_change_5f"),
    ).withColumn("ball_distance_5f", F.sqrt(F.col("ball_direction_x_5f") ** 2 + F.col("ball_direction_y_5f") ** 2))
    short, long = SPEED_HALF_WINDOW_SHORT, SPEED_HALF_WINDOW_LONG
    return out.select(
        "*",
        F.avg("ball_speed_raw").over(w.rowsBetween(-short, short)).alias("ball_speed_avg_xy"),
        F.avg("ball_speed_raw").over(w.rowsBetween(-long, long)).alias("ball_speed_avg_15f"),
    )


def changed(current: Column, previous: Column) -> Column:
    """1 when both values are known and differ, else 0."""
    return F.coalesce((current != previous).cast("int"), F.lit(0))


def sequence_features(df: DataFrame, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """One-row differences and change flags, after ``ball_motion`` and proximity."""
    w = period_window(keys)
    return df.select(
        "*",
        (F.col("ball_speed_avg_xy") - F.lag("ball_speed_avg_xy").over(w)).alias("ball_acceleration_xy"),
        (F.col("closest_player_distance_to_ball")
         - F.lag("closest_player_distance_to_ball").over(w)).alias("closest_player_distance_change"),
        changed(F.col("closest_player_id"), F.lag("closest_player_id").over(w)).alias("closest_player_changed"),
        changed(F.col("closest_player_team_id"),
                F.lag("closest_player_team_id").over(w)).alias("closest_team_changed"),
    )


def row_flags(df: DataFrame) -> DataFrame:
    """Missing-value flags and ratio features of each row."""
    return df.select(
        "*",
        (F.col("ball_x").isNull() | F.col("ball_y").isNull()).cast("int").alias("ball_position_missing"),
        F.col("ball_z").isNull().cast("int").alias("ball_z_missing"),
        F.col("ball_speed_avg_xy").isNull().cast("int").alias("ball_speed_missing"),
        F.col("closest_player_id").isNull().cast("int").alias("closest_player_missing"),
        F.try_divide(F.col("ball_speed_avg_xy"), F.col("ball_speed_avg_15f")).alias("ball_speed_ratio"),
        (F.col("second_closest_player_distance") - F.col("closest_player_distance_to_ball")).alias("distance_gap"),
    )


def encode_targets(labelled: DataFrame, label_col: str = "event_label") -> DataFrame:
    """``is_pass`` and the 8-class ``class_id``; unknown or null labels are class 0."""
    mapping = F.create_map(*[x for i, name in enumerate(EVENT_CLASSES) for x in (F.lit(name), F.lit(i))])
    return labelled.select(
        "*",
        F.coalesce((F.col(label_col) == F.lit("PASS")).cast("int"), F.lit(0)).alias("is_pass"),
        F.coalesce(F.try_element_at(mapping, F.col(label_col)), F.lit(0)).cast("int").alias("class_id"),
    )


def split_lookup(splits: DataFrame) -> DataFrame:
    """One split per match id (exact text); a repeated match takes train, then validation, then test.

    Names other than the three are ignored.  The result has one row per listed
    match, so it stays small next to the frames it is joined to.
    """
    priority = F.create_map(*[x for i, name in enumerate(SPLITS) for x in (F.lit(name), F.lit(i))])
    ranked = splits.select("match_id", F.try_element_at(priority, F.col("data_split")).alias("_p"))
    names = F.array(*[F.lit(s) for s in SPLITS])
    return (ranked.where(F.col("_p").isNotNull()).groupBy("match_id").agg(F.min("_p").alias("_p"))
            .select("match_id", F.get(names, F.col("_p")).alias("data_split")))


def assign_splits(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``data_split``; matches without an entry get 'unassigned'."""
    lookup = split_lookup(splits).withColumnRenamed("data_split", "_split")
    return (df.join(lookup, "match_id", "left")
            .withColumn("data_split", F.coalesce(F.col("_split"), F.lit(UNASSIGNED))).drop("_split"))


def stride_sample(df: DataFrame, stride: int = STRIDE, position_col: str = "position") -> DataFrame:
    """Keep rows 0, stride, 2*stride, ... of each period by position in frame order.

    Rows with a null period are dropped.  Position counts rows, not frame numbers.
    """
    w = period_window()
    return (df.where(F.col("period").isNotNull())
            .withColumn(position_col, (F.row_number().over(w) - 1).cast("bigint"))
            .where(F.col(position_col) % F.lit(stride) == 0))
