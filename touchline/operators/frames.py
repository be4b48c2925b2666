"""Frame-line reshaping: the working frame table and the rebuilt match clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import DEFAULT_FPS
from touchline.functions.columns import nan_to_null, number_element, whole_second

PLAYER_TYPE = "array<struct<team_id:string,id:string,x:double,y:double,visible:boolean>>"


def ordered_players(data: str = "data"):
    """Players of every team as one list: teams by id as text, then list order."""
    entries = F.coalesce(F.col(data), F.create_map().cast("map<string,array<struct<id:string,x:double,y:double,vis:boolean>>>"))
    teams = F.array_sort(F.map_keys(entries))
    per_team = F.transform(
        teams,
        lambda team: F.transform(
            F.coalesce(entries[team], F.array().cast("array<struct<id:string,x:double,y:double,vis:boolean>>")),
            lambda p: F.struct(
                team.alias("team_id"),
                p["id"].cast("string").alias("id"),
                nan_to_null(p["x"]).alias("x"),
                nan_to_null(p["y"]).alias("y"),
                F.coalesce(p["vis"], F.lit(False)).alias("visible"),
            ),
        ),
    )
    return F.flatten(per_team)


def frame_table(frames: DataFrame) -> DataFrame:
    """Unpack raw frame lines: ball coordinates, ordered players and counts.

    NaN coordinates become null.  Columns not used here pass through untouched.
    """
    players = ordered_players("data")
    return (frames
            .withColumn("video_time", F.col("Videotimestamp"))
            .withColumn("ball_x", number_element("ball", 0))
            .withColumn("ball_y", number_element("ball", 1))
            .withColumn("ball_z", number_element("ball", 2))
            .withColumn("players", players)
            .withColumn("player_count", F.size("players"))
            .withColumn("visible_player_count", F.size(F.filter("players", lambda p: p["visible"]))))


def frame_rates(headers: DataFrame) -> DataFrame:
    """Frame rate per match from the tracking headers, the default when null."""
    return headers.select("match_id", F.coalesce(F.col("FPS"), F.lit(DEFAULT_FPS)).alias("fps"))


def tracking_clock(frames: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the sub-second match clock of each frame line.

    ``frame_clock = whole_second + rank_in_second / fps``, where the rank is the
    0-based position by ``line_no`` among lines of the same match, period and
    whole second.  A second holding more lines than the rate runs into the next
    one; it is not capped.  Matches without a header use the default rate.
    """
    second = Window.partitionBy("match_id", "period", "whole_second").orderBy("line_no")
    rates = frame_rates(headers)
    return (frames
            .withColumn("whole_second", whole_second("match_clock"))
            .withColumn("rank_in_second", (F.row_number().over(second) - 1).cast("int"))
            .join(rates, "match_id", "left")
            .withColumn("frame_clock",
                        F.col("whole_second").cast("double")
                        + F.col("rank_in_second").cast("double")
                        / F.coalesce(F.col("fps"), F.lit(DEFAULT_FPS)))
            .drop("fps"))


def ball_positions(frames: DataFrame) -> DataFrame:
    """One row per frame line: clock parts and the ball's raw and normalised position."""
    from touchline.functions.columns import element, x_percent, y_percent

    return frames.select(
        "match_id", "line_no", "period", "frame",
        element("match_clock", 0).alias("clock_min"),
        element("match_clock", 1).alias("clock_sec"),
        number_element("ball", 0).alias("ball_x"),
        number_element("ball", 1).alias("ball_y"),
        number_element("ball", 2).alias("ball_z"),
    ).withColumn("x_norm", x_percent("ball_x")).withColumn("y_norm", y_percent("ball_y"))


def player_positions(frames: DataFrame) -> DataFrame:
    """One row per frame line and player entry, with raw and normalised position.

    ``slot`` is the 0-based position in the team's list.  Lines with a null or
    empty ``data`` map give no rows.
    """
    from touchline.functions.columns import x_percent, y_percent

    teams = frames.select("match_id", "line_no", "period", "frame",
                          F.explode("data").alias("team_id", "_players"))
    players = teams.select("match_id", "line_no", "period", "frame", "team_id",
                           F.posexplode("_players").alias("slot", "_p"))
    return players.select(
        "match_id", "line_no", "period", "frame", "team_id",
        F.col("slot").cast("int").alias("slot"),
        F.col("_p.id").alias("player_id"),
        F.coalesce(F.col("_p.vis"), F.lit(False)).alias("visible"),
        nan_to_null("_p.x").alias("x"),
        nan_to_null("_p.y").alias("y"),
    ).withColumn("x_norm", x_percent("x")).withColumn("y_norm", y_percent("y"))


def camera_points(frames: DataFrame) -> DataFrame:
    """One row per point of the camera view polygon; lines without one give none."""
    from touchline.functions.columns import element

    points = frames.select("match_id", "line_no", "period", "frame",
                           F.posexplode("cam").alias("point_index", "_pt"))
    return points.select("match_id", "line_no", "period", "frame",
                         F.col("point_index").cast("int").alias("point_index"),
                         element("_pt", 0).alias("x"), element("_pt", 1).alias("y"))


SLOT_FIELDS = ["team_id", "id", "x", "y", "visible"]


def slot_columns(slots: int) -> list[str]:
    """Names of the wide player columns, ``player_NN_<field>``, in slot order."""
    return [f"player_{i:02d}_{f}" for i in range(slots) for f in SLOT_FIELDS]


def player_slots(frame_table_df: DataFrame, slots: int) -> DataFrame:
    """Spread the ordered player list over ``slots`` numbered column groups.

    Missing players pad with nulls; a line with more players than slots is an error.
    """
    fits = F.coalesce(F.size("players"), F.lit(0)) <= slots
    listed = F.when(fits, F.col("players")).otherwise(F.raise_error(F.lit(f"a line holds more than {slots} players")))
    cols = []
    for i in range(slots):
        p = F.get(listed, i)
        for f in SLOT_FIELDS:
            cols.append(p[f].alias(f"player_{i:02d}_{f}"))
    return frame_table_df.select(*[c for c in frame_table_df.columns if c != "players"], *cols)


def players_from_slots(wide: DataFrame, slots: int) -> DataFrame:
    """Inverse of ``player_slots``: gather the slot columns back into one list."""
    entries = [F.struct(*[F.col(f"player_{i:02d}_{f}").alias(f) for f in SLOT_FIELDS]) for i in range(slots)]
    gathered = F.filter(F.array(*entries), lambda p: p["id"].isNotNull() | p["team_id"].isNotNull())
    return wide.select(*[c for c in wide.columns if c not in slot_columns(slots)], gathered.alias("players"))


def max_player_slots(frame_table_df: DataFrame) -> int:
    """Largest player count of any line; a single scalar reaches the driver."""
    value = frame_table_df.agg(F.max("player_count")).first()[0]
    return int(value or 0)
