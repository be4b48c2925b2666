"""Raw-data diagnostics: distributions, ranges, coverage and identity checks.

Each profile is one or two aggregations grouped by match (or by a small key
such as the event type), so every match is covered in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.constants import EVENT_COORDINATES, SHOT_TYPES
from touchline.functions.columns import percent, plain_number, round_half_even, whole_second
from touchline.operators.quantiles import quantile_columns

def type_name() -> Column:
    return F.col("event.event_type_name")


def coerce_coordinates(events: DataFrame) -> DataFrame:
    """The six event coordinate texts as doubles; junk becomes null, no rescaling."""
    present = [c for c in EVENT_COORDINATES if c in events.columns]
    out = events
    for c in present:
        out = out.withColumn(c, plain_number(F.col(c).cast("string")))
    return out


def type_distribution(type_names: DataFrame, defined_types: int | Column) -> DataFrame:
    """Count, percent and cumulative percent per type name, most frequent first.

    ``type_names`` has one row per event and a nullable ``event_type_name``; null
    names count in the total but get no row.  Percents are rounded half to even
    before they are summed.
    """
    counts = type_names.groupBy("event_type_name").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    with_total = counts.select("*", total.alias("_total")).where(F.col("event_type_name").isNotNull())
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("count").desc(), F.col("event_type_name").asc())
    pct = with_total.select("event_type_name", "count", F.row_number().over(order).alias("rank"),
                            round_half_even(F.col("count") * F.lit(100.0) / F.col("_total"), 2).alias("percent"))
    running = Window.partitionBy(F.lit(0)).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    defined = defined_types if isinstance(defined_types, Column) else F.lit(int(defined_types))
    return pct.select(F.col("rank").cast("int"), "event_type_name", "count", "percent",
                      round_half_even(F.sum("percent").over(running), 2).alias("cumulative_percent"),
                      defined.cast("bigint").alias("defined_types"))


def _range_rows(df: DataFrame, dataset: str, coords: list[tuple[str, str, str]]) -> DataFrame:
    """Min, max, non-null and outside-0-100 counts for several columns in one pass."""
    aggs = []
    for name, column, _unit in coords:
        v = F.col(column)
        aggs += [F.min(v).alias(f"{name}__min"), F.max(v).alias(f"{name}__max"),
                 F.count(v).alias(f"{name}__nn"), F.count_if((v < 0) | (v > 100)).alias(f"{name}__out")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(dataset).alias("dataset"), F.lit(name).alias("coordinate"),
                              F.lit(unit).alias("unit"), F.col(f"{name}__min").cast("double").alias("min"),
                              F.col(f"{name}__max").cast("double").alias("max"),
                              F.col(f"{name}__nn").alias("non_null"), F.col(f"{name}__out").alias("outside"))
                     for name, _c, unit in coords])
    return wide.select(F.inline(rows))


def coordinate_ranges(events: DataFrame, ball: DataFrame, players: DataFrame) -> DataFrame:
    """Ranges of event coordinates (percent) and tracking coordinates (metres and percent)."""
    ev = coerce_coordinates(events)
    ev_rows = _range_rows(ev, "events", [(c, c, "percent") for c in EVENT_COORDINATES]).crossJoin(
        ev.agg(F.countDistinct("match_id").alias("matches")))
    ball_rows = _range_rows(ball, "tracking", [
        ("ball_x", "ball_x", "metres"), ("ball_y", "ball_y", "metres"),
        ("ball_x_norm", "x_norm", "percent"), ("ball_y_norm", "y_norm", "percent")])
    player_rows = _range_rows(players, "tracking", [
        ("player_x", "x", "metres"), ("player_y", "y", "metres"),
        ("player_x_norm", "x_norm", "percent"), ("player_y_norm", "y_norm", "percent")])
    tracking_matches = ball.agg(F.countDistinct("match_id").alias("matches"))
    tr_rows = ball_rows.unionByName(player_rows).crossJoin(tracking_matches)
    return ev_rows.unionByName(tr_rows)


def coordinate_stats(ball: DataFrame, players: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of ball and player coordinates."""
    long = ball.select(F.inline(F.array(
        F.struct(F.lit("ball_x").alias("coordinate"), F.col("ball_x").alias("v")),
        F.struct(F.lit("ball_y").alias("coordinate"), F.col("ball_y").alias("v")),
        F.struct(F.lit("ball_z").alias("coordinate"), F.col("ball_z").alias("v"))))).unionByName(
        players.select(F.inline(F.array(
            F.struct(F.lit("player_x").alias("coordinate"), F.col("x").alias("v")),
            F.struct(F.lit("player_y").alias("coordinate"), F.col("y").alias("v"))))))
    moments = long.groupBy("coordinate").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quarts = quantile_columns(long, ["coordinate"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return moments.join(quarts, "coordinate", "left").select(
        "coordinate", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "p25",
        "p50", "p75", "max")


def shot_summary(events: DataFrame) -> DataFrame:
    """Shots per match, team name and period with x and y position statistics."""
    shots = coerce_coordinates(events.where(type_name().isin(SHOT_TYPES))).select(
        "match_id", F.col("team.team_name").alias("team_name"), "period_id", "x", "y")
    keys = ["match_id", "team_name", "period_id"]
    # Null keys are a group of their own; a stand-in key keeps them through the joins.
    keyed = shots.withColumn("_key", F.to_json(F.struct(*keys)))
    base = keyed.groupBy("_key", *keys).agg(F.count(F.lit(1)).alias("shots"), F.min("x").alias("x_min"),
                                            F.max("x").alias("x_max"))
    xq = quantile_columns(keyed, ["_key"], "x", {"x_median": 0.5})
    yq = quantile_columns(keyed, ["_key"], "y", {"y_median": 0.5})
    return (base.join(xq, "_key", "left").join(yq, "_key", "left")
            .select(*keys, "shots", "x_median", "x_min", "x_max", "y_median"))


def period_clock_spans(events: DataFrame, frames: DataFrame) -> DataFrame:
    """Per match and period: event minute range, frame count, first and last match clock."""
    ev = events.where(F.col("period_id").isNotNull()).groupBy("match_id", F.col("period_id").alias("period")).agg(
        F.min("min").alias("event_min_first"), F.max("min").alias("event_min_last"))
    order = F.struct("frame", "line_no")
    fr = frames.where(F.col("period").isNotNull()).groupBy("match_id", "period").agg(
        F.count(F.lit(1)).alias("frames"), F.min_by("match_clock", order).alias("first_clock"),
        F.max_by("match_clock", order).alias("last_clock"))
    return ev.join(fr, ["match_id", "period"], "full").select(
        "match_id", "period", "event_min_first", "event_min_last",
        F.coalesce(F.col("frames"), F.lit(0)).alias("frames"), "first_clock", "last_clock")


def outcome_variability(events: DataFrame) -> DataFrame:
    """Per type: 'always_true', 'varies' (more than one value, null counting) or 'other'."""
    o = F.col("outcome")
    grouped = events.where(type_name().isNotNull()).groupBy(type_name().alias("event_type_name")).agg(
        F.bool_or(o.eqNullSafe(F.lit(True))).alias("_t"), F.bool_or(o.eqNullSafe(F.lit(False))).alias("_f"),
        F.bool_or(o.isNull()).alias("_n"))
    n_values = sum(F.coalesce(F.col(c), F.lit(False)).cast("int") for c in ("_t", "_f", "_n"))
    status = (F.when(n_values > 1, "varies")
              .when(F.coalesce(F.col("_t"), F.lit(False)), "always_true").otherwise("other"))
    return grouped.select("event_type_name", status.alias("status"))


def outcome_rates(events: DataFrame) -> DataFrame:
    """Success percent per type over non-null outcomes, 1 decimal."""
    grouped = events.where(type_name().isNotNull()).groupBy(type_name().alias("event_type_name")).agg(
        F.count_if(F.col("outcome")).alias("_ok"), F.count("outcome").alias("_n"))
    return grouped.select("event_type_name", round_half_even(percent("_ok", "_n"), 1).alias("success_pct"))


def ball_coverage(frames: DataFrame) -> DataFrame:
    """Per match: share of lines with a ball, without one, in live play, and with a ball in live play."""
    with_ball = F.coalesce(F.exists("ball", lambda v: v.isNotNull() & ~F.isnan(v)), F.lit(False))
    live = F.col("cam").isNotNull()
    grouped = frames.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("frames"), F.count_if(with_ball).alias("_wb"), F.count_if(live).alias("_live"),
        F.count_if(with_ball & live).alias("_wbl"))
    return coverage_shares(grouped)


def coverage_shares(grouped: DataFrame) -> DataFrame:
    """Percent columns of ball coverage from per-match counts ``frames, _wb, _live, _wbl``."""
    pct_ball = percent("_wb", "frames")
    return grouped.select(
        "match_id", F.col("frames").cast("bigint").alias("frames"), pct_ball.alias("pct_with_ball"),
        (F.lit(100.0) - pct_ball).alias("pct_without_ball"), percent("_live", "frames").alias("pct_live"),
        percent("_wbl", "_live").alias("pct_ball_in_live"))


def all_players(data: str = "data") -> Column:
    entries = F.coalesce(F.col(data), F.create_map().cast(
        "map<string,array<struct<id:string,x:double,y:double,vis:boolean>>>"))
    return F.flatten(F.map_values(entries))


def player_visibility(frames: DataFrame) -> DataFrame:
    """Per match: observed (vis true) against imputed (false or null) player entries."""
    players = all_players()
    grouped = frames.groupBy("match_id").agg(
        F.sum(F.size(F.filter(players, lambda p: F.coalesce(p["vis"], F.lit(False))))).alias("observed"),
        F.sum(F.size(players)).alias("_all"))
    return grouped.select("match_id", F.col("observed").cast("bigint"),
                         (F.col("_all") - F.col("observed")).cast("bigint").alias("imputed"),
                         percent(F.col("_all") - F.col("observed"), "_all").alias("pct_imputed"))


def sampling_rate(frames: DataFrame) -> DataFrame:
    """Lines per second of match clock, per match and period."""
    order = F.struct("frame", "line_no")
    sec = whole_second("match_clock")
    grouped = frames.where(F.col("period").isNotNull()).groupBy("match_id", "period").agg(
        F.count(F.lit(1)).alias("frames"), F.min_by(sec, order).alias("first_second"),
        F.max_by(sec, order).alias("last_second"))
    span = F.col("last_second") - F.col("first_second")
    return grouped.select("match_id", "period", "frames", "first_second", "last_second",
                          F.when(span != 0, F.col("frames") / span.cast("double")).alias("fps"))


def team_rosters(headers: DataFrame, events: DataFrame, sample: int = 3) -> DataFrame:
    """Per header team: roster size, first names by player id, and team names seen in events."""
    teams = headers.select("match_id", F.explode("players_data").alias("team_id", "_roster"))
    names = F.transform(F.array_sort(F.map_keys("_roster")), lambda k: F.col("_roster")[k]["name"])
    roster = teams.select("match_id", "team_id", F.size("_roster").alias("roster_size"),
                          F.slice(names, 1, sample).alias("sample_names"))
    seen = (events.where(F.col("team.team_name").isNotNull())
            .select("match_id", F.col("team.team_id").alias("team_id"), F.col("team.team_name").alias("_name"))
            .groupBy("match_id", "team_id").agg(F.array_sort(F.collect_set("_name")).alias("_names")))
    return roster.join(seen, ["match_id", "team_id"], "left").select(
        "match_id", "team_id", "roster_size", "sample_names",
        F.coalesce(F.col("_names"), F.array().cast("array<string>")).alias("event_team_names"))


def team_event_crosstab(events: DataFrame) -> DataFrame:
    """Long form of team x type counts, zero-filled, with row percents to 1 decimal."""
    named = events.where(F.col("team.team_name").isNotNull() & type_name().isNotNull()).select(
        F.col("team.team_name").alias("team_name"), type_name().alias("event_type_name"))
    counts = named.groupBy("team_name", "event_type_name").agg(F.count(F.lit(1)).alias("count"))
    types = counts.agg(F.array_sort(F.collect_set("event_type_name")).alias("_types"))
    teams = counts.groupBy("team_name").agg(F.sum("count").alias("_total"))
    cells = teams.crossJoin(F.broadcast(types)).select("team_name", "_total",
                                                       F.explode("_types").alias("event_type_name"))
    return cells.join(counts, ["team_name", "event_type_name"], "left").select(
        "team_name", "event_type_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        round_half_even(percent(F.coalesce(F.col("count"), F.lit(0)), "_total"), 1).alias("row_pct"))


def leaf_columns(schema: T.StructType) -> list[str]:
    """Top-level columns and, for struct columns, each field as ``parent.field``."""
    names = []
    for field in schema.fields:
        names.append(field.name)
        if isinstance(field.dataType, T.StructType):
            names += [f"{field.name}.{sub.name}" for sub in field.dataType.fields]
    return names


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percent (2 decimals) per column and struct leaf."""
    cols = leaf_columns(df.schema)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    return wide.select("_rows", F.inline(rows)).select(
        "column", "nulls", round_half_even(percent("nulls", "_rows"), 2).alias("pct"))


def duplicate_events(events: DataFrame, ignore: tuple[str, ...] = ("qualifiers", "event_seq")) -> DataFrame:
    """Per match: rows, and rows that repeat an earlier row on every other column."""
    compared = [c for c in events.columns if c not in ignore]
    groups = events.groupBy(*compared).agg(F.count(F.lit(1)).alias("_c"))
    return groups.groupBy("match_id").agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_distinct")).select(
        "match_id", F.col("rows").cast("bigint"), (F.col("rows") - F.col("_distinct")).cast("bigint")
        .alias("duplicates"))


def frame_field_census(frames: DataFrame, example_chars: int = 220) -> DataFrame:
    """From the first line of each match, per field: matches where set, type, size and an example.

    The first lines are found from their numbers alone.  Only files that may
    hold one are then read with all columns, and only first lines are shuffled.
    """
    fields = [f for f in frames.schema.fields if f.name not in ("match_id", "line_no")]
    numbers = frames.groupBy("match_id").agg(F.min("line_no").alias("line_no"))
    latest = numbers.agg(F.max("line_no")).first()[0]
    first = frames.where(F.col("line_no") <= F.lit(latest)).join(numbers, ["match_id", "line_no"], "left_semi")
    first = first.groupBy("match_id").agg(
        F.min_by(F.struct(*[F.col(f.name) for f in fields]), F.col("line_no")).alias("_first"))

    def size_of(f: T.StructField) -> Column:
        c = F.col(f"_first.{f.name}")
        if isinstance(f.dataType, (T.ArrayType, T.MapType)):
            return F.size(c)
        return F.lit(None).cast("int")

    def text_of(f: T.StructField) -> Column:
        c = F.col(f"_first.{f.name}")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(c)
        return c.cast("string")

    entries = F.array(*[F.struct(F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("value_type"),
                                 F.col(f"_first.{f.name}").isNotNull().alias("_set"),
                                 size_of(f).alias("nested_size"),
                                 F.substring(text_of(f), 1, example_chars).alias("example")) for f in fields])
    long = first.select("match_id", F.inline(entries))
    return long.groupBy("field", "value_type").agg(
        F.count_if("_set").alias("matches"), F.max("nested_size").alias("max_nested_size"),
        F.min_by(F.col("example"), F.when(F.col("_set"), F.col("match_id"))).alias("example"))


def top_values(values: DataFrame, kind: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of column ``value``: count desc, then value."""
    counts = values.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy(F.lit(kind)).orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select(F.lit(kind).alias("kind"), F.row_number().over(order).cast("int").alias("rank"),
                         "value", "count").where(F.col("rank") <= k)


def first_examples(frames: DataFrame, events: DataFrame) -> DataFrame:
    """Per match: first line with a ball element set, first event with qualifiers."""
    balls = frames.where(F.exists("ball", lambda v: v.isNotNull())).groupBy("match_id").agg(
        F.min("line_no").alias("first_ball_line"))
    frame_ids = frames.select("match_id").distinct()
    quals = events.where(F.size("qualifiers") > 0).groupBy("match_id").agg(
        F.min("event_seq").alias("first_qualified_seq"))
    event_ids = events.select("match_id").distinct()
    ids = frame_ids.unionByName(event_ids).distinct()
    return ids.join(balls, "match_id", "left").join(quals, "match_id", "left").select(
        "match_id", "first_ball_line", "first_qualified_seq")


def player_id_overlap(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Per match: roster ids, event player ids and their intersection (exact text)."""
    roster = (headers.select("match_id", F.explode("players_data").alias("_t", "_roster"))
              .select("match_id", F.explode(F.map_keys("_roster")).alias("player_id"))
              .where(F.col("player_id").isNotNull()).distinct().withColumn("_r", F.lit(True)))
    seen = (events.select("match_id", F.col("player.player_id").alias("player_id"))
            .where(F.col("player_id").isNotNull()).distinct().withColumn("_e", F.lit(True)))
    both = roster.join(seen, ["match_id", "player_id"], "full").groupBy("match_id").agg(
        F.count_if(F.col("_r")).alias("roster_ids"), F.count_if(F.col("_e")).alias("event_ids"),
        F.count_if(F.col("_r") & F.col("_e")).alias("common"))
    ids = headers.select("match_id").unionByName(events.select("match_id")).distinct()
    return ids.join(both, "match_id", "left").select(
        "match_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("roster_ids", "event_ids", "common")])


def match_headers(headers: DataFrame) -> DataFrame:
    """Frame rate (10 when null), metadata text, team and roster counts per header."""
    from touchline.constants import DEFAULT_FPS

    roster = F.aggregate(F.map_values("players_data"), F.lit(0), lambda acc, m: acc + F.coalesce(F.size(m), F.lit(0)))
    return headers.select("match_id", F.coalesce(F.col("FPS"), F.lit(DEFAULT_FPS)).alias("fps"), "match_data",
                          F.size(F.map_keys("players_data")).alias("team_count"), roster.alias("roster_size"))
