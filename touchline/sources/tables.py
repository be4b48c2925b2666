"""Readers of the stored tables.

Each table is a Parquet dataset named after the table inside a data folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRACKING_FRAMES = "tracking_frames"
TRACKING_HEADERS = "tracking_headers"
MATCH_EVENTS = "match_events"
EVENT_FEEDS = "event_feeds"
EVENT_TYPES = "event_types"
MATCH_SPLITS = "match_splits"
FRAME_SCORES = "frame_scores"
SCORE_TOTALS = "score_totals"

TABLES = [TRACKING_FRAMES, TRACKING_HEADERS, MATCH_EVENTS, EVENT_FEEDS, EVENT_TYPES,
          MATCH_SPLITS, FRAME_SCORES, SCORE_TOTALS]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tracking_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACKING_FRAMES)


def tracking_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACKING_HEADERS)


def match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MATCH_EVENTS)


def event_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENT_FEEDS)


def event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENT_TYPES)


def match_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MATCH_SPLITS)


def frame_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FRAME_SCORES)


def score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_TOTALS)
