"""Queries that validate inputs and stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import checks
from touchline.plans import alignment, features, stages
from touchline.sources import tables


def check_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_splits(tables.match_splits(spark, data_dir))


def check_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_model_table(features.training_table(spark, data_dir))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = tables.match_events(spark, data_dir).select("match_id").distinct()
    return checks.check_row_counts(tables.tracking_frames(spark, data_dir).select("match_id"),
                                   stages.master(spark, data_dir), events)


def check_master_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check the stored master table against the join summary stored with it.

    Both are built first, unless ``output_dir`` names the folder of earlier ones.
    """
    out = output_dir or alignment.build_outputs(spark, data_dir, with_labels=False)
    summary = spark.read.schema(alignment.SUMMARY_SCHEMA).parquet(f"{out}/join_summary")
    return checks.check_master_table(alignment.stored_master(spark, out), summary)


# DuckDB restatements over views named after the stored tables.
CHECK_SPLITS_SQL = """
SELECT 'missing_split' AS "check",
       CAST(3 - (SELECT count(DISTINCT data_split) FROM match_splits
                 WHERE data_split IN ('train', 'validation', 'test')) AS BIGINT) AS violations
UNION ALL SELECT 'repeated_match', (SELECT count(*) FROM (SELECT match_id FROM match_splits GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'unknown_split', (SELECT count(*) FROM match_splits
                                   WHERE data_split IS NULL OR data_split NOT IN ('train', 'validation', 'test'))"""


def _row_counts_sql() -> str:
    from touchline.plans.alignment import MASTER_CTES

    return "WITH " + MASTER_CTES + """,
paired AS (SELECT DISTINCT match_id FROM match_events),
raw AS (SELECT match_id, count(*) AS raw_frames FROM tracking_frames WHERE match_id IN (SELECT match_id FROM paired)
        GROUP BY 1),
mr AS (SELECT match_id, count(*) AS master_rows FROM master GROUP BY 1),
per AS (SELECT match_id, coalesce(raw_frames, 0) AS raw_frames, coalesce(master_rows, 0) AS master_rows
        FROM raw FULL JOIN mr USING (match_id))
SELECT match_id, raw_frames, master_rows, raw_frames = master_rows AS ok FROM per
UNION ALL SELECT NULL, coalesce(sum(raw_frames), 0), coalesce(sum(master_rows), 0),
                 coalesce(sum(raw_frames), 0) = coalesce(sum(master_rows), 0) FROM per"""


CHECK_ROW_COUNTS_SQL = _row_counts_sql()
