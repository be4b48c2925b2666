"""Stage tables in storage: partitioned Parquet writes, reads and work folders.

Jobs write their results under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the session's warehouse folder when none is set),
so a lost executor or a restarted job reads finished stages back instead of
recomputing them from the raw files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LIBRARY_FOLDER = "touchline"


def base_dir(spark: SparkSession) -> str:
    """Shared folder for work tables: the checkpoint folder, else the warehouse folder."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([base_dir(spark), LIBRARY_FOLDER, *parts])


def data_work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Work folder for what is made from one data folder, so that results of two folders never mix."""
    import hashlib

    return work_path(spark, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16], *parts)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], replace: str = "dynamic") -> None:
    """Write Parquet partitioned by ``partition_cols``.

    ``replace='dynamic'`` replaces only the partitions present in ``df`` and
    leaves every other partition untouched; ``'all'`` replaces the whole table.
    The rows are written as they are partitioned (stage tables arrive
    partitioned by match and period), so a match holding a large share of
    the rows is still written by many tasks.  A rerun after an interruption
    writes the same partitions again.
    """
    mode = "dynamic" if replace == "dynamic" else "static"
    (df.write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(*partition_cols).parquet(path))


def empty_partitions(df: DataFrame, path: str, partition_col: str, values: Sequence[str]) -> None:
    """Replace the partitions of ``values`` by empty files with the columns of ``df``.

    A dynamic overwrite leaves a partition alone when there are no new rows for it.
    """
    nothing = df.sparkSession.createDataFrame([], df.drop(partition_col).schema).coalesce(1)
    escape = df.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for value in values:
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={escape(value)}")


def cut_lineage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Store ``df`` once so that several readers share it and lost executors recompute nothing.

    Uses ``checkpoint()`` into the session's checkpoint folder; without one,
    writes a table of its own under the warehouse folder and reads it back.
    """
    import uuid

    spark = spark or df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    path = work_path(spark, "work", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Write a small report table (one row per match, split or class) as one JSON or CSV file."""
    writer = df.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.json(path)
