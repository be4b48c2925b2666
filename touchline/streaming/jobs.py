"""Structured Streaming jobs over files that land in a folder.

Each job reads its landing folder with the file source, keeps its progress in
a checkpoint folder and writes through ``foreachBatch`` into outputs that a
replayed batch overwrites instead of appending to, so stopping and restarting
a job at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators import profile, temporal
from touchline.sources import feeds

FEED_SCHEMA = "file_name string, body string, received_at timestamp"
TRACKING_SCHEMA = ("match_id string, line_no bigint, period int, frame bigint, Videotimestamp double, "
                   "match_clock array<int>, ball array<double>, "
                   "data map<string,array<struct<id:string,x:double,y:double,vis:boolean>>>, cam array<array<double>>")
SCORE_SCHEMA = "match_id string, period int, frame bigint, model string, class_id int, score double"
STORED_SCORE_SCHEMA = "frame bigint, score double, match_id string, period int, batch bigint"
DETECTION_SCHEMA = "pred_event_time double, pred_score double, frame bigint, match_id string, period int"


def _start(stream_df: DataFrame, handler, checkpoint_dir: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------- event feeds


def start_event_ingest(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Ingest event files as they land: event rows and a quarantine of damaged files.

    Files are taken oldest first.  Each batch writes into its own folder, so a
    replayed batch replaces its earlier output.
    """
    stream = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").parquet(landing_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = feeds.event_table(feeds._rows(feeds.feed_files(batch), feeds.ingest_objects(F.col("body"))))
        rows.write.mode("overwrite").parquet(f"{output_dir}/events/batch={batch_id}")
        feeds.quarantine(batch).write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch={batch_id}")

    return _start(stream, handle, checkpoint_dir, available_now)


def ingested_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows written by the ingest stream; a file delivered twice keeps its latest batch."""
    rows = spark.read.parquet(f"{output_dir}/events")
    latest = rows.groupBy("file_name").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["file_name", "batch"], "left_semi").drop("batch")


# ----------------------------------------------------------- frame coverage


def start_frame_coverage(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                         available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Per-match ball-coverage counts kept in streaming state as tracking lines land."""
    stream = spark.readStream.schema(TRACKING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(
        landing_dir)
    with_ball = F.coalesce(F.exists("ball", lambda v: v.isNotNull() & ~F.isnan(v)), F.lit(False))
    live = F.col("cam").isNotNull()
    counts = stream.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("frames"), F.count_if(with_ball).alias("_wb"), F.count_if(live).alias("_live"),
        F.count_if(with_ball & live).alias("_wbl"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/counts/batch={batch_id}")

    return _start(counts, handle, checkpoint_dir, available_now, output_mode="complete")


def frame_coverage(spark: SparkSession, output_dir: str) -> DataFrame:
    """Ball coverage from the latest complete counts the stream wrote."""
    counts = spark.read.parquet(f"{output_dir}/counts")
    last = counts.agg(F.max("batch").alias("batch"))
    return profile.coverage_shares(counts.join(last, "batch", "left_semi").drop("batch"))


# ---------------------------------------------------------- pass detections


def start_pass_detections(spark: SparkSession, landing_dir: str, line_times: DataFrame, output_dir: str,
                          checkpoint_dir: str, threshold: float, window_sec: float,
                          available_now: bool = True, files_per_batch: int = 1,
                          expected_rows: DataFrame | None = None) -> StreamingQuery:
    """Timed pass detections from score files as they land.

    Suppression needs a whole period, so every batch first stores its score
    rows (partitioned by period and batch, so a replayed batch replaces only
    its own files).  With ``expected_rows`` (``match_id, period, expected_rows``:
    how many pass scores each period has in the end) a period is
    suppressed and written once, in the batch that completes it.  Without it
    the periods a batch touched are recomputed from all their stored rows and
    their partitions replaced; once a period's scores are complete its
    partition is final.  Either way the table equals suppression over the
    whole score table, whatever the arrival order.  ``line_times`` maps
    ``(match_id, period, frame)`` to ``time_sec``.
    """
    stream = spark.readStream.schema(SCORE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(
        landing_dir)
    keys = ["match_id", "period"]
    detections = f"{output_dir}/detections"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("model") == "pass").select("match_id", "period", "frame", "score")
        (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("match_id", "period", "batch")
         .parquet(f"{output_dir}/scores"))
        stored = spark.read.schema(STORED_SCORE_SCHEMA).parquet(f"{output_dir}/scores")
        touched = rows.select(*keys).distinct()
        if expected_rows is not None:
            have = stored.join(touched, keys, "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("_have"))
            touched = (have.join(expected_rows.select(*keys, F.col("expected_rows").alias("_want")), keys)
                       .where(F.col("_have") >= F.col("_want")).select(*keys))
            if _exists(spark, detections):
                done = spark.read.schema(DETECTION_SCHEMA).parquet(detections).select(*keys).distinct()
                touched = touched.join(done, keys, "left_anti")
        periods = stored.join(touched, keys, "left_semi").join(line_times, ["match_id", "period", "frame"], "left")
        flagged = temporal.temporal_nms(periods.select("match_id", "period", "frame", "time_sec", "score"),
                                        keys, threshold, window_sec)
        kept = flagged.where(F.col("kept") == 1).select(
            "match_id", "period", F.col("time_sec").alias("pred_event_time"), F.col("score").alias("pred_score"),
            "frame")
        (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("match_id", "period").parquet(detections))

    return _start(stream, handle, checkpoint_dir, available_now)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (a listing through Hadoop, no data read)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def pass_detections(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(DETECTION_SCHEMA).parquet(f"{output_dir}/detections").select(
        "match_id", "period", "pred_event_time", "pred_score", "frame")
