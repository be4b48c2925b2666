"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the documents of a data folder.

Each stage takes the documents that the stage before it kept.  Its result is
written to the shared work folder and read back, so a lost executor or a failed
stage never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.benchmark_overlap import without_benchmark_items
from touchline.llm.line_quality import keep_good_documents
from touchline.llm.repeated_lines import drop_repeated_runs
from touchline.llm.similar_texts import one_of_each_class
from touchline.llm.source_mix import mixed_blocks
from touchline.llm.work import stored
from touchline.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those left without any text go."""
    cut = drop_repeated_runs(docs).where("n_deleted = 0 or trim(text) != ''")
    return cut.select([F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training blocks of fixed length, drawn from the sources by weight."""
    return mixed_blocks(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table and return the training blocks."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
