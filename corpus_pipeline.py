"""A corpus from raw documents to token ids, in five stages.

``run`` reads the documents of a folder and applies the stages in order.  Every
stage's result is written to the shared scratch space and read again, so a stage
starts from files and a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, line_dedup, near_duplicates, queries, toxicity
from strata.llm.steps import join_small, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.

    The model learns from the labelled documents that are not held out.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(docs, labels.where(~queries.held_out(F.col("doc_id"))))
    score = toxicity.toxicity(F.col("text"), model)["score"]
    return docs.where(score < queries.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; those with nothing else go."""
    cleaned = line_dedup.remove_repeated_lines(docs, removed="n_removed_lines")
    emptied = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (cleaned.where(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                        .otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    dropped = saved(near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-duplicates")
    return join_small(docs, dropped, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = saved(decontamination.benchmark_matches(docs, items).select("doc_id").distinct(), "benchmark-leaks")
    return join_small(docs, leaks, "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests that show whether they decode to its text."""
    return queries.encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
