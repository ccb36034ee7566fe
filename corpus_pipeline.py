"""From raw documents to token ids: five stages, each working on all that the one before it kept.

Toxic documents go, then exact copies, then near copies; passages of benchmark
items are cut out, and what is left is encoded. Every stage is written as Parquet
and read again by the next, so a run that stops has lost one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, jobs, toxicity
from tillroll.llm.store import saved


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, learnt from the labelled ones, doesn't reject."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model, jobs.TOXIC)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text."""
    return exact_dedup.without_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return jaccard_join.without_near_copies(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS))
    return encoded.select(F.col("id").alias("doc_id"), "n_tokens", "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_benchmark),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
