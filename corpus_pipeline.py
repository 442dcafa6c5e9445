"""A corpus pipeline: from raw documents to a deduplicated, decontaminated training mix.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and returns the
documents that it keeps; ``folder`` holds the labels and benchmark tables.  All but the last
return the columns of ``documents``; the last returns the words that the mix takes, and adds how many
of each document they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.llm.benchmark_leaks import without_leaks
from loadwright.llm.mixing import mixed_texts
from loadwright.llm.quality_model import accepted
from loadwright.llm.repeated_passages import without_repeated_passages
from loadwright.llm.similar_documents import one_of_each_group
from loadwright.session import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return accepted(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut paragraphs that repeat an earlier one."""
    return without_repeated_passages(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixed_texts(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("substring dedup", distinct_passages),
    ("benchmark decontamination", clean_of_benchmark),
    ("mixing sources", training_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the ``documents`` table in ``folder``.

    Each stage's documents are written to the shared work folder, so a failure repeats one
    stage at most and plans stay short.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
