"""From raw documents to packed token sequences, in five stages.

Each stage works on all documents that the one before it kept.  ``run`` writes
every stage's result to the cluster's shared folder and reads it back, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import decontamination, exact, packing, simhash, toxicity
from vitrine.llm.common import table
from vitrine.plans.sizing import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; it learns from the stored labels."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, table(spark, folder, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the newest."""
    return exact.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of every document."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; returns the last one's result."""
    out = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
