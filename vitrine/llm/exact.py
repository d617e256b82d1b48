"""Exact duplicates: digest runs of the input partitions, merged as a tree.

Every input partition yields a run of text digests, each with the document to
keep and a count.  Runs are merged ``fan_in`` at a time in rounds; a run's equal
digests collapse before they are sent, so a text with very many copies never
gathers in one task, and a round moves one row per run and distinct text.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import checkpointed, table, without


def ascii_lower(text: str) -> F.Column:
    """``text`` with only A-Z lower-cased; null counts as empty."""
    text = F.coalesce(F.col(text), F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def merge_runs(digests: DataFrame, keep: str = "smallest", runs: int = 256, fan_in: int = 16) -> DataFrame:
    """``digest, n_bytes, keep_id, group_size`` for each distinct text of ``digests``.

    Equal texts agree in digest and length; both are compared at every merge.
    ``keep`` says whether the smallest or the largest doc_id of a text stays.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    merged = digests.select(
        (F.spark_partition_id() % runs).alias("run"),
        "digest",
        "n_bytes",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
    )
    while True:
        merged = merged.groupBy("run", "digest", "n_bytes").agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        if runs == 1:
            return merged.drop("run")
        runs = -(-runs // fan_in)
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For every row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  Rows that repeat a doc_id are counted one by one and share its
    fate.  Other columns are ignored.
    """
    text = ascii_lower("text")
    digests = checkpointed(
        docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"))
    )
    copied = merge_runs(digests, keep).where("group_size > 1")
    return digests.join(copied, ["digest", "n_bytes"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document with the newest document of the same text, which stays."""
    return exact_duplicates(table(spark, folder, "documents"), keep="largest")


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one document of each text."""
    return without(docs, exact_duplicates(docs, keep).where("not kept"))
