"""Sizing decisions shared by the jobs: when to broadcast, when to spread work.

Broadcasting is only done behind an explicit row-count check; above the bound
the join stays a shuffle join (with adaptive skew handling).  Small inputs
stored as one row group are spread over the cluster before the per-page
Python step, which is otherwise a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` from file sizes; no job runs.

    Only good for stored tables and projections of them: exploded or joined rows
    can be far more or fewer than estimated.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``max_bytes``.

    The estimate comes from the optimized plan's statistics (file sizes
    scaled by the projected columns), so the check costs no job.  Larger
    inputs are returned unchanged and joined by shuffle, with adaptive
    skew handling.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin repartition when there are fewer partitions than cores.

    At scale the input already has many splits and this is a no-op; a tiny
    input packed in one row group would otherwise be parsed by one task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def checkpoint_dir(spark) -> str:
    """The session's shared checkpoint folder; a scratch one is set only when none is configured."""
    from vitrine.session import ensure_checkpoint_dir

    return ensure_checkpoint_dir(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder now, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
