"""Small helpers shared by the text jobs."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans.sizing import checkpoint_dir, checkpointed

__all__ = ["Scratch", "checkpointed", "settled", "table", "without"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _give_up_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of finished steps.

    Spark deletes such files once the driver has collected the objects that stand
    for them.  Jobs that move much data in several steps ask for it, so that
    the disks hold one step's files and not all.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def settled(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, with the shuffle files of the steps before it given up."""
    df = checkpointed(df)
    _give_up_shuffles(df.sparkSession)
    return df


class Scratch:
    """``rows`` of a table written to the cluster's shared folder, for jobs that can tell when they no longer need it."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.path = f"{checkpoint_dir(self.spark)}/scratch-{uuid.uuid4().hex}"
        _give_up_shuffles(self.spark)
        df.write.parquet(self.path)
        self.rows = self.spark.read.parquet(self.path)

    def remove(self) -> None:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with all its columns, less the rows whose ``key`` is in ``dropped``."""
    gone = dropped.select(dropped[key].alias("_gone"))
    return docs.join(gone, docs[key] == gone["_gone"], "left_anti")
