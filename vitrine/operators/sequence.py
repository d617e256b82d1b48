"""Previous row in a per-key sequence, without sorting one key's rows in one task.

A window ``partitionBy(key).orderBy(...)`` puts all rows of a key in one
task; a key that holds a large share of the rows (one URL fetched very
often) then becomes one huge task.  Here rows are range-partitioned on
(key, order), so a hot key is split over several partitions.  The previous
row is found with a window inside each (partition, key) piece, and the
first row of a piece takes the last row of the partition before it when
that row has the same key.  The sorted rows are checkpointed so both steps
see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.sizing import checkpointed


def in_pieces(df: DataFrame, key: str, order, partitions: int | None = None) -> DataFrame:
    """``df`` sorted over its partitions by (key, order), with the partition as ``_pid``.

    A (``_pid``, key) piece holds neighbouring rows of the key; a key with very many rows has several.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(df.repartitionByRange(n, key, *order).withColumn("_pid", F.spark_partition_id()))


def split_keys(pieces: DataFrame, key: str) -> DataFrame:
    """The keys that have more than one piece: at most one per partition, as only the last can go on in the next."""
    ends = pieces.groupBy("_pid").agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("ends"))
    return ends.select(F.explode("ends").alias(key)).groupBy(key).count().filter("count > 1").select(key)


def with_previous(df: DataFrame, key: str, order, values, partitions: int | None = None) -> DataFrame:
    """Add ``_prev`` (struct of ``values`` of the previous row, NULL for the first) per ``key``."""
    sort_cols = [key, *order]
    s = in_pieces(df, key, order, partitions)
    piece = Window.partitionBy("_pid", key).orderBy(*order)
    vals = F.struct(*values)
    local = s.withColumn("_prev", F.lag(vals).over(piece)).withColumn("_rn", F.row_number().over(piece))
    last = s.groupBy("_pid").agg(
        F.max(F.struct(*[F.col(c) for c in sort_cols], vals.alias("v"))).alias("_last")
    ).select((F.col("_pid") + 1).alias("_pid"), F.col("_last." + key).alias("_last_key"), F.col("_last.v").alias("_last_v"))
    joined = local.join(F.broadcast(last), "_pid", "left")
    carry = F.when((F.col("_rn") == 1) & (F.col("_last_key") == F.col(key)), F.col("_last_v"))
    return joined.withColumn("_prev", F.coalesce(F.col("_prev"), carry)).drop("_pid", "_rn", "_last_key", "_last_v")
