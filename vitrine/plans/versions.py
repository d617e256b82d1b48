"""Every version of each product with the time it was valid, to read the catalog of any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.sequence import in_pieces, split_keys
from vitrine.plans import catalog as C
from vitrine.plans.sizing import checkpointed
from vitrine.sources.tables import Tables

VERSIONED = ("name", "price_regular", "price_promo", "short_desc")
ORDER = ("src", "crawled_at", "page_id")


def versions(catalog_products: DataFrame, observations: DataFrame, partitions: int | None = None) -> DataFrame:
    """``url, version``, the versioned columns, ``valid_from`` and ``valid_to`` (NULL for the current version).

    A product's rows are the prior one and then its observations by (crawled_at, page_id).  After
    each row the product has the latest non-null value of every column; a version starts where
    one of them changes.  It holds from the latest ``crawled_at`` so far, so late pages never
    make versions overlap.

    Rows of one url may lie in several partitions.  Each piece is worked out on its own, and what
    the pieces before it end with is carried over, in a table of at most one url per partition.
    """
    prior = C.prior_products(catalog_products).select(
        "url", F.lit(0).alias("src"), "crawled_at", F.lit(None).cast("bigint").alias("page_id"), *VERSIONED)
    rows = prior.unionByName(observations.select("url", F.lit(1).alias("src"), "crawled_at", "page_id", *VERSIONED))
    rows = in_pieces(rows, "url", ORDER, partitions)
    split = F.broadcast(split_keys(rows, "url"))
    piece = Window.partitionBy("_pid", "url").orderBy(*ORDER)
    so_far = piece.rowsBetween(Window.unboundedPreceding, 0)
    of_url = Window.partitionBy("url").orderBy("_pid")
    earlier = of_url.rowsBetween(Window.unboundedPreceding, -1)

    place = F.struct(*ORDER)
    ends = rows.join(split, "url", "left_semi").groupBy("_pid", "url").agg(
        F.max("crawled_at").alias("at"), *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in VERSIONED])
    carried = ends.select(
        "_pid", "url", F.max("at").over(earlier).alias("_at"),
        F.struct(*[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in VERSIONED]).alias("_state"),
    ).filter(F.col("_at").isNotNull())
    rows = rows.join(F.broadcast(carried), ["_pid", "url"], "left")
    state = F.struct(*[
        F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col("_state")[c]).alias(c) for c in VERSIONED])
    rows = rows.select(
        "_pid", "url", *ORDER, "_state", state.alias("state"),
        F.greatest(F.max("crawled_at").over(so_far), "_at").alias("valid_from"))
    before = F.coalesce(F.lag("state").over(piece), "_state")
    starts = rows.withColumn("_before", before).filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("state")))
    starts = checkpointed(starts.select("_pid", "url", *ORDER, "state", "valid_from"))

    parts = starts.join(split, "url", "left_semi").groupBy("_pid", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("valid_from", place).alias("first"))
    around = parts.select("_pid", "url", F.sum("n").over(earlier).alias("_n"), F.lead("first").over(of_url).alias("_next"))
    starts = starts.join(F.broadcast(around), ["_pid", "url"], "left")
    return starts.select(
        "url", (F.row_number().over(piece) + F.coalesce("_n", F.lit(0))).cast("int").alias("version"), "state.*", "valid_from",
        F.coalesce(F.lead("valid_from").over(piece), "_next").alias("valid_to"),
    )


def product_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each catalog product with its period of validity."""
    t = Tables(spark, root)
    return versions(t.catalog_products, C.observations(t))
