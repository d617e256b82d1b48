"""Put together the products that a catalog holds under several spellings of one url."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.plans import catalog as C
from vitrine.plans import replay as R
from vitrine.plans.sizing import checkpointed
from vitrine.sources.catalog import open_store
from vitrine.sources.tables import Tables

#: Columns that follow rules of their own; of all others the last value that is not null stays.
OWN_RULES = ("id", "url", "first_seen_at", "last_seen_at", "crawled_at", "review_count")


def one_spelling(url) -> F.Column:
    """The canonical form of ``url`` with its host in lower case."""
    full = U.canonicalize(url)
    before, host = (F.regexp_extract(full, r"^([^/?#]*//(?:[^@/?#]*@)?)([^/?#]*)", i) for i in (1, 2))
    return F.concat(before, F.lower(host), F.substring(full, F.length(before) + F.length(host) + 1, F.length(full)))


def consolidated(products: DataFrame) -> DataFrame:
    """One product per url once its spelling is set aside, with its ``spelling``, the number of ``urls`` and the ``last_id``.

    The product first seen keeps its url and id.  Values come from the last crawled product that has one;
    ``last_id`` is the last crawled product itself.  Only extremes are aggregated, so a page with very many
    spellings makes no large group.
    """
    last = lambda c, known: F.max(F.when(known, F.struct("crawled_at", "url", F.col(c).alias("v"))))["v"]
    kept = F.min(F.struct("first_seen_at", "url", "id"))
    merged = products.groupBy(one_spelling(F.col("url")).alias("spelling")).agg(
        kept["id"].alias("id"), kept["url"].alias("url"), F.count(F.lit(1)).alias("urls"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"), F.max("crawled_at").alias("crawled_at"),
        F.coalesce(last("review_count", F.col("review_count") > 0), F.lit(0)).alias("review_count"),
        last("id", F.lit(True)).alias("last_id"),
        *[last(c, F.col(c).isNotNull()).alias(c) for c in products.columns if c not in OWN_RULES],
    )
    return merged.select("spelling", "urls", "last_id", *products.columns)


def consolidate_catalog(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """List every product of the store's catalog once, whatever spellings of its url were crawled.

    A store without products first takes in this crawl's.  A product keeps the specifications and images of
    its last crawled spelling, even if that has none; those of other spellings, and rows that belong to no product,
    go.  Price history moves to the product that stays.  Running it again changes nothing.
    """
    t = Tables(spark, root)
    store = open_store(spark, "consolidated", store_folder)
    if not store.exists("products"):
        found = checkpointed(C.observations(t)).withColumn("category_url", F.lit(None).cast("string"))
        with store.commit():
            R.write_products(t, found, store)
    before = store.read("products")
    merged = checkpointed(consolidated(before))
    moved = checkpointed(before.select(F.col("id").alias("product_id"), one_spelling(F.col("url")).alias("spelling")).join(
        merged.select("spelling", F.col("id").alias("kept_id"), "last_id"), "spelling").drop("spelling"))

    def moved_rows(name: str, who: DataFrame, how: str) -> DataFrame:
        rows = store.read(name)
        return rows.join(who, "product_id", how).withColumn(
            "product_id", F.coalesce("kept_id", "product_id")).select(*rows.columns)

    children = ("product_specs", "product_images")
    last = moved.filter("product_id = last_id")
    with store.commit():
        tables = {name: store.write(name, moved_rows(name, last, "inner")) for name in children if store.exists(name)}
        if store.exists("price_history"):
            store.write("price_history", moved_rows("price_history", moved, "left"))
        store.write("products", merged)
    result = merged
    for name, label in zip(children, ("specs", "images")):
        if name not in tables:
            result = result.withColumn(label, F.lit(0).cast("bigint"))
            continue
        counts = tables[name].groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias(label))
        result = result.join(counts, "id", "left").withColumn(label, F.coalesce(label, F.lit(0)).cast("bigint"))
    return result.select(
        F.col("spelling").alias("canonical_url"), "url", "urls", "name", "brand", "price_regular", "price_promo",
        "review_count", "first_seen_at", "crawled_at", "specs", "images")
