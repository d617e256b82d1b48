"""Crawl single categories on their own, with bounds on pages and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans import replay as R
from vitrine.plans.sizing import checkpointed
from vitrine.sources.catalog import open_store
from vitrine.sources.tables import Tables


def crawl_category(
    spark: SparkSession, root: str, category_url: str | None = None, max_pages: int = 50, max_products: int = 1000,
    exact: bool = False, store_folder: str | None = None,
) -> DataFrame:
    """Crawl one category, or each active one on its own, and merge its products into the store's catalog.

    A listing page is taken whole while fewer than ``max_products`` products were saved before it; with
    ``exact``, saving stops at that number, in the order of the links.  The store also gets a row
    in ``crawl_errors`` for every listing or product page that was needed and could not be used.
    """
    t = Tables(spark, root)
    store = open_store(spark, "category", store_folder)
    cats = t.catalog_categories.filter("is_active").select("url").distinct()
    if category_url is not None:
        cats = spark.createDataFrame([(category_url,)], "url string")
    cats = cats.withColumn("category_id", F.xxhash64("url")).withColumn("is_active", F.lit(True))
    lookups = R.Lookups(t, checkpoint=True)
    walked = checkpointed(R.walk(t, R.listing_urls(cats, t.crawl_sites, max_pages), True, lookups))

    links = walked.select("category_url", "page", F.posexplode("link_urls").alias("pos", "url"))
    first = links.groupBy("category_url", "url").agg(F.min(F.struct("page", (F.col("pos") + 1).cast("int").alias("position"))).alias("f"))
    first = first.select("category_url", "url", "f.*")
    needed = first.select("url").distinct().withColumn("host", R.site_of(F.col("url")))
    obs = checkpointed(R.stored_products(t, needed, True, lookups))
    found = checkpointed(first.join(obs.select("url", "has_name"), "url", "left").withColumn(
        "saved", F.coalesce("has_name", F.lit(False)).cast("int")))

    # Running counts: over the pages of a category, at most ``max_pages``, then over the links of one page.
    per_page = walked.select("category_url", "page").join(
        found.groupBy("category_url", "page").agg(F.sum("saved").alias("n")), ["category_url", "page"], "left")
    pages = Window.partitionBy("category_url").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    taken = per_page.withColumn("before", F.coalesce(F.sum("n").over(pages), F.lit(0))).filter(F.col("before") < max_products)
    found = found.join(taken.select("category_url", "page", "before"), ["category_url", "page"])
    if exact:
        of_page = Window.partitionBy("category_url", "page").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
        found = found.withColumn("before", F.col("before") + F.coalesce(F.sum("saved").over(of_page), F.lit(0)))
        found = found.filter(F.col("before") < max_products)
    found = checkpointed(found)

    saved = found.filter("saved = 1").select("category_url", "url", "page", "position")
    rows = saved.groupBy("url").agg(F.min("category_url").alias("category_url")).join(obs, "url")
    unread = walked.filter(F.col("page_id").isNull()).join(taken, ["category_url", "page"], "left_semi")
    missing = unread.select("url", F.lit("listing").alias("stage")).unionByName(
        found.filter("saved = 0").select("url", F.lit("product").alias("stage")))
    with store.commit():
        R.write_products(t, rows, store)
        store.write("crawl_errors", R.with_reasons(t, missing, obs))
    return saved.join(obs, "url").select(
        "category_url", "url", "page", "position", "name", "price_regular", "price_promo", "crawled_at")
