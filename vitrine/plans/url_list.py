"""Crawl exactly the product urls that someone has listed in a text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.plans import replay as R
from vitrine.plans.sizing import checkpointed
from vitrine.sources.catalog import open_store
from vitrine.sources.tables import Tables

SAVED_VALUES = ("name", "price_regular", "price_promo", "crawled_at")


def crawl_url_list(spark: SparkSession, root: str, url_file: str, store_folder: str | None = None) -> DataFrame:
    """Merge the products of the urls in ``url_file`` into the store's catalog, and say what became of every url.

    The file is UTF-8 text with one url per line; blank lines and repeated urls don't matter.  Each url
    stands for its latest good page.  ``outcome`` is ``disallowed`` (by the robots rules of a site that checks
    them), ``missing``, ``no_name`` or ``saved``; only saved urls have values.
    """
    t = Tables(spark, root)
    store = open_store(spark, "url-list", store_folder)
    lines = spark.read.text(url_file).select(U.py_strip("value").alias("url"))
    wanted = checkpointed(lines.filter("url != ''").distinct().withColumn("host", R.site_of(F.col("url"))))
    lookups = R.Lookups(t, checkpoint=True)
    refused = checkpointed(R.blocked_urls(t, wanted, lookups.rules).distinct())
    obs = checkpointed(R.stored_products(t, wanted.join(refused, "url", "left_anti"), False, lookups))
    saved = obs.filter("has_name").withColumn("category_url", F.lit(None).cast("string"))
    with store.commit():
        R.write_products(t, saved, store)

    outcome = (
        F.when(F.col("refused"), "disallowed").when(F.col("has_name").isNull(), "missing")
        .when(~F.col("has_name"), "no_name").otherwise("saved")
    )
    found = wanted.select("url").join(refused.withColumn("refused", F.lit(True)), "url", "left").join(
        obs.select("url", "has_name", *SAVED_VALUES), "url", "left").withColumn("outcome", outcome)
    return found.select("url", "outcome", *[F.when(F.col("outcome") == "saved", F.col(c)).alias(c) for c in SAVED_VALUES])
