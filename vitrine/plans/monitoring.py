"""Reports for the people who run the crawls: what failed, what jumped in price, what lacks a category."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.plans import catalog as C
from vitrine.plans.history import page_log
from vitrine.plans.replay import first_seen, listing_urls, walk
from vitrine.plans.sizing import checkpoint_dir
from vitrine.sources.catalog import open_store
from vitrine.sources.tables import Tables


def crawl_error_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per run, the URLs whose last fetch or extraction failed, with the reason; written for re-queueing.

    A stored page counts over a fetch attempt of the same moment, so a page that
    a retry fetched in the same run is no error.  Missing robots files are none.
    """
    t = Tables(spark, root)
    status = F.col("status_code")
    attempts = t.fetch_log.select(
        "session_id", "url", "crawled_at", F.lit(0).alias("is_page"), F.col("log_id").alias("id"),
        F.when(F.col("error_message").isNotNull(), F.col("error_message"))
        .when(status.isNull(), "no_response")
        .when(status >= 400, F.concat(F.lit("HTTP "), status.cast("string"))).alias("reason"),
    )
    pages = page_log(t).select(
        "session_id", "url", "crawled_at", F.lit(1).alias("is_page"), F.col("page_id").alias("id"),
        F.col("error_message").alias("reason"),
    )
    last = attempts.unionByName(pages).groupBy("session_id", "url").agg(
        F.max_by(F.struct("reason", "crawled_at"), F.struct("crawled_at", "is_page", "id")).alias("o")
    )
    failed = last.where(F.col("o.reason").isNotNull() & (U.url_path(F.col("url")) != "/robots.txt")).select(
        F.regexp_replace(F.lower(U.host_of(F.col("url"))), r":\d*$", "").alias("host"),
        "session_id", "url", "o.reason", F.col("o.crawled_at").alias("failed_at"),
    )
    path = out or os.path.join(checkpoint_dir(spark), f"crawl-errors-{uuid.uuid4().hex}")
    failed.write.parquet(path)
    return spark.read.parquet(path)


def price_outliers(spark: SparkSession, root: str, share: float = 0.25) -> DataFrame:
    """Products whose effective price moved by more than ``share`` against the prior catalog.

    The effective price is the promotional one, else the regular one, of the
    prior row and of the latest observation; a promotion that ended is a rise.
    """
    t = Tables(spark, root)
    price = F.coalesce("price_promo", "price_regular")
    old = C.prior_products(t.catalog_products).select("url", "category_id", price.alias("old_price"))
    new = C.observations(t).groupBy("url").agg(F.max_by(price, F.struct("crawled_at", "page_id")).alias("new_price"))
    names = t.catalog_categories.select("category_id", F.col("name").alias("category_name"))
    usable = (F.col("old_price") > 0) & (F.col("old_price") < float("inf"))
    moved = old.where(usable).join(new, "url").withColumn("change", (F.col("new_price") - F.col("old_price")) / F.col("old_price"))
    return moved.where(F.abs("change") > share).join(names, "category_id", "left").select(
        "category_id", "category_name", "url", "old_price", "new_price", "change"
    )


def categorize_products(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Every merged product with the category whose listing first led to it, else its prior one; writes the products.

    Links and products are matched by canonical URL, since the same product is
    fetched under several spellings.
    """
    t = Tables(spark, root)
    seen = first_seen(walk(t, listing_urls(t.catalog_categories, t.crawl_sites)))
    led = seen.groupBy(U.canonicalize(F.col("url")).alias("key")).agg(
        F.min_by("category_id", F.struct("category_id", "page", "position")).alias("led_by")
    )
    categories = t.catalog_categories.select(
        F.col("category_id").alias("_id"), F.col("name").alias("category_name"), "breadcrumb_path"
    )
    merged = C.merged_catalog(t)
    placed = merged.join(led, U.canonicalize(F.col("url")) == F.col("key"), "left").withColumn(
        "category_id", F.coalesce("led_by", "category_id")
    )
    placed = placed.join(categories, F.col("category_id") == F.col("_id"), "left").withColumn(
        "category_path", F.when(F.col("led_by").isNotNull(), F.col("breadcrumb_path")).otherwise(F.col("category_path"))
    )
    store = open_store(spark, "categorized", store_folder)
    written = store.write("products", placed.select(*merged.columns).withColumnRenamed("product_id", "id"))
    return written.join(categories, F.col("category_id") == F.col("_id"), "left").select("url", "category_id", "category_path", "category_name")
