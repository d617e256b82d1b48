"""Product observations: one row per product page, every field extractor combined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.operators import fields as X
from vitrine.operators.links import product_link_urls

SPEC_TYPE = "array<struct<spec_key:string,spec_value:string,spec_group:string>>"
IMAGE_TYPE = "array<struct<image_url:string,alt:string,position:int,is_primary:boolean>>"


def product_link_keys(parsed: DataFrame) -> DataFrame:
    """Distinct canonical forms of every product link found on listing pages."""
    return (
        parsed.select(F.explode(product_link_urls()).alias("link"))
        .select(U.canonicalize("link").alias("key"))
        .distinct()
    )


def only_product_pages(pages: DataFrame, link_keys: DataFrame) -> DataFrame:
    """Pages whose canonical URL equals the canonical form of some product link."""
    return pages.join(link_keys, U.canonicalize(F.col("url")) == F.col("key"), "left_semi")


def observe(product_pages: DataFrame) -> DataFrame:
    """Extract every product field of parsed product pages.

    Needs ``page_id, url, fetched_at, raw_code, nodes``.  Adds ``has_name``;
    rows without a name are the rejected pages.
    """
    name = X.scalar_value("name")
    r = X.rating()
    obs = product_pages.select(
        "page_id", "url", "host",
        F.col("fetched_at").alias("crawled_at"),
        name.alias("name"),
        F.coalesce(X.scalar_value("brand"), F.lit("")).alias("brand"),
        X.product_code(F.col("raw_code")).alias("product_code"),
        X.scalar_value("price_regular").alias("price_regular"),
        X.scalar_value("price_promo").alias("price_promo"),
        X.scalar_value("price_old").alias("price_old"),
        X.scalar_value("discount_percent").alias("discount_percent"),
        X.scalar_value("short_desc").alias("short_desc"),
        X.scalar_value("full_desc").alias("full_desc_html"),
        F.coalesce(X.specifications(), F.array().cast(SPEC_TYPE)).alias("specifications"),
        F.coalesce(X.images(F.col("url")), F.array().cast(IMAGE_TYPE)).alias("images"),
        r["rating_avg"].alias("rating_avg"),
        r["review_count"].alias("review_count"),
        F.coalesce(X.scalar_value("availability"), F.lit("")).alias("availability"),
        F.coalesce(X.scalar_value("warranty"), F.lit("")).alias("warranty_info"),
        F.coalesce(X.scalar_value("shipping"), F.lit("")).alias("shipping_info"),
        X.meta_title().alias("meta_title"),
        X.meta_desc().alias("meta_desc"),
        X.canonical_url(F.col("url")).alias("canonical_url"),
        U.slug(F.col("url")).alias("slug"),
    )
    return obs.withColumn(
        "hash_content",
        X.content_hash(F.col("name"), F.col("price_regular"), F.col("price_promo"), F.col("short_desc")),
    ).withColumn("has_name", F.col("name").isNotNull())


OBSERVATION_COLUMNS = [
    "page_id", "url", "canonical_url", "slug", "crawled_at", "name", "brand", "product_code",
    "price_regular", "price_promo", "price_old", "discount_percent", "short_desc", "full_desc_html",
    "specifications", "images", "rating_avg", "review_count", "availability", "warranty_info",
    "shipping_info", "meta_title", "meta_desc", "hash_content",
]
