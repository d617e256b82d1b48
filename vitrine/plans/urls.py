"""URL jobs over stored and resolved URLs: normalization, slugs, paths, shapes and scope.

All are native column expressions over distinct URLs: one aggregate to make
the URLs distinct (with map-side partial aggregation), no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.plans.extraction import resolve_links
from vitrine.plans.sizing import broadcast_if_small
from vitrine.sources.tables import Tables


def distinct_stored_urls(t: Tables) -> DataFrame:
    return t.crawl_pages.select("url").filter(F.col("url").isNotNull()).distinct()


def canonicalize_urls(spark: SparkSession, root: str) -> DataFrame:
    """Canonical form of each distinct stored URL."""
    t = Tables(spark, root)
    return distinct_stored_urls(t).select("url", U.canonicalize(F.col("url")).alias("canonical_url"))


def url_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Last non-empty path segment of each distinct stored URL ("" for an empty or root path)."""
    t = Tables(spark, root)
    return distinct_stored_urls(t).select("url", U.slug(F.col("url")).alias("slug"))


def clean_paths(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned path of each distinct stored URL: decoded, single slashes, no trailing slash except on root."""
    t = Tables(spark, root)
    return distinct_stored_urls(t).select("url", U.clean_path(U.url_path(F.col("url"))).alias("clean_path"))


def _distinct_link_urls(spark, root) -> DataFrame:
    return resolve_links(spark, root).select("url").distinct()


def category_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each distinct resolved link is category-shaped by the home-page rule."""
    return _distinct_link_urls(spark, root).select("url", U.is_category_url(F.col("url")).alias("is_category"))


def product_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each distinct resolved link is product-shaped by the listing-page rule."""
    return _distinct_link_urls(spark, root).select("url", U.is_product_url(F.col("url")).alias("is_product"))


def featured_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each distinct resolved link is product-shaped by the looser home-page rule."""
    return _distinct_link_urls(spark, root).select("url", U.is_featured_url(F.col("url")).alias("is_featured"))


def same_site_links(spark: SparkSession, root: str) -> DataFrame:
    """Resolved links whose authority equals the site base's authority exactly."""
    t = Tables(spark, root)
    links = resolve_links(spark, root)
    page_host = t.crawl_pages.select("page_id", "host").dropDuplicates(["page_id"])
    sites = broadcast_if_small(t.crawl_sites.select("host", "base_url"))
    return (
        links.join(page_host, "page_id")
        .join(sites, "host")
        .filter(U.authority(F.col("url")) == U.authority(F.col("base_url")))
        .select("page_id", "node_pos", "url")
    )


def in_scope(url, include, exclude):
    """Whole-URL match of some include pattern and of no exclude pattern."""
    def full(p):
        return F.concat(F.lit("^(?:"), p, F.lit(")$"))

    inc = F.exists(include, lambda p: F.regexp_like(url, full(p)))
    exc = F.exists(exclude, lambda p: F.regexp_like(url, full(p)))
    return F.coalesce(inc, F.lit(False)) & ~F.coalesce(exc, F.lit(False))


def scope_urls(spark: SparkSession, root: str) -> DataFrame:
    """Seed URLs of each site's start paths, and the crawl scope of every stored URL."""
    t = Tables(spark, root)
    sites = t.crawl_sites.select("host", "base_url", "start_paths", "include_patterns", "exclude_patterns")
    seeds = sites.select(
        "host", "include_patterns", "exclude_patterns",
        F.explode(F.array_distinct("start_paths")).alias("path"),
        F.regexp_replace("base_url", "/$", "").alias("origin"),
    ).select(
        "host", F.lit("seed").alias("kind"), F.concat("origin", "path").alias("url"),
        "include_patterns", "exclude_patterns",
    ).dropDuplicates(["host", "url"])
    stored = (
        t.crawl_pages.select("host", "url").filter(F.col("url").isNotNull()).distinct()
        .join(broadcast_if_small(sites), "host")
        .select("host", F.lit("stored").alias("kind"), "url", "include_patterns", "exclude_patterns")
    )
    both = seeds.unionByName(stored)
    return both.select(
        "host", "kind", "url",
        in_scope(F.col("url"), F.col("include_patterns"), F.col("exclude_patterns")).alias("in_scope"),
    )

URL_SLUGS_SQL = r"""
SELECT url,
       coalesce(list_filter(string_split(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), '/'), lambda x: x <> '')[-1], '') AS slug
FROM (SELECT DISTINCT url FROM crawl_pages WHERE url IS NOT NULL)
"""

REFERENCE_SQL = {"url_slugs": URL_SLUGS_SQL}
