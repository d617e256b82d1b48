"""Extraction jobs over stored pages: nodes, fields, links, listings and products.

Every job here takes ``(spark, root)`` where ``root`` is the folder holding
the input tables, reads what it needs and returns a DataFrame.  The HTML of
a page is parsed once per job (see :mod:`vitrine.operators.nodes`); jobs
that read the parsed pages twice cut the lineage with a checkpoint first so
that the Python step is neither repeated nor redone after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.operators import fields as X
from vitrine.operators import links as LK
from vitrine.operators.nodes import parse_nodes
from vitrine.operators.products import observe, only_product_pages, product_link_keys
from vitrine.plans.sizing import checkpoint_dir, checkpointed
from vitrine.sources import profile as P
from vitrine.sources.tables import Tables

# Fields listed by select_nodes: the profile fields, the fixed scalar fields, and the fixed lists for links and metadata.
NODE_FIELDS = tuple(P.PROFILE_FIELDS) + tuple(f for f in P.SCALAR_FIELDS if f not in P.PROFILE_FIELDS) + (
    "featured_links", "page_numbers", "product_count", "meta_title", "meta_description", "canonical_link",
)
FIRST_ONLY = frozenset(P.SCALAR_FIELDS) | {
    "rating", "meta_title", "meta_description", "canonical_link", "meta_code", "next_page",
} | set(P.MARKER_FIELDS)
PRODUCT_PARSE = ("product_links",) + P.PRODUCT_FIELDS


def good_pages(t: Tables) -> DataFrame:
    """Stored responses with status 200 and a body (copies not yet removed)."""
    return t.crawl_pages.filter((F.col("status_code") == 200) & F.col("html").isNotNull())


def parsed_pages(
    t: Tables, fields, outer=(), first_only=FIRST_ONLY, pages=None, with_code=False, keep=(), dedupe=True
):
    """Parse each distinct good page once for ``fields``; adds ``nodes`` and ``base``.

    Copies of a page (same ``page_id``) are removed after parsing, on the
    node rows, so raw HTML is not shuffled for it.
    """
    src = good_pages(t) if pages is None else pages
    cols = ["page_id", "url", "host", "fetched_at", "html", *keep]
    if with_code:
        src = src.withColumn("raw_code", X.raw_code(F.col("html")))
        cols.append("raw_code")
    parsed = parse_nodes(src.select(*cols), t.selector_profiles, fields, outer, first_only)
    if dedupe:
        parsed = parsed.dropDuplicates(["page_id"])
    return LK.with_base(parsed, t.crawl_sites)


#: Page ids that may be broadcast: counted first, 32 MB at most.
BROADCAST_IDS = 4_000_000


def parsed_pages_by_id(t: Tables, ids: DataFrame, fields, pages: DataFrame | None = None, **options) -> DataFrame:
    """:func:`parsed_pages` of the good pages whose ``page_id`` is in ``ids``.

    The ids are written and counted.  Few are broadcast, so only their pages are
    parsed; with more, every page is parsed where it lies and the node rows are
    joined.  Page bodies are never shuffled.
    """
    ids = checkpointed(ids.select("page_id").distinct())
    pages = good_pages(t) if pages is None else pages
    if ids.count() <= BROADCAST_IDS:
        return parsed_pages(t, fields, pages=pages.join(F.broadcast(ids), "page_id", "left_semi"), **options)
    return parsed_pages(t, fields, pages=pages, **options).join(ids, "page_id", "left_semi")


def parsed_product_candidates(t: Tables, more=()) -> DataFrame:
    """Good pages parsed for product links, product fields and ``more``, checkpointed."""
    parsed = parsed_pages(t, PRODUCT_PARSE + tuple(more), outer=("full_desc",), with_code=True)
    return checkpointed(parsed)


def product_observation_rows(t: Tables) -> DataFrame:
    """All product pages with their extracted fields (nameless ones flagged)."""
    parsed = parsed_product_candidates(t)
    return observe(only_product_pages(parsed, product_link_keys(parsed)))


def has(field: str):
    """Column: the page has at least one match for ``field``."""
    return F.exists("nodes", lambda n: n["field"] == F.lit(field))


# ---------------------------------------------------------------- node jobs


def select_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Every profile selector matched against every good page, matches in document order."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, NODE_FIELDS, outer=NODE_FIELDS, first_only=())
    return parsed.select("page_id", F.inline(F.filter("nodes", lambda n: n["container_rank"] == 0))).select(
        "page_id", "field", "selector_rank", "node_pos", "text", "attrs", "outer_html"
    )


def _accepted(field: str):
    """The accepted value of a scalar field as text."""
    if field == "brand":
        return X.scalar_value(field)
    return X.scalar(field)["outer_html" if field == "full_desc" else "text"]


def first_valid_field(spark: SparkSession, root: str) -> DataFrame:
    """Per page and scalar field: the accepted value and the selector rank that supplied it."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, P.SCALAR_FIELDS, outer=("full_desc",))
    entries = F.array(*[
        F.struct(
            F.lit(f).alias("field"), X.scalar(f)["rank"].alias("selector_rank"),
            _accepted(f).alias("value"),
        )
        for f in P.SCALAR_FIELDS
    ])
    return (
        parsed.select("page_id", F.inline(entries))
        .filter(F.col("selector_rank").isNotNull())
    )


def page_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Classify good pages as home, listing, product or other by marker elements."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, P.MARKER_FIELDS)
    kind = (
        F.when(LK.is_home_url(F.col("url")), "home")
        .when(has("marker_listing"), "listing")
        .when(has("marker_h1") & has("marker_price"), "product")
        .otherwise("other")
    )
    return parsed.select("page_id", kind.alias("kind"))


def selector_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per host, the default selector lists enabled by marker elements in its pages."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, P.MARKER_FIELDS)
    home = LK.is_home_url(F.col("url"))
    flags = parsed.groupBy("host").agg(
        F.bool_or(home & has("marker_home_menu")).alias("home_links"),
        F.bool_or(home).alias("home_any"),
        F.bool_or(~home & has("marker_listing")).alias("listing"),
        F.bool_or(~home & has("marker_breadcrumb")).alias("crumbs"),
        F.bool_or(has("marker_h1") & has("marker_price")).alias("product"),
        F.bool_or(has("marker_h1") & has("marker_price") & has("marker_specs")).alias("specs"),
    )
    enable = {
        "home_links": [("home", "category_links")],
        "home_any": [("home", "navigation_menu")],
        "listing": [("category", "product_cards"), ("category", "product_links"), ("category", "next_page")],
        "crumbs": [("category", "breadcrumb")],
        "product": [("product_detail", f) for f in (
            "name", "price_regular", "price_promo", "price_old", "discount_percent", "gallery_images",
            "brand", "rating")],
        "specs": [("product_detail", "specifications"), ("product_detail", "specs_kv")],
    }
    spark_rows = []
    for flag, pairs in enable.items():
        for kind, field in pairs:
            for rank, sel in enumerate(P.DEFAULT_PROFILE[kind][field], start=1):
                spark_rows.append((flag, kind, field, rank, sel))
    candidates = spark.createDataFrame(
        spark_rows, "flag string, page_kind string, field string, rank int, selector string"
    )
    stacked = flags.select(
        "host",
        F.explode(F.array(*[F.when(F.col(c), F.lit(c)) for c in enable])).alias("flag"),
    ).filter(F.col("flag").isNotNull())
    return stacked.join(F.broadcast(candidates), "flag").select(
        "host", "page_kind", "field", "rank", "selector"
    )


# ---------------------------------------------------------------- link jobs


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor with a non-empty href, resolved to an absolute http(s) URL."""
    t = Tables(spark, root)
    pages = t.crawl_pages.filter(F.col("html").isNotNull())
    parsed = parsed_pages(t, ("anchors",), first_only=(), pages=pages)
    anchors = F.filter(X.all_matches("anchors"), lambda n: F.coalesce(n["attrs"]["href"], F.lit("")) != "")
    rows = parsed.select(
        "page_id", "base", F.posexplode(F.transform(anchors, lambda n: n["attrs"]["href"])).alias("pos", "href")
    )
    return rows.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("node_pos"), "href",
        U.resolve_href(F.col("href"), F.col("base")).alias("url"),
    ).filter(F.col("url").isNotNull())


def product_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product URLs of each listing page, numbered in first-seen order."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, ("product_links",), first_only=())
    return parsed.select("page_id", F.posexplode(LK.product_link_urls()).alias("pos", "url")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "url"
    )


def has_next_page(spark: SparkSession, root: str) -> DataFrame:
    """Whether each good page's listing continues: a usable next link, or an active page number below the highest."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, ("next_page", "page_numbers"))
    return parsed.select("page_id", LK.has_next().alias("has_next"))


def next_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """The first next-page link of each good page that resolves to an absolute URL, else NULL."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, ("next_page",))
    return parsed.select("page_id", LK.next_url().alias("next_url"))


def breadcrumbs(spark: SparkSession, root: str) -> DataFrame:
    """Breadcrumb texts of each good page, from the first breadcrumb container that yields any item."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, ("breadcrumb_items",))
    return parsed.select("page_id", LK.crumbs().alias("crumbs"))


def category_info(spark: SparkSession, root: str) -> DataFrame:
    """Title, advertised product count and breadcrumb of each listing page."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, ("product_links", "category_title", "product_count", "breadcrumb_items"))
    return parsed.filter(LK.has_product_link_match()).select(
        "page_id", LK.category_title().alias("title"), LK.product_count().alias("product_count"),
        LK.crumbs().alias("breadcrumb"),
    )


def link_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label of each category-link anchor: text, else title, else first image alt."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, ("category_links",), first_only=())
    nodes = X.all_matches("category_links")
    return parsed.select("page_id", F.inline(F.transform(nodes, lambda n: F.struct(
        n["selector_rank"].alias("selector_rank"), n["node_pos"].alias("node_pos"),
        LK.link_label(n).alias("label"),
    ))))


def with_category_links(parsed: DataFrame) -> DataFrame:
    """``parsed`` with the deduplicated, labelled category links of each page in the array ``cands``."""
    df = parsed.withColumn("cands", LK.category_link_rows())
    df = LK.keep_first_per_key(df, "cands", lambda c: c["url"])
    df = df.withColumn("cands", F.filter("cands", lambda c: F.length(c["name"]) > 2))
    return LK.keep_first_per_key(df, "cands", lambda c: c["name"])


def home_category_links(parsed: DataFrame) -> DataFrame:
    """Category links of parsed home pages: ``page_id, position, name, url, selector_used``."""
    df = parsed.filter(LK.is_home_url(F.col("url"))).select("page_id", "host", "fetched_at", "url", "base", "nodes")
    df = with_category_links(df)
    return df.select(
        "page_id", "host", "fetched_at", F.col("url").alias("page_url"),
        F.posexplode("cands").alias("pos", "c"),
    ).select(
        "page_id", "host", "fetched_at", "page_url", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.name").alias("name"), F.col("c.url").alias("url"), F.col("c.selector_used").alias("selector_used"),
    )


def category_links(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, labelled category links of each home page."""
    t = Tables(spark, root)
    homes = good_pages(t).filter(LK.is_home_url(F.col("url")))
    parsed = parsed_pages(t, ("category_links",), first_only=(), pages=homes)
    return home_category_links(parsed).select("page_id", "position", "name", "url", "selector_used")


def featured_products(spark: SparkSession, root: str) -> DataFrame:
    """Featured product links of home-page promotion blocks, duplicates kept."""
    t = Tables(spark, root)
    homes = good_pages(t).filter(LK.is_home_url(F.col("url")))
    home = parsed_pages(t, ("featured_links",), first_only=(), pages=homes)
    return home.select("page_id", F.posexplode(LK.featured_rows()).alias("pos", "c")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("c.name").alias("name"),
        F.col("c.url").alias("url"),
    )


# ------------------------------------------------------------- product jobs


def _product_columns(spark, root, *cols) -> DataFrame:
    t = Tables(spark, root)
    return product_observation_rows(t).select("page_id", *cols)


def product_names(spark: SparkSession, root: str) -> DataFrame:
    """Name of each product page: the first selector match with more than three characters; nameless pages give no row."""
    return _product_columns(spark, root, "name").filter(F.col("name").isNotNull())


def product_prices(spark: SparkSession, root: str) -> DataFrame:
    """Regular, promotional and old price of each product page, read from the digits of the price elements."""
    return _product_columns(spark, root, "price_regular", "price_promo", "price_old")


def product_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Discount percent of each product page: the first number in the discount badge, never derived from prices."""
    return _product_columns(spark, root, "discount_percent")


def product_brands(spark: SparkSession, root: str) -> DataFrame:
    """Brand of each product page from a data-brand attribute or a brand element's text ("" when none)."""
    return _product_columns(spark, root, "brand")


def product_codes(spark: SparkSession, root: str) -> DataFrame:
    """Product code of each product page from JSON-LD, else a raw-HTML pattern, else meta tags ("" when none)."""
    return _product_columns(spark, root, "product_code")


def product_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Short description text and full description markup of each product page."""
    return _product_columns(spark, root, "short_desc", "full_desc_html")


def product_specs(spark: SparkSession, root: str) -> DataFrame:
    """Specification key/value rows of each product page, numbered from 1."""
    df = _product_columns(spark, root, "specifications")
    return df.select("page_id", F.posexplode("specifications").alias("pos", "s")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "s.spec_key", "s.spec_value", "s.spec_group"
    )


def product_images(spark: SparkSession, root: str) -> DataFrame:
    """Gallery images of each product page with alt text, position (from 0, gaps kept) and primary flag."""
    df = _product_columns(spark, root, "images")
    return df.select("page_id", F.inline("images")).select(
        "page_id", "position", "image_url", "alt", "is_primary"
    )


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Average rating and review count of each product page."""
    return _product_columns(spark, root, "rating_avg", "review_count")


def product_service_texts(spark: SparkSession, root: str) -> DataFrame:
    """Availability, warranty and shipping texts of each product page ("" when none)."""
    return _product_columns(spark, root, "availability", "warranty_info", "shipping_info")


def content_hashes(spark: SparkSession, root: str) -> DataFrame:
    """MD5 content hash of each product observation over name, prices and short description."""
    t = Tables(spark, root)
    return product_observation_rows(t).filter("has_name").select("page_id", "hash_content")


def page_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Title, meta description and canonical URL of each good page."""
    t = Tables(spark, root)
    parsed = parsed_pages(t, ("meta_title", "meta_description", "canonical_link"))
    return parsed.select(
        "page_id", X.meta_title().alias("meta_title"), X.meta_desc().alias("meta_desc"),
        X.canonical_url(F.col("url")).alias("canonical_url"),
    )


# ---------------------------------------------------------------- sources

QUARANTINE_REASONS = ("status", "empty_body", "not_html")


def classify_pages(pages: DataFrame) -> DataFrame:
    """Distinct stored rows with ``reason`` (NULL for a valid HTML response) and ``html_chars``."""
    ct = F.lower(F.col("content_type"))
    reason = (
        F.when(F.col("status_code") != 200, "status")
        .when(F.col("html").isNull() | (F.col("html") == ""), "empty_body")
        .when(F.col("content_type").isNotNull() & ~ct.startswith("text/html"), "not_html")
    )
    small = pages.select(
        "page_id", "session_id", "url", "host", "fetched_at", "ingested_at", "status_code", "content_type",
        F.length("html").cast("int").alias("html_chars"), reason.alias("reason"),
    )
    return small.dropDuplicates(["page_id"])


def read_pages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Valid HTML responses once each; the rest are written to a quarantine folder with a reason."""
    import os
    import uuid

    t = Tables(spark, root)
    rows = checkpointed(classify_pages(t.crawl_pages))
    path = quarantine or os.path.join(checkpoint_dir(spark), f"quarantine-{uuid.uuid4().hex}")
    rows.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(path)
    return rows.filter(F.col("reason").isNull()).select("page_id", "url", "host", "fetched_at", "html_chars")
