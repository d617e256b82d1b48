"""Link and listing rules over parsed nodes: product links, pagination, breadcrumbs, categories.

All rules are per-page array expressions, so they run map-side with no
shuffle; only the final ``posexplode`` turns a page's list into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.operators.fields import all_matches, first_matches, scalar_value
from vitrine.plans.sizing import broadcast_if_small

# Anchor texts that never name a category (compared lower-cased).
NAV_WORDS = ("danh mục", "tất cả", "xem thêm", "more", "menu", "home", "trang chủ")

# Breadcrumb item texts that are dropped.
CRUMB_SKIP = ("", "Home", "Trang chủ", ">")

FEATURED_DEFAULT_NAME = "Featured Product"


def with_base(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``base``: the site's ``base_url`` for the page's host, else the page URL's origin."""
    s = broadcast_if_small(
        sites.select("host", F.col("base_url").alias("_site_base")).dropDuplicates(["host"])
    )
    return (
        pages.join(s, "host", "left")
        .withColumn("base", F.coalesce("_site_base", U.origin(F.col("url"))))
        .drop("_site_base")
    )


def keep_first_per_key(df: DataFrame, column: str, key) -> DataFrame:
    """Keep the elements of array ``column`` whose key did not occur earlier, in order.

    Sort-based (n log n) and per row: tag each element with its index, sort
    by (key, index), pair every element with its predecessor (``zip_with``
    against the array shifted by one), keep those whose key differs from
    the predecessor's, then restore the original order.
    """
    tagged = F.transform(column, lambda a, i: F.struct(key(a).alias("k"), i.alias("i"), a.alias("v")))
    df = df.withColumn("_sorted", F.array_sort(tagged))
    elem = df.schema["_sorted"].dataType.elementType.simpleString()
    shifted = F.concat(F.array(F.lit(None).cast(elem)), F.col("_sorted"))
    pairs = F.zip_with("_sorted", shifted, lambda c, p: F.struct(c.alias("c"), p.alias("p")))
    firsts = F.filter(
        pairs, lambda x: x["c"].isNotNull() & (x["p"].isNull() | ~F.equal_null(x["p"]["k"], x["c"]["k"]))
    )
    back = F.array_sort(F.transform(firsts, lambda e: F.struct(e["c"]["i"].alias("i"), e["c"]["v"].alias("v"))))
    return df.withColumn(column, F.transform(back, lambda e: e["v"])).drop("_sorted")


def product_link_urls() -> Column:
    """Distinct product-shaped URLs of a listing page, first-seen order (needs ``nodes``, ``base``)."""
    resolved = F.transform(
        all_matches("product_links"), lambda n: U.resolve_href(n["attrs"]["href"], F.col("base"))
    )
    kept = F.filter(resolved, lambda u: u.isNotNull() & U.is_product_url(u))
    return F.array_distinct(kept)


def has_product_link_match() -> Column:
    return F.exists("nodes", lambda n: n["field"] == F.lit("product_links"))


def has_next() -> Column:
    """A usable next link, or an active page number below the highest page number."""
    next_link = F.exists(
        first_matches("next_page"),
        lambda n: n["attrs"]["href"].isNotNull() & ~n["attrs"]["href"].isin("", "#"),
    )
    numbered = F.filter(all_matches("page_numbers"), lambda n: n["text"].rlike("^[0-9]+$"))
    nums = F.transform(numbered, lambda n: n["text"].try_cast("long"))
    active = F.filter(numbered, lambda n: F.coalesce(n["attrs"]["class"], F.lit("")).contains("active"))
    current = F.try_element_at(active, F.lit(-1))["text"].try_cast("long")
    pager = current.isNotNull() & (current != 0) & (current < F.array_max(nums))
    return next_link | F.coalesce(pager, F.lit(False))


def next_url() -> Column:
    """First next-page link that resolves (``/...`` or ``http...``), else NULL (needs ``base``)."""
    cands = F.transform(
        first_matches("next_page"),
        lambda n: F.when(~n["attrs"]["href"].isin("", "#"), U.resolve_href(n["attrs"]["href"], F.col("base"))),
    )
    return F.try_element_at(F.filter(cands, lambda u: u.isNotNull()), F.lit(1))


def crumbs() -> Column:
    """Breadcrumb texts from the first container (in rank order) that yields any item."""
    items = F.filter(
        "nodes",
        lambda n: (n["field"] == F.lit("breadcrumb_items")) & ~n["text"].isin(*CRUMB_SKIP),
    )
    first_rank = F.try_element_at(items, F.lit(1))["container_rank"]
    return F.coalesce(
        F.transform(F.filter(items, lambda n: n["container_rank"] == first_rank), lambda n: n["text"]),
        F.array().cast("array<string>"),
    )


def product_count() -> Column:
    """First run of digits of the first count element whose text has a digit."""
    texts = F.filter(
        F.transform(first_matches("product_count"), lambda n: n["text"]), lambda t: t.rlike("[0-9]")
    )
    return F.regexp_extract(F.try_element_at(texts, F.lit(1)), "([0-9]+)", 1).try_cast("int")


def category_title() -> Column:
    return F.coalesce(scalar_value("category_title"), F.lit(""))


def link_label(n) -> Column:
    """Label of an anchor: its text, else its title, else its first image's alt."""
    text = n["text"]
    collapsed = U.py_strip(F.regexp_replace(text, r"(?U)\s+", " "))
    by_text = F.when((F.length(text) > 2) & ~F.lower(collapsed).isin(*NAV_WORDS), collapsed)
    title = n["attrs"]["title"]
    by_title = F.when(F.length(title) > 2, U.py_strip(title))
    alt = n["img_alt"]
    by_alt = F.when(F.length(alt) > 2, U.py_strip(alt))
    return F.coalesce(by_text, by_title, by_alt)


def is_home_url(url) -> Column:
    return U.url_path(url).isin("", "/")


def category_link_rows() -> Column:
    """Deduplicated, labelled category links of a home page (needs ``nodes``, ``base``).

    Candidates in (selector rank, document order); the first occurrence of
    each URL is kept before its label is checked, so an unlabelled first
    anchor hides later labelled ones; then the first row per label.
    """
    cands = F.transform(
        all_matches("category_links"),
        lambda n: F.struct(
            U.resolve_href(n["attrs"]["href"], F.col("base")).alias("url"),
            link_label(n).alias("name"),
            n["selector"].alias("selector_used"),
        ),
    )
    cands = F.filter(cands, lambda c: c["url"].isNotNull() & U.is_category_url(c["url"]))
    return cands


def featured_rows() -> Column:
    """Featured product links of a home page, duplicates kept (needs ``nodes``, ``base``)."""
    cands = F.transform(
        all_matches("featured_links"),
        lambda n: F.struct(
            U.resolve_href(n["attrs"]["href"], F.col("base")).alias("url"),
            F.when(n["text"] != "", n["text"]).otherwise(F.lit(FEATURED_DEFAULT_NAME)).alias("name"),
        ),
    )
    return F.filter(cands, lambda c: c["url"].isNotNull() & U.is_featured_url(c["url"]))
