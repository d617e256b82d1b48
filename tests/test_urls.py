"""URL rules on URLs written for the tests, with results worked out by hand."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from vitrine.functions import urls as U

SHOP = "https://shop.example"

# url: canonical form, slug, clean path
FORMS = {
    f"{SHOP}/tv/?utm_source=x#top": (f"{SHOP}/tv", "tv", "/tv"),
    f"{SHOP}/tv/?page=2&REF=x&flag": (f"{SHOP}/tv/?page=2", "tv", "/tv"),
    f"{SHOP}/tv/?gclid=1&size=43&fbclid=2&page=3": (f"{SHOP}/tv/?size=43&page=3", "tv", "/tv"),
    f"{SHOP}/tv/model-a#specs": (f"{SHOP}/tv/model-a", "model-a", "/tv/model-a"),
    f"{SHOP}/tv/model-a///": (f"{SHOP}/tv/model-a", "model-a", "/tv/model-a"),
    f"{SHOP}/": (f"{SHOP}/", "", "/"),
    SHOP: (SHOP, "", ""),
    f"{SHOP}/a//b%20c+d/": (f"{SHOP}/a//b%20c+d", "b%20c+d", "/a/b c+d"),
    f"{SHOP}/x/%C3%A9/": (f"{SHOP}/x/%C3%A9", "%C3%A9", "/x/é"),
    f"{SHOP}/tivi.html?source=mail": (f"{SHOP}/tivi.html", "tivi.html", "/tivi.html"),
}

# url: category-shaped, product-shaped, product-shaped by the looser home-page rule
SHAPES = {
    f"{SHOP}/tivi": (True, False, False),
    f"{SHOP}/tv": (False, False, False),
    f"{SHOP}/tivi/samsung": (True, True, True),
    f"{SHOP}/tivi/samsung/qled": (False, True, True),
    f"{SHOP}/tivi.html": (False, True, True),
    f"{SHOP}/sport": (True, True, True),
    f"{SHOP}/tin-tuc/a": (False, False, True),
    f"{SHOP}/gio-hang": (False, False, False),
    f"{SHOP}/": (False, False, False),
}


def run(spark, urls, expr):
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    return {r.url: r.v for r in df.select("url", expr.alias("v")).collect()}


@pytest.mark.parametrize("rule", ["canonical", "slug", "clean path"])
def test_forms(spark, rule):
    exprs = {
        "canonical": U.canonicalize(F.col("url")), "slug": U.slug(F.col("url")),
        "clean path": U.clean_path(U.url_path(F.col("url"))),
    }
    place = list(exprs).index(rule)
    assert run(spark, FORMS, exprs[rule]) == {u: want[place] for u, want in FORMS.items()}


def test_canonicalize_is_idempotent(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/crawl_pages.parquet").select("url").distinct().collect()
    once = run(spark, [r.url for r in rows], U.canonicalize(F.col("url")))
    twice = run(spark, list(set(once.values())), U.canonicalize(F.col("url")))
    assert all(twice[v] == v for v in once.values())


def test_shapes(spark):
    rules = (U.is_category_url, U.is_product_url, U.is_featured_url)
    got = [run(spark, SHAPES, rule(F.col("url"))) for rule in rules]
    assert {u: tuple(g[u] for g in got) for u in SHAPES} == SHAPES


@pytest.mark.parametrize("href,expected", [
    ("/a/../b?x=1#f", "https://shop.example/b?x=1#f"),
    ("/a/./b/", "https://shop.example/a/b/"),
    ("//cdn.example/a", "https://cdn.example/a"),
    ("http://other.example/x", "http://other.example/x"),
    ("HTTP://x", None),
    ("a.html", None),
    ("?page=2", None),
    (" /x", None),
    ("#", None),
    ("javascript:void(0)", None),
])
def test_resolve_href(spark, href, expected):
    df = spark.createDataFrame([(href, "https://shop.example/")], "h string, b string")
    got = df.select(U.resolve_href(F.col("h"), F.col("b")).alias("u")).first().u
    assert got == expected
    if expected and href.startswith("/") and not href.startswith("//"):
        assert got == urljoin("https://shop.example/", href)
