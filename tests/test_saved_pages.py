"""Saved page folders, url lists and catalogs with several spellings of a url, on made-up shop pages."""

import datetime as dt

from vitrine.plans.consolidation import consolidate_catalog
from vitrine.plans.html_folder import parse_html_folder
from vitrine.plans.url_list import crawl_url_list
from vitrine.sources.catalog import CatalogStore
from vitrine.sources.tables import Tables

T0 = dt.datetime(2026, 3, 1)
DAY = dt.timedelta(days=1)
SITE = "https://shop.example"
PRODUCT = '<h1>{}</h1>\n<div class="brand" data-brand="Sona">x</div>\n<script type="application/ld+json">{{"sku": "A-1"}}</script>'


def page(page_id, url, html, day=0, status=200):
    return (page_id, "1", url, "shop.example", T0 + day * DAY, T0 + day * DAY, status, "text/html", html)


def product(i, url, name, brand, price, reviews=0, first=0, crawled=0):
    return (i, url, None, "s", "", name, brand, None, None, None, "", "", "", "", "", price, None, None, None,
            0, reviews, "", "", "h", T0 + first * DAY, T0 + crawled * DAY, T0 + crawled * DAY)


def site(robots_check=False):
    return (1, "shop.example", SITE + "/", ["/"], [], [], None, None, "CatalogBot", robots_check, T0)


def test_place_decides_what_a_saved_page_is(spark, table_dir, tmp_path):
    # The folder's own name occurs again inside it, and one file name needs escaping in a url.
    saved = tmp_path / "saved pages"
    files = {
        "shop.example/index.html": '<div class="main-menu-categories">\n<a href="/tivi">Tivi</a>\n<a href="/tivi">Again</a></div>',
        "shop.example/tivi 50%.html": '<div class="item-img">\n<a href="/tivi/a.html">A</a>\r\n<a href="b/b.html">B</a></div>',
        "shop.example/products/a.html": PRODUCT.format("Tivi A 55"),
        "shop.example/x/saved pages/b+c.html": PRODUCT.format("TV"),
        "shop.example/products/notes.txt": "no page",
        "alone.html": PRODUCT.format("Without a host"),
    }
    for name, text in files.items():
        (saved / name).parent.mkdir(parents=True, exist_ok=True)
        (saved / name).write_bytes(text.encode())
    (saved / "shop.example/products/bytes.html").write_bytes(b"<h1>Caf\xe9 table</h1>")
    t = Tables(spark, table_dir(crawl_sites=[site()]))
    nameless = str(tmp_path / "nameless")
    got = parse_html_folder(spark, str(saved), t.selector_profiles, t.crawl_sites, nameless).collect()
    assert {r.path: tuple(r[c] for c in ("kind", "links", "name", "brand", "product_code")) for r in got} == {
        "shop.example/index.html": ("home", 1, None, None, None),
        "shop.example/tivi 50%.html": ("listing", 1, None, None, None),
        "shop.example/products/a.html": ("product", None, "Tivi A 55", "Sona", "A-1"),
        "shop.example/x/saved pages/b+c.html": ("product", None, None, "Sona", "A-1"),
        "shop.example/products/bytes.html": ("product", None, "Caf� table", "", ""),
        "alone.html": (None, None, None, None, None),
    }
    assert len(got) == 6
    assert [r.path for r in spark.read.parquet(nameless).collect()] == ["shop.example/x/saved pages/b+c.html"]


def test_every_listed_url_is_accounted_for(spark, table_dir, tmp_path):
    pages = [
        page(1, SITE + "/a", PRODUCT.format("Tivi old")), page(2, SITE + "/a", PRODUCT.format("Tivi new"), 1),
        page(3, SITE + "/a", None, 2, 500), page(4, SITE + "/b", PRODUCT.format("TV")),
        page(5, SITE + "/secret/c", PRODUCT.format("Tivi C")), page(6, SITE + "/d", PRODUCT.format("Not listed")),
    ]
    robots = [("shop.example", T0, 200, "User-agent: *\nDisallow: /secret/")]
    known = [product(1, SITE + "/a", "Tivi", "", 5.0), product(2, SITE + "/kept", "Kept", "", 7.0)]
    root = table_dir(crawl_pages=pages, robots_files=robots, crawl_sites=[site(True)], catalog_products=known)
    listed = tmp_path / "urls.txt"
    listed.write_bytes(f"﻿{SITE}/a\r\n\n  {SITE}/b \n{SITE}/secret/c\n{SITE}/gone\n{SITE}/a\n{SITE}/a#x".encode())
    store = str(tmp_path / "store")
    got = crawl_url_list(spark, root, str(listed), store).collect()
    assert sorted((r.url[len(SITE):], r.outcome, r.name, r.crawled_at) for r in got) == [
        ("/a", "saved", "Tivi new", T0 + DAY), ("/a#x", "missing", None, None), ("/b", "no_name", None, None),
        ("/gone", "missing", None, None), ("/secret/c", "disallowed", None, None),
    ]
    products = {(r.id, r.name, r.price_regular) for r in CatalogStore(spark, store).read("products").collect()}
    assert products == {(1, "Tivi new", 5.0), (2, "Kept", 7.0)}


def test_spellings_of_one_url_become_one_product(spark, table_dir, tmp_path):
    known = [
        product(1, "https://Shop.example/tv/a#top", "Old", "Sona", 5.0, reviews=3, first=2, crawled=2),
        product(2, SITE + "/tv/a?gclid=1", "New", "", None, first=1, crawled=4),
        product(3, SITE + "/tv/a/", None, None, 6.0, first=3, crawled=3),
        product(4, SITE + "/tv/A", "Other path", "B", 1.0, reviews=2),
    ]
    specs = [(1, "k", "old", "", 1), (2, "k", "new", "", 1), (2, "j", None, "", 2), (4, "k", "v", "", 1), (99, "k", "of none", "", 1)]
    images = [(1, "/old.jpg", 0, None, True), (4, "/o.jpg", 0, None, True)]
    root = table_dir(catalog_products=known, catalog_specs=specs, catalog_images=images, crawl_sites=[site()])
    folder = str(tmp_path / "store")
    store = CatalogStore(spark, folder)
    store.load(Tables(spark, root))
    store.write("price_history", spark.createDataFrame([(i, "u", i) for i in (1, 2, 4, 99)], "product_id long, url string, page_id long"))
    want = [
        (SITE + "/tv/A", SITE + "/tv/A", 1, "Other path", "B", 1.0, None, 2, T0, T0, 1, 1),
        (SITE + "/tv/a", SITE + "/tv/a?gclid=1", 3, "New", "", 6.0, None, 3, T0 + DAY, T0 + 4 * DAY, 2, 0),
    ]
    assert sorted(tuple(r) for r in consolidate_catalog(spark, root, folder).collect()) == want
    state = lambda: {n: sorted(map(str, store.read(n).collect())) for n in ("products", "product_specs", "product_images", "price_history")}
    first = state()
    assert sorted(r.product_id for r in store.read("product_specs").collect()) == [2, 2, 4]
    assert sorted((r.page_id, r.product_id) for r in store.read("price_history").collect()) == [(1, 2), (2, 2), (4, 4), (99, 99)]
    again = sorted(tuple(r) for r in consolidate_catalog(spark, root, folder).collect())
    assert state() == first and [r[:2] + r[3:] for r in again] == [r[:2] + r[3:] for r in want]
