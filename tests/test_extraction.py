"""Field rules on small shop pages written for the tests (made-up markup and products)."""

import datetime as dt
import hashlib

import pytest

from vitrine.plans import extraction as E
from vitrine.plans import replay as R

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)

LISTING = (
    '<html><head><title>Tivi</title></head><body><div class="listproduct">'
    '<div class="item"><a href="/tivi/item-1">A</a></div><div class="item"><a href="/tivi/item-2">B</a></div>'
    '<div class="item"><a href="/tivi/item-3">C</a></div><div class="item"><a href="/tivi/item-4">D</a></div>'
    '<div class="item"><a href="/tivi/item-1">again</a></div><div class="item"><a href="/tin-tuc/x">news</a></div>'
    '</div><a class="next" href="?page=2">next</a>'
    '<ul class="breadcrumb"><li><a>Home</a></li><li><a>Tivi</a></li></ul></body></html>'
)
P1 = "<html><body><h1>Tivi 43</h1><div class='price'>12.990.000₫</div></body></html>"
P2 = "<html><body><h1>TV</h1><div class='price'>1.000₫</div></body></html>"
P3 = (
    '<html><head><title> Tủ lạnh </title><meta name="description"><link rel="canonical" href="/canon">'
    '<script type="application/ld+json">[{"sku":"AB-12"}]</script></head><body>'
    '<h1>Tủ lạnh Pro</h1><div class="price">19.99</div><div class="price-sale">0₫</div>'
    '<div class="price-promo">9.899.000 VNĐ</div><span class="percent">-12,5%</span>'
    '<div data-brand="  Acme ">x</div>'
    '<ul class="parameter__list"><li>Ratio: 16:9</li><li>Ratio:</li><li>Size : 43 </li></ul>'
    '<div class="gallery"><img alt="none"><img data-src="/b.jpg"></div>'
    '<div class="rating">4,5/5</div>'
    '<div class="warranty">12 th</div><div class="x-warranty">Bảo hành 24 tháng</div>'
    '<div class="short-desc">short</div><div class="product-summary">A long enough summary</div>'
    '<div class="availability">  </div><div class="stock-status">Còn hàng</div>'
    '<div class="product-desc"><p>Full <b>description</b> here</div>'
    '</body></html>'
)
P4 = (
    '<html><body><h1>Máy giặt X</h1><script type="application/ld+json">{"sku": "", "productID": 12}</script>'
    '<div class="rating">4.5/5 (120 đánh giá)</div><div class="specs"><table><tr><td>Ratio</td><td>16:9</td></tr>'
    '<tr><td>Empty</td><td></td></tr></table></div></body></html>'
)
OTHER = "<html><body><h1>About our shop</h1></body></html>"
HOME = (
    '<html><body><div class="list-cates"><a href="/tivi"><img alt="x"></a><a href="/tivi">Tivi</a>'
    '<a href="/tu-lanh" title="Tủ lạnh">Xem thêm</a><a href="/may-giat">Máy   giặt</a>'
    '<a href="/may-giat-2">Máy giặt</a><a href="/tin-tuc">News</a><a href="/ab">AB</a></div>'
    '<div class="hot-products"><a href="/tivi/item-1"></a><a href="/tivi/item-1">X</a><a href="/tivi">no</a></div>'
    '</body></html>'
)


def page(pid, path, html, status=200):
    return (pid, "s1", f"https://shop.example{path}", "shop.example", T0 + dt.timedelta(minutes=pid),
            T0 + dt.timedelta(minutes=pid), status, "text/html; charset=utf-8", html)


@pytest.fixture(scope="module")
def root(tmp_path_factory, spark):
    from vitrine.sources.tables import SCHEMAS

    d = tmp_path_factory.mktemp("shop")
    tables = {
        "crawl_pages": [
            page(1, "/tivi", LISTING), page(2, "/tivi/item-1", P1), page(3, "/tivi/item-2", P2),
            page(4, "/tivi/item-3/?utm_source=x", P3), page(5, "/tivi/item-4", P4), page(6, "/about", OTHER),
            page(7, "/tivi/item-1", None, status=503), page(7, "/tivi/item-1", None, status=503),
            page(8, "/", HOME),
        ],
        "crawl_sites": [(1, "shop.example", "https://shop.example/", ["/"], [".*"], [], None, None,
                         "CatalogBot/1.0", False, T0)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(str(d / f"{name}.parquet"))
    return str(d)


@pytest.fixture(scope="module")
def obs(spark, root):
    return {r.page_id: r for r in R.product_observations(spark, root).collect()}


def test_product_links_distinct_in_order(spark, root):
    rows = E.product_links(spark, root).orderBy("position").collect()
    assert [r.url for r in rows] == [f"https://shop.example/tivi/item-{i}" for i in (1, 2, 3, 4)]


def test_nameless_page_rejected_and_others_observed(obs):
    assert set(obs) == {2, 4, 5}


def test_prices_discount_and_hash(obs):
    p1 = obs[2]
    assert p1.name == "Tivi 43" and p1.price_regular == 12990000.0
    assert p1.price_promo is None and p1.discount_percent is None
    assert p1.hash_content == "f68f45f505585b27e26585f445680b2e"
    p3 = obs[4]
    assert p3.price_regular == 1999.0 and p3.price_promo == 9899000.0 and p3.discount_percent == 12.0
    expected = hashlib.md5("Tủ lạnh Pro1999.09899000.0A long enough summary".encode()).hexdigest()
    assert p3.hash_content == expected


def test_text_fields_and_empty_versus_null(obs):
    p3 = obs[4]
    assert p3.brand == "Acme"
    assert p3.warranty_info == "" and p3.shipping_info == ""
    assert p3.availability == "Còn hàng"
    assert p3.short_desc == "A long enough summary"
    assert p3.full_desc_html.startswith('<div class="product-desc">')
    assert p3.meta_title == "Tủ lạnh" and p3.meta_desc == "" and p3.canonical_url == "/canon"
    p1 = obs[2]
    assert p1.brand == "" and p1.short_desc is None and p1.meta_title is None and p1.meta_desc is None
    assert p1.canonical_url == p1.url


def test_codes(obs):
    assert obs[4].product_code == "AB"
    assert obs[5].product_code == "12"
    assert obs[2].product_code == ""


def test_specs_images_ratings(obs):
    p3 = obs[4]
    assert [(s.spec_key, s.spec_value) for s in p3.specifications] == [("Ratio", "16:9"), ("Size", "43")]
    assert [(i.image_url, i.alt, i.position, i.is_primary) for i in p3.images] == [
        ("https://shop.example/b.jpg", "", 1, False)]
    assert (p3.rating_avg, p3.review_count) == (5.0, None)
    p4 = obs[5]
    assert [(s.spec_key, s.spec_value) for s in p4.specifications] == [("Ratio", "16:9")]
    assert (p4.rating_avg, p4.review_count) == (4.5, 120)
    assert obs[2].specifications == [] and obs[2].images == []


def test_listing_rules(spark, root):
    nxt = {r.page_id: r.has_next for r in E.has_next_page(spark, root).collect()}
    url = {r.page_id: r.next_url for r in E.next_page_urls(spark, root).collect()}
    crumbs = {r.page_id: r.crumbs for r in E.breadcrumbs(spark, root).collect()}
    assert nxt[1] is True and url[1] is None
    assert crumbs[1] == ["Tivi", "Tivi"]


def test_page_kinds(spark, root):
    kinds = {r.page_id: r.kind for r in E.page_kinds(spark, root).collect()}
    assert kinds[1] == "listing" and kinds[2] == "product" and kinds[6] == "other"


def test_read_pages_keeps_valid_once(spark, root):
    ids = sorted(r.page_id for r in E.read_pages(spark, root).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 8]


def test_rejected_pages_have_reasons(spark, root):
    from vitrine.plans.history import rejected_product_pages

    got = {r.page_id: r.reason for r in rejected_product_pages(spark, root).collect()}
    assert got == {3: "no_name", 7: "status"}


def test_category_links_first_url_then_first_label(spark, root):
    rows = E.category_links(spark, root).orderBy("position").collect()
    assert [(r.position, r.name, r.url) for r in rows] == [
        (1, "Tủ lạnh", "https://shop.example/tu-lanh"), (2, "Máy giặt", "https://shop.example/may-giat")]
    assert {r.selector_used for r in rows} == {".list-cates a[href]"}


def test_featured_products_keep_duplicates(spark, root):
    rows = E.featured_products(spark, root).orderBy("position").collect()
    assert [(r.position, r.name, r.url) for r in rows] == [
        (1, "Featured Product", "https://shop.example/tivi/item-1"), (2, "X", "https://shop.example/tivi/item-1")]


def test_nodes_of_links_and_metadata(spark, table_dir):
    html = (
        "<title>Tivi</title><meta name=description content=All><link rel=canonical href=/tivi>"
        "<div class=hot-products><a href=/a>A</a></div><div class=paging><a href=?page=2>2</a></div><p class=total-items>31 TV</p>"
    )
    found = E.select_nodes(spark, table_dir(crawl_pages=[page(1, "/tivi", html)])).collect()
    got = {(r.field, r.selector_rank, r.node_pos, r.text) for r in found}
    assert got >= {
        ("meta_title", 1, 1, "Tivi"), ("meta_description", 1, 1, ""), ("canonical_link", 1, 1, ""),
        ("featured_links", 2, 1, "A"), ("page_numbers", 1, 1, "2"), ("product_count", 3, 1, "31 TV"),
    }
