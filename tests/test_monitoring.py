"""Operator reports and repeated runs on small made-up shop pages."""

import datetime as dt

import pytest

from vitrine.plans import catalog, extraction, history, monitoring, replay
from vitrine.sources.catalog import CatalogStore
from vitrine.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
SHOP = "https://shop.example"
LISTING = '<div class="listproduct"><div class="item"><a href="/tivi/a">A</a></div><div class="item"><a href="/tivi/b">B</a></div></div>'
HOME = '<div class="list-cates"><a href="/tivi">Tivi</a><a href="/tu-lanh">Tủ lạnh</a></div>'


def product_page(price):
    return f"<html><body><h1>Tivi 43</h1><div class='price'>{price}</div></body></html>"


def page(number, path, html, status=200):
    at = T0 + dt.timedelta(minutes=number)
    return (number, "s1", SHOP + path, "shop.example", at, at, status, "text/html; charset=utf-8", html)


def row(table, **values):
    return tuple(values.get(f.name) for f in SCHEMAS[table].fields)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    known = dict(name="Old", brand="", slug="a", canonical_url="", product_code="", availability="", warranty_info="",
                 shipping_info="", rating_count=0, review_count=0, meta_title="", hash_content="0", first_seen_at=T0)
    later = T0 + dt.timedelta(days=9)
    tables = {
        "crawl_pages": [
            page(1, "/", HOME), page(2, "/tivi", LISTING), page(3, "/tivi/a?gclid=1", product_page("120")),
            page(4, "/tivi/b", product_page("100")), page(5, "/gone", None, 404), page(6, "/back", HOME),
        ],
        "fetch_log": [
            (1, "s1", SHOP + "/gone", None, None, "ReadTimeout: timed out", T0),
            (2, "s1", SHOP + "/back", None, None, "ReadTimeout: timed out", T0),
            (3, "s1", SHOP + "/never", None, None, None, T0),
            (4, "s1", SHOP + "/robots.txt", 404, 0.1, "HTTP 404", T0),
        ],
        "crawl_sites": [(1, "shop.example", SHOP + "/", ["/"], [".*"], [], None, None, "Bot/1.0", False, T0)],
        "catalog_categories": [(1, "Tivi", SHOP + "/tivi", SHOP + "/tivi", "tivi", None, "Home > Tivi", 1, True, T0, T0)],
        "catalog_products": [
            row("catalog_products", product_id=1, url=SHOP + "/tivi/b", price_regular=100.0, price_promo=60.0,
                last_seen_at=later, crawled_at=later, **known),
        ],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_errors_that_no_retry_mended(spark, shop):
    got = {r.url.removeprefix(SHOP): (r.host, r.reason) for r in monitoring.crawl_error_report(spark, shop).collect()}
    assert got == {"/gone": ("shop.example", "HTTP 404"), "/never": ("shop.example", "no_response")}


def test_a_promotion_that_ended_is_a_rise(spark, shop):
    (r,) = monitoring.price_outliers(spark, shop).collect()
    assert (r.url, r.old_price, r.new_price) == (SHOP + "/tivi/b", 60.0, 100.0) and abs(r.change - 2 / 3) < 1e-9
    assert monitoring.price_outliers(spark, shop, share=0.7).count() == 0


def test_products_get_the_category_that_led_to_them(spark, shop, tmp_path):
    got = {r.url.removeprefix(SHOP): tuple(r)[1:] for r in monitoring.categorize_products(spark, shop, str(tmp_path)).collect()}
    assert got == {"/tivi/a?gclid=1": (1, "Home > Tivi", "Tivi"), "/tivi/b": (1, "Home > Tivi", "Tivi")}
    stored = CatalogStore(spark, str(tmp_path)).read("products")
    assert {r.category_id for r in stored.collect()} == {1}


def test_a_later_prior_sighting_stays(spark, shop):
    seen = {r.url.removeprefix(SHOP): r.last_seen_at for r in catalog.upsert_products(spark, shop).collect()}
    assert seen["/tivi/b"] == T0 + dt.timedelta(days=9) and seen["/tivi/a?gclid=1"] == T0 + dt.timedelta(minutes=3)


def test_running_again_on_the_same_store_adds_nothing(spark, shop, tmp_path):
    folder = str(tmp_path)
    assert [r.name for r in catalog.insert_categories(spark, shop, folder).collect()] == ["Tủ lạnh"]
    assert catalog.insert_categories(spark, shop, folder).count() == 0
    assert CatalogStore(spark, folder).read("categories").count() == 2
    for job in (history.price_history, history.crawl_log):
        first = sorted(map(str, job(spark, shop, folder).collect()))
        assert first and sorted(map(str, job(spark, shop, folder).collect())) == first


def test_bodies_are_not_shuffled_for_the_rejects(spark, shop):
    plan = history.rejected_product_pages(spark, shop)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line or "Join" in line]
    assert aggregates and not any("html#" in line for line in aggregates)


def test_replay_is_the_same_when_ids_are_too_many_to_broadcast(spark, shop, monkeypatch):
    few = sorted(map(str, replay.listing_walk(spark, shop).collect()))
    monkeypatch.setattr(extraction, "BROADCAST_IDS", 0)
    assert few and sorted(map(str, replay.listing_walk(spark, shop).collect())) == few
