"""Merge, tree and walk rules on rows built by the tests (made-up products and categories)."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.plans import catalog as C
from vitrine.plans import replay as R
from vitrine.operators.products import IMAGE_TYPE, SPEC_TYPE
from vitrine.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def prior_rows(spark, rows):
    base = {f.name: None for f in SCHEMAS["catalog_products"].fields}
    full = []
    for r in rows:
        d = dict(base, **r)
        full.append(tuple(d[f.name] for f in SCHEMAS["catalog_products"].fields))
    return spark.createDataFrame(full, SCHEMAS["catalog_products"])


OBS_SCHEMA = (
    "page_id bigint, url string, canonical_url string, slug string, crawled_at timestamp_ntz, name string, "
    "brand string, product_code string, price_regular double, price_promo double, price_old double, "
    "discount_percent double, short_desc string, full_desc_html string, specifications " + SPEC_TYPE + ", images "
    + IMAGE_TYPE + ", rating_avg double, review_count int, availability string, warranty_info string, "
    "shipping_info string, meta_title string, meta_desc string, hash_content string"
)


def obs_row(pid, url, t, **kw):
    d = dict(page_id=pid, url=url, canonical_url=url, slug="x", crawled_at=t, name="Tivi 43", brand="",
             product_code="", price_regular=None, price_promo=None, price_old=None, discount_percent=None,
             short_desc=None, full_desc_html=None, specifications=[], images=[], rating_avg=None,
             review_count=None, availability="", warranty_info="", shipping_info="", meta_title=None,
             meta_desc=None, hash_content=f"h{pid}")
    d.update(kw)
    return d


def test_latest_non_null_wins_and_empty_overwrites(spark):
    prior = prior_rows(spark, [dict(product_id=7, url="u1", name="Old", brand="Acme", price_promo=90.0,
                                    rating_count=3, review_count=5, hash_content="p", first_seen_at=T0,
                                    last_seen_at=T0, crawled_at=T0)])
    obs = spark.createDataFrame([obs_row(1, "u1", T0 + dt.timedelta(days=2), price_regular=100.0),
                                 obs_row(2, "u2", T0 + dt.timedelta(days=1))], OBS_SCHEMA)
    m = {r.url: r for r in C.merge_products(prior, obs).collect()}
    u1 = m["u1"]
    assert u1.brand == "" and u1.price_promo == 90.0 and u1.price_regular == 100.0
    assert u1.product_id == 7 and u1.first_seen_at == T0 and u1.crawled_at == T0 + dt.timedelta(days=2)
    assert u1.review_count == 5 and u1.rating_count == 3 and u1.hash_content == "h1"
    u2 = m["u2"]
    assert u2.review_count == 0 and u2.rating_count == 0 and u2.product_id >= C.NEW_ID_BASE


def test_merge_ignores_arrival_order_and_partitioning(spark):
    prior = prior_rows(spark, [])
    rows = [obs_row(i, "u", T0 + dt.timedelta(hours=i % 3), price_regular=float(i), hash_content=f"h{i}")
            for i in range(12)]
    a = C.merge_products(prior, spark.createDataFrame(rows, OBS_SCHEMA)).collect()
    b = C.merge_products(prior, spark.createDataFrame(list(reversed(rows)), OBS_SCHEMA).repartition(5)).collect()
    assert a == b
    assert a[0].price_regular == 11.0


def test_merge_is_idempotent(spark):
    prior = prior_rows(spark, [])
    obs = spark.createDataFrame([obs_row(1, "u", T0, price_regular=5.0)], OBS_SCHEMA)
    once = C.merge_products(prior, obs).drop("specifications", "images", "category_url", "observed", "had_prior")
    again = C.merge_products(
        once.withColumn("full_desc_html", F.lit(None).cast("string")).select(
            *[F.col(f.name).cast(f.dataType) if f.name in once.columns else F.lit(None).cast(f.dataType).alias(f.name)
              for f in SCHEMAS["catalog_products"].fields]),
        obs,
    ).drop("specifications", "images", "category_url", "observed", "had_prior")
    assert sorted(once.drop("full_desc_html").collect()) == sorted(again.drop("full_desc_html").collect())


def test_category_tree_depth_path_and_cycle(spark):
    schema = SCHEMAS["catalog_categories"]
    rows = [(1, "Root", "u1", "c", "s", None, "Root", 1, True, T0, T0),
            (2, "Child", "u2", "c", "s", 1, "Root > Child", 2, True, T0, T0),
            (3, "Orphan", "u3", "c", "s", 99, "x", 2, True, T0, T0),
            (4, "A", "u4", "c", "s", 5, "x", 2, True, T0, T0),
            (5, "B", "u5", "c", "s", 4, "x", 2, True, T0, T0),
            (6, "UnderCycle", "u6", "c", "s", 4, "x", 2, True, T0, T0)]
    got = {r.category_id: r for r in C.tree(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].depth, got[1].path, got[1].children, got[1].in_cycle) == (1, "Root", 1, False)
    assert (got[2].depth, got[2].path) == (2, "Root > Child")
    assert (got[3].depth, got[3].parent_found) == (1, False)
    assert all(got[i].in_cycle and got[i].depth is None for i in (4, 5, 6))


def test_listing_walk_stops_after_empty_page(spark, table_dir):
    def page(pid, url, html):
        return (pid, "s", url, "shop.example", T0 + dt.timedelta(minutes=pid), T0, 200, None, html)

    links = ('<div class="listproduct"><div class="item"><a href="/tivi/p{0}">x</a></div></div>'
             '<span class="product-count">Có 120 sản phẩm</span>')
    root = table_dir(
        crawl_pages=[
            page(1, "https://shop.example/tivi", links.format(1) + '<a class="next" href="?page=2">n</a>'),
            page(2, "https://shop.example/tivi?page=2", "<p>nothing here</p>"),
            page(3, "https://shop.example/tivi?page=3", links.format(3) + '<a class="next" href="/x">n</a>'),
        ],
        crawl_sites=[(1, "shop.example", "https://shop.example/", ["/"], [".*"], [], 3, 5, "CatalogBot/1.0",
                      False, T0)],
        catalog_categories=[(10, "Tivi", "https://shop.example/tivi", "c", "tivi", None, "Tivi", 1, True, T0, T0)],
    )
    walked = {r.page: r for r in R.listing_walk(spark, root).collect()}
    assert sorted(walked) == [1, 2]
    assert walked[1].links == 1 and walked[1].has_next is True
    assert walked[2].links == 0 and walked[2].has_next is False
    seen = R.unseen_links(spark, root).collect()
    assert [(r.url, r.page, r.position) for r in seen] == [("https://shop.example/tivi/p1", 1, 1)]
    counts = R.category_product_counts(spark, root).collect()
    assert [(r.category_id, r.pages_walked, r.links_found, r.advertised) for r in counts] == [(10, 2, 1, 120)]


def test_budget_takes_a_page_whole_when_under_budget(spark):
    walked = spark.createDataFrame(
        [(c, "h", p) for c, p in [(1, 1), (1, 2), (2, 1), (2, 2)]], "category_id bigint, host string, page int")
    seen = spark.createDataFrame(
        [(f"u{c}{p}{i}", c, p) for c, p in [(1, 1), (1, 2), (2, 1), (2, 2)] for i in range(20)],
        "url string, category_id bigint, page int")
    obs = seen.select("url", F.lit(True).alias("has_name"))
    sites = spark.createDataFrame([("h", 5)], "host string, max_products int")
    got = sorted((r.category_id, r.page, r.saved, r.saved_before) for r in R.budget(walked, obs, seen, sites).collect())
    assert got == [(1, 1, 20, 0)]
    unlimited = spark.createDataFrame([("h", None)], "host string, max_products int")
    got = sorted((r.category_id, r.page, r.saved_before) for r in R.budget(walked, obs, seen, unlimited).collect())
    assert got == [(1, 1, 0), (1, 2, 20), (2, 1, 40), (2, 2, 60)]
    zero = spark.createDataFrame([("h", 0)], "host string, max_products int")
    assert R.budget(walked, obs, seen, zero).count() == 0


def test_previous_row_across_split_key(spark):
    from vitrine.operators.sequence import with_previous

    rows = [("hot", i, float(i)) for i in range(200)] + [("a", 0, 1.0), ("a", 1, 2.0), ("b", 5, 9.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = {(r.k, r.t): (None if r._prev is None else r._prev.v) for r in with_previous(df, "k", ["t"], ["v"], 7).collect()}
    assert got[("hot", 0)] is None and got[("a", 0)] is None and got[("b", 5)] is None
    assert all(got[("hot", i)] == float(i - 1) for i in range(1, 200))
    assert got[("a", 1)] == 1.0


def test_resumed_crawl_writes_what_one_run_writes(spark, sf001, tmp_path):
    from vitrine.sources.catalog import CatalogStore

    once = CatalogStore(spark, str(tmp_path / "once"))
    resumed = CatalogStore(spark, str(tmp_path / "resumed"))
    a = R.crawl_products(spark, sf001, store=once)
    b = R.resume_product_crawl(spark, sf001, stop_after=2, store=resumed)
    cols = ["url", "category_url", "name", "price_regular", "hash_content"]
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())
    for name in ("products", "product_specs", "product_images", "price_history", "crawl_logs"):
        x = once.read(name).collect()
        y = resumed.read(name).collect()
        assert sorted(x, key=repr) == sorted(y, key=repr), name
