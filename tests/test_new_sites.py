"""Learning selectors and crawling single categories, on made-up shop pages."""

import datetime as dt

from vitrine.plans.category_crawl import crawl_category
from vitrine.sources.catalog import CatalogStore

T0 = dt.datetime(2026, 3, 1)
SITE = "https://own.example"


def page(page_id, path, html, status=200):
    return (page_id, "1", SITE + path, "own.example", T0, T0, status, "text/html", html)


def product(i, path, name, brand, price):
    return (i, SITE + path, None, "s", "", name, brand, None, None, None, "", "", "", "", "", price, None, None, None,
            0, 0, "", "", "h", T0, T0, T0)


def test_one_category_with_bounds(spark, table_dir, tmp_path):
    links = lambda *names, more="": "".join(f'<h3><a href="/tv/{n}.html">{n}</a></h3>' for n in names) + more
    following = '<a class="next" href="?page=2">next</a>'
    pages = [page(1, "/tv", links("p1", "bad", "p2", "gone", more=following)), page(2, "/tv?page=2", links("p2", "p3", "p4", more=following))]
    pages += [page(10 + i, f"/tv/p{i}.html", f"<h1>Product {i}</h1>") for i in range(1, 5)] + [page(20, "/tv/bad.html", "<h1>TV</h1>")]
    root = table_dir(crawl_pages=pages)
    url = SITE + "/tv"

    def run(**bounds):
        folder = str(tmp_path / f"store{len(list(tmp_path.iterdir()))}")
        rows = crawl_category(spark, root, url, store_folder=folder, **bounds).collect()
        store = CatalogStore(spark, folder)
        errors = {(r.url.removeprefix(SITE), r.stage, r.reason) for r in store.read("crawl_errors").collect()}
        assert {r.url for r in store.read("products").collect()} == {r.url for r in rows}
        return sorted((r.page, r.position, r.name[-1]) for r in rows), errors

    lost = {("/tv/bad.html", "product", "no_name"), ("/tv/gone.html", "product", "missing")}
    everything = [(1, 1, "1"), (1, 3, "2"), (2, 2, "3"), (2, 3, "4")]
    assert run() == (everything, lost | {("/tv?page=3", "listing", "missing")})
    assert run(max_pages=1) == (everything[:2], lost)
    assert run(max_products=3) == (everything, lost)
    assert run(max_products=3, exact=True) == (everything[:3], lost)
    assert run(max_products=1, exact=True) == (everything[:1], set())
