"""Exports written and read back, on catalog rows built by the tests (made-up products)."""

import csv
import datetime as dt
import glob
import json
import os

from vitrine.plans import catalog as C
from vitrine.plans import replay as R
from vitrine.plans import reports as RP
from vitrine.sources.catalog import CatalogStore
from vitrine.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 8, 30, 0)


def product(pid, url, **kw):
    base = {f.name: None for f in SCHEMAS["catalog_products"].fields}
    base.update(product_id=pid, url=url, name=f"P{pid}", brand="", product_code="", slug="s", canonical_url=url,
                availability="", warranty_info="", shipping_info="", rating_count=0, review_count=0,
                meta_title="", hash_content="0" * 32, first_seen_at=T0, last_seen_at=T0, crawled_at=T0)
    base.update(kw)
    return tuple(base[f.name] for f in SCHEMAS["catalog_products"].fields)


def catalog(table_dir):
    cats = [(1, "Tivi, TV", "https://s.example/tivi", "c", "tivi", None, "Tivi", 1, True, T0, T0),
            (2, "Tủ lạnh", "https://s.example/tu-lanh", "c", "tu-lanh", 1, "Tivi > Tủ lạnh", 2, False, T0, T0)]
    prods = [
        product(1, "https://s.example/tivi/a", name='Tivi "43", 4K', price_regular=12990000.0, category_id=1,
                short_desc="line one\nline two", crawled_at=T0 + dt.timedelta(hours=1), review_count=3),
        product(2, "https://s.example/tivi/b", name="Tủ lạnh", price_promo=99.5, category_id=2,
                crawled_at=T0.replace(microsecond=123456)),
        product(3, "https://s.example/tivi/c", category_id=None),
    ]
    specs = [(1, "Size", "43", "", 2), (1, "Panel", None, "", 1), (9, "Orphan", "x", "", 0)]
    images = [(1, "https://s.example/b.jpg", 1, None, False), (1, "https://s.example/a.jpg", 0, "A", True)]
    return table_dir(catalog_categories=cats, catalog_products=prods, catalog_specs=specs, catalog_images=images)


def test_csv_round_trip_and_format(spark, table_dir, tmp_path):
    root = catalog(table_dir)
    out = str(tmp_path / "csv")
    back = {r.id: r for r in RP.export_products_csv(spark, root, out=out).collect()}
    assert set(back) == {1, 2, 3}
    assert back[1].name == 'Tivi "43", 4K' and back[1].category_name == "Tivi, TV"
    assert back[1].price_regular == "12990000.0" and back[3].price_regular == ""
    assert back[1].specifications == "Panel: None; Size: 43"
    assert back[1].image_urls == "https://s.example/a.jpg; https://s.example/b.jpg"
    assert back[1].crawled_at == "2026-03-01T09:30:00" and back[2].crawled_at == "2026-03-01T08:30:00.123456"
    raw = b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert raw.count(b"\r\n") >= 4
    rows = list(csv.reader(raw.decode("utf-8").splitlines(keepends=True)))
    assert rows[0][:3] == ["id", "name", "brand"] and len(rows[0]) == 19


def test_json_documents_keep_nulls(spark, table_dir, tmp_path):
    root = catalog(table_dir)
    docs = {r.id: json.loads(r.document) for r in RP.export_products_json(spark, root, out=str(tmp_path / "j")).collect()}
    d1, d3 = docs[1], docs[3]
    assert list(d1)[:9] == ["id", "name", "brand", "model", "product_code", "url", "canonical_url", "slug", "category"]
    assert d1["pricing"]["price_regular"] == 12990000.0 and d1["pricing"]["price_promo"] is None
    assert d1["category"] == {"id": 1, "name": "Tivi, TV", "url": "https://s.example/tivi"}
    assert d3["category"] is None and d3["model"] is None
    assert [s["key"] for s in d1["specifications"]] == ["Panel", "Size"]
    assert [i["position"] for i in d1["images"]] == [0, 1]
    assert d1["timestamps"]["crawled_at"] == "2026-03-01T09:30:00"


def test_category_export_order_and_unknown_format(spark, table_dir, tmp_path):
    root = catalog(table_dir)
    rows = RP.export_categories(spark, root, "CSV", out=str(tmp_path / "c")).orderBy("ord").collect()
    assert [(r.ord, r.id, r.is_active, r.parent_id) for r in rows] == [(1, 1, True, None), (2, 2, False, 1)]
    rows = RP.export_categories(spark, root, "json", out=str(tmp_path / "d")).orderBy("ord").collect()
    assert [(r.ord, r.id, r.parent_id) for r in rows] == [(1, 1, None), (2, 2, 1)]
    try:
        RP.export_categories(spark, root, "xml")
    except ValueError:
        pass
    else:
        raise AssertionError("unknown format accepted")


def test_selection_filter_and_limit(spark, table_dir):
    root = catalog(table_dir)
    sel = RP.export_selection(spark, root, limit=2).collect()
    assert [(r.rank, r.product_id) for r in sel] == [(1, 1), (2, 2)]
    assert [r.product_id for r in RP.export_selection(spark, root, limit=0).orderBy("rank").collect()] == [1, 2, 3]
    assert sorted(r.product_id for r in RP.filter_by_category(spark, root, "TỦ").collect()) == [2]
    assert sorted(r.product_id for r in RP.filter_by_category(spark, root, "t_vi").collect()) == [1]


def test_category_crawl_rerun_inserts_nothing(spark, sf001, tmp_path):
    store = CatalogStore(spark, str(tmp_path / "store"))
    first = R.crawl_categories(spark, sf001, store)
    again = R.crawl_categories(spark, sf001, store)
    assert first.count() > 0 and again.count() == 0
    table = store.read("categories")
    assert table.count() == spark.read.parquet(f"{sf001}/catalog_categories.parquet").count() + first.count()
    assert table.select("url").distinct().count() == table.select("url").count() - 1


def test_category_export_is_one_ordered_file(spark, sf001, tmp_path):
    out = str(tmp_path / "cats")
    rows = RP.export_categories(spark, sf001, "csv", out=out).orderBy("ord").collect()
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    lines = list(csv.reader(open(files[0], encoding="utf-8", newline="")))
    assert [int(r[0]) for r in lines[1:]] == [r.id for r in rows]
    keys = [(r.level, r.name.encode("utf-8"), r.id) for r in rows]
    assert keys == sorted(keys)


def test_limit_keeps_the_newest(spark, table_dir):
    root = catalog(table_dir)
    sel = RP.export_selection(spark, root, limit=2).orderBy("rank").collect()
    assert [(r.rank, r.product_id) for r in sel] == [(1, 1), (2, 2)]


def test_csv_keeps_numbers_and_line_breaks(spark, table_dir, tmp_path):
    prods = [product(1, "https://s.example/a", price_regular=19.99, price_promo=0.00001, discount_percent=7.0,
                     short_desc="one\ntwo", model='say "x",')]
    out = str(tmp_path / "csv")
    assert RP.write_products_csv(spark, table_dir(catalog_products=prods), out) == 1
    raw = open(glob.glob(os.path.join(out, "part-*"))[0], encoding="utf-8", newline="").read()
    header, row = csv.reader(raw.splitlines(keepends=True))
    got = dict(zip(header, row))
    assert (got["price_regular"], got["price_promo"], got["discount_percent"]) == ("19.99", "1e-05", "7.0")
    assert got["short_desc"] == "one\ntwo" and got["model"] == 'say "x",'


def test_category_pattern_takes_a_backslash_literally(spark, table_dir):
    cats = [(1, "TV \\ Audio", "u", "c", "s", None, "b", 1, True, T0, T0), (2, "TV", "v", "c", "s", None, "b", 1, True, T0, T0)]
    root = table_dir(catalog_categories=cats, catalog_products=[product(1, "a", category_id=1), product(2, "b", category_id=2)])
    assert [r.product_id for r in RP.export_selection(spark, root, pattern="v \\ a").collect()] == [1]
    assert RP.export_selection(spark, root, pattern="t_").count() == 2
