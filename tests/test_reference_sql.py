"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from vitrine import sql
from vitrine.plans import catalog, replay, reports, urls

JOBS = {
    "url_slugs": urls.url_slugs,
    "catalog_counts": catalog.catalog_counts,
    "active_categories": catalog.active_categories,
    "recent_products": catalog.recent_products,
    "latest_page_per_url": catalog.latest_page_per_url,
    "flatten_children": reports.flatten_children,
    "export_selection": reports.export_selection,
    "run_summary": reports.run_summary,
    "host_crawl_health": reports.host_crawl_health,
    "listing_page_urls": replay.listing_page_urls,
    "stale_products": reports.stale_products,
    "constraint_violations": catalog.constraint_violations,
    "brand_price_summary": reports.brand_price_summary,
}


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    df = JOBS[name](spark, root)
    got = rows_of(tuple(r) for r in df.collect())
    cur = con.execute(sql.queries()[name])
    want = rows_of(cur.fetchall())
    assert [d[0] for d in cur.description] == df.columns
    assert got == want
