"""Product versions on made-up price histories, and against the merged catalog."""

import datetime as dt
import random

import pytest

from vitrine.plans import catalog as C
from vitrine.plans.versions import VERSIONED, product_versions, versions

T0 = dt.datetime(2026, 3, 1)
OBS = "url string, crawled_at timestamp_ntz, page_id long, name string, price_regular double, price_promo double, short_desc string"


def one_by_one(prior, obs):
    """Each product's rows played in order."""
    result = []
    for url in {r[0] for r in prior + obs}:
        rows = [r for r in prior if r[0] == url] + sorted(r for r in obs if r[0] == url)
        state, at, found = None, None, []
        for r in rows:
            at = r[1] if at is None else max(at, r[1])
            new = tuple(v if v is not None else old for v, old in zip(r[3:], state or (None,) * 4))
            if new != state:
                found.append((new, at))
            state = new
        ends = [at for _, at in found[1:]] + [None]
        result += [(url, i, *s, at, end) for i, ((s, at), end) in enumerate(zip(found, ends), 1)]
    return sorted(result, key=repr)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_versions_of_products_with_few_and_very_many_rows(spark, partitions):
    rng = random.Random(partitions)
    day = lambda n: T0 + dt.timedelta(days=n)
    row = lambda url, i, at: (url, at, i, rng.choice(["A", None]), rng.choice([10.0, 10.0, 12.0, None]), rng.choice([None, None, 5.0]), None)
    prior = [("hot", day(30), None, "Old", 10.0, None, ""), ("quiet", day(0), None, "Q", None, None, None)]
    obs = [row("hot", i, day(rng.randrange(90))) for i in range(400)]
    obs += [row(f"u{i % 20}", 1000 + i, day(rng.randrange(9))) for i in range(60)]
    obs += [("same", day(i), 2000 + i, "S", p, None, None) for i, p in enumerate([10.0, 10.0, 12.0, 10.0])]
    products = [(i, r[0], r[1], *r[3:]) for i, r in enumerate(prior)]
    products = spark.createDataFrame(products, "product_id long, " + OBS.replace(" page_id long,", ""))
    got = versions(products, spark.createDataFrame(obs, OBS).repartition(5), partitions)
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert rows == one_by_one(prior, obs)
    assert [r[1] for r in rows if r[0] == "same"] == [1, 2, 3]


def test_current_versions_are_the_merged_catalog(spark, sf001):
    got = product_versions(spark, sf001).filter("valid_to is null").select("url", *VERSIONED)
    want = C.upsert_products(spark, sf001).select("url", *VERSIONED)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
