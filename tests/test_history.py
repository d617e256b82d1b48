"""Change detection, price history, child tables and constraint checks on rows built by the tests."""

import datetime as dt

from vitrine.plans import catalog as C
from vitrine.plans import history as H
from vitrine.sources.tables import SCHEMAS

from tests.test_catalog import OBS_SCHEMA, obs_row, prior_rows

T0 = dt.datetime(2026, 1, 1)


def at(days):
    return T0 + dt.timedelta(days=days)


def test_changes_compare_with_previous_hash_and_prior(spark):
    prior = prior_rows(spark, [dict(product_id=1, url="u1", name="A", hash_content="h0", crawled_at=T0,
                                    first_seen_at=T0, last_seen_at=T0)])
    obs = spark.createDataFrame([
        obs_row(11, "u1", at(1), hash_content="h0"), obs_row(12, "u1", at(3), hash_content="h1"),
        obs_row(13, "u1", at(2), hash_content="h0"), obs_row(21, "u2", at(1), hash_content="x"),
        obs_row(22, "u2", at(1), hash_content="x"),
    ], OBS_SCHEMA)
    got = {r.page_id: (r.previous_hash, r.change) for r in H.changes(obs, prior).collect()}
    assert got == {11: ("h0", "unchanged"), 13: ("h0", "unchanged"), 12: ("h0", "changed"),
                   21: (None, "new"), 22: ("x", "unchanged")}
    again = {r.page_id: (r.previous_hash, r.change) for r in H.changes(obs.repartition(3), prior).collect()}
    assert again == got


def test_price_rows_emit_first_and_changes_only(spark):
    prior = prior_rows(spark, [dict(product_id=1, url="u1", name="A", price_regular=100.0, crawled_at=T0,
                                    hash_content="p", first_seen_at=T0, last_seen_at=T0)])
    obs = spark.createDataFrame([
        obs_row(11, "u1", at(1), price_regular=100.0), obs_row(12, "u1", at(2), price_regular=90.0),
        obs_row(13, "u1", at(3), price_regular=90.0, price_promo=None),
        obs_row(14, "u1", at(4), price_regular=90.0, price_promo=80.0), obs_row(21, "u2", at(1)),
        obs_row(22, "u2", at(2)),
    ], OBS_SCHEMA)
    rows = {r.page_id: r for r in H.price_rows(obs, prior).collect()}
    assert sorted(rows) == [12, 14, 21]
    assert (rows[12].old_regular, rows[12].price_regular, rows[12].follows) == (100.0, 90.0, True)
    assert rows[14].old_promo is None and rows[14].price_promo == 80.0
    assert rows[21].follows is False


def test_children_replaced_by_latest_observation(spark):
    prior = prior_rows(spark, [dict(product_id=5, url="u1", name="A", crawled_at=T0, hash_content="p",
                                    first_seen_at=T0, last_seen_at=T0),
                               dict(product_id=6, url="u9", name="B", crawled_at=T0, hash_content="q",
                                    first_seen_at=T0, last_seen_at=T0)])
    specs = [("K", "1", ""), ("K", "2", ""), ("L", "3", "")]
    obs = spark.createDataFrame([
        obs_row(1, "u1", at(1), specifications=[("Old", "x", "")]),
        obs_row(2, "u1", at(2), specifications=specs, images=[("https://i/a.jpg", "", 0, True)]),
    ], OBS_SCHEMA)
    merged = C.merge_products(prior, obs)
    observed, new_specs, new_images = C.latest_observation_children(obs, merged)
    prior_specs = spark.createDataFrame([(5, "Gone", "v", "", 0), (6, "Kept", "v", "", 0)], SCHEMAS["catalog_specs"])
    prior_images = spark.createDataFrame([(5, "https://i/old.jpg", 0, None, True)], SCHEMAS["catalog_images"])
    all_specs, all_images = C.replace_children(prior_specs, prior_images, observed, new_specs, new_images)
    assert sorted((r.product_id, r.spec_key, r.spec_value, r.position) for r in all_specs.collect()) == [
        (5, "K", "1", 1), (5, "L", "3", 3), (6, "Kept", "v", 0)]
    assert [(r.product_id, r.image_url) for r in all_images.collect()] == [(5, "https://i/a.jpg")]


def test_constraint_violations(spark):
    cats = spark.createDataFrame([
        (1, "A", "u", "c", "s", None, "A", 1, True, T0, T0), (2, "B" * 256, "u", "c", "s", 99, "B", 2, True, T0, T0),
    ], SCHEMAS["catalog_categories"])
    prods = prior_rows(spark, [dict(product_id=1, url="p", name=None, category_id=7, brand="b" * 101)])
    specs = spark.createDataFrame([(1, "k", "v", "", 0), (1, "k", "w", "", 1), (3, None, "v", "", 0)],
                                  SCHEMAS["catalog_specs"])
    images = spark.createDataFrame([(4, "i", 0, None, True)], SCHEMAS["catalog_images"])
    got = sorted(tuple(r) for r in C.violations(cats, prods, specs, images).collect())
    assert got == sorted([
        ("categories", "unique", "url", 1), ("categories", "unique", "url", 2),
        ("categories", "foreign_key", "parent_id", 2), ("categories", "length", "name", 2),
        ("products", "not_null", "name", 1), ("products", "foreign_key", "category_id", 1),
        ("products", "length", "brand", 1),
        ("specs", "not_null", "spec_key", 3), ("specs", "unique", "product_id,spec_key", 1),
        ("specs", "unique", "product_id,spec_key", 1), ("specs", "foreign_key", "product_id", 3),
        ("images", "foreign_key", "product_id", 4),
    ])
