"""Catalog jobs: merging observations, inserting categories, child tables, tree and checks.

Merges are set operations, not row-by-row upserts: one ``groupBy(url)`` with
``max_by`` per column picks the latest non-null value, an anti join finds
what is new, and window functions order a product's observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.operators.products import OBSERVATION_COLUMNS
from vitrine.plans import extraction as E
from vitrine.sources.catalog import open_store
from vitrine.plans.sizing import checkpointed
from vitrine.sources.tables import SCHEMAS, Tables

# Columns merged from observations, latest non-null value first.
MERGED_SCALARS = (
    "canonical_url", "slug", "product_code", "name", "brand", "short_desc", "full_desc_html",
    "availability", "warranty_info", "shipping_info", "price_regular", "price_promo",
    "discount_percent", "rating_avg", "review_count", "meta_title", "meta_desc",
)
PRIOR_ONLY = ("model", "category_id", "category_path", "rating_count")

NEW_ID_BASE = 1 << 62


def new_id(key) -> F.Column:
    """Stable id for a new row, in a range disjoint from existing small ids."""
    return F.lit(NEW_ID_BASE) + F.xxhash64(key).bitwiseAND(F.lit(NEW_ID_BASE - 1))


def prior_products(catalog_products: DataFrame) -> DataFrame:
    """One prior row per url: the latest ``crawled_at``, ties the smaller id; plus the smallest id."""
    ranked = catalog_products.groupBy("url").agg(
        F.max_by(
            F.struct(*[c for c in catalog_products.columns if c != "url"]),
            F.struct(F.col("crawled_at"), -F.col("product_id")),
        ).alias("p"),
        F.min("product_id").alias("min_id"),
    )
    return ranked.select("url", "min_id", "p.*").drop("product_id")


def product_state(catalog_products: DataFrame | None, observations: DataFrame) -> DataFrame:
    """Per url, what a merge must remember: each column's latest non-null value beside the row it came from.

    Order per url: the prior row first, then observations by (crawled_at, page_id).  States of
    the same url can be put together with :func:`fold_states` in any order and more than once.
    """
    obs = observations
    if "category_url" not in obs.columns:
        obs = obs.withColumn("category_url", F.lit(None).cast("string"))
    kinds = {f.name: f.dataType for f in SCHEMAS["catalog_products"].fields}
    order = F.struct(F.lit(1).alias("src"), F.col("crawled_at").alias("t"), F.col("page_id").alias("pid"))
    dated = lambda c, o: F.when(F.col(c).isNotNull(), F.struct(o.alias("ord"), F.col(c).alias("v"))).alias(c)
    no = lambda kind: F.lit(None).cast(kind)
    seen = obs.select(
        "url",
        *[dated(c, order) for c in MERGED_SCALARS],
        *[dated(c, order) for c in ("hash_content", "category_url")],
        F.struct(order.alias("ord"), "specifications", "images").alias("children"),
        *[no(kinds[c]).alias(c) for c in PRIOR_ONLY],
        no("bigint").alias("min_id"), no("timestamp_ntz").alias("prior_first_seen"),
        no("timestamp_ntz").alias("prior_crawled_at"),
        F.col("crawled_at").alias("first_obs_at"), F.col("crawled_at").alias("last_obs_at"),
        F.lit(True).alias("observed"), F.lit(False).alias("had_prior"),
    )
    if catalog_products is None:
        return fold_states(seen)
    first = F.struct(F.lit(0).alias("src"), no("timestamp_ntz").alias("t"), no("bigint").alias("pid"))
    known = prior_products(catalog_products).withColumn("category_url", no("string")).select(
        "url",
        *[dated(c, first) for c in MERGED_SCALARS],
        *[dated(c, first) for c in ("hash_content", "category_url")],
        no(seen.schema["children"].dataType).alias("children"),
        *PRIOR_ONLY,
        "min_id", F.col("first_seen_at").alias("prior_first_seen"), F.col("crawled_at").alias("prior_crawled_at"),
        no("timestamp_ntz").alias("first_obs_at"), no("timestamp_ntz").alias("last_obs_at"),
        F.lit(False).alias("observed"), F.lit(True).alias("had_prior"),
    )
    return fold_states(known.unionByName(seen))


def fold_states(states: DataFrame) -> DataFrame:
    """One product state per url; only extremes are aggregated, so a url with very many rows is no large group."""
    largest = [*MERGED_SCALARS, "hash_content", "category_url", "children", *PRIOR_ONLY]
    return states.groupBy("url").agg(
        *[F.max(c).alias(c) for c in largest],
        *[F.min(c).alias(c) for c in ("min_id", "prior_first_seen", "first_obs_at")],
        *[F.max(c).alias(c) for c in ("prior_crawled_at", "last_obs_at", "observed", "had_prior")],
    )


def products_of(states: DataFrame) -> DataFrame:
    """The merged products of folded states; counts default to 0."""
    last_seen = F.greatest("last_obs_at", "prior_crawled_at")
    return states.select(
        "url",
        F.coalesce(F.col("min_id"), new_id(F.col("url"))).alias("product_id"),
        *[F.col(c)["v"].alias(c) for c in MERGED_SCALARS if c != "review_count"],
        F.coalesce(F.col("review_count")["v"], F.lit(0)).cast("int").alias("review_count"),
        F.coalesce("rating_count", F.lit(0)).cast("int").alias("rating_count"),
        "model", "category_id", "category_path",
        F.col("hash_content")["v"].alias("hash_content"),
        F.coalesce("prior_first_seen", "first_obs_at").alias("first_seen_at"),
        last_seen.alias("last_seen_at"),
        last_seen.alias("crawled_at"),
        F.col("children")["specifications"].alias("specifications"), F.col("children")["images"].alias("images"),
        F.col("category_url")["v"].alias("category_url"), "observed", "had_prior",
    )


def merge_products(catalog_products: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge observations into the prior catalog by raw url; the latest non-null value wins.

    ``""`` counts as a value.  Specs and images come from the latest observation even when empty.
    """
    return products_of(product_state(catalog_products, observations))


UPSERT_COLUMNS = [
    "url", "product_id", "name", "brand", "product_code", "price_regular", "price_promo",
    "discount_percent", "short_desc", "availability", "rating_avg", "review_count", "rating_count",
    "hash_content", "first_seen_at", "last_seen_at", "crawled_at",
]


def observations(t: Tables) -> DataFrame:
    return E.product_observation_rows(t).filter("has_name").select(*OBSERVATION_COLUMNS)


def merged_catalog(t: Tables) -> DataFrame:
    return merge_products(t.catalog_products, observations(t))


def upsert_products(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Merge this crawl's observations into the prior catalog and write the products table."""
    t = Tables(spark, root)
    merged = merged_catalog(t)
    store = open_store(spark, "products", store_folder)
    written = store.write("products", merged.withColumnRenamed("product_id", "id"))
    return written.withColumnRenamed("id", "product_id").select(*UPSERT_COLUMNS)


def top_discounted_products(spark: SparkSession, root: str) -> DataFrame:
    """The five most discounted merged products (ties by url), with their prices."""
    t = Tables(spark, root)
    merged = merged_catalog(t).filter(F.col("discount_percent").isNotNull())
    top = merged.orderBy(F.desc("discount_percent"), F.asc("url")).limit(5)
    w = Window.orderBy(F.desc("discount_percent"), F.asc("url"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "url", "name", "price_regular", "price_promo",
        "discount_percent",
    )


def canonical_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of raw product URLs in the merged catalog that share one canonical URL."""
    t = Tables(spark, root)
    merged = merged_catalog(t).select("url", "crawled_at", U.canonicalize(F.col("url")).alias("canonical_url"))
    g = merged.groupBy("canonical_url").agg(
        F.count("*").alias("n"),
        F.array_sort(F.collect_list("url")).alias("urls"),
        F.min_by(
            "url", F.struct(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - crawled_at"), F.col("url"))
        ).alias("latest_url"),
    )
    return g.filter(F.col("n") > 1).select("canonical_url", "n", "urls", "latest_url")


def latest_good_pages(t: Tables) -> DataFrame:
    """Per url: the latest good page (latest fetched_at, ties larger page_id), its body length and the fetch count.

    A narrow index of the crawl: later steps look pages up here instead of
    reading the HTML column again.
    """
    p = t.crawl_pages
    good = (F.col("status_code") == 200) & F.col("html").isNotNull()
    g = p.select(
        "url", "page_id", "fetched_at", good.alias("good"), F.length("html").cast("int").alias("html_chars")
    ).groupBy("url").agg(
        F.max(F.when(F.col("good"), F.struct("fetched_at", "page_id", "html_chars"))).alias("best"),
        F.count_distinct("page_id").alias("fetches"),
    )
    return g.filter(F.col("best").isNotNull()).select(
        "url", F.col("best.page_id").alias("page_id"), F.col("best.fetched_at").alias("fetched_at"), "fetches",
        F.col("best.html_chars").alias("html_chars"),
    )


def latest_page_per_url(spark: SparkSession, root: str) -> DataFrame:
    """For every URL with a good response: its latest good page and the number of fetches of any status."""
    return latest_good_pages(Tables(spark, root)).select("url", "page_id", "fetched_at", "fetches")


def active_categories(spark: SparkSession, root: str) -> DataFrame:
    """Catalog categories the product crawl walks (active ones, repeated URLs included)."""
    t = Tables(spark, root)
    return t.catalog_categories.filter(F.col("is_active")).select("category_id", "name", "url", "level", "parent_id")


def catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total products and total categories in the catalog."""
    t = Tables(spark, root)
    p = t.catalog_products.agg(F.count(F.lit(1)).alias("n")).select(F.lit("products").alias("entity"), "n")
    c = t.catalog_categories.agg(F.count(F.lit(1)).alias("n")).select(F.lit("categories").alias("entity"), "n")
    return p.unionByName(c)


def recent_products(spark: SparkSession, root: str) -> DataFrame:
    """The five most recently crawled catalog products."""
    t = Tables(spark, root)
    order = [F.desc("crawled_at"), F.asc("url"), F.asc("product_id")]
    top = t.catalog_products.orderBy(*order).limit(5)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "url", "name", "crawled_at",
    )


# ---------------------------------------------------------------- categories


def latest_homes(t: Tables) -> DataFrame:
    """``host, page_id`` of each host's latest good home page (latest fetched_at, ties larger page_id)."""
    from vitrine.operators.links import is_home_url

    best = E.good_pages(t).filter(is_home_url(F.col("url"))).groupBy("host").agg(F.max(F.struct("fetched_at", "page_id")).alias("b"))
    return best.select("host", F.col("b.page_id").alias("page_id"))


def parsed_latest_homes(t: Tables) -> DataFrame:
    """Category links of each host's latest good home page."""
    return E.parsed_pages_by_id(t, latest_homes(t), ("category_links",), first_only=())


def new_categories(t: Tables, existing: DataFrame) -> DataFrame:
    """Category links of each host's latest home page that ``existing`` lacks (by exact url)."""
    links = E.home_category_links(parsed_latest_homes(t))
    first = links.groupBy("url").agg(
        F.min_by(F.struct("host", "name"), F.struct("host", "page_id", "position")).alias("f")
    ).select("url", "f.host", "f.name")
    fresh = first.join(existing.select("url"), "url", "left_anti")
    return fresh.select(
        "host", "url", "name", U.canonicalize(F.col("url")).alias("canonical_url"), U.slug(F.col("url")).alias("slug"),
        F.lit(None).cast("bigint").alias("parent_id"), F.col("name").alias("breadcrumb_path"),
        F.lit(1).alias("level"), F.lit(True).alias("is_active"), new_id(F.col("url")).alias("category_id"),
    )


def insert_categories(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Add categories found on each site's latest home page that the catalog lacks; write the table.

    With a ``store_folder`` that already holds categories, those are the
    catalog, so running again on the same pages inserts nothing.
    """
    t = Tables(spark, root)
    store = open_store(spark, "categories", store_folder)
    if store.exists("categories"):
        existing = store.read("categories").withColumnRenamed("id", "category_id")
    else:
        existing = t.catalog_categories
    fresh = checkpointed(new_categories(t, existing))
    ts = F.current_timestamp().cast("timestamp_ntz")
    table = existing.unionByName(fresh.drop("host").withColumn("created_at", ts).withColumn("updated_at", ts))
    store.write("categories", table.withColumnRenamed("category_id", "id"))
    return fresh


# ------------------------------------------------------------- child tables


def latest_observation_children(obs: DataFrame, products: DataFrame):
    """Specs and images of each url's latest observation, keyed by the merged product id."""
    latest = obs.groupBy("url").agg(
        F.max_by(F.struct("specifications", "images"), F.struct("crawled_at", "page_id")).alias("o")
    )
    ids = products.select("url", "product_id")
    latest = latest.join(ids, "url")
    specs = latest.select("product_id", F.posexplode("o.specifications").alias("pos", "s")).select(
        "product_id", (F.col("pos") + 1).cast("int").alias("position"), "s.spec_key", "s.spec_value",
        F.lit("").alias("spec_group"),
    )
    specs = specs.groupBy("product_id", "spec_key").agg(
        F.min_by(F.struct("position", "spec_value"), "position").alias("s")
    ).select("product_id", "spec_key", "s.spec_value", F.lit("").alias("spec_group"), "s.position")
    images = latest.select("product_id", F.inline("o.images")).select(
        "product_id", "image_url", "position", "alt", "is_primary"
    )
    return latest.select("product_id"), specs, images


def replace_children(prior_specs, prior_images, observed_ids, specs, images):
    kept_specs = prior_specs.join(observed_ids, "product_id", "left_anti")
    kept_images = prior_images.join(observed_ids, "product_id", "left_anti")
    return (
        kept_specs.select("product_id", "spec_key", "spec_value", "spec_group", "position").unionByName(specs),
        kept_images.select("product_id", "image_url", "position", "alt", "is_primary").unionByName(images),
    )


def child_tables(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Replace observed products' specs and images with their latest observation's; write both tables."""
    t = Tables(spark, root)
    obs = observations(t)
    merged = merge_products(t.catalog_products, obs)
    observed, specs, images = latest_observation_children(obs, merged)
    all_specs, all_images = replace_children(t.catalog_specs, t.catalog_images, observed, specs, images)
    store = open_store(spark, "children", store_folder)
    s = store.write("product_specs", all_specs)
    i = store.write("product_images", all_images)
    return s.select(
        "product_id", F.lit("spec").alias("kind"), "position", F.col("spec_key").alias("name"),
        F.col("spec_value").alias("value"),
    ).unionByName(i.select(
        "product_id", F.lit("image").alias("kind"), "position", F.col("image_url").alias("name"),
        F.col("alt").alias("value"),
    ))


# ------------------------------------------------------------ category tree


def root_paths(nodes: DataFrame) -> DataFrame:
    """``node, top, names, in_cycle`` for ``nodes`` of distinct ``node`` with the node ``up`` from it and a ``name``.

    ``names`` leads from the ``top`` node down to the node itself.  ``up`` must be
    a node, or null at a top.  Every round joins each unfinished path to that
    of the node it has reached, so paths double and the rounds grow with the
    logarithm of the depth.  Since a node of some depth has others of every smaller
    depth above it, a round that finishes no path leaves only nodes on or below a cycle.
    """
    state = checkpointed(nodes.select("node", "up", F.col("node").alias("top"), F.array("name").alias("names")))
    left = state.where("up is not null").count()
    while left:
        above = state.select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("top").alias("next_top"), F.col("names").alias("before")
        )
        state = checkpointed(
            state.join(above, "up", "left").select(
                "node", F.col("next").alias("up"), F.coalesce("next_top", "top").alias("top"),
                F.when(F.col("up").isNull(), F.col("names")).otherwise(F.concat("before", "names")).alias("names"),
            )
        )
        before, left = left, state.where("up is not null").count()
        if left == before:
            break
    return state.select("node", "top", "names", F.col("up").isNotNull().alias("in_cycle"))


def tree(categories: DataFrame) -> DataFrame:
    """Parent, child count, depth, root path and cycle flag per category."""
    cats = categories.select("category_id", "parent_id", "name").dropDuplicates(["category_id"])
    ids = cats.select(F.col("category_id").alias("pid"))
    found = cats.join(ids, cats["parent_id"] == ids["pid"], "left")
    children = cats.filter(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("category_id")).agg(
        F.count(F.lit(1)).alias("children")
    )
    paths = root_paths(found.select(F.col("category_id").alias("node"), F.col("pid").alias("up"), "name"))
    good = ~F.col("in_cycle")
    return (
        found.select("category_id", "parent_id", F.col("pid").isNotNull().alias("parent_found"))
        .join(paths.withColumnRenamed("node", "category_id"), "category_id")
        .join(children, "category_id", "left")
        .select("category_id", "parent_id", "parent_found", F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
                F.when(good, F.size("names")).alias("depth"), F.when(good, F.array_join("names", " > ")).alias("path"), "in_cycle")
    )


def category_tree(spark: SparkSession, root: str) -> DataFrame:
    """Parent, child count, depth and root path of each category; rows on or below a parent cycle are flagged."""
    return tree(Tables(spark, root).catalog_categories)


# ------------------------------------------------------- constraint checks

LENGTH_RULES = {
    "categories": {"name": 255, "url": 500, "canonical_url": 500, "slug": 255},
    "products": {"name": 500, "url": 500, "canonical_url": 500, "slug": 255, "product_code": 100,
                 "brand": 100, "availability": 50, "meta_title": 255, "hash_content": 64},
    "specs": {"spec_key": 255},
    "images": {"image_url": 500, "alt": 255},
}
NOT_NULL_RULES = {
    "categories": ("name", "url"), "products": ("url", "name"), "specs": ("product_id", "spec_key"),
    "images": ("product_id", "image_url"),
}


def violations(categories, products, specs, images) -> DataFrame:
    """One row per (table, rule, column, row id) that breaks a declared constraint."""
    tables = {
        "categories": categories.withColumn("_rid", F.col("category_id")),
        "products": products.withColumn("_rid", F.col("product_id")),
        "specs": specs.withColumn("_rid", F.col("product_id")),
        "images": images.withColumn("_rid", F.col("product_id")),
    }
    parts = []

    def emit(df, table, rule, detail):
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                               F.lit(detail).alias("detail"), F.col("_rid").cast("bigint").alias("row_id")))

    for table, cols in NOT_NULL_RULES.items():
        for c in cols:
            emit(tables[table].filter(F.col(c).isNull()), table, "not_null", c)
    for table, keys in (("categories", ["url"]), ("products", ["url"]), ("specs", ["product_id", "spec_key"])):
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        df = tables[table].filter(present)
        dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).drop("n")
        emit(df.join(dup, keys, "left_semi"), table, "unique", ",".join(keys))
    cat_ids = categories.select(F.col("category_id").alias("_fk")).distinct()
    prod_ids = products.select(F.col("product_id").alias("_fk")).distinct()
    for table, col, ref in (("categories", "parent_id", cat_ids), ("products", "category_id", cat_ids),
                            ("specs", "product_id", prod_ids), ("images", "product_id", prod_ids)):
        df = tables[table].filter(F.col(col).isNotNull())
        emit(df.join(ref, df[col] == ref["_fk"], "left_anti"), table, "foreign_key", col)
    for table, rules in LENGTH_RULES.items():
        for c, n in rules.items():
            emit(tables[table].filter(F.length(c) > n), table, "length", c)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that break not-null, unique, foreign-key or length rules, one row per rule and column."""
    t = Tables(spark, root)
    return violations(t.catalog_categories, t.catalog_products, t.catalog_specs, t.catalog_images)

CATALOG_COUNTS_SQL = """
SELECT 'products' AS entity, count(*) AS n FROM catalog_products
UNION ALL
SELECT 'categories' AS entity, count(*) AS n FROM catalog_categories
"""

ACTIVE_CATEGORIES_SQL = """
SELECT category_id, name, url, level, parent_id FROM catalog_categories WHERE is_active
"""

RECENT_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY crawled_at DESC, url, product_id) AS rank, product_id, url, name, crawled_at
FROM catalog_products ORDER BY crawled_at DESC, url, product_id LIMIT 5
"""

LATEST_PAGE_PER_URL_SQL = """
WITH good AS (
  SELECT url, page_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM crawl_pages WHERE status_code = 200 AND html IS NOT NULL),
cnt AS (SELECT url, count(DISTINCT page_id) AS fetches FROM crawl_pages GROUP BY url)
SELECT g.url, g.page_id, g.fetched_at, c.fetches FROM good g JOIN cnt c USING (url) WHERE g.rn = 1
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'categories' AS table_name, 'not_null' AS rule, 'name' AS detail, category_id AS row_id
  FROM catalog_categories WHERE name IS NULL
UNION ALL SELECT 'categories', 'not_null', 'url', category_id FROM catalog_categories WHERE url IS NULL
UNION ALL SELECT 'products', 'not_null', 'url', product_id FROM catalog_products WHERE url IS NULL
UNION ALL SELECT 'products', 'not_null', 'name', product_id FROM catalog_products WHERE name IS NULL
UNION ALL SELECT 'specs', 'not_null', 'product_id', product_id FROM catalog_specs WHERE product_id IS NULL
UNION ALL SELECT 'specs', 'not_null', 'spec_key', product_id FROM catalog_specs WHERE spec_key IS NULL
UNION ALL SELECT 'images', 'not_null', 'product_id', product_id FROM catalog_images WHERE product_id IS NULL
UNION ALL SELECT 'images', 'not_null', 'image_url', product_id FROM catalog_images WHERE image_url IS NULL
UNION ALL SELECT 'categories', 'unique', 'url', category_id FROM catalog_categories
  WHERE url IN (SELECT url FROM catalog_categories WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1)
UNION ALL SELECT 'products', 'unique', 'url', product_id FROM catalog_products
  WHERE url IN (SELECT url FROM catalog_products WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1)
UNION ALL SELECT 'specs', 'unique', 'product_id,spec_key', s.product_id FROM catalog_specs s
  JOIN (SELECT product_id, spec_key FROM catalog_specs WHERE product_id IS NOT NULL AND spec_key IS NOT NULL
        GROUP BY product_id, spec_key HAVING count(*) > 1) d
  ON s.product_id = d.product_id AND s.spec_key = d.spec_key
UNION ALL SELECT 'categories', 'foreign_key', 'parent_id', c.category_id FROM catalog_categories c
  WHERE c.parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_categories p WHERE p.category_id = c.parent_id)
UNION ALL SELECT 'products', 'foreign_key', 'category_id', p.product_id FROM catalog_products p
  WHERE p.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_categories c WHERE c.category_id = p.category_id)
UNION ALL SELECT 'specs', 'foreign_key', 'product_id', s.product_id FROM catalog_specs s
  WHERE s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = s.product_id)
UNION ALL SELECT 'images', 'foreign_key', 'product_id', i.product_id FROM catalog_images i
  WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'categories', 'length', 'name', category_id FROM catalog_categories WHERE length(name) > 255
UNION ALL SELECT 'categories', 'length', 'url', category_id FROM catalog_categories WHERE length(url) > 500
UNION ALL SELECT 'categories', 'length', 'canonical_url', category_id FROM catalog_categories WHERE length(canonical_url) > 500
UNION ALL SELECT 'categories', 'length', 'slug', category_id FROM catalog_categories WHERE length(slug) > 255
UNION ALL SELECT 'products', 'length', 'name', product_id FROM catalog_products WHERE length(name) > 500
UNION ALL SELECT 'products', 'length', 'url', product_id FROM catalog_products WHERE length(url) > 500
UNION ALL SELECT 'products', 'length', 'canonical_url', product_id FROM catalog_products WHERE length(canonical_url) > 500
UNION ALL SELECT 'products', 'length', 'slug', product_id FROM catalog_products WHERE length(slug) > 255
UNION ALL SELECT 'products', 'length', 'product_code', product_id FROM catalog_products WHERE length(product_code) > 100
UNION ALL SELECT 'products', 'length', 'brand', product_id FROM catalog_products WHERE length(brand) > 100
UNION ALL SELECT 'products', 'length', 'availability', product_id FROM catalog_products WHERE length(availability) > 50
UNION ALL SELECT 'products', 'length', 'meta_title', product_id FROM catalog_products WHERE length(meta_title) > 255
UNION ALL SELECT 'products', 'length', 'hash_content', product_id FROM catalog_products WHERE length(hash_content) > 64
UNION ALL SELECT 'specs', 'length', 'spec_key', product_id FROM catalog_specs WHERE length(spec_key) > 255
UNION ALL SELECT 'images', 'length', 'image_url', product_id FROM catalog_images WHERE length(image_url) > 500
UNION ALL SELECT 'images', 'length', 'alt', product_id FROM catalog_images WHERE length(alt) > 255
"""

REFERENCE_SQL = {
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "catalog_counts": CATALOG_COUNTS_SQL,
    "active_categories": ACTIVE_CATEGORIES_SQL,
    "recent_products": RECENT_PRODUCTS_SQL,
    "latest_page_per_url": LATEST_PAGE_PER_URL_SQL,
}
