"""Crawl replay over stored pages: listing walk, seen set, product budget and whole crawls.

The sequential crawl loop (fetch listing page n, stop on a missing, empty or
last page; fetch each unseen product; stop at the product budget) is
expressed as set operations:

* the walk is a window per category: page n is visited when every earlier
  page was good (``bool_and`` over the frame before it);
* the seen set is a ``min_by`` per product URL over (category, page, link
  position), an aggregate with map-side partial aggregation;
* the budget is a running sum per site over pages that were pre-aggregated
  to one saved count each.

Pages are looked up by exact URL (latest good fetch), and only the pages a
job needs are parsed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.operators import links as LK
from vitrine.operators.products import OBSERVATION_COLUMNS, observe
from vitrine.plans import catalog as C
from vitrine.plans import extraction as E
from vitrine.plans import history as H
from vitrine.plans import robots as RB
from vitrine.plans.sizing import broadcast_if_small, checkpoint_dir, checkpointed
from vitrine.plans.urls import in_scope
from vitrine.sources.catalog import CatalogStore, scratch_store
from vitrine.sources.tables import Tables

DEFAULT_PAGE_BOUND = 50
WALK_FIELDS = ("product_links", "next_page", "page_numbers")


def site_of(url_col) -> F.Column:
    return U.host_of(url_col)


def listing_urls(categories: DataFrame, sites: DataFrame, max_pages: int | None = None) -> DataFrame:
    """``category_id, category_url, host, page, url`` for pages 1..bound of active categories.

    The bound is ``max_pages`` or that of the category's site.
    """
    s = broadcast_if_small(sites.select(F.col("host").alias("site_host"), "max_pages_per_category"))
    cats = categories.filter(F.col("is_active")).select("category_id", F.col("url").alias("category_url"))
    cats = cats.withColumn("host", site_of(F.col("category_url")))
    cats = cats.join(s, cats["host"] == s["site_host"], "left")
    bound = F.coalesce("max_pages_per_category", F.lit(DEFAULT_PAGE_BOUND)) if max_pages is None else F.lit(max_pages)
    pages = cats.select(
        "category_id", "category_url", "host",
        F.explode(F.when(bound >= 1, F.sequence(F.lit(1), bound)).otherwise(F.array().cast("array<int>"))).alias("page"),
    )
    sep = F.when(F.col("category_url").contains("?"), F.lit("&")).otherwise(F.lit("?"))
    url = F.when(F.col("page") == 1, F.col("category_url")).otherwise(
        F.concat("category_url", sep, F.lit("page="), F.col("page").cast("string"))
    )
    return pages.select("category_id", "category_url", "host", F.col("page").cast("int").alias("page"), url.alias("url"))


LISTING_PAGE_URLS_SQL = r"""
WITH c AS (
  SELECT category_id, url, lower(regexp_extract(url, '^[^/?#]*//(?:[^@/?#]*@)?([^:/?#]*)', 1)) AS host
  FROM catalog_categories WHERE is_active),
b AS (SELECT c.*, coalesce(s.max_pages_per_category, 50) AS bound FROM c LEFT JOIN crawl_sites s ON s.host = c.host),
p AS (SELECT category_id, url, unnest(range(1, bound + 1)) AS page FROM b)
SELECT category_id, CAST(page AS INTEGER) AS page,
       CASE WHEN page = 1 THEN url WHEN contains(url, '?') THEN url || '&page=' || page ELSE url || '?page=' || page END AS url
FROM p
"""

REFERENCE_SQL = {"listing_page_urls": LISTING_PAGE_URLS_SQL}


def listing_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Listing page URLs of every active category, pages 1 up to its site's page bound."""
    t = Tables(spark, root)
    return listing_urls(t.catalog_categories, t.crawl_sites).select("category_id", "page", "url")


def blocked_urls(t: Tables, urls: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Of the ``url`` rows, those that their own host's robots rules forbid, on sites that check robots."""
    sites = t.crawl_sites.filter("robots_check").select("host").distinct()
    rules = RB.parse_rules(t.robots_files) if rules is None else rules
    checked = RB.check_urls(urls.select(site_of(F.col("url")).alias("host"), "url").distinct().join(
        broadcast_if_small(sites), "host", "left_semi"), rules)
    return checked.filter(~F.col("allowed")).select("url")


class Lookups:
    """Per-run lookup tables shared by the steps of a replay: latest good page per URL, robots rules."""

    def __init__(self, t: Tables, checkpoint: bool = False):
        self.latest = C.latest_good_pages(t).select("url", "page_id", "html_chars")
        self.rules = RB.parse_rules(t.robots_files)
        if checkpoint:
            self.latest = checkpointed(self.latest)
            self.rules = checkpointed(self.rules)


def resolve_pages(t: Tables, urls: DataFrame, respect_robots: bool, lookups: Lookups | None = None) -> DataFrame:
    """``url -> page_id`` of the latest good fetch; robots-blocked URLs count as missing."""
    lookups = lookups or Lookups(t)
    found = urls.select("url", "host").distinct().join(lookups.latest, "url")
    if respect_robots:
        found = found.join(blocked_urls(t, urls, lookups.rules), "url", "left_anti")
    return found.select("url", "page_id", "html_chars")


def walk(
    t: Tables, lu: DataFrame, respect_robots: bool = False, lookups: Lookups | None = None, with_count: bool = False,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Visited listing pages: ``category_id, category_url, host, page, url, page_id, links, link_urls, has_next``.

    With ``with_count`` the advertised product count of each page is added as ``advertised``.
    ``parsed`` may hold pages that were parsed for these fields already.
    """
    found = resolve_pages(t, lu, respect_robots, lookups)
    fields = WALK_FIELDS + (("product_count",) if with_count else ())
    parsed = E.parsed_pages_by_id(t, found, fields) if parsed is None else parsed.join(
        found.select("page_id"), "page_id", "left_semi")
    extra = [LK.product_count().alias("advertised")] if with_count else []
    info = parsed.select("page_id", LK.product_link_urls().alias("link_urls"), LK.has_next().alias("has_next"), *extra)
    rows = lu.join(found, "url", "left").join(info, "page_id", "left")
    ok = F.coalesce(F.col("page_id").isNotNull() & (F.size("link_urls") > 0) & F.col("has_next"), F.lit(False))
    w = Window.partitionBy("category_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("visited", F.coalesce(F.bool_and(ok).over(w), F.lit(True)))
    return rows.filter("visited").select(
        "category_id", "category_url", "host", "page", "url", "page_id", "html_chars",
        F.when(F.col("page_id").isNull(), F.lit(0)).otherwise(F.coalesce(F.size("link_urls"), F.lit(0))).cast("int")
        .alias("links"),
        F.coalesce("link_urls", F.array().cast("array<string>")).alias("link_urls"),
        F.when(F.col("page_id").isNotNull(), F.col("has_next")).alias("has_next"),
        *(["advertised"] if with_count else []),
    )


def listing_walk(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages each category's walk visits, stopping after a missing, empty or last page."""
    t = Tables(spark, root)
    w = walk(t, listing_urls(t.catalog_categories, t.crawl_sites))
    return w.select("category_id", "page", "url", "page_id", "links", "has_next")


def first_seen(walked: DataFrame) -> DataFrame:
    """Each product URL once: its first occurrence by (category_id, page, position)."""
    links = walked.select(
        "category_id", "category_url", "host", "page", F.posexplode("link_urls").alias("pos", "url")
    ).withColumn("position", (F.col("pos") + 1).cast("int"))
    first = links.groupBy("url").agg(
        F.min_by(
            F.struct("category_id", "category_url", "host", "page", "position"),
            F.struct("category_id", "page", "position"),
        ).alias("f")
    )
    return first.select("url", "f.category_id", "f.category_url", "f.host", "f.page", "f.position")


def unseen_links(spark: SparkSession, root: str) -> DataFrame:
    """Each product URL once per crawl, attributed to the category, page and position that first led to it."""
    t = Tables(spark, root)
    seen = first_seen(walk(t, listing_urls(t.catalog_categories, t.crawl_sites)))
    return seen.select("url", "category_id", "category_url", "page", "position")


def product_observations(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """One observation per product page with a usable name, with the category whose walk leads to it.

    Product pages without a name are written to the folder ``rejects`` (by default a new one under the
    checkpoint folder) with the reason.
    """
    t = Tables(spark, root)
    parsed = E.parsed_product_candidates(t, WALK_FIELDS[1:])
    rows = checkpointed(E.observe(E.only_product_pages(parsed, E.product_link_keys(parsed))))
    rejects = rejects or f"{checkpoint_dir(spark)}/rejected-{uuid.uuid4().hex}"
    rows.filter(~F.col("has_name")).select("page_id", "url", F.lit("no_name").alias("reason")).write.parquet(rejects)
    seen = first_seen(walk(t, listing_urls(t.catalog_categories, t.crawl_sites), parsed=parsed))
    led = seen.groupBy(U.canonicalize(F.col("url")).alias("_key")).agg(
        F.min_by("category_url", F.struct("category_id", "page", "position")).alias("category_url"))
    named = rows.filter("has_name").withColumn("_key", U.canonicalize(F.col("url"))).join(led, "_key", "left")
    return named.select("page_id", "url", "category_url", *[c for c in OBSERVATION_COLUMNS if c not in ("page_id", "url")])


def stored_products(t: Tables, urls: DataFrame, respect_robots: bool, lookups: Lookups | None = None) -> DataFrame:
    """Observations of the latest good page of each of the distinct ``url, host`` rows (nameless ones flagged)."""
    found = resolve_pages(t, urls, respect_robots, lookups)
    parsed = E.parsed_pages_by_id(t, found, E.PRODUCT_PARSE, outer=("full_desc",), with_code=True)
    obs = observe(parsed.join(found.select("page_id"), "page_id", "left_semi"))
    return obs.join(found.select("page_id", "html_chars"), "page_id")


def product_observations_for(
    t: Tables, seen: DataFrame, respect_robots: bool, lookups: Lookups | None = None
) -> DataFrame:
    """:func:`stored_products` of the seen product URLs, with the place that led to each."""
    obs = stored_products(t, seen, respect_robots, lookups)
    return obs.join(seen.select("url", "category_id", "category_url", "page", "position"), "url")


def budget(walked: DataFrame, seen_obs: DataFrame, seen: DataFrame, sites: DataFrame) -> DataFrame:
    """Taken listing pages per site: a page is taken when the saved count before it is under budget.

    The running count is computed in two levels so that no task sorts all of
    a large site's pages: a running sum over each site's per-category totals
    gives every category its offset, and a running sum over the pages of one
    category (at most the page bound) adds the rest.
    """
    saved = seen.join(seen_obs.filter("has_name").select("url"), "url", "left_semi").groupBy(
        "category_id", "page").agg(F.count(F.lit(1)).alias("saved"))
    pages = walked.select("category_id", "host", "page").join(saved, ["category_id", "page"], "left")
    pages = pages.withColumn("saved", F.coalesce("saved", F.lit(0)).cast("bigint"))
    per_cat = pages.groupBy("host", "category_id").agg(F.sum("saved").alias("cat_saved"))
    before = Window.partitionBy("host").orderBy("category_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_cat.select(
        "category_id", F.coalesce(F.sum("cat_saved").over(before), F.lit(0)).alias("cat_offset")
    )
    in_cat = Window.partitionBy("category_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.join(offsets, "category_id").withColumn(
        "saved_before",
        (F.col("cat_offset") + F.coalesce(F.sum("saved").over(in_cat), F.lit(0))).cast("bigint"),
    )
    s = broadcast_if_small(sites.select(F.col("host"), "max_products"))
    pages = pages.join(s, "host", "left")
    taken = F.col("max_products").isNull() | (F.col("saved_before") < F.col("max_products"))
    return pages.filter(taken).select("host", "category_id", "page", "saved", "saved_before")


class ProductCrawl:
    """The steps of one product crawl replay, kept in a store.

    The walked listing pages, the seen set and the product observations are each
    written as a table of the store when they are first needed.  A crawl that was
    stopped, in whichever process, finds the finished steps and the saved products
    there and goes on behind them.
    """

    STEPS = ("crawl_walked", "crawl_seen", "crawl_observed", "crawl_saved")

    def __init__(
        self, t: Tables, store: CatalogStore, categories: DataFrame | None = None, respect_robots: bool = True
    ):
        self.t, self.store = t, store
        cats = t.catalog_categories if categories is None else categories
        self._lookups = None
        self.walked = self._step("crawl_walked", lambda: walk(
            t, listing_urls(cats, t.crawl_sites), respect_robots, self.lookups()))
        self.seen = self._step("crawl_seen", lambda: first_seen(self.walked))
        self.obs = self._step("crawl_observed", lambda: product_observations_for(
            t, self.seen, respect_robots, self.lookups()))
        self.taken = budget(self.walked, self.obs, self.seen, t.crawl_sites)
        taken_pages = self.taken.select("category_id", "page")
        self.saved_obs = self.obs.filter("has_name").join(taken_pages, ["category_id", "page"], "left_semi")

    def lookups(self) -> Lookups:
        self._lookups = self._lookups or Lookups(self.t, checkpoint=True)
        return self._lookups

    def _step(self, name: str, build) -> DataFrame:
        return self.store.read(name) if self.store.exists(name) else self.store.write(name, build())

    def save(self, at_most: int | None = None) -> None:
        """Write the saved products that the store lacks, in the order of the walk, with all that belongs to them.

        Products, specifications, images, price history, crawl log and progress change together.
        """
        obs = self.saved_obs
        if self.store.exists("crawl_saved"):
            obs = obs.join(self.store.read("crawl_saved"), "url", "left_anti")
        if at_most is not None:
            obs = obs.join(obs.orderBy("category_id", "page", "position").limit(at_most).select("url"), "url", "left_semi")
        obs = checkpointed(obs)
        with self.store.commit():
            write_products(self.t, obs, self.store)
            self._log()
            self.store.append("crawl_saved", obs.select("url"))

    def _log(self) -> None:
        # Pages fetched in this run, with body lengths from the per-run index; no HTML is read here.
        fetched = self.walked.select("page_id", "html_chars").unionByName(
            self.obs.select("page_id", "html_chars")).filter(F.col("page_id").isNotNull()).dropDuplicates(["page_id"])
        pages = self.t.crawl_pages.select("page_id", "session_id", "url", "status_code", "fetched_at").join(
            fetched, "page_id").dropDuplicates(["page_id"])
        no_name = self.obs.filter(~F.col("has_name")).select("page_id")
        self.store.append_new("crawl_logs", H.crawl_log_rows(pages, self.t.fetch_log, no_name), ["page_id"])

    def errors(self) -> DataFrame:
        """``host, url, stage, reason`` of listing and product pages that the crawl needed and could not use."""
        taken = self.taken.select("category_id", "page")
        lists = self.walked.filter(F.col("page_id").isNull()).join(taken, ["category_id", "page"], "left_semi")
        products = self.seen.join(taken, ["category_id", "page"], "left_semi").join(
            self.saved_obs.select("url"), "url", "left_anti")
        return with_reasons(self.t, lists.select("url", F.lit("listing").alias("stage")).unionByName(
            products.select("url", F.lit("product").alias("stage"))), self.obs)

    def finish(self) -> DataFrame:
        """Save what is left, write error rows and the run summary, and return the saved products."""
        self.save()
        saved = self.store.read("products").withColumnRenamed("id", "product_id").join(
            self.saved_obs.select("url", "category_url"), "url")
        with self.store.commit():
            errors = self.store.write("crawl_errors", self.errors())
            counts = saved.select(site_of(F.col("url")).alias("host"), F.lit(1).alias("saved"), F.lit(0).alias("errors"))
            counts = counts.unionByName(errors.select("host", F.lit(0).alias("saved"), F.lit(1).alias("errors")))
            self.store.write("run_summary", counts.groupBy("host").agg(
                F.sum("saved").alias("products_saved"), F.sum("errors").alias("errors")))
            # The next crawl on this store starts anew.
            self.store.forget(*self.STEPS)
        return saved.select(
            "url", "category_url", "name", "price_regular", "price_promo", "discount_percent", "hash_content", "crawled_at"
        )


def with_reasons(t: Tables, needed: DataFrame, obs: DataFrame) -> DataFrame:
    """``host, url, stage, reason`` of needed pages (``url, stage``) that gave nothing; the first stage of a url counts."""
    needed = needed.groupBy("url").agg(F.min("stage").alias("stage"))
    nameless = obs.filter(~F.col("has_name")).select("url", F.lit("no_name").alias("found")).distinct()
    blocked = blocked_urls(t, needed).select("url", F.lit("disallowed").alias("refused")).distinct()
    return needed.join(blocked, "url", "left").join(nameless, "url", "left").select(
        site_of(F.col("url")).alias("host"), "url", "stage", F.coalesce("refused", "found", F.lit("missing")).alias("reason"))


def write_products(t: Tables, obs: DataFrame, store: CatalogStore) -> None:
    """Merge observations into the store's products, specifications, images and price history."""
    prior = store.read("products").withColumnRenamed("id", "product_id") if store.exists("products") else t.catalog_products
    merged = C.merge_products(prior, obs.select(*OBSERVATION_COLUMNS, "category_url"))
    products = store.write("products", merged.withColumnRenamed("product_id", "id")).withColumnRenamed("id", "product_id")
    observed, specs, images = C.latest_observation_children(obs, products)
    prior_specs = store.read("product_specs") if store.exists("product_specs") else t.catalog_specs
    prior_images = store.read("product_images") if store.exists("product_images") else t.catalog_images
    all_specs, all_images = C.replace_children(prior_specs, prior_images, observed, specs, images)
    store.write("product_specs", all_specs)
    store.write("product_images", all_images)
    hist = H.price_rows(obs.select(*OBSERVATION_COLUMNS), prior).join(products.select("url", "product_id"), "url")
    store.append_new("price_history", hist, ["page_id"])


def crawl_products(spark: SparkSession, root: str, store: CatalogStore | None = None) -> DataFrame:
    """Replay the product crawl over stored pages and write every catalog table.

    A crawl that was stopped on the same store is taken up where it stopped.
    """
    return ProductCrawl(Tables(spark, root), store or scratch_store(spark, "crawl")).finish()


def product_budget(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages taken under each site's product budget, with saved products per page and before it."""
    t = Tables(spark, root)
    lu = listing_urls(t.catalog_categories, t.crawl_sites)
    walked = checkpointed(walk(t, lu))
    seen = first_seen(walked)
    obs = product_observations_for(t, seen, respect_robots=False)
    return budget(walked, obs, seen, t.crawl_sites)


def crawl_categories(spark: SparkSession, root: str, store: CatalogStore | None = None) -> DataFrame:
    """Latest home page of each site to new catalog categories; writes categories and a summary."""
    t = Tables(spark, root)
    store = store or scratch_store(spark, "categories")
    sites = t.crawl_sites.select("host").distinct()
    existing = store.read("categories").withColumnRenamed("id", "category_id") if store.exists(
        "categories") else t.catalog_categories
    fresh = checkpointed(C.new_categories(t, existing).join(sites, "host", "left_semi"))
    ts = F.current_timestamp().cast("timestamp_ntz")
    table = existing.withColumnRenamed("category_id", "id").unionByName(
        fresh.drop("host").withColumnRenamed("category_id", "id").withColumn("created_at", ts)
        .withColumn("updated_at", ts), allowMissingColumns=True)
    homes = checkpointed(C.latest_homes(t).join(sites, "host", "left_semi"))
    pages = t.crawl_pages.join(F.broadcast(homes.select("page_id")), "page_id", "left_semi").select(
        "page_id", "session_id", "url", "status_code", "fetched_at", F.length("html").alias("html_chars")
    ).dropDuplicates(["page_id"])
    log = H.crawl_log_rows(pages, t.fetch_log, pages.select("page_id").limit(0))
    summary = sites.join(fresh.groupBy("host").agg(F.count(F.lit(1)).alias("new_categories")), "host", "left").join(
        homes.select("host", F.lit(True).alias("has_home")), "host", "left"
    ).select("host", F.coalesce("new_categories", F.lit(0)).alias("new_categories"),
             F.when(F.col("has_home").isNull(), 1).otherwise(0).alias("errors"))
    with store.commit():
        store.write("categories", table)
        store.append_new("crawl_logs", log, ["page_id"])
        store.write("category_summary", summary)
    return fresh.select("host", "url", "name", "canonical_url", "slug", "level", "breadcrumb_path", "is_active")


def whole_crawl(t: Tables, store: CatalogStore) -> None:
    """Crawl the home pages for categories, then the products of all active ones, new ones included."""
    spark = t.spark
    crawl_categories(spark, t.root, store)
    cats = store.read("categories").withColumnRenamed("id", "category_id")
    ProductCrawl(t, store, categories=cats).finish()
    # Errors of both crawls; a url that both needed counts for the first.
    homeless = store.read("category_summary").filter("errors > 0").join(t.crawl_sites.select("host", "base_url"), "host")
    home = homeless.select("host", F.col("base_url").alias("url"), F.lit("home").alias("stage"), F.lit("missing").alias("reason"))
    later = store.read("crawl_errors")
    errors = later.join(home.select("url"), "url", "left_anti").select(*later.columns).unionByName(home.dropDuplicates(["url"]))
    site = t.crawl_sites.select("host").distinct()
    summary = (
        site.join(store.read("category_summary"), "host", "left")
        .join(store.read("run_summary").withColumnRenamed("errors", "product_errors"), "host", "left")
        .select(
            "host",
            F.coalesce("new_categories", F.lit(0)).cast("bigint").alias("new_categories"),
            F.coalesce("products_saved", F.lit(0)).cast("bigint").alias("products_saved"),
            (F.coalesce("product_errors", F.lit(0)) + F.coalesce("errors", F.lit(0))).cast("bigint").alias("errors"),
        )
    )
    with store.commit():
        store.write("crawl_errors", errors)
        store.write("run_summary", summary)


def crawl_all(spark: SparkSession, root: str, store: CatalogStore | None = None) -> DataFrame:
    """Category crawl, then the product crawl over all active categories, reported per site."""
    store = store or scratch_store(spark, "crawl-all")
    whole_crawl(Tables(spark, root), store)
    return store.read("run_summary")


def crawl_errors(spark: SparkSession, root: str, store: CatalogStore | None = None) -> DataFrame:
    """Every page that a whole crawl needed and could not use, with the stage and the reason, as the crawl writes them."""
    store = store or scratch_store(spark, "crawl-errors")
    whole_crawl(Tables(spark, root), store)
    return store.read("crawl_errors")


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """URLs the next crawl must fetch: missing listing pages and unseen product links, in scope and allowed."""
    t = Tables(spark, root)
    lu = listing_urls(t.catalog_categories, t.crawl_sites)
    walked = checkpointed(walk(t, lu))
    seen = first_seen(walked)
    cands = walked.filter(F.col("page_id").isNull()).select("url", F.lit(0).alias("k")).unionByName(
        seen.select("url", F.lit(1).alias("k")))
    cands = cands.groupBy("url").agg(F.min("k").alias("k")).withColumn("host", site_of(F.col("url")))
    good = C.latest_good_pages(t).select("url")
    due = cands.join(good, "url", "left_anti")
    sites = broadcast_if_small(t.crawl_sites.select("host", "include_patterns", "exclude_patterns"))
    due = due.join(sites, "host").filter(in_scope(F.col("url"), F.col("include_patterns"), F.col("exclude_patterns")))
    checked = RB.check_urls(due.select("host", "url", "k"), RB.parse_rules(t.robots_files))
    return checked.filter("allowed").select(
        "url", F.when(F.col("k") == 0, "listing").otherwise("product").alias("kind"), "host"
    )


def resume_product_crawl(
    spark: SparkSession, root: str, stop_after: int = 3, store: CatalogStore | None = None
) -> DataFrame:
    """Stop a product crawl after ``stop_after`` saved products and finish it from what the store holds."""
    store = store or scratch_store(spark, "resume")
    ProductCrawl(Tables(spark, root), store).save(at_most=stop_after)
    return crawl_products(spark, root, CatalogStore(spark, store.path)).select(
        "url", "category_url", "name", "price_regular", "hash_content"
    )


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per active category: pages its walk visits, distinct product links found, and the count page 1 advertises.

    A category whose listing advertises more products than its walk finds
    points at a truncated walk (missing or broken pages) or stale storage.
    """
    t = Tables(spark, root)
    walked = walk(t, listing_urls(t.catalog_categories, t.crawl_sites), with_count=True)
    per_cat = walked.groupBy("category_id", "category_url").agg(
        F.count("page_id").alias("pages_walked"),
        F.max(F.when(F.col("page") == 1, F.col("advertised"))).alias("advertised"),
    )
    links = walked.select("category_id", F.explode("link_urls").alias("link")).groupBy("category_id").agg(
        F.count_distinct("link").alias("links_found")
    )
    return per_cat.join(links, "category_id", "left").select(
        "category_id", F.col("category_url").alias("url"), "pages_walked",
        F.coalesce("links_found", F.lit(0)).alias("links_found"), "advertised",
    )
