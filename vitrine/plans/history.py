"""History jobs: change detection, price history, crawl log, rejects and selector usage.

A product's observations form a sequence per url ordered by (crawled_at,
page_id), with the prior catalog row in front.  The previous row is found
with :func:`vitrine.operators.sequence.with_previous`, which splits a url
with very many observations over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.operators import fields as X
from vitrine.operators.products import product_link_keys
from vitrine.operators.sequence import with_previous
from vitrine.plans import catalog as C
from vitrine.plans import extraction as E
from vitrine.sources import profile as P
from vitrine.sources.catalog import open_store
from vitrine.plans.sizing import checkpointed
from vitrine.sources.tables import Tables

PRICE_COLS = ("price_regular", "price_promo", "discount_percent")


def with_prior(obs: DataFrame, catalog_products: DataFrame, cols) -> DataFrame:
    """Observations plus one leading prior row per url; ``is_prior`` marks it."""
    prior = C.prior_products(catalog_products)
    p = prior.select(
        "url", F.lit(None).cast("bigint").alias("page_id"), "crawled_at", *cols,
        F.lit(0).alias("src"), F.lit(True).alias("is_prior"),
    )
    o = obs.select("url", "page_id", "crawled_at", *cols, F.lit(1).alias("src"), F.lit(False).alias("is_prior"))
    return p.join(o.select("url").distinct(), "url", "left_semi").unionByName(o)


SEQUENCE = ("src", "crawled_at", "page_id")


def changes(obs: DataFrame, catalog_products: DataFrame) -> DataFrame:
    rows = with_prior(obs, catalog_products, ["hash_content"])
    rows = with_previous(rows, "url", SEQUENCE, ["hash_content"])
    labelled = rows.withColumn("previous_hash", F.col("_prev.hash_content")).filter(~F.col("is_prior"))
    change = (
        F.when(F.col("previous_hash").isNull(), "new")
        .when(F.col("previous_hash") != F.col("hash_content"), "changed")
        .otherwise("unchanged")
    )
    return labelled.select("page_id", "url", "crawled_at", "hash_content", "previous_hash", change.alias("change"))


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each product observation labelled new, changed or unchanged against the previous content hash of its URL."""
    t = Tables(spark, root)
    return changes(C.observations(t), t.catalog_products)


def price_rows(obs: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Observations whose prices differ from the preceding row (prior row first), with old prices."""
    rows = with_prior(obs, catalog_products, list(PRICE_COLS))
    rows = with_previous(rows, "url", SEQUENCE, [*PRICE_COLS, "src"])
    rows = rows.withColumn("_has_prev", F.col("_prev").isNotNull())
    same = F.lit(True)
    for c in PRICE_COLS:
        same = same & F.col(c).eqNullSafe(F.col("_prev")[c])
    emitted = rows.filter(~F.col("is_prior") & (~F.col("_has_prev") | ~same))
    return emitted.select(
        "url", "page_id", *PRICE_COLS, F.col("crawled_at").alias("recorded_at"),
        F.col("_has_prev").alias("follows"),
        F.col("_prev.price_regular").alias("old_regular"), F.col("_prev.price_promo").alias("old_promo"),
    )


def price_history(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Price-history rows (first observation and each price change), each appended once however often this runs."""
    t = Tables(spark, root)
    obs = C.observations(t)
    rows = price_rows(obs, t.catalog_products)
    merged = C.merge_products(t.catalog_products, obs).select("url", "product_id")
    rows = rows.join(merged, "url")
    store = open_store(spark, "history", store_folder)
    store.append_new("price_history", rows, ["page_id"])
    return store.read("price_history").select("url", "page_id", *PRICE_COLS, "recorded_at")


def price_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """Price changes of this crawl with old and new prices, category and percentage change."""
    t = Tables(spark, root)
    obs = C.observations(t)
    rows = price_rows(obs, t.catalog_products).filter("follows")
    merged = C.merge_products(t.catalog_products, obs).select("url", "category_id")
    cats = t.catalog_categories.select(F.col("category_id"), F.col("name").alias("category_name")).dropDuplicates(
        ["category_id"])
    eff_new = F.coalesce("price_promo", "price_regular")
    eff_old = F.coalesce("old_promo", "old_regular")
    return rows.join(merged, "url", "left").join(cats, "category_id", "left").select(
        "url", "recorded_at", "category_name", "old_regular", F.col("price_regular").alias("new_regular"),
        "old_promo", F.col("price_promo").alias("new_promo"),
        (F.try_divide(eff_new - eff_old, eff_old) * 100).alias("change_pct"),
    )


def product_candidates(t: Tables) -> DataFrame:
    """Every stored page (any status) whose canonical URL is that of some product link."""
    parsed = E.parsed_product_candidates(t)
    keys = product_link_keys(parsed)
    # Whether there is a body is settled in the scan, so that no body is shuffled.
    has_body = F.coalesce(F.length("html") > 0, F.lit(False)).alias("has_body")
    pages = t.crawl_pages.select("page_id", "url", "host", "status_code", has_body).dropDuplicates(["page_id"])
    cand = pages.join(keys, U.canonicalize(F.col("url")) == F.col("key"), "left_semi")
    named = E.observe(E.only_product_pages(parsed, keys)).select("page_id", "has_name")
    return cand.join(named, "page_id", "left")


def reject_reason() -> F.Column:
    return (
        F.when(F.col("status_code") != 200, "status")
        .when(~F.col("has_body"), "empty_body")
        .when(~F.coalesce(F.col("has_name"), F.lit(False)), "no_name")
    )


def rejected_product_pages(spark: SparkSession, root: str) -> DataFrame:
    """Product pages that yield no observation, with the reason (status, empty body or no name)."""
    t = Tables(spark, root)
    cand = product_candidates(t)
    return cand.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull()).select(
        "page_id", "url", "host", "status_code", "reason"
    )


def crawl_log_rows(pages: DataFrame, fetch_log: DataFrame, no_name_pages: DataFrame) -> DataFrame:
    """One outcome row per page: status, matching fetch response time, and an error text.

    ``pages`` carries ``html_chars`` (body length, NULL for no body) instead of the body.
    """
    fl = fetch_log.select(
        "url", F.col("crawled_at").alias("fetched_at"), "status_code", "log_id", "response_time"
    ).groupBy("url", "fetched_at", "status_code").agg(F.min_by("response_time", "log_id").alias("response_time"))
    sc = F.col("status_code")
    err = (
        F.when(sc >= 400, F.concat(F.lit("HTTP "), sc.cast("string")))
        .when((sc == 200) & (F.coalesce(F.col("html_chars"), F.lit(0)) == 0), "empty_body")
        .when(F.col("_no_name"), "no_name")
    )
    nn = no_name_pages.select("page_id", F.lit(True).alias("_no_name"))
    return (
        pages.join(fl, ["url", "fetched_at", "status_code"], "left")
        .join(nn, "page_id", "left")
        .withColumn("_no_name", F.coalesce("_no_name", F.lit(False)))
        .select("page_id", "session_id", "url", "status_code", "response_time", err.alias("error_message"),
                F.col("fetched_at").alias("crawled_at"))
    )


def page_log(t: Tables) -> DataFrame:
    """The crawl-log row of every stored page."""
    pages = t.crawl_pages.select(
        "page_id", "session_id", "url", "status_code", "fetched_at", F.length("html").cast("int").alias("html_chars")
    ).dropDuplicates(["page_id"])
    no_name = product_candidates(t).filter(reject_reason() == "no_name").select("page_id")
    return crawl_log_rows(pages, t.fetch_log, no_name)


def crawl_log(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Crawl-log rows for every stored page, appended to the crawl log table."""
    store = open_store(spark, "crawl-log", store_folder)
    store.append_new("crawl_logs", page_log(Tables(spark, root)), ["page_id"])
    return store.read("crawl_logs")


def selector_fallback_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per host, field and selector rank: how many product pages took their value from it.

    Every scalar field is counted; a page with no accepted value for a field
    counts under rank 0 with no selector.
    """
    t = Tables(spark, root)
    parsed = checkpointed(E.parsed_pages(t, E.PRODUCT_PARSE + ("category_title",), outer=("full_desc",)))
    pages = E.only_product_pages(parsed, product_link_keys(parsed))
    entries = F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            F.coalesce(X.scalar(f)["rank"], F.lit(0)).alias("selector_rank"),
            F.try_element_at(
                F.filter(X.first_matches(f), lambda n: n["selector_rank"] == X.scalar(f)["rank"]), F.lit(1)
            )["selector"].alias("selector"),
        )
        for f in P.SCALAR_FIELDS
    ])
    rows = pages.select("page_id", "host", F.inline(entries))
    return rows.groupBy("host", "field", "selector_rank").agg(
        F.first("selector", ignorenulls=True).alias("selector"),
        F.count_distinct("page_id").alias("pages"),
    )
