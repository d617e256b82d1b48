"""Reports and exports over the catalog tables, and the fetch-log summaries.

Children (specs, images) are aggregated per product before they are joined
to products, so a product with both never multiplies into specs × images
rows.  Exports write part files in parallel and read them back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.functions.numbers import python_float_text
from vitrine.plans.sizing import broadcast_if_small, checkpoint_dir, checkpointed
from vitrine.sources.catalog import CATALOG_SCHEMAS, CatalogStore, scratch_store
from vitrine.sources.tables import Tables

EXPORT_CSV_COLUMNS = (
    "id", "name", "brand", "model", "product_code", "url", "category_name", "category_path",
    "price_regular", "price_promo", "discount_percent", "availability", "warranty_info", "rating_avg",
    "review_count", "short_desc", "specifications", "image_urls", "crawled_at",
)


def spec_lists(specs: DataFrame) -> DataFrame:
    """Per product: its specs sorted by position, key, value (NULLs first)."""
    return specs.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "spec_key", "spec_value", "spec_group"))).alias("s")
    ).select(
        "product_id",
        F.transform("s", lambda x: F.struct(
            x["spec_key"].alias("spec_key"), x["spec_value"].alias("spec_value"), x["spec_group"].alias("spec_group")
        )).alias("specifications"),
    )


def image_lists(images: DataFrame) -> DataFrame:
    """Per product: its images sorted by position then url."""
    return images.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "image_url", "alt", "is_primary"))).alias("s")
    ).select(
        "product_id",
        F.transform("s", lambda x: F.struct(
            x["image_url"].alias("image_url"), x["alt"].alias("alt"), x["position"].alias("position"),
            x["is_primary"].alias("is_primary"),
        )).alias("images"),
    )


def denormalize(products, categories, specs, images) -> DataFrame:
    """Attach category struct, ordered specs and ordered images to each product row."""
    cats = categories.select(
        F.col("category_id").alias("_cid"),
        F.struct(F.col("category_id").alias("id"), "name", "url").alias("category"),
    ).dropDuplicates(["_cid"])
    cats = broadcast_if_small(cats)
    out = (
        products.join(cats, products["category_id"] == cats["_cid"], "left").drop("_cid")
        .join(spec_lists(specs), "product_id", "left")
        .join(image_lists(images), "product_id", "left")
    )
    return out.withColumn(
        "specifications", F.coalesce("specifications", F.array().cast(out.schema["specifications"].dataType))
    ).withColumn("images", F.coalesce("images", F.array().cast(out.schema["images"].dataType)))


def denormalize_products(spark: SparkSession, root: str) -> DataFrame:
    """Each product with its category and its ordered specifications and images in one row."""
    t = Tables(spark, root)
    d = denormalize(t.catalog_products, t.catalog_categories, t.catalog_specs, t.catalog_images)
    return d.select("product_id", "url", "name", "category", "specifications", "images")


def like_contains(pattern: str) -> str:
    """``%pattern%`` for a case-insensitive LIKE; ``%`` and ``_`` in the pattern stay wildcards."""
    escaped = pattern.lower().replace("\\", "\\\\")
    return f"%{escaped}%"


def by_category(products: DataFrame, categories: DataFrame, pattern: str) -> DataFrame:
    cats = categories.filter(F.lower("name").like(like_contains(pattern))).select(
        F.col("category_id").alias("_cid")
    ).distinct()
    return products.join(cats, products["category_id"] == cats["_cid"], "left_semi")


def filter_by_category(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """Products whose category name contains ``pattern``; the empty default keeps every categorized product."""
    t = Tables(spark, root)
    return by_category(t.catalog_products, t.catalog_categories, pattern).select(
        "product_id", "url", "name", "category_id"
    )


def flatten(products, specs, images) -> DataFrame:
    """Specs as ``key: value; ...`` and images as ``url; ...`` per product."""
    s = spec_lists(specs).select(
        "product_id",
        F.array_join(F.transform("specifications", lambda x: F.concat(
            x["spec_key"], F.lit(": "), F.coalesce(x["spec_value"], F.lit("None")))), "; ").alias("specifications"),
    )
    i = image_lists(images).select(
        "product_id", F.array_join(F.transform("images", lambda x: x["image_url"]), "; ").alias("image_urls")
    )
    return (
        products.select("product_id").join(s, "product_id", "left").join(i, "product_id", "left")
        .select("product_id", F.coalesce("specifications", F.lit("")).alias("specifications"),
                F.coalesce("image_urls", F.lit("")).alias("image_urls"))
    )


def flatten_children(spark: SparkSession, root: str) -> DataFrame:
    """Each product's specifications as ``key: value; ...`` and images as ``url; ...``, as the CSV export shows them."""
    t = Tables(spark, root)
    return flatten(t.catalog_products, t.catalog_specs, t.catalog_images)


def select_for_export(products, categories, pattern=None, limit=None) -> DataFrame:
    """Optional category filter, newest first (ties url, id), optional limit; 0 or None means all."""
    df = products if pattern is None else by_category(products, categories, pattern)
    order = [F.desc("crawled_at"), F.asc("url"), F.asc("product_id")]
    # A global rank from a range-partitioned sort and per-partition offsets (no
    # single-partition window), then the cut.
    ranked = global_rank(df, order)
    return ranked.filter(F.col("rank") <= int(limit)) if limit else ranked


def global_rank(df: DataFrame, order) -> DataFrame:
    """Add ``rank`` (1..n) in ``order`` without moving all rows into one task.

    Rows are range-partitioned by the sort, numbered within each partition
    by ``monotonically_increasing_id`` (partition index in the high bits),
    and offset by the row counts of the partitions before them.  The sorted
    rows are checkpointed so both uses see the same partitioning.
    """
    low_bits = (1 << 33) - 1
    s = checkpointed(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    counts = s.groupBy(F.shiftright("_mid", 33).alias("_pid")).count()
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("count").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        s.withColumn("_pid", F.shiftright("_mid", 33))
        .join(F.broadcast(offsets), "_pid")
        .withColumn("rank", (F.col("_off") + (F.col("_mid").bitwiseAND(F.lit(low_bits))) + 1).cast("int"))
        .drop("_pid", "_mid", "_off")
    )


def export_selection(spark: SparkSession, root: str, pattern=None, limit=None) -> DataFrame:
    """Products chosen for export: optional category filter, newest first, optional limit (0 or none means all)."""
    t = Tables(spark, root)
    sel = select_for_export(t.catalog_products, t.catalog_categories, pattern, limit)
    return sel.select("rank", "product_id", "url", "crawled_at")


def _out_dir(spark, out, label):
    return out or os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def _iso(ts):
    return F.when(
        F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


CSV_OPTIONS = dict(
    header=True, quote='"', escape='"', emptyValue="", nullValue="", lineSep="\r\n", encoding="UTF-8",
    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, quoteAll=False,
)


def text(c):
    return F.coalesce(F.col(c), F.lit(""))


def products_csv_rows(t: Tables, pattern=None, limit=None) -> DataFrame:
    sel = select_for_export(t.catalog_products, t.catalog_categories, pattern, limit)
    flat = flatten(sel, t.catalog_specs, t.catalog_images)
    cats = broadcast_if_small(
        t.catalog_categories.select(F.col("category_id").alias("_cid"), F.col("name").alias("category_name"))
        .dropDuplicates(["_cid"]))
    df = sel.join(flat, "product_id", "left").join(cats, sel["category_id"] == cats["_cid"], "left")
    return df.select(
        "rank",
        F.col("product_id").cast("string").alias("id"), text("name").alias("name"), text("brand").alias("brand"),
        text("model").alias("model"), text("product_code").alias("product_code"), text("url").alias("url"),
        text("category_name").alias("category_name"), text("category_path").alias("category_path"),
        python_float_text(F.col("price_regular")).alias("price_regular"), python_float_text(F.col("price_promo")).alias("price_promo"),
        python_float_text(F.col("discount_percent")).alias("discount_percent"), text("availability").alias("availability"),
        text("warranty_info").alias("warranty_info"), F.col("rating_avg").cast("string").alias("rating_avg"),
        F.col("review_count").cast("string").alias("review_count"), text("short_desc").alias("short_desc"),
        text("specifications").alias("specifications"), text("image_urls").alias("image_urls"),
        _iso(F.col("crawled_at")).alias("crawled_at"),
    )


def csv_lines(rows: DataFrame) -> DataFrame:
    """``rank`` and one CSV ``line`` per row, with every text as it is.

    Spark's CSV writer would turn a line feed inside a text into the file's line
    end, so the lines are put together here and written as text.
    """
    def field(c):
        c = F.coalesce(F.col(c), F.lit(""))
        return F.when(c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)

    return rows.select("rank", F.concat_ws(",", *[field(c) for c in EXPORT_CSV_COLUMNS]).alias("line"))


def write_products_csv(spark: SparkSession, root: str, out: str, pattern=None, limit=None) -> int:
    """Write selected products as CSV (19 columns, header, CRLF); returns the number of rows written."""
    lines = csv_lines(products_csv_rows(Tables(spark, root), pattern, limit))
    return write_sorted(lines, out, "text", {"lineSep": "\r\n"}, header=",".join(EXPORT_CSV_COLUMNS) + "\r\n")


def export_products_csv(spark: SparkSession, root: str, out: str | None = None, pattern=None, limit=None):
    """Write selected products as CSV and return them read back (no rows when nothing was written)."""
    path = _out_dir(spark, out, "products-csv")
    n = write_products_csv(spark, root, path, pattern, limit)
    if n == 0:
        return spark.createDataFrame([], "id bigint, name string, url string, category_name string, "
                                         "price_regular string, specifications string, image_urls string, "
                                         "crawled_at string")
    back = spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("quoteAll",)}).option(
        "multiLine", True).schema(", ".join(f"{c} string" for c in EXPORT_CSV_COLUMNS)).csv(path)
    # Every field is text in the file; an empty field reads back as "".
    text_of = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in
               ("name", "url", "category_name", "price_regular", "specifications", "image_urls", "crawled_at")]
    return back.select(F.col("id").cast("bigint").alias("id"), *text_of)


def write_sorted(rows: DataFrame, path: str, fmt: str, options: dict, single_file: bool = False, header: str = "") -> int:
    """Write ``rows`` ordered by ``rank``; returns the count (0 writes nothing).

    Part files are written in parallel, in rank order across files.  With
    ``single_file`` the sorted partitions are concatenated into one file
    (used for the category table, whose size is fixed).  ``header`` begins
    every file of text lines.
    """
    rows = rows.cache()
    try:
        n = rows.count()
        if n == 0:
            return 0
        body = rows.orderBy("rank").drop("rank")
        if header:
            # The low bits count the rows of a partition, which is one file: its first line follows the header.
            first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
            body = body.select(F.when(first, F.concat(F.lit(header), "line")).otherwise(F.col("line")))
        if single_file:
            body = body.coalesce(1)
        w = body.write.mode("errorifexists")
        for k, v in options.items():
            w = w.option(k, v)
        getattr(w, fmt)(path)
        return n
    finally:
        rows.unpersist()


def products_json_rows(t: Tables, pattern=None, limit=None) -> DataFrame:
    sel = select_for_export(t.catalog_products, t.catalog_categories, pattern, limit)
    d = denormalize(sel, t.catalog_categories, t.catalog_specs, t.catalog_images)
    doc = F.struct(
        F.col("product_id").alias("id"), "name", "brand", "model", "product_code", "url", "canonical_url", "slug",
        F.col("category"), "category_path",
        F.struct(F.col("price_regular"), F.col("price_promo"), F.col("discount_percent")).alias("pricing"),
        F.struct("short_desc", "full_desc_html").alias("descriptions"),
        "availability", "warranty_info", "shipping_info",
        F.struct("rating_avg", "rating_count", "review_count").alias("rating"),
        F.struct("meta_title", "meta_desc").alias("seo"),
        F.transform("specifications", lambda s: F.struct(
            s["spec_key"].alias("key"), s["spec_value"].alias("value"), s["spec_group"].alias("group"))
        ).alias("specifications"),
        F.transform("images", lambda i: F.struct(
            i["image_url"].alias("url"), i["alt"].alias("alt"), i["position"].alias("position"),
            i["is_primary"].alias("is_primary"))).alias("images"),
        F.struct(
            _iso(F.col("first_seen_at")).alias("first_seen_at"), _iso(F.col("last_seen_at")).alias("last_seen_at"),
            _iso(F.col("crawled_at")).alias("crawled_at"),
        ).alias("timestamps"),
    )
    return d.select("rank", F.col("product_id").alias("id"), F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def export_products_json(spark: SparkSession, root: str, out: str | None = None, pattern=None, limit=None):
    """Write selected products as JSON Lines documents (nulls kept) and return them read back."""
    t = Tables(spark, root)
    rows = products_json_rows(t, pattern, limit)
    path = _out_dir(spark, out, "products-json")
    n = write_sorted(rows.select("rank", "document"), path, "text", {})
    if n == 0:
        return spark.createDataFrame([], "id bigint, document string")
    back = spark.read.text(path).select(F.col("value").alias("document"))
    return back.select(F.get_json_object("document", "$.id").cast("bigint").alias("id"), "document")


def export_categories(spark: SparkSession, root: str, fmt: str = "csv", out: str | None = None):
    """Write all categories ordered by level, name and id as CSV or JSON; return them read back."""
    kind = fmt.lower()
    if kind not in ("csv", "json"):
        raise ValueError(f"unknown export format: {fmt!r}")
    t = Tables(spark, root)
    order = [F.asc("level"), F.asc("name"), F.asc("category_id")]
    c = global_rank(t.catalog_categories, order)
    path = _out_dir(spark, out, f"categories-{kind}")
    if kind == "csv":
        rows = c.select(
            "rank", F.col("category_id").cast("string").alias("id"), "name", "url", "slug",
            F.col("parent_id").cast("string").alias("parent_id"), F.col("level").cast("string").alias("level"),
            "breadcrumb_path", F.when(F.col("is_active"), "True").otherwise("False").alias("is_active"),
            _iso(F.col("created_at")).alias("created_at"),
        )
        n = write_sorted(rows, path, "csv", CSV_OPTIONS, single_file=True)
        if n == 0:
            return spark.createDataFrame([], "ord int, id bigint, name string, url string, level int, parent_id bigint, is_active boolean")
        back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        back = back.select(
            F.col("id").cast("bigint").alias("id"), "name", "url", F.col("level").cast("int").alias("level"),
            F.col("parent_id").cast("bigint").alias("parent_id"), (F.col("is_active") == "True").alias("is_active"),
        )
    else:
        rows = c.select("rank", F.to_json(F.struct(
            F.col("category_id").alias("id"), "name", "url", "slug", "parent_id", "level", "breadcrumb_path",
            "is_active", _iso(F.col("created_at")).alias("created_at")), {"ignoreNullFields": "false"}).alias("d"))
        n = write_sorted(rows, path, "text", {}, single_file=True)
        if n == 0:
            return spark.createDataFrame([], "ord int, id bigint, name string, url string, level int, parent_id bigint, is_active boolean")
        back = spark.read.text(path).select(F.from_json(
            "value", "id bigint, name string, url string, level int, parent_id bigint, is_active boolean").alias("j")
        ).select("j.*")
    ranked = back.join(c.select(F.col("category_id").alias("id"), F.col("rank").alias("ord")), "id")
    return ranked.select("ord", "id", "name", "url", "level", "parent_id", "is_active")


def catalog_io(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Create the six tables, reset them, load the given catalog, and report sizes."""
    t = Tables(spark, root)
    store = CatalogStore(spark, path) if path else scratch_store(spark, "catalog")
    store.create()
    store.reset()
    store.load(t)
    rows = []
    for name, schema in CATALOG_SCHEMAS.items():
        rows.append(store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(schema.fields)).alias("columns")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ------------------------------------------------------------ fetch log


def fetch_rows(fetch_log: DataFrame) -> DataFrame:
    """Fetch attempts with rows equal except ``log_id`` counted once."""
    return fetch_log.drop("log_id").distinct()


def summarize_sessions(rows: DataFrame) -> DataFrame:
    sc = F.col("status_code")
    ok = sc.between(200, 399)
    err = sc.isNull() | (sc >= 400) | F.col("error_message").isNotNull()
    robots = U.url_path(F.col("url")) == "/robots.txt"
    return rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("url").alias("urls"),
        F.count_if(F.coalesce(ok, F.lit(False))).alias("ok"),
        F.count_if(err).alias("errors"),
        F.count_if(robots).alias("robots"),
        F.min("crawled_at").alias("first_at"),
        F.max("crawled_at").alias("last_at"),
    )


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl session: attempts, distinct URLs, successes, errors, robots fetches and time range from the fetch log."""
    t = Tables(spark, root)
    return summarize_sessions(fetch_rows(t.fetch_log))


def host_crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """Per host and day: fetch attempts, failures, timeouts and response times from the fetch log."""
    t = Tables(spark, root)
    rows = fetch_rows(t.fetch_log)
    sc = F.col("status_code")
    return rows.groupBy(U.host_of(F.col("url")).alias("host"), F.to_date("crawled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(sc.isNull() | (sc >= 400)).alias("failures"),
        F.count_if(F.coalesce(F.lower("error_message").contains("timeout"), F.lit(False))).alias("timeouts"),
        F.avg("response_time").alias("mean_response"),
        F.max("response_time").alias("max_response"),
    )

FLATTEN_CHILDREN_SQL = """
SELECT p.product_id,
  coalesce((SELECT string_agg(s.spec_key || ': ' || coalesce(s.spec_value, 'None'), '; '
                              ORDER BY s.position, s.spec_key NULLS FIRST, s.spec_value NULLS FIRST)
            FROM catalog_specs s WHERE s.product_id = p.product_id), '') AS specifications,
  coalesce((SELECT string_agg(i.image_url, '; ' ORDER BY i.position, i.image_url)
            FROM catalog_images i WHERE i.product_id = p.product_id), '') AS image_urls
FROM catalog_products p
"""

EXPORT_SELECTION_SQL = """
SELECT row_number() OVER (ORDER BY crawled_at DESC, url, product_id) AS rank, product_id, url, crawled_at
FROM catalog_products
"""

RUN_SUMMARY_SQL = r"""
WITH r AS (SELECT DISTINCT session_id, url, status_code, response_time, error_message, crawled_at FROM fetch_log)
SELECT session_id, count(*) AS attempts, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 399) AS ok,
       count(*) FILTER (WHERE status_code IS NULL OR status_code >= 400 OR error_message IS NOT NULL) AS errors,
       count(*) FILTER (WHERE regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1) = '/robots.txt') AS robots,
       min(crawled_at) AS first_at, max(crawled_at) AS last_at
FROM r GROUP BY session_id
"""

HOST_CRAWL_HEALTH_SQL = r"""
WITH r AS (SELECT DISTINCT session_id, url, status_code, response_time, error_message, crawled_at FROM fetch_log)
SELECT lower(regexp_extract(url, '^[^/?#]*//(?:[^@/?#]*@)?([^:/?#]*)', 1)) AS host, CAST(crawled_at AS DATE) AS day,
       count(*) AS attempts,
       count(*) FILTER (WHERE status_code IS NULL OR status_code >= 400) AS failures,
       count(*) FILTER (WHERE lower(error_message) LIKE '%timeout%') AS timeouts,
       avg(response_time) AS mean_response, max(response_time) AS max_response
FROM r GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "flatten_children": FLATTEN_CHILDREN_SQL,
    "export_selection": EXPORT_SELECTION_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "host_crawl_health": HOST_CRAWL_HEALTH_SQL,
}


# ------------------------------------------------------- catalog upkeep


def stale_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products whose URL has no good stored response in this crawl, with days unseen.

    ``days_unseen`` counts calendar days from the product's ``last_seen_at``
    to the latest fetch of the crawl; these are the candidates to re-fetch
    or deactivate.
    """
    t = Tables(spark, root)
    good = t.crawl_pages.filter((F.col("status_code") == 200) & F.col("html").isNotNull()).select("url").distinct()
    latest = t.crawl_pages.agg(F.max("fetched_at").alias("t")).first()["t"]
    unseen = t.catalog_products.join(good, "url", "left_anti")
    return unseen.select(
        "product_id", "url", "last_seen_at",
        F.datediff(F.lit(latest).cast("timestamp_ntz").cast("date"), F.col("last_seen_at").cast("date"))
        .cast("int").alias("days_unseen"),
    )


def brand_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per brand of the catalog: products, priced products, and effective price range and mean.

    The effective price is the promotional price when there is one, else
    the regular price; products without a brand are grouped under ``""``.
    """
    t = Tables(spark, root)
    eff = F.coalesce("price_promo", "price_regular")
    return t.catalog_products.groupBy(F.coalesce("brand", F.lit("")).alias("brand")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count(eff).alias("priced"),
        F.min(eff).alias("min_price"),
        F.avg(eff).alias("mean_price"),
        F.max(eff).alias("max_price"),
    )


STALE_PRODUCTS_SQL = """
WITH good AS (SELECT DISTINCT url FROM crawl_pages WHERE status_code = 200 AND html IS NOT NULL),
latest AS (SELECT max(fetched_at) AS t FROM crawl_pages)
SELECT p.product_id, p.url, p.last_seen_at,
       CAST(date_diff('day', CAST(p.last_seen_at AS DATE), CAST(l.t AS DATE)) AS INTEGER) AS days_unseen
FROM catalog_products p, latest l
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.url = p.url)
"""

BRAND_PRICE_SUMMARY_SQL = """
SELECT coalesce(brand, '') AS brand, count(*) AS products,
       count(coalesce(price_promo, price_regular)) AS priced,
       min(coalesce(price_promo, price_regular)) AS min_price,
       avg(coalesce(price_promo, price_regular)) AS mean_price,
       max(coalesce(price_promo, price_regular)) AS max_price
FROM catalog_products GROUP BY 1
"""

REFERENCE_SQL.update({"stale_products": STALE_PRODUCTS_SQL, "brand_price_summary": BRAND_PRICE_SUMMARY_SQL})
