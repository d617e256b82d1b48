"""Saved web pages in a folder, one file per page, as input without any page table.

The folder has one subfolder per host.  A file's place says what it is: ``index.html``
of a host is its home page, other files beside it are listing pages, and files in any
folder below are product pages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import fields as X
from vitrine.operators import links as LK
from vitrine.operators.nodes import parse_nodes
from vitrine.operators.products import observe
from vitrine.plans import extraction as E
from vitrine.plans.robots import percent_decode
from vitrine.plans.sizing import checkpoint_dir, checkpointed

PRODUCT_VALUES = ("name", "brand", "product_code", "price_regular", "price_promo")


def read_html_tree(spark: SparkSession, folder: str) -> DataFrame:
    """``path, host, kind, fetched_at, html`` of every ``.html`` file in ``folder`` and below.

    ``path`` is relative to the folder, and ``fetched_at`` the time the file was last changed.  Files
    outside any host folder have neither host nor kind.  Bytes that are not UTF-8 become replacement
    characters.  Spark passes over files of no bytes and names that begin with ``_`` or a dot.
    """
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    at = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(at)
    above = at.toUri().getPath().rstrip("/") + "/"
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.html", recursiveFileLookup=True)
    full = percent_decode(F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""))
    path = F.substring(full, F.lit(len(above) + 1), F.length(full))
    parts = F.split("path", "/")
    kind = (
        F.when(F.size(parts) > 2, "product").when(F.size(parts) < 2, None)
        .when(parts[1] == "index.html", "home").otherwise("listing")
    )
    return files.select(
        path.alias("path"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.make_valid_utf8("value").alias("html"),
    ).select("path", F.when(F.size(parts) > 1, F.lower(parts[0])).alias("host"), kind.alias("kind"), "fetched_at", "html")


def parse_html_folder(
    spark: SparkSession, folder: str, profiles: DataFrame, sites: DataFrame, nameless: str | None = None
) -> DataFrame:
    """Per saved file: its kind, the category or product links it gives, or the product it shows.

    ``profiles`` and ``sites`` are the tables ``selector_profiles`` and ``crawl_sites``.  Links are
    resolved against the site's base url, or ``https://HOST`` for hosts without settings.  The paths of
    product files without a usable name are also written to the folder ``nameless`` (by default a new one
    under the checkpoint folder), for someone to look at.
    """
    files = read_html_tree(spark, folder).withColumn("url", F.concat(F.lit("https://"), F.coalesce("host", F.lit("")), F.lit("/")))
    files = files.withColumn("raw_code", F.when(F.col("kind") == "product", X.raw_code(F.col("html"))))
    parsed = parse_nodes(
        files, profiles, ("category_links", *E.PRODUCT_PARSE), ("full_desc",), E.FIRST_ONLY)
    parsed = checkpointed(LK.with_base(parsed, sites).withColumnRenamed("path", "page_id"))

    products = checkpointed(observe(parsed.filter("kind = 'product'")).select("page_id", *PRODUCT_VALUES))
    nameless = nameless or f"{checkpoint_dir(spark)}/nameless-{uuid.uuid4().hex}"
    products.filter("name is null").select(F.col("page_id").alias("path")).write.parquet(nameless)

    kinds = {f.name: f.dataType for f in products.schema}
    homes = E.with_category_links(parsed.filter("kind = 'home'")).select("page_id", "kind", F.size("cands").alias("links"))
    rest = parsed.filter("kind is null or kind = 'listing'").select(
        "page_id", "kind", F.when(F.col("kind") == "listing", F.size(LK.product_link_urls())).alias("links"))
    pages = homes.unionByName(rest).select("*", *[F.lit(None).cast(kinds[c]).alias(c) for c in PRODUCT_VALUES])
    products = products.withColumns({"kind": F.lit("product"), "links": F.lit(None).cast("int")})
    return pages.unionByName(products).withColumnRenamed("page_id", "path")
