"""Declared schemas of the input tables, and a loader that reads them.

Every table is read with its declared schema, so a file with a drifting
column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(),
    T.TimestampNTZType(),
)


def _schema(*cols):
    return T.StructType([T.StructField(n, t) for n, t in cols])


SCHEMAS = {
    "crawl_pages": _schema(
        ("page_id", L), ("session_id", S), ("url", S), ("host", S), ("fetched_at", TS),
        ("ingested_at", TS), ("status_code", I), ("content_type", S), ("html", S),
    ),
    "fetch_log": _schema(
        ("log_id", L), ("session_id", S), ("url", S), ("status_code", I),
        ("response_time", D), ("error_message", S), ("crawled_at", TS),
    ),
    "robots_files": _schema(("host", S), ("fetched_at", TS), ("status_code", I), ("body", S)),
    "crawl_sites": _schema(
        ("site_id", L), ("host", S), ("base_url", S), ("start_paths", T.ArrayType(S)),
        ("include_patterns", T.ArrayType(S)), ("exclude_patterns", T.ArrayType(S)),
        ("max_pages_per_category", I), ("max_products", I), ("user_agent", S),
        ("robots_check", B), ("updated_at", TS),
    ),
    "selector_profiles": _schema(
        ("host", S), ("page_kind", S), ("field", S), ("rank", I), ("selector", S),
        ("updated_at", TS),
    ),
    "catalog_categories": _schema(
        ("category_id", L), ("name", S), ("url", S), ("canonical_url", S), ("slug", S),
        ("parent_id", L), ("breadcrumb_path", S), ("level", I), ("is_active", B),
        ("created_at", TS), ("updated_at", TS),
    ),
    "catalog_products": _schema(
        ("product_id", L), ("url", S), ("canonical_url", S), ("slug", S), ("product_code", S),
        ("name", S), ("brand", S), ("model", S), ("category_id", L), ("category_path", S),
        ("short_desc", S), ("full_desc_html", S), ("availability", S), ("warranty_info", S),
        ("shipping_info", S), ("price_regular", D), ("price_promo", D), ("discount_percent", D),
        ("rating_avg", D), ("rating_count", I), ("review_count", I), ("meta_title", S),
        ("meta_desc", S), ("hash_content", S), ("first_seen_at", TS), ("last_seen_at", TS),
        ("crawled_at", TS),
    ),
    "catalog_specs": _schema(
        ("product_id", L), ("spec_key", S), ("spec_value", S), ("spec_group", S), ("position", I),
    ),
    "catalog_images": _schema(
        ("product_id", L), ("image_url", S), ("position", I), ("alt", S), ("is_primary", B),
    ),
}


class Tables:
    """Reads the input tables of one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        df = self._cache.get(name)
        if df is None:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
            self._cache[name] = df
        return df
