"""The six catalog tables: declared schemas, defaults, and a Parquet-backed store.

The store keeps each table in folders of its own, and a write never overwrites a
path that its own plan reads.  Append-only tables (price history, crawl log)
only receive rows that are not already there, so re-running a job adds nothing.
"""

from __future__ import annotations

import json
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.tables import SCHEMAS, B, D, I, L, S, TS

CATALOG_SCHEMAS = {
    "categories": T.StructType([
        T.StructField("id", L), T.StructField("name", S), T.StructField("url", S),
        T.StructField("canonical_url", S), T.StructField("slug", S), T.StructField("parent_id", L),
        T.StructField("breadcrumb_path", S), T.StructField("level", I), T.StructField("is_active", B),
        T.StructField("created_at", TS), T.StructField("updated_at", TS),
    ]),
    "products": T.StructType(
        [T.StructField("id", L)] + [f for f in SCHEMAS["catalog_products"].fields if f.name != "product_id"]
    ),
    "product_specs": T.StructType([
        T.StructField("product_id", L), T.StructField("spec_key", S), T.StructField("spec_value", S),
        T.StructField("spec_group", S), T.StructField("position", I),
    ]),
    "product_images": T.StructType([
        T.StructField("product_id", L), T.StructField("image_url", S), T.StructField("position", I),
        T.StructField("alt", S), T.StructField("is_primary", B),
    ]),
    "price_history": T.StructType([
        T.StructField("product_id", L), T.StructField("url", S), T.StructField("page_id", L),
        T.StructField("price_regular", D), T.StructField("price_promo", D),
        T.StructField("discount_percent", D), T.StructField("recorded_at", TS),
    ]),
    "crawl_logs": T.StructType([
        T.StructField("page_id", L), T.StructField("session_id", S), T.StructField("url", S),
        T.StructField("status_code", I), T.StructField("response_time", D),
        T.StructField("error_message", S), T.StructField("crawled_at", TS),
    ]),
}

# Declared column defaults, applied to missing values on insert.
DEFAULTS = {
    "categories": {"level": 0, "is_active": True},
    "products": {"rating_count": 0, "review_count": 0},
    "product_specs": {"position": 0},
    "product_images": {"position": 0, "is_primary": False},
}

# Input table -> (catalog table, renamed columns).
SOURCES = {
    "catalog_categories": ("categories", {"category_id": "id"}),
    "catalog_products": ("products", {"product_id": "id"}),
    "catalog_specs": ("product_specs", {}),
    "catalog_images": ("product_images", {}),
}


def conform(name: str, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the table's declared columns; absent columns are NULL, defaults filled."""
    schema = CATALOG_SCHEMAS[name]
    have = set(df.columns)
    defaults = DEFAULTS.get(name, {})
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        if f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]))
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


class CatalogStore:
    """Catalog tables stored as Parquet under one folder.

    A write makes new data folders and then a new manifest, which names the
    current folders of all tables, so readers see a change as a whole or not at
    all.  Inside ``with store.commit():`` all changes share one manifest: a job
    that fails leaves every table as it was.  Tables written with
    :meth:`upsert` are split into buckets by the hash of a key, and only the
    buckets that a change touches are written again.

    Jobs may keep tables of their own here, beside the declared ones, and note in
    ``marks`` how far they have come.  ``buckets`` counts for a new store only; give a
    large catalog more, so that a bucket stays below some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark = spark
        self.path = path
        self._open = None
        self._new = {"tables": {}, "marks": {}, "buckets": buckets}

    # ---- manifests

    def _fs(self, path):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _manifests(self) -> list[str]:
        fs, folder = self._fs(os.path.join(self.path, "manifests"))
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if n.endswith(".json"))

    def _state(self) -> dict:
        if self._open is not None:
            return self._open
        names = self._manifests()
        if not names:
            return json.loads(json.dumps(self._new))
        fs, p = self._fs(os.path.join(self.path, "manifests", names[-1]))
        stream = fs.open(p)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def _save(self, state: dict) -> None:
        names = self._manifests()
        number = int(names[-1].split(".")[0]) + 1 if names else 0
        draft = os.path.join(self.path, "manifests", f"{uuid.uuid4().hex}.draft")
        fs, p = self._fs(draft)
        out = fs.create(p, False)
        try:
            out.write(bytearray(json.dumps(state).encode()))
        finally:
            out.close()
        target = self._fs(os.path.join(self.path, "manifests", f"{number:012d}.json"))[1]
        if fs.exists(target) or not fs.rename(p, target):
            raise RuntimeError(f"another job changed {self.path} at the same time")

    @contextmanager
    def commit(self, **marks):
        """All changes inside become current together, and ``marks`` with them."""
        if self._open is not None:
            self._open["marks"].update(marks)
            yield self
            return
        self._open = self._state()
        self._open["marks"].update(marks)
        try:
            yield self
            self._save(self._open)
        finally:
            self._open = None

    def mark(self, name: str):
        """What a job noted under ``name`` with its last commit, or None."""
        return self._state()["marks"].get(name)

    # ---- tables

    def exists(self, name) -> bool:
        return name in self._state()["tables"]

    def read(self, name: str, buckets=None) -> DataFrame:
        """The current table; with ``buckets``, only those (and rows written without any)."""
        parts = self._state()["tables"].get(name, {})
        wanted = parts if buckets is None else {"", *map(str, buckets)} & set(parts)
        folders = [os.path.join(self.path, f) for k in sorted(wanted) for f in parts[k]]
        schema = CATALOG_SCHEMAS.get(name)
        if not folders:
            if schema is None:
                first = next(f for k in parts for f in parts[k])
                schema = self.spark.read.parquet(os.path.join(self.path, first)).schema
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*folders)

    def _folder(self, name) -> str:
        return os.path.join(name, f"v-{uuid.uuid4().hex}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the whole new table and return it read back."""
        folder = self._folder(name)
        rows = conform(name, df) if name in CATALOG_SCHEMAS else df
        rows.write.mode("errorifexists").parquet(os.path.join(self.path, folder))
        with self.commit():
            self._open["tables"][name] = {"": [folder]}
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df``; files that the table has stay as they are.  Returns the rows added."""
        folder = self._folder(name)
        rows = conform(name, df) if name in CATALOG_SCHEMAS else df
        rows.write.mode("errorifexists").parquet(os.path.join(self.path, folder))
        with self.commit():
            self._open["tables"].setdefault(name, {}).setdefault("", []).append(folder)
        return self.spark.read.schema(rows.schema).parquet(os.path.join(self.path, folder))

    def forget(self, *names: str) -> None:
        """Take tables out of the store; their files stay, so results that read them still can."""
        with self.commit():
            for name in names:
                self._open["tables"].pop(name, None)

    def append_new(self, name: str, df: DataFrame, keys) -> DataFrame:
        """Append rows whose ``keys`` are not in the table yet; returns the rows added."""
        rows = conform(name, df) if name in CATALOG_SCHEMAS else df
        if self.exists(name):
            rows = rows.join(self.read(name).select(*keys), list(keys), "left_anti").select(*rows.columns)
        return self.append(name, rows.dropDuplicates(list(keys)))

    def bucket(self, key) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(self._state()["buckets"])).cast("int")

    def touched(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that hold the ``key`` values of ``rows``."""
        return sorted(r[0] for r in rows.select(self.bucket(key)).distinct().collect())

    def upsert(self, name: str, rows: DataFrame, key: str, replaced: DataFrame | None = None) -> None:
        """Put ``rows`` in the place of stored ones with the same ``key``.

        ``replaced`` may name further keys whose stored rows go.  Only buckets that hold such
        keys are written again.  ``rows`` is read several times and should be stored.
        """
        rows = conform(name, rows) if name in CATALOG_SCHEMAS else rows
        gone = rows.select(key) if replaced is None else rows.select(key).union(replaced.select(key))
        stored = self._state()["tables"].get(name, {})
        buckets = self.touched(gone, key)
        if stored:
            # Rows written without buckets are dealt to them now.
            buckets = sorted({*buckets, *range(self._state()["buckets"])}) if "" in stored else buckets
            kept = self.read(name, buckets).join(gone.distinct(), key, "left_anti")
            rows = kept.select(*rows.columns).unionByName(rows)
        written = self._write_buckets(name, rows, key)
        with self.commit():
            parts = self._open["tables"].setdefault(name, {})
            parts.pop("", None)
            for k in buckets:
                parts.pop(str(k), None)
            parts.update({k: [folder] for k, folder in written.items()})
            if not parts:
                self.write(name, self.spark.createDataFrame([], rows.schema))

    def add_to_buckets(self, name: str, rows: DataFrame, key: str) -> None:
        """Add rows with new ``key`` values to their buckets; the files there stay as they are."""
        written = self._write_buckets(name, rows, key)
        with self.commit():
            parts = self._open["tables"].setdefault(name, {})
            for k, folder in written.items():
                parts.setdefault(k, []).append(folder)

    def _write_buckets(self, name: str, rows: DataFrame, key: str) -> dict[str, str]:
        """The new data folder of each bucket that ``rows`` have."""
        folder = self._folder(name)
        dealt = rows.withColumn("bucket", self.bucket(key)).repartition("bucket")
        dealt.write.mode("errorifexists").partitionBy("bucket").parquet(os.path.join(self.path, folder))
        fs, p = self._fs(os.path.join(self.path, folder))
        names = [f.getPath().getName() for f in fs.listStatus(p)]
        return {n.partition("=")[2]: os.path.join(folder, n) for n in names if n.startswith("bucket=")}

    def create(self) -> None:
        """Create every missing table empty; existing ones are kept."""
        with self.commit():
            for name in CATALOG_SCHEMAS:
                if not self.exists(name):
                    self.write(name, self.spark.createDataFrame([], CATALOG_SCHEMAS[name]))

    def reset(self) -> None:
        """Make every table empty (new empty versions; old versions are left in place)."""
        with self.commit():
            for name in CATALOG_SCHEMAS:
                self.write(name, self.spark.createDataFrame([], CATALOG_SCHEMAS[name]))

    def load(self, tables) -> None:
        """Write the given input tables into their catalog tables unchanged."""
        with self.commit():
            for src, (name, renames) in SOURCES.items():
                df = getattr(tables, src)
                for a, b in renames.items():
                    df = df.withColumnRenamed(a, b)
                self.write(name, df)


def scratch_store(spark: SparkSession, label: str) -> CatalogStore:
    """A new, empty store folder under the session's checkpoint folder."""
    from vitrine.plans.sizing import checkpoint_dir

    return CatalogStore(spark, os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}"))


def open_store(spark: SparkSession, label: str, folder: str | None = None) -> CatalogStore:
    """The lasting store in ``folder``, which later runs continue; without one, a new scratch store."""
    return CatalogStore(spark, folder) if folder else scratch_store(spark, label)
