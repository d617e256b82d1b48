"""Parents of newly found categories, so that the crawled category tree has more than one level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.catalog import root_paths
from vitrine.plans.replay import crawl_categories
from vitrine.plans.sizing import checkpointed
from vitrine.sources.catalog import open_store
from vitrine.sources.tables import Tables

#: A url with at least two path segments; the group leaves out the last one.
BELOW_ANOTHER = r"^([^/]*//[^/]*/.*)/[^/]+$"


def placed(known: DataFrame, new: DataFrame) -> DataFrame:
    """``new`` categories with ``parent_id, level, breadcrumb_path`` set, and their ``parent_url``.

    A category's parent has its canonical url less the last path segment.  Of
    several, ``known`` ones go first, by id, then new ones by url.  A new category
    can be the parent of another, to any depth.
    """
    columns = ["category_id", "url", "canonical_url", "level", "breadcrumb_path"]
    order = F.struct("is_new", F.when(~F.col("is_new"), F.col("category_id")), "url")
    parents = (
        known.select(*columns, F.lit(False).alias("is_new"))
        .unionByName(new.select(*columns, F.lit(True).alias("is_new")))
        .groupBy(F.col("canonical_url").alias("_above"))
        .agg(F.min_by(F.struct("is_new", "category_id", "url", "level", "breadcrumb_path"), order).alias("parent"))
    )
    above = F.regexp_extract(F.regexp_replace("canonical_url", r"[?#].*$", ""), BELOW_ANOTHER, 1)
    linked = checkpointed(new.withColumn("_above", F.when(above != "", above)).join(parents, "_above", "left"))
    up = F.when(F.col("parent.is_new"), F.col("parent.category_id"))
    paths = root_paths(linked.select(F.col("category_id").alias("node"), up.alias("up"), "name"))
    # The top of a path of new categories may itself lie below a known one.
    tops = linked.where("not parent.is_new").select(
        F.col("category_id").alias("top"), F.col("parent.level").alias("base"), F.col("parent.breadcrumb_path").alias("base_path")
    )
    found = paths.join(tops, "top", "left").select(
        F.col("node").alias("category_id"),
        (F.coalesce("base", F.lit(0)) + F.size("names")).cast("int").alias("level"),
        F.concat_ws(" > ", "base_path", "names").alias("breadcrumb_path"),
    )
    return linked.select(
        *[c for c in new.columns if c not in ("parent_id", "level", "breadcrumb_path")],
        F.col("parent.category_id").alias("parent_id"), F.col("parent.url").alias("parent_url"),
    ).join(found, "category_id")


def link_category_parents(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Add the categories of the latest home pages to the catalog and place them under their parents.

    Categories that the catalog had before stay as they are.  With a
    ``store_folder`` that holds an earlier run, running again changes nothing.
    """
    store = open_store(spark, "categories", store_folder)
    crawl_categories(spark, root, store)
    stored = store.read("categories").withColumnRenamed("id", "category_id")
    before = Tables(spark, root).catalog_categories.select("category_id")
    known = stored.join(before, "category_id", "left_semi")
    new = checkpointed(placed(known, stored.join(before, "category_id", "left_anti")))
    table = known.unionByName(new.drop("parent_url")).withColumnRenamed("category_id", "id")
    store.write("categories", table)
    return new.select("url", "name", "parent_url", "level", "breadcrumb_path")
