"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import checkpointed


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) that is not itself a root.

    ``root`` is the smallest node of the component.  Each round hangs larger
    neighbours on a node's smallest neighbour, then does the same for smaller
    ones; the number of rounds grows with the logarithm of the longest path.
    Only minima are aggregated, so a node with very many neighbours costs no
    large group.  Links are checkpointed after each round; no link leaves the
    executors.  Empty input gives an empty result; nulls and self-links are
    ignored.
    """
    links = checkpointed(_downward(links.select("a", "b")))
    before = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of a node move to the smallest node around it.
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        links = _downward(
            links.select(F.col("b").alias("a"), F.col("a").alias("up"))
            .join(low, "a")
            .select(F.col("up").alias("a"), F.least("a", "low").alias("b"))
        )
        # A node and its smaller neighbours move to the smallest of these.
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(low, "a")
        links = checkpointed(
            _downward(moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low))
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller node."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
