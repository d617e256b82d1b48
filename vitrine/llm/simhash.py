"""Near-duplicate documents: SimHash fingerprints linked by meeting variants.

Two fingerprints that differ in at most three bits have a value between them:
one bit away from one and two bits from the other.  So every fingerprint sends
out its variants within half the radius (one bit or, rounded up, two), the
variants are shuffled, and fingerprints that meet on a variant are linked.
Three facts keep the number of variants down without losing a link:

* Fingerprints three bits apart differ in parity, so only odd ones need the
  two-bit variants.
* Of any three bits, two lie in the same half of the fingerprint, so two-bit
  variants may stay within a half.
* Two fingerprints that differ in three bits agree on at least three of six
  blocks.  A fingerprint that shares no three blocks with any other has no
  neighbour, and its variants would meet nothing.

At most 2,081 distinct fingerprints can lie within two bits of a variant, so
no variant gathers a large group, however many documents are alike.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import checkpointed, table, without
from vitrine.llm.components import components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
HASHES_AT_ONCE = 1 << 17


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats counted; 0 without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        part = words[at : min(at + HASHES_AT_ONCE, n) + shingle_words - 1]
        if len(part) < shingle_words:
            shingles = [b" ".join(part)]
        else:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` of every document, over its whole text (null text: 0)."""

    @F.arrow_udf("bigint")
    def fingerprint(texts):
        import numpy as np
        import pyarrow as pa

        found = [simhash(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fp"))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _masks(values) -> F.Column:
    return F.array(*[F.lit(_signed(v)).cast("bigint") for v in values])


def with_company(fps: DataFrame, blocks: int = 6) -> DataFrame:
    """The fingerprints that share some ``blocks - 3`` blocks with another one."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    kept = [sum(block[i] for i in c) for c in combinations(range(blocks), blocks - MAX_DISTANCE)]
    alone = (
        fps.select("fp", F.posexplode(_masks(kept)).alias("choice", "mask"))
        .groupBy("choice", F.col("fp").bitwiseAND(F.col("mask")).alias("part"))
        .agg(F.count("*").alias("n"), F.min("fp").alias("fp"))
        .where("n = 1")
        .groupBy("fp")
        .count()
        .where(F.col("count") == len(kept))
    )
    return fps.join(alone, "fp", "left_anti")


def near_links(fps: DataFrame) -> DataFrame:
    """``a, b``: enough pairs within three bits to connect all distinct ``fp`` that such pairs connect."""
    one = [1 << i for i in range(BITS)]
    half = BITS // 2
    two = [one[i] | one[j] for lo in (0, half) for i, j in combinations(range(lo, lo + half), 2)]
    odd = F.bit_count("fp") % 2 == 1
    variants = fps.select(
        "fp", F.explode(F.when(odd, _masks([0, *one, *two])).otherwise(_masks([0, *one]))).alias("flip")
    ).select(
        F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"),
        F.struct((F.bit_count("flip") > 1).alias("far"), "fp").alias("member"),
    )
    # Members one bit away are within three bits of all others; the first of them is the hub.
    met = variants.groupBy("variant").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    hub = F.array_min("members")
    return (
        met.select(hub.alias("hub"), F.explode("members").alias("member"))
        .where(~F.col("hub.far"))
        .select(F.col("hub.fp").alias("a"), F.col("member.fp").alias("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, MAX_DISTANCE))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits.  ``component_id`` is the
    smallest doc_id that can be reached through fingerprints at most three
    bits apart, the document itself included.  Documents without words have
    fingerprint zero and are linked like any other; repeated rows are
    returned as often as they come; other columns are ignored.
    """
    fps = checkpointed(fingerprints(docs, shingle_words))
    stars = components(near_links(with_company(fps.select("fp").distinct())))
    rooted = fps.join(stars, fps["fp"] == stars["node"], "left").select(
        "doc_id", "fp", F.coalesce("root", "fp").alias("hub")
    )
    # Written first, so that the join can split a hub that very many copies share.
    first = checkpointed(rooted.groupBy("hub").agg(F.min("doc_id").alias("component_id")))
    return rooted.join(first, "hub").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document with its fingerprint and the first document of its near-duplicate group."""
    return near_duplicates(table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group."""
    groups = near_duplicates(docs)
    return without(docs, groups.where("doc_id != component_id"))
