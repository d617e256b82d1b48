"""Passages repeated across documents, removed from all but their first place.

A byte goes when it lies in a string of ``least`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.

The search uses a sparse suffix array.  Every string of ``least`` bytes holds at
least one suffix chosen by its own content (the smallest hash of ``LEAD`` bytes
among those that begin in it), so equal strings choose equal suffixes, and about
one suffix in 25 is enough.  Suffixes are range-partitioned with sampled
splitters by their leading bytes and sorted in their partitions; those that
begin like no neighbour are dropped.  The ends of a partition are kept, so equal
suffixes on both sides of a border meet again.

What is left is compared exactly, from wide to narrow.  A suffix stands for the
run of strings around it.  A run that equals an earlier one is removed as a
whole; only where runs share their middle and differ outside are they split and
compared again, down to single strings.  All comparisons are aggregates over
hashes with the earliest place as result, so a passage in very many documents
costs one row each and never a large group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import Scratch, checkpointed, settled, table

LEAST_BYTES = 100
LEAD = 50
#: Strings that a run covers at each step of the comparison, after the first.
NARROWER = (9, 1)
#: A run of more than one in so many rows is frequent.
FREQUENT_RUNS = 2000
BYTES_AT_ONCE = 1 << 18
ROWS_AT_ONCE = 1 << 15


def _sliding(values, width: int, best):
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[: len(values) - step], values[step:])
        done += step
    return values


class Chooser:
    """Chooses the suffixes of a text that stand for its strings of ``least`` bytes."""

    def __init__(self, least: int = LEAST_BYTES):
        import numpy as np

        self.least = least
        rng = np.random.default_rng(11)
        self.code = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        base = 0x9E3779B97F4A7C15
        powers = np.full((2, BYTES_AT_ONCE + least), base, np.uint64)
        powers[1] = pow(base, -1, 1 << 64)
        powers[:, 0] = 1
        self.up, self.down = np.cumprod(powers, axis=1)

    def of(self, text: bytes):
        """Starts of the suffixes, and a sort key of each.

        The key's first two bytes are the suffix's own, the rest hashes its
        first ``LEAD`` bytes.
        """
        import numpy as np

        if len(text) < self.least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        runs = self.least - LEAD + 1
        starts, keys = [], []
        for at in range(0, len(text) - self.least + 1, BYTES_AT_ONCE):
            part = np.frombuffer(text, np.uint8, min(len(text) - at, BYTES_AT_ONCE + self.least - 1), at)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.code[part] * self.up[: len(part)], out=total[1:])
            hashed = (total[LEAD:] - total[:-LEAD]) * self.down[: len(part) - LEAD + 1]
            hashed ^= hashed >> np.uint64(29)
            hashed *= np.uint64(0xBF58476D1CE4E5B9)
            # A suffix is chosen when its hash is the lowest of some string that it begins in.
            around = np.zeros(len(hashed) + runs - 1, np.uint64)
            around[runs - 1 : len(hashed)] = _sliding(hashed, runs, np.minimum)
            mine = np.flatnonzero(_sliding(around, runs, np.maximum) == hashed)
            lead = part[mine].astype(np.uint64) << np.uint64(56) | part[mine + 1].astype(np.uint64) << np.uint64(48)
            starts.append(mine + at)
            keys.append((lead | hashed[mine] >> np.uint64(16)).view(np.int64))
        return np.concatenate(starts), np.concatenate(keys)


def repeated_suffixes(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``doc_id, start`` of the chosen suffixes that begin like another one, and some that do not."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def choose(batches):
        import numpy as np

        chooser = Chooser(least)
        for batch in batches:
            found, size = [], 0
            for row, text in enumerate(batch.column(1)):
                starts, keys = chooser.of(text.as_py() or b"")
                found.append((np.full(len(starts), row), starts, keys))
                size += len(starts)
                if size > ROWS_AT_ONCE or row + 1 == batch.num_rows:
                    rows, starts, keys = map(np.concatenate, zip(*found))
                    ids = batch.column(0).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(starts), pa.array(keys)], ["doc_id", "start", "key"])
                    found, size = [], 0

    def compare(batches):
        import numpy as np

        for batch in batches:
            key = batch.column(2).to_numpy()
            same = np.concatenate([[True], key[1:] == key[:-1], [True]])
            yield batch.filter(np.asarray(same[1:] | same[:-1])).select(["doc_id", "start"])

    suffixes = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(choose, f"doc_id {kind}, start bigint, key bigint")
    ordered = suffixes.repartitionByRange("key", "doc_id", "start").sortWithinPartitions("key")
    return ordered.mapInArrow(compare, f"doc_id {kind}, start bigint")


def _runs(texts: DataFrame, width: int, least: int) -> DataFrame:
    """``middle, whole, doc_id, start``: hashes of the runs of ``width`` strings that begin at the ``starts`` of each text.

    ``middle`` is what all strings of the run share.  A run that reaches over an
    end of the text has a ``whole`` of its own.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        import numpy as np
        from xxhash import xxh3_64_intdigest as digest
        from zstandard import ZstdDecompressor

        unpack = ZstdDecompressor().decompress
        for batch in batches:
            rows, places, middles, wholes = [], [], [], []
            for row, (packed, starts) in enumerate(zip(batch.column(1), batch.column(2))):
                text, at = unpack(packed.as_py()), starts.values.to_numpy()
                # The last string starts at at + width - 1; some string must fit in the text.
                at = at[(at + width > 0) & (at + least <= len(text))]
                for a in at.tolist():
                    end = a + width - 1 + least
                    middles.append(digest(text[a + width - 1 : a + least], 1))
                    inside = a >= 0 and end <= len(text)
                    wholes.append(digest(text[a:end] if inside else f"{batch.column(0)[row]} {a}".encode(), 2))
                rows.append(np.full(len(at), row))
                places.append(at)
                if len(middles) > ROWS_AT_ONCE or row + 1 == batch.num_rows:
                    hashes = [pa.array(np.array(h, np.uint64).view(np.int64)) for h in (middles, wholes)]
                    ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                    columns = [*hashes, ids, pa.array(np.concatenate(places))]
                    yield pa.RecordBatch.from_arrays(columns, ["middle", "whole", "doc_id", "start"])
                    rows, places, middles, wholes = [], [], [], []

    return texts.select("doc_id", "text", "starts").mapInArrow(cut, f"middle bigint, whole bigint, doc_id {kind}, start bigint")


def _by_document(starts: DataFrame) -> DataFrame:
    """The ``starts`` of each document as an array no longer than its text."""
    return starts.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("start").alias("starts"))


def _with_starts(texts: DataFrame, grouped: DataFrame) -> DataFrame:
    """``texts`` that have any starts, with them."""
    return texts.select("doc_id", "text").join(grouped, F.col("doc_id") == F.col("_doc")).drop("_doc")


def _with_first_places(runs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``runs`` that have equals, with the ``first`` place of these.

    A run with a large share of all rows would fill one task of a shuffle join.
    There can be no more than ``FREQUENT_RUNS`` of these, so they are broadcast.
    """
    keys = ["middle", "whole"]
    often = F.col("n") * FREQUENT_RUNS > runs.count()
    frequent = F.broadcast(repeated.where(often).drop("n"))
    rest = runs.join(frequent.select(*keys), keys, "left_anti").join(repeated.where(~often).drop("n"), keys)
    return runs.join(frequent, keys).unionByName(rest)


def _compared(texts: DataFrame, width: int, narrower: int | None, least: int) -> tuple[DataFrame, DataFrame | None]:
    """Where runs that repeat an earlier one begin, and the starts of the ``narrower`` runs to compare next."""
    runs = _runs(texts, width, least).persist()
    place = F.struct("doc_id", "start")
    wholes = runs.groupBy("middle", "whole").agg(F.min(place).alias("first"), F.count("*").alias("n")).persist()
    later = _with_first_places(runs, wholes.where("n > 1")).where(place != F.col("first"))
    found = later.groupBy("doc_id").agg(F.collect_list("start").alias("begins"))
    found = settled(found.withColumn("length", F.lit(width - 1 + least)))
    runs.unpersist()
    starts = None
    if narrower:
        shared = wholes.groupBy("middle").agg(F.count("*").alias("kinds")).where("kinds > 1")
        split = wholes.join(shared, "middle", "left_semi").select("first.doc_id", F.col("first.start").alias("start"))
        offsets = F.explode(F.sequence(F.lit(0), F.lit(width - 1), F.lit(narrower)))
        starts = split.withColumn("by", offsets).select("doc_id", (F.col("start") + F.col("by")).alias("start"))
        starts = checkpointed(_by_document(starts))
    wholes.unpersist()
    return found, starts


def repeated_bytes(docs: DataFrame, least: int = LEAST_BYTES) -> tuple[DataFrame, DataFrame]:
    """Documents that may have repeats (``doc_id, text`` with packed texts), and where repeats of some ``length`` begin in them (``doc_id, begins, length``)."""

    @F.arrow_udf("binary")
    def packed(texts):
        from zstandard import ZstdCompressor

        pack = ZstdCompressor(level=1).compress
        return pa.array([pack(t.as_py() or b"") for t in texts], pa.binary())

    width = least - LEAD + 1
    starts = repeated_suffixes(docs, least).withColumn("start", F.col("start") - (width - 1))
    texts = docs.select("doc_id", packed(F.col("text").cast("binary")).alias("text"))
    suspects = settled(_with_starts(texts, _by_document(starts)))
    ranges, starts = _compared(suspects, width, NARROWER[0], least)
    for width, narrower in zip(NARROWER, (*NARROWER[1:], None)):
        opened = Scratch(_with_starts(suspects, starts))
        found, starts = _compared(opened.rows, width, narrower, least)
        opened.remove()
        ranges = ranges.union(found)
    return suspects, ranges


def remaining(text: bytes, begins, ends) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed runs, and the rest of ``text`` without the ranges from ``begins`` to ``ends``."""
    import numpy as np

    order = np.argsort(begins)
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(begins[1:] > reach[:-1])
    edges = zip([0, *reach[apart].tolist(), int(reach[-1])], [int(begins[0]), *begins[apart + 1].tolist(), len(text)])
    kept = b"".join([text[i:j] for i, j in edges])
    return len(text) - len(kept), len(apart) + 1, kept


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """The documents that repeat something: ``doc_id, text_sha256, n_removed, n_spans, text_left``.

    ``text_sha256`` is the checksum of the whole text, ``text_left`` what
    remains of it; a document without a row here stays as it is.  Texts are
    compared as UTF-8 bytes; a null text is empty.  Rows that repeat a doc_id do
    not remove each other's text.  Other columns are ignored.
    """
    suspects, ranges = repeated_bytes(docs, least)
    grouped = ranges.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("begins", "length")).alias("ranges"))

    @F.arrow_udf("text_sha256 string, n_removed bigint, n_spans bigint, text_left binary")
    def left(texts, ranges):
        import hashlib

        import numpy as np
        from zstandard import ZstdDecompressor

        found, unpack = [], ZstdDecompressor().decompress
        for packed, mine in zip(texts, ranges):
            text = unpack(packed.as_py())
            mine = [(np.array(x["begins"]), x["length"]) for x in mine.as_py()]
            begins, ends = [b for b, _ in mine], [b + length for b, length in mine]
            found.append((hashlib.sha256(text).hexdigest(), *remaining(text, np.concatenate(begins), np.concatenate(ends))))
        names = ["text_sha256", "n_removed", "n_spans", "text_left"]
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    # Called non-deterministic so that a later join's null check does not run it a second time.
    return (
        suspects.join(grouped, F.col("doc_id") == F.col("_doc"))
        .select("doc_id", left.asNondeterministic()("text", "ranges").alias("r"))
        .select("doc_id", "r.*")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document repeats earlier text, and a checksum of the rest."""
    docs = table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("bigint")
    whole = docs.select("doc_id", size.alias("n_bytes"), F.sha2(text, 256).alias("text_sha256"))
    changed = remove_repeats(docs).withColumn("left_sha256", F.sha2("text_left", 256)).drop("text_left").distinct()
    return whole.join(changed, ["doc_id", "text_sha256"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("bigint")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("bigint")).alias("n_spans"),
        F.coalesce("left_sha256", "text_sha256").alias("kept_sha256"),
    )
