"""Benchmark items hidden in documents: MinHash containment search by item size.

A short test item makes up little of a long document, so signatures of whole
documents would never meet.  Items are therefore partitioned by size, and for
each partition a document is seen as overlapping windows of about that size:
any run of shingles as long as an item lies within one window.  A window whose
MinHash signature agrees with an item's in any place makes the item a candidate
for the document.  Very short items are too small a part of any window and are
looked up by their shingles themselves.  Candidates are verified by counting how
many of the item's shingles the whole document holds.

Documents are not shuffled.  The benchmark travels to them, in blocks of bounded
size; a benchmark of many blocks takes as many looks at each document.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from vitrine.llm.common import checkpointed, table

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
SIGNATURE = 48
SMALLEST_WINDOW = 16
#: Items of up to so many shingles are looked up without windows.
FEW_SHINGLES = 8
BLOCK_BYTES = 8 << 20
WORDS_AT_ONCE = 1 << 19
NAMES = ("item_id", "shingles", "found")


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return re.findall(r"\w+", (text or "").lower())


def shingles(words: list[str], length: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(length))))


def _codes(texts: list[list[str]]):
    """A number for each word of ``texts`` in order, and the number of words of each text."""
    import numpy as np

    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.fromiter((hash(w) for words in texts for w in words), np.int64, sizes.sum()).view(np.uint64), sizes


def _hashes(codes, sizes, length: int = SHINGLE_WORDS):
    """Hashes of all shingles of ``length`` words in order, and the number of shingles of each text."""
    import numpy as np

    mixed = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for i in range(length):
        mixed = mixed * np.uint64(0x100000001B3) + codes[i : i + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    inside = np.ones(len(codes), bool)
    ends = np.cumsum(sizes)
    for i in range(1, length):
        inside[ends[ends >= i] - i] = False  # a shingle may not reach into the next text
    return mixed[inside[: len(mixed)]], np.maximum(0, sizes - length + 1)


def _cut(counts, width: int):
    """Starts of blocks of ``width`` within runs of ``counts`` elements, and the number of blocks of each run."""
    import numpy as np

    blocks = -(-counts // width)
    first, before = np.cumsum(counts) - counts, np.cumsum(blocks) - blocks
    return np.repeat(first - before * width, blocks) + np.arange(blocks.sum()) * width, blocks


class Searcher:
    """Finds the items of one benchmark block in texts that hold at least ``least`` of their shingles."""

    def __init__(self, items: list[tuple[object, str | None]], least: float):
        import numpy as np

        self.least = least
        split = [(i, words_of(t)) for i, t in items]
        # An item of fewer words than a shingle's is one shingle of its own length.
        lengths = [min(SHINGLE_WORDS, len(w)) for _, w in split]
        self.items = [(i, w, shingles(w, n), n) for (i, w), n in zip(split, lengths) if w]
        rng = np.random.default_rng(7)
        self.factors = rng.integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        by_size, few = defaultdict(list), []
        for k, (_, words, held, _) in enumerate(self.items):
            if len(held) <= FEW_SHINGLES:
                few.append(k)
                continue
            width = SMALLEST_WINDOW
            while width < len(words) - SHINGLE_WORDS + 1:
                width *= 2
            by_size[width].append(k)
        # For each item size and place of the signature: the sorted values and whose they are.
        self.sizes = []
        for width, members in sorted(by_size.items()):
            hashes, counts = _hashes(*_codes([self.items[k][1] for k in members]))
            starts = np.cumsum(counts) - counts
            values = np.stack([np.minimum.reduceat(hashes * f, starts) for f in self.factors])
            order = np.argsort(values, axis=1)
            self.sizes.append((width, np.take_along_axis(values, order, 1), np.array(members)[order]))
        # For each shingle length: hashes of the short items' shingles and whose they are.  A text may lack
        # some shingles of an item, so one more than that is looked up, those that the fewest items share.
        self.few = defaultdict(lambda: defaultdict(list))
        shared = Counter(s for k in few for s in self.items[k][2])
        for k in few:
            _, _, held, length = self.items[k]
            needed = max(1, math.ceil(least * len(held) - 1e-9))
            rarest = sorted(held, key=lambda s: (shared[s], s))[: len(held) - needed + 1]
            for value in _hashes(*_codes([list(s) for s in rarest]), length)[0].tolist():
                self.few[length][value].append(k)
        self.few = {n: (np.array(sorted(found), np.uint64), found) for n, found in self.few.items()}

    def _candidates(self, texts: list[list[str]]) -> set[tuple[int, int]]:
        import numpy as np

        codes, words = _codes(texts)
        found = set()
        for length, (values, members) in self.few.items():
            hashes, counts = _hashes(codes, words, length)
            near = values[np.minimum(np.searchsorted(values, hashes), len(values) - 1)]
            at = np.flatnonzero(near == hashes)
            owner = np.searchsorted(np.cumsum(counts), at, "right")
            for doc, value in set(zip(owner.tolist(), hashes[at].tolist())):
                found.update((doc, k) for k in members[value])
        hashes, counts = _hashes(codes, words)
        filled = np.flatnonzero(counts)
        if not len(filled) or not self.sizes:
            return found
        levels, counts, width = [], counts[filled], 1
        for size, values, members in self.sizes:
            starts, counts = _cut(counts, size // width)
            width = size
            owner = np.repeat(filled, counts)
            levels.append((starts, owner, np.append(owner[1:] == owner[:-1], False), values, members))
        for place, factor in enumerate(self.factors):
            low = hashes * factor
            for starts, owner, goes_on, values, members in levels:
                low = np.minimum.reduceat(low, starts)
                window = np.where(goes_on, np.minimum(low, np.append(low[1:], low[-1:])), low)
                left = np.searchsorted(values[place], window)
                right = np.searchsorted(values[place], window, "right")
                for at in np.flatnonzero(left < right):
                    found.update((int(owner[at]), int(k)) for k in members[place][left[at] : right[at]])
        return found

    def find(self, texts: list[str | None]):
        """For each text: ``(item_id, shingles, found)`` of the items it contains."""
        results: list[list] = []
        part: list[list[str]] = []
        size = 0
        for at, text in enumerate(texts):
            part.append(words_of(text))
            size += len(part[-1])
            if size >= WORDS_AT_ONCE or at + 1 == len(texts):
                mine = defaultdict(list)
                for doc, k in self._candidates(part):
                    mine[doc].append(k)
                for doc, words in enumerate(part):
                    near = [self.items[k] for k in sorted(mine[doc])]
                    held = {n: shingles(words, n) for n in {n for *_, n in near}}
                    counted = ((i, len(s), len(s & held[n])) for i, _, s, n in near)
                    results.append([c for c in counted if c[2] >= self.least * c[1]])
                part, size = [], 0
        return results


def item_searches(benchmark: DataFrame, least: float = LEAST_CONTAINED, block_bytes: int = BLOCK_BYTES):
    """For each block of the benchmark: a function from a text column to its items in the text, and whether it is the last.

    The function gives an array of ``item_id, shingles, found``.  Blocks are made one by one, so that the
    driver holds one if the caller is done with a block before it asks for the next.

    An item is contained when at least ``least`` of its distinct five-word
    shingles occur anywhere in the text, case and punctuation aside.  An item of
    fewer words counts as one shingle, so the text must hold its words in a row;
    without words it matches nothing.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    id_type = benchmark.schema["item_id"].dataType
    kind = pa.list_(pa.struct(list(zip(NAMES, (to_arrow_type(id_type), pa.int32(), pa.int32())))))

    def search(block: int):
        mine = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]

        @F.arrow_udf(from_arrow_type(kind))
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            searcher = Searcher(mine, least)
            for texts in batches:
                found = searcher.find(texts.to_pylist())
                yield pa.array([[dict(zip(NAMES, x)) for x in f] for f in found], kind)

        return find

    return ((search(b), b + 1 == blocks) for b in range(blocks))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINED, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``doc_id, item_id, item_shingles, found_shingles, containment`` for each item that a row of ``docs`` contains.

    Clean documents give no row.  Other columns are ignored.
    """
    found = None
    for find, last in item_searches(benchmark, least, block_bytes):
        hits = docs.select("doc_id", F.explode(find("text")).alias("hit"))
        if not (last and found is None):
            hits = checkpointed(hits)
        found = hits if found is None else found.union(hits)
    hit = F.col("hit")
    return found.select(
        "doc_id",
        hit.item_id.alias("item_id"),
        hit.shingles.alias("item_shingles"),
        hit.found.alias("found_shingles"),
        (hit.found / hit.shingles).alias("containment"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document that contains a benchmark item, with the item."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with all columns, less the documents that contain a benchmark item."""
    for find, last in item_searches(benchmark, block_bytes=block_bytes):
        docs = docs.where(F.size(find("text")) == 0)
        if not last:
            docs = checkpointed(docs)
    return docs
