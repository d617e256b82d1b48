"""Collocations: phrases whose words occur together more often than apart.

Phrases are counted in two passes over one shuffle.  Every task counts the
phrases of its texts and sends them, packed, to hash partitions.  A partition
first merges Misra-Gries summaries with more counters than its mass divided by
the threshold, so every phrase that reaches the threshold keeps a counter,
whatever the order; then it counts the survivors exactly.  A phrase costs a task
one row however often it occurs, so frequent ones form no large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.common import checkpointed, table

LEAST_COUNT = 10
LONGEST = 3
PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"
#: A longer phrase with this share (in percent) of a phrase's count stands for it.
ABSORBED_PERCENT = 50
#: Words that a task counts before it sends the counts on.
WORDS_AT_ONCE = 1 << 21
TEXT_AT_ONCE = 1 << 24
#: Bytes of text whose phrases share a hash partition, and the least number of partitions.
BUCKET_BYTES = 64 << 20
BUCKETS = 1024
#: Phrases merged into a summary at a time.
ROWS_AT_ONCE = 1 << 19
#: Parts of a language that are ranked on their own before the language is.
RANKED_PARTS = 64
BREAK = b"\xff"
SCORE = (
    "(1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))"
    " div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"
)


class Counter:
    """Counts the phrases of one language's texts; words become numbers, 0 marks the end of a piece."""

    def __init__(self):
        self.words = [BREAK]
        words = self.words

        class Numbers(dict):
            def __missing__(self, word):
                self[word] = len(words)
                words.append(word)
                return self[word]

        self.numbers = Numbers({BREAK: 0})
        self.texts = []
        upper, ends = bytes(range(65, 91)), b".,;:!?\n\x0b\x0c\r"
        self.letters = bytes.maketrans(upper + ends, upper.lower() + BREAK * len(ends))

    def add(self, text: bytes) -> int:
        """Take in a text; returns how many words and piece ends it has."""
        import numpy as np

        text = text.translate(self.letters)
        at = size = 0
        while at < len(text):
            end = text.find(b" ", at + TEXT_AT_ONCE)
            end = len(text) if end < 0 else end
            found = text[at:end].replace(BREAK, b" \xff ").split()
            self.texts.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
            at, size = end, size + len(found)
        self.texts.append(np.zeros(1, np.int64))
        return size + 1

    def counts(self, longest: int):
        """Phrases of up to ``longest`` words, each ended by a line feed, with counts and 64-bit hashes.

        The first one is empty: its count is the number of words.
        """
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from xxhash import xxh3_64_intdigest as digest

        own = lambda text: pa.scalar(text, pa.large_binary())
        ids = np.concatenate(self.texts)
        words = pa.array(self.words, pa.large_binary())
        hashes = np.array([digest(w) for w in self.words], np.uint64)
        kinds, n = len(words), np.bincount(ids, minlength=len(words))
        text, mixed, code, places = words, hashes, ids, np.flatnonzero(ids)
        parts = [(pa.array([b""], pa.large_binary()), np.array([len(places)]), hashes[:1]), (words[1:], n[1:], hashes[1:])]
        for more in range(1, longest):
            places = places[places + more < len(ids)]
            places = places[ids[places + more] > 0]
            keys, mine, n = np.unique(code[places] * kinds + ids[places + more], return_inverse=True, return_counts=True)
            if not len(keys):
                break
            code = np.zeros(len(ids), np.int64)
            code[places] = mine
            first, last = keys // kinds, keys % kinds
            text = pc.binary_join_element_wise(text.take(pa.array(first)), words.take(pa.array(last)), own(b" "))
            mixed = (mixed[first] ^ mixed[first] >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + hashes[last]
            parts.append((text, n, mixed))
        texts, n, hashed = zip(*parts)
        ended = pc.binary_join_element_wise(pa.concat_arrays(texts), own(b""), own(b"\n"))
        return ended, np.concatenate(n), np.concatenate(hashed)


def _lines(packed: bytes):
    """The phrases of a packed row, each with its line feed."""
    import numpy as np
    import pyarrow as pa
    from zstandard import ZstdDecompressor

    data = ZstdDecompressor().decompress(packed)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _counters(packed: bytes):
    import numpy as np
    from zstandard import ZstdDecompressor

    return np.frombuffer(ZstdDecompressor().decompress(packed), np.int64)


def merge_summaries(summary, more, capacity: int):
    """Two Misra-Gries summaries (``phrases, counts, error``) as one of at most ``capacity`` counters.

    A phrase's true count lies between its counter and that plus ``error``.
    """
    import numpy as np
    import pyarrow as pa

    both = pa.table({"p": pa.concat_arrays([summary[0], more[0]]), "n": np.concatenate([summary[1], more[1]])})
    both = both.group_by("p", use_threads=False).aggregate([("n", "sum")]).combine_chunks()
    phrases, n, error = both["p"].combine_chunks(), both["n_sum"].to_numpy(), summary[2] + more[2]
    if len(n) > capacity:
        cut = int(np.partition(n, len(n) - capacity - 1)[len(n) - capacity - 1])
        kept = np.flatnonzero(n > cut)
        phrases, n, error = phrases.take(pa.array(kept)), n[kept] - cut, error + cut
    return phrases, n, error


def count_frequent(rows, least: int):
    """Phrases of a hash partition's packed ``rows`` that occur ``least`` times or more, with exact counts."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    capacity = sum(mass for _, _, mass in rows) // least + 1
    nothing = pa.array([], pa.large_binary()), np.zeros(0, np.int64), 0
    summary, waiting, size = nothing, [], 0
    for place, (phrases, counters, _) in enumerate(rows):
        waiting.append((_lines(phrases), _counters(counters)))
        size += len(waiting[-1][1])
        if size > ROWS_AT_ONCE or place + 1 == len(rows):
            texts, n = zip(*waiting)
            summary = merge_summaries(summary, (pa.concat_arrays(texts), np.concatenate(n), 0), capacity)
            waiting, size = [], 0
    phrases, n, error = summary
    phrases = phrases.filter(pa.array(n + error >= least))
    exact = np.zeros(len(phrases), np.int64)
    for packed, counters, _ in rows:
        found = pc.index_in(_lines(packed), value_set=phrases)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        exact[found.drop_null().to_numpy()] += _counters(counters)[known]
    often = exact >= least
    return phrases.filter(pa.array(often)), exact[often]


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    A-Z count as a-z; phrases do not reach over punctuation or line ends.  The
    empty phrase counts all words of the language.  A null text is empty and a
    null language is ``und``; repeated rows count again, other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS, size // BUCKET_BYTES)

    def count(batches):
        import numpy as np
        import pyarrow as pa
        from zstandard import ZstdCompressor

        pack = ZstdCompressor(level=1).compress

        def packed(counters):
            for lang, counter in counters.items():
                phrases, n, hashed = counter.counts(longest)
                bucket = (hashed ^ hashed >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                phrases, n, bucket = phrases.take(pa.array(order)), n[order], bucket[order]
                offsets = np.frombuffer(phrases.buffers()[1], np.int64)[phrases.offset :]
                data = memoryview(phrases.buffers()[2])
                begins = np.flatnonzero(np.diff(bucket, prepend=buckets))
                rows = [
                    (int(bucket[a]), lang, pack(data[offsets[a] : offsets[b]]), pack(n[a:b].tobytes()), int(n[a:b].sum()))
                    for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(n)])
                ]
                kinds = (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "lang", "phrases", "counters", "mass"])

        counters, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                lang = lang.as_py()
                if lang not in counters:
                    counters[lang] = Counter()
                size += counters[lang].add(text.as_py() or b"")
                if size > WORDS_AT_ONCE:
                    yield from packed(counters)
                    counters, size = {}, 0
        yield from packed(counters)

    def select(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        def frequent(lang, rows):
            phrases, n = count_frequent(rows, least)
            text = pc.binary_slice(phrases, 0, -1).cast(pa.large_string()).cast(pa.string())
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), text, pa.array(n)], ["lang", "phrase", "n"])

        now, rows = None, []
        for batch in batches:
            for bucket, lang, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, lang) != now and rows:
                    yield frequent(now[1], rows)
                    rows = []
                now = bucket, lang
                rows.append(row)
        if rows:
            yield frequent(now[1], rows)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary"))
    counted = texts.mapInArrow(count, "bucket bigint, lang string, phrases binary, counters binary, mass bigint")
    dealt = counted.repartition("bucket", "lang").sortWithinPartitions("bucket", "lang")
    return dealt.mapInArrow(select, "lang string, phrase string, n bigint")


def collocations(
    docs: DataFrame,
    least: int = LEAST_COUNT,
    longest: int = LONGEST,
    top: int = PER_LANGUAGE,
    absorbed_percent: int = ABSORBED_PERCENT,
) -> DataFrame:
    """The ``top`` phrases of two or more words in every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and
    ``r`` times; it scores a million times ``a * a / (l * r)``, rounded down, at
    its weakest cut.  The arithmetic is exact for counts up to 10^15.  A phrase is left out when
    a longer one that contains it has ``absorbed_percent`` of its count.  Ties
    go to the more frequent phrase, then to the first by bytes.  See
    ``frequent_phrases`` for how texts are read; an empty table has no phrases.
    """
    frequent = checkpointed(frequent_phrases(docs, least, longest))
    words = F.split("phrase", " ", -1)
    phrases = frequent.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    k, size = F.col("k"), F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), k).alias("first"), joined(k + 1, size - k).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    weakest = F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    starts = phrases.where(F.size("words") > 2).withColumn("start", F.explode(F.sequence(F.lit(1), size - 1)))
    longest_part = F.least(size - 1, size - F.col("start") + 1)
    inner = starts.withColumn("length", F.explode(F.sequence(F.lit(2), longest_part)))
    inner = inner.groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    )

    best = (F.desc("score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    in_part = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    ranked = kept.withColumn("part", part).withColumn("rank", in_part).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top)
    sizes = frequent.where("phrase = ''").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language in the stored documents."""
    return collocations(table(spark, folder, "documents"))
