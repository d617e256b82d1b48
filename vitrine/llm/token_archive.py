"""Token archives: a corpus as compressed token ids in document order.

Ids are coded with a range asymmetric numeral system.  One table of frequencies
serves the whole archive, so blocks depend on nothing else and decode in
parallel.  In a block, id ``i`` belongs to lane ``i % LANES``; all lanes share a
stream of words and are coded together as arrays.  Every ``CHECKPOINT_STEPS`` steps the
lanes' states are kept, so decoding can also start inside a block.

An archive folder holds ``frequencies`` (Parquet: ``token, frequency``) and
``blocks``, whose files follow the documents' order.  A block is

    ======================  ==========================================================
    ``BLK1``                mark
    8 x uint64              bytes after this head, start, tokens, documents, words,
                            lanes, steps between checkpoints, CRC-32 of the rest
    documents x int64       document ids
    documents x uint8       1 where the document id is null
    documents x uint64      tokens of each document
    checkpoints x uint64    words read before each checkpoint
    ... x lanes x uint64    states of the lanes at each checkpoint
    words x uint32          the stream
    line feed
    ======================  ==========================================================

with little-endian integers; ``start`` counts the ids of all documents before.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from bisect import bisect_right
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import checkpointed, settled, table
from vitrine.llm.packing import DOCS_AT_ONCE, END_OF_DOCUMENT, WordIds, read_tokenizer
from vitrine.plans.sizing import checkpoint_dir

MARK = b"BLK1"
HEAD = "<4s8Q"
HEAD_BYTES = struct.calcsize(HEAD)
#: Frequencies add up to two to this power.
PRECISION = 20
LANES = 2048
CHECKPOINT_STEPS = 512
#: A block is closed when it holds as many ids; only a long document makes a longer one.
BLOCK_TOKENS = 1 << 20
#: Bounds the size of a file, which one task reads as a whole.
BLOCKS_PER_FILE = 8
LEAST_STATE = np.uint64(1 << 31)
WORD = np.uint64(32)


class Frequencies:
    """Frequencies for coding: every id that occurs has at least 1, and they add up to ``2 ** PRECISION``."""

    def __init__(self, frequencies):
        self.of = np.asarray(frequencies, np.uint64)
        self.before = np.cumsum(self.of) - self.of
        self.token = np.repeat(np.arange(len(self.of), dtype=np.uint32), self.of.astype(np.int64))

    @classmethod
    def from_counts(cls, counts) -> Frequencies:
        """Scale ``counts`` (Python integers of any size, by id)."""
        total, size = sum(counts), 1 << PRECISION
        if sum(c > 0 for c in counts) > size:
            raise ValueError(f"more than {size} different ids; raise PRECISION")
        scaled = np.array([max(c * size // total, 1) if c else 0 for c in counts], np.int64)
        # Rounding leaves a rest; the most frequent ids, which it changes least, take it.
        order = np.argsort(-scaled, kind="stable")
        rest = size - int(scaled.sum())
        if rest > 0:
            scaled[order[0]] += rest
        while rest < 0:
            give = np.minimum(scaled[order] // 2, np.maximum(-rest - np.cumsum(scaled[order] // 2) + scaled[order] // 2, 0))
            scaled[order] -= give
            rest += int(give.sum())
        return cls(scaled)


def encode(ids, table: Frequencies, lanes: int = LANES, steps: int = CHECKPOINT_STEPS):
    """``words, places, states``: the stream, and where and with which states decoding can start."""
    state = np.full(lanes, LEAST_STATE)
    parts, written, places, states = [], 0, [], []
    frequency, before = table.of[ids], table.before[ids]
    shift, room = np.uint64(PRECISION), np.uint64(63 - PRECISION)
    for step in reversed(range(-(-len(ids) // lanes))):
        f, b = frequency[step * lanes : (step + 1) * lanes], before[step * lanes : (step + 1) * lanes]
        now = state[: len(f)]
        full = now >= f << room
        words = now[full].astype(np.uint32)
        parts.append(words[::-1])
        written += len(words)
        now[full] >>= WORD
        whole = now // f
        now[:] = (whole << shift) + (now - whole * f) + b
        if step % steps == 0:
            places.append(written)
            states.append(state.copy())
    stream = np.concatenate(parts)[::-1] if parts else np.zeros(0, np.uint32)
    return stream, written - np.array(places[::-1], np.uint64), np.array(states[::-1], np.uint64).reshape(-1, lanes)


def decode(stream, state, n: int, table: Frequencies):
    """``n`` ids from ``stream``, which begins at a checkpoint with the lanes' ``state``."""
    state, lanes, at = state.copy(), len(state), 0
    ids = np.empty(n, np.uint32)
    shift, low = np.uint64(PRECISION), np.uint64((1 << PRECISION) - 1)
    for begin in range(0, n, lanes):
        now = state[: min(lanes, n - begin)]
        slot = now & low
        token = table.token[slot]
        ids[begin : begin + lanes] = token
        now[:] = table.of[token] * (now >> shift) + slot - table.before[token]
        empty = np.flatnonzero(now < LEAST_STATE)
        now[empty] = now[empty] << WORD | stream[at : at + len(empty)]
        at += len(empty)
    return ids


def write_block(start: int, docs: list[tuple[int | None, np.ndarray]], table: Frequencies) -> bytes:
    ids = np.concatenate([ids for _, ids in docs])
    stream, places, states = encode(ids, table)
    columns = (
        np.array([d or 0 for d, _ in docs], "<i8"),
        np.array([d is None for d, _ in docs], np.uint8),
        np.array([len(ids) for _, ids in docs], "<u8"),
        places.astype("<u8"),
        states.astype("<u8"),
        stream.astype("<u4"),
    )
    rest = b"".join(c.tobytes() for c in columns)
    counts = (len(rest), start, len(ids), len(docs), len(stream), LANES, CHECKPOINT_STEPS, zlib.crc32(rest))
    return struct.pack(HEAD, MARK, *counts) + rest


def read_blocks(data: bytes, table: Frequencies, part: slice = slice(None)):
    """``start, doc_ids, lengths, ids`` of every block in a file's content.

    ``part`` picks checkpoints: only the ids between those are decoded.
    """
    at = 0
    while at < len(data):
        mark, size, start, tokens, docs, words, lanes, steps, checksum = struct.unpack_from(HEAD, data, at)
        rest = memoryview(data)[at + HEAD_BYTES : at + HEAD_BYTES + size]
        if mark != MARK or zlib.crc32(rest) != checksum:
            raise ValueError(f"damaged block at byte {at}")
        each = lanes * steps
        marks, offset, columns = -(-tokens // each), 0, []
        for kind, n in (("<i8", docs), ("u1", docs), ("<u8", docs), ("<u8", marks), ("<u8", marks * lanes), ("<u4", words)):
            columns.append(np.frombuffer(rest, kind, n, offset))
            offset += columns[-1].nbytes
        doc_ids, missing, lengths, places, states, stream = columns
        chosen = range(marks)[part]
        found = [
            decode(stream[int(places[i]) :], states[i * lanes : (i + 1) * lanes], min(each, tokens - i * each), table)
            for i in chosen
        ]
        names = [None if m else d for d, m in zip(doc_ids.tolist(), missing.tolist())]
        yield start, names, lengths.astype(np.int64), np.concatenate(found) if found else np.zeros(0, np.uint32)
        at += HEAD_BYTES + size + 1


def place(doc_id: int | None, row: int) -> tuple[bool, int, int]:
    """Sorts as Spark sorts ``doc_id, row``: nulls first."""
    return doc_id is not None, doc_id or 0, row


def later_parts(rows: DataFrame) -> list[tuple[bool, int, int]]:
    """Where to cut ``rows`` (``doc_id, row``) into about as many even parts as they are read in: the first place of every part but one."""
    parts = rows.repartitionByRange(max(rows.rdd.getNumPartitions(), 1), "doc_id", "row").withColumn("part", F.spark_partition_id())
    firsts = parts.groupBy("part").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.*")
    return sorted(place(*first) for first in firsts.collect())[1:]


def document_tokens(docs: DataFrame, tokenizer_json: str, end_id: int = END_OF_DOCUMENT, id_bytes: int = 4) -> DataFrame:
    """``doc_id, ids`` in ascending order of doc_id, nulls first; ``ids`` are little-endian unsigned integers of ``id_bytes``.

    Documents are tokenized where they lie, and only then put in order.  The
    parts of that order are chosen from the document ids beforehand: Spark's own
    choice would tokenize everything once more, or need all ids stored for it.
    """
    # The row's own number parts rows that share an id, so that they need not lie in one task.
    rows = docs.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("row"), "text")
    later = later_parts(rows.select("doc_id", "row"))

    def tokenize(batches):
        import pyarrow as pa

        words, end = WordIds(tokenizer_json), end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(at, DOCS_AT_ONCE)
                ids = [np.frombuffer(words.of(text or "") + end, "<u4") for text in some.column(2).to_pylist()]
                packed = pa.array([x.astype(f"<u{id_bytes}").tobytes() for x in ids], pa.binary())
                places = map(place, some.column(0).to_pylist(), some.column(1).to_pylist())
                parts = pa.array([bisect_right(later, p) for p in places], pa.int32())
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), packed, parts], ["doc_id", "row", "ids", "part"])

    tokens = rows.mapInArrow(tokenize, "doc_id bigint, row bigint, ids binary, part int")
    return tokens.repartitionById(len(later) + 1, "part").sortWithinPartitions("doc_id", "row").select("doc_id", "ids")


def write_archive(tokens: DataFrame, folder: str, id_bytes: int = 4) -> None:
    """Write ``tokens`` (``doc_id, ids``, in order) as an archive to the new ``folder``.

    Ids are counted first.  The driver receives a count per different id and one
    per partition, never ids of documents.
    """
    spark, kind = tokens.sparkSession, f"<u{id_bytes}"
    tokens = checkpointed(tokens).withColumn("part", F.spark_partition_id())

    def count(batches):
        import pyarrow as pa

        total, part = np.zeros(0, np.int64), 0
        for batch in filter(len, batches):
            part = batch.column(2)[0].as_py()
            now = np.bincount(np.frombuffer(b"".join(batch.column(1).to_pylist()), kind), minlength=len(total))
            now[: len(total)] += total
            total = now
        found = np.flatnonzero(total)
        columns = [pa.array(np.full(len(found), part, np.int32)), pa.array(found), pa.array(total[found])]
        yield pa.RecordBatch.from_arrays(columns, ["part", "token", "n"])

    # From here on only the stored ids are read, not the shuffle that ordered them.
    counted = settled(tokens.mapInArrow(count, "part int, token bigint, n bigint"))
    sizes = dict(counted.groupBy("part").agg(F.sum("n")).collect())
    starts = dict(zip(sorted(sizes), accumulate([sizes[p] for p in sorted(sizes)], initial=0)))
    by_token = dict(counted.groupBy("token").agg(F.sum("n")).collect())
    table = Frequencies.from_counts([by_token.get(t, 0) for t in range(max(by_token, default=0) + 1)]) if by_token else None
    frequencies = [(t, f) for t, f in enumerate(table.of.tolist()) if f] if table else []
    spark.createDataFrame(frequencies, "token bigint, frequency bigint").coalesce(1).write.parquet(f"{folder}/frequencies")

    def blocks(batches):
        import pyarrow as pa

        start, docs, size = None, [], 0
        packed = lambda: pa.RecordBatch.from_arrays([pa.array([write_block(start, docs, table)], pa.binary())], ["block"])
        for batch in batches:
            for doc_id, ids, part in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                start = starts[part] if start is None else start
                docs.append((doc_id, np.frombuffer(ids.as_py(), kind)))
                size += len(docs[-1][1])
                if size >= BLOCK_TOKENS:
                    yield packed()
                    start, docs, size = start + size, [], 0
        if docs:
            yield packed()

    # Spark's text writer writes a string's bytes as they are, to any store, and ends each with a line feed.
    written = tokens.mapInArrow(blocks, "block binary").select(F.col("block").cast("string"))
    written.write.option("lineSep", "\n").option("maxRecordsPerFile", BLOCKS_PER_FILE).text(f"{folder}/blocks")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document of an archive; ``start`` counts the ids before it."""
    found = dict(spark.read.parquet(f"{folder}/frequencies").collect())
    table = Frequencies([found.get(t, 0) for t in range(max(found, default=-1) + 1)])

    def parse(batches):
        import pyarrow as pa

        for batch in batches:
            for content in batch.column(0):
                for start, doc_ids, lengths, ids in read_blocks(content.as_py(), table):
                    ends = np.cumsum(lengths)
                    data, offsets = pa.py_buffer(ids.astype("<u4")), np.concatenate([[0], 4 * ends]).astype(np.int32)
                    columns = [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(start + ends - lengths),
                        pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), data]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    files = spark.read.format("binaryFile").load(f"{folder}/blocks").select("content")
    return files.mapInArrow(parse, "doc_id bigint, start bigint, ids binary")


def archive_documents(spark: SparkSession, folder: str, to: str | None = None) -> DataFrame:
    """Archive the token ids of every stored document under ``to``, and list the documents as read back.

    Without ``to`` a new folder under the cluster's checkpoint folder is used.  A
    null text is empty; rows that share a doc_id stay apart and follow each
    other; other columns are ignored.
    """
    from tokenizers import Tokenizer

    to = to or f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenizer = read_tokenizer()
    id_bytes = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4
    write_archive(document_tokens(table(spark, folder, "documents"), tokenizer, id_bytes=id_bytes), to, id_bytes)
    size = (F.octet_length("ids") / 4).cast("bigint")
    return read_archive(spark, to).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
