"""Token sequences without padding: documents cut into power-of-two pieces.

A document's token count is written in binary: as many pieces of the longest
length as fit, then one piece per remaining one-bit.  Each piece is a sequence
of its own and pieces of equal length form a bucket, so batches need no padding
and no sequence holds two documents.  Nothing is shuffled.
"""

from __future__ import annotations

import os
from array import array
from unicodedata import is_normalized

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
WORDS_REMEMBERED = 1_000_000
#: Longer words, such as lines of text written without spaces, are worked out each time.
LONGEST_REMEMBERED = 32
DOCS_AT_ONCE = 64
MARKS = ".,;:!?$%&*#"


def piece_lengths(n: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two, at most ``longest`` (one itself), that add up to ``n``, largest first."""
    rest = n % longest
    ones = [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
    return [longest] * (n // longest) + ones


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class WordIds(dict):
    """Token ids of space-separated words as little-endian 32-bit integers, worked out when first asked for.

    The tokenizer drops white space, lower-cases and parts letters from
    punctuation.  So a text's ids are those of its words in order, and a word
    of letters with punctuation behind it has the ids of the two parts.  The
    lower-case letters need no further preparation and go straight to the
    vocabulary's merge rules; any other word takes the tokenizer's whole way.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.written = byte_letters()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        low = stem.lower()
        # A final sigma lower-cases differently here, and other forms of a letter are recomposed.
        if not low.isalpha() or "\u03a3" in stem or not is_normalized("NFC", stem):
            ids = self._ids(word)
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            letters = low if low.isascii() else low.encode().decode("latin-1").translate(self.written)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, text: str) -> bytes:
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def pack(docs: DataFrame, tokenizer_json: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, bucket, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers; every document ends with ``end_id``, so an empty or null text is
    one piece of one token.  ``bucket`` is the binary logarithm of the length.
    Repeated rows are packed each on its own; other columns are ignored.
    """

    def cut(batches):
        import os as task_os

        import pyarrow as pa

        task_os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = WordIds(tokenizer_json)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = words.of(text or "") + end
                    start = 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, length, piece, len(ids) // 4, length.bit_length() - 1))
                        start += length
                kinds = (part.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "bucket"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, bucket int"
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("bigint")
    )


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's file content, from ``folder`` or the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every stored document, with a checksum of its token ids."""
    pieces = pack(table(spark, folder, "documents"), read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )
