"""Web archives: write captures as WARC records and read them back as one row each.

A capture is three records: the request, the response (or, for a page whose
payload another capture already holds, a revisit of it) and metadata.  Request
and metadata name the response in their WARC-Concurrent-To field; reading joins
the three by it.

Spark's text writer makes the files: records are rows and the two empty lines
that end a WARC record are the line separator, so archives can lie in any store
that Spark writes to.  They are read as whole files and parsed by the records'
own lengths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import checkpointed, table
from vitrine.plans.sizing import checkpoint_dir

END = "\r\n\r\n"
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
#: Bounds the size of a file, which one task reads as a whole.
CAPTURES_PER_FILE = 1000

RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, uri string, date string,"
    " headers string, payload binary, payload_bytes bigint, payload_digest string, page_id bigint"
)


def _lines(*fields: tuple[str, F.Column | str]) -> F.Column:
    """``name: value`` lines; a field with a null value is left out."""
    named = [F.concat(F.lit(f"{n}: "), v if isinstance(v, F.Column) else F.lit(v), F.lit("\r\n")) for n, v in fields]
    return F.concat(*[F.coalesce(x, F.lit("")) for x in named])


def _record(kind: F.Column | str, own_id: F.Column, fields, block: F.Column) -> F.Column:
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _lines(("WARC-Type", kind), ("WARC-Record-ID", own_id), *fields, ("Content-Length", F.octet_length(block).cast("string"))),
        F.lit("\r\n"),
        block,
    )


def write_archive(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files to the new ``folder``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the largest page_id is stored and the others refer to it.  A null page
    is an empty payload.  Only digests are grouped; the stored copies are
    looked up by page, so very many equal pages form no large group.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.select("page_id", F.sha2(html, 256).alias("content"), F.octet_length(html).alias("n"))
    digests = checkpointed(digests.where(F.col("n") >= least_revisit_bytes))
    stored = digests.groupBy("content", "n").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
    stored = checkpointed(stored.where("copies > 1").drop("copies"))
    revisits = checkpointed(
        digests.join(stored, ["content", "n"]).where("page_id != stored").select("page_id", "stored").distinct()
    )
    archived = pages.select("page_id", "url", html.alias("html")).join(revisits, "page_id", "left")

    revisit = F.col("stored").isNotNull()
    digest = F.concat(F.lit("sha1:"), F.sha1("html"))
    urn = lambda part, page: F.concat(F.lit(f"<urn:capture:{part}:"), page.cast("string"), F.lit(">"))
    response = urn("response", F.col("page_id"))
    # Line ends or other control characters in a url would break the record's head.
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    common = (("WARC-Target-URI", url), ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.octet_length("html").cast("string"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    path = F.coalesce(F.nullif(F.regexp_extract(url, r"^[^:/?#]*://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/"))
    host = F.coalesce(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1), F.lit(""))
    asked = F.concat(F.lit("GET "), F.coalesce(path, F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END))
    to_response = ("WARC-Concurrent-To", response)
    records = F.array(
        _record(
            "request",
            urn("request", F.col("page_id")),
            [to_response, *common, ("Content-Type", "application/http;msgtype=request")],
            asked,
        ),
        _record(
            F.when(revisit, "revisit").otherwise("response"),
            response,
            [
                *common,
                ("Content-Type", "application/http;msgtype=response"),
                ("WARC-Payload-Digest", digest),
                ("WARC-Refers-To", urn("response", F.col("stored"))),
                ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ],
            http,
        ),
        _record(
            "metadata",
            urn("metadata", F.col("page_id")),
            [to_response, *common, ("Content-Type", "application/warc-fields")],
            _lines(("page-id", F.col("page_id").cast("string"))),
        ),
    )
    (
        archived.select(F.explode(records).alias("record"))
        .write.option("lineSep", END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE)
        .text(folder)
    )


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    split = (line.partition(b":") for line in head.split(b"\r\n"))
    return {n.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for n, _, v in split if n}


def parse_records(data: bytes, with_payload: bool = True):
    """Rows of ``RECORD`` for the records of an uncompressed archive, in order.

    The payload's length and SHA-1 are worked out from its bytes; those of a
    revisit, which has none, come from its headers.
    """
    import hashlib

    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head_end = data.index(b"\r\n\r\n", at)
        warc = _fields(data[data.index(b"\r\n", at) + 2 : head_end])
        begin = head_end + 4
        at = begin + int(warc["content-length"])
        block = memoryview(data)[begin:at]
        kind = warc.get("warc-type")
        headers = payload = size = digest = page = None
        if kind in ("response", "revisit", "request"):
            cut = data.find(b"\r\n\r\n", begin, at)
            cut = at if cut < 0 else cut + 4
            headers, payload = bytes(data[begin:cut]).decode("utf-8", "replace"), block[cut - begin :]
        if kind == "response":
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        elif kind == "revisit":
            size = int(_fields(headers.encode()).get("content-length", 0))
            digest = warc.get("warc-payload-digest", "").rpartition(":")[2].lower()
        elif kind == "metadata":
            page = _fields(bytes(block)).get("page-id")
        yield (
            warc.get("warc-record-id"), kind, warc.get("warc-concurrent-to"), warc.get("warc-refers-to"),
            warc.get("warc-target-uri"), warc.get("warc-date"), headers,
            bytes(payload) if with_payload and payload is not None else None, size, digest, int(page) if page else None,
        )


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, gzipped or not."""

    def parse(batches):
        import zlib

        import pyarrow as pa

        kinds = [pa.string()] * 7 + [pa.binary(), pa.int64(), pa.string(), pa.int64()]
        names = [c.split()[0] for c in RECORD.split(",")]
        for batch in batches:
            for content in batch.column(0):
                packed, parts = content.as_py(), []
                while packed[:2] == b"\x1f\x8b":
                    member = zlib.decompressobj(31)
                    parts.append(member.decompress(packed))
                    packed = member.unused_data
                data = b"".join(parts) or packed
                rows, size = [], 0
                for row in parse_records(data, with_payload):
                    rows.append(row)
                    size += len(row[7] or b"")
                    if len(rows) >= 1000 or size > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``request``, ``response`` and ``metadata`` records.

    ``response`` holds the response or revisit record.  A part that the archive
    lacks is null; records that are stored twice count once.
    """
    part = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    kind = F.when(F.col("type") == "revisit", "response").otherwise(F.col("type"))
    joined = records.where(kind.isin("request", "response", "metadata")).groupBy(
        F.when(kind == "response", F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id")
    )
    return joined.agg(*[F.first(F.when(kind == k, part), ignorenulls=True).alias(k) for k in ("request", "response", "metadata")])


def archive_pages(spark: SparkSession, folder: str, to: str | None = None) -> DataFrame:
    """Archive every stored page under ``to`` and list the captures as read back from the files.

    Without ``to`` a new folder under the cluster's checkpoint folder is used.
    """
    to = to or f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(table(spark, folder, "pages"), to)
    found = checkpointed(
        captures(read_records(spark, to, with_payload=False)).select(
            "capture_id",
            F.col("metadata.page_id").alias("page_id"),
            F.col("response.payload_bytes").alias("payload_bytes"),
            F.col("response.payload_digest").alias("payload_digest"),
            F.col("response.type").alias("record_type"),
            F.col("response.refers_to").alias("original"),
        )
    )
    originals = found.select(F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"))
    return found.join(originals, "original", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
