"""Web archives (WARC 1.1): write pages as records, read them back and reassemble segments.

Writing: each page is an HTTP response with chunked transfer framing.  A payload that an
earlier page already has becomes a revisit record.  A long response is split into a first
record and continuation records.

Reading: continuation records are grouped by the record they continue, put in order of their
segment numbers, checked against the total length and joined; then the transfer framing is
taken off and the payload is checked against its digest.  Broken records raise an error.

A NULL page is an empty payload.  Archives are gzip files under the shared work folder,
written and read through Spark's own file access.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote
from zlib import decompress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import new_run_folder

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
FILE_BYTES = 1 << 25
END = b"\r\n\r\n"
_FIELDS = "kind string, id string, origin string, segment long, total long, digest string, refers string, uri string, block binary"
_PAGE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP/1.1 chunked transfer framing."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        if len(out[-1]) != size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("broken chunk in a transfer-encoded body")
        at = end + 4 + size


def _record(block: bytes, **fields: object) -> bytes:
    named = {k.replace("_", "-"): v for k, v in fields.items() if v is not None}
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}".encode() + END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, first: int | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page; ``first`` is the page that already holds this payload."""
    digest = b32encode(sha1(payload).digest()).decode()
    name = lambda page, part=1: f"<urn:page:{'' if page is None else page}:{digest[:16]}:{part}>"
    common = {
        "WARC_Date": "1970-01-01T00:00:00Z",
        "WARC_Target_URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC_Payload_Digest": f"sha1:{digest}",
        "Content_Type": "application/http;msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        block = head + b"Content-Length: %d" % len(payload) + END
        yield _record(block, WARC_Type="revisit", WARC_Record_ID=name(page_id), WARC_Refers_To=name(first), **common)
        return
    block = head + b"Transfer-Encoding: chunked" + END + chunked(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield _record(block, WARC_Type="response", WARC_Record_ID=name(page_id), **common)
        return
    yield _record(parts[0], WARC_Type="response", WARC_Record_ID=name(page_id), WARC_Segment_Number=1, **common)
    for number, part in enumerate(parts[1:], 2):
        yield _record(
            part,
            WARC_Type="continuation",
            WARC_Record_ID=name(page_id, number),
            WARC_Date=common["WARC_Date"],
            WARC_Segment_Origin_ID=name(page_id),
            WARC_Segment_Number=number,
            WARC_Segment_Total_Length=len(block) if number == len(parts) else None,
        )


def write_archives(pages: DataFrame, path: str, least_revisit: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write every row of ``pages`` (page_id, url, html) to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes the smallest page_id is
    stored and the others refer to it.
    """
    spark = pages.sparkSession
    source = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")
    )
    digests = source.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").cast("long").alias("size"))
    digests.write.parquet(folder := new_run_folder(spark, "digests"))
    digests = spark.read.parquet(folder)
    files = max(1, -(-(digests.agg(F.sum("size")).first()[0] or 0) // FILE_BYTES))
    owners = digests.where(f"size >= {int(least_revisit)}").groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeats = digests.join(owners.where("n > 1"), "digest").where("page_id <> first").select("page_id", "digest", "first").distinct()
    keyed = source.withColumn("digest", F.sha1("payload")).repartition(files, "page_id", "digest")
    marked = keyed.join(repeats, ["page_id", "digest"], "left").select("page_id", "url", "payload", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                records = list(page_records(*(x.as_py() for x in row), segment_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = marked.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def parsed(content: bytes) -> Iterator[dict]:
    """The records of one uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.index(END, at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        block = content[end + 4 : end + 4 + size]
        if len(block) != size:
            raise ValueError(f"record at byte {at} ends early")
        at = end + 4 + size + len(END)
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        yield {
            "kind": fields["warc-type"],
            "id": fields["warc-record-id"],
            "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
            "segment": number and int(number),
            "total": total and int(total),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers": fields.get("warc-refers-to"),
            "uri": fields.get("warc-target-uri"),
            "block": block,
        }


def joined(parts: list[dict]) -> Iterator[dict]:
    """Whole records of the segments of one origin; equal records stored twice come out twice."""
    numbers: dict[int, list[dict]] = {}
    for part in parts:
        numbers.setdefault(part["segment"], []).append(part)
    if sorted(numbers) != list(range(1, len(numbers) + 1)) or len({len(x) for x in numbers.values()}) != 1:
        raise ValueError(f"segments of {parts[0]['origin']} are missing")
    for copy in range(len(numbers[1])):
        whole = [numbers[n][copy] for n in sorted(numbers)]
        block = b"".join(x["block"] for x in whole)
        if whole[-1]["total"] != len(block):
            raise ValueError(f"{parts[0]['origin']} has {len(block)} bytes instead of {whole[-1]['total']}")
        yield whole[0] | {"block": block}


def page_of(record: dict) -> dict:
    """The page that a whole record holds or refers to."""
    from urllib.parse import unquote

    page = lambda name: int(x) if (x := name.split(":")[2]) else None
    head, _, body = record["block"].partition(END)
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    out = {"page_id": page(record["id"]), "url": record["uri"] and unquote(record["uri"]), "payload_digest": record["digest"], "record_type": record["kind"]}
    if record["kind"] == "revisit":
        return out | {"payload_bytes": int(fields[b"content-length"]), "refers_to": page(record["refers"]), "payload": None}
    payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
    if b32encode(sha1(payload).digest()).decode() != record["digest"]:
        raise ValueError(f"the payload of {record['id']} does not match its digest")
    return out | {"payload_bytes": len(payload), "refers_to": None, "payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the WARC files of folder ``path``, one row for each response or revisit."""

    def records(whole: bool):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content in batch.column(0):
                    rows = []
                    for r in parsed(decompress(content.as_py(), 31)):
                        if (r["segment"] is None) == whole:
                            rows.append(page_of(r) if whole else r)
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

        schema = _arrow_schema(_PAGE if whole else _FIELDS)
        return read

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow_schema(_PAGE)
        for batch in batches:
            for parts in batch.column(0):
                yield pa.RecordBatch.from_pylist([page_of(r) for r in joined(parts.as_py())], schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    pages = files.mapInArrow(records(True), _PAGE)
    segments = files.mapInArrow(records(False), _FIELDS)
    origins = segments.groupBy("origin").agg(F.collect_list(F.struct(*segments.columns)).alias("parts")).select("parts")
    return pages.unionByName(origins.mapInArrow(assemble, _PAGE))


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def archived_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and report what its records say when read back."""
    path = new_run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
