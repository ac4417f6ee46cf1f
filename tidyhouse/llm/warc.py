"""Write web pages as WARC archives and read such archives back.

Long records are cut into segments: a first record and continuation records that name it as their
origin. The reader groups segments by origin, puts them in order, checks their total length and decodes
the chunked transfer framing inside. Spark's text source writes and splits the archives, so they can lie
in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.common import read_table, saved
from tidyhouse.session import new_run_dir

VERSION = b"WARC/1.1\r\n"
SEGMENT_BYTES, CHUNK_BYTES = 16_384, 4_096
DATE = "2026-01-01T00:00:00Z"
_HEADER_END = b"\r\n\r\n"
#: A chunk ends inside each version mark of a payload, so that the mark only ever starts a record.
_MARK = re.compile(rb"(?<=WARC/)(?=1)")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in the chunked transfer framing of HTTP."""
    parts = [part[i:i + CHUNK_BYTES] for part in _MARK.split(payload) for i in range(0, len(part), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        if not (size := int(body[at:end].split(b";")[0], 16)):
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a chunk is cut off")
        at = end + 2 + size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items() if v is not None)
    return VERSION + head.encode("utf-8", "surrogatepass") + b"\r\n" + block


def page_records(page_id: int | None, row: int, url: str | None, html: str | None, first: int | None,
                 segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page: a revisit of page ``first``, or a response in as many segments as it takes."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    name = f"urn:page:{'' if page_id is None else page_id}"
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<{name}:{row}>", "WARC-Date": DATE,
              "WARC-Target-URI": None if url is None else re.sub(r"\s", "%20", url), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        return [_record(fields, http + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record(fields, block)]
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    records = [_record({**fields, "WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        records.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{row}:{number}>", "WARC-Date": DATE,
            "WARC-Segment-Origin-ID": f"<{name}:{row}>", "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part))
    return records


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzipped archives in the new folder ``path``.

    Of pages with the same payload of ``min_revisit_bytes`` or more, the one with the smallest page_id is a
    response and the others revisit it. Null html is an empty payload. A repeated row of the smallest
    page_id is a response too. Rows without a page_id are responses.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    repeated = saved(pages.where(F.octet_length(html) >= min_revisit_bytes).groupBy(F.sha1(html.cast("binary")).alias("sha1"))
                     .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
                     .select("sha1", "first"), "repeated")

    @F.arrow_udf("array<binary>")
    def records(ids: pa.Array, rows: pa.Array, urls: pa.Array, texts: pa.Array, firsts: pa.Array) -> pa.Array:
        return pa.array([page_records(*(x.as_py() for x in page), segment_bytes) for page in zip(ids, rows, urls, texts, firsts)],
                        pa.list_(pa.binary()))

    first = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    (pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
     .join(repeated, "sha1", "left")
     .select(F.explode(records("page_id", F.monotonically_increasing_id(), "url", "html", first)).alias("record"))
     .select(F.col("record").cast("string").alias("value")).write.option("lineSep", _HEADER_END.decode()).option("compression", "gzip").text(path))


_FIELDS = {"type": "WARC-Type", "record_id": "WARC-Record-ID", "url": "WARC-Target-URI", "digest": "WARC-Payload-Digest",
           "refers_to": "WARC-Refers-To", "origin": "WARC-Segment-Origin-ID", "segment": "WARC-Segment-Number",
           "total": "WARC-Segment-Total-Length"}
_RECORD = "type string, record_id string, url string, digest string, refers_to string, origin string, segment string, total string, block binary"


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(0).to_pylist():
            head, _, block = value.partition(_HEADER_END)
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
            size = int(fields["content-length"])
            if len(block) < size:
                raise ValueError(f"record {fields.get('warc-record-id')} has {len(block)} of {size} bytes")
            rows.append({**{k: fields.get(v.lower()) for k, v in _FIELDS.items()}, "block": block[:size]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([*((k, pa.string()) for k in _FIELDS), ("block", pa.binary())]))


def _payload(block: bytes | None) -> tuple[bytes | None, int | None]:
    """The payload of an HTTP message and its length; of a message without a body, the length its header states."""
    if block is None:
        return None, None
    head, _, body = block.partition(_HEADER_END)
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = dechunked(body)
    elif not body and b"content-length" in fields:
        return None, int(fields[b"content-length"])
    return body, len(body)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """record_id, url, record_type, refers_to, payload, payload_bytes, payload_digest and whole for every response and revisit.

    A segmented record whose segments do not add up to its stated length comes back with whole = false and
    without a payload, as does one whose payload does not have its stated digest. Archives must hold the
    version mark only at the start of records, as those of ``write_archives`` do.
    """
    records = (spark.read.option("lineSep", VERSION.decode()).text(path).where(F.length("value") > 0)
               .select(F.col("value").cast("binary")).mapInArrow(_parsed, _RECORD))
    first = "type in ('response', 'revisit')"
    part = F.struct(F.col("segment").cast("int").alias("segment"), "block", F.col("total").cast("long").alias("total"),
                    "type", "url", "digest", "refers_to")
    segments = (records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
                .agg(F.sort_array(F.collect_list(part)).alias("parts")))
    block = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["block"]))
    ordered = F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    origin, last = F.element_at("parts", 1), F.element_at("parts", -1)
    joined = (segments.withColumn("joined", block).select(
        origin["type"].alias("type"), "record_id", origin["url"].alias("url"), origin["digest"].alias("digest"),
        origin["refers_to"].alias("refers_to"), F.when(ordered & (F.octet_length("joined") == last["total"]), F.col("joined")).alias("block")))

    @F.arrow_udf("struct<payload: binary, size: bigint, digest: string, whole: boolean>")
    def decoded(blocks: pa.Array, stated: pa.Array) -> pa.Array:
        rows = []
        for block, name in zip(blocks.to_pylist(), stated.to_pylist()):
            name = (name or "").removeprefix("sha1:") or None
            payload, size = _payload(block)
            found = name if payload is None else digest(payload)
            whole = block is not None and name in (None, found)
            rows.append((payload if whole else None, size, found, whole))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                           enumerate((pa.binary(), pa.int64(), pa.string(), pa.bool_()))], ["payload", "size", "digest", "whole"])

    whole = records.where("segment is null").select("type", "record_id", "url", "digest", "refers_to", "block")
    return (whole.unionAll(joined).where(first).withColumn("decoded", decoded("block", "digest"))
            .select("record_id", "url", F.col("type").alias("record_type"), "refers_to", "decoded.payload",
                    F.col("decoded.size").alias("payload_bytes"), F.col("decoded.digest").alias("payload_digest"), "decoded.whole"))


def _page(name: str):
    number = F.regexp_extract(name, r"^<urn:page:(-?\d+)", 1)
    return F.when(number != "", number).cast("long")


def archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back and describe each page's record."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path).select(_page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                             _page("refers_to").alias("refers_to"))
