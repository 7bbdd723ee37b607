"""Web archives: writing captures as WARC records and putting them together again.

A capture is one transaction: a request, a response (or a revisit that names
an earlier response with the same payload) and a metadata record.  In an
archive these are separate records, in any order and possibly in different
files, tied by ``WARC-Concurrent-To``.  ``captures`` follows these ties and
returns one nested row per transaction.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airmart.llm.scratch import join_known, stored

_END = "\r\n"
_RECORD = "record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, payload_digest string, headers map<string,string>, block binary"


def _record(kind: str, record_id: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record as text, without the two line ends that close it."""
    head = [F.lit(f"WARC/1.1{_END}WARC-Type: {kind}{_END}WARC-Record-ID: "), record_id]
    for name, value in fields:
        head.append(F.coalesce(F.concat(F.lit(f"{_END}{name}: "), value), F.lit("")))
    length = F.octet_length(block).cast("string")
    return F.concat(*head, F.lit(f"{_END}Content-Length: "), length, F.lit(_END * 2), block)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = 10_000) -> None:
    """Write one capture per row of ``pages``, which needs ``page_id`` (unique), ``url`` and ``html``.

    The payload is the html in UTF-8; null is empty.  Of captures whose equal
    payloads have ``least_bytes`` or more, the one with the largest ``page_id``
    is a response and the others revisit it.  Line ends in a url become spaces
    and a null url has no target.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = stored(pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("n")), "page-digests")
    last = digests.where(F.col("n") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = digests.join(last.where("copies > 1"), "digest").where("page_id < refers_to").select("page_id", "refers_to")
    about = stored(revisits, "revisits")
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    captured = pages.select(
        "page_id", F.translate("url", "\r\n", "  ").alias("url"), payload.alias("html"), digest_of(payload.cast("binary")).alias("digest")
    )
    rows = join_known(captured, about, "left", "page_id")

    def name(page: Column, kind: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), page.cast("string"), F.lit(f":{kind}>"))

    page = F.col("page_id")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    target = [("WARC-Date", F.lit(written)), ("WARC-Target-URI", F.col("url"))]
    sent, received, listed = (
        ("Content-Type", F.lit(t)) for t in ("application/http;msgtype=request", "application/http;msgtype=response", "application/warc-fields")
    )
    concurrent = [("WARC-Concurrent-To", name(page, "response"))]
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), size, F.lit(_END * 2))
    full = _record("response", name(page, "response"), [*target, received, ("WARC-Payload-Digest", digest)], F.concat(http, "html"))
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    earlier = ("WARC-Refers-To", name(F.col("refers_to"), "response"))
    again = _record("revisit", name(page, "response"), [*target, received, ("WARC-Payload-Digest", digest), ("WARC-Profile", profile), earlier], http)
    request = _record("request", name(page, "request"), [*target, sent, *concurrent], F.lit(f"GET / HTTP/1.1{_END * 2}"))
    fields = F.concat(F.lit("page-id: "), page.cast("string"), F.lit(f"{_END}payload-length: "), size, F.lit(_END))
    metadata = _record("metadata", name(page, "metadata"), [*target, listed, *concurrent], fields)
    response = F.when(F.col("refers_to").isNull(), full).otherwise(again)
    text = rows.select(F.concat_ws(_END * 2, request, response, metadata).alias("value"))
    text.write.option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _parse(data: bytes) -> Iterator[tuple]:
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split(_END)[1:]
        fields = [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)]
        headers = dict(fields)
        at = end + 4 + int(headers["content-length"])
        concurrent = [v for k, v in fields if k == "warc-concurrent-to"]  # the one field that may repeat
        record_id, kind, *named = (headers.get(f"warc-{k}") for k in ("record-id", "type", "refers-to", "target-uri", "payload-digest"))
        yield (record_id, kind, concurrent, *named, list(headers.items()), data[end + 4 : at])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, plain or compressed by gzip, with their blocks."""
    names = [column.split()[0] for column in _RECORD.split(", ")]
    kinds = [*[pa.string()] * 2, pa.list_(pa.string()), *[pa.string()] * 3, pa.map_(pa.string(), pa.string()), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for content in batch["content"]:
                data, rows = content.as_py(), []
                for record in _parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(record)
                    if len(rows) == 1000:
                        yield packed(rows)
                        rows = []
                if rows:
                    yield packed(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _RECORD)


def payload(block: Column) -> Column:
    """The body of an HTTP message."""

    @F.pandas_udf("binary")
    def body(blocks: pd.Series) -> pd.Series:
        return blocks.map(lambda b: None if b is None else b.partition(b"\r\n\r\n")[2])

    return body(block)


def digest_of(data: Column) -> Column:
    """The SHA-1 of some bytes in base32, as archives write it."""

    @F.pandas_udf("string")
    def digest(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else base64.b32encode(hashlib.sha1(v).digest()).decode())

    return digest(data)


def captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit or resource, with the records of its transaction.

    A request or metadata record belongs to the capture that it names, or to
    the one that the record it names belongs to; a capture may also name its
    request and metadata.  ``concurrent_to`` is one id or an array of them.
    ``others`` holds them as structs of type, id, headers and block,
    and is empty where there are none.  Records without a capture are left out.
    """
    main = records.where(F.col("type").isin("response", "revisit", "resource"))
    side = records.where(F.col("type").isin("request", "metadata"))
    several = isinstance(records.schema["concurrent_to"].dataType, ArrayType)
    named = F.explode("concurrent_to" if several else F.array("concurrent_to"))
    from_side = side.select(F.col("record_id").alias("id"), named.alias("to"))
    from_main = main.select(named.alias("id"), F.col("record_id").alias("to"))
    ties = from_side.union(from_main).where("id is not null and to is not null")
    further = ties.toDF("to", "last")
    # Records that name each other are tied more than once.
    owner = ties.join(further, "to", "left").select("id", F.explode(F.array("to", "last")).alias("capture")).distinct()
    parts = side.select(F.col("record_id").alias("id"), F.struct("type", "record_id", "headers", "block").alias("part"))
    others = owner.join(parts, "id").groupBy("capture").agg(F.collect_list("part").alias("others"))
    joined = main.join(others, F.col("record_id") == F.col("capture"), "left").drop("capture")
    return joined.withColumn("others", F.coalesce("others", F.array().cast(others.schema["others"].dataType)))
