"""Archives: what is written comes back, one row per capture."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from airmart.llm import queries, warc


def test_round_trip(spark, scratch):
    pages = [
        (1, "http://a.example/", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example/\r\nX: y", "é\r\n\r\nWARC/1.1\r\n\r\n"),
        (4, "http://a.example/", None), (5, "http://a.example/5", ""), (6, "u", "<p>one</p>"), (7, "u", "x" * 200_000),
    ]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    for least, revisits in ((0, {1: 6, 2: 6, 4: 5}), (5, {1: 6, 2: 6})):
        path = f"{scratch}/archive-{least}"
        warc.write_archive(df.repartition(2), path, least, records_per_file=3)
        rows = warc.captures(warc.read_records(spark, path)).withColumn("payload", warc.payload(F.col("block"))).collect()
        found = {int(r["record_id"].split(":")[2]): r for r in rows}
        assert sorted(found) == [p[0] for p in pages] and len(rows) == len(pages)
        for page, _, html in pages:
            row, data = found[page], (html or "").encode()
            assert row["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert row["type"] == ("revisit" if page in revisits else "response")
            assert row["refers_to"] == (f"<urn:capture:{revisits[page]}:response>" if page in revisits else None)
            assert bytes(row["payload"]) == (b"" if page in revisits else data)
            assert sorted(o["type"] for o in row["others"]) == ["metadata", "request"]
    assert found[3]["target_uri"] == "http://b.example/  X: y"


def test_ties_over_another_record(spark):
    rows = [("r", "response", "q"), ("q", "request", None), ("m", "metadata", "q"), ("alone", "revisit", None), ("lost", "metadata", "gone")]
    df = spark.createDataFrame(rows, "record_id string, type string, concurrent_to string")
    df = df.withColumn("headers", F.create_map().cast("map<string,string>")).withColumn("block", F.lit(None).cast("binary"))
    found = {r["record_id"]: sorted(o["record_id"] for o in r["others"]) for r in warc.captures(df).collect()}
    assert found == {"r": ["m", "q"], "alone": []}


def test_a_record_names_several_others(spark, scratch):
    # An archive made up for the test.
    fields = {"r": ("response", "q", "m"), "q": ("request",), "m": ("metadata",), "s": ("response", "p"), "p": ("request", "s")}
    records = [
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n" + "".join(f"WARC-Concurrent-To: {t}\r\n" for t in ties) + "Content-Length: 0\r\n\r\n\r\n\r\n"
        for name, (kind, *ties) in fields.items()
    ]
    with open(f"{scratch}/several.warc", "w", newline="") as file:
        file.write("".join(records))
    rows = warc.captures(warc.read_records(spark, scratch)).collect()
    assert {r["record_id"]: sorted(o["record_id"] for o in r["others"]) for r in rows} == {"r": ["m", "q"], "s": ["p"]}


def test_damaged_payloads_are_described_as_read(spark, scratch):
    pages = [(1, "u", "same"), (2, "u", "same"), (3, "u", "other")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    records = warc.read_records(spark, f"{scratch}/archive")
    # A payload cut on purpose for the test: "same" loses its last byte.
    cut = F.when(F.col("record_id").contains(":2:response"), F.expr("substring(block, 1, length(block) - 1)")).otherwise(F.col("block"))
    found = {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in queries.described_captures(records.withColumn("block", cut)).collect()}
    wanted = {1: b"sam", 2: b"sam", 3: b"other"}
    assert found == {i: (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()) for i, data in wanted.items()}


def test_every_record_has_the_fields_that_the_format_demands(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "x"), (2, None, "x"), (3, "http://c/", None)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    records = warc.read_records(spark, f"{tmp_path}/archive").collect()
    assert len(records) == 9
    for r in records:
        assert {"warc-date", "warc-type", "warc-record-id", "content-type", "content-length"} <= set(r.headers)
        assert r.headers["warc-date"].endswith("Z")
