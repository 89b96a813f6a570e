"""Tests that archived records round-trip byte for byte. All pages and records are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.llm import jobs, warc
from shoptrail.llm.archive import Archive
from tests.comparison import assert_rows, to_tuples
from tests.llm import samples
from tests.llm.sql import run_sql
from tests.samples import write_file

PAGE_SCHEMA = "page_id long, url string, html string"
HUNDRED, NINETY_NINE = "\u00e9" * 50, "x" * 99
WARC_INJECTION_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:page:5:x>\r\n\r\n"
)
PAGES = [
    *(
        (page_id, f"http://a.example/{page_id}", HUNDRED)
        for page_id in (7, -3, -3, 8, 8, None)
    ),
    *((page_id, None, NINETY_NINE) for page_id in (10, 11)),
    (12, "http://a.example/" + WARC_INJECTION_PAYLOAD[2:], WARC_INJECTION_PAYLOAD * 3),
    (13, "http://a.example/long", "<p>long</p>" * 300_000),
    *((page_id, "", text) for page_id, text in enumerate(samples.ODD_TEXTS, 20)),
]


def sha256_hex(payload: bytes) -> str:
    return hashlib.sha256(payload).hexdigest()


def record(warc_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:  {warc_type}",
        *headers,
        f"content-length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("rows", [PAGES, [], None], ids=["odd", "empty", "sample"])
def test_archived_pages_matches_reference_sql(spark, corpus_dir, tmp_path, rows):
    data_dir = corpus_dir if rows is None else str(tmp_path)
    if rows is not None:
        schema = StructType.fromDDL(f"{PAGE_SCHEMA}, digest string, size string")
        write_file(
            tmp_path / "pages.parquet",
            (dict(zip(schema.names, r)) for r in rows),
            schema,
        )
    actual = jobs.archived_pages(spark, data_dir).drop("record_bytes").toArrow()
    assert_rows(actual, to_tuples(run_sql(jobs.ARCHIVED_PAGES_SQL, data_dir)))
    if rows:
        revisits = sorted(
            (row[0], row[4]) for row in to_tuples(actual) if row[3] == "revisit"
        )
        assert revisits == [(7, -3), (8, -3), (8, -3)]


def test_page_is_serialized_as_standard_warc_record(spark, tmp_path):
    archive = Archive(str(tmp_path))
    digest = sha256_hex(b"<p>")
    pages_df = samples.table(spark, [(1, "http://a.example/b c", "<p>")], PAGE_SCHEMA)
    archive.add_pages(pages_df, datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC))
    assert archive.records(spark).first().record.decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <urn:page:1:{digest[:16]}>",
        "WARC-Date: 2026-01-02T03:04:05Z",
        "WARC-Target-URI: http://a.example/b%20c",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 81",
        "",
        *(
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: 3",
            "",
        ),
        *("<p>", "", ""),
    ]


def test_round_trip_preserves_records_and_deduplicates_payloads(spark, tmp_path):
    source = Archive(f"{tmp_path}/first")
    target = Archive(f"{tmp_path}/second")
    source.add_pages(
        samples.fail_first_attempt(samples.table(spark, PAGES, PAGE_SCHEMA))
    )
    warc.write_warc(source.records(spark), f"{tmp_path}/files", per_file=4)
    for _ in range(2):
        target.add_records(warc.read_warc(spark, f"{tmp_path}/files"))
    assert_rows(target.records(spark), to_tuples(source.records(spark)) * 2)
    payloads = {(html or "").encode() for *_, html in PAGES}
    stored_df = spark.read.parquet(f"{target.folder}/payloads")
    assert_rows(stored_df, [(sha256_hex(payload), payload) for payload in payloads])


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256))
    content_type_header = "Content-Type: application/http"
    records = [
        record("warcinfo", b"software: none\r\n\r\n", "X-Odd:  spaced \t"),
        record(
            "response",
            b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + image,
            content_type_header,
        ),
        record(
            "resource",
            image,
            f"WARC-Payload-Digest: SHA256:{sha256_hex(image).upper()}",
        ),
        record("revisit", b"", "WARC-Payload-Digest: sha1:UNKNOWN"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    archive = Archive(f"{tmp_path}/archive")
    archive.add_records(warc.read_warc(spark, f"{tmp_path}/in"))
    assert spark.read.parquet(f"{archive.folder}/payloads").count() == 2

    warc.write_warc(archive.records(spark), f"{tmp_path}/out", per_file=1)
    written = [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("part-*")
    ]
    assert sorted(filter(None, written)) == sorted(records)


# Deliberately corrupted records.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (record("resource", b"abc")[:-5], "cut-off"),
        (b"no archive\r\nContent-Length: 0\r\n\r\n", "malformed"),
        (
            record("resource", b"abc", f"WARC-Payload-Digest: sha256:{'0' * 64}"),
            "its digest",
        ),
    ],
)
def test_corrupt_file_raises_and_adds_no_records(spark, tmp_path, content, complaint):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PySparkException, match=complaint):
        Archive(f"{tmp_path}/archive").add_records(
            warc.read_warc(spark, f"{tmp_path}/*.warc")
        )
    assert not (tmp_path / "archive" / "heads").exists()


@pytest.mark.parametrize(
    ("column", "complaint"), [("payload", "its digest"), ("digest", "lacks")]
)
def test_corrupt_or_missing_payload_raises(spark, tmp_path, column, complaint):
    header_columns = F.lit(b"WARC/1.1\r\n\r\n").alias("head"), F.lit(True).alias(
        "inline"
    )
    expected_digest = F.lit(sha256_hex(b"right")).alias("digest")
    spark.range(1).select(*header_columns, expected_digest).write.parquet(
        f"{tmp_path}/heads"
    )
    stored_digest = (
        expected_digest
        if column == "payload"
        else F.lit(sha256_hex(b"wrong")).alias("digest")
    )
    payloads_df = spark.range(1).select(stored_digest, F.lit(b"wrong").alias("payload"))
    payloads_df.write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(PySparkException, match=complaint):
        Archive(str(tmp_path)).records(spark).collect()
