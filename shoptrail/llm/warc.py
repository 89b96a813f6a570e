"""Column expressions for WARC 1.1 records (ISO 28500), plus a WARC file reader and writer.

A record consists of a ``head`` and a ``payload``, followed by two CRLFs. The head contains the WARC
header and, for records that wrap an HTTP message, the HTTP header.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 10_000

_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 256


def build_record_header(
    page_id: Column,
    url: Column,
    digest: Column,
    payload_size: Column,
    date: str,
    original_page_id: Column,
) -> Column:
    """Build a response record header, or a revisit header if ``original_page_id`` is not null.

    Line breaks, tabs and spaces in the URL are percent-encoded to prevent header injection. A null
    URL becomes ``about:blank``.
    """

    def build_record_id(id_col: Column) -> Column:
        return F.format_string("<urn:page:%s:%s>", id_col, F.substring(digest, 1, 16))

    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
        return F.concat_ws(LINE_END, F.lit(start_line), *lines, F.lit(LINE_END))

    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    is_revisit = original_page_id.isNotNull()
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    warc_header = format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": build_record_id(page_id),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, build_record_id(original_page_id)),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(payload_size),
        },
    )
    return F.concat(warc_header, http_header).cast("binary")


def extract_header_field(head: Column, field_name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = F.substring_index(F.make_valid_utf8(head.cast("string")), LINE_END * 2, 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{field_name}:[ \t]*([^\r]*)", 1), F.lit("")
    )


def extract_page_id(head: Column, field_name: str) -> Column:
    """Return the page ID from a field holding a `build_record_header` record ID, otherwise null."""
    return F.regexp_extract(
        extract_header_field(head, field_name), r"^<urn:page:(-?\d+):", 1
    ).try_cast("long")


def write_warc(
    records_df: DataFrame, output_dir: str, per_file: int = RECORDS_PER_FILE
) -> None:
    """Write the complete records in the ``record`` column to a new directory as gzipped WARC."""
    # Strip the final newline: the text writer passes bytes through and appends one to each row.
    trimmed_record = F.substring("record", 1, F.octet_length("record") - 1).cast(
        "string"
    )
    writer = records_df.select(trimmed_record).write.option(
        "maxRecordsPerFile", per_file
    )
    writer.text(output_dir, compression="gzip", lineSep="\n")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row of ``head`` and ``payload`` per record.

    Each task holds a file's raw bytes in memory and decompresses them as a stream. Malformed files
    raise an error.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if stream.peek(2).startswith(_GZIP_MAGIC):
                    stream = gzip.GzipFile(fileobj=stream)
                for records in batched(
                    _parse_records(stream, file_path.as_py()), _RECORDS_PER_BATCH
                ):
                    columns = [
                        pa.array(column, pa.binary()) for column in zip(*records)
                    ]
                    yield pa.record_batch(columns, ["head", "payload"])

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_batches, "head binary, payload binary")


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while header.startswith(b"WARC/") and not header.endswith(RECORD_END):
            if not (line := stream.readline()):
                break
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{file_path} holds a malformed or cut-off record: {header[:100]!r}"
            )
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        payload = block.partition(RECORD_END)[2] if is_http else block
        yield header + block[: len(block) - len(payload)], payload
