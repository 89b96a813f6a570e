"""A content-addressed web archive that stores each payload once, keyed by its SHA-256 digest.

An archive is a directory with two Parquet tables. ``payloads`` maps ``digest`` to ``payload``.
``heads`` stores each record's exact header bytes (``head``), its payload ``digest``, and whether
the payload is ``inline`` or only referenced by a revisit. Joining them reconstructs the records
byte for byte.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import warc
from shoptrail.operators.joins import lookup_join
from shoptrail.session import overridden
from shoptrail.sources.files import Folder
from shoptrail.sources.workspace import ScratchSpace

MIN_REVISIT_BYTES = 100

_HEADER_SCHEMA = "head binary, digest string, inline boolean"
_PAYLOAD_SCHEMA = "digest string, payload binary"
# Without this, shuffle files holding every payload stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Archive:
    """A web archive stored in a directory. Concurrent writers are not supported.

    Payloads are written before their headers, so a failed write never leaves a record without its
    payload and is safe to retry.
    """

    folder: str

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Append one record per ``(page_id, url, html)`` row, with the UTF-8 HTML as its payload.

        Within this batch, duplicate payloads of at least ``min_revisit_bytes`` bytes become
        revisits of the page with the lowest id. Rows tied for the lowest id and rows with a null id
        become response records. Null HTML is treated as empty, and other columns are ignored. Pages
        are never truncated. Empty input creates an empty archive.
        """
        payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
        hashed_df = pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
        ).withColumn("digest", F.sha2("payload", 256))
        self._add_payloads(hashed_df)

        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        metadata_cols = ("page_id", "url", "digest", "size")
        with ScratchSpace() as scratch:
            sized_df = hashed_df.withColumn("size", F.octet_length("payload"))
            index_df = scratch.stage(sized_df.select(*metadata_cols))
            originals_df = (
                index_df.filter(F.col("size") >= min_revisit_bytes)
                .groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                .filter(F.col("first") < F.col("last"))
            )
            refers_to = F.when(F.col("first") < F.col("page_id"), F.col("first"))
            header = warc.build_record_header(
                *map(F.col, metadata_cols), date, refers_to
            )
            self._add_heads(
                lookup_join(index_df, originals_df, ["digest"], "left"),
                header,
                refers_to.isNull(),
            )

    def add_records(self, records: DataFrame) -> None:
        """Append ``(head, payload)`` rows from `warc.read_warc`, treating null payloads as empty.

        If a payload does not match the hex SHA-256 digest in its header, this raises an error and
        writes nothing. Revisit records are resolved by that digest and stay unresolved without one.
        """
        header = F.col("head")
        payload = F.coalesce("payload", F.lit(b""))
        expected = F.lower(warc.extract_header_field(header, "WARC-Payload-Digest"))
        expected = F.nullif(
            F.regexp_extract(expected, "^sha256:([0-9a-f]{64})$", 1), F.lit("")
        )
        is_revisit = warc.extract_header_field(header, "WARC-Type").eqNullSafe(
            "revisit"
        )
        is_inline = ~is_revisit | (F.octet_length(payload) > 0)
        digest = F.when(is_inline, _verified(payload, expected)).otherwise(expected)
        hashed_df = records.select(
            header,
            payload.alias("payload"),
            is_inline.alias("inline"),
            digest.alias("digest"),
        )
        self._add_payloads(hashed_df.filter("inline"))
        self._add_heads(hashed_df, header, F.col("inline"))

    def records(self, spark: SparkSession) -> DataFrame:
        """Return each record's ``head``, resolved ``payload``, ``digest`` and ``record`` bytes.

        Stored payloads are verified against their digests, and a corrupt or missing payload raises
        an error. The payload is null only for a revisit whose target was never archived.
        """
        payloads_df = self._table(spark, "payloads", _PAYLOAD_SCHEMA)
        verified = F.when(
            _verified(F.col("payload"), F.col("digest")).isNotNull(), F.col("payload")
        )
        headers_df = self._table(spark, "heads", _HEADER_SCHEMA)
        missing_error = F.raise_error(
            F.concat(F.lit("the archive lacks the payload "), "digest")
        )
        body = F.when(F.col("inline"), F.coalesce("payload", missing_error)).otherwise(
            F.lit(b"")
        )
        record = F.concat("head", body, F.lit(warc.RECORD_END)).alias("record")
        joined_df = lookup_join(
            headers_df, payloads_df.withColumn("payload", verified), ["digest"], "left"
        )
        return joined_df.select("head", "payload", "digest", record)

    def _add_payloads(self, df: DataFrame) -> None:
        spark = df.sparkSession
        path = f"{self.folder}/payloads"
        new_df = df.select("digest", "payload").dropDuplicates(["digest"])
        if Folder(spark, path).exists():
            new_df = new_df.join(
                self._table(spark, "payloads", _PAYLOAD_SCHEMA), "digest", "left_anti"
            )
        with overridden(spark, _SHUFFLE_CLEANUP_CONF):
            new_df.write.parquet(path, mode="append", compression="zstd")

    def _add_heads(self, df: DataFrame, header: Column, is_inline: Column) -> None:
        headers_df = df.select(
            header.alias("head"), "digest", is_inline.alias("inline")
        )
        headers_df.write.parquet(
            f"{self.folder}/heads", mode="append", compression="zstd"
        )

    def _table(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def _verified(payload: Column, expected: Column) -> Column:
    """Return the payload's digest, raising an error if it differs from a non-null ``expected``."""
    digest = F.sha2(payload, 256)
    mismatch = F.raise_error(
        F.concat(F.lit("a payload does not have its digest "), expected)
    )
    return (
        F.when(expected.isNull(), digest)
        .when(digest == expected, expected)
        .otherwise(mismatch)
    )
