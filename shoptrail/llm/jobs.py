"""Predefined jobs that each apply one operator, with production settings, to a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import corpus, warc
from shoptrail.llm.archive import Archive
from shoptrail.llm.decontamination import EditMatcher
from shoptrail.llm.embeddings import CosineDeduplicator
from shoptrail.llm.jaccard import JaccardJoin
from shoptrail.llm.packing import HarmonicPacker
from shoptrail.llm.quality import classify_quality
from shoptrail.llm.sharding import SlotMap, assign_shards, measure
from shoptrail.llm.token_store import TokenStore
from shoptrail.llm.tokens import Vocabulary
from shoptrail.llm.toxicity import classify_toxicity
from shoptrail.llm.urls import Rule, UrlModel, classify_urls, label_by_rules
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.workspace import new_workspace

SHARDS = 16
END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS size, sha256(coalesce(html, '')) AS digest
    FROM pages
), firsts AS (
    SELECT *, min(page_id) FILTER (size >= 100) OVER (PARTITION BY digest) AS first_id FROM payloads
)
SELECT page_id, size AS payload_bytes, digest AS payload_digest,
       CASE WHEN first_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN first_id < page_id THEN first_id END AS refers_to
FROM firsts
"""
# Rule-based verdicts only; the verdict is null where the tree model decides.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(str((*r,)) for r in URL_RULES)}),
rests AS (
    SELECT page_id, row_number() OVER () AS page,
        CASE WHEN url LIKE '%://%' THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest
    FROM pages
), parts AS (
    SELECT *, split_part(split_part(rest, '#', 1), '?', 1) AS place,
        lower(split_part(place, '/', 1)) AS host, place[length(host) + 1:] AS path
    FROM rests
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at Jaccard similarity 0.8 on word 5-grams."""
    return JaccardJoin().classes(corpus.read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, holding out the labels of a third of the ids for evaluation."""
    held_out = _in_fold(1, of=3)
    train_labels = corpus.read_labels(spark, data_dir, "quality").filter(~held_out)
    predictions = classify_quality(corpus.read_documents(spark, data_dir), train_labels)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, holding out the labels of a fifth of the ids for evaluation."""
    held_out = _in_fold(0, of=5)
    train_labels = corpus.read_labels(spark, data_dir, "toxic").filter(~held_out)
    predictions = classify_toxicity(
        corpus.read_documents(spark, data_dir), train_labels
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return metadata for each record read back from the archive."""
    archive = Archive(new_workspace(spark, "archive"))
    archive.add_pages(corpus.read_pages(spark, data_dir))
    header = F.col("head")
    return archive.records(spark).select(
        warc.extract_page_id(header, "WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        warc.extract_header_field(header, "WARC-Type").alias("record_type"),
        warc.extract_page_id(header, "WARC-Refers-To").alias("refers_to"),
        F.octet_length("record").cast("long").alias("record_bytes"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on rule verdicts."""
    pages = corpus.read_pages(spark, data_dir)
    return classify_urls(
        pages, URL_RULES, UrlModel.fit(label_by_rules(pages, URL_RULES))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes; ``slot`` is the position in the shard."""
    records = measure(corpus.read_documents(spark, data_dir))
    slot_map_dir = new_workspace(spark, "slot-map")
    SlotMap.blank().rebalanced(records, SHARDS).save(spark, slot_map_dir)
    return assign_shards(records, SlotMap.load(spark, slot_map_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token training sequences."""
    return packing_layout(corpus.read_documents(spark, data_dir))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Compute `packed_pieces` for any documents, with a checksum in place of the token ids."""
    packer = HarmonicPacker()
    pieces = packer.cut(documents, Vocabulary.load(PACKING_TOKENIZER, END_ID))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packer.place(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def packed_tokens(documents: DataFrame) -> DataFrame:
    """Return the `packing_layout` columns plus token ``ids``, for `HarmonicPacker.assemble`."""
    packer = HarmonicPacker()
    placed_pieces = packer.place(
        packer.cut(documents, Vocabulary.load(PACKING_TOKENIZER, END_ID))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return placed_pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and return metadata for each one read back."""
    store = TokenStore(new_workspace(spark, "tokens"))
    store.write(
        corpus.read_documents(spark, data_dir),
        Vocabulary.load(STORAGE_TOKENIZER, END_ID),
    )
    return store.read(spark).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count and minimum edit distance.

    Rows with the same id get the same result.
    """
    documents = corpus.read_documents(spark, data_dir)
    match_stats = (
        EditMatcher()
        .matches(documents, corpus.read_benchmark(spark, data_dir))
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min("edits").alias("edits"),
        )
    )
    return lookup_join(
        documents.select("doc_id"), match_stats, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "edits",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and component at cosine similarity 0.93 within its label."""
    return CosineDeduplicator().groups(corpus.read_embeddings(spark, data_dir))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether CRC32 of the ``doc_id`` string modulo ``of`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        url_verdicts,
        quality_scores,
        toxicity_scores,
        near_duplicate_classes,
        embedding_duplicates,
        benchmark_contamination,
        document_shards,
        packed_pieces,
        stored_tokens,
    )
}
