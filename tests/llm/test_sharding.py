"""Tests that shards are balanced and that rebalancing minimizes data movement."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoptrail.llm import jobs
from shoptrail.llm.numbering import add_group_row_numbers
from shoptrail.llm.sharding import (
    SlotMap,
    assign_shards,
    measure,
    find_moved_records,
    write_shards,
)
from tests.comparison import assert_rows, get_final_plan, to_tuples
from tests.llm import samples
from tests.samples import read_file


def make_synthetic_rows():
    rng = random.Random(12)
    return [
        (doc_id, samples.random_prose(rng, rng.randrange(1, 60)))
        for doc_id in range(3000)
    ]


def assert_shards_balanced(rows, n_shards):
    """Assert that (shard, position, size) rows have balanced bytes and contiguous positions."""
    sizes, positions = Counter(), defaultdict(list)
    for shard, position, size in rows:
        sizes[shard] += size
        positions[shard].append(position)
    assert sorted(sizes) == list(range(n_shards))
    assert max(sizes.values()) <= 1.02 * sizes.total() / n_shards
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )


def test_duplicates_are_colocated_unless_too_large_for_one_shard(spark):
    small_group = [(n, "few copies") for n in range(-20, 0)]
    hot_text = "many copies " * 12
    rows = [
        *make_synthetic_rows(),
        *small_group,
        *((n, hot_text) for n in range(5000, 6500)),
    ]
    records_df = measure(samples.make_documents_df(spark, rows))
    slot_map = SlotMap.blank().rebalanced(records_df, 8)
    assigned_df = assign_shards(records_df, slot_map)
    assert len(slot_map.spread) == 1
    assert_shards_balanced(
        to_tuples(assigned_df.select("shard", "position", "size")), 8
    )
    assert (
        assigned_df.filter(F.col("doc_id") < 0).select("shard").distinct().count() == 1
    )


def test_rebalancing_minimizes_data_movement_and_retains_versions(spark, tmp_path):
    records_df = measure(samples.make_documents_df(spark, make_synthetic_rows()))
    folder = str(tmp_path)
    initial_map = SlotMap.blank().rebalanced(records_df, 8)
    assert initial_map.rebalanced(records_df, 8).shard_of == initial_map.shard_of

    scaled_up_map = initial_map.rebalanced(records_df, 9)
    scaled_down_map = initial_map.rebalanced(records_df, 7)
    moved = find_moved_records(records_df, initial_map, scaled_up_map).collect()
    total_bytes = records_df.agg(F.sum("size")).first()[0]
    assert {row.new_shard for row in moved} == {8} and sum(
        r.size for r in moved
    ) < 1.02 * total_bytes / 9
    assert {
        row.old_shard
        for row in find_moved_records(
            records_df, initial_map, scaled_down_map
        ).collect()
    } == {7}
    for slot_map in (scaled_up_map, scaled_down_map):
        assigned_df = assign_shards(records_df, slot_map).select(
            "shard", "position", "size"
        )
        assert_shards_balanced(to_tuples(assigned_df), slot_map.shards)

    initial_map.save(spark, folder)
    scaled_up_map.save(spark, folder)
    (tmp_path / "version=3" / "_temporary").mkdir(parents=True)
    assert (SlotMap.load(spark, folder), SlotMap.load(spark, folder, 1)) == (
        scaled_up_map,
        initial_map,
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        scaled_down_map.save(spark, folder)


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = samples.make_edge_case_documents(0)
    documents_df = samples.make_documents_df(spark, rows)
    records_df = measure(documents_df)
    slot_map = SlotMap.blank(64).rebalanced(records_df, 4)
    write_shards(documents_df, slot_map, str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(output_df.select("doc_id", "text"), rows)
    expected = [
        (r.doc_id, len((r.text or "").encode()) + 1, r.shard)
        for r in output_df.collect()
    ]
    assert_rows(
        assign_shards(records_df, slot_map).select("doc_id", "size", "shard"), expected
    )


def test_empty_input_distributes_slots_evenly(spark):
    records_df = measure(samples.make_documents_df(spark, []))
    slot_map = SlotMap.blank().rebalanced(records_df, 16)
    assert set(Counter(slot_map.shard_of).values()) == {256}
    assert assign_shards(records_df, slot_map).count() == 0


def test_row_numbering_avoids_partition_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = add_group_row_numbers(
        spark.range(20_000).withColumn("kind", F.lit(0)), "kind", 16, "number"
    )
    rows = to_tuples(numbered_df.select("number", F.spark_partition_id()))
    assert sorted(row_number for row_number, _ in rows) == list(range(20_000))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 4000


def test_sample_corpus_is_sharded_evenly_without_python_udfs(spark, corpus_dir):
    shards_df = jobs.document_shards(spark, corpus_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_file(corpus_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows(shards_df.select("doc_id", "size", "text_crc32"), expected)
    assert_shards_balanced(to_tuples(shards_df.select("shard", "slot", "size")), 16)
    plan = get_final_plan(shards_df)
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD"))
