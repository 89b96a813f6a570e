"""Sharding by fixed virtual slots.

Each record is hashed to one of thousands of fixed slots. A small persisted map assigns slots to
shards based on their size in bytes. Rebalancing updates the map and saves it as a new version, so
only the records in reassigned slots have to move.

Records are hashed by text, which colocates duplicates in one shard. A skewed slot that exceeds the
target shard size is marked as ``spread``, and its records are rehashed with their ids as a salt.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.numbering import add_group_row_numbers
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER
from shoptrail.sources.workspace import stage

NUM_SLOTS = 4096
BALANCE_TOLERANCE = 0.01

_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. ``spread`` lists the skewed slots that are salted."""

    version: int
    shards: int
    shard_of: tuple[int, ...]
    spread: tuple[int, ...] = ()

    @classmethod
    def blank(cls, num_slots: int = NUM_SLOTS) -> "SlotMap":
        """Return the initial map (version 0), with every slot unassigned."""
        return cls(0, 0, (_UNASSIGNED,) * num_slots)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest complete one."""
        if version is None:
            names = Folder(spark, path).find("version=*")
            complete = [
                n for n in names if Folder(spark, f"{path}/{n}").holds(SUCCESS_MARKER)
            ]
            if not complete:
                raise FileNotFoundError(f"{path} holds no slot map")
            version = max(int(name.removeprefix("version=")) for name in complete)
        rows = sorted(spark.read.parquet(f"{path}/version={version}").collect())
        salted_slots = tuple(row.slot for row in rows if row.spread)
        return cls(
            version, rows[0].shards, tuple(row.shard for row in rows), salted_slots
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this version alongside earlier ones. Existing versions are never overwritten."""
        slot = F.col("id").cast("int")
        slots_df = spark.range(len(self.shard_of), numPartitions=1).select(
            slot.alias("slot"),
            self.shard(slot).alias("shard"),
            slot.isin(*self.spread).alias("spread"),
            F.lit(self.shards).alias("shards"),
        )
        slots_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{path}/version={self.version}"
        )

    def slot(self, doc_id: Column, text_hash: Column) -> Column:
        """Return a record's slot, salting the hash with ``doc_id`` for skewed slots."""
        base_slot = F.pmod(text_hash, len(self.shard_of))
        salted_slot = F.pmod(
            F.xxhash64(text_hash, doc_id.cast("long")), len(self.shard_of)
        )
        return (
            F.when(base_slot.isin(*self.spread), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self, slot: Column) -> Column:
        """Look up a slot's shard in a constant array."""
        return F.from_json(F.lit(json.dumps(self.shard_of)), "array<int>")[slot]

    def rebalanced(
        self,
        records_df: DataFrame,
        num_shards: int,
        tolerance: float = BALANCE_TOLERANCE,
    ) -> "SlotMap":
        """Return the next version, balancing bytes across ``num_shards`` shards.

        ``records_df`` is the output of `measure`. Slots are reassigned only if their shard was
        removed, or as needed to bring the gap between the largest and smallest shards within
        ``tolerance``, a fraction of the mean shard size.
        """
        if not 1 <= num_shards <= len(self.shard_of):
            raise ValueError(
                f"{len(self.shard_of)} slots cannot make {num_shards} shards"
            )
        new_map = replace(self, version=self.version + 1, shards=num_shards)
        sizes = new_map._bytes_per_slot(records_df)
        total_bytes = sum(sizes)
        if skewed := {
            slot for slot, size in enumerate(sizes) if size * num_shards > total_bytes
        }:
            new_map = replace(new_map, spread=tuple(sorted(skewed.union(self.spread))))
            sizes = new_map._bytes_per_slot(records_df)
        return replace(
            new_map,
            shard_of=_rebalance_slots(self.shard_of, sizes, num_shards, tolerance),
        )

    def _bytes_per_slot(self, records_df: DataFrame) -> list[int]:
        slot = self.slot(F.col("doc_id"), F.col("text_hash"))
        sizes = dict(records_df.groupBy(slot).agg(F.sum("size")).collect())
        return [sizes.get(slot, 0) for slot in range(len(self.shard_of))]


def measure(documents_df: DataFrame) -> DataFrame:
    """Stage ``doc_id``, ``size``, ``text_crc32`` and ``text_hash`` for each ``(doc_id, text)`` row.

    ``size`` is the text's UTF-8 byte length plus one. Null text is treated as empty. Duplicate rows
    and rows with null ids are kept, and other columns are ignored. Texts are never split,
    regardless of length. Empty input produces an empty result.
    """
    return stage(
        documents_df.select(
            "doc_id",
            (F.octet_length(_text_as_binary()).cast("long") + 1).alias("size"),
            F.crc32(_text_as_binary()).alias("text_crc32"),
            F.xxhash64(_text_as_binary()).alias("text_hash"),
        )
    )


def assign_shards(records_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a gapless per-shard ``position`` to `measure` output."""
    slot = slot_map.slot(F.col("doc_id"), F.col("text_hash"))
    assigned_df = records_df.withColumns(
        {"virtual_slot": slot, "shard": slot_map.shard(slot)}
    )
    return add_group_row_numbers(assigned_df, "shard", slot_map.shards, "position")


def find_moved_records(
    records_df: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the `measure` records that change shards, with ``old_shard`` and ``new_shard``."""
    before, after = (
        m.shard(m.slot(F.col("doc_id"), F.col("text_hash"))) for m in (old_map, new_map)
    )
    return records_df.withColumns({"old_shard": before, "new_shard": after}).filter(
        before != after
    )


def write_shards(documents_df: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents to a new directory, partitioned by ``shard``.

    Any existing ``shard`` column is replaced. Large shards are written by multiple tasks.
    """
    shard = slot_map.shard(
        slot_map.slot(F.col("doc_id"), F.xxhash64(_text_as_binary()))
    )
    sharded_df = documents_df.withColumn("shard", shard).hint("rebalance", "shard")
    sharded_df.write.partitionBy("shard").parquet(path)


def _text_as_binary() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _rebalance_slots(
    assignments: Sequence[int], sizes: Sequence[int], num_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Place unassigned slots, largest first, then greedily move slots to the least loaded shard."""
    slots_by_shard: list[set[int]] = [set() for _ in range(num_shards)]
    loads = [0] * num_shards

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        loads[shard] += sizes[slot]

    unassigned = {
        slot for slot, shard in enumerate(assignments) if not 0 <= shard < num_shards
    }
    for slot in set(range(len(sizes))) - unassigned:
        assign_slot(slot, assignments[slot])
    for slot in sorted(unassigned, key=lambda slot: (-sizes[slot], slot)):
        assign_slot(slot, loads.index(min(loads)) if sizes[slot] else slot % num_shards)

    mean_load = sum(sizes) / num_shards
    sources = set(range(num_shards))
    while sources:
        source, target = max(
            sources, key=lambda shard: (loads[shard], shard)
        ), loads.index(min(loads))
        gap = loads[source] - loads[target]
        if gap <= tolerance * mean_load:
            break
        candidates = [slot for slot in slots_by_shard[source] if 0 < sizes[slot] < gap]
        if not candidates:
            sources.remove(source)
            continue
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        slot = min(candidates, key=lambda slot: (abs(sizes[slot] - ideal_size), slot))
        slots_by_shard[source].remove(slot)
        loads[source] -= sizes[slot]
        assign_slot(slot, target)

    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return tuple(shard_by_slot[slot] for slot in range(len(sizes)))
