"""Replay an archive in incremental deliveries, so a writer can stop and resume between them."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.sources.files import Folder
from shoptrail.sources.tables import stream_table


class Replay:
    """Partitions an archive by an integer ``delivery_id`` and delivers the partitions in order.

    The archive is copied to ``root`` once; delivering a partition only renames its directory.
    """

    def __init__(self, archive: DataFrame, delivery_id: Column, root: str) -> None:
        self._spark = archive.sparkSession
        self._schema = archive.schema
        self._waiting = f"{root}/waiting"
        self._delivered = f"{root}/delivered"
        with_delivery_id = archive.withColumn("delivery", delivery_id)
        with_delivery_id.write.partitionBy("delivery").parquet(self._waiting)
        # Seed the source with an empty file so a writer commits a batch even for an empty archive.
        archive.limit(0).write.parquet(self._delivered)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        return stream_table(self._spark, self._delivered, self._schema)

    def deliveries(self) -> Iterator[int]:
        """Deliver one pending partition per iteration and yield its delivery ID."""
        partition_names = Folder(self._spark, self._waiting).find("delivery=*")
        for delivery_id in sorted(
            int(name.partition("=")[2]) for name in partition_names
        ):
            self.deliver(delivery_id)
            yield delivery_id

    def deliver(self, delivery_id: int) -> Folder:
        """Deliver one partition, if it exists, and return its destination directory."""
        pending_dir = Folder(self._spark, f"{self._waiting}/delivery={delivery_id}")
        delivered_dir = Folder(self._spark, f"{self._delivered}/{delivery_id}")
        if pending_dir.exists():
            pending_dir.move_to(delivered_dir.uri)
        return delivered_dir

    def deliver_rest(self) -> list[int]:
        """Deliver all pending partitions and return their delivery IDs."""
        return list(self.deliveries())


def assign_shuffled_deliveries(*key_columns: str, num_deliveries: int = 3) -> Column:
    """Assign rows to deliveries by key hash to simulate worst-case out-of-order arrival."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(num_deliveries))
