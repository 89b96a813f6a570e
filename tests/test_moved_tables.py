"""Tests that streaming sink tables stay readable after their directory is moved or copied."""

import shutil

import pytest

from shoptrail.lakehouse import Lakehouse
from shoptrail.plans.medallion.gold import refresh_gold
from shoptrail.plans.medallion.quality import check_silver
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources.commit_log import resolve_committed_paths
from shoptrail.sources.sinks import AppendSink
from shoptrail.sources.tables import stream_silver
from shoptrail.streaming.ingest import ingest, start_bronze
from tests.comparison import assert_rows
from tests.samples import make_event


@pytest.mark.parametrize("relocate", [shutil.move, shutil.copytree])
def test_relocated_sink_preserves_committed_rows(
    spark, inbox, tmp_path, configure, relocate
):
    configure({"spark.sql.streaming.fileSink.log.compactInterval": "2"})
    old_root = tmp_path / "old home"
    new_root = tmp_path / "new home"

    def ingest_and_read(root, *event_ids):
        sink = AppendSink.under(str(root))
        for event_id in event_ids:
            inbox.send(make_event("00:00", event_id=event_id))
            start_bronze(inbox.stream(), sink).awaitTermination()
        return sink.read(spark, EVENT_SCHEMA).select("event_id")

    assert_rows(ingest_and_read(old_root, "a", "b", "c"), zip("abc"))
    assert resolve_committed_paths(spark, f"{old_root}/table") == [f"{old_root}/table"]

    # Simulate a truncated data file left by a crashed task.
    (old_root / "table" / "part-00000-unfinished.parquet").write_bytes(b"PAR1")
    relocate(old_root, new_root)
    assert_rows(ingest_and_read(new_root), zip("abc"))
    assert_rows(ingest_and_read(new_root, "d"), zip("abcd"))


def test_gold_refreshes_from_relocated_silver(spark, inbox, tmp_path):
    inbox.send(make_event("00:01"), make_event("00:02"), make_event("00:20"))
    ingest(inbox.stream(), Lakehouse.under(str(tmp_path / "writer")))
    lakehouse = Lakehouse.under(str((tmp_path / "writer").rename(tmp_path / "reader")))

    assert check_silver(spark, lakehouse.silver.path).passed
    assert_rows(
        refresh_gold(spark, lakehouse.silver.path, lakehouse.gold).table, [("home", 2)]
    )
    with pytest.raises(ValueError, match="another location"):
        stream_silver(spark, lakehouse.silver.path)
