"""Tests for publishing to and consuming from folder and Kafka topics."""

import json

import pytest
from pyspark.sql import datasource

from shoptrail.functions.messages import decode_events
from shoptrail.schemas import EVENT_SCHEMA, EVENT_FIELDS, TOPIC_RECORD_SCHEMA
from shoptrail.sources.sinks import AppendSink
from shoptrail.sources.topic import FolderTopic, KafkaTopic
from shoptrail.streaming.ingest import start_bronze
from shoptrail.streaming.publish import publish, publish_events
from tests.comparison import assert_rows
from tests.samples import make_event, make_df, read_file


def test_every_event_is_published_unchanged(spark, data_dir):
    source_by_id = {
        row["event_id"]: row for row in read_file(data_dir, "producer_events")
    }
    published = publish_events(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["event_id"] for row in published) == sorted(source_by_id)
    for row in published:
        message = json.loads(row.pop("message"))
        assert tuple(message) == EVENT_FIELDS
        assert message == row == source_by_id[row["event_id"]]


def test_folder_topic_records_have_null_keys_and_unique_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        publish(
            make_df(spark, [make_event("00:00") for _ in range(10)]).repartition(3),
            topic,
        )
    records = topic.read(spark).collect()
    assert (
        len({(row.msg_partition, row.msg_offset) for row in records})
        == len(records)
        == 20
    )
    assert {row.msg_key for row in records} == {None}


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """Register a fake data source with the options and schema of Spark's Kafka connector.

    Return its bootstrap servers value: a folder with one message log file per topic.
    """

    def get_log_path(options, topic_option):
        return f"{options['kafka.bootstrap.servers']}/{options[topic_option]}"

    def read_records(options):
        with open(get_log_path(options, "subscribe"), "rb") as log:
            lines = log.read().splitlines()
        return [
            (None, line, options["subscribe"], 3, offset, None, 0)
            for offset, line in enumerate(lines)
        ]

    class Reader(datasource.DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            return iter(read_records(self.options))

    class StreamReader(datasource.SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            starting_offsets = {
                "earliest": 0,
                "latest": len(read_records(self.options)),
            }
            return {"next": starting_offsets[self.options["startingOffsets"]]}

        def read(self, start):
            log_records = read_records(self.options)
            return iter(log_records[start["next"] :]), {"next": len(log_records)}

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.options)[start["next"] : end["next"]])

    class Writer(datasource.DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            with open(get_log_path(self.options, "topic"), "ab") as log:
                for row in rows:
                    assert list(row.asDict()) == ["value"]
                    log.write(row.value + b"\n")
            return datasource.WriterCommitMessage()

    class Connector(datasource.DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Connector)
    monkeypatch.setattr("shoptrail.sources.topic.KAFKA_FORMAT", Connector.name())
    return str(tmp_path)


def test_kafka_topic_records_match_folder_topic_format(spark, broker):
    topic = KafkaTopic(broker, "clicks")
    event = make_event("00:00")
    publish(make_df(spark, [event]), topic)
    records = topic.read(spark)
    assert records.schema == TOPIC_RECORD_SCHEMA
    decoded_df = decode_events(records, keep=["topic", "msg_partition", "msg_offset"])
    assert_rows(decoded_df, [("clicks", 3, 0, *event.values())])


@pytest.mark.parametrize(
    ("offsets", "expected"), [("earliest", {"old", "new"}), ("latest", {"new"})]
)
def test_kafka_stream_respects_starting_offsets(
    spark, broker, tmp_path, offsets, expected
):
    topic = KafkaTopic(broker, "clicks", offsets)
    sink = AppendSink.under(str(tmp_path / "bronze"))
    publish(make_df(spark, [make_event("00:00", event_id="old")]), topic)
    query = start_bronze(
        topic.stream(spark), sink, {"processingTime": "100 milliseconds"}
    )
    try:
        query.processAllAvailable()
        publish(make_df(spark, [make_event("00:01", event_id="new")]), topic)
        query.processAllAvailable()
    finally:
        query.stop()
    assert {
        row.event_id for row in sink.read(spark, EVENT_SCHEMA).collect()
    } == expected
