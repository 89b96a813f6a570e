"""Publish events to the topic."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.messages import encode_event, message_text, with_parsed_body
from shoptrail.sources import dataset
from shoptrail.sources.topic import FolderTopic, Topic
from shoptrail.sources.workspace import new_workspace


def publish(events: DataFrame, topic: Topic) -> None:
    """Publish each event as a separate JSON message.

    Messages have no key, so a high-volume user's events are spread across all partitions.
    """
    topic.publish(events.select(encode_event().alias("msg_value")))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the producer events and return each stored message with its parsed fields."""
    topic = FolderTopic(new_workspace(spark, "topic"))
    publish(dataset.producer_events(spark, data_dir), topic)
    return with_parsed_body(topic.read(spark)).select(
        "body.*", message_text().alias("message")
    )
