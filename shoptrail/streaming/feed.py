"""A stream together with the table that it keeps current."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.session import Settings
from shoptrail.sources.sinks import AVAILABLE_NOW_TRIGGER, Sink, Trigger
from shoptrail.streaming.writers import WriterGroup


@dataclass(frozen=True)
class Feed:
    """Streaming ``rows`` and their sink. Built again on the same folder, a feed resumes.

    ``stored`` is the table's schema if the sink reshapes the rows. ``settings`` are SQL settings
    for this stream alone. ``upstream`` are the feeds, first to last, whose output this one reads.
    """

    rows: DataFrame
    sink: Sink
    stored: StructType | None = None
    settings: Settings = field(default_factory=dict)
    upstream: Sequence["Feed"] = ()

    def start(self, trigger: Trigger = AVAILABLE_NOW_TRIGGER) -> StreamingQuery:
        """Start this stream alone, or resume it where its checkpoint is."""
        return self.sink.start(self.rows, trigger, self.settings)

    def read(self) -> DataFrame:
        """The table as the last committed batch left it."""
        return self.sink.read(self.rows.sparkSession, self.stored or self.rows.schema)

    def run(self, trigger: Trigger = AVAILABLE_NOW_TRIGGER) -> DataFrame:
        """Run all streams to their end, by default that of the backlog, and return the table."""
        with WriterGroup() as writers:
            for feed in (*self.upstream, self):
                # Draining covers only what is there at the start, so the feeds then take turns.
                if trigger == AVAILABLE_NOW_TRIGGER:
                    writers.wait()
                writers.add(feed.start(trigger))
            writers.wait()
        return self.read()
