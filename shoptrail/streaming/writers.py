"""Supervising the streaming writers of one job."""

import logging
import math
import time
from datetime import timedelta
from typing import Self

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2
_REPORT_SECONDS = 30


class WriterGroup:
    """A context whose writers all stop when it is left, so that none outlives another's failure."""

    def __init__(self) -> None:
        self._writers: list[StreamingQuery] = []
        self._last_report = time.monotonic()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        for writer in self._writers:
            writer.stop()
        self._report()

    def add(self, writer: StreamingQuery) -> None:
        self._writers.append(writer)

    def wait(self, timeout: timedelta | None = None) -> bool:
        """Wait for all writers to finish; False on timeout. The first failure is raised at once.

        Unlike the session's awaitAnyTermination, this is not disturbed by unrelated streams.
        """
        deadline = (
            math.inf if timeout is None else time.monotonic() + timeout.total_seconds()
        )
        pending = self._writers
        while pending and time.monotonic() < deadline:
            pending = [
                writer
                for writer in pending
                if not writer.awaitTermination(_POLL_SECONDS)
            ]
            if time.monotonic() > self._last_report + _REPORT_SECONDS:
                self._report()
        return not pending

    def _report(self) -> None:
        self._last_report = time.monotonic()
        if log.isEnabledFor(logging.INFO):
            for progress in filter(
                None, (writer.lastProgress for writer in self._writers)
            ):
                log.info("%s", _format_progress(progress))


def _format_progress(progress: StreamingQueryProgress) -> str:
    """One line on a batch. The watermark and the state explain a table that seems to lag."""
    parts = [f"batch {progress.batchId} read {progress.numInputRows} records"]
    if progress.stateOperators:
        held = sum(operator.numRowsTotal for operator in progress.stateOperators)
        late = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        parts += [f"{held} groups in state", f"{late} dropped as late"]
    if "watermark" in progress.eventTime:
        parts.append(f"watermark {progress.eventTime['watermark']}")
    return f"{progress.sink.description}: {', '.join(parts)}"
