"""Builders for small test tables. All IDs, messages and malformed strings are synthetic."""

import json
import math
import random
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.functions.time import DAY, HOUR, MICROSECOND, MINUTE, SECOND, WEEK
from shoptrail.schemas import (
    CATEGORIES,
    EVENT_SCHEMA,
    EVENT_TYPES,
    SILVER_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    WIRE_EVENT_SCHEMA,
)
from shoptrail.sources.topic import FolderTopic

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def at(time_of_day: str) -> datetime:
    """Return the UTC timestamp for a time of day on 1 January 2026."""
    return datetime.fromisoformat(f"2026-01-01T{time_of_day}+00:00")


def make_event(
    time: datetime | str | None, event_type: str | None = "view", **overrides
) -> dict:
    """Build a valid event with a unique ID, then apply any field overrides."""
    return {
        "event_id": uuid.uuid4().hex,
        "event_time": at(time) if isinstance(time, str) else time,
        "event_type": event_type,
        "user_id": "ann",
        "session_id": "s1",
        "product_id": "P1000",
        "category": "home",
        "price": 10.0,
    } | overrides


def window(
    start: datetime | str, category: str | None, event_count: int | None, avg_price=10.0
) -> dict:
    """Build a silver row for a five-minute window."""
    start = at(start) if isinstance(start, str) else start
    return {
        "time_window": {"start_time": start, "end_time": start + 5 * MINUTE},
        "category": category,
        "event_count": event_count,
        "avg_price": avg_price,
    }


def record(
    message: dict | bytes | None, offset: int = 0, partition: int = 0, sent=EPOCH
) -> dict:
    """Build a topic record whose payload is a JSON-encoded event, raw bytes or null."""
    if isinstance(message, dict):
        message = json.dumps(message, default=datetime.isoformat).encode()
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "events",
        "msg_time": sent,
        "msg_time_type": 0,
        "msg_key": None,
        "msg_value": message,
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_file(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def read_file(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def file_contents(folder: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the sink write and the commit."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class TopicFixture:
    """A file-backed topic that tests publish messages to between writer runs."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir()
        self.folder = folder
        self._spark = spark
        self._sent = 0

    def send(self, *messages: dict | bytes | None) -> None:
        records = [
            record(payload, self._sent + index)
            for index, payload in enumerate(messages)
        ]
        # Write a hidden file, which Spark ignores, then rename it so streams never read a partial file.
        staging_path = Path(
            write_file(self.folder / ".next", records, TOPIC_RECORD_SCHEMA)
        )
        staging_path.rename(self.folder / f"{self._sent}.parquet")
        self._sent += len(messages)

    def stream(self) -> DataFrame:
        return FolderTopic(str(self.folder)).stream(self._spark)


def write_data_folder(folder: Path, bronze=(), topic=(), silver=(), producer=()) -> str:
    write_file(folder / "bronze_events.parquet", bronze, EVENT_SCHEMA)
    write_file(folder / "topic_records.parquet", topic, TOPIC_RECORD_SCHEMA)
    write_file(folder / "silver_windows.parquet", silver, SILVER_SCHEMA)
    write_file(folder / "producer_events.parquet", producer, WIRE_EVENT_SCHEMA)
    return str(folder)


# Null, empty and blank strings, the NFC and NFD forms of a word, and two characters
# whose UTF-16 sort order differs from their code point order.
ODD_TEXTS = (None, "", " ", "caf\u00e9", "cafe\u0301", "\uff21", "\U0001d400")
ODD_PRICES = (None, 0.0, -3.5, 1.005, 12.345, 4000.0, 2e9, math.nan, math.inf)

# Deliberately malformed and edge-case payloads.
ODD_MESSAGES = (
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"17",
    b"plain words",
    b"\xff\xfe\x00",
    b'[{"event_id": "in an array"}]',
    b'{"event_id": "cut off", "price": 4.0',
    b'{"event_id": "one"}{"event_id": "two"}',
    b'{"event_id": "caf\xe9 in Latin-1"}',
    b'{"event_id": 7, "user_id": {"guest":true}, "category": null, "price": "3.5"}',
    b'{"EVENT_ID": "wrong case", "event_time": "soon", "price": [1]}',
    b'{"event_time": 1767225600, "price": 3}',
    b'{"event_time": "2026-03-08T10:00:00", "note": "a \\"quote\\": \\\\", "": false}',
    b'{"extra": 1, "tags": ["a", {"price": 1}], "extra": "twice"}',
)


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    """Write tables with many ties, boundary values, duplicates, nulls and other edge cases.

    Timestamps cluster around a daylight saving time transition, with a few near the Unix epoch.
    """
    rng = random.Random(seed)
    start = datetime(2026, 3, 8, 5, 0, tzinfo=UTC)

    def sample_value(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)

    def random_timestamp() -> datetime:
        base_time = sample_value(
            [start, start - WEEK, start - DAY], [start - 4 * WEEK, EPOCH - HOUR]
        )
        minutes = rng.choice([0, 1, 5, 9, 10, 30, 40, 60, 100, 130, 1140]) * MINUTE
        return (
            base_time
            + minutes
            + sample_value([timedelta()], [MICROSECOND, -MICROSECOND, 20 * SECOND])
        )

    def random_event() -> dict:
        return make_event(
            sample_value([random_timestamp()], [None, random_timestamp()]),
            sample_value(("view", "cart", *EVENT_TYPES), ("View", *ODD_TEXTS)),
            event_id=sample_value([f"e{rng.randrange(900)}"], ODD_TEXTS),
            user_id=sample_value(
                ["robot", "robot", "ann", f"u{rng.randrange(60)}"], ODD_TEXTS
            ),
            session_id=sample_value(
                ["endless", f"s{rng.randrange(90)}", f"s{rng.randrange(9)}"], ODD_TEXTS
            ),
            product_id=sample_value(
                ["P1000", f"P{rng.randrange(1000, 1006)}"], ("P1000\n", *ODD_TEXTS[:3])
            ),
            category=sample_value(
                CATEGORIES[:3], (" Home ", "BOOKS", "home\t", *ODD_TEXTS)
            ),
            price=sample_value([5.0, 20.0, 20.0, 80.0, 500.0], ODD_PRICES),
        )

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def to_message(row: dict) -> dict:
        tz = timezone(rng.choice([timedelta(), 5.5 * HOUR, -8 * HOUR]))
        event_time = row["event_time"]
        price = row["price"]
        return row | {
            "event_time": event_time and event_time.astimezone(tz),
            "price": price if price is not None and math.isfinite(price) else None,
        }

    burst = [
        make_event(start + 9 * MINUTE + 3 * i * SECOND, user_id="fast")
        for i in range(9, 32)
    ]
    bronze = add_duplicates(
        [random_event() for _ in range(900)]
        + burst
        + [dict.fromkeys(EVENT_SCHEMA.names)]
    )

    messages = add_duplicates(
        [to_message(random_event()) for _ in range(500)] + list(ODD_MESSAGES)
    )
    offsets = rng.sample(range(2**32 - 400, 2**32 + 400), len(messages))
    topic = []
    for offset, message in zip(offsets, messages):
        event_time = message["event_time"] if isinstance(message, dict) else None
        sent_at = max(event_time or start, start - DAY).replace(microsecond=0)
        sent_at += sample_value([0], [-7, 16, 400]) * MINUTE
        topic.append(record(message, offset, offset % 3 // 2, sent_at))

    def random_window() -> dict:
        window_start = (
            start
            - rng.randrange(24) * DAY
            + rng.choice([0, 5, 40, 45, 50, 80]) * MINUTE
        )
        row = window(
            window_start,
            sample_value(CATEGORIES[:3], ODD_TEXTS),
            sample_value([1, 2, 3], [None, 0, -2, 90]),
            sample_value([10.0, 12.5], [None, 0.0, -1.0]),
        )
        null_bounds = dict.fromkeys(["start_time", "end_time"])
        return row | {
            "time_window": sample_value([row["time_window"]], [None, null_bounds])
        }

    silver = add_duplicates([random_window() for _ in range(600)])
    producer = [
        make_event(None, category=sample_value(CATEGORIES, ODD_TEXTS[1:]))
        | {"price": sample_value([9.99], [1e-7, 1e21, -0.0])}
        | {
            "event_time": sample_value([random_timestamp().isoformat()], ["soon"]),
            "user_id": 'a "b" \\ \n\x01',
        }
        for _ in range(200)
    ]
    return write_data_folder(folder, bronze, topic, silver, producer)
