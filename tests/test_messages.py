"""Tests for the wire format. All messages are synthetic, and some are intentionally malformed."""

import json

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.messages import decode_events, encode_event
from shoptrail.plans.audits.topic import profile_payload_fields
from shoptrail.schemas import EVENT_SCHEMA, EVENT_FIELDS, TOPIC_RECORD_SCHEMA
from shoptrail.sources import dataset
from shoptrail.streaming.quarantine import get_accepted_events, get_rejected_records
from tests.comparison import assert_rows, get_final_plan
from tests.samples import at, make_event, make_df, record

# Malformed messages that would be well-formed if wrapped in a JSON envelope.
JSON_INJECTION_PAYLOADS = (
    b'{"event_id":"a","category":"home"},"price":5',
    b'7,"body":{"event_id":"b"}',
    b'{"event_id":"c"},"complete":true} junk',
    b'{"event_id":"d"},{"complete":true}] junk',
    b'{"event_id":"e"},{"event_id":"f"}',
    b'{"event_id":"g"}]',
    b'{"event_id":"h","tags":[1',
)
# Pairs of (message, expected non-null columns after decoding).
CASES = [
    (
        b'{"event_time": "2026-01-01T00:01:02.123456+00:00"}',
        {"event_time": at("00:01:02.123456")},
    ),
    (
        b'{"event_time": "2026-01-01T00:01:02.123456789Z"}',
        {"event_time": at("00:01:02.123456")},
    ),
    (b'{"event_time": "2026-01-01T05:31:02+05:30"}', {"event_time": at("00:01:02")}),
    (b'{"event_time": "2025-12-31T16:01:02.5-0800"}', {"event_time": at("00:01:02.5")}),
    (b'{"event_time": "2026-01-01T12:00Z"}', {"event_time": at("12:00")}),
    (b'{"event_time": "2026-01-01T12:00:00,5Z"}', {"event_time": at("12:00:00.5")}),
    (b'{"event_time": "20260101T130102+0100"}', {"event_time": at("12:01:02")}),
    (b'{"event_time": "2026-01-01T17-01"}', {"event_time": at("18:00")}),
    (b'{"event_time": "2026-01-01Z", "price": 1}', {"price": 1.0}),
    (b'{"event_time": "2026-01-01T00:01:02", "price": 1}', {"price": 1.0}),
    (b'{"event_time": "2026-02-30T00:00:00Z", "price": 1}', {"price": 1.0}),
    (b'{"event_time": "nope", "event_id": "a"}', {"event_id": "a"}),
    (b'{"event_time": 1767225600, "event_id": "a"}', {"event_id": "a"}),
    (b'{"price": -1.5e2}', {"price": -150.0}),
    (b'{"price": "3.5", "event_id": "a"}', {"event_id": "a"}),
    (b'{"price": "NaN", "event_id": "a"}', {"event_id": "a"}),
    (b'{"price": {"amount": 1}, "event_id": "a"}', {"event_id": "a"}),
    (b'{"event_id": 7, "user_id": {"a":1}}', {"event_id": "7", "user_id": '{"a":1}'}),
    (b'{"event_id": 1e3, "price": 1e3}', {"event_id": "1e3", "price": 1000.0}),
    (
        b'{"x": "\\" 1", "user_id": -123456789012345678.10}',
        {"user_id": "-123456789012345678.10"},
    ),
    (
        b'{"user_id": [1.50,"2"], "category": "3.0"}',
        {"user_id": '[1.50,"2"]', "category": "3.0"},
    ),
    (b'{"category": " Home ", "user_id": ""}', {"category": " Home ", "user_id": ""}),
    (b'{"category": "caf\\u00e9", "user_id": null}', {"category": "café"}),
    (b'{"EVENT_ID": "a", "extra": {"price": 1}}', {}),
    (b' {"event_id": "a", "complete": false, "body": 1}\n', {"event_id": "a"}),
    (b'{"event_id": "a", "price": 4.0', {}),
    (b'{"event_id": "a", "extra": {"b": 1}', {}),
    (b'{"event_id": "a"} and more', {}),
    (b'{"event_id": "a"}}', {}),
    *((message, {}) for message in JSON_INJECTION_PAYLOADS),
    (b'{"event_id": "a"}{"event_id": "b"}', {}),
    (b'{"event_id": "caf\xe9"}', {}),
    (b"{'event_id': 'a'}", {}),
    (b'[{"event_id": "a"}, {"event_id": "b"}]', {}),
    (b"5", {}),
    (b"", {}),
    (None, {}),
]


@pytest.fixture(scope="module")
def decoded(spark):
    records = [record(message, offset) for offset, (message, _) in enumerate(CASES)]
    events = decode_events(
        make_df(spark, records, TOPIC_RECORD_SCHEMA), keep=["msg_offset"]
    )
    rows = events.toArrow().to_pylist()
    assert len(rows) == len(CASES)
    return {row.pop("msg_offset"): row for row in rows}


@pytest.mark.parametrize(
    "offset", range(len(CASES)), ids=lambda offset: repr(CASES[offset][0])
)
def test_message_decodes_to_expected_fields(decoded, offset):
    assert decoded[offset] == dict.fromkeys(EVENT_FIELDS) | CASES[offset][1]


def test_json_injection_is_quarantined_and_excluded_from_field_profile(spark):
    records = make_df(
        spark,
        map(record, [*JSON_INJECTION_PAYLOADS, b'{"whole": 1}']),
        TOPIC_RECORD_SCHEMA,
    )
    rejected = get_rejected_records(records).select("msg_value", "reason")
    assert_rows(
        rejected, [(message, "malformed") for message in JSON_INJECTION_PAYLOADS]
    )
    assert get_accepted_events(records).count() == 1
    assert_rows(
        profile_payload_fields(records).select("field_name", "json_type"),
        [("whole", "number")],
    )


def test_encode_decode_round_trip(spark):
    events = [
        make_event(
            "00:00:00.000001", category='"quoted" \\ \n \U0001d400', price=0.1 + 0.2
        ),
        make_event(None, None, user_id="", price=None),
    ]
    decoded = decode_events(
        make_df(spark, events).select(encode_event().alias("msg_value"))
    )
    assert decoded.dtypes == make_df(spark, [], EVENT_SCHEMA).dtypes
    assert_rows(decoded, [tuple(row.values()) for row in events])


def test_encoding_keeps_null_fields_and_writes_utc(spark):
    row = make_event("12:00:00.000001", category=None)
    message = json.loads(make_df(spark, [row]).select(encode_event()).first()[0])
    assert message == row | {"event_time": "2026-01-01T12:00:00.000001+00:00"}


def test_filters_do_not_reparse_json(spark, awkward_dir):
    events = decode_events(dataset.topic(awkward_dir).read(spark))
    plan = get_final_plan(
        events.filter(F.isnotnull("event_time") & (F.col("price") > 5))
    )
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<msg_value:binary>" in plan
