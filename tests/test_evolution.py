"""Tests for bronze schema evolution, silver recovery, user erasure and star schema loads."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.cli import main
from shoptrail.functions.added_columns import (
    AddedColumn,
    decode_events_with_added_columns,
)
from shoptrail.functions.time import DAY
from shoptrail.lakehouse import Lakehouse
from shoptrail.operators.expectations import DataQualityError
from shoptrail.plans.maintenance.bronze import compact_by_date
from shoptrail.plans.maintenance.erasure import (
    IDENTIFIERS,
    ErasureResult,
    erase_dormant_users,
)
from shoptrail.plans.medallion.star import (
    DIMENSION_SCHEMAS,
    FACT_SCHEMA,
    StarSchema,
    gold_star_schema,
)
from shoptrail.schemas import (
    EVENT_SCHEMA,
    EVENT_FIELDS,
    SILVER_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from shoptrail.sources.sinks import AppendSink
from shoptrail.sources.tables import read_table
from shoptrail.streaming.ingest import IncompatibleSchemaError, start_bronze
from shoptrail.streaming.recovery import ADDED_COLUMNS
from tests.comparison import assert_rows, to_tuples, run_sql
from tests.samples import (
    at,
    make_event,
    file_contents,
    make_df,
    record,
    window,
    write_file,
)


def test_added_columns_accept_only_matching_types(spark):
    cases = [
        ({"device": " TV ", "consent": False}, (" TV ", False, None, None)),
        (
            {"tags": ["7", ""], "campaign": {"category": "x"}},
            (None, None, ["7", ""], "x"),
        ),
        (
            {"device": 7, "consent": "true", "tags": [], "campaign": "x"},
            (None, None, [], None),
        ),
        (
            {"consent": 1, "campaign": [{"category": "x"}], "device": ""},
            ("", None, None, None),
        ),
        ({"Device": "tv", "tags": ["a", 1], "campaign": {"category": 1}}, (None,) * 4),
        ({"tags": ["a", None], "device": None, "campaign": {}}, (None,) * 4),
        (
            {"tags": {"a": "b"}, "device": ["tv"], "consent": True},
            (None, True, None, None),
        ),
    ]
    messages = [
        json.dumps(body | {"price": n}).encode() for n, (body, _) in enumerate(cases)
    ]
    records = make_df(
        spark, map(record, [*messages, messages[0][:-1]]), TOPIC_RECORD_SCHEMA
    )
    actual = decode_events_with_added_columns(records, ADDED_COLUMNS).drop(
        *EVENT_FIELDS[:-1]
    )
    assert_rows(
        actual,
        [(None,) * 5, *((float(n), *added) for n, (_, added) in enumerate(cases))],
    )


def test_bronze_allows_only_additive_schema_changes(spark, inbox, tmp_path):
    sink = AppendSink.under(str(tmp_path / "bronze"))
    device = ADDED_COLUMNS[0]
    inbox.send(make_event("00:00", event_id="old", device="tv"))
    start_bronze(inbox.stream(), sink).awaitTermination()
    before = file_contents(sink.path)

    inbox.send(make_event("00:01", event_id="new", device="tv"))
    start_bronze(inbox.stream(), sink, added=[device]).awaitTermination()
    assert before.items() < file_contents(sink.path).items()
    stored = spark.read.parquet(sink.path, mergeSchema=True).select(
        "event_id", "device"
    )
    assert_rows(stored, [("old", None), ("new", "tv")])
    assert sink.read(spark, EVENT_SCHEMA).dropna().count() == 2
    for incompatible_columns in ([], [AddedColumn("device", "device", "long")]):
        with pytest.raises(IncompatibleSchemaError, match="device"):
            start_bronze(inbox.stream(), sink, added=incompatible_columns)


def test_silver_recovered_from_bronze_matches_uninterrupted_run(spark, inbox, tmp_path):
    lakehouse = Lakehouse.under(str(tmp_path / "lake"))
    common_args = [
        "--topic",
        str(inbox.folder),
        "--lakehouse",
        str(tmp_path / "lake"),
        "--drain",
    ]
    recover_args = ["recover", *common_args, "--output", str(tmp_path / "new")]
    inbox.send(make_event("00:01"), make_event("00:16"), make_event("00:21"))
    assert main(["stream", *common_args]) == 0
    with pytest.raises(SystemExit, match="intact"):
        main(recover_args)

    # Corrupt the state store and simulate expiry of the topic's earliest records.
    for file in Path(lakehouse.silver.checkpoint).glob("state/0/*/[0-9]*"):
        file.write_text("made-up damage")
    (inbox.folder / "0.parquet").unlink()
    inbox.send(
        make_event("00:02"),
        make_event("00:07"),
        make_event("00:17", price=20.0),
        make_event("00:30"),
    )
    for _ in range(2):
        assert main(recover_args) == 0
        expected = [window("00:00", "home", 1), window("00:15", "home", 2, 15.0)]
        silver = AppendSink.under(str(tmp_path / "new")).read(spark, SILVER_SCHEMA)
        assert_rows(silver, [tuple(row.values()) for row in expected])
    assert lakehouse.bronze.read(spark, EVENT_SCHEMA).count() == 7


def test_erases_only_dormant_users_and_their_anonymous_rows(spark, tmp_path):
    erased = [
        *[make_event("11:59:59.999999")] * 2,
        make_event("00:00", session_id=""),
        make_event(None, user_id="undated", session_id=None),
        *(make_event("13:00", user_id=missing_id) for missing_id in (None, "")),
    ]
    retained = [
        make_event("00:00", user_id="bob"),
        make_event("12:00", user_id="bob", session_id="s2"),
        *(
            make_event("00:00", user_id=None, session_id=session)
            for session in ("s2", "", None)
        ),
    ]
    table = str(tmp_path / "bronze")
    compact_by_date(
        spark,
        write_file(tmp_path / "all.parquet", erased + retained, EVENT_SCHEMA),
        table,
    )
    expected = [*(row | dict.fromkeys(IDENTIFIERS) for row in erased), *retained]
    for expected_result in (ErasureResult(users=2, rows=6), ErasureResult(0, 0)):
        assert erase_dormant_users(spark, table, at("12:00")) == expected_result
        assert_rows(
            read_table(spark, table, EVENT_SCHEMA),
            [tuple(row.values()) for row in expected],
        )
    assert not any(b"undated" in content for content in file_contents(table).values())


def test_surrogate_keys_are_stable_across_dimension_updates(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    first = make_event("12:00", user_id="bob")
    earlier = make_event(at("00:00") - DAY, user_id="bob", category="books")
    second_batch = [first, earlier, earlier, make_event(None, product_id=None)]
    second_batch.append(make_event("13:00", user_id=None, category=None))
    star.load(make_df(spark, [first]))
    columns = (
        "user_key",
        "product_key",
        "date_key",
        "user_first_seen",
        "product_category",
    )
    expected = [
        (1, 1, 20260101, earlier["event_time"], "books"),
        (1, 1, 20251231, earlier["event_time"], "books"),
        (2, 0, 0, None, None),
        (0, 1, 20260101, None, "books"),
    ]
    for _ in range(2):
        star.load(make_df(spark, second_batch))
        assert_rows(star.events().select(*columns), expected)

    star.table("users").filter(F.col("user_key") == 1).write.parquet(
        f"{tmp_path}/users", "append"
    )
    with pytest.raises(DataQualityError, match="exactly one of users"):
        star.check()


def with_read_counter(df, accumulator):
    """Wrap a DataFrame so that every row read increments the accumulator."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_load_scans_events_twice_and_check_scans_facts_once(
    spark, tmp_path, monkeypatch
):
    star = StarSchema(spark, str(tmp_path))
    get_table = StarSchema.table
    events = make_df(spark, [make_event("12:00", user_id=f"u{i}") for i in range(10)])
    reads = {
        name: spark.sparkContext.accumulator(0)
        for name in ("events", "facts", *DIMENSION_SCHEMAS)
    }
    star.load(with_read_counter(events, reads["events"]))
    monkeypatch.setattr(
        StarSchema,
        "table",
        lambda self, name: with_read_counter(get_table(self, name), reads[name]),
    )
    star.check()
    assert (reads["events"].value, reads["facts"].value) == (20, 10)


def test_load_of_edge_case_rows_is_retryable_after_facts_are_written(
    spark, tmp_path, monkeypatch
):
    star = StarSchema(spark, str(tmp_path))
    empty_ids = make_event("12:00", user_id="", product_id="")
    same_ids = make_event(None, user_id="x", product_id="x", category="")
    events = make_df(spark, [empty_ids, same_ids, dict.fromkeys(EVENT_FIELDS)] * 2)
    star.load(events.limit(0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "shoptrail.plans.medallion.star._usual_categories", lambda facts: 1 / 0
        )
        star.load(events)
    star.check()

    star.load(events)
    assert_rows(
        star.table("users"), [(0, None, None), (1, "", at("12:00")), (2, "x", None)]
    )
    assert_rows(
        star.table("products"), [(0, None, None), (1, "", "home"), (2, "x", "")]
    )
    assert_rows(star.table("dates").select("date_key"), [(0,), (20260101,)])
    keys = star.table("facts").select("user_key", "product_key", "date_key")
    assert_rows(keys, [(1, 1, 20260101), (2, 2, 0), (0, 0, 0)])


def test_foreign_keys_match_only_their_own_dimension(spark, tmp_path):
    facts = [
        {"user_key": 0, "product_key": key, "date_key": 0} for key in (0, 1, 1, None)
    ]
    users = [{"user_key": key} for key in range(2)]
    write_file(
        tmp_path / "facts/part-0.parquet", facts, StructType.fromDDL(FACT_SCHEMA)
    )
    write_file(
        tmp_path / "users/part-0.parquet",
        users,
        StructType.fromDDL(DIMENSION_SCHEMAS["users"]),
    )
    with pytest.raises(DataQualityError, match="^2 keys .* exactly one of products"):
        StarSchema(spark, str(tmp_path)).check()


def test_star_schema_contains_each_distinct_event_once(spark, data_dir):
    sql = """
        WITH facts AS (SELECT DISTINCT * FROM bronze_events),
        counted AS (FROM facts SELECT *, count(category) OVER (PARTITION BY product_id, category) n)
        SELECT * EXCLUDE n, coalesce(strftime(event_time, '%Y%m%d')::INT, 0),
            min(event_time) FILTER (user_id IS NOT NULL) OVER (PARTITION BY user_id),
            first(if(product_id IS NULL, NULL, category))
                OVER (PARTITION BY product_id ORDER BY n DESC, category)
        FROM counted
    """
    star = gold_star_schema(spark, data_dir).toArrow()
    assert_rows(
        star.drop(["user_key", "product_key"]), to_tuples(run_sql(sql, data_dir))
    )
    for name in ("user", "product"):
        key_pairs = set(to_tuples(star.select([f"{name}_id", f"{name}_key"])))
        assert (
            len(key_pairs) == len(dict(key_pairs)) == len({key for _, key in key_pairs})
        )
        assert all(
            key == 0 if natural_key is None else key > 0
            for natural_key, key in key_pairs
        )
