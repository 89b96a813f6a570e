"""Tests for expectations, per-layer data quality checks, and the gold refresh job."""

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoptrail.cli import main
from shoptrail.operators import expectations as expect
from shoptrail.plans.audits.silver import silver_inspect
from shoptrail.plans.medallion.gold import refresh_gold, refresh_gold_from_valid_rows
from shoptrail.plans.medallion.quality import check_gold, check_silver
from shoptrail.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from shoptrail.sources.tables import create_literal_df, read_silver, stream_silver
from shoptrail.streaming.totals import gold_feed
from tests.comparison import assert_rows, get_final_plan, to_tuples, run_sql
from tests.samples import at, make_event, file_contents, make_df, window, write_file


def test_suite_evaluates_all_expectations_in_single_scan(spark):
    rows = [
        ("a", 5.0),
        ("a", 500.0),
        ("ab", 4.99),
        ("", math.nan),
        (None, None),
        ("a\n", 6.0),
    ]
    df = create_literal_df(spark, rows, "name string, price double")
    suite = [
        expect.row_count_between("enough", minimum=6),
        expect.row_count_between("few", maximum=5),
        expect.not_null("filled", "name"),
        expect.values_between("in_range", "price", 5, 500),
        expect.values_between("positive", "price", minimum=0),
        expect.values_in("known", "name", ["a", ""]),
        expect.values_match("one_letter", "name", "a|b"),
        expect.unique("once", "name"),
    ]
    report = expect.evaluate(df, suite)
    failures = {
        "few": 6,
        "filled": 1,
        "in_range": 2,
        "known": 2,
        "one_letter": 3,
        "once": 1,
    }
    assert expect.ValidationResult.of("table", report) == expect.ValidationResult(
        "table", 6, failures
    )
    assert get_final_plan(report).count("Scan") == 1


def test_empty_table_fails_row_count_and_missing_table_raises(spark, tmp_path):
    assert check_silver(spark, str(tmp_path)).failures == {"row_count_min": 0}
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        check_silver(spark, str(tmp_path / "missing"))


def test_missing_column_is_reported_and_gold_is_unchanged(spark, tmp_path, capsys):
    silver = tmp_path / "silver.parquet"
    gold = str(tmp_path / "gold")
    refresh_args = ["gold", "--silver", str(silver), "--gold", gold]
    write_file(silver, [window("00:00", "home", None)], SILVER_SCHEMA)
    assert main(refresh_args) == 0
    before = file_contents(gold)

    write_file(
        silver, [window("00:00", "books", 2)], SILVER_SCHEMA[:2].add("events", "long")
    )
    commands = [
        ["check", "silver", "--table", str(silver)],
        refresh_args,
        [*refresh_args, "--quarantine", str(tmp_path / "aside")],
    ]
    for command in commands:
        assert main(command) == 1
        assert "has no column event_count" in capsys.readouterr().err
    assert file_contents(gold) == before


def test_reads_silver_with_native_spark_window_column(spark, tmp_path):
    path = str(tmp_path / "silver")
    events = make_df(spark, [make_event("00:01")])
    events.groupBy(F.window("event_time", "5 minutes"), "category").agg(
        F.count("*").alias("event_count"), F.avg("price").alias("avg_price")
    ).write.parquet(path)
    assert read_silver(spark, path).toArrow().to_pylist() == [
        window("00:00", "home", 1)
    ]
    assert check_silver(spark, path).passed
    totals = gold_feed(stream_silver(spark, path), str(tmp_path / "gold")).run()
    assert_rows(totals, [("home", 1, 1, at("00:05"))])


def test_gold_is_fully_overwritten_and_retained_when_validation_fails(spark, tmp_path):
    silver = tmp_path / "silver" / "rows.parquet"
    gold = str(tmp_path / "gold")
    write_file(
        silver, [window("00:00", "home", 2), window("00:05", "books", 1)], SILVER_SCHEMA
    )
    first_run = refresh_gold(spark, str(silver), gold)
    assert (first_run.rows_written, first_run.gate.passed) == (2, True)

    write_file(
        silver, [window("00:00", None, 3), window("00:00", None, -1)], SILVER_SCHEMA
    )
    assert not refresh_gold(spark, str(silver), gold).gate.passed
    assert spark.read.parquet(gold).schema == GOLD_SCHEMA
    assert_rows(spark.read.parquet(gold), [(None, 2)])

    before = file_contents(gold)
    with pytest.raises(
        expect.DataQualityError, match=r"category_not_null \(observed 1\)"
    ):
        check_gold(spark, gold).enforce()
    assert file_contents(gold) == before


def test_refresh_preserves_gold_when_silver_is_unreadable(spark, tmp_path):
    silver = tmp_path / "silver"
    gold = str(tmp_path / "gold")
    write_file(silver / "rows.parquet", [window("00:00", "home", 2)], SILVER_SCHEMA)
    refresh_gold(spark, str(silver), gold)

    (silver / "damaged.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh_gold(spark, str(silver), gold)
    assert_rows(spark.read.parquet(gold), [("home", 2)])


def test_refresh_rejects_gold_path_containing_silver(spark, tmp_path):
    silver = write_file(
        tmp_path / "silver" / "rows.parquet",
        [window("00:00", "home", 2)],
        SILVER_SCHEMA,
    )
    with pytest.raises(ValueError, match="overlaps"):
        refresh_gold(spark, silver, str(tmp_path))


@pytest.mark.parametrize("target", ["documents", "documents/notes.txt"])
def test_refresh_refuses_to_overwrite_non_table_path(spark, tmp_path, target):
    silver = write_file(
        tmp_path / "silver" / "rows.parquet",
        [window("00:00", "home", 2)],
        SILVER_SCHEMA,
    )
    notes = tmp_path / "documents" / "notes.txt"
    notes.parent.mkdir()
    notes.write_text("keep me")
    with pytest.raises(ValueError, match="other than a table"):
        refresh_gold(spark, silver, str(tmp_path / target))
    assert notes.read_text() == "keep me"


def test_invalid_silver_rows_are_quarantined_once_with_all_reasons(spark, tmp_path):
    invalid_row = window("00:00", None, -1) | {"time_window": None}
    silver = make_df(
        spark,
        [invalid_row, window("00:00", "", None), window("00:00", "home", 2)],
        SILVER_SCHEMA,
    )
    quarantine = str(tmp_path / "quarantine")
    run, _ = refresh_gold_from_valid_rows(silver, str(tmp_path / "gold"), quarantine)
    assert_rows(run.report(), [("", None, True), ("home", 2, True)])
    reasons = ["category_not_null", "window_not_null", "event_count_min"]
    assert_rows(spark.read.parquet(quarantine), [(*invalid_row.values(), reasons)])


def test_silver_inspect_returns_sample_rows_and_total_count(spark, data_dir):
    sql = "SELECT time_window.*, * EXCLUDE time_window, count(*) OVER () FROM silver_windows"
    all_rows = to_tuples(run_sql(sql, data_dir))
    sample_rows = to_tuples(silver_inspect(spark, data_dir))
    assert len(sample_rows) == min(20, len(all_rows))
    assert all(sample_rows.count(row) <= all_rows.count(row) for row in sample_rows)
