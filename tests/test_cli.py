"""Tests for CLI commands, their output and their exit codes."""

import re
import subprocess
import sys
from pathlib import Path

import pytest

from shoptrail.catalog import JOBS, TOPIC_FEED_BUILDERS
from shoptrail.cli import main
from shoptrail.schemas import EVENT_SCHEMA, SILVER_SCHEMA
from shoptrail.sources.tables import create_literal_df
from tests.comparison import assert_rows
from tests.samples import make_event, window, write_file

LAYER_PATHS = {
    "bronze": "@lake/bronze_events.parquet",
    "silver": "@lake/silver_windows.parquet",
    "gold": "@lake/gold_totals.parquet",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to a temporary directory seeded with three events.

    Layer placeholders such as ``{bronze}`` expand to table paths in the ``@lake`` lakehouse.
    """
    write_file(
        tmp_path / "events",
        [make_event("00:01"), make_event("00:02"), make_event("00:20")],
        EVENT_SCHEMA,
    )
    return lambda command: main(
        command.format(**LAYER_PATHS).replace("@", f"{tmp_path}/").split()
    )


def test_pipeline_steps_run_individually(spark, run, tmp_path, capsys, caplog):
    assert run("publish --events @events --topic @topic") == 0
    assert (
        run("stream --topic @topic --lakehouse @lake --checkpoints @state --drain") == 0
    )
    assert (
        "1 groups in state, 0 dropped as late, watermark 2026-01-01T00:10"
        in caplog.text
    )
    assert run("gold --silver {silver} --gold {gold}") == 0
    for layer, table_path in LAYER_PATHS.items():
        assert run(f"check {layer} --table {table_path}") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/lake/gold_totals.parquet"), [("home", 2)]
    )

    capsys.readouterr()
    assert run("inspect --silver {silver}") == 0
    assert capsys.readouterr().out.startswith("1 rows")
    assert run("open-windows --checkpoint @state/silver") == 0
    assert capsys.readouterr().out.startswith("1 open windows")

    assert run("stream --topic @topic --lakehouse @lake --drain") == 1
    assert "fresh checkpoint" in capsys.readouterr().err


def test_end_to_end_pipeline_and_table_maintenance(spark, run, tmp_path):
    assert (
        run(
            "flow --events @events --topic @topic --lakehouse @lake --window 1 --delay 0"
        )
        == 0
    )
    assert run("export --silver {silver} --copy @export") == 0
    assert run("compact --bronze {bronze} --copy @compact") == 0
    assert run("backfill --bronze @compact --silver @recount") == 0
    (tmp_path / "merged").mkdir()
    assert run("merge --topic @topic --bronze @merged") == 0
    assert run("run session_summary --data-dir @lake --output @sessions") == 0
    assert (
        run("deduplicate --bronze {bronze} --copy @unique --quarantine @nameless") == 0
    )
    assert run("repair-categories --bronze {bronze} --copy @mended") == 0
    assert (
        run(
            "patch-silver --bronze {bronze} --silver {silver} --copy @patched --window 1"
        )
        == 0
    )
    assert run("gold --silver @patched --gold @totals --quarantine @invalid") == 0
    expected_counts = {
        "export": 2,
        "compact": 3,
        "recount": 2,
        "merged": 3,
        "sessions": 1,
    }
    expected_counts |= {
        "unique": 3,
        "nameless": 0,
        "mended": 3,
        "patched": 3,
        "totals": 1,
        "invalid": 0,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_feeds_resume_from_output_directory(spark, run, tmp_path):
    def read_output(name, *columns):
        return spark.read.parquet(f"{tmp_path}/{name}").select(*columns)

    for publish_count in (1, 2):
        assert run("publish --events @events --topic @topic") == 0
        assert (
            run(
                "follow profiles --topic @topic --output @users --copy @profiles --drain"
            )
            == 0
        )
        assert_rows(
            read_output("profiles", "user_id", "events"), [("ann", 3 * publish_count)]
        )

    assert run("stream --topic @topic --lakehouse @lake --drain") == 0
    assert (
        run("follow-gold --silver {silver} --output @running --copy @totals --drain")
        == 0
    )
    assert_rows(read_output("totals", "category", "total_events"), [("home", 4)])
    assert (
        run(
            "follow-segments --topic @topic --bronze {bronze} --output @segments --drain"
        )
        == 0
    )
    assert_rows(
        read_output("segments/table", "segment", "event_count"), [("browser", 4)]
    )
    assert (
        run("quarantine --topic @topic --accepted @good --rejected @bad --drain") == 0
    )
    assert read_output("good/table", "event_id").count() == 6


def test_failed_quality_check_fails_command(run, capsys):
    assert run("flow --events @events --topic @topic --lakehouse @lake --delay 60") == 1
    assert (
        run(
            "stream --topic @topic --lakehouse @lake --delay 60 --drain --gold-every 60"
        )
        == 1
    )
    assert run("gold --silver {silver} --gold {gold}") == 1
    assert "not_empty (observed 0)" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "names"), [("run", JOBS), ("follow", TOPIC_FEED_BUILDERS)]
)
def test_help_lists_available_jobs_and_feeds(run, capsys, command, names):
    with pytest.raises(SystemExit):
        run(f"{command} --help")
    assert set(names) <= set(capsys.readouterr().out.split())


def test_catalog_job_writes_output(spark, run, tmp_path, awkward_dir):
    assert (
        run(f"run silver_quality_suite --data-dir {awkward_dir} --output @report") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 4


def test_rejects_overlapping_output_paths(run):
    with pytest.raises(ValueError, match="overlaps"):
        run("deduplicate --bronze @events --copy @copy --quarantine @copy/nameless")


def test_similar_products_are_ranked_by_similarity(spark, run, tmp_path, capsys):
    vectors = [("P1000", [1.0, 0.0]), ("P2000", [0.0, 1.0]), ("P3000", [0.8, 0.6])]
    vectors_df = create_literal_df(
        spark, vectors, "product_id string, vector array<double>"
    )
    vectors_df.write.parquet(f"{tmp_path}/vectors")
    for product, expected in {"P1000": ["P3000", "P2000"], "P9999": []}.items():
        assert run(f"similar --vectors @vectors {product}") == 0
        assert re.findall(r"P\d+", capsys.readouterr().out) == expected


def test_rejects_broker_options_for_folder_topic(run):
    with pytest.raises(SystemExit, match="need a --broker"):
        run("stream --topic @topic --lakehouse @lake --starting-offsets latest")


def test_process_exits_with_code_1_when_check_fails(tmp_path):
    table_path = write_file(
        tmp_path / "silver.parquet", [window("00:00", "home", -1)], SILVER_SCHEMA
    )
    command = [
        "--conf",
        "spark.ui.enabled=false",
        "check",
        "silver",
        "--table",
        table_path,
    ]
    result = subprocess.run(
        [sys.executable, "-m", "shoptrail", *command],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=180,
    )
    assert result.returncode == 1
    assert "on 1 rows: event_count_min (observed 1)" in result.stderr
    assert "the columns ['time_window', 'category'" in result.stderr
