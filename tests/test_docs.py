"""Tests that the jobs guide stays in sync with the code."""

import pkgutil
import re
from pathlib import Path

from shoptrail.catalog import JOBS, TOPIC_FEED_BUILDERS

GUIDE = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")


def test_guide_lists_every_job_and_feed():
    assert re.findall(r"^\| `(\w+)`", GUIDE, re.MULTILINE) == list(JOBS)
    assert set(re.findall(r"`follow ([\w-]+)`", GUIDE)) == set(TOPIC_FEED_BUILDERS)


def test_documented_functions_exist():
    functions = re.findall(r"`(\w+\.\w+\.\w+)` \|$", GUIDE, re.MULTILINE)
    assert functions
    assert all(
        callable(pkgutil.resolve_name(f"shoptrail.plans.{name}")) for name in functions
    )
