"""Tests that path counts stay exact for sessions too long to collect into an array."""

import pytest

from shoptrail.catalog import load_reference_sql
from shoptrail.plans.analytics import sessions
from shoptrail.sources import dataset
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(("places", "long_path"), [(50, 0), (50, 5), (3, 2)])
def test_top_paths_are_independent_of_long_path_threshold(
    spark, data_dir, places, long_path
):
    paths = sessions.rank_common_paths(
        dataset.bronze(spark, data_dir), places, long_path
    )
    sql = f"FROM ({load_reference_sql(sessions.top_session_paths)}) WHERE place <= {places}"
    assert_matches_sql(paths, sql, data_dir)
