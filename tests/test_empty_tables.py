"""Tests that every query handles empty input tables."""

import pytest

from flaresight.queries.catalog import all_queries

# Fixed-grid reports return one row per grid point even on empty input; other queries return none.
GRID_ROW_COUNTS = {
    "label_threshold_sweep": 25,
    "match_offset_sweep": 30,
    "flare_post_lag_correlation": 21,
    "logistic_cv_scores": 45,
    "svm_grid_scores": 120,
    "job_all_steps": 12,
}


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(results, name, folder):
    assert results[name, folder].result().num_rows == GRID_ROW_COUNTS.get(name, 0)
