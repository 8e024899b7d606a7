"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from flaresight.queries.catalog import all_queries

# Queries that do most of their work in the returned DataFrame's plan.
RELATIONAL_QUERIES = """
    date_flares split_flares repeated_flare_ids reviewed_label_agreement label_rule_breakdown
    label_threshold_sweep strongest_flares_by_month resolve_links page_titles page_meta_titles
    page_media_fields scrape_yield_by_hashtag top_places_by_month post_season_totals
    strong_dated_flares match_real_dates unmatched_posts match_fanout_by_day match_offset_sweep
    last_flare_before_post flare_post_lag_correlation post_response_by_band split_leakage
    stratified_month_folds flare_auc approx_auc flare_roc_curve best_month_candidate
""".split()


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        all_queries()[name](spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", RELATIONAL_QUERIES)
def test_relational_queries_avoid_python_udfs_and_non_equi_joins(plan_of, name):
    assert not re.search("Python|InArrow|InPandas|NestedLoop|Cartesian", plan_of(name))


def test_bagged_predictions_use_equi_joins(plan_of):
    assert not re.search("NestedLoop|Cartesian", plan_of("bagged_month_predictions"))


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of("strongest_flares_by_month")
    )
