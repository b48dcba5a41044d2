"""Tests that deterministic queries match their reference SQL definitions."""

import pytest

from airledger.catalog import get_all_queries

QUERIES = get_all_queries()

# Together, these queries cover every join whose strategy depends on input size.
SIZE_DEPENDENT = [
    "master_log",
    "csv_scan",
    "csv_bulk_load",
    "cost_per_lift",
    "spot_visit_response",
    "visit_last_spot",
    "creative_families",
    "stream_attribution_join",
    "stream_monthly_costs",
    "spelling_variants",
    "tv_visitor_retention",
]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("sort_rows", "omd_id"),
    ],
)
def test_results_are_sorted_ascending_with_nulls_last(spark, sample, name, column):
    values = QUERIES[name](spark, sample).toArrow()[column].to_pylist()
    assert values == sorted(values, key=lambda value: (value is None, value))
