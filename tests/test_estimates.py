"""Tests that approximate reports match exact results within their documented error bounds."""

import math

import pytest

from airledger.reports import queries
from tests.support import run_reference_query, get_sample_dir, to_sorted_tuples


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    if request.param == "large":
        return get_sample_dir("sf0.1")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("report", ["unique_visitors", "rolling_visitors"])
def test_approx_visitor_counts_are_within_error_bounds(spark, folder, report):
    estimated = getattr(queries, f"approx_{report}")(spark, folder).toArrow()
    exact = run_reference_query(f"exact_{report}", folder)
    assert estimated.column_names == exact.column_names
    assert estimated.schema.types == exact.schema.types
    for estimated_row, exact_row in zip(
        to_sorted_tuples(estimated), to_sorted_tuples(exact), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_frequent_key_estimates_are_within_error_bounds(spark, folder):
    estimates_by_key = {
        row[:2]: row[2]
        for row in to_sorted_tuples(queries.frequent_visit_keys(spark, folder))
    }
    for column, value, visits, total_visits in to_sorted_tuples(
        run_reference_query("visit_key_counts", folder)
    ):
        estimate = estimates_by_key.pop((column, value), None)
        if estimate is None:
            assert visits < 0.005 * total_visits
        else:
            assert visits >= 0.004 * total_visits
            assert abs(estimate - visits) <= 0.001 * total_visits
    assert not estimates_by_key
