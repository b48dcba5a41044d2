"""Test physical plan properties that affect query scalability."""

import re
from itertools import pairwise

import pytest

from airledger.catalog import get_all_queries
from airledger.plans.inputs import Inputs
from airledger.reports.spend import compute_period_spend
from tests.support import numbered, to_sorted_tuples


@pytest.fixture
def plan(spark, sample, capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")

    def explain(name):
        get_all_queries()[name](spark, sample).explain()
        return capsys.readouterr().out

    return explain


def find_table_scans(table, plan_text):
    return [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def test_master_log_numbering_does_not_rescan_attribution(plan):
    assert not find_table_scans("attribution_deliveries", plan("master_log"))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("spot_separation", "spot_deliveries"),
        ("spend_cube", "spot_deliveries"),
        ("dimension_match_audit", "fact_visits"),
        ("approx_rolling_visitors", "fact_visits"),
    ],
)
def test_large_table_is_scanned_once(plan, name, table):
    assert len(find_table_scans(table, plan(name))) == 1


@pytest.mark.parametrize("name", ["master_log"])
def test_row_numbering_shuffles_only_counts_to_single_partition(plan, name):
    lines = plan(name).splitlines()
    child_nodes = [
        child for line, child in pairwise(lines) if "Exchange SinglePartition" in line
    ]
    assert len(child_nodes) == 1
    assert "HashAggregate(keys=[_section" in child_nodes[0]


@pytest.mark.parametrize("name", ["top_programs", "delivery_diff"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_each_raw_line_is_split_once(plan):
    assert plan("csv_scan").count("regexp_extract_all") == 1


@pytest.mark.parametrize("name", ["master_log", "csv_scan"])
def test_no_broadcast_above_size_thresholds(plan, as_if_large, name):
    assert "Broadcast" not in plan(name)


def test_reports_aggregate_without_materializing_join_fan_out(spark, tables):
    rows = numbered({"2018-01-05.csv": [{"omd_id": "same", "spot_rate": "2"}] * 60_000})
    inputs = Inputs(spark, tables(spot_deliveries=rows, attribution_deliveries=rows))
    assert to_sorted_tuples(
        compute_period_spend(inputs.counted_master), "tv_spend"
    ) == [(2 * 60_000**2,)]


def test_feed_without_attribution_uses_all_partitions(spark, tables, setting):
    setting("spark.sql.shuffle.partitions", "8")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = numbered({"2018-01-05.csv": [{"omd_id": "same", "spot_rate": "2"}] * 400})
    inputs = Inputs(spark, tables(spot_deliveries=rows))
    feed_df = inputs.feed_as_of(inputs.spot_delivery)
    assert (
        to_sorted_tuples(feed_df, "omd_id", "spot_rate", "lift_total")
        == [("same", 2, None)] * 400
    )
    assert len(set(to_sorted_tuples(feed_df.selectExpr("spark_partition_id()")))) == 8
