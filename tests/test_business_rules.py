"""Hand-computed cases that catch business rule errors the reference SQL might share."""

import datetime as dt
from decimal import Decimal

import pytest
from airledger.plans.feed import join_attribution
from airledger.plans.inputs import Inputs
from airledger.plans.master import master_log
from airledger.reports import spend
from airledger.reports import queries as reports
from airledger.reports.creatives import creative_families
from tests.support import numbered, to_sorted_tuples


def delivered(columns, *rows):
    return numbered(
        {"file_2017-09-22.csv": [dict(zip(columns.split(), row)) for row in rows]}
    )


def test_current_and_legacy_feeds_use_different_cleaning_and_fill_rules(spark, tables):
    title = "Kid's ^Story"
    data_dir = tables(
        spot_deliveries=delivered(
            "spot_date creative_title imps_000", ("5/1/2016", title, "8")
        ),
        legacy_spots=[
            {"creative_title": title, "imps_000": Decimal(8), "spot": "1 of 2"}
        ],
    )
    columns = (
        "row_number",
        "agency_dsc",
        "creative_title",
        "imps_000_best_available",
        "spot",
    )
    assert to_sorted_tuples(Inputs(spark, data_dir).master, *columns) == [
        (1, "OMD", "Kids Story", None, None),
        (2, "Ocean", "Kid's Story", 8, "1 of "),
    ]


def test_attribution_join_fans_out_on_duplicate_keys_and_leaves_null_keys_unmatched(
    spark, tables
):
    inputs = Inputs(
        spark,
        tables(
            spot_deliveries=delivered(
                "omd_id spot_rate", ("a", "1"), ("b", "10"), ("NA", "100")
            ),
            attribution_deliveries=delivered(
                "omd_id lift_total", ("a", "1"), ("a", "2"), ("c", "3"), ("NA", "4")
            ),
        ),
    )
    expected_with_ids = [("a", 1), ("a", 2), ("b", None)]
    assert to_sorted_tuples(inputs.feed, "omd_id", "lift_total") == [
        (None, None),
        *expected_with_ids,
    ]
    null_safe_df = join_attribution(
        inputs.spots, inputs.attribution, match_missing_ids=True
    )
    assert to_sorted_tuples(null_safe_df, "omd_id", "lift_total") == [
        (None, 4),
        *expected_with_ids,
    ]
    assert to_sorted_tuples(
        spend.compute_period_spend(inputs.counted_master), "tv_spend"
    ) == [(112,)]


def test_cost_per_lift_ties_share_a_rank(spark, tables):
    spots = [("a", "0.3", "0.1"), ("b", "3", "1"), ("c", "4", "1"), ("d", "0", "1")]
    data_dir = tables(
        spot_deliveries=delivered(
            "omd_id daypart spot_rate",
            *((omd_id, omd_id, rate) for omd_id, rate, _ in spots)
        ),
        attribution_deliveries=delivered(
            "omd_id lift_total", *((omd_id, lift) for omd_id, _, lift in spots)
        ),
    )
    ranks = to_sorted_tuples(
        reports.cost_per_lift(spark, data_dir), "daypart", "cost_rank"
    )
    assert ranks == [("a", 1), ("b", 1), ("c", 3), ("d", None)]
