"""Test generic operators against brute-force results and under data skew."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.operators import numbering, timeline
from airledger.operators.components import component_roots
from airledger.operators.conform import conform, cast_fields
from airledger.operators.joins import null_safe_anti_join, salted_join
from airledger.operators.numbering import (
    sort_by_row_number,
    number_by_date,
    number_by_id,
    rank_by_amount,
)
from airledger.operators.sketches import frequent_values, weighted_quantiles
from airledger.operators.timeline import (
    asof_join,
    count_events_before_after,
    with_previous_row,
)
from tests.support import assert_numbered_by_date, sort_nulls_first, to_sorted_tuples

START = dt.date(2017, 1, 1)
MIDNIGHT = 700_000 * 86_400


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def sixteen_partitions(setting):
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def compute_max_task_share(df):
    task_ids = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_pylist()
    )
    return max(Counter(task_ids).values()) / len(task_ids)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(frame, as_if_large, how):
    shared_keys = ["both"] * 30 + [None] * 20 + ["plain"]
    left_keys = (
        shared_keys + ["left"] * 40 + ["right"] * 2 + ["unmatched"] * 15 + ["lonely"]
    )
    right_keys = shared_keys + ["left"] * 2 + ["right"] * 11 + ["unused"] * 15
    left = frame("a bigint, key string", enumerate(left_keys))
    right = frame("b bigint, key string", enumerate(right_keys))
    joined_df = salted_join(
        left, right, ["key"], how, spread_left="a", spread_right="b"
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(left.join(right, "key", how))


@pytest.mark.parametrize("hot_side", ["left", "right", "left_null"])
def test_salted_join_distributes_skewed_key(spark, sixteen_partitions, hot_side):
    left_key, right_key = {
        "left": ("if(id % 3 = 0, 1, id)", "id"),
        "right": ("id", "if(id % 3 = 0, 1, id)"),
        "left_null": ("if(id % 3 = 0, NULL, id)", "id"),
    }[hot_side]
    left = spark.range(30_000).selectExpr("id AS a", f"{left_key} AS key")
    right = spark.range(30_000).selectExpr("id AS b", f"{right_key} AS key")
    joined_df = salted_join(
        left, right, ["key"], "left", spread_left="a", spread_right="b"
    )
    assert compute_max_task_share(left.join(right, "key", "left")) > 0.25
    assert compute_max_task_share(joined_df) < 0.125


def test_salted_join_distributes_key_skewed_only_by_fan_out(spark, setting):
    setting("spark.sql.shuffle.partitions", "16")
    left, right = (
        spark.range(8_000).selectExpr(f"id {n}", "greatest(id, 3999) key") for n in "ab"
    )
    joined_df = salted_join(
        left, right, ["key"], "left", spread_left="a", spread_right="b"
    )
    row_counts = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 4_000**2 + 4_000
    assert max(row_counts) < sum(row_counts) / 6


def test_salted_join_rejects_mismatched_key_types(frame):
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            frame("key int", []), frame("key bigint", []), ["key"], spread_left="key"
        )


def test_null_safe_anti_join_treats_nulls_as_equal(frame):
    df = frame("a int, b int", [(1, None), (None, 1), (None, None)])
    existing_df = frame("a int, b int", [(1, None), (None, None)])
    assert to_sorted_tuples(null_safe_anti_join(df, existing_df, ["a", "b"])) == [
        (None, 1)
    ]


def test_number_by_id_ranks_sparse_ids_within_groups(frame, rng):
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 18, 42, 62)
        for _ in range(80)
    }
    rows = [(rng.choice("ab"), row_id) for row_id in ids]
    numbered_df = number_by_id(
        frame("g string, id bigint", rows).repartition(7), "id", "n", ["g"]
    )
    expected = [(g, i, sum(h == g and j <= i for h, j in rows)) for g, i in rows]
    assert to_sorted_tuples(numbered_df, "g", "id", "n") == sort_nulls_first(expected)


def test_number_by_date_distributes_skewed_date_and_is_deterministic(
    spark, sixteen_partitions
):
    date_expr = (
        f"DATE '{START}' + CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN int(id % 50) - 9 END"
    )
    df = spark.range(20_000).selectExpr(
        f"{date_expr} AS spot_date", "xxhash64(id) AS key"
    )
    numbered_df = number_by_date(df, "spot_date", "key", "row_number")
    repartitioned_df = number_by_date(
        df.repartition(5), "spot_date", "key", "row_number"
    )
    assert_numbered_by_date(numbered_df.toArrow())
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(repartitioned_df)
    assert compute_max_task_share(numbered_df) < 0.125


def test_number_by_date_limits_bucket_count_without_changing_numbers(
    spark, sixteen_partitions
):
    df = spark.range(20_000).selectExpr(
        f"DATE '{START}' AS spot_date", "xxhash64(id) AS key"
    )
    with patch.object(
        numbering, "_running_count", wraps=numbering._running_count
    ) as count_spy:
        numbered_df = number_by_date(df, "spot_date", "key", "row_number")
    assert (
        count_spy.call_args.args[0].select("_section", "_slice").distinct().count()
        == 64
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (ORDER BY pmod(key, 4096), key)"
    )
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(expected_df)


def test_rank_by_amount_ranks_positive_amounts_within_groups(frame, rng, as_if_large):
    amounts = [None, -1.0, 0.0, 5e-324, 1e308, *[2.0] * 30, math.nextafter(2, 3)]
    amounts += [rng.lognormvariate(0, 9) for _ in range(50)]
    rows = [(k, group, x) for k, x in enumerate(amounts) for group in ("a", None)] + [
        (0, "b", 3.0)
    ]

    def compute_rank(group, amount):
        lower_count = sum(g == group and 0 < (x or 0) < amount for _, g, x in rows)
        return 1 + lower_count if amount > 0 else None

    ranked_df = rank_by_amount(
        frame("k int, g string, x double", rows), "x", "rank", ["g"]
    )
    assert to_sorted_tuples(ranked_df) == sort_nulls_first(
        (k, g, x, compute_rank(g, x or 0)) for k, g, x in rows
    )


def test_rank_by_amount_distributes_skewed_group(
    spark, sixteen_partitions, as_if_large
):
    df = spark.range(20_000).selectExpr(
        "id", "'a' AS g", "if(id % 3 = 0, 7, sqrt(id)) AS x"
    )
    assert (
        compute_max_task_share(
            rank_by_amount(df, "x", "rank", ["g"]).filter("rank > 0")
        )
        < 0.25
    )


def test_sort_by_row_number_sorts_across_partitions(spark):
    sorted_df = sort_by_row_number(spark.range(1, 35_002).repartition(6), "id")
    assert sorted_df.toArrow()["id"].to_pylist() == list(range(1, 35_002))
    assert compute_max_task_share(sorted_df) < 0.3


def test_component_roots_handles_chain_star_and_cycle(frame, rng, as_if_large):
    chain = rng.sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1100))]
    edges += [(1, 2), (2, 3), (3, 1), (1, 2), (7, 7), (8, None)]
    expected = {**dict.fromkeys(range(101, 400), 100), 2: 1, 3: 1}
    expected |= dict.fromkeys([*range(1001, 1100), 2000], 1000)
    roots_df = component_roots(frame("a int, b int", edges), "a", "b")
    assert to_sorted_tuples(roots_df) == sorted(expected.items())


def test_weighted_quantiles_stay_within_rank_error(frame, rng):
    weights = (1, 1, 1, 2, 3, 50, 1000, 1001)
    rows = [("big", rng.lognormvariate(0, 2), rng.choice(weights)) for _ in range(5000)]
    rows += [(None, 1.0, 1), (None, 9.0, 10**9)]
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    df = frame("g string, x double, w bigint", rows)
    null_group_row, (_, total_weight, *quantiles) = to_sorted_tuples(
        weighted_quantiles(df, ["g"], "x", "w", probabilities)
    )

    assert null_group_row == (None, 10**9 + 1, 9.0, 9.0, 9.0)
    expanded_values = np.sort(np.repeat(*zip(*(row[1:] for row in rows[:5000]))))
    assert total_weight == len(expanded_values)
    for probability, value in zip(probabilities.values(), quantiles):
        assert expanded_values[int((probability - 0.003) * total_weight)] <= value
        assert value <= expanded_values[int((probability + 0.003) * total_weight)]


def test_frequent_values_respects_frequency_threshold_and_tolerance(spark):
    slot = "id * 7919 % 200000"
    key_expr = (
        f"if({slot} < 500, -1, if({slot} < 899, -2, if({slot} < 100000, id, NULL)))"
    )
    df = spark.range(200_000).selectExpr(f"{key_expr} AS key")
    [(key, count)] = frequent_values(df, "key", share=0.005, slack=0.001).collect()
    assert key == -1
    assert count == pytest.approx(500, abs=50)


def test_count_events_before_after_spans_day_boundary(frame, rng):
    event_times = [MIDNIGHT + rng.randrange(-90, 90) for _ in range(400)]
    anchor_times = [MIDNIGHT + rng.randrange(-130, 130) for _ in range(150)]
    dfs = (
        frame("second bigint", [(s,) for s in times])
        for times in (anchor_times, event_times)
    )
    assert to_sorted_tuples(count_events_before_after(*dfs, reach=30)) == [
        (
            t,
            sum(t - 30 <= s < t for s in event_times),
            sum(t <= s < t + 30 for s in event_times),
        )
        for t in sorted(set(anchor_times))
    ]


def test_asof_join_matches_latest_anchor_within_tolerance(frame):
    anchor_times = [MIDNIGHT + offset for offset in (-400, -399, -50, 20, 300)]
    event_times = range(MIDNIGHT - 450, MIDNIGHT + 450)
    joined_df = asof_join(
        frame("second bigint", [(s,) for s in event_times]),
        frame("second bigint, moment bigint", zip(anchor_times, anchor_times)),
        reach=100,
    )
    matches = {s: [t for t in anchor_times if t <= s < t + 100] for s in event_times}
    assert to_sorted_tuples(joined_df) == [
        (s, max(times)) for s, times in matches.items() if times
    ]


def test_with_previous_row_breaks_ties_across_id_buckets_and_days(frame, rng):
    seconds = [
        MIDNIGHT + offset for offset in (-500, -60, -1, -1, -1, 0, 59, 119, 86_400 + 5)
    ]
    ids = rng.sample(range(10 * 2**16), 400)
    rows = sorted((rng.choice("ab"), rng.choice(seconds), row_id) for row_id in ids)
    df = frame("g string, second bigint, id bigint", rows)
    lagged_df = with_previous_row(df, ["g"], "id", [], 60)
    assert to_sorted_tuples(
        lagged_df.selectExpr("id", "previous.id AS previous")
    ) == sorted(
        (row[2], prev_row[2])
        for prev_row, row in zip(rows, rows[1:])
        if row[0] == prev_row[0] and row[1] - prev_row[1] < 60
    )


@pytest.mark.parametrize("gap", [1, 500, 100_000, 2**49])
def test_with_previous_row_distributes_rows_with_same_timestamp(
    spark, sixteen_partitions, gap
):
    ids_df = spark.range(-10_000, 10_000)
    df = ids_df.selectExpr("'a' AS g", f"{MIDNIGHT}L AS second", f"id * {gap} AS id")
    lagged_df = with_previous_row(df, ["g"], "id", [], 60)
    assert compute_max_task_share(lagged_df) < 0.125
    assert lagged_df.filter(f"id - previous.id = {gap}").count() == 19_999
    bucket_levels = [
        F.col("id"),
        *timeline._build_id_buckets(df, ["g"], "id"),
        F.lit("second"),
    ]
    for fine_bucket, coarse_bucket in pairwise(bucket_levels):
        sizes_df = df.groupBy(coarse_bucket).agg(
            F.count_distinct(fine_bucket).alias("size")
        )
        assert sizes_df.filter("size > 4096").isEmpty()


def test_conform_renames_and_fills_in_typed_nulls(frame):
    df = conform(
        frame("id bigint, x int", [(7, 1)]), ["omd_id", "spot_date"], {"id": "omd_id"}
    )
    assert df.dtypes == [("omd_id", "string"), ("spot_date", "date")]
    assert to_sorted_tuples(df) == [("7", None)]


def test_cast_fields_rejects_missing_column(frame):
    with pytest.raises(ValueError, match="spot_rate"):
        cast_fields(frame("omd_id string", []), ["omd_id", "spot_rate"])
