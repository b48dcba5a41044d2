"""Skew-resistant equi-joins that return the same rows as a plain join."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.sql_text import quoted
from airledger.storage.scratch import checkpointed

JoinType = Literal["inner", "left"]

# A key is hot once it reaches both this fraction of a join's rows and this minimum row count.
HOT_KEY_SHARE = 0.001
HOT_MIN_ROWS = 5_000

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_TEXT_BYTES = 32 * 2**20


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    spread_left: Column | str,
    spread_right: Column | str | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys.

    A hot key's rows are distributed across partitions by hashing ``spread_left`` or
    ``spread_right``, and only the matching rows on the other side are replicated. The hashed value
    must vary within a key and be deterministic across task retries. Null keys never match.

    Omit ``spread_right`` if the right side has few rows per key; a single-pass sketch then finds
    the hot keys. Otherwise keys are counted on both sides and ranked by input plus output rows.
    """
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            f"The keys {', '.join(on)} must have the same types on both sides"
        )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    right = right.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in on))
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    if spread_right is None:
        left_buckets = _find_hot_keys(left, key_hash, 2 * num_partitions)
        right_buckets = {}
    else:
        left_buckets, right_buckets = _find_high_fanout_keys(
            left, right, key_hash, 2 * num_partitions
        )
        # Sort-merge even if this side is small: a broadcast keeps the fan-out in the scan tasks.
        right = right.hint("merge")

    salt_columns = []
    if left_buckets:
        left, right = _add_salt(
            left,
            right,
            "_left_salt",
            _salt_bucket_count(key_hash, left_buckets),
            spread_left,
        )
        salt_columns.append("_left_salt")
    if not right_buckets:
        return left.join(right, [*on, *salt_columns], how).drop(*salt_columns)

    right, left = _add_salt(
        right,
        left,
        "_right_salt",
        _salt_bucket_count(key_hash, right_buckets),
        spread_right,
    )
    salt_columns.append("_right_salt")
    if left_buckets.keys() & right_buckets.keys():
        # AQE coalesces partitions by input size, which is a poor estimate of the output size here.
        left, right = (
            side.repartition(num_partitions, *on, *salt_columns)
            for side in (left, right)
        )
    joined = left.join(
        right.withColumn("_matched", F.lit(True)), [*on, *salt_columns], how
    )
    # Hot right-side keys always have a match, so drop replicas that only hit an empty salt bucket.
    is_valid = F.col("_matched").isNotNull() | (
        _salt_bucket_count(key_hash, right_buckets) == 1
    )
    return joined.filter(is_valid).drop("_matched", *salt_columns)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    spread: Column | str,
) -> DataFrame:
    """Join a narrow lookup table with one row per key that is usually, but not always, small.

    The lookup is checkpointed and measured, then broadcast if small and otherwise joined with salt.
    """
    lookup = checkpointed(lookup)
    row_count, text_bytes = lookup.selectExpr(
        "count(*)", "sum(octet_length(string(struct(*))))"
    ).first()
    if can_broadcast(row_count, text_bytes or 0):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, spread_left=spread)


def can_broadcast(row_count: int, text_bytes: int) -> bool:
    return row_count <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_TEXT_BYTES


def spine_join(spine: DataFrame, aggregates: Sequence[DataFrame], on: str) -> DataFrame:
    """Left-join aggregates with one row per period onto the periods in ``spine``."""
    return reduce(lambda acc, df: acc.join(df, on, "left"), aggregates, spine)


def null_safe_anti_join(
    df: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using null-safe equality."""
    join_condition = " AND ".join(
        f"new.{quoted(key)} <=> known.{quoted(key)}" for key in on
    )
    return df.alias("new").join(
        existing.alias("known"), F.expr(join_condition), "left_anti"
    )


def _find_hot_keys(df: DataFrame, key_hash: str, num_buckets: int) -> dict[int, int]:
    """Map the hash of each hot key in ``df`` to its salt bucket count."""
    max_hot_keys = round(1 / HOT_KEY_SHARE)
    sketch_expr = f"approx_top_k({key_hash}, {max_hot_keys}, {10 * max_hot_keys})"
    row_count, top_keys = df.selectExpr("count(*)", sketch_expr).collect()[0]
    threshold = max(row_count * HOT_KEY_SHARE, HOT_MIN_ROWS, num_buckets)
    return {hot_key: num_buckets for hot_key, count in top_keys if count >= threshold}


def _find_high_fanout_keys(
    left: DataFrame, right: DataFrame, key_hash: str, num_buckets: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each side's salt bucket counts for the keys with the most input and output rows.

    Enough keys are selected that no other key can exceed half of the average task load.
    """
    top_keys = (
        left.selectExpr(f"{key_hash} AS key", "true AS is_left")
        .union(right.selectExpr(key_hash, "false"))
        .groupBy("key")
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
        .withColumn("work", F.expr("double(lefts) * rights + lefts + rights"))
        .filter(F.col("work") >= max(HOT_MIN_ROWS, num_buckets))
        .orderBy(F.desc("work"))
        .limit(max(round(1 / HOT_KEY_SHARE), num_buckets))
    )
    # Salt keys with many rows on both sides over a square grid to minimise replication.
    grid_size = math.ceil(2 * math.sqrt(num_buckets))
    left_buckets, right_buckets = {}, {}
    for hot_key, left_count, right_count, _ in top_keys.collect():
        if min(left_count, right_count) >= grid_size:
            left_buckets[hot_key] = right_buckets[hot_key] = grid_size
        else:
            (left_buckets if left_count >= right_count else right_buckets)[
                hot_key
            ] = num_buckets
    return left_buckets, right_buckets


def _salt_bucket_count(key_hash: str, bucket_counts: Mapping[int, int]) -> Column:
    cases = (
        f"WHEN {key_hash} IN ({', '.join(f'{hot_key}L' for hot_key in bucket_counts if bucket_counts[hot_key] == count)}) THEN {count}"
        for count in set(bucket_counts.values())
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    salt_column: str,
    num_buckets: Column,
    spread: Column | str,
) -> tuple[DataFrame, DataFrame]:
    return (
        skewed.withColumn(salt_column, F.pmod(F.hash(spread), num_buckets)),
        replicated.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ),
    )
