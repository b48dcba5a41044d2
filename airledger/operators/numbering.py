"""Consecutive row numbering and ranking without a global window."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.sql_text import quoted
from airledger.operators.joins import salted_join

# Hash buckets that order a day's rows. Contiguous bucket ranges (slices) are numbered separately.
_BUCKETS_PER_DAY = 4096
_SLICES_PER_PARTITION = 4
_NULL_DAY_SENTINEL = 2**31 - 1

_MIN_ROWS_PER_PARTITION = 10_000
_MAX_ROWS_PER_PARTITION = 1_000_000
# Part files are numbered with five digits, so only this many sort correctly by name.
_MAX_PARTITIONS = 100_000


def number_by_id(
    rows: DataFrame, id_column: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number ``name`` per ``within`` group, ordered by a unique integer id.

    Because the ids are unique, a slice has at most 2**16 rows and a section at most 2**24 slices,
    regardless of gaps in the ids. The ``within`` columns must not be null.
    """
    row_id = quoted(id_column)
    sliced = rows.selectExpr(
        "*", f"{row_id} >> 40 AS _section", f"{row_id} >> 16 AS _slice"
    )
    return _running_count(sliced, name, within, row_id)


def number_by_date(
    rows: DataFrame, date_column: str, hash_column: str, name: str
) -> DataFrame:
    """Add a 1-based row number ``name``, ordered by ascending date with nulls last.

    ``hash_column`` is a deterministic hash that distinguishes rows. It breaks ties within a day
    and distributes skewed days across tasks.
    """
    # Each slice needs its own count, so use only enough to spread one day over all partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, _BUCKETS_PER_DAY)
    bucket_expr = f"pmod({quoted(hash_column)}, {_BUCKETS_PER_DAY})"
    sliced = rows.selectExpr(
        "*",
        f"coalesce(unix_date({quoted(date_column)}), {_NULL_DAY_SENTINEL}) AS _section",
        f"{bucket_expr} * {num_slices} DIV {_BUCKETS_PER_DAY} AS _slice",
    )
    return _running_count(sliced, name, (), f"{bucket_expr}, {quoted(hash_column)}")


def rank_by_amount(
    rows: DataFrame, amount_column: str, name: str, within: Sequence[str]
) -> DataFrame:
    """Add a rank ``name`` per ``within`` group by ascending amount, with ties as in SQL ``RANK``.

    Only positive amounts are counted and ranked. Null is a valid group key. Ties are aggregated
    first, and slices are narrow log-scale ranges that hold at most a few million distinct doubles.
    """
    amount = quoted(amount_column)
    grouped = rows.withColumn("_group", F.struct(*within))
    amount_counts = (
        grouped.filter(f"{amount} > 0").groupBy("_group", amount_column).count()
    )
    sliced = amount_counts.withColumn(
        "_slice", F.expr(f"floor(log2({amount}) * {2**30})")
    )
    sliced = sliced.withColumn("_section", F.expr("_slice >> 20"))
    ranks = _running_count(
        sliced, "_so_far", ["_group"], amount, weight="count"
    ).select("_group", amount_column, F.expr("_so_far - count + 1").alias(name))
    join_keys = ["_group", amount_column]
    row_hash = F.xxhash64(*rows.columns)
    ranked = salted_join(grouped, ranks, join_keys, "left", spread_left=row_hash)
    return ranked.select(*rows.columns, name)


def sort_by_row_number(rows: DataFrame, number_column: str) -> DataFrame:
    """Sort materialised rows numbered 1..N into evenly sized range partitions.

    This avoids the extra scan that a global sort needs to sample its partition boundaries.
    """
    row_count = max(rows.count(), 1)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_partition = min(
        max(row_count // parallelism, _MIN_ROWS_PER_PARTITION), _MAX_ROWS_PER_PARTITION
    )
    num_partitions = min(math.ceil(row_count / rows_per_partition), _MAX_PARTITIONS)
    partition_id = F.expr(
        f"int(({quoted(number_column)} - 1) DIV {math.ceil(row_count / num_partitions)})"
    )
    return rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        number_column
    )


def _running_count(
    rows: DataFrame, name: str, within: Sequence[str], order: str, weight: str = "1"
) -> DataFrame:
    """Add a running count over (_section, _slice, order) as slice offset plus in-slice count.

    The wider windows process only aggregated counts. Rows are shuffled once, by slice, and both
    the offset join and the final window reuse that shuffle. Each row contributes ``weight``.
    """
    section_keys = [*within, "_section"]
    slice_keys = [*within, "_section", "_slice"]
    slice_sizes = rows.groupBy(*slice_keys).agg(F.expr(f"sum({weight}) AS _size"))
    section_offsets = (
        slice_sizes.groupBy(*section_keys)
        .agg(F.expr("sum(_size) AS _size"))
        .select(
            *section_keys,
            F.expr(f"sum(_size) {_so_far(within, '_section')} - _size AS _before"),
        )
    )
    slice_offsets = (
        slice_sizes.withColumn(
            "_in_section",
            F.expr(f"sum(_size) {_so_far(section_keys, '_slice')} - _size"),
        )
        .join(section_offsets, section_keys)
        .select(*slice_keys, F.expr("_before + _in_section AS _start"))
    )
    return (
        rows.join(slice_offsets.hint("shuffle_hash"), slice_keys)
        .withColumn(
            name, F.expr(f"_start + sum({weight}) {_so_far(slice_keys, order)}")
        )
        .drop("_section", "_slice", "_start")
    )


def _so_far(partition_columns: Sequence[str], order: str) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_columns))}"
        if partition_columns
        else ""
    )
    return f"OVER ({partition_clause} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
