"""Aggregations over a fact table inner-joined to dimensions that may have duplicate keys.

A duplicate dimension key multiplies the fact rows that reference it. Dimensions are therefore
pre-aggregated to match counts that weight the facts, which gives an inner join's totals
without its fan-out.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    """A dimension table pre-aggregated to ``counts`` (key, attributes, matches).

    ``small`` indicates that its size was checked and that it is safe to broadcast.
    """

    counts: DataFrame
    small: bool
    attributes: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, *attributes: str, small: bool
    ) -> "Dimension":
        # Coalesce a small dimension to one partition to aggregate it without a shuffle.
        grouped = (rows.coalesce(1) if small else rows).groupBy(
            F.col(key).alias("key"), *attributes
        )
        return cls(grouped.agg(F.expr("count(*) AS matches")), small, attributes)

    def through(self, attribute: str, outrigger: "Dimension") -> "Dimension":
        """Inner-join this dimension to an outrigger dimension on ``attribute``."""
        weighted = _match(
            self.counts.withColumnRenamed("matches", "copies"), attribute, outrigger
        )
        counts = weighted.groupBy("key").agg(F.expr("sum(copies) AS matches"))
        return Dimension(counts, self.small)


def join_dimensions(facts: DataFrame, dimensions: Mapping[str, Dimension]) -> DataFrame:
    """Return the facts that match every dimension, with their join multiplicity in ``copies``.

    ``dimensions`` maps each foreign key column to the dimension that it references.
    """
    matched = facts.withColumn("copies", F.expr("1L"))
    for column, dimension in dimensions.items():
        matched = _match(matched, column, dimension)
    return matched


def aggregate_star_join(
    facts: DataFrame,
    dimensions: Mapping[str, Dimension],
    group_columns: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum ``measures`` over the matching facts by ``group_columns`` and the dimension attributes.

    Small dimensions are broadcast-joined during the scan. The others are joined only after the
    facts have been pre-aggregated by key, so a hot key costs no more than any other.
    """
    small_dimensions = {
        column: dimension for column, dimension in dimensions.items() if dimension.small
    }
    pending_keys = [column for column in dimensions if column not in small_dimensions]
    group_keys = [
        *group_columns,
        *(
            name
            for dimension in small_dimensions.values()
            for name in dimension.attributes
        ),
    ]
    weighted_sums = [
        F.sum(F.col(name) * F.col("copies")).alias(name) for name in measures
    ]

    matched = join_dimensions(facts.withColumns(dict(measures)), small_dimensions)
    totals = matched.groupBy(*group_keys, *pending_keys).agg(*weighted_sums)
    while pending_keys:
        column = pending_keys.pop()
        group_keys += dimensions[column].attributes
        matched = join_dimensions(totals, {column: dimensions[column]})
        totals = matched.groupBy(*group_keys, *pending_keys).agg(*weighted_sums)
    return totals


def _match(rows: DataFrame, column: str, dimension: Dimension) -> DataFrame:
    counts = dimension.counts.withColumnRenamed("key", column)
    joined = rows.join(F.broadcast(counts) if dimension.small else counts, column)
    return joined.selectExpr("* EXCEPT (copies, matches)", "copies * matches AS copies")
