"""Change detection across consecutive spot deliveries."""

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.sql_text import literal, evaluate_once, quoted
from airledger.functions.values import cast_field, as_number
from airledger.layouts import SPOT_FIELDS, TOTAL_TYPE
from airledger.operators.conform import cast_fields

HISTORY_FIELDS = ("calendar_spotdate", "spot_rate", "imps_000_best_available")


def delivery_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ids added, removed or changed between two raw deliveries, using each id's last line.

    Fields are compared by typed value, so reformatting a date or number is not a change. They are
    parsed only when their raw strings differ.
    """
    fields = sorted(set(SPOT_FIELDS) - {"omd_id"})

    def build_change_expr(name: str) -> str:
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        is_unchanged = (
            f"{old} <=> {new} OR {cast_field(name, old)} <=> {cast_field(name, new)}"
        )
        return f"if({is_unchanged}, NULL, {literal(name)})"

    changed_columns = f"concat_ws(',', {', '.join(map(build_change_expr, fields))})"
    return (
        _get_last_line_per_id(old_df, fields, "old")
        .join(_get_last_line_per_id(new_df, fields, "new"), "omd_id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "omd_id",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change_kind",
            f"{evaluate_once(f'if(old IS NULL OR new IS NULL, NULL, {changed_columns})')} AS changed_columns",
            f"{as_number('old.spot_rate')} AS old_rate",
            f"{as_number('new.spot_rate')} AS new_rate",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def compute_spend_restatement(
    spots: DataFrame, delivery_dates: Sequence[dt.date]
) -> DataFrame:
    """Compare each delivery's monthly spot count and spend with the previous delivery's.

    ``delivery_dates`` lists all deliveries of ``spots``, oldest first.
    """
    monthly_totals = (
        spots.groupBy(
            "delivery_date", F.expr("trunc(calendar_spotdate, 'month') AS month_of")
        )
        .agg(F.expr("count(*) AS spots"), F.expr("sum(spot_rate) AS spend"))
        .filter("month_of IS NOT NULL")
        .withColumn("next_date", _get_next_delivery_date(delivery_dates))
    )
    # Emit each monthly total twice: as current for its own delivery and as previous for the next.
    stack_expr = (
        "stack(2, delivery_date, true, next_date, false) AS (delivery_date, is_current)"
    )
    comparison = (
        monthly_totals.selectExpr(stack_expr, "month_of", "spots", "spend")
        .filter("delivery_date IS NOT NULL")
        .groupBy("delivery_date", "month_of")
        .agg(
            *(
                F.expr(
                    f"coalesce(max({column}) FILTER (WHERE {condition}), 0) AS {prefix}{column}"
                )
                for condition, prefix in (
                    ("is_current", ""),
                    ("NOT is_current", "previous_"),
                )
                for column in ("spots", "spend")
            )
        )
    )
    has_previous = ~F.col("delivery_date").isin(*delivery_dates[:1])
    return comparison.withColumns(
        {
            "previous_spots": F.when(has_previous, F.col("previous_spots")),
            "previous_spend": F.when(has_previous, F.col("previous_spend")),
            "spend_change": F.when(has_previous, F.expr("spend - previous_spend")).cast(
                TOTAL_TYPE
            ),
        }
    )


def spot_history(
    spots: DataFrame,
    delivery_dates: Sequence[dt.date],
    fields: Sequence[str] = HISTORY_FIELDS,
) -> DataFrame:
    """Build an SCD Type 2 history of each spot's ``fields``, effective-dated by delivery.

    A version ends when a value changes or a delivery lacks the id. ``delivery_dates`` lists all
    deliveries of ``spots``, oldest first. Rows are deduplicated by id and delivery before the
    window is applied.
    """
    deduplicated = (
        spots.filter("omd_id IS NOT NULL")
        .groupBy("omd_id", "delivery_date")
        .agg(*(F.max_by(name, "line_id").alias(name) for name in fields))
        .withColumn("next_date", _get_next_delivery_date(delivery_dates))
    )
    window_spec = Window.partitionBy("omd_id").orderBy("delivery_date")
    expected = F.lag(F.struct(F.col("next_date").alias("delivery_date"), *fields)).over(
        window_spec
    )
    is_new_version = ~expected.eqNullSafe(F.struct("delivery_date", *fields))
    return (
        deduplicated.withColumn("starts", is_new_version)
        .withColumn(
            "version_number", F.count_if("starts").over(window_spec).cast("int")
        )
        .groupBy("omd_id", "version_number", *fields)
        .agg(
            F.expr("min(delivery_date) AS valid_from"),
            F.expr("max_by(next_date, delivery_date) AS valid_to"),
        )
        .select("omd_id", "version_number", "valid_from", "valid_to", *fields)
    )


def _get_last_line_per_id(
    raw_spots: DataFrame, fields: Sequence[str], struct_name: str
) -> DataFrame:
    """Return each id's last line as a struct. Spark drops earlier lines before the shuffle."""
    return (
        cast_fields(raw_spots, ["omd_id"])
        .filter("omd_id IS NOT NULL")
        .selectExpr(
            "omd_id",
            "line_id",
            f"struct({', '.join(map(quoted, fields))}) AS {struct_name}",
        )
        .withColumn(
            "age",
            F.expr("row_number() OVER (PARTITION BY omd_id ORDER BY line_id DESC)"),
        )
        .filter("age = 1")
        .select("omd_id", struct_name)
    )


def _get_next_delivery_date(delivery_dates: Sequence[dt.date]) -> Column:
    """Map each row's delivery date to the next one, or to null for the latest delivery."""
    map_entries = [
        f"DATE '{date}', DATE '{next_date}'"
        for date, next_date in pairwise(delivery_dates)
    ]
    return F.expr(
        f"map({', '.join(map_entries)})[delivery_date]" if map_entries else "date(NULL)"
    )
