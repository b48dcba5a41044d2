"""Process delivery streams incrementally while a delivery's files are still arriving."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.periods import period_start
from airledger.layouts import SPOT_FIELDS, TOTAL_TYPE
from airledger.operators.conform import cast_fields
from airledger.operators.joins import salted_join
from airledger.plans.master import conform_current, conform_legacy
from airledger.quality.formats import with_fault_counts
from airledger.reports.spend import (
    WEEKLY_START_DATE,
    compute_weekly_spend,
    aggregate_weekly_totals,
)
from airledger.sources.deliveries import with_delivery_date
from airledger.storage.scratch import checkpointed
from airledger.streaming.runs import (
    StreamRun,
    append_batch_idempotent,
    append_deduplicated,
    cached,
    merge_batch_idempotent,
    read_candidate_rows,
    sum_columns,
)

_SPOT_KEY = ("delivery_date", "omd_id")
_SPOT_COLUMNS = ("calendar_spotdate", "spot_rate")
_ATTRIBUTION_COLUMNS = ("lift_total", "lift_acom", "lift_dna", "outlier")
_ERROR_COUNT_COLUMNS = ("blanks", "errors", "faulty_rows")
_LATEST_DATE = "max(latest_spot_date) AS latest_spot_date"


def start_scorecards(spot_rows: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain each delivery's file, row, duplicate id and error counts in ``run.result``."""
    seen_ids = run.table("seen_ids", ["delivery_date"])
    file_metrics = run.table("file_tallies")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_ids = append_deduplicated(seen_ids, batch_id, batch.select(*_SPOT_KEY))
            # Distinct ids are counted per delivery, so their counts have a null file name.
            id_counts = new_ids.selectExpr("delivery_date", "1 AS distinct_ids")
            amounts = batch.drop("omd_id").unionByName(
                id_counts, allowMissingColumns=True
            )
            run.result.replace(
                _build_scorecards(
                    merge_batch_idempotent(
                        file_metrics, batch_id, amounts, _aggregate_file_metrics
                    )
                )
            )

    validated = cast_fields(
        with_fault_counts(with_delivery_date(spot_rows)), ["omd_id", "spot_date"]
    ).selectExpr(
        *_SPOT_KEY,
        "file_name",
        "1 AS row_count",
        "blanks",
        "errors",
        "int(errors > 0) AS faulty_rows",
        "spot_date AS latest_spot_date",
    )
    return run.start(validated.writeStream.foreachBatch(process_batch))


def start_attribution_pairs(
    spot_rows: DataFrame, attribution_rows: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Append each matching spot and attribution pair to ``run.result`` once both have arrived.

    Either side can be arbitrarily late, so a stream-stream join could never evict its state, and
    it would send each hot key to a single task. Rows are instead buffered in a table partitioned
    by delivery date.
    """
    join_state = run.table("arrivals", ["delivery_date"])

    def prepare_join_input(
        df: DataFrame, line_id_col: str, fields: tuple[str, ...]
    ) -> DataFrame:
        projected = with_delivery_date(df).selectExpr(
            *_SPOT_KEY, f"line_id AS {line_id_col}", *fields
        )
        return cast_fields(projected, ["omd_id", *fields]).filter("omd_id IS NOT NULL")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = append_batch_idempotent(
            join_state, batch_id, batch.withColumn("batch_id", F.expr(f"{batch_id}L"))
        )
        spots = new_rows.dropna(subset="spot_line_id")
        attribution = new_rows.dropna(subset="attribution_line_id")
        pairs = _join_spots_to_attribution(
            spots, read_candidate_rows(join_state, spots, _SPOT_KEY)
        )
        if batch_id > 0:
            candidates = read_candidate_rows(join_state, attribution, _SPOT_KEY)
            prior_candidates = candidates.filter(f"batch_id < {batch_id}")
            pairs = pairs.unionByName(
                _join_spots_to_attribution(prior_candidates, attribution)
            )
        append_batch_idempotent(run.result, batch_id, pairs)

    combined_stream = prepare_join_input(
        spot_rows, "spot_line_id", _SPOT_COLUMNS
    ).unionByName(
        prepare_join_input(
            attribution_rows, "attribution_line_id", _ATTRIBUTION_COLUMNS
        ),
        allowMissingColumns=True,
    )
    return run.start(combined_stream.writeStream.foreachBatch(process_batch))


def start_weekly_spend(
    spot_rows: DataFrame,
    legacy: DataFrame,
    run: StreamRun,
    since: dt.date = WEEKLY_START_DATE,
) -> StreamingQuery:
    """Maintain weekly spend across the legacy rows and the latest delivery in ``run.result``.

    The streaming state holds one row per delivery and week.
    """
    legacy_spend = checkpointed(compute_weekly_spend(conform_legacy(legacy), since))
    week_col, *measures = legacy_spend.columns

    def process_batch(all_deliveries: DataFrame, batch_id: int) -> None:
        with cached(all_deliveries):
            [latest_date] = all_deliveries.select(F.max("delivery_date")).first()
            current_spend = all_deliveries.filter(
                F.col("delivery_date") == latest_date
            ).dropna(subset=week_col)
            combined_spend = current_spend.drop("delivery_date").unionByName(
                legacy_spend
            )
            totals = (
                F.sum(measure).cast(TOTAL_TYPE).alias(measure) for measure in measures
            )
            run.result.replace(combined_spend.groupBy(week_col).agg(*totals))

    spots = conform_current(
        cast_fields(with_delivery_date(spot_rows), SPOT_FIELDS), keep=["delivery_date"]
    )
    # Keep out-of-range rows under a null week, as they still determine the latest delivery.
    in_report_range = F.col("calendar_spotdate") >= F.lit(since)
    report_week = F.when(
        in_report_range, period_start("calendar_spotdate", "week")
    ).alias(week_col)
    weekly_totals = aggregate_weekly_totals(spots, "delivery_date", report_week)
    return run.start_with_small_state(
        weekly_totals.writeStream.outputMode("complete").foreachBatch(process_batch)
    )


def _aggregate_file_metrics(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("delivery_date", "file_name").agg(
        *sum_columns("row_count", "distinct_ids", *_ERROR_COUNT_COLUMNS),
        F.expr(_LATEST_DATE),
    )


def _build_scorecards(file_metrics: DataFrame) -> DataFrame:
    return file_metrics.groupBy("delivery_date").agg(
        F.expr("count(file_name) AS files"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(row_count) - sum(distinct_ids) AS surplus_ids"),
        *sum_columns(*_ERROR_COUNT_COLUMNS),
        F.expr(_LATEST_DATE),
    )


def _join_spots_to_attribution(spots: DataFrame, attribution: DataFrame) -> DataFrame:
    """Join spots to attribution with a salted join, filtering each input to its own record type."""
    spot_line_col = "spot_line_id"
    attribution_line_col = "attribution_line_id"
    joined = salted_join(
        spots.dropna(subset=spot_line_col).select(
            *_SPOT_KEY, spot_line_col, *_SPOT_COLUMNS
        ),
        attribution.dropna(subset=attribution_line_col).select(
            *_SPOT_KEY, attribution_line_col, *_ATTRIBUTION_COLUMNS
        ),
        _SPOT_KEY,
        spread_left=spot_line_col,
        spread_right=attribution_line_col,
    )
    return joined.select(
        spot_line_col,
        attribution_line_col,
        *_SPOT_KEY,
        *_SPOT_COLUMNS,
        *_ATTRIBUTION_COLUMNS,
    )
