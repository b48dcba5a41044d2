"""Stage every delivery as CSV and release the approved ones to the warehouse loader."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.layouts import NUMBER_TYPE, TOTAL_TYPE
from airledger.plans.inputs import Inputs
from airledger.quality.gate import DEFAULT_BOUNDS, GateBounds, gate_checks
from airledger.sources.csv_files import list_files, scan_files
from airledger.sources.deliveries import list_deliveries, format_delivery_date
from airledger.storage.files import FileSystemClient
from airledger.storage.handoff import copy_handoff, withdraw_handoff, write_handoff

RELEASE_SCHEMA = (
    f"delivery_date date, approved boolean, staged_records bigint, staged_spend {TOTAL_TYPE}, "
    f"released_records bigint, released_spend {TOTAL_TYPE}, released_lift {TOTAL_TYPE}"
)


def release_deliveries(
    inputs: Inputs,
    staging_dir: str,
    loader_dir: str,
    bounds: GateBounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Stage each delivery's feed by date, release approved ones, and return read-back metrics.

    Each feed uses the latest attribution as of its delivery date. Both directories hold one copy
    per delivery, but ``loader_dir`` holds only those that pass the quality gate. Replaced copies
    are archived to ``_history`` under ``staging_dir``.
    """
    spark = inputs.spark
    history_dir = f"{staging_dir}/_history"
    checks_df = gate_checks(inputs.all_spots, bounds)
    approved_by_date = dict(checks_df.select("delivery_date", "approved").collect())
    metrics_dfs = [spark.createDataFrame([], RELEASE_SCHEMA)]
    for delivery in list_deliveries(inputs.read("spot_deliveries")):
        approved = approved_by_date[delivery.date]
        date_str = format_delivery_date(delivery.date)
        staged_dir = f"{staging_dir}/{date_str}"
        released_dir = f"{loader_dir}/{date_str}"
        feed_df = inputs.feed_as_of(delivery).drop("row_key")
        if approved:
            write_handoff(feed_df, staged_dir, history_dir)
            copy_handoff(spark, staged_dir, released_dir, history_dir)
        else:
            withdraw_handoff(spark, released_dir, history_dir)
            write_handoff(feed_df, staged_dir, history_dir)
        metrics_dfs.append(
            _compute_release_metrics(
                spark, delivery.date, approved, staged_dir, released_dir
            )
        )
    return reduce(DataFrame.unionByName, metrics_dfs)


def _compute_release_metrics(
    spark: SparkSession,
    date: dt.date,
    approved: bool,
    staged_dir: str,
    released_dir: str,
):
    def read_records(path: str) -> DataFrame:
        files = (
            list_files(spark, path)
            if FileSystemClient(spark, path).exists(path)
            else []
        )
        df = scan_files(spark, files, ["spot_rate", "lift_total"])
        return df.filter("reason IS NULL").selectExpr(
            f"{path == released_dir} AS released",
            f"spot_rate::{NUMBER_TYPE} AS spend",
            f"lift_total::{NUMBER_TYPE} AS lift",
        )

    return (
        read_records(staged_dir)
        .union(read_records(released_dir))
        .select(
            F.lit(date).alias("delivery_date"),
            F.lit(approved).alias("approved"),
            F.expr("count_if(NOT released) AS staged_records"),
            F.expr("sum(spend) FILTER (WHERE NOT released) AS staged_spend"),
            F.expr("count_if(released) AS released_records"),
            F.expr("sum(spend) FILTER (WHERE released) AS released_spend"),
            F.expr("sum(lift) FILTER (WHERE released) AS released_lift"),
        )
    )
