"""Standalone queries for the feed, the master and their intermediate steps, for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.layouts import EARLY_FIELDS, EXPORT_COLUMNS, LIFT_FIELDS
from airledger.operators.conform import conform, cast_fields
from airledger.plans import feed, master
from airledger.plans.inputs import Inputs
from airledger.sources.deliveries import filter_by_delivery, get_latest_delivery


def current_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current feed: the latest spots, typed, cleaned and joined to attribution."""
    return Inputs(spark, data_dir).feed.drop("row_key")


def master_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every airing from both agencies in the master schema, numbered by airing date."""
    return Inputs(spark, data_dir).master


def attribution_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest spots to the latest attribution, keeping both line ids for lineage."""
    inputs = Inputs(spark, data_dir)
    joined = feed.join_attribution(*inputs.spots_and_attribution)
    return joined.select(
        "line_id", "attribution_line_id", "omd_id", "spot_rate", *LIFT_FIELDS
    )


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spots by raw creative title and its normalized forms in the feed and the master."""
    spots = Inputs(spark, data_dir).spots.withColumn(
        "delivered_title", F.col("creative_title")
    )
    normalized = feed.normalize_feed_text(spots).withColumn(
        "feed_title", F.col("creative_title")
    )
    return (
        master.clean_titles(normalized)
        .groupBy(
            "delivered_title",
            "feed_title",
            F.col("creative_title").alias("master_title"),
        )
        .agg(F.count("*").alias("spots"))
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort spots and their lift by id, nulls last, for comparison with the vendor's file."""
    sort_keys = (F.asc_nulls_last("omd_id"), "line_id", "attribution_line_id")
    return attribution_join(spark, data_dir).orderBy(*sort_keys)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the legacy agency's rows to the master's schema and column widths."""
    return master.conform_legacy(Inputs(spark, data_dir).legacy)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both agencies' rows in the master schema, skipping the row-numbering shuffle."""
    inputs = Inputs(spark, data_dir)
    return master.union_feeds(inputs.legacy, inputs.feed)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the export columns in report order, without numbering or storing the rows."""
    return conform(union_feeds(spark, data_dir), EXPORT_COLUMNS).drop("row_number")


def conditional_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked and best available impressions. Legacy rows use the booked value for both."""
    columns = ("agency_dsc", "omd_id", "imps_000", "imps_000_best_available")
    return union_feeds(spark, data_dir).select(*columns)


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's row number range and spot count for each airing date."""
    return (
        master_log(spark, data_dir)
        .groupBy("spot_date")
        .agg(
            F.min("row_number").alias("first_row"),
            F.max("row_number").alias("last_row"),
            F.count("*").alias("spots"),
        )
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent, tracked, non-crawler main-site visits used by the grid reports."""
    return Inputs(spark, data_dir).conversions.visits.rows


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new domestic signups that match all four dimensions, by week and channel."""
    weekly_totals = Inputs(spark, data_dir).conversions.signups.by_channel("week")
    return weekly_totals.toDF("calendar_week", "subchannel", "signups", "subscriptions")


def snowflake_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales of products with a kit SKU, by week and channel."""
    weekly_totals = Inputs(spark, data_dir).conversions.kits.by_channel("week")
    return weekly_totals.toDF("calendar_week", "subchannel", "kits")
