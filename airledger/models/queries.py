"""Entry points that fit and apply each model on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from airledger.models import (
    lift_factors,
    media_mix,
    orders,
    segments,
    spot_lift,
    spots,
    traffic,
)
from airledger.plans.inputs import Inputs


def lift_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed lift with a main-effects fit by network, daypart and spot length."""
    return lift_factors.lift_factor_fit(*Inputs(spark, data_dir).spots_and_attribution)


def lift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lift for every spot, including those missing from the vendor's data."""
    return spots.predict_lift(*Inputs(spark, data_dir).spots_and_attribution)


def outlier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each spot's probability of an outlier flag before the vendor's file arrives."""
    return spots.predict_outliers(*Inputs(spark, data_dir).spots_and_attribution)


def audience_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each spot's final measured audience from its booking."""
    return spots.forecast_audience(Inputs(spark, data_dir).spots)


def program_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster programs by audience, price and response to find interchangeable buys."""
    return segments.program_segments(*Inputs(spark, data_dir).spots_and_attribution)


def spider_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent visits for crawler traffic, whether or not they are already flagged."""
    return traffic.score_crawlers(Inputs(spark, data_dir).read("fact_visits"))


def visit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the main site's hourly visits four weeks ahead from history and booked spots."""
    inputs = Inputs(spark, data_dir)
    return traffic.forecast_visits(inputs.site_visits, inputs.counted_master)


def order_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental signups and kit sales per thousand spent on each message."""
    inputs = Inputs(spark, data_dir)
    return orders.order_response(inputs.counted_master, inputs.conversions)


def media_mix_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate next quarter's budget across networks and dayparts to minimize cost per order."""
    inputs = Inputs(spark, data_dir)
    return media_mix.plan_budget(
        inputs.counted_master, orders.daily_orders(inputs.conversions)
    )


def overlapping_spot_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-spot lift from minute-level visits, splitting spikes among overlapping spots."""
    inputs = Inputs(spark, data_dir)
    return spot_lift.estimate_spot_lift(
        *inputs.spots_and_attribution, inputs.site_visits
    )
