"""Report entry points that run on a directory of source tables, using the latest deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.measures import total
from airledger.functions.periods import PERIOD_COLUMNS, period_start
from airledger.plans.inputs import Inputs
from airledger.reports import creatives, reach, response, retention, schedule, spend


def monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly brand visits to the main site by prospects, excluding bounces."""
    return Inputs(spark, data_dir).conversions.visits.tv_totals("month")


def monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly main-site registrations from TV-attributed channels."""
    return Inputs(spark, data_dir).conversions.registrations.tv_totals("month")


def monthly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly new US signups from TV-attributed channels, both total and billed."""
    return Inputs(spark, data_dir).conversions.signups.tv_totals("month")


def monthly_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net kit sales on the main site from TV-attributed channels."""
    return Inputs(spark, data_dir).conversions.kits.tv_totals("month")


def weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly spend and impressions, in total and for national and direct-response buys."""
    return spend.compute_weekly_spend(Inputs(spark, data_dir).counted_master)


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend and impressions in total, by message and by buy category."""
    return spend.compute_period_spend(Inputs(spark, data_dir).counted_master)


def period_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend with its week, month and quarter, for reconciling period totals."""
    period_cols = [
        period_start("calendar_spotdate", period) for period in PERIOD_COLUMNS
    ]
    grouped = Inputs(spark, data_dir).counted_master.groupBy(*period_cols)
    return grouped.agg(F.sum("copies").alias("spots"), total("net_rate").alias("spend"))


def classify_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly class, monthly class and total spend for each buy type."""
    return spend.summarize_buy_classes(Inputs(spark, data_dir).counted_master)


def network_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in spend and impressions per network and message."""
    return spend.compute_weekly_change(Inputs(spark, data_dir).counted_master)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pivot-ready totals by month, network, daypart and message, with all subtotals."""
    return spend.spend_cube(Inputs(spark, data_dir).counted_master)


def top_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five programs by spend for each network and quarter."""
    return spend.top_programs(Inputs(spark, data_dir).counted_master)


def approx_cpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost per thousand impressions (CPM) quantiles by network type and daypart."""
    return spend.estimate_cpm_quantiles(Inputs(spark, data_dir).counted_master)


def adstock_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily adstock per network and message, using geometric decay."""
    return spend.adstock(Inputs(spark, data_dir).counted_master)


def audience_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked and measured impressions by network and quarter, for make-good claims."""
    return schedule.compute_audience_delivery(Inputs(spark, data_dir).spots)


def spot_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spots that aired less than 15 minutes after another on the same network."""
    return schedule.spot_separation(Inputs(spark, data_dir).spots)


def cost_per_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank network and daypart buys by cost per unit of attributed lift."""
    return response.cost_per_lift(*Inputs(spark, data_dir).spots_and_attribution)


def spot_visit_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts for the five minutes before and after each airing, with vendor lift."""
    inputs = Inputs(spark, data_dir)
    return response.count_visits_around_spots(
        *inputs.spots_and_attribution, inputs.site_visits
    )


def visit_last_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each brand visit to the latest preceding spot to avoid double counting."""
    inputs = Inputs(spark, data_dir)
    return response.attribute_visits_to_last_spot(inputs.spots, inputs.site_visits)


def creative_wearout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creative's weekly response per impression against its cumulative impressions."""
    return creatives.compute_creative_wearout(
        *Inputs(spark, data_dir).spots_and_attribution
    )


def creative_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creative codes into families of related cuts, with spots and spend per family."""
    return creatives.creative_families(Inputs(spark, data_dir).counted_master)


def tv_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention of new visitors, segmented by spot attribution and message."""
    inputs = Inputs(spark, data_dir)
    return retention.compute_visitor_retention(
        inputs.counted_master, inputs.site_visits
    )


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct brand visitors per month and overall."""
    return reach.unique_visitors(Inputs(spark, data_dir).read("fact_visits"))


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per site over the trailing 1, 7 and 28 days."""
    return reach.rolling_visitors(Inputs(spark, data_dir).read("fact_visits"))


def frequent_visit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor IDs and user agents that account for at least 0.5% of all visits."""
    return reach.find_frequent_keys(Inputs(spark, data_dir).read("fact_visits"))
