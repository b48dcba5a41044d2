"""Queries that run each job once, from a directory of source tables into a temporary warehouse."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from airledger.jobs.release import release_deliveries
from airledger.jobs.replay import replay_deliveries
from airledger.jobs.upsert import upsert_deliveries
from airledger.jobs.warehouse import Warehouse
from airledger.plans.feed import build_current_feed
from airledger.plans.inputs import Inputs
from airledger.plans.master import select_export_rows
from airledger.session import build_wide_row_session
from airledger.sources.deliveries import get_last_two_deliveries
from airledger.storage.scratch import checkpointed, make_scratch_path

QUARTERLY_SPEND_ON_MESSAGE = """
    SELECT agency_dsc,
           trunc(calendar_spotdate, 'quarter') AS quarter_of,
           count(*) AS spots,
           count(DISTINCT uniform_network) AS networks,
           sum(net_rate) AS spend,
           sum(imps_000) AS imps
    FROM master_log
    WHERE calendar_spotdate >= :since AND message = :message
    GROUP BY ALL
"""

# Pre-aggregate facts by day and promotion before joining to avoid skew from a dominant promotion.
CHANNELS_ON_HIGH_SPEND_DAYS = """
    WITH spend AS (
        SELECT day, sum(net_rate) AS spend
        FROM (SELECT calendar_spotdate AS day, net_rate FROM master_log
              WHERE calendar_spotdate BETWEEN :since AND :until
              UNION ALL SELECT explode(sequence(:since, :until)), 0)
        GROUP BY day
    ), days AS (
        SELECT *, count_if(heavy) OVER () AS heavy_days, count_if(NOT heavy) OVER () AS other_days
        FROM (SELECT day, spend * int(count(*) OVER ()) > sum(spend) OVER () AS heavy FROM spend)
    ), facts (fact_table, moment, promotionid) AS (
        SELECT 'fact_visits', servertimemst, firstpromotionid FROM fact_visits
        UNION ALL SELECT 'fact_registrant', registrationdate, externalregistrantpromotionid
                  FROM fact_registrant
        UNION ALL SELECT 'fact_subscription', signupcreatedate, promotionid FROM fact_subscription
        UNION ALL SELECT 'fact_netsales', ordercreatedate, promotionid FROM fact_netsales
    ), daily AS (
        SELECT fact_table, date(moment) AS day, promotionid, count(*) AS row_count
        FROM facts WHERE moment >= :since AND moment < date_add(:until, 1)
        GROUP BY ALL
    )
    SELECT fact_table,
           subchannel,
           sum(if(heavy, row_count, 0)) AS heavy_rows,
           sum(if(heavy, 0, row_count)) AS other_rows,
           try_divide(try_divide(heavy_rows, heavy_days), try_divide(other_rows, other_days))
               AS heavy_index
    FROM daily JOIN days USING (day) JOIN dim_promotion USING (promotionid)
    GROUP BY fact_table, subchannel, heavy_days, other_days
"""


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the master table with parameterised SQL for quarterly DNA kit ad spend by agency."""
    parameters = {"since": dt.date(2016, 1, 1), "message": "DNA"}
    warehouse = _build_warehouse_with_master(Inputs(spark, data_dir))
    return warehouse.sql(QUARTERLY_SPEND_ON_MESSAGE, parameters)


def sql_over_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the master, fact and dimension tables for channel uplift on days of high TV spend."""
    parameters = {"since": dt.date(2016, 3, 1), "until": dt.date(2018, 6, 24)}
    warehouse = _build_warehouse_with_master(Inputs(spark, data_dir))
    return warehouse.sql(CHANNELS_ON_HIGH_SPEND_DAYS, parameters, data_dir)


def approved_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all deliveries as CSV, release the approved ones, and return metrics for both sets."""
    inputs = Inputs(build_wide_row_session(spark), data_dir)
    root = make_scratch_path(spark, "handoff")
    return release_deliveries(inputs, f"{root}/staging", f"{root}/loader")


def table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed table after overwriting the previous spot delivery with the latest one."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for delivery in get_last_two_deliveries(inputs.read("spot_deliveries")):
        feed_df = build_current_feed(inputs.spot_text(delivery), inputs.attribution)
        warehouse.load_feed(feed_df, delivery and delivery.date)
    return warehouse.feed.read().drop("row_key")


def delivery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the quality-gated load in date order and return master metrics per delivery."""
    session = build_wide_row_session(spark)
    return replay_deliveries(Inputs(session, data_dir), Warehouse.temporary(session))


def spot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries sequentially and return the latest version of each spot."""
    spot_deliveries_df = Inputs(spark, data_dir).read("spot_deliveries")
    return upsert_deliveries(spot_deliveries_df, Warehouse.temporary(spark))


def _build_warehouse_with_master(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    warehouse.refresh(inputs.legacy, inputs.feed, inputs.delivery_date)
    return warehouse
