"""Creative-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import (
    with_row_counts,
    zero_if_null,
    safe_divide,
    total,
)
from airledger.functions.periods import period_start
from airledger.layouts import TOTAL_TYPE
from airledger.operators.components import component_roots
from airledger.operators.conform import cast_fields
from airledger.operators.joins import salted_join
from airledger.plans.feed import normalize_feed_text, with_attribution_summary
from airledger.plans.master import clean_titles
from airledger.reports.response import VALID_LIFT_CONDITION
from airledger.storage.scratch import checkpointed


def compute_creative_wearout(spots: DataFrame, attribution: DataFrame) -> DataFrame:
    """Compute each creative's weekly response per impression and cumulative impressions."""
    spot_summary = with_attribution_summary(
        spots,
        attribution,
        copies=F.count("*"),
        trusted_copies=F.expr(f"count_if({VALID_LIFT_CONDITION})"),
        trusted_lift=F.expr(f"sum(lift_total) FILTER (WHERE {VALID_LIFT_CONDITION})"),
    )
    response = F.expr("sum(trusted_lift) FILTER (WHERE imps_000 > 0)")
    impressions = F.expr("sum(imps_000 * trusted_copies) FILTER (WHERE imps_000 > 0)")
    weekly_metrics = (
        clean_titles(normalize_feed_text(spot_summary.fillna({"copies": 1})))
        .dropna(subset=["creative_title_uniform", "calendar_spotdate"])
        .groupBy("creative_title_uniform", period_start("calendar_spotdate", "week"))
        .agg(
            F.sum("copies").alias("spots"),
            zero_if_null(total("imps_000")).alias("imps"),
            safe_divide(response, impressions).alias("response_rate"),
        )
    )
    window_clause = "OVER (PARTITION BY creative_title_uniform ORDER BY calendar_week)"
    return weekly_metrics.selectExpr(
        "creative_title_uniform",
        "calendar_week",
        f"int(date_diff(calendar_week, min(calendar_week) {window_clause}) DIV 7) AS weeks_since_launch",
        "spots",
        "imps",
        f"cast(sum(imps) {window_clause} AS {TOTAL_TYPE}) AS cumulative_imps",
        "response_rate",
    )


def creative_families(master: DataFrame) -> DataFrame:
    """Group ISCI codes into families: connected components of original-to-adjusted code pairs.

    A family is identified by its smallest code and totals the spots and spend of all its members.
    """
    edge_columns = ("isci", "isci_adjusted")
    edges = checkpointed(
        cast_fields(with_row_counts(master), edge_columns)
        .groupBy(*edge_columns)
        .agg(F.sum("copies").alias("spots"), total("net_rate").alias("spend"))
    )
    nodes = (
        edges.selectExpr("isci AS node", "spots", "spend")
        .unionByName(
            edges.selectExpr("isci_adjusted AS node"), allowMissingColumns=True
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("spots").alias("spots"), F.sum("spend").alias("spend"))
    )
    members = checkpointed(
        nodes.join(component_roots(edges, *edge_columns), "node", "left").selectExpr(
            "node AS code", "coalesce(root, node) AS family_code", "spots", "spend"
        )
    )
    families = members.groupBy("family_code").agg(
        F.expr("count(*) AS family_size"),
        F.expr("coalesce(sum(spots), 0) AS family_spots"),
        F.expr(f"cast(coalesce(sum(spend), 0) AS {TOTAL_TYPE}) AS family_spend"),
    )
    joined = salted_join(members, families, ["family_code"], spread_left="code")
    return joined.select("code", *families.columns)
