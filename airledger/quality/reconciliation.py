"""Reconciliation checks for rows dropped or duplicated by joins and unions.

Every check aggregates each side to one row per key before comparing, which avoids the fan-out
being measured.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import with_row_counts, zero_if_null, total
from airledger.functions.periods import air_time, period_start
from airledger.layouts import TOTAL_TYPE
from airledger.plans.master import CURRENT_AGENCY, LEGACY_AGENCY
from airledger.sources.tables import SourceTables

# Maps each fact's foreign key columns to (dimension, dimension key). Dimensions without their
# own table are stored in dim_lookup.
FOREIGN_KEYS = {
    "fact_visits": {
        "siteid": ("site", "siteid"),
        "useragentstring": ("dim_useragent", "useragentstring"),
        "entrypagenameid": ("entrypage", "entrypagenameid"),
        "firstpromotionid": ("dim_promotion", "promotionid"),
        "entryusertypeid": ("usertype", "usertypeid"),
    },
    "fact_registrant": {
        "registrationsiteid": ("site", "siteid"),
        "externalregistrantpromotionid": ("dim_promotion", "promotionid"),
    },
    "fact_subscription": {
        "programinid": ("program", "programinid"),
        "promotionid": ("dim_promotion", "promotionid"),
        "subscriptiontypeid": ("subscriptiontype", "subscriptiontypeid"),
        "countryid": ("country", "countryid"),
    },
    "fact_netsales": {
        "promotionid": ("dim_promotion", "promotionid"),
        "productid": ("dim_product", "productid"),
        "siteid": ("site", "siteid"),
    },
}


def reconcile_master(
    legacy: DataFrame, spots: DataFrame, master: DataFrame
) -> DataFrame:
    """Compare the master's row counts and spend with its two sources, by agency and month."""

    def project_source(df: DataFrame, agency: str, spend_column: str) -> DataFrame:
        return df.selectExpr(
            f"'{agency}'", "calendar_spotdate", spend_column, "1L", "true"
        )

    combined = (
        with_row_counts(master)
        .selectExpr(
            "agency_dsc",
            "calendar_spotdate",
            "net_rate",
            "copies",
            "false AS is_source",
        )
        .union(project_source(legacy, LEGACY_AGENCY, "net_spend"))
        .union(project_source(spots, CURRENT_AGENCY, "spot_rate"))
    )
    return (
        combined.groupBy("agency_dsc", period_start("calendar_spotdate", "month"))
        .agg(
            F.expr("count_if(is_source) AS source_rows"),
            zero_if_null(total("net_rate", "is_source")).alias("source_spend"),
            F.expr("sum(if(is_source, 0, copies)) AS master_rows"),
            zero_if_null(total("net_rate", "NOT is_source")).alias("master_spend"),
        )
        .withColumn(
            "excess_spend", F.expr(f"cast(master_spend - source_spend AS {TOTAL_TYPE})")
        )
    )


def check_attribution_coverage(spots: DataFrame, attribution: DataFrame) -> DataFrame:
    """Return ids that do not match one-to-one between a spot and an attribution delivery."""
    comparison = _compare_totals_by_key(
        ["omd_id"],
        spot=spots.selectExpr("omd_id", "spot_rate AS amount"),
        attribution=attribution.selectExpr("omd_id", "lift_total AS amount"),
    )
    return comparison.filter("spot_rows <> 1 OR attribution_rows <> 1").selectExpr(
        "omd_id",
        "CASE WHEN attribution_rows = 0 THEN 'no_attribution' WHEN spot_rows = 0 THEN 'no_spot' "
        "ELSE 'repeated' END AS status",
        "spot_rows",
        "attribution_rows",
        "spot_amount AS spend",
        "attribution_amount AS lift",
    )


def find_feed_overlap(legacy: DataFrame, spots: DataFrame) -> DataFrame:
    """Find airings logged by both agencies, matched on network and air time."""
    air_time_column = air_time().alias("air_time")
    comparison = _compare_totals_by_key(
        ["network", "air_time"],
        legacy=legacy.select("network", air_time_column, F.expr("net_spend AS amount")),
        current=spots.select("network", air_time_column, F.expr("spot_rate AS amount")),
    )
    return comparison.filter("legacy_rows > 0 AND current_rows > 0").withColumnsRenamed(
        {"legacy_amount": "legacy_spend", "current_amount": "current_spend"}
    )


def dimension_match_audit(tables: SourceTables) -> DataFrame:
    """For each foreign key, count the fact rows that an inner join would drop or duplicate.

    Each fact table is scanned once for all of its keys, which are compared as strings.
    """
    key_counts = []
    for fact, foreign_keys in FOREIGN_KEYS.items():
        key_counts.append(
            _count_rows_by_key(tables.read(fact), fact, list(foreign_keys))
        )
        for column, (dimension, key) in foreign_keys.items():
            key_counts.append(
                _read_dimension(tables, dimension).selectExpr(
                    f"'{fact}'", f"'{column}'", f"string({key})", "0L", "1L"
                )
            )
    # Add a zero-count row per foreign key so that it is reported even if its tables are empty.
    placeholder_rows = [
        f"('{fact}', '{column}', NULL, 0L, 0L)"
        for fact, foreign_keys in FOREIGN_KEYS.items()
        for column in foreign_keys
    ]
    return (
        reduce(
            DataFrame.union,
            [*key_counts, tables.spark.sql(f"VALUES {', '.join(placeholder_rows)}")],
        )
        .groupBy("fact_table", "key_column", "key")
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("if(key IS NULL, NULL, sum(matches)) AS matches"),
        )
        .groupBy("fact_table", "key_column")
        .agg(
            F.expr("sum(rows) AS fact_rows"),
            F.expr("sum(if(key IS NULL, rows, 0)) AS null_keys"),
            F.expr("sum(if(matches = 0, rows, 0)) AS unmatched"),
            F.expr("sum(if(matches > 1, rows, 0)) AS multiplied"),
            F.expr("sum(if(matches > 1, rows * (matches - 1), 0)) AS extra_rows"),
        )
    )


def _compare_totals_by_key(keys: list[str], **sides: DataFrame) -> DataFrame:
    """Return each side's count (``<side>_rows``) and sum (``<side>_amount``) per non-null key."""
    tagged = (
        df.withColumn("side", F.lit(index)) for index, df in enumerate(sides.values())
    )
    count_exprs = [
        f"count_if(side = {index}) AS {name}_rows" for index, name in enumerate(sides)
    ]
    sum_exprs = [
        f"sum(amount) FILTER (WHERE side = {index}) AS {name}_amount"
        for index, name in enumerate(sides)
    ]
    combined = reduce(DataFrame.unionByName, tagged).dropna(subset=keys)
    return combined.groupBy(*keys).agg(*map(F.expr, count_exprs + sum_exprs))


def _count_rows_by_key(
    fact_df: DataFrame, fact_table: str, columns: list[str]
) -> DataFrame:
    """Count rows per distinct value of each column in ``columns``."""
    when_clauses = " ".join(
        f"WHEN grouping({column}) = 0 THEN '{column}'" for column in columns
    )
    key_casts = ", ".join(f"string({column})" for column in columns)
    return (
        fact_df.groupingSets([[column] for column in columns], *columns)
        .agg(
            F.expr(f"CASE {when_clauses} END AS key_column"), F.expr("count(*) AS rows")
        )
        .selectExpr(
            f"'{fact_table}' AS fact_table",
            "key_column",
            f"coalesce({key_casts}) AS key",
            "rows",
            "0L AS matches",
        )
    )


def _read_dimension(tables: SourceTables, dimension: str) -> DataFrame:
    if dimension.startswith("dim_"):
        return tables.read(dimension)
    return tables.read("dim_lookup").filter(F.col("dim_name") == dimension)
