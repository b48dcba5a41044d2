"""Schemas of the source files, the master table and the export."""

NUMBER_TYPE = "decimal(15,5)"
TOTAL_TYPE = "decimal(25,5)"

# Fields of the current agency's spot files, in file order.
SPOT_FIELDS = (
    "omd_id",
    "network",
    "property",
    "program_starttime",
    "program_endtime",
    "program_aired",
    "buy_type",
    "dp",
    "spotlength",
    "spot_date",
    "spot_starttime",
    "c_b_s",
    "isci",
    "daypart",
    "week_of",
    "month",
    "quarter",
    "uniform_network",
    "airing_type",
    "isci_adjusted",
    "creative_title",
    "spot",
    "buy_type_category",
    "celebrity",
    "wdytya_premiere",
    "adu",
    "paid_unit",
    "broadcast_year",
    "broadcast_dow",
    "adj_impressions",
    "product",
    "message",
    "media_schedule",
    "repeat",
    "calendar_spotdate",
    "calendar_month",
    "calendar_dow",
    "imps_000",
    "position",
    "pod_position",
    "funded_by",
    "grps",
    "spot_rate",
    "creative_campaign",
    "grps_live_sd",
    "imps_000_live_sd",
    "grps_actual_c3",
    "imps_000_actual_c3",
    "feed",
    "live_telecast",
    "genre_program",
    "network_tier",
    "genre_network",
    "creative_title_uniform",
    "grps_best_available",
    "imps_000_best_available",
)

# Fields that the attribution vendor adds to a spot.
LIFT_FIELDS = ("lift_total", "lift_acom", "lift_dna", "outlier", "outlier_category")

ATTRIBUTION_FIELDS = ("omd_id", *LIFT_FIELDS)
FEED_FIELDS = (*SPOT_FIELDS, *LIFT_FIELDS)

# Usual fields of the agency's early files, in file order.
EARLY_FIELDS = (
    "network",
    "property",
    "omd_id",
    "property_starttime",
    "property_endtime",
    "buy_type",
    "dp",
    "spotlength",
    "spot_date",
    "spot_starttime",
    "c_b_s",
    "clearance",
    "week_of",
    "creative_title",
    "buy_type_category",
    "product",
    "message",
    "calendar_spotdate",
    "imps_000",
    "position",
    "spot_rate",
)

TITLE_FIELDS = ("creative_title", "creative_title_uniform")

# Common schema for both agencies' feeds. The master table adds row_number.
MASTER_COLUMNS = (
    "agency_dsc",
    "omd_id",
    "network",
    "property",
    "program_starttime",
    "program_endtime",
    "program_aired",
    "buy_type",
    "dp",
    "spotlength",
    "spot_date",
    "spot_starttime",
    "c_b_s",
    "isci",
    "daypart",
    "broadcast_week",
    "broadcast_month",
    "quarter",
    "uniform_network",
    "airing_type",
    "isci_adjusted",
    "creative_title",
    "spot",
    "buy_type_category",
    "celebrity",
    "wdytya_premiere",
    "adu",
    "paid_unit",
    "broadcast_year",
    "broadcast_dow",
    "adj_impressions",
    "product",
    "message",
    "media_schedule",
    "repeat",
    "calendar_spotdate",
    "calendar_month",
    "calendar_dow",
    "imps_000",
    "position",
    "pod_position",
    "funded_by",
    "grps",
    "net_rate",
    "full_rate",
    "rate",
    "creative_campaign",
    "grps_live_sd",
    "imps_000_live_sd",
    "grps_actual_c3",
    "imps_000_actual_c3",
    "feed",
    "live_telecast",
    "genre_program",
    "network_tier",
    "genre_network",
    "creative_title_uniform",
    "grps_best_available",
    "imps_000_best_available",
    *LIFT_FIELDS,
)

# Columns of the published export, in report order.
EXPORT_COLUMNS = (
    "row_number",
    "agency_dsc",
    "network",
    "uniform_network",
    "genre_network",
    "c_b_s",
    "property",
    "program_starttime",
    "program_endtime",
    "program_aired",
    "genre_program",
    "creative_campaign",
    "creative_title",
    "creative_title_uniform",
    "buy_type",
    "buy_type_category",
    "funded_by",
    "product",
    "message",
    "spot_date",
    "calendar_spotdate",
    "calendar_month",
    "calendar_dow",
    "spot_starttime",
    "spotlength",
    "broadcast_week",
    "quarter",
    "broadcast_month",
    "broadcast_dow",
    "dp",
    "daypart",
    "position",
    "pod_position",
    "isci",
    "isci_adjusted",
    "airing_type",
    "spot",
    "celebrity",
    "wdytya_premiere",
    "adu",
    "paid_unit",
    "media_schedule",
    "repeat",
    "net_rate",
    "rate",
    "full_rate",
    "imps_000_best_available",
    "imps_000",
    "imps_000_live_sd",
    "imps_000_actual_c3",
    "adj_impressions",
    "grps_best_available",
    "grps",
    "grps_live_sd",
    "grps_actual_c3",
    *LIFT_FIELDS,
)

# Source-to-target column name mappings between schemas.
EARLY_TO_FEED = {
    "property_starttime": "program_starttime",
    "property_endtime": "program_endtime",
}
FEED_TO_MASTER = {
    "week_of": "broadcast_week",
    "month": "broadcast_month",
    "spot_rate": "net_rate",
}
LEGACY_TO_MASTER = {
    "id": "omd_id",
    "property_starttime": "program_starttime",
    "property_endtime": "program_endtime",
    "broadcast_quarter": "quarter",
    "dow": "broadcast_dow",
    "broadcast_rerun": "repeat",
    "net_spend": "net_rate",
    "spend": "rate",
}

# The former agency's string columns, grouped by the length they are truncated to in the master.
_LEGACY_COLUMNS_BY_WIDTH = {
    250: ("network", "property", "uniform_network"),
    200: ("creative_title", "celebrity"),
    150: ("buy_type_category", "network_tier"),
    100: ("wdytya_premiere", "calendar_dow"),
    50: (
        "property_starttime",
        "property_endtime",
        "buy_type",
        "spot_starttime",
        "c_b_s",
        "isci",
        "isci_adjusted",
        "daypart",
        "airing_type",
        "dow",
        "product",
        "message",
        "media_schedule",
        "broadcast_rerun",
        "funded_by",
    ),
    15: ("dp", "spotlength", "broadcast_quarter"),
    10: ("adu", "broadcast_year"),
    5: ("spot",),
}
LEGACY_WIDTHS = {
    name: width for width, names in _LEGACY_COLUMNS_BY_WIDTH.items() for name in names
}

DATE_COLUMNS = frozenset(
    {
        "spot_date",
        "week_of",
        "month",
        "broadcast_week",
        "broadcast_month",
        "calendar_spotdate",
        "calendar_month",
    }
)
NUMBER_COLUMNS = frozenset(
    {
        "spot_rate",
        "net_rate",
        "rate",
        "full_rate",
        "position",
        "pod_position",
        "adj_impressions",
        "imps_000",
        "imps_000_live_sd",
        "imps_000_actual_c3",
        "imps_000_best_available",
        "grps",
        "grps_live_sd",
        "grps_actual_c3",
        "grps_best_available",
        "lift_total",
        "lift_acom",
        "lift_dna",
    }
)


def type_of(column: str) -> str:
    """Return a column's SQL type, which is the same in every schema in this module."""
    if column in DATE_COLUMNS:
        return "date"
    if column in NUMBER_COLUMNS:
        return NUMBER_TYPE
    return "bigint" if column == "row_number" else "string"
