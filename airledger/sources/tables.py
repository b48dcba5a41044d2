"""Schemas and readers for source tables, each stored as a ``<name>.parquet`` file or directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.sql_text import quoted
from airledger.layouts import LEGACY_WIDTHS, LIFT_FIELDS, NUMBER_TYPE, SPOT_FIELDS
from airledger.storage.files import FileSystemClient, escape_glob_path

# Maximum compressed size on disk for a table to be broadcast.
MAX_BROADCAST_BYTES = 8 * 2**20

# Caps the micro-batch size so that a backlog is not processed in a single batch.
MAX_BYTES_PER_BATCH = 2**38


def _build_columns_ddl(sql_type: str, columns: Iterable[str]) -> str:
    return ", ".join(f"{quoted(column)} {sql_type}" for column in columns)


SPOT_FILE_SCHEMA = _build_columns_ddl("string", SPOT_FIELDS)

_LINE_METADATA_SCHEMA = "line_id bigint, file_name string"
_VENDOR_FIELDS = ("omd_id", "network", "spot_date", "spot_starttime", *LIFT_FIELDS)
_LEGACY_DATE_COLUMNS = (
    "spot_date",
    "broadcast_week",
    "broadcast_month",
    "calendar_spotdate",
    "calendar_month",
)
_LEGACY_NUMERIC_COLUMNS = (
    "net_spend",
    "spend",
    "full_rate",
    "imps_000",
    "adj_impressions",
    "grps",
    "position",
)

SCHEMAS = {
    "spot_deliveries": f"{_LINE_METADATA_SCHEMA}, {SPOT_FILE_SCHEMA}",
    "attribution_deliveries": f"{_LINE_METADATA_SCHEMA}, {_build_columns_ddl('string', _VENDOR_FIELDS)}",
    "early_delivery_lines": f"{_LINE_METADATA_SCHEMA}, line_text string",
    "legacy_spots": (
        f"id bigint, creative_campaign string, {_build_columns_ddl('string', LEGACY_WIDTHS)}, "
        f"{_build_columns_ddl('date', _LEGACY_DATE_COLUMNS)}, {_build_columns_ddl(NUMBER_TYPE, _LEGACY_NUMERIC_COLUMNS)}"
    ),
    "fact_visits": (
        "servertimemst timestamp_ntz, visitorid bigint, siteid bigint, useragentstring string, "
        "entrypagenameid bigint, firstpromotionid bigint, entryusertypeid bigint, "
        "bouncedvisit int, spidervisit int, visitnumber int, visittraffictype string"
    ),
    "fact_registrant": (
        "registrationdate timestamp_ntz, prospectid bigint, registrationsiteid bigint, "
        "externalregistrantpromotionid bigint"
    ),
    "fact_subscription": (
        "signupcreatedate timestamp_ntz, signupquantity bigint, netbillthroughquantity bigint, "
        "programinid bigint, promotionid bigint, subscriptiontypeid bigint, countryid bigint"
    ),
    "fact_netsales": (
        "ordercreatedate timestamp_ntz, netsalesquantity bigint, promotionid bigint, "
        "productid bigint, siteid bigint"
    ),
    "dim_useragent": "useragentstring string",
    "dim_promotion": "promotionid bigint, subchannel string",
    "dim_product": "productid bigint, sku string",
    "dim_lookup": (
        "dim_name string, siteid bigint, entrypagenameid bigint, usertypeid bigint, "
        "programinid bigint, programinparentdescription string, subscriptiontypeid bigint, "
        "countryid bigint, countrysubregiondescription string, sku string"
    ),
}

# Maps each small dimension stored in ``dim_lookup`` to the columns it uses.
LOOKUPS = {
    "site": ("siteid",),
    "entrypage": ("entrypagenameid",),
    "usertype": ("usertypeid",),
    "subscriptiontype": ("subscriptiontypeid",),
    "program": ("programinid", "programinparentdescription"),
    "country": ("countryid", "countrysubregiondescription"),
    "kit": ("sku",),
}


class SourceTables:
    """Reads source tables from a directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._read: dict[str, DataFrame] = {}
        self._bytes: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table, memoizing the DataFrame so all reports in a run use the same snapshot."""
        if name not in self._read:
            self._read[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._read[name]

    def datasets(self) -> dict[str, DataFrame]:
        """Return all available tables, plus each ``dim_lookup`` dimension as ``dim_<name>``."""
        fs_client = FileSystemClient(self.spark, self.folder)
        tables = {
            name: self.read(name)
            for name in SCHEMAS
            if fs_client.exists(self.path(name))
        }
        if lookup := tables.get("dim_lookup"):
            for name, columns in LOOKUPS.items():
                tables[f"dim_{name}"] = lookup.filter(f"dim_name = '{name}'").select(
                    *columns
                )
        return tables

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        path = self.path(name)
        if FileSystemClient(self.spark, path).is_file(path):
            # File stream sources require a directory or glob, so express a single file as a glob.
            path = f"{escape_glob_path(self.folder)}/{{{name}}}.parquet"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)

    def is_small(self, name: str) -> bool:
        """Return whether the table is small enough to broadcast."""
        if name not in self._bytes:
            self._bytes[name] = FileSystemClient(self.spark, self.folder).size(
                self.path(name)
            )
        return self._bytes[name] <= MAX_BROADCAST_BYTES
