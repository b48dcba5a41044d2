"""Persistent job state, stored under one root directory.

::

    tables/<name>/           feed, master and other persistent tables
    received/<date>/<name>/  raw rows ingested from each delivery
    findings/<date>/<name>/  data quality findings for each delivery
    handoff/<date>/          CSV of an approved delivery, for the loader
    rejected/<date>/         CSV of a rejected delivery, for inspection
    history/                 archive of replaced CSV copies
    reports/<date>/          reports published for each delivery
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from airledger.plans.master import master_log
from airledger.session import clone_session
from airledger.sources.deliveries import format_delivery_date
from airledger.sources.tables import SourceTables
from airledger.storage.bundles import read_bundle
from airledger.storage.files import FileSystemClient
from airledger.storage.handoff import withdraw_handoff, write_handoff
from airledger.storage.scratch import make_scratch_path
from airledger.storage.tables import VersionedTable, VersionLog


class Warehouse:
    """Manages the feed and master tables and the storage paths of their derived outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.feed = self.table("current_feed_load")
        self.master = self.table("master_log")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def table(self, name: str, partition_by: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/tables/{name}", partition_by)

    def path_for(self, subdir: str, delivery_date: dt.date) -> str:
        return f"{self.root}/{subdir}/{format_delivery_date(delivery_date)}"

    def received(self, delivery_date: dt.date, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path_for('received', delivery_date)}/{name}"
        )

    def findings(self, delivery_date: dt.date, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path_for('findings', delivery_date)}/{name}"
        )

    def hand_off(self, df: DataFrame, delivery_date: dt.date, approved: bool) -> str:
        """Write a delivery as CSV under ``handoff`` or ``rejected`` and return the output path.

        Any copy in the other directory is archived first.
        """
        target_subdir, stale_subdir = (
            ("handoff", "rejected") if approved else ("rejected", "handoff")
        )
        history_dir = f"{self.root}/history"
        withdraw_handoff(
            self.spark, self.path_for(stale_subdir, delivery_date), history_dir
        )
        return write_handoff(
            df, self.path_for(target_subdir, delivery_date), history_dir
        )

    def load_feed(self, feed_df: DataFrame, delivery_date: dt.date | None) -> DataFrame:
        """Overwrite the feed table with one delivery's feed."""
        return self.feed.replace(
            feed_df, delivery=delivery_date and delivery_date.isoformat()
        )

    def rebuild_master(self, legacy_df: DataFrame) -> DataFrame:
        """Rebuild the master table from the legacy rows and the stored feed, if there is one."""
        version = self.feed.versions.latest()
        if version is None:
            return self.master.replace(master_log(legacy_df, None))
        return self.master.replace(
            master_log(legacy_df, self.feed.read(version)),
            feed_version=version.number,
            delivery=version.labels["delivery"],
        )

    def refresh(
        self, legacy_df: DataFrame, feed_df: DataFrame, delivery_date: dt.date | None
    ) -> DataFrame:
        """Overwrite the feed, then rebuild the master. Use ``resume`` to recover if interrupted."""
        self.load_feed(feed_df, delivery_date)
        return self.rebuild_master(legacy_df)

    def resume(self, legacy_df: DataFrame) -> DataFrame:
        """Return the master table, rebuilding it first if it is missing or lags the stored feed."""
        feed_version = self.feed.versions.latest()
        master_version = self.master.versions.latest()
        if master_version is None or (
            feed_version
            and master_version.labels.get("feed_version") != feed_version.number
        ):
            return self.rebuild_master(legacy_df)
        return self.master.read(master_version)

    def loaded_delivery(self) -> dt.date | None:
        """Return the date of the delivery loaded in the master table, if any."""
        date_str = self.master.labels().get("delivery")
        return dt.date.fromisoformat(date_str) if date_str else None

    def datasets(self) -> dict[str, DataFrame]:
        """Return all stored tables and the loaded delivery's published reports, keyed by name."""
        names = FileSystemClient(self.spark, self.root).names(f"{self.root}/tables")
        tables = {name: self.table(name) for name in names}
        datasets = {
            name: table.read() for name, table in tables.items() if table.exists()
        }
        date = self.loaded_delivery()
        if date and VersionLog(self.spark, self.path_for("reports", date)).latest():
            datasets |= read_bundle(self.spark, self.path_for("reports", date))
        return datasets

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        tables_dir: str | None = None,
    ) -> DataFrame:
        """Run Spark SQL with ``:name`` parameters over ``datasets`` in an isolated session.

        If ``tables_dir`` is given, its fact, dimension and other source tables are also registered
        as temporary views.
        """
        session = clone_session(self.spark)
        sources = SourceTables(session, tables_dir).datasets() if tables_dir else {}
        for name, df in (sources | Warehouse(session, self.root).datasets()).items():
            df.createOrReplaceTempView(name)
        return session.sql(statement, args=dict(parameters or {}))
