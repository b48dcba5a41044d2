"""Single entry point for reading query inputs from a folder of source tables."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airledger.concurrency import run_concurrently
from airledger.layouts import ATTRIBUTION_FIELDS, SPOT_FIELDS
from airledger.operators.conform import cast_fields
from airledger.plans.conversions import (
    DEFAULT_RULES,
    ConversionRules,
    Conversions,
    filter_main_site_visits,
)
from airledger.plans.feed import build_weighted_feed, build_current_feed
from airledger.plans.master import counted_master, master_log
from airledger.sources.deliveries import (
    Delivery,
    with_delivery_date,
    filter_by_delivery,
    list_deliveries,
    get_latest_delivery,
)
from airledger.sources.tables import SourceTables
from airledger.storage.scratch import checkpointed


class Inputs(SourceTables):
    """The source tables and their typed views, used as report inputs."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: ConversionRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.conversions = Conversions(self, rules)

    def spot_text(self, delivery: Delivery | None) -> DataFrame:
        """Return the raw rows of one spot delivery."""
        return filter_by_delivery(self.read("spot_deliveries"), delivery)

    def spots_of(self, delivery: Delivery | None) -> DataFrame:
        """Return the typed rows of one spot delivery."""
        return cast_fields(self.spot_text(delivery), SPOT_FIELDS)

    def attribution_of(self, delivery: Delivery | None) -> DataFrame:
        """Return the typed rows of one attribution delivery."""
        df = filter_by_delivery(self.read("attribution_deliveries"), delivery)
        return cast_fields(df, ATTRIBUTION_FIELDS).drop(
            "network", "spot_date", "spot_starttime"
        )

    def attribution_as_of(self, date: dt.date) -> Delivery | None:
        """Return the latest attribution delivery dated on or before ``date``, if any."""
        candidates = (
            delivery
            for delivery in reversed(self._attribution_deliveries)
            if delivery.date <= date
        )
        return next(candidates, None)

    def feed_as_of(self, delivery: Delivery) -> DataFrame:
        """Build the feed for one spot delivery, using attribution as of its delivery date."""
        raw_spots = self.spot_text(delivery)
        attribution_delivery = self.attribution_as_of(delivery.date)
        if attribution_delivery is None:
            # Repartition: without a join shuffle, the few scan tasks would do all the work.
            return build_current_feed(raw_spots.repartition("line_id"), None)
        return build_current_feed(raw_spots, self.attribution_of(attribution_delivery))

    @cached_property
    def _attribution_deliveries(self) -> list[Delivery]:
        return list_deliveries(self.read("attribution_deliveries"))

    @cached_property
    def spot_delivery(self) -> Delivery | None:
        """The latest spot delivery."""
        return get_latest_delivery(self.read("spot_deliveries"))

    @property
    def delivery_date(self) -> dt.date | None:
        """The date of the latest spot delivery."""
        return self.spot_delivery.date if self.spot_delivery else None

    @cached_property
    def all_spots(self) -> DataFrame:
        """The typed rows of every spot delivery."""
        return cast_fields(
            with_delivery_date(self.read("spot_deliveries")), SPOT_FIELDS
        )

    @cached_property
    def spots(self) -> DataFrame:
        """The typed rows of the latest spot delivery."""
        return self.spots_of(self.spot_delivery)

    @cached_property
    def attribution(self) -> DataFrame:
        """The typed rows of the latest attribution delivery."""
        return self.attribution_of(self.attribution_as_of(dt.date.max))

    @cached_property
    def spots_and_attribution(self) -> tuple[DataFrame, DataFrame]:
        """The latest spot and attribution deliveries, resolved concurrently."""
        return run_concurrently(
            self.spark, lambda: self.spots, lambda: self.attribution
        )

    @cached_property
    def legacy(self) -> DataFrame:
        """The legacy agency's rows. Ids may repeat, so ``row_key`` hashes file name and row index."""
        row_key = "xxhash64(_metadata.file_name, _metadata.row_index) AS row_key"
        return self.read("legacy_spots").selectExpr("*", row_key)

    @cached_property
    def feed(self) -> DataFrame:
        """The feed built from the latest deliveries."""
        _, attribution = self.spots_and_attribution
        return build_current_feed(self.spot_text(self.spot_delivery), attribution)

    @cached_property
    def master(self) -> DataFrame:
        """The latest master table. The feed is checkpointed because numbering reads it twice."""
        return master_log(self.legacy, checkpointed(self.feed))

    @cached_property
    def counted_master(self) -> DataFrame:
        """The latest weighted master, for reports that need neither lift nor row numbers."""
        return counted_master(
            self.read("legacy_spots"), build_weighted_feed(*self.spots_and_attribution)
        )

    @cached_property
    def site_visits(self) -> DataFrame:
        """Main-site visits, excluding crawler traffic and null timestamps."""
        return filter_main_site_visits(self.read("fact_visits"), self.conversions.rules)
