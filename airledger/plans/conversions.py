"""Visits, registrations, signups and kit sales, joined to their dimensions and attributed to TV."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.concurrency import run_concurrently
from airledger.functions.measures import zero_if_null
from airledger.functions.periods import (
    PERIOD_COLUMNS,
    Period,
    first_day_of,
    period_start,
)
from airledger.operators.star import Dimension, aggregate_star_join
from airledger.sources.tables import SourceTables
from airledger.storage.scratch import checkpointed

CORE_TRAFFIC = "core brand"
DNA_TRAFFIC = "dna brand"


@dataclass(frozen=True)
class ConversionRules:
    """Business rules for filtering web activity and attributing it to TV."""

    main_site: int = 3713
    visits_since: dt.date = dt.date(2016, 1, 1)
    # User types of visitors who are not yet members.
    prospect_user_types: tuple[int, ...] = (0, 5, 6, 7, 8, 10, 11)
    # Marketing channels attributed to TV. The last one is written with an en dash.
    tv_channels: tuple[str, ...] = (
        "Unknown",
        "Direct",
        "Paid Search Brand",
        "Paid Search – Brand",
    )
    extra_signup_channels: tuple[str, ...] = ("Web Property",)
    signup_program: str = "New"
    signup_region: str = "US"


DEFAULT_RULES = ConversionRules()


def filter_main_site_visits(
    visits: DataFrame, rules: ConversionRules = DEFAULT_RULES
) -> DataFrame:
    """Return main-site visits, excluding crawler traffic and null timestamps."""
    return visits.filter(
        f"siteid = {rules.main_site:d} AND spidervisit = 0 AND servertimemst IS NOT NULL"
    )


@dataclass(frozen=True)
class Fact:
    """A fact table with its inner-joined dimensions and additive measures.

    ``tv_channels`` lists the channels attributed to TV, or is None if all are. A measure with no
    contributing rows totals 0 if ``counts`` is set, and null otherwise.
    """

    rows: DataFrame
    time: str
    dimensions: Mapping[str, Dimension]
    amounts: Mapping[str, Column]
    tv_channels: tuple[str, ...] | None
    counts: bool = False

    def since(self, start_date: dt.date) -> "Fact":
        """Return a copy of this fact filtered to rows on or after ``start_date``."""
        return replace(
            self, rows=self.rows.filter(f"{self.time} >= DATE '{start_date}'")
        )

    def by_channel(self, period: Period) -> DataFrame:
        """Aggregate measures by period and promotion ``subchannel``, including non-TV channels."""
        period_df = self.rows.select("*", period_start(self.time, period))
        return aggregate_star_join(
            period_df, self.dimensions, [PERIOD_COLUMNS[period]], self.amounts
        )

    def tv_totals(self, period: Period) -> DataFrame:
        """Return TV-attributed totals for every period with a matching row in any channel."""
        sums = {name: F.sum(self._if_tv(F.col(name))) for name in self.amounts}
        agg_exprs = [
            (zero_if_null(s) if self.counts else s).alias(name)
            for name, s in sums.items()
        ]
        return self.by_channel(period).groupBy(PERIOD_COLUMNS[period]).agg(*agg_exprs)

    def _if_tv(self, amount: Column) -> Column:
        if self.tv_channels is None:
            return amount
        return F.when(F.col("subchannel").isin(*self.tv_channels), amount)


class Conversions:
    """The four conversion facts, read from the source tables in batch or streaming mode."""

    def __init__(
        self,
        tables: SourceTables,
        rules: ConversionRules = DEFAULT_RULES,
        streaming: bool = False,
    ):
        self.rules = rules
        self._tables = tables
        self._facts = tables.stream if streaming else tables.read
        self._computed: dict[Period, tuple[DataFrame, ...]] = {}

    def first_day(self, period: Period) -> dt.date:
        """Return the start date of the first period that can contain visits."""
        return first_day_of(period, self.rules.visits_since)

    def tv_totals(self, period: Period) -> tuple[DataFrame, ...]:
        """Return TV-attributed visit, registration, signup and kit totals since ``first_day``."""
        if period in self._computed:
            return self._computed[period]
        facts = (self.visits, self.registrations, self.signups, self.kits)
        return tuple(
            fact.since(self.first_day(period)).tv_totals(period) for fact in facts
        )

    def compute_tv_totals(self, period: Period) -> None:
        """Materialize ``tv_totals``. Needs no spot data, so it can run concurrently with a load."""
        tasks = (partial(checkpointed, totals) for totals in self.tv_totals(period))
        self._computed[period] = run_concurrently(self._tables.spark, *tasks)

    @cached_property
    def visits(self) -> Fact:
        """Tracked main-site visits. The measures count non-bounced brand visits by prospects."""
        is_engaged = F.expr("visitorid IS NOT NULL AND bouncedvisit = 0")
        is_engaged &= F.col("entryusertypeid").isin(*self.rules.prospect_user_types)

        def flag_visits(*traffic_types: str) -> Column:
            return F.when(
                is_engaged & F.col("visittraffictype").isin(*traffic_types), 1
            )

        return Fact(
            rows=filter_main_site_visits(self._facts("fact_visits"), self.rules).filter(
                "visitnumber <> 0"
            ),
            time="servertimemst",
            dimensions={
                "siteid": self._sites,
                "entryusertypeid": self._lookup("usertype", "usertypeid"),
                "entrypagenameid": self._lookup("entrypage", "entrypagenameid"),
                "firstpromotionid": self._promotions,
                "useragentstring": self._dimension("dim_useragent", "useragentstring"),
            },
            amounts={
                "nmuv_tv_visits": flag_visits(CORE_TRAFFIC, DNA_TRAFFIC),
                "nmuv_tv_acom_visits": flag_visits(CORE_TRAFFIC),
                "nmuv_tv_dna_visits": flag_visits(DNA_TRAFFIC),
            },
            tv_channels=None,
            counts=True,
        ).since(self.rules.visits_since)

    @cached_property
    def registrations(self) -> Fact:
        """Prospect registrations on the main site."""
        is_main_site = F.col("registrationsiteid") == self.rules.main_site
        return Fact(
            rows=self._facts("fact_registrant").filter(is_main_site),
            time="registrationdate",
            dimensions={
                "registrationsiteid": self._sites,
                "externalregistrantpromotionid": self._promotions,
            },
            amounts={"tv_registrations": F.expr("if(prospectid IS NULL, 0, 1)")},
            tv_channels=self.rules.tv_channels,
            counts=True,
        )

    @cached_property
    def signups(self) -> Fact:
        """New domestic signups, with billed signups also counted as subscriptions."""
        is_new = F.col("programinparentdescription") == self.rules.signup_program
        is_domestic = F.col("countrysubregiondescription") == self.rules.signup_region
        return Fact(
            rows=self._facts("fact_subscription"),
            time="signupcreatedate",
            dimensions={
                "programinid": self._lookup("program", "programinid", is_new),
                "countryid": self._lookup("country", "countryid", is_domestic),
                "subscriptiontypeid": self._lookup(
                    "subscriptiontype", "subscriptiontypeid"
                ),
                "promotionid": self._promotions,
            },
            amounts={
                "tv_signups": F.col("signupquantity"),
                "tv_subscriptions": F.expr(
                    "if(netbillthroughquantity > 0, signupquantity, NULL)"
                ),
            },
            tv_channels=self.rules.tv_channels + self.rules.extra_signup_channels,
        )

    @cached_property
    def kits(self) -> Fact:
        """Kits sold on the main site, net of returns."""
        products = self._dimension("dim_product", "productid", "sku")
        return Fact(
            rows=self._facts("fact_netsales").filter(
                F.col("siteid") == self.rules.main_site
            ),
            time="ordercreatedate",
            dimensions={
                "productid": products.through("sku", self._lookup("kit", "sku")),
                "siteid": self._sites,
                "promotionid": self._promotions,
            },
            amounts={"tv_kits_sold": F.col("netsalesquantity")},
            tv_channels=self.rules.tv_channels,
        )

    @cached_property
    def _sites(self) -> Dimension:
        return self._lookup("site", "siteid")

    @cached_property
    def _promotions(self) -> Dimension:
        return self._dimension("dim_promotion", "promotionid", "subchannel")

    def _dimension(self, table: str, key: str, *attributes: str) -> Dimension:
        df = self._tables.read(table)
        return Dimension.of(df, key, *attributes, small=self._tables.is_small(table))

    def _lookup(
        self, name: str, key: str, condition: Column | str = "true"
    ) -> Dimension:
        df = (
            self._tables.read("dim_lookup")
            .filter(f"dim_name = '{name}'")
            .filter(condition)
        )
        return Dimension.of(df, key, small=self._tables.is_small("dim_lookup"))
