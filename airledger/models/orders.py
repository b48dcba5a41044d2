"""Estimate the orders driven by spend on each ad message."""

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.buys import MESSAGES
from airledger.models.solvers import least_squares
from airledger.operators.joins import spine_join
from airledger.plans.conversions import Conversions
from airledger.reports.spend import compute_period_spend

OUTCOMES = ("tv_signups", "tv_kits_sold")
TERMS = ("intercept", "trend", "weekend", *MESSAGES)


@dataclass(frozen=True)
class StudyPeriod:
    """Inclusive date range used to train a model."""

    first_day: dt.date
    last_day: dt.date

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def dates(self) -> list[dt.date]:
        return [self.first_day + dt.timedelta(offset) for offset in range(self.days)]

    def day_number(self, column: str) -> str:
        """Return a SQL expression for a date's zero-based offset within the period."""
        return f"date_diff({column}, DATE '{self.first_day}')"


DEFAULT_PERIOD = StudyPeriod(dt.date(2016, 3, 1), dt.date(2018, 6, 24))


def daily_orders(conversions: Conversions) -> DataFrame:
    """Return TV-attributed ``orders`` per ``calendar_day``, once both order types have data."""
    signups = conversions.signups.tv_totals("day")
    kits = conversions.kits.tv_totals("day")
    has_both_outcomes = " AND ".join(
        f"count({outcome}) OVER (ORDER BY calendar_day) > 0" for outcome in OUTCOMES
    )
    return (
        signups.join(kits, "calendar_day", "full")
        .filter("calendar_day IS NOT NULL")
        .withColumn("on_record", F.expr(has_both_outcomes))
        .filter("on_record")
        .fillna(0)
        .selectExpr("calendar_day", "tv_signups + tv_kits_sold AS orders")
    )


def order_response(
    master: DataFrame,
    conversions: Conversions,
    period: StudyPeriod = DEFAULT_PERIOD,
    decay: float = 0.5,
    lags: int = 14,
) -> DataFrame:
    """Regress daily signups and kit sales on each message's spend and return the OLS coefficients.

    Spend is in thousands and adstocked over ``lags`` days with a daily factor of ``decay``. The
    model controls for trend and weekends. Only one row per day of the period is collected to the
    driver. All coefficients are null if the terms are linearly dependent.
    """
    spark = master.sparkSession
    date_spine = spark.createDataFrame(pa.table({"calendar_day": period.dates()}))
    facts = (conversions.signups, conversions.kits)
    totals = [
        _adstock_spend(master, decay, lags),
        *(fact.tv_totals("day") for fact in facts),
    ]
    observations = (
        spine_join(date_spine, totals, "calendar_day")
        .fillna(0)
        .selectExpr(
            "1 AS intercept",
            f"{period.day_number('calendar_day')} / 365 AS trend",
            "int(weekday(calendar_day) >= 5) AS weekend",
            *MESSAGES,
            *OUTCOMES,
        )
    )
    design, outcomes = np.hsplit(
        np.array(observations.collect(), dtype=float), [len(TERMS)]
    )
    fit = least_squares(design, outcomes)
    coefficients = [None] * len(OUTCOMES) * len(TERMS) if fit is None else fit.T.ravel()
    return spark.createDataFrame(
        pa.table(
            {
                "outcome": [outcome for outcome in OUTCOMES for _ in TERMS],
                "term": TERMS * len(OUTCOMES),
                "coefficient": pa.array(coefficients, pa.float64()),
            }
        )
    )


def _adstock_spend(master: DataFrame, decay: float, lags: int) -> DataFrame:
    """Compute the daily geometric adstock of each message's spend, in thousands."""
    adstock_exprs = (
        f"sum(double({message.lower()}_spend) * pow({decay}, lag)) / 1000 AS {message}"
        for message in MESSAGES
    )
    return (
        compute_period_spend(master, "day")
        .withColumn("lag", F.expr(f"explode(sequence(0, {lags - 1}))"))
        .groupBy(F.expr("date_add(calendar_day, lag) AS calendar_day"))
        .agg(*map(F.expr, adstock_exprs))
    )
