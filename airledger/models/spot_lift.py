"""Per-spot lift estimation from minute-level visits.

Visits per minute are modelled as Poisson, with a mean equal to an hourly baseline plus the response
to each recently aired spot. A spot's response is the product of its audience, a lagged response
curve and a strength multiplier. The curve is fitted once over all hours. Strengths and baselines
are then fitted per week with expectation-maximisation (EM), which allocates each minute's visits
across the baseline and the contributing spots, so no visit is double-counted.
"""

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import clock_seconds
from airledger.models.solvers import nonnegative_least_squares
from airledger.models.spots import AUDIENCE
from airledger.operators.joins import salted_join
from airledger.reports.response import with_vendor_lift
from airledger.reports.schedule import get_timed_spots
from airledger.storage.scratch import checkpointed

_MINUTES_PER_HOUR = 60
_MINUTES_PER_WEEK = 7 * 24 * _MINUTES_PER_HOUR
# Pad each week with this many minutes from adjacent weeks to handle spots near the boundaries.
_MARGIN_MINUTES = 2 * _MINUTES_PER_HOUR
# EM converges once no minute's attributed visits change by more than this tolerance.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100_000


def estimate_spot_lift(
    spots: DataFrame,
    attribution: DataFrame,
    visits: DataFrame,
    response_minutes: int = 10,
    prior_visits: float = 2.0,
) -> DataFrame:
    """Estimate incremental visits, returning one row per spot with an air time.

    ``estimated_lift`` is the spot's share of observed visits, and ``typical_lift`` is the expected
    lift for its audience. ``overlapping_spots`` counts other spots with an overlapping response
    window. Spots in the same minute are indistinguishable, so their lift is split by audience.
    Strengths are shrunk towards 1, with ``prior_visits`` as the pseudo-count.
    """
    if not 0 < response_minutes <= _MINUTES_PER_HOUR:
        raise ValueError("response_minutes must be from 1 to 60")
    airings = _prepare_airings(spots, attribution)
    minute_totals = checkpointed(
        visits.select(
            (clock_seconds("servertimemst") / 60).cast("bigint").alias("minute")
        )
        .selectExpr("minute", "1 AS visits", "0 AS spots", "0D AS audience")
        .union(airings.selectExpr("minute", "0", "1", "audience"))
        .groupBy("minute")
        .agg(*(F.sum(name).alias(name) for name in ("visits", "spots", "audience")))
    )
    curve = fit_response_curve(minute_totals, response_minutes)
    weeks_expr = f"sequence((minute - {_MARGIN_MINUTES}) DIV {_MINUTES_PER_WEEK}, (minute + {_MARGIN_MINUTES}) DIV {_MINUTES_PER_WEEK})"
    minute_lift = (
        minute_totals.selectExpr("*", f"explode({weeks_expr}) AS week")
        .groupBy("week")
        .applyInPandas(
            _make_visit_allocator(curve, prior_visits),
            "minute bigint, lift_per_audience double, overlapping_spots bigint",
        )
    )
    return salted_join(airings, minute_lift, ["minute"], spread_left="line_id").select(
        "line_id",
        "omd_id",
        "air_time",
        "overlapping_spots",
        (F.col("audience") * float(curve.sum())).alias("typical_lift"),
        F.expr("audience * lift_per_audience AS estimated_lift"),
        "vendor_lift",
    )


def fit_response_curve(minute_totals: DataFrame, num_lags: int) -> np.ndarray:
    """Fit visits per unit of audience at each lag, in minutes, starting from the airing minute.

    Regresses visits on lagged audience with hourly fixed effects, which absorb the baseline. Only
    the cross-product sums are collected to the driver; empty minutes contribute nothing to them.
    """
    terms = [f"lag_{lag}" for lag in range(num_lags)] + ["visits"]
    pairs = list(combinations_with_replacement(terms, 2))
    lags_expr = f"explode(sequence(0, if(spots > 0, {num_lags - 1}, 0))) AS lag"
    lagged = (
        minute_totals.selectExpr("*", lags_expr)
        .groupBy(F.expr("minute + lag AS minute"))
        .agg(
            *(
                F.expr(f"sum(if(lag = {lag}, audience, 0)) AS lag_{lag}")
                for lag in range(num_lags)
            ),
            F.expr("double(sum(if(lag = 0, visits, 0))) AS visits"),
        )
    )
    per_hour = lagged.groupBy(F.expr(f"minute DIV {_MINUTES_PER_HOUR}")).agg(
        *(
            F.expr(
                f"sum({a} * {b}) - sum({a}) * sum({b}) / {_MINUTES_PER_HOUR} AS {a}_{b}"
            )
            for a, b in pairs
        )
    )
    sums = per_hour.selectExpr(
        *(f"coalesce(sum({a}_{b}), 0)" for a, b in pairs)
    ).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    gram_matrix[np.triu_indices(len(terms))] = sums
    gram_matrix += np.triu(gram_matrix, 1).T
    return nonnegative_least_squares(gram_matrix[:-1, :-1], gram_matrix[:-1, -1])


def _prepare_airings(spots: DataFrame, attribution: DataFrame) -> DataFrame:
    """Return timed spots with their minute and audience, mean-imputing missing audiences."""
    airings = checkpointed(
        get_timed_spots(with_vendor_lift(spots, attribution)).selectExpr(
            "line_id",
            "omd_id",
            "air_time",
            "vendor_lift",
            "second DIV 60 AS minute",
            f"{AUDIENCE} AS audience",
        )
    )
    return airings.fillna(
        {"audience": airings.agg(F.avg("audience")).first()[0] or 1.0}
    )


def _make_visit_allocator(
    curve: np.ndarray, prior_visits: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-week EM function as a closure, so executors need not import the package."""
    max_lag = len(curve) - 1

    def allocate_visits(week_pdf: pd.DataFrame) -> pd.DataFrame:
        start = int(week_pdf["week"].iloc[0]) * _MINUTES_PER_WEEK - _MARGIN_MINUTES
        size = _MINUTES_PER_WEEK + 2 * _MARGIN_MINUTES
        visits, spots, audience = (
            np.bincount(week_pdf["minute"] - start, week_pdf[column], size)
            for column in ("visits", "spots", "audience")
        )
        strength = np.ones(size)
        baseline = visits.reshape(-1, _MINUTES_PER_HOUR).mean(axis=1)
        lift = np.full(size, np.inf)
        for _ in range(_MAX_ITERATIONS):
            expected = (
                baseline.repeat(_MINUTES_PER_HOUR)
                + np.convolve(strength * audience, curve)[:size]
            )
            visit_ratio = np.divide(
                visits, expected, out=np.zeros(size), where=visits > 0
            )
            lift_per_audience = (
                strength * np.correlate(visit_ratio, curve, "full")[max_lag:]
            )
            strength = (audience * lift_per_audience + prior_visits) / (
                audience * curve.sum() + prior_visits
            )
            baseline = baseline * visit_ratio.reshape(-1, _MINUTES_PER_HOUR).mean(
                axis=1
            )
            lift, previous_lift = audience * lift_per_audience, lift
            if np.allclose(previous_lift, lift, rtol=_TOLERANCE, atol=_TOLERANCE):
                break
        else:
            raise ArithmeticError(
                f"The lift of week {week_pdf['week'].iloc[0]} did not converge"
            )
        spots_in_window = np.convolve(spots, np.ones(2 * max_lag + 1), "same")
        airing_indices = _MARGIN_MINUTES + np.flatnonzero(
            spots[_MARGIN_MINUTES:-_MARGIN_MINUTES]
        )
        return pd.DataFrame(
            {
                "minute": start + airing_indices,
                "lift_per_audience": lift_per_audience[airing_indices],
                "overlapping_spots": spots_in_window[airing_indices].astype("int64")
                - 1,
            }
        )

    return allocate_visits
