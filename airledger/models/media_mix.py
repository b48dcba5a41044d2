"""Media mix model and budget optimization for the next quarter.

A *buy* is a network and daypart pair. Its spend has daily carryover (adstock) and diminishing
returns (saturation). Each buy's response curve is a mixture of predefined shapes, weighted by the
sum of global, daypart and network weights. The model of daily orders is linear in these weights.
They are constrained to be non-negative, so every curve is concave and greedy allocation by marginal
return is optimal.

Every network and daypart can have its own weights, regardless of spend. A lasso penalty shrinks
them, leaving fewer nonzero mixtures than there are days. Spark scores all candidates against the
residuals, and only those that would improve the fit are collected to the driver.
"""

import datetime as dt
import json
import logging
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.measures import with_row_counts, safe_divide, total
from airledger.models.orders import StudyPeriod
from airledger.models.solvers import nonnegative_least_squares
from airledger.operators.series import daily_carryover
from airledger.storage.scratch import checkpointed

logger = logging.getLogger(__name__)

BUY_KEY = ("uniform_network", "daypart")
PLAN_SCHEMA = (
    "uniform_network string, daypart string, carryover double, elasticity double, "
    "recent_spend double, recent_orders double, proposed_spend double, proposed_orders double, "
    "recent_cpo double, proposed_cpo double"
)

QUARTER_DAYS = 91

# Fraction of a day's adstock that carries over to the next day.
DECAYS = {"brief": 0.2, "lasting": 0.5, "lingering": 0.8}
# Half-saturation points for adstock, as multiples of a buy's mean spend per day on air.
SATURATIONS = (1, 4)
RESPONSE_SHAPES = tuple(product(DECAYS, SATURATIONS))

# Lasso penalties for network and daypart weights, in standard errors. Tuned on the most recent days.
PENALTIES = (8.0, 4.0, 2.0, 1.0, 0.5)
_POOLS_PER_FETCH = 100

# Bound proposed spend to these multiples of a buy's recent spend to limit extrapolation.
LEAST_MULTIPLE = 0.5
GREATEST_MULTIPLE = 2.0
STEPS = 15

# A group of buys that share weights: either all buys, or those matching a (column, value) pair.
Pool = tuple[str, str]
_ALL_BUYS: Pool = ("all", "")


def plan_budget(
    master: DataFrame, orders: DataFrame, budget_change: float = 0.0
) -> DataFrame:
    """Propose next quarter's spend for each buy with positive net spend in the last quarter.

    ``orders`` holds the number of ``orders`` per ``calendar_day``. The model is fitted on the date
    range common to both inputs, and logs a warning if that is under two quarters. The total budget
    is last quarter's, adjusted by the fraction ``budget_change``. Credits reduce spend and adstock.

    Output order counts are those the model attributes to spend. ``carryover`` is the buy's mean
    daily decay factor, and ``elasticity`` is the percent increase in orders from 1% more spend.
    """
    if not LEAST_MULTIPLE <= 1 + budget_change <= GREATEST_MULTIPLE:
        raise ValueError(
            "The budget must lie between half and twice that of the last quarter"
        )
    orders_by_day = dict(orders.select("calendar_day", "orders").dropna().collect())
    daily_spend = checkpointed(_daily_spend(master))
    period = _common_period(daily_spend, list(orders_by_day))
    if period is None:
        logger.warning(
            "No spend falls within the days that have orders, so there is no plan"
        )
        return master.sparkSession.createDataFrame([], PLAN_SCHEMA)
    if period.days < 2 * QUARTER_DAYS:
        logger.warning(
            "The plan rests on only %d days, which is under two quarters", period.days
        )

    adstock = _daily_adstock(daily_spend, period)
    observed = np.array(
        [orders_by_day.get(day, 0) for day in period.dates()], dtype=float
    )
    mixtures = _fit_mixtures(_pooled_responses(adstock), observed)
    last_quarter = adstock.filter(F.col("day") >= period.days - QUARTER_DAYS)
    return _allocate_budget(
        checkpointed(_build_response_curves(_with_weights(last_quarter, mixtures))),
        budget_change,
    )


def _daily_spend(master: DataFrame) -> DataFrame:
    grouped = with_row_counts(master).groupBy(*BUY_KEY, "calendar_spotdate")
    return grouped.agg(total("net_rate").cast("double").alias("spend")).filter(
        "spend <> 0"
    )


def _common_period(
    daily_spend: DataFrame, order_days: list[dt.date]
) -> StudyPeriod | None:
    """Return the date range with spend that falls within the range of ``order_days``, if any."""
    if not order_days:
        return None
    day = F.col("calendar_spotdate")
    spend_in_range = daily_spend.filter(day.between(min(order_days), max(order_days)))
    first_day, last_day = spend_in_range.select(F.min(day), F.max(day)).first()
    return StudyPeriod(first_day, last_day) if first_day else None


def _daily_adstock(daily_spend: DataFrame, period: StudyPeriod) -> DataFrame:
    """Compute each buy's daily spend and adstock per decay factor, starting from its first day."""
    spend_to_date = daily_spend.filter(
        f"calendar_spotdate <= DATE '{period.last_day}'"
    ).withColumn(
        "usual_spend",
        F.avg(F.expr("if(spend > 0, spend, NULL)")).over(Window.partitionBy(*BUY_KEY)),
    )
    adstock = daily_carryover(
        spend_to_date,
        "spend",
        "calendar_spotdate",
        DECAYS,
        BUY_KEY,
        until=period.last_day,
    )
    return adstock.selectExpr(
        *BUY_KEY,
        f"{period.day_number('calendar_spotdate')} AS day",
        "spend",
        "usual_spend",
        *(
            f"greatest({name}, 0) * {1 - decay}D AS {name}"
            for name, decay in DECAYS.items()
        ),
    ).filter("day >= 0")


def _response_expressions(multiplier: str = "1") -> list[str]:
    """Return SQL for daily effective spend per shape, with spend scaled by ``multiplier``."""
    return [
        f"{multiplier} * {decay} / (1 + {multiplier} * {decay} / ({saturation} * usual_spend))"
        for decay, saturation in RESPONSE_SHAPES
    ]


def _pooled_responses(adstock: DataFrame) -> DataFrame:
    """Aggregate by ``pool`` and ``level`` into arrays of ``days`` and per-shape ``responses``."""
    pool_pairs = ", ".join(f"'{column}', {column}" for column in BUY_KEY)
    shapes = [f"shape_{index}" for index in range(len(RESPONSE_SHAPES))]
    sums = (
        f"coalesce(sum({sql}), 0) AS {shape}"
        for sql, shape in zip(_response_expressions(), shapes)
    )
    series = ", ".join(f"series.{shape}" for shape in shapes)
    return checkpointed(
        adstock.selectExpr("*", f"stack(3, 'all', '', {pool_pairs}) AS (pool, level)")
        .filter("level IS NOT NULL")
        .groupBy("pool", "level", "day")
        .agg(*map(F.expr, sums))
        .groupBy("pool", "level")
        .agg(F.collect_list(F.struct("day", *shapes)).alias("series"))
        .selectExpr(
            "pool", "level", "series.day AS days", f"array({series}) AS responses"
        )
    )


def _fit_mixtures(pools: DataFrame, orders: np.ndarray) -> dict[Pool, np.ndarray]:
    """Fit each pool's response shape weights, in orders per unit of effective spend."""
    controls = _build_control_features(len(orders))
    holdout_days = min(QUARTER_DAYS, len(orders) // 2)
    active_pools = _as_matrices(pools.filter("pool = 'all'"), len(orders))

    def solve(
        train_days: int, penalty: float
    ) -> tuple[dict[Pool, np.ndarray], np.ndarray]:
        """Fit active pools on the first ``train_days``; return weights and residuals for all days."""
        media = np.hstack(list(active_pools.values()))
        controls_pinv = np.linalg.pinv(controls[:train_days])
        residualized = media[:train_days] - controls[:train_days] @ (
            controls_pinv @ media[:train_days]
        )
        norms = np.linalg.norm(media, axis=0)
        # Zero out columns that are collinear with the controls to avoid fitting rounding error.
        residualized[:, np.linalg.norm(residualized, axis=0) < 1e-6 * norms] = 0
        penalties = (
            penalty
            * norms
            * np.repeat(
                [pool != _ALL_BUYS for pool in active_pools], len(RESPONSE_SHAPES)
            )
        )
        moments = residualized.T @ orders[:train_days] - penalties
        weights = nonnegative_least_squares(residualized.T @ residualized, moments)
        baseline = orders - media @ weights
        residuals = baseline - controls @ (controls_pinv @ baseline[:train_days])
        return (
            dict(zip(active_pools, weights.reshape(len(active_pools), -1))),
            residuals,
        )

    def fit(
        train_days: int, penalty: float
    ) -> tuple[dict[Pool, np.ndarray], np.ndarray]:
        """Fit over all pools by repeatedly dropping zero-weight pools and adding candidates."""
        while True:
            weights, residuals = solve(train_days, penalty)
            candidates = _as_matrices(
                _select_candidate_pools(pools, residuals[:train_days], penalty),
                len(orders),
            )
            if candidates.keys() <= active_pools.keys():
                return weights, residuals
            for pool, pool_weights in weights.items():
                if pool != _ALL_BUYS and not pool_weights.any():
                    del active_pools[pool]
            active_pools.update(candidates)

    def compute_holdout_error(penalty: float) -> float:
        _, residuals = fit(len(orders) - holdout_days, penalty)
        return np.square(residuals[len(orders) - holdout_days :]).sum()

    # Order counts are integers, so floor the noise estimate at 0.5.
    noise_std = max(solve(len(orders), 0)[1].std(), 0.5)
    return fit(
        len(orders),
        min((noise_std * penalty for penalty in PENALTIES), key=compute_holdout_error),
    )[0]


def _select_candidate_pools(
    pools: DataFrame, residuals: np.ndarray, penalty: float
) -> DataFrame:
    """Select the pools most correlated with ``residuals`` whose gain exceeds ``penalty``."""

    def compute_gain(series: Column) -> Column:
        products = F.zip_with(series, "days", lambda x, day: x * F.get("errors", day))
        dot_product = F.aggregate(
            F.array_compact(products), F.lit(0.0), lambda acc, x: acc + x
        )
        return F.try_divide(
            dot_product, F.aggregate(series, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        )

    residuals_col = F.from_json(F.lit(json.dumps(residuals.tolist())), "array<double>")
    return (
        pools.withColumn("errors", residuals_col)
        .withColumn("gain", F.array_max(F.transform("responses", compute_gain)))
        .filter((F.col("pool") != "all") & (F.col("gain") > 1.001 * penalty))
        .orderBy(F.desc("gain"), "pool", "level")
        .select(pools.columns)
        .limit(_POOLS_PER_FETCH)
    )


def _as_matrices(pools: DataFrame, day_count: int) -> dict[Pool, np.ndarray]:
    matrices = {}
    for pool, level, days, responses in pools.collect():
        matrices[pool, level] = np.zeros((day_count, len(RESPONSE_SHAPES)))
        matrices[pool, level][days] = np.transpose(responses)
    return matrices


def _build_control_features(day_count: int) -> np.ndarray:
    """Build controls for baseline (non-TV) orders: weekday dummies, trend and yearly seasonality."""
    day = np.arange(day_count)
    angles = np.outer(day, [1, 2, 3]) * 2 * np.pi / 365.25
    return np.column_stack(
        [np.eye(7)[day % 7], day / 365.25, np.sin(angles), np.cos(angles)]
    )


def _with_weights(df: DataFrame, mixtures: dict[Pool, np.ndarray]) -> DataFrame:
    """Add ``weight_<i>`` columns with the buy's weight for each response shape."""
    for column in BUY_KEY:
        weights_by_level = {
            level: weights
            for (pool, level), weights in mixtures.items()
            if pool == column
        }
        weights_df = df.sparkSession.createDataFrame(
            pa.table(
                {
                    column: pa.array(weights_by_level.keys(), pa.string()),
                    f"{column}_weights": pa.array(
                        weights_by_level.values(), pa.list_(pa.float64())
                    ),
                }
            )
        )
        df = df.join(F.broadcast(weights_df), column, "left")

    def build_weight_expr(shape: int, global_weight: float) -> str:
        pool_terms = " + ".join(
            f"coalesce({column}_weights[{shape}], 0)" for column in BUY_KEY
        )
        return f"{global_weight}D + {pool_terms} AS weight_{shape}"

    return df.selectExpr(
        "*", *(build_weight_expr(*entry) for entry in enumerate(mixtures[_ALL_BUYS]))
    )


def _build_response_curves(df: DataFrame) -> DataFrame:
    """Predict each buy's ``orders`` over the days in ``df`` on a grid of spend multipliers."""

    def build_shape_exprs(multiplier: float) -> list[str]:
        return [
            f"weight_{i} * {response}"
            for i, response in enumerate(_response_expressions(f"{multiplier}D"))
        ]

    def build_orders_expr(multiplier: float) -> str:
        return f"sum({' + '.join(build_shape_exprs(multiplier))})"

    multipliers = np.linspace(LEAST_MULTIPLE, GREATEST_MULTIPLE, STEPS + 1)
    decays = (
        f"{DECAYS[decay]} * {expr}"
        for (decay, _), expr in zip(RESPONSE_SHAPES, build_shape_exprs(1))
    )
    buys = df.groupBy(*BUY_KEY).agg(
        F.expr(
            f"try_divide(sum({' + '.join(decays)}), {build_orders_expr(1)}) AS carryover"
        ),
        F.expr(
            f"100 * (try_divide({build_orders_expr(1.01)}, {build_orders_expr(1)}) - 1) AS elasticity"
        ),
        F.expr("sum(spend) AS recent_spend"),
        F.expr(f"{build_orders_expr(1)} AS recent_orders"),
        F.expr(f"array({', '.join(map(build_orders_expr, multipliers))}) AS orders"),
    )
    return buys.filter("recent_spend > 0")


def _allocate_budget(curves: DataFrame, budget_change: float) -> DataFrame:
    """Allocate each buy its minimum spend, then greedily fund increments by marginal return.

    Increments are bucketed into bands 0.1% wide (fewer than 70,000 in total), so the running total
    only covers band aggregates. The band that exhausts the budget is funded pro rata.
    """
    multiplier_range = GREATEST_MULTIPLE - LEAST_MULTIPLE
    increments = (
        curves.selectExpr("*", f"explode(sequence(1, {STEPS})) AS step")
        .withColumn("gain", F.expr("orders[step] - orders[step - 1]"))
        .withColumn("cost", F.col("recent_spend") * (multiplier_range / STEPS))
        .withColumn(
            "band",
            F.expr("floor(log(1.001, least(greatest(gain / cost, 1e-20), 1e10)))"),
        )
    )
    budget = f"{(1 + budget_change - LEAST_MULTIPLE) / multiplier_range}D * sum(cost) OVER ()"
    spent = "sum(cost) OVER (ORDER BY band DESC) - cost"
    bands = (
        increments.groupBy("band")
        .agg(F.sum("cost").alias("cost"))
        .selectExpr(
            "band", f"least(1, greatest(0, ({budget} - ({spent})) / cost)) AS funded"
        )
    )
    return (
        increments.join(F.broadcast(bands), "band")
        .groupBy(*curves.drop("orders").columns)
        .agg(
            F.expr(
                f"{LEAST_MULTIPLE}D * recent_spend + sum(funded * cost) AS proposed_spend"
            ),
            F.expr("min(orders[0]) + sum(funded * gain) AS proposed_orders"),
        )
        .withColumns(
            {
                "recent_cpo": safe_divide("recent_spend", "recent_orders"),
                "proposed_cpo": safe_divide("proposed_spend", "proposed_orders"),
            }
        )
    )
