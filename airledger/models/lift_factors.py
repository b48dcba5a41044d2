"""Decompose lift into the effects of confounded factors: network, daypart and spot length."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import safe_divide, total
from airledger.layouts import TOTAL_TYPE
from airledger.operators.joins import salted_join, can_broadcast
from airledger.plans.feed import build_weighted_lift
from airledger.storage.scratch import checkpointed, materialize_to_parquet

FACTORS = ("uniform_network", "daypart", "spotlength")

_SWEEP_HISTORY_SIZE = 6


def lift_factor_fit(
    spots: DataFrame, attribution: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compare observed lift with a main-effects fit for each combination of ``factors``."""
    cells = (
        build_weighted_lift(spots, attribution, "lift_total > 0 AND outlier = 'N'")
        .filter("imps_000 > 0")
        .dropna(subset=list(factors))
        .groupBy(*factors)
        .agg(
            total("imps_000").alias("imps"),
            F.sum("lift_total").cast(TOTAL_TYPE).alias("lift"),
        )
    )
    return fit_margins(cells, factors).withColumn(
        "lift_index", safe_divide("lift", "fitted_lift")
    )


def fit_margins(
    cells: DataFrame,
    factors: Sequence[str],
    tolerance: float = 1e-9,
    max_sweeps: int = 500,
) -> DataFrame:
    """Add ``fitted_lift`` by iterative proportional fitting of ``imps`` to each level's total lift.

    Each sweep rescales the cells to every factor's marginal totals in turn, shuffling only
    per-level sums. Plain iteration can take hundreds of sweeps, so each starts from the combination
    of recent results that minimizes their residuals (Anderson mixing). Iteration stops when no
    cell's log value changes by more than ``tolerance``.
    """
    empty_history = F.array().cast("array<struct<result: double, move: double>>")
    state = materialize_to_parquet(
        cells.withColumns({"start": F.ln("imps"), "sweeps": empty_history}), "cells"
    )
    levels = state.select(F.posexplode(F.array(*factors))).distinct()
    use_broadcast = can_broadcast(
        *levels.selectExpr("count(*)", "nvl(sum(octet_length(col)), 0)").first()
    )
    for _ in range(max_sweeps):
        fitted = state.withColumn("fitted_lift", F.exp("start"))
        for factor in factors:
            fitted = _rescale_to_margin(fitted, factor, factors, use_broadcast)
        sweep_expr = (
            "struct(ln(fitted_lift) AS result, ln(fitted_lift) - start AS move)"
        )
        fitted = materialize_to_parquet(
            fitted.withColumn("sweeps", F.expr(f"array_prepend(sweeps, {sweep_expr})")),
            "cells",
        )
        max_residual, weights = _compute_mixing_weights(fitted)
        if max_residual <= tolerance:
            return fitted.select(*cells.columns, "fitted_lift")
        start_expr = " + ".join(
            f"{weight}D * sweeps[{lag}].result" for lag, weight in enumerate(weights)
        )
        history_size = min(len(weights), _SWEEP_HISTORY_SIZE - 1)
        state = fitted.withColumns(
            {"start": F.expr(start_expr), "sweeps": F.slice("sweeps", 1, history_size)}
        )
    raise RuntimeError(f"The lift factors did not converge in {max_sweeps} sweeps")


def _rescale_to_margin(
    cells: DataFrame, factor: str, factors: Sequence[str], use_broadcast: bool
) -> DataFrame:
    scale = safe_divide(F.sum("lift"), F.sum("fitted_lift")).alias("scale")
    scales = checkpointed(cells.groupBy(factor).agg(scale))
    if use_broadcast:
        scaled = cells.join(F.broadcast(scales), factor)
    else:
        scaled = salted_join(cells, scales, [factor], spread_left=F.hash(*factors))
    return scaled.withColumn("fitted_lift", F.expr("fitted_lift * scale")).drop("scale")


def _compute_mixing_weights(cells: DataFrame) -> tuple[float, list[float]]:
    """Return the latest sweep's maximum absolute residual and the Anderson mixing weights."""
    residuals = [f"get(sweeps, {lag}).move" for lag in range(_SWEEP_HISTORY_SIZE)]
    products = (
        f"sum(lift * {left} * {right})" for left in residuals for right in residuals
    )
    max_residual, history_size, *sums = cells.selectExpr(
        f"max(abs({residuals[0]}))", "max(size(sweeps))", *products
    ).first()
    if not max_residual:
        return 0.0, []
    gram = np.array(sums, float).reshape(len(residuals), -1)[
        :history_size, :history_size
    ]
    # If mixing made the residual grow, discard the history and restart with a plain sweep.
    if gram[0, 0] > 4 * gram.diagonal().min():
        return max_residual, [1.0]
    weights = np.linalg.solve(
        gram + 1e-9 * np.diag(gram.diagonal()), np.ones(history_size)
    )
    return max_residual, (weights / weights.sum()).tolist()
