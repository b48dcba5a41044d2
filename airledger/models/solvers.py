"""Least squares solvers for systems whose size depends on the model, not on data volume."""

import numpy as np

_RANK_TOLERANCE = 1e-11
_SLOPE_TOLERANCE = 1e-9


def least_squares(design: np.ndarray, outcomes: np.ndarray) -> np.ndarray | None:
    """Return OLS coefficients, one column per outcome, or None if ``design`` is rank deficient."""
    norms = np.linalg.norm(design, axis=0)
    if not norms.all():
        return None
    # Normalize the columns first so that their units do not affect the rank check.
    solution, _, rank, _ = np.linalg.lstsq(
        design / norms, outcomes, rcond=_RANK_TOLERANCE
    )
    return solution / norms[:, None] if rank == design.shape[1] else None


def nonnegative_least_squares(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares given X'X (``gram``) and X'y (``moments``).

    Uses the Lawson-Hanson active-set method. Each step reduces the loss, so it terminates at the
    optimum.
    """
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    # A small ridge penalty keeps the system solvable when terms are linearly dependent.
    gram = gram / np.outer(norms, norms) + _RANK_TOLERANCE * np.eye(len(norms))
    moments = moments / norms
    solution, loss = np.zeros(len(moments)), 0.0
    while True:
        neg_gradient = np.where(solution > 0, 0, moments - gram @ solution)
        if neg_gradient.max() <= _SLOPE_TOLERANCE * np.abs(moments).max():
            return solution / norms
        candidate = _add_active_term(gram, moments, solution, neg_gradient.argmax())
        candidate_loss = candidate @ (gram @ candidate / 2 - moments)
        if candidate_loss >= loss:
            return solution / norms
        solution, loss = candidate, candidate_loss


def _add_active_term(
    gram: np.ndarray, moments: np.ndarray, solution: np.ndarray, term: int
) -> np.ndarray:
    """Add ``term`` to the active set and re-solve, dropping terms whose coefficients reach zero."""
    is_active = solution > 0
    is_active[term] = True
    while True:
        candidate = np.zeros(len(solution))
        candidate[is_active] = np.linalg.solve(
            gram[np.ix_(is_active, is_active)], moments[is_active]
        )
        negative = np.flatnonzero(candidate < 0)
        if not len(negative):
            return candidate
        step_sizes = solution[negative] / (solution[negative] - candidate[negative])
        solution = np.maximum(solution + step_sizes.min() * (candidate - solution), 0)
        is_active[negative[step_sizes.argmin()]] = False
