"""L2-regularised logistic regression using Newton's method with a conjugate gradient solver.

This converges to full precision in a few iterations, whereas gradient descent needs a hundred or
more passes and is still less precise.
"""

from collections.abc import Sequence
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.design import DesignMatrix

MAX_ITERATIONS = 200

# Solver tolerance for each Newton step. The next iteration corrects the remaining error.
STEP_TOLERANCE = 1e-4

# Stop after a step whose predicted relative loss reduction is below this. Convergence is quadratic
# near the optimum, so further steps would be negligible.
CONVERGENCE_TOLERANCE = 1e-13

# A relative loss increase below this is floating-point noise from the order of summation.
LOSS_TOLERANCE = 1e-11


def fit_logistic(
    training_df: DataFrame, terms: Sequence[str], base_rate: float, penalty: float = 1.0
) -> np.ndarray:
    """Fit term weights that minimise the log loss plus ``penalty / 2`` times their squared L2 norm.

    Each row of ``training_df`` aggregates ``cases`` observations with the same ``entries``, of
    which ``hits`` are positive. The input should be materialised. ``base_rate`` is the overall
    positive rate, strictly between 0 and 1. The intercept is not penalised.
    """
    with_intercept = F.expr(
        "array_append(entries, struct(string(NULL) AS term, 1D AS value))"
    )
    design = DesignMatrix(
        training_df.withColumn("entries", with_intercept), [None, *terms]
    )
    ridge = np.append(0.0, np.full(len(terms), penalty))
    weights = np.append(np.log(base_rate / (1 - base_rate)), np.zeros(len(terms)))
    best_weights, best_loss = weights, np.inf
    for _ in range(MAX_ITERATIONS):
        loss, gradient = _log_loss(design, weights)
        loss += ridge @ weights**2 / 2
        if loss > best_loss * (1 + LOSS_TOLERANCE):
            # The step overshot, so backtrack by halving it.
            weights = (weights + best_weights) / 2
            continue
        penalised_gradient = gradient + ridge * weights
        step = _newton_step(design, weights, ridge, penalised_gradient)
        best_weights = weights
        best_loss = loss
        weights = weights - step
        if penalised_gradient @ step < CONVERGENCE_TOLERANCE * loss:
            return weights[1:]
    raise ArithmeticError(
        f"the logistic model did not converge in {MAX_ITERATIONS} steps"
    )


def _log_loss(design: DesignMatrix, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total log loss and its gradient."""

    def compute_loss_and_gradient(batch: SimpleNamespace) -> np.ndarray:
        margin = batch.times(weights)
        softplus = np.logaddexp(0, margin)
        errors = batch.cases * np.exp(margin - softplus) - batch.hits
        return np.append(
            batch.cases @ softplus - batch.hits @ margin, batch.transposed(errors)
        )

    totals = design.total(compute_loss_and_gradient, 1 + len(weights))
    return totals[0], totals[1:]


def _newton_step(
    design: DesignMatrix, weights: np.ndarray, ridge: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    def compute_hessian_weights(batch: SimpleNamespace) -> np.ndarray:
        margin = batch.times(weights)
        return batch.cases * np.exp(margin - 2 * np.logaddexp(0, margin))

    return design.solve(ridge, compute_hessian_weights, gradient, STEP_TOLERANCE)
