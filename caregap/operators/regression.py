"""Regression using distributed aggregations. Only summary statistics reach the driver."""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regr_intercept, regr_r2, regr_slope, when

from caregap.functions.numbers import double_literal

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-7
_COLLINEAR_VARIANCE = 1e-12
_SINGULAR_CONDITION = 1e13
_SUMMATION_TOLERANCE = 1e-9


def least_squares(y: Column, x: Column) -> dict[str, Column]:
    """Return the ``slope``, ``intercept`` and ``r2`` aggregates for regressing ``y`` on ``x``.

    All are null if ``x`` is constant. ``r2`` is also null if ``y`` is constant.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return {
        "slope": when(x_varies, regr_slope(y, x)),
        "intercept": when(x_varies, regr_intercept(y, x)),
        "r2": when(x_varies & y_varies, regr_r2(y, x)),
    }


def linear_predictor_sql(coefficients: Sequence[float], features: Sequence[str]) -> str:
    """Build the SQL expression for a linear predictor. The first coefficient is the intercept."""
    terms = zip(coefficients, ("1", *features), strict=True)
    return " + ".join(
        f"{double_literal(weight)} * {feature}" for weight, feature in terms
    )


def fit_poisson(
    df: DataFrame,
    count_col: str,
    exposure_col: str,
    features: Sequence[str],
    max_steps: int = _MAX_ITERATIONS,
) -> list[float] | None:
    """Fit a Poisson regression with mean ``exposure * exp(linear predictor)``.

    Returns the coefficients, or ``None`` if the likelihood has no maximum, as when all counts are
    zero or the features separate the zero counts from the rest. MLlib's solver returns coefficients
    even then, so Newton's method is implemented here. Each iteration scans ``df`` once, so it
    should be materialized. Exceeding ``max_steps`` is inconclusive and raises ``RuntimeError``.
    """
    basis, overall_rate = _compute_whitening_basis(
        df, count_col, exposure_col, features
    )
    if not overall_rate:
        return None
    terms = [f"term_{index}" for index in range(len(basis))]
    design_matrix = df.selectExpr(
        f"{count_col} AS observed",
        f"{exposure_col} AS exposure",
        *[
            f"{linear_predictor_sql(row, features)} AS {term}"
            for row, term in zip(basis, terms)
        ],
    )
    weights = np.zeros(len(terms))
    weights[0] = math.log(overall_rate)
    step = np.zeros(len(terms))
    best_log_likelihood = -math.inf
    for _ in range(max_steps):
        log_likelihood, gradient, neg_hessian = _compute_likelihood_terms(
            design_matrix, terms, weights + step
        )
        if (
            math.isnan(log_likelihood)
            or log_likelihood
            < best_log_likelihood - abs(best_log_likelihood) * _SUMMATION_TOLERANCE
        ):
            step /= 2
            continue
        if np.linalg.cond(neg_hessian) > _SINGULAR_CONDITION:
            return None
        weights = weights + step
        best_log_likelihood = log_likelihood
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return ((weights + step) @ basis).tolist()
    raise RuntimeError(
        f"The Poisson fit neither converged nor diverged in {max_steps} steps"
    )


def _compute_whitening_basis(
    df: DataFrame, count_col: str, exposure_col: str, features: Sequence[str]
) -> tuple[np.ndarray, float | None]:
    """Return a basis of an intercept and uncorrelated unit-variance terms, and the overall rate.

    Constant and collinear features yield fewer terms. In this basis, a singular Hessian can only
    mean that the fit is diverging.
    """
    covariances_sql = ", ".join(
        f"covar_pop({a}, {b})" for a, b in product(features, repeat=2)
    )
    overall_rate, means, covariance = df.selectExpr(
        f"try_divide(sum({count_col}), sum({exposure_col}))",
        f"array({', '.join(f'avg({feature})' for feature in features)})",
        f"array({covariances_sql})",
    ).first()
    intercept = np.eye(1, len(features) + 1)
    if overall_rate is None:
        return intercept, None
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(covariance, (len(features), -1))
    )
    has_variance = eigenvalues > _COLLINEAR_VARIANCE * max(eigenvalues.max(), 1.0)
    whitening = (eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])).T
    return (
        np.vstack([intercept, np.column_stack([-whitening @ means, whitening])]),
        overall_rate,
    )


def _compute_likelihood_terms(
    design_matrix: DataFrame, terms: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood (up to a constant), gradient and negative Hessian at ``weights``."""
    predictor_sql = linear_predictor_sql(weights, terms[1:])
    gradient_sql = ", ".join(f"sum((observed - expected) * {term})" for term in terms)
    neg_hessian_sql = ", ".join(
        f"sum(expected * {a} * {b})" for a, b in product(terms, repeat=2)
    )
    sums = (
        design_matrix.selectExpr("*", f"exposure * exp({predictor_sql}) AS expected")
        .selectExpr(
            f"sum(observed * ({predictor_sql}) - expected)",
            f"array({gradient_sql})",
            f"array({neg_hessian_sql})",
        )
        .first()
    )
    return sums[0], np.array(sums[1]), np.reshape(sums[2], (len(terms), -1))
