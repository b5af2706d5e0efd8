"""Ridge logistic regression of high pay on gender, controlling for seniority level and region."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from crosswave.errors import FitError
from crosswave.functions.rules import CategoryLists, RuleBook
from crosswave.models.contingency import collect_contingency_counts
from crosswave.questionnaire import COUNT
from crosswave.runtime import create_small_dataframe

# High pay is defined as the fifth listed salary band or above.
FIRST_HIGH_BAND = 5

MAX_STEPS = 100
TOLERANCE = 1e-10
# Line search tolerance: near the minimum, a valid step changes the loss by less than its rounding error.
ROUNDING = 1e-14


def _fit_logistic_regression(
    design: np.ndarray, outcome: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss plus an L2 ``penalty`` on the slopes, using Newton's method with backtracking."""
    weights = counts / max(counts.sum(), 1)
    ridge = np.r_[0.0, np.full(design.shape[1] - 1, penalty)]

    def loss(beta: np.ndarray) -> float:
        logits = design @ beta
        return weights @ (np.logaddexp(0, logits) - outcome * logits) + ridge @ beta**2

    beta = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = design.T @ (weights * (probabilities - outcome)) + 2 * ridge * beta
        if np.abs(gradient).max() < TOLERANCE:
            return beta
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design + np.diag(2 * ridge)
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        while loss(beta - step) > loss(beta) + ROUNDING:
            step /= 2
        beta = beta - step
    raise FitError(f"the pay model didn't converge in {MAX_STEPS} steps")


def fit_high_pay_model(
    respondents: DataFrame,
    rules: RuleBook,
    lists: CategoryLists,
    factors: Sequence[str] = ("genero", "nivel", "regiao"),
    penalty: float = 0.0005,
) -> DataFrame:
    """Fit log-odds coefficients for the intercept and each listed category, and return them with respondent counts.

    No reference category is dropped; the penalty makes the solution unique. The gap between two
    categories of a factor is the difference between their coefficients.
    """
    cells = collect_contingency_counts(respondents, rules, lists, [*factors, "salario"])
    indicators = [(factor, value) for factor in factors for value in lists[factor]]
    feature_names = [
        "intercept",
        *[f"{factor}={value}" for factor, value in indicators],
    ]
    rows = [
        [1, *[cell[factor] == value for factor, value in indicators]] for cell in cells
    ]
    design = np.array(rows, dtype=np.int64).reshape(len(cells), len(feature_names))
    band_order = lists.display_order("salario")
    is_high_pay = np.array(
        [band_order[cell["salario"]] >= FIRST_HIGH_BAND for cell in cells],
        dtype=np.int64,
    )
    counts = np.array([cell[COUNT] for cell in cells], dtype=np.int64)

    columns = (
        counts @ design,
        (counts * is_high_pay) @ design,
        _fit_logistic_regression(design, is_high_pay, counts, penalty),
    )
    return create_small_dataframe(
        respondents.sparkSession,
        zip(feature_names, *[column.tolist() for column in columns]),
        "feature string, respondents bigint, high_pay bigint, coefficient double",
    )
