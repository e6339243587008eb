"""Fit a slope and intercept that calibrate one group's log odds, using Newton's method."""

import numpy as np
import pyarrow as pa

from clickloom.kernels.scores import log_losses

CORRECTION_SCHEMA = "n_rows bigint, slope double, intercept double, loss_before double, loss_after double"

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-15


def fit_correction(group_col: str, l2_penalty: float, bins: pa.Table) -> pa.Table:
    """Fit the calibration for one group's score bins and return it as a single row.

    The result is empty if the group has only one distinct label or score. Each bin is approximated
    by the two points mean - sd and mean + sd, which match its first two moments.
    """
    label, n_rows, mean, sd, min_score, max_score, loss = (
        bins[name].to_numpy()
        for name in ("label", "n_rows", "mean", "sd", "lowest", "highest", "loss")
    )
    if label.min() == label.max() or min_score.min() == max_score.max():
        return pa.table({})
    design = np.stack([np.concatenate([mean - sd, mean + sd]), np.ones(2 * len(bins))])
    labels = np.tile(label, 2)
    weights = np.tile(n_rows / (2 * n_rows.sum()), 2)
    params = _minimise_loss(design, labels, weights, np.array([l2_penalty, 0.0]))
    result = {
        "n_rows": n_rows.sum(),
        "slope": params[0],
        "intercept": params[1],
        "loss_before": loss.sum() / n_rows.sum(),
        "loss_after": weights @ log_losses(params @ design, labels),
    }
    return pa.Table.from_pylist([result]).add_column(0, group_col, bins[group_col][:1])


def _minimise_loss(
    design: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalties: np.ndarray,
) -> np.ndarray:
    def objective(params: np.ndarray) -> float:
        return (
            weights @ log_losses(params @ design, labels) + l2_penalties @ params**2 / 2
        )

    params = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        predicted = np.exp(-np.logaddexp(0, -params @ design))
        gradient = design @ (weights * (predicted - labels)) + l2_penalties * params
        hessian = (
            design * (weights * predicted * (1 - predicted))
        ) @ design.T + np.diag(l2_penalties)
        step = np.linalg.solve(hessian, gradient)
        current_loss = objective(params)
        while objective(params - step) > current_loss + _TOLERANCE:
            step /= 2
        params = params - step
        if gradient @ step < _TOLERANCE:
            break
    return params
