"""Batched solvers that minimise many convex problems with one shared data pass per iteration.

A grid search has one problem per candidate and fold. ``objective_fn(params, problem_ids)`` evaluates
each listed problem at its own parameter vector; every call after the first counts as an iteration.
A step that fails to reduce the objective is halved for the next iteration, and converged problems
are no longer evaluated.
"""

from collections.abc import Callable

import numpy as np

ObjectiveFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]

LBFGS_MEMORY = 10
# Relative increases in the objective below this are treated as floating-point summation error.
SUM_ERROR = 1e-13


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1, keepdims=True)


def _diagonals(matrices: np.ndarray) -> np.ndarray:
    return matrices.diagonal(axis1=1, axis2=2).copy()


def _accept_or_backtrack(
    best_state: tuple, trial_state: tuple, active: np.ndarray, step_sizes: np.ndarray
) -> None:
    """Accept trial steps that reduce the objective and halve the step size for the rest.

    States are (params, objectives, ...) tuples. Updates ``best_state`` and ``step_sizes`` in place.
    """
    improved = trial_state[1] < best_state[1][active] * (1 + SUM_ERROR)
    for best_values, trial_values in zip(best_state, trial_state):
        best_values[active[improved]] = trial_values[improved]
    step_sizes[active] = np.where(improved[:, None], 1.0, step_sizes[active] / 2)


def _solve_newton_directions(hessians: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Solve for Newton directions, scaling Hessians to a unit diagonal for feature scale invariance."""
    diagonal = _diagonals(hessians)
    scale = np.where(diagonal > 0, diagonal, 1.0) ** -0.5
    scaled_hessians = hessians * scale[:, :, None] * scale[:, None, :]
    inverse = np.linalg.pinv(scaled_hessians, rcond=1e-13, hermitian=True)
    return scale * np.einsum("pij,pj->pi", inverse, scale * gradients)


def newton(
    objective_fn: ObjectiveFn,
    initial_params: np.ndarray,
    max_iter: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise with the damped Newton method and return the parameters and objective values.

    ``objective_fn`` returns (objectives, gradients, Hessians).

    A few rows with extreme feature values can keep steps small until their own loss vanishes. A
    problem therefore stays active while its curvature is dropping sharply, however small the
    predicted decrease in its objective.
    """
    params = initial_params.copy()
    step_sizes = np.ones((len(initial_params), 1))
    objectives, gradients, hessians = objective_fn(
        params, np.arange(len(initial_params))
    )
    curvature_dropped = np.zeros(len(initial_params), dtype=bool)
    for _ in range(max_iter):
        updates = step_sizes * _solve_newton_directions(hessians, gradients)
        active = np.flatnonzero(
            curvature_dropped
            | (_dot(updates, gradients)[:, 0] > tolerance * objectives)
        )
        if not active.size:
            break
        trial_params = params[active] - updates[active]
        curvature = _diagonals(hessians)
        trial_results = objective_fn(trial_params, active)
        _accept_or_backtrack(
            (params, objectives, gradients, hessians),
            (trial_params, *trial_results),
            active,
            step_sizes,
        )
        curvature_dropped = (_diagonals(hessians) < curvature / 2).any(axis=1)
    return params, objectives


def lbfgs(
    objective_fn: ObjectiveFn,
    curvature: np.ndarray,
    max_iter: int,
    tolerance: float,
    initial_params: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise with L-BFGS and return the parameters and objective values.

    ``objective_fn`` returns (objectives, gradients). ``curvature`` bounds each Hessian's diagonal.
    """
    params = np.zeros_like(curvature) + initial_params
    active = np.arange(len(curvature))
    step_sizes, scale = np.ones((2, len(params), 1))
    objectives, gradients = objective_fn(params, active)
    history = []
    for _ in range(max_iter):
        inverse_diagonal = scale[active] / curvature[active]
        updates = step_sizes[active] * _two_loop_recursion(
            gradients[active], history, inverse_diagonal
        )
        unconverged = (
            _dot(updates, gradients[active])[:, 0] > tolerance * objectives[active]
        )
        if not unconverged.any():
            break
        active = active[unconverged]
        param_delta = -updates[unconverged]
        trial_params = params[active] + param_delta
        trial_results = objective_fn(trial_params, active)

        grad_delta = trial_results[1] - gradients[active]
        secant_curvature = _dot(param_delta, grad_delta)
        rho = np.divide(
            1,
            secant_curvature,
            np.zeros_like(secant_curvature),
            where=secant_curvature > 0,
        )
        history = [
            tuple(values[unconverged] for values in entry)
            for entry in history[1 - LBFGS_MEMORY :]
        ]
        history.append((param_delta, grad_delta, rho))
        expected_curvature = _dot(grad_delta, grad_delta / curvature[active])
        scale[active] = np.divide(
            secant_curvature,
            expected_curvature,
            scale[active],
            where=secant_curvature > 0,
        )
        _accept_or_backtrack(
            (params, objectives, gradients),
            (trial_params, *trial_results),
            active,
            step_sizes,
        )
    return params, objectives


def _two_loop_recursion(
    gradients: np.ndarray, history: list, inverse_diagonal: np.ndarray
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal, 1980), vectorised across problems."""
    direction, alphas = gradients.copy(), []
    for param_delta, grad_delta, rho in reversed(history):
        alphas.append(rho * _dot(param_delta, direction))
        direction -= alphas[-1] * grad_delta
    direction *= inverse_diagonal
    for param_delta, grad_delta, rho in history:
        direction += (alphas.pop() - rho * _dot(grad_delta, direction)) * param_delta
    return direction
