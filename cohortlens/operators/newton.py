"""Newton-Raphson search for the maximum of a concave likelihood whose derivatives Spark sums over all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Longest step of a coefficient; flat stretches of the likelihood would send it far off.
LONGEST_STEP = 2.0

#: Information per event, in units of the covariates' deviations, below which a likelihood counts as flat.
FLAT = 1e-10

Derivatives = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def newton_maximum(derivatives: Derivatives, size: int, flat: float, max_iter: int = 100,
                   tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients at the maximum and their covariance; None if there is no unique finite maximum.

    ``derivatives`` gives the log likelihood, its gradient and the observed
    information.  Without a unique finite maximum the steps run into a stretch
    where the information in some direction falls below ``flat``.
    """
    beta = np.zeros(size)
    likelihood, gradient, information = derivatives(beta)
    for _ in range(max_iter):
        if np.linalg.eigvalsh(information)[0] < flat:
            return None
        step = np.linalg.solve(information, gradient)
        step *= min(1.0, LONGEST_STEP / max(np.abs(step).max(), 1e-300))
        while True:
            following = derivatives(beta + step)
            if following[0] >= likelihood - 1e-9 * abs(likelihood) or np.abs(step).max() < tol:
                break
            step /= 2
        beta, (likelihood, gradient, information) = beta + step, following
        if np.abs(step).max() < tol:
            return beta, np.linalg.inv(information)
    raise ArithmeticError(f"the fit did not converge in {max_iter} steps")
