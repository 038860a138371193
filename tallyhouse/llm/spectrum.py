"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, D in ``matrix - shift * I = L D L'`` has as many positive eigenvalues as the matrix has
above the shift. Bisection on these counts isolates an eigenvalue, Rayleigh quotient iteration converges to it
cubically, and two more counts verify that it has the requested index. See Parlett, "The Symmetric Eigenvalue
Problem", chapters 3 and 4.
"""

import numpy as np

RESOLUTION = 2.0**-44
"""Eigenvalues that differ by less than this fraction of the trace are treated as equal."""

# The Bunch-Kaufman pivot threshold, which bounds element growth.
_ALPHA = (1 + 17**0.5) / 8

_MAX_STEPS = 100


def _select_pivot(submatrix: np.ndarray) -> list[int]:
    """Return the row indices of the next numerically stable 1x1 or 2x2 pivot."""
    first_row = np.abs(submatrix[0])
    if len(submatrix) == 1 or first_row[0] >= _ALPHA * first_row[1:].max():
        return [0]
    candidate = 1 + int(first_row[1:].argmax())
    max_off_diagonal = np.delete(np.abs(submatrix[candidate]), candidate).max()
    if first_row[0] * max_off_diagonal >= _ALPHA * first_row[candidate] ** 2:
        return [0]
    return (
        [candidate]
        if abs(submatrix[candidate, candidate]) >= _ALPHA * max_off_diagonal
        else [0, candidate]
    )


def count_eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Count the eigenvalues of a symmetric matrix that exceed ``shift``, using a pivoted LDL' factorisation."""
    submatrix = matrix - shift * np.eye(len(matrix))
    n_positive = 0
    while len(submatrix):
        pivot = _select_pivot(submatrix)
        size = len(pivot)
        swap = [size - 1, pivot[-1]]
        submatrix[swap] = submatrix[swap[::-1]]
        submatrix[:, swap] = submatrix[:, swap[::-1]]
        pivot_block = submatrix[:size, :size]
        lower_block = submatrix[size:, :size]
        submatrix = submatrix[size:, size:]
        # A 2x2 pivot always has one positive and one negative eigenvalue.
        n_positive += int(size == 2 or pivot_block[0, 0] > 0)
        if lower_block.any():
            # Symmetrise the update: pivot selection relies on symmetry, which rounding errors would break.
            update = lower_block @ np.linalg.solve(pivot_block, lower_block.T)
            submatrix -= (update + update.T) / 2
    return n_positive


class _EigenvalueBracket:
    """A bisection interval containing the ``number``-th largest eigenvalue (1-based)."""

    def __init__(self, matrix: np.ndarray, number: int, high: float):
        self._matrix, self._number = matrix, number
        self.low, self.high = -RESOLUTION, high
        self._above_low = len(matrix)
        self._above_high = count_eigenvalues_above(matrix, high)

    @property
    def middle(self) -> float:
        return (self.low + self.high) / 2

    @property
    def is_isolated(self) -> bool:
        return (
            self._above_low - self._above_high == 1
            or self.high - self.low <= RESOLUTION
        )

    def halve(self) -> None:
        n_above = count_eigenvalues_above(self._matrix, self.middle)
        if n_above >= self._number:
            self.low, self._above_low = self.middle, n_above
        else:
            self.high, self._above_high = self.middle, n_above


def _inverse_iteration_step(
    matrix: np.ndarray, shift: float, vector: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Run one step of inverse iteration.

    The result is orthogonalised against ``basis`` so that repeated eigenvalues get distinct eigenvectors.
    """
    try:
        vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return _inverse_iteration_step(matrix, shift + RESOLUTION / 64, vector, basis)
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
        vector /= np.linalg.norm(vector)
    return vector


def _next_eigenpair(
    matrix: np.ndarray, basis: np.ndarray, high: float
) -> tuple[float, np.ndarray]:
    """Compute the next eigenpair of a unit-trace matrix, given the preceding eigenvectors in ``basis``.

    ``high`` is an upper bound on the eigenvalue.
    """
    number = basis.shape[1] + 1
    bracket = _EigenvalueBracket(matrix, number, high)
    while not bracket.is_isolated:
        bracket.halve()
    vector = np.random.default_rng(number).standard_normal(len(matrix))
    shift = bracket.middle
    for _ in range(_MAX_STEPS):
        vector = _inverse_iteration_step(matrix, shift, vector, basis)
        shift = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - shift * vector) <= RESOLUTION:
            if (
                count_eigenvalues_above(matrix, shift + 2 * RESOLUTION)
                < number
                <= count_eigenvalues_above(matrix, shift - 2 * RESOLUTION)
            ):
                refined = _inverse_iteration_step(
                    matrix, shift + RESOLUTION, vector, basis
                )
                return refined @ matrix @ refined, refined
            vector = vector + np.random.default_rng(number).standard_normal(len(matrix))
        if not bracket.low < shift <= bracket.high:
            bracket.halve()
            shift = bracket.middle
    raise ArithmeticError(f"eigenvalue {number} could not be certified")


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` leading eigenvalues in descending order, and their unit eigenvectors as columns.

    Repeated eigenvalues get orthogonal eigenvectors, and eigenvalues within ``RESOLUTION`` of zero (relative to the
    trace) are set to zero. Each eigenvector's largest-magnitude entry is positive.
    """
    trace = np.trace(covariance)
    count = min(count, len(covariance))
    eigenvalues = np.zeros(count)
    eigenvectors = np.eye(len(covariance), count)
    if trace > 0:
        for i in range(count):
            high = (eigenvalues[i - 1] if i else 1) + 4 * RESOLUTION
            eigenvalues[i], vector = _next_eigenpair(
                covariance / trace, eigenvectors[:, :i], high
            )
            eigenvectors[:, i] = vector * np.sign(vector[np.abs(vector).argmax()])
    return np.where(eigenvalues > RESOLUTION, eigenvalues * trace, 0.0), eigenvectors
