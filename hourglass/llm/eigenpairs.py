"""Leading eigenpairs of a symmetric operator that is only known by its products.

`leading_eigenpairs` is a Jacobi-Davidson method.  It keeps a subspace with the
operator's products, takes the best approximate eigenpairs from it (Rayleigh and
Ritz), and improves each by a correction from the projected equation, solved
roughly by a few steps of MINRES.  Corrections of all pairs go in step, so one pass
over the data serves all of them.  Pairs are locked from the largest on, once
their residual has reached the rounding of the products.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Pairs beyond the wanted ones that are followed too, so that none is passed over.
_GUARDS = 2

_INNER_STEPS = 4
_MOST_ROUNDS = 500


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, n_pairs: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The `n_pairs` largest eigenvalues, falling, and their unit eigenvectors as columns.

    `product` multiplies the operator, of `size` rows, with the columns of an array.
    """
    followed = min(n_pairs + _GUARDS, size)
    most_basis = min(size, 12 * followed)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, followed)))[0]
    products = product(basis)
    best = np.inf
    for _ in range(_MOST_ROUNDS):
        values, turns = np.linalg.eigh(_symmetric(basis.T @ products))
        turns = turns[:, ::-1]
        values = values[::-1][:followed]
        vectors, images = basis @ turns[:, :followed], products @ turns[:, :followed]
        residuals = images - vectors * values
        norms = np.linalg.norm(residuals, axis=0)
        rounding = 8 * np.finfo(float).eps * np.sqrt(size) * max(abs(values).max(), np.finfo(float).tiny)
        locked = int(np.argmax(np.append(norms > rounding, True)))
        worst = norms[:n_pairs].max()
        # With the whole space as subspace, only rounding is left to differ.
        if locked >= min(n_pairs + 1, followed) or (basis.shape[1] == size and worst >= best / 2):
            return values[:n_pairs], vectors[:, :n_pairs]
        best = min(best, worst)

        if basis.shape[1] + followed > most_basis and most_basis < size:
            keep = 3 * followed
            basis, products = basis @ turns[:, :keep], products @ turns[:, :keep]
        open_pairs = slice(locked, followed)
        fixed = vectors[:, :locked]
        corrections = _minres(product, values[open_pairs], fixed, vectors[:, open_pairs], -residuals[:, open_pairs])
        basis, added = _extended(basis, corrections)
        if added.shape[1]:
            products = np.hstack([products, product(added)])
        else:
            products = product(basis)
    raise ArithmeticError(f"no convergence in {_MOST_ROUNDS} rounds")


def _symmetric(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _extended(basis: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`basis` with the parts of `more` that stand at right angles to it, and those parts."""
    added = np.zeros((len(basis), 0))
    for column in more.T:
        known = np.hstack([basis, added])
        if known.shape[1] == len(basis):
            break
        length = np.linalg.norm(column)
        for _ in range(3):
            column = column - known @ (known.T @ column)
        rest = np.linalg.norm(column)
        if rest > 1e-10 * length:
            column = column / rest
            column -= known @ (known.T @ column)
            added = np.hstack([added, (column / np.linalg.norm(column))[:, None]])
    return np.hstack([basis, added]), added


def _minres(product: Callable, shifts: np.ndarray, fixed: np.ndarray, own: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rough solutions t of (A - shift) t = right, one column per pair.

    Each t stands at right angles to the locked vectors `fixed` and to the pair's
    own vector.  Lanczos steps build one small tridiagonal system per pair; its
    least squares solution is the one with the smallest residual, as in MINRES.
    """

    def project(block: np.ndarray) -> np.ndarray:
        block = block - own * np.sum(own * block, axis=0)
        return block - fixed @ (fixed.T @ block)

    n_pairs = right.shape[1]
    start = project(right)
    lengths = np.linalg.norm(start, axis=0)
    steps = [start / np.where(lengths > 0, lengths, 1)]
    small = np.zeros((n_pairs, _INNER_STEPS + 1, _INNER_STEPS))
    for k in range(_INNER_STEPS):
        image = project(product(steps[k]) - steps[k] * shifts)
        for j in range(k + 1):
            part = np.sum(steps[j] * image, axis=0)
            small[:, j, k] += part
            image = image - steps[j] * part
        rest = np.linalg.norm(image, axis=0)
        small[:, k + 1, k] = rest
        steps.append(image / np.where(rest > 0, rest, 1))
    solutions = np.zeros_like(right)
    for pair in range(n_pairs):
        target = np.zeros(_INNER_STEPS + 1)
        target[0] = lengths[pair]
        weights = np.linalg.lstsq(small[pair], target, rcond=None)[0]
        solutions[:, pair] = sum(w * step[:, pair] for w, step in zip(weights, steps, strict=False))
    return solutions
