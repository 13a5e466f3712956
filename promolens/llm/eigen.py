"""Leading eigenvectors of a symmetric matrix that is only known by its products.

Jacobi-Davidson: the best approximations within a search space (Rayleigh-Ritz) are
improved by solving a correction equation for each, orthogonal to them and to the
pairs already found. The solutions widen the search space. A pair whose residual is
down to rounding errors is locked and leaves the search space. All vectors here are
as long as one row of the data; every product is a pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

# Steps of the inner solver, columns that the search space may have, and rounds until it gives up.
INNER_STEPS = 6
LARGEST_SPACE = 40
MOST_ROUNDS = 1000


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Unit vectors for what ``vectors`` add to the span of the orthonormal columns ``against``."""
    found = against
    for v in vectors.T:
        for _ in range(3):  # each time, the rounding errors of the last one go
            size = np.linalg.norm(v)
            v = v - found @ (found.T @ v)
            left = np.linalg.norm(v)
            if left <= 1e-10 * size:
                break
            v = v / left
        else:
            found = np.column_stack([found, v])
    return found[:, against.shape[1] :]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solutions with the least residual after ``steps`` products, one for each column of ``right``.

    The systems advance together, so that a step needs a single product for all.
    """
    n_systems = right.shape[1]
    size = np.linalg.norm(right, axis=0)
    basis = [right / np.where(size > 0, size, 1)]
    projected = np.zeros((n_systems, steps + 1, steps))
    for step in range(steps):
        image = product(basis[-1])
        scale = np.linalg.norm(image, axis=0)
        for _ in range(2):
            for i, v in enumerate(basis):
                along = (v * image).sum(axis=0)
                projected[:, i, step] += along
                image = image - along * v
        rest = np.linalg.norm(image, axis=0)
        rest = np.where(rest > 1e-12 * scale, rest, 0)
        projected[:, step + 1, step] = rest
        basis.append(np.where(rest > 0, image / np.where(rest > 0, rest, 1), 0))
    start = np.eye(steps + 1)[0]
    weights = np.column_stack([np.linalg.lstsq(projected[i], size[i] * start)[0] for i in range(n_systems)])
    return sum(v * w for v, w in zip(basis, weights))


def leading_eigenpairs(product: Product, width: int, wanted: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by the columns it is given. ``tolerance`` is the
    length that a residual may have at the end.
    """
    wanted = min(wanted, width)
    values: list[float] = []
    locked = np.zeros((width, 0))
    space = orthonormal(np.random.default_rng(1).standard_normal((width, min(width, 2 * wanted))), locked)
    images = product(space)
    for _ in range(MOST_ROUNDS):
        inside = space.T @ images
        ritz, turn = np.linalg.eigh((inside + inside.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        residuals = images - space * ritz
        residuals = residuals - locked @ (locked.T @ residuals)
        done = 0
        while done < min(len(ritz), wanted - len(values)) and np.linalg.norm(residuals[:, done]) <= tolerance:
            done += 1
        values += ritz[:done].tolist()
        locked = np.column_stack([locked, space[:, :done]])
        if len(values) == wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        kept = slice(done, done + LARGEST_SPACE // 2 if len(ritz) > LARGEST_SPACE else None)
        space, images, residuals, ritz = space[:, kept], images[:, kept], residuals[:, kept], ritz[kept]

        open_ = slice(0, wanted - len(values))
        shift, settled = ritz[open_], np.column_stack([locked, space[:, open_]])

        def corrected(x: np.ndarray) -> np.ndarray:
            y = product(x) - shift * x
            return y - settled @ (settled.T @ y)

        more = minres(corrected, -residuals[:, open_], INNER_STEPS)
        more = orthonormal(np.column_stack([more, residuals[:, open_]]), np.column_stack([locked, space]))
        space, images = np.column_stack([space, more]), np.column_stack([images, product(more)])
    raise ArithmeticError(f"eigenvectors have not converged after {MOST_ROUNDS} rounds")
