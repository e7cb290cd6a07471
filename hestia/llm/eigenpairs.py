"""Leading eigenpairs of a symmetric matrix known only by its products.

Jacobi-Davidson: Ritz pairs are taken from a growing subspace; each wanted pair
that is not exact yet adds the solution of its correction equation, projected
off all pairs found and solved roughly by MINRES. Exact pairs are locked. All
wanted pairs advance together, so one product serves all of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

START = 3
INNER = 10
ROUNDS = 60
ROOM = 40
EPS = np.finfo(float).eps


def _without(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """What of the vectors is at right angles to the known ones."""
    return vectors - known @ (known.T @ vectors)


def _added(known: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Unit vectors that span, together with the known ones, the given ones too."""
    new = np.zeros((len(known), 0))
    for vector in vectors.T:
        size = np.linalg.norm(vector)
        for _ in range(3):
            vector = _without(_without(vector[:, None], known), new)[:, 0]
        left = np.linalg.norm(vector)
        if left > 1e-10 * size and left > 0:
            vector = _without(_without((vector / left)[:, None], known), new)
            new = np.hstack([new, vector / np.linalg.norm(vector)])
    return new


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int, enough: float = 1e-4) -> np.ndarray:
    """Rough solutions of symmetric systems, one per column, by MINRES."""
    norm = lambda x: np.linalg.norm(x, axis=0)
    part = lambda a, b: np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)
    beta = left = norm(right)
    before, vector = np.zeros_like(right), part(right, beta)
    older, old, found = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cosine, sine, delta, epsilon = -np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    first = left
    for step in range(steps):
        image = product(vector)
        alpha = (vector * image).sum(axis=0)
        image = image - alpha * vector - (beta * before if step else 0)
        after = norm(image)
        diagonal, gamma = cosine * delta + sine * alpha, sine * delta - cosine * alpha
        size = np.hypot(gamma, after)
        direction = part(vector - diagonal * old - epsilon * older, size)
        epsilon, delta = sine * after, -cosine * after
        cosine, sine = part(gamma, size), part(after, size)
        found = found + cosine * left * direction
        left = sine * left
        older, old, before, vector, beta = old, direction, vector, part(image, after), after
        if (left <= enough * first).all():
            break
    return found


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns.

    A pair counts as exact when its residual is no more than rounding errors of
    a product. Raises ArithmeticError if that is never reached.
    """
    count = min(count, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _added(locked, np.random.default_rng(1).standard_normal((size, min(size, 2 * count))))
    image = product(basis)
    for _ in range(START - 1):
        new = _added(basis, image[:, -2 * count :])
        if new.shape[1]:
            basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    for _ in range(ROUNDS):
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        scale = max(abs(theta).max(initial=0), values.max(initial=0))
        residual = _without(image - basis * theta, locked)
        exact = np.linalg.norm(residual, axis=0) <= 16 * EPS * np.sqrt(size) * scale
        done = min(count - len(values), int(np.argmin(np.append(exact, False))))
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, theta[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image, theta, residual = basis[:, done:], image[:, done:], theta[done:], residual[:, done:]
        if basis.shape[1] > ROOM:
            basis, image = basis[:, : ROOM // 2], image[:, : ROOM // 2]
        wanted = slice(0, count - len(values))
        known = np.hstack([locked, basis[:, wanted]])
        shifted = lambda x: _without(product(x) - theta[wanted] * x, known)
        new = _added(np.hstack([locked, basis]), minres(shifted, -_without(residual[:, wanted], known), INNER))
        if not new.shape[1]:
            new = _added(np.hstack([locked, basis]), np.random.default_rng(len(values)).standard_normal((size, 1)))
        if new.shape[1]:
            basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError("eigenpairs did not become exact")
