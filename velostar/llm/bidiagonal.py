"""Singular values and right singular vectors of a small matrix, to high relative accuracy.

Householder reflections make the matrix bidiagonal.  Differential quotient-difference
sweeps with shifts (dqds) then find its singular values, and a twisted factorisation
gives the direction of each: the bidiagonal form is factored from the top and from the
bottom, and where the two meet best, the direction follows by plain products.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(column: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``column`` to its first axis; zeros where it lies there already."""
    v = column.copy()
    v[0] += np.copysign(np.linalg.norm(column), column[0])
    length = np.linalg.norm(v)
    return v / length if length and np.any(column[1:]) else np.zeros_like(v)


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of ``Q' A P`` for a square ``matrix``, and the reflections that make up ``P``."""
    a, size, right = matrix.astype(float).copy(), len(matrix), []
    for i in range(size):
        v = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < size:
            v = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float, int]:
    """One dqds step, with the last remainder and its place; that is below zero where the shift was too large."""
    new_q, new_e, rest = np.zeros_like(q), np.zeros_like(e), q[0] - shift
    for i in range(len(e)):
        if rest < 0:
            return new_q, new_e, rest, i
        new_q[i] = rest + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i], rest = e[i] * ratio, rest * ratio - shift
    new_q[-1] = rest
    return new_q, new_e, rest, len(e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, the largest first."""
    found, parts = [], [(diagonal**2, upper**2, 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        cut = np.flatnonzero(e <= EPS * EPS * (shifted + np.minimum(q[:-1], q[1:])))
        if len(q) == 1:
            found.append(shifted + q[0])
        elif len(cut):
            parts += [(q[: cut[0] + 1], e[: cut[0]], shifted), (q[cut[0] + 1 :], e[cut[0] + 1 :], shifted)]
        else:
            # The last two rows tell about how small the smallest value is.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0), q[-2] * e[-1], q[-1] + e[-1]
            shift = max(0.0, (a * c - b) / ((a + c) / 2 + np.sqrt(((a - c) / 2) ** 2 + b)))
            new_q, new_e, rest, place = _sweep(q, e, shift)
            while rest < 0:
                # A step that fails in its last row tells by how much the shift was too large.
                shift = max(0.0, (shift + rest) * (1 - 4 * EPS)) if place == len(e) and shift + rest > shift / 4 else shift / 4 if shift > EPS * (shifted + q.min()) else 0.0
                new_q, new_e, rest, place = _sweep(q, e, shift)
            parts.append((new_q, new_e, shifted + shift))
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The direction that belongs to a squared singular value, at right angles to ``others``."""
    size, d, ratio = len(diagonal), diagonal**2, upper / diagonal[:-1]
    tiny = EPS * EPS * max(value, EPS * d.max())
    top, down, s = np.zeros(size), np.zeros(size - 1), -value
    for i in range(size - 1):
        top[i] = s
        down[i] = d[i] * ratio[i] / (s + d[i] or tiny)
        s = down[i] * ratio[i] * s - value
    top[-1] = s
    bottom, up, p = np.zeros(size), np.zeros(size - 1), d[-1] - value
    for i in range(size - 2, -1, -1):
        bottom[i + 1] = p
        share = d[i] / (d[i] * ratio[i] ** 2 + p or tiny)
        up[i], p = ratio[i] * share, p * share - value
    bottom[0] = p
    best = np.zeros(size)
    for twist in np.argsort(np.abs(top + bottom + value), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= (z @ other) * other
        length = np.linalg.norm(z)
        if length > 0.1:
            return z / length
        best = max(best, z, key=np.linalg.norm)
    return best / np.linalg.norm(best)


def singular_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest squared singular values of a square matrix, and their right singular vectors as rows.

    Values that are zero up to rounding are left out, as no direction belongs to them.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, upper, reflections = bidiagonalised(matrix / scale)
    largest = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0))
    diagonal[np.abs(diagonal) <= EPS * largest] = EPS * EPS * largest
    # Where the upper diagonal is zero the matrix falls into parts that know nothing of each other.
    edges = [0, *(np.flatnonzero(np.abs(upper) <= EPS * EPS * largest) + 1), len(diagonal)]
    found = []
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        own, off, close = diagonal[start:stop], upper[start : stop - 1], []
        last = np.inf
        for value in squared_singular_values(own, off)[:count]:
            if value <= (len(matrix) * EPS * largest) ** 2:
                break
            close = close if last - value < 1e-3 * last else []
            close.append(_twisted(own, off, value, close))
            last = value
            direction = np.zeros(len(matrix))
            direction[start:stop] = close[-1]
            found.append((value, direction))
    found = sorted(found, key=lambda f: -f[0])[:count]
    for _, direction in found:
        for i in range(len(reflections) - 1, -1, -1):
            direction[i + 1 :] -= 2 * reflections[i] * (reflections[i] @ direction[i + 1 :])
    return np.array([value for value, _ in found]) * scale**2, np.array([d for _, d in found]).reshape(-1, len(matrix))
