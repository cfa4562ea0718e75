"""SetSketch: registers of exponentially spaced, truncated minima.

Every element of a set sends a Poisson stream of points to the registers; each
register keeps the smallest value it was sent, on a logarithmic scale of base
BASE, in 16 bits. Sketches of two sets merge by taking the larger register
value, and equal registers are about as frequent as shared elements.
"""

from __future__ import annotations

import numpy as np

from closeline.llm.tables import mix

BASE = 1.001

#: Register value of a minimum of 1; minima from e**6 down to about e**-59 have values of their own.
UNIT = 6000

#: Steps of similarity that the likelihood is computed at.
STEPS = np.linspace(0.0, 1.0, 101)


def registers(elements: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Registers (uint16, sets x size) of many sets at once; ``owner`` says whose element each is.

    An element's points come in ascending order, so it stops once they exceed
    every minimum of its set: large sets take one or two points per element.
    """
    least = np.full(sets * size, np.inf)
    state, at = elements.copy(), np.zeros(len(elements))
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        at = at - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / size
        slot = owner * size + (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(least, slot, at)
        go = at < least.reshape(sets, size).max(axis=1)[owner]
        state, at, owner = state[go], at[go], owner[go]
    with np.errstate(divide="ignore"):
        value = np.floor(UNIT - np.log(least) / np.log(BASE))
    return np.clip(value, 0, 65535).astype(np.uint16).reshape(sets, size)


def _more(x: np.ndarray) -> np.ndarray:
    """Chance that a register of one set exceeds the other's, if a share x of the union is in that set alone."""
    return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of sets by maximum likelihood, from their registers and sizes together."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    j = STEPS[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    up, down = _more(np.clip(u - (1 - u) * j, 1e-12, 1)), _more(np.clip(1 - u - u * j, 1e-12, 1))
    score = above * np.log(up) + below * np.log(down)
    score += (a.shape[1] - above - below) * np.log(np.maximum(1 - up - down, 1e-12))
    return np.take_along_axis(j, score.argmax(axis=1)[:, None], axis=1)[:, 0]
