"""Polynomial prefix hashes over byte arrays, and sliding extremes over them.

Sums are taken modulo 2**64. The base is odd, so it has an inverse, and the hash
of any window is one subtraction and one multiplication.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15


# Powers of the base and of its inverse, grown as longer texts come.
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers (``n`` or more) of the base and of its inverse."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(1 << max(12, int(n).bit_length()), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Hash of every prefix, the empty one first."""
    up, _ = powers(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal contents have equal hashes wherever they stand."""
    _, down = powers(len(prefix))
    return (prefix[end] - prefix[start]) * down[start]


def window_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` values, by start."""
    count = max(0, len(prefix) - width)
    _, down = powers(len(prefix))
    return (prefix[width : width + count] - prefix[:count]) * down[:count]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash, so that their order is as good as random."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``extreme`` (np.minimum or np.maximum) of every ``width`` neighbours, by doubling."""
    out, step = values, 1
    while step * 2 <= width:
        out, step = extreme(out[:-step], out[step:]), step * 2
    rest = width - step
    return extreme(out[: len(out) - rest], out[rest:]) if rest else out
