"""Phrases of a text, cut at rolling-hash triggers, and hashes of any stretch of it."""

from __future__ import annotations

import numpy as np

from shoplake.llm.shingles import scrambled

#: Bytes of the rolling hash.
ROLLING = 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)


class Stretches:
    """Hashes of stretches data[a:b] in constant time each; equal stretches have equal hashes."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Stretches._powers) <= len(data):
            n = max(1 << 16, 2 * len(data))
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(Stretches, name, np.cumprod(steps))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self._powers[:len(data)])])

    def hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return scrambled((self.sums[b] - self.sums[a]) * self._inverses[a] + (b - a).astype(np.uint64))


def phrases(stretches: Stretches, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, last start, trigger) of each phrase among the ascending ``starts``.

    The trigger of a start is the place of the smallest rolling hash in the half
    of its string of ``length`` bytes that comes first.  Equal strings so have
    their trigger at the same place; starts with one trigger are a phrase.
    """
    reach = length // 2
    places = np.arange(max(0, len(stretches.sums) - ROLLING))
    if not len(starts):
        return (np.empty(0, np.int64),) * 3
    rolled = stretches.hashes(places, places + ROLLING)
    # The place in the low bits decides between equal hashes and names the winner.
    low = np.uint64((1 << 28) - 1)
    best = (rolled & ~low) | places.astype(np.uint64)
    width = 1
    while width * 2 <= reach:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    best = np.minimum(best[:len(best) - (reach - width)], best[reach - width:])
    trigger = (best[starts] & low).astype(np.int64)
    new = np.flatnonzero((np.diff(trigger) != 0) | (np.diff(starts) != 1)) + 1
    first, last = np.append(0, new), np.append(new, len(starts)) - 1
    return starts[first], starts[last], trigger[first]
