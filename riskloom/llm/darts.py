"""Weighted MinHash signatures made by throwing darts.

Every element owns a strip of the plane, as wide as its weight, with time running
upwards.  Darts hit the strip's unit cells at hashed times, the same for every set
that holds the cell, and each dart names one of ``size`` coordinates.  A set keeps
the earliest dart of each coordinate.  Two sets agree in a coordinate with the
probability of their weighted Jaccard similarity.  Only darts before a horizon are
thrown, about ``size * ln(size)`` for the whole set, so a long text costs one hash an
element and not one for each element and coordinate.
"""

from __future__ import annotations

import numpy as np

from .words import mix, uniform

_STEP = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xA24BAED4963EE407)


def cells(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit cells of elements with whole-number weights: one hash for each unit."""
    unit = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
    return mix(np.repeat(elements, weights) + unit.astype(np.uint64) * _ODD)


def signatures(units: np.ndarray, owners: np.ndarray, sets: int, size: int) -> np.ndarray:
    """The earliest dart of each coordinate, one row of ``size`` hashes for each set.

    ``owners`` says which of the ``sets`` sets holds each unit cell.  The row of an
    empty set is all zero.
    """
    out = np.zeros((sets, size), np.uint64)
    held = np.bincount(owners, minlength=sets)
    horizon = size * (np.log(size) + 2.0) / np.maximum(held, 1)
    waiting = held > 0
    while waiting.any():
        own = np.flatnonzero(waiting[owners])
        cell, owner, at = units[own], owners[own], np.zeros(len(own))
        places, times, names, turn = [], [], [], 0
        while len(cell):
            turn += 1
            dart = mix(cell + np.uint64(turn * _STEP & 0xFFFFFFFFFFFFFFFF))
            at = at - np.log(uniform(dart))
            early = at < horizon[owner]
            cell, owner, at, dart = cell[early], owner[early], at[early], dart[early]
            places.append(owner * size + (mix(dart + _ODD) % np.uint64(size)).astype(np.int64))
            times.append(at)
            names.append(dart)
        place, time, name = map(np.concatenate, (places, times, names))
        first = np.full(sets * size, np.inf)
        np.minimum.at(first, place, time)
        won = time == first[place]
        full = waiting & np.isfinite(first.reshape(sets, size)).all(axis=1)
        won &= full[place // size]
        out.reshape(-1)[place[won]] = name[won]
        waiting &= ~full
        horizon *= 2.0
    return out
