"""Fast hashes of a text's words and word sequences, with numpy.

A word is a run of bytes other than white space (space and the control
characters 9 to 13) of the UTF-8 text; A-Z count as a-z. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240601))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CODES = _RANDOM.integers(1, 2**63, 256, np.uint64)
_CODES[65:91] = _CODES[97:123]
_CODES[_SPACE] = 0
_FACTORS = _RANDOM.integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    steps = np.full(count, 0x9E3779B97F4A7C15, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(1024)


def words(text: str | bytes | None) -> np.ndarray:
    """One hash per word, in order."""
    data = np.frombuffer(text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass"), np.uint8)
    space = _SPACE[data]
    inside = ~space
    starts = np.flatnonzero(inside & np.concatenate(([True], space[:-1]))) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    longest = int(place.max())
    powers = _POWERS if longest < len(_POWERS) else _powers(longest + 1)
    return mix(np.add.reduceat(_CODES[data[starts[0]:]] * powers[place], starts - starts[0]))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words; of fewer words, one for all of them; none without words."""
    if not len(hashes):
        return hashes
    run = min(length, len(hashes))
    count = len(hashes) - run + 1
    total = np.full(count, run, np.uint64)
    for k in range(run):
        total = total + hashes[k:k + count] * _FACTORS[k]
    return mix(total)
