"""Words of raw text as numpy arrays: where they stand, and a 64-bit hash of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PRIME = 0x9E3779B97F4A7C15
# Powers kept from the start; longer texts compute theirs.
_KEPT = 1 << 20
_CASED = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CASED.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, _KEPT), base, dtype=np.uint64)
        steps[0] = 1
        held = np.cumprod(steps, dtype=np.uint64)
        if n <= _KEPT:
            _powers[base] = held
    return held[:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the bits of every 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def split_words(text: bytes, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word; with ``fold``, A-Z count as a-z."""
    raw = np.frombuffer(text, dtype=np.uint8)
    edge = np.diff(np.concatenate(([True], _IS_SPACE[raw], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return starts, ends, np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold else _CASED)[raw] * powers(PRIME, len(raw)), dtype=np.uint64, out=total[1:])
    back = powers(pow(PRIME, -1, 1 << 64), len(raw))
    return starts, ends, scramble((total[ends] - total[starts]) * back[starts])


def chunks(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items that hold ``most`` together, or one larger item."""
    at = 0
    while at < len(sizes):
        end, size = at, 0
        while end < len(sizes) and (end == at or size + sizes[end] <= most):
            size += sizes[end]
            end += 1
        yield at, end
        at = end


def pack(values: np.ndarray) -> bytes:
    """Whole numbers by byte position, as many bytes as the largest needs; the mostly empty upper bytes compress well."""
    wide = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([wide]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :wide].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The numbers of :func:`pack` as unsigned 64-bit."""
    planes = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(packed[0], -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, : packed[0]] = planes.T
    return out.view("<u8")[:, 0]
