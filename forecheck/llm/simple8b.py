"""Simple-8b: integers packed into 64-bit words, each led by a 4-bit selector for how many it holds.

Selectors 1 to 14 give the counts and widths in ``LAYOUTS``. Selector 0 is an escape: the next word
is one raw value, for integers that don't fit 60 bits.
"""

from __future__ import annotations

import numpy as np

# Selector: values in a word, bits of each.
LAYOUTS = {1: (60, 1), 2: (30, 2), 3: (20, 3), 4: (15, 4), 5: (12, 5), 6: (10, 6), 7: (8, 7), 8: (7, 8),
           9: (6, 10), 10: (5, 12), 11: (4, 15), 12: (3, 20), 13: (2, 30), 14: (1, 60)}


_LIMITS = np.array([1 << bits for _, bits in LAYOUTS.values()], np.uint64)


def _narrowest(values: np.ndarray) -> np.ndarray:
    """The first selector wide enough for each value; one more than there are if none is."""
    return (np.searchsorted(_LIMITS, values, "right") + 1).astype(np.uint8)


_SMALL = _narrowest(np.arange(1 << 16, dtype=np.uint64))


def pack(values: np.ndarray) -> bytes:
    """The words of the values, each holding as many as fit from where the last one ended."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    widest = _SMALL[values] if n and values.max() < len(_SMALL) else _narrowest(values)
    chosen, step = np.where(widest > len(LAYOUTS), 0, len(LAYOUTS)).astype(np.uint8), np.ones(n, np.uint8)
    # ``widest`` becomes that of ever longer windows; where none fits a layout, none fits the longer ones after it.
    size = 1
    for selector, (count, _) in reversed(LAYOUTS.items()):
        if count > n:
            break
        while size < count:
            by = min(size, count - size)
            widest, size = np.maximum(widest[:-by], widest[by:]), size + by
        fits = widest <= selector
        if count > 1 and not fits.any():
            break
        np.putmask(chosen[:len(fits)], fits, selector)
        np.putmask(step[:len(fits)], fits, count)
    starts, at, jumps = [], 0, step.tobytes()
    while at < n:
        starts.append(at)
        at += jumps[at]
    starts = np.array(starts, np.int64)
    used = chosen[starts]
    place = np.arange(len(starts)) + np.concatenate(([0], np.cumsum(used == 0)[:-1])) if len(starts) else starts
    words = np.zeros(len(starts) + int((used == 0).sum()), np.uint64)
    for selector in np.unique(used).tolist():
        of = used == selector
        first = starts[of]
        if selector == 0:
            words[place[of] + 1] = values[first]
            continue
        count, bits = LAYOUTS[selector]
        word = np.full(len(first), selector << 60, np.uint64)
        for k in range(count):
            word |= values[first + k] << np.uint64(k * bits)
        words[place[of]] = word
    return words.astype("<u8").tobytes()


def unpack(data: bytes) -> np.ndarray:
    """All values of packed words, a selector at a time."""
    words = np.frombuffer(data, "<u8")
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (selectors == 0).any():
        at, flags = 0, selectors.tolist()
        while at < len(flags):
            if flags[at] == 0:
                raw[at + 1] = True
                at += 1
            at += 1
    counts = np.array([0, *[c for c, _ in LAYOUTS.values()], 0])[selectors]
    counts[raw] = 1
    first = np.cumsum(counts) - counts
    out = np.empty(int(counts.sum()), np.uint64)
    out[first[raw]] = words[raw]
    for selector, (count, bits) in LAYOUTS.items():
        of = np.flatnonzero((selectors == selector) & ~raw)
        for k in range(count if len(of) else 0):
            out[first[of] + k] = words[of] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    return out
