"""A run-length index of repetitive text: where long strings occur more than once.

The Burrows-Wheeler transform of a repetitive text has few runs of equal bytes.
The index keeps the text positions at the ends of the runs and how long the
suffixes on both sides of each border agree. From one position to the next
inside a run that length falls by exactly one, so a single pass over the text gives
every position's longest match elsewhere from the samples alone.
"""

from __future__ import annotations

import numpy as np

# Bytes that UTF-8 text never has: between strings, and behind the last one.
SEPARATOR, END = 0xFF, 0xFE


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([text, np.full(8, END, np.uint8)])
    return np.ndarray(len(text), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)


def suffix_array(text: np.ndarray, eights: np.ndarray) -> np.ndarray:
    """Positions of the suffixes in sorted order; the sorted prefix doubles in each round."""
    n = len(text)
    suffixes = np.argsort(eights)
    ordered = eights[suffixes]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = n
    rank[suffixes] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    known = 8
    places = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(places):
        own = suffixes[places]
        keys = (rank[own] << 32) | rank[np.minimum(own + known, n)]
        order = np.argsort(keys)
        own, keys = own[order], keys[order]
        suffixes[places] = own
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[own] = np.maximum.accumulate(np.where(new, places, 0))
        places = places[~(new & np.append(new[1:], True))]
        known *= 2
    return suffixes


def _common_lengths(eights: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common."""
    lengths, active = np.zeros(len(a), np.int64), np.arange(len(a))
    padded = np.append(eights, np.uint64(0))
    n = len(eights)
    while len(active):
        x, y = (padded[np.minimum(p[active] + lengths[active], n)] for p in (a, b))
        differ = x ^ y
        same = differ == 0
        # The highest byte in which they differ; values below 2**53 would round up, so halves are looked at apart.
        high = differ >> np.uint64(32)
        top = np.where(high > 0, high, differ & np.uint64(0xFFFFFFFF)).astype(np.float64)
        bits = np.frexp(top)[1] + np.where(high > 0, 32, 0)
        lengths[active] += np.where(same, 8, (64 - bits) // 8)
        active = active[same]
    return lengths


def longest_matches(text: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest string from there that also starts elsewhere in ``text``.

    ``text`` is one string or several, each followed by ``SEPARATOR``; matches may
    run over separators, so callers look only at strings that hold none.
    """
    if len(text) < 2:
        return np.zeros(len(text), np.int64)
    eights = _eights(text)
    suffixes = suffix_array(text, eights)
    transform = text[suffixes - 1].astype(np.int16)
    transform[suffixes == 0] = -1
    borders = np.flatnonzero(transform[1:] != transform[:-1]) + 1  # first places of runs, but the very first
    before, after = suffixes[borders - 1], suffixes[borders]
    common = _common_lengths(eights, before, after)
    matches = np.zeros(len(text), np.int64)
    for samples, other_end in ((after, suffixes[0]), (before, suffixes[-1])):
        # A sampled run end, then one less at each further position until the next sample.
        at = np.append(samples, other_end)
        ends = np.full(len(text), -1, np.int64)
        ends[at] = np.append(common, 0) + at
        sampled = np.zeros(len(text), bool)
        sampled[at] = True
        last = np.maximum.accumulate(np.where(sampled, np.arange(len(text)), 0))
        np.maximum(matches, ends[last] - np.arange(len(text)), out=matches)
    return matches
