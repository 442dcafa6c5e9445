"""Suffix arrays by induced sorting, with numpy.

Suffixes are classified as smaller or larger than their right neighbour.  The leftmost-smaller
ones are sorted through the names of the substrings between them; all others follow by
induction, one bucket of equal first symbols at a time instead of one suffix at a time.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in theirs."""
    symbols = int(text.max()) + 1
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    cuts = np.searchsorted(text[seeds], np.arange(symbols + 1))

    def fill(descending: bool, first: list[list[np.ndarray]], others: list[np.ndarray]) -> list[np.ndarray]:
        filled = [np.zeros(0, np.int64)] * symbols

        def push(found: np.ndarray, symbol: int) -> np.ndarray:
            left = found[found > 0] - 1
            left = left[smaller[left] == descending]
            here = text[left]
            same, left = left[here == symbol], left[here != symbol]
            if len(left):
                order = np.argsort(text[left], kind="stable")
                left = left[order]
                starts = np.flatnonzero(np.diff(text[left], prepend=-1))
                for part in np.split(left, starts[1:]):
                    first[text[part[0]]].append(part)
            return same

        for symbol in range(symbols)[:: -1 if descending else 1]:
            done, wave = [], np.concatenate([np.zeros(0, np.int64), *first[symbol]])
            while len(wave):
                done.append(wave)
                wave = push(wave, symbol)
            filled[symbol] = np.concatenate([np.zeros(0, np.int64), *done])
            push(others[symbol], symbol)
        return filled

    larger = fill(False, [[] for _ in range(symbols)], [seeds[cuts[c] : cuts[c + 1]] for c in range(symbols)])
    end: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    end[text[-1]].append(np.array([len(text) - 1]))
    less = fill(True, end, [x[::-1] for x in larger])
    return np.concatenate([part for c in range(symbols) for part in (larger[c], less[c][::-1])])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order; its last symbol must be its only 0."""
    n = len(text)
    text = text.astype(np.int16 if text.max() < 2**15 else np.int64)  # numpy sorts short integers by radix
    if n == 1:
        return np.zeros(1, np.int64)
    differs = np.where(text[1:] != text[:-1], np.arange(n - 1), n)
    following = np.minimum.accumulate(differs[::-1])[::-1]
    smaller = np.append(text[following] < text[following + 1], True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True

    rough = _induce(text, smaller, leftmost)
    rough = rough[is_leftmost[rough]]
    # Equal substrings get equal names: compare lengths and hashes of neighbours.
    ends = np.append(leftmost[1:], n - 1) + 1
    number = np.zeros(n, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    lengths = ends - leftmost
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    power = np.cumprod(np.full(int(lengths.max()), _STEP))
    values = (text[np.repeat(leftmost, lengths) + inside] + 1).astype(np.uint64) * power[inside]
    values = np.add.reduceat(values, np.cumsum(lengths) - lengths)
    order = number[rough]
    new = (np.diff(values[order]) != 0) | (np.diff(lengths[order]) != 0)
    names = np.zeros(len(order), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(new)])
    # Sort the suffixes of the string of names by doubling the number of names compared.
    step = 1
    while names.max() < len(names) - 1:
        nexts = np.append(names[step:], np.full(min(step, len(names)), -1)) + 1
        keys = names * (len(names) + 1) + nexts
        order = np.argsort(keys, kind="stable")
        names[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        step *= 2
    return _induce(text, smaller, leftmost[np.argsort(names)])


def repeats_previous(data: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes (8 or more) at each start in ``order`` equal those at the start before it.

    All of ``order`` must have that many bytes of ``data`` left.  Eight are compared at a time.
    """
    words = np.ndarray(max(0, len(data) - 7), np.uint64, data, strides=(1,))
    same = np.arange(1, len(order))
    for k in [*range(0, length - 8, 8), length - 8]:
        same = same[words[order[same] + k] == words[order[same - 1] + k]]
    out = np.zeros(len(order), bool)
    out[same] = True
    return out
