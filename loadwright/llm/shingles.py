"""Hashes of words, word shingles and MinHash values over batches of texts.

All functions work on whole Arrow batches with numpy; ``slices`` keeps the working
set to a few megabytes of text whatever the batch size (one text is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive (start, texts) slices of at most ``limit`` bytes, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the first word's index of each text (one more
    at the end).  Words are runs of characters other than space and U+0009 to U+000D."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    joined = pc.binary_join_element_wise(lower, *(pa.scalar(x, pa.large_string()) for x in ("", " ")))
    joined = pa.concat_arrays([joined])
    ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1, joined.offset * 8)
    data = np.frombuffer(joined.buffers()[2], np.uint8)[ends[0] : ends[-1]] if len(joined) else np.zeros(0, np.uint8)
    word = ~_SPACE[data]
    change = np.flatnonzero(np.diff(word.astype(np.int8), prepend=np.int8(0)))
    starts, stops = change[0::2], change[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    at = np.flatnonzero(word)
    lengths = stops - starts
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    power = np.cumprod(np.full(int(lengths.max()), _STEP))
    values = _BYTE[data[at]] * power[at - np.repeat(starts, lengths)]
    return mix(np.add.reduceat(values, first)), np.searchsorted(starts, ends - ends[0]).astype(np.int64)


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles, and the first index of each text (one more at
    the end).  A text of fewer words has one shingle of all its words; one without words
    has none."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    out = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    at = np.repeat(bounds[:-1], sizes) + np.arange(out[-1]) - np.repeat(out[:-1], sizes)
    left = np.repeat(bounds[1:], sizes) - at
    value = np.zeros(len(at), np.uint64)
    for k in range(width):
        value = value * _STEP + np.where(left > k, padded[at + k], np.uint64(k + 1))
    return mix(value), out


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    sets = []
    for _, part in slices(texts):
        values, at = shingle_hashes(part, width)
        sets += [np.unique(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return sets


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` of each value and the ``size`` - 1 after it, or as many as there are."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.concatenate([pick(values[:-step], values[step:]), values[-step:]])
        done += step
    return values


def sampled_runs(words: np.ndarray, bounds: np.ndarray, length: int, spread: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of runs of ``length`` words, chosen by their words alone (winnowing).

    Of any ``spread`` <= ``length`` neighbouring runs of a text at least one is chosen, so two
    texts with ``length + spread - 1`` equal words in a row have a chosen run in common.
    """
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    power = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words) - 1, _STEP)]))
    back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words) - 1, np.uint64(pow(int(_STEP), -1, 2**64)))]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power)])
    count = len(words) - length + 1
    values = mix((sums[length:] - sums[:count]) * back[:count])
    left = np.repeat(bounds[1:], np.diff(bounds))[:count] - np.arange(count)
    values[left < length] = np.uint64(2**64 - 1)
    least = _slide(values, spread, np.minimum)
    starts = np.flatnonzero((_slide(least[::-1], spread, np.maximum)[::-1] == values) & (left >= length))
    return starts, values[starts]


class MinHash:
    """``size`` MinHash values of a text's shingles, and LSH bucket keys made of them."""

    def __init__(self, size: int, rows: int, bands: int) -> None:
        """``bands`` buckets of ``rows`` values each: two texts of similarity s share at
        least one bucket with probability 1 - (1 - s ** rows) ** bands."""
        if rows * bands > size:
            raise ValueError("bands * rows must not exceed the number of MinHash values")
        self.rows, self.bands = rows, bands
        self.factors = np.random.default_rng(7).integers(1, 2**63, size, dtype=np.uint64) | np.uint64(1)

    def signatures(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One row of 32-bit values for each text; texts without shingles get zeros."""
        out = np.zeros((len(bounds) - 1, len(self.factors)), np.uint32)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            for k, factor in enumerate(self.factors):
                out[full, k] = np.minimum.reduceat((values * factor) >> np.uint64(32), bounds[full])
        return out

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """One 64-bit key for each text and band."""
        keys = np.zeros((len(signatures), self.bands), np.uint64)
        for band in range(self.bands):
            key = np.full(len(signatures), band + 1, np.uint64)
            for k in range(band * self.rows, (band + 1) * self.rows):
                key = mix(key * _STEP + signatures[:, k])
            keys[:, band] = key
        return keys.view(np.int64)


def set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key for the *set* of shingles of each text (0 for texts without any)."""
    keys = np.zeros(len(bounds) - 1, np.uint64)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if b > a:
            keys[i] = np.unique(values[a:b]).sum(dtype=np.uint64) | np.uint64(1)
    return mix(keys).view(np.int64)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``left`` with every set of ``right``."""
    sets = [*left, *right]
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.cumsum(seen > 1) - 1
    keep = seen[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - low)), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        out += has[: len(left)] @ has[len(left) :].T
    return out
