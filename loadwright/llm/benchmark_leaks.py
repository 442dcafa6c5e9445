"""Benchmark decontamination: passages of documents that are close to a benchmark item.

Items and windows of the same number of words are embedded by CGK random walks, which map
strings of small edit distance to strings of small Hamming distance.  Repeated samples of a
few positions serve as LSH keys; a window that agrees with an item on any of them is verified
by its exact edit distance in words, with free ends in the document.

Windows are laid where a document shares three words in a row with an item, at the same place
in both.  At most a fifth of an item's words may differ, and then at least three in a row are
left between two edits, so no match is without such a window.

Items of three to seven words are found where they stand unchanged.  Those of one or two words
say too little to prove a leak and are ignored, as are NULL items.  NULL and empty texts have no leaks.  Items are searched for in blocks, so
their number is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.groups import stored
from loadwright.llm.shingles import mix, slices, word_hashes

SEED_WORDS = 3
#: Items of fewer words than this, but at least SEED_WORDS, are found only where they stand unchanged.
EDITED_ITEM_WORDS = 8
MAX_EDITS = 0.2
#: Items searched for in one pass, and candidate windows embedded at a time.
ITEMS_A_PASS, WINDOWS_A_STEP = 20_000, 50_000
WALKS, SAMPLE, RECALL = 6, 2, 0.9999
#: Share of positions in which embeddings may differ at the largest edit distance.
HAMMING = 0.5


def samples_for(recall: float) -> int:
    """Samples of ``SAMPLE`` positions that agree at least once with this probability."""
    return int(np.ceil(np.log(1 - recall) / np.log1p(-((1 - HAMMING) ** SAMPLE))))


def embedding_keys(words: np.ndarray) -> np.ndarray:
    """LSH keys of rows of word hashes (padded with zeros to the right), one column each."""
    n, width = words.shape
    padded = np.concatenate([words, np.zeros((n, 1), np.uint64)], axis=1)
    rng = np.random.default_rng(17)
    each = -(-samples_for(RECALL) // WALKS)
    keys, rows = [], np.arange(n)
    for _ in range(WALKS):
        salts = rng.integers(1, 2**63, 2 * width, dtype=np.uint64)
        taken = rng.integers(0, width, (each, SAMPLE))
        at, seen = np.zeros(n, np.int64), {}
        wanted = set(taken.ravel().tolist())
        for step in range(max(wanted) + 1):
            word = padded[rows, at]
            if step in wanted:
                seen[step] = word
            at = np.minimum(at + (mix(word ^ salts[step]) >> np.uint64(40) & np.uint64(1)).astype(np.int64), width)
        keys += [reduce(lambda a, p: mix(a * np.uint64(31) + seen[p]), sample.tolist(), np.full(n, 7, np.uint64)) for sample in taken]
    return np.stack(keys, axis=1)


def edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into a part of ``text``; start and end of that part."""
    n = len(text) + 1
    cost, start = np.zeros(n, np.int64), np.arange(n)
    for i, word in enumerate(item, 1):
        swap = cost[:-1] + (text != word)
        new = np.concatenate([[i], np.minimum(swap, cost[1:] + 1)])
        origin = np.concatenate([[0], np.where(swap <= cost[1:] + 1, start[:-1], start[1:])])
        best = new - np.arange(n)
        from_left = np.minimum.accumulate(best)
        last = np.maximum.accumulate(np.where(best == from_left, np.arange(n), 0))
        cost, start = from_left + np.arange(n), origin[last]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class _Items:
    """Word hashes of benchmark items with their seeds and LSH keys."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        words, at = word_hashes(pa.array(texts, pa.string()))
        kept = np.flatnonzero(np.diff(at) >= SEED_WORDS)
        self.ids = np.array(ids, np.int64)[kept]
        self.sizes = np.diff(at)[kept]
        self.words = np.zeros((len(kept), int(self.sizes.max(initial=1))), np.uint64)
        seeds, owner, offset = [], [], []
        for row, i in enumerate(kept):
            own = words[at[i] : at[i + 1]]
            self.words[row, : len(own)] = own
            found = self.seeds(own)
            seeds.append(found)
            owner.append(np.full(len(found), row))
            offset.append(np.arange(len(found)))
        flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (seeds, owner, offset)]
        order = np.argsort(flat[0], kind="stable")
        self.seed, self.owner, self.offset = (x[order] for x in flat)
        self.keys = embedding_keys(self.words)

    @staticmethod
    def seeds(words: np.ndarray) -> np.ndarray:
        n = max(0, len(words) - SEED_WORDS + 1)
        return reduce(lambda a, k: mix(a * np.uint64(31) + words[k : k + n]), range(SEED_WORDS), np.zeros(n, np.uint64))

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, end word, edits) of all leaks in the texts."""
        if not len(self.seed) or not len(words):
            return
        found = self.seeds(words)
        low, high = np.searchsorted(self.seed, found), np.searchsorted(self.seed, found, side="right")
        counts = high - low
        place = np.repeat(np.arange(len(found)), counts)
        entry = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        item = self.owner[entry]
        text = np.searchsorted(bounds, place, side="right") - 1
        start = np.maximum(place - self.offset[entry], bounds[text])
        windows = np.unique(np.stack([text, item, start]), axis=1)
        done: set[tuple[int, int, int]] = set()
        for a in range(0, windows.shape[1], WINDOWS_A_STEP):
            text, item, start = windows[:, a : a + WINDOWS_A_STEP]
            column = np.arange(self.words.shape[1])
            at = start[:, None] + column
            inside = (column < self.sizes[item][:, None]) & (at < bounds[text + 1][:, None])
            window = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            near = (window == self.words[item]).all(axis=1)
            edited = np.flatnonzero(~near & (self.sizes[item] >= EDITED_ITEM_WORDS))
            near[edited] = (embedding_keys(window[edited]) == self.keys[item[edited]]).any(axis=1)
            for t, i, s in zip(text[near], item[near], start[near], strict=True):
                size = int(self.sizes[i])
                most = int(MAX_EDITS * size) if size >= EDITED_ITEM_WORDS else 0
                first, end = max(int(bounds[t]), s - most), min(int(bounds[t + 1]), s + size + most)
                cost, left, right = edits(self.words[i, :size], words[first:end])
                span = (int(t), int(i), int(first + right))
                if cost <= most and span not in done:
                    done.add(span)
                    yield int(t), int(self.ids[i]), int(first + left - bounds[t]), int(first + right - bounds[t]), cost


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, end_word, edits) of every passage close to an item.

    ``benchmark`` has item_id and text.  Words are counted from 0 and ``end_word`` is not in
    the passage.
    """
    schema = "doc_id long, item_id long, first_word long, end_word long, edits long"
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    out = docs.sparkSession.createDataFrame([], schema)
    block: list = []

    def search(rows: list) -> DataFrame:
        items = _Items([r.item_id for r in rows], [r.text for r in rows])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [x.split()[0] for x in schema.split(", ")]
            for batch in batches:
                for start, texts in slices(batch.column(1)):
                    rows = list(items.matches(*word_hashes(texts)))
                    ids = batch.column(0).slice(start, len(texts)).take(pa.array([r[0] for r in rows], pa.int64()))
                    columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(1, 5)]
                    yield pa.RecordBatch.from_arrays([ids, *columns], names)

        return source.mapInArrow(scan, schema)

    for row in known.toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_A_PASS:
            out, block = out.unionByName(search(block)), []
    return out.unionByName(search(block)) if block else out


def benchmark_leaks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of the ``benchmark`` table in the whole ``documents`` table."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage close to an item."""
    leaky = stored(benchmark_leaks(docs, benchmark).where("doc_id is not null").select("doc_id").distinct())
    return docs.join(leaky, "doc_id", "left_anti").select(docs.columns)
