"""Exact deduplication by composable polynomial fingerprints.

1. The UTF-8 bytes of a text are the coefficients of a polynomial, evaluated modulo primes.
   Blocks of equal length are hashed independently, many in one matrix product, and combined:
   the fingerprint of a concatenation is that of its left part times a power of the base for
   the length of the right part, plus that of the right part.  A huge text is read a few
   megabytes at a time this way.
2. Texts of equal length and fingerprint are compared chunk by chunk.  Spark keeps the least
   and the greatest of each chunk, in every task before the shuffle: if they are equal for all
   chunks, all texts of the group are.  Thousands of copies send one chunk per task.
3. In a group with different texts, which chance makes very rare, SHA-256 tells them apart.

A NULL text counts as empty.  Of equal texts the row with the greatest id stays; a row without
id stays only if none of its copies has one.  Of rows that repeat both id and text one stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.groups import stored
from loadwright.llm.shingles import SLICE_BYTES

#: Two primes below 2^31 and a base for each.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_686_629_713)
#: Bytes hashed in one row of the matrix product; its sums stay below 2^8 * 2^31 * 2^10 < 2^53.
BLOCK = 1024
#: Characters of a text compared at once.
CHUNK = 8192
#: Slots of the filter that keeps texts without a partner out of the comparison.
SLOTS = 1 << 26
KEYS = ["n_bytes", "print"]


def combined(left: int, right: int, right_length: int, which: int = 0, primes: tuple[int, ...] = PRIMES) -> int:
    """The fingerprint of a text from those of its two parts."""
    prime = primes[which]
    return (left * pow(BASES[which], right_length, prime) + right) % prime


def _powers(step: int, count: int, prime: int) -> np.ndarray:
    """step^0, step^1, ... modulo ``prime``."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(step, len(out), prime)) % np.uint64(prime)])
    return out[:count]


class Fingerprints:
    """Polynomial fingerprints of byte strings, modulo each of ``primes``."""

    def __init__(self, primes: tuple[int, ...] = PRIMES) -> None:
        self.primes = primes
        self.weights = np.stack([_powers(b, BLOCK, p)[::-1] for b, p in zip(BASES, primes, strict=True)], axis=1).astype(np.float64)

    def short(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints, one row each, of the strings in ``data`` that end at ``ends``."""
        lengths = np.diff(ends, prepend=0)
        blocks = np.maximum(1, -(-lengths // BLOCK))
        last = np.cumsum(blocks)
        # Strings are right-aligned in their blocks: leading zeros do not change a polynomial.
        padded = np.zeros(last[-1] * BLOCK, np.uint8)
        padded[np.repeat(last * BLOCK - ends, lengths) + np.arange(len(data))] = data
        # The sums are whole numbers that a double holds exactly.
        hashed = (padded.reshape(-1, BLOCK).astype(np.float64) @ self.weights).astype(np.uint64)
        behind = np.repeat(last, blocks) - 1 - np.arange(last[-1])
        out = np.empty((len(ends), len(self.primes)), np.uint64)
        for k, prime in enumerate(self.primes):
            shift = _powers(pow(BASES[k], BLOCK, prime), int(blocks.max()), prime)[behind]
            parts = hashed[:, k] % np.uint64(prime) * shift % np.uint64(prime)
            out[:, k] = np.add.reduceat(parts, last - blocks) % np.uint64(prime)
        return out

    def of(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 62-bit value for each string; long strings are combined from pieces."""
        out = np.empty((len(ends), len(self.primes)), np.uint64)
        start = 0
        while start < len(ends):
            done = int(ends[start - 1]) if start else 0
            stop = int(np.searchsorted(ends, done + SLICE_BYTES, side="right"))
            if stop > start:
                out[start:stop] = self.short(data[done : int(ends[stop - 1])], ends[start:stop] - done)
            else:
                stop, whole = start + 1, [0] * len(self.primes)
                for at in range(done, int(ends[start]), SLICE_BYTES):
                    piece = data[at : min(at + SLICE_BYTES, int(ends[start]))]
                    own = self.short(piece, np.array([len(piece)]))[0]
                    whole = [combined(w, int(x), len(piece), k, self.primes) for k, (w, x) in enumerate(zip(whole, own, strict=True))]
                out[start] = whole
            start = stop
        return (out[:, 0] << np.uint64(31) | out[:, 1]).view(np.int64)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes behind each other, and the end of each."""
    joined = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1, joined.offset * 8)
    if not ends[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(joined), np.int64)
    return np.frombuffer(joined.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


def _slots(lengths: np.ndarray, prints: np.ndarray) -> np.ndarray:
    mixed = (prints.view(np.uint64) ^ lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(38)).astype(np.int64)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """One row per row of ``docs``: (doc_id, keep_id, group_size, kept, text_sha256, n_bytes).

    ``keep_id`` is the id of the row that stays of all rows with the same text.
    """
    spark = docs.sparkSession
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(primes)
        for batch in batches:
            if not len(batch):
                continue
            data, ends = _bytes(batch.column(1))
            starts = np.concatenate([[0], ends[:-1]])
            digests = [sha256(data[a:b]).hexdigest() for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ends - starts), pa.array(prints.of(data, ends)), pa.array(digests)],
                ["doc_id", "n_bytes", "print", "text_sha256"],
            )

    sketches = stored(read.mapInArrow(sketch, "doc_id long, n_bytes long, print long, text_sha256 string"))
    shared = sketches.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n")).where("n > 1 and n_bytes > 0").select(*KEYS)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS // 8, np.uint8)
        for batch in batches:
            slot = _slots(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            np.bitwise_or.at(found, slot >> 3, np.uint8(1) << (slot & 7).astype(np.uint8))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used].astype(np.int64))], ["place", "bits"])

    # A map of fixed size, whatever the number of groups; false hits only cost a comparison.
    places = shared.mapInArrow(slots, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    wanted = np.zeros(SLOTS // 8, np.uint8)
    wanted[places["place"].to_numpy()] = places["bits"].to_numpy()
    wanted = spark.sparkContext.broadcast(wanted)

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(primes)
        for batch in batches:
            if not len(batch):
                continue
            data, ends = _bytes(batch.column(1))
            lengths, found = np.diff(ends, prepend=0), prints.of(data, ends)
            slot = _slots(lengths, found)
            rows = np.flatnonzero((wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lengths[rows]), pa.array(found[rows]), batch.column(1).take(pa.array(rows))], ["n_bytes", "print", "text"]
            )

    texts = read.mapInArrow(partners, "n_bytes long, print long, text string").where("n_bytes > 0")
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / CHUNK).cast("int"))
    chunks = texts.select(*KEYS, "text", F.explode(starts).alias("chunk")).select(
        *KEYS, "chunk", F.substring("text", F.col("chunk") * CHUNK + 1, F.lit(CHUNK)).alias("part")
    )
    compared = chunks.groupBy(*KEYS, "chunk").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    differ = stored(compared.where("low <> high").select(*KEYS).distinct().withColumn("differs", F.lit(True)))

    keyed = sketches.join(differ, KEYS, "left").withColumn("exact", F.when(F.col("differs"), F.col("text_sha256")).otherwise(""))
    same = [*KEYS, "exact"]
    rows = stored(keyed.groupBy(*same, "doc_id").agg(F.count(F.lit(1)).alias("times"), F.min("text_sha256").alias("text_sha256")))
    groups = stored(
        rows.groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.sum("times").alias("group_size")).where("group_size > 1")
    )
    out = rows.join(groups, same, "left").withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
    return out.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("nth")).select(
        "doc_id",
        "keep_id",
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
        "text_sha256",
        "n_bytes",
    )


def exact_copies_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet")).drop("n_bytes")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text."""
    kept = exact_copies(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    digest = F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
    rows = docs.withColumn("_sha", digest).join(stored(kept), F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_digest")))
    # Only rows that repeat an id and its text are left to drop.
    return rows.dropDuplicates(["_id", "_digest"]).select(docs.columns)
