"""Vector compression: each part of a vector becomes the index of its nearest codebook entry.

Vectors are scaled to integers, so every sum and distance is exact and reruns agree to the
last bit.  They are cut into equal consecutive parts, and each part position has a codebook of
a few entries, refined over some rounds: all parts are assigned, then each entry moves to the
mean of its parts.  Tasks return one sum for each entry and dimension, whatever their rows.

The nearest entry is found by slicing and intersecting bitmasks.  The entries' coordinates in
one dimension are sorted, and the mask behind the k-th holds the first k entries.  The distance
to one known entry gives a radius that the nearest cannot exceed; in every dimension two
binary searches and an exclusive or give the entries within it, and the AND of these masks
leaves the candidates, whose distances are computed.

Rows whose vector is NULL or holds a NULL, NaN or infinite component are dropped.  Shorter
vectors are filled up with zeros to the longest length, rounded up to whole parts.  Scaled
components beyond 2^25 count as 2^25.  Repeated rows are compressed like any other; they make
one entry of the first codebook.  With fewer distinct ids than entries, the codebooks are as small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.groups import stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
MOST = 1 << 25
#: Vectors worked on at once.
ROWS = 8192


class Codebook:
    """The entries of one part position, with their coordinates sorted in every dimension."""

    def __init__(self, entries: np.ndarray) -> None:
        if len(entries) > 64:
            raise ValueError("a mask holds 64 entries at most")
        self.entries = entries.astype(np.int64)
        order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.masks = np.vstack([np.zeros((1, bits.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part, the mask of the entries within ``radius`` of it in every dimension."""
        found = np.full(len(parts), np.uint64(2**64 - 1))
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, side="right")
            found &= self.masks[high, d] ^ self.masks[low, d]
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest nearest entry of each part, and its squared distance."""
        if not parts.size:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        # The entry nearest in the widest dimension is a fair guess for the radius.
        wide = int(np.argmax(self.sorted[-1] - self.sorted[0]))
        guess = np.abs(parts[:, wide, None] - self.entries[None, :, wide]).argmin(axis=1)
        bound = ((parts - self.entries[guess]) ** 2).sum(axis=1)
        masks = self.candidates(parts, np.ceil(np.sqrt(bound.astype(np.float64))).astype(np.int64) + 1)
        bits = (masks[:, None] >> np.arange(len(self.entries), dtype=np.uint64)) & np.uint64(1)
        row, entry = np.nonzero(bits)
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        first = np.searchsorted(row, np.arange(len(parts)))
        best = np.minimum.reduceat(distance, first)
        # Pairs are in order of row, then entry: the first at the least distance is the lowest.
        hits = np.flatnonzero(distance == best[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], best


@dataclass
class VectorCodes:
    """Codes of the vectors, and the codebooks (part, entry, dimension) to decode them with."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and dimension, joined by commas."""
        return sha256(",".join(str(x) for x in self.codebooks.ravel().tolist()).encode()).hexdigest()

    def decoded(self, code: str) -> np.ndarray:
        """The vector that ``code`` stands for, in the input's scale."""
        entries = np.frombuffer(bytes.fromhex(code), np.uint8)
        return self.codebooks[np.arange(len(entries)), entries].ravel() / SCALE


def _cells(column: pa.Array, width: int) -> np.ndarray:
    """Packed vectors as rows of integers."""
    joined = np.frombuffer(b"".join(column.to_pylist()), np.int32)
    return joined.reshape(len(column), width).astype(np.int64)


def packed_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int) -> tuple[DataFrame, int]:
    """(vec_id, label, vector) with usable vectors as packed integers, and their common length."""
    usable = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(
        # Infinite minus infinite and NaN minus NaN are both NaN, and so not 0.
        F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(x - x == 0, F.lit(False)))
    )
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts) * parts

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                column = batch.column(2)
                lengths = column.value_lengths().to_numpy(zero_copy_only=False)
                out = np.zeros((len(batch), width), np.int32)
                scaled = np.floor(np.clip(column.flatten().to_numpy(zero_copy_only=False) * SCALE, -MOST, MOST))
                out[np.arange(width) < lengths[:, None]] = scaled
                rows = pa.array([row.tobytes() for row in out], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), rows], ["vec_id", "label", "vector"])

    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}
    return stored(usable.mapInArrow(pack, f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector binary")), width


def first_codebooks(packed: DataFrame, width: int, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, in their order."""
    ids = [r[0] for r in packed.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    own = packed.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    rows = np.array([np.frombuffer(r.vector, np.int32) for r in own], np.int64)
    if not len(rows):  # no row has an id
        rows = np.zeros((1, width), np.int64)
    return rows.reshape(len(rows), parts, width // parts).swapaxes(0, 1)


def refined(packed: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the floor of the mean of its parts; unused ones stay."""
    parts, entries, size = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(book) for book in books]
        # The last column counts the parts.
        total = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                cells = _cells(batch.column(0).slice(at, ROWS), parts * size).reshape(-1, parts, size)
                for p in range(parts):
                    entry, _ = search[p].nearest(cells[:, p])
                    np.add.at(total[p], entry, np.hstack([cells[:, p], np.ones((len(cells), 1), np.int64)]))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["cell", "total"])

    found = packed.select("vector").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros(parts * entries * (size + 1), np.int64)
    # One row for each entry and dimension, however many vectors there are.
    for row in found.collect():
        total[row.cell] = row.total
    total = total.reshape(parts, entries, size + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def vector_codes(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> VectorCodes:
    """Compress ``vectors``: codes have (vec_id, label, code, error).

    ``code`` holds two hex digits for each part, ``error`` the squared distance between the
    scaled vector and its decoded form.
    """
    packed, width = packed_vectors(vectors, id_col, vector_col, label_col, parts)
    books = first_codebooks(packed, width, parts, entries)
    for _ in range(rounds):
        books = refined(packed, books)
    size = width // parts

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(book) for book in books]
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                cells = _cells(batch.column(2), width).reshape(len(batch), parts, size)
                codes, error = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
                for p in range(parts):
                    codes[:, p], distance = search[p].nearest(cells[:, p])
                    error += distance
                text = pa.array([row.tobytes().hex() for row in codes])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), text, pa.array(error)], ["vec_id", "label", "code", "error"]
                )

    kinds = {f.name: f.dataType.simpleString() for f in packed.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return VectorCodes(packed.mapInArrow(encode, schema), books)


def vector_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks."""
    found = vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = stored(found.codes)
    labels = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(labels, codes.label.eqNullSafe(labels["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256")
    )
