"""Substring dedup on bytes: cut every long string that an earlier document has too.

1. Each string of ``LENGTH`` bytes is anchored at the smallest hash among its short grams, so
   equal strings have equal anchors.  Anchors are counted in buckets; only those of two
   documents or more go on.
2. The pieces of text around such anchors are dealt to shards by anchor.  Each shard sorts its
   pieces in a suffix array by induced sorting; common prefixes of neighbours show which
   strings are equal, and so the smallest document that has each.
3. Documents lose the bytes covered by strings of a smaller document.

Strings are compared as UTF-8 bytes and never reach over the end of a document.  NULL texts are
empty.  Rows with the same doc_id count as one document for matching; rows without take no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.shingles import _BYTE, _STEP, mix, slices
from loadwright.llm.suffix_array import repeats_previous, suffix_array
from loadwright.session import new_run_folder

LENGTH = 50
GRAM = 16
#: Bytes of text behind one bucket of anchors, and of pieces read for one suffix array.
BUCKET_BYTES, SHARD_BYTES = 1 << 25, 1 << 22
#: Documents meet their anchors in so many groups at least; large inputs have one per BUCKET_BYTES.
GROUPS = 1024


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, anchor, start, end) of runs of strings with one anchor; start and end are those of
    the bytes that the run covers.  ``bounds`` are the texts' starts in ``data`` and its end."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none.astype(np.uint64), none, none
    grams, span, power = _BYTE[data], 1, _STEP
    while span < GRAM:
        grams = grams[:-span] * power + grams[span:]
        span, power = span * 2, power * power
    least, span, wide = mix(grams), 1, LENGTH - GRAM + 1
    while span < wide:
        more = min(span, wide - span)
        least, span = np.minimum(least[:-more], least[more:]), span + more
    owner = np.searchsorted(bounds, np.arange(len(least)), side="right") - 1
    whole = np.arange(len(least)) + LENGTH <= bounds[owner + 1]
    first = whole & np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1])
    last = whole & np.append((least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~whole[1:], True)
    start = np.flatnonzero(first)
    return owner[start], least[start], start, np.flatnonzero(last) + LENGTH


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [(x.as_py() or "").encode() for x in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def _cut(order: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """``order`` in parts of equal ``keys``, which must be sorted."""
    return np.split(order, np.flatnonzero(np.diff(keys)) + 1) if len(order) else []


def short(anchor: np.ndarray) -> np.ndarray:
    """32 bits of each anchor: enough to tell the anchors of one bucket, or of one text, apart.
    Where two agree by chance, a few pieces more than needed are compared."""
    return (mix(anchor) >> np.uint64(32)).astype(np.uint32)


def group_of(doc_id, groups: int):
    """The group of documents (a column or an array of ids), which is even for ids in regular steps too."""
    prime = 2**31 - 1
    return (doc_id % prime + prime) % prime * 1327217885 % prime % groups


def packed(key: np.ndarray, ids: np.ndarray, anchor: np.ndarray) -> pa.RecordBatch:
    """One row per key: its ids in runs, the length of each run, and the anchors."""
    order, rows = np.argsort(key, kind="stable"), []
    for p in _cut(order, key[order]):
        own = ids[p]
        heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        counts = np.diff(np.append(heads, len(p))).astype(np.uint32)
        rows.append((int(key[p[0]]), own[heads].tobytes(), counts.tobytes(), anchor[p].tobytes()))
    columns = [pa.array([r[k] for r in rows], pa.binary() if k else pa.int64()) for k in range(4)]
    return pa.RecordBatch.from_arrays(columns, ["key", "docs", "counts", "anchors"])


def unpacked(rows: Iterable[tuple[bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(id, anchor) of all anchors in rows of ``packed``, given without their keys."""
    ids, counts, anchor = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*rows, strict=True), (np.int64, np.uint32, np.uint32), strict=True))
    return np.repeat(ids, counts), anchor


def repeated_spans(pieces: list[bytes], docs: np.ndarray, anchor: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(piece, start, end) of the strings that a piece of a smaller document has too.

    Equal pieces are sorted once, for the smallest document; those of others repeat it whole.
    Equal strings have equal anchors, so pieces whose anchor is then left in one document only
    have nothing more in common with others and are not sorted.
    """
    owners: dict[bytes, list[int]] = {}
    ids = docs.tolist()
    for i in np.argsort(docs, kind="stable").tolist():
        own = owners.setdefault(pieces[i], [])
        if own and ids[i] > ids[own[0]]:
            yield i, 0, len(pieces[i])
        else:
            own.append(i)
    first = np.array([own[0] for own in owners.values()])
    order = np.lexsort((docs[first], anchor[first]))
    heads = np.flatnonzero(np.append(True, np.diff(anchor[first[order]]) != 0))
    ends = np.append(heads[1:], len(order))
    several = np.zeros(len(first), bool)
    several[order] = np.repeat(docs[first[order[heads]]] != docs[first[order[ends - 1]]], ends - heads)
    if not several.any():
        return
    pieces, places = list(compress(owners, several)), list(compress(owners.values(), several))
    docs = docs[first[several]]
    sizes = np.array([len(p) for p in pieces])
    joined = b"\0".join(pieces) + b"\0\0"
    text = np.frombuffer(joined, np.uint8).astype(np.int64) + 2
    starts = np.cumsum(sizes + 1) - sizes - 1
    text[starts + sizes], text[-1] = 1, 0
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    order = suffix_array(text)
    order = order[order < len(piece)]
    order = order[order - starts[piece[order]] + LENGTH <= sizes[piece[order]]]
    heads = np.flatnonzero(~repeats_previous(joined, order, LENGTH))
    owner = docs[piece[order]]
    least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(order))))
    hit = np.sort(order[owner > least])
    if len(hit):
        breaks = np.flatnonzero((np.diff(hit) != 1) | (np.diff(piece[hit]) != 0))
        for a, b in zip(np.append(0, breaks + 1), np.append(breaks, len(hit) - 1), strict=True):
            p = piece[hit[a]]
            for i in places[p]:
                yield i, int(hit[a] - starts[p]), int(hit[b] - starts[p]) + LENGTH


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans) of every row of ``docs``.

    ``spans`` are the removed byte ranges [start, end).
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "bytes")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = source.where("doc_id is not null and text is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    groups = max(GROUPS, buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, texts in slices(batch.column(1)):
                owner, anchor, _, _ = anchors(*_bytes_of(texts))
                yield packed((anchor % np.uint64(buckets)).astype(np.int64), ids[start + owner], short(anchor))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors in two documents or more, by group of documents; buckets arrive in order."""
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, bucket in groupby(rows, lambda row: row[0]):
            owner, found = unpacked(row[1:] for row in bucket)
            order = np.lexsort((owner, found))
            owner, anchor = owner[order], found[order]
            new = np.append(True, (np.diff(anchor) != 0) | (np.diff(owner) != 0))
            owner, anchor = owner[new], anchor[new]
            again = np.append(False, anchor[1:] == anchor[:-1])
            again |= np.append(again[1:], False)
            owner, anchor = owner[again], anchor[again]
            order = np.argsort(owner, kind="stable")
            yield packed(group_of(owner[order], groups), owner[order], anchor[order])

    pieces_schema = "doc_id long, anchor long, start long, piece binary"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text around shared anchors.  The anchors of a group arrive before its texts."""
        group, held, known = -1, [], None
        for batch in batches:
            keys = batch["key"].to_numpy() * 2 + batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            for part in _cut(np.arange(len(keys)), keys):
                rows = batch.slice(int(part[0]), len(part))
                key, is_text = divmod(int(keys[part[0]]), 2)
                if key != group:
                    group, held, known = key, [], None
                if not is_text:
                    held += zip(*(rows[c].to_pylist() for c in ("docs", "counts", "anchors")), strict=True)
                elif held:
                    if known is None:
                        owner, anchor = unpacked(held)
                        order = np.argsort(owner, kind="stable")
                        known = owner[order], anchor[order]
                    yield from pieces_of(rows["doc_id"].to_numpy(), rows["text"], *known)

    def pieces_of(ids: np.ndarray, texts: pa.Array, owners: np.ndarray, shared_anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
        low, high = np.searchsorted(owners, ids), np.searchsorted(owners, ids, side="right")
        some = low < high
        ids, low, high = ids[some], low[some], high[some]
        for start, texts in slices(texts.filter(pa.array(some))):
            data, bounds = _bytes_of(texts)
            owner, anchor, first, end = anchors(data, bounds)
            brief = short(anchor)
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            keep = [np.zeros(0, np.int64)]
            for i in range(len(texts)):
                wanted = shared_anchors[low[start + i] : high[start + i]]
                keep.append(cuts[i] + np.flatnonzero(np.isin(brief[cuts[i] : cuts[i + 1]], wanted)))
            kept = np.concatenate(keep)
            cut = [data[a:b].tobytes() for a, b in zip(first[kept], end[kept], strict=True)]
            columns = [ids[start + owner[kept]], anchor[kept].view(np.int64), first[kept] - bounds[owner[kept]]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(cut, pa.binary())], ["doc_id", "anchor", "start", "piece"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffix arrays over whole anchors, which arrive in order."""
        held: list[pa.RecordBatch] = []

        def solve(table: pa.Table) -> pa.RecordBatch:
            docs, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
            found = repeated_spans(table["piece"].to_pylist(), docs, table["anchor"].to_numpy())
            piece, start, end = np.array(list(found), np.int64).reshape(-1, 3).T
            return pa.RecordBatch.from_pydict({"doc_id": docs[piece], "start": starts[piece] + start, "end": starts[piece] + end})

        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= SHARD_BYTES:
                table = pa.Table.from_batches(held)
                keys = table["anchor"].to_numpy()
                whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
                if whole:
                    yield solve(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*batch.columns, strict=True):
                data, merged = (text.as_py() or "").encode(), []
                for s in spans.as_py() or ():
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(dict(s))
                digest, at = sha256(), 0
                for s in merged:
                    digest.update(data[at : s["start"]])
                    at = s["end"]
                digest.update(data[at:])
                removed = sum(s["end"] - s["start"] for s in merged)
                rows.append((doc.as_py(), len(data), removed, len(merged), digest.hexdigest(), merged))
            names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), span)
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], list(names))

    packed_schema = "key long, docs binary, counts binary, anchors binary"
    wanted = named.mapInArrow(count, packed_schema).repartition("key").sortWithinPartitions("key").mapInArrow(shared, packed_schema)
    grouped = named.withColumn("key", group_of(F.col("doc_id"), groups)).unionByName(wanted, allowMissingColumns=True)
    met = grouped.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(pieces, pieces_schema)
    dealt = met.repartition("anchor").sortWithinPartitions("anchor")
    dealt.mapInArrow(match, "doc_id long, start long, end long").write.parquet(folder)
    spans = spark.read.parquet(folder).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>"
    return source.join(spans, "doc_id", "left").mapInArrow(cut, schema)


def without_repeated_bytes_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of the ``documents`` table."""
    return without_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
