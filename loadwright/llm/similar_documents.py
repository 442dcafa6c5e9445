"""N-gram Jaccard join: documents whose sets of word shingles are nearly the same.

1. Texts with the same shingle set are one class; only classes go on.
2. LSH buckets of MinHash values propose pairs.  Their MinHash values are compared a
   few at a time, and a pair is dropped as soon as the posterior probability that its
   similarity reaches the threshold falls below the tolerance.
3. The pairs left are edges of candidate groups.  Inside a group all pairs are verified
   on the exact shingle sets, which also finds links that LSH missed.
4. Documents linked directly or through others form one group.

Empty texts (NULL, or white space only) have no shingles: each is a group of its own.
A repeated row counts as a copy.  Rows without id cannot be named in a link and are
returned as groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.components import connected_components
from loadwright.llm.groups import forest, in_blocks, likely_rows, shared_buckets, sides, stored
from loadwright.llm.shingles import SHINGLE_WORDS, MinHash, overlaps, set_keys, shingle_hashes, shingle_sets, slices
from loadwright.session import new_run_folder

#: MinHash values of a text, those compared at each step, and the LSH bands made of them.
#: At similarity 0.8 a pair shares no bucket with probability 1.0e-5.
VALUES, STEP, ROWS, BANDS = 64, 16, 3, 16


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal MinHash values among ``compared`` that keep a pair.

    With a uniform prior the posterior of the similarity after m matches of n is
    Beta(m + 1, n - m + 1), whose mass above t equals P(Binomial(n + 1, t) <= m).
    """
    n, mass = compared + 1, 0.0
    chance = (1 - threshold) ** n
    for m in range(compared + 1):
        mass += chance
        if mass >= tolerance:
            return m
        chance *= (n - m) / (m + 1) * threshold / (1 - threshold)
    return compared


def similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = SHINGLE_WORDS,
    tolerance: float = 1e-5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: (id, group_id, copy_of, n_links).

    ``group_id`` is the smallest id of the group, ``copy_of`` the smallest id with the
    same shingle set, ``n_links`` the number of other rows with similarity of at least
    ``threshold``.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "similar")
    hasher = MinHash(VALUES, ROWS, BANDS)
    needed = [(n, least_matches(n, threshold, tolerance)) for n in range(STEP, VALUES + 1, STEP)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                values, at = shingle_hashes(texts, width)
                signatures = hasher.signatures(values, at)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        batch.column(2).slice(start, len(texts)),
                        pa.array(set_keys(values, at)),
                        pa.array(list(hasher.buckets(signatures)), pa.list_(pa.int64())),
                        pa.array([row.tobytes() for row in signatures], pa.binary()),
                    ],
                    ["doc", "version", "id", "buckets", "signature"],
                )

    def likely(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
        left, right = sides(table)
        a, b = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
        if left is right or len(left) == len(ids):
            a, b = a[a < b], b[a < b]
        matches, done = np.zeros(len(a), np.int64), 0
        for compared, least in needed:
            matches = matches + (signatures[a, done:compared] == signatures[b, done:compared]).sum(axis=1)
            keep = matches >= least
            a, b, matches, done = a[keep], b[keep], matches[keep], compared
        root = forest(a, b, len(ids))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    def verified(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        sets = shingle_sets(table["text"].combine_chunks(), width)
        left, right = sides(table)
        one = len(left) == len(ids)
        links = np.zeros(len(ids), np.int64)
        if len(left) and len(right):
            sizes = np.array([len(s) for s in sets])
            common = overlaps([sets[i] for i in left], [sets[i] for i in right])
            near = common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-6
            if one:
                np.fill_diagonal(near, False)
            links[left] = near @ copies[right]
            if not one:
                links[right] = copies[left] @ near
            x, y = np.nonzero(near)
            root = forest(left[x], right[y], len(ids))
        else:
            root = np.arange(len(ids))
        return pa.table({"a": ids, "b": ids[root], "links": links})

    # Rows that repeat an id may differ in text; ``version`` tells them apart.
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    source = source.withColumn("version", F.xxhash64("text"))
    sketch_schema = "doc long, version long, id long, buckets array<long>, signature binary"
    source.mapInArrow(sketch, sketch_schema).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    one = sketches.where("id <> 0 and doc is not null").groupBy("id").agg(
        F.min(F.struct("doc", "version")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value("buckets").alias("buckets"),
        F.any_value("signature").alias("signature"),
    )
    distinct = stored(one.select("id", F.col("first.doc").alias("copy_of"), "first.version", "copies", "buckets", "signature"))
    classes = distinct.select("id", "copy_of", "copies")

    members = shared_buckets(distinct.select("id", "buckets")).join(distinct.select("id", "signature"), "id")
    pairs = in_blocks(members).groupBy("grp", "pair").applyInArrow(likely, "a long, b long")
    candidates = stored(connected_components(pairs))

    sized = candidates.join(candidates.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
    wanted = sized.join(distinct, "id").select("id", "copies", "n", F.col("component").alias("grp"), F.col("copy_of").alias("doc"), "version")
    wanted = stored(wanted)
    texts = likely_rows(source, wanted, ["doc", "version"]).join(wanted, ["doc", "version"]).dropDuplicates(["id"]).drop("doc", "version")
    found = stored(in_blocks(texts).groupBy("grp", "pair").applyInArrow(verified, "a long, b long, links long"))

    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    labelled = classes.join(connected_components(found.select("a", "b")), "id", "left").join(links, "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    first = labelled.groupBy("component").agg(F.min("copy_of").alias("group_id"))
    labelled = labelled.join(first, "component").select("id", "group_id", "copy_of", "copies", "links")
    return sketches.select("doc", "id").join(labelled, "id", "left").select(
        F.col("doc").alias(id_col),
        F.when(F.col("doc").isNotNull(), F.coalesce("group_id", "doc")).alias("group_id"),
        F.when(F.col("doc").isNotNull(), F.coalesce("copy_of", "doc")).alias("copy_of"),
        F.when(F.col("doc").isNull(), 0)
        .otherwise(F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
        .cast("long")
        .alias("n_links"),
    )


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies over the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest id stays.

    Repeated rows of that id are reduced to one; rows without id stay.
    """
    groups = stored(similar_documents(docs).where("doc_id is not null and doc_id = group_id").select("doc_id").distinct())
    named = docs.where("doc_id is not null").join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
