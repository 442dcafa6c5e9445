"""Substring dedup: passages that repeat an earlier one, in the same or another document.

Two searches complete each other:

* Paragraphs (lines) that nearly repeat another.  Equal paragraphs share one key and are handled
  as one.  MinHash bands tuned for high recall put similar paragraphs into common buckets;
  colliding ones are verified on their exact sets of word shingles, and linked ones are clustered
  into components.  The first paragraph of a component (smallest document, then position) stays.
* Equal runs of words, wherever they stand in a line and however they are laid over lines.  Runs
  of ``min_words`` words are sampled by their own words, so every repeated string of ``SURE_WORDS``
  words or more is found; at most ``SURE_WORDS - min_words`` words at either end of it stay.

Passages of fewer than ``min_words`` words are never removed.  NULL and empty texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.components import connected_components
from loadwright.llm.groups import forest, in_blocks, likely_rows, shared_buckets, sides, stored
from loadwright.llm.shingles import SHINGLE_WORDS, MinHash, overlaps, sampled_runs, set_keys, shingle_hashes, shingle_sets, slices, word_hashes
from loadwright.session import new_run_folder

MIN_WORDS = 30
SURE_WORDS = 50
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def bands_for(threshold: float, rows: int, missed: float) -> int:
    """Bands of ``rows`` MinHash values that miss a pair at the threshold with at most this probability."""
    return int(np.ceil(np.log(missed) / np.log1p(-(threshold**rows))))


def _paragraphs(docs: DataFrame, min_words: int) -> DataFrame:
    lines = docs.select(F.col("doc_id").cast("long").alias("doc"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line", "paragraph"))
    sized = lines.where(F.length("paragraph") >= 2 * min_words - 1).withColumn("size", F.regexp_count("paragraph", F.lit(_WORD.pattern)))
    return sized.where(F.col("size") >= min_words)


def repeated_passages(
    docs: DataFrame, threshold: float = 0.8, width: int = SHINGLE_WORDS, min_words: int = MIN_WORDS, missed: float = 1e-5
) -> DataFrame:
    """(doc_id, line, start, end, first_doc, first_line): paragraphs to remove, and the one that each repeats.

    ``line`` counts a text's lines from 0; ``start`` and ``end`` count the words of the line.
    Rows without doc_id take no part.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "passages")
    rows = 3
    hasher = MinHash(rows * bands_for(threshold, rows, missed), rows, bands_for(threshold, rows, missed))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(2)):
                values, at = shingle_hashes(texts, width)
                buckets = pa.array(list(hasher.buckets(hasher.signatures(values, at))), pa.list_(pa.int64()))
                own = [batch.column(i).slice(start, len(texts)) for i in (0, 1, 3)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(set_keys(values, at)), buckets], ["doc", "line", "size", "id", "buckets"])

    def texts_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(set_keys(*shingle_hashes(texts, width))), texts], ["id", "paragraph"])

    def verified(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = shingle_sets(table["paragraph"].combine_chunks(), width)
        left, right = sides(table)
        root = np.arange(len(ids))
        if len(left) and len(right):
            sizes = np.array([len(s) for s in sets])
            common = overlaps([sets[i] for i in left], [sets[i] for i in right])
            x, y = np.nonzero(common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-6)
            root = forest(left[x], right[y], len(ids))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    paragraphs = _paragraphs(docs.where("doc_id is not null"), min_words)
    paragraphs.mapInArrow(key, "doc long, line int, size int, id long, buckets array<long>").write.parquet(f"{folder}/paragraphs")
    keyed = spark.read.parquet(f"{folder}/paragraphs")
    place = F.struct("doc", "line")
    first = keyed.groupBy("id").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("copies"))

    members = stored(shared_buckets(keyed.select("id", "buckets").dropDuplicates(["id"])))
    wanted = stored(members.select("id").distinct())
    # Paragraphs with one key have one shingle set, so any of their texts will do.
    texts = paragraphs.select("paragraph").mapInArrow(texts_by_key, "id long, paragraph string")
    texts = likely_rows(texts, wanted, ["id"]).join(wanted, "id", "left_semi").dropDuplicates(["id"])
    texts = members.join(texts, "id")
    links = connected_components(in_blocks(texts).groupBy("grp", "pair").applyInArrow(verified, "a long, b long"))
    clusters = first.join(links, "id", "left").withColumn("cluster", F.coalesce("component", "id"))
    kept = clusters.groupBy("cluster").agg(F.min("place").alias("kept"), F.sum("copies").alias("n")).where("n > 1")
    repeated = clusters.join(kept, "cluster").select("id", "kept")
    return (
        keyed.select("doc", "line", "size", "id").join(repeated, "id").where(place != F.col("kept"))
        .select(
            F.col("doc").alias("doc_id"), "line", F.lit(0).alias("start"), F.col("size").alias("end"),
            F.col("kept.doc").alias("first_doc"), F.col("kept.line").alias("first_line"),
        )
    )


def repeated_strings(docs: DataFrame, min_words: int = MIN_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """(doc_id, line, start, end, first_doc, first_line): runs of ``min_words`` words that stand earlier too.

    ``start`` and ``end`` count words from the start of ``line``; a run may end in a later line.
    Together the runs cover repeated strings of ``sure_words`` words or more but for their ends.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in slices(batch.column(1)):
                lines = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
                firsts = np.concatenate([[0], np.cumsum(pc.list_value_length(lines).to_numpy())])
                words, of_line = word_hashes(lines.flatten())
                of_text = of_line[firsts]
                at, ids = sampled_runs(words, of_text, min_words, sure_words - min_words + 1)
                text = np.searchsorted(of_text, at, side="right") - 1
                line = np.searchsorted(of_line, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(begin, len(texts)).take(pa.array(text)), pa.array(at - of_text[text], pa.int32()),
                        pa.array(line - firsts[text], pa.int32()), pa.array(at - of_line[line], pa.int32()), pa.array(ids.view(np.int64)),
                    ],
                    ["doc", "at", "line", "start", "id"],
                )

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(texts.mapInArrow(runs, "doc long, at int, line int, start int, id long"))
    first = found.groupBy("id").agg(F.min(F.struct("doc", "at", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(first.where("n > 1").drop("n"))
    repeated = likely_rows(found, first, ["id"]).join(first, "id")
    # A run that overlaps its first place, as in "ha ha ha", is no copy of it.
    return repeated.where((F.col("doc") != F.col("first.doc")) | (F.col("at") >= F.col("first.at") + min_words)).select(
        F.col("doc").alias("doc_id"), "line", "start", (F.col("start") + min_words).alias("end"),
        F.col("first.doc").alias("first_doc"), F.col("first.line").alias("first_line"),
    )


def all_repeats(docs: DataFrame) -> DataFrame:
    """Repeated paragraphs and repeated strings of ``docs``; they may overlap."""
    return repeated_passages(docs).unionByName(repeated_strings(docs))


def without_words(text: str, spans: list[tuple[int, int, int]], min_words: int = MIN_WORDS) -> str:
    """``text`` without the words of all (line, start, end) in ``spans``; lines left without words go.

    Headings and other short lines before or after a repeated passage stay, unless they and
    their short neighbours have ``min_words`` words.
    """
    lines = text.split("\n")
    words = [list(_WORD.finditer(line)) for line in lines]
    first = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    step = np.zeros(first[-1] + 1, np.int64)
    for line, start, end in spans:
        step[first[line] + start] += 1
        step[min(first[line] + end, first[-1])] -= 1
    gone = np.cumsum(step)[:-1] > 0
    short, low = [], 0
    for i, found in enumerate([*words, [None] * min_words]):
        if len(found) >= min_words:
            if 0 < first[i] - first[low] < min_words:
                short.append((first[low], first[i]))
            low = i + 1
    for a, b in short:
        if not (gone[a:b].all() and a > 0 and b < len(gone) and gone[a - 1] and gone[b]):
            gone[a:b] = False
    out = []
    for line, found, a in zip(lines, words, first[:-1], strict=True):
        cut = gone[a : a + len(found)]
        if not cut.any():
            out.append(line)
        elif not cut.all():
            ends = [*(w.start() for w in found[1:]), len(line)]
            out.append("".join(line[w.start() : end] for w, end, c in zip(found, ends, cut, strict=True) if not c).rstrip())
    return "\n".join(out)


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return all_repeats(spark.read.parquet(f"{folder}/documents.parquet"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; texts left empty go.

    ``n_chars`` is counted anew where a text changes.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_words(t, [(x["line"], x["start"], x["end"]) for x in s]) for t, s in zip(texts, spans, strict=True)], dtype=object)

    spans = F.collect_list(F.struct("line", "start", "end")).alias("_spans")
    joined = docs.join(stored(all_repeats(docs).groupBy("doc_id").agg(spans)), "doc_id", "left")
    same = F.col("_spans").isNull()
    # Only texts that change go through Python.
    out = joined.withColumn("_cut", cut(F.when(~same, F.col("text").cast("string")), "_spans"))
    out = out.where("_spans is null or _cut rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(F.length("_cut")).cast(docs.schema["n_chars"].dataType))
    return out.withColumn("text", F.when(same, F.col("text")).otherwise(F.col("_cut"))).select(docs.columns)
