"""Fill-in-the-middle transformation: move the middle of a text behind its suffix.

A text is a row of units: runs of ASCII letters, or single other characters.  One
``fullmatch`` of (unit)* keeps the end of every repetition, so the number of units and both
cut offsets are looked up in one list.  The cuts, and whether and in which order a text is
rearranged, come from a hash of its id: reruns agree, and no row depends on another.

A NULL text counts as empty.  Empty texts and texts that contain a marker stay plain.  A NULL
id hashes like an empty one.  Repeated rows give equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.shingles import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, those rearranged, and of these the ones that start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Characters matched at once; longer texts take several matches, cut between units.
STRETCH = 1 << 20

UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def unit_ends(text: str, stretch: int = STRETCH) -> np.ndarray:
    """The end offset of every unit of ``text``, in order."""
    found, start, size = [], 0, stretch
    while start + size < len(text):
        ends = UNITS.fullmatch(text, start, start + size).ends(1)
        if len(ends) == 1:  # a run of letters that may go on
            size *= 2
            continue
        # The last unit may go on behind the stretch, so the next one starts with it.
        found.append(np.array(ends[:-1], np.int64))
        start, size = ends[-2], stretch
    found.append(np.array(UNITS.fullmatch(text, start).ends(1), np.int64))
    return np.concatenate(found)


def rearranged(doc_id: int | None, text: str, seed: int = 1) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, characters of the prefix, characters of the middle, output) of one text."""
    ends = unit_ends(text)
    n = len(ends)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= REARRANGED or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h4 % 100 < SUFFIX_FIRST:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row of ``docs``.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain; a plain
    output is the text, and has no lengths.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                ids = batch.column(0).slice(start, len(texts))
                done = [rearranged(i, t or "", seed) for i, t in zip(ids.to_pylist(), texts.to_pylist(), strict=True)]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*done, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return read.mapInArrow(rows, OUTPUT)


def restored(output: Column, form: Column) -> Column:
    """The exact text that an ``output`` of ``fill_in_middle`` was made from."""
    # The text held no marker, so each stands where the transformation put it.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text rebuilt from it."""
    out = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
