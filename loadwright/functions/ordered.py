"""Running state over the lines of a file without putting a whole file in one task.

Line order matters in three places: byte offsets (for the bounded prefix a
detector or estimator reads), the quote state that lets a quoted record span
lines, and the line where each record starts.  A window over a whole file would
send a file, possibly a third of all lines, to one task.  Instead every line
carries a ``chunk`` number (``line_no // chunk_lines``) and each scan runs in
two levels:

1. a window inside each (file, chunk): bounded by ``chunk_lines`` rows;
2. a tiny per-chunk summary, combined across chunks with a window over the
   summaries (one row per chunk) and joined back.

The lines are expected to be hash-partitioned by (file_id, chunk) once, and
the chunk windows after that add no shuffle.  The per-chunk summaries are
joined back as Spark sees fit: they hold at least one small row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunk_window(keys: Sequence[str], upto_current: bool) -> Window:
    end = Window.currentRow if upto_current else -1
    return (
        Window.partitionBy(*keys, "chunk")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, end)
    )


def _across_chunks(keys: Sequence[str]) -> Window:
    return (
        Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    )


def with_byte_offsets(
    lines: DataFrame, keys: Sequence[str], size_col: str, limit: int | None = None, parts: int | None = None
) -> DataFrame:
    """Add ``start_offset``: bytes of all earlier lines of the file, each with its line feed.

    With ``limit``, only lines starting before that offset are kept, and chunks
    starting past it are dropped before any window runs.  ``parts`` is the number of
    parts in which the lines are sorted (by default Spark's own choice, which goes by
    their compressed size).
    """
    keys = list(keys)
    per_chunk = lines.groupBy(*keys, "chunk").agg(F.sum(F.col(size_col) + 1).alias("_cb"))
    chunk_start = per_chunk.select(
        *keys,
        "chunk",
        F.coalesce(F.sum("_cb").over(_across_chunks(keys)), F.lit(0)).alias("_cs"),
    )
    if limit is not None:
        chunk_start = chunk_start.where(F.col("_cs") < limit)
    if parts is not None:
        lines = lines.repartition(parts, *keys, "chunk")
    out = lines.join(chunk_start, [*keys, "chunk"], "inner").withColumn(
        "start_offset",
        F.col("_cs")
        + F.coalesce(F.sum(F.col(size_col) + 1).over(_chunk_window(keys, False)), F.lit(0)),
    )
    if limit is not None:
        out = out.where(F.col("start_offset") < limit)
    return out.drop("_cs")


def _parity(c: Column) -> Column:
    return (c % 2) == 1


def with_quote_states(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``state_in``/``state_out``: whether a line starts/ends inside a quoted field.

    Needs boolean columns ``out0`` and ``out1``: the state at the end of the line
    when it starts outside or inside quotes.  Each line is then one of four
    functions on {outside, inside}: keep, flip, always-outside or always-inside.
    The state before line k is the value of the last constant line before it,
    flipped once per flipping line in between (or the file start, outside).
    """
    keys = list(keys)
    flips = (F.col("out0") & ~F.col("out1")).cast("int")
    const = F.col("out0") == F.col("out1")
    t = lines.withColumn("_flip", flips).withColumn("_const", const)
    # Level 1: inside each chunk, flips before the line and the last constant line.
    t = t.withColumn(
        "_s", F.coalesce(F.sum("_flip").over(_chunk_window(keys, False)), F.lit(0))
    ).withColumn(
        "_lc",
        F.max(F.when(F.col("_const"), F.struct("line_no", F.col("out0").alias("v"), "_s"))).over(
            _chunk_window(keys, False)
        ),
    )
    # Level 2: each chunk as one function, combined across chunks.
    chunk = t.groupBy(*keys, "chunk").agg(
        F.sum("_flip").alias("_tot"),
        F.max(F.when(F.col("_const"), F.struct("line_no", F.col("out0").alias("v"), "_s"))).alias(
            "_clc"
        ),
    )
    chunk = chunk.select(
        *keys,
        "chunk",
        F.col("_clc").isNotNull().alias("_cconst"),
        F.when(
            F.col("_clc").isNotNull(),
            F.col("_clc.v") != _parity(F.col("_tot") - F.col("_clc._s")),
        )
        .otherwise(_parity(F.col("_tot")))
        .alias("_cval"),
    )
    acc = _across_chunks(keys)
    chunk = chunk.withColumn(
        "_p", F.coalesce(F.sum(F.when(~F.col("_cconst"), F.col("_cval").cast("int"))).over(acc), F.lit(0))
    ).withColumn(
        "_plc", F.max(F.when(F.col("_cconst"), F.struct("chunk", F.col("_cval").alias("v"), "_p"))).over(acc)
    )
    chunk = chunk.select(
        *keys,
        "chunk",
        F.when(
            F.col("_plc").isNotNull(), F.col("_plc.v") != _parity(F.col("_p") - F.col("_plc._p"))
        )
        .otherwise(_parity(F.col("_p")))
        .alias("_chunk_in"),
    )
    t = t.join(chunk, [*keys, "chunk"], "left")
    state_in = F.when(
        F.col("_lc").isNotNull(), F.col("_lc.v") != _parity(F.col("_s") - F.col("_lc._s"))
    ).otherwise(F.col("_chunk_in") != _parity(F.col("_s")))
    t = t.withColumn("state_in", state_in).withColumn(
        "state_out", F.when(F.col("state_in"), F.col("out1")).otherwise(F.col("out0"))
    )
    return t.drop("_flip", "_const", "_s", "_lc", "_chunk_in")


def with_last_marked(
    lines: DataFrame, keys: Sequence[str], mark: str, out: str, first_out: str | None = None
) -> DataFrame:
    """Add ``out``: the greatest line_no at or before the line whose ``mark`` is true.

    With ``first_out``, also add the smallest marked line_no of the whole partition.
    """
    keys = list(keys)
    marked = F.when(F.col(mark), F.col("line_no"))
    t = lines.withColumn("_lm", F.max(marked).over(_chunk_window(keys, True)))
    chunk = t.groupBy(*keys, "chunk").agg(F.max(marked).alias("_cm"), F.min(marked).alias("_cmin"))
    chunk = chunk.select(
        *keys,
        "chunk",
        F.max("_cm").over(_across_chunks(keys)).alias("_pm"),
        F.min("_cmin").over(Window.partitionBy(*keys)).alias("_first"),
    )
    t = t.join(chunk, [*keys, "chunk"], "left")
    t = t.withColumn(out, F.coalesce("_lm", "_pm"))
    if first_out:
        t = t.withColumnRenamed("_first", first_out)
    return t.drop("_lm", "_pm", "_first")


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on columns that may hold NULL (NULL matches NULL)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in on])


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def prefix_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    value: Column,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` before each row (in ``order``) of its key.

    Two levels, as for file lines: a window inside each (key, chunk) and a
    running "last" over one summary row per (key, chunk).  ``chunk`` must grow
    with ``order`` (a day for timestamped events, for example).
    """
    keys = list(keys)
    ordk = _order_struct(order)
    t = df.withColumn("_v", value).withColumn("_o", ordk)
    w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    t = t.withColumn("_in", F.last("_v", ignorenulls=True).over(w))
    # One row per (key, chunk): the chunk's last value, carried over chunks that
    # have none.
    chunks = t.select(*keys, chunk).distinct()
    lasts = (
        t.where(F.col("_v").isNotNull()).groupBy(*keys, chunk).agg(F.max_by("_v", "_o").alias("_cl"))
    )
    all_chunks = _join_null_safe(chunks, lasts, [*keys, chunk]).select(
        *keys,
        chunk,
        F.last("_cl", ignorenulls=True)
        .over(Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    t = _join_null_safe(t, all_chunks, [*keys, chunk])
    return t.withColumn(out, F.coalesce("_in", "_before")).drop("_v", "_o", "_in", "_before")


def prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    value: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key in ``order`` (two levels)."""
    keys = list(keys)
    t = df.withColumn("_v", F.coalesce(value, F.lit(0)))
    w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    t = t.withColumn("_in", F.coalesce(F.sum("_v").over(w), F.lit(0)))
    totals = t.groupBy(*keys, chunk).agg(F.sum("_v").alias("_ct"))
    totals = totals.select(
        *keys,
        chunk,
        F.coalesce(
            F.sum("_ct").over(
                Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    t = _join_null_safe(t, totals, [*keys, chunk])
    return t.withColumn(out, F.col("_in") + F.col("_before")).drop("_v", "_in", "_before")


def prefix_reset_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    add: Column,
    reset: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: running total after each row, where a reset row sets it to 0 first.

    running(k) = S(k) - base(j), with S the inclusive running sum of ``add`` and
    j the last reset at or before k (base(j) = S(j) - add(j)); 0 before any reset.
    """
    t = df.withColumn("_add", F.coalesce(add, F.lit(0)))
    t = prefix_sum(t, keys, order, chunk, F.col("_add"), "_S")
    t = prefix_last(
        t, keys, order, chunk, F.when(reset, F.col("_S") - F.col("_add")), "_base", inclusive=True
    )
    return t.withColumn(out, F.col("_S") - F.coalesce("_base", F.lit(0))).drop("_add", "_S", "_base")


def with_quoted_record_starts(lines: DataFrame, keys: Sequence[str], blank: str) -> DataFrame:
    """Quote states and record starts of quoted-dialect lines in one two-level pass.

    Needs ``out0``/``out1`` (see ``with_quote_states``) and a boolean ``blank``
    column.  Adds ``state_in``, ``state_out``, ``first_line_no`` (the line where
    the line's record starts) and ``_hdr`` (the first record start of the file).

    Inside a chunk the state of each line is a known function of the state the
    chunk starts in, so record starts are computed for both possible starting
    states with the same windows; the per-chunk summary then picks the right
    one.  Compared with running ``with_quote_states`` and ``with_last_marked``
    one after the other, this needs one summary pass instead of two.
    """
    keys = list(keys)
    w = _chunk_window(keys, False)
    w_incl = _chunk_window(keys, True)
    t = lines.withColumn("_flip", (F.col("out0") & ~F.col("out1")).cast("int")).withColumn(
        "_const", F.col("out0") == F.col("out1")
    )
    t = t.withColumn("_s", F.coalesce(F.sum("_flip").over(w), F.lit(0))).withColumn(
        "_lc", F.max(F.when(F.col("_const"), F.struct("line_no", F.col("out0").alias("v"), "_s"))).over(w)
    )
    # State before the line under each hypothesis for the chunk's starting state.
    known = F.col("_lc").isNotNull()
    from_const = F.col("_lc.v") != _parity(F.col("_s") - F.col("_lc._s"))
    par = _parity(F.col("_s"))
    t = t.withColumn("_in0", F.when(known, from_const).otherwise(par)).withColumn(
        "_in1", F.when(known, from_const).otherwise(~par)
    )
    start0 = F.when(~F.col("_in0") & ~F.col(blank), F.col("line_no"))
    start1 = F.when(~F.col("_in1") & ~F.col(blank), F.col("line_no"))
    t = t.withColumn("_lm0", F.max(start0).over(w_incl)).withColumn("_lm1", F.max(start1).over(w_incl))
    chunk = t.groupBy(*keys, "chunk").agg(
        F.sum("_flip").alias("_tot"),
        F.max(F.when(F.col("_const"), F.struct("line_no", F.col("out0").alias("v"), "_s"))).alias("_clc"),
        F.max(start0).alias("_last0"),
        F.max(start1).alias("_last1"),
        F.min(start0).alias("_first0"),
        F.min(start1).alias("_first1"),
    )
    chunk = chunk.select(
        *keys,
        "chunk",
        "_last0",
        "_last1",
        "_first0",
        "_first1",
        F.col("_clc").isNotNull().alias("_cconst"),
        F.when(F.col("_clc").isNotNull(), F.col("_clc.v") != _parity(F.col("_tot") - F.col("_clc._s")))
        .otherwise(_parity(F.col("_tot")))
        .alias("_cval"),
    )
    acc = _across_chunks(keys)
    chunk = chunk.withColumn(
        "_p", F.coalesce(F.sum(F.when(~F.col("_cconst"), F.col("_cval").cast("int"))).over(acc), F.lit(0))
    ).withColumn(
        "_plc", F.max(F.when(F.col("_cconst"), F.struct("chunk", F.col("_cval").alias("v"), "_p"))).over(acc)
    )
    chunk = chunk.withColumn(
        "_chunk_in",
        F.when(F.col("_plc").isNotNull(), F.col("_plc.v") != _parity(F.col("_p") - F.col("_plc._p"))).otherwise(
            _parity(F.col("_p"))
        ),
    )
    chunk = chunk.withColumn("_last", F.when(F.col("_chunk_in"), F.col("_last1")).otherwise(F.col("_last0")))
    chunk = chunk.withColumn("_first", F.when(F.col("_chunk_in"), F.col("_first1")).otherwise(F.col("_first0")))
    chunk = chunk.select(
        *keys,
        "chunk",
        "_chunk_in",
        F.max("_last").over(acc).alias("_pm"),
        F.min("_first").over(Window.partitionBy(*keys)).alias("_hdr"),
    )
    t = t.join(chunk, [*keys, "chunk"], "left")
    t = t.withColumn("state_in", F.when(F.col("_chunk_in"), F.col("_in1")).otherwise(F.col("_in0")))
    t = t.withColumn("state_out", F.when(F.col("state_in"), F.col("out1")).otherwise(F.col("out0")))
    t = t.withColumn(
        "first_line_no",
        F.coalesce(F.when(F.col("_chunk_in"), F.col("_lm1")).otherwise(F.col("_lm0")), F.col("_pm")),
    )
    return t.drop(
        "_flip", "_const", "_s", "_lc", "_in0", "_in1", "_lm0", "_lm1", "_chunk_in", "_pm"
    )
