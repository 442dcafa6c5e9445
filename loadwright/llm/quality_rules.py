"""Quality rules: counts of each text, and robust multivariate outliers per language and source.

A text fails the base rules when it has fewer than ten words or more than a fifth of its words
stand in repeated five-word windows.  The others are judged by a vector of transformed
statistics: the minimum-covariance-determinant (MCD) estimate describes the tightest half of
their language and source, and texts at a large Mahalanobis distance from it are rejected.

All steps are DataFrame and SQL expressions.  Groups with too few texts for an estimate are
judged within their language, or within all texts where that is small too.  NULL texts count
as empty and fail the base rules; NULL languages and sources are values like others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import new_run_folder

MIN_WORDS = 10
REPEATED_PERCENT = 20
#: Texts that a group needs for an estimate of its own.
MIN_GROUP = 100
#: Share of a group that the estimate describes, and concentration steps towards it.
HALF, STEPS = 0.55, 4
#: Squared distances above this are outliers; for five normal statistics about 1 in 10 million.
MAX_DISTANCE = 42.0
#: Median of the chi-square distribution with five degrees of freedom.
CHI2_MEDIAN = 4.351

SPACE = r"\x20\x09-\x0D"

#: Counts of one text.  Lambdas over one-element arrays keep an array's value, so that it is
#: computed once for each row.
_COUNTS = rf"""
  size(words) AS n_words,
  length(packed) AS word_chars,
  length(text) - length(translate(text, '#*$%&|<>', '')) AS n_symbols,
  transform(array(filter(split(text, '\n'), x -> x rlike '\\S')), x -> size(x) - size(array_distinct(x)))[0] AS n_dup_lines,
  transform(array(if(size(words) < 5, array(), transform(array(words), w ->
      transform(sequence(1, size(w) - 4), i -> xxhash64(slice(w, i, 5))))[0])), h ->
    if(size(array_distinct(h)) = size(h), 0,
      transform(array(sort_array(transform(h, (x, i) -> struct(x AS x, i AS i)))), s ->
        transform(array(sort_array(transform(filter(transform(s, (e, k) -> struct(e.i AS i,
              (k > 0 AND s[greatest(k - 1, 0)].x = e.x) OR (k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].x = e.x) AS again)),
            e -> e.again), e -> e.i))), p ->
          aggregate(transform(p, (at, k) -> if(k < size(p) - 1, least(5, p[least(k + 1, size(p) - 1)] - at), 5)), 0, (a, b) -> a + b)
        )[0])[0]))[0] AS n_repeat_words,
  regexp_count(text, '\\p{{Lu}}') AS n_upper
"""


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, counts...) of every row of ``docs``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, rf"[{SPACE}]+"))
    named = docs.select(
        "doc_id",
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        text.alias("text"),
        words.alias("words"),
        F.translate(text, " \t\n\x0b\x0c\r", "").alias("packed"),
    )
    counts = named.selectExpr("doc_id", "lang", "source", *_split_columns(_COUNTS))
    return counts.select("doc_id", "lang", "source", *[F.col(c).cast("long") for c in counts.columns[3:]])


def _split_columns(text: str) -> list[str]:
    """The select expressions of ``text``, one for each comma outside brackets and quotes."""
    out, depth, quoted, start = [], 0, False, 0
    for i, c in enumerate(text):
        quoted ^= c == "'"
        depth += (c in "([") - (c in ")]") if not quoted else 0
        if c == "," and not depth and not quoted:
            out.append(text[start:i])
            start = i + 1
    return [*out, text[start:]]


#: Transformed statistics, smoothed as if every text had 100 more ordinary words, and the
#: least standard deviation taken for each.
_STATISTICS = (
    ("ln((word_chars + 500) / (n_words + 100))", 0.05),
    ("sqrt(n_symbols / (n_words + 100))", 0.05),
    ("sqrt(n_dup_lines / (n_words + 100))", 0.05),
    ("sqrt(n_repeat_words / (n_words + 100))", 0.10),
    ("sqrt(n_upper / (word_chars + 500))", 0.05),
)
_P = len(_STATISTICS)


def _distance(z: list[Column]) -> Column:
    """Squared Mahalanobis distance of z from columns m0.. and c_i_j (means and covariances),
    by forward substitution in the Cholesky factor l_i_j of the covariances."""
    steps: list[Column] = []
    for i in range(_P):
        rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * steps[k], range(i), z[i] - F.col(f"m{i}"))
        steps.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(lambda a, b: a + b, [s * s for s in steps])


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Replace covariances c_i_j by their Cholesky factor and add ``size``, the log determinant."""
    for i in range(_P):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
            floor = _STATISTICS[i][1] ** 2
            value = F.sqrt(F.greatest(rest, F.lit(floor / 4))) if i == j else rest / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", value)
    size = reduce(lambda a, b: a + b, [F.log(f"l_{i}_{i}") for i in range(_P)])
    return estimates.withColumn("size", size).drop(*[f"c_{i}_{j}" for i in range(_P) for j in range(i + 1)])


def with_outliers(counts: DataFrame) -> DataFrame:
    """``counts`` with base_failed and distance (NULL where the base rules fail)."""
    spark = counts.sparkSession
    folder = new_run_folder(spark, "outliers")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    rows = stored(counts.withColumn("base_failed", failed), "counts")
    sound = rows.where("not base_failed").groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    langs = sound.groupBy(F.col("lang").alias("same_lang")).agg(F.sum("n").alias("lang_n"), F.min("n").alias("least_n"))
    groups = sound.join(langs, F.col("lang").eqNullSafe(F.col("same_lang")))
    # A group with too few texts is judged by all texts of its language, or by all texts.
    own_group, lang_group, all_group = F.xxhash64("lang", "source", F.lit(1)), F.xxhash64("lang", F.lit(2)), F.lit(0).cast("long")
    enough, lang_enough = F.col("n") >= MIN_GROUP, F.col("lang_n") >= MIN_GROUP
    group = F.when(enough, own_group).when(lang_enough, lang_group).otherwise(all_group)
    any_small = F.lit(not langs.where(F.col("lang_n") < MIN_GROUP).isEmpty())
    # The estimates that a group's texts take part in: its own, and wider ones that some group needs.
    feeds = F.array(F.when(enough, own_group), F.when(lang_enough & (F.col("least_n") < MIN_GROUP), lang_group), F.when(any_small, all_group))
    groups = groups.select(F.col("lang").alias("own_lang"), F.col("source").alias("own_source"), group.alias("grp"), F.array_compact(feeds).alias("feeds"))
    own = F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source"))
    z = [F.col(f"z{i}") for i in range(_P)]
    rows = stored(
        rows.join(groups, own, "left").drop("own_lang", "own_source").selectExpr("*", *[f"{x} AS z{i}" for i, (x, _) in enumerate(_STATISTICS)]),
        "rows",
    )
    members = rows.where("not base_failed").select(F.explode("feeds").alias("grp"), *z)
    judged = members.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("start"))

    # Two starts: medians with median absolute deviations, and means with standard deviations.
    middle = judged.groupBy("grp", "start").agg(
        *[F.when(F.first("start") == 0, F.percentile_approx(x, 0.5)).otherwise(F.avg(x)).alias(f"m{i}") for i, x in enumerate(z)]
    )
    away = judged.join(middle, ["grp", "start"])
    spread = [
        F.when(F.first("start") == 0, 1.4826 * F.percentile_approx(F.abs(x - F.col(f"m{i}")), 0.5)).otherwise(F.stddev_pop(x)) + s
        for i, (x, (_, s)) in enumerate(zip(z, _STATISTICS, strict=True))
    ]
    first = away.groupBy("grp", "start").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(_P)],
        *[(spread[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in range(_P) for j in range(i + 1)],
    )
    estimates = stored(_with_factor(first), "estimate-0")
    for step in range(1, STEPS + 1):
        near = judged.join(estimates, ["grp", "start"]).select("grp", "start", *z, _distance(z).alias("d"))
        limit = stored(near.groupBy("grp", "start").agg(F.percentile_approx("d", HALF).alias("most")), f"limit-{step}")
        core = near.join(limit, ["grp", "start"]).where("d <= most")
        moments = core.groupBy("grp", "start").agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(z)],
            *[
                (F.covar_pop(z[i], z[j]) + (_STATISTICS[i][1] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
                for i in range(_P)
                for j in range(i + 1)
            ],
        )
        estimates = stored(_with_factor(moments), f"estimate-{step}")
    best = estimates.groupBy("grp").agg(F.min_by(F.struct(*[c for c in estimates.columns if c != "grp"]), F.struct("size", "start")).alias("e"))
    best = best.select("grp", "e.*").drop("start", "size")
    placed = rows.join(best, "grp", "left").withColumn("d", F.when(~F.col("base_failed"), _distance(z)))
    scale = stored(members.join(best, "grp").withColumn("d", _distance(z)).groupBy("grp").agg(F.percentile_approx("d", 0.5).alias("middle")), "scale")
    consistent = F.greatest(F.col("middle") / CHI2_MEDIAN, F.lit(1.0))
    return placed.join(scale, "grp", "left").withColumn("distance", F.col("d") / consistent).select(*counts.columns, "base_failed", "distance")


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdicts of every row of ``docs`` (doc_id, text, lang, source)."""
    judged = with_outliers(text_counts(docs))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance"
    )


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the whole ``documents`` table."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
