"""Licence scans: a trained paragraph classifier, confirmed by comparison with templates.

Passages around licence wording, over line breaks but not over empty lines, are classified by logistic regression on hashed one- and
two-word features.  It is trained on short notices of each licence family in varied settings,
and on paragraphs of the corpus itself as the class "unknown".  A second regression on rows
kept out of the first turns its confidence into a calibrated probability.  A prediction stands
only if the passage also holds most of a sentence of the family, or its name in the wording of a
notice; others are reported as unknown.

All steps are DataFrame, SQL and Spark ML operations.  Documents without licence wording, and
NULL or empty ones, give no rows; a document with several notices gives one row for each.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.groups import stored
from loadwright.session import new_run_folder

#: Sentences of the licence families, as their owners ask for them to be written.
SENTENCES = (
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Use of this source code is governed by a BSD-style license"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
    ("public-domain", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("public-domain", "dedicated to the public domain"),
    ("all-rights-reserved", "All rights reserved"),
)
#: Names and identifiers of the licences, as they stand in short notices.
NAMES = {
    "apache-2.0": ("Apache License", "Apache 2.0", "Apache"),
    "mit": ("MIT", "Expat"),
    "isc": ("ISC",),
    "bsd": ("BSD", "BSD 3-Clause", "BSD 2-Clause", "3-Clause BSD", "2-Clause BSD"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL", "GPL 3.0", "GPL 2.0", "GPLv3", "GPLv2"),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "LGPL", "LGPL 2.1", "LGPL 3.0", "LGPLv3"),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPL 3.0", "AGPLv3"),
    "mpl-2.0": ("Mozilla Public License", "MPL 2.0", "MPL"),
    "epl": ("Eclipse Public License", "EPL 2.0", "EPL"),
    "zlib": ("zlib",),
    "boost": ("Boost Software License", "BSL 1.0"),
    "cc-by": ("Creative Commons Attribution 4.0", "Creative Commons Attribution 3.0", "Creative Commons Attribution International", "CC BY 4.0", "CC BY 3.0", "CC BY"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA 4.0", "CC BY-SA"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial", "CC BY-NC 4.0", "CC BY-NC"),
    "cc-by-nc-sa": ("Creative Commons Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA 4.0", "CC BY-NC-SA"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND 4.0", "CC BY-ND"),
    "public-domain": ("CC0", "CC0 1.0", "Unlicense"),
}
#: What short notices put around a name; a passage must hold one of them with the name, word for word,
#: unless the name has the word "License" itself.
FORMS = ("{} license", "{} licensed", "license {}", "identifier {}", "under {}", "under the {}", "under a {}", "of the {}")
#: Longer wordings of short notices, to train on.
WORDINGS = (
    "SPDX-License-Identifier: {}", "License: {}", "Licensed under {}", "licensed under the {} license", "released under the {}",
    "distributed under the terms of the {} license", "this project is {} licensed", "available under a {} license", "published under {}",
)
#: Wording without which a passage is no licence notice; every template holds some of it.
CUES = (
    r"licen[sc]|rights reserved|hereby granted|permission is granted|permission to use|redistribution and use|public domain"
    r"|all copyright|under (?:the )?(?:terms of the )?(?:cc|creative|gnu|[al]?gpl|mit|bsd|apache|mozilla|mpl|epl|eclipse|boost|bsl|isc|expat|zlib)"
    r"|of the (?:gnu|[al]?gpl|mit|bsd|apache|mozilla|eclipse|boost)"
)
UNKNOWN = "unknown"
#: Corpus lines taken as examples of the unknown class at most, and from one text, and settings of each sentence and short notice.
MAX_UNKNOWN, MAX_LINES = 4000, 4
SENTENCE_SETTINGS, SHORT_SETTINGS = 40, 4
FEATURES = 1 << 14
#: Share of a sentence's words and pairs that a passage must hold.
LEAST_PROBABILITY, LEAST_SHARE = 0.5, 0.75
#: Words of a passage before and after the start of its licence wording.
BEFORE, AFTER = 16, 40
#: Texts are searched in pieces of so many words, each with the words around it that its passages need.
PIECE = 512


def _words(text: str | Column) -> Column:
    plain = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.filter(F.split(plain, r"[^\p{L}\p{N}.]+"), lambda w: F.length(F.rtrim(w, F.lit("."))) > 0)


def _grams(words: Column) -> Column:
    """Words without trailing dots, and pairs of neighbours."""
    bare = F.transform(words, lambda w: F.rtrim(w, F.lit(".")))
    pair = lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b))
    return F.transform(F.array(bare), lambda w: F.concat(w, F.array_compact(F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), pair))))[0]


def _pieces(docs: DataFrame) -> DataFrame:
    """(row, doc_id, first, first_line, core, words) of each text with licence wording.

    ``words`` has PIECE words from the word ``first - core`` of the text on, and those around them.
    """
    cue = CUES.replace(" ", r"[\s*#/;]+")
    text = F.translate(F.col("text").cast("string"), "\x01\x02", "")
    # \x02 marks empty lines and \x01 the words where licence wording starts; both may stand in comments.
    text = F.regexp_replace(text, r"\n(?=[\s*#/;]*?\n)", "\n\x02")
    text = F.regexp_replace(text, rf"(?i)\b({cue})", "\x01$1")
    split = docs.where(F.col("text").cast("string").rlike(rf"(?i)\b(?:{cue})")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.split(text, r"[ \t\r\f\x0B]+|(?<=\n)").alias("words")
    )
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(PIECE))
    lines = lambda at: F.size(F.filter(F.slice("words", at + 1, PIECE), lambda w: w.contains("\n")))
    before = F.aggregate(F.transform(starts, lines), F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))

    def piece(at: Column, k: Column) -> Column:
        first = F.greatest(at - BEFORE, F.lit(0))
        words = F.slice("words", first + 1, at - first + PIECE + AFTER + 1)
        lines_between = F.size(F.filter(F.slice("words", first + 1, at - first), lambda w: w.contains("\n")))
        return F.struct(first.alias("first"), (F.get("lines", k) - lines_between).alias("first_line"), (at - first).alias("core"), words.alias("words"))

    return split.withColumn("lines", before).select("row", "doc_id", F.inline(F.transform(starts, piece)))


def passages(docs: DataFrame) -> DataFrame:
    """(row, doc_id, at, line, size, passage): each licence wording with up to 16 words before and 40 after it.

    Passages run over line breaks and end at empty lines.  Wording close to others is also given
    in narrower passages, from behind either of the two before it and up to either of the next two, so
    that each of several licences in one sentence can be told alone; and so is what its own line
    holds.  ``row`` numbers the rows of ``docs``, and ``at`` is the word of the row where the wording starts.
    """
    cues = F.filter(F.transform("words", lambda w, i: F.when(w.contains("\x01"), i)), lambda i: i.isNotNull())
    breaks = F.filter(F.transform("words", lambda w, i: F.when(w.contains("\n"), i)), lambda i: i.isNotNull())
    pieces = _pieces(docs).withColumn("cues", cues).where(F.size("cues") > 0).withColumn("breaks", breaks)
    # Pieces of one text full of notices go to many tasks.
    pieces = pieces.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row", "first")
    found = pieces.select("*", F.posexplode("cues").alias("n", "at")).where((F.col("at") >= F.col("core")) & (F.col("at") < F.col("core") + PIECE))
    found = found.withColumn("line", F.size(F.filter("breaks", lambda i: i < F.col("at"))))
    line_start = F.when(F.col("line") > 0, F.get("breaks", F.col("line") - 1) + 1)
    before = [F.when(F.col("n") >= k, F.get("cues", F.col("n") - k) + 1) for k in (1, 2)]
    low, high = F.greatest(F.col("at") - BEFORE, F.lit(0)), F.col("at") + 1 + AFTER
    starts = F.array_distinct(F.array(low, *(F.greatest(low, start) for start in (*before, line_start))))
    stops = (F.get("cues", F.col("n") + 1), F.get("cues", F.col("n") + 2), F.get("breaks", "line") + 1)
    ends = F.array_distinct(F.array(high, *(F.least(high, stop) for stop in stops)))
    near = F.slice("words", low + 1, high - low)
    found = found.select(
        "row", "doc_id", (F.col("first") + F.col("at")).alias("at"), (F.col("first_line") + F.col("line")).alias("line"),
        near.alias("words"), (F.col("at") - low).alias("cue"), low.alias("low"), starts.alias("starts"), ends.alias("ends"),
    )
    found = found.withColumn("start", F.explode("starts")).withColumn("end", F.explode("ends"))
    found = found.withColumns({"start": F.col("start") - F.col("low"), "end": F.col("end") - F.col("low")})
    join = lambda start, end: F.array_join(F.slice("words", start + 1, end - start), " ")
    head = F.substring_index(join(F.col("start"), F.col("cue")), "\x02", -1)
    # The word of the cue itself may follow an empty line.
    own = F.get("words", "cue")
    head = F.when(own.startswith("\x02"), "").otherwise(head)
    tail = F.substring_index(F.ltrim(join(F.col("cue"), F.col("end")), F.lit("\x02")), "\x02", 1)
    passage = F.trim(F.regexp_replace(F.translate(F.concat_ws(" ", head, tail), "\x01", ""), r"\s*\n[\s*#/;]*|\s+", " "))
    return found.select("row", "doc_id", "at", "line", (F.col("end") - F.col("start")).alias("size"), passage.alias("passage"))


def _examples(docs: DataFrame) -> DataFrame:
    """(family, passage, calibrates): templates between words of the corpus, and plain corpus text."""
    spark = docs.sparkSession
    # A share of the texts that holds about twice the lines wanted, whatever the size of the table.
    share = min(1.0, 2 * MAX_UNKNOWN / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    plain = F.filter(F.split(F.col("text").cast("string"), "\n"), lambda x: ~x.rlike(f"(?i){CUES}") & x.rlike(r"\S"))
    lines = some.select(F.explode(F.slice(F.shuffle(plain, F.lit(1)), 1, MAX_LINES)).alias("line"))
    cut = F.array_join(F.slice(F.split("line", r"\s+"), 1, 40), " ")
    plain = lines.select(cut.alias("passage")).orderBy(F.xxhash64("passage"), "passage").limit(MAX_UNKNOWN)
    plain.write.parquet(folder := new_run_folder(spark, "licences"))
    plain = spark.read.parquet(folder)
    notices = [(f, s, SENTENCE_SETTINGS) for f, s in SENTENCES]
    notices += [(f, w.format(n), SHORT_SETTINGS) for f, names in NAMES.items() for n in names for w in WORDINGS]
    templates = spark.createDataFrame(notices, "family string, template string, settings int")
    settings = templates.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("settings"))))
    # Every other setting puts made-up words around the notice, up to as many as a passage may have there.

    def noise(side: str, most: int) -> Column:
        some = F.when(F.col("n") % 2 == 0, F.pmod(F.xxhash64("template", "n", F.lit(side)), F.lit(most + 1))).otherwise(0)
        numbers = F.sequence(F.lit(0), some.cast("int"))
        word = lambda i: F.substring(F.sha1(F.concat("template", "n", i, F.lit(side)).cast("binary")), 1, 6)
        return F.array_join(F.transform(numbers, lambda i: F.when(i > 0, word(i)).otherwise("")), " ")

    set_in = settings.select("family", F.concat_ws(" ", noise("before", BEFORE), "template", noise("after", AFTER)).alias("passage"))
    # Licence words in other company belong to the unknown class too.
    cues = ("license", "licence", "permission", "rights", "public domain", "version 2.0", "copyright")
    stray = plain.where(F.pmod(F.xxhash64("passage"), F.lit(3)) == 0).select(
        F.concat_ws(" ", "passage", F.element_at(F.array(*map(F.lit, cues)), (F.pmod(F.hash("passage"), F.lit(len(cues))) + 1).cast("int"))).alias("passage")
    )
    unknown = plain.unionByName(stray).select(F.lit(UNKNOWN).alias("family"), "passage")
    return set_in.unionByName(unknown).withColumn("calibrates", F.pmod(F.xxhash64("passage", F.lit(2)), F.lit(5)) == 0)


def licence_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, line, family, probability, share, passage) of every licence notice in ``docs``.

    Neighbouring wording of one family is one notice; unknown wording beside a notice is part of it.
    """
    families = [*sorted({f for f, _ in SENTENCES} | {*NAMES}), UNKNOWN]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    tf = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    featured = lambda df: tf.transform(df.withColumn("grams", _grams(_words("passage"))))
    examples = featured(_examples(docs)).withColumn("label", number.cast("double"))
    model = LogisticRegression(regParam=1e-4, maxIter=40, family="multinomial").fit(examples.where("not calibrates"))

    scores = F.slice(vector_to_array("rawPrediction"), 1, len(families) - 1)
    margin = F.array_max(scores) - F.element_at(vector_to_array("rawPrediction"), -1)
    sure = model.transform(examples.where("calibrates")).select(
        (F.col("family") != UNKNOWN).cast("double").alias("known"), array_to_vector(F.array(margin)).alias("margin")
    )
    calibration = LogisticRegression(regParam=1e-3, featuresCol="margin", labelCol="known").fit(sure)
    weight, start = float(calibration.coefficients[0]), float(calibration.intercept)

    # Sentences are compared by words and pairs; names with their wording must stand as they are.
    spoken = lambda words: F.concat(F.lit(" "), F.array_join(F.transform(words, lambda w: F.rtrim(w, F.lit("."))), " "), F.lit(" "))
    known = [(f, s, None) for f, s in SENTENCES] + [(f, None, form.format(n)) for f, names in NAMES.items() for n in names for form in (*FORMS, *(["{}"] if "License" in n else []))]
    templates = docs.sparkSession.createDataFrame(known, "known_family string, sentence string, phrase string")
    wanted = templates.groupBy("known_family").agg(
        F.collect_list(F.when(F.col("sentence").isNotNull(), F.array_distinct(_grams(_words("sentence"))))).alias("sentences"),
        F.collect_set(F.when(F.col("phrase").isNotNull(), spoken(_words("phrase")))).alias("phrases"),
    )
    # Written once, so that row numbers hold when a task is repeated.
    found = model.transform(featured(stored(passages(docs))))
    found = found.select(
        "row", "doc_id", "at", "line", "size", "passage", "grams", F.element_at(F.array(*map(F.lit, families)), F.array_position(scores, F.array_max(scores)).cast("int")).alias("guess"),
        (1 / (1 + F.exp(-(margin * weight + start)))).alias("probability"),
    )
    compared = found.join(wanted, found.guess == wanted.known_family, "left")
    held = F.array_max(F.transform("sentences", lambda t: F.size(F.array_intersect(t, F.col("grams"))) / F.size(t)))
    named = F.transform(F.array(spoken(_words("passage"))), lambda x: F.exists("phrases", lambda p: F.contains(x, p)))[0]
    share = F.when(F.col("probability") < LEAST_PROBABILITY, 0.0).when(named, 1.0).otherwise(held)
    stands = (F.col("probability") >= LEAST_PROBABILITY) & (F.col("share") >= LEAST_SHARE)
    judged = compared.withColumn("share", F.coalesce(share, F.lit(0.0))).withColumn("stands", stands)
    judged = judged.withColumn("family", F.when(F.col("stands"), F.col("guess")).otherwise(UNKNOWN))
    # The narrowest passage that holds a notice tells its family; without one, the widest is unknown.
    rank = F.struct(~F.col("stands"), F.when(F.col("stands"), F.col("size")).otherwise(-F.col("size")), "passage")
    best = judged.withColumn("_rank", F.row_number().over(Window.partitionBy("row", "at").orderBy(rank))).where("_rank = 1")
    near = Window.partitionBy("row").orderBy("at").rangeBetween(-AFTER, BEFORE)
    best = best.withColumn("_beside", F.max("stands").over(near)).where("stands or not _beside")
    order = Window.partitionBy("row").orderBy("at")
    again = (F.lag("family").over(order) == F.col("family")) & (F.col("at") - F.lag("at").over(order) <= AFTER)
    return best.withColumn("_again", F.coalesce(again, F.lit(False))).where("not _again").select(
        "doc_id", "line", "family", "probability", "share", "passage"
    )


def licence_notices_query(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of the whole ``documents`` table."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))
