"""Finds licence notices in documents with a trained paragraph classifier, by DataFrame operations alone."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
FEATURES = 1 << 14
#: Words of one paragraph; longer lines are read in overlapping stretches of this length.
PARAGRAPH_WORDS = 60
#: Share of a template's n-grams that a paragraph has to hold to confirm a prediction.
CONFIRMED = 0.6
#: Families below this probability are not compared.
NEGLIGIBLE = 0.01

#: Share of held-out sentences about licences that the least probability of a notice has to exceed.
UNDER = 0.8

#: Licence families (SPDX identifiers) and how notices name or begin them.
TEMPLATES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0 license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["CC0 1.0 Universal", "dedicated to the public domain"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "EPL-2.0 license"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0 license"],
    "ISC": ["ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": ["GNU Lesser General Public License", "LGPL license"],
    "MIT": ["MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL-2.0 license"],
}
#: Words that templates share with other licences or ordinary text; by these alone none is confirmed.
SHARED = ["license", "version", "public", "the", "to", "by", "dedicated", "universal", "clause", "international"]
#: Sentences in which notices name a licence.
FRAMES = ["{}", "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.",
          "This file is distributed under the terms of the {}.", "See the {} for details.", "Copyright the authors. {}. All rights reserved.",
          "License: {}", "Distributed under the {}.", "This package is available under the {}.", "Its contents are subject to the {}.",
          "You may use and modify it under the terms of the {}."]
#: Sentences that offer a choice of two licences.
CHOICES = ["Licensed under either the {} or the {}.", "Dual-licensed under {} and {}."]
#: Sentences that name a licence and grant nothing. Every fourth is kept from training, for calibration.
PROSE = ["The {} was written in 1998.", "The {} was published in 2007.", "The {} is shorter than the {}.", "This software is not released under the {}.",
         "The {} is longer than the {}, she said.", "It is not licensed under the {}.", "We have never used the {}.", "She wrote a book about the {}.",
         "Our lawyer explained the {} to us.", "What does the {} say about patents?", "Many people have read the {}.", "He compared the {} with the {}.",
         "This project was never licensed under the {}.", "Critics said that the {} goes too far.", "The {} became popular in the nineties.",
         "Some companies avoid the {} and prefer the {}.", "A court ruled on the {} last year.", "The history of the {} is long.",
         "Unlike the {}, the {} is easy to read.", "Nothing here is released under the {}.", "The {} has been translated into French.",
         "Is the {} older than the {}?", "The students discussed the {} in class.", "The code is no longer distributed under the {}.",
         "Most readers do not know the {}.", "The {} and the {} were both revised in 2012.", "The article says that the {} is popular.",
         "They did not release it under the {}."]
#: Sentences with the same words that are no notices.
ORDINARY = ["You need a driving license to rent a car.", "The bar lost its license after version 3 of the rules.",
            "Released under the old bridge, the fish swam away.", "This work is hard.", "Licensed plumbers work in public.",
            "The general public may visit the garden for free.", "Version 2.0 of the report comes out in May.",
            "The software is free of charge until June.", "A license plate was found near the river.",
            "The Apache helicopter landed.", "She studied at MIT for three years.", "The licensed guide knows the Mozilla office.",
            "Copyright law is taught on Mondays.", "Creative people share what they make.", "Permission to enter was granted.",
            "His fishing license ended in 2024.", "All rights of way are shown on the map.", "Terms of the contract are distributed by mail."]
#: Without one of these, no text holds enough n-grams of a template to be confirmed.
NAMING = (r"(?i)licen[cs]e|\b(?:gnu|a?gpl|apache|bsd|mozilla|mpl|creative|commons|cc|cc0|eclipse|epl|isc|domain|dedicated|redistribution|binary|modification"
          r"|permitted|permission|hereby|charge|obtaining|modify|distribute|fee)\b|\bby\W+(?:(?:sa|nc)\W+)?4\W+0\b|\b1\W+0\W+universal\b")
#: The space between two sentences.
SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"
#: Words on each side of a line break that a wrapped notice can reach: one less than the longest template has.
WRAPPED_WORDS = max(len(name.split()) for names in TEMPLATES.values() for name in names) - 1


def _grams(text: Column) -> Column:
    """Lower-case words, word pairs and word triples."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    def joined(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda k: F.array_join(F.slice(words, k, n), " "))
    return F.concat(words, joined(2), joined(3))


def _words(text: Column) -> Column:
    """Words with a letter or digit, so that comment marks and rules are none."""
    return F.filter(F.split(text, r"\s+"), lambda w: w.rlike(r"[\p{L}\p{N}]"))


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts that could name a licence: ``doc_id``, ``line`` (from 0), ``text`` and ``sides``.

    These are the sentences of all lines, long ones in overlapping stretches, and
    of the words around each line break within a paragraph, where a wrapped notice would be.
    The latter have the number of the line before the break, and the words
    before and after it as ``sides``; lines have no sides.
    """
    lines = F.split(text_col, "\n")
    heads = F.transform(lines, lambda line: F.array_join(F.slice(_words(line), 1, WRAPPED_WORDS), " "))
    # Exploding a single struct keeps the heads from being made anew for each line.
    split = (docs.where(F.col(text_col).rlike(NAMING))
             .select(F.col(id_col).alias("doc_id"), F.explode(F.array(F.struct(lines.alias("lines"), heads.alias("heads")))).alias("all")))
    # An empty head, of a blank line, ends the paragraph.
    following = lambda k: F.substring_index(F.concat(F.lit("\n"), F.array_join(F.slice("all.heads", k + 2, WRAPPED_WORDS), "\n"), F.lit("\n\n")), "\n\n", 1)
    rows = split.select("doc_id", F.explode(F.transform("all.lines", lambda line, k: F.struct(
        k.alias("line"), line.alias("text"), following(k).alias("following")))).alias("one")).select("doc_id", "one.*")
    none = F.array().cast("array<string>")
    words = F.split("sentence", r"\s+")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - PARAGRAPH_WORDS // 2, F.lit(1)), F.lit(PARAGRAPH_WORDS // 2))
    stretches = F.transform(starts, lambda k: F.array_join(F.slice(words, k, PARAGRAPH_WORDS), " "))
    own = _words(F.col("text"))
    before = F.array_join(F.slice(own, F.greatest(F.size(own) - (WRAPPED_WORDS - 1), F.lit(1)), WRAPPED_WORDS), " ")
    after = F.array_join(F.slice(_words(F.col("following")), 1, WRAPPED_WORDS), " ")
    around = F.when((before != "") & (after != ""), F.struct(F.concat_ws(" ", before, after).alias("text"), F.array(before, after).alias("sides")))
    pieces = F.array_compact(F.array(F.struct("text", none.alias("sides")), around))
    return (rows.where(F.concat_ws(" ", "text", "following").rlike(NAMING))
            .select("doc_id", "line", F.explode(pieces).alias("one")).select("doc_id", "line", "one.*").where(F.col("text").rlike(NAMING))
            .select("doc_id", "line", "sides", F.explode(F.split("text", SENTENCE_END)).alias("sentence")).where(F.col("sentence").rlike(NAMING))
            .select("doc_id", "line", F.explode(stretches).alias("text"), "sides").where(F.col("text").rlike(NAMING)))


@dataclass
class LicenceModel:
    """A fitted classifier, its families by class number, and the least probability that counts."""

    classifier: LogisticRegressionModel
    families: list[str]
    threshold: float


def _features(rows: DataFrame) -> DataFrame:
    # Marks at both ends tell a name that stands alone, as in a heading, from one within a sentence.
    grams = _grams(F.concat(F.lit("textbegins "), "text", F.lit(" textends")))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows.withColumn("grams", grams))


def fit_licences(docs: DataFrame, text_col: str = "text", ordinary_docs: int = 300) -> LicenceModel:
    """Train on notices made from the templates, against prose about licences and the lines of about ``ordinary_docs`` documents.

    The unknown class is calibrated on sentences about licences that training
    does not see: a prediction counts above the probability of a licence that
    ``UNDER`` of them stay under.
    """
    families = [UNKNOWN, *TEMPLATES]
    notices = [(frame.format(name), float(families.index(family)))
               for family, names in TEMPLATES.items() for name in names for frame in FRAMES]
    # With either family as its label, a choice of two trains the classifier to share the probability out.
    notices += [(choice.format(one, other), float(families.index(family)))
                for a, b in permutations(TEMPLATES, 2) for choice in CHOICES for one, other in zip(TEMPLATES[a], TEMPLATES[b]) for family in (a, b)]
    names = [name for names in TEMPLATES.values() for name in names]
    # Among other words, those that lead to the name have to make the difference.
    around = [*ORDINARY, *(frame.format("report", "letter") for k, frame in enumerate(PROSE) if k % 4)]
    notices += [(" ".join(sentences), label) for k, (text, label) in enumerate(notices) if text not in names
                for before, after in ((around[k % len(around)], around[(k * 7 + 3) % len(around)]),)
                for sentences in ((before, text, after), (after, text), (text, before))]
    notices += [notice for notice in notices if notice[0] in names] * 3  # names alone are few beside sentences
    prose = [(frame.format(name, other), 0.0, k % 4 == 0)
             for k, frame in enumerate(PROSE) for name, other in zip(names, names[k + 1:] + names[:k + 1])]
    for words in map(str.split, ORDINARY):
        prose += [(" ".join([*words[:len(words) // 2], "the", name, *words[len(words) // 2:]]), 0.0, False) for name in names]
    known = docs.sparkSession.createDataFrame([*((*notice, False) for notice in notices), *prose, *((text, 0.0, False) for text in ORDINARY * 4)],
                                              "text string, label double, held boolean")
    share = ordinary_docs / max(1, docs.count())
    plain = (docs.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < share * 1_000_000)
             .select(F.explode(F.split(text_col, "\n")).alias("text"), F.lit(0.0).alias("label"), F.lit(False).alias("held")).where(~F.col("text").rlike(NAMING)))
    rows = _features(known.union(plain)).select("features", "label", "held").repartition(4).cache()
    classifier = LogisticRegression(regParam=1e-3, maxIter=40, family="multinomial").fit(rows.where("NOT held"))
    reached = classifier.transform(rows.where("held")).agg(F.percentile_approx(_licensed(), UNDER)).first()[0]
    rows.unpersist()
    return LicenceModel(classifier, families, max(0.5, reached or 0.0))


def _licensed() -> Column:
    return 1 - F.get(vector_to_array("probability"), F.lit(0))


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in whole texts.

    A sentence of a line, or of the words around a line break, counts if the
    classifier gives some licence at least the calibrated probability. Each family that is not
    negligible then gives a row if the text holds enough of the n-grams of one of
    its templates, and some that no better family explains: a notice of two
    licences gives two rows, one of the AGPL none for the GPL. A notice that
    wraps is reported once, at the last line from which enough of it follows. Returns ``doc_id``,
    ``line`` (from 0), ``family``, ``probability`` (of its being a licence at
    all), ``template`` (the one that fits best), ``similarity`` and ``text``.
    A notice in the overlap of two stretches of a long line shows in both. Null
    and empty texts have no notices; rows with null or repeated ids are read
    like any other; an empty table gives no rows.
    """
    templates = docs.sparkSession.createDataFrame(
        [(family, model.families.index(family), name) for family, names in TEMPLATES.items() for name in names], "family string, number int, text string")
    templates = (templates.select("family", "number", F.struct(F.col("text").alias("name"), F.array_distinct(_grams(F.col("text"))).alias("grams")).alias("one"))
                 .groupBy("family", "number").agg(F.collect_list("one").alias("templates"))
                 .agg(F.collect_list(F.struct("family", "number", "templates")).alias("families")))
    scored = model.classifier.transform(_features(paragraphs(docs, id_col, text_col)))
    likely = (scored.select("doc_id", "line", "text", "sides", "grams", vector_to_array("probability").alias("each"), _licensed().alias("probability"))
              .where(F.col("probability") >= model.threshold))

    def share(template: Column, grams: Column) -> Column:
        held = F.array_intersect(template["grams"], grams)
        named = F.exists(held, lambda gram: gram.rlike(r"^\p{L}[\p{L}\p{N}]*$") & ~gram.isin(SHARED))
        return F.when(named, F.size(held) / F.size(template["grams"])).otherwise(0.0)

    def compare(family: Column) -> Column:
        fit = F.array_max(F.transform(family["templates"], lambda t: F.struct(share(t, F.col("grams")).alias("similarity"), t["name"].alias("name"))))
        held = F.array_intersect(F.flatten(F.transform(family["templates"], lambda t: t["grams"])), F.col("grams"))
        # What one side of a line break confirms by itself is found there.
        on_one_side = F.exists("sides", lambda side: F.exists(family["templates"], lambda t: share(t, _grams(side)) >= CONFIRMED))
        return F.struct(family["family"].alias("family"), fit.alias("fit"), F.get("each", family["number"]).alias("probability"),
                        held.alias("held"), on_one_side.alias("on_one_side"))

    def stands_alone(family: Column) -> Column:
        """Whether it holds words that no other family does; of families that hold the same, the best one counts."""
        rank = lambda f: F.struct(f["fit"]["similarity"], f["probability"], f["family"])
        others = F.filter("confirmed", lambda f: (f["family"] != family["family"])
                          & ((F.size(F.array_except(f["held"], family["held"])) > 0) | (rank(f) > rank(family))))
        own = F.array_except(family["held"], F.flatten(F.transform(others, lambda f: f["held"])))
        return F.exists(own, lambda gram: gram.rlike(r"\p{L}"))

    likely = likely.crossJoin(F.broadcast(templates))
    possible = F.filter("families", lambda f: F.get("each", f["number"]) >= NEGLIGIBLE)
    compared = (likely.withColumn("confirmed", F.filter(F.transform(possible, compare), lambda f: f["fit"]["similarity"] >= CONFIRMED))
                .withColumn("found", F.explode(F.filter("confirmed", stands_alone))).where("NOT found.on_one_side"))
    return compared.select("doc_id", "line", "found.family", "probability", F.col("found.fit.name").alias("template"),
                           F.col("found.fit.similarity").alias("similarity"), "text")
