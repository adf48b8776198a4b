"""Find licence notices in documents with a trained paragraph classifier.

A sparse logistic regression over words and word pairs gives each paragraph a
probability for every licence family, for other licences and for none. It is fitted on
notices set between words of the corpus. Rights statements, notices of licences without a
family here, and those whose family stays below the calibrated probability are of an
unknown licence. Comparison with the family's templates then confirms what was predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logsentry.llm.storage import stored
from logsentry.sources.tables import read_table

# Paragraphs that licences and file headers are made of, by family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
               "an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "bsd": ["Released under the BSD 3-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"],
    "creative-commons": ["Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 4.0",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License",
                         "You are free to share, copy and redistribute the material in any medium or format, and to adapt it"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "This program is free software: you can redistribute it and/or modify it",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
            "You should have received a copy of the GNU General Public License along with this program"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "If a copy of the MPL was not distributed with this file, You can obtain one at mozilla.org/MPL/2.0"],
}
# Names that notices use, by family. Those under "unknown" have no family here.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0", "Apache Software License", "Apache license"],
    "bsd": ["BSD 3-Clause License", "BSD-3-Clause", "BSD 2-Clause License", "BSD-2-Clause", "New BSD License", "BSD license", "modified BSD"],
    "creative-commons": ["Creative Commons Attribution 4.0 International License", "Creative Commons", "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0",
                         "CC-BY-SA-3.0", "CC BY-ND", "CC0 1.0 Universal", "CC0-1.0"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License v2", "GNU GPL", "GPL", "GPLv3", "GPLv2", "GPL-3.0-or-later",
            "GPL-2.0-only", "GNU Lesser General Public License", "LGPL-2.1", "LGPLv3", "GNU Affero General Public License", "AGPLv3", "AGPL-3.0"],
    "mit": ["MIT License", "MIT", "MIT license (MIT)", "MIT-style license", "Expat License"],
    "mozilla": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0", "MPL 2.0", "Mozilla Public License"],
    "unknown": ["Eclipse Public License 2.0", "EPL-2.0", "European Union Public Licence", "EUPL-1.2", "Boost Software License 1.0", "BSL-1.0",
                "Artistic License 2.0", "CDDL-1.0", "Common Development and Distribution License", "Unlicense", "zlib License", "ISC License",
                "Python Software Foundation License", "Open Database License", "SIL Open Font License 1.1", "Business Source License 1.1",
                "Academic Free License", "Microsoft Public License", "license agreement", "proprietary license"],
}
PHRASES = ["{}", "Licensed under {}", "Licensed under the {}", "This work is licensed under the {}", "Released under the {}", "License: {}",
           "Distributed under the terms of the {}", "SPDX-License-Identifier: {}", "This project is licensed under the {}",
           "Published under {}", "Available under the {}, see LICENSE", "The code is {} licensed"]
# Rights statements and paragraphs of licences that belong to none of these families.
OTHERS = ["All rights reserved", "Copyright (c) 2019 The Authors. All rights reserved", "Copyright 2021 by the contributors",
          "Some rights reserved", "No part of this publication may be reproduced without prior written permission of the publisher",
          "Permission to use, copy, modify, and distribute this software for any purpose is hereby granted",
          "This is free and unencumbered software released into the public domain",
          "This software is provided as-is, without any express or implied warranty",
          "Use of this software is governed by the license agreement", "This file is subject to the license terms in the LICENSE file",
          "Unauthorized copying of this file is strictly prohibited, proprietary and confidential"]
# Everyday uses of the words that notices are made of.
ORDINARY = ["The bar lost its license to sell alcohol", "He left without permission",
            "They asked the owner for permission to use the garden", "The front seats are reserved for members",
            "The court heard a copyright case", "People march for equal rights", "The new version was released in May",
            "The software is free and easy to use", "We work under the terms we agreed on", "The public library is open to all",
            "The general spoke to the public", "Members of the general public may attend", "In general we like creative work",
            "The common room is open", "She studied at MIT", "An Apache helicopter flew by", "The source of the river was found"]
PERMITS = ["driving", "hunting", "pilot", "marriage", "liquor", "trade", "taxi", "dog"]
PERMIT_PHRASES = ["She renewed her {} licence last week", "His {} license was taken away in May", "They applied for a {} license",
                  "You need a {} license for that", "A {} licence costs forty euros", "He lost the {} license he got in 2010"]
FAMILIES = ["none", *TEMPLATES, "unknown"]
VOCABULARY = 1 << 14   # words and word pairs that training weighs at most, the most frequent first
SAMPLE = 20_000        # paragraphs of the corpus that training uses at most
CONFIRMED_SHARE = 0.8  # of a template's five-word shingles
WORDS_A_SHINGLE = 5


def wordings() -> list[tuple[int, str]]:
    """Notices to learn from, with the place of their family in FAMILIES: every name in every phrase, and the paragraphs."""
    named = [(family, phrase.format(name)) for family, names in NAMES.items() for name in names for phrase in PHRASES]
    named += [("none", phrase.format(kind)) for kind in PERMITS for phrase in PERMIT_PHRASES]
    whole = [(family, text) for family, texts in {"none": ORDINARY, **TEMPLATES, "unknown": OTHERS}.items() for text in texts]
    # Each paragraph counts as often as a name with all its phrases.
    return [(FAMILIES.index(family), text) for family, text in named + whole * len(PHRASES)]


def words(text: Column) -> Column:
    """Lower-case words; anything but letters, digits and dots inside words parts them."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=[^\p{L}\p{N}]|$)", " "), " "), "")


def paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """A row for each non-empty line, with its number from 0, in place of ``text``."""
    rest = [c for c in docs.columns if c != text]
    return docs.select(*rest, F.posexplode(F.split(text, "\n")).alias("paragraph", "line")).where("trim(line) <> ''")


@dataclass
class Classifier:
    """Weights of each word and word pair that counts and of none at all, by family; and the calibrated probability."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    least: float = 0.5

    def margins(self, terms: Column) -> Column:
        """The regression's sum for each of ``FAMILIES`` given the words and word pairs of a paragraph."""
        weights = F.create_map(*(x for t, w in self.weights.items() for x in (F.lit(t), F.lit(w))))
        known = F.array_intersect(terms, F.lit(list(self.weights)))
        return F.aggregate(known, F.lit(self.intercepts), lambda total, t: F.zip_with(
            total, F.element_at(weights, t), lambda a, b: a + b))


def _chances(margins: str) -> Column:
    """The probability of each family; ``margins`` names a column, which is read many times."""
    return F.transform(margins, lambda x: F.exp(x) / F.aggregate(
        margins, F.lit(0.0), lambda total, other: total + F.exp(other)))


def _terms(said: Column) -> Column:
    """Each word, and each two adjacent words."""
    pairs = F.when(F.size(said) > 1, F.transform(
        F.sequence(F.lit(0), F.size(said) - 2), lambda i: F.concat_ws(" ", F.get(said, i), F.get(said, i + 1))))
    return F.concat(said, F.coalesce(pairs, F.array().cast("array<string>")))


def _once(value: Column, name: str) -> Column:
    """A computed column that later steps use without computing it again."""
    return F.explode(F.array(value)).alias(name)


def _sampled_paragraphs(docs: DataFrame, text: str, sample: int) -> DataFrame:
    """The words of one paragraph of each of about ``sample`` documents at most, both chosen by a hash of the text."""
    one_in = max(1.0, docs.count() / sample)
    drawn = F.pmod(F.xxhash64(text), F.lit(1 << 30))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    return (docs.where(drawn * one_in < 1 << 30).select(drawn.alias("drawn"), lines.alias("lines")).where(F.size("lines") > 0)
            .select(words(F.get("lines", (F.col("drawn") % F.size("lines")).cast("int"))).alias("said")))


def train(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Classifier:
    """The classifier, with the probability from which a family counts as recognised.

    Half of the ``sample`` paragraphs stand for no licence, unless they speak of one; in the
    others a notice stands after the first words, and the rest of the paragraph or as few words
    follow. A fifth of the wordings is held out: nineteen in twenty of each family's notices
    there reach the calibrated probability.
    """
    lines = _sampled_paragraphs(docs, text, sample)
    lines = lines.where(~F.exists("said", lambda w: w.rlike("licen[sc]|permi(ssion|tted)|copyright|^rights$|reserved|redistribut")))
    known = wordings()
    notices = F.array(*(F.struct(F.lit(i % 5 == 4).alias("held_out"), F.lit(label).alias("label"), words(F.lit(t)).alias("words"))
                        for i, (label, t) in enumerate(known)))
    notices = docs.sparkSession.range(1).select(notices.alias("all"))
    learned = stored(notices.select(F.posexplode("all").alias("number", "notice")), "licenses")
    draw = F.pmod(F.xxhash64("said"), F.lit(1 << 30)).cast("int")
    number = F.when(draw % 2 == 1, F.floor(draw / 8).cast("int") % len(known))
    around = (F.floor(draw / 65536) % 8).cast("int")
    rest = F.when(F.floor(draw / 4) % 2 == 1, F.size("said")).otherwise(around)
    drawn = lines.select("said", number.alias("number"), around.alias("around"), rest.alias("rest"), (draw % 10 == 8).alias("plain_held_out"))
    inside = F.concat(F.slice("said", 1, F.col("around")), "notice.words", F.slice("said", F.col("around") + 1, F.col("rest")))
    rows = stored(drawn.join(F.broadcast(learned), "number", "left").select(
        F.coalesce("notice.held_out", "plain_held_out").alias("held_out"), F.coalesce("notice.label", F.lit(0)).alias("label"),
        F.coalesce(inside, "said").alias("said"))
        .unionByName(learned.select("notice.held_out", "notice.label", F.col("notice.words").alias("said")))
        .unionByName(docs.sparkSession.range(1).select(F.lit(False).alias("held_out"), F.lit(0).alias("label"),
                                                       F.array().cast("array<string>").alias("said"))), "licenses")
    rows = rows.withColumn("terms", _terms(F.col("said")))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=VOCABULARY, binary=True).fit(rows)
    model = LogisticRegression(regParam=1e-3, elasticNetParam=0.5, maxIter=40, family="multinomial", standardization=False).fit(
        vocabulary.transform(rows.where("NOT held_out")))
    # Most terms weigh nothing, and scoring can do without them.
    weights, terms = model.coefficientMatrix.toArray().T, vocabulary.vocabulary
    made = Classifier({terms[i]: weights[i].tolist() for i in weights.any(axis=1).nonzero()[0]},
                      model.interceptVector.toArray().tolist())
    tested = rows.where(F.col("held_out") & F.col("label").between(1, len(TEMPLATES))).select("label", _once(made.margins(F.col("terms")), "margins"))
    reached = tested.groupBy("label").agg(F.percentile(F.get(_chances("margins"), F.col("label")), 0.05).alias("least"))
    least = reached.agg(F.min("least")).first()[0]
    made.least = min(max(least or 0.5, 0.5), 0.95)
    return made


def _shingles(said: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(said) - WORDS_A_SHINGLE, F.lit(0))),
                       lambda i: F.array_join(F.slice(said, i + 1, WORDS_A_SHINGLE), " "))


def find_licenses(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """A row for each paragraph with a licence notice: family or ``unknown``, probability, confirmed.

    ``confirmed`` tells whether the paragraph holds most of a template of its family. Null and
    empty texts have no paragraphs. Columns of ``docs`` named like those added are replaced.
    """
    added = ["paragraph", "notice", "family", "probability", "confirmed"]
    kept = [c for c in docs.columns if c not in (text, *added)]
    names = [f"c{i}" for i in range(len(kept))]
    said = paragraphs(docs.select(*kept, text).toDF(*names, "text")).select("*", _once(words(F.col("line")), "said"))
    margins = said.select("*", _once(classifier.margins(_terms(F.col("said"))), "margins"))
    chances = margins.select("*", _once(_chances("margins"), "chances"))
    likeliest = F.array_max(F.slice("chances", 2, len(FAMILIES) - 1))
    found = (chances.where(F.get("chances", F.lit(0)) < 0.5).withColumn("probability", likeliest)
             .withColumn("guess", F.get(F.array(*map(F.lit, FAMILIES)), (F.array_position("chances", likeliest) - 1).cast("int"))))
    named = F.create_map(*(x for f, ts in TEMPLATES.items() for x in (
        F.lit(f), F.array(*(_shingles(words(F.lit(t))) for t in ts)))))
    wanted = docs.sparkSession.range(1).select(named).first()[0]
    wanted = F.create_map(*(x for f, ts in wanted.items() for x in (F.lit(f), F.array(*map(F.lit, ts)))))
    # A step of its own, so that what is compared is computed once.
    compared = found.withColumn("own", _shingles(F.col("said"))).withColumn("wanted", F.element_at(wanted, F.col("guess")))
    confirmed = F.coalesce(F.exists("wanted", lambda w: F.size(F.array_intersect(w, F.col("own"))) >= CONFIRMED_SHARE * F.size(w)), F.lit(False))
    return compared.select(*names, "paragraph", "line", F.when(F.col("probability") >= classifier.least, F.col("guess")).otherwise("unknown"),
                           "probability", confirmed).toDF(*kept, *added)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_licenses(docs, train(docs))
