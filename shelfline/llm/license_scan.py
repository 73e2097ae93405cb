"""Licence notices in texts, by likeness to licence templates.

A piece of text and a template are compared by the Dice coefficient of their word pairs: twice
the number of common pairs over the sum of both numbers.  Pieces are whole passages, their
sentences, and the windows of words around common pairs, so a notice may stand anywhere in a
passage.  The coefficient can only reach the threshold when enough of the template's pairs occur,
and only when the passage has one of a few words that no notice of the template can do without.
Everything is Spark SQL expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Parts of the BSD licences.  The first alone doesn't tell which of them it is.
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_TERMS = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."

# Notices by which texts state their licence: (licence, text).
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD", BSD),
    ("BSD-2-Clause", f"{BSD} {BSD_TERMS}"),
    ("BSD-3-Clause", f"{BSD} {BSD_TERMS} {BSD_NAMES}"),
    ("BSD-3-Clause", BSD_NAMES),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

# Words of a long passage that are compared at a time.
STRETCH = 1_000


def word_pairs(text: str) -> set[str]:
    """The pairs of neighbouring words of a text in lower case without punctuation."""
    words = re.findall("[a-z0-9]+", text.lower())
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def needed_words(text: str, ratio: float) -> set[str]:
    """Words of which a passage must have at least one to be alike enough to the template.

    Such a passage holds at least 1/``ratio`` of the template's pairs, so words that occur in
    more than the rest of them can't all be missing.  Long words come first, as they are rare.
    """
    left, chosen = word_pairs(text), set()
    spare = len(left) / ratio
    for word in sorted({w for pair in left for w in pair.split()}, key=lambda w: (-len(w), w)):
        if len(left) < spare:
            break
        chosen.add(word)
        left = {pair for pair in left if word not in pair.split()}
    return chosen


def template_pairs(spark: SparkSession, templates) -> DataFrame:
    """One row per word pair of each template: (template, license, pairs, no, pair)."""
    rows = [(i, name, len(word_pairs(text)), no, pair) for i, (name, text) in enumerate(templates) for no, pair in enumerate(sorted(word_pairs(text)))]
    return spark.createDataFrame(rows, "template int, license string, pairs int, no int, pair string")


def passages(text: Column) -> Column:
    """The passages of a text that may be a notice of their own: its lines and, where they
    differ from these, its paragraphs."""
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n\s*"), lambda p: F.contains(F.trim(p, F.lit("\n")), F.lit("\n")))
    return F.concat(F.split(text, "\n"), paragraphs)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pieces(hits: Column, pairs: Column, ratio: float) -> Column:
    """Sentences and word windows of a passage, compared with a template of ``pairs`` pairs.

    ``hits`` are the common pairs in order, as (at, no, sentence, inside): place in the passage,
    number in the template, number of the sentence and how many pairs that has; the last two are
    null where the pair spans two sentences.  A window begins and ends with a common pair and
    counts as at least as long as the template.  Returns (weight, similarity, first, last), the
    best window for each beginning.  Each hit only looks at as many after it as a notice may have.
    """
    most = F.ceil(pairs * ratio).cast("int")

    def compared(inside: Column, size: Column) -> Column:
        count = F.size(F.array_distinct(inside["no"]))
        similarity = 2 * count / (size + pairs)
        return F.struct((count * similarity).alias("weight"), similarity.alias("similarity"), F.get(inside["at"], F.lit(0)).alias("first"), F.element_at(inside["at"], -1).alias("last"))

    def beginning(hit: Column, i: Column) -> Column:
        near = F.filter(F.slice(hits, i + 1, most), lambda h: h["at"] < hit["at"] + most)
        ends = lambda near: F.transform(near, lambda end, j: compared(F.slice(near, 1, j + 1), F.greatest(pairs, end["at"] - hit["at"] + 1)))
        opens = (hit["inside"] <= most) & ((i == 0) | ~F.get(hits, i - 1)["sentence"].eqNullSafe(hit["sentence"]))
        sentence = lambda near: F.when(opens, compared(F.filter(near, lambda h: h["sentence"] == hit["sentence"]), hit["inside"]))
        return once(near, lambda near: F.when(F.size(near) >= pairs / ratio, F.array(F.array_max(ends(near)), sentence(near))))

    found = F.flatten(F.filter(F.transform(hits, beginning), lambda both: both.isNotNull()))
    return F.filter(found, lambda piece: piece.isNotNull())


def license_notices(docs: DataFrame, least: float = 0.8, templates=TEMPLATES) -> DataFrame:
    """The licence notices in documents (doc_id, text): doc_id, passage (its number among the
    lines and then the paragraphs, from 0), license and similarity.

    A passage counts when its Dice coefficient with a template is ``least`` or more; it gets
    the licence of the most similar one, by name where several are.  Elsewhere in a passage,
    sentences and word windows count in the same way, and of those that overlap the one with
    most in common with its template.  A passage has one row for each licence.  Documents
    without a notice, with an empty or null text have no row.  Repeated rows count each.

    Passages of over ``STRETCH`` words are no notices of their own.  Their parts are compared in
    stretches of that length, each with enough words around it for notices across its ends, so
    the time grows with the text and one long passage is shared among tasks.
    """
    known = template_pairs(docs.sparkSession, templates)
    ratio = (2 - least) / least + 1e-9  # how many times larger one set of pairs may be, rounding allowed for
    sizes = [len(word_pairs(text)) for _, text in templates]
    needed = sorted(set().union(*[needed_words(text, ratio) for _, text in templates]))
    # One pass of lower() for all words; a single regular expression is ten times slower.
    promising = F.exists(F.array(F.lower("text")), lambda t: reduce(or_, [F.contains(t, F.lit(word)) for word in needed]))

    docs = docs.where(promising)
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.posexplode(passages(F.col("text"))).alias("passage", "text"))
    found = found.where(promising)
    # An S, which no text in lower case has, marks the first word of a sentence.
    marked = F.regexp_replace(F.lower("text"), r"""[.!?]["')]*\s[^a-z0-9]*""", " S")
    marked = F.trim(F.regexp_replace(marked, "[^a-z0-9S]+", " "), F.lit(" S"))
    pairs = lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b))
    words = lambda t: F.split(F.replace(t, F.lit("S"), F.lit("")), " ")
    # For each pair its sentence and the number of pairs there; nulls for the pair at its end.
    place = lambda no, n: F.struct(no.alias("sentence"), n.alias("inside"))
    across = F.array(place(F.lit(None).cast("int"), F.lit(None).cast("int")))
    sentence = lambda s, no: once(F.size(F.split(s, " ")) - 1, lambda n: F.concat(F.array_repeat(place(no, n), n), across))
    places = lambda t: F.flatten(F.transform(F.split(t, " S"), sentence))
    read = lambda t: F.struct(once(words(t), pairs).alias("found"), places(t).alias("places"))
    # Exploded from an array of one, as Spark would work out a plain column anew in every filter on it.
    found = found.select("row", "doc_id", "passage", F.explode(F.transform(F.array(marked), read)).alias("read")).select("row", "doc_id", "passage", "read.*")
    found = found.where(F.size("found") >= min(sizes) / ratio).withColumns({"size": F.size(F.array_distinct("found")), "short": F.size("found") < STRETCH})

    placed = F.slice("places", F.lit(1), F.size("found"))
    common = found.select("row", "doc_id", "passage", "size", "short", F.posexplode(F.arrays_zip(F.col("found").alias("pair"), placed.alias("place"))).alias("at", "hit"))
    common = common.select("row", "doc_id", "passage", "size", "short", "at", "hit.pair", "hit.place.*").join(F.broadcast(known), "pair")
    around = 2 * math.ceil(max(sizes) * ratio)
    stretch = lambda at: F.floor(at / STRETCH).cast("int")
    stretches = F.when(F.col("short"), F.array(F.lit(0))).otherwise(F.sequence(stretch(F.greatest(F.lit(0), F.col("at") - around)), stretch(F.col("at") + around)))
    common = common.withColumn("stretch", F.explode(stretches))
    common = common.groupBy("row", "doc_id", "passage", "short", "stretch", "template", "license", "pairs").agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", "no", "sentence", "inside"))).alias("hits"))
    common = common.withColumn("count", F.size(F.array_distinct("hits.no"))).where(F.col("count") >= F.col("pairs") / ratio)

    similarity = 2 * F.col("count") / (F.col("size") + F.col("pairs"))
    passage = F.struct(F.lit(True).alias("whole"), similarity.alias("weight"), similarity.alias("similarity"), F.get("hits.at", F.lit(0)).alias("first"), F.element_at("hits.at", -1).alias("last"))
    parts = F.transform(pieces(F.col("hits"), F.col("pairs"), ratio), lambda p: F.struct(F.lit(False).alias("whole"), p["weight"], p["similarity"], p["first"], p["last"]))
    alike = common.select("row", "doc_id", "passage", "short", "stretch", "license", F.explode(F.concat(F.filter(F.array(passage), lambda _: F.col("short")), parts)).alias("piece")).where(F.col("piece.similarity") >= least)
    ranked = F.struct((~F.col("piece.whole")).alias("part"), (-F.col("piece.weight")).alias("weight"), "license", "piece.similarity", "piece.first", "piece.last")
    best = alike.groupBy("row", "doc_id", "passage", "short", "stretch").agg(F.sort_array(F.collect_set(ranked)).alias("ranked"))
    apart = lambda kept, p: ~F.exists(kept, lambda k: (k["first"] <= p["last"]) & (p["first"] <= k["last"]))
    kept = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, p: F.when(apart(kept, p), F.concat(kept, F.array(p))).otherwise(kept))
    best = best.select("row", "doc_id", "passage", "short", "stretch", F.explode(kept).alias("piece"))
    best = best.where(F.col("short") | (stretch(F.col("piece.first")) == F.col("stretch")))
    return best.groupBy("row", "doc_id", "passage", "piece.license").agg(F.max("piece.similarity").alias("similarity")).drop("row")
