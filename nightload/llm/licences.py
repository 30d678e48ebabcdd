"""Licence notices and licence texts, found by the words they share with templates.

Texts are cut at line breaks and sentence ends.  Neighbouring pieces are put together
again wherever they may be one notice, so it doesn't matter how a notice is wrapped,
whether comment signs stand before its lines, or what else its line holds.
A passage's pairs of neighbouring words are compared with each template's by
their Dice coefficient.  A template can only reach the threshold for passages of
about its own number of pairs.  Full licence texts are known by a sentence
or heading that each copy of them holds.

Defined results: words are runs of letters and digits in lower case; null texts and
pieces of one word alone match nothing; a passage of several pieces has no piece that is
mostly made of other words, and no more words than the longest template may match; of
passages that overlap, one counts only if it is the likest on all its pieces (of equal
ones, the shorter, the earlier, then the last by the licence's name); documents that share
an id and a text count once.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightload.sources.tables import read_table

#: The notice that the GNU licences ask programs to carry.
GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by"
    " the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
#: Notices that put a text under a licence, by the licence's SPDX name or a plain description.
TEMPLATES = {
    "AGPL-3.0": [
        "GNU Affero General Public License Version 3, 19 November 2007",
        GNU_NOTICE.format(work="program", name="Affero General Public License", version="3"),
    ],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met:",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission.",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        GNU_NOTICE.format(work="program", name="General Public License", version="2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        GNU_NOTICE.format(work="program", name="General Public License", version="3"),
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "GNU Lesser General Public License Version 2.1, February 1999",
        GNU_NOTICE.format(work="library", name="Lesser General Public License", version="2.1"),
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License Version 3, 29 June 2007",
        GNU_NOTICE.format(work="library", name="Lesser General Public License", version="3"),
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
        " furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "all rights reserved": ["All rights reserved."],
}


def word_pairs(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words[:-1], words[1:], strict=True)})


def neighbours(words: Column) -> Column:
    """Every pair of neighbouring words in an array of words."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))


def template_pieces(documents: DataFrame, vocabulary: list[str], id: str, text: str) -> DataFrame:
    """``place, line, words`` of each piece of text at least half of whose word pairs are in ``vocabulary``."""
    sentences = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.transform(F.split(line, r"(?<=[.!?])\s+"), lambda s: F.struct(i.alias("line"), s.alias("content"))),
    )
    pieces = documents.select(id, F.xxhash64(text).alias("digest"), F.posexplode(F.flatten(sentences)).alias("place", "piece"))
    # explode() of one array keeps its expression from being repeated wherever the column is used
    found = F.regexp_extract_all(F.lower("piece.content"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    words = pieces.select(id, "digest", "place", "piece.line", F.explode(F.array(found)).alias("words"))
    single = sorted({word for pair in vocabulary for word in pair.split(" ")})
    shared = F.size(F.filter(neighbours(F.col("words")), lambda p: p.isin(vocabulary)))
    alike = F.when(F.size("words") == 1, F.get("words", F.lit(0)).isin(single)).otherwise(2 * shared >= F.size("words") - 1)
    return words.where((F.size("words") > 0) & alike).dropDuplicates([id, "digest", "place"])


def passages(pieces: DataFrame, longest: int, id: str) -> DataFrame:
    """Each piece, and each run of adjacent pieces of up to ``longest`` words, from ``place`` to ``last``."""
    ahead = Window.partitionBy(id, "digest").orderBy("place").rangeBetween(0, longest - 1)
    starts = pieces.select(id, "digest", "place", "line", F.collect_list(F.struct("place", "words")).over(ahead).alias("ahead"))
    runs = F.transform("ahead", lambda p, i: F.when(p["place"] == F.col("place") + i, F.slice("ahead", 1, i + 1)))
    return (
        starts.select(id, "digest", "place", "line", F.explode(runs).alias("run"))
        .where(F.col("run").isNotNull())
        .select(id, "digest", "place", "line", (F.col("place") + F.size("run") - 1).alias("last"), F.flatten("run.words").alias("words"))
        .where((F.col("last") == F.col("place")) | (F.size("words") <= longest))
    )


def find_licences(
    documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, line, licence, similarity`` for every passage like a licence notice, with the line it starts in."""
    known = [(name, word_pairs(t)) for name, texts in templates.items() for t in texts]
    sizes = [len(pairs) for _, pairs in known]
    fewest, most = min(sizes) * least / (2 - least), max(sizes) * (2 - least) / least
    pieces = template_pieces(documents, sorted({p for _, own in known for p in own}), id, text)
    place = [id, "digest", "place", "last", "line"]
    pairs = (
        passages(pieces, int(most) + 1, id)
        .select(*place, F.explode(F.array(F.array_distinct(neighbours(F.col("words"))))).alias("pairs"))
        .where(F.size("pairs").between(fewest, most))
    )
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, own)).alias("own")) for name, own in known])
    own, n = F.size("template.own"), F.size("pairs")
    scored = (
        pairs.select(*place, "pairs", F.explode(table).alias("template"))
        .where(2 * F.least(own, n) >= least * (own + n))
        .select(*place, "template.licence", (2 * F.size(F.array_intersect("pairs", "template.own")) / (own + n)).alias("similarity"))
        .where(F.col("similarity") >= least)
    )
    rank = F.struct("similarity", F.col("place") - F.col("last"), -F.col("place"), "licence")
    covered = scored.select("*", rank.alias("rank"), F.explode(F.sequence("place", "last")).alias("covered"))
    likest = F.max("rank").over(Window.partitionBy(id, "digest", "covered"))
    notices = covered.select("*", (F.col("rank") == likest).alias("wins")).groupBy(*place, "licence", "similarity").agg(F.min("wins").alias("wins"))
    return notices.where("wins").select(id, "line", "licence", "similarity")


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences named in each document, with the first line and the number of lines where a notice starts."""
    found = find_licences(read_table(spark, base_dir, "documents"))
    return found.groupBy("doc_id", "licence").agg(
        F.min("line").alias("first_line"), F.count_distinct("line").alias("n_lines"), F.max("similarity").alias("similarity")
    )
