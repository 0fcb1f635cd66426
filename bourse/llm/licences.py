"""Licence notices in texts, found by the Dice coefficient over word bigrams.

Texts are compared as a whole, line by line, sentence by sentence and, for
notices that run over several lines, in runs of a template's length that are
placed where one of its rare bigrams occurs.  A passage is normalised to lower-case words; its set of word bigrams is compared
with each template's.  Two bounds save work without changing the result: a
passage must hold one of the template's rarest bigrams, since a coefficient at
the threshold leaves no room for missing them all, and the two sets must be of
compatible size.

NULL and empty texts hold no notice; a passage of one word has no bigram;
repeated rows count once per key; ties between templates are all reported.
"""

import math
from collections import defaultdict
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.sources.files import read_table

THRESHOLD = 0.8
# Template words held by one broadcast table.
MAX_TEMPLATE_WORDS = 1_000_000

# Short notices and file headers as the licences' publishers word them, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."),
    # This sentence opens both licences.
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
]
# How the headers of these GNU licences go on, by the name that the licence has in them.
GNU_HEADERS = {"GPL-2.0": "GNU General Public License", "LGPL-2.1": "GNU Lesser General Public License",
               "LGPL-3.0": "GNU Lesser General Public License", "AGPL-3.0": "GNU Affero General Public License"}
GNU_WARRANTY = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of the {0} "
                "along with this program. If not, see <https://www.gnu.org/licenses/>.")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

# Licences whose full text is in the folder of licence texts, without copyright lines.
FULL_TEXTS = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "MIT", "MPL-2.0"]


def known_texts() -> list[tuple[str, str]]:
    """Licence and text of every short notice, header and full licence."""
    folder = files("bourse.llm") / "licence_texts"
    headers = [(name, f"{text} {GNU_WARRANTY.format(GNU_HEADERS[name])}") for name, text in NOTICES if name in GNU_HEADERS]
    return NOTICES + headers + [(name, (folder / f"{name}.txt").read_text("utf-8")) for name in FULL_TEXTS]


def _sequence(words: str) -> Column:
    """Word bigrams in text order."""
    return F.when(F.size(words) > 1, F.transform(
        F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.array_join(F.slice(words, i, 2), " "))).otherwise(
        F.array().cast("array<string>"))


def _bigrams(words: str) -> Column:
    return F.array_distinct(_sequence(words))


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that later expressions read instead of computing it again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _family(licence: Column) -> Column:
    """Licences whose texts resemble each other: all versions of a name, and the GNU licences."""
    return F.when(licence.contains("GPL"), "GPL").otherwise(F.split(licence, "-")[0])


def _dice(a: Column, b: Column) -> Column:
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def find_notices(docs: DataFrame, templates: DataFrame, threshold: float = THRESHOLD,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``licence``, ``dice`` and ``notice`` for each licence that a text holds.

    ``templates`` has columns ``licence`` and ``text``.  Per key and licence the
    best passage is returned, the first in text order among equals.  A notice
    found only as a run across lines is given as its lower-case words.  A passage
    counts only for the licence that it resembles most among those with similar
    texts; equals are all reported.
    """
    known = _once(_once(templates.where("text is not null"), _words(F.col("text")), "words"),
                  _bigrams("words"), "grams").where(F.size("grams") > 0)
    total = known.agg(F.sum(F.size("words"))).first()[0] or 0
    if total > MAX_TEMPLATE_WORDS:
        raise ValueError(f"{total} template words exceed {MAX_TEMPLATE_WORDS}; scan the templates in parts")
    # A passage at the threshold shares at least t / (2 - t) of the template's bigrams, so it
    # holds one of any selection of the others plus one; the longest bigrams are the rarest.
    known = known.withColumn("least", F.ceil(F.size("grams") * threshold / (2 - threshold) - 1e-9).cast("int"))
    spare = F.size("grams") - F.col("least") + 1
    ranked = F.reverse(F.array_sort(F.transform("grams", lambda g: F.struct(F.length(g), g.alias("gram")))))
    known = _once(known, F.transform(F.slice(ranked, 1, spare.cast("int")), lambda g: g["gram"]), "rare")
    # Words of which a passage holds one, by the order of size of the templates: long ones need long passages.
    marks, shortest = defaultdict(set), {}
    for row in known.select("rare", "least").collect():
        tier = int(math.log(row["least"], 4))
        marks[tier].update(max(g.split(), key=len) for g in row["rare"])
        shortest[tier] = min(row["least"], shortest.get(tier, row["least"]))
    marked = F.lit(False)
    for tier in sorted(marks):
        marked |= (F.size("words") > shortest[tier]) & F.arrays_overlap("words", F.array(*[F.lit(m) for m in sorted(marks[tier])]))
    passages = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("whole"))
    passages = passages.select("key", F.posexplode(F.array_distinct(F.concat(
        F.array("whole"), F.split("whole", r"\n"), F.split("whole", r"\n|(?<=[.!?;:])\s+")))).alias("place", "passage"))
    likely = _once(passages, _words(F.col("passage")), "words").where(marked)
    likely = _once(likely, _bigrams("words"), "passage_grams").select("key", "place", "passage", F.col("words").alias("passage_words"), "passage_grams")
    n, m = F.size("passage_grams"), F.size("grams")
    fits = m * (2 - threshold) + 1e-9 >= n * threshold
    shared = F.size(F.array_intersect("passage_grams", "grams"))
    compared = likely.join(
        F.broadcast(known.select("licence", "words", "grams", "rare", "least")),
        (n >= F.col("least")) & (fits | (F.col("place") == 0)) & F.arrays_overlap("passage_grams", "rare") & (shared >= F.col("least")))
    # Start 0 stands for the passage itself; the whole text, at place 0, is also compared in runs.
    compared = _once(compared, F.when(F.col("place") == 0, _sequence("passage_words")), "sequence")
    compared = _once(compared, _sequence("words"), "order")
    starts = F.transform("sequence", lambda g, i: F.when(
        F.array_contains("rare", g), F.greatest(F.lit(1), i + 2 - F.array_position("order", g).cast("int"))))
    starts = F.array_distinct(F.concat(F.array(F.lit(0)), F.coalesce(F.array_compact(starts), F.array().cast("array<int>"))))
    runs = compared.select("key", "licence", "place", "passage", "passage_words", "words", "grams", F.explode(starts).alias("start"))
    runs = _once(runs, F.when(F.col("start") == 0, F.col("passage_words")).otherwise(
        F.slice("passage_words", F.col("start"), F.size("words"))), "run")
    runs = _once(runs, _bigrams("run"), "run_grams")
    whole = F.col("start") == 0
    rivals = known.groupBy(_family(F.col("licence")).alias("family")).agg(F.collect_list(F.struct("licence", "grams")).alias("rivals"))
    matched = _once(runs, _dice(F.col("run_grams"), F.col("grams")), "dice").where(F.col("dice") >= threshold)
    matched = matched.withColumn("family", _family(F.col("licence"))).join(F.broadcast(rivals), "family").where(F.forall(
        "rivals", lambda r: (r["licence"] == F.col("licence")) | (_dice(r["grams"], F.col("run_grams")) <= F.col("dice"))))
    return (
        matched.select("key", "licence", F.when(whole, F.col("place")).otherwise(F.col("start") + 2**30).alias("place"),
                    F.when(whole, F.col("passage")).otherwise(F.array_join("run", " ")).alias("passage"), "dice")
        .groupBy("key", "licence").agg(F.max_by(F.struct("dice", "passage"), F.struct("dice", -F.col("place"))).alias("best"))
        .select(F.col("key").alias(key), "licence", "best.dice", F.col("best.passage").alias("notice"))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    templates = spark.createDataFrame(known_texts(), "licence string, text string")
    return find_notices(read_table(spark, folder, "documents"), templates)
