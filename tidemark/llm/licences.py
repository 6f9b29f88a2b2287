"""Licence statements in documents, by word-bigram overlap with templates.

Every run of a text's words, whatever its lines, is compared to the templates
by the Dice coefficient of their word bigrams. Sizes bound the coefficient from
above, so a template is compared to runs of bounded length. They also bound how
many of a template's bigrams a match can lack; a few of its longer words
therefore tell which texts can match at all, and only those are taken apart.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import documents, text_or_empty, written

MIN_DICE = 0.8
# Words too frequent in any text to tell a licence.
FREQUENT = {"a", "all", "and", "any", "by", "for", "in", "is", "of", "or", "that", "the", "this", "to", "under", "with"}

MIT_START = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:"""
MIT_END = """The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_START = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies."""
ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Licences by SPDX identifier: usual statements, short licences as a whole, and the
# titles that open long ones. Several wordings are separated by a blank line.
TEMPLATES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.\n\nGNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/

Licensed under the Apache License, Version 2.0.

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.""",
    "BSD-2-Clause": f"Released under the BSD 2-Clause License.\n\n{BSD_START} {BSD_END}",
    "BSD-3-Clause": f"Released under the BSD 3-Clause License.\n\n{BSD_START} {BSD_THIRD} {BSD_END}",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.\n\nGNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.\n\nGNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "ISC": f"{ISC_START}\n\n{ISC_START} {ISC_END}",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.\n\nGNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MIT": f"Released under the MIT License.\n\n{MIT_START}\n\n{MIT_START} {MIT_END}",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\n\nMozilla Public License Version 2.0",
}


def template_bigrams(templates: dict[str, str]) -> list[tuple[str, set[str]]]:
    """``(licence, bigrams)`` of every wording that has at least two words."""
    wordings = [(name, re.findall(r"[a-z0-9]+", w.lower())) for name, text in templates.items() for w in text.split("\n\n")]
    found = [(name, {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}) for name, words in wordings]
    return [(name, bigrams) for name, bigrams in found if bigrams]


def fewest_bigrams(m: int, least: float) -> int:
    """Bigrams that a passage has at least if it matches a template of ``m``."""
    return math.ceil(m * least / (2 - least) - 1e-9)


def telltale_words(templates: list[tuple[str, set[str]]], least: float) -> list[str]:
    """Words of which every matching passage has one, the longest of each template."""
    chosen: set[str] = set()
    for _, bigrams in templates:
        m = len(bigrams)
        lacking = m - math.ceil(least * (m + fewest_bigrams(m, least)) / 2 - 1e-9)
        words = sorted({w for b in bigrams for w in b.split()}, key=lambda w: (w in FREQUENT, w not in chosen, -len(w), w))
        covered: set[str] = set()
        for word in words:
            if len(covered) > lacking:
                break
            chosen.add(word)
            covered |= {b for b in bigrams if word in b.split()}
    return sorted(chosen)


def wording_bigrams(spark: SparkSession, templates: list[tuple[str, set[str]]], least: float) -> DataFrame:
    """One row per bigram of every wording, with the wording's sizes."""
    rows = [
        {"pair": pair, "bigram": i, "wording": w, "licence": name, "size": len(wanted), "longest": math.floor(len(wanted) * (2 - least) / least + 1e-9),
         "fewest_shared": math.ceil(least * (len(wanted) + fewest_bigrams(len(wanted), least)) / 2 - 1e-9)}
        for w, (name, wanted) in enumerate(templates)
        for i, pair in enumerate(sorted(wanted))
    ]
    schema = "array<struct<pair:string,bigram:int,wording:int,licence:string,size:int,longest:int,fewest_shared:int>>"
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))


def close_windows(hits: DataFrame, least: float) -> DataFrame:
    """The closest window from every start that reaches ``least``: ``row, doc_id, licence, first, last, dice``.

    ``hits`` are the places ``at`` of wordings' bigrams. No window is longer
    than ``longest``, so each lies within two neighbouring blocks of that
    length, and long texts are compared in bounded parts.
    """
    own = F.floor(F.col("at") / F.col("longest")).cast("int")
    wording = ["row", "doc_id", "wording", "licence", "size", "longest", "fewest_shared"]
    parts = hits.select("*", F.explode(F.array(own, own - 1)).alias("block")).groupBy(*wording, "block").agg(
        F.array_sort(F.collect_list(F.struct("at", "bigram"))).alias("hits"), F.size(F.collect_set("bigram")).alias("shared")
    )
    # A bigram counts once in a window: where its previous place lies before the start.
    previous = lambda hit: F.array_max(F.transform(F.filter("hits", lambda x: (x["bigram"] == hit["bigram"]) & (x["at"] < hit["at"])), lambda x: x["at"]))
    known = F.transform("hits", lambda hit: F.struct(hit["at"].alias("at"), F.coalesce(previous(hit), F.lit(-1)).alias("before")))
    # Generated columns keep later steps from computing the arrays again.
    linked = parts.where("shared >= fewest_shared").select(*wording, "block", F.explode(F.array(known)).alias("hits"))
    starts = linked.select(*wording, "block", "hits", F.posexplode(F.transform("hits", lambda hit: hit["at"])).alias("i", "first")).where(F.floor(F.col("first") / F.col("longest")) == F.col("block"))
    within = F.filter(F.slice("hits", F.col("i") + 1, F.size("hits")), lambda hit: hit["at"] < F.col("first") + F.col("longest"))

    def longer(seen: Column, hit: Column) -> Column:
        shared = seen["shared"] + (hit["before"] < F.col("first")).cast("int")
        dice = F.lit(2.0) * shared / (hit["at"] - F.col("first") + 1 + F.col("size"))
        return F.struct(shared.alias("shared"), F.greatest(seen["best"], F.struct(dice.alias("dice"), hit["at"].alias("last"))).alias("best"))

    nothing = F.struct(F.lit(0).alias("shared"), F.struct(F.lit(0.0).alias("dice"), F.lit(-1).alias("last")).alias("best"))
    best = F.aggregate(within, nothing, longer, lambda seen: seen["best"])
    found = starts.select("row", "doc_id", "licence", "first", F.explode(F.array(best)).alias("best")).where(F.col("best.dice") >= least)
    return found.select("row", "doc_id", "licence", "first", "best.last", "best.dice")


def apart(windows: DataFrame) -> DataFrame:
    """Windows that share no word with a closer one that stays; of equally close ones the longest, then the last by name."""
    order = Window.partitionBy("row").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = windows.withColumn("begins", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    ranked = F.struct("dice", (F.col("last") - F.col("first")).alias("length"), "licence", "first", "last")
    groups = begins.withColumn("part", F.sum("begins").over(order)).groupBy("row", "doc_id", "part").agg(F.sort_array(F.collect_list(ranked), asc=False).alias("windows"))
    meet = lambda a, b: (a["first"] <= b["last"] + 1) & (b["first"] <= a["last"] + 1)
    kept = F.aggregate("windows", F.slice("windows", 1, 1), lambda kept, x: F.when(F.exists(kept, lambda k: meet(k, x)), kept).otherwise(F.concat(kept, F.array(x))))
    return groups.select("doc_id", F.explode(kept).alias("best")).select("doc_id", F.col("best.first").alias("passage"), "best.licence", "best.dice")


def licence_statements(
    docs: DataFrame, templates: dict[str, str] | None = None, least: float = MIN_DICE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, passage, licence, dice`` of every passage that states a licence.

    A passage is any run of words, within a line or over several; ``passage``
    is the number of its first word from 0. Case and punctuation do not count;
    a bigram that a passage repeats counts against it. Of passages that overlap
    the closest stays, of equally close ones the longest, then the last by
    name. Null and empty texts state nothing; other columns are ignored, and
    repeated rows give repeated results.
    """
    known = template_bigrams(templates or TEMPLATES)
    # Generated columns keep later filters from computing the texts again.
    lowered = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.array(F.lower(text_or_empty(text_col)))).alias("text"))
    telltale = F.array(*[F.lit(w) for w in telltale_words(known, least)])
    words = lowered.select("doc_id", F.explode(F.array(F.split("text", r"[^\p{L}\p{N}]+"))).alias("words")).where(F.arrays_overlap("words", telltale))
    # Written, so that the numbers of the rows stay the same.
    texts = written(words.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array_remove("words", "").alias("words")))
    following = F.slice("words", 2, F.size("words"))
    pairs = texts.select("row", "doc_id", F.posexplode(F.zip_with("words", following, lambda a, b: F.concat(a, F.lit(" "), b))).alias("at", "pair"))
    hits = pairs.join(F.broadcast(wording_bigrams(docs.sparkSession, known, least)), "pair").drop("pair")
    return apart(close_windows(hits, least))


def document_licences(spark, source_dir: str) -> DataFrame:
    """Licences that each document states, in how many passages, and how closely."""
    found = licence_statements(documents(spark, source_dir))
    return found.groupBy("doc_id", "licence").agg(F.count(F.lit(1)).alias("passages"), F.max("dice").alias("dice"))
