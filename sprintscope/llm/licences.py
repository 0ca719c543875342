"""Licence notices and texts in documents, by Dice coefficient over word bigrams.

Templates are short notices, standard file headers and full licence texts.
They are compared with each line, with the document as a whole and with
windows of the template's own length, all normalised to lower-case words:
twice the number of shared word bigrams over the number of bigrams in both,
each different bigram counted once.

A text as similar as wanted shares a fixed part of a template's bigrams.  So
some must be among the template's rarest ones, its anchors: documents with too
few of them are ruled out, and in the others each anchor shows where a window
would start.  Everything up to the matches happens inside the row.
"""

from __future__ import annotations

from math import floor
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual short notices of common licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
}

_GNU = """This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.
This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

# Standard headers of source files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "GPL-2.0": _GNU.format(what="program", name="General Public License", version="2"),
    "GPL-3.0": _GNU.format(what="program", name="General Public License", version="3"),
    "LGPL-2.1": _GNU.format(what="library", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU.format(what="library", name="Lesser General Public License", version="3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}


def usual_templates() -> list[tuple[str, str]]:
    """Licence and wording of all short notices, standard headers and full texts."""
    texts = [(p.stem, p.read_text()) for p in (Path(__file__).parent / "licence_texts").glob("*.txt")]
    return sorted([*NOTICES.items(), *HEADERS.items(), *texts])


def word_list(text: Column) -> Column:
    """Words of a text, normalised to lower-case letters and digits."""
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")


def bigrams(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words; none for fewer than two words."""
    pairs = F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1)))
    return F.when(F.size(words) > 1, F.transform(pairs, lambda at: F.xxhash64(F.slice(words, at, 2)))).otherwise(F.array().cast("array<bigint>"))


def _numbers(values: list[int], kind: str) -> Column:
    """A constant array, written as one text since a column per number would be slow to build."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def _template(licence: str, words: list[str], pairs: list[int], similarity: float) -> tuple[Column, list[int]]:
    """A template as a constant, and its anchors.

    Texts that are similar enough miss at most ``missing`` of the different
    bigrams, so of that many anchors and ``needed`` more they hold ``needed``.
    """
    places: dict[int, list[int]] = {}
    for at, pair in enumerate(pairs):
        places.setdefault(pair, []).append(at)
    missing = floor(len(places) * (1 - similarity / (2 - similarity)) + 1e-9)
    needed = min(max(1, len(places) // 6), len(places) - missing)
    # Bigrams of long words are rare in other texts.
    rarest = sorted(places, key=lambda p: (len(places[p]), -len(words[places[p][0]]) - len(words[places[p][0] + 1]), places[p]))
    anchors = rarest[: missing + needed]
    return F.struct(
        F.lit(licence).alias("licence"), F.lit(len(pairs)).alias("length"), F.lit(needed).alias("needed"), _numbers(list(places), "bigint").alias("pairs"),
        _numbers(anchors, "bigint").alias("anchors"), _numbers([places[a][0] for a in anchors], "int").alias("offsets")), anchors


def _line_ranges(starts: Column, words: Column) -> Column:
    """Place of the first bigram and number of bigrams of each line, from the places of the lines' first words."""
    ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), F.array(words))
    return F.zip_with(starts, ends, lambda first, end: F.struct(first.alias("first"), (end - first - 1).alias("size")))


def _apart(one: Column, two: Column) -> Column:
    """Whether two matches share at most half of the longer one, so that both can count."""
    shared = F.least(one["first"] + one["size"], two["first"] + two["size"]) - F.greatest(one["first"], two["first"])
    return 2 * shared <= F.greatest(one["size"], two["size"])


def find_licences(docs: DataFrame, templates: dict[str, str] | None = None, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named or quoted in each text: ``id_col``, licence and similarity, one row per input row and licence.

    Of templates that the same place resembles, the most similar one counts
    (ties: the first by name).  Texts without a notice, empty and null texts
    give no rows.
    """
    given = sorted(templates.items()) if templates else usual_templates()
    known = docs.sparkSession.createDataFrame(given, "licence string, notice string").select("licence", word_list(F.col("notice")).alias("words"))
    known = [_template(*r, similarity) for r in known.select("licence", "words", bigrams(F.col("words"))).collect() if len(r["words"]) > 1]
    listed = F.array(*(template for template, _ in known))
    telling = _numbers(sorted({a for _, anchors in known for a in anchors}), "bigint")
    # Exploding keeps each step's result, so that no later filter computes it again.
    keep = lambda column: F.explode(F.array(column))
    rows = docs.select(F.col(id_col).alias("row"), F.monotonically_increasing_id().alias("place"), keep(F.transform(F.split(text_col, "[\r\n]+"), word_list)).alias("lines"))
    rows = rows.select("row", "place", "lines", keep(F.flatten("lines")).alias("words"))
    rows = rows.select("row", "place", "lines", keep(bigrams(F.col("words"))).alias("all"))
    rows = rows.select("*", keep(F.array_intersect("all", telling)).alias("told")).where(F.size("told") > 0)
    rows = rows.select("row", "place", "lines", "all", keep(F.filter(listed, lambda t: F.size(F.array_intersect("told", t["anchors"])) >= t["needed"])).alias("fitting")).where(F.size("fitting") > 0)
    rows = rows.select("row", "place", "all", "fitting", keep(F.flatten(F.transform("lines", lambda line, at: F.array_repeat(at, F.size(line))))).alias("owner"))
    begins = F.transform("owner", lambda line, at: F.when((at == 0) | (line != F.get("owner", at - 1)), at))
    rows = rows.select("row", "place", "all", "fitting", keep(F.array_compact(begins)).alias("begins"))
    rows = rows.select("row", "place", "all", "begins", F.explode("fitting").alias("t"))
    starts = F.array_distinct(F.array_compact(F.transform("all", lambda pair, at: at - F.get("t.offsets", F.array_position("t.anchors", pair).cast("int") - 1))))
    windows = F.transform(starts, lambda at: F.struct(
        F.greatest(at, F.lit(0)).alias("first"), (F.least(at + F.col("t.length"), F.size("all")) - F.greatest(at, F.lit(0))).alias("size")))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.size("all").alias("size")))
    ranges = rows.select("row", "place", "all", "t", F.explode(F.array_distinct(F.concat(windows, _line_ranges(F.col("begins"), F.size("all") + 1), whole))).alias("r"))
    least = F.size("t.pairs") * similarity / (2 - similarity)
    ranges = ranges.where(F.col("r.size") >= least - 1e-9)
    own = ranges.select("row", "place", "t", "r", keep(F.array_distinct(F.slice("all", F.col("r.first") + 1, F.col("r.size")))).alias("own"))
    away = -2 * F.size(F.array_intersect("own", "t.pairs")) / (F.size("own") + F.size("t.pairs"))
    near = own.select("row", "place", keep(F.struct(away.alias("away"), F.col("t.licence").alias("licence"), F.col("r.first").alias("first"), F.col("r.size").alias("size"))).alias("match"))
    near = near.where(F.col("match.away") <= -similarity).groupBy("row", "place").agg(F.sort_array(F.collect_set("match")).alias("matches"))
    none = F.slice("matches", 1, 0)
    best = F.aggregate("matches", none, lambda kept, m: F.when(F.forall(kept, lambda k: _apart(k, m)), F.concat(kept, F.array(m))).otherwise(kept))
    best = near.select("row", "place", F.explode(best).alias("best"))
    return best.groupBy("row", "place", "best.licence").agg((-F.min("best.away")).alias("similarity")).select(F.col("row").alias(id_col), "licence", "similarity")


def licence_matches(spark, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
