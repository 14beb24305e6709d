"""License scan: find license statements and notices in whole texts.

A set-similarity join of text blocks with templates, in built-in functions throughout.  A
set's tokens are its pairs of neighbouring words, so that words scattered over a page don't
add up to a notice.  A block matches a template if it holds ``percent`` of its tokens.

1. The templates' tokens are counted in all documents, and every set is ordered from its rarest
   token to its most frequent one.
2. A block that holds enough of a template must hold one of its first tokens (prefix filter).
   Documents with none of these go no further.
3. Blocks join the templates on first tokens.  Blocks with fewer tokens than needed (length
   filter), or too few from the shared token on (positional filter), drop out, and so does every
   match but the one at a pair's first common token, so that each pair is compared once.

Blocks are as long as two of the longest template and start every half of that, so each
passage of a template's length lies within one of them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.rows import ascii_lower, other_columns, written

PERCENT = 85

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software."""

#: Labels, and statements and notices that carry them.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", _PERMISSION),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed
        under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
        implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("gpl", "licensed under the GNU General Public License, version"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *[(f"cc-{kind}", f"licensed under CC {kind} 4.0") for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")],
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]

#: What separates words in lower-case text: ASCII characters that are neither letters nor digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def _pairs(words: Column) -> Column:
    """Each word with the one after it."""
    after = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    return F.array_compact(F.zip_with(words, after, lambda word, following: F.concat(word, F.lit(" "), following)))


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """The ``start`` and ``label`` of each place where a phrase's words follow each other, by start."""

    def ends(phrase: str, label: str):
        *before, last = phrase.split()

        def at(word: Column, i: Column) -> Column:
            found = word == last
            for back, other in enumerate(reversed(before), 1):
                found = found & (i >= back) & (F.get(words, i - back) == other)
            return F.when(found, F.struct((i - len(before)).cast("long").alias("start"), F.lit(label).alias("label")))

        return F.array_compact(F.transform(words, at))

    return F.array_sort(F.concat(*[ends(phrase, label) for phrase, label in phrases.items()]))


def _template_tokens(text: str) -> list[str]:
    words = [x for x in re.split(_BETWEEN, text.lower()) if x]
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:], strict=False)))


def _by_frequency(docs: DataFrame, tokens: list[str]) -> list[str]:
    """The templates' tokens from the rarest to the most frequent one in all of ``docs`` (pairs)."""
    found = docs.select(F.explode(F.array_intersect(F.lit(tokens), "pairs")).alias("token"))
    counts = {row["token"]: row["documents"] for row in found.groupBy("token").agg(F.count("*").alias("documents")).collect()}
    return sorted(tokens, key=lambda token: (counts.get(token, 0), token))


def match_templates(blocks: DataFrame, templates: Sequence[tuple[str, list[str]]], order: list[str], percent: int) -> DataFrame:
    """Pairs of a row of ``blocks`` (row, pairs) and a template that it holds enough of: ``row``, ``label``, ``share``.

    ``templates`` are labels and tokens; ``order`` holds all of their tokens, the rarest first.
    """
    rank = {token: i for i, token in enumerate(order)}
    known = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(sorted(tokens, key=rank.get)).alias("tokens")) for label, tokens in templates])
    known = blocks.sparkSession.range(1).select(F.inline(known)).withColumn("needed", F.ceil(F.size("tokens") * percent / 100).cast("int"))
    first = known.select("*", F.posexplode(F.slice("tokens", F.lit(1), F.size("tokens") - F.col("needed") + 1)).alias("place", "token"))

    least = min(-(-len(tokens) * percent // 100) for _, tokens in templates)
    held = blocks.select("row", F.array_intersect(F.lit(order), "pairs").alias("held")).where(F.size("held") >= least)
    tokens = held.select("*", F.posexplode(F.slice("held", F.lit(1), F.size("held") - least + 1)).alias("at", "token"))
    joined = tokens.join(F.broadcast(first), "token")  # the templates are literals of this plan, not data
    joined = joined.where(F.size("held") - F.col("at") >= F.col("needed"))
    joined = joined.where(~F.arrays_overlap(F.expr("slice(held, 1, at)"), "tokens") | (F.col("at") == 0))
    common = F.size(F.array_intersect("held", "tokens"))
    return joined.where(common >= F.col("needed")).select("row", "label", (common / F.size("tokens")).alias("share"))


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = PERCENT,
) -> DataFrame:
    """``docs`` without its text, with the licenses that each text names or quotes.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as lower case.
    ``n_words`` counts them and ``n_base`` the places of ``phrases``; ``first_word`` and
    ``last_word`` are the least and greatest start of those, null without any.
    ``base_labels`` come from phrases, ``labels`` from phrases and templates, sorted and
    joined by commas.  ``score`` is 1 with a phrase, else the largest share of a template's
    word pairs found in a block that matches it, else 0.  A null text counts as empty, rows
    that repeat an id are judged one by one, and a column named like an added one is replaced.
    """
    known = [(label, tokens) for label, notice in templates if (tokens := _template_tokens(notice))]
    vocabulary = sorted({token for _, tokens in known for token in tokens})
    words = docs.select(_words(F.col(text)).alias("words"))  # a column of its own, so that it's not split again for each use
    order = _by_frequency(words.select(_pairs(F.col("words")).alias("pairs")), vocabulary)
    rank = {token: i for i, token in enumerate(order)}
    first = {token for _, tokens in known for token in sorted(tokens, key=rank.get)[: len(tokens) - -(-len(tokens) * percent // 100) + 1]}
    stride = max(len(re.split(_BETWEEN, notice)) for _, notice in templates)

    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = other_columns(docs, [text, *added])
    possible = reduce(or_, [F.lower(text).contains(phrase.split()[-1]) for phrase in phrases])
    places = F.when(possible, _phrase_places(F.col("words"), phrases))
    scanned = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("given"), F.col(text), _words(F.col(text)).alias("words"))
    scanned = scanned.select("given", F.size("words").cast("long").alias("n_words"), places.alias("places"), _pairs(F.col("words")).alias("pairs"))
    quoted = F.when(F.arrays_overlap("pairs", F.lit(sorted(first))), F.col("pairs"))
    scanned = written(scanned.select(F.monotonically_increasing_id().alias("row"), "given", "n_words", "places", quoted.alias("pairs")), "license-words")

    starts = F.explode(F.sequence(F.lit(0), F.size("pairs") - 1, F.lit(stride)))
    blocks = scanned.where("pairs is not null").select("row", "pairs", starts.alias("start"))
    blocks = blocks.select("row", F.slice("pairs", F.col("start") + 1, F.lit(2 * stride)).alias("pairs"))
    matches = match_templates(blocks, known, order, percent).groupBy("row").agg(F.collect_set("label").alias("quoted"), F.max("share").alias("share"))

    named = F.coalesce(F.array_distinct("places.label"), F.array().cast("array<string>"))
    quoted = F.coalesce("quoted", F.array().cast("array<string>"))
    return scanned.drop("pairs").join(matches, "row", "left").select(
        *[f"given.{name}" for name in kept],
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where it names a license, and the labels of all licenses that it names or quotes."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
