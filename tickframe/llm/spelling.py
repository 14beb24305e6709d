"""Spelling variants: words that differ by one character, and the most frequent form of each.

If two words differ by one inserted, deleted or replaced character, then the first or the last
half of the shorter one is the same in both.

1. Words that share such a half, and whose lengths fit, meet in one task.
2. A task searches its words' suffixes in an FM-index: the half is matched exactly from the end
   of the word backwards, and the rest of the word with one error.  Every step narrows an interval
   of suffix ranks.  For a shared first half the words are indexed and searched back to front.
3. A form is a near word that is far more frequent, so forms of forms end in a root.  Roots are
   found by doubling the pointers from words to forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.rows import ascii_lower, written
from tickframe.session import ship_package

#: Words that an index holds at most of one half.
BLOCK_WORDS = 200_000
#: Words that a task is meant to index.
TASK_WORDS = 60_000

WORD_RUN = r"[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """A ``run`` for each longest run of letters (ASCII and Latin-1) in a text, with A-Z in lower case; a null text has none."""
    runs = docs.withColumn("run", F.explode(F.regexp_extract_all(text, F.lit(WORD_RUN), F.lit(0))))
    return runs.withColumn("run", ascii_lower(F.col("run"))).drop(text)


class WordIndex:
    """FM-index of distinct words, each followed by a delimiter that is less than any character."""

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.alphabet = np.unique(codes)
        self.ends = np.cumsum(lengths + 1) - 1
        self.text = np.zeros(len(codes) + len(words), np.int64)
        letters = np.ones(len(self.text), bool)
        letters[self.ends] = False
        self.text[letters] = np.searchsorted(self.alphabet, codes) + 1
        self.size, self.words = len(self.text), len(words)

        order = self._sorted_suffixes()
        before = self.text[order - 1]
        self.before = np.where(order == 0, 0, before)
        by_letter = np.argsort(self.before, kind="stable")
        self._places = self.before[by_letter] * self.size + by_letter
        starts = order[by_letter[: self.words]]
        self.word_at = np.searchsorted(self.ends, starts)

    def _sorted_suffixes(self) -> np.ndarray:
        """Positions of all suffixes in order, by ranks of prefixes of doubled length; equal words' ends rank by word."""
        ranks = self.text + self.words
        ranks[self.ends] = np.arange(self.words)
        step = 1
        while True:
            after = np.zeros(self.size, np.int64)
            after[: self.size - step] = ranks[step:] + 1
            keys = ranks * (self.size + self.words + len(self.alphabet) + 2) + after
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            ranks = np.empty(self.size, np.int64)
            ranks[order] = new
            if new[-1] == self.size - 1:
                return order
            step *= 2

    def extend(self, letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bounds of the suffixes that start with a letter and go on like those within ``bounds``."""
        return np.searchsorted(self._places, letters * self.size + bounds)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct letters before the suffixes of each interval: the interval's number, and the letter.

        Intervals are equal or disjoint, so each is read once for all who ask.
        """
        firsts, at, owner = np.unique(low, return_index=True, return_inverse=True)
        sizes = high[at] - firsts
        rows = np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs = np.unique(np.repeat(np.arange(len(firsts)), sizes) * (len(self.alphabet) + 1) + self.before[rows])
        interval, letter = np.divmod(pairs, len(self.alphabet) + 1)
        interval, letter = interval[letter > 0], letter[letter > 0]
        begins = np.searchsorted(interval, np.arange(len(firsts) + 1))
        counts = (begins[1:] - begins[:-1])[owner]
        asking = np.repeat(np.arange(len(low)), counts)
        return asking, letter[np.repeat(begins[owner] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]


def one_error_matches(words: list[str], queries: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of queries and of words that become equal if one character of the query is replaced or one is inserted.

    Only words that end with the last half of the query are found.  A pair may come twice.
    """
    index = WordIndex(words)
    lengths = np.fromiter(map(len, queries), np.int64, len(queries))
    codes = np.frombuffer("".join(queries).encode("utf-32-le", "surrogatepass"), np.uint32)
    known = np.minimum(np.searchsorted(index.alphabet, codes), len(index.alphabet) - 1)
    text = np.where(index.alphabet[known] == codes, known + 1, -1)  # no suffix starts with -1
    begins = np.cumsum(lengths) - lengths

    exact = np.arange(len(queries))
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.words, np.int64)
    changed = np.empty((4, 0), np.int64)  # query, its characters that are left, and bounds
    step = 0
    while len(exact) or changed.shape[1]:
        query, left, *bounds = changed
        whole = left == 0
        if whole.any():
            first, last = (index.extend(np.zeros(whole.sum(), np.int64), x[whole]) for x in bounds)
            found = last > first  # words are distinct, so one at most
            yield query[whole][found], index.word_at[first[found]]
            query, left, *bounds = changed[:, ~whole]
        letters = text[begins[query] + left - 1]
        changed = np.stack([query, left - 1, *(index.extend(letters, x) for x in bounds)])

        left = lengths[exact] - step
        free = np.flatnonzero(step >= lengths[exact] // 2)
        asking, letter = index.letters_before(low[free], high[free])
        asking = free[asking]
        inserted = np.stack([exact[asking], left[asking], index.extend(letter, low[asking]), index.extend(letter, high[asking])])
        other = (left[asking] > 0) & (letter != text[begins[exact[asking]] + np.maximum(left[asking], 1) - 1])
        replaced = inserted[:, other] - np.array([[0], [1], [0], [0]])
        changed = np.concatenate([changed, inserted, replaced], axis=1)
        changed = changed[:, changed[3] > changed[2]]

        more = left > 0
        exact, low, high, left = exact[more], low[more], high[more], left[more]
        letters = text[begins[exact] + left - 1]
        low, high = index.extend(letters, low), index.extend(letters, high)
        more = high > low
        exact, low, high = exact[more], low[more], high[more]
        step += 1


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``, ``near_n``) of distinct ``words`` (word, n) that differ by one character, in both directions.

    A pair may come more than once.
    """
    ship_package(words.sparkSession)
    # A pair's shorter word has `least` characters: the word's own number, or one less.
    least = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("least")
    sides = words.select("word", "n", least).where("least > 0").withColumn("side", F.explode(F.array(F.lit(False), F.lit(True))))
    sides = sides.withColumn("text", F.when(F.col("side"), F.reverse("word")).otherwise(F.col("word")))
    half = F.xxhash64("side", "least", F.expr("right(text, least div 2)"))
    sides = sides.select("text", "n", "side", (F.col("least") == F.char_length("text")).alias("asks"), half.alias("half"))

    # A half that very many words share is dealt into blocks, each of which is searched for all of these words.
    hot = sides.groupBy("half").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    sides = sides.join(hot, "half", "left").fillna(1, ["blocks"]).withColumn("own", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
    asked = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    sides = sides.withColumn("block", F.explode(asked)).withColumn("held", F.col("block") == F.col("own"))
    tasks = int(4 * words.count() // TASK_WORDS) + 16
    task = F.pmod(F.xxhash64("half", "block"), F.lit(tasks))

    def search(table: pa.Table) -> pa.Table:
        side = table["side"][0].as_py()
        held = table.filter(table["held"]).group_by("text").aggregate([("n", "min")])
        asking = table.filter(table["asks"]).group_by("text").aggregate([("n", "min")])
        texts, queries = held["text"].to_pylist(), asking["text"].to_pylist()
        found = list(one_error_matches(texts, queries)) if texts and queries else []
        pairs = np.unique(np.concatenate([a * len(texts) + b for a, b in found])) if found else np.empty(0, np.int64)
        a, b = np.divmod(pairs, max(len(texts), 1))
        one, other = asking.take(pa.array(a)), held.take(pa.array(b))
        turned = [pa.array([x[::-1] for x in t["text"].to_pylist()] if side else t["text"].to_pylist(), pa.string()) for t in (one, other)]
        numbers = [t["n_min"].combine_chunks() for t in (one, other)]
        return pa.table({"word": pa.concat_arrays(turned), "near": pa.concat_arrays(turned[::-1]), "near_n": pa.concat_arrays([pa.array(x.to_pylist(), pa.int64()) for x in numbers[::-1]])})

    dealt = sides.select("text", "n", "side", "asks", "held", task.alias("task"))
    return dealt.groupBy("task", "side").applyInArrow(search, "word string, near string, near_n long")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with the ``root`` that forms of forms lead to; a word without a form is its own."""
    step = written(forms.select("word", F.coalesce("form", "word").alias("root")), "spelling-roots")
    while True:
        onward = step.where("word != root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(step.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.where("moved").isEmpty():
            return forms.join(moved.drop("moved"), "word")
        step = moved.drop("moved")


def group_spellings(words: DataFrame, word: str = "word", least_chars: int = 5, least_count: int = 3, times: float = 2) -> DataFrame:
    """Per distinct word among the rows of ``words``: its frequent near word, and the root that such words lead to.

    Words with fewer than ``least_chars`` characters or ``least_count`` rows, and nulls, take no part.
    ``n`` counts a word's rows and ``n_near`` the words that differ from it by exactly one character.
    ``form`` is the most frequent of these (the first in code point order among equals) if it has
    ``times`` as many rows as the word, else null, and ``form_n`` its rows.  ``root`` is where the forms
    of forms end: the word itself without a form.
    """
    counts = words.where(F.char_length(word) >= least_chars).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    counts = written(counts.where(F.col("n") >= least_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    near = near_words(counts).distinct().groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.minus") >= times * F.col("n")
    forms = counts.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.minus")).alias("form_n"),
    )
    return _with_roots(written(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
