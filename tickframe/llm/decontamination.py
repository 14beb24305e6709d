"""Benchmark decontamination: find the windows of test items inside documents.

The search is Wu and Manber's for many patterns, with words as letters.  A table
says for each pair of neighbouring words how far the search may jump before any
window could end; most pairs of a document occur in no window and skip nearly a whole
window.  Where no jump is possible, the pair selects a bucket of windows, which are
compared word by word.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tickframe.llm.rows import add_columns, sha256_hex, written

WINDOW_WORDS = 10
#: Bytes of item texts whose windows one pass of the search holds in a Python worker, in about 130 times the room.
PASS_BYTES = 4_000_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
_FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hit_spans", ArrayType(_SPAN)),
        StructField("item_ids", ArrayType(StringType())),
    ]
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of digits, letters and non-ASCII characters."""
    return _WORD.findall(text.lower()) if text else []


class WindowSearch:
    """Shift table and buckets for windows that all have ``length`` words."""

    def __init__(self, length: int, windows: Iterable[tuple[bytes, ...]]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        buckets = defaultdict(lambda: defaultdict(list))
        for window in windows:
            for end in range(self.block, length + 1):
                pair = window[end - self.block : end]
                self.shifts[pair] = min(self.shifts.get(pair, self.jump), length - end)
            buckets[window[-self.block :]][window[0]].append(window)
        self.buckets = {suffix: dict(heads) for suffix, heads in buckets.items()}

    def find(self, words: list[bytes]) -> Iterable[tuple[int, tuple[bytes, ...]]]:
        """(position of the first word, window) of every occurrence, in order."""
        length, block, jump, shift_of = self.length, self.block, self.jump, self.shifts.get
        end, n = length, len(words)
        while end <= n:
            pair = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            shift = shift_of(pair, jump)
            if shift:
                end += shift
                continue
            start = end - length
            for window in self.buckets[pair].get(words[start], ()):
                if all(a == b for a, b in zip(window, words[start:end], strict=True)):
                    yield start, window
            end += 1


def item_windows(items: Iterable[tuple[str | None, bytes]], size: int, least: int = 1) -> dict[tuple[bytes, ...], set[str]]:
    """Every run of ``size`` words of each item, with the ids of its items; a shorter item is one window."""
    found = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - size + 1) if len(words) >= max(least, 1) else 0):
            found[tuple(words[start : start + size])].add(item_id)
    return dict(found)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_benchmark_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
    least_words: int = 1,
) -> DataFrame:
    """``docs`` with the windows of ``benchmark`` items that occur in them.

    Adds ``n_words``, ``hit_spans`` (merged word ranges, end exclusive) and ``item_ids``
    (distinct ids as strings, sorted).  The items of one pass are broadcast; a benchmark
    of more than ``pass_bytes`` is searched in several passes over the same rows, whose
    findings are merged, so no worker holds more than one pass's windows.

    Null and empty texts have no words and no hits.  An item without words or text has
    no window, nor has one with fewer than ``least_words``.  Rows of an item that occurs twice count as one item.  Hits of an item
    with a null id are marked but name no item.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("words"))
    items = items.where(F.col("words").isNotNull()).distinct()
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    passes = max(1, math.ceil(total / pass_bytes))
    found = docs.withColumns(
        {
            "hit_spans": F.array().cast(ArrayType(_SPAN)),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for number in range(passes):
        if number:
            found = written(found, "searched-documents")  # so that the workers of one pass are gone before the next
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == number)
        windows = spark.sparkContext.broadcast(item_windows(((r[0], bytes(r[1])) for r in part.toLocalIterator()), window_words, least_words))

        def start(windows=windows):
            by_length = defaultdict(list)
            for window in windows.value:
                by_length[len(window)].append(window)
            searches = [WindowSearch(length, group) for length, group in by_length.items()]

            def search(texts, spans, ids):
                counts, all_spans, all_ids = [], [], []
                for text, before, known in zip(texts.to_pylist(), spans.to_pylist(), ids.to_pylist(), strict=True):
                    words = words_of(text)
                    hits, names = [(x["start"], x["end"]) for x in before], set(known)
                    for one in searches:
                        for at, window in one.find(words):
                            hits.append((at, at + one.length))
                            names |= windows.value[window]
                    counts.append(len(words))
                    all_spans.append([{"start": a, "end": b} for a, b in _merged(hits)])
                    all_ids.append(sorted(names - {None}))
                return counts, all_spans, all_ids

            return search

        found = add_columns(found, [F.col(text).cast("binary"), F.col("hit_spans"), F.col("item_ids")], _FOUND, start)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with their own columns.

    Items with fewer than ``least_words`` are too short to be evidence of a leak.
    """
    marked = find_benchmark_windows(docs.select(F.struct("*").alias("row"), F.col("text").alias("searched")), benchmark, text="searched", least_words=least_words)
    return marked.where(F.size("hit_spans") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in windows of benchmark items, and which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_windows(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    covered = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha256_hex(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )
