"""URL filters: judge urls by the longest fitting rule, by a sorted sweep over host intervals.

Hosts are compared from their last label on: ``www.example.com`` has the key
``com.example.www.``.  A rule's host and all its subdomains are then one interval of keys,
and the intervals of two rules are nested or apart.  Each partition sorts its urls by key
(no shuffle, so a host with most of the urls does no harm) and sweeps once through urls
and rules, with the rules whose interval is open on a stack.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickframe.llm.rows import add_columns, other_columns, written

#: Rules that one sweep holds in a Python worker, about 200 MB.
SWEEP_RULES = 1_000_000

CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_JUDGED = StructType([StructField("rule", StringType()), StructField("verdict", StringType())])


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


class Sweep:
    """Walks through sorted host keys, with the rules that hold there on a stack."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        by_host: dict[str, dict[str, str]] = defaultdict(dict)
        for host, path, verdict in rules:
            by_host[host][path] = max(verdict, by_host[host].get(path, verdict))
        self.hosts = sorted((host_key(host), host, paths, sorted({len(p) for p in paths}, reverse=True)) for host, paths in by_host.items())
        self.next, self.open = 0, []

    def judge(self, key: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, and its verdict; keys must not decrease."""
        while self.next < len(self.hosts) and self.hosts[self.next][0] <= key:
            rule = self.hosts[self.next]
            while self.open and not rule[0].startswith(self.open[-1][0]):
                self.open.pop()
            self.open.append(rule)
            self.next += 1
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()
        best = None, None
        for _, host, paths, lengths in reversed(self.open):
            for length in lengths:
                if length <= len(path) and path[:length] in paths:
                    if best[0] is None or len(host) + length > len(best[0]):
                        best = host + path[:length], paths[path[:length]]
                    break
        return best


def judge_urls(
    urls: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    sweep_rules: int = SWEEP_RULES,
) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the url's path starts with the rule's; the longest fitting rule
    (host and path together) decides, the longer host if equal.  Of two verdicts for the
    same host and path, ``block`` wins.  No rule fits a null url or one without ``://``.
    Rules with a null in any column are left out.  A list of more than ``sweep_rules``
    rules is swept in several passes, of which the longest rule stays.
    """
    spark = urls.sparkSession
    rules = rules.select("host", "path", "verdict").dropna()
    passes = max(1, math.ceil(rules.count() / sweep_rules))
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    judged = urls.select(*other_columns(urls, ["host", "path", "rule", "verdict"]), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = judged.withColumn("_key", key)
    judged = judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    for number in range(passes):
        if number:
            judged = written(judged, "judged-urls")  # so that the workers of one pass are gone before the next
        judged = judged.sortWithinPartitions("_key")
        part = rules.where(F.pmod(F.xxhash64("host"), F.lit(passes)) == number)
        listed = spark.sparkContext.broadcast([tuple(row) for row in part.toLocalIterator()])

        def start(listed=listed):
            sweep = Sweep(listed.value)

            def judge(keys, paths, found, verdicts):
                out = [], []
                for key, path, rule, verdict in zip(*(x.to_pylist() for x in (keys, paths, found, verdicts)), strict=True):
                    better, its = sweep.judge(key, path)
                    if better is not None and (rule is None or (len(better), len(better.partition("/")[0])) > (len(rule), len(rule.partition("/")[0]))):
                        rule, verdict = better, its
                    out[0].append(rule)
                    out[1].append(verdict)
                return out

            return judge

        judged = add_columns(judged, [F.col(c) for c in ("_key", "path", "rule", "verdict")], _JUDGED, start)
    return judged.drop("_key")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its host and path, the crawl rule that decides, and the verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
