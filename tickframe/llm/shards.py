"""Sharding by a hierarchical weighted hash tree.

Regions hold racks, and racks hold shards.  A row descends from the top: at each level it
draws a number for every child from a hash of its key and the child's name, divides it by
the child's weight, and follows the least.  A draw depends on nothing but key, name and
weight, so a change of weights moves rows only into or out of the subtrees that changed.
Capacity is added as a region of its own, which takes rows and moves none between others.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 40
#: Rows that one task numbers.
SLOT_ROWS = 1_000_000


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 5, racks: int = 2) -> list[Shard]:
    """Equal shards numbered 0 to ``shards`` - 1, ``per_rack`` to a rack and ``racks`` racks to a region."""
    return [Shard(f"region-{n // (per_rack * racks)}", f"rack-{n // per_rack}", n) for n in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, which stands in a region of its own."""
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(f"region-of-{number}", f"rack-of-{number}", number, weight)]


def _child(key: Column, parent: Column, children: dict[str, dict[str, float]]) -> Column:
    """The path of the child of ``parent`` with the least weighted draw for ``key``."""

    def struct(path: str, weight: float) -> Column:
        return F.struct(F.lit(path).alias("path"), F.lit(path.rpartition("\0")[2]).alias("name"), F.lit(float(weight)).alias("weight"))

    arrays = [F.array(*[struct(path, weight) for path, weight in its.items()]) for its in children.values()]
    known = F.create_map(*[x for name, array in zip(children, arrays, strict=True) for x in (F.lit(name), array)])

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11).cast("double")
        return F.struct((-F.log((bits + 0.5) / float(2**53)) / child["weight"]).alias("draw"), child["path"].alias("path"))

    return F.array_min(F.transform(F.element_at(known, parent), draw))["path"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` descends to; null is a key like any other.

    Racks are known by region and name.  A shard without weight gets no rows.
    """
    regions, racks, shards = {"": {}}, {}, {}
    for shard in tree:
        if shard.weight > 0:
            rack = f"{shard.region}\0{shard.rack}"
            regions[""][shard.region] = regions[""].get(shard.region, 0) + shard.weight
            racks.setdefault(shard.region, {}).setdefault(rack, 0)
            racks[shard.region][rack] += shard.weight
            shards.setdefault(rack, {})[str(shard.number)] = shard.weight
    at = F.lit("")
    for level in (regions, racks, shards):
        at = _child(key, at, level)
    return at.cast("int")


def number_slots(rows: DataFrame, group: str, key: str, rows_per_task: int = SLOT_ROWS) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... within each ``group``, without gaps.

    Each group is numbered in parts, by a hash of the row, and a part starts where the
    rows of the parts before it end; so no task sorts a whole group.
    """
    parts = max(1, math.ceil(rows.count() / rows_per_task))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    first = sizes.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)) - 1
    return rows.withColumn("_within", within).join(first, [group, "_part"]).withColumn("slot", F.col("_first") + F.col("_within")).drop("_part", "_first", "_within")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard of 40 and slot there, size and checksum, and its shard once there is one more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tree = even_tree(SHARDS)
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree)).alias("grown_shard"),
    )
    return number_slots(placed, "shard", "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
