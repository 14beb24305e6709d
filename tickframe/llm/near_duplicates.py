"""N-gram Jaccard join: link documents whose sets of word shingles are nearly equal.

Two sets that are similar enough must share some of their first elements under *every*
order of all elements, so each order is a filter, and documents must pass them all:

1. Exact copies of a set become one.
2. The order of shingle hashes is free, so it filters all documents.  Each must share
   several of its first shingles with others; hardly any without a near copy does.
3. The order from the rarest to the most frequent shingle needs counts, which are taken
   over the documents that are left.  Documents that share one of their first shingles form
   groups, which hold every pair that can still be linked.
4. Within groups the filters are intersected pair by pair: two sets are compared only if
   they share one of their first shingles from the rarest on, from the least hash on and
   from the greatest hash on.  A large group is dealt into blocks, a task for each pair of
   them.  A task returns the links that connect its documents, not all pairs.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.rows import written
from tickframe.session import ship_package

SHINGLE_WORDS, PERCENT = 5, 80
#: Documents and shingles of a block, two of which a task compares.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2_048, 2_000_000
#: Shingles of small groups that share a task.
TASK_SHINGLES = 1_000_000

_WORD = re.compile(rb"[^\x20\x09-\x0d]+")
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; fewer words are one run."""
    words = _WORD.findall(text.lower()) if text else []
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : len(words) - size + 1 + i]) * _ODD[i % len(_ODD)]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def _least_overlap(size, percent: int):
    """Shingles that a set of this size has in common with any set it is linked to."""
    return (size * percent + 99) // 100


def _rarity(words: int) -> int:
    """Divisor for the share of a set that the hash order asks to be shared; short shingles recur by chance."""
    return 10 * max(1, words - 2)


def _shingle_table(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (id, text): the size of its set, a digest of it and its first shingles by hash."""

    def build(batches):
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch.column(1).to_pylist()]
            first = [x[: len(x) - _least_overlap(len(x), percent) + len(x) // _rarity(size) + 1] if len(x) else x for x in sets]
            digests = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets]
            columns = [pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(first, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_shingles", "digest", "first"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(build, f"id {kind}, n_shingles long, digest binary, first array<long>")


def _pass_hash_order(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The ids of the sets that share enough of their first shingles by hash."""
    rows = sets.select("id", "n_shingles", F.explode("first").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select("shingle")
    counts = rows.join(shared, "shingle", "left_semi").groupBy("id", "n_shingles").agg(F.count("*").alias("shared"))
    least = F.expr(f"(n_shingles * {percent} + 99) div 100 div {_rarity(size)} + 1")
    return counts.where(F.col("shared") >= least).select("id")


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``.

    A bitmap of hashed ids, of at most 4 MB, drops most other rows before their texts are
    shuffled.  With very many ids it drops fewer, but never a wrong one.  The ids are joined
    as an inner join, since Spark would move a semi-join before the bitmap's.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(2**25))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    placed = docs.withColumns({"bucket": bucket, "bit": bit}).join(F.broadcast(bitmaps), "bucket")
    is_set = F.expr("shiftright(cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) & 1 = 1")
    return placed.where(is_set).select(docs.columns).join(ids.distinct(), "id").select(docs.columns)


def _shared_shingles(docs: DataFrame, size: int) -> DataFrame:
    """Per set: its size and the shingles that other sets here have too, the rarest first."""

    def build(batches):
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch.column(1).to_pylist()]
            digests = pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary())
            arrays = [batch.column(0), digests, pa.array([len(x) for x in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "digest", "n_shingles", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    sets = written(docs.mapInArrow(build, f"id {kind}, digest binary, n_shingles long, shingles array<long>"), "shingle-sets")
    if not sets.groupBy("id", "digest").count().where("count > 1").isEmpty():  # rows given more than once
        sets = written(sets.dropDuplicates(["id", "digest"]), "distinct-shingle-sets")
    rows = sets.select("id", "digest", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    by_rarity = F.sort_array(F.collect_list(F.struct("sets", "shingle")))["shingle"]
    return rows.join(shared, "shingle").groupBy("id", "digest", "n_shingles").agg(by_rarity.alias("shared")).drop("digest")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` that share one of their first shingles from the rarest on, with the ``group`` they form."""
    first = F.expr(f"n_shingles - (n_shingles * {percent} + 99) div 100 + 1 - (n_shingles - size(shared))")
    rows = sets.where(first > 0).select("id", F.explode(F.slice("shared", F.lit(1), first.cast("int"))).alias("shingle"))
    least = rows.groupBy("shingle").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    edges = rows.join(least, "shingle").select(F.col("id").alias("a"), F.col("least").alias("b"))
    groups = connected_components(edges)
    smallest = groups.select(F.col("component").alias("node"), "component").distinct()
    return sets.join(groups.unionByName(smallest).select(F.col("node").alias("id"), F.col("component").alias("group")), "id")


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _first_elements(tokens: np.ndarray, bounds: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per order, the ``first`` elements of each set, and who holds an element among these.

    The orders are the given one, the one of the tokens and its reverse.  Holders are listed by
    token; the last array says where the list of each token begins.
    """
    sets = np.repeat(np.arange(len(first)), np.diff(bounds))
    by_token = tokens[np.lexsort((tokens, sets))]
    found = []
    for ordered, starts in ((tokens, bounds[:-1]), (by_token, bounds[:-1]), (by_token, bounds[1:] - first)):
        elements = ordered[_spans(starts, first)]
        holders = np.repeat(np.arange(len(first)), first)[np.argsort(elements, kind="stable")]
        found.append((elements, holders, np.concatenate([[0], np.cumsum(np.bincount(elements, minlength=tokens.max() + 1))])))
    return found


def _common(held: np.ndarray, tokens: np.ndarray, bounds: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many tokens of each of the ``others`` are ``held``."""
    lengths = bounds[others + 1] - bounds[others]
    return np.add.reduceat(held[tokens[_spans(bounds[others], lengths)]], np.cumsum(lengths) - lengths, dtype=np.int64)


def find_links(sizes: np.ndarray, bounds: np.ndarray, shingles: np.ndarray, blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets, as pairs of positions.

    ``shingles`` lists the elements set by set, the rarest first, and ``bounds`` where each set begins
    and ends.  Two sets are compared only if they share one of their first elements under every order,
    and no path of links joins them yet.  Where there are two blocks, only sets of different blocks are.
    """
    n, links = len(sizes), []
    if not len(shingles):
        return links
    tokens = np.unique(shingles, return_inverse=True)[1]
    first = np.maximum(np.diff(bounds) - _least_overlap(sizes, percent) + 1, 0)
    at = np.concatenate([[0], np.cumsum(first)])
    orders = _first_elements(tokens, bounds, first)
    component, held, two = np.arange(n), np.zeros(tokens.max() + 1, np.int8), blocks[0] != blocks[-1]
    for one in range(n - 1):
        rest = slice(one + 1, n)
        partners = component[rest] != component[one]
        if two:
            partners &= blocks[rest] != blocks[one]
        for elements, holders, begins in orders:
            if not partners.any():
                break
            mine = elements[at[one] : at[one + 1]]
            meets = np.zeros(n, bool)
            meets[holders[_spans(begins[mine], begins[mine + 1] - begins[mine])]] = True
            partners &= meets[rest]
        others = np.flatnonzero(partners) + one + 1
        if not len(others):
            continue
        own = tokens[bounds[one] : bounds[one + 1]]
        held[own] = 1
        common = _common(held, tokens, bounds, others)
        held[own] = 0
        for other in others[100 * common >= percent * (sizes[one] + sizes[others] - common)].tolist():
            if component[other] != component[one]:
                component[component == component[other]] = component[one]
                links.append((one, other))
    return links


def _links(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs of ids (a, b) that connect the linked sets of each group."""
    load = grouped.groupBy("group").agg(F.count("*").alias("documents"), F.sum(F.size("shared")).alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("documents") / BLOCK_DOCUMENTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    load = load.where("documents > 1").withColumn("blocks", blocks)
    tasks = int((load.agg(F.sum(F.col("shingles") * F.col("blocks"))).first()[0] or 0) // TASK_SHINGLES) + 64
    dealt = grouped.join(load.select("group", "blocks"), "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.struct("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    dealt = dealt.select("id", "n_shingles", "shared", "block", F.xxhash64(pair).alias("pair")).withColumn("task", F.pmod("pair", F.lit(tasks)))

    def compare(table):
        table = table.sort_by([("pair", "ascending"), ("block", "ascending"), ("id", "ascending")])
        pairs, sizes, blocks = (table[name].to_numpy() for name in ("pair", "n_shingles", "block"))
        lists = table["shared"].combine_chunks()
        shingles, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        found = []
        edges = [0, *(np.flatnonzero(np.diff(pairs)) + 1).tolist(), len(pairs)]
        for start, end in zip(edges, edges[1:], strict=False):
            bounds, own = offsets[start : end + 1] - offsets[start], shingles[offsets[start] : offsets[end]]
            found += [(start + a, start + b) for a, b in find_links(sizes[start:end], bounds, own, blocks[start:end], percent)]
        ids = table["id"]
        return pa.table({"a": ids.take(pa.array([a for a, _ in found], pa.int64())), "b": ids.take(pa.array([b for _, b in found], pa.int64()))})

    kind = grouped.schema["id"].dataType.simpleString()
    return dealt.groupBy("task").applyInArrow(compare, f"a {kind}, b {kind}")


def link_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if ``percent`` of the union of their shingle sets is common
    to both.  ``component_id`` is the smallest id that links lead to, the own one included.
    Words are separated by ASCII white space, A-Z count as lower case, and a text with fewer
    words than a shingle is one shingle.  Null and empty texts have none and are linked
    with nothing.  A row with a null id has its copies' component, or null.  Rows that
    repeat an id count as linked.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    table = written(_shingle_table(rows, shingle_words, percent), "shingles")
    copies = written(table.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id")), "distinct-sets")
    left = written(_pass_hash_order(table.join(copies, ["digest", "id"], "left_semi"), shingle_words, percent), "hash-order")
    sets = written(_shared_shingles(_only(rows, left), shingle_words), "shared-shingles")
    grouped = written(_groups(sets, percent), "groups")
    several = table.where("id is not null and digest is not null").groupBy("id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least < most")
    same_id = table.join(several, "id", "left_semi").select("digest", F.col("id").alias("a")).join(copies.withColumnRenamed("id", "b"), "digest").select("a", "b")
    components = connected_components(_links(grouped, percent).unionByName(same_id))
    linked = copies.join(components, copies["id"] == components["node"], "left").select("digest", F.coalesce("component", "id").alias("component"))
    return table.join(linked, "digest", "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id, and one row of each id."""
    others = link_near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of distinct three-word shingles and its component at 90 percent."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return link_near_duplicates(docs, shingle_words=3, percent=90)
