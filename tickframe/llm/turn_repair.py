"""Conversation repair: the cheapest edits that make turns alternate as a chat needs.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  The edits are, with their letters in the audit:

* ``K`` keep a turn, at no cost;
* ``R`` give it the role that fits, user or assistant, for 1;
* ``D`` delete it, for 2; blank and duplicate turns must go;
* ``I`` insert an empty user or assistant turn, for 5.

A truncated turn that stays costs 5 more.  Among the cheapest audits the first in ASCII order counts.

Turns are reduced to a byte each, which says all that the costs depend on.  Dynamic programming from
the end gives every node (a turn and what came before it) its cheapest cost, and the edits that reach it
are the optimal arcs.  Prefix doubling then ranks nodes by the first 1, 2, 4, ... letters of their least
audit.  The pointers that it doubles list the audit in as many steps.  Texts are read in a second pass
that streams each conversation past its audit, so no task holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickframe.llm.rows import sha256_hex, written
from tickframe.session import ship_package

LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

# What has been said so far: nothing, or the role of the last turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = " sua"
#: What a turn with a role of this initial leads to, by what was said before it.
KEPT = {(NOTHING, SYSTEM): SYSTEM, (NOTHING, USER): USER, (SYSTEM, USER): USER, (USER, ASSISTANT): ASSISTANT, (ASSISTANT, USER): USER}
#: What a new or changed role leads to; only one fits.
FITTING = np.array([USER, USER, ASSISTANT, USER])
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Faults of a turn, the first of which counts.
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
FAR = 1 << 40

_VISIBLE = r"[^\x20\x09-\x0D]"


def _arcs(codes: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Cost of each edit of one turn and what follows it, by text, state and letter; ``later`` has the costs after the turn."""
    initials, faults = codes % 4, codes // 4
    stay = np.where(faults == TRUNCATED, TRUNCATED_COST, np.where(faults == NO_FAULT, 0, FAR))[:, None]
    arcs = np.full((len(codes), 4, 4), FAR)
    arcs[:, :, DELETE] = COSTS[DELETE] + later
    arcs[:, :, REROLE] = COSTS[REROLE] + stay + later[:, FITTING]
    for (before, initial), after in KEPT.items():
        fits = initials == initial
        arcs[fits, before, KEEP] = COSTS[KEEP] + stay[fits, 0] + later[fits, after]
    return arcs


def _insert(costs: np.ndarray) -> np.ndarray:
    """``costs`` by state, once turns may be inserted too."""
    for _ in range(2):
        costs = np.minimum(costs, COSTS[INSERT] + costs[:, FITTING])
    return costs


def cheapest_audits(codes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Costs and least audits of conversations of one length, whose turns are ``initial + 4 * fault``."""
    texts, turns = codes.shape
    costs = np.empty((turns + 1, texts, 4), np.int64)
    arcs = np.full((turns + 1, texts, 4, 4), FAR)
    costs[turns] = _insert(np.tile(np.array([0, FAR, FAR, 0]), (texts, 1)))
    for turn in range(turns - 1, -1, -1):
        arcs[turn] = _arcs(codes[:, turn], costs[turn + 1])
        costs[turn] = _insert(arcs[turn].min(axis=2))
    arcs[..., INSERT] = COSTS[INSERT] + costs[..., FITTING]
    optimal = arcs == costs[..., None]
    optimal[turns] &= costs[turns, :, :, None] > 0  # nothing is left to do

    # Where each arc leads: the same turn after an insertion, else the next one; and what has been said by then.
    target = np.empty(arcs.shape, np.int64)
    target[..., DELETE], target[..., INSERT], target[..., REROLE], target[..., KEEP] = np.arange(4), FITTING, FITTING, 0
    for (before, initial), after in KEPT.items():
        target[:turns, :, before, KEEP][codes.T == initial] = after
        target[:turns, :, before, KEEP][codes.T == initial + 4 * TRUNCATED] = after
    node = np.arange(costs.size).reshape(costs.shape)
    target += node[:, :, :1, None] + np.where(np.arange(4) == INSERT, 0, texts * 4)

    # Nodes to rank are the optimal arcs.  The last number stands for an audit that has ended.
    end = arcs.size
    ranks = np.append(np.where(optimal, np.arange(4) + 1, 5).ravel(), 0)

    def least(nodes: np.ndarray) -> np.ndarray:
        """The optimal arc from each node that begins its least audit, as far as ranks know."""
        choices = nodes[..., None] * 4 + np.arange(4)
        return np.where(optimal.reshape(-1, 4)[nodes].any(axis=-1), nodes * 4 + ranks[choices].argmin(axis=-1), end)

    pointers = np.full(end + 1, end)
    used = np.flatnonzero(optimal)
    pointers[used] = least(target.ravel()[used])  # arcs from one node differ in their letters
    levels = []
    while (pointers[used] != end).any():
        levels.append(pointers)
        _, ranks = np.unique(ranks * (end + 2) + ranks[pointers], return_inverse=True)
        pointers = pointers[pointers]
    path = least(node[0, :, NOTHING])[:, None]
    for pointers in levels:
        path = np.concatenate([path, pointers[path]], axis=1)
    return costs[0, :, NOTHING], ["".join(LETTERS[x % 4] for x in row if x != end) for row in path.tolist()]


def _turns(conversations: DataFrame) -> DataFrame:
    text, role = (F.coalesce(name, F.lit("")) for name in ("text", "role"))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))


def _in_order(rows: DataFrame, *more: str | Column) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *more)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: what is wrong with its turns, the ``cost`` of the repair and its ``audit``.

    ``gaps`` counts the whole numbers between the first and last ``turn`` that no turn has;
    ``blank`` turns show no character, ``duplicate`` ones repeat a role and text, and ``truncated``
    ones don't end in ``.``, ``!`` or ``?``; the first of these counts.  ``illegal`` counts neighbours whose
    roles may not follow each other.  Turns are ordered by ``turn`` (null first), then by role
    and text.  A null role or text counts as empty, and roles are known by their first character.
    """
    ship_package(conversations.sparkSession)
    shown = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    fault = F.when(~F.col("text").rlike(_VISIBLE), BLANK).when(~F.substring(shown, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT)
    # Equal rows of a turn are one row with a number of copies.
    key = ["conv_id", "role", "head", "digest"]
    turns = _turns(conversations).select("conv_id", "turn", "role", F.left("text", F.lit(100)).alias("head"), sha256_hex(F.col("text")).alias("digest"), fault.alias("fault"))
    turns = turns.groupBy(*key, "turn").agg(F.count("*").alias("copies"), F.min("fault").alias("fault"))
    firsts = turns.groupBy(*key).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    firsts = firsts.select(*[F.col(name).alias(f"_{name}") for name in key], "first")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest")) & (F.col("head") == F.col("_head"))
    again = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    turns = turns.join(firsts, same, "left").withColumn("fault", F.when(again & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    initial = F.when(F.startswith("role", F.lit("s")), SYSTEM).when(F.startswith("role", F.lit("u")), USER).when(F.startswith("role", F.lit("a")), ASSISTANT).otherwise(0)
    ordered = _in_order(turns.select("conv_id", "turn", "role", "head", "digest", "copies", initial.alias("initial"), "fault"), "turn", "role", "head", "digest")
    ordered = ordered.select("conv_id", "turn", "copies", (F.col("initial") + 4 * F.col("fault")).cast("long").alias("code"))

    legal = np.zeros((4, 4), bool)
    legal[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_conversations(batches):
            cost, audits = {}, {}
            by_length: dict[int, list[bytes]] = {}
            for codes in {codes for _, _, codes in group}:
                by_length.setdefault(len(codes), []).append(codes)
            for length, some in by_length.items():
                found = cheapest_audits(np.frombuffer(b"".join(some), np.uint8).reshape(len(some), length).astype(np.int64))
                cost.update(zip(some, found[0].tolist(), strict=True))
                audits.update(zip(some, found[1], strict=True))
            rows = []
            for conv_id, gaps, codes in group:
                turns = np.frombuffer(codes, np.uint8)
                counts = np.bincount(turns // 4, minlength=4).tolist()
                illegal = int((~legal[turns[:-1] % 4, turns[1:] % 4]).sum())
                rows.append((conv_id, gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, cost[codes], audits[codes]))
            yield _batch(rows, schema)

    counted = [StructField(name, LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = StructType([conversations.schema["conv_id"], *counted, StructField("audit", StringType())])
    return ordered.mapInArrow(audit, schema)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(x, to_arrow_type(f.dataType)) for x, f in zip(columns, schema, strict=True)], schema.names)


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[object, int, bytes]]]:
    """Groups of conversations: id, gaps in the turn numbers, and a byte for each turn."""
    open_id, parts, first, last, distinct = None, [], None, None, 0

    def closed() -> tuple[object, int, bytes]:
        return open_id, 0 if first is None else last - first + 1 - distinct, b"".join(parts)

    for batch in batches:
        group = []
        for conv_id, turn, copies, code in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if not parts or conv_id != open_id:
                if parts:
                    group.append(closed())
                open_id, parts, first, last, distinct = conv_id, [], None, None, 0
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            again = code if code // 4 == BLANK else code % 4 + 4 * DUPLICATE
            parts.append(bytes([code]) + bytes([again]) * (copies - 1))
        if group:
            yield group
    if parts:
        yield [closed()]


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left or new after the edits of ``audits`` (see ``audit_conversations``).

    Rows have ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.  Each partition holds whole
    conversations, one after the other, with their turns in order.
    """
    ship_package(conversations.sparkSession)
    texts = _turns(conversations).withColumns({"audit": F.lit(None).cast("string"), "first": F.lit(1)})
    edits = audits.select("conv_id", "audit").withColumn("first", F.lit(0))
    rows = texts.unionByName(edits, allowMissingColumns=True)
    rows = _in_order(rows, "first", "turn", "role", F.left("text", F.lit(100)), sha256_hex(F.col("text")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state, conv_id = "", 0, 0, NOTHING, None

        def new_turns(out: list) -> None:
            """Inserts what the audit has before the next turn."""
            nonlocal at, place, state
            while audit[at : at + 1] == "I":
                state = int(FITTING[state])
                out.append((conv_id, place, "I", ROLES[state], ""))
                at, place = at + 1, place + 1

        for batch in batches:
            out: list[tuple] = []
            for row_id, role, text, edits in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text", "audit")), strict=True):
                if edits is not None:
                    new_turns(out)
                    audit, at, place, state, conv_id = edits, 0, 0, NOTHING, row_id
                    continue
                new_turns(out)
                edit, at = audit[at], at + 1
                if edit == "D":
                    continue
                state = int(FITTING[state]) if edit == "R" else INITIALS.index(role[0])
                out.append((conv_id, place, edit, ROLES[state] if edit == "R" else role, text))
                place += 1
            if out:
                yield _batch(out, schema)
        rest: list[tuple] = []
        new_turns(rest)
        if rest:
            yield _batch(rest, schema)

    told = [StructField(name, StringType()) for name in ("edit", "role", "text")]
    schema = StructType([conversations.schema["conv_id"], StructField("place", LongType()), *told])
    return rows.select("conv_id", "role", "text", "audit").mapInArrow(apply, schema)


def repaired_hashes(repaired: DataFrame) -> DataFrame:
    """Per conversation of ``repair_conversations`` with any turns: SHA-256 of its ``role:text`` lines, hashed as they stream by."""
    schema = StructType([repaired.schema["conv_id"], StructField("repaired_sha256", StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, running = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "place", "role", "text")), strict=True):
                if place == 0:
                    if running:
                        done.append((open_id, running.hexdigest()))
                    open_id, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield _batch(done, schema)
        if running:
            yield _batch([(open_id, running.hexdigest())], schema)

    return repaired.mapInArrow(digest, schema)


def repair_report(conversations: DataFrame) -> DataFrame:
    """``audit_conversations`` with the hash of each repaired conversation."""
    audits = written(audit_conversations(conversations), "conversation-audits")
    hashes = repaired_hashes(repair_conversations(conversations, audits)).withColumnRenamed("conv_id", "_conv_id")
    joined = audits.join(hashes, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")
    return joined.fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"])
