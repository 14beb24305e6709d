"""Token counts by a compiled tokenizer: a finite-state transducer that emits counts, not tokens.

**Words.**  Byte-pair encoding has a property that makes it finite-state: the encoding
of a prefix that ends in token ``t`` is the encoding of the prefix before ``t``, followed
by ``t``, if and only if no merge joins ``t`` with the token before it.  A state of the
transducer holds, for each place where a token may have begun, how far into the
vocabulary's tree the bytes since then lead and the last token before.  A transition
reads a byte and carries the change of the token count.  States and transitions are
compiled when first met, and a finished word is one long transition that is kept too.

**Texts.**  A text is cut into chunks.  The words inside a chunk are certain where white
space follows other characters, so a chunk maps to what comes before its first such
place, the count of the middle, and what comes after the last.  These maps compose
associatively, and a scan combines neighbours pairwise until one map is left.  No word
depends on more than one chunk's open ends, whatever the text's length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickframe.llm.rows import add_columns, tokenizer_path

CHUNK_CHARS = 65_536
TOKEN_LIMIT = 512
#: Transitions, words and pieces that a worker keeps of each before it starts afresh.
KEPT = 400_000
#: Longer words and pieces hardly come twice and are not kept.
KEPT_CHARS = 64

#: How the vocabulary's texts are split into words (the published pattern of the vocabulary).
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class WordTransducer:
    """Deterministic transducer from a word's bytes to its number of tokens."""

    ROOT = 0

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {left + right: (left, right) for left, right in merges}
        self.children: dict[int, int] = {}
        self.token_at: dict[int, bytes] = {}
        for token in [*(bytes([b]) for b in range(256)), *self.parts]:
            node = self.ROOT
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.token_at[node] = token
        self.inner = {key >> 8 for key in self.children}
        self.spines: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.forget()

    def forget(self) -> None:
        """Drop the compiled states."""
        self.adjacent: dict[tuple[bytes, bytes], bool] = {}
        self.states: dict[tuple, int] = {}
        self.contents: list[tuple] = []
        self.moves: dict[int, tuple[int, int]] = {}
        self.initial = self._state(((self.ROOT, b"", 0),))

    def _state(self, content: tuple) -> int:
        number = self.states.setdefault(content, len(self.contents))
        if number == len(self.contents):
            self.contents.append(content)
        return number

    def _spine(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The tokens at one edge (0 left, 1 right) while ``token`` is built, each with the rank that ends it."""
        key = (token, side)
        if key not in self.spines:
            spine, ends = [], float("inf")
            while True:
                spine.append((token, ends))
                if token not in self.parts:
                    break
                ends = self.ranks[self.parts[token]]
                token = self.parts[token][side]
            self.spines[key] = spine[::-1]
        return self.spines[key]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens beside each other are what their joint bytes encode to."""
        key = (left, right)
        known = self.adjacent.get(key)
        if known is None:
            ones, others, i, j = self._spine(left, 1), self._spine(right, 0), 0, 0
            while True:
                (one, one_ends), (other, other_ends) = ones[i], others[j]
                rank = self.ranks.get((one, other), float("inf"))
                if rank < one_ends and rank <= other_ends and rank < float("inf"):
                    known = False
                    break
                if one_ends == other_ends == float("inf"):
                    known = True
                    break
                if one_ends <= other_ends:
                    i += 1
                if other_ends <= one_ends:
                    j += 1
            self.adjacent[key] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition on ``byte``: next state and change of the count."""
        alive, found = [], None
        for node, last, behind in self.contents[state]:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:  # no longer token begins with the others, and fewer states differ without them
                alive.append((node, last, behind))
            token = self.token_at.get(node)
            if found is None and token is not None and (not last or self.stay_apart(last, token)):
                found = token, behind + 1
        token, change = found
        content = (*((node, last, behind - change) for node, last, behind in alive), (self.ROOT, token, 0))
        return self._state(content), change

    def _last_change(self, state: int, byte: int) -> int:
        """The change of the count on a word's last ``byte``, which needs no next state."""
        for node, last, behind in self.contents[state]:
            token = self.token_at.get(self.children.get(node << 8 | byte))
            if token is not None and (not last or self.stay_apart(last, token)):
                return behind + 1
        raise AssertionError("every byte is a token, and some token ends at each")

    def count(self, word: bytes) -> int:
        """Tokens of a word of at least one byte."""
        state, total, moves = self.initial, 0, self.moves
        for byte in word[:-1]:
            key = state << 8 | byte
            move = moves.get(key)
            if move is None:
                move = moves[key] = self._compile(state, byte)
            state, change = move
            total += change
        move = moves.get(state << 8 | word[-1])
        total += self._last_change(state, word[-1]) if move is None else move[1]
        if max(len(moves), len(self.adjacent)) > KEPT:
            self.forget()
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds to the count, whatever stands around it.

    ``head`` and ``tail`` belong to words that neighbours may complete; ``count`` is None
    where the chunk holds no certain boundary, and then all of it is ``head``.
    """

    head: str
    count: int | None = None
    tail: str = ""


class CompiledTokenizer:
    """Counts the tokens of whole texts as the vocabulary file's own library does."""

    def __init__(self, vocabulary: str):
        import regex

        spec = json.loads(vocabulary)
        letters = byte_letters()
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"])
        self.transducer = WordTransducer([tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs])
        self.words = regex.compile(WORDS).findall
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.boundary = regex.compile(r"(?<=\S)(?=\s)")
        self.last_boundary = regex.compile(r"(?r)(?<=\S)(?=\s)")
        # A space before another character always begins a word, and cutting there is much cheaper than finding all words.
        self.pieces = re.compile(r" (?=\S)").split
        self.known: dict[str, int] = {}
        self.known_pieces: dict[str, int] = {}

    def _word(self, word: str) -> int:
        return self._keep(self.known, word, self.transducer.count(word.encode()))

    @staticmethod
    def _keep(known: dict[str, int], key: str, count: int) -> int:
        if len(key) <= KEPT_CHARS:
            if len(known) >= KEPT:
                known.clear()
            known[key] = count
        return count

    def closed(self, text: str) -> int:
        """Tokens of a text that nothing continues on either side."""
        if self.special:
            parts = self.special.split(text)
            if len(parts) > 1:
                return len(parts) - 1 + sum(map(self._plain, parts))
        return self._plain(text)

    def _words(self, text: str) -> int:
        known, missing = self.known.get, self._word
        total = 0
        for word in self.words(text):
            total += known(word) or missing(word)
        return total

    def _piece(self, piece: str) -> int:
        return self._keep(self.known_pieces, piece, self._words(" " + piece))

    def _plain(self, text: str) -> int:
        first, *pieces = self.pieces(text)
        known, missing = self.known_pieces.get, self._piece
        total = self._words(first)
        for piece in pieces:
            total += known(piece) or missing(piece)
        return total

    def map_of(self, chunk: str) -> ChunkMap:
        first = self.boundary.search(chunk)
        if first is None:
            return ChunkMap(chunk)
        last = self.last_boundary.search(chunk)
        return ChunkMap(chunk[: first.start()], self.closed(chunk[first.start() : last.start()]), chunk[last.start() :])

    def join(self, one: ChunkMap, other: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together; associative."""
        between = self.map_of((one.head if one.count is None else one.tail) + other.head)
        if one.count is not None:  # what stands left of the gap is certain
            if between.count is None:
                if other.count is None:
                    return ChunkMap(one.head, one.count, between.head)
                return ChunkMap(one.head, one.count + self.closed(between.head) + other.count, other.tail)
            between = ChunkMap(one.head, one.count + self.closed(between.head) + between.count, between.tail)
        if other.count is None:
            return between
        if between.count is None:
            return ChunkMap(between.head, other.count, other.tail)
        return ChunkMap(between.head, between.count + self.closed(between.tail) + other.count, other.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if len(text) <= chunk_chars:
            return self.closed(text)
        maps = [self.map_of(text[at : at + chunk_chars]) for at in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            joined = [self.join(one, other) for one, other in zip(maps[::2], maps[1::2], strict=False)]
            maps = joined + maps[len(joined) * 2 :]
        whole = maps[0]
        return self.closed(whole.head) + (0 if whole.count is None else whole.count + self.closed(whole.tail))


@lru_cache(maxsize=1)
def worker_tokenizer(vocabulary: str) -> CompiledTokenizer:
    """The tokenizer of this Python worker, which keeps what it compiled from one task to the next."""
    return CompiledTokenizer(vocabulary)


def count_tokens(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the exact token count of each whole text.

    Null counts as an empty text, which has no tokens.  A special token's string inside a
    text is one token, as the library has it by default.  ``tokenizer`` is the path
    of a byte-level vocabulary file; it is read once and broadcast (its size doesn't
    depend on the data).
    """
    with open(tokenizer or tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Callable:
        compiled = worker_tokenizer(vocabulary.value)
        return lambda texts: [[compiled.count(x) if x else 0 for x in texts.to_pylist()]]

    return add_columns(docs, [F.col(text)], StructType([StructField("n_tokens", LongType())]), start)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 512 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
