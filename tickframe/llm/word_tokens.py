"""Encoding and decoding with a word-level byte-pair vocabulary, by a table of distinct words.

Texts repeat a small part of their words again and again.  One job splits all texts and
counts the distinct words; each word of the table is encoded once; a second pass joins the
ids back by each word's position.  The table is broadcast, so it holds the most frequent
words up to a fixed number; a rarer word is encoded at its own position.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tickframe.llm.rows import add_columns, sha256_hex, tokenizer_path, written
from tickframe.llm.token_counts import byte_letters
from tickframe.session import ship_package

#: Words of the broadcast table, about 15 MB in a Python worker.
TABLE_WORDS = 100_000
#: Distinct words that a task of the counting job holds before it passes them on.
PENDING_WORDS = 300_000

#: How the vocabulary's texts are split into words: its published pattern, with the most frequent kind of word first.
WORDS = r"\p{L}+|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+"


class WordSplitter:
    """Splits texts into the words that the vocabulary encodes one by one."""

    def __init__(self, vocabulary: str):
        import regex
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(vocabulary)
        self.special = {token["content"]: token["id"] for token in json.loads(vocabulary)["added_tokens"]}
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.words_in = regex.compile(WORDS).findall
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def _normal(self, text: str) -> str:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.encoder.normalizer.normalize_str(text)
        return text.lower()  # all that normalisation does to such characters, as white space goes anyway

    def split(self, text: str) -> list[str]:
        """The words in order; a special token's string stands for itself."""
        if "<|" not in text:
            return self.words_in(self._normal(text))
        parts = self.between(text)
        return list(chain.from_iterable([x] if i % 2 else self.words_in(self._normal(x)) for i, x in enumerate(parts)))

    def encode(self, word: str) -> list[int]:
        """The ids of one word."""
        if word in self.special:
            return [self.special[word]]
        letters = word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.encoder.model.tokenize(letters)]


def distinct_words(docs: DataFrame, text: str, vocabulary) -> DataFrame:
    """Every distinct ``word`` of the texts and its number of occurrences ``n``."""

    def count(batches):
        splitter, seen = WordSplitter(vocabulary.value), Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(splitter.split(text.as_py()))
                if len(seen) >= PENDING_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(words: DataFrame, size: int) -> DataFrame:
    """The words that occur again and most often, at most ``size``; words equally frequent stay or go together."""
    words = written(words.where("n > 1"), "distinct-words")
    so_far = F.sum("words").over(Window.orderBy(F.desc("n")))
    counts = words.groupBy("n").agg(F.count("*").alias("words"))
    least = counts.withColumn("so_far", so_far).where(F.col("so_far") <= size).agg(F.min("n")).first()[0]
    return words.where(F.col("n") >= least) if least is not None else words.limit(0)


class PackedIds(dict):
    """The ids of each word as 32-bit numbers in a row; a word outside the table is encoded when asked for."""

    def __init__(self, table: dict[str, bytes], splitter: WordSplitter):
        super().__init__(table)
        self.splitter = splitter

    def __missing__(self, word: str) -> bytes:
        return array("i", self.splitter.encode(word)).tobytes()

    def of_texts(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of whole texts, which are at least one."""
        rows = [b"".join(map(self.__getitem__, self.splitter.split(text))) if text else b"" for text in texts]
        ends = np.cumsum([0, *map(len, rows)]) // 4
        ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


def join_pieces(rows: pa.ListArray, pieces: pa.StringArray) -> pa.StringArray:
    """For each list of ids their pieces, a space apart; ids without a piece add nothing."""
    ids = rows.flatten().fill_null(-1).to_numpy()
    known = (ids >= 0) & (ids < len(pieces))
    ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
    ends = np.concatenate([[0], np.cumsum(known)])[ends]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(pa.array(ids[known]))), " ")


def encode_texts(docs: DataFrame, text: str = "text", tokenizer: str | None = None, table_words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text, without added special tokens.

    Null counts as an empty text, which has no ids.  Special tokens' strings inside a
    text become their ids, as the library has it by default.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer or tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def start_words():
        splitter = WordSplitter(vocabulary.value)
        return lambda words: [[splitter.encode(word) for word in words.to_pylist()]]

    ids = StructType([StructField("token_ids", ArrayType(IntegerType()))])
    frequent = most_frequent(distinct_words(docs, text, vocabulary), table_words)
    encoded = add_columns(frequent, [F.col("word")], ids, start_words)
    table = spark.sparkContext.broadcast({row["word"]: array("i", row["token_ids"]).tobytes() for row in encoded.toLocalIterator()})

    def start_texts():
        known = PackedIds(table.value, WordSplitter(vocabulary.value))
        return lambda texts: [known.of_texts(texts.to_pylist())]

    return add_columns(docs, [F.col(text)], ids, start_texts)


def decode_ids(docs: DataFrame, ids: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``: each id joined to its piece of the vocabulary, pieces a space apart.

    The vocabulary file has no decoder of its own, for which the library joins pieces so;
    ``</w>`` ends a word.  Null counts as no ids; an id outside the vocabulary adds nothing.
    """
    with open(tokenizer or tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        spec = json.load(file)
    pieces = {number: piece for piece, number in spec["model"]["vocab"].items()}
    pieces |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    vocabulary = docs.sparkSession.sparkContext.broadcast([pieces[number] for number in range(len(pieces))])

    def start():
        table = pa.array(vocabulary.value)
        return lambda rows: [join_pieces(rows, table)]

    return add_columns(docs, [F.col(ids)], StructType([StructField("decoded", StringType())]), start)


def document_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number and digest of its ids, and digest of the text decoded from them.

    The ids become a table before they are decoded, so that no task needs a Python worker for each way.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = written(encode_texts(docs).select("doc_id", "token_ids"), "token-ids")
    return decode_ids(encoded).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256_hex(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256_hex(F.col("decoded")).alias("decoded_sha256"),
    )
