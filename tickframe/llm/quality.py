"""Quality classifier: perplexity under a Kneser-Ney model of trusted text, and repetition.

The model is an interpolated word bigram model with modified Kneser-Ney discounts, counted over
all trusted documents.  Neither its counts nor the documents' bigrams have to fit one machine:

1. Words become numbers below ``WORDS``, by a hash that includes their language.  What the model
   knows of single words (continuation counts and back-off weights) is therefore a table of fixed size.
2. Bigrams of trusted documents are counted in shards.  Each document's distinct bigrams are dealt to
   the same shards, where they meet their counts.  A bigram travels once, and so does the sum that a shard
   gives back for a document, so the volume follows the text.
3. What a trusted document has added to the counts of its bigrams is taken off again, so that it
   is judged like a text that the model has not seen.
4. A document's perplexity is high if its words are strange.  Ordinary words repeated over and
   over are not, but few of their bigrams are distinct.  The trusted documents' quantiles in
   each language say how high the one and how low the other may be.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.near_duplicates import _only
from tickframe.llm.rows import _pieces, other_columns, written
from tickframe.session import ship_package

#: A language with fewer trusted documents shares a model, learned from every language, with others like it.
LANGUAGE_DOCUMENTS = 20
#: A document passes up to this quantile of the trusted documents' perplexity, times a margin, and
#: down to the opposite quantile of their share of distinct bigrams, divided by another.
QUANTILE, MARGIN, REPEAT_MARGIN = 0.995, 1.5, 1.25
#: Words of average text that each document starts with, so that a few odd words don't decide.
PRIOR_WORDS = 20
#: Size of the vocabulary that words are hashed to.
WORD_BITS = 22
WORDS = 1 << WORD_BITS
#: Trusted characters whose bigrams a shard counts.
SHARD_CHARS, LEAST_SHARDS = 16_000_000, 16
#: Documents are dealt to the shards a part at a time, so that shuffle files hold only a part of their bigrams.
PARTS = 16
ANY = ""

_MIX = np.uint64(0x9E3779B97F4A7C15)


def bigrams_of(text: str, language: str) -> np.ndarray:
    """A number for each word with the word before it; the first word follows an empty one."""
    words = [b"", *text.encode("utf-8", "surrogatepass").split()]
    seed = np.uint64(xxhash.xxh3_64_intdigest(language.encode()))
    hashes = (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) ^ seed) * _MIX
    numbers = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return numbers[:-1] * WORDS + numbers[1:]


def packed(bigrams: np.ndarray) -> bytes:
    """Six bytes for each bigram: first the lowest bytes of all, last the highest, which compress well where bigrams are sorted."""
    return bigrams.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(data, np.uint8).reshape(6, -1).T
    return whole.view("<i8").ravel()


def _by_shard(bigrams: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the bigrams of each shard."""
    shard = ((bigrams.view(np.uint64) * _MIX >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        yield i, order[bounds[i] : bounds[i + 1]]


def count_bigrams(docs: DataFrame, shards: int) -> DataFrame:
    """How often each bigram occurs in ``docs`` (language, text): a row per shard, its bigrams sorted."""

    def count(batches):
        for batch in _pieces(batches):
            found = [bigrams_of(text, language) for language, text in zip(*(x.to_pylist() for x in batch.columns), strict=True)]
            bigrams, counts = np.unique(np.concatenate(found), return_counts=True)
            rows = [(i, packed(bigrams[at]), counts[at].astype(np.uint32).tobytes()) for i, at in _by_shard(bigrams, shards)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["shard", "bigrams", "counts"])

    def add(table):
        bigrams = np.concatenate([unpacked(x) for x in table["bigrams"].to_pylist()])
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).astype(np.int64)
        order = np.argsort(bigrams)
        bigrams = bigrams[order]
        starts = np.flatnonzero(np.concatenate([[True], bigrams[1:] != bigrams[:-1]]))
        sums = np.add.reduceat(counts[order], starts)
        return pa.table({"shard": table["shard"][:1], "bigrams": [packed(bigrams[starts])], "counts": [sums.astype(np.uint32).tobytes()]})

    schema = "shard long, bigrams binary, counts binary"
    return docs.select("language", "text").mapInArrow(count, schema).groupBy("shard").applyInArrow(add, schema)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many n-grams occur 1, 2, 3 and 4 times.

    Where one of these numbers is 0, as in small texts, the discount is the same share of each count.
    """
    n1, n2, n3, n4 = (float(x) for x in counts_of_counts)
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


class WordTable:
    """What the model knows of single words, by their number.

    ``follows`` is a word's probability by the number of words it follows, ``total`` how often it is
    followed by any, and ``spared`` what discounts take off from the counts of what follows it.
    """

    def __init__(self, words: np.ndarray, total: np.ndarray, spared: np.ndarray, continued: np.ndarray, taken: np.ndarray):
        self.taken = taken
        order = np.argsort(words)
        columns = np.diff(words[order], prepend=0).astype(np.int32), total[order].astype(np.float32), spared[order].astype(np.float32), continued[order].astype(np.int32)
        self.known = *columns, taken
        self.total, self.spared, self.follows = (np.zeros(WORDS, np.float32) for _ in range(3))
        self.total[words], self.spared[words] = total, spared
        kinds = max(continued.sum(), 1)
        less = discounts(np.bincount(np.minimum(continued, 5), minlength=6)[1:5])[np.minimum(continued, 3)]
        self.follows[words] = (continued - less) / kinds
        self.any = (less.sum() / kinds if len(words) else 1.0) / WORDS
        self.follows += self.any

    def __reduce__(self) -> tuple:
        """Sends only words that occur, compressed, as every executor keeps a copy on its disk."""
        return WordTable.restored, (zlib.compress(pickle.dumps(self.known), 1),)

    @classmethod
    def restored(cls, data: bytes) -> WordTable:
        steps, *columns = pickle.loads(zlib.decompress(data))
        return cls(np.cumsum(steps), *columns)

    def unseen(self, before: np.ndarray, word: np.ndarray, own_before: np.ndarray | int = 0, own_word: np.ndarray | int = 0) -> np.ndarray:
        """Logarithms of the probabilities of bigrams that don't occur.

        Words that are followed by others no more often than the own numbers say count as new.
        """
        known = self.total[before] > own_before
        follows = np.where(self.total[word] >= own_word + (np.asarray(own_word) > 0), self.follows[word], self.any)
        return np.log(np.where(known, self.spared[before] / np.where(known, self.total[before], 1), 1)) + np.log(follows)

    def gain(self, before: np.ndarray, word: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What it adds to these logarithms that bigrams occur ``counts`` times."""
        left = counts - self.taken[np.minimum(counts, 3)]
        return np.log1p(np.where(counts > 0, left / (np.maximum(self.spared[before], 1e-9) * self.follows[word]), 0))


def word_table(model: DataFrame) -> WordTable:
    """Sums over the bigrams of all shards, at most ``WORDS`` rows of which come to the Spark driver."""

    def kinds(batches):
        for batch in batches:
            found = sum(np.bincount(np.minimum(np.frombuffer(x, np.uint32), 5), minlength=6) for x in batch["counts"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in found[1:5]], ["n1", "n2", "n3", "n4"])

    row = model.select("counts").mapInArrow(kinds, "n1 long, n2 long, n3 long, n4 long").agg(*[F.sum(f"n{i}") for i in range(1, 5)]).first()
    taken = discounts(np.array([x or 0 for x in row]))

    def stats(batches):
        for batch in batches:
            for bigrams, counts in zip(*(batch[name].to_pylist() for name in ("bigrams", "counts")), strict=True):
                before, word = np.divmod(unpacked(bigrams), WORDS)
                counts = np.frombuffer(counts, np.uint32)
                words, at = np.unique(np.concatenate([before, word]), return_inverse=True)
                first, second = at[: len(before)], at[len(before) :]
                sums = [np.bincount(first, x, len(words)) for x in (counts, taken[np.minimum(counts, 3)])]
                columns = [words, *sums, np.bincount(second, minlength=len(words))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "total", "spared", "continued"])

    rows = model.mapInArrow(stats, "word long, total double, spared double, continued long").groupBy("word")
    table = rows.agg(*[F.sum(name).alias(name) for name in ("total", "spared", "continued")]).toArrow()
    return WordTable(*(table[name].to_numpy() for name in table.column_names), taken)


def score_documents(docs: DataFrame, model: DataFrame, known_words: Broadcast[WordTable], shards: int) -> DataFrame:
    """Per document of ``docs`` (key, language, text) with words: their number, its distinct bigrams and its surprise.

    ``surprise`` is the negative logarithm of the text's probability, and ``surprise_unseen`` what it
    is if the document's own words and bigrams are taken off the counts.
    """
    names = ["shard", "piece", "owners", "bigrams", "own", "keys", "sums"]

    def deal(batches):
        table, piece = known_words.value, TaskContext.get().partitionId() << 32
        for whole in _pieces(batches):
            for start in range(0, whole.num_rows, 1 << 16):
                keys, *columns = whole.slice(start, 1 << 16).columns
                texts = [bigrams_of(text, language) for language, text in zip(*(x.to_pylist() for x in columns), strict=True)]
                found = [np.unique(x, return_counts=True) for x in texts]
                bigrams, own = (np.concatenate(x) for x in zip(*found, strict=True))
                pairs = np.array([len(x) for x, _ in found])
                owners = np.repeat(np.arange(len(found)), pairs)
                before, word = np.divmod(bigrams, WORDS)
                histories, at = np.unique(owners * WORDS + before, return_inverse=True)
                times = np.bincount(at, own)
                there = np.minimum(np.searchsorted(histories, owners * WORDS + word), max(len(histories) - 1, 0))
                own_word = np.where(histories[there] == owners * WORDS + word, times[there], 0) if len(own) else own
                bases = [np.bincount(owners, -own * table.unseen(before, word, *x), len(found)) for x in ((), (times[at], own_word))]
                sums = np.stack([[len(x) for x in texts], pairs, *bases])
                rows = [(piece % shards, piece, b"", b"", b"", keys.to_numpy().tobytes(), sums.tobytes())]
                while len(own):  # a byte holds up to 255 occurrences; more go in several
                    some = np.minimum(own, 255)
                    for i, at in _by_shard(bigrams, shards):
                        data = owners[at].astype(np.uint16), some[at].astype(np.uint8)
                        rows.append((i, piece, data[0].tobytes(), packed(bigrams[at]), data[1].tobytes(), b"", b""))
                    more = own > 255
                    bigrams, own, owners = bigrams[more], (own - some)[more], owners[more]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)
                piece += 1

    def meet(dealt, counted):
        table = known_words.value
        known, counts = np.zeros(1, np.int64), np.zeros(1, np.int64)
        if counted.num_rows:
            known, counts = unpacked(counted["bigrams"][0].as_py()), np.frombuffer(counted["counts"][0].as_py(), np.uint32).astype(np.int64)
        owners, gains = [], []
        for row in range(dealt.num_rows):
            bigrams = unpacked(dealt["bigrams"][row].as_py())
            at = np.minimum(np.searchsorted(known, bigrams), len(known) - 1)
            own = np.frombuffer(dealt["own"][row].as_py(), np.uint8).astype(np.int64)
            seen = np.where(known[at] == bigrams, counts[at], 0)
            words = np.divmod(bigrams, WORDS)
            owner, where = np.unique(np.frombuffer(dealt["owners"][row].as_py(), np.uint16), return_inverse=True)
            added = [np.bincount(where, own * table.gain(*words, x), len(owner)) for x in (seen, np.maximum(seen - own, 0))]
            owners.append(owner.tobytes())
            gains.append(np.stack(added, axis=1).astype(np.float32).tobytes())
        return pa.table([dealt["piece"], pa.array(owners, pa.binary()), pa.array(gains, pa.binary()), dealt["keys"], dealt["sums"]], ["piece", "owners", "gains", "keys", "sums"])

    def add(table):
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
        words, pairs, surprise, unseen = np.frombuffer(b"".join(table["sums"].to_pylist()), np.float64).reshape(4, -1)
        owners, gains = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("owners", np.uint16), ("gains", np.float32)))
        less, less_unseen = (np.bincount(owners, x, len(keys)) for x in gains.reshape(-1, 2).T)
        return pa.table({"key": keys, "words": words, "pairs": pairs, "surprise": surprise - less, "surprise_unseen": unseen - less_unseen})

    binaries = ", ".join(f"{name} binary" for name in names[2:])
    dealt = docs.select("key", "language", "text").mapInArrow(deal, f"shard long, piece long, {binaries}")
    met = dealt.groupBy("shard").cogroup(model.groupBy("shard")).applyInArrow(meet, "piece long, owners binary, gains binary, keys binary, sums binary")
    sums = ("words", "pairs", "surprise", "surprise_unseen")
    scores = met.groupBy("piece").applyInArrow(add, f"key long, {', '.join(f'{name} double' for name in sums)}")
    return scores.groupBy("key").agg(*[F.sum(name).alias(name) for name in sums]).where("words > 0")


def _perplexity() -> Column:
    """From a document's sums and its language's ``mean`` surprise of a word."""
    return F.exp((F.col("surprise") + PRIOR_WORDS * F.col("mean")) / (F.col("words") + PRIOR_WORDS))


def _distinct_share() -> Column:
    return (F.col("pairs") + PRIOR_WORDS) / (F.col("words") + PRIOR_WORDS)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    lang: str = "lang",
    doc_id: str = "doc_id",
    quantile: float = QUANTILE,
    margin: float = MARGIN,
) -> DataFrame:
    """``docs`` with ``perplexity``, ``highest`` (what passes in its language) and ``accepted``.

    Trusted documents are those that ``labels`` (doc_id, quality, toxic) calls good and not
    toxic.  A document is accepted if its perplexity passes and it doesn't repeat itself more
    than trusted ones do.  Languages that are null or rare share one model and its thresholds.
    Texts without words have their language's average perplexity and pass.  Where no document is
    trusted, ``highest`` is null and everything passes.  Rows that repeat an id are judged as one text.
    """
    ship_package(docs.sparkSession)
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").alias("id")).where("id is not null").distinct()
    key = F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))
    known = docs.select(F.col(doc_id).alias("id"), key.alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("text is not null")

    sizes = known.select("id", "key", "lang", F.char_length("text").alias("chars"))
    learned = written(sizes.join(trusted, "id", "left_semi"), "trusted-documents")
    common = learned.where("lang is not null").groupBy("lang").count().where(F.col("count") >= LANGUAGE_DOCUMENTS)
    own = F.broadcast(written(common.select("lang", F.col("lang").alias("language")), "languages"))

    def with_language(rows: DataFrame) -> DataFrame:
        return rows.join(own, "lang", "left").withColumn("language", F.coalesce("language", F.lit(ANY)))

    learned = with_language(learned)
    trusted_chars = learned.agg(F.sum("chars")).first()[0] or 0
    shards = max(LEAST_SHARDS, trusted_chars // SHARD_CHARS)
    texts = with_language(_only(known, trusted))
    if not learned.where(F.col("language") == ANY).isEmpty():
        texts = texts.withColumn("language", F.explode(F.array_distinct(F.array("language", F.lit(ANY)))))
    model = written(count_bigrams(texts, shards), "bigram-counts")
    words = docs.sparkSession.sparkContext.broadcast(word_table(model))
    scores = None
    for part in range(PARTS):
        docs.sparkSession.sparkContext._jvm.System.gc()  # lets go of the shuffle files of the part before
        some = with_language(known.where(F.pmod("key", F.lit(PARTS)) == part))
        found = written(score_documents(some, model, words, shards), "document-scores")
        scores = found if scores is None else scores.unionByName(found)
    flags = learned.select("key", "language").dropDuplicates(["key"])
    surprise = F.when(F.col("language").isNull(), F.col("surprise")).otherwise(F.col("surprise_unseen"))
    scores = written(scores.join(flags, "key", "left").withColumn("surprise", surprise).drop("surprise_unseen"), "scores")

    judges = scores.where("language is not null")
    means = judges.groupBy("language").agg((F.sum("surprise") / F.sum("words")).alias("mean"))
    limits = judges.join(F.broadcast(means), "language").groupBy("language", "mean").agg(
        (F.percentile_approx(_perplexity(), quantile, 10_000) * margin).alias("highest"),
        (F.percentile_approx(_distinct_share(), 1 - quantile, 10_000) / REPEAT_MARGIN).alias("least_distinct"),
    )
    limits = F.broadcast(written(limits, "limits").withColumnRenamed("language", "_language"))

    added = ["perplexity", "highest", "accepted"]
    kept = other_columns(docs, added)
    rows = docs.select(F.struct(*kept).alias("row"), key.alias("key"), F.col(lang).alias("lang"))
    judged = with_language(rows).join(scores.drop("language"), "key", "left").join(limits, F.col("language") == F.col("_language"), "left")
    judged = judged.fillna(0.0, ["words", "pairs", "surprise"]).withColumn("perplexity", F.coalesce(_perplexity(), F.lit(1.0)))
    accepted = (F.col("perplexity") <= F.col("highest")) & (_distinct_share() >= F.col("least_distinct"))
    return judged.withColumn("accepted", F.coalesce(accepted, F.lit(True)) | (F.col("words") == 0)).select("row.*", *added)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its perplexity, the highest that passes in its language, and whether it is accepted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    judged = classify_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", "lang", "perplexity", "highest", "accepted")
