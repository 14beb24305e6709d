"""Chat formatting: whole conversations as text, with a loss mask aligned to tokens.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a newline.  The three
markers are tokens of their own, so no token spans a marker and the text beside it.
Inside roles and texts, ``<|`` gets a backslash in between (and ``<\\|`` one more), so
a text can't forge a marker and the original can be read back.

A conversation is encoded once, with the offsets of its tokens.  Turn spans and token
spans are both sorted, so binary search finds the tokens of each assistant text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tickframe.llm.rows import add_columns, tokenizer_path

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END) + "\n", re.DOTALL)
_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
_FORMATTED = StructType(
    [
        StructField("formatted", StringType()),
        StructField("token_ids", ArrayType(IntegerType())),
        StructField("loss_mask", ArrayType(IntegerType())),
        StructField("loss_spans", ArrayType(_SPAN)),
    ]
)
_READ_BACK = StructType(
    [
        StructField("n_turns", LongType()),
        StructField("turns_sha256", StringType()),
        StructField("loss_chars", LongType()),
        StructField("loss_sha256", StringType()),
        StructField("formatted_chars", LongType()),
    ]
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and the spans of the texts to be learned."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        begin = at + len(head)
        if role == TRAINED_ROLE:
            spans.append((begin, begin + len(body)))
        parts += [head, body, END, "\n"]
        at = begin + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def tokens_within(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[range]:
    """For each span, the indices of the tokens that overlap it; both lists are sorted."""
    starts, ends = [a for a, _ in offsets], [b for _, b in offsets]
    return [range(bisect_right(ends, a), bisect_left(starts, b)) if a < b else range(0) for a, b in spans]


def format_conversations(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per ``conv_id``: the formatted text, its tokens and the loss mask.

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows stay.
    A null role or text counts as empty.  ``loss_spans`` are the characters that the
    masked tokens cover, one span per assistant turn with any text.  A conversation
    is one text in the end and is put together in one task; the rows of different
    conversations never meet.
    """
    with open(tokenizer or tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = conversations.sparkSession.sparkContext.broadcast(file.read())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def start():
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(vocabulary.value)
        encoder.add_special_tokens([START, SEPARATOR, END])

        def build(turns):
            out = [], [], [], []
            for rows in turns.to_pylist():
                text, spans = render([(x["role"], x["text"]) for x in rows])
                encoded = encoder.encode(text, add_special_tokens=False)
                offsets = encoded.offsets  # a new list at each use
                mask, covered = [0] * len(encoded.ids), []
                for tokens in tokens_within(offsets, spans):
                    if tokens:
                        mask[tokens.start : tokens.stop] = [1] * len(tokens)
                        covered.append({"start": offsets[tokens[0]][0], "end": offsets[tokens[-1]][1]})
                for column, value in zip(out, (text, encoded.ids, mask, covered), strict=True):
                    column.append(value)
            return out

        return build

    return add_columns(whole, [F.col("turns")], _FORMATTED, start).drop("turns")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text and loss mask."""

    def start():
        def read(texts, masked):
            rows = []
            for text, spans in zip(texts.to_pylist(), masked.to_pylist(), strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[x["start"] : x["end"]]) for x in spans)
                turns_hash = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                rows.append((len(turns), turns_hash.hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            return list(zip(*rows, strict=True)) if rows else [[]] * len(_READ_BACK)

        return read

    formatted = format_conversations(conversations)
    return add_columns(formatted, [F.col("formatted"), F.col("loss_spans")], _READ_BACK, start).select("conv_id", *_READ_BACK.names)
