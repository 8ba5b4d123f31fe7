"""Counting the tokens of texts for a sentence-piece vocabulary.

Merges of such a vocabulary never cross from a word into the blank before the
next one, so a text falls into pre-tokens (a word with the blanks before it)
that can be counted one by one. Most pre-tokens are vocabulary strings that
encode alone as one token; those are proven once, on the driver, and counted
by looking them up. Only the rest is merged by the tokenizer, and remembered
for the next time it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import small_batches

# A word with the blanks before it, blanks alone, or a line feed.
PRE_TOKENS = re.compile(r" *[^ \n]+| +|\n")

# Letters of a pre-token whose count is remembered, which bounds a worker's memory.
LONGEST_KEPT = 32

# How sentence-piece vocabularies write a blank.
BLANK = "▁"


class PreTokenCounts(dict):
    """Tokens of each pre-token: whole tokens from the start, others when
    they are first asked for. Above ``max_entries``, learnt entries go. Those
    of more than LONGEST_KEPT letters, which seldom come again, never stay."""

    def __init__(self, model: bytes, whole: list[str], max_entries: int = 500_000) -> None:
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.max_entries = whole, max_entries + len(whole)
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, unit: str) -> int:
        if len(unit) > LONGEST_KEPT:
            return encoded_length(self.tokenizer, unit)
        if len(self) >= self.max_entries:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[unit] = n = encoded_length(self.tokenizer, unit)
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text; the tokenizer puts a blank before it."""
        return sum(map(self.__getitem__, PRE_TOKENS.findall(f" {text.replace(BLANK, ' ')}"))) if text else 0


def encoded_length(tokenizer: sentencepiece.SentencePieceProcessor, unit: str) -> int:
    """Tokens of one pre-token inside a text. The tokenizer adds a blank in
    front: it stands for the unit's own, or else a line feed shields the unit
    from it, and both are taken off again."""
    if unit.startswith(" "):
        return len(tokenizer.encode(unit[1:])) if len(unit) > 1 else 1
    return len(tokenizer.encode(f"\n{unit}")) - 2


def pieces(model: bytes) -> list[str]:
    """The vocabulary's ordinary strings, as it writes them."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size()) if not (tokenizer.is_control(i) or tokenizer.is_unknown(i) or tokenizer.is_byte(i))]


def whole_tokens(model: bytes) -> list[str]:
    """Vocabulary strings that are pre-tokens and encode alone as one token.

    Raises if the vocabulary has a string that spans two pre-tokens, or a
    normaliser that changes texts: counting by pre-token would then be wrong.
    """
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    units = [p.replace(BLANK, " ") for p in pieces(model)]
    if split := [p for p in units if len(PRE_TOKENS.findall(p)) != 1]:
        raise ValueError(f"vocabulary strings span pre-tokens: {split[:5]}")
    if tokenizer.normalize("ﬁ  A　\n ") != f"{BLANK}ﬁ{BLANK * 2}A　\n{BLANK}":
        raise ValueError("the vocabulary's normaliser changes texts")
    return [p for p in units if encoded_length(tokenizer, p) == 1]


def count_tokens(df: DataFrame, model: bytes, text_col: str = "text", to: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of each whole text in column ``to``.

    ``model`` is the content of a ``.model`` file. No begin, end or other
    special token is added, and their names inside a text are ordinary text.
    Null and empty texts have no tokens. A column named ``to`` is replaced.
    """
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PreTokenCounts(*shared.value)
        for texts in batches:
            yield texts.map(counts.count).astype("int64")

    return df.withColumn(to, count(F.coalesce(F.col(text_col), F.lit(""))))
