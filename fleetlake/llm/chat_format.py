"""Formatting conversations as token sequences with a loss mask.

Every role and text is encoded by itself, and reserved ids are spliced in
between, so no text can ever produce a control token. The text form of the
same template writes the reserved ids as control strings; where those occur
inside a text they are escaped, reversibly, before it is encoded.

    ### role: text</turn>
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the public byte-level rank files split texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The control strings of the text form, in the order in which a turn has them.
CONTROL = ("### ", ": ", "</turn>\n")

def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` gives it back."""
    return re.sub(r"#(?=##)|<(?=/turn>)", r"\g<0>\\", text.replace("\\", "\\\\"))


def escape_role(role: str) -> str:
    return escape(role).replace(":", ":\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


@dataclass
class ChatTemplate:
    """Token ids of turns. ``ranks`` is a byte-level vocabulary; the three
    reserved ids follow its last id."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.reserved = np.arange(3) + max(self.ranks.values()) + 1

    def format(self, turns: list[tuple[str, str]], learn_from: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all turns, and a mask of the texts whose role is ``learn_from``."""
        start, middle, end = ([int(i)] for i in self.reserved)
        segments, learnt = [], []
        for role, text in turns:
            segments += [start, self.encoding.encode_ordinary(escape_role(role)), middle, self.encoding.encode_ordinary(escape(text)), end]
            learnt += [0, 0, 0, int(role == learn_from), 0]
        ends = np.cumsum([0, *map(len, segments)])
        # +1 where a learnt segment begins and -1 where it ends: its prefix sum is the mask.
        steps = np.zeros(ends[-1] + 1, np.int64)
        np.add.at(steps, ends[:-1], learnt)
        np.subtract.at(steps, ends[1:], learnt)
        return np.concatenate([np.asarray(s, np.int32) for s in [[], *segments]]), np.cumsum(steps)[:-1] > 0

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The turns that ``ids`` were made from."""
        start, middle, end = (np.flatnonzero(ids == i) for i in self.reserved)
        return [(self.text(ids[a + 1 : b]), self.text(ids[b + 1 : c])) for a, b, c in zip(start, middle, end, strict=True)]

    def learnt_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """The text of each run of the mask."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
        return [self.text(ids[a:b]) for a, b in edges.reshape(-1, 2)]

    def text(self, ids: np.ndarray) -> str:
        return unescape(self.encoding.decode(ids.tolist(), errors="strict"))

    def text_form(self, ids: np.ndarray) -> str:
        """The whole sequence with its control strings, escapes kept."""
        cuts = np.flatnonzero(ids >= self.reserved[0])
        parts, at = [], 0
        for cut in cuts:
            parts += [self.encoding.decode(ids[at:cut].tolist()), CONTROL[ids[cut] - self.reserved[0]]]
            at = cut + 1
        return "".join(parts)


def format_conversations(df: DataFrame, ranks: dict[bytes, int], learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``input_ids`` and ``loss_mask``.

    ``df`` has conv_id, turn, role and text; other columns are left out. The
    rows of a conversation follow ``turn``, nulls first, then role and text;
    repeated rows are turns like any other. Null roles and texts are empty,
    and rows with a null conv_id make one conversation. A conversation is one
    training example, so it must fit a task; conversations are spread by id.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("input_ids array<int>, loss_mask array<boolean>")
    def assemble(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        template = ChatTemplate(shared.value)
        for conversations in batches:
            made = [template.format([(t["role"], t["text"]) for t in turns], learn_from) for turns in conversations]
            yield pd.DataFrame({"input_ids": [m[0] for m in made], "loss_mask": [m[1] for m in made]})

    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    turns = df.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    made = turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), assemble("turns").alias("made"))
    return made.select("conv_id", "n_turns", "made.input_ids", "made.loss_mask")
