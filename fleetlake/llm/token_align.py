"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes into tokens. Bytes where tokens of both end
cut them into groups, and two tokens are linked where their bytes overlap. The
token ends of either side are sorted, so they are merged: binary searches on
the diagonals of the merge cut it into pieces of equal work, each piece gives
out its overlaps on its own, and groups that cross pieces are stitched by
running counts of the groups before.

Neither tokenizer joins a word to the blank after it, so a text falls into
units (blanks and a word) that can be aligned once and looked up afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.token_count import BLANK, whole_tokens
from fleetlake.llm.words import small_batches, with_fields
from fleetlake.session import materialize, run_folder

# Blanks and what follows up to the next blank; a unit ends before a blank only
# if its last character is no white space.
UNITS = re.compile(r" +[^ ]*(?:(?<=\s) +[^ ]*)*")

# How tokenizer files name byte-level BPE, and the words that it never joins.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters that a tokenizer gets at a time, and token ends of a piece of a merge.
TEXT_AT_ONCE = 100_000
PIECE = 1 << 15


@dataclass
class ByteLevelTokens:
    """A byte-level BPE tokenizer from the text of its ``.json`` file.

    Its merges must be numbered like the tokens that they make. Then merging
    the neighbours that make the smallest token first is the same, which
    ``tiktoken`` does much faster than the file's own library.
    """

    definition: str

    @cached_property
    def tokens(self) -> list[bytes]:
        """Each token's bytes. The vocabulary writes printable Latin-1
        characters for themselves, and other bytes from U+0100 on."""
        parts = json.loads(self.definition)
        vocabulary = parts["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["model"]["merges"]]
        if parts["normalizer"] or parts["pre_tokenizer"] != BYTE_LEVEL or merged != list(range(256, 256 + len(merged))):
            raise ValueError("the tokenizer is not plain byte-level BPE")
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        by_id = sorted(vocabulary, key=vocabulary.__getitem__)[: 256 + len(merged)]
        return [bytes(map(byte_of.__getitem__, token)) for token in by_id]

    @cached_property
    def tokenizer(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(self.tokens)}, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_ordinary(text)


@dataclass
class PieceTokens:
    """A sentence-piece tokenizer from the content of its ``.model`` file."""

    model: bytes

    @cached_property
    def tokenizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> list[bytes]:
        """Each token's bytes; single bytes are written as <0xHH>."""
        t = self.tokenizer
        written = [(i, t.id_to_piece(i)) for i in range(t.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if t.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in written]

    def encode(self, text: str) -> list[int]:
        """Tokens of a text that begins with a blank. The tokenizer adds it,
        but not to nothing."""
        return self.tokenizer.encode(text[1:]) if len(text) > 1 else [self.tokenizer.piece_to_id(BLANK)]


def merge_splits(a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the ``diagonals`` smallest ends are of ``a_ends``; of equal
    ends those of ``a_ends`` come first."""
    low, high = np.maximum(diagonals - len(b_ends), 0), np.minimum(diagonals, len(a_ends))
    while (low < high).any():
        middle = (low + high) // 2
        more = (low < high) & (a_ends[np.minimum(middle, len(a_ends) - 1)] <= b_ends[np.clip(diagonals - middle - 1, 0, len(b_ends) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(more, high, np.minimum(high, middle))
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The overlapping tokens of two ways to cut the same bytes, by piece of
    the merge: both tokens' numbers, and the number of their group."""
    diagonals = np.append(np.arange(0, len(a_ends) + len(b_ends), piece), len(a_ends) + len(b_ends))
    splits = merge_splits(a_ends, b_ends, diagonals)
    groups = 0
    for (a0, a1), (b0, b1) in zip(pairwise(splits), pairwise(diagonals - splits), strict=True):
        # A stable sort merges the two sorted runs. An end of both sides counts
        # once, also if the piece before had it.
        ends = np.sort(np.concatenate([a_ends[a0:a1], b_ends[b0:b1]]), kind="stable")
        ends = ends[np.diff(ends, prepend=a_ends[a0 - 1] if a0 else 0) > 0]
        a, b = a0 + np.searchsorted(a_ends[a0:a1], ends), b0 + np.searchsorted(b_ends[b0:b1], ends)
        closed = np.append(0, np.cumsum((a_ends[a] == ends) & (b_ends[b] == ends)))
        yield a, b, groups + closed[:-1]
        groups += int(closed[-1])


# An aligned unit: the numbers of tokens of either side, groups as text, and linked pairs.
Unit = tuple[int, int, str, bytes]


class Alignments(dict):
    """The alignment of each unit, made when it is first asked for; None where
    a tokenizer does not give back the unit's bytes. Units that were not used
    while ``max_entries`` new ones came are forgotten, long ones at once."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens, max_entries: int = 150_000, longest: int = 100) -> None:
        super().__init__()
        self.a, self.b, self.max_entries, self.longest = a, b, max_entries, longest
        self.older: dict[str, Unit | None] = {}
        self.pair_type = pair_type(a, b)
        # Ids as text with what may follow them: another id, or the end of their side.
        self.a_texts, self.b_texts = (np.array([f"{i}{end}" for end in ends for i in range(len(side.tokens))], object) for side, ends in ((a, ",|"), (b, ",;")))
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side.tokens]) for side in (a, b))

    def learn(self, units: set[str]) -> None:
        """Makes sure that all ``units`` are there."""
        if len(self) > self.max_entries:
            self.older = dict(self)
            self.clear()
        new = []
        for unit in units - self.keys():
            if unit in self.older:
                self[unit] = self.older[unit]
            else:
                new.append(unit)
        part, size = [], 0
        for unit in new:
            if unit[-1].isspace():
                # The blank of a unit behind it would join its last token.
                self.update(zip([unit], self.align([unit])))
                continue
            part.append(unit)
            size += len(unit)
            if size >= TEXT_AT_ONCE:
                self.update(zip(part, self.align(part)))
                part, size = [], 0
        self.update(zip(part, self.align(part)))

    def forget_long(self, units: set[str]) -> None:
        for unit in units:
            if len(unit) > self.longest:
                del self[unit]

    def align(self, units: list[str]) -> list[Unit | None]:
        """The alignments of ``units``, which may stand side by side in a text."""
        if not units:
            return []
        text = "".join(units)
        a, b = np.array(self.a.encode(text)), np.array(self.b.encode(text))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.cumsum([len(u.encode()) for u in units])
        # Neither tokenizer changes text but by taking the sign for a blank as one, which is shorter.
        if not a_ends[-1] == b_ends[-1] == ends[-1]:
            middle = len(units) // 2
            return [*self.align(units[:middle]), *self.align(units[middle:])] if middle else [None]
        links = [np.concatenate(column) for column in zip(*overlaps(a_ends, b_ends), strict=True)]
        pairs = (a[links[0]].astype(self.pair_type) * len(self.b.tokens) + b[links[1]]).astype(self.pair_type)
        # Each token's group; a token's place among all is behind the tokens of earlier groups.
        a_group, b_group = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
        a_group[links[0]], b_group[links[1]] = links[2], links[2]
        texts = np.empty(len(a) + len(b), object)
        texts[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.a_texts[a + len(self.a.tokens) * np.append(np.diff(a_group) > 0, True)]
        texts[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = self.b_texts[b + len(self.b.tokens) * np.append(np.diff(b_group) > 0, True)]
        a_cuts, b_cuts = (np.append(0, np.searchsorted(side, ends, "right")) for side in (a_ends, b_ends))
        link_cuts = np.append(0, np.searchsorted(links[0], a_cuts[1:]))
        texts, linked, bytes_cuts = texts.tolist(), pairs.tobytes(), (link_cuts * pairs.itemsize).tolist()
        groups = ["".join(texts[i:j])[:-1] for i, j in pairwise((a_cuts + b_cuts).tolist())]
        return list(zip(np.diff(a_cuts).tolist(), np.diff(b_cuts).tolist(), groups, [linked[i:j] for i, j in pairwise(bytes_cuts)], strict=True))


def pair_type(a: ByteLevelTokens, b: PieceTokens) -> np.dtype:
    """The type of a pair's number: a's id times the size of b's vocabulary, and b's id."""
    return np.dtype("<u4" if len(a.tokens) * len(b.tokens) <= 1 << 32 else "<u8")


def align_tokens(df: DataFrame, a: ByteLevelTokens, b: PieceTokens, text_col: str = "text") -> DataFrame:
    """``df`` with the alignment of each whole text, with a blank before it.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    overlapping pairs. ``groups`` writes the groups as ``a1,a2|b1;a3|b2,b3``,
    and ``pairs`` holds the linked pairs as numbers (see ``pair_type``).
    Special tokens' names inside a text are ordinary text. Texts that are null
    or empty, or that a tokenizer does not give back byte by byte, have no
    tokens: counts are 0, ``groups`` and ``pairs`` empty. Columns of ``df``
    with these names are replaced; all rows stay.
    """
    small_batches(df.sparkSession)
    whole_tokens(b.model)  # raises if blanks and words can share a token
    shared = df.sparkSession.sparkContext.broadcast((a.definition, b.model))
    nothing = (0, 0, 0, 0, "", b"")

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary")
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        definition, model = shared.value
        known = Alignments(ByteLevelTokens(definition), PieceTokens(model))
        width = known.pair_type.itemsize
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 100):
                cut = [UNITS.findall(f" {text}") if text else [] for text in texts.iloc[at : at + 100]]
                units = set(chain.from_iterable(cut))
                known.learn(units)
                for own in cut:
                    found = [known[u] for u in own]
                    if not found or None in found:
                        rows.append(nothing)
                        continue
                    n_a, n_b, groups, pairs = zip(*found, strict=True)
                    groups, pairs = ";".join(groups), b"".join(pairs)
                    rows.append((sum(n_a), sum(n_b), groups.count("|"), len(pairs) // width, groups, pairs))
                known.forget_long(units)
            yield pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    return with_fields(df, align(F.coalesce(F.col(text_col), F.lit(""))), ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])


def count_pairs(aligned: DataFrame, a: ByteLevelTokens, b: PieceTokens) -> DataFrame:
    """How many links of all texts hold each ``pair``: ``n``, and whether no
    other pair with the same token of ``b`` has more: ``best``."""
    kind = pair_type(a, b)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])

    counts = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = materialize(counts, run_folder(aligned.sparkSession, "pair-counts")).withColumn("b", F.col("pair") % len(b.tokens))
    # One row for each token of the vocabulary at most.
    most = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("most")))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, a: ByteLevelTokens, b: PieceTokens, max_frequent: int = 1_000_000) -> DataFrame:
    """``aligned`` with two sums over each text's links, and without ``pairs``.

    ``count_sum`` adds up how many links of all texts hold a link's pair, and
    ``n_best`` counts the links whose pair is the commonest, ties included, of
    its token of ``b``. ``aligned`` should be a stored table, as it is read
    twice. The commonest pairs, ``max_frequent`` at most, are sent to all
    workers; the links of others, which are few for each pair, are joined.
    """
    spark = aligned.sparkSession
    kind = pair_type(a, b)
    counts = materialize(count_pairs(aligned, a, b), run_folder(spark, "pair-weights"))
    sizes = sorted(counts.groupBy(F.length(F.bin("n")).alias("digits")).count().collect(), reverse=True)
    total, least = 0, 1
    for digits, n in sizes:
        total += n
        if total > max_frequent:
            least = 1 << digits
            break
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    @F.pandas_udf("count_sum long, n_best long, rare array<long>")
    def add_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keys, n, best = shared.value
        for texts in batches:
            rows = []
            for pairs in texts:
                pairs = np.frombuffer(pairs, kind).astype(np.int64)
                at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
                at = at[known]
                rows.append((n[at].sum(), best[at].sum(), pairs[~known]))
            yield pd.DataFrame(rows, columns=["count_sum", "n_best", "rare"])

    rows = aligned.select(F.struct([F.col(f"`{c}`") for c in aligned.columns if c.lower() not in ("pairs", "count_sum", "n_best")]).alias("row"), "pairs")
    summed = with_fields(rows, add_up("pairs"), ["count_sum", "n_best", "rare"]).drop("pairs")
    if least == 1:
        return summed.select("row.*", "count_sum", "n_best")
    summed = materialize(summed.withColumn("number", F.monotonically_increasing_id()), run_folder(spark, "link-sums"))
    links = summed.select("number", F.explode("rare").alias("pair")).groupBy("number", "pair").agg(F.count("*").alias("times"))
    rest = links.join(counts.where(F.col("n") < least), "pair").groupBy("number").agg(F.sum(F.col("n") * F.col("times")).alias("n"), F.sum(F.col("best").cast("long") * F.col("times")).alias("best"))
    joined = summed.join(rest, "number", "left")
    return joined.select("row.*", *((F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("count_sum", "n"), ("n_best", "best"))))
