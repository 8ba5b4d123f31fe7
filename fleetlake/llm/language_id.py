"""Predicting the language of texts with unigram word pieces.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
letter by letter with the forward algorithm; a text's is the product over its
words. The piece probabilities are learnt from labelled texts by expectation
maximisation over the same segmentations.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import TEXTS_AT_ONCE, letter_matrix, number_words, slices, small_batches, sums_by_text

UNDETERMINED = "und"

# Begins every word, as vocabularies write it.
WORD_START = "▁"
# Letters after which learning cuts a longer word; scoring cuts none.
MAX_WORD = 24
CHUNK = 5_000
# Letters of a group of words, and of a stretch of one, that are scored at a time.
LETTERS_AT_ONCE, STRETCH = 125_000, 2_000
# Sums that fall below this are scaled up.
TINY = 1e-100


@dataclass
class PieceVocabulary:
    """The trie of all pieces of letters, as a double array: the next node is
    ``base`` of a node plus the letter's code, if ``parent`` there says so. A
    letter that no piece has is the one piece ``other``."""

    pieces: Iterable[str]

    def __post_init__(self) -> None:
        pieces = {p.lower() for p in self.pieces if p.lstrip(WORD_START).isalpha() and WORD_START not in p[1:]}
        letters = sorted({c for p in pieces for c in p} | {WORD_START})
        self.alphabet = {c: i + 2 for i, c in enumerate(letters)}
        self.other = 1
        # Every letter is a piece, so that each word can be cut.
        numbers = {(self.other,): 0} | {tuple(self.alphabet[c] for c in p): i for i, p in enumerate(sorted(pieces | set(letters)), 1)}
        self.size, self.longest = len(numbers), max(map(len, numbers))
        children: defaultdict[tuple[int, ...], list[int]] = defaultdict(list)
        for start in sorted({p[:n] for p in numbers for n in range(1, len(p) + 1)}):
            children[start[:-1]].append(start[-1])
        width = len(letters) + 2
        parent, base, todo, free, last = [-1] * width, {}, [((), 0)], width, width
        for start, node in todo:
            codes = children.get(start)
            if codes:
                # Single letters fill the gaps that groups of letters leave.
                at = free if len(codes) == 1 else max(free, last)
                while any(parent[at - codes[0] + c] != -1 for c in codes if at - codes[0] + c < len(parent)):
                    at += 1
                base[node] = at - codes[0]
                parent += [-1] * (base[node] + codes[-1] + 1 - len(parent))
                for c in codes:
                    parent[base[node] + c] = node
                    todo.append(((*start, c), base[node] + c))
                free, last = (at, last) if len(codes) == 1 else (free, at)
        self.parent = np.array(parent + [-1] * width, np.int32)
        self.base = np.zeros(len(self.parent), np.int32)
        self.base[list(base)] = list(base.values())
        # Each node's piece, or the number of pieces for a mere beginning.
        self.piece = np.full(len(self.parent), self.size, np.int32)
        self.piece[[node for _, node in todo]] = [numbers.get(start, self.size) for start, _ in todo]

    def __len__(self) -> int:
        return self.size

    def codes(self, words: list[str]) -> np.ndarray:
        """A column of letter codes for each word with its start mark, filled
        up with -1."""
        return letter_matrix([WORD_START + w for w in words], self.alphabet, self.other).T.astype(np.int32)

    def lattice(self, codes: np.ndarray) -> np.ndarray:
        """For each end, piece length and word, the piece's number (or
        ``len(self)`` for none)."""
        ends, size = codes.shape
        depth = min(ends, self.longest)
        found = np.full((ends, depth, size), len(self), np.int32)
        flat, pieces = codes.ravel(), found.ravel()
        # Places that pieces may reach, in ``flat`` and in ``pieces``, and the nodes before them.
        at = np.flatnonzero(flat >= 0)
        to = (np.arange(ends)[:, None] * depth * size + np.arange(size)).ravel()[at]
        node = np.zeros(len(at), np.int32)
        while len(at):
            after = self.base.take(node) + flat.take(at)
            there = np.flatnonzero(self.parent.take(after) == node)
            at, to, node = at.take(there), to.take(there), after.take(there)
            pieces[to] = self.piece.take(node)
            at, to = at + size, to + (depth + 1) * size
            there = np.flatnonzero((at < len(flat)) & (flat.take(at, mode="clip") >= 0))
            at, to, node = at.take(there), to.take(there), node.take(there)
        return found


def _ending(found: np.ndarray, end: int, none: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The pieces that end after ``end`` letters, by where they begin: that
    place, the words that have one there, and the pieces."""
    for n in range(min(end, found.shape[1])):
        words = np.flatnonzero(found[end - 1, n] < none)
        if len(words):
            yield end - 1 - n, words, found[end - 1, n, words]


def forward(found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Per number of letters, word and language: the summed probability of
    all segmentations of the word's beginning."""
    out = np.zeros((len(found) + 1, found.shape[2], chances.shape[1]))
    out[0] = 1
    for end in range(1, len(out)):
        for begin, words, pieces in _ending(found, end, len(chances)):
            out[end, words] += out[begin].take(words, axis=0) * chances.take(pieces, axis=0)
    return out


def word_scores(vocabulary: PieceVocabulary, chances: np.ndarray, words: list[str]) -> np.ndarray:
    """Log probability of each word in each language. The sums go on over the
    whole word, however long; those of as many letters as the longest piece has
    are kept."""
    out = np.zeros((len(words), chances.shape[1]))
    for rows in _alike(words):
        codes = vocabulary.codes([words[i] for i in rows])
        lengths = (codes >= 0).sum(axis=0)
        recent = deque([np.ones((len(rows), chances.shape[1]))], vocabulary.longest)
        scale = np.zeros_like(recent[0])
        for first in range(0, len(codes), STRETCH):
            # Pieces that end in this stretch may begin before it.
            before = min(first, vocabulary.longest - 1)
            found = vocabulary.lattice(codes[first - before : first + STRETCH])
            for end in range(before + 1, len(found) + 1):
                sums = np.zeros_like(scale)
                for begin, here, pieces in _ending(found, end, len(chances)):
                    sums[here] += recent[begin - end].take(here, axis=0) * chances.take(pieces, axis=0)
                recent.append(sums)
                done = lengths == first - before + end
                out[rows[done]] = np.log(sums[done]) + scale[done]
                low = (sums > 0) & (sums < TINY)
                if low.any():
                    for kept in recent:
                        kept[low] /= TINY
                    scale[low] += math.log(TINY)
    return out


def _alike(words: list[str]) -> Iterator[np.ndarray]:
    """The numbers of words of like length, with a bounded number of letters."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    order = np.argsort(lengths, kind="stable")
    groups = np.cumsum(lengths[order]) // LETTERS_AT_ONCE
    yield from (g for g in np.split(order, np.flatnonzero(np.diff(groups)) + 1) if len(g))


def piece_counts(vocabulary: PieceVocabulary, chances: np.ndarray, words: list[str], times: np.ndarray) -> np.ndarray:
    """Expected number of times that each piece is used when ``words`` occur
    ``times`` (by word and language) often."""
    counts = np.zeros_like(chances)
    for rows, part in _parts(words):
        codes = vocabulary.codes(part)
        found, lengths = vocabulary.lattice(codes), (codes >= 0).sum(axis=0)
        before = forward(found, chances)
        after = np.zeros_like(before)
        pieces_used, times_used = [], []
        whole = lengths, np.arange(len(part))
        after[whole] = times[rows] / before[whole]
        for end in range(len(found), 0, -1):
            for begin, here, pieces in _ending(found, end, len(chances)):
                used = chances.take(pieces, axis=0) * after[end].take(here, axis=0)
                after[begin, here] += used
                used *= before[begin].take(here, axis=0)
                pieces_used.append(pieces)
                times_used.append(used)
        pieces, used = np.concatenate(pieces_used), np.concatenate(times_used)
        for language in range(chances.shape[1]):
            counts[:, language] += np.bincount(pieces, used[:, language], len(counts))
    return counts


def _parts(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The words' parts of at most MAX_WORD letters, those of like length
    together, each with the number of its word."""
    parts = sorted(((len(w[i : i + MAX_WORD]), k, w[i : i + MAX_WORD]) for k, w in enumerate(words) for i in range(0, len(w), MAX_WORD)))
    for at in range(0, len(parts), CHUNK):
        _, rows, part = zip(*parts[at : at + CHUNK], strict=True)
        yield np.array(rows), list(part)


@dataclass
class LanguageModel:
    vocabulary: PieceVocabulary
    languages: list[str]
    chances: np.ndarray

    def predict(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, and its probability."""
        words, numbers, counts = number_words(texts)
        if not self.languages:
            return np.full(len(counts), UNDETERMINED, object), np.zeros(len(counts))
        logs = sums_by_text(word_scores(self.vocabulary, self.chances, words)[numbers], counts)
        best = logs.argmax(axis=1)
        sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        # Fractions and raised digits make words too, but have no letter.
        lettered = np.array([any(map(str.isalpha, w)) for w in words], bool)
        spoken = sums_by_text(lettered[numbers, None], counts)[:, 0] > 0
        return np.where(spoken, np.array(self.languages, object)[best], UNDETERMINED), np.where(spoken, sure, 0.0)


def fit_languages(labelled: DataFrame, pieces: Iterable[str], id_col: str = "doc_id", fit_rows: int = 20_000, least_rows: int = 1_000, rounds: int = 2, max_languages: int = 200) -> LanguageModel:
    """A model of the languages in column ``lang`` of ``labelled``, which
    also has ``text``. It is fitted on about ``fit_rows`` rows, chosen by a
    hash of their id and text. Of a language that would have fewer than
    ``least_rows`` among them, about that many are chosen, or all if there are
    no more. Rows with a null text or language are left out. Words of more than
    MAX_WORD letters are learnt from in parts."""
    spark = labelled.sparkSession
    small_batches(spark)
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).limit(max_languages + 1).collect()}
    languages = sorted(sizes)
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    vocabulary = PieceVocabulary(pieces)
    chances = np.full((len(vocabulary), len(languages)), 1 / len(vocabulary))
    shares = [max(fit_rows / sum(sizes.values()), least_rows / sizes[x]) for x in languages]
    limits = [F.lit(v) for x, share in zip(languages, shares, strict=True) for v in (x, math.ceil(1_000_000 * min(share, 1)))]
    drawn = F.pmod(F.xxhash64(F.lit("sample"), id_col, "text"), F.lit(1_000_000))
    sample = labelled.where(drawn < F.create_map(*limits)[F.col("lang")]).select("text", "lang") if languages else labelled
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast((vocabulary, chances))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, chances = shared.value
            total = np.zeros_like(chances)
            for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
                words, numbers, lengths = number_words(batch.column("text").to_pylist())
                spoken = np.repeat([languages.index(x) for x in batch.column("lang").to_pylist()], lengths)
                times = np.zeros((len(words), len(languages)))
                np.add.at(times, (numbers, spoken.astype(int)), 1)
                total += piece_counts(vocabulary, chances, words, times)
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])], names=["piece", "language", "n"])

        counts = sample.mapInArrow(count, "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        chances = np.full_like(chances, 0.1)
        np.add.at(chances, (counts["piece"], counts["language"]), counts["n"])
        chances /= chances.sum(axis=0)
    return LanguageModel(vocabulary, languages, chances)


def identify_language(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the prediction's probability.

    Every word of a text counts. Texts that are null or have no letter get
    the language ``und`` and score 0. Columns of ``df`` with one of the two
    names are replaced; all rows stay, repeated ones too.
    """
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.predict(part) for part in slices(texts)]
            yield pd.DataFrame({"lang_pred": [x for f in found for x in f[0]], "score": [x for f in found for x in f[1]]})

    judged = df.withColumn("_judged", predict(F.coalesce(F.col(text_col), F.lit(""))))
    return judged.withColumns({"lang_pred": F.col("_judged.lang_pred"), "score": F.col("_judged.score")}).drop("_judged")
