"""Scoring texts for abuse with a learnt lexicon that forgives misspelling.

The lexicon holds stems that toxic texts have and others lack. One automaton
stands for the Levenshtein automata of all stems, intersected with the trie
that holds them; it reads all distinct words of a batch side by side, from
each of their letters on, and tells which stem begins there: at up to one edit
at the beginning of a word, and exactly inside it, so that compounds are found
too. The weight of a stem, exact, misspelt or inside a word, is its
log-likelihood ratio between toxic and other texts.
A match counts less when the words around it show that it is quoted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import LETTERS, expected_sample, letter_matrix, number_words, slices, small_batches
from fleetlake.session import checked_broadcast, materialize, run_folder

# Stems of fewer letters must match exactly, and at the beginning of a word.
FUZZY_FROM = 5
SHORTEST, LONGEST = 3, 10
NONE = 1 << 30
# Stems of one automaton; its states grow with them.
STEMS_AT_ONCE = 200

# Words that introduce somebody else's words.
REPORTING = frozenset("said says wrote writes called quote quoted cited reported sagte schrieb dit écrit dijo escribió".split())
QUOTES = re.compile(r"[\"“”„«»]")


@dataclass
class StemAutomaton:
    """The trie of ``stems`` read with up to one edit, made deterministic.

    A state is a set of (trie node, edits so far). ``steps`` has the next
    state for each state and letter, ``found`` the best match that a state
    completes: edits * number of stems + stem.
    """

    stems: list[str]
    steps: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for number, stem in enumerate(self.stems):
            node = 0
            for letter in stem:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends[node] = number
        self.alphabet = {c: i for i, c in enumerate(sorted({c for s in self.stems for c in s}))}

        def closed(state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With letters of a stem left out; without what a better item covers."""
            state = state | {(child, 1) for node, edits in state if not edits for child in children[node].values()}
            return frozenset((node, edits) for node, edits in state if not edits or (node, 0) not in state)

        start = closed({(0, 0)})
        numbers, todo, steps = {start: 0}, [start], []
        for state in todo:
            row = []
            for letter in [*self.alphabet, ""]:
                after = set()
                for node, edits in state:
                    if letter in children[node]:
                        after.add((children[node][letter], edits))
                    if not edits:
                        after |= {(node, 1), *((child, 1) for child in children[node].values())}
                after = closed(after)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                row.append(numbers[after])
            steps.append(row)
        self.steps = np.array(steps, np.int32)
        matches = ([edits * len(self.stems) + ends[node] for node, edits in state if node in ends and (not edits or len(self.stems[ends[node]]) >= FUZZY_FROM)] for state in todo)
        self.found = np.array([min(m, default=NONE) for m in matches], np.int64)

    def match(self, words: list[str]) -> np.ndarray:
        """The best match at the beginning of each word, or NONE."""
        out = np.full(len(words), NONE)
        if not self.stems:
            return out
        for at in range(0, len(words), 50_000):
            part = [w[: LONGEST + 2] for w in words[at : at + 50_000]]
            state, best = np.zeros(len(part), np.int32), np.full(len(part), NONE)
            for letters in letter_matrix(part, self.alphabet, len(self.alphabet)).T:
                there = letters >= 0
                state = np.where(there, self.steps[state, letters], state)
                best = np.where(there, np.minimum(best, self.found[state]), best)
            out[at : at + len(part)] = best
        return out


@dataclass
class Lexicon:
    """Any number of stems, in automata of bounded size. A match is numbered
    as one automaton of all stems would do it, and the best one counts."""

    stems: list[str]
    automata: list[StemAutomaton] = field(init=False)
    # The number of each stem's match inside a word; the last is for any other match.
    inner: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.automata = [StemAutomaton(self.stems[at : at + STEMS_AT_ONCE]) for at in range(0, len(self.stems), STEMS_AT_ONCE)]
        self.inner = np.array([*(2 * len(self.stems) + i if len(s) >= FUZZY_FROM else NONE for i, s in enumerate(self.stems)), NONE], np.int64)

    def match(self, words: list[str]) -> np.ndarray:
        """The best match of each word, or NONE: a stem that it begins with, or
        else one inside it, numbered higher by twice the number of stems."""
        out = self.begins(words)
        inside = ((i, word[at : at + LONGEST]) for i, word in enumerate(words) if out[i] == NONE for at in range(1, len(word) - FUZZY_FROM + 1))
        for part in batched(inside, 200_000):
            of, rests = zip(*part, strict=True)
            distinct = {rest: i for i, rest in enumerate(dict.fromkeys(rests))}
            found = self.begins(list(distinct))[[distinct[rest] for rest in rests]]
            np.minimum.at(out, np.array(of), self.inner[np.minimum(found, len(self.stems))])
        return out

    def begins(self, words: list[str]) -> np.ndarray:
        """The best match at the beginning of each word, or NONE."""
        out = np.full(len(words), NONE)
        for number, automaton in enumerate(self.automata):
            found = automaton.match(words)
            edits, stem = np.divmod(found, len(automaton.stems))
            out = np.minimum(out, np.where(found == NONE, NONE, edits * len(self.stems) + number * STEMS_AT_ONCE + stem))
        return out


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    # Log odds of a text without any match, and what each match adds.
    base: float
    weights: np.ndarray
    window: int = 6
    quoted: float = 0.3

    def matches(self, texts: list[str]) -> Iterator[dict[int, float]]:
        """For each text its matches, each with the weight of its context."""
        words, numbers, counts = number_words(texts)
        by_word = self.lexicon.match(words)
        hits = by_word[numbers] != NONE
        ends = np.cumsum(counts)
        any_hit = np.concatenate([[0], np.cumsum(hits)])
        for text, a, b in zip(texts, ends - counts, ends, strict=True):
            found: dict[int, float] = {}
            if any_hit[b] > any_hit[a]:
                lower = text.lower()
                spans = [m.span() for m in LETTERS.finditer(lower)]
                for i in np.flatnonzero(hits[a:b]):
                    match = int(by_word[numbers[a + i]])
                    found[match] = max(found.get(match, 0.0), self.context(lower, spans, int(i)))
            yield found

    def context(self, text: str, spans: list[tuple[int, int]], at: int) -> float:
        """1, or ``quoted`` if the window around word ``at`` opens a quotation
        before it and closes it after, or reports someone else's words."""
        first, last = max(0, at - self.window), min(len(spans) - 1, at + self.window)
        inside = QUOTES.search(text, spans[first][0], spans[at][0]) and QUOTES.search(text, spans[at][1], spans[last][1] + 1)
        reported = any(text[a:b] in REPORTING for a, b in spans[first:at])
        return self.quoted if inside or reported else 1.0

    def scores(self, texts: list[str]) -> np.ndarray:
        odds = [self.base + sum(self.weights[m] * context for m, context in found.items()) for found in self.matches(texts)]
        return 1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))


def _stems_of(texts: Iterable[str]) -> Iterator[tuple[int, set[str]]]:
    """For each text a number that near copies mostly share, and all
    beginnings of its words."""
    for text in texts:
        words = set(LETTERS.findall(text.lower()))
        signature = pd.util.hash_array(np.array(list(words) or [""], object)).min()
        yield int(signature >> np.uint64(1)), {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def fit_toxicity(labels: DataFrame, texts: DataFrame, id_col: str = "doc_id", fit_rows: int = 20_000, least_texts: int = 4, least_ratio: float = 60.0) -> ToxicityModel:
    """A model learnt from ``toxic`` (0 or 1) of ``labels`` and ``text`` of
    ``texts``, which share ``id_col``.

    It is fitted on about ``fit_rows`` labels, chosen by a hash of their id;
    null labels are left out. A stem is a word beginning that at
    least ``least_texts`` toxic texts have, near copies counted once, and
    whose share among toxic texts is ``least_ratio`` times that among others.
    """
    spark = labels.sparkSession
    small_batches(spark)
    sample = expected_sample(labels.select(id_col, F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)"), fit_rows, id_col)
    rows = texts.join(checked_broadcast(sample), id_col).select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    rows = materialize(rows, run_folder(spark, "toxicity-sample"))
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)

    def list_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for signature, stems in _stems_of(batch.column("text").to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(sorted(stems), pa.string()), pa.array([signature] * len(stems), pa.int64())], names=["stem", "signature"])

    toxic = rows.where("toxic = 1").select("text").mapInArrow(list_stems, "stem string, signature long")
    frequent = dict(toxic.groupBy("stem").agg(F.countDistinct("signature").alias("n")).where(F.col("n") >= least_texts).toPandas().itertuples(index=False, name=None))
    shared = spark.sparkContext.broadcast(frozenset(frequent))

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, int] = defaultdict(int)
        for batch in batches:
            for _, stems in _stems_of(batch.column("text").to_pylist()):
                for stem in stems & shared.value:
                    counts[stem] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["stem", "n"])

    others = dict(rows.where("toxic = 0").select("text").mapInArrow(count_stems, "stem string, n long").groupBy("stem").agg(F.sum("n")).toPandas().itertuples(index=False, name=None))
    telling = {s: n for s, n in frequent.items() if n * (n_other + 1) >= least_ratio * (others.get(s, 0) + 0.5) * (n_toxic + 1)}
    lexicon = Lexicon(sorted(_longest(telling), key=lambda s: (-telling[s], s)))

    # How many texts of either kind have each match, exact or misspelt.
    blank = spark.sparkContext.broadcast(ToxicityModel(lexicon, 0.0, np.zeros(0)))

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(label, m) for label, matches in zip(batch.column("toxic").to_pylist(), blank.value.matches(batch.column("text").to_pylist()), strict=True) for m in matches]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["toxic", "match"])

    seen = np.zeros((2, 3 * len(lexicon.stems)))
    for r in rows.mapInArrow(count_matches, "toxic long, match long").groupBy("toxic", "match").count().collect():
        seen[r["toxic"], r["match"]] = r["count"]
    return ToxicityModel(lexicon, *_weights(seen, n_toxic, n_other))


def _longest(telling: dict[str, int]) -> Iterator[str]:
    """Each telling beginning that no shorter one covers, made as long as
    nine tenths of its texts allow."""
    longer: defaultdict[str, list[str]] = defaultdict(list)
    for stem in telling:
        longer[stem[:-1]].append(stem)
    for stem in telling:
        if not any(stem[:n] in telling for n in range(SHORTEST, len(stem))):
            while best := max(longer[stem], key=telling.__getitem__, default=None):
                if telling[best] < 0.9 * telling[stem]:
                    break
                stem = best
            yield stem


def _weights(seen: np.ndarray, n_toxic: int, n_other: int) -> tuple[float, np.ndarray]:
    """Log odds without a match, and log-likelihood ratios of the matches. A
    stem that is misspelt or inside a word starts from a tenth of what its
    exact form was seen at the beginning of words."""
    kinds = np.stack(np.split(seen, 3, axis=1))
    kinds[1:] += 0.1 * kinds[0]
    other, toxic = np.hstack(list(kinds))
    return float(np.log((n_toxic + 1) / (n_other + 1))) - 1.0, np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_other + 1))


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", to: str = "score") -> DataFrame:
    """``df`` with the probability, in column ``to``, that a text is toxic.

    Every word of a text counts. Null and empty texts get the score of a text
    without a match. A column named ``to`` is replaced; all rows stay.
    """
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([x for part in slices(texts) for x in shared.value.scores(part)], dtype="float64")

    return df.withColumn(to, score(F.coalesce(F.col(text_col), F.lit(""))))
