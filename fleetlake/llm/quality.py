"""Judging the quality of texts by their nearest labelled neighbours.

A text is described by the forms of its words (``Aa``, ``A!``, ``|``), by how
often a word repeats the one before, and not by the words themselves. Latent
semantic analysis of a labelled sample turns these counts into short vectors.
Every text is compared with all labelled ones, block by block, and the labels
of the most similar vote, each with the weight of its similarity.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import expected_sample, small_batches
from fleetlake.session import checked_broadcast, materialize, run_folder

# Columns of the term counts; the first two count repeated words and texts.
COLUMNS = 1024
REPEATED, TEXT = 0, 1
RUNS = re.compile(r"(.)\1+")
# Texts that are compared at a time.
BLOCK = 250


def form(word: str) -> str:
    """What a word looks like: kinds of characters, runs of a kind once."""
    return RUNS.sub(r"\1", "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word))


def term_counts(texts: Sequence[str]) -> np.ndarray:
    """Per text the logarithm of how often it has each word form."""
    numbers: dict[str, int] = {}
    words = [np.array([numbers.setdefault(w, len(numbers)) for w in text.split()], np.int64) for text in texts]
    columns = np.array([2 + zlib.crc32(form(w).encode()) % (COLUMNS - 2) for w in numbers], np.int64)
    out = np.zeros((len(words), COLUMNS), np.float32)
    for row, own in zip(out, words, strict=True):
        again = np.append(False, own[1:] == own[:-1])[: len(own)]
        row[:] = np.bincount(columns[own[~again]], minlength=COLUMNS)
        row[REPEATED], row[TEXT] = again.sum(), 1
    return np.log1p(out)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Labelled vectors, and the projection that makes such vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15
    # Power of the cosine that weighs a neighbour's vote.
    sharpness: int = 4

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """The share of votes for label 1; a half if nothing is labelled."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = unit_rows(term_counts(texts) @ self.projection) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(float) ** self.sharpness
        return (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)


def fit_quality(labels: DataFrame, texts: DataFrame, id_col: str = "doc_id", label_col: str = "quality", fit_rows: int = 5_000, dimensions: int = 32) -> QualityModel:
    """A model learnt from ``label_col`` (0 or 1) of ``labels`` and ``text`` of
    ``texts``, which share ``id_col``.

    About ``fit_rows`` labels are used, chosen by a hash of their id; null
    labels are left out, and a null text counts as an empty one.
    """
    spark = labels.sparkSession
    small_batches(spark)
    known = labels.select(id_col, F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    sample = texts.select(id_col, "text").join(checked_broadcast(expected_sample(known, fit_rows, id_col)), id_col)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), BLOCK):
                part = rows.iloc[at : at + BLOCK]
                yield pd.DataFrame({"label": part["label"], "counts": [c.tobytes() for c in term_counts(part["text"])]})

    counted = sample.select(F.coalesce("text", F.lit("")).alias("text"), "label").mapInPandas(count, "label int, counts binary")
    rows = materialize(counted, run_folder(spark, "quality-sample")).toPandas().sort_values(["counts", "label"])
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, COLUMNS)
    # Forms that few texts have tell more. The main directions of the weighted
    # counts are eigenvectors of a matrix of COLUMNS rows.
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    weighted = unit_rows(counts * rarity)
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = (rarity[:, None] * directions[:, ::-1][:, :dimensions]).astype(np.float32)
    return QualityModel(projection, unit_rows(counts @ projection), rows["label"].to_numpy(float))


def score_quality(df: DataFrame, model: QualityModel, text_col: str = "text", to: str = "score") -> DataFrame:
    """``df`` with the probability, in column ``to``, that a text is good.

    Every word of a text counts. Null and empty texts are compared like
    others, as texts without words. A column named ``to`` is replaced; all
    rows stay.
    """
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.scores(texts.iloc[at : at + BLOCK]) for at in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate([np.empty(0), *parts]))

    return df.withColumn(to, score(F.coalesce(F.col(text_col), F.lit(""))))
