"""Words of texts as numbers, so that each distinct word is judged once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Runs of letters of any script.
LETTERS = re.compile(r"[^\W\d_]+")


# Texts that a worker gets, and whose distinct words it holds, at a time, and their bytes.
TEXTS_AT_ONCE = 1_500
BYTES_AT_ONCE = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Lets the session send texts, which are long, to workers in batches of
    at most TEXTS_AT_ONCE rows, or fewer if so set, and about BYTES_AT_ONCE
    bytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_AT_ONCE:
        spark.conf.set(name, TEXTS_AT_ONCE)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_AT_ONCE)


def slices(texts: pd.Series) -> Iterator[list[str]]:
    """``texts`` in parts that bound a worker's memory."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield list(texts.iloc[at : at + TEXTS_AT_ONCE])


def number_words(texts: Iterable[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct lower-case words of ``texts``; the numbers of all their
    words in order; and how many of those each text has."""
    numbers: dict[str, int] = {}
    runs = []
    for text in texts:
        runs.append(np.array([numbers.setdefault(w, len(numbers)) for w in LETTERS.findall(text.lower())], np.int32))
    return list(numbers), np.concatenate([np.empty(0, np.int32), *runs]), np.array([len(r) for r in runs], np.int64)


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` for each text; ``counts`` has the
    number of rows of each."""
    sums = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def letter_matrix(words: list[str], alphabet: Mapping[str, int], other: int) -> np.ndarray:
    """A row of letter codes for each word, filled up with -1."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    table = np.full(max([0x3000, *map(ord, alphabet)]) + 2, other, np.int64)
    table[[ord(c) for c in alphabet]] = list(alphabet.values())
    codes = table[np.minimum(points, len(table) - 1)]
    out = np.full((len(words), int(lengths.max(initial=0))), -1, np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = codes
    return out


def expected_sample(df: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all, if
    there are fewer."""
    n = df.count()
    return df if n <= rows else df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * rows / n))


def set_aside(df: DataFrame, names: Iterable[str]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns called like one of ``names``, which an operator
    needs for itself, renamed; and what they are called now, by their names."""
    taken, renamed = {c.lower() for c in df.columns} | set(names), {}
    for column in (c for c in df.columns if c.lower() in set(names)):
        renamed[column] = next(new for i in count() if (new := f"{column}_{i}").lower() not in taken)
        taken.add(renamed[column].lower())
    return df.withColumnsRenamed(renamed), renamed


def with_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields of ``struct``, called ``names``, as columns. They
    replace columns of the same name; no other column is touched."""
    replaced = {n.lower() for n in names}
    return df.select(*(F.col(f"`{c}`") for c in df.columns if c.lower() not in replaced), F.inline(F.array(struct)))
