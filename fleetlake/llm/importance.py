"""Choosing the documents that look most like a target, by importance resampling.

Texts are described by their runs of one to three words, hashed into buckets.
A bucket's gain is the log ratio between its share of the target's runs and of
the corpus's, and a document's weight is the sum of the gains of its runs.
Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, with chances in proportion to their importance.

Workers look runs up in an open-addressed table: equal runs share a slot, so
each distinct one is put into its bucket once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import small_batches, with_fields
from fleetlake.session import materialize, run_folder

# Bytes that belong to words become lower-case ASCII or stay, others blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Words whose runs are looked up at a time.
BLOCK = 50_000
FEATURE = np.dtype("<u4")
# Rows of a partition that monotonically_increasing_id() tells apart.
PLACE_BITS = 33


def intern(runs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each run the slot of an open-addressed table that equal runs share;
    and for each slot the number of a run in it, or -1.

    Runs are placed by their XXH64. A slot that holds other bytes sends a run
    to the next one, also if the hashes are equal.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(runs))
    size = 1 << max(4, (2 * len(runs)).bit_length())
    owners = np.full(size, -1, np.int64)
    slots = (hashes & np.uint64(size - 1)).astype(np.int64)
    todo = np.arange(len(runs))
    while len(todo):
        at = slots[todo]
        free = owners[at] < 0
        owners[at[free]] = todo[free]
        held = owners[at]
        same = hashes[held] == hashes[todo]
        # Only runs that met another one are compared byte by byte.
        met = np.flatnonzero(same & (held != todo))
        same[met] = list(map(eq, map(runs.__getitem__, held[met].tolist()), map(runs.__getitem__, todo[met].tolist())))
        todo = todo[~same]
        slots[todo] = (slots[todo] + 1) & (size - 1)
    return slots, owners


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters A to Z and characters beyond ASCII, A-Z lower-cased."""
    return text.encode().translate(WORD_BYTES).split()


def bucket_runs(texts: Sequence[str], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers of texts and the buckets of all their runs of words, in blocks."""
    words: list[bytes] = []
    lengths = []
    for text in texts:
        own = words_of(text)
        words += own
        lengths.append(len(own))
    owner = np.repeat(np.arange(len(lengths)), lengths)
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends + 1)
    for at in range(0, len(words), BLOCK):
        firsts = [np.arange(at, min(at + BLOCK, len(words) - n)) for n in range(longest)]
        firsts = [f[owner[f] == owner[f + n]] for n, f in enumerate(firsts)]
        runs = [data[cut] for n, f in enumerate(firsts) for cut in map(slice, starts[f].tolist(), ends[f + n].tolist())]
        slots, owners = intern(runs)
        used = owners >= 0
        bucket = np.zeros(len(owners), np.int64)
        bucket[used] = np.fromiter(map(zlib.crc32, map(runs.__getitem__, owners[used].tolist())), np.int64, int(used.sum())) % buckets
        yield owner[np.concatenate(firsts)], bucket[slots]


def bucket_texts(df: DataFrame, longest: int = 3, buckets: int = 10_000, text_col: str = "text") -> DataFrame:
    """``df`` with ``n_words``, ``n_features`` (runs of words, repeats counted)
    and ``features``, the buckets of these runs as 32-bit numbers.

    Null and empty texts have no words. Columns with these names are replaced;
    all rows stay. The result is worth storing without the texts, as counting
    and weighing both read it.
    """
    small_batches(df.sparkSession)

    @F.pandas_udf("n_words long, n_features long, features binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [np.empty((2, 0), np.int64), *map(np.stack, bucket_runs(texts, longest, buckets))]
            owners, found = np.concatenate(parts, axis=1)
            order = np.argsort(owners, kind="stable")
            n = np.bincount(owners, minlength=len(texts))
            own = np.split(found[order].astype(FEATURE), np.cumsum(n)[:-1])
            yield pd.DataFrame({"n_words": [len(words_of(t)) for t in texts], "n_features": n, "features": [f.tobytes() for f in own][: len(texts)]})

    return with_fields(df, describe(F.coalesce(F.col(text_col), F.lit(""))), ["n_words", "n_features", "features"])


def count_buckets(bucketed: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), FEATURE), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = bucketed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"]] = counts["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's shares, one added to
    every count, rounded down."""
    n = len(corpus)
    corpus_all, target_all = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_all / ((s + 1) * target_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_texts(bucketed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``bucketed`` with ``weight``, the sum of the ``gains`` of a text's runs
    (0 without any), in place of ``features``."""
    shared = bucketed.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for features in batches:
            yield pd.DataFrame({"weight": [int(shared.value[np.frombuffer(f, FEATURE)].sum()) for f in features]}, dtype="int64")

    return with_fields(bucketed, weigh("features"), ["weight"]).drop("features")


def draw_documents(weighed: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """``weighed`` with ``score``, the weight with its noise, and ``rank``.

    Of the documents with ``least_words`` words or more, ``percent`` in a
    hundred are drawn: those with the highest scores, ties to smaller ids.
    They are ranked from 1; other ranks are null. The noise follows from
    ``seed`` and the id, so reruns agree; rows that share an id share it. A
    null id counts as empty text and comes before others in ties.

    Rows are sorted over all workers, and places are counted by part.
    """
    spark = weighed.sparkSession
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    fields = [F.col(f"`{c}`") for c in weighed.columns if c.lower() not in ("score", "rank")]
    scored = weighed.select(F.struct(*fields).alias("row"), F.col(id_col).alias("id"), (F.col("n_words") >= least_words).alias("enough"), score.cast("long").alias("score"))
    # Stored before it is sorted: the bounds of the parts are found in a pass of its own.
    scored = materialize(scored, run_folder(spark, "importance-scores"))
    placed = scored.orderBy(F.desc("enough"), F.desc("score"), "id").withColumn("place", F.monotonically_increasing_id())
    placed = materialize(placed, run_folder(spark, "importance-places"))
    part = F.shiftright("place", PLACE_BITS)
    sizes = sorted(placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("enough").alias("enough")).collect())
    before = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    drawn = percent * sum(r["enough"] for r in sizes) // 100
    offsets = spark.createDataFrame([(r["part"], b) for r, b in zip(sizes, before, strict=False)], "part long, before long")
    place = F.col("before") + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1) + 1
    return placed.join(F.broadcast(offsets), part == F.col("part")).select("row.*", "score", F.when(place <= drawn, place).alias("rank"))
