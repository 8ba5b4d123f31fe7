"""Mixing sources towards target weights in equal blocks of words.

A source's words are cut into blocks of equal size. Sainte-Laguë's method
gives each source a whole number of blocks, by the highest quotients of its
target, and splits that number over the source's shards in the same way.
Within a shard the documents stand in a seeded order; all of its blocks are
taken as often as the quota allows, and a seeded choice of them once more.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.words import set_aside, small_batches

WORD = re.compile(rb"\S+")
PICKED = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("first", "n", "times")]))


@F.pandas_udf(T.LongType())
def _count_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: len(t.split())).astype("int64")


def count_words(text_col: str) -> Column:
    """Words of a text, as runs of anything but ASCII white space; null: 0."""
    return _count_words(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def sainte_lague(votes: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Whole shares of ``seats`` by highest quotients vote / (2 * share + 1).

    No share exceeds its entry in ``most``. The search starts from rounded
    shares, so its steps depend on the number of parties, not of seats.
    """
    total = float(sum(votes)) or 1.0
    # Rounding adds half a seat per party at most, so this never gives too many.
    sure = max(0.0, seats - len(votes) / 2)
    shares = [min(m, round(v / total * sure)) for v, m in zip(votes, most, strict=True)]
    heap = [(-v / (2 * s + 1), i) for i, (v, s, m) in enumerate(zip(votes, shares, most, strict=True)) if v > 0 and s < m]
    heapq.heapify(heap)
    for _ in range(seats - sum(shares)):
        if not heap:
            break
        _, i = heapq.heappop(heap)
        shares[i] += 1
        if shares[i] < most[i]:
            heapq.heappush(heap, (-votes[i] / (2 * shares[i] + 1), i))
    return shares


def capped_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int) -> list[float]:
    """Shares of all words by weight, none above ``max_repeats`` times its
    source's size; what is above goes to the others, by weight."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), [i for i, s in enumerate(sizes) if s]
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if per_weight * weights[i] > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else per_weight * weights[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def mix_sources(
    df: DataFrame, weights: Sequence[float], id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
    max_repeats: int = 3, block_words: int = 32, shard_words: int = 1_000_000, max_sources: int = 100_000, seed: int = 0, together: bool = False,
) -> DataFrame:
    """``df`` with ``source_size``, ``target``, ``taken`` and ``picked`` for each row.

    ``weights`` are given to the sources in code point order, null last, and
    repeat. ``size_col`` holds a row's words; null counts as 0. ``taken`` is
    how many of them the mix takes, repeats counted; at most ``max_repeats``
    times the size. ``picked`` has the runs of words that it takes, in order:
    the number of the first word, from 0, how many words, and how many times
    they are taken. With ``together``, the blocks that a shard gives once more
    are neighbours, and so most documents are taken whole or not at all.
    Null ids and repeated rows are rows like any other, an
    empty table stays empty. Columns of ``df`` that have one of the four
    names are replaced. The sources and their sizes are held by the driver,
    which refuses more than ``max_sources``.
    """
    spark = df.sparkSession
    small_batches(spark)
    new = [T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()), T.StructField("taken", T.LongType()), T.StructField("picked", PICKED)]
    df, renamed = set_aside(df.drop(*(f.name for f in new)), ["_size", "_source", "_no", "_quota", "_shards", "_order", "_shard", "_blocks"])
    id_col, source_col, size_col = (renamed.get(c, c) for c in (id_col, source_col, size_col))
    df = df.withColumn("_size", F.coalesce(F.col(size_col), F.lit(0)).cast("long"))
    totals = df.groupBy(F.col(source_col).alias("_source")).agg(F.sum("_size").alias("n")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    totals.sort(key=lambda r: (r["_source"] is None, r["_source"] or ""))
    sizes = [r["n"] for r in totals]
    targets = capped_targets(sizes, [w for w, _ in zip(cycle(weights), sizes)], max_repeats)
    quotas = sainte_lague(targets, round(sum(targets) / block_words), [max_repeats * -(-n // block_words) for n in sizes])
    plan = spark.createDataFrame(
        [(r["_source"], i, r["n"], t, q, -(-r["n"] // shard_words) or 1) for i, (r, t, q) in enumerate(zip(totals, targets, quotas, strict=True))],
        "_source string, _no int, source_size long, target double, _quota long, _shards long",
    )
    placed = df.join(F.broadcast(plan), F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source")
    # Rows that share an id, or have none, are told apart by their other values; maps have no hash.
    others = [c for c, kind in df.dtypes if c != id_col and "map<" not in kind and "variant" not in kind]
    placed = placed.withColumn("_order", F.xxhash64(F.lit(seed), id_col, *(F.col(f"`{c}`") for c in others))).withColumn("_shard", F.pmod(F.xxhash64("_order"), "_shards"))

    def split(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("_shard")
        words = shards.column("n").to_pylist()
        most = [max_repeats * -(-n // block_words) for n in words]
        share = sainte_lague(words, shards.column("_quota")[0].as_py(), most)
        return pa.table({"_no": shards.column("_no"), "_shard": shards.column("_shard"), "_blocks": pa.array(share, pa.int64())})

    shares = placed.groupBy("_no", "_shard").agg(F.sum("_size").alias("n"), F.first("_quota").alias("_quota")).groupBy("_no").applyInArrow(split, "_no int, _shard long, _blocks long")

    kept = [f for f in df.schema.fields if f.name != "_size"]
    schema = T.StructType([*kept, *new])

    def choose(rows: pa.Table) -> pa.Table:
        size = rows.column("_size").to_numpy()
        order = np.lexsort((size, rows.column("_order").to_numpy()))
        document, *runs = take_blocks(size[order], rows.column("_blocks")[0].as_py(), block_words, [seed, rows.column("_no")[0].as_py(), rows.column("_shard")[0].as_py()], together)
        row = order[document]
        by_row = np.argsort(row, kind="stable")
        taken = np.zeros(len(size), np.int64)
        np.add.at(taken, row, runs[1] * runs[2])
        ends = np.cumsum(np.bincount(row, minlength=len(size)))
        picked = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.StructArray.from_arrays([pa.array(r[by_row]) for r in runs], names=PICKED.elementType.names))
        return rows.select([*(f.name for f in kept), "source_size", "target"]).append_column("taken", pa.array(taken)).append_column("picked", picked)

    return placed.join(shares, ["_no", "_shard"]).groupBy("_no", "_shard").applyInArrow(choose, schema).withColumnsRenamed({now: name for name, now in renamed.items()})


def take_blocks(sizes: np.ndarray, blocks: int, block_words: int, seed: list[int], together: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of words taken when ``blocks`` blocks are taken of the
    documents' words, laid end to end: for each run the document's number, the
    first word's number in it, how many words, and how many times."""
    ends = np.cumsum(sizes)
    n = -(-int(ends[-1]) // block_words)
    if not n:
        return (np.empty(0, np.int64),) * 4
    times = np.full(n, blocks // n, np.int64)
    random = np.random.default_rng(seed)
    times[((random.integers(n) + np.arange(n)) % n if together else random.permutation(n))[: blocks % n]] += 1
    # A run ends with its document, or where the next block is taken more or less often.
    begins = ends - sizes
    cuts = np.union1d(begins[sizes > 0], (np.flatnonzero(np.diff(times)) + 1) * block_words)
    document, often = np.searchsorted(ends, cuts, "right"), times[cuts // block_words]
    runs = document, cuts - begins[document], np.diff(np.append(cuts, ends[-1])), often
    return tuple(r[often > 0] for r in runs)


def _passages(runs: list[dict[str, int]]) -> Iterator[tuple[int, int]]:
    """First word and end of each passage: first of all that is taken, then of
    what is taken a second time, and so on."""
    for time in range(max((r["times"] for r in runs), default=0)):
        first = end = -1
        for run in runs:
            if run["times"] > time:
                if run["first"] != end:
                    if end > 0:
                        yield first, end
                    first = run["first"]
                end = run["first"] + run["n"]
        yield first, end


def taken_texts(mix: DataFrame, text_col: str = "text") -> DataFrame:
    """The text that a mix takes, as often as it takes it.

    ``mix`` comes from ``mix_sources``, with sizes from ``count_words``. Each
    passage of neighbouring words is a row of its own, as it stands in its
    document, and ``taken`` has its words. The other columns are those of the
    document, without ``picked``.
    """
    schema = T.StructType([f for f in mix.schema.fields if f.name != "picked"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, taken = [], [], []
            for row, (text, runs) in enumerate(zip(batch.column(text_col).cast(pa.binary()).to_pylist(), batch.column("picked").to_pylist(), strict=True)):
                words = [m.span() for m in WORD.finditer(text)] if runs else []
                for first, end in _passages(runs):
                    rows.append(row)
                    texts.append(text[words[first][0] if first else 0 : words[end - 1][1] if end < len(words) else None].decode())
                    taken.append(end - first)
            new = {text_col: texts, "taken": taken}
            out = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(new[c], out.column(c).type) if c in new else out.column(c) for c in schema.names], names=schema.names)

    return mix.mapInArrow(cut, schema)
