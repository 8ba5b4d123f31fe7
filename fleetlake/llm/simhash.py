"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints are merged first. Two fingerprints that differ in at most
``bits`` of 64 bits agree on at least one of ``bits + 1`` stretches, so the
distinct ones are dealt out by each stretch in turn. Each task holds its
fingerprints as a binary trie (a sorted array whose ranges are the nodes) and
joins it with itself: it walks down pairs of nodes together, counts the bits
in which they differ, and drops a pair when the count exceeds the budget.
Pairs of nodes that are already linked are dropped too, so a task returns at
most one link per fingerprint however dense a group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.words import small_batches
from fleetlake.session import materialize, run_folder

SEED = 42
# Node pairs that are walked side by side.
CHUNK = 500_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of the text's word shingles, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, shingle: int = 4, text_col: str = "text", to: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each whole text as a long in ``to``."""
    small_batches(df.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return df.withColumn(to, hashed(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def link_trie(keys: np.ndarray, budget: int, equal: int, chunk: int = CHUNK) -> np.ndarray:
    """For each of the sorted, distinct ``keys`` the number of the first key
    in its group, when keys are linked that agree in the top ``equal`` bits
    and differ in at most ``budget`` of the others."""
    group = np.arange(len(keys))
    # Node pairs as rows (begin, end, begin, end, bits that differ), all at one depth.
    todo = [(63, np.array([[0, len(keys), 0, len(keys), 0]]))] if len(keys) > 1 else []
    while todo:
        bit, pairs = todo.pop()
        changes = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]]))
        a, a_end, b, b_end, _ = pairs.T
        linked = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (group[a] == group[b])
        pairs = pairs[~linked]
        if len(pairs) > chunk:
            todo += [(bit, half) for half in np.array_split(pairs, 2)]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        a, b = pairs[single, 0], pairs[single, 2]
        differ = keys[a] ^ keys[b]
        near = (np.bitwise_count(differ) <= budget) & (differ >> np.uint64(63 - equal) >> np.uint64(1) == 0)
        group = _merge(group, a[near], b[near])
        pairs = pairs[~single]
        if not len(pairs):
            continue
        a, a_end, b, b_end, apart = pairs.T
        a_half, b_half = _halves(keys, a, a_end, bit), _halves(keys, b, b_end, bit)
        below = [(a, a_half, b, b_half, apart), (a_half, a_end, b_half, b_end, apart)]
        if bit < 64 - equal:
            other = a != b  # A node with itself has this pair only once.
            below += [(a, a_half, b_half, b_end, apart + 1), (a_half[other], a_end[other], b[other], b_half[other], apart[other] + 1)]
        children = np.concatenate([np.stack(x, axis=1) for x in below])
        kept = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= budget)
        todo.append((bit - 1, children[kept]))
    return group


def _halves(keys: np.ndarray, begin: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """Where the keys of each node begin that have ``bit`` set."""
    shift = np.uint64(bit)
    return np.clip(np.searchsorted(keys, (keys[begin] >> shift | np.uint64(1)) << shift), begin, end)


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` after linking ``a`` with ``b``; its entries are the smallest members."""
    a, b = group[a], group[b]
    while len(a := a[apart := a != b]):
        b = b[apart]
        parent = np.arange(len(group))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        group, a, b = parent[group], parent[a], parent[b]
    return group


def near_duplicates(df: DataFrame, bits: int = 4, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` for each row of ``df``.

    ``df`` has ``fingerprint`` (long). Fingerprints that differ in at most
    ``bits`` bits are linked, and ``component_id`` is the smallest id that
    links lead to, the row's own included. Texts without words have
    fingerprint 0 and are linked like others. Repeated rows stay; null ids
    are never the smallest.
    """
    rows = df.select(id_col, "fingerprint")
    distinct = rows.groupBy("fingerprint").agg(F.min(id_col).alias("node"))
    cuts = [round(64 * i / (bits + 1)) for i in range(bits + 2)]

    def turned(start: int, end: int) -> Column:
        """The fingerprint turned so that bits ``start`` to ``end`` come first."""
        key = F.shiftleft("fingerprint", start).bitwiseOR(F.shiftrightunsigned("fingerprint", (64 - start) % 64))
        return F.struct(F.lit(start).alias("turn"), key.alias("key"), F.shiftrightunsigned(key, 64 - end + start).alias("stretch"))

    dealt = distinct.where("node is not null").select("node", F.inline(F.array(*(turned(a, b) for a, b in zip(cuts, cuts[1:], strict=False)))))
    widths = dict(zip(cuts, np.diff(cuts).tolist(), strict=False))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.stack([b.column(c).to_numpy() for c in ("turn", "key", "node")]) for b in batches]
        turns, keys, nodes = np.concatenate([np.empty((3, 0), np.int64), *held], axis=1)
        for turn, width in widths.items():
            own = np.flatnonzero(turns == turn)
            own = own[np.argsort(keys[own].view(np.uint64))]
            group = link_trie(keys[own].view(np.uint64), bits, width)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[own][group])], names=["a", "b"]).filter(pa.array(group != np.arange(len(own))))

    links = dealt.repartition("turn", "stretch").select("turn", "key", "node").mapInArrow(link, "a long, b long")
    members = connected_components(links)
    named = distinct.join(members, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    # Written first, so that a fingerprint that many rows share can be split over tasks.
    named = materialize(named, run_folder(df.sparkSession, "fingerprint-components"))
    return rows.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def find_near_duplicates(df: DataFrame, shingle: int = 4, bits: int = 4, id_col: str = "doc_id") -> DataFrame:
    """``near_duplicates`` of texts; their fingerprints are computed once."""
    hashed = add_fingerprints(df.select(id_col, "text"), shingle).select(id_col, "fingerprint")
    return near_duplicates(materialize(hashed, run_folder(df.sparkSession, "fingerprints")), bits, id_col)
