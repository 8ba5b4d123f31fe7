"""Removing passages that earlier documents have, with suffix arrays.

A passage counts from ``length`` bytes on. All suffixes of a corpus do not fit
one suffix array, so they are dealt out: every string of ``length`` bytes goes
where the smallest hash of its 20-byte parts sends it, and equal strings meet.

1. Only the smallest hashes travel at first. Those that a single document has
   are dropped, and with them all text that cannot repeat.
2. What is left travels as fragments, each with the neighbouring strings that
   share a smallest hash. A task puts the suffixes of its fragments in order.
   Equal ones stand in document order there, so a suffix has an earlier match
   exactly if its previous smaller document lies in the same run.
3. The matches go back to their documents, whose covered bytes are removed.

Parts that a sample of the corpus has often are chosen last as smallest hash.
Strings with such a part then spread by their other parts, and strings that
have no other part are few and merged before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.words import expected_sample, set_aside, small_batches
from fleetlake.session import materialize, run_folder

PART = 20
# Bytes of text that are hashed at a time.
CHUNK = 1 << 20
BLOCK = 400_000
# Texts whose smallest hashes are merged before they travel.
BATCH = 3_000
# Document groups for each shuffle partition; a worker holds one at a time.
GROUPS = 4
COMMON_BITS = 22

BYTE_HASHES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)

ASKED = "part int, direct boolean, hashes binary, owners binary"
SENT = "part int, direct boolean, owners binary, texts binary"
# A fragment: document group, row in the group, document id, first byte, number of strings, smallest hash.
OWNER = np.dtype([("group", "<i4"), ("row", "<i4"), ("id", "<i8"), ("start", "<i4"), ("n", "u1"), ("key", "<u8")])
COVERED = np.dtype([("row", "<i4"), ("start", "<i4"), ("n", "u1")])


def part_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the PART bytes from each place on."""
    sizes = {1: BYTE_HASHES[text]}
    for n in (1, 2, 4, 8):
        sizes[2 * n] = sizes[n][:-n] * FACTOR + (sizes[n][n:] ^ sizes[n][n:] >> np.uint64(29))
    whole = sizes[16][: -PART + 16] * FACTOR + sizes[4][16:]
    whole ^= whole >> np.uint64(32)
    whole *= FACTOR
    return whole ^ whole >> np.uint64(29)


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        hashes = np.minimum(hashes[:-done], hashes[done:])
        done *= 2
    return np.minimum(hashes[: len(hashes) - width + done], hashes[width - done :]) if done < width else hashes


def runs(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of wanted places with equal keys."""
    begins = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (wanted[1:] != wanted[:-1])]))
    lengths = np.diff(np.append(begins, len(keys)))
    return begins[wanted[begins]], lengths[wanted[begins]]


def chunks(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """Texts in chunks of about CHUNK bytes: the bytes, where each text begins,
    the first text's number, and at which places a whole string begins."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        text = data[offsets[first] : offsets[last]]
        if len(text) >= length:
            ends = offsets[first + 1 : last + 1] - offsets[first]
            whole = np.ones(len(text), bool)
            late = (ends[:, None] - np.arange(1, length)).ravel()
            whole[late[late >= 0]] = False
            yield text, offsets[first:last] - offsets[first], first, whole[: len(text) - length + 1]
        first = last


def _short(keys: np.ndarray) -> np.ndarray:
    """The upper five bytes; the lower ones choose the task."""
    return keys >> np.uint64(24)


def _packed(order: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``order`` split where the sorted ``keys`` change."""
    if len(order):
        cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        yield from zip(keys[cuts].tolist(), np.split(order, cuts[1:]), strict=True)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def _ask(batch: pa.RecordBatch, length: int, parts: int) -> list[tuple]:
    """The smallest hashes of a batch's texts, for the task that counts them."""
    groups = batch.column("_group").to_numpy()
    found = []
    for text, begins, first, whole in chunks(batch.column("_text"), length):
        keys = smallest(part_hashes(text), length - PART + 1)
        at, _ = runs(keys, whole)
        found.append(np.stack([keys[at], (first + np.searchsorted(begins, at, "right") - 1).astype(np.uint64)]))
    keys, texts = np.concatenate([np.empty((2, 0), np.uint64), *found], axis=1)
    order = np.lexsort((texts, keys))
    keys, texts = keys[order], texts[order].astype(np.int64)
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])])[: len(keys)]
    keys, owners = keys[new], groups[texts[new]]
    begins = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    times = np.diff(np.append(np.flatnonzero(begins), len(keys)))
    several = np.repeat(times > 1, times)
    # What several texts of the batch share is known to repeat; others hear of it once, as if from two texts.
    rows = [(int(g % parts), True, _short(keys[own]).tobytes(), owners[own].tobytes()) for g, own in _by(np.flatnonzero(several), owners)]
    told = np.repeat(keys[begins][times > 1], 2)
    keys, owners = np.concatenate([keys[~several], told]), np.concatenate([owners[~several], np.full(len(told), -1, owners.dtype)])
    part = (keys % np.uint64(parts)).astype(np.int64)
    return rows + [(int(p), False, _short(keys[own]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes(), owners[own].tobytes()) for p, own in _by(np.lexsort((keys, owners)), part)]


def _by(chosen: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``chosen`` split by its keys, in the given order within each."""
    order = chosen[np.argsort(keys[chosen], kind="stable")]
    return _packed(order, keys[order])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which hashes repeat, for each group of documents that has them."""
    hashes, owners = [], []
    for row in (r for b in batches for r in b.to_pylist()):
        groups = np.frombuffer(row["owners"], np.int32)
        if row["direct"]:
            yield _batch([(int(groups[0]), row["hashes"])], "_group int, hashes binary")
            continue
        wide = np.zeros((len(groups), 8), np.uint8)
        wide[:, :5] = np.frombuffer(row["hashes"], np.uint8).reshape(-1, 5)
        hashes.append(wide.view("<u8").ravel() | np.uint64(row["part"]) << np.uint64(40))
        owners.append(groups)
    if hashes:
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        same = hashes[1:] == hashes[:-1]
        repeated = (np.append(same, False) | np.append(False, same)) & (owners >= 0)
        low = hashes & np.uint64((1 << 40) - 1)
        yield _batch([(g, low[own].tobytes()) for g, own in _by(np.flatnonzero(repeated), owners)], "_group int, hashes binary")


def _ordered(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("_id", "ascending"), ("_text", "ascending")])


def _fragments(documents: pa.Table, answers: pa.Table, length: int, parts: int, common: np.ndarray) -> list[tuple]:
    """The text that may repeat, for the tasks that order its suffixes."""
    documents = _ordered(documents)
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(h, np.uint64) for h in answers.column("hashes").to_pylist())]))
    if not len(known) or not len(documents):
        return []
    group, ids = documents.column("_group")[0].as_py(), documents.column("_id").to_numpy()
    strings, width = length - PART + 1, 2 * length - PART
    owners, texts = [], []
    for text, begins, first, whole in chunks(documents.column("_text").combine_chunks(), length):
        hashes = part_hashes(text)
        keys = smallest(hashes, strings)
        at, n = runs(keys, whole)
        short = _short(keys[at])
        known_at = np.minimum(np.searchsorted(known, short), len(known) - 1)
        steps = np.zeros(len(whole) + 1, np.int32)
        repeated = known[known_at] == short
        np.add.at(steps, at[repeated], 1)
        np.subtract.at(steps, at[repeated] + n[repeated], 1)
        ranked = hashes >> np.uint64(1) | common[hashes >> np.uint64(64 - COMMON_BITS)].astype(np.uint64) << np.uint64(63)
        keys = smallest(ranked, strings)
        at, n = runs(keys, np.cumsum(steps)[:-1] > 0)
        # Periodic text can keep one smallest hash for long.
        pieces = -(-n // strings)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at, n = np.repeat(at, pieces) + nth * strings, np.minimum(np.repeat(n, pieces) - nth * strings, strings)
        own = np.zeros(len(at), OWNER)
        row = first + np.searchsorted(begins, at, "right") - 1
        own["group"], own["row"], own["id"], own["start"], own["n"], own["key"] = group, row, ids[row], at - begins[row - first], n, keys[at]
        padded = np.concatenate([text, np.zeros(width, np.uint8)])
        cut = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
        cut[np.arange(width) >= (n + length - 1)[:, None]] = 0
        owners.append(own)
        texts.append(cut)
    if not owners:
        return []
    owners, texts = np.concatenate(owners), np.concatenate(texts)
    first = _first_of_equal(texts, owners)
    later = owners["id"] > owners["id"][first]
    covered = np.flatnonzero(later)
    rows = [(group % parts, True, owners[covered].tobytes(), None)] if len(covered) else []
    # Of equal fragments the first document's travel, so one that all have travels once per group.
    part = (owners["key"] % np.uint64(parts)).astype(np.int64)
    return rows + [(int(p), False, owners[own].tobytes(), texts[own].tobytes()) for p, own in _by(np.flatnonzero(~later), part)]


def _words(texts: np.ndarray) -> list[np.ndarray]:
    """Rows of bytes as columns of big-endian words, the last one first."""
    full = np.zeros((len(texts), -(-texts.shape[1] // 8) * 8), np.uint8)
    full[:, : texts.shape[1]] = texts
    return [c.astype(np.uint64) for c in full.view(">u8").T[::-1]]


def _first_of_equal(texts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each row of ``texts`` the equal row with the smallest document id."""
    words = _words(texts)
    order = np.lexsort((owners["id"], owners["n"], *words))
    same = owners["n"][order[1:]] == owners["n"][order[:-1]]
    for word in words:
        same &= word[order[1:]] == word[order[:-1]]
    begins = np.maximum.accumulate(np.where(np.append(False, same), 0, np.arange(len(order))))
    first = np.empty(len(order), np.int64)
    first[order] = order[begins]
    return first


def _match(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The strings that an earlier document has, for each group of documents."""
    owners, texts = [np.empty(0, OWNER)], [np.empty((0, 2 * length - PART), np.uint8)]
    for row in (r for b in batches for r in b.to_pylist()):
        own = np.frombuffer(row["owners"], OWNER)
        if row["direct"]:
            yield _covered(own)
        else:
            owners.append(own)
            texts.append(np.frombuffer(row["texts"], np.uint8).reshape(len(own), -1))
    owners, texts = np.concatenate(owners), np.concatenate(texts)
    first = _first_of_equal(texts, owners)
    later = owners["id"] > owners["id"][first]
    yield _covered(owners[later])
    # Different fragments with the same smallest hash may share some strings.
    left = np.flatnonzero(~later)
    left = left[np.argsort(owners["key"][left], kind="stable")]
    keys = owners["key"][left]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(left) else np.empty(0, int)
    sizes = np.diff(np.append(begins, len(left)))
    left = left[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    upto = np.cumsum(np.add.reduceat(owners["n"][left].astype(np.int64), np.cumsum(sizes) - sizes)) if len(sizes) else sizes
    for block in np.split(left, np.cumsum(sizes)[np.flatnonzero(np.diff(upto // BLOCK))]):
        if len(block):
            yield _covered(_earlier_matches(owners[block], texts[block], length))


def _earlier_matches(owners: np.ndarray, texts: np.ndarray, length: int) -> np.ndarray:
    """The single strings of fragments that a smaller document has too, by
    the order of all suffixes: those equal in ``length`` bytes form a run, and
    within it the documents ascend, so the previous smaller one begins it."""
    n = owners["n"].astype(np.int64)
    row = np.repeat(np.arange(len(owners)), n)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    suffixes = np.lib.stride_tricks.sliding_window_view(texts.ravel(), length)[row * texts.shape[1] + at]
    words, ids = _words(suffixes), owners["id"][row]
    order = np.lexsort((ids, *words))
    common = np.ones(max(len(order) - 1, 0), bool)
    for word in words:
        common &= word[order[1:]] == word[order[:-1]]
    begins = np.maximum.accumulate(np.where(np.append(False, common), 0, np.arange(len(order))))
    matched = np.sort(order[ids[order] > ids[order[begins]]])
    out = owners[row[matched]]
    out["start"] += at[matched].astype(np.int32)
    out["n"] = 1
    return out


def _covered(owners: np.ndarray) -> pa.RecordBatch:
    out = np.empty(len(owners), COVERED)
    for name in COVERED.names:
        out[name] = owners[name]
    return _batch([(g, out[own].tobytes()) for g, own in _by(np.arange(len(owners)), owners["group"])], "_group int, covered binary")


def _removed(begins: np.ndarray, covered: np.ndarray, length: int) -> np.ndarray:
    """Which of all bytes lie in a covered string; ``begins`` has where each
    text begins, and at last their end."""
    steps = np.zeros(begins[-1] + 1, np.int32)
    start = begins[covered["row"]] + covered["start"]
    np.add.at(steps, start, 1)
    np.subtract.at(steps, start + covered["n"] + length - 1, 1)
    return np.cumsum(steps)[:-1] > 0


def remove_repeats(df: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 1_000) -> DataFrame:
    """``df`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes. A byte is removed if it lies in a string of
    ``length`` bytes that also begins in a row with a smaller id; ``kept`` has
    the other bytes, as binary, and ``n_spans`` counts the removed runs. Null
    texts are empty, null ids come last, and rows with equal ids don't match
    each other. Repeats within one text stay. Other columns stay as they are,
    and columns with one of the four names are replaced. ``length`` may be 21
    to 274.
    """
    # Fragments count their strings, length - PART + 1 at most, in one byte.
    if not PART < length < PART + 255:
        raise ValueError(f"length must be between {PART + 1} and {PART + 254}")
    spark = df.sparkSession
    small_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "repeats")
    new = [T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]
    df, renamed = set_aside(df.drop(*(f.name for f in new)), ["_id", "_text", "_group"])
    id_col, text_col = (renamed.get(c, c) for c in (id_col, text_col))
    columns = df.columns
    documents = df.withColumns({
        "_id": F.coalesce(F.col(id_col), F.lit(2**63 - 1)).cast("long"),
        "_text": F.coalesce(F.col(text_col), F.lit("")).cast("binary"),
        "_group": F.pmod(F.xxhash64(id_col, text_col), F.lit(GROUPS * parts)).cast("int"),
    })
    texts = documents.select("_group", "_id", "_text")
    common = spark.sparkContext.broadcast(_common_parts(expected_sample(texts, sample_rows, "_id"), sample_rows))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            yield _batch(_ask(part, length, parts), ASKED)

    asked = texts.select("_group", "_text").mapInArrow(ask, ASKED)
    answers = materialize(asked.repartitionById(parts, F.col("part")).mapInArrow(_answer, "_group int, hashes binary"), f"{folder}/answers")

    def cut(documents: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_batch(_fragments(documents.combine_chunks(), answers, length, parts, common.value), SENT)])

    sent = texts.groupBy("_group").cogroup(answers.groupBy("_group")).applyInArrow(cut, SENT)
    covered = materialize(sent.repartitionById(parts, F.col("part")).mapInArrow(lambda batches: _match(batches, length), "_group int, covered binary"), f"{folder}/covered")

    def remove(documents: pa.Table, covered: pa.Table) -> pa.Table:
        documents = _ordered(documents.combine_chunks()).combine_chunks()
        found = np.concatenate([np.empty(0, COVERED), *(np.frombuffer(c, COVERED) for c in covered.column("covered").to_pylist())])
        texts = documents.column("_text").to_pylist()
        begins = np.cumsum([0, *map(len, texts)])
        gone = _removed(begins, found, length)
        kept, removed, spans = [], [], []
        for text, a, b in zip(texts, begins, begins[1:], strict=False):
            own = gone[a:b]
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if removed[-1] else text)
        out = documents.select(columns)
        for name, values, kind in (("kept", kept, pa.binary()), ("n_bytes", map(len, texts), pa.int64()), ("n_removed", removed, pa.int64()), ("n_spans", spans, pa.int64())):
            out = out.append_column(name, pa.array(values, kind))
        return out

    out = documents.groupBy("_group").cogroup(covered.groupBy("_group")).applyInArrow(remove, T.StructType([*df.schema.fields, *new]))
    return out.withColumnsRenamed({now: name for name, now in renamed.items()})


def _common_parts(sample: DataFrame, rows: int) -> np.ndarray:
    """Flags for hashes of parts that one in a hundred sampled texts has."""
    texts = sample.select("_text").toArrow().column("_text").to_pylist()
    hashes = [np.unique(part_hashes(np.frombuffer(t, np.uint8))) for t in texts if len(t) > PART]
    flags = np.zeros(1 << COMMON_BITS, bool)
    if hashes:
        found, times = np.unique(np.concatenate(hashes), return_counts=True)
        flags[found[times >= max(2, len(texts) // 100)] >> np.uint64(64 - COMMON_BITS)] = True
    return flags
