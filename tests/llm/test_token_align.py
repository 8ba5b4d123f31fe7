"""Aligned tokens against a comparison of all pairs, on texts made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import jobs, token_align

SCHEMA = "doc_id long, text string, n_a string, row string"


@pytest.fixture(scope="module")
def sides():
    return token_align.ByteLevelTokens(jobs.read_tokenizer(jobs.BYTE_LEVEL).decode()), token_align.PieceTokens(jobs.read_tokenizer(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    parts = [*"aabcdeehlloorst  \n\t'.,0159é中文ß😀\xa0\r\x00<>|", " the", " don't", "\n\n", "<|endoftext|>", "<s>", " hello", "  ", "ing", "<0x0A>"]
    made = ["".join(rng.choices(parts, k=rng.choice([1, 3, 10, 60]))) for _ in range(150)]
    return [None, "", " ", "a ", "takes ▁ as a blank", "word" * 2_000, "no blank in 漢字" * 100, *made, *made[:9]]


def aligned_by_pairs(text, a, b, reference):
    """Ids of both sides, groups as text and linked pairs; nothing if bytes differ."""
    ids = (reference.encode(f" {text}", add_special_tokens=False).ids, b.encode(f" {text}")) if text else ([], [])
    tokens = [[side.tokens[i] for i in own] for side, own in zip((a, b), ids, strict=True)]
    if not text or {b"".join(t) for t in tokens} != {f" {text}".encode()}:
        return [], [], "", []
    spans = [list(zip(own, np.cumsum([0, *map(len, t)]).tolist(), np.cumsum([*map(len, t)]).tolist())) for own, t in zip(ids, tokens, strict=True)]
    cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in spans) for low, high in zip([0, *cuts], cuts, strict=False)]
    links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
    return *ids, ";".join(groups), links


@pytest.mark.parametrize("max_frequent", [1_000_000, 5, 0])
def test_alignments_equal_all_pairs(spark, sides, texts, max_frequent):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_LEVEL))
    reference.encode_special_tokens = True
    df = spark.createDataFrame([(i, t, "clash", "kept") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    aligned = token_align.align_tokens(df, *sides)
    got = {r["doc_id"]: r for r in token_align.weigh_links(aligned, *sides, max_frequent=max_frequent).collect()}
    wanted = [aligned_by_pairs(t, *sides, reference) for t in texts]
    counts = Counter(pair for w in wanted for pair in w[3])
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert len(got) == len(texts)
    for i, (a, b, groups, links) in enumerate(wanted):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"], r["row"]) == (len(a), len(b), groups.count("|"), len(links), groups, "kept")
        assert (r["count_sum"], r["n_best"]) == (sum(counts[x] for x in links), sum(counts[x] == most[x[1]] for x in links))


def test_pieces_of_a_merge_give_the_same_overlaps():
    rng = random.Random(2)
    for _ in range(300):
        last = rng.randint(1, 40)
        ends = [np.unique([last, *rng.choices(range(1, last + 1), k=rng.randint(0, last))]) for _ in range(2)]
        found = [[np.concatenate(c).tolist() for c in zip(*token_align.overlaps(*ends, piece=p), strict=True)] for p in (1, 2, 5, 1000)]
        assert all(f == found[-1] for f in found)


def test_no_texts(spark, sides):
    aligned = token_align.align_tokens(spark.createDataFrame([], SCHEMA), *sides)
    assert token_align.weigh_links(aligned, *sides).count() == 0
