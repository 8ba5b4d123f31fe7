"""Importance resampling against a plain computation, on texts made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import xxhash

from fleetlake.llm import importance

SCHEMA = "doc_id long, text string, weight string, id string"


def runs_of(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return words, [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 5))) for _ in range(50)]
    made = [" ".join(rng.choices(words, k=rng.randint(10, 60))) + rng.choice(["", "!", "\n"]) for _ in range(300)]
    return [None, "", "... --", "A-b_c'd É é", "long" * 5_000, "x y " * 900, *made, *made[:20]]


def test_weights_and_ranks_equal_a_plain_computation(spark, texts, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK", 100)
    target = [texts[7], texts[8], None]
    df = spark.createDataFrame([(i, t, "clash", "kept") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    described, wished = (importance.bucket_texts(d, buckets=100) for d in (df, spark.createDataFrame([(t,) for t in target], "text string")))
    gains = importance.bucket_gains(importance.count_buckets(described, 100), importance.count_buckets(wished, 100))
    got = {r["doc_id"]: r for r in importance.draw_documents(importance.weigh_texts(described, gains), percent=30).collect()}

    s, t = (Counter(zlib.crc32(run) % 100 for text in side for run in runs_of(text)[1]) for side in (texts, target))
    wanted = [math.floor(1000 * math.log((t[k] + 1) * (s.total() + 100) / ((s[k] + 1) * (t.total() + 100)))) for k in range(100)]
    assert gains.tolist() == wanted
    scores = {}
    for i, text in enumerate(texts):
        words, runs = runs_of(text)
        weight = sum(wanted[zlib.crc32(run) % 100] for run in runs)
        noise = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        assert (got[i]["n_words"], got[i]["n_features"], got[i]["weight"], got[i]["score"], got[i]["id"]) == (len(words), len(runs), weight, score, "kept")
        if len(words) >= 20:
            scores[i] = score
    drawn = sorted(scores, key=lambda i: (-scores[i], i))[: 30 * len(scores) // 100]
    assert {i: r["rank"] for i, r in got.items() if r["rank"]} == {i: k for k, i in enumerate(drawn, 1)}


def test_runs_with_equal_hashes_keep_their_own_slots(monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda run: len(run))
    runs = [b"a", b"b", b"a", b"cc", b"dd", b"b", b"cc"]
    slots, owners = importance.intern(runs)
    assert [runs[owners[s]] for s in slots] == runs
    assert len(set(slots.tolist())) == 4


def test_no_texts(spark):
    nothing = importance.bucket_texts(spark.createDataFrame([], SCHEMA))
    gains = importance.bucket_gains(importance.count_buckets(nothing), importance.count_buckets(nothing))
    assert set(gains.tolist()) == {0}
    assert importance.draw_documents(importance.weigh_texts(nothing, gains)).count() == 0
