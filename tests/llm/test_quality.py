"""Votes of labelled neighbours, on texts made up for the tests and held-out labels."""

import os

import numpy as np

from fleetlake.llm import jobs, quality

# Made-up prose and junk.
GOOD = [f"The {w} went home. It was late, and nobody saw the {w}." for w in ("dog", "man", "cat", "bird", "child", "fox")]
BAD = [f"{w}!! {w}!! {w}!! BUY!! | {w} | {w}" for w in ("NOW", "YES", "WIN", "ACT", "GO", "TOP")]


def model_of(spark, rows):
    df = spark.createDataFrame([(i, t, q) for i, (t, q) in enumerate(rows)], "doc_id long, text string, quality int")
    return quality.fit_quality(df.select("doc_id", "quality"), df.select("doc_id", "text"))


def test_votes_weigh_by_similarity(spark):
    model = model_of(spark, [*((t, 1) for t in GOOD), *((t, 0) for t in BAD), (None, 0), ("ignored", None)])
    model.neighbours = 3
    texts = [GOOD[0], BAD[1], "", "The owl slept. It was dark, and nobody saw it.", "OH!! OH!! SEE!! | OH | OH"]
    vectors = quality.unit_rows(quality.term_counts(texts) @ model.projection)
    for score, vector in zip(model.scores(texts), vectors, strict=True):
        cosines = sorted(((float(np.dot(v, vector)), q) for v, q in zip(model.vectors, model.labels, strict=True)), reverse=True)[:3]
        votes = [(max(c, 1e-6) ** 4, q) for c, q in cosines]
        assert abs(score - sum(v * q for v, q in votes) / sum(v for v, _ in votes)) < 1e-3
    assert [s >= 0.7 for s in model.scores(texts)] == [True, False, False, True, False]


def test_every_row_gets_a_score(spark):
    df = spark.createDataFrame([(1, None, 5), (1, "", 5), (1, "", 5), (None, "word " * 50_000, 5)], "doc_id long, text string, score int")
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(df, model_of(spark, [(GOOD[0], 1), (BAD[0], 0)])).collect())
    unlabelled = quality.score_quality(df, model_of(spark, [("unlabelled", None)]))
    assert [r["score"] for r in unlabelled.collect()] == [0.5] * 4
    assert quality.score_quality(df.limit(0), model_of(spark, [])).count() == 0


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "quality").toPandas()
    right = rows["predicted"] == rows["quality"]
    assert right[rows["quality"] == 1].mean() > 0.98
    assert right[rows["quality"] == 0].mean() > 0.95
