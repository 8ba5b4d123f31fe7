"""The corpus pipeline on small tables that the tests make up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, component_id string, known int"


def sentence(rng, words, n):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with odd rows, and columns named like those of the operators."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 8))) for _ in range(3_000)]
    own = {i: sentence(rng, words, 120) for i in range(12)}
    item = sentence(rng, words, 40)
    passage = sentence(rng, words, 20)
    texts = {
        **own,
        20: own[3],  # exact copy
        21: f"{sentence(rng, words, 30)} {item}",  # benchmark text
        22: f"{own[11][:200]} {sentence(rng, words, 100)}",  # an earlier passage
        23: None, 24: "", 25: "12 34 !", 26: f"{passage} {sentence(rng, words, 90)}", 27: "word " * 5_000,
    }
    rows = [(i, t, "en", rng.choice(["a", "b", None]), len(t or ""), "x", "y", 1) for i, t in texts.items()]
    rows += [rows[5]] * 2  # repeated rows
    rows += [(None, sentence(rng, words, 100), None, None, None, None, None, None), (None, own[4], "en", "a", 5, None, None, None), (None, f"{item} end", "en", "a", 5, None, None, None)]
    folder = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def test_each_stage_takes_what_it_should(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean_without_id, copy_without_id, benchmark_without_id = (r[1] for r in rows[-3:])

    def after(stage, docs):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), kept.schema)
        return kept, sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None), {r["text"] for r in kept.collect() if r["doc_id"] is None}

    docs, ids, others = after(corpus_pipeline.known_language, docs)
    assert ids == sorted([*range(12), 5, 5, 20, 21, 22, 26, 27]) and len(others) == 3
    docs, ids, others = after(corpus_pipeline.one_of_near_copies, docs)
    assert ids == [*range(12), 21, 22, 26, 27] and others == {clean_without_id, benchmark_without_id}
    assert copy_without_id not in others
    docs, ids, others = after(corpus_pipeline.without_repeats, docs)
    assert ids == [*range(12), 21, 22, 26, 27] and clean_without_id in others
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts[3] == rows[3][1] and rows[11][1][:200] not in texts[22] and texts[22].endswith(rows[14][1][-300:])
    docs, ids, others = after(corpus_pipeline.without_benchmarks, docs)
    assert ids == [*range(12), 22, 26, 27] and clean_without_id in others
    mixed = corpus_pipeline.mixed(spark, docs, folder).collect()
    assert mixed and all(0 < r["taken"] <= 3 * r["size"] for r in mixed)


def test_passages_that_only_documents_without_an_id_share(spark, tables):
    folder, _ = tables
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=6)) for _ in range(2_000)]
    passage = sentence(rng, words, 30)
    docs = spark.createDataFrame([(None, f"{sentence(rng, words, 50)} {passage} {sentence(rng, words, 50)}", "en", "a", 1) for _ in range(6)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [r["text"] for r in corpus_pipeline.without_repeats(spark, docs, folder).collect()]
    assert len(kept) == 6 and sum(passage in t for t in kept) == 1


def test_benchmark_text_without_an_id_goes(spark, tables):
    folder, rows = tables
    kept = corpus_pipeline.without_benchmarks(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    assert {r["text"] for r in kept if r["doc_id"] is None} == {rows[-3][1], rows[-2][1]}
    assert len(kept) == len(rows) - 2


def test_sources_have_their_share_of_the_mixed_text(spark, tables):
    folder, _ = tables
    rng = random.Random(5)
    sources = {"a": 40, "b": 400, "c": 200}
    texts = {(s, i): "  ".join(f"{s}{i}w{k}" for k in range(rng.randint(0, 300))) + "\n" for s, n in sources.items() for i in range(n)}
    docs = spark.createDataFrame([(i + 1_000 * ord(s), t, "en", s, len(t)) for (s, i), t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.mixed(spark, docs, folder).collect()
    for source in sources:
        rows = [r for r in got if r["source"] == source]
        words = sum(len(r["text"].split()) for r in rows)
        assert words == sum(r["taken"] for r in rows) and abs(words - rows[0]["target"]) <= 0.02 * rows[0]["target"] + 64
    assert sum(r["taken"] == r["size"] for r in got) > 0.95 * len(got)
    assert all(r["text"] in texts[r["source"], r["doc_id"] - 1_000 * ord(r["source"])] and r["n_chars"] == len(r["text"]) for r in got)


def test_no_documents(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
