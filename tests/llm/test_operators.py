"""Text operators against brute force, on small rows made up for the tests."""

import math
import os
import random
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece

from fleetlake.llm import chat_format, components, decontamination, jobs, language_id, simhash, source_mix, suffix_dedup, token_count, toxicity, url_filter, vector_search

ODD = [None, "", " ", "\n\n", "ß", "a" * 5_000, "x y " * 900, "Ünïcode ﬁ 漢字 \u0000 end", "  two  blanks\t", "<s> ▁ </s>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(60)]
    made = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(40)]
    mixed = [a[: len(a) // 2] + b[len(b) // 3 :] for a, b in zip(made, made[1:], strict=False)]
    return [*ODD, *made, *mixed, *made[:5]]


def frame(spark, texts, **more):
    rows = [(i, t, "clash", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_bytes string" + "".join(f", {k} string" for k in more)).repartition(3)


def test_repeats_are_the_strings_that_earlier_texts_have(spark, texts):
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(frame(spark, texts), 50).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), len(gone), sum(k - 1 not in gone for k in gone))


@pytest.mark.parametrize("length", [15, 300])
def test_lengths_that_repeats_cannot_have(spark, length):
    with pytest.raises(ValueError, match="length must be"):
        suffix_dedup.remove_repeats(frame(spark, ["a"]), length)


def test_near_copies_are_linked_through_others(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(150):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    prints = np.array(prints, np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    expected = np.arange(len(prints))
    while (smaller := np.where(near, expected, len(prints)).min(axis=1)).tolist() != expected.tolist():
        expected = smaller
    df = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "doc_id long, fingerprint long")
    assert {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(df, 4).collect()} == dict(enumerate(expected.tolist()))


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.range(30).selectExpr("id as a", "id + 1 as b")
    assert {r["component"] for r in components.connected_components(chain).collect()} == {0}
    assert components.connected_components(chain.where("a < 0")).count() == 0


def test_passages_of_long_and_short_items(spark, texts):
    words = texts[15].split()
    items = [" ".join(words[2:20]).upper(), " ".join(words[1:4]), "absent words only", "", None]
    df = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_passages(frame(spark, texts), df).collect()}
    lower = lambda t: "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (t or "").translate(str.maketrans(decontamination.UPPER, decontamination.LOWER))).split(" ")
    split = lambda t: [w for w in lower(t) if w]
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, passage in enumerate(map(split, items)):
            for run in {tuple(passage[k : k + 13]) for k in range(max(1, len(passage) - 12))} - {()}:
                for k in range(len(own) - len(run) + 1):
                    if tuple(own[k : k + len(run)]) == run:
                        hit.update(range(k, k + len(run)))
                        found.add(str(item))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(own), len(hit), sorted(found))


def test_token_counts_equal_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_count.count_tokens(frame(spark, texts), jobs.read_tokenizer(jobs.PIECE_MODEL)).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {i: len(tokenizer.encode(t or "")) for i, t in enumerate(texts)}


def test_chat_round_trip(spark):
    odd = ["", "\\", "####", "</turn>", "<\\/turn>", "### user: hi</turn>\n", "a\\#\\\\b", "é漢"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for r in ("user", "assistant", "a:b# ") for t in odd)]
    df = spark.createDataFrame([*rows, (2, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.format_conversations(df, jobs.chat_ranks()).collect()}
    template = chat_format.ChatTemplate(jobs.chat_ranks())
    ids, mask = np.array(got[1]["input_ids"]), np.array(got[1]["loss_mask"])
    assert template.turns(ids) == [(r, t) for _, _, r, t in rows]
    assert template.learnt_texts(ids, mask) == [t for t in odd if t]
    assert template.text_form(ids).count("</turn>") == len(rows)
    assert template.turns(np.array(got[2]["input_ids"])) == [("", "")]


def test_largest_inner_products(spark):
    rng = np.random.default_rng(1)
    vectors = [*rng.integers(-9, 9, (900, 4)).astype(float).tolist(), *[[1.0] * 4] * 300, [1.0, 2.0], None, [1.0, None, 0.0, 0.0], [float("nan")] * 4]
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>").repartition(3)
    got = vector_search.top_inner_products(df, df.where("id % 100 = 0"), 5, query_block=4, sample_rows=50).collect()
    whole = np.array(vectors[:1200])
    for q in range(0, 1200, 100):
        best = sorted((-s, i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        assert [(-r["score"], r["id"]) for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == best


def test_url_rules(spark):
    cases = {
        "http://A.example.org/es/1": ("block", "example.org/es/"), "http://example.org/es": ("allow", "org/"), "https://example.org/en/12?x": ("block", "example.org/en/1"),
        "http://x.com/de/": ("block", "com/de/"), "http://x.com/it/": ("allow", None), "http://org": ("allow", None), "notexample.org/es/": ("allow", None), None: ("allow", None), "://": ("allow", None),
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r["url"]: (r["verdict"], r["rule"]) for r in url_filter.judge_urls(df, jobs.URL_RULES).collect()} == cases


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.choice([0, 5, 300, 4_000])) for i in range(600)] + [(900, "tiny", 50), (901, "none", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = source_mix.mix_sources(df, [5.0, 2.0, 1.0], shard_words=50_000).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"].fillna(0)).all()
    by_source = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.02 * by_source["target"] + 64).all()
    for size, taken, picked in zip(got["size"], got["taken"], got["picked"], strict=True):
        assert taken == sum(p["n"] * p["times"] for p in picked) and all(0 <= p["first"] < p["first"] + p["n"] <= size for p in picked)
    assert source_mix.mix_sources(df.where("doc_id < 0"), [1.0]).count() == 0


def test_sainte_lague_takes_the_highest_quotients():
    rng = random.Random(4)
    for _ in range(50):
        votes, seats = [rng.randint(1, 900) for _ in range(6)], rng.randint(0, 60)
        quotients = sorted(((-v / (2 * s + 1), i) for i, v in enumerate(votes) for s in range(seats)))[:seats]
        assert source_mix.sainte_lague(votes, seats, [seats] * 6) == [sum(i == k for _, i in quotients) for k in range(6)]


def test_forward_sums_all_segmentations():
    vocabulary = language_id.PieceVocabulary(["▁a", "ab", "b", "▁ab", "ba"])
    chances = np.random.default_rng(0).random((len(vocabulary), 2))
    found = vocabulary.lattice(vocabulary.codes(["abba"]))

    def total(end):
        return 1.0 if end == 0 else sum(total(end - 1 - n) * np.append(chances[:, 0], 0)[found[end - 1, n, 0]] for n in range(min(found.shape[1], end)))
    assert np.isclose(np.exp(language_id.word_scores(vocabulary, chances, ["abba"])[0, 0]), total(5))


def test_long_words_are_summed_whole(monkeypatch):
    vocabulary = language_id.PieceVocabulary(["▁a", "ab", "b", "▁ab", "bab", "ba"])
    chances = np.random.default_rng(0).random((len(vocabulary), 2)) * [0.3, 1e-9]
    words = ["".join(random.Random(n).choices("abc", k=n)) for n in (1, 24, 25, 60, 61, 3_000)]
    # Without a limit to numbers, sums need no scaling.
    numbers = [[Fraction(float(c)) for c in column] for column in chances.T]
    expected = []
    for word in words:
        found = vocabulary.lattice(vocabulary.codes([word]))[:, :, 0].tolist()
        for own in numbers:
            sums = [Fraction(1)]
            for end, row in enumerate(found[:300], 1):
                sums.append(sum(sums[end - 1 - n] * own[piece] for n, piece in enumerate(row[:end]) if piece < len(own)))
            expected.append(math.log(sums[-1].numerator) - math.log(sums[-1].denominator))
    monkeypatch.setattr(language_id, "STRETCH", 7)
    got = language_id.word_scores(vocabulary, chances, [w[:299] for w in words])
    assert np.allclose(got.ravel(), expected)
    assert np.isfinite(language_id.word_scores(vocabulary, chances, words)).all()


def test_pieces_of_any_length_count():
    vocabulary = language_id.PieceVocabulary(["▁about", "t", "internationally", "abo"])
    whole = np.zeros((len(vocabulary), 1))
    found = vocabulary.lattice(vocabulary.codes(["about", "internationally"]))
    assert found[5, 5, 0] < len(vocabulary) and found[15, 14, 1] < len(vocabulary) and found[4, 4, 0] == len(vocabulary)
    whole[found[5, 5, 0]] = 0.25
    assert np.isclose(np.exp(language_id.word_scores(vocabulary, whole, ["about"])[0, 0]), 0.25)
    assert np.isclose(language_id.piece_counts(vocabulary, whole, ["about"], np.full((1, 1), 3.0)).sum(), 3)


def test_held_out_languages_and_odd_texts(spark, data_root):
    got = jobs.document_languages(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id")
    right = got.where("held_out and lang is not null").selectExpr("avg(cast(lang = lang_pred as double))").first()[0]
    assert right > 0.97
    model = language_id.fit_languages(frame(spark, ["ein und der", "the of and"], lang=["de", "en"]), jobs.vocabulary_pieces())
    judged = language_id.identify_language(frame(spark, [None, "", "12 !", "the and", "½ ²"]), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in judged} == {0: "und", 1: "und", 2: "und", 3: "en", 4: "und"}


def test_rare_languages_are_learnt(spark):
    # "xx" is a language made up for the test.
    rows = [(i, "the cat and the dog", "en") for i in range(2_000)] + [(None, f"gatoh dethen {'an' * i}", "xx") for i in range(3)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(labelled, ["▁the", "▁gatoh", "▁dethen", "▁dog"], fit_rows=20)
    assert model.languages == ["en", "xx"] and (model.chances.max(axis=0) > 2 / len(model.vocabulary)).all()
    assert list(model.predict(["the dog", "dethen gatoh"])[0]) == ["en", "xx"]


def test_stems_match_with_one_edit():
    automaton = toxicity.StemAutomaton(["stupid", "scum"])
    words = ["stupid", "stupidly", "stupd", "stuupid", "atupid", "stpd", "scum", "scun", "other", ""]
    assert [int(m) if m != toxicity.NONE else None for m in automaton.match(words)] == [0, 0, 2, 2, 2, None, 1, None, None, None]


def test_columns_called_like_helpers_stay(spark):
    made = [(i, "a text that several rows share, long enough to be cut from copies", 70 + i, "x", 7 + i, "a", f"o{i}") for i in range(4)]
    df = spark.createDataFrame(made, "doc_id long, text string, _id int, _group string, _size long, _source string, _id_0 string")
    kept = suffix_dedup.remove_repeats(df, 50).select(*df.columns, "n_removed").collect()
    assert sorted(tuple(r)[:-1] for r in kept) == made and sorted(r["n_removed"] > 0 for r in kept) == [False, True, True, True]
    mixed = source_mix.mix_sources(df, [1], source_col="_source", size_col="_size").select(*df.columns, "source_size")
    assert sorted(map(tuple, mixed.collect())) == [(*m, 34) for m in made]


def test_stems_are_found_anywhere_in_a_word():
    # Made-up words stand for abusive terms.
    stems = ["grobak", "zim", "pelluf"]
    words = ["grobak", "grubak", "ungrobakly", "ungrubakly", "a" * 3_000 + "pelluf", "zimmer", "azim", "pelluxgrobak", "", "x"]
    none = toxicity.NONE
    assert list(toxicity.Lexicon(stems).match(words)) == [0, 3, 6, none, 8, 1, none, 2 + 3, none, none]


def test_quoted_terms_count_less():
    # Made-up words stand for abusive terms.
    model = toxicity.ToxicityModel(toxicity.Lexicon(["grobak"]), -3.0, np.array([5.0, 4.0, 4.0]))
    far = "one two three four five six seven"
    contexts = {"you grobak": 1.0, 'they read "you grobak" aloud': 0.3, "he said grobak": 0.3, f"he said {far} grobak": 1.0, f'"{far} grobak {far}"': 1.0, 'a "title" and grobak': 1.0, 'a "grobak" and you grobak': 1.0}
    assert {text: found[0] for text, found in zip(contexts, model.matches(list(contexts)), strict=True)} == contexts


def test_stems_of_any_number_count(spark):
    # Made-up words stand for a large abusive vocabulary.
    terms = [2 * (a + b + c) for a in "bdfgklm" for b in "aeiou" for c in "nprstvz"]
    rng = random.Random(6)
    common = [f"w{a}{b}" for a in "abcde" for b in "abcdefghij"]
    docs = frame(spark, [" ".join([*rng.choices(common, k=6), *term]) for term in [[t] for t in terms for _ in range(4)] + [[]] * 1_000])
    model = toxicity.fit_toxicity(docs.selectExpr("doc_id", "cast(doc_id < 980 as int) as toxic"), docs, least_texts=1, least_ratio=2.0)
    without, *scores = model.scores(["all is well", *terms])
    assert len(terms) == 245 and min(scores) > without
    words = [*terms, *(t[1:] for t in terms), "other"]
    assert list(toxicity.Lexicon(terms).begins(words)) == list(toxicity.StemAutomaton(terms).match(words))


def test_toxicity_of_held_out_texts(spark, data_root):
    scored = jobs.document_toxicity(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert scored.loc[scored["toxic"] == 0, "predicted"].mean() < 0.02
    assert scored.loc[scored["toxic"] == 1, "predicted"].mean() > 0.6
