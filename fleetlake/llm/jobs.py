"""The operators applied to the text tables of a folder.

Each job takes the session and a folder of Parquet tables (``documents``,
``labels``, ``benchmark``, ``conversations``, ``embeddings``, ``pages``) and
returns one row per item. ``TOKENIZER_DIR`` names the folder with the
vocabularies of public tokenizers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (
    chat_format, decontamination, importance, language_id, quality, simhash, source_mix, suffix_dedup, token_align, token_count, toxicity, url_filter, vector_search,
)
from fleetlake.session import materialize, run_folder
from fleetlake.sources.tables import read_table

DOCUMENTS = "documents"

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL = "byte_bpe_50k.json"
CHAT_RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "org"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/en/1"),
    url_filter.Rule(url_filter.ALLOW, "com", "/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com", "/de/"),
)

# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

TOXIC_FROM = 0.7
GOOD_FROM = 0.7


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def chat_ranks() -> dict[bytes, int]:
    lines = map(bytes.split, read_tokenizer(CHAT_RANKS).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def vocabulary_pieces() -> list[str]:
    return token_count.pieces(read_tokenizer(PIECE_MODEL))


def fold_of(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    documents = read_table(spark, sf_dir, DOCUMENTS).select("doc_id", "text")
    cut = suffix_dedup.remove_repeats(documents, length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is; a third of the labels is held out."""
    documents = read_table(spark, sf_dir, DOCUMENTS).select("doc_id", "text")
    known = read_table(spark, sf_dir, "labels").where(fold_of("doc_id", 3) != 1)
    model = toxicity.fit_toxicity(known, documents)
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best partners, by integer inner product, of every hundredth vector."""
    vectors = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("double")).alias("vector"), "embedding")
    vectors = vectors.where(F.forall("embedding", vector_search.is_finite)).drop("embedding")
    found = vector_search.top_inner_products(vectors, vectors.where("id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out."""
    documents = read_table(spark, sf_dir, DOCUMENTS).select("doc_id", "text", "lang")
    model = language_id.fit_languages(documents.where(fold_of("doc_id", 4) != 2), vocabulary_pieces())
    return language_id.identify_language(documents.select("doc_id", "text"), model).select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    documents = read_table(spark, sf_dir, DOCUMENTS)
    sized = documents.select("doc_id", "source", source_mix.count_words("text").alias("size"))
    sized = materialize(sized, run_folder(spark, "document-sizes"))
    return source_mix.mix_sources(sized, SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its SimHash and its group of near copies."""
    found = simhash.find_near_duplicates(read_table(spark, sf_dir, DOCUMENTS), shingle=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items."""
    found = decontamination.find_passages(read_table(spark, sf_dir, DOCUMENTS), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 4096-token window."""
    documents = read_table(spark, sf_dir, DOCUMENTS).select("doc_id", "text")
    counted = token_count.count_tokens(documents, read_tokenizer(PIECE_MODEL))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how
    common the linked pairs are in all documents."""
    a, b = token_align.ByteLevelTokens(read_tokenizer(BYTE_LEVEL).decode()), token_align.PieceTokens(read_tokenizer(PIECE_MODEL))
    aligned = token_align.align_tokens(read_table(spark, sf_dir, DOCUMENTS).select("doc_id", "text"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs"), run_folder(spark, "token-alignments"))
    return token_align.weigh_links(aligned, a, b).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draws the twentieth of the documents that is most like benchmark texts."""
    documents = importance.bucket_texts(read_table(spark, sf_dir, DOCUMENTS).select("doc_id", "text")).drop("text")
    documents = materialize(documents, run_folder(spark, "document-features"))
    benchmark = importance.bucket_texts(read_table(spark, sf_dir, "benchmark").select("text"))
    gains = importance.bucket_gains(importance.count_buckets(documents), importance.count_buckets(benchmark))
    drawn = importance.draw_documents(importance.weigh_texts(documents, gains), percent=5, least_words=20, seed=42)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good every document is; a quarter of the labels is held out."""
    documents = read_table(spark, sf_dir, DOCUMENTS).select("doc_id", "text")
    model = quality.fit_quality(read_table(spark, sf_dir, "labels").where(fold_of("doc_id", 4) != 2), documents)
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and describes what can be read back from the
    token ids and masks: turns, texts under the loss mask and length."""
    ranks = chat_ranks()
    shared = conversations.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        template = chat_format.ChatTemplate(shared.value)
        for all_ids, masks in batches:
            rows = []
            for ids, mask in zip(all_ids, masks, strict=True):
                turns = "".join(f"{role}\n{text}\n" for role, text in template.turns(ids))
                learnt = "".join(template.learnt_texts(ids, mask.astype(bool)))
                rows.append((sha256(turns.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(template.text_form(ids))))
            yield pd.DataFrame(rows, columns=["turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = chat_format.format_conversations(conversations, ranks)
    return formatted.select("conv_id", "n_turns", read_back("input_ids", "loss_mask").alias("read")).select("conv_id", "n_turns", "read.*")
