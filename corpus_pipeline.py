"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the one before kept and the
folder of tables, and returns documents; its result is written and read again
before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import decontamination, jobs, language_id, simhash, source_mix, suffix_dedup
from fleetlake.session import materialize, run_folder
from fleetlake.sources.tables import read_table


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id, or for documents without one a number
    above all ids that follows from the text."""
    return docs.withColumn("_key", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letter, and fills in missing languages with
    the likeliest of those that labelled documents have. Texts in a language
    that no label names stay, and a missing one is then filled in wrongly."""
    model = language_id.fit_languages(docs, jobs.vocabulary_pieces())
    judged = language_id.identify_language(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies,
    and one of repeated rows. Different texts that share an id stay together."""
    keyed = _with_key(docs)
    copies = simhash.find_near_duplicates(keyed, shingle=4, bits=4, id_col="_key")
    first = materialize(copies.where("_key = component_id").groupBy("_key").agg(F.count("*").alias("n")), run_folder(spark, "first-copies"))
    once, repeated = (keyed.join(first.where(n), "_key", "left_semi") for n in ("n = 1", "n > 1"))
    return once.union(repeated.dropDuplicates(["_key", "text"])).select(docs.columns)


# What stands for bytes that are no character.
BROKEN = "\ufffd"


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, and drops documents of
    which nothing else is left. Characters of which only a part is left go too,
    with signs for broken characters in the same document."""
    cut = suffix_dedup.remove_repeats(_with_key(docs), length=50, id_col="_key").where("n_removed = 0 or n_removed < n_bytes")
    changed = F.col("n_removed") > 0
    cut = cut.withColumn("text", F.when(changed, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit(BROKEN), F.lit(""))).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    keyed = _with_key(docs)
    found = decontamination.find_passages(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return keyed.join(found.where(decontamination.is_contaminated()).select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them, so that the
    sources' words come near their targets. Where a source's share ends within a
    document, a part of it is taken. ``taken`` has the words of a row, ``size``
    those of its document."""
    sized = docs.withColumn("size", source_mix.count_words("text"))
    taken = source_mix.taken_texts(source_mix.mix_sources(sized, jobs.SOURCE_WEIGHTS, together=True).where("taken > 0"))
    return taken.withColumn("n_chars", F.when(F.col("taken") < F.col("size"), F.length("text")).otherwise(F.col("n_chars")).cast("long"))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_near_copies),
    ("suffix-array dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, jobs.DOCUMENTS)
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
