"""Finding benchmark passages in documents by winnowing.

Of every run of ``window`` words, the smallest hash of its ``gram``-word
parts is kept, so a run that a document shares with a benchmark item leaves
the same fingerprint on both sides. Fingerprints are joined first; where they
meet, the whole run is compared word by word. An item shorter than a run is
looked for as a whole. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import checked_broadcast, materialize, run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are made of digits, letters and everything beyond ASCII.
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())

WINDOW, GRAM = 13, 5


def split_words(text: str) -> Column:
    """The words of column ``text``, A-Z lower-cased; none if it is null."""
    plain = F.translate(text, UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def gram_hashes(hashes: str, size: int) -> Column:
    """A hash of each ``size`` consecutive words, from the words' own hashes.
    The last ones run over the end and cover fewer words."""
    return F.transform(hashes, lambda _, i: F.xxhash64(*(F.get(hashes, i + n) for n in range(size))))


def word_hashes(words: str) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def winnow(grams: str, window: int, gram: int) -> Column:
    """The smallest gram hash of each run of ``window`` words."""
    return F.transform(grams, lambda _, i: F.least(*(F.get(grams, i + n) for n in range(window - gram + 1))))


def benchmark_windows(items: DataFrame, window: int, gram: int) -> DataFrame:
    """Each distinct run of words of the items: ``fingerprint``, its
    ``offset`` in the run, the ``run`` itself and the ids of its ``items``."""
    worded = items.select(F.col("item_id").cast("string").alias("item"), split_words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    runs = worded.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.lit(window)))).alias("run"))
    runs = runs.groupBy("run").agg(F.collect_set("item").alias("items")).withColumn("hashes", word_hashes("run"))
    runs = runs.withColumn("grams", F.slice(gram_hashes("hashes", gram), 1, window - gram + 1))
    whole = F.size("run") < window
    fingerprint = F.when(whole, F.xxhash64(*(F.get("hashes", F.lit(n)) for n in range(window - 1)))).otherwise(F.array_min("grams"))
    offset = F.when(whole, F.lit(0)).otherwise(F.array_position("grams", F.array_min("grams")) - 1)
    return runs.select(fingerprint.alias("fingerprint"), offset.cast("int").alias("offset"), "run", "items")


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per ``doc_id``: ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any run of ``window`` words that an
    item has too, and ``items`` lists those items' ids as text, sorted. An
    item of fewer words is one run; an item or a document without words, or
    with a null text, matches nothing. ``documents`` has doc_id and text,
    ``items`` has item_id and text; other columns are not read. Rows that
    share a doc_id, or have none, make one result row, with the words of the
    longest and the hits of all; items without id hit but are not listed.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "benchmark-passages")
    runs = materialize(benchmark_windows(items, window, gram), f"{folder}/runs")
    short = [r["n"] for r in runs.select(F.size("run").alias("n")).where(F.col("n") < window).distinct().collect()]

    worded = documents.select("doc_id", split_words("text").alias("words")).select("doc_id", word_hashes("words").alias("hashes"))
    worded = worded.withColumn("grams", gram_hashes("hashes", gram))
    fingerprints = F.array_distinct(F.concat(winnow("grams", window, gram), *(gram_hashes("hashes", n) for n in short)))
    printed = worded.select("doc_id", F.size("hashes").cast("long").alias("n_words"), F.explode_outer(fingerprints).alias("fingerprint"))
    known = checked_broadcast(runs.select(F.col("fingerprint").alias("known")).distinct())
    met = printed.join(known, F.col("fingerprint") == F.col("known"), "left").groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_set("known").alias("known"))
    met = materialize(met, f"{folder}/met")

    # Where the fingerprints met: their places, with all words that a run around them can have.
    # The suspects grow with the corpus, so they are never broadcast.
    suspects = documents.select("doc_id", "text").join(met.where(F.size("known") > 0).select(F.col("doc_id").alias("_met"), "known").hint("merge"), F.col("doc_id").eqNullSafe(F.col("_met")))
    suspects = suspects.select("doc_id", "known", split_words("text").alias("words")).withColumn("hashes", word_hashes("words"))

    def places(size: int) -> Column:
        hashed = F.transform(f"grams{size}", lambda h, i: F.struct(h.alias("fingerprint"), i.alias("at")))
        return F.filter(hashed, lambda p: F.array_contains("known", p["fingerprint"]))

    sizes = sorted({gram, *short})
    suspects = suspects.withColumns({f"grams{n}": gram_hashes("hashes", n) for n in sizes}).withColumn("places", reduce(lambda a, b: F.concat(a, b), map(places, sizes)))
    first = lambda at: F.greatest(at - window, F.lit(0))
    around = F.transform("places", lambda p: F.struct(p["fingerprint"].alias("fingerprint"), p["at"].alias("at"), F.slice("words", first(p["at"]) + 1, F.lit(2 * window + 1)).alias("around")))
    found = suspects.select("doc_id", F.inline(around)).join(checked_broadcast(runs), "fingerprint")
    start = F.col("at") - F.col("offset")
    same = F.slice("around", F.greatest(start - first(F.col("at")), F.lit(0)) + 1, F.size("run")) == F.col("run")
    hits = found.where((start >= 0) & same).groupBy("doc_id").agg(
        F.collect_set(F.sequence(start, start + F.size("run") - 1)).alias("hit"), F.collect_set("items").alias("items")
    )
    hits = hits.select("doc_id", F.size(F.array_distinct(F.flatten("hit"))).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    none = F.array().cast("array<string>")
    return met.join(hits.withColumnRenamed("doc_id", "_hit"), F.col("doc_id").eqNullSafe(F.col("_hit")), "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def is_contaminated(least_share: int = 20) -> Column:
    """Whether at least one in ``least_share`` words is hit."""
    return (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))
