"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize, run_folder


def connected(links: DataFrame) -> DataFrame:
    """The smallest ``root`` that each linked ``node`` reaches over the links
    ``a``-``b``, itself included; roots with links are nodes too.

    Each round turns every node's links into a star twice: first its larger
    neighbours are linked to the smallest one around, then its smaller ones.
    Rounds grow with the logarithm of a chain's length, and the number of
    links never grows. A node's neighbours are never gathered: the smallest is
    pre-aggregated and joined back.
    """
    folder = run_folder(links.sparkSession, "components")
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    state, number = None, 0
    while True:
        pairs = materialize(pairs, f"{folder}/{number}")
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_003), F.bit_xor(F.xxhash64("node", "root"))).first()
        if seen == state:
            return pairs.union(pairs.select("root", "root")).distinct()
        state, number = seen, number + 1
        both = pairs.union(pairs.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        stars = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = stars.groupBy("node").agg(F.min("root").alias("least"))
        smaller = stars.join(least, "node").where("root != least").select("root", "least")
        pairs = least.union(smaller).toDF("node", "root").distinct()
