"""Connected components of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize, run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for
    each node of ``links`` (columns ``a`` and ``b``, both long).

    Each round points every node at the smallest of its neighbours, follows
    the pointers twice, and draws the links anew between what they point at,
    until none is left. Each round's tables are written to the shared folder,
    so later rounds neither repeat work nor depend on an executor.
    """
    folder = run_folder(links.sparkSession, "components")
    both = lambda df: df.select("a", "b").union(df.select(F.col("b"), F.col("a"))).toDF("node", "next")
    links = materialize(links.select("a", "b").where("a != b").distinct(), f"{folder}/links-0")
    members, turn = None, 0
    while links.head(1):
        turn += 1
        first = both(links).groupBy("node").agg(F.least("node", F.min("next")).alias("next"))
        first = materialize(first, f"{folder}/next-{turn}")
        second = first.toDF("next", "after")
        pointer = materialize(first.join(second, "next").select("node", F.col("after").alias("component")), f"{folder}/pointer-{turn}")
        if members is None:
            members = pointer
        else:
            later = pointer.toDF("component", "after")
            members = members.join(later, "component", "left").select("node", F.coalesce("after", "component").alias("component"))
            members = materialize(members, f"{folder}/members-{turn}")
        drawn = links.join(pointer.toDF("a", "from"), "a").join(pointer.toDF("b", "to"), "b")
        links = materialize(drawn.where(F.col("from") != F.col("to")).select(F.col("from").alias("a"), F.col("to").alias("b")).distinct(), f"{folder}/links-{turn}")
    return members if members is not None else links.toDF("node", "component")
