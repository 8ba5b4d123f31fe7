"""Rows that are close in place and time, without comparing all pairs.

Rows are put into boxes of space and time. The bounds of two boxes often tell
that all their rows are close, or that none are. Only where they leave it open
are the boxes cut into smaller ones, and in the end into rows. A dense crowd
thus counts as a few boxes, and only its edges are looked at closely.

Places are points in space, in metres from the earth's centre: a great-circle
radius is the same as its chord, and poles and antimeridian are no exceptions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_M, unit_vector
from fleetlake.operators.graph import connected
from fleetlake.session import materialize, run_folder

# How often the sides of the first boxes are halved, from round to round.
HALVINGS = (0, 3, 6)
FINEST = HALVINGS[-1]
AXES = ("x", "y", "z", "t")


@dataclass(frozen=True)
class Closeness:
    """At most ``radius_m`` great-circle metres and ``seconds`` apart."""

    radius_m: float
    seconds: int

    @property
    def chord(self) -> float:
        return 2 * EARTH_RADIUS_M * math.sin(min(self.radius_m / EARTH_RADIUS_M, math.pi) / 2)

    @property
    def micros(self) -> int:
        return self.seconds * 1_000_000

    def place(self, df: DataFrame) -> DataFrame:
        """``df`` with x, y, z in metres, t in microseconds, and the numbers
        ``gx`` to ``gt`` of the finest box. Any two rows of a first box are
        close: its diagonal is the chord, and its duration is shorter."""
        side = self.chord / math.sqrt(3) * (1 - 1e-9) / 2**FINEST
        space = {a: v * EARTH_RADIUS_M for a, v in zip("xyz", unit_vector("lat", "lon"), strict=True)}
        placed = df.withColumns({**space, "t": F.unix_micros("ts")})
        numbers = {f"g{a}": F.floor(F.col(a) / side) for a in "xyz"}
        return placed.withColumns({**numbers, "gt": F.floor(F.col("t") / (self.micros >> FINEST))}).drop("lat", "lon", "ts")

    def near(self, a: Column, b: Column) -> Column:
        """Whether all places of two boxes are close."""
        return sum(F.pow(_most(a, b, axis), F.lit(2)) for axis in "xyz") <= self.chord**2

    def may_be_near(self, a: Column, b: Column) -> Column:
        return sum(F.pow(_least(a, b, axis), F.lit(2)) for axis in "xyz") <= self.chord**2


def _least(a: Column, b: Column, axis: str) -> Column:
    """The gap between two boxes along an axis."""
    return F.greatest(a[f"{axis}0"] - b[f"{axis}1"], b[f"{axis}0"] - a[f"{axis}1"], F.lit(0))


def _most(a: Column, b: Column, axis: str) -> Column:
    """How far two boxes reach along an axis."""
    return F.greatest(a[f"{axis}1"] - b[f"{axis}0"], b[f"{axis}1"] - a[f"{axis}0"])


def _cell(halvings: int) -> Column:
    return F.struct(*(F.shiftright(f"g{a}", FINEST - halvings).alias(a) for a in AXES))


def boxes(placed: DataFrame, number: int, group: list[str], **totals: Column) -> DataFrame:
    """The boxes of a round: ``cell``, the ``parent`` it was cut from, its
    ``box`` of least and greatest values, and ``totals``. In the round after
    the last halving, every distinct place and time is a box of its own."""
    last = number == len(HALVINGS)
    parent = _cell(HALVINGS[max(number - 1, 0)])
    cell = F.struct(*AXES) if last else _cell(HALVINGS[number])
    bounds = [f(a).alias(f"{a}{i}") for a in AXES for i, f in enumerate((F.min, F.max))]
    return placed.groupBy(*group, cell.alias("cell"), parent.alias("parent")).agg(F.struct(*bounds).alias("box"), *(c.alias(name) for name, c in totals.items()))


def _wide(steps: int = 0) -> Column:
    """The cell, twice as wide in space as a first box and so wider than the
    chord; or a row for each cell up to ``steps`` away."""
    own = {a: F.shiftright(F.col("cell")[a], 1) if a != "t" else F.col("cell")[a] for a in AXES}
    if not steps:
        return F.struct(*(own[a].alias(a) for a in AXES))
    around = product(range(-steps, steps + 1), repeat=len(AXES))
    return F.explode(F.array(*(F.struct(*((own[a] + d).alias(a) for a, d in zip(AXES, step, strict=True))) for step in around)))


def _beside(near: DataFrame, found: DataFrame, same: list[str]) -> DataFrame:
    """``near`` with each row of ``found`` whose cell is close enough to hold
    anything within the limit, and whose ``same`` columns are equal.

    ``near`` is copied for every cell around, which Spark's estimate of its size
    leaves out. It would broadcast copies far larger than a driver's memory, so
    the join is always a shuffle.
    """
    copies = near.withColumn("wide", _wide(1)).drop("cell")
    return copies.join(found.withColumn("wide", _wide()).hint("merge"), [*same, "wide"])


def close_components(rows: DataFrame, id_col: str, same: str, limit: Closeness) -> DataFrame:
    """``id_col``, ``root`` and ``size`` of every row's component.

    Rows are linked when their ``same`` is equal, nulls included, and they are
    no further apart than ``limit``. ``rows`` has distinct ids, and ``lat``,
    ``lon`` and ``ts`` without nulls. A component's root is its smallest id.
    """
    folder = run_folder(rows.sparkSession, "close-components")
    kind = F.when(F.col(same).isNull(), "").otherwise(F.concat(F.lit("="), F.col(same).cast("string")))
    placed = materialize(limit.place(rows.select(F.col(id_col).alias("id"), kind.alias("kind"), "lat", "lon", "ts")), f"{folder}/rows")
    # Rows of a first box are linked with each other; its smallest id stands for all.
    first = materialize(boxes(placed, 0, ["kind"], root=F.min("id")), f"{folder}/first")
    a, b = (first.select("kind", "cell", F.struct("cell", "box", "root").alias(side)) for side in "ab")
    pairs = _beside(a, b, ["kind"]).where("a.root < b.root").select("kind", "a", "b")
    links = []
    for number in range(1, len(HALVINGS) + 2):
        box_a, box_b = F.col("a.box"), F.col("b.box")
        close = limit.near(box_a, box_b) & (_most(box_a, box_b, "t") <= limit.micros)
        maybe = limit.may_be_near(box_a, box_b) & (_least(box_a, box_b, "t") <= limit.micros)
        judged = pairs.where(maybe).select("kind", F.col("a.root").alias("a"), F.col("b.root").alias("b"), F.col("a.cell").alias("cell_a"), F.col("b.cell").alias("cell_b"), close.alias("close"))
        judged = materialize(judged, f"{folder}/judged-{number}")
        links.append(judged.where("close").select("a", "b").distinct())
        still_open = judged.where("not close").join(links[-1], ["a", "b"], "left_anti")
        if number > len(HALVINGS) or still_open.isEmpty():
            break
        finer = boxes(placed, number, ["kind"])
        for side in "ab":
            part = finer.select("kind", F.col("parent").alias(f"cell_{side}"), F.struct("cell", "box").alias(f"box_{side}"))
            still_open = still_open.join(part.hint("merge"), ["kind", f"cell_{side}"])  # the stored pairs are far larger in memory
        pairs = still_open.select("kind", *(F.struct(F.col(f"box_{s}.cell"), F.col(f"box_{s}.box"), F.col(s).alias("root")).alias(s) for s in "ab"))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    roots = connected(found).select(F.col("node").alias("first"), "root")
    owner = first.select("kind", "cell", F.col("root").alias("first")).join(roots, "first", "left").select("kind", "cell", F.coalesce("root", "first").alias("root"))
    member = placed.select("id", "kind", _cell(0).alias("cell")).join(owner, ["kind", "cell"]).select(F.col("id").alias(id_col), "root")
    member = materialize(member, f"{folder}/members")
    return member.join(member.groupBy("root").agg(F.count("*").alias("size")), "root").select(id_col, "root", "size")


def means_around(events: DataFrame, readings: DataFrame, id_col: str, value: str, limit: Closeness) -> DataFrame:
    """For each event, how many ``readings`` are within ``limit`` before and
    after it, and their mean ``value``: ``n_before``, ``mean_before``,
    ``n_after``, ``mean_after``. Readings at the same instant do not count.

    Both tables have ``lat``, ``lon`` and ``ts`` without nulls, and ``events``
    distinct ids. Boxes whose readings all count are added up as a whole.
    """
    folder = run_folder(events.sparkSession, "means-around")
    placed = materialize(limit.place(readings.select(F.col(value).cast("double").alias("value"), "lat", "lon", "ts")), f"{folder}/readings")
    totals = {"n": F.count("*"), "total": F.sum("value")}
    bounds = F.struct(*(F.col(a).alias(f"{a}{i}") for a in AXES for i in (0, 1)))
    points = materialize(limit.place(events.select(F.col(id_col).alias("id"), "lat", "lon", "ts")).select("id", _cell(0).alias("cell"), bounds.alias("event")), f"{folder}/events")
    first = boxes(placed, 0, [], **totals)
    pairs = _beside(points, first, [])
    parts = []
    for number in range(1, len(HALVINGS) + 2):
        at, box = F.col("event.t0"), F.col("box")
        before = (box["t0"] >= at - limit.micros) & (box["t1"] < at)
        after = (box["t0"] > at) & (box["t1"] <= at + limit.micros)
        side = F.when(limit.near(F.col("event"), box), F.when(before, "before").when(after, "after"))
        maybe = limit.may_be_near(F.col("event"), box) & (box["t1"] >= at - limit.micros) & (box["t0"] <= at + limit.micros) & ~((box["t0"] == at) & (box["t1"] == at))
        judged = materialize(pairs.where(maybe).select("id", "event", "cell", "n", "total", side.alias("side")), f"{folder}/judged-{number}")
        parts.append(judged.where("side is not null").select("id", "side", "n", "total"))
        still_open = judged.where("side is null").select("id", "event", F.col("cell").alias("parent"))
        if number > len(HALVINGS) or still_open.isEmpty():
            break
        pairs = still_open.join(boxes(placed, number, [], **totals).hint("merge"), "parent")  # the stored pairs are far larger in memory
    found = parts[0]
    for more in parts[1:]:
        found = found.union(more)
    sums = found.groupBy("id").agg(*(f(F.when(F.col("side") == s, F.col(c))).alias(f"{c}_{s}") for s in ("before", "after") for f, c in ((F.sum, "n"), (F.sum, "total"))))
    out = points.select("id").join(sums, "id", "left")
    columns = [c for s in ("before", "after") for c in (F.coalesce(f"n_{s}", F.lit(0)).alias(f"n_{s}"), (F.col(f"total_{s}") / F.col(f"n_{s}")).alias(f"mean_{s}"))]
    return out.select(F.col("id").alias(id_col), *columns)
