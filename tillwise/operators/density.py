"""Density clusters (DBSCAN) without comparing all rows with each other.

Rows at the same point are one point with a weight. Points lie in cells as wide as
the reach, so a point's neighbours are in its own cell or the ones around it, and
an equi-join on cells finds them. Both sides of that join are shuffled: measurements
compress so well that a table judged by its file size looks small enough to be sent
whole to every machine. For linking, core points lie in finer cells
whose corners are within reach of each other: the points of such a cell belong
together at once, and only links between cells are left to follow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import checkpointed, spread


def _cells(features: Sequence[str], side: float) -> dict[str, Column]:
    """The cell of a point, one whole number for each feature."""
    return {f"_cell{i}": F.floor(F.col(f) / side) for i, f in enumerate(features)}


def _within_reach(left: DataFrame, right: DataFrame, features: Sequence[str], reach2: float) -> DataFrame:
    """Pairs of a left and a right point at a squared distance of at most ``reach2``, with the columns of both."""
    cells = _cells(features, math.sqrt(reach2) * (1 + 1e-9))
    theirs = right.select(*[F.col(c).alias(f"other_{c}") for c in right.columns],
                          *[cell.alias(name) for name, cell in cells.items()])
    around = spread(left, *features)
    for name, cell in cells.items():
        around = around.withColumn(name, F.explode(F.sequence(cell - 1, cell + 1)))
    distance2 = None
    for f in features:
        d = F.col(f) - F.col(f"other_{f}")
        distance2 = d * d if distance2 is None else distance2 + d * d
    return around.join(theirs.hint("merge"), list(cells)).where(distance2 <= reach2).drop(*cells)


def smallest_linked(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the two-way links ``node, other``: the smallest node it is linked to by any chain.

    In each turn a node takes the smallest label around it, and then the label of
    that label, so long chains shorten fast. The loop ends when no label changes.
    """
    labels = checkpointed(links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label")))
    while True:
        around = links.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(
            F.min("label").alias("near"))
        taken = labels.join(around, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        new = checkpointed(taken.join(further, "via").select("node", "old", F.least("via", "next").alias("label")))
        if new.where("label != old").isEmpty():
            return new.select("node", "label")
        labels = new.select("node", "label")


def density_clusters(rows: DataFrame, features: Sequence[str], reach2: float, one_in: int,
                     id_col: str = "sample_id") -> DataFrame:
    """``rows`` with ``cluster`` and ``is_core``; features must be present in every row.

    A row is core if at least one in ``one_in`` of all rows, itself included, lies within
    reach (a squared distance of at most ``reach2``). Core rows linked by a chain of core
    rows within reach form one cluster, named by its smallest core id. Other rows take
    the smallest cluster within reach, or null if there is none.
    """
    points = checkpointed(rows.groupBy(*features).agg(F.count(F.lit(1)).alias("weight"), F.min(id_col).alias("point")))
    n = points.agg(F.sum("weight")).first()[0] or 0
    crowd = _within_reach(points, points.select(*features, "weight"), features, reach2).groupBy("point").agg(
        F.sum("other_weight").alias("neighbours"))
    fine = F.concat_ws(",", *[c.cast("string") for c in _cells(features, math.sqrt(reach2 / len(features)) * (1 - 1e-9)).values()])
    points = points.join(crowd.hint("merge"), "point").select("point", *features, (F.col("neighbours") * one_in >= n).alias("is_core"))
    points = checkpointed(points.withColumn("fine", fine))
    core = points.where("is_core")
    nodes = core.groupBy("fine").agg(F.min("point").alias("node"))
    core = checkpointed(core.join(nodes.hint("merge"), "fine").select(*features, "node"))
    links = checkpointed(_within_reach(core, core, features, reach2).select(
        "node", F.col("other_node").alias("other")).distinct())
    clusters = core.join(smallest_linked(links).hint("merge"), "node").select(*features, "label")
    # A core point has only points of its own cluster within reach, so one rule serves all points.
    placed = _within_reach(points, clusters, features, reach2).groupBy("point").agg(F.min("other_label").alias("cluster"))
    found = points.join(placed.hint("merge"), "point", "left").select(*features, "cluster", "is_core")
    return rows.join(found.hint("merge"), list(features))
