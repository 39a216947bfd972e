"""Exact and approximate k-nearest-neighbour classification without a cross join.

Work is cut down before any pairing:

* Training rows at the same point tie on distance to every query, and ties go
  to the smaller id, so only the k smallest ids per distinct point can ever be
  chosen; the rest are dropped with a per-point top-k (which Spark limits
  map-side before shuffling, so a point repeated a million times costs k rows).
* Queries are answered once per distinct test point and joined back.

Training rows are then cut into cells, level by level: a cell with too many
rows is split at the quantiles of its widest feature, so dense
regions get small cells and outliers share large ones. Every level keeps one
row per cell: its tight bounding box and its number of rows.

A query first walks down to the nearest small cell that holds k rows. The k-th
nearest of these bounds the distance of its k-th neighbour; the bound is 0 where
the query's own point repeats often enough. Then it walks down again, by
equi-joins on the parent cell, into the cells whose box starts within that bound.
Only the rows of the last cells that remain are compared with the query. The
queries of a cell meet its rows together, as arrays, so that neither the pairs
nor the rows of a cell are ever shuffled once per query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.session import checkpointed, spread

# Cells with more training rows than this are split further.
CELL_ROWS = 32
# The same where bounds are known: a query then reaches few cells, and larger ones cost less to compare.
BOUNDED_CELL_ROWS = 256
# Queries that meet a cell's rows at once; a cell with more is dealt over several tasks.
QUERIES_AT_ONCE = 4096
# Shares of a cell's rows at which it is cut.
CUT_SHARES = [i / 8 for i in range(1, 8)]
# Nearest cells that an approximate search follows at each level.
BEAM_CELLS = 8
# Levels of cells that are small enough for every task to hold: a cell has at most 15 parts.
SMALL_LEVELS = 4


def reduce_training(train: DataFrame, features: Sequence[str], k: int, id_col: str, label_col: str,
                    group_col: str | None = None) -> DataFrame:
    """Keep the k smallest ids per distinct point (and group, when given)."""
    keys = [*features] + ([group_col] if group_col else [])
    w = Window.partitionBy(*keys).orderBy(id_col)
    return (train.select(*keys, id_col, label_col).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= k).drop("_r"))


def _slab(value: Column, cuts: Column) -> Column:
    """Number of the slab between ``cuts`` that holds ``value``.

    A cut value that several quantiles share gets a slab of its own, so a cell
    with two different values always splits, however often one of them repeats.
    """
    below = F.size(F.filter(cuts, lambda c: c < value))
    up_to = F.size(F.filter(cuts, lambda c: c <= value))
    return F.floor((below + up_to) / 2)


def _cells(rows: DataFrame, features: Sequence[str], group_col: str | None) -> DataFrame:
    """One row per cell: parent, rows (and rows of each group), bounding box, and how to split it."""
    boxes = rows.groupBy("_parent", "_cell").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.min(f).alias(f"lo_{f}") for f in features], *[F.max(f).alias(f"hi_{f}") for f in features],
        *[F.percentile_approx(f, CUT_SHARES, 1000).alias(f"cuts_{f}") for f in features])
    widths = [F.col(f"hi_{f}") - F.col(f"lo_{f}") for f in features]
    widest = F.greatest(*widths) if len(widths) > 1 else widths[0]
    axis = F.coalesce(*[F.when(w == widest, F.lit(i)) for i, w in enumerate(widths)])
    cuts = F.coalesce(*[F.when(w == widest, F.col(f"cuts_{f}")) for f, w in zip(features, widths)])
    boxes = boxes.withColumns({"_axis": axis, "_cuts": cuts}).drop(*[f"cuts_{f}" for f in features])
    if not group_col:
        return boxes
    sizes = rows.groupBy("_cell", group_col).agg(F.count(F.lit(1)).alias("_size"))
    by_group = sizes.groupBy("_cell").agg(
        F.map_from_entries(F.collect_list(F.struct(group_col, "_size"))).alias("_group_rows"))
    return boxes.join(by_group, "_cell")


def split_into_cells(train: DataFrame, features: Sequence[str],
                     group_col: str | None = None, cell_rows: int = CELL_ROWS) -> tuple[DataFrame, list[DataFrame]]:
    """Training rows with their last cell, and the cells of every level from the top.

    A cell splits while it holds more than ``cell_rows`` rows and two different
    points; the loop ends when no such cell is left.
    """
    rows = train.select("*", F.lit("").alias("_parent"), F.lit("all").alias("_cell"))
    levels = []
    while True:
        # Each level reads the one before, so both tables are checkpointed to
        # shared storage: a lost executor does not replay earlier levels.
        rows = checkpointed(rows)
        level = checkpointed(_cells(rows, features, group_col))
        levels.append(level.drop("_axis", "_cuts"))
        several_points = F.greatest(*[F.col(f"hi_{f}") > F.col(f"lo_{f}") for f in features], F.lit(False))
        crowded = level.where((F.col("_rows") > cell_rows) & several_points).select("_cell", "_axis", "_cuts")
        if crowded.isEmpty():
            return rows.drop("_parent"), levels
        value = F.coalesce(*[F.when(F.col("_axis") == i, F.col(f)) for i, f in enumerate(features)])
        child = F.concat_ws(".", "_cell", _slab(value, F.col("_cuts")).cast("string"))
        rows = rows.join(crowded, "_cell", "left").select(
            *train.columns, F.col("_cell").alias("_parent"),
            F.when(F.col("_axis").isNull(), F.col("_cell")).otherwise(child).alias("_cell"))


def _box_distances(features: Sequence[str], box: Callable[[str], Column] = F.col) -> tuple[Column, Column]:
    """Squared distances from a query to the nearest and the farthest place of a cell's box.

    Terms are summed in the order of :func:`nearest_rows`, so rounding can't put
    a row nearer than its box.
    """
    near = far = None
    for f in features:
        q, lo, hi = F.col(f"q_{f}"), box(f"lo_{f}"), box(f"hi_{f}")
        gap, reach = F.greatest(lo - q, q - hi, F.lit(0.0)), F.greatest(F.abs(q - lo), F.abs(q - hi))
        near = gap * gap if near is None else near + gap * gap
        far = reach * reach if far is None else far + reach * reach
    return near, far


def _small(levels: Sequence[DataFrame]) -> list[DataFrame]:
    """The levels, the upper ones marked for a join that leaves the queries where they are."""
    return [F.broadcast(level) if depth < SMALL_LEVELS else level for depth, level in enumerate(levels)]


def nearest_cells(queries: DataFrame, levels: Sequence[DataFrame], features: Sequence[str], k: int,
                  group_col: str | None = None) -> DataFrame:
    """Queries with ``_cell``, a cell near them that holds k rows of groups other than theirs.

    Every level leads to the nearest such part; where no part has k rows, the larger cell stays.
    ``_within`` is the squared distance to the farthest place of these cells, within which k rows lie.
    """
    def rows(part: Column) -> Column:
        if not group_col:
            return part["_rows"]
        return part["_rows"] - F.coalesce(F.try_element_at(part["_group_rows"], F.col("q_group")), F.lit(0))

    def measured(part: Column) -> Column:
        near, far = _box_distances(features, part.getItem)
        return F.struct(near.alias("near"), far.alias("far"), part["_cell"].alias("cell"))

    parts = [level.groupBy(F.col("_parent").alias("_cell")).agg(
        F.collect_list(F.struct(*[c for c in level.columns if c != "_parent"])).alias("_parts")) for level in levels]
    at = queries.withColumns({"_cell": F.lit(""), "_within": F.lit(float("inf"))})
    for level in _small(parts):
        best = F.array_min(F.transform(F.filter("_parts", lambda part: rows(part) >= k), measured))
        at = at.join(level, "_cell", "left").withColumn("_best", best).select(
            *queries.columns, F.coalesce("_best.cell", "_cell").alias("_cell"),
            F.least("_within", "_best.far").alias("_within"))
    return at


def cells_in_reach(queries: DataFrame, levels: Sequence[DataFrame], features: Sequence[str], k: int,
                   group_col: str | None = None, exact: bool = True) -> DataFrame:
    """The last cells that can hold one of the k nearest rows of each query point.

    ``queries`` has columns ``q_<feature>`` (and ``q_group``), and may have
    ``_within``, a squared distance within which k rows are known to lie. Without
    it, the farthest corners of the boxes that a query has reached bound the
    distance. ``exact=False`` follows only the nearest few cells of each level that
    hold k rows together.
    """
    bounded = exact and "_within" in queries.columns
    if "_within" not in queries.columns:
        queries = queries.withColumn("_within", F.lit(float("inf")))
    keys = [f"q_{f}" for f in features] + (["q_group"] if group_col else [])
    near, far = _box_distances(features)
    by_query = Window.partitionBy(*keys)
    so_far = by_query.orderBy("_far", "_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nearest_first = by_query.orderBy("_near", "_far", "_cell")
    reached = queries.withColumn("_parent", F.lit(""))
    rows = F.col("_rows")
    if group_col:
        rows = rows - F.coalesce(F.try_element_at("_group_rows", F.col("q_group")), F.lit(0))
    for level in _small(levels):
        found = reached.join(level, "_parent").select(
            *keys, "_within", "_cell", rows.alias("_rows"), near.alias("_near"), far.alias("_far")).where(
            "_rows > 0 and _near <= _within")
        if bounded:
            reached = found.select(*keys, "_within", F.col("_cell").alias("_parent"))
            continue
        enough = F.when(F.sum("_rows").over(so_far) >= k, F.col("_far"))
        found = (found.withColumn("_enough", enough).withColumn("_bound", F.min("_enough").over(by_query))
                 .where(F.col("_bound").isNull() | (F.col("_near") <= F.col("_bound"))))
        if not exact:
            before = nearest_first.rowsBetween(Window.unboundedPreceding, -1)
            found = (found.withColumn("_place", F.row_number().over(nearest_first))
                     .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
                     .where((F.col("_place") <= BEAM_CELLS) | (F.col("_before") < k)))
        reached = found.select(*keys, F.least("_within", "_bound").alias("_within"), F.col("_cell").alias("_parent"))
    return reached.withColumnRenamed("_parent", "_cell")


def nearest_rows(queries: pa.Table, members: pa.Table, features: Sequence[str],
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest members of every query: places of query and member, and squared distance.

    Members come in id order, so that ties go to the smaller id. A query with
    ``q_group`` sees only members of other groups.
    """
    shape = queries.num_rows, members.num_rows
    squares = np.zeros(shape)
    for f in features:
        gap = np.subtract.outer(queries[f"q_{f}"].to_numpy(), members[f"t_{f}"].to_numpy())
        squares += gap * gap
    # Infinite distances stay behind all others, but before members that don't count.
    np.fmin(squares, np.finfo("float64").max, out=squares)
    if "q_group" in queries.column_names:
        squares[np.equal.outer(queries["q_group"].to_numpy(), members["t_group"].to_numpy())] = np.inf
    asked, places, distances = np.arange(shape[0]), [], []
    for _ in range(min(k, shape[1])):
        places.append(squares.argmin(axis=1))
        distances.append(squares[asked, places[-1]])
        squares[asked, places[-1]] = np.inf
    if not places:
        return asked[:0], asked[:0], squares[:0, :0].ravel()
    found = np.concatenate(distances)
    real = np.isfinite(found)
    return np.tile(asked, len(places))[real], np.concatenate(places)[real], found[real]


def _meet(cells: DataFrame, members: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table],
          schema: StructType) -> DataFrame:
    """``compare`` applied to the queries of each cell and the cell's members.

    Queries of a crowded cell are dealt over several tasks, each with all its members.
    """
    cells = checkpointed(cells)
    parts = cells.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / QUERIES_AT_ONCE).alias("_parts"))
    keys = [c for c in cells.columns if c != "_cell"]
    asked = cells.join(parts, "_cell").select(*cells.columns, F.pmod(F.xxhash64(*keys), "_parts").alias("_part"))
    held = members.join(parts, "_cell").select(
        *members.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_part"))
    # Few rows make many comparisons, so they are dealt over all tasks.
    place = ["_cell", "_part"]
    return (spread(asked, *place).groupBy(*place).cogroup(spread(held, *place).groupBy(*place))
            .applyInArrow(compare, schema))


def knn_neighbours(train: DataFrame, queries: DataFrame, features: Sequence[str], k: int = 5,
                   id_col: str = "sample_id", label_col: str = "target", group_col: str | None = None,
                   exact: bool = True) -> DataFrame:
    """The k nearest training rows of each distinct query point.

    Returns the query point's features (and group), the neighbour's id, label
    and squared distance. With ``group_col``, a query of group g only sees
    training rows of other groups (cross-validation folds in one pass).
    ``exact=False`` searches only the nearest cells. Features must be present
    in every row.
    """
    reduced = (reduce_training(train, features, k, id_col, label_col, group_col)
               .withColumnsRenamed({id_col: "_tid", label_col: "_tlabel"}))
    rows, levels = split_into_cells(reduced, features, group_col, BOUNDED_CELL_ROWS if exact else CELL_ROWS)
    points = queries.select(*[F.col(f).alias(f"q_{f}") for f in features],
                            *([F.col(group_col).alias("q_group")] if group_col else [])).distinct()
    keys = points.columns
    members = rows.select("_cell", "_tid", "_tlabel", *[F.col(f).alias(f"t_{f}") for f in features],
                          *([F.col(group_col).alias("t_group")] if group_col else []))
    known = points.schema.add("_within", "double")

    def bounded(asked: pa.Table, held: pa.Table) -> pa.Table:
        """Queries with the distance of their k-th nearest row in the cell, if that is less than was known."""
        within = asked["_within"].to_numpy().copy()
        query, _, distance = nearest_rows(asked, held.sort_by("_tid"), features, k)
        full = np.bincount(query, minlength=len(within)) >= k
        last = np.zeros(len(within))
        np.maximum.at(last, query, distance)
        within[full] = np.minimum(within, last)[full]
        return asked.select(keys).append_column("_within", pa.array(within))

    def compared(asked: pa.Table, held: pa.Table) -> pa.Table:
        """The k nearest rows in the cell that lie within each query's bound."""
        held = held.sort_by("_tid")
        query, member, distance = nearest_rows(asked, held, features, k)
        near = distance <= asked["_within"].to_numpy()[query]
        found = asked.select(keys).take(pa.array(query[near]))
        for name in ("_tid", "_tlabel"):
            found = found.append_column(name, held[name].take(pa.array(member[near])))
        return found.append_column("_d2", pa.array(distance[near]))

    points = checkpointed(spread(points))
    if exact:
        points = _meet(nearest_cells(points, levels, features, k, group_col), members, bounded, known)
    pairs = _meet(cells_in_reach(points, levels, features, k, group_col, exact), members, compared,
                  StructType([*points.select(*keys).schema, *members.select("_tid", "_tlabel").schema]).add("_d2", "double"))
    rank = Window.partitionBy(*keys).orderBy("_d2", "_tid")
    nearest = pairs.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= k)
    return nearest.select(*[F.col(f"q_{f}").alias(f) for f in features],
                          *([F.col("q_group").alias(group_col)] if group_col else []),
                          F.col("_tid").alias("neighbour_id"), F.col("_tlabel").alias("neighbour_label"),
                          F.col("_d2").alias("distance2"))


def majority_vote(neighbours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Most frequent neighbour label per query point; ties go to the smallest label."""
    votes = neighbours.groupBy(*keys, "neighbour_label").agg(F.count(F.lit(1)).alias("_votes"))
    best = votes.groupBy(*keys).agg(F.min(F.struct(-F.col("_votes"), F.col("neighbour_label"))).alias("_b"))
    return best.select(*keys, F.col("_b.neighbour_label").alias("prediction"))


def knn_classify(train: DataFrame, test: DataFrame, features: Sequence[str], k: int = 5,
                 id_col: str = "sample_id", label_col: str = "target", group_col: str | None = None,
                 exact: bool = True) -> DataFrame:
    """Predict each test row's label as the majority label of its k nearest training rows.

    Distance is Euclidean over ``features``; ties in distance go to the smaller
    training id, ties in the vote to the smallest label. Returns the test
    rows' id, label (and group) with ``prediction``.
    """
    keys = [*features] + ([group_col] if group_col else [])
    neighbours = knn_neighbours(train, test, features, k, id_col, label_col, group_col, exact)
    predicted = majority_vote(neighbours, keys)
    out = [id_col, label_col] + ([group_col] if group_col else [])
    return (test.select(*out, *features).join(predicted, keys)
            .select(*out, F.col("prediction").cast(test.schema[label_col].dataType).alias("prediction")))
