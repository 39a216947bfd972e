"""Feature preparation: min-max scaling, a seeded exact-size split and stratified folds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import nan_to_null
from tillwise.operators.numbering import gapless_number


def minmax_fit(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row holding each feature's minimum and maximum over present values."""
    return samples.agg(*[agg(nan_to_null(f)).alias(f"{f}__{name}")
                         for f in features for name, agg in (("min", F.min), ("max", F.max))])


def minmax_apply(samples: DataFrame, stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min); 0 for a constant feature; null stays null (NaN counts as null).

    ``stats`` is the single row of :func:`minmax_fit`, broadcast to every task;
    fitting and applying are separate so the fit can come from any rows.
    """
    joined = samples.crossJoin(F.broadcast(stats))
    scaled = {}
    for f in features:
        lo, hi, x = F.col(f"{f}__min"), F.col(f"{f}__max"), nan_to_null(f)
        scaled[f] = F.when(x.isNull(), F.lit(None).cast("double")).when(
            hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))
    return joined.withColumns(scaled).drop(*stats.columns)


def minmax_scale(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    return minmax_apply(samples, minmax_fit(samples, features), features)


def test_size(n: int, test_fraction: float = 0.2) -> int:
    """ceil(test_fraction * n), computed exactly (150 rows give 30, 151 give 31)."""
    return math.ceil(Fraction(str(test_fraction)) * n)


def train_test_split(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2,
                     id_col: str = "sample_id") -> DataFrame:
    """Add ``split``: the first ceil(fraction * n) rows in seeded hash order are 'test'.

    Rows are ordered by the lower-case hex MD5 of '<seed>:<id>', then by id,
    and numbered without a single-task window; the result does not depend on
    partitioning. The hash's first 13 hex digits serve as the numeric bucket key.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    keyed = rows.withColumn("_digest", digest)
    n = keyed.count()
    n_test = test_size(n, test_fraction)
    proxy = F.conv(F.substring("_digest", 1, 13), 16, 10).cast("double")
    numbered = gapless_number(keyed, ["_digest", id_col], "_rank", proxy=proxy)
    return (numbered.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train"))
            .drop("_digest", "_rank"))


def stratified_folds(rows: DataFrame, n_folds: int = 5, label_col: str = "target",
                     id_col: str = "sample_id") -> DataFrame:
    """Add ``fold``: unshuffled stratified folds with contiguous blocks per class.

    Classes are laid end to end in order of first appearance (smallest id),
    each in id order, giving positions 0..n-1. A class at [o, o + m) gives fold
    i as many rows as there are positions p in that range with p mod k = i,
    dealt in id order as contiguous blocks, fold 0 first. Within-class ranks
    come from bucketed numbering; the per-class table has one row per class.
    """
    ranked = gapless_number(rows, [id_col], "_rank", partition_cols=[label_col])
    classes = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("_m"), F.min(id_col).alias("_first"))
    before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.withColumn("_o", F.coalesce(F.sum("_m").over(before), F.lit(0)))
    o, m = F.col("_o"), F.col("_m")
    counts = [F.floor((o + m - 1 - i) / n_folds) - F.floor((o - 1 - i) / n_folds) for i in range(n_folds)]
    bounds = []
    running = F.lit(0)
    for i in range(n_folds - 1):
        running = running + counts[i]
        bounds.append(running.alias(f"_b{i}"))
    classes = classes.select(label_col, *bounds)
    fold = sum((F.col("_rank") - 1 >= F.col(f"_b{i}")).cast("int") for i in range(n_folds - 1))
    return (ranked.join(F.broadcast(classes), label_col)
            .withColumn("fold", fold.cast("int"))
            .drop("_rank", *[f"_b{i}" for i in range(n_folds - 1)]))
