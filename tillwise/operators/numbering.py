"""Gap-free row numbering without a single-task window.

``row_number()`` over a window with no partition moves every row into one task.
Instead, rows are cut into ordered buckets at approximate quantiles of the
ordering key, numbered inside each bucket (one task per bucket), and shifted by
the number of rows in all earlier buckets. The bucket boundaries are computed
once and then fixed as literals in the plan, so a recomputed partition (for
example after an executor is lost) gets exactly the same numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys sampled for each bucket when text keys are cut into buckets.
SAMPLED_PER_BUCKET = 50

_PROXY = "_order_proxy"
_BUCKET = "_order_bucket"
_LOCAL = "_local_number"
_COUNT = "_bucket_rows"
_OFFSET = "_bucket_offset"


def text_bucket(keys: DataFrame, column: str, n_buckets: int) -> Column:
    """The bucket of a text key: how many cut points lie before it.

    Cut points are whole keys from a random sample of about ``SAMPLED_PER_BUCKET``
    distinct keys a bucket, so keys that share a long prefix still spread over all buckets.
    """
    keys = keys.select(column).where(F.col(column).isNotNull()).distinct()
    share = min(1.0, SAMPLED_PER_BUCKET * n_buckets / max(keys.count(), 1))
    sample = sorted(r[0] for r in keys.sample(share, seed=1).collect())
    cuts = sorted({sample[i * len(sample) // n_buckets] for i in range(1, n_buckets)}) if sample else []
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut < F.col(column)))


def default_bucket_count(df: DataFrame) -> int:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, 4 * partitions)


def bucket_splits(cut_points: Iterable[float]) -> list[float]:
    """Limits of ordered buckets around the finite cut points; an empty table has none and is cut at 0."""
    return [-math.inf, *sorted({c for c in cut_points if math.isfinite(c)} or {0.0}), math.inf]


def gapless_number(df: DataFrame, order_cols: Sequence[str | Column], out_col: str,
                   partition_cols: Sequence[str] = (), proxy: Column | None = None,
                   n_buckets: int | None = None, relative_error: float | None = None,
                   boundaries_from: DataFrame | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... n in ``order_cols`` order, per ``partition_cols`` group.

    ``order_cols`` must order the rows of a group completely (ties get
    arbitrary but distinct numbers otherwise) and hold no nulls. ``proxy`` is a
    numeric column that never decreases along that order; by default it is the
    first ordering column. Text is cut at sampled keys instead (:func:`text_bucket`).

    Bucket boundaries only balance the work; any boundaries give the same
    numbers. ``boundaries_from`` may therefore name a cheaper DataFrame with the
    same ordering column (for example the raw column before an expensive
    cleaning step) to sample them from.
    """
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n_buckets = n_buckets or default_bucket_count(df)
    first = order_cols[0]
    if proxy is None and not isinstance(first, str):
        raise ValueError("give a proxy column when the first ordering key is an expression")
    if proxy is None and isinstance(df.schema[first].dataType, T.StringType):
        sampled = df if boundaries_from is None else boundaries_from
        bucketed = df.withColumn(_BUCKET, text_bucket(sampled, first, n_buckets))
    else:
        proxy = F.col(first).cast("double") if proxy is None else proxy
        if relative_error is None:
            relative_error = 0.25 / n_buckets  # buckets shrink as their number grows
        sampled = (df if boundaries_from is None else boundaries_from).select(proxy.alias(_PROXY))
        probabilities = [i / n_buckets for i in range(1, n_buckets)]
        cut_points = sampled.approxQuantile(_PROXY, probabilities, relative_error) if probabilities else []
        bucketed = Bucketizer(splits=bucket_splits(cut_points), inputCol=_PROXY, outputCol=_BUCKET,
                              handleInvalid="keep").transform(df.withColumn(_PROXY, proxy)).drop(_PROXY)

    keys = [*partition_cols, _BUCKET]
    local = bucketed.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_exprs)))
    counts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias(_COUNT))
    earlier = Window.partitionBy(*partition_cols).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET))
    if not partition_cols:
        # At most n_buckets rows: a fixed, small table.
        offsets = F.broadcast(offsets)
    return (local.join(offsets, keys)
            .withColumn(out_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
            .drop(_BUCKET, _LOCAL, _OFFSET))
