"""Profiling a labelled measurement table: missing values, statistics, distributions.

Statistics are computed over present values (null and NaN ignored) in long
form, one group per feature, so a single shuffle with map-side partial
aggregation serves every feature. Exact quartiles interpolate linearly between
order statistics, which are found with running counts over ordered buckets of
values: no task holds all values of a feature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import nan_to_null
from tillwise.operators.numbering import bucket_splits, default_bucket_count
from tillwise.session import checkpointed

# Class code to class name of the flower measurement table.
CLASS_NAMES = {0: "setosa", 1: "versicolor", 2: "virginica"}


def feature_table(samples: DataFrame, features: Sequence[str], id_col: str = "sample_id",
                  label_col: str = "target") -> DataFrame:
    """id, the features with NaN turned into null, and the label; no row dropped."""
    return samples.select(F.col(id_col).alias("id"), *[nan_to_null(f).alias(f) for f in features],
                          label_col)


def present(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """The same rows with NaN measurements turned into null."""
    return samples.withColumns({f: nan_to_null(f) for f in features})


def complete_rows(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose every feature is present (not null, not NaN)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(f)
    return samples.where(cond)


def label_decode(samples: DataFrame, names: dict[int, str] = CLASS_NAMES, code_col: str = "target",
                 out_col: str = "species_name") -> DataFrame:
    """Map class codes to names through a fixed lookup; unknown or null codes give null."""
    lookup = F.create_map(*[x for code, name in sorted(names.items()) for x in (F.lit(code), F.lit(name))])
    return samples.withColumn(out_col, F.when(F.col(code_col).isNotNull(),
                                              F.try_element_at(lookup, F.col(code_col))))


def melt(samples: DataFrame, features: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Wide to long: one row per id and feature, missing values kept as null."""
    return present(samples, features).unpivot(list(ids), list(features), "variable", "value")


def null_counts(samples: DataFrame) -> DataFrame:
    """Missing values per column, in table order: null, or NaN for floating columns."""
    checks = []
    for field in samples.schema.fields:
        missing = F.col(field.name).isNull()
        if field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(field.name)
        checks.append(F.count_if(missing).cast("bigint").alias(field.name))
    wide = samples.agg(*checks)
    names = [f.name for f in samples.schema.fields]
    return (wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"), F.col(n).alias("missing"))
        for i, n in enumerate(names)])).alias("c"))
        .select("c.position", "c.column_name", "c.missing")
        .orderBy("position").drop("position"))


def _long_values(samples: DataFrame, columns: Sequence[str], name: str = "column_name") -> DataFrame:
    long = samples.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), nan_to_null(F.col(c).cast("double")).alias("value"))
        for c in columns])).alias("v")).select(f"v.{name}", "v.value")
    return long.where(F.col("value").isNotNull())


def exact_quantiles(values: DataFrame, name: str, wanted: Mapping[str, float],
                    n_buckets: int | None = None) -> DataFrame:
    """One row per ``name`` with its exact quantiles of ``value``, one column for each of ``wanted``.

    Equal values are counted together first. The distinct ones are cut into
    ordered buckets of about equal size, counted up inside each bucket and
    shifted by the rows of earlier buckets; the values at the two ranks around
    each quantile are then picked and interpolated.
    """
    counts = checkpointed(values.groupBy(name, "value").agg(F.count(F.lit(1)).alias("n")))
    n_buckets = n_buckets or default_bucket_count(values)
    cuts = counts.approxQuantile("value", [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets)
    placed = Bucketizer(splits=bucket_splits(cuts), inputCol="value", outputCol="bucket").transform(counts)
    of_name = Window.partitionBy(name)
    buckets = placed.groupBy(name, "bucket").agg(F.sum("n").alias("rows")).select(
        name, "bucket", F.sum("rows").over(of_name).alias("total"),
        (F.sum("rows").over(of_name.orderBy("bucket")) - F.col("rows")).alias("earlier"))
    through = F.col("earlier") + F.sum("n").over(Window.partitionBy(name, "bucket").orderBy("value"))
    ranked = placed.join(buckets, [name, "bucket"]).withColumn("through", through)

    picks, columns = [], []
    for column, share in wanted.items():
        place = (F.col("total") - 1) * F.lit(float(share))
        for side, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            holds = (F.col("through") > rank) & (F.col("through") - F.col("n") <= rank)
            picks.append(F.max(F.when(holds, F.col("value"))).alias(f"{column}_{side}"))
        low, high = F.col(f"{column}_low"), F.col(f"{column}_high")
        columns.append(F.when(low == high, low).otherwise(
            (F.ceil(place) - place) * low + (place - F.floor(place)) * high).alias(column))
    return ranked.groupBy(name, "total").agg(*picks).select(name, *columns)


def summary_stats(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    values = _long_values(samples, columns)
    quartiles = exact_quantiles(values, "column_name", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return (values.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
        .join(F.broadcast(quartiles), "column_name")  # one row per column
        .select("column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max"))


def approx_summary_stats(samples: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min and max, with quartiles from bounded-memory sketches.

    ``percentile_approx`` returns values present in the column whose rank is
    within about n / accuracy of the requested one, in constant memory per
    group, for tables too large for exact quartiles.
    """
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (_long_values(samples, columns, "feature").groupBy("feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        quartiles.alias("q"), F.max("value").alias("max"))
        .select("feature", "n", "mean", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                F.col("q")[2].alias("q75"), "max"))


def correlation_matrix(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered feature pair over rows complete for that pair.

    One aggregation pass computes each unordered pair once; the matrix is
    mirrored. A pair with fewer than two rows or a zero deviation gives null,
    and the diagonal is exactly 1 where defined.
    """
    vals = present(samples, features)
    aggs = []
    pairs = [(x, y) for i, x in enumerate(features) for y in features[i + 1:]]
    for x, y in pairs:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
        aggs.append(F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)).alias(f"{x}|{y}"))
    for x in features:
        aggs.append(F.when(F.stddev_samp(x) > 0, F.lit(1.0)).alias(f"{x}|{x}"))
    wide = vals.agg(*aggs)
    cells = []
    for x in features:
        for y in features:
            key = f"{x}|{y}" if (x, y) in pairs or x == y else f"{y}|{x}"
            cells.append(F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"),
                                  F.col(f"`{key}`").alias("correlation")))
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def fences(samples: DataFrame, features: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Per feature: exact quartiles, IQR and the fences whisker * IQR beyond the box."""
    return (exact_quantiles(_long_values(samples, features, "feature"), "feature",
                            {"q1": 0.25, "median": 0.5, "q3": 0.75})
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower_fence", F.col("q1") - whisker * F.col("iqr"))
        .withColumn("upper_fence", F.col("q3") + whisker * F.col("iqr")))


def boxplot_stats(samples: DataFrame, features: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per feature, classes pooled.

    The fences table has one row per feature, so it is broadcast to the values.
    """
    f = fences(samples, features, whisker)
    v = F.col("value")
    inside_low, inside_high = v >= F.col("lower_fence"), v <= F.col("upper_fence")
    return (_long_values(samples, features, "feature").join(F.broadcast(f), "feature")
            .groupBy("feature", "q1", "median", "q3", "iqr").agg(
                F.min(F.when(inside_low, v)).alias("lower_whisker"),
                F.max(F.when(inside_high, v)).alias("upper_whisker"),
                F.count_if(~inside_low | ~inside_high).cast("bigint").alias("n_outliers")))


def iqr_outliers(samples: DataFrame, features: Sequence[str], id_col: str = "sample_id",
                 keep: Sequence[str] = ("species",), whisker: float = 1.5) -> DataFrame:
    """Each present measurement strictly outside its feature's fences."""
    f = fences(samples, features, whisker)
    long = present(samples, features).unpivot([id_col, *keep], list(features), "feature", "value")
    return (long.where(F.col("value").isNotNull()).join(F.broadcast(f), "feature")
            .where((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
            .select(id_col, "feature", "value", *keep))


def bin_edges(samples: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """One row per feature: minimum and bin width over all present values."""
    return (_long_values(samples, features, "feature").groupBy("feature")
            .agg(F.min("value").alias("low"), F.max("value").alias("high"))
            .withColumn("width", (F.col("high") - F.col("low")) / bins))


def bin_index(value, low, width, bins: int = 10):
    """1-based equal-width bin; the maximum goes to the last bin, a constant feature to bin 1."""
    raw = F.floor(F.try_divide(value - low, width)).cast("int") + 1
    return F.when(width > 0, F.least(raw, F.lit(bins))).otherwise(F.lit(1))


def class_histograms(samples: DataFrame, features: Sequence[str], label_col: str = "target",
                     bins: int = 10) -> DataFrame:
    """Counts per feature, class and bin, with edges shared by all classes."""
    edges = bin_edges(samples, features, bins)
    long = present(samples, features).unpivot([label_col], list(features), "feature", "value")
    b = bin_index(F.col("value"), F.col("low"), F.col("width"), bins)
    return (long.where(F.col("value").isNotNull()).join(F.broadcast(edges), "feature")
            .withColumn("bin", b)
            .groupBy("feature", label_col, "bin", "low", "width").agg(F.count(F.lit(1)).alias("n"))
            .select("feature", label_col, "bin",
                    (F.col("low") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"), "n"))


def pair_density(samples: DataFrame, features: Sequence[str], label_col: str = "target",
                 bins: int = 10) -> DataFrame:
    """Counts per feature pair, class and 2-D cell, over rows complete for the pair.

    Each row is binned once per feature (edges broadcast from a tiny table),
    then fans out to its six pairs, a fixed number per row, before counting.
    """
    edges = {r.feature: (r.low, r.width) for r in bin_edges(samples, features, bins).collect()}
    vals = present(samples, features)
    binned = vals.select(label_col, *[
        F.when(F.col(f).isNotNull(), bin_index(F.col(f), F.lit(edges[f][0]),
                                                F.lit(edges[f][1]), bins)).alias(f)
        for f in features if f in edges])
    pairs = [(x, y) for i, x in enumerate(features) for y in features[i + 1:] if x in edges and y in edges]
    cells = F.array(*[F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"),
                               F.col(x).alias("x_bin"), F.col(y).alias("y_bin")) for x, y in pairs])
    return (binned.select(label_col, F.explode(cells).alias("c"))
            .where(F.col("c.x_bin").isNotNull() & F.col("c.y_bin").isNotNull())
            .groupBy("c.feature_x", "c.feature_y", label_col, "c.x_bin", "c.y_bin")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("feature_x", "feature_y", label_col, "x_bin", "y_bin", "n"))
