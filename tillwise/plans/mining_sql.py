"""Reference SQL for the measurement-table jobs, written for DuckDB.

These compute the same results as :mod:`tillwise.plans.mining` by the most
direct route (nearest neighbours by a full pairing of test and training rows),
for tests at small scale. They expect a view ``flower_samples``.
"""

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

_PRESENT = ", ".join(f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in FEATURES)

SAMPLES_CTE = f"""
WITH s AS (SELECT sample_id, {_PRESENT}, target, species FROM flower_samples)
"""


def _union(parts):
    return "\nUNION ALL\n".join(parts)


FEATURE_TABLE_SQL = SAMPLES_CTE + f"SELECT sample_id AS id, {', '.join(FEATURES)}, target FROM s"

LABEL_DECODE_SQL = """
SELECT sample_id, target,
       CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species_name
FROM flower_samples
"""

MELT_FEATURES_SQL = SAMPLES_CTE + _union(
    [f"SELECT sample_id, species, '{f}' AS variable, {f} AS value FROM s" for f in FEATURES])

NULL_COUNTS_SQL = _union(
    ["SELECT 'sample_id' AS column_name, count(*) FILTER (WHERE sample_id IS NULL) AS missing FROM flower_samples"]
    + [f"SELECT '{f}', count(*) FILTER (WHERE {f} IS NULL OR isnan({f})) FROM flower_samples" for f in FEATURES]
    + ["SELECT 'target', count(*) FILTER (WHERE target IS NULL) FROM flower_samples",
       "SELECT 'species', count(*) FILTER (WHERE species IS NULL) FROM flower_samples"])

SUMMARY_STATS_SQL = SAMPLES_CTE + _union(
    [f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM s WHERE {c} IS NOT NULL)""" for c in [*FEATURES, "target"]])

_PAIR = """SELECT '{x}' AS feature_x, '{y}' AS feature_y, {expr} AS correlation
FROM (SELECT {x} AS x, {y} AS y FROM s WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"""

CORRELATION_MATRIX_SQL = SAMPLES_CTE + _union([
    _PAIR.format(x=x, y=y, expr=(
        "CASE WHEN stddev_samp(x) > 0 THEN 1.0 END" if x == y else
        "covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0)"))
    for x in FEATURES for y in FEATURES])

LONG_CTE = SAMPLES_CTE + """, long AS (
""" + _union([f"SELECT sample_id, species, target, '{f}' AS feature, {f} AS value FROM s WHERE {f} IS NOT NULL"
              for f in FEATURES]) + """),
fences AS (
  SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY feature),
bounds AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM fences),
edges AS (
  SELECT feature, min(value) AS low, (max(value) - min(value)) / 10 AS width FROM long GROUP BY feature)
"""

BOXPLOT_STATS_SQL = LONG_CTE + """
SELECT b.feature, b.q1, b.median, b.q3, b.iqr,
       min(l.value) FILTER (WHERE l.value >= b.lower_fence) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= b.upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE l.value < b.lower_fence OR l.value > b.upper_fence) AS n_outliers
FROM long l JOIN bounds b USING (feature)
GROUP BY b.feature, b.q1, b.median, b.q3, b.iqr
"""

IQR_OUTLIERS_SQL = LONG_CTE + """
SELECT l.sample_id, l.feature, l.value, l.species
FROM long l JOIN bounds b USING (feature)
WHERE l.value < b.lower_fence OR l.value > b.upper_fence
"""

_BIN = "CASE WHEN {w} > 0 THEN least(CAST(floor(({v} - {lo}) / {w}) AS INTEGER) + 1, 10) ELSE 1 END"

CLASS_HISTOGRAMS_SQL = LONG_CTE + f"""
SELECT feature, target, bin, low + (bin - 1) * width AS bin_low, count(*) AS n
FROM (SELECT l.feature, l.target, e.low, e.width, {_BIN.format(w='e.width', v='l.value', lo='e.low')} AS bin
      FROM long l JOIN edges e USING (feature))
GROUP BY feature, target, bin, low, width
"""

PAIR_DENSITY_SQL = LONG_CTE + ", binned AS (SELECT l.sample_id, l.target, l.feature, " + _BIN.format(
    w="e.width", v="l.value", lo="e.low") + """ AS bin FROM long l JOIN edges e USING (feature))
SELECT x.feature AS feature_x, y.feature AS feature_y, x.target, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
FROM binned x JOIN binned y ON x.sample_id = y.sample_id
WHERE """ + " OR ".join(f"(x.feature = '{a}' AND y.feature = '{b}')"
                        for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]) + """
GROUP BY x.feature, y.feature, x.target, x.bin, y.bin
"""

_SCALE = ", ".join(
    f"CASE WHEN {f} IS NULL THEN NULL WHEN max({f}) OVER () = min({f}) OVER () THEN 0.0 "
    f"ELSE ({f} - min({f}) OVER ()) / (max({f}) OVER () - min({f}) OVER ()) END AS {f}" for f in FEATURES)

MINMAX_SCALE_SQL = SAMPLES_CTE + f"SELECT sample_id, {_SCALE}, target FROM s"

_COMPLETE = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)

SPLIT_CTE = SAMPLES_CTE + f""", complete AS (SELECT * FROM s WHERE {_COMPLETE}),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) AS r,
         count(*) OVER () AS n
  FROM complete),
split AS (SELECT *, CASE WHEN r <= (n + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM ranked),
scaled AS (SELECT sample_id, {_SCALE}, target FROM s),
scaled_split AS (SELECT c.*, sp.split FROM scaled c JOIN split sp USING (sample_id))
"""

TRAIN_TEST_SPLIT_SQL = SPLIT_CTE + "SELECT sample_id, split FROM split"

CLASS_DISTRIBUTION_SQL = SPLIT_CTE + """
SELECT target, count(*) AS n_rows FROM split WHERE split = 'train' GROUP BY target ORDER BY target
"""

_D2 = " + ".join(f"(q.{f} - t.{f}) * (q.{f} - t.{f})" for f in FEATURES)


def _knn(rows: str, pair_filter: str, extra: str = "") -> str:
    return f"""
neighbours AS (
  SELECT q.sample_id, q.target{extra.replace(", ", ", q.")}, t.target AS label,
         row_number() OVER (PARTITION BY q.sample_id ORDER BY {_D2}, t.sample_id) AS rk
  FROM {rows} q JOIN {rows} t ON {pair_filter}),
votes AS (SELECT sample_id, target{extra}, label, count(*) AS v FROM neighbours WHERE rk <= 5
          GROUP BY sample_id, target{extra}, label),
predicted AS (
  SELECT sample_id, target{extra}, label AS prediction,
         row_number() OVER (PARTITION BY sample_id ORDER BY v DESC, label) AS pick
  FROM votes)
"""


KNN_CTE = SPLIT_CTE + ", " + _knn("split", "q.split = 'test' AND t.split = 'train'")

KNN_CLASSIFY_SQL = KNN_CTE + "SELECT sample_id, target, prediction FROM predicted WHERE pick = 1"

KNN_SCALED_CLASSIFY_SQL = SPLIT_CTE + ", " + _knn(
    "scaled_split", "q.split = 'test' AND t.split = 'train'") + \
    "SELECT sample_id, target, prediction FROM predicted WHERE pick = 1"

ACCURACY_SQL = KNN_CTE + """
SELECT count(*) AS n_test, count(*) FILTER (WHERE prediction = target) AS n_correct,
       count(*) FILTER (WHERE prediction = target) / count(*) AS accuracy
FROM predicted WHERE pick = 1
"""

CLASSIFICATION_REPORT_SQL = KNN_CTE + """,
p AS (SELECT target, prediction FROM predicted WHERE pick = 1),
classes AS (SELECT target AS c FROM p UNION SELECT prediction FROM p),
per AS (
  SELECT c, count(*) FILTER (WHERE p.target = c AND p.prediction = c) AS tp,
         count(*) FILTER (WHERE p.prediction = c) AS pred, count(*) FILTER (WHERE p.target = c) AS support
  FROM classes CROSS JOIN p GROUP BY c),
m AS (
  SELECT CAST(c AS VARCHAR) AS label,
         coalesce(tp / nullif(pred, 0), 0.0) AS precision, coalesce(tp / nullif(support, 0), 0.0) AS recall,
         support FROM per),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM m)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""

FOLDS_CTE = SAMPLES_CTE + f""", complete AS (SELECT * FROM s WHERE {_COMPLETE}),
classes AS (
  SELECT target, count(*) AS m, min(sample_id) AS first_id FROM complete GROUP BY target),
placed AS (
  SELECT target, m, coalesce(sum(m) OVER (ORDER BY first_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
  FROM classes),
sizes AS (
  SELECT target, """ + ", ".join(
    f"floor((o + m - 1 - {i}) / 5) - floor((o - 1 - {i}) / 5) AS c{i}" for i in range(5)) + """ FROM placed),
folded AS (
  SELECT c.*, (CASE WHEN r >= c0 THEN 1 ELSE 0 END) + (CASE WHEN r >= c0 + c1 THEN 1 ELSE 0 END)
            + (CASE WHEN r >= c0 + c1 + c2 THEN 1 ELSE 0 END) + (CASE WHEN r >= c0 + c1 + c2 + c3 THEN 1 ELSE 0 END)
            AS fold
  FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY sample_id) - 1 AS r FROM complete) c
  JOIN sizes USING (target)),
""" + _knn("folded", "q.fold <> t.fold", ", fold")

CROSS_VALIDATE_SQL = FOLDS_CTE + """
SELECT CAST(fold AS INTEGER) AS fold, count(*) AS n_test, avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy
FROM predicted WHERE pick = 1 GROUP BY fold
"""

CV_SUMMARY_SQL = FOLDS_CTE + """,
folds AS (SELECT fold, avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy
          FROM predicted WHERE pick = 1 GROUP BY fold)
SELECT avg(accuracy) AS mean_accuracy, 2 * stddev_pop(accuracy) AS spread FROM folds
"""

# Density clusters by comparing all samples, and following links to any length.
DENSITY_CLUSTERS_SQL = """
with recursive samples as (
  select sample_id, target, sepal_length as a, sepal_width as b, petal_length as c, petal_width as d from flower_samples
  where not isnan(sepal_length) and not isnan(sepal_width) and not isnan(petal_length) and not isnan(petal_width)),
pairs as (
  select x.sample_id as id, y.sample_id as other from samples x join samples y
  on (x.a - y.a) * (x.a - y.a) + (x.b - y.b) * (x.b - y.b) + (x.c - y.c) * (x.c - y.c) + (x.d - y.d) * (x.d - y.d) <= 0.2025),
core as (select id from pairs group by id having 50 * count(*) >= (select count(*) from samples)),
links as (select id, other from pairs where id in (from core) and other in (from core)),
reached(id, label) as (
  select id, id from core
  union
  select links.other, min(label) from reached join links on links.id = reached.id
  where reached.label < links.other group by links.other),
clusters as (select id, min(label) as cluster from reached group by id),
placed as (select p.id, min(cluster) as cluster from pairs p join clusters c on p.other = c.id group by p.id)
select sample_id, target, cluster, sample_id in (from core) as is_core
from samples left join placed on sample_id = placed.id
"""
