"""Reference SQL for the grocery basket jobs, written for DuckDB.

The SQL enumerates every subset of every cleaned basket with a recursive
query and counts them, a brute-force route that is independent of FP-growth.
It expects a view ``grocery_baskets`` over the raw table.
"""

ITEMSETS_CTE = """
WITH RECURSIVE baskets AS (
  SELECT basket_id,
         list_sort(list_distinct(list_filter(coalesce(items, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS items
  FROM grocery_baskets),
n AS (SELECT count(*) AS n FROM baskets),
subsets(basket_id, items, pos, sub) AS (
  SELECT basket_id, items, 0, []::VARCHAR[] FROM baskets
  UNION ALL
  SELECT basket_id, items, pos + 1, unnest([sub, list_append(sub, items[pos + 1])])
  FROM subsets WHERE pos < len(items)),
itemsets AS (
  SELECT sub AS items, count(*) AS freq, count(*) / (SELECT n FROM n) AS support
  FROM subsets WHERE pos = len(items) AND len(sub) > 0
  GROUP BY sub HAVING count(*) * 5 >= (SELECT n FROM n)),
splits(items, freq, pos, ante) AS (
  SELECT items, freq, 0, []::VARCHAR[] FROM itemsets WHERE len(items) >= 2
  UNION ALL
  SELECT items, freq, pos + 1, unnest([ante, list_append(ante, items[pos + 1])])
  FROM splits WHERE pos < len(items)),
rules AS (
  SELECT s.ante AS antecedents, list_filter(s.items, lambda x: NOT list_contains(s.ante, x)) AS consequents,
         s.freq, a.freq AS antecedent_freq
  FROM splits s JOIN itemsets a ON a.items = s.ante
  WHERE s.pos = len(s.items) AND len(s.ante) > 0 AND len(s.ante) < len(s.items)
    AND s.freq * 2 >= a.freq),
metrics AS (
  SELECT r.antecedents, r.consequents, r.antecedent_freq / (SELECT n FROM n) AS a,
         c.freq / (SELECT n FROM n) AS c, r.freq / (SELECT n FROM n) AS s
  FROM rules r JOIN itemsets c ON c.items = r.consequents)
"""

FREQUENT_ITEMSETS_SQL = ITEMSETS_CTE + "SELECT items, freq, support FROM itemsets"

ASSOCIATION_RULES_SQL = ITEMSETS_CTE + """
SELECT antecedents, consequents, s AS support, s / a AS confidence FROM metrics
"""

RULE_METRICS_SQL = ITEMSETS_CTE + """
SELECT antecedents, consequents, a AS antecedent_support, c AS consequent_support, s AS support,
       s / a AS confidence, s / a / c AS lift, 1.0 AS representativity, s - a * c AS leverage,
       CASE WHEN s / a >= 1 THEN 'Infinity'::DOUBLE ELSE (1 - c) / (1 - s / a) END AS conviction,
       CASE WHEN greatest(s * (1 - a), a * (c - s)) = 0 THEN 0.0
            ELSE (s - a * c) / greatest(s * (1 - a), a * (c - s)) END AS zhangs_metric,
       s / (a + c - s) AS jaccard,
       CASE WHEN c >= 1 THEN 0.0 ELSE (s / a - c) / (1 - c) END AS certainty,
       (s / a + s / c) / 2 AS kulczynski
FROM metrics
"""

TOP_ITEMSETS_SQL = ITEMSETS_CTE + """
SELECT items, support FROM itemsets ORDER BY support DESC, items LIMIT 10
"""

TOP_RULES_SQL = ITEMSETS_CTE + """
SELECT antecedents, consequents, s AS support, s / a AS confidence, s / a / c AS lift
FROM metrics ORDER BY lift DESC, antecedents, consequents LIMIT 10
"""
