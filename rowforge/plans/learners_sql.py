"""Reference SQL (DuckDB) for the learner jobs, over a view named learner_scores."""

SKILL_LABEL_COUNTS_SQL = r"""
SELECT skl, CAST(row_number() OVER (ORDER BY count(*) DESC, skl) - 1 AS DOUBLE) AS label_index,
       CAST(count(*) AS BIGINT) AS rows
FROM learner_scores GROUP BY skl
"""

RULE_PREDICTIONS_CTE = r"""
pred AS (
  SELECT skl AS actual,
         CASE WHEN sep < 0.25 THEN 'very_low' WHEN sep < 0.5 THEN 'Low'
              WHEN sep < 0.75 THEN 'Middle' ELSE 'High' END AS predicted
  FROM learner_scores
)
"""

CLASSIFICATION_CONFUSION_SQL = (
    "WITH " + RULE_PREDICTIONS_CTE
    + "SELECT actual, predicted, CAST(count(*) AS BIGINT) AS count FROM pred GROUP BY ALL"
)

CLASSIFICATION_METRICS_SQL = (
    "WITH " + RULE_PREDICTIONS_CTE
    + r""",
cls AS (
  SELECT c.cls,
         (SELECT count(*) FROM pred WHERE actual = c.cls) AS n_actual,
         (SELECT count(*) FROM pred WHERE predicted = c.cls) AS n_pred,
         (SELECT count(*) FROM pred WHERE actual = c.cls AND predicted = c.cls) AS tp
  FROM (SELECT DISTINCT actual AS cls FROM pred) c
),
pr AS (
  SELECT n_actual, tp,
         CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS p,
         tp / n_actual AS r
  FROM cls
),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM pr),
t AS (
  SELECT sum(tp) / sum(n_actual) AS acc,
         sum(p * n_actual) / sum(n_actual) AS wp,
         sum(r * n_actual) / sum(n_actual) AS wr,
         sum(f1 * n_actual) / sum(n_actual) AS wf
  FROM f
)
SELECT acc AS accuracy, 1 - acc AS test_error, CAST(round(acc * 100) AS INTEGER) AS accuracy_percent,
       wp AS weighted_precision, wr AS weighted_recall,
       CASE WHEN wp + wr > 0 THEN 2 * wp * wr / (wp + wr) ELSE 0 END AS f_score,
       wf AS f1
FROM t
"""
)

SILHOUETTE_BY_LABEL_SQL = r"""
WITH p AS (SELECT learner_id AS id, sst, srt, sat, sap, sep, skl FROM learner_scores),
d AS (
  SELECT a.id, a.skl AS own, b.skl AS other,
         (a.sst-b.sst)^2 + (a.srt-b.srt)^2 + (a.sat-b.sat)^2 + (a.sap-b.sap)^2 + (a.sep-b.sep)^2 AS d
  FROM p a JOIN p b ON a.id <> b.id
),
m AS (SELECT id, own, other, avg(d) AS md FROM d GROUP BY ALL),
sizes AS (SELECT skl, count(*) AS n FROM p GROUP BY skl),
ab AS (
  SELECT p.id, sizes.n,
         (SELECT md FROM m WHERE m.id = p.id AND m.other = p.skl) AS a,
         (SELECT min(md) FROM m WHERE m.id = p.id AND m.other <> p.skl) AS b
  FROM p JOIN sizes ON p.skl = sizes.skl
),
s AS (
  SELECT CASE WHEN n <= 1 THEN 0 WHEN greatest(a, b) <= 0 THEN 0
              ELSE (b - a) / greatest(a, b) END AS s
  FROM ab
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) > 1 THEN avg(s) END AS silhouette,
       CAST((SELECT count(*) FROM sizes) AS BIGINT) AS clusters
FROM s
"""
