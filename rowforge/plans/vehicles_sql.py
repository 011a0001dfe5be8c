"""Reference SQL (DuckDB) for the vehicle jobs, over a view named vehicles."""

TYPED_VEHICLES_CTE = r"""
typed AS (
  SELECT vehicle_id,
         CASE WHEN regexp_full_match(trim(mpg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(mpg) AS DOUBLE) END AS mpg,
         cylinders, displacement,
         CASE WHEN regexp_full_match(trim(horsepower), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(horsepower) AS DOUBLE) END AS horsepower,
         weight, acceleration, model_year, car_name
  FROM vehicles
)
"""

VEHICLE_COMPLETE_ROWS_SQL = "WITH " + TYPED_VEHICLES_CTE + r"""
SELECT * FROM typed
WHERE vehicle_id IS NOT NULL AND mpg IS NOT NULL AND cylinders IS NOT NULL
  AND displacement IS NOT NULL AND horsepower IS NOT NULL AND weight IS NOT NULL
  AND acceleration IS NOT NULL AND model_year IS NOT NULL AND car_name IS NOT NULL
"""

_NUMERIC = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year"]

VEHICLE_DESCRIBE_SQL = "WITH " + TYPED_VEHICLES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM typed"
    for c in _NUMERIC
)

IMPUTED_CTE = TYPED_VEHICLES_CTE + r""",
imputed AS (
  SELECT vehicle_id, coalesce(mpg, (SELECT avg(mpg) FROM typed)) AS mpg, cylinders, displacement,
         coalesce(horsepower, (SELECT avg(horsepower) FROM typed)) AS horsepower,
         weight, acceleration, model_year
  FROM typed
)
"""

VEHICLE_TARGET_CORRELATIONS_SQL = "WITH " + IMPUTED_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CASE WHEN var_pop(mpg) > 0 AND var_pop({c}) > 0 "
    f"THEN regr_sxy(mpg, {c}) / sqrt(regr_sxx(mpg, {c}) * regr_syy(mpg, {c})) END AS r FROM imputed"
    for c in _NUMERIC
)

VEHICLE_PREPARATION_SQL = "WITH " + IMPUTED_CTE + r""",
m AS (
  SELECT max(abs(cylinders)) AS mc, max(abs(weight)) AS mw, max(abs(horsepower)) AS mh,
         max(abs(displacement)) AS md FROM imputed
),
s AS (
  SELECT vehicle_id, mpg AS label,
         CASE WHEN mc = 0 THEN 0 ELSE cylinders / mc END AS a,
         CASE WHEN mw = 0 THEN 0 ELSE weight / mw END AS b,
         CASE WHEN mh = 0 THEN 0 ELSE horsepower / mh END AS c,
         CASE WHEN md = 0 THEN 0 ELSE displacement / md END AS d
  FROM imputed, m
),
n AS (SELECT *, sqrt(a*a + b*b + c*c + d*d) AS len FROM s)
SELECT vehicle_id, label,
       CASE WHEN len = 0 THEN [a, b, c, d] ELSE [a / len, b / len, c / len, d / len] END AS features
FROM n
"""

REGRESSION_METRICS_SQL = "WITH " + TYPED_VEHICLES_CTE + r""",
p AS (SELECT mpg AS label, 46.6 - 0.007 * weight AS prediction FROM typed
      WHERE mpg IS NOT NULL AND weight IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS rows, sqrt(avg((label - prediction)^2)) AS rmse,
       CASE WHEN var_pop(label) > 0
            THEN 1 - sum((label - prediction)^2) / (var_pop(label) * count(*)) END AS r2
FROM p
"""

VEHICLE_NUMERIC_PIPELINE_PROFILE_SQL = "WITH " + IMPUTED_CTE + """,
complete AS (
  SELECT * FROM typed
  WHERE vehicle_id IS NOT NULL AND mpg IS NOT NULL AND cylinders IS NOT NULL
    AND displacement IS NOT NULL AND horsepower IS NOT NULL AND weight IS NOT NULL
    AND acceleration IS NOT NULL AND model_year IS NOT NULL AND car_name IS NOT NULL
)
""" + "\nUNION ALL\n".join(
    f"SELECT {order} AS step_order, '{step}' AS step, '{c}' AS column, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {view}"
    for order, step, view in ((1, "cast", "typed"), (2, "drop", "complete"), (3, "impute", "imputed"))
    for c in _NUMERIC
)
