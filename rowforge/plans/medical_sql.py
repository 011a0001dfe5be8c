"""Reference SQL (DuckDB) for the medical job, over a view named medical_charges."""

_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _typed(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


MEDICAL_AGE_BANDS_SQL = f"""
WITH t AS (SELECT member_id, {_typed('age')} AS age, sex, {_typed('bmi')} AS bmi, children, smoker, region,
                  {_typed('charges')} AS charges FROM medical_charges),
i AS (SELECT member_id, coalesce(age, (SELECT avg(age) FROM t)) AS age, sex,
             coalesce(bmi, (SELECT avg(bmi) FROM t)) AS bmi, children, smoker, region,
             coalesce(charges, (SELECT avg(charges) FROM t)) AS charges FROM t)
SELECT member_id, age, sex, bmi, children, smoker, region, charges,
       CAST(CASE WHEN age < 24 THEN 0 WHEN age < 35 THEN 1 WHEN age < 45 THEN 2
                 WHEN age < 55 THEN 3 ELSE 4 END AS INTEGER) AS age_band
FROM i
"""
