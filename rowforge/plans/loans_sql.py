"""Reference SQL (DuckDB) for the loan jobs, over a view named loans."""

from rowforge.operators.sampling import poisson_thresholds

_UNUSED = ["member_id", "url", "desc", "zip_code", "addr_state", "earliest_cr_line", "issue_d",
           "pymnt_plan", "mths_since_last_delinq"]
_KEPT = ["loan_amnt", "funded_amnt", "funded_amnt_inv", "term", "int_rate", "installment", "grade",
         "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc", "verification_status",
         "loan_status", "purpose", "title", "dti", "delinq_2yrs", "inq_last_6mths", "open_acc", "pub_rec",
         "revol_bal", "revol_util", "total_acc", "initial_list_status", "out_prncp", "total_pymnt",
         "policy_code"]
_CATEGORIES = ["grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "verification_status",
               "loan_status", "purpose", "title", "initial_list_status", "term"]
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), {_NUMBER}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def _pct(col: str) -> str:
    return _num(f"split_part({col}, '%', 1)")


LOANS_FIRST_ROWS_SQL = r"""
SELECT id, member_id, term, int_rate, grade, sub_grade, loan_status, purpose
FROM loans ORDER BY id LIMIT 20
"""

INGESTED_CTE = (
    "ingested AS (SELECT id, " + ", ".join(f'"{c}"' for c in _KEPT) + " FROM loans WHERE id IS NOT NULL AND "
    + " AND ".join(f'"{c}" IS NOT NULL' for c in _KEPT) + ")"
)

LOANS_INGEST_SQL = "WITH " + INGESTED_CTE + " SELECT * FROM ingested"

LOAN_PERCENT_FIELDS_SQL = (
    f"SELECT id, int_rate, revol_util, {_pct('int_rate')} AS int_rate_value, "
    f"{_pct('revol_util')} AS revol_util_value FROM loans"
)

DICTIONARY_CTE = (
    INGESTED_CTE + ",\npairs AS ("
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS \"column\", \"{c}\" AS value FROM ingested" for c in _CATEGORIES)
    + "),\ndictionary AS (SELECT \"column\", value, CAST(count(*) AS BIGINT) AS rows, "
    + "CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS index "
    + "FROM pairs GROUP BY \"column\", value)"
)

LOAN_CATEGORY_INDEXES_SQL = "WITH " + DICTIONARY_CTE + " SELECT * FROM dictionary"


def _final(c: str) -> str:
    if c in _CATEGORIES:
        return f"(SELECT d.index FROM dictionary d WHERE d.\"column\" = '{c}' AND d.value = i.\"{c}\")"
    if c in ("int_rate", "revol_util"):
        return _pct(f'i."{c}"')
    return _num(f'i."{c}"')


NUMERIC_CTE = (
    DICTIONARY_CTE + ",\nconverted AS (SELECT i.id, "
    + ", ".join(f"CAST({_final(c)} AS DOUBLE) AS {c}_final" for c in _KEPT)
    + " FROM ingested i),\nnumeric AS (SELECT * FROM converted WHERE "
    + " AND ".join(f"{c}_final IS NOT NULL" for c in _KEPT) + ")"
)

LOAN_NUMERIC_TABLE_SQL = "WITH " + NUMERIC_CTE + " SELECT * FROM numeric"

LOAN_TABLE_SHAPE_SQL = (
    "WITH " + NUMERIC_CTE + """
SELECT 1 AS step_order, 'read' AS step, CAST((SELECT count(*) FROM loans) AS BIGINT) AS rows, 38 AS columns
UNION ALL SELECT 2, 'drop_columns', (SELECT count(*) FROM loans), 29
UNION ALL SELECT 3, 'drop_incomplete', (SELECT count(*) FROM ingested), 29
UNION ALL SELECT 4, 'numeric', (SELECT count(*) FROM numeric), 29
"""
)

_UNIFORM = "CAST(('0x' || substr(md5('{prefix}' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"

KEYED_TRAIN_TEST_SPLIT_SQL = (
    "SELECT id, CASE WHEN " + _UNIFORM.format(prefix="42:", key="id")
    + " < 0.7 THEN 'train' ELSE 'test' END AS part FROM loans"
)


def _copies_case(u: str) -> str:
    parts = " ".join(f"WHEN {u} < {t!r} THEN {k}" for k, t in enumerate(poisson_thresholds(0.03, 6)))
    return f"CASE {parts} ELSE 6 END"


LOAN_TRAINING_SAMPLE_SQL = (
    "WITH " + NUMERIC_CTE + ",\ndrawn AS (SELECT *, " + _UNIFORM.format(prefix="42:sample:", key="id")
    + " AS u FROM numeric),\ncounted AS (SELECT *, " + _copies_case("u") + " AS k FROM drawn),\n"
    + "copies AS (SELECT counted.*, CAST(c.copy AS INTEGER) AS copy FROM counted, "
    + "LATERAL (SELECT unnest(range(1, k + 1)) AS copy) c WHERE k > 0)\n"
    + "SELECT id, " + ", ".join(f"{c}_final" for c in _KEPT) + ", copy FROM copies "
    + "ORDER BY u, id, copy LIMIT 10000"
)

_FEATURES = [f"{c}_final" for c in _KEPT if c != "int_rate"]

LOAN_CORRELATION_MATRIX_SQL = (
    "WITH " + NUMERIC_CTE + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        + ("max(CAST(1 AS DOUBLE))" if a == b else f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN "
           f"regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")
        + " AS r FROM numeric"
        for a in _FEATURES
        for b in _FEATURES
    )
)

LOAN_ELASTIC_NET_ONE_FEATURE_SQL = (
    "WITH " + NUMERIC_CTE + ",\nmoments AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, avg({c}) AS mx, stddev_pop({c}) AS sx, avg(int_rate_final) AS my, "
        f"stddev_pop(int_rate_final) AS sy, covar_pop({c}, int_rate_final) AS cxy FROM numeric"
        for c in _FEATURES
    )
    + """
),
fits AS (
  SELECT *, CASE WHEN sx > 0 AND sy > 0 THEN cxy / (sx * sy) ELSE 0 END AS r FROM moments
),
weights AS (
  SELECT *, CASE WHEN sx > 0 AND sy > 0
                 THEN sign(r) * greatest(abs(r) - 0.01 / sy, 0) / (1 + 0.01 / sy) ELSE 0 END AS w FROM fits
),
lines AS (SELECT *, CASE WHEN sx > 0 THEN w * sy / sx ELSE 0 END AS coefficient FROM weights)
SELECT feature, coefficient, my - coefficient * mx AS intercept, sy * sqrt(1 - 2 * w * r + w * w) AS train_rmse,
       CASE WHEN sy > 0 THEN 2 * w * r - w * w END AS train_r2
FROM lines
"""
)
