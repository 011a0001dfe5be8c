"""Declared schemas of the raw tables, and a reader that applies them.

Reading under a declared schema means a job never depends on inference: numbers that
arrive as text stay text until a lenient parser in ``rowforge.functions`` reads them,
so one junk value can neither fail the read nor silently retype a whole column.
Parquet scans under these schemas still get column pruning and filter push-down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowforge.session import list_folder

# DDL text of each raw table, as the source exports deliver it.
RAW_SCHEMAS: dict[str, str] = {
    "retail_lines": (
        "invoice_no string, stock_code string, description string, quantity string, "
        "invoice_date string, unit_price string, customer_id string, country string"
    ),
    "profiles": (
        "unit_id bigint, golden boolean, unit_state string, trusted_judgments int, "
        "gender string, gender_confidence string, profile_yn string, "
        "profile_yn_confidence double, created timestamp_ntz, description string, "
        "fav_number bigint, gender_gold string, link_color string, name string, "
        "retweet_count int, sidebar_color string, text string, tweet_count bigint, "
        "tweet_created timestamp_ntz, tweet_location string, user_timezone string"
    ),
    "incident_reports": (
        "report_id bigint, reported_at timestamp_ntz, category string, descript string, "
        "day_of_week string, district string, resolution string, address string, "
        "x double, y double, split string"
    ),
    "loans": (
        "id bigint, member_id bigint, loan_amnt string, funded_amnt string, "
        "funded_amnt_inv string, term string, int_rate string, installment string, "
        "grade string, sub_grade string, emp_title string, emp_length string, "
        "home_ownership string, annual_inc string, verification_status string, "
        "issue_d string, loan_status string, pymnt_plan string, url string, "
        "`desc` string, purpose string, title string, zip_code string, addr_state string, "
        "dti string, delinq_2yrs string, earliest_cr_line string, inq_last_6mths string, "
        "mths_since_last_delinq string, open_acc string, pub_rec string, revol_bal string, "
        "revol_util string, total_acc string, initial_list_status string, "
        "out_prncp string, total_pymnt string, policy_code string"
    ),
    "vehicles": (
        "vehicle_id bigint, mpg string, cylinders int, displacement double, "
        "horsepower string, weight int, acceleration double, model_year int, "
        "car_name string"
    ),
    "medical_charges": (
        "member_id bigint, age string, sex string, bmi string, children int, "
        "smoker string, region string, charges string"
    ),
    "learner_scores": (
        "learner_id bigint, sst double, srt double, sat double, sap double, "
        "sep double, skl string"
    ),
    "points": ("point_id bigint, vec array<double>"),
    "documents": (
        "doc_id bigint, text string, lang string, source string, n_chars bigint"
    ),
    "labels": ("doc_id bigint, quality int, toxic int"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """The Parquet files of table ``name``, loose or in folders: path below ``data_dir`` -> full path."""
    found = {}
    pending = [(entry, "") for entry in list_folder(spark, data_dir) if entry.startswith(name)]
    while pending:
        entry, folder = pending.pop()
        if entry.startswith(("_", ".")):
            continue
        place = f"{folder}{entry}"
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{place}")
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
            pending += [(below, f"{place}/") for below in list_folder(spark, path.toString())]
        elif entry.endswith(".parquet"):
            found[place] = path.toString()
    return dict(sorted(found.items()))
