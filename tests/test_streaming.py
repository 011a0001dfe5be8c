import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowforge.operators import retail as R
from rowforge.sources.tables import RAW_SCHEMAS

# Made-up retail lines for the tests: invoices, a guest line, junk values, an invoice
# split across two files and a line arriving 20 days late.
FILE_A = [
    ("501", "A1", "CUP", "2", "1/3/2022 7:28", "2.55", "c1", "UK"),
    ("501", "A2", "MUG", " 3", "1/3/2022 7:28", "1.10", "c1", "UK"),
    ("502", "A1", "CUP", "1", "1/4/2022 9:05", "2.55", None, "UK"),
    ("503", "B7", "BAG", "twelve", "1/4/2022 9:10", "4.00", "c2", "NL"),
]
FILE_B = [
    ("504", "A1", "CUP", "5", "1/20/2022 10:00", "2.555", "c2", "NL"),
    ("C505", "A1", "CUP", "-1", "1/21/2022 11:00", "2.55", "c2", "NL"),
    ("504", "A3", "PEN", "1", "1/20/2022 10:00", "0.005", "c2", "NL"),
    ("506", "A3", "PEN", "1", "2022-01-21 10:00", "0.5", "c3", "NL"),
]
FILE_C = [
    ("501", "A9", "LATE LINE", "1", "1/3/2022 7:28", "10", "c1", "UK"),
    ("507", "A3", "PEN", "4", "1/1/2022 8:00", "0.25", "c3", "NL"),
    ("508", "A1", "CUP", "2", "1/22/2022 8:00", "-5.00", "c1", "UK"),
]


def land(spark, folder, name, rows):
    """Write one landing file of raw lines, as an upstream exporter would."""
    columns = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
               "customer_id", "country"]
    table = pa.table({c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(columns)})
    pq.write_table(table, os.path.join(folder, "landing", name))


def batch_rfm(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["retail_lines"])
    return sorted(tuple(r) for r in R.rfm(R.usable_lines(raw), "2024-07-01").collect())


@pytest.fixture()
def landing(spark):
    folder = tempfile.mkdtemp(prefix="rowforge-stream-test-")
    os.mkdir(os.path.join(folder, "landing"))
    return folder


def test_incident_stream_scoring_equals_batch(spark, sf001):
    from pyspark.ml import PipelineModel

    from rowforge.operators.features import fill_text
    from rowforge.plans import incidents
    from rowforge.streaming import scoring

    folder = tempfile.mkdtemp(prefix="rowforge-scoring-test-")
    incidents.fit_category_models(spark, sf001, f"{folder}/models")
    streamed = scoring.score_incident_stream(spark, sf001, f"{folder}/models", f"{folder}/out")
    again = scoring.score_incident_stream(spark, sf001, f"{folder}/models", f"{folder}/out")
    model = PipelineModel.load(f"{folder}/models/forest_pipeline")
    reports = incidents.distinct_reports(incidents._reports(spark, sf001)).where(F.col("descript").isNotNull())
    batch = model.transform(fill_text(reports, ["descript"])).select("report_id", "predicted_category")
    want = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in streamed.collect()) == want
    assert again.count() == len(want)
