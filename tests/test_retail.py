import pytest

from rowforge.plans import retail, retail_sql
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job,sql",
    [
        (retail.rfm_table, retail_sql.RFM_TABLE_SQL),
        (retail.retail_lines_ingest, retail_sql.RETAIL_LINES_INGEST_SQL),
        (retail.retail_lines_quarantine, retail_sql.RETAIL_LINES_QUARANTINE_SQL),
        (retail.retail_lines_dedup, retail_sql.RETAIL_LINES_DEDUP_SQL),
        (retail.line_totals, retail_sql.LINE_TOTALS_SQL),
        (retail.invoice_days_before, retail_sql.INVOICE_DAYS_BEFORE_SQL),
        (retail.invoice_summary, retail_sql.INVOICE_SUMMARY_SQL),
    ],
)
def test_retail_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_ingest_reconciles(spark, sf001):
    res = retail.ingest_lines(spark, sf001)
    assert res["written"] + res["quarantined"] == res["read"]
    assert res["clean"].count() == res["written"]


def test_rfm_independent_of_partitioning(spark, sf001):
    from rowforge.operators import retail as R
    from rowforge.sources import read_table

    raw = read_table(spark, sf001, "retail_lines")
    a = sorted(R.rfm(R.usable_lines(raw)).collect())
    b = sorted(R.rfm(R.usable_lines(raw.repartition(13, "country"))).collect())
    assert a == b


def test_approx_country_stats_within_bounds(spark, sf001, con):
    got = {r.country: r for r in retail.customers_per_country_approx(spark, sf001).collect()}
    exact = con.execute(
        "SELECT country, count(*), count(DISTINCT customer_id) FROM retail_lines GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for country, lines, customers in exact:
        row = got[country]
        assert row.lines == lines
        assert abs(row.approx_customers - customers) <= max(3, 0.15 * customers)


def test_quantiles_rank_error(spark, sf001):
    from rowforge.operators import retail as R
    from rowforge.sources import read_table
    from pyspark.sql import functions as F

    got = {r.country: r for r in retail.line_total_quantiles_approx(spark, sf001).collect()}
    values = (
        R.usable_lines(read_table(spark, sf001, "retail_lines"))
        .select("country", F.col("total").cast("double").alias("v"))
        .toPandas()
    )
    for country, grp in values.groupby("country"):
        vs = sorted(grp.v)
        n = len(vs)
        row = got[country]
        assert row.n == n
        assert row.q25 <= row.q50 <= row.q75
        for q, val in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == val]
            assert ranks, (country, val)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_dedup_tasks_hold_few_lines_each(spark):
    from pyspark.sql import functions as F
    from rowforge.operators import retail as R

    # Made-up lines in one partition: 20,000 different ones, of which half come twice. Half lack a customer.
    numbers = spark.range(20_000).union(spark.range(10_000)).coalesce(1)
    raw = numbers.select(*[F.when(F.lit(c != "customer_id") | (F.col("id") % 2 == 0), F.col("id").cast("string")).alias(c) for c in R.RAW_COLUMNS])
    found = R.dedup_lines(raw, lines_per_part=1000)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 1000
    assert {(r["copies"], r["count"]) for r in found.groupBy("copies").count().collect()} == {(1, 10_000), (2, 10_000)}
