from pyspark.sql import functions as F

from rowforge.operators.ranking import frequency_index, with_row_index
from rowforge.operators.sampling import keyed_poisson_sample, keyed_split
from rowforge.plans import loans


def test_keyed_split_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "key")
    a = {r.key: r.part for r in keyed_split(df, "key", 7).collect()}
    b = {r.key: r.part for r in keyed_split(df.repartition(17).orderBy(F.rand(3)), "key", 7).collect()}
    assert a == b
    share = sum(1 for p in a.values() if p == "train") / len(a)
    assert abs(share - 0.7) <= 4 * (0.21 / len(a)) ** 0.5


def test_poisson_sample_repeatable_and_capped(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "key")
    s1 = sorted(tuple(r) for r in keyed_poisson_sample(df, "key", 0.03, 5).collect())
    s2 = sorted(tuple(r) for r in keyed_poisson_sample(df.repartition(11), "key", 0.03, 5).collect())
    assert s1 == s2
    n = 20000
    assert abs(len(s1) - 0.03 * n) <= 5 * (0.03 * n) ** 0.5
    assert max(c for _, c in s1) <= 6
    capped = keyed_poisson_sample(df, "key", 0.03, 5, cap=100)
    assert capped.count() == 100


def test_row_index_is_consecutive(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 1000).alias("v"), F.col("id")).repartition(9)
    idx = with_row_index(df, [F.col("v"), F.col("id")], "i").collect()
    assert sorted(r.i for r in idx) == list(range(3000))
    by_i = sorted(idx, key=lambda r: r.i)
    assert [(r.v, r.id) for r in by_i] == sorted((r.v, r.id) for r in idx)


def test_frequency_index_ties_by_text(spark):
    counts = spark.createDataFrame(
        [("g", "b", 2), ("g", "a", 2), ("g", "c", 5), ("h", "z", 1)], "col string, value string, rows bigint"
    )
    got = {(r["col"], r["value"]): r["index"] for r in frequency_index(counts, "col", "value").collect()}
    assert got == {("g", "c"): 0.0, ("g", "a"): 1.0, ("g", "b"): 2.0, ("h", "z"): 0.0}


def test_loan_training_sample_law(spark, sf001):
    numeric = loans.numeric_table(spark, sf001).count()
    sample = loans.loan_training_sample(spark, sf001)
    n = sample.count()
    assert abs(n - 0.03 * numeric) <= 5 * (0.03 * numeric) ** 0.5
    assert sample.groupBy("id").count().agg(F.max("count")).first()[0] <= 6


def test_table_shape_counts_each_step(spark):
    from rowforge.operators.profiling import table_shape

    df = spark.range(10).withColumn("x", F.col("id") % 3)
    rows = table_shape([("all", df), ("filtered", df.where("x = 0")), ("narrow", df.select("id"))]).collect()
    assert [(r.step_order, r.step, r.rows, r.columns) for r in rows] == [
        (1, "all", 10, 2), (2, "filtered", 4, 2), (3, "narrow", 10, 1)]


def test_large_fractions_are_not_cut(spark):
    from rowforge.operators.sampling import keyed_poisson_sample, most_copies

    assert most_copies(0.03) == 6
    sampled = keyed_poisson_sample(spark.range(4000), "id", 8.0).count()
    assert abs(sampled - 32000) < 4 * 32000**0.5
