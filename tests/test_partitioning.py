from rowforge.operators.partitioning import join_dictionary, keyed_parts, spread


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_only_widens_narrow_frames(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, "id").rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores * 2)
    assert spread(wide).rdd.getNumPartitions() == cores * 2
    assert sorted(r.id for r in spread(narrow, "id").collect()) == list(range(100))


def test_dictionary_broadcast_only_under_limit(spark):
    facts = spark.range(1000).selectExpr("id", "cast(id % 5 as string) as k")
    dictionary = spark.createDataFrame([(str(i), float(i)) for i in range(5)], "k string, index double")
    small = join_dictionary(facts, dictionary, "k", "left", limit=10)
    large = join_dictionary(facts, dictionary, "k", "left", limit=2)
    assert "BroadcastHashJoin" in _plan(small) or "BroadcastExchange" in _plan(small)
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in large.collect())
    assert small.where("index is null").count() == 0


def test_wide_vectors_come_in_smaller_partitions(spark):
    df = spark.range(100)
    assert keyed_parts(df, "id", 1_000_000, dimensions=1000).rdd.getNumPartitions() == 20
    assert keyed_parts(df, "id", 1_000_000, dimensions=4000).rdd.getNumPartitions() == 50
