"""Jobs on what customers buy and whether they come back: products bought together, retention
of first-purchase cohorts, and a prediction of who returns.

A purchase is an invoice whose number doesn't start with ``C``, which marks cancellations.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.functions.parsing import as_date_literal, round_money
from rowforge.operators import retail as R
from rowforge.operators.evaluation import confusion, metrics_from_confusion
from rowforge.operators.partitioning import join_dictionary, keyed_parts
from rowforge.plans.common import output_dir
from rowforge.sources import read_table, write_table

SEED = 42
VALUES = ["recency", "frequency", "monetary"]


def is_purchase() -> Column:
    return ~F.col("invoice_no").startswith("C")


def products_bought_together(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pairs of products in at least ``min_share`` of all baskets, with confidence both ways and lift.

    A basket is the set of products on one invoice. Products that are too rare by themselves
    are left out before pairs are formed. The remaining ones are few, since each fills that
    share of all baskets, so even an invoice of very many lines makes a bounded number of pairs.
    """
    lines = read_table(spark, data_dir, "retail_lines").where(is_purchase() & F.col("stock_code").isNotNull())
    items = lines.select("invoice_no", "stock_code").distinct()
    total = lines.select("invoice_no").distinct().count()
    often = F.col("baskets") / F.lit(max(total, 1)) >= min_share
    products = items.groupBy("stock_code").agg(F.count("*").alias("baskets")).where(often)
    products = write_table(products, f"{output_dir(spark, 'products_bought_together', None)}/products")
    n_products = products.count()
    kept = join_dictionary(items, products.select("stock_code"), "stock_code", rows=n_products)
    baskets = kept.groupBy("invoice_no").agg(F.sort_array(F.collect_set("stock_code")).alias("codes"))
    first = baskets.select("codes", F.posexplode("codes").alias("place", "code_a"))
    pairs = first.select("code_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("code_b"))
    pairs = pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("baskets")).where(often)
    for side in ("a", "b"):
        known = products.select(F.col("stock_code").alias(f"code_{side}"), F.col("baskets").alias(f"baskets_{side}"))
        pairs = join_dictionary(pairs, known, f"code_{side}", rows=n_products)
    together, a, b = F.col("baskets"), F.col("baskets_a"), F.col("baskets_b")
    return pairs.select(
        "code_a", "code_b", "baskets", "baskets_a", "baskets_b", (together / a).alias("confidence_ab"),
        (together / b).alias("confidence_ba"), (together * total / (a * b)).alias("lift"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each first-purchase month and later month: how many of its customers bought, and for how much.

    Lines are first summed per customer and month, so each customer's few months can be held
    together and their first one is known without a join.
    """
    bought = R.usable_lines(read_table(spark, data_dir, "retail_lines")).where(is_purchase())
    month = F.to_date(F.date_trunc("month", "invoice_ts")).alias("month")
    monthly = bought.groupBy("customer_id", month).agg(F.sum("total").alias("total"))
    customers = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "total")).alias("months"))
    rows = customers.select("cohort_month", F.inline("months"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = rows.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active"), round_money(F.sum("total")).alias("revenue"))
    # All customers of a cohort are active in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("customers", size).select(
        "cohort_month", "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "revenue"
    )


def customers_at(usable: DataFrame, date: str | _dt.date, days: int) -> DataFrame:
    """RFM values of customers as known on the morning of ``date``, and whether they bought in the ``days`` from then on."""
    day, start = F.to_date("invoice_ts"), as_date_literal(date)
    back = usable.where(is_purchase() & (day >= start) & (day < F.date_add(start, days))).select("customer_id").distinct()
    known = R.rfm(usable.where(day < start), date)
    return known.join(back.withColumn("returned", F.lit(True)), "customer_id", "left").fillna({"returned": False})


def customer_return_prediction(
    spark: SparkSession,
    data_dir: str,
    train_date: str = "2024-01-01",
    score_date: str = "2024-04-01",
    days: int = 90,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Every customer at ``score_date`` with the probability of another purchase within ``days``.

    A forest learns from all customers at ``train_date``. The model, the confusion matrix and
    its metrics are written beside the predictions. If all customers of the earlier date did the
    same, there is nothing to learn, and that outcome is predicted for everyone.
    """
    out = output_dir(spark, "customer_return_prediction", out_dir)
    usable = R.usable_lines(read_table(spark, data_dir, "retail_lines"))
    train = write_table(customers_at(usable, train_date, days), f"{out}/train")
    now = write_table(customers_at(usable, score_date, days), f"{out}/customers")
    outcomes = train.agg(F.count("*").alias("rows"), F.avg(F.col("returned").cast("int")).alias("share")).first()
    if outcomes["share"] in (None, 0.0, 1.0):
        scored = now.withColumn("probability", F.lit(outcomes["share"] or 0.0))
    else:
        forest = RandomForestClassifier(labelCol="label", numTrees=50, maxDepth=4, minInstancesPerNode=5, seed=seed)
        labelled = keyed_parts(train.withColumn("label", F.col("returned").cast("double")), "customer_id", outcomes["rows"])
        model = Pipeline(stages=[VectorAssembler(inputCols=VALUES, outputCol="features"), forest]).fit(labelled)
        model.save(f"{out}/model")
        scored = model.transform(now).withColumn("probability", vector_to_array("probability")[1])
    result = scored.select("customer_id", *VALUES, "returned", "probability", (F.col("probability") > 0.5).alias("prediction"))
    result = write_table(result, f"{out}/predictions")
    matrix = write_table(confusion(result, "returned", "prediction"), f"{out}/confusion")
    write_table(metrics_from_confusion(matrix), f"{out}/metrics")
    return result
