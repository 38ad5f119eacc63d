"""Jobs on where the valuation model errs."""

import math
from collections import Counter

from pyspark.sql import functions as F

from segmentkit.plans import customers, properties, property_pipeline, valuation
from segmentkit.streaming.monthly import monthly_logerror, run_monthly_stream


def test_kept_sales_are_those_of_the_snapshot(spark, sf0001):
    found = valuation.snapshot_exclusions(spark, sf0001).collect()
    snapshot = Counter(r["transaction_id"] for r in properties.property_snapshot(spark, sf0001).select("transaction_id").collect())
    assert {r["transaction_id"]: r["snapshot_rows"] for r in found if r["outcome"] == "kept"} == snapshot


def test_deciles_hold_the_train_rows_in_order(spark, sf0001):
    train = [r["taxvaluedollarcnt"] for r in property_pipeline.prepared_properties(spark, sf0001).where("split = 'train'").collect()]
    values = sorted(v for v in train if v is not None)
    at = 0
    for r in valuation.logerror_by_value_decile_train(spark, sf0001).orderBy("decile").collect():
        assert r["sales"] == len(values) // 10 + (r["decile"] <= len(values) % 10)
        assert (r["min_tax_value"], r["max_tax_value"]) == (values[at], values[at + r["sales"] - 1])
        at += r["sales"]
    assert at == len(values)


def test_model_beats_the_mean_where_it_was_fitted(spark, sf001):
    rows = valuation.logerror_model(spark, sf001)
    assert rows.where("predicted is null or isnan(predicted)").count() == 0
    errors = rows.where("split = 'train'").agg(*[F.avg((F.col(c) - F.col("logerror")) ** 2).alias(c) for c in ("predicted", "baseline")]).first()
    assert errors["predicted"] < errors["baseline"]
    assert rows.groupBy("property_id").agg(F.count_distinct("predicted").alias("n")).where("n > 1").count() == 0


def test_segments_are_numbered_and_complete(spark, sf0001):
    rows = valuation.property_segments(spark, sf0001)
    assert {r["cluster"] for r in rows.where("split = 'train' and cluster is not null").collect()} == {0, 1, 2, 3}
    assert rows.count() == property_pipeline.property_prepare(spark, sf0001).count()


def test_agreement_ignores_cluster_numbers(spark):
    same = spark.createDataFrame([(0, 1, 5), (1, 0, 7)], "a int, b int, customers long")
    mixed = spark.createDataFrame([(0, 0, 5), (0, 1, 5), (1, 0, 5), (1, 1, 5)], "a int, b int, customers long")
    assert customers.rand_agreement(same, "a", "b").first()[0] == 1
    assert abs(customers.rand_agreement(mixed, "a", "b").first()[0]) < 0.1


def test_monthly_stream_resumes_and_equals_the_batch_result(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/predictions_2017.parquet")
    source, table, progress = (f"{tmp_path}/{n}" for n in ("source", "table", "progress"))
    for part in ("id % 2 = 0", "id % 3 = 0"):  # the second repeats some ids of the first
        rows.where(part).coalesce(1).write.mode("append").parquet(source)
        result = run_monthly_stream(spark, source, table, progress)
    expected = {r["month"]: r for r in monthly_logerror(rows.where("id % 2 = 0 or id % 3 = 0")).collect()}
    found = {r["month"]: r for r in result.collect()}
    assert found.keys() == expected.keys()
    for month, r in found.items():
        assert r["sales"] == expected[month]["sales"] and r["missing_logerror"] == expected[month]["missing_logerror"]
        assert math.isclose(r["mean_logerror"], expected[month]["mean_logerror"], rel_tol=1e-9)
