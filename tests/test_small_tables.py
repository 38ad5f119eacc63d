"""Jobs on empty tables, on ten rows, and on tables that change or have further columns."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from segmentkit.plans import customers, properties, property_quality, transactions
from segmentkit.schemas import SCHEMAS
from segmentkit.sources.files import read_csv, write_csv
from segmentkit.streaming.latest import read_latest, run_latest_stream, upsert_latest
HELPERS = {"customers", "flowers", "properties", "transactions", "read_table"}


@pytest.fixture(scope="module", params=[0, 10])
def small_folder(request, spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"rows{request.param}"))
    for name in SCHEMAS:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(request.param).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_columns_come_from_the_file(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/sf0.001/properties_2017.parquet").limit(30)
    table.select(F.lit(1.5).alias("further"), "*").write.parquet(f"{tmp_path}/properties_2017.parquet")
    numeric = property_quality.numeric_columns(spark, str(tmp_path)).collect()
    assert ("further", 1) in {(r["column_name"], r["position"]) for r in numeric}
    assert property_quality.property_table_shape(spark, str(tmp_path)).first()["columns"] == len(table.columns) + 1


def test_scaling_follows_a_table_that_changes_in_place(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/sf0.001/mall_customers.parquet").limit(200).cache()
    path = f"{tmp_path}/mall_customers.parquet"
    for factor in (1, 3):
        table.withColumn("annual_income", (F.col("annual_income") * factor).cast("int")).write.mode("overwrite").parquet(path)
        scaled = customers.scale_customer_columns(spark, str(tmp_path)).where("split = 'train'")
        assert tuple(scaled.agg(F.min("annual_income_scaled"), F.max("annual_income_scaled")).first()) == (0, 1)


def test_csv_export_keeps_spaces_and_line_breaks(spark, tmp_path):
    rows = [(1, " a  ", 0.1), (2, "two\nlines ", None), (3, 'a "quoted", part', 1e300), (4, None, -0.5)]
    df = spark.createDataFrame(rows, "id long, text string, x double")
    path = write_csv(df, f"{tmp_path}/out")
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows


def test_snapshot_export_equals_the_snapshot(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    snapshot = properties.property_snapshot(spark, data)
    from segmentkit.config import fresh_dir

    back = read_csv(spark, write_csv(snapshot, f"{fresh_dir(spark, 'export_test')}/csv"), snapshot.schema)
    assert snapshot.exceptAll(back).count() == 0 and back.exceptAll(snapshot).count() == 0


def test_stream_into_an_existing_table_loses_nothing(spark, tmp_path):
    def sales(*ids):
        return spark.createDataFrame([(i, i, 0.5) for i in ids], "id long, parcelid long, logerror double").withColumn("transactiondate", F.lit("2017-01-01").cast("date"))

    for i in range(3):
        upsert_latest(spark, f"{tmp_path}/table", sales(i))
    sales(7).write.parquet(f"{tmp_path}/source")
    run_latest_stream(spark, f"{tmp_path}/source", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert {r["parcelid"] for r in read_latest(spark, f"{tmp_path}/table").collect()} == {0, 1, 2, 7}
