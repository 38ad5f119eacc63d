"""Snapshots, CSV round trips and the source readers."""

import os
import tempfile

from pyspark.sql import functions as F

from segmentkit.sources.files import read_csv, write_csv
from segmentkit.sources.snapshot import cached_table, committed_attempt
from segmentkit.sources.tables import read_table


def test_cache_hit_never_calls_the_source(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    calls = []

    def build():
        calls.append(1)
        return spark.range(10)

    assert cached_table(spark, f"{root}/t", build).count() == 10
    assert cached_table(spark, f"{root}/t", build).count() == 10
    assert len(calls) == 1


def test_uncommitted_attempt_is_redone(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    partial = f"{root}/t/attempt-00000000T000000-deadbeef"
    spark.range(3).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert committed_attempt(spark, f"{root}/t") is None
    assert cached_table(spark, f"{root}/t", lambda: spark.range(7)).count() == 7
    assert committed_attempt(spark, f"{root}/t") != partial


def test_csv_round_trip_keeps_rows_and_missing_values(spark):
    rows = [(1, "a b", 1.5, None), (2, None, None, "x"), (3, "c,d", 2.0, 'say "hi"')]
    df = spark.createDataFrame(rows, "id long, s string, v double, t string")
    path = write_csv(df, f"{tempfile.mkdtemp(prefix='csv-')}/out")
    assert os.path.exists(os.path.join(path, "_SUCCESS"))
    with open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "id,s,v,t"
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect()) == sorted(spark.createDataFrame(rows, df.schema).collect())


def test_csv_empty_string_reads_back_as_missing(spark):
    df = spark.createDataFrame([(1, "")], "id long, s string")
    path = write_csv(df, f"{tempfile.mkdtemp(prefix='csv-')}/out")
    assert read_csv(spark, path, schema=df.schema).first().s is None


def test_several_tasks_share_one_csv_file(spark, tmp_path):
    texts = ["two\nlines", "\r\n", "C:\\new\\\\", "\\\n\\", 'a "quoted\\" part, and more', "plain", None]
    df = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(4000)], "id long, `a.text` string").coalesce(1)
    path = write_csv(df, f"{tmp_path}/out")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        back = read_csv(spark, path, df.schema)
        parts = back.select(F.input_file_name().alias("file"), F.spark_partition_id().alias("part")).distinct().collect()
        assert sorted(back.collect()) == sorted(df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len({r.file for r in parts}) == 1 and len(parts) > 3


def test_csv_of_other_programs_keeps_backslashes_and_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "other.csv").write_text('id,path\n1,C:\\new\n2,"two\nlines"\n')
    rows = read_csv(spark, f"{tmp_path}/other.csv", foreign=True).collect()
    assert sorted(map(tuple, rows)) == [(1, "C:\\new"), (2, "two\nlines")]


def test_csv_without_schema_infers_types(spark):
    df = spark.createDataFrame([(1, 2.5, "x")], "a long, b double, c string")
    path = write_csv(df, f"{tempfile.mkdtemp(prefix='csv-')}/out")
    back = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "double", "string"]


def test_tables_read_with_declared_schema(spark, sf0001):
    df = read_table(spark, sf0001, "predictions_2017")
    assert df.schema.simpleString() == "struct<id:bigint,parcelid:bigint,logerror:double,transactiondate:date>"
    assert df.where(F.col("id").isNull()).count() == 0


def test_jdbc_reader_needs_exactly_one_source(spark):
    import pytest

    from segmentkit.sources.jdbc import read_jdbc

    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none", table="t", query="select 1")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none")
