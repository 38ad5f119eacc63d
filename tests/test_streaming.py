"""The latest-sale table: upserts, late rows, replays and a resumable stream."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from segmentkit.schemas import TRANSACTIONS
from segmentkit.streaming.latest import current_version, latest_rows, read_buckets, read_latest, run_latest_stream, upsert_latest

D = dt.date


def _rows():
    # Made-up sales: parcel 1 has a late older row and a tie, parcel 2 a newer row later,
    # parcel 3 a repeated id, plus rows with a missing parcel or date.
    return [
        (1, 1, 0.1, D(2017, 5, 1)), (2, 1, 0.2, D(2017, 5, 1)), (3, 2, float("nan"), D(2016, 1, 1)),
        (4, 3, 0.3, D(2017, 2, 2)), (5, None, 0.5, D(2017, 2, 2)), (6, 3, 0.0, None),
        (7, 1, 0.7, D(2016, 3, 3)), (8, 2, 0.8, D(2018, 1, 1)), (4, 3, 0.3, D(2017, 2, 2)),
        (9, 1, 0.9, D(2017, 5, 1)),
    ]


def _expected():
    return {(1, 1), (2, 1), (9, 1), (8, 2), (4, 3)}


def _ids(df):
    return {(r.transaction_id, r.parcelid) for r in df.collect()}


def test_batch_latest(spark):
    df = spark.createDataFrame(_rows(), TRANSACTIONS)
    assert _ids(latest_rows(df)) == _expected()


def test_upserts_in_any_split_equal_the_batch_result_and_replays_are_harmless(spark):
    df = spark.createDataFrame(_rows(), TRANSACTIONS)
    root = tempfile.mkdtemp(prefix="upsert-")
    first = df.where(F.col("id") <= 4)
    later = df.where(F.col("id") > 4)
    upsert_latest(spark, root, first)
    upsert_latest(spark, root, later)
    assert _ids(read_latest(spark, root)) == _expected()
    upsert_latest(spark, root, later)
    upsert_latest(spark, root, first)
    table = read_latest(spark, root)
    assert _ids(table) == _expected() and table.count() == 5
    nan_row = [r for r in table.collect() if r.transaction_id == 8]
    assert nan_row[0].logerror == 0.8


def test_stream_resumes_without_losing_or_double_counting(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    rows = _rows()
    source, table, ckpt = f"{run}/source", f"{run}/table", f"{run}/checkpoint"
    spark.createDataFrame(rows[:4], TRANSACTIONS).write.mode("append").parquet(source)
    first = run_latest_stream(spark, source, table, ckpt)
    assert _ids(first) == {(1, 1), (2, 1), (3, 2), (4, 3)}
    spark.createDataFrame(rows[4:7], TRANSACTIONS).write.mode("append").parquet(source)
    spark.createDataFrame(rows[7:], TRANSACTIONS).write.mode("append").parquet(source)
    final = run_latest_stream(spark, source, table, ckpt)
    assert _ids(final) == _expected() and final.count() == 5
    again = run_latest_stream(spark, source, table, ckpt)
    assert _ids(again) == _expected()


def test_buckets_divide_so_that_a_small_batch_rewrites_a_small_part(spark, tmp_path):
    root, most = str(tmp_path), 100
    day = F.lit("2017-01-01").cast("date").alias("transactiondate")
    parcels = spark.range(20000).select("id", F.col("id").alias("parcelid"), F.lit(0.5).alias("logerror"), day)
    upsert_latest(spark, root, parcels.where("id < 2000"), bucket_parcels=most)
    few = read_buckets(spark, current_version(spark, root)[1])
    upsert_latest(spark, root, parcels.where("id >= 2000"), bucket_parcels=most)
    before = read_buckets(spark, current_version(spark, root)[1])
    assert len(before) > 4 * len(few) > 40 and max(b.parcels for b in before.values()) < 2 * most

    # 20 new sales, and one parcel that is sold far more often than a bucket has parcels.
    batch = [(30000 + i, i * 911, 0.1, D(2018, 1, 1)) for i in range(20)] + [(40000 + i, 7, 0.1, D(2018, 1, 1)) for i in range(500)]
    upsert_latest(spark, root, spark.createDataFrame(batch, TRANSACTIONS), bucket_parcels=most)
    after = read_buckets(spark, current_version(spark, root)[1])
    rewritten = [b.parcels for place, b in after.items() if before.get(place) != b]
    assert 0 < sum(rewritten) < 0.2 * 20000 and len(after) < len(before) + 25
    assert sum(2.0**-bits for bits, _ in after) == 1  # the buckets cover every hash once
    sold = {r[1] for r in batch}
    assert _ids(read_latest(spark, root)) == {(i, i) for i in range(20000) if i not in sold} | {r[:2] for r in batch}

    upsert_latest(spark, root, spark.createDataFrame([], TRANSACTIONS))
    assert read_buckets(spark, current_version(spark, root)[1]) == after
