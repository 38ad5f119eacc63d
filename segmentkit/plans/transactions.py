"""Jobs over the sale transactions (one row per delivered sale with the model's log error)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions.labels import absolute_error
from segmentkit.functions.missing import nan_to_null
from segmentkit.operators.relational import latest_per_key, where_on_or_before
from segmentkit.sources.tables import read_table

CUTOFF = "2017-12-31"  # last sale date that belongs to the 2017 modelling year

TRANSACTION_COLUMNS = ["transaction_id", "parcelid", "transactiondate", "logerror"]


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions_2017")


def as_transaction_rows(df: DataFrame) -> DataFrame:
    """(transaction_id, parcelid, transactiondate, logerror) with NaN error as NULL."""
    return nan_to_null(df, ["logerror"]).select(F.col("id").alias("transaction_id"), "parcelid", "transactiondate", "logerror")


def latest_transactions(df: DataFrame, max_date: str | None = None) -> DataFrame:
    """Each parcel's transactions on its latest sale date, ties kept, copies once."""
    return latest_per_key(df, "parcelid", "transactiondate", unique="id", max_order=max_date)


def latest_transaction_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction on its parcel's latest sale date, with no date cutoff."""
    return as_transaction_rows(latest_transactions(transactions(spark, data_dir)))


def parcel_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale date and number of distinct sales per parcel."""
    tx = transactions(spark, data_dir).where(F.col("parcelid").isNotNull()).dropDuplicates(["id"])
    return tx.groupBy("parcelid").agg(
        F.max("transactiondate").alias("last_sale_date"), F.count(F.lit(1)).alias("sales")
    )


def sales_per_parcel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as delivered and distinct transactions per (parcel, sale day); NULL is a value."""
    tx = transactions(spark, data_dir)
    return tx.groupBy("parcelid", "transactiondate").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("transactions")
    )


def sales_through_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions dated on or before the cutoff; a missing date fails."""
    tx = where_on_or_before(transactions(spark, data_dir), "transactiondate", CUTOFF).dropDuplicates(["id"])
    return as_transaction_rows(tx)


def absolute_log_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct transaction's log error and its magnitude."""
    tx = nan_to_null(transactions(spark, data_dir).dropDuplicates(["id"]), ["logerror"])
    return tx.select(
        F.col("id").alias("transaction_id"), "logerror", absolute_error(F.col("logerror")).alias("absolute_error")
    )


def logerror_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin density histogram of log error over distinct transactions."""
    from segmentkit.operators.histogram import density_histogram

    return density_histogram(transactions(spark, data_dir).dropDuplicates(["id"]), "logerror", bins=30)
