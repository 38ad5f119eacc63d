"""Log error per sale month, kept up to date from a stream of transactions.

Spark's own state holds which transaction ids were seen and the sums of each month, so
repeated and late rows are right however far apart they arrive. Progress and state live in
the checkpoint. Every batch writes the whole result, a few rows, as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.functions.missing import clean_value
from segmentkit.schemas import TRANSACTIONS
from segmentkit.sources.snapshot import committed_attempt, store_table

MONTHLY = "month date, sales bigint, missing_logerror bigint, mean_logerror double, mean_abs_logerror double"


def monthly_logerror(transactions: DataFrame) -> DataFrame:
    """One row per month, a missing date being one; ids count once."""
    rows = transactions.dropDuplicates(["id"])
    error = clean_value(rows, "logerror")
    return rows.groupBy(F.trunc("transactiondate", "month").alias("month")).agg(
        F.count("*").alias("sales"),
        F.count_if(error.isNull()).alias("missing_logerror"),
        F.avg(error).alias("mean_logerror"),
        F.avg(F.abs(error)).alias("mean_abs_logerror"),
    )


def run_monthly_stream(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1, schema: T.StructType = TRANSACTIONS) -> DataFrame:
    """Process all Parquet files that are new in ``source``, then return the table at ``root``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def write(result: DataFrame, batch_id: int) -> None:
        store_table(result.sparkSession, root, result)

    query = monthly_logerror(stream).writeStream.outputMode("complete").foreachBatch(write)
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    found = committed_attempt(spark, root)
    return spark.read.schema(MONTHLY).parquet(found) if found else spark.createDataFrame([], MONTHLY)
