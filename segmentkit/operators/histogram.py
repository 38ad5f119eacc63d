"""Equal-width histograms of many columns in one pass.

Bins are closed on the left and open on the right, except that the last also holds the
maximum; a constant column uses the range [v - 0.5, v + 0.5]; empty bins are output with
count 0. Edges follow ``lo + i * (hi - lo) / bins`` with the last edge exactly ``hi``,
and a value is placed by comparing it with its neighbouring edges, so rounding in the
division never puts a value on the wrong side of an edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.quantiles import long_numeric


def _edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    step = (hi - lo) / F.lit(float(bins))
    return F.when(i >= F.lit(bins), hi).otherwise(lo + i.cast("double") * step)


def histogram(df: DataFrame, columns: Sequence[str], key: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """(column_name, bin 1..bins, lower, upper, count) for each column with values."""
    long = long_numeric(df, columns, key).select("column_name", "value")
    ranges = long.groupBy("column_name").agg(F.min("value").alias("_min"), F.max("value").alias("_max"), F.count(F.lit(1)).alias("_n"))
    ranges = ranges.select(
        "column_name",
        "_n",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )
    # One row per column: a broadcast bounded by the number of columns.
    placed = long.join(F.broadcast(ranges), "column_name")
    lo, hi, x = F.col("_lo"), F.col("_hi"), F.col("value")
    guess = F.least(
        F.greatest(F.floor((x - lo) * F.lit(float(bins)) / (hi - lo)), F.lit(0)), F.lit(bins - 1)
    ).cast("int")
    placed = placed.withColumn("_b", guess)
    down = x < _edge(lo, hi, F.col("_b"), bins)
    placed = placed.withColumn("_b", F.when(down & (F.col("_b") > 0), F.col("_b") - 1).otherwise(F.col("_b")))
    up = (x >= _edge(lo, hi, F.col("_b") + 1, bins)) & (F.col("_b") < F.lit(bins - 1))
    placed = placed.withColumn("_b", F.when(up, F.col("_b") + 1).otherwise(F.col("_b")))
    counts = placed.groupBy("column_name", "_b").agg(F.count(F.lit(1)).alias("count"))

    grid = ranges.select("column_name", "_n", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_b"))
    out = grid.join(counts, ["column_name", "_b"], "left")
    return out.select(
        "column_name",
        (F.col("_b") + 1).cast("int").alias("bin"),
        _edge(F.col("_lo"), F.col("_hi"), F.col("_b"), bins).alias("lower"),
        _edge(F.col("_lo"), F.col("_hi"), F.col("_b") + 1, bins).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("_n").cast("bigint").alias("_n"),
    )


def density_histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """(bin, lower, upper, count, density) with density = count / (n * width)."""
    h = histogram(df, [column], bins=bins)
    return h.select(
        "bin", "lower", "upper", "count",
        (F.col("count").cast("double") / (F.col("_n").cast("double") * (F.col("upper") - F.col("lower")))).alias("density"),
    )
