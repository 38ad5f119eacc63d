"""Feature encoding and scaling with state fitted on the training rows only.

Fitting collects a few numbers per column (levels, minimum and maximum); applying them
is a projection, so validate and test rows never influence the fitted state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions.missing import clean_value

MAX_LEVELS = 1_000  # a categorical with more levels gets no column for each; see one_hot_long


def fit_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list:
    """Sorted distinct non-NULL values of ``column`` (bounded by ``max_levels``)."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return sorted(r[0] for r in rows)


def dummy_columns(column: str, levels: Sequence, drop_first: bool = True, prefix: str | None = None) -> dict:
    """0/1 indicator expressions named ``<prefix>_<level>``; a missing value is all zeros."""
    use = list(levels)[1:] if drop_first else list(levels)
    pre = prefix or column
    return {f"{pre}_{lv}": F.col(column).eqNullSafe(F.lit(lv)).cast("int") for lv in use}


def dummy_encode(df: DataFrame, column: str, fit_on: DataFrame | None = None, drop_first: bool = True) -> DataFrame:
    """Append indicators for the levels found in ``fit_on`` (default: ``df``); keeps the column."""
    levels = fit_levels(fit_on if fit_on is not None else df, column)
    return df.withColumns(dummy_columns(column, levels, drop_first))


def level_table(df: DataFrame, column: str, drop_first: bool = True) -> DataFrame:
    """(level): the distinct non-NULL values of ``column``, without the smallest if ``drop_first``."""
    levels = df.where(F.col(column).isNotNull()).select(F.col(column).alias("level")).distinct()
    if not drop_first:
        return levels
    least = df.agg(F.min(column).alias("_sk_least"))
    return levels.join(F.broadcast(least), F.col("level") > F.col("_sk_least")).select("level")


def one_hot_long(df: DataFrame, key: Sequence[str], column: str, levels: DataFrame) -> DataFrame:
    """Indicators in long form: one row per (key, level) with ``indicator`` 0 or 1.

    ``levels`` has one ``level`` in each row. The levels travel as one list to every task, not
    through the driver program, and there may be any number that fits into a row.
    """
    listed = levels.agg(F.collect_set("level").alias("_sk_levels"))
    out = df.select(*key, column).join(F.broadcast(listed)).select(*key, column, F.explode("_sk_levels").alias("level"))
    return out.select(*key, "level", F.col(column).eqNullSafe(F.col("level")).cast("int").alias("indicator"))


@dataclass(frozen=True)
class MinMaxScaler:
    """Fitted minimum and maximum per column; applying it never clips."""

    bounds: dict

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMaxScaler":
        aggs = []
        for c in columns:
            v = clean_value(df, c).cast("double")
            aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
        row = df.agg(*aggs).first()
        return cls({c: (row[f"{c}__min"], row[f"{c}__max"]) for c in columns})

    def params(self, spark: SparkSession) -> DataFrame:
        """The fitted state as a table: (column_name, min, max)."""
        rows = [(c, lo, hi) for c, (lo, hi) in self.bounds.items()]
        return spark.createDataFrame(rows, "column_name string, min double, max double")

    def expressions(self, df: DataFrame, suffix: str = "_scaled") -> dict:
        out = {}
        for c, (lo, hi) in self.bounds.items():
            if lo is None:
                out[f"{c}{suffix}"] = F.lit(None).cast("double")
                continue
            span = (hi - lo) if hi != lo else 1.0
            out[f"{c}{suffix}"] = (clean_value(df, c).cast("double") - F.lit(lo)) / F.lit(span)
        return out

    def transform(self, df: DataFrame, suffix: str = "_scaled") -> DataFrame:
        """Append ``<column>_scaled = (x - min) / (max - min)``, dividing by 1 when max = min."""
        return df.withColumns(self.expressions(df, suffix))
