"""Missing values: SQL NULL and floating-point NaN are both missing.

Spark keeps NaN apart from NULL and orders it above every number, so ``NaN > 5`` is
true there. These helpers make the two one thing: tests of missingness look at both,
and ``nan_to_null`` turns NaN into NULL so comparisons treat it as missing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.FloatType, T.DoubleType)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def is_numeric(dtype: T.DataType) -> bool:
    """Integer, floating and decimal types; booleans, strings and dates are not numeric."""
    return isinstance(dtype, NUMERIC)


def is_missing(df: DataFrame, name: str) -> Column:
    """True when ``name`` is NULL or, in a floating column, NaN."""
    col = F.col(name)
    if is_floating(df.schema[name].dataType):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def clean_value(df: DataFrame, name: str) -> Column:
    """The column with NaN replaced by NULL (other types unchanged)."""
    col = F.col(name)
    if is_floating(df.schema[name].dataType):
        return F.nanvl(col, F.lit(None).cast(df.schema[name].dataType))
    return col


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns (all of them by default)."""
    names = list(columns) if columns is not None else df.columns
    targets = {n: clean_value(df, n) for n in names if is_floating(df.schema[n].dataType)}
    return df.withColumns(targets) if targets else df


def row_missing_count(df: DataFrame, columns: Iterable[str]) -> Column:
    """Number of missing fields among ``columns`` in each row, as int."""
    terms = [is_missing(df, n).cast("int") for n in columns]
    if not terms:
        return F.lit(0)
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total.cast("int")


def with_row_missing_count(
    df: DataFrame, columns: Iterable[str] | None = None, exclude: Iterable[str] = (), name: str = "missing_fields"
) -> DataFrame:
    """Append the per-row missing count over ``columns`` (default: all but ``exclude``)."""
    skip = set(exclude)
    cols = [c for c in (columns if columns is not None else df.columns) if c not in skip]
    return df.withColumn(name, row_missing_count(df, cols))
