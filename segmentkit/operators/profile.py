"""Profiling: shape, column info, missing values, distinct counts and descriptions.

Per-column results come from one wide aggregate over all columns (a single scan), and
are then turned into one row per column. Statistics that need the values themselves
(quantiles, frequencies) work on an unpivoted long table so every column is handled by
the same distributed aggregate instead of one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.functions.labels import percent_half_even
from segmentkit.functions.missing import clean_value, is_missing, is_numeric, row_missing_count
from segmentkit.operators.quantiles import exact_quantiles, long_numeric, range_ends

QUARTILES = (0.25, 0.5, 0.75)
SCHEMA_FIELDS = [("column_name", pa.string()), ("position", pa.int32()), ("data_type", pa.string())]
SUMMARY_FIELDS = [
    *SCHEMA_FIELDS,
    *[(name, pa.int64()) for name in ("rows", "non_missing")],
    *[(name, pa.float64()) for name in ("mean", "std", "min", "max")],
    ("continuous", pa.bool_()),
    ("ends", pa.list_(pa.float64())),
]


def _columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer, floating and decimal columns in schema order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in set(exclude)]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in set(exclude)]


def _spark(df: DataFrame):
    return df.sparkSession


def schema_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, position from 1 among all columns, data_type) for ``columns``."""
    wanted = set(columns) if columns is not None else None
    rows = [
        {"column_name": f.name, "position": i + 1, "data_type": f.dataType.simpleString()}
        for i, f in enumerate(df.schema.fields)
        if wanted is None or f.name in wanted
    ]
    # From an Arrow table, Spark makes a local relation: reading it starts no tasks.
    return _spark(df).createDataFrame(pa.Table.from_pylist(rows, pa.schema(SCHEMA_FIELDS)))


def per_column(df: DataFrame, exprs: dict[str, object], value_type: str, name: str) -> DataFrame:
    """Evaluate one aggregate per column in a single pass; one row per column."""
    if not exprs:
        return _spark(df).createDataFrame([], f"column_name string, {name} {value_type}")
    wide = df.agg(*[e.cast(value_type).alias(c) for c, e in exprs.items()])
    return wide.unpivot([], list(exprs), "column_name", name)


def null_counts(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """(column_name, missing): NULL and NaN count as missing."""
    cols = _columns(df, exclude)
    return per_column(df, {c: F.count_if(is_missing(df, c)) for c in cols}, "bigint", "missing")


def column_info(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type, non_missing) for every column."""
    present = per_column(df, {c: F.count_if(~is_missing(df, c)) for c in df.columns}, "bigint", "non_missing")
    return schema_table(df).join(present, "column_name").select("column_name", "position", "data_type", "non_missing")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: rows and columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def missing_by_column(df: DataFrame, exclude: Sequence[str] = (), summary: DataFrame | None = None) -> DataFrame:
    """How many columns share each missing count: (num_rows_missing, percent_rows_missing, num_cols).

    With a ``summary`` from :func:`column_summary`, the rows are not read again.
    """
    cols = _columns(df, exclude)
    if summary is None:
        missing = {c: F.struct(F.count_if(is_missing(df, c)).alias("m"), F.count(F.lit(1)).alias("n")) for c in cols}
        counts = per_column(df, missing, "struct<m:bigint,n:bigint>", "s").select("s.m", "s.n")
    else:
        counts = summary.where(F.col("column_name").isin(cols)).select((F.col("rows") - F.col("non_missing")).alias("m"), F.col("rows").alias("n"))
    shares = counts.select(F.col("m").alias("num_rows_missing"), percent_half_even(F.col("m"), F.col("n")).alias("percent_rows_missing"))
    return shares.groupBy("num_rows_missing", "percent_rows_missing").agg(F.count(F.lit(1)).alias("num_cols"))


def missing_by_row(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """How many rows share each missing count: (num_cols_missing, percent_cols_missing, num_rows)."""
    cols = _columns(df, exclude)
    per_row = df.select(row_missing_count(df, cols).alias("num_cols_missing"))
    counted = per_row.groupBy("num_cols_missing").agg(F.count(F.lit(1)).alias("num_rows"))
    return counted.select(
        "num_cols_missing",
        percent_half_even(F.col("num_cols_missing"), F.lit(len(cols))).alias("percent_cols_missing"),
        "num_rows",
    )


def _as_text(df: DataFrame, name: str):
    """The value as exact text (NaN as NULL, -0.0 as 0.0), so columns of any type share one long column."""
    value = clean_value(df, name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0.0)
    return value.cast("string")


def _long_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    wide = df.select(*[_as_text(df, c).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull())


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, distinct_values): exact distinct non-missing values per column.

    The columns are unpivoted into one narrow (column_name, value) table and counted by a
    grouped distinct, which shuffles two short fields per value instead of a copy of the
    whole row per column.
    """
    cols = list(columns) if columns is not None else df.columns
    counts = _long_text(df, cols).groupBy("column_name").agg(F.count_distinct("value").alias("distinct_values"))
    return schema_table(df, cols).join(counts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """(column_name, distinct_estimate) from HyperLogLog++ sketches with relative error ``rsd``.

    One sketch per column is kept in a grouped aggregate over the unpivoted values rather
    than one very wide row of sketches. A column with no values estimates 0.
    """
    cols = list(columns) if columns is not None else df.columns
    est = _long_text(df, cols).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct_estimate")
    )
    return schema_table(df, cols).join(est, "column_name", "left").select(
        "column_name", F.coalesce("distinct_estimate", F.lit(0)).cast("bigint").alias("distinct_estimate")
    )


def continuous_features(df: DataFrame, exclude: Sequence[str] = (), threshold: int = 20) -> DataFrame:
    """Numeric columns with more than ``threshold`` distinct non-missing values.

    (column_name, position among all columns, distinct_values), in schema order.
    """
    cols = numeric_columns(df, exclude)
    counts = distinct_counts(df, cols).where(F.col("distinct_values") > F.lit(threshold))
    return schema_table(df, cols).join(counts, "column_name").select("column_name", "position", "distinct_values")


def has_more_values(df: DataFrame, column: str, threshold: int) -> Column:
    """Aggregate: whether ``column`` has more than ``threshold`` distinct non-missing values.

    A theta sketch keeps every value's hash up to its size, and never estimates less than that
    size beyond it. With room for more than ``threshold``, the answer is exact, and the state
    small however many values there are.
    """
    kind, value = df.schema[column].dataType, clean_value(df, column)
    if isinstance(kind, T.DecimalType):
        value = value.cast("string")
    elif not isinstance(kind, (T.FloatType, T.DoubleType)):
        value = value.cast("bigint")
    return _exceeds(value, threshold)


def _exceeds(value: Column, threshold: int) -> Column:
    size = max(4, math.ceil(math.log2(threshold + 2)))
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, size)) > threshold, F.lit(False))


def continuous_feature_names(df: DataFrame, exclude: Sequence[str] = (), threshold: int = 20) -> list[str]:
    """The names from :func:`continuous_features`, in schema order, without counting all values."""
    cols = numeric_columns(df, exclude)
    if not cols:
        return []
    row = df.agg(*[has_more_values(df, c, threshold).alias(c) for c in cols]).first()
    return [c for c in cols if row[c]]


def value_counts(df: DataFrame, column: str, name: str = "records") -> DataFrame:
    """Frequency of each non-missing value, compared exactly."""
    return df.where(~is_missing(df, column)).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, column: str, name: str = "position") -> DataFrame:
    """Distinct non-NULL values with their 1-based position in ascending order."""
    from segmentkit.operators.ranking import with_position

    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    return with_position(values, [F.col(column).asc()], name=name).withColumn(name, F.col(name).cast("int"))


def _moments() -> list[Column]:
    return [
        F.avg("value").alias("mean"),
        F.when(F.count("value") > 1, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]


def column_summary(df: DataFrame, threshold: int = 20) -> DataFrame:
    """What a single scan tells about every column, as a small local table of one row per column.

    ``column_name``, ``position``, ``data_type``, the table's ``rows`` and the column's
    ``non_missing`` values. For numeric columns also ``mean``, ``std``, ``min``, ``max``,
    whether they are ``continuous`` (more than ``threshold`` distinct values as doubles, see
    :func:`has_more_values`), and the ``ends`` that :func:`exact_quantiles` takes for quartiles.
    """
    numeric = set(numeric_columns(df))
    # Other columns only count their values. One more column has a value in every row.
    values = [(clean_value(df, c) if c in numeric else F.when(~is_missing(df, c), 0)).cast("double").alias(c) for c in df.columns]
    every = "_sk_rows"
    long = df.select(*values, F.lit(0.0).alias(every)).unpivot([], [*df.columns, every], "column_name", "value").where("value is not null")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("non_missing"), *_moments(), _exceeds(F.col("value"), threshold).alias("continuous"), range_ends(F.col("value"), QUARTILES).alias("ends")
    )
    found = {r["column_name"]: r for r in stats.collect()}  # one row per column
    rows = found[every]["non_missing"] if every in found else 0
    table = []
    for i, f in enumerate(df.schema.fields, 1):
        own = found[f.name].asDict() if f.name in found else {"non_missing": 0}
        if f.name not in numeric:
            own = {"non_missing": own["non_missing"]}
        table.append({**own, "column_name": f.name, "position": i, "data_type": f.dataType.simpleString(), "rows": rows})
    return _spark(df).createDataFrame(pa.Table.from_pylist(table, pa.schema(SUMMARY_FIELDS)))


def describe_numeric(df: DataFrame, key: Sequence[str], exclude: Sequence[str] = (), summary: DataFrame | None = None) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max for each numeric column but ``exclude``.

    Moments come from one aggregate over the unpivoted values, and quartiles from their
    sketches and counts. A ``summary`` from :func:`column_summary` holds the moments and
    sketches already. A column with no values keeps its row with NULL statistics.
    """
    cols = numeric_columns(df, exclude)
    long = long_numeric(df, cols, key)
    if summary is None:
        stats, sketched = long.groupBy("column_name").agg(F.count("value").alias("n"), *_moments()), None
    else:
        stats = sketched = summary.where(F.col("column_name").isin(cols)).withColumnRenamed("non_missing", "n")
    quart = exact_quantiles(long, "value", QUARTILES, groups=["column_name"], names=["q25", "q50", "q75"], sketched=sketched)
    names = schema_table(df, cols).select("column_name")
    out = names.join(stats, "column_name", "left").join(quart.drop("n"), "column_name", "left")
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_categorical(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """count, unique, top and freq for each string column; ties for top go to the smallest value."""
    cols = string_columns(df, exclude)
    schema = "column_name string, count bigint, unique bigint, top string, freq bigint"
    if not cols:
        return _spark(df).createDataFrame([], schema)
    long = df.select(*cols).unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    summary = freq.groupBy("column_name").agg(
        F.sum("_n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("_n")).alias("_neg"), F.col("value").alias("_v"))).alias("top"),
        F.max("_n").alias("freq"),
    )
    names = schema_table(df, cols).select("column_name")
    out = names.join(summary, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        "top",
        F.col("freq").cast("bigint").alias("freq"),
    )


def group_spread(df: DataFrame, group: str, value: str, key: Sequence[str]) -> DataFrame:
    """Per group (NULL a group): n, min, q25, median, q75, max of the non-missing values."""
    quart = exact_quantiles(df, value, [0.25, 0.5, 0.75], groups=[group], names=["q25", "median", "q75"])
    clean = F.when(~is_missing(df, value), F.col(value).cast("double"))
    ext = df.groupBy(group).agg(F.min(clean).alias("min"), F.max(clean).alias("max"))
    out = quart.join(ext, quart[group].eqNullSafe(ext[group]), "left")
    return out.select(quart[group], "n", "min", "q25", "median", "q75", "max")
