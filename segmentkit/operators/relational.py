"""Relational building blocks: latest record per key, code lookups and row filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.missing import is_missing

# A lookup joined by broadcast must stay under this many rows; larger ones are left to
# the planner (sort-merge join, or a runtime broadcast chosen by adaptive execution).
LOOKUP_BROADCAST_ROWS = 100_000


def latest_per_key(
    df: DataFrame,
    key: str,
    order: str,
    unique: str | None = None,
    max_order: object | None = None,
) -> DataFrame:
    """Rows on each key's latest ``order`` value, every tied row kept.

    NULL keys and NULL order values are ignored. The latest value is taken over all of a
    key's rows first; ``max_order`` then drops keys whose latest value lies beyond it,
    without falling back to an older row. ``unique`` names an id whose repeated rows are
    copies and count once.

    The maximum is a partial aggregate (one small row per key), and the rows are kept by
    a semi-join on (key, latest value), so a key holding a large share of the table is
    never gathered into one task: its rows are matched where they lie, and adaptive
    execution splits a hot join partition.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    latest = rows.groupBy(key).agg(F.max(order).alias("_sk_latest"))
    if max_order is not None:
        latest = latest.where(F.col("_sk_latest") <= F.lit(max_order))
    latest = latest.withColumnRenamed(key, "_sk_key")
    kept = rows.join(
        latest,
        (rows[key] == latest["_sk_key"]) & (rows[order] == latest["_sk_latest"]),
        "left_semi",
    )
    return kept.dropDuplicates([unique]) if unique else kept


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_lookups(df: DataFrame, lookups: Iterable[tuple[DataFrame, str]], max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Left-join each (lookup, code column) pair; NULL or unmatched codes give NULL.

    A lookup must have unique codes, so the row count of ``df`` never changes.
    """
    out = df
    for lookup, code in lookups:
        out = out.join(bounded_broadcast(lookup, max_rows), code, "left")
    return out


def where_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def where_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every column in ``columns`` is present (NULL and NaN fail)."""
    cond: Column = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def where_on_or_before(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Rows with ``column <= cutoff``; a NULL value fails."""
    return df.where(F.col(column) <= F.lit(cutoff).cast(df.schema[column].dataType))


def exclude_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Drop rows whose ``column`` is one of ``values``; missing values are kept."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(values)))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error rather than silently ignored."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*columns)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn '.' into '_'."""
    return df.toDF(*[c.lower().replace(".", "_") for c in df.columns])
