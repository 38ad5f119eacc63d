"""Exact and approximate quantiles, per group and across many columns at once.

Exact quantiles interpolate linearly between order statistics: at h = (n - 1) * q the
value is x[floor h] + (h - floor h) * (x[floor h + 1] - x[floor h]). Nothing sorts all values
to find them. A first pass sketches each group, which gives narrow ranges of values that hold
the wanted order statistics. A second pass counts rows: value by value inside these ranges, and
as a whole between them. Running totals of those few counts say which ranks each value covers,
so the order statistics are read off one small table. No group is held or sorted in one task,
whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.config import checkpoint_root
from segmentkit.functions.missing import clean_value, is_missing
from segmentkit.operators.ranking import running_totals
from segmentkit.operators.relational import bounded_broadcast

#: A sketched quantile's rank is off by at most one in so many rows; groups of no more rows are counted as they are.
ACCURACY = 10_000
#: Ranges reach so many times that error to both sides of a quantile.
MARGIN = 3


def _qname(q: float) -> str:
    return f"_q{int(round(q * 1_000_000))}"


def _group_key(groups: Sequence[str]):
    """One struct key for the group columns; NULL fields compare equal inside a struct."""
    return F.struct(*[F.col(g) for g in groups]) if groups else F.struct(F.lit(0).alias("_all"))


def value_ranks(df: DataFrame, value: str, groups: Sequence[str] = (), extra: Sequence[Column] = (), weight: str | None = None) -> DataFrame:
    """One row per distinct (group, value): ``count``, ``upto`` and the ``extra`` aggregates.

    With ``weight``, a row counts as often as that column says.
    ``upto`` counts the rows up to and including the value over the whole table, ordered by
    group, then value.
    """
    count = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    counts = df.groupBy(*groups, value).agg(count.alias("count"), *extra)
    return running_totals(counts, [F.col(c).asc() for c in (*groups, value)], "count", "upto")


def _narrowed(rows: DataFrame, ranges: int) -> DataFrame:
    """Replace each value by ``_at``: itself inside the ranges of ``_ends``, and otherwise the end
    of the last range before it, marked as ``beyond`` that."""
    v, ends = F.col("_v"), F.col("_ends")
    inside = F.col("_n") <= ACCURACY
    for i in range(ranges):
        inside = inside | v.between(ends[2 * i], ends[2 * i + 1])
    passed = F.array_max(F.array(*[F.when(v > ends[2 * i + 1], ends[2 * i + 1]) for i in range(ranges)]))
    return rows.select("_gk", F.struct(F.when(inside, v).otherwise(passed).alias("value"), F.when(inside, 0).otherwise(1).alias("beyond")).alias("_at"))


def range_ends(value: Column, probs: Sequence[float]) -> Column:
    """Aggregate: the ends of narrow value ranges that hold the order statistics of ``probs``."""
    ends = [min(max(q + side * MARGIN / ACCURACY, 0.0), 1.0) for q in probs for side in (-1, 1)]
    return F.percentile_approx(value, ends, ACCURACY)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    groups: Sequence[str] = (),
    names: Sequence[str] | None = None,
    count_name: str = "n",
    sketched: DataFrame | None = None,
) -> DataFrame:
    """One row per group: ``count_name`` non-missing values and one column per quantile.

    NULL is a group value of its own. A group whose values are all missing keeps its row
    with n = 0 and NULL quantiles. A caller that has already been through the rows can pass
    ``sketched``, a stored table of the groups with their non-missing values ``n`` and their
    :func:`range_ends` as ``ends``, which saves the first pass.
    """
    names = list(names) if names else [_qname(q) for q in probs]
    clean = F.when(~is_missing(df, value), F.col(value).cast("double"))
    rows = df.select(_group_key(groups).alias("_gk"), clean.alias("_v"))
    checkpoint_root(df.sparkSession)
    if sketched is None:
        spans = rows.groupBy("_gk").agg(F.count("_v").alias("_n"), range_ends(F.col("_v"), probs).alias("_ends")).checkpoint()
    else:
        spans = sketched.select(_group_key(groups).alias("_gk"), F.col("n").alias("_n"), F.col("ends").alias("_ends"))
    ranks = value_ranks(_narrowed(rows.where("_v is not null").join(bounded_broadcast(spans), "_gk"), len(probs)), "_at", ["_gk"])
    spans = spans.drop("_ends").join(ranks.groupBy("_gk").agg(F.max("upto").alias("_end")), "_gk", "left")
    first = F.col("_end") - F.col("_n")  # the rows of the groups before
    ranked = ranks.join(spans, "_gk").where("_at.beyond = 0").withColumn("_v", F.col("_at.value"))
    ranked = ranked.withColumn("_below", F.col("upto") - F.col("count") - first).withColumn("_upto", F.col("upto") - first)
    picks, columns = [], []
    for i, (q, name) in enumerate(zip(probs, names)):
        h = (F.col("_n") - F.lit(1)).cast("double") * F.lit(float(q))
        low = F.floor(h)
        high = F.least(low + F.lit(1), F.col("_n") - F.lit(1))
        for side, rank in (("lo", low), ("hi", high)):
            covers = (F.col("_below") <= rank) & (rank < F.col("_upto"))
            picks.append(F.max(F.when(covers, F.col("_v"))).alias(f"_{side}{i}"))
        lo, hi, frac = F.col(f"_lo{i}"), F.col(f"_hi{i}"), h - low
        columns.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    out = spans.join(ranked.groupBy("_gk").agg(*picks), "_gk", "left")
    return out.select(*[F.col("_gk")[g].alias(g) for g in groups], F.col("_n").alias(count_name), *columns)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    groups: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
    count_name: str = "n",
) -> DataFrame:
    """Quantiles from a bounded-memory sketch: each is a value of the group whose rank
    lies within n / accuracy of the exact one. One row per group, NULL a group of its own."""
    names = list(names) if names else [_qname(q) for q in probs]
    clean = F.when(~is_missing(df, value), F.col(value).cast("double"))
    sketch = F.percentile_approx(clean, list(probs), accuracy)
    out = df.groupBy(*groups).agg(F.count(clean).alias(count_name), sketch.alias("_qs"))
    return out.select(*groups, count_name, *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])


def long_numeric(df: DataFrame, columns: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Unpivot numeric ``columns`` to (key..., column_name, value double), dropping missing values."""
    if not columns:
        return df.select(*key, F.lit("").alias("column_name"), F.lit(0.0).alias("value")).limit(0)
    wide = df.select(*key, *[clean_value(df, c).cast("double").alias(c) for c in columns])
    long = wide.unpivot(list(key), list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull())


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], key: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Exact quantiles of many numeric columns in one ranked pass: one row per column."""
    long = long_numeric(df, columns, key)
    return exact_quantiles(long, "value", probs, groups=["column_name"], names=names)

