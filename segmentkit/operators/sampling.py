"""Exact-size samples and train / validate / test splits that do not depend on partitioning.

Each row gets a pseudo-random rank from a seeded hash of its key, so the same seed and
input pick the same rows however the table is partitioned. Sizes are exact: a split of
n rows gives test ``n - a`` rows with ``a = floor(0.8 n)``, train ``floor(0.7 a)`` and
validate the rest, all computed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.ranking import at_or_before, cut_rows, with_position

SEED = 666  # seed of the project's splits
TRAIN_VALIDATE_SHARE = 0.8
TRAIN_SHARE = 0.7


def seeded_hash(key: Sequence[str], seed: int) -> Column:
    """A 64-bit hash of the seed and the key columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])


def sample_rows(df: DataFrame, n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows without replacement.

    A bounded top-n on the seeded hash: each partition keeps its best ``n`` candidates
    and only those are merged.
    """
    order = [seeded_hash(key, seed).asc(), *[F.col(k).asc() for k in key]]
    return df.orderBy(*order).limit(int(n))


def _cut(position: Column, size: Column, train_share: float, tv_share: float) -> Column:
    a = F.floor(F.lit(float(tv_share)) * size.cast("double"))
    train = F.floor(F.lit(float(train_share)) * a.cast("double"))
    return F.when(position <= train, F.lit("train")).when(position <= a, F.lit("validate")).otherwise(F.lit("test"))


def split_data(
    df: DataFrame,
    key: Sequence[str],
    seed: int = SEED,
    name: str = "split",
    train_share: float = TRAIN_SHARE,
    tv_share: float = TRAIN_VALIDATE_SHARE,
    spread: Column | None = None,
) -> DataFrame:
    """Append ``name`` = train, validate or test, with exact sizes.

    ``spread`` replaces the seeded hash that orders the rows.

    Only the narrow (hash, key) table is ranked, to find the last train row and the last
    validate row; every row is then labelled by comparing its (hash, key) with those two,
    a projection that never shuffles the full rows.
    """
    n = df.count()
    a = math.floor(float(tv_share) * float(n))
    train = math.floor(float(train_share) * float(a))
    names = ["_sk_h", *[f"_sk_k{i}" for i in range(len(key))]]
    order = [seeded_hash(key, seed) if spread is None else spread, *[F.col(k) for k in key]]
    cuts = cut_rows(df, order, names, [r for r in (train, a) if r >= 1])
    in_train = at_or_before(df, order, names, cuts.get(train))
    in_first = at_or_before(df, order, names, cuts.get(a))
    label = F.when(in_train, F.lit("train")).when(in_first, F.lit("validate")).otherwise(F.lit("test"))
    return df.withColumn(name, label)


def split_stratified(
    df: DataFrame,
    stratum: str,
    key: Sequence[str],
    seed: int = SEED,
    name: str = "split",
    train_share: float = TRAIN_SHARE,
    tv_share: float = TRAIN_VALIDATE_SHARE,
) -> DataFrame:
    """The exact split applied within each stratum (NULL a stratum of its own).

    Only the narrow (stratum, hash, key) table is ranked; per stratum the last train and
    the last validate row are found by position, and every row is labelled by comparing
    its (hash, key) with its stratum's two cut rows. The cut table has one row per stratum
    and is broadcast only after its size is checked.
    """
    from segmentkit.operators.relational import bounded_broadcast

    names = ["_sk_h", *[f"_sk_k{i}" for i in range(len(key))]]
    order = [seeded_hash(key, seed), *[F.col(k) for k in key]]
    narrow = df.select(F.col(stratum).alias("_sk_s"), *[c.alias(n) for c, n in zip(order, names)])
    ranked = with_position(
        narrow, [F.col("_sk_s").asc_nulls_first(), *[F.col(n).asc() for n in names]], name="_sk_pos", start=1
    )
    spans = ranked.groupBy("_sk_s").agg(F.min("_sk_pos").alias("_sk_first"), F.count(F.lit(1)).alias("_sk_n"))
    a = F.floor(F.lit(float(tv_share)) * F.col("_sk_n").cast("double"))
    train = F.floor(F.lit(float(train_share)) * a.cast("double"))
    spans = spans.select(
        "_sk_s",
        (F.col("_sk_first") + train - F.lit(1)).alias("_sk_train_at"),
        (F.col("_sk_first") + a - F.lit(1)).alias("_sk_first_at"),
        (train >= 1).alias("_sk_has_train"),
        (a >= 1).alias("_sk_has_first"),
    )
    key_row = F.struct(*[F.col(n) for n in names])
    at_train = ranked.select(F.col("_sk_pos").alias("_sk_train_at"), key_row.alias("_sk_t1"))
    at_first = ranked.select(F.col("_sk_pos").alias("_sk_first_at"), key_row.alias("_sk_t2"))
    cuts = spans.join(at_train, "_sk_train_at", "left").join(at_first, "_sk_first_at", "left")
    cuts = cuts.select("_sk_s", "_sk_has_train", "_sk_has_first", "_sk_t1", "_sk_t2").checkpoint(eager=True)

    row = F.struct(*[c.alias(n) for c, n in zip(order, names)])
    joined = df.join(bounded_broadcast(cuts), F.col(stratum).eqNullSafe(F.col("_sk_s")), "left")
    label = (
        F.when(F.col("_sk_has_train") & (row <= F.col("_sk_t1")), F.lit("train"))
        .when(F.col("_sk_has_first") & (row <= F.col("_sk_t2")), F.lit("validate"))
        .otherwise(F.lit("test"))
    )
    return joined.withColumn(name, label).drop("_sk_s", "_sk_has_train", "_sk_has_first", "_sk_t1", "_sk_t2")
