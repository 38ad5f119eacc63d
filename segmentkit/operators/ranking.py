"""Global positions in a total order without moving every row to one task.

``Window.orderBy`` without a partition sends the whole table through one task. Here the
table is range-partitioned on the order (Spark samples the boundaries), sorted inside
each partition, and each row takes its offset inside its partition; the only thing that
crosses partitions is one count per partition, a table whose size is bounded by the
partition count and is broadcast back. The order must be total (end it with a unique
key) so the positions do not depend on how the input was partitioned.

The tagged rows are read twice (for the counts and for the positions). Spark seeds its
range sample with the id of the RDD being sampled, so two separately planned reads can
cut the ranges differently; the tagged rows are therefore checkpointed once to the
session's checkpoint folder, which also cuts the lineage before the second pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.config import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


RANGE_BYTES = 128 << 20  # ranked bytes per range partition
SLICE_CUTS = 1000  # parts of a table from which a slice takes those it needs
SLICE_ACCURACY = 10 * SLICE_CUTS  # a cut's rank is off by at most one in so many rows


def _input_bytes(df: DataFrame) -> int:
    """Bytes that ``df``'s columns take, from the sizes of the tables it reads. Tables whose
    size Spark does not know count as nothing."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    width, total = df._jdf.schema().defaultSize(), 0.0
    for i in range(leaves.size()):
        size = int(str(leaves.apply(i).stats().sizeInBytes()))
        if size < 1 << 60:
            total += size * min(1.0, width / max(1, leaves.apply(i).schema().defaultSize()))
    return int(total)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    """Range partitions: by the bytes of the columns of ``df``, and at least
    ``spark.sql.shuffle.partitions``. Nothing is run to find out."""
    if num_partitions:
        return int(num_partitions)
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, _input_bytes(df) // RANGE_BYTES)


def _sums_before(amount: str, name: str, value: str | None = None):
    """A pass over sorted partitions that appends ``name``: the sum of ``amount`` over the rows
    before this one in its partition, or over those before its ``value`` begins there."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, before, last = 0, 0, None
        for batch in batches:
            if not len(batch):
                continue
            amounts = batch[amount].to_numpy(zero_copy_only=False)
            sums = total + np.cumsum(amounts)
            total = int(sums[-1])
            sums = sums - amounts
            if value is not None:
                values = batch[value].to_numpy(zero_copy_only=False)
                begins = np.concatenate([[last is None or values[0] != last], values[1:] != values[:-1]])
                sums = np.maximum.accumulate(np.where(begins, sums, before))
                before, last = int(sums[-1]), values[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, name])

    return add_up


def _with_long(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, T.LongType())])


def running_totals(df: DataFrame, order: Sequence[Column], amount: str, name: str) -> DataFrame:
    """Append ``name``: the sum of ``amount`` over this row and all before it in ``order``.

    Like :func:`with_position`, but adding up an integer column without NULLs: each range of
    the order sums its rows where they lie, and takes the total of the ranges before it. Rows
    are shuffled once.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(_partitions(df, None), *order).sortWithinPartitions(*order)
    summed = ranges.mapInArrow(_sums_before(amount, "_sk_before"), _with_long(df.schema, "_sk_before"))
    tagged = summed.withColumn("_sk_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = tagged.groupBy("_sk_part").agg(F.sum(amount).alias("_sk_sum"))
    offsets = offsets.select("_sk_part", F.coalesce(F.sum("_sk_sum").over(earlier), F.lit(0)).alias("_sk_offset"))
    upto = (F.col("_sk_offset") + F.col("_sk_before") + F.col(amount)).cast("bigint")
    return tagged.join(F.broadcast(offsets), "_sk_part").withColumn(name, upto).drop("_sk_part", "_sk_before", "_sk_offset")


def centred_ranks(df: DataFrame, value: str, weight: str, name: str) -> DataFrame:
    """Append ``name``: the average rank of the row's ``value``, less the mean of all ranks.

    A row counts as often as its integer ``weight`` says. The centred rank is half of what lies
    below the value less half of what lies above it. Both sums are taken in sorted ranges of the
    rows, once in each direction, so nothing is joined on the value, and the rows of a frequent
    value may fill many ranges. ``value`` is a number without NULL and NaN.
    """
    checkpoint_root(df.sparkSession)
    others = [F.col(c) for c in df.columns if c != value]  # they divide a frequent value
    rows = df.repartitionByRange(_partitions(df, None), F.col(value), *others).withColumn("_sk_part", F.spark_partition_id())
    for order, side in ((F.col(value).asc(), "_sk_below"), (F.col(value).desc(), "_sk_above")):
        rows = rows.sortWithinPartitions(order).mapInArrow(_sums_before(weight, side, value), _with_long(rows.schema, side))
    rows = rows.checkpoint(eager=True)
    ends = [F.min(value).alias("low"), F.max(value).alias("high"), F.max("_sk_below").alias("below_high"), F.max("_sk_above").alias("above_low")]
    ranges = sorted(rows.groupBy("_sk_part").agg(F.sum(weight).alias("total"), *ends).collect())  # one row per range
    # A value that goes on in the next range has what lies below it in the first range that
    # holds it, and what lies above it in the last.
    below, above, below_value, above_value = {}, {}, {}, {}
    for known, by_value, near, far, inside, parts in (
        (below, below_value, "low", "high", "below_high", ranges),
        (above, above_value, "high", "low", "above_low", ranges[::-1]),
    ):
        passed = 0
        for r in parts:
            known[r["_sk_part"]] = passed
            by_value.setdefault(r[near], passed)
            by_value.setdefault(r[far], passed + r[inside])
            passed += r["total"]
    table = [(p := r["_sk_part"], r["low"], r["high"], below[p], above[p], below_value[r["low"]], above_value[r["high"]]) for r in ranges]
    kind = df.schema[value].dataType.simpleString()
    sides = df.sparkSession.createDataFrame(table, f"_sk_part int, _sk_low {kind}, _sk_high {kind}, _sk_b long, _sk_a long, _sk_low_b long, _sk_high_a long")
    lower = F.when(F.col(value) == F.col("_sk_low"), F.col("_sk_low_b")).otherwise(F.col("_sk_b") + F.col("_sk_below"))
    upper = F.when(F.col(value) == F.col("_sk_high"), F.col("_sk_high_a")).otherwise(F.col("_sk_a") + F.col("_sk_above"))
    return rows.join(F.broadcast(sides), "_sk_part").select(*df.columns, ((lower - upper) / 2).alias(name))


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    start: int = 1,
    total: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``name``: the row's position in ``order``, counted from ``start``.

    ``total`` optionally names a column that receives the table's row count, which
    callers use for count-based cuts (trims, splits) without a separate action.
    The partition count is fixed explicitly so that adaptive execution cannot coalesce
    the two reads of the range shuffle differently.
    """
    n = _partitions(df, num_partitions)
    checkpoint_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_sk_mid", F.monotonically_increasing_id())
        .withColumn("_sk_part", F.shiftright(F.col("_sk_mid"), _LOCAL_BITS))
        .withColumn("_sk_local", F.col("_sk_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("_sk_n"))
    # One row per partition: an unpartitioned window here is bounded by the partition count.
    running = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = counts.select(
        "_sk_part",
        F.coalesce(F.sum("_sk_n").over(running), F.lit(0)).alias("_sk_offset"),
        F.sum("_sk_n").over(everything).alias("_sk_total"),
    )
    out = tagged.join(F.broadcast(offsets), "_sk_part").withColumn(
        name, (F.col("_sk_offset") + F.col("_sk_local") + F.lit(start)).cast("bigint")
    )
    if total:
        out = out.withColumn(total, F.col("_sk_total").cast("bigint"))
    return out.drop("_sk_mid", "_sk_part", "_sk_local", "_sk_offset", "_sk_total")


def sort_order(value: str, key: Sequence[str], descending: bool = False) -> list[Column]:
    """Order on ``value`` with missing values last, ties broken by ``key`` ascending."""
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return [first, *[F.col(k).asc() for k in key]]


def rank_rows(
    df: DataFrame, value: str, key: Sequence[str], name: str = "position", start: int = 1
) -> DataFrame:
    """Rows with their position in ascending ``value`` order, NaN and NULL last."""
    from segmentkit.functions.missing import nan_to_null

    clean = nan_to_null(df, [value])
    return with_position(clean, sort_order(value, key), name=name, start=start)


def slice_rows(
    df: DataFrame, value: str, key: Sequence[str], start: int, stop: int, name: str = "position"
) -> DataFrame:
    """Rows at 0-based positions ``start`` to ``stop - 1`` of the ``value`` order.

    Only the rows near the slice are sorted. A sketch of a numeric ``value`` gives cuts between
    which the slice must lie, and an exact count of the rows before the first cut says where
    their positions begin. Missing values come last, and are ranked only for a slice among them.
    """
    from segmentkit.functions.missing import is_numeric, nan_to_null

    clean, offset = nan_to_null(df, [value]), 0
    if is_numeric(df.schema[value].dataType):
        steps = [i / SLICE_CUTS for i in range(SLICE_CUTS + 1)]
        present, cuts = clean.agg(F.count(value), F.percentile_approx(value, steps, SLICE_ACCURACY)).first()
        if present:
            # A cut's own rank is off by less than half a step, so one step further is safe.
            first, last = start * SLICE_CUTS // present - 1, -(-stop * SLICE_CUTS // present) + 1
            cut = lambda i: F.lit(cuts[i]).cast(df.schema[value].dataType)
            near = F.lit(True)
            if first > 0:
                before = F.col(value) < cut(first) if start < present else F.col(value).isNotNull()
                offset = clean.where(before).count()
                near = ~F.coalesce(before, F.lit(False))
            if last < SLICE_CUTS:
                near = near & (F.col(value) <= cut(last))
            clean = clean.where(near)
    ranked = with_position(clean, sort_order(value, key), name=name, start=offset)
    return ranked.where((F.col(name) >= F.lit(start)) & (F.col(name) < F.lit(stop)))


def head_rows(df: DataFrame, key: Sequence[str], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``key`` with positions 1..n (a bounded top-n)."""
    top = df.orderBy(*[F.col(k).asc() for k in key]).limit(n)
    # At most n rows reach this window.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*[F.col(k).asc() for k in key])).cast("int"))


def cut_rows(df: DataFrame, order: Sequence[Column], names: Sequence[str], ranks: Sequence[int]) -> dict:
    """The order key of the rows at 1-based ``ranks`` in ``order``: {rank: tuple}.

    Only the order columns are ranked, so the wide rows never move; ranks outside
    1..n are left out. ``names`` name the order columns, in order.
    """
    narrow = df.select(*[c.alias(n) for c, n in zip(order, names)])
    ranked = with_position(narrow, [F.col(n).asc() for n in names], name="_sk_rank", start=1)
    picked = ranked.where(F.col("_sk_rank").isin([int(r) for r in ranks])).collect()
    return {r["_sk_rank"]: tuple(r[n] for n in names) for r in picked}


def at_or_before(df: DataFrame, order: Sequence[Column], names: Sequence[str], cut: tuple | None) -> Column:
    """True where the row's order key is at or before ``cut`` (False for every row when None)."""
    if cut is None:
        return F.lit(False)
    types = [df.select(c.alias(n)).schema[n].dataType for c, n in zip(order, names)]
    row = F.struct(*[c.alias(n) for c, n in zip(order, names)])
    bound = F.struct(*[F.lit(v).cast(t).alias(n) for v, t, n in zip(cut, types, names)])
    return row <= bound
