"""What the operators share: written intermediate tables, Arrow text views, row numbers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.config import fresh_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = f"{fresh_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, NULL as empty, one text at a time."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""


def byte_blocks(texts: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts holding about ``most`` bytes.

    Yields the first row of the block, its bytes end to end and where each text starts,
    with the end of the last text at the end. A text longer than ``most`` is a block alone.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + most, "right")) - 1)
        yield row, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def number_rows(
    df: DataFrame,
    groups: Sequence[Column],
    order: Sequence[Column],
    name: str,
    band: Column | None = None,
    slices: int = 64,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of every group from 0 without gaps, in column ``name``.

    Rows follow ``band`` (a coarse order with few values), then a hash of ``order``. A
    group is never sorted as a whole: it is cut into cells by band and hash slice, rows are
    numbered inside their cell, and the counts of the cells before it are added. One group
    may therefore hold most of the rows. Repeated rows get different numbers.

    ``facts`` may bring further columns per group, keyed by a struct column ``facts_group``
    built from the same columns as ``groups``.
    """
    columns = [c for c in df.columns if c != name]
    spread = F.xxhash64(*order)
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.struct(
            F.struct(*[g.alias(f"g{i}") for i, g in enumerate(groups)]).alias("group"),
            (band if band is not None else F.lit(0)).alias("band"),
            F.pmod(spread, F.lit(slices)).alias("slice"),
        ).alias("cell"),
        spread.alias("spread"),
        F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("order"),
    )
    before = Window.partitionBy("cell.group").orderBy("cell.band", "cell.slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("cell").agg(F.count("*").alias("n")).select("cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    extra: list[str] = []
    if facts is not None:
        extra = [c for c in facts.columns if c != "facts_group"]
        cells = cells.join(facts, F.col("cell.group") == F.col("facts_group")).drop("facts_group")
    inside = Window.partitionBy("cell").orderBy("spread", "order")
    numbered = rows.withColumn("inside", F.row_number().over(inside) - 1).join(cells, "cell")
    return numbered.select(
        *[F.col("row")[c].alias(c) for c in columns if c not in extra],
        *extra,
        (F.col("before") + F.col("inside")).cast("long").alias(name),
    )
