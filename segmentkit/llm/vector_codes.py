"""Vector compression by product quantisation, with adaptive distance bounds.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry of
that part's codebook. The codebooks are fitted by k-means in whole numbers. Between rounds,
each part of a vector keeps its closest entries in order, with a lower bound on the distance to
each, and one outer bound for all other entries. When entries move, the bounds give way by as
much. A part whose entry is still closer than every bound stays where it is; one that fails
only at its kept entries is compared with those; only what is left meets the whole codebook.
All comparisons that decide are made on exact squared distances. How many entries are kept
follows from how many the last round had to look at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.llm.tables import saved
from segmentkit.operators.relational import bounded_broadcast
from segmentkit.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Entries that each part keeps at first, and at least; and the share of parts that these should settle.
KEPT, LEAST_KEPT = 12, 2
SETTLED = 0.98
#: Bound for the others where there are none.
FAR = 1 << 30
#: Vectors that a task compares at a time.
BLOCK_ROWS = 4096
#: Labels whose summed errors may be broadcast; more are joined by a shuffle.
BROADCAST_LABELS = 1_000_000


class Near(NamedTuple):
    """What is known of the nearest entries of one part of some vectors."""

    entries: np.ndarray  # the closest entries, nearest first
    bounds: np.ndarray  # lower bounds on the distances to them, and to all others at the end
    squared: np.ndarray  # exact squared distance to the nearest


def _root(squared: np.ndarray) -> np.ndarray:
    """Square roots rounded down."""
    root = np.sqrt(squared.astype(np.float64)).astype(np.int64)
    return root - (root * root > squared)


def scan(x: np.ndarray, codebook: np.ndarray, keep: int) -> Near:
    """Compare vectors with the whole codebook; ties go to lower entries."""
    points, entries = x.astype(np.float64), codebook.astype(np.float64)  # exact below 2^53
    squared = ((points * points).sum(1)[:, None] - 2 * points @ entries.T + (entries * entries).sum(1)).astype(np.int64)
    ranked = squared * len(codebook) + np.arange(len(codebook))
    closest = np.sort(np.partition(ranked, keep, axis=1)[:, : keep + 1] if keep + 1 < len(codebook) else ranked, axis=1)
    distance = closest // len(codebook)
    bounds = np.full((len(x), keep + 1), FAR)
    bounds[:, : closest.shape[1]] = _root(distance)
    return Near((closest % len(codebook))[:, :keep], bounds, distance[:, 0])


def update(x: np.ndarray, codebook: np.ndarray, moved: np.ndarray, entries: np.ndarray, bounds: np.ndarray) -> tuple[Near, np.ndarray]:
    """The nearest entries after each has moved by at most ``moved``, and how many had to be looked at.

    Parts that needed the whole codebook count one more than the entries they had kept.
    """
    keep = entries.shape[1]
    bounds = np.maximum(bounds - np.column_stack([moved[entries], np.full(len(x), moved.max())]), 0)
    squared = ((x - codebook[entries[:, 0]]) ** 2).sum(1)
    entries = entries.copy()
    bounds[:, 0] = _root(squared)
    reach = (bounds[:, 1:] ** 2 <= squared[:, None])  # entries that may be as close as the present one
    depth = np.where(reach.any(1), keep + 1 - reach[:, ::-1].argmax(1), 1)
    doubtful = np.flatnonzero(depth > 1)
    if len(doubtful):
        kept = entries[doubtful]
        exact = ((x[doubtful, None] - codebook[kept]) ** 2).sum(2)
        order = np.argsort(exact * len(codebook) + kept, axis=1)
        exact = np.take_along_axis(exact, order, 1)
        entries[doubtful], squared[doubtful] = np.take_along_axis(kept, order, 1), exact[:, 0]
        bounds[doubtful, :keep] = _root(exact)
        settled = exact[:, 0] < bounds[doubtful, keep] ** 2
        depth[doubtful] = np.where(settled, np.minimum(depth[doubtful], keep), keep + 1)
        left = doubtful[~settled]
        if len(left):
            entries[left], bounds[left], squared[left] = scan(x[left], codebook, keep)
    return Near(entries, bounds, squared), depth


def part_slices(width: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, of equal width if that is possible."""
    ends = [width * i // parts for i in range(parts + 1)]
    return [slice(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _list_column(values: np.ndarray) -> pa.Array:
    """One list for each row of ``values``."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32).ravel()))


def _assign(rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None, parts: int, had: int, keep: int) -> DataFrame:
    """Bring ``near`` (kept entries and bounds of every part) and ``error`` up to date.

    Each task adds a row that has only ``sums``: for every entry the number and the sum of its
    parts, then for every depth how many parts had to look that far.
    """
    size, width = codebooks.shape
    sent = rows.sparkSession.sparkContext.broadcast((codebooks, moved))
    schema = T.StructType([rows.schema["row"], rows.schema["vector"]]).add("near", T.ArrayType(T.IntegerType())).add("error", T.LongType()).add("sums", T.ArrayType(T.LongType()))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, moved = sent.value
        sums, counts, depths = np.zeros((size, width), np.int64), np.zeros((parts, size), np.int64), np.zeros(had + 2, np.int64)
        last = None
        for whole in batches:
            last = whole.schema
            for batch in (whole.slice(i, BLOCK_ROWS) for i in range(0, len(whole), BLOCK_ROWS)):
                x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(batch), width)
                before = None if moved is None else batch.column("near").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), parts, 2 * had + 1)
                state, error = [], np.zeros(len(batch), np.int64)
                for i, part in enumerate(part_slices(width, parts)):
                    if before is None:
                        near = scan(x[:, part], codebooks[:, part], keep)
                    else:
                        near, depth = update(x[:, part], codebooks[:, part], moved[i], before[:, i, :had], before[:, i, had:].astype(np.int64))
                        depths += np.bincount(depth, minlength=had + 2)
                    first = near.entries[:, 0]
                    order = np.argsort(first, kind="stable")
                    used, begins = np.unique(first[order], return_index=True)
                    if len(used):
                        sums[used, part] += np.add.reduceat(x[order, part], begins)
                    counts[i] += np.bincount(first, minlength=size)
                    error += near.squared
                    others = near.bounds[:, keep:].min(1, keepdims=True)  # entries no longer kept join the others
                    state += [near.entries[:, :keep], near.bounds[:, :keep], others]
                lists = _list_column(np.concatenate(state, 1))
                yield pa.record_batch([batch.column("row"), batch.column("vector"), lists, pa.array(error), pa.nulls(len(batch), pa.list_(pa.int64()))], ["row", "vector", "near", "error", "sums"])
        if last is not None:
            total = pa.array([np.concatenate([counts.ravel(), sums.ravel(), depths])], pa.list_(pa.int64()))
            nothing = [pa.nulls(1, last.field(c).type) for c in ("row", "vector")]
            yield pa.record_batch([*nothing, pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.int64()), total], ["row", "vector", "near", "error", "sums"])

    return saved(rows.mapInArrow(assign, schema), "vector_codes")


def _added_up(rows: DataFrame) -> np.ndarray:
    """The tasks' ``sums`` added up: one number for each component of the codebooks and a few more."""
    totals = rows.where("sums is not null").select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(totals), np.int64)
    out[totals["at"].to_numpy()] = totals["n"].to_numpy()
    return out


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks and encode every vector: (rows with ``code`` and ``error``, codebooks).

    ``vectors`` has ``id`` and ``vector`` (array of whole numbers, squared distances below 2^53).
    A codebook begins as the parts of the ``entries`` smallest ids, or of all rows if there are
    fewer. Every round assigns all parts to their nearest entries (ties to the lower one) and
    then moves each entry to the mean of its parts, rounded down; unused ones stay. ``code``
    lists the entries in part order, and ``error`` is the squared distance to them. Codebooks
    hold one entry in each row, all parts side by side. All columns but ``vector`` are kept.
    Repeated rows and ids count as often as they occur and NULL ids come last; rows without a
    vector, with NULLs in it or with another width than the first take no part. An empty table
    has empty codebooks.
    """
    kept = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    whole = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    rows = saved(whole.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("vector").cast("array<int>").alias("vector")), "vectors")
    order = [F.col("row.id").asc_nulls_last(), F.col("vector").asc()]
    first = rows.orderBy(*order).select("vector").first()
    width = len(first["vector"]) if first else 0
    if not width:
        none = F.when(F.lit(False), F.array(F.lit(0)))
        return rows.limit(0).select("row.*", none.alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((0, 0), np.int64)
    rows = rows.where(F.size("vector") == width)
    first = rows.orderBy(*order).limit(entries).select("vector").collect()
    codebooks, moved = np.array([r["vector"] for r in first], np.int64), None
    size = len(codebooks)
    had = keep = max(1, min(KEPT, size - 1))
    for left in reversed(range(rounds + 1)):
        rows = _assign(rows.where("vector is not null"), codebooks, moved, parts, had, keep)
        if not left:
            break
        counts, sums, depths = np.split(_added_up(rows), [parts * size, parts * size + size * width])
        had = keep
        if depths.any():
            enough = int(np.searchsorted(np.cumsum(depths), SETTLED * depths.sum()))
            keep = min(keep, max(enough, LEAST_KEPT))
        old, codebooks = codebooks, codebooks.copy()
        moved = np.zeros((parts, size), np.int64)
        for i, part in enumerate(part_slices(width, parts)):
            n = counts.reshape(parts, size)[i]
            codebooks[n > 0, part] = sums.reshape(size, width)[n > 0, part] // n[n > 0, None]
            moved[i] = _root(((codebooks[:, part] - old[:, part]) ** 2).sum(1)) + 1
        moved[(moved == 1) & np.stack([(codebooks[:, p] == old[:, p]).all(1) for p in part_slices(width, parts)])] = 0
    code = F.array(*[F.col("near")[i * (2 * keep + 1)] for i in range(parts)])
    return rows.where("vector is not null").select("row.*", code.alias("code"), "error"), codebooks


def decoded(code: list[int], codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([codebooks[c, part] for c, part in zip(code, part_slices(codebooks.shape[1], len(code)), strict=True)])


def codebooks_digest(codebooks: np.ndarray, parts: int = PARTS) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    numbers = np.concatenate([codebooks[:, part].ravel() for part in part_slices(codebooks.shape[1], parts)])
    return hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, in 1024ths of each component, with the errors of each label."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    coded, codebooks = compress(rows.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), "label", vector.alias("vector")))
    errors = coded.groupBy(F.struct("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digits = F.lower(F.concat(*[F.lpad(F.hex(F.col("code")[i]), 2, "0") for i in range(PARTS)]))
    joined = coded.withColumn("same", F.struct("label")).join(bounded_broadcast(errors, BROADCAST_LABELS), "same")
    return joined.select(F.col("id").alias("vec_id"), digits.alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
