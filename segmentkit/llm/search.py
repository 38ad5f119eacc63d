"""Exact top-k inner-product search over vectors bucketed by length.

Vectors are sorted into buckets of similar length and cut into blocks. Each block of queries
meets each block of vectors. A query's k-th best score so far, divided by its length and by
the bucket's greatest length, is the cosine that a vector of the bucket has to reach: above
1 the bucket is skipped; a high one allows pruning by coordinates (a vector that close to
the query agrees with it in the query's largest coordinates); for a low one, vectors are
pruned by their length alone. What is left is multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.llm.tables import saved
from segmentkit.sources.tables import read_table

BLOCK_ROWS = 4096
LANES = 64
#: Lengths within one bucket differ by at most the factor 2^(1/4).
BUCKETS_PER_DOUBLING = 4
#: From this local cosine on, coordinates prune more than they cost.
COORDINATE_COSINE = 0.7
COORDINATES = 4


def blocks(vectors: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack (id, vector array<bigint>) rows into (bucket, block, ids, data) by length.

    Blocks hold about ``rows`` rows, however many share a bucket.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    bucket = F.when(squared > 0, F.floor(F.log2(squared) * BUCKETS_PER_DOUBLING / 2)).otherwise(-1)
    sized = saved(vectors.select("id", "vector", F.size("vector").alias("width"), bucket.alias("bucket")), "vectors")
    counts = sized.groupBy("bucket", "width").agg(F.ceil(F.count("*") / rows).alias("parts"))
    dealt = sized.join(counts, ["bucket", "width"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    grouped = dealt.groupBy("bucket", "width", "part").agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("rows"))
    return grouped.select("bucket", "width", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("data"))


def prune(query: np.ndarray, block: np.ndarray, lengths: np.ndarray, threshold: float) -> np.ndarray:
    """Rows of ``block`` whose product with ``query`` can reach ``threshold``."""
    own = float(np.sqrt(query @ query))
    if threshold <= 0 or not own:
        return np.arange(len(block))
    cosine = threshold / (own * lengths.max()) if lengths.max() else np.inf
    if cosine > 1 + 1e-9:
        return np.empty(0, np.int64)
    able = np.flatnonzero(lengths * own >= threshold * (1 - 1e-9))
    if cosine >= COORDINATE_COSINE:
        # The rest of the coordinates add at most the product of what is left of both lengths.
        top = np.argpartition(-np.abs(query), min(COORDINATES, len(query) - 1))[:COORDINATES]
        part = block[np.ix_(able, top)]
        rest = np.sqrt(np.maximum(lengths[able] ** 2 - (part * part).sum(1), 0) * max(own**2 - float(query[top] @ query[top]), 0))
        able = able[part @ query[top] + rest >= threshold * (1 - 1e-9)]
    return able


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray, k: int, known: dict[int, float]) -> list[tuple[int, int, int]]:
    """(query, vector, score) of the ``k`` best rows for each query, ties to smaller ids.

    ``known`` holds k-th best scores from other blocks, and is brought up to date.
    Whole numbers below 2^53 are exact in doubles.
    """
    lengths = np.sqrt((block * block).sum(1))
    out = []
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        able = prune(query, block, lengths, known.get(query_id, -np.inf))
        able = able[ids[able] != query_id]
        scores = block[able] @ query
        if len(able) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            keep = np.flatnonzero(scores >= least)
            able, scores = able[keep], scores[keep]
        order = np.lexsort((ids[able], -scores))[:k]
        if len(order) == k:
            known[query_id] = max(known.get(query_id, -np.inf), float(scores[order[-1]]))
        out += [(query_id, int(ids[able[i]]), int(scores[i])) for i in order]
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with every other row.

    ``vectors`` has ``id`` and ``vector`` (array<bigint>, products below 2^53); ``is_query``
    selects the queries among its rows. Returns ``query_id, rank, vec_id, score``, with all
    others if there are fewer than ``k``. Rows with a NULL id or vector, or NULLs in it, take
    no part, and only vectors of equal width are compared. Repeated ids count as often as
    they occur; a row never meets rows of its own id. Further columns are ignored.
    """
    usable = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())).select("id", "vector")
    # Blocks of rows are dealt to lanes, and every block of the stated query set goes to
    # each lane once. The query set grows with the table, so it is merged, not broadcast.
    lane = F.pmod(F.xxhash64("ids"), F.lit(LANES))
    candidates = saved(blocks(usable).withColumn("lane", lane), "vector_blocks")
    asked = blocks(usable.where(is_query).dropDuplicates(["id"])).select("width", F.col("ids").alias("query_ids"), F.col("data").alias("queries"))
    asked = saved(asked, "query_blocks").withColumn("lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(LANES - 1).cast("bigint"))))
    pairs = candidates.join(asked.hint("merge"), ["width", "lane"]).select("width", "query_ids", "queries", "ids", "data")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, float] = {}
        for batch in batches:
            for i in range(len(batch)):
                width = batch.column(0)[i].as_py()
                query_ids, queries, ids, data = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in range(1, 5))
                shape = lambda x, n: x.astype(np.float64).reshape(n, width)
                found = best_of_block(query_ids, shape(queries, len(query_ids)), ids, shape(data, len(ids)), k, known)
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows for every hundredth embedding, in 1024ths of each component."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")
    )
    return top_k(whole, F.col("id") % 100 == 0)
