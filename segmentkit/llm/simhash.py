"""Near-duplicate documents by SimHash, linked through a grid of segment bit counts.

A fingerprint's 64 bits are cut into 16 segments, and the number of set bits in each makes
it a point in 16 dimensions. Fingerprints that differ in d bits lie at a Manhattan distance
of at most d, so each is put into all cells of the unit grid within half of d, and only
those that share a cell can be that close. Within a cell, pairs beyond the Manhattan distance
are passed over and all others compared bit by bit; of the links found, as many are passed on
as it takes to hold the cell's members together. A crowded cell is divided by a finer
segmentation, down to single bits, where at most 65 fingerprints (for d = 2) share a cell.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.components import connected_components
from segmentkit.llm.tables import saved, text_bytes
from segmentkit.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Bits of a segment, from the coarsest grid to the finest, and the most fingerprints that a cell compares before it is divided.
SEGMENT_BITS = (4, 2, 1)
CROWDED = 128
#: The bits of every byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_BINS = np.arange(8) * 256


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a text: each bit is the majority of its shingles' hash bits."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle_words)], strict=False) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_BINS).ravel(), minlength=2048).reshape(8, 256)
    return int(np.packbits((seen @ BITS).ravel() * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of whole texts as a bigint; texts without words, and NULL, have 0."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t, shingle_words) for t in text_bytes(texts)), pa.int64(), size=len(texts))

    return of(text)


def segment_counts(bits: Column, width: int = 4) -> Column:
    """Set bits in each segment of ``width`` bits (1, 2 or 4), packed in the same bits."""
    if width == 1:
        return bits
    odd, even, low = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555), F.lit(0x3333333333333333)
    both = F.shiftleft(bits.bitwiseAND(odd).bitwiseAND(even), 1)
    pairs = bits.bitwiseXOR(odd).bitwiseAND(even).bitwiseOR(both)
    return pairs if width == 2 else pairs.bitwiseAND(low) + F.shiftrightunsigned(pairs, 2).bitwiseAND(low)


def links_within(fingerprints: np.ndarray, max_bits: int) -> list[dict[str, int]]:
    """Links that connect all ``fingerprints`` differing in at most ``max_bits`` bits, one fewer than they connect."""
    values = fingerprints.view(np.uint64)
    segments = np.bitwise_count((values[:, None] >> np.arange(0, 64, 4, dtype=np.uint64)) & np.uint64(15)).astype(np.int16)
    root, links = list(range(len(values))), []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(1, len(values)):
        near = np.flatnonzero(np.abs(segments[:i] - segments[i]).sum(1) <= max_bits)
        for j in near[np.bitwise_count(values[near] ^ values[i]) <= max_bits].tolist():
            if find(i) != find(j):
                root[find(i)] = find(j)
                links.append({"a": int(fingerprints[j]), "b": int(fingerprints[i])})
    return links


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect any two of the distinct ``fingerprint`` values differing in
    at most ``max_bits`` bits, directly or through others that are as close."""

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compare(members: pa.Array) -> pa.Array:
        found = [links_within(m.values.to_numpy(), max_bits) for m in members]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    masks = [sum(1 << b for b in bits) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), n)]
    steps = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])
    # Distinct fingerprints are few bytes in few partitions, but each becomes many cells: deal them out first.
    left, links = fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))), []
    for width in SEGMENT_BITS:
        cells = left.select("fingerprint", F.explode(steps).alias("step")).select("fingerprint", segment_counts(F.col("fingerprint").bitwiseXOR(F.col("step")), width).alias("cell"))
        shared = cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high").select("cell")
        placed = cells.join(shared, "cell", "left_semi").distinct()
        sizes = placed.groupBy("cell").agg(F.count("*").alias("members"))
        placed = saved(placed.join(sizes, "cell"), "simhash_cells")
        crowded = F.col("members") > (CROWDED if width > SEGMENT_BITS[-1] else 1 << 62)
        cell = placed.where(~crowded).groupBy("cell").agg(F.collect_list("fingerprint").alias("members"))
        links.append(cell.select(F.explode(compare("members")).alias("link")).select("link.*"))
        left = placed.where(crowded).select("fingerprint").distinct()
        if left.isEmpty():
            break
    return reduce(DataFrame.unionAll, links).distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: ``key``, ``text_hash``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key that can be reached over links of at most
    ``max_bits`` differing bits, the row's own included; NULL keys count only where a
    component has no other. Repeated rows stay. ``text_hash`` tells apart rows with one key.
    """
    rows = saved(df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), fingerprint(F.col(text), shingle_words).alias("fingerprint")), "simhash")
    distinct = rows.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    members = rooted.select("fingerprint", "root").join(least, "root")
    return rows.join(members, "fingerprint").select(F.col("key").alias(key), "text_hash", "fingerprint", "component_id", "root")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest key.

    Of repeated rows, one stays. All columns are kept as they are.
    """
    found = near_duplicates(df, key, text, shingle_words, max_bits)
    first = found.groupBy("root").agg(F.min(F.struct(F.col(key).isNull(), F.col(key), "text_hash")).alias("kept_row")).select("kept_row")
    row = F.struct(F.col(key).isNull(), F.col(key), F.xxhash64(text))
    return df.withColumn("kept_row", row).join(first, "kept_row", "left_semi").dropDuplicates(["kept_row"]).drop("kept_row")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints (16 hexadecimal digits) and components of all documents."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
