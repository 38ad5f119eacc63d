"""Stable sharding: a weighted hash tree of regions, racks and shards.

A row descends from the root, at every level into the child with the smallest draw. A shard's
draw is an exponential number from the hash of the row's key and the shard's number, scaled by
its weight, and a subtree's draw is the smallest in it. That is distributed like a single draw
scaled by the subtree's whole weight, so each subtree gets its share. Since no other draw
depends on a shard's weight, changing it only moves rows into or out of that shard, wherever it
stands, and a new shard takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.tables import number_rows
from segmentkit.sources.tables import read_table

#: A leaf is a (shard number, weight); an inner node maps names to its children.
Tree = Mapping[str, "Tree | tuple[int, float]"]

RACKS, SHARDS_PER_RACK = 2, 4


def standard_tree(shards: int) -> Tree:
    """Regions of two racks with four shards each, the last ones filled as far as there are shards."""
    tree: dict[str, dict[str, dict[str, tuple[int, float]]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region{rack // RACKS}", {}).setdefault(f"rack{rack}", {})[f"shard{shard}"] = (shard, 1.0)
    return tree


def _draw(key: Sequence[Column], node: Tree | tuple[int, float]) -> Column | None:
    """struct(draw, shard): the smallest draw below ``node``, or None where nothing has a weight."""
    if isinstance(node, tuple):
        number, weight = node
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(f"shard{number}"), *key), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(number).alias("shard")) if weight > 0 else None
    below = [draw for draw in (_draw(key, child) for child in node.values()) if draw is not None]
    return F.array_min(F.array(*below)) if below else None


def shard_of(key: Sequence[Column], tree: Tree) -> Column:
    """The shard that ``key`` reaches from the top of ``tree``; those of weight 0 get nothing."""
    draw = _draw(key, tree)
    if draw is None:
        raise ValueError("a tree needs a shard with a weight above 0")
    return draw.getField("shard")


def assign_shards(df: DataFrame, key: str, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (the row's place in its shard, from 0) and, with ``grown``,
    ``grown_shard``: where the row would be in that tree.

    Rows with equal keys share a shard, NULL being a key like any other. Columns of those
    names in the input are replaced. An empty table gives an empty table.
    """
    keys = [F.col(key)]
    placed = df.withColumn("shard", shard_of(keys, tree).cast("int"))
    placed = placed.withColumn("grown_shard", shard_of(keys, grown).cast("int") if grown else F.lit(None).cast("int"))
    content = [F.col(c) for c, kind in df.dtypes if not kind.startswith(("map", "variant")) and c not in ("shard", "slot", "grown_shard")]
    return number_rows(placed, [F.col("shard")], [F.col(key), F.xxhash64(*content)], "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` as one folder of files for each shard."""
    df.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Place every document in one of ``shards`` shards by its id.

    ``size`` is the text's UTF-8 bytes plus one (NULL text has none), ``text_crc32`` its
    checksum (that of no bytes for NULL), and ``grown_shard`` the shard with one more shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = assign_shards(rows, "doc_id", standard_tree(shards), standard_tree(shards + 1))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
