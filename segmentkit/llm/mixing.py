"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the mix by its weight, at most ``max_repeats`` times what it
has. A document's expected copies are its source's target over the source's size. Laid end
to end along the source and shifted by one random offset, they cross whole numbers; a
document is taken once for each number that it crosses. Everything is a DataFrame
expression, and no source is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.llm.tables import WORD, number_rows
from segmentkit.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Targets for (source, source_size) rows; weights repeat in source order, NULL last.

    Targets share the total size by weight. None exceeds ``max_repeats`` times its source;
    what is left over goes to the others by weight. The share per unit of weight is the
    largest that arises when sources reach their ceiling one after another, so no loop is
    needed. The table has one row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("ceiling", F.col("source_size").cast("double") * max_repeats)
    full = F.coalesce(F.sum("ceiling").over(by_ceiling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ceiling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    shared = ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return shared.select("source", "source_size", F.least("ceiling", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    df: DataFrame,
    source: str = "source",
    size: str = "size",
    key: str = "doc_id",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` (both of the row's source) and ``copies``.

    Every row stays, with 0 copies if the mix leaves it out. Rows are laid out by size, so
    each source's taken size stays near its target. ``size`` must not be NULL; NULL is a
    source of its own, and sources without any size have a target of 0. The same rows and
    seed give the same copies. Columns of the result's names in the input are replaced.
    """
    sizes = df.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    facts = source_targets(sizes, weights, max_repeats).select(F.struct(F.col("source").alias("g0")).alias("facts_group"), "source_size", "target")
    band = F.floor(F.log2(F.col(size) + 1) * 16)
    numbered = number_rows(df, [F.col(source)], [F.col(key), F.col(size)], "mix_place", band=band, facts=facts)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(rate * (F.col("mix_place") + 1) + offset) - F.floor(rate * F.col("mix_place") + offset)
    return numbered.withColumn("copies", F.least(crossed, F.ceil(rate)).cast("int")).drop("mix_place")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source, in words; ``taken`` counts the words that the mix takes."""
    rows = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(rows).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
