"""The corpus pipeline: from raw documents to packed training sequences.

Documents that the quality classifier rejects are dropped, one of each group of near
duplicates is kept, secrets are masked, sources are mixed to their target weights, and the
rest is packed into sequences. Each stage is written as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm import mixing, packing, quality, secrets, simhash
from segmentkit.llm.tables import saved
from segmentkit.sources.tables import read_table

NEAR_DUPLICATE_SHINGLE_WORDS = 3
NEAR_DUPLICATE_BITS = 2


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.accept_documents(docs, quality.trusted_documents(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=NEAR_DUPLICATE_SHINGLE_WORDS, max_bits=NEAR_DUPLICATE_BITS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masking changes a text's length, so ``n_chars`` follows it."""
    return secrets.remove_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document occurs as often as the mix takes it."""
    mixed = mixing.mix_sources(docs.withColumn("mix_size", mixing.word_count(F.col("text"))), size="mix_size")
    taken = mixed.where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their text and their place in a sequence."""
    packed = packing.pack(docs.select("doc_id", "text"))
    return packed.withColumn("text", packing.piece_text(F.col("text")))


STAGES = [
    ("quality classifier", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "corpus_pipeline")
    return saved(STAGES[-1][1](spark, docs, sf_dir), "corpus_pipeline")
