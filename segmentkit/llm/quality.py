"""Quality classifier: perplexity under a modified Kneser-Ney model of trusted text.

The model predicts each byte class from the four before it. Counts over all trusted texts
stay sharded by n-gram, and grow with the text. Joining an n-gram's count with that of its
context gives its discounted probability, and from it the gain: how much likelier the byte
is than the shorter contexts say. Shorter n-grams have at most 52^4 entries, however much
text there is, and every task holds those. A document's perplexity is what they say, less
the gains of its longest n-grams. The most frequent gains, a table of fixed size, are sent
along; all others are joined with the sharded model and added up for each document. A
document is rejected if its perplexity is beyond what nearly all trusted texts of its
language reach; in a language without trusted texts, if it stands out from the others. A quarter of the trusted texts is kept out of the model to find that limit,
since a model is never surprised by what it was fitted on.

Text can also be too predictable. What hardly any trusted text falls below is a limit too,
for the perplexity and for the density: the part of its size that a text keeps when it is
compressed. Words that are rare in themselves but come again and again show only there.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.tables import byte_blocks, saved
from segmentkit.operators.relational import bounded_broadcast
from segmentkit.sources.tables import read_table

ORDER = 5
#: Trusted texts of a language that stay below its limit, and how far beyond that is still good.
QUANTILE = 0.995
SLACK = 1.05
#: How far below the least density of trusted texts is still good.
DENSITY_SLACK = 1.25
#: Distances of the quartiles from which on a text is an outlier in a language without trusted texts.
OUTER = 3
#: One in so many trusted texts sets the limits; the others make the model.
HELD_OUT = 4
#: Texts are scored as if so many bytes of average trusted text came before them.
PRIOR_BYTES = 64
#: Entries of the table of frequent n-grams, a prime; n-grams compete for the entry of their remainder.
FREQUENT = 1_048_573
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 4 << 20
#: Bytes of text that a task works on at a time.
BLOCK_BYTES = 1 << 20
#: Keys that may be broadcast; tables of more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def byte_classes() -> np.ndarray:
    """The class of every byte: letters keep their own, capitals share one, as do signs alike."""
    groups = [*string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t", "\n\r", ".", ",", ";:", "!?", "\"'`", "-_", "()[]{}<>", "/\\|", "#$%&*+=@^~"]
    classes = np.full(256, len(groups), np.uint8)  # control signs
    for number, signs in enumerate(groups):
        classes[[ord(s) for s in signs]] = number
    following = np.arange(0x80, 0xC0)
    classes[following] = len(groups) + 1 + (following - 0x80) // 8
    classes[0xC0:0xE0], classes[0xE0:] = len(groups) + 9, len(groups) + 10
    return classes


CLASSES = byte_classes()
WIDTH = int(CLASSES.max()) + 1


def ngram_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte, the number of the n-gram that ends there; texts begin after line breaks."""
    classes = CLASSES[data].astype(np.int32)
    code = classes.copy()
    at = np.arange(len(data), dtype=np.int32) - np.repeat(starts[:-1], np.diff(starts)).astype(np.int32)
    for back in range(1, ORDER):
        before = np.full(len(data), CLASSES[10], np.int32)
        before[back:] = np.where(at[back:] >= back, classes[:-back], CLASSES[10])
        code += before * WIDTH**back
    return code


def add_up(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry for each n-gram, with its counts added up."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.add.reduceat(n[order], first) if len(first) else n


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(gram, n) over all ``text`` values; tasks add up their own counts first."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = np.empty(0, np.int32), np.empty(0, np.int64)
        for batch in batches:
            for _, data, starts in byte_blocks(batch.column(0), BLOCK_BYTES):
                more, times = np.unique(ngram_codes(data, starts), return_counts=True)
                grams, n = add_up(np.concatenate([grams, more]), np.concatenate([n, times]))
                if len(grams) > HELD_COUNTS:
                    yield pa.record_batch([pa.array(grams), pa.array(n)], ["gram", "n"])
                    grams, n = grams[:0], n[:0]
        yield pa.record_batch([pa.array(grams), pa.array(n)], ["gram", "n"])

    return texts.select("text").mapInArrow(counts, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def discounted(counts: DataFrame) -> DataFrame:
    """Join n-gram counts with their contexts': (gram, n, share, rest).

    ``share`` is the discounted relative count and ``rest`` what the context leaves to
    shorter ones. Discounts for counts of 1, 2 and 3 or more follow from how many n-grams
    occur once to four times; where too few do for that, they are 0.5, 1 and 1.5.
    """
    met = counts.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()
    discounts = [0.5, 1.0, 1.5]
    if all(met):
        y = met[0] / (met[0] + 2 * met[1])
        discounts = [min(max(k - (k + 1) * y * met[k] / met[k - 1], 0.05 * k), 0.95 * k) for k in (1, 2, 3)]
    discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    shards = counts.withColumn("context", F.floor(F.col("gram") / WIDTH).cast("int")).withColumn("discount", discount)
    contexts = shards.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("cut"))
    return shards.join(contexts, "context").select("gram", "n", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"), (F.col("cut") / F.col("total")).alias("rest"))


class Model(NamedTuple):
    """What every task holds of the model; surprise is the negative log probability."""

    shorter: np.ndarray  # surprise of every n-gram of all but the highest order
    unseen: np.ndarray  # surprise of leaving each context for a shorter one
    frequent: np.ndarray  # n-grams of the highest order by their remainder, or -1
    gain: np.ndarray  # and how much less each of them surprises than the two tables say
    mean: float  # surprise for each byte of trusted text


def shorter_model(tables: list[DataFrame]) -> np.ndarray:
    """Probability of every n-gram of the longest order in ``tables``, which come longest first."""
    probability = np.full(1, 1 / WIDTH, np.float32)
    for order, counts in enumerate(reversed(tables), 1):
        found = discounted(counts).toArrow()
        gram, share, rest = (found[c].to_numpy() for c in ("gram", "share", "rest"))
        left = np.ones(WIDTH ** (order - 1), np.float32)
        left[gram // WIDTH] = rest
        shorter = np.tile(probability.reshape(-1, WIDTH), (WIDTH, 1)) if order > 1 else np.full((1, WIDTH), 1 / WIDTH, np.float32)
        probability = (left[:, None] * shorter[: len(left)]).ravel()
        probability[gram] += share
    return probability


def fit_model(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all ``text`` values, and the sharded (gram, n, gain, surprise) of its highest order.

    Below the highest order, an n-gram counts as often as different classes precede it.
    Without any text, all classes are equally likely.
    """
    tables = [saved(count_ngrams(texts), "ngrams")]
    for order in range(ORDER - 1, 0, -1):
        tables.append(tables[-1].groupBy(F.pmod("gram", F.lit(WIDTH**order)).alias("gram")).agg(F.count("*").alias("n")))
    probability = shorter_model(tables[1:])
    sent = texts.sparkSession.sparkContext.broadcast(probability)

    @F.arrow_udf("double")
    def fallback(gram: pa.Array) -> pa.Array:
        return pa.array(sent.value[gram.to_numpy(zero_copy_only=False) % len(sent.value)].astype(np.float64))

    grams = discounted(tables[0]).withColumn("fallback", F.col("rest") * fallback("gram"))
    likely = F.col("share") + F.col("fallback")
    grams = saved(grams.select("gram", "n", "rest", F.log(likely / F.col("fallback")).alias("gain"), (-F.log(likely)).alias("surprise")), "ngram_gains")
    contexts = grams.groupBy(F.floor(F.col("gram") / WIDTH).alias("context")).agg(F.first("rest").alias("rest")).toArrow()
    unseen = np.zeros(len(probability), np.float32)
    unseen[contexts["context"].to_numpy()] = -np.log(contexts["rest"].to_numpy())
    best = grams.groupBy(F.pmod("gram", F.lit(FREQUENT)).alias("entry")).agg(F.max(F.struct("n", "gram", "gain")).alias("best")).select("entry", "best.gram", "best.gain").toArrow()
    frequent, gain = np.full(FREQUENT, -1, np.int32), np.zeros(FREQUENT, np.float32)
    frequent[best["entry"].to_numpy()], gain[best["entry"].to_numpy()] = best["gram"].to_numpy(), best["gain"].to_numpy()
    mean = grams.agg(F.sum(F.col("n") * F.col("surprise")) / F.sum("n")).first()[0]
    return Model(-np.log(probability), unseen, frequent, gain, float(np.log(WIDTH)) if mean is None else mean), grams


def perplexities(rows: DataFrame, model: Model, grams: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``perplexity`` for each byte and its ``density``; NULL for NULL and empty texts.

    A few bytes say little, so short texts are drawn towards the mean of trusted text.
    """
    sent = rows.sparkSession.sparkContext.broadcast(tuple(model))  # executors need no class for it

    @F.arrow_udf("struct<surprise:double,bytes:bigint,packed:bigint,rare:array<int>,times:array<int>>")
    def read(texts: pa.Array) -> pa.Array:
        shorter, unseen, frequent, gain, _ = sent.value
        surprise, size, packed, many = (np.zeros(len(texts), kind) for kind in (np.float64, np.int64, np.int64, np.int64))
        rare, times = [np.empty(0, np.int32)], [np.empty(0, np.int32)]
        for row, data, starts in byte_blocks(texts, BLOCK_BYTES):
            code, length = ngram_codes(data, starts), np.diff(starts)
            entry = code % FREQUENT
            known = frequent[entry] == code
            each = shorter[code % len(shorter)] + unseen[code // WIDTH] - np.where(known, gain[entry], 0)
            sums = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
            at = slice(row, row + len(length))
            surprise[at], size[at] = sums[starts[1:]] - sums[starts[:-1]], length
            packed[at] = [len(zlib.compress(data[a:b], 1, -zlib.MAX_WBITS)) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            other = np.flatnonzero(~known)
            text = np.searchsorted(starts, other, "right") - 1
            found, n = np.unique((text << 32) | code[other], return_counts=True)
            many[at] = np.bincount(found >> 32, minlength=len(length))
            rare.append((found & 0xFFFFFFFF).astype(np.int32))
            times.append(n.astype(np.int32))
        ends = pa.array(np.concatenate([[0], np.cumsum(many)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (rare, times)]
        return pa.StructArray.from_arrays([pa.array(surprise), pa.array(size), pa.array(packed), *lists], ["surprise", "bytes", "packed", "rare", "times"])

    kept = [c for c in rows.columns if c != "text"]
    rows = saved(rows.select(*kept, F.monotonically_increasing_id().alias("row"), read("text").alias("read")), "surprise")
    rare = rows.select("row", F.explode(F.arrays_zip("read.rare", "read.times")).alias("seen")).select("row", F.col("seen.rare").alias("gram"), F.col("seen.times").alias("times"))
    gains = rare.join(grams.select("gram", "gain"), "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("gain")).alias("gained"))
    total = F.col("read.surprise") - F.coalesce("gained", F.lit(0.0)) + PRIOR_BYTES * model.mean
    perplexity = F.when(F.col("read.bytes") > 0, F.exp(total / (F.col("read.bytes") + PRIOR_BYTES)))
    density = F.when(F.col("read.bytes") > 0, F.col("read.packed") / F.col("read.bytes"))
    return rows.join(gains, "row", "left").select(*kept, perplexity.alias("perplexity"), density.alias("density"))


def outer_fences(scores: DataFrame, slack: float) -> DataFrame:
    """(lang, limit, least_density): three times the distance of the quartiles beyond them, in logarithms."""

    def quartiles(name: str) -> Column:
        return F.percentile_approx(F.log(name), [0.25, 0.75], 10_000).alias(name)

    def beyond(name: str, end: int) -> Column:
        return F.exp(F.col(name)[end] + OUTER * (F.col(name)[end] - F.col(name)[1 - end]))

    found = scores.where("perplexity is not null").groupBy("lang").agg(quartiles("perplexity"), quartiles("density"))
    return found.select("lang", (beyond("perplexity", 1) * slack).alias("limit"), (beyond("density", 0) / DENSITY_SLACK).alias("least_density"))


def classify(df: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, slack: float = SLACK, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per row of ``df``: ``key``, ``lang``, ``text_hash``, ``perplexity``, ``density``,
    their limits ``limit``, ``least`` and ``least_density``, and ``accepted``.

    ``trusted`` lists the keys of trusted rows of ``df``. One in ``HELD_OUT`` of them, by a
    hash of the key, sets the limits, and the model is fitted on all others. ``limit`` is the
    ``quantile`` of the held-out perplexities in the row's language, times ``slack``. The
    model does not know a language without any (NULL is one), so that is measured by itself:
    only outliers among its own perplexities are rejected, and none within the limits of all
    held-out texts. ``least`` and ``least_density`` are the same quantile from below. Texts that are NULL or empty are rejected. Without held-out texts
    nothing else is.
    Repeated rows stay. ``text_hash`` tells apart rows with one key.
    """
    keys = trusted.select(F.col(key).alias("key")).distinct()
    held_out = F.pmod(F.xxhash64("key"), F.lit(HELD_OUT)) == 0
    fitted, held = (bounded_broadcast(keys.where(part), BROADCAST_KEYS) for part in (~held_out, held_out))
    rows = df.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    model, grams = fit_model(rows.join(fitted, "key", "left_semi"))
    scores = saved(perplexities(rows, model, grams), "perplexity")
    known = scores.join(held, "key", "left_semi").where("perplexity is not null")
    quantiles = {
        "limit": F.percentile_approx("perplexity", quantile, 10_000) * slack,
        "least": F.percentile_approx("perplexity", 1 - quantile, 10_000) / slack,
        "least_density": F.percentile_approx("density", 1 - quantile, 10_000) / DENSITY_SLACK,
    }
    limits = known.rollup("lang").agg(F.grouping("lang").alias("overall"), *[q.alias(name) for name, q in quantiles.items()])
    found = [r.asDict() for r in limits.collect()]  # one row for each language
    overall = next((r for r in found if r["overall"]), dict.fromkeys(quantiles))
    by_lang = {}
    if overall["limit"] is not None:
        for r in outer_fences(scores, slack).collect():
            by_lang[r["lang"]] = overall | {"limit": max(overall["limit"], r["limit"]), "least_density": min(overall["least_density"], r["least_density"])}
        by_lang |= {r["lang"]: r for r in found if not r["overall"]}
    for name in quantiles:
        limit = F.lit(overall[name]).cast("double")
        for lang_name, row in by_lang.items():
            limit = F.when(F.col("lang").eqNullSafe(F.lit(lang_name)), F.lit(row[name])).otherwise(limit)
        scores = scores.withColumn(name, limit)
    usual = F.col("perplexity").between(F.col("least"), F.col("limit")) & (F.col("density") >= F.col("least_density"))
    accepted = F.col("perplexity").isNotNull() & F.coalesce(usual, F.lit(True))
    return scores.withColumn("accepted", accepted).withColumnsRenamed({"key": key, "lang": lang})


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good writing, whatever they say."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def accept_documents(df: DataFrame, trusted: DataFrame) -> DataFrame:
    """Only the rows that the classifier accepts, with the columns of ``df``."""
    rejected = classify(df, trusted).where("not accepted").select(F.struct("doc_id", "lang", "text_hash").alias("judged")).distinct()
    judged = F.struct("doc_id", "lang", F.xxhash64("text").alias("text_hash"))
    return df.withColumn("judged", judged).join(bounded_broadcast(rejected, BROADCAST_KEYS), "judged", "left_anti").select(*df.columns)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity, limit and decision for every document."""
    found = classify(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
    return found.select("doc_id", "lang", "perplexity", "limit", "accepted")
