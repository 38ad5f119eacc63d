"""Language identification by unigram pieces, summed over all segmentations.

Each language has its own probabilities for the pieces of a fixed public vocabulary. A word's
probability is the sum over all ways to build it from pieces, found by a forward pass from its
first letter to its last; a text's is the product over its words. The probabilities are
learned from texts with a known language: words are counted for each language, which leaves a
table that grows with the texts and stays sharded, and every round of expectation maximisation
reads it, shares each word's count among its segmentations and adds up what each piece gets.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.tables import saved
from segmentkit.sources.tables import read_table

#: Words are runs of letters; longer ones than this are taken as several.
WORDS = regex.compile(r"\p{L}{1,32}")
#: Stands before the first letter of a word, in the vocabulary as well.
START = "▁"
ROUNDS = 3
#: Times that each piece counts as seen in each language beforehand.
PRIOR = 0.02
#: Words that a task keeps counts or scores of, and characters of text that it works on at a time.
HELD_WORDS = 400_000
BLOCK_CHARS = 1 << 20
#: Multiplier of the hash of letters, and its leading bits, by which pieces are looked up.
BASE = np.uint64(0x9E3779B97F4A7C15)
LEADING_BITS = 18
UNKNOWN = "und"


def read_vocabulary(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece model that consist of letters, in lower case, sorted.

    ``path`` defaults to the 32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == START or p.removeprefix(START).isalpha()})


def words_of(text: str | None) -> list[str]:
    """A text's runs of letters in lower case."""
    return WORDS.findall((text or "").lower())


def spelled(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each word, one row each and filled up with zeros, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), int(lengths.max())), np.uint64)
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return letters, lengths


def piece_codes(vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """The sorted hashes of all pieces, where those with given leading bits begin, and the longest length."""
    letters, lengths = spelled(vocabulary)
    code, codes = np.zeros(len(letters), np.uint64), np.zeros(len(letters), np.uint64)
    for i in range(letters.shape[1]):
        code = (code + letters[:, i]) * BASE
        codes = np.where(lengths == i + 1, code, codes)
    codes = np.sort(codes)
    begins = np.searchsorted(codes >> np.uint64(64 - LEADING_BITS), np.arange((1 << LEADING_BITS) + 1, dtype=np.uint64))
    return codes, begins.astype(np.int32), int(lengths.max())


def pieces_within(letters: np.ndarray, codes: np.ndarray, begins: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each piece length, less one, which piece starts at each letter of each word.

    ``len(codes)`` stands for a letter that is no piece, and one more for no piece at all.
    """
    code, found = np.zeros_like(letters), []
    depth, ends = int(np.diff(begins).max()), np.append(codes, 0)
    for length in range(1, min(longest, letters.shape[1]) + 1):
        code = (code[:, : letters.shape[1] - length + 1] + letters[:, length - 1 :]) * BASE
        at = begins[code >> np.uint64(64 - LEADING_BITS)]
        pieces = np.full(code.shape, len(codes) + (length > 1), np.int32)
        for step in range(depth):
            here = np.minimum(at + step, len(codes))
            np.copyto(pieces, here, where=ends[here] == code)
        found.append(pieces)
    return found


def summed(pieces: list[np.ndarray], likely: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Forward pass: the probability of each word's first i letters, for i from 0."""
    before = [np.ones_like(likely[0][:, 0])]
    for end in range(1, width + 1):
        before.append(sum(before[end - n] * likely[n - 1][:, end - n] for n in range(1, min(end, len(pieces)) + 1)))
    return before


def by_length(words: Sequence[str], most: int = 20_000) -> Iterator[np.ndarray]:
    """Indexes of words of one length each, at most ``most`` at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        yield from (same[i : i + most] for i in range(0, len(same), most))


def word_scores(words: Sequence[str], codes: tuple[np.ndarray, np.ndarray, int], probability: np.ndarray) -> np.ndarray:
    """Log probability of each word (rows) in each language (columns of ``probability``)."""
    out = np.zeros((len(words), probability.shape[1]))
    for rows in by_length(words) if len(words) else ():
        letters, _ = spelled([START + words[i] for i in rows])
        pieces = pieces_within(letters, *codes)
        out[rows] = np.log(summed(pieces, [probability[p] for p in pieces], letters.shape[1])[-1])
    return out


def expected_pieces(words: Sequence[str], n: np.ndarray, lang: np.ndarray, codes: tuple[np.ndarray, np.ndarray, int], probability: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``n`` copies of each word of the given language."""
    out = np.zeros(probability.size)
    for rows in by_length(words):
        letters, _ = spelled([START + words[i] for i in rows])
        width, pieces = letters.shape[1], pieces_within(letters, *codes)
        entries = [p * probability.shape[1] + lang[rows, None] for p in pieces]
        likely = [probability.ravel()[e] for e in entries]
        before = summed(pieces, likely, width)
        after = [np.ones(len(rows))]  # from the last letter back
        for start in reversed(range(width)):
            after.insert(0, sum(likely[k - 1][:, start] * after[k - 1] for k in range(1, min(width - start, len(pieces)) + 1)))
        share = n[rows] / before[-1]
        for k, (entry, p) in enumerate(zip(entries, likely, strict=True), 1):
            for start in range(width - k + 1):
                out += np.bincount(entry[:, start], share * before[start] * p[:, start] * after[start + k], len(out))
    return out


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, n) over all rows with ``lang`` and ``text``; tasks add up their own counts first."""

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            lang, word = zip(*seen, strict=True) if seen else ((), ())
            return pa.record_batch([pa.array(lang, pa.string()), pa.array(word, pa.string()), pa.array(seen.values(), pa.int64())], ["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                name = lang.as_py()
                seen.update((name, word) for word in words_of(text.as_py()))
                if len(seen) > HELD_WORDS:
                    yield passed_on()
                    seen.clear()
        yield passed_on()

    return texts.select("lang", "text").mapInArrow(counts, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(texts: DataFrame, vocabulary: Sequence[str], rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """The languages of ``texts`` (columns ``lang`` and ``text``) and their piece probabilities.

    The last two rows are for letters outside the vocabulary and for what is no piece. Rows
    with a NULL language are left out. The driver holds one number for each piece and language.
    """
    codes = piece_codes(vocabulary)
    words = saved(count_words(texts.where("lang is not null")), "words_by_language")
    langs = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    probability = np.full((len(codes[0]) + 2, len(langs)), 1 / (len(codes[0]) + 1))
    probability[-1] = 0
    for _ in range(rounds if langs else 0):
        sent = words.sparkSession.sparkContext.broadcast((codes, langs, probability))

        def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes, langs, probability = sent.value
            total, number = np.zeros(probability.size), {name: i for i, name in enumerate(langs)}
            for batch in batches:
                lang = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
                if len(lang):
                    total += expected_pieces(batch.column(1).to_pylist(), batch.column(2).to_numpy(), lang, codes, probability)
            entry = np.flatnonzero(total)
            yield pa.record_batch([pa.array(entry), pa.array(total[entry])], ["entry", "n"])

        found = words.mapInArrow(expect, "entry bigint, n double").groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full(probability.size, PRIOR)
        counts[found["entry"].to_numpy()] += found["n"].to_numpy()
        counts = counts.reshape(probability.shape)
        counts[-1] = 0
        probability = counts / counts.sum(0)
    return langs, probability


def identify(df: DataFrame, known: DataFrame, vocabulary: Sequence[str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability if all are equally likely beforehand.

    ``known`` has the ``text`` and ``lang`` to learn from. Texts that are NULL or without
    letters, and all texts if nothing is known, get ``und`` and 0. Of equally likely languages,
    the first by name is taken. Whole texts are read; input columns of those names are replaced.
    """
    langs, probability = learn(known, vocabulary)
    codes = piece_codes(vocabulary)
    sent = df.sparkSession.sparkContext.broadcast((codes, langs, probability))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes, langs, probability = sent.value
        number: dict[str, int] = {}
        scores = np.empty((0, len(langs)))

        def of_texts(texts: list[list[str]]) -> Iterator[tuple[str, float]]:
            nonlocal scores
            if len(number) > HELD_WORDS:
                number.clear()
                scores = scores[:0]
            new = list(set(chain.from_iterable(texts)).difference(number))
            number.update(zip(new, range(len(number), len(number) + len(new)), strict=True))
            scores = np.concatenate([scores, word_scores(new, codes, probability)])
            for words in texts:
                if not words or not langs:
                    yield UNKNOWN, 0.0
                    continue
                total = scores[np.fromiter(map(number.__getitem__, words), np.int64, len(words))].sum(0)
                best = int(total.argmax())
                yield langs[best], float(1 / np.exp(total - total[best]).sum())

        for batch in batches:
            found, block, size = [], [], 0
            for value in batch:
                whole = value.as_py() or ""
                block.append(words_of(whole))
                size += len(whole)
                if size > BLOCK_CHARS:
                    found += of_texts(block)
                    block, size = [], 0
            found += of_texts(block)
            lang, score = zip(*found, strict=True) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    kept = df.drop("lang_pred", "score", "predicted")
    return kept.withColumn("predicted", predict(text)).select(*kept.columns, "predicted.*")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three in four; the others are marked ``held_out``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(documents.select("doc_id", "text"), documents.where(~held_out), read_vocabulary())
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
