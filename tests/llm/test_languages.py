"""Language identification against summing over all segmentations one by one."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from segmentkit.llm import languages

PIECES = ["▁", "▁a", "▁ab", "a", "b", "ab", "ba", "bab", "c", "é"]


def segmentations(word):
    """All ways to cut a word into pieces; letters outside the vocabulary stand alone."""
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in PIECES or n == 1:
            yield from ([word[:n], *rest] for rest in segmentations(word[n:]))


def likely(cut, chance):
    return math.prod(chance.get(piece, chance["other"]) for piece in cut)


def test_words_sum_over_all_segmentations():
    rng = random.Random(2)
    codes = languages.piece_codes(PIECES)
    order = [int(np.flatnonzero(codes[0] == languages.piece_codes([p])[0][0])[0]) for p in PIECES]
    probability = np.zeros((len(PIECES) + 2, 2))
    chances = []
    for lang in range(2):
        chance = {p: rng.random() for p in [*PIECES, "other"]}
        chances.append(chance)
        for piece, row in zip(PIECES, order, strict=True):
            probability[row, lang] = chance[piece]
        probability[len(PIECES), lang] = chance["other"]
    words = ["a", "ab", "babab", "xaby", "ééab", "abababab"]
    scores = languages.word_scores(words, codes, probability)
    for word, row in zip(words, scores, strict=True):
        assert row == pytest.approx([math.log(sum(likely(c, chance) for c in segmentations("▁" + word))) for chance in chances])
    n, lang = np.arange(1, 7), np.array([0, 1, 0, 1, 0, 1])
    found = languages.expected_pieces(words, n, lang, codes, probability).reshape(probability.shape)
    expected = [Counter(), Counter()]
    for word, times, at in zip(words, n, lang, strict=True):
        cuts = [(c, likely(c, chances[at])) for c in segmentations("▁" + word)]
        for cut, chance in cuts:
            for piece in cut:
                expected[at][piece if piece in PIECES else "other"] += times * chance / sum(x for _, x in cuts)
    for piece, row in [*zip(PIECES, order, strict=True), ("other", len(PIECES))]:
        assert found[row] == pytest.approx([expected[0][piece], expected[1][piece]])


def test_held_out_texts_and_odd_rows(spark):
    """Two made-up languages with the same letters but different syllables."""
    rng = random.Random(4)
    syllables = {"aa": ["ba", "bab", "ca"], "bb": ["ab", "acab", "ac"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 30)))

    known = [(text(x), x) for x in ["aa", "bb"] * 20] + [("abc", None), (None, "aa"), ("", "bb")]
    new = [(i, text(x), x, 1.5) for i, x in enumerate(["aa", "bb"] * 20)]
    odd = [(90, None, "und", None), (91, "", "und", 1.0), (92, "12 ²³ !_ \n", "und", 1.0), (93, "BABA! " * 200_000, "aa", 1.0), (None, "bab", "aa", 1.0), (None, "bab", "aa", 1.0), (94, "ab" * 5000, None, 1.0)]
    df = spark.createDataFrame(new + odd, "id long, text string, lang string, score double")
    found = languages.identify(df, spark.createDataFrame(known, "text string, lang string"), PIECES).collect()
    assert len(found) == len(new + odd)
    for r in found:
        assert r["lang_pred"] == (r["lang"] or r["lang_pred"]) and 0 <= r["score"] <= 1, r
        assert (r["score"] == 0) == (r["lang_pred"] == "und")


def test_nothing_known_and_nothing_asked(spark):
    rows = spark.createDataFrame([("abc", "aa")], "text string, lang string")
    assert [tuple(r) for r in languages.identify(rows, rows.limit(0), PIECES).select("lang_pred", "score").collect()] == [("und", 0.0)]
    assert languages.identify(rows.limit(0), rows, PIECES).count() == 0
