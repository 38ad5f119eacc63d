"""The filter audit against running the filters one after the other."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from segmentkit.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, good boolean, toxic boolean, mask string"


def plain_failures(rows):
    """The letters of the filters that each row fails, from their definitions."""
    first = {}
    for i, (key, text, *_) in enumerate(rows):
        rank = (key is None, key or 0, i)
        first[text or ""] = min(first.get(text or "", rank), rank)
    out = []
    for i, (key, text, *_) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        out.append(fails + "E" * (first[text] != (key is None, key or 0, i)))
    return out


def plain_audit(rows):
    out = {}
    parts = defaultdict(list)
    for row, fails in zip(rows, plain_failures(rows), strict=True):
        parts[row[2] or ""].append((fails, bool(row[3]), bool(row[4])))
    for part, docs in parts.items():
        ever = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                ever[letter] += len(gone)
                failing = sum(letter in d[0] for d in docs)
                counts = [len(left), len(gone), failing - len(gone), sum(d[0] == letter for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)]
                out[part, "".join(order), step] = counts
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(ever[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that fail few or many filters, with nulls, copies and repeated rows."""
    rng = random.Random(5)
    rows = []
    for i in range(150):
        words = [f"w{rng.randrange(rng.choice([20, 5000]))}é" for _ in range(rng.choice([0, 5, 199, 200, 400]))]
        text = " ".join(words) + rng.choice(["", " ", "|", " ABC" * 40, "\n"])
        rows.append((i, text, rng.choice(["en", "de", "", None]), rng.choice([True, False, None]), rng.random() < 0.3, "x"))
    rows += [(i + 200, rng.choice(rows)[1], rng.choice(["en", "de"]), True, True, None) for i in range(60)]
    return [*rows, (500, None, None, None, None, None), (501, "", "fr", True, False, None), (None, rows[3][1], "en", None, None, None), (502, "word " * 300_000, "en", False, False, None)]


def audited(spark, rows):
    judged = filter_audit.judge(spark.createDataFrame(rows, SCHEMA).repartition(5))
    flags = spark.createDataFrame([(r[0], r[3], r[4]) for r in rows if r[0] is not None], "key long, good boolean, toxic boolean").dropDuplicates(["key"])
    counts = filter_audit.count_failures(judged.join(flags, "key", "left"), ["good", "toxic"])
    return filter_audit.audit(counts, "ABCDE", ["good", "toxic"])


def test_all_orders_equal_running_the_filters(spark, rows):
    found = {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in audited(spark, rows).collect()}
    assert found == plain_audit(rows)


def test_repeated_rows_are_copies_and_empty_tables_have_no_parts(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(1, text, "en", True, False, "x")] * 3
    kept = {r["kept"] for r in audited(spark, rows).where("step = 5").collect()}
    assert kept == {1}
    assert audited(spark, rows).count() == 600
    judged = filter_audit.judge(spark.createDataFrame([], SCHEMA))
    assert filter_audit.audit(filter_audit.count_failures(judged), "ABCDE").count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 5])
def test_level_swaps_pass_through_every_order_once(levels):
    order, seen = list(range(levels)), set()
    for swap in [*filter_audit.level_swaps(levels), None]:
        seen.add(tuple(order))
        if swap is not None:
            order[swap : swap + 2] = reversed(order[swap : swap + 2])
    assert seen == set(permutations(range(levels))) and len(filter_audit.level_swaps(levels)) + 1 == len(seen)
