"""Vector compression against comparing every part with every entry in every round."""

import random

import numpy as np
import pytest

from segmentkit.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codes and codebooks from whole distance tables; rows are (id, vector) in order of id."""
    x = np.array([v for _, v in rows], np.int64)
    codes, books = [], []
    for part in np.split(np.arange(x.shape[1]), parts):
        own = x[:, part]
        book = own[:entries].copy()
        for left in reversed(range(rounds + 1)):
            code = ((own[:, None] - book) ** 2).sum(2).argmin(1)
            for j in set(code.tolist()) if left else ():
                book[j] = own[code == j].sum(0) // (code == j).sum()
        codes.append(code)
        books.append(book)
    return np.stack(codes, 1), np.concatenate(books, 1)


@pytest.mark.parametrize(("n", "entries", "rounds"), [(700, 32, 4), (700, 3, 5), (40, 256, 4), (1, 256, 2), (300, 1, 1)])
def test_codes_equal_whole_comparison(spark, monkeypatch, n, entries, rounds):
    monkeypatch.setattr(vector_codes, "KEPT", 5)
    rng = random.Random(n + entries)
    centres = [[rng.randint(-60, 60) for _ in range(8)] for _ in range(20)]
    rows = [(i * 3, [c + rng.randint(-9, 9) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(10_000 + i, rows[i % n][1]) for i in range(n // 3)]
    codes, books = plain_codes(rows, 4, entries, rounds)
    shuffled = rng.sample(rows, len(rows))
    coded, found = vector_codes.compress(spark.createDataFrame(shuffled, "id long, vector array<bigint>").repartition(3), entries=entries, rounds=rounds)
    assert (found == books).all()
    by_id = {r["id"]: r for r in coded.collect()}
    assert len(by_id) == len(rows)
    for (key, vector), code in zip(rows, codes, strict=True):
        assert by_id[key]["code"] == code.tolist()
        assert by_id[key]["error"] == ((vector_codes.decoded(code, books) - vector) ** 2).sum()


def test_bounds_settle_most_parts():
    """After small moves, few parts of clustered vectors need the whole codebook."""
    rng = np.random.default_rng(1)
    book = rng.integers(-500, 500, (256, 16))
    x = book[rng.integers(0, 256, 5000)] + rng.integers(-60, 60, (5000, 16))
    near = vector_codes.scan(x, book, 8)
    shift = rng.integers(-5, 6, book.shape)
    moved = np.ceil(np.sqrt((shift**2).sum(1))).astype(np.int64)
    after, depth = vector_codes.update(x, book + shift, moved, near.entries, near.bounds)
    whole = vector_codes.scan(x, book + shift, 8)
    assert (after.entries[:, 0] == whole.entries[:, 0]).all() and (after.squared == whole.squared).all()
    assert (depth > 8).mean() < 0.05 and (depth == 1).mean() > 0.5


def test_odd_vectors_and_clashing_columns(spark):
    rows = [(2, [1, 2, 3, 4], 7, "a"), (1, [5, 6, 7, 8], None, "b"), (1, [5, 6, 7, 8], None, "b"), (None, [0, 0, 0, 0], 1, None)]
    dropped = [(3, None, 1, "c"), (4, [1, None, 2, 3], 1, "c"), (5, [1, 2], 1, "c")]
    df = spark.createDataFrame(rows + dropped, "id long, vector array<bigint>, code int, row string")
    coded, books = vector_codes.compress(df)
    assert sorted(map(str, coded.select("id", "row", "error").collect())) == sorted(f"Row(id={i}, row={r!r}, error=0)" for i, _, _, r in rows)
    assert books.tolist() == [[5, 6, 7, 8], [5, 6, 7, 8], [1, 2, 3, 4], [0, 0, 0, 0]]
    coded, books = vector_codes.compress(df.limit(0))
    assert coded.count() == 0 and books.size == 0
