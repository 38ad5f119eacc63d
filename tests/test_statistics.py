"""Test statistics against direct Python computations over the same small rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from segmentkit.functions import distributions as D
from segmentkit.operators import hypothesis, profile


def _t_pdf(x, v):
    return math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2)) / math.sqrt(v * math.pi) * (1 + x * x / v) ** (-(v + 1) / 2)


def _f_pdf(x, d1, d2):
    if x <= 0:
        return 0.0
    lb = math.lgamma(d1 / 2) + math.lgamma(d2 / 2) - math.lgamma((d1 + d2) / 2)
    return math.exp(0.5 * (d1 * math.log(d1 * x) + d2 * math.log(d2) - (d1 + d2) * math.log(d1 * x + d2)) - math.log(x) - lb)


def _f_tail(w, d1, d2, n=20000):
    """P(F > w), integrating the density over x = w / t for t in (0, 1]."""
    return _integrate(lambda t: 0.0 if t == 0 else _f_pdf(w / t, d1, d2) * w / (t * t), 0.0, 1.0, n)


def _integrate(f, a, b, n=20000):
    h = (b - a) / n
    s = f(a) + f(b) + sum((4 if i % 2 else 2) * f(a + i * h) for i in range(1, n))
    return s * h / 3


def _ranks(values):
    order = sorted(range(len(values)), key=lambda i: values[i])
    ranks = [0.0] * len(values)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and values[order[j + 1]] == values[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def _mean(xs):
    return sum(xs) / len(xs)


def _var(xs):
    m = _mean(xs)
    return sum((x - m) ** 2 for x in xs) / (len(xs) - 1)


def _median(xs):
    s = sorted(xs)
    n = len(s)
    return s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(7)
    g1 = [float(rng.randint(0, 30)) for _ in range(60)]
    g2 = [float(rng.randint(5, 40)) for _ in range(45)]
    return g1, g2


@pytest.fixture(scope="module")
def groups(spark, samples):
    g1, g2 = samples
    rows = [(i, 1, x) for i, x in enumerate(g1)] + [(1000 + i, 2, x) for i, x in enumerate(g2)]
    rows += [(5000, 1, None), (5001, 3, 1.0), (5002, 2, float("nan"))]
    df = spark.createDataFrame(rows, "id long, g int, x double")
    return hypothesis.two_groups(df, "x", F.col("g") == 1, F.col("g") == 2, ["id"])


def test_t_tail_matches_integration(spark):
    df = spark.createDataFrame([(1.3, 7.5), (2.7, 3.0), (-0.4, 30.0)], "t double, v double")
    for r in df.select("t", "v", D.t_two_sided(F.col("t"), F.col("v")).alias("p")).collect():
        expect = 2 * _integrate(lambda x: _t_pdf(x, r.v), abs(r.t), abs(r.t) + 200)
        assert math.isclose(r.p, expect, rel_tol=1e-5)


def test_f_tail_matches_integration(spark):
    df = spark.createDataFrame([(1.7, 1.0, 40.0), (0.6, 3.0, 12.0)], "w double, d1 double, d2 double")
    for r in df.select("w", "d1", "d2", D.f_upper(F.col("w"), F.col("d1"), F.col("d2")).alias("p")).collect():
        assert math.isclose(r.p, _f_tail(r.w, r.d1, r.d2), rel_tol=1e-6)


def test_welch(groups, samples):
    g1, g2 = samples
    s1, s2 = _var(g1) / len(g1), _var(g2) / len(g2)
    t = (_mean(g1) - _mean(g2)) / math.sqrt(s1 + s2)
    v = (s1 + s2) ** 2 / (s1**2 / (len(g1) - 1) + s2**2 / (len(g2) - 1))
    r = hypothesis.welch_ttest(groups).first()
    assert (r.n1, r.n2) == (60, 45)
    assert math.isclose(r.statistic, t, rel_tol=1e-9) and math.isclose(r.df, v, rel_tol=1e-9)
    expect = 2 * _integrate(lambda x: _t_pdf(x, v), abs(t), abs(t) + 200)
    assert math.isclose(r.p_value, expect, rel_tol=1e-4)
    up = hypothesis.welch_ttest(groups, alternative="greater").first()
    assert math.isclose(up.p_value, 1 - expect / 2 if t < 0 else expect / 2, rel_tol=1e-4)


def test_welch_with_tiny_group_is_null(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (2, 2, 2.0), (3, 2, 3.0)], "id long, g int, x double")
    r = hypothesis.welch_ttest(hypothesis.two_groups(df, "x", F.col("g") == 1, F.col("g") == 2)).first()
    assert r.statistic is None and r.p_value is None and r.decision == "fail to reject"


def test_levene_median(groups, samples):
    g1, g2 = samples
    z = [[abs(x - _median(g)) for x in g] for g in (g1, g2)]
    n = len(g1) + len(g2)
    grand = sum(sum(g) for g in z) / n
    w = (n - 2) * sum(len(g) * (_mean(g) - grand) ** 2 for g in z) / sum((len(g) - 1) * _var(g) for g in z)
    r = hypothesis.levene_median(groups, ["id"]).first()
    assert math.isclose(r.statistic, w, rel_tol=1e-9) and r.df == n - 2
    assert math.isclose(r.p_value, _f_tail(w, 1, n - 2), rel_tol=1e-6)


def test_mann_whitney(groups, samples):
    g1, g2 = samples
    pooled = g1 + g2
    ranks = _ranks(pooled)
    n1, n2, n = len(g1), len(g2), len(pooled)
    u = sum(ranks[:n1]) - n1 * (n1 + 1) / 2
    ties = {}
    for x in pooled:
        ties[x] = ties.get(x, 0) + 1
    t = sum(c**3 - c for c in ties.values())
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - t / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    r = hypothesis.mann_whitney(groups, ["id"]).first()
    assert r.statistic == u and r.df is None
    assert math.isclose(r.p_value, min(1.0, math.erfc(z / math.sqrt(2))), rel_tol=1e-9)


def test_spearman_matches_ranked_pearson(spark, samples):
    g1, g2 = samples
    xs, ys = g1[:45], g2
    rows = [(i, x, y) for i, (x, y) in enumerate(zip(xs, ys))] + [(99, None, 1.0), (98, 2.0, float("nan"))]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    rx, ry = _ranks(xs), _ranks(ys)
    mx, my = _mean(rx), _mean(ry)
    cov = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    rho = cov / math.sqrt(sum((a - mx) ** 2 for a in rx) * sum((b - my) ** 2 for b in ry))
    r = hypothesis.spearman(df, "x", "y", ["id"]).first()
    assert r.n1 == 45 and math.isclose(r.statistic, rho, rel_tol=1e-9)


def test_rank_sum_counts_pairs(spark, groups):
    rows = groups.collect()
    first, second = ([r["_x"] for r in rows if r["_g"] == g] for g in (1, 2))
    u = sum((a > b) + (a == b) / 2 for a in first for b in second)
    assert hypothesis.mann_whitney(groups, ["id"]).first()["statistic"] == u


def test_continuous_columns_have_more_than_twenty_values(spark):
    """Just below, at and far above the limit, for every numeric type, with missing values."""
    kinds = {"int": "int", "big": "bigint", "float": "float", "double": "double", "decimal": "decimal(20,3)", "byte": "tinyint"}
    counts = (0, 1, 20, 21, 22, 33, 64, 100)
    columns = [F.when(F.col("id") > 5, F.pmod("id", F.lit(n)) if n else F.lit(None)).cast(t).alias(f"{name}_{n}") for name, t in kinds.items() for n in counts]
    df = spark.range(20_000).select(*columns, F.when(F.col("id") % 2 == 0, -0.0).otherwise(0.0).alias("zeros"), F.lit("x").alias("text"))
    names = profile.continuous_feature_names(df)
    assert names == [f"{name}_{n}" for name in kinds for n in counts if n > 20]
    assert sorted(names) == sorted(r["column_name"] for r in profile.continuous_features(df).collect())
    assert profile.continuous_feature_names(df.limit(0)) == []


def test_column_summary_agrees_with_the_single_profiles(spark):
    odd = F.when(F.col("id") % 7 == 0, float("nan")).when(F.col("id") % 5 == 0, None).otherwise(F.col("id") * 0.5)
    df = spark.range(300).select("id", odd.alias("x"), (F.col("id") % 4).cast("int").alias("few"), F.when(F.col("id") > 9, "t").alias("text"), F.lit(None).cast("double").alias("none"))
    for table in (df, df.limit(1), df.limit(0)):
        summary = profile.column_summary(table)
        rows = {tuple(r) for r in summary.select("column_name", "position", "data_type", "non_missing").collect()}
        assert rows == {tuple(r) for r in profile.column_info(table).collect()}
        assert {r.rows for r in summary.collect()} == {table.count()}
        assert [r.column_name for r in summary.where("continuous").orderBy("position").collect()] == profile.continuous_feature_names(table)
        for mode in (lambda s: profile.missing_by_column(table, ["id"], summary=s), lambda s: profile.describe_numeric(table, ["id"], ["id"], summary=s)):
            assert sorted(mode(summary).collect(), key=str) == sorted(mode(None).collect(), key=str)
