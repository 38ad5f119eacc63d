"""Hand-made edge cases for the semantics that the obvious Spark call gets wrong."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from segmentkit.operators import hypothesis, profile
from segmentkit.operators.features import MinMaxScaler, dummy_encode, level_table, one_hot_long
from segmentkit.operators.histogram import histogram
from segmentkit.operators.quantiles import exact_quantiles
from segmentkit.operators.relational import latest_per_key
from segmentkit.operators.sampling import split_data, split_stratified
from segmentkit.plans.properties import drop_multi_unit
from segmentkit.plans.property_pipeline import label_halves


def test_nan_and_null_are_both_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "id long, x double")
    got = {r.column_name: r.missing for r in profile.null_counts(df).collect()}
    assert got == {"id": 0, "x": 2}


def test_unit_filter_keeps_missing_and_large_counts(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 5.0, None])], "id long, unitcnt double")
    assert sorted((r.unitcnt is None, r.unitcnt) for r in drop_multi_unit(df).collect()) == [(False, 1.0), (False, 5.0), (True, None)]


def test_latest_keeps_ties_and_applies_cutoff_after_maximum(spark):
    rows = [
        (1, "A", dt.date(2017, 5, 1)), (2, "A", dt.date(2017, 5, 1)), (3, "A", dt.date(2017, 1, 1)),
        (4, "B", dt.date(2017, 3, 1)), (5, "B", dt.date(2018, 2, 1)), (6, None, dt.date(2017, 1, 1)),
        (2, "A", dt.date(2017, 5, 1)),
    ]
    df = spark.createDataFrame(rows, "id long, key string, d date")
    got = sorted(r.id for r in latest_per_key(df, "key", "d", unique="id", max_order=dt.date(2017, 12, 31)).collect())
    assert got == [1, 2]


def test_quantiles_of_empty_group_are_null(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, None, 4.0), (4, None, 6.0)], "id long, g string, x double")
    got = {r.g: (r.n, r.m) for r in exact_quantiles(df, "x", [0.5], groups=["g"], names=["m"]).collect()}
    assert got == {"a": (0, None), "b": (1, 1.0), None: (2, 5.0)}


def test_categorical_top_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["b", "a", "a", "b"])] + [(9, None)], "id long, s string")
    r = profile.describe_categorical(df).first()
    assert (r["count"], r["unique"], r.top, r.freq) == (4, 2, "a", 2)


def test_categorical_with_no_string_columns_is_empty(spark):
    df = spark.createDataFrame([(1, 2.0)], "id long, x double")
    assert profile.describe_categorical(df).count() == 0


def test_histogram_last_bin_holds_maximum(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 5, 10])], "id long, x double")
    got = [r["count"] for r in histogram(df, ["x"], ["id"], bins=2).orderBy("bin").collect()]
    assert got == [1, 2]


def test_histogram_of_constant_column_is_widened(spark):
    df = spark.createDataFrame([(i, 3.0) for i in range(4)], "id long, x double")
    rows = histogram(df, ["x"], ["id"], bins=10).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5 and sum(r["count"] for r in rows) == 4


@pytest.mark.parametrize("n,sizes", [(200, (112, 48, 40)), (113, (62, 28, 23)), (1, (0, 0, 1)), (0, (0, 0, 0))])
def test_split_sizes_are_exact(spark, n, sizes):
    df = spark.range(n)
    got = {r.split: r["count"] for r in split_data(df, ["id"]).groupBy("split").count().collect()}
    assert (got.get("train", 0), got.get("validate", 0), got.get("test", 0)) == sizes


def test_split_is_independent_of_partitioning(spark):
    df = spark.range(1000)
    a = {r.id: r.split for r in split_data(df.repartition(3), ["id"]).collect()}
    b = {r.id: r.split for r in split_data(df.repartition(11).sortWithinPartitions(F.desc("id")), ["id"]).collect()}
    assert a == b and len(a) == 1000


def test_stratified_split_sizes(spark):
    rows = [(i, "big") for i in range(200)] + [(1000 + i, "small") for i in range(10)] + [(2000 + i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, s string")
    out = split_stratified(df, "s", ["id"]).groupBy("s", "split").count().collect()
    got = {(r.s, r.split): r["count"] for r in out}
    assert [got[("big", k)] for k in ("train", "validate", "test")] == [112, 48, 40]
    assert [got[("small", k)] for k in ("train", "validate", "test")] == [5, 3, 2]
    assert [got.get((None, k), 0) for k in ("train", "validate", "test")] == [2, 2, 1]


def test_median_split_labels(spark):
    df = spark.createDataFrame([(1, 1.0, 1), (2, 2.0, 2), (3, 3.0, 3), (4, None, None)], "id long, taxvaluedollarcnt double, yearbuilt int")
    got = {r.id: (r.tax_half, r.age_half) for r in label_halves(df, ["id"]).collect()}
    assert got[1] == ("bottom_50", "older_than_median")
    assert got[2] == ("top_50", "older_than_median")
    assert got[3] == ("top_50", "newer_than_median")
    assert got[4] == ("top_50", "newer_than_median")


def test_dummy_levels_come_from_train(spark):
    train = spark.createDataFrame([("Female",), ("Male",)], "gender string")
    test = spark.createDataFrame([("Male",), (None,)], "gender string")
    got = [r.gender_Male for r in dummy_encode(test, "gender", fit_on=train).collect()]
    assert got == [1, 0]


def test_minmax_fitted_on_train_is_not_clipped(spark):
    train = spark.createDataFrame([(10.0,), (20.0,)], "x double")
    test = spark.createDataFrame([(5.0,), (25.0,), (None,)], "x double")
    scaler = MinMaxScaler.fit(train, ["x"])
    assert [r.x_scaled for r in scaler.transform(test).collect()] == [-0.5, 1.5, None]
    const = MinMaxScaler.fit(spark.createDataFrame([(3.0,), (3.0,)], "x double"), ["x"])
    assert [r.x_scaled for r in const.transform(test).collect()][:2] == [2.0, 22.0]


def test_decision_uses_alpha(spark):
    df = spark.createDataFrame([(0.2,), (0.05,), (None,)], "p double")
    got = [r.d for r in df.select(hypothesis.decide(F.col("p")).alias("d")).collect()]
    assert got == ["fail to reject", "reject", "fail to reject"]


def test_spearman_with_ties(spark):
    rows = list(zip(range(5), [1.0, 2.0, 2.0, 4.0, 5.0], [2.0, 1.0, 4.0, 3.0, 5.0]))
    df = spark.createDataFrame(rows, "id long, x double, y double")
    r = hypothesis.spearman(df, "x", "y", ["id"]).first()
    assert math.isclose(r.statistic, 0.666886, abs_tol=1e-6) and r.n1 == 5 and r.n2 is None and r.df == 3


def test_spearman_of_constant_input_is_null(spark):
    df = spark.createDataFrame([(i, 1.0, float(i)) for i in range(5)], "id long, x double, y double")
    r = hypothesis.spearman(df, "x", "y", ["id"]).first()
    assert r.statistic is None and r.p_value is None


def test_spearman_of_two_pairs_has_no_p_value(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 3.0, 5.0)], "id long, x double, y double")
    r = hypothesis.spearman(df, "x", "y", ["id"]).first()
    assert r.n1 == 2 and r.df == 0 and r.p_value is None


def _py_quantile(values, q):
    s = sorted(values)
    h = (len(s) - 1) * q
    lo = math.floor(h)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] if h == lo else s[lo] + (h - lo) * (s[hi] - s[lo])


def test_quantiles_on_many_tied_values(spark):
    rows = []
    for i in range(30000):
        g = None if i % 7 == 0 else ("hot" if i % 3 else "cold")
        v = float(i % 50) if i % 2 else float((i * 7919) % 100003) / 3.0
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "id long, g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs, groups=["g"], names=[f"q{i}" for i in range(6)])
    for r in got.collect():
        vals = [v for (_, g, v) in rows if g == r.g]
        assert r.n == len(vals)
        for i, q in enumerate(probs):
            assert math.isclose(r[f"q{i}"], _py_quantile(vals, q), rel_tol=1e-12, abs_tol=1e-9)


def test_stratified_split_is_independent_of_partitioning(spark):
    rows = [(i, ["a", "b", None][i % 3]) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, s string")
    one = {r.id: r.split for r in split_stratified(df.repartition(2), "s", ["id"]).collect()}
    two = {r.id: r.split for r in split_stratified(df.repartition(9).sortWithinPartitions(F.desc("id")), "s", ["id"]).collect()}
    assert one == two and len(one) == 900


def test_drop_unknown_column_is_an_error_and_names_normalize(spark):
    from segmentkit.operators.relational import drop_columns, normalize_names

    df = spark.createDataFrame([(1, 2.0)], "`Sepal.Length` long, `Petal.Width` double")
    assert normalize_names(df).columns == ["sepal_length", "petal_width"]
    with pytest.raises(ValueError):
        drop_columns(df, ["missing"])
    assert drop_columns(df, ["Petal.Width"]).columns == ["Sepal.Length"]


def test_sketched_quantiles_are_group_values(spark):
    from segmentkit.operators.quantiles import approx_quantiles

    rows = [(i, "g" if i % 2 else None, float(i % 37)) for i in range(500)] + [(999, "g", float("nan"))]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    for r in approx_quantiles(df, "v", [0.25, 0.5], groups=["g"], names=["a", "b"]).collect():
        vals = {v for (_, g, v) in rows if g == r.g and not math.isnan(v)}
        assert r.n == len([1 for (_, g, v) in rows if g == r.g and not math.isnan(v)])
        assert r.a in vals and r.b in vals


def test_group_spread_keeps_empty_and_null_groups(spark):
    rows = [(1, "a", 1.0), (2, "a", 2.0), (3, "a", 3.0), (4, "a", 10.0), (5, "b", None), (6, None, 4.0)]
    df = spark.createDataFrame(rows, "id long, s string, x double")
    got = {r.s: (r.n, r.min, r.q25, r.median, r.q75, r.max) for r in profile.group_spread(df, "s", "x", ["id"]).collect()}
    assert got == {"a": (4, 1.0, 1.75, 2.5, 4.75, 10.0), "b": (0, None, None, None, None, None), None: (1, 4.0, 4.0, 4.0, 4.0, 4.0)}


def test_describe_numeric_keeps_empty_columns(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, float("nan"), 4.0)], "id long, e double, x double")
    got = {r.column_name: r for r in profile.describe_numeric(df, ["id"], exclude=["id"]).collect()}
    assert got["e"]["count"] == 0 and got["e"].mean is None and got["e"].q50 is None
    assert got["x"]["count"] == 2 and got["x"].q50 == 3.0 and math.isclose(got["x"].std, math.sqrt(2.0))


def test_long_indicators_for_thousands_of_levels(spark):
    df = spark.range(4000).select("id", F.when(F.col("id") >= 1000, F.col("id").cast("int")).alias("code"))
    long = one_hot_long(df, ["id"], "code", level_table(df, "code"))
    counts = long.agg(F.count("*"), F.sum("indicator"), F.min("level"), F.count_if((F.col("indicator") == 1) != F.col("id").eqNullSafe(F.col("level")))).first()
    assert tuple(counts) == (4000 * 2999, 2999, 1001, 0)
    assert one_hot_long(df, ["id"], "code", level_table(df.limit(0), "code")).count() == 0
