"""Job-level properties where membership or fitted values are open: exact sizes,
bounded errors and k-means fixed points."""

import math

import pytest
from pyspark.sql import functions as F

from segmentkit.plans import customers, property_pipeline, property_quality, transactions
from segmentkit.plans.properties import property_snapshot
from tests.compare import duck


def _sizes(n):
    a = math.floor(0.8 * n)
    train = math.floor(0.7 * a)
    return train, a - train, n - a


def _check_fixed_point(points, labels, centers):
    """Every row is nearest to its own centre (ties to the lower number) and every centre
    is the mean of its rows."""
    k = len(centers)
    sums = [[0.0] * len(centers[0]) for _ in range(k)]
    counts = [0] * k
    for p, j in zip(points, labels):
        d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centers]
        best = min(range(k), key=lambda i: (d[i], i))
        assert d[j] <= d[best] + 1e-9 * (1 + d[best])
        counts[j] += 1
        for i, v in enumerate(p):
            sums[j][i] += v
    assert all(c > 0 for c in counts)
    for j in range(k):
        for i in range(len(centers[0])):
            assert math.isclose(sums[j][i] / counts[j], centers[j][i], rel_tol=1e-9, abs_tol=1e-9)
    assert centers == sorted(centers)


def test_customer_split_sizes(spark, sf001):
    out = customers.split_customers(spark, sf001)
    n = out.count()
    got = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert (got["train"], got["validate"], got["test"]) == _sizes(n)


def test_samples_are_exact_repeatable_and_faithful(spark, sf001):
    a = property_quality.sample_properties(spark, sf001)
    rows = a.collect()
    assert len(rows) == 2000 and len({r.id for r in rows}) == 2000
    assert {r.id for r in property_quality.sample_properties(spark, sf001).collect()} == {r.id for r in rows}
    src = spark.read.parquet(f"{sf001}/properties_2017.parquet").select(*a.columns)
    assert a.exceptAll(src).count() == 0
    assert customers.customer_scatter_sample(spark, sf001).count() == 2000


def test_approx_quartiles_have_bounded_rank_error(spark, sf001):
    con = duck(sf001)
    approx = property_quality.approx_tax_value_quartiles(spark, sf001).collect()
    for r in approx:
        cond = "fips IS NULL" if r.fips is None else f"fips = {r.fips}"
        vals = sorted(x for (x,) in con.execute(
            f"SELECT taxvaluedollarcnt FROM properties_2017 WHERE {cond} AND taxvaluedollarcnt IS NOT NULL AND NOT isnan(taxvaluedollarcnt)").fetchall())
        assert r.n == len(vals)
        for q, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert got in vals
            lo = vals.index(got) + 1
            hi = len(vals) - vals[::-1].index(got)
            # The sketch returns an order statistic, so a rank can sit at most one step
            # beyond q * n when 0.01 * n is below one.
            target = q * len(vals)
            slack = max(0.01 * len(vals), 1.0)
            assert lo - slack <= target <= hi + slack


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.column_name: r.distinct_values for r in property_quality.column_distinct_counts(spark, sf001).collect()}
    for r in property_quality.approx_distinct_counts(spark, sf001).collect():
        assert abs(r.distinct_estimate - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_customer_centroids_are_a_fixed_point(spark, sf001):
    table = customers.customer_kmeans_centroids(spark, sf001).orderBy("cluster").collect()
    centers = [(r.center_annual_income, r.center_spending_score) for r in table]
    df = spark.read.parquet(f"{sf001}/mall_customers.parquet").dropna(subset=["annual_income", "spending_score"])
    pts = [(float(r.annual_income), float(r.spending_score)) for r in df.collect()]
    labels = [min(range(4), key=lambda j: (sum((a - b) ** 2 for a, b in zip(p, centers[j])), j)) for p in pts]
    _check_fixed_point(pts, labels, centers)
    assert sum(r.size for r in table) == len(pts)
    for j, r in enumerate(table):
        sse = sum(sum((a - b) ** 2 for a, b in zip(p, centers[j])) for p, lab in zip(pts, labels) if lab == j)
        assert math.isclose(r.sse, sse, rel_tol=1e-6)


@pytest.mark.parametrize("job,models", [
    (customers.customer_segments, {"cluster_model1": ["gender_code", "age", "annual_income"], "cluster_model2": ["under_40", "income_bin", "spending_score"]}),
])
def test_segment_models_are_fixed_points(spark, sf0001, job, models):
    out = job(spark, sf0001)
    if "gender_code" not in out.columns:
        base = spark.read.parquet(f"{sf0001}/flowers.parquet")
    else:
        base = spark.read.parquet(f"{sf0001}/mall_customers.parquet").join(out.select("customer_id", "gender_code", "under_40", "income_bin"), "customer_id")
    key = out.columns[0]
    joined = base.join(out.select(key, *models), key).collect()
    for name, feats in models.items():
        present = [r for r in joined if all(r[f] is not None and not (isinstance(r[f], float) and math.isnan(r[f])) for f in feats)]
        assert all(r[name] is not None for r in present)
        assert all(r[name] is None for r in joined if r not in present)
        k = max(r[name] for r in present) + 1
        pts = [tuple(float(r[f]) for f in feats) for r in present]
        labels = [r[name] for r in present]
        centers = []
        for j in range(k):
            mine = [p for p, lab in zip(pts, labels) if lab == j]
            centers.append(tuple(sum(c) / len(mine) for c in zip(*mine)))
        _check_fixed_point(pts, labels, centers)


def test_property_prepare_sizes(spark, sf001):
    out = property_pipeline.property_prepare(spark, sf001)
    n = out.count()
    got = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert (got["train"], got["validate"], got["test"]) == _sizes(n)
    assert out.select("property_id", "transaction_id").distinct().count() == n


def test_property_error_tests_shape(spark, sf001):
    rows = {r.test: r for r in property_pipeline.property_error_tests(spark, sf001).collect()}
    assert set(rows) == {"tax_levene", "tax_mann_whitney", "sqft_spearman", "age_levene", "age_welch", "age_welch_greater"}
    assert rows["sqft_spearman"].n2 is None
    assert rows["age_levene"].n1 == rows["age_welch"].n1
    for r in rows.values():
        assert r.p_value is None or 0.0 <= r.p_value <= 1.0
        assert r.decision == ("reject" if r.p_value is not None and r.p_value <= 0.05 else "fail to reject")


def test_customer_wrangle_scales_train_into_unit_range(spark, sf001):
    out = customers.customer_wrangle(spark, sf001)
    train = out.where(F.col("split") == "train")
    for c in ("age_scaled", "annual_income_scaled", "spending_score_scaled"):
        lo, hi = train.agg(F.min(c), F.max(c)).first()
        assert lo == 0.0 and hi == 1.0
    assert out.where(F.col("age").isNull() & F.col("age_scaled").isNotNull()).count() == 0
    assert out.where((F.col("gender") == "Male") != (F.col("gender_Male") == 1)).count() == 0


def test_scale_customer_columns_fits_on_train(spark, sf001):
    out = customers.scale_customer_columns(spark, sf001)
    train = out.where(F.col("split") == "train")
    for c in ("age_scaled", "annual_income_scaled", "spending_score_scaled"):
        lo, hi = train.agg(F.min(c), F.max(c)).first()
        assert lo == 0.0 and hi == 1.0


def test_histogram_counts_sum_to_values(spark, sf001):
    hist = property_quality.property_histograms(spark, sf001)
    totals = {r.column_name: r.t for r in hist.groupBy("column_name").agg(F.sum("count").alias("t")).collect()}
    present = {r.column_name: r.non_missing for r in property_quality.column_info(spark, sf001).collect()}
    assert all(totals[c] == present[c] for c in totals) and len(totals) == 7
    dens = transactions.logerror_density(spark, sf001).collect()
    assert math.isclose(sum(r.density * (r.upper - r.lower) for r in dens), 1.0, rel_tol=1e-9)


def test_profile_report_sections(spark, sf001):
    sections = {r.section for r in property_pipeline.property_profile(spark, sf001).select("section").distinct().collect()}
    assert sections == {"shape", "info", "numeric", "categorical", "missing_by_column", "missing_by_row", "outliers"}


def test_snapshot_export_round_trip(spark, sf001):
    out = property_pipeline.export_snapshot_csv(spark, sf001).first()
    snap = property_snapshot(spark, sf001)
    assert out.rows_written == snap.count() and out.columns_written == len(snap.columns) == 43


def test_customer_profile_sections(spark, sf0001):
    from segmentkit.plans.customers import customer_profile

    rows = customer_profile(spark, sf0001).collect()
    assert {r.section for r in rows} == {"shape", "info", "numeric", "categorical", "missing_by_column", "missing_by_row", "outliers"}
    shape = {r.metric: r.value for r in rows if r.section == "shape"}
    assert shape == {"rows": "500", "columns": "5"}
