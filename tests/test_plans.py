"""Plan shapes that matter at scale: pushdown, pruning, partial aggregation, semi-joins
for skewed keys, checked broadcasts, and no Python in any job's plan."""

import pytest

from segmentkit.plans import customers, properties, property_quality, transactions
from segmentkit.plans.properties import build_snapshot
from segmentkit.sources.tables import read_lookups


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_pushes_filters_and_broadcasts_lookups(spark, sf0001):
    snap = build_snapshot(
        properties.properties(spark, sf0001), transactions.transactions(spark, sf0001), read_lookups(spark, sf0001)
    )
    plan = _plan(snap)
    assert "IsNotNull(latitude)" in plan and "IsNotNull(longitude)" in plan
    assert "EqualTo(propertylandusedesc,Single Family Residential)" in plan
    assert plan.count("BroadcastExchange") >= 7
    assert "LeftSemi" in plan


def test_latest_uses_partial_max_and_semi_join(spark, sf0001):
    plan = _plan(transactions.latest_transaction_per_parcel(spark, sf0001))
    assert "partial_max(transactiondate" in plan
    assert "LeftSemi" in plan
    assert "Window" not in plan


def test_narrow_jobs_read_only_their_columns(spark, sf0001):
    plan = _plan(properties.geolocated_properties(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,latitude:double,longitude:double>" in plan


@pytest.mark.parametrize(
    "job",
    [
        property_quality.describe_numeric, property_quality.outlier_report, property_quality.column_distinct_counts,
        property_quality.trim_tax_value_tails, customers.customer_feature_codes, customers.assign_customers_to_centroids,
        transactions.parcel_last_sale,
    ],
)
def test_job_plans_have_no_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
