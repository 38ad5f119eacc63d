"""Exact quantiles against sorting all values, beyond the size from which ranges are narrowed."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentkit.operators import quantiles

PROBS = [0.0, 0.25, 0.2501, 0.5, 0.999, 1.0]


@pytest.fixture(scope="module")
def groups():
    """Made-up groups: heavy tails, one value for nearly all rows, few values, and a small group."""
    rng = random.Random(7)
    return {
        "tails": [rng.paretovariate(0.4) * rng.choice([-1, 1]) for _ in range(60_000)],
        "hot": [5.0] * 40_000 + [rng.random() * 10 for _ in range(5_000)],
        "few": [float(rng.randint(0, 3)) for _ in range(30_000)],
        "small": [rng.random() for _ in range(7)],
        None: [1.0, 2.0],
    }


def test_quantiles_equal_sorting(spark, groups):
    rows = [(g, v) for g, values in groups.items() for v in values] + [("tails", None), ("few", float("nan")), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    names = [f"q{i}" for i in range(len(PROBS))]
    found = {r["g"]: r for r in quantiles.exact_quantiles(df, "v", PROBS, groups=["g"], names=names).collect()}
    assert found["none"]["n"] == 0 and found["none"]["q0"] is None and len(found) == len(groups) + 1
    for g, values in groups.items():
        assert found[g]["n"] == len(values)
        assert [found[g][n] for n in names] == pytest.approx(np.quantile(values, PROBS).tolist(), rel=1e-12)


def test_only_values_near_the_quantiles_are_counted_one_by_one(spark, monkeypatch):
    """A million different values leave a few thousand rows to sort."""
    sizes, totals = [], quantiles.running_totals

    def watched(df, *args):
        sizes.append(df.count())
        return totals(df, *args)

    monkeypatch.setattr(quantiles, "running_totals", watched)
    df = spark.range(1_000_000).select(F.sqrt("id").alias("v"))
    row = quantiles.exact_quantiles(df, "v", [0.25, 0.75], names=["q1", "q3"]).first()
    assert (row["q1"], row["q3"]) == pytest.approx(tuple(np.quantile(np.sqrt(np.arange(1_000_000)), [0.25, 0.75])), rel=1e-12)
    assert sizes[0] < 5_000
