"""Global positions: unique, consecutive, independent of partitioning, and planned
without a single-partition window over the rows."""

from pyspark.sql import functions as F

from segmentkit.operators import ranking
from segmentkit.operators.profile import distinct_values
from segmentkit.operators.ranking import centred_ranks, rank_rows, running_totals, slice_rows, with_position


def _plan(df):
    """The executed physical plan (the final adaptive plan once the query has run)."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_positions_are_consecutive_with_heavy_ties(spark):
    df = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, F.lit(1.0)).otherwise(F.col("id").cast("double")).alias("v"))
    ranked = rank_rows(df.repartition(7), "v", ["id"])
    rows = ranked.collect()
    assert sorted(r.position for r in rows) == list(range(1, 5001))
    ordered = sorted(rows, key=lambda r: r.position)
    assert [(r.v, r.id) for r in ordered] == sorted((r.v, r.id) for r in rows)


def test_positions_do_not_depend_on_input_partitioning(spark):
    df = spark.range(3000).select("id", (F.col("id") * 7919 % 101).cast("double").alias("v"))
    a = {r.id: r.position for r in rank_rows(df.repartition(2), "v", ["id"]).collect()}
    b = {r.id: r.position for r in rank_rows(df.repartition(13).sortWithinPartitions(F.desc("id")), "v", ["id"]).collect()}
    assert a == b


def test_missing_values_sort_last(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 5.0), (4, -1.0)], "id long, v double")
    got = {r.id: r.position for r in rank_rows(df, "v", ["id"]).collect()}
    assert got == {4: 1, 3: 2, 1: 3, 2: 4}


def test_slice_positions_start_at_zero(spark):
    df = spark.range(50).select("id", (50 - F.col("id")).cast("double").alias("v"))
    got = sorted((r.position, r.id) for r in slice_rows(df, "v", ["id"], 10, 13).collect())
    assert got == [(10, 39), (11, 38), (12, 37)]


def test_slices_rank_only_the_rows_near_them(spark, monkeypatch):
    tied = F.when(F.col("id") % 3 == 0, 500.0).when(F.col("id") % 50 == 1, None).when(F.col("id") % 50 == 2, float("nan")).otherwise(F.col("id") * 7919 % 10007)
    df = spark.range(20000).select("id", tied.cast("double").alias("v")).repartition(5).cache()
    everything = sorted((r.v is None or r.v != r.v, r.v if r.v == r.v and r.v is not None else 0, r.id) for r in df.collect())
    ranked, positions = [], ranking.with_position
    monkeypatch.setattr(ranking, "with_position", lambda rows, *a, **k: ranked.append(rows.count()) or positions(rows, *a, **k))
    present = sum(not missing for missing, _, _ in everything)
    for start, stop in ((0, 5), (900, 1100), (7000, 7010), (15000, 15500), (present - 3, present + 3), (present + 10, present + 20), (19990, 30000), (25000, 25010), (5, 5)):
        got = sorted((r.position, r.id) for r in slice_rows(df, "v", ["id"], start, stop).collect())
        assert got == [(i, everything[i][2]) for i in range(start, min(stop, len(everything)))]
    assert ranked[0] < 200 and ranked[3] < 700 and ranked[5] == len(everything) - present


def test_slices_of_small_and_text_columns(spark):
    df = spark.createDataFrame([(1, "b", 2), (2, "a", 2), (3, None, None)], "id long, s string, n int")
    assert [(r.id, r.position) for r in slice_rows(df, "s", ["id"], 0, 2).orderBy("position").collect()] == [(2, 0), (1, 1)]
    assert [(r.id, r.position) for r in slice_rows(df, "n", ["id"], 1, 3).orderBy("position").collect()] == [(2, 1), (3, 2)]
    assert slice_rows(df.limit(0), "n", ["id"], 0, 5).count() == 0


def test_plan_has_no_python_and_gathers_only_partition_counts(spark):
    df = spark.range(100).select("id", F.col("id").cast("double").alias("v"))
    ranked = with_position(df, [F.col("v").asc(), F.col("id").asc()])
    ranked.collect()
    plan = _plan(ranked)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The one single-partition exchange carries the per-partition counts, not the rows.
    assert plan.count("SinglePartition") <= 1


def test_distinct_values_are_numbered_in_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,), ("b",)], "s string")
    got = [(r.s, r.position) for r in distinct_values(df, "s").orderBy("position").collect()]
    assert got == [("B", 1), ("a", 2), ("b", 3)]


def test_running_totals_shuffle_rows_once(spark):
    df = spark.range(3000).select("id", (F.col("id") * 7919 % 3001).alias("v"), (F.col("id") % 5).alias("n")).repartition(6)
    summed = running_totals(df, [F.col("v").asc()], "n", "upto")
    total, expected = 0, {}
    for row in sorted(df.collect(), key=lambda r: r.v):
        total += row.n
        expected[row.id] = total
    assert {r.id: r.upto for r in summed.collect()} == expected
    plan = _plan(summed)
    assert "SortMergeJoin" not in plan and plan.count("hashpartitioning") <= 1  # only the sums of the ranges


def test_centred_ranks_of_values_that_fill_several_ranges(spark):
    # Half of the rows share one value, and a few more share the smallest and the greatest.
    v = F.when(F.col("id") % 2 == 0, 50.0).when(F.col("id") % 7 == 0, -1.0).when(F.col("id") % 11 == 0, 999.0).otherwise(F.col("id") % 97)
    df = spark.range(25000).select("id", v.cast("double").alias("v"), (F.col("id") % 3 + 1).alias("w"))
    expected, below = {}, 0
    weights = {}
    for row in df.collect():
        weights[row.v] = weights.get(row.v, 0) + row.w
    total = sum(weights.values())
    for value in sorted(weights):
        expected[value] = (below + 1 + below + weights[value]) / 2 - (total + 1) / 2
        below += weights[value]
    found = centred_ranks(df.repartition(5), "v", "w", "rank").collect()
    assert len(found) == 25000 and all(r.rank == expected[r.v] for r in found)
    assert centred_ranks(df.limit(0), "v", "w", "rank").count() == 0
