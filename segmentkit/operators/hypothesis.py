"""Two-sample and correlation tests reduced to a few aggregates on Spark.

Each test returns one row (n1, n2, statistic, df, p_value, decision). Missing measures
are left out and n1, n2 report what was used. Ranks are average ranks from the
range-partitioned ranking, reduced to one row per distinct value, so ties of any size
cost nothing extra. Tail probabilities are evaluated on the aggregated row only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.distributions import f_upper, normal_two_sided, t_two_sided, t_upper
from segmentkit.functions.missing import clean_value
from segmentkit.operators.quantiles import exact_quantiles, value_ranks
from segmentkit.operators.ranking import centred_ranks

ALPHA = 0.05
RESULT_COLUMNS = ["n1", "n2", "statistic", "df", "p_value", "decision"]


def decide(p_value: Column, alpha: float = ALPHA) -> Column:
    """'reject' when p <= alpha, else 'fail to reject'."""
    return F.when(p_value <= F.lit(float(alpha)), F.lit("reject")).otherwise(F.lit("fail to reject"))


def two_groups(df: DataFrame, value: str, group1: Column, group2: Column, key: Sequence[str] = ()) -> DataFrame:
    """(key..., _g, _x): the measure of rows in group 1 or 2, missing measures removed."""
    g = F.when(group1, F.lit(1)).when(group2, F.lit(2))
    out = df.select(*key, g.alias("_g"), clean_value(df, value).cast("double").alias("_x"))
    return out.where(F.col("_g").isNotNull() & F.col("_x").isNotNull())


def _result(row: DataFrame, stat: Column, dof: Column | None, p: Column, alpha: float) -> DataFrame:
    dof_col = dof.cast("double") if dof is not None else F.lit(None).cast("double")
    return row.select(
        F.col("n1").cast("bigint").alias("n1"),
        F.col("n2").cast("bigint").alias("n2"),
        stat.cast("double").alias("statistic"),
        dof_col.alias("df"),
        p.cast("double").alias("p_value"),
    ).withColumn("decision", decide(F.col("p_value"), alpha))


def welch_ttest(groups: DataFrame, alternative: str = "two-sided", alpha: float = ALPHA) -> DataFrame:
    """Unequal-variance t-test of group 1 against group 2 (``greater``: mean 1 is larger)."""
    def part(i: int, fn):
        return fn(F.when(F.col("_g") == i, F.col("_x")))

    row = groups.agg(
        part(1, F.count).alias("n1"), part(2, F.count).alias("n2"),
        part(1, F.avg).alias("m1"), part(2, F.avg).alias("m2"),
        part(1, F.var_samp).alias("v1"), part(2, F.var_samp).alias("v2"),
    )
    s1 = F.try_divide(F.col("v1"), F.col("n1").cast("double"))
    s2 = F.try_divide(F.col("v2"), F.col("n2").cast("double"))
    t = F.try_divide(F.col("m1") - F.col("m2"), F.sqrt(s1 + s2))
    dof = F.try_divide(
        (s1 + s2) * (s1 + s2),
        F.try_divide(s1 * s1, F.col("n1").cast("double") - 1) + F.try_divide(s2 * s2, F.col("n2").cast("double") - 1),
    )
    row = row.select("n1", "n2", t.alias("_t"), dof.alias("_df"))
    p = t_upper(F.col("_t"), F.col("_df")) if alternative == "greater" else t_two_sided(F.col("_t"), F.col("_df"))
    return _result(row, F.col("_t"), F.col("_df"), p, alpha)


def levene_median(groups: DataFrame, key: Sequence[str], alpha: float = ALPHA) -> DataFrame:
    """Brown–Forsythe test of equal variances: absolute deviations from each group's median."""
    med = exact_quantiles(groups, "_x", [0.5], groups=["_g"], names=["_med"]).select("_g", "_med")
    z = groups.join(F.broadcast(med), "_g").select("_g", F.abs(F.col("_x") - F.col("_med")).alias("_z"))
    stats = z.groupBy("_g").agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.avg("_z").alias("_m"), F.var_samp("_z").alias("_v")
    )
    row = stats.agg(
        F.sum(F.when(F.col("_g") == 1, F.col("_n"))).alias("n1"),
        F.sum(F.when(F.col("_g") == 2, F.col("_n"))).alias("n2"),
        F.sum("_n").alias("N"),
        F.count(F.lit(1)).cast("double").alias("k"),
        F.sum(F.col("_n") * F.col("_m")).alias("S1"),
        F.sum(F.col("_n") * F.col("_m") * F.col("_m")).alias("S2"),
        F.sum((F.col("_n") - 1) * F.col("_v")).alias("D"),
    )
    between = F.col("S2") - F.try_divide(F.col("S1") * F.col("S1"), F.col("N"))
    w = F.try_divide(F.col("N") - F.col("k"), F.col("k") - 1) * F.try_divide(between, F.col("D"))
    dof2 = F.col("N") - F.col("k")
    row = row.select(F.coalesce("n1", F.lit(0.0)).alias("n1"), F.coalesce("n2", F.lit(0.0)).alias("n2"), w.alias("_w"), dof2.alias("_d2"), (F.col("k") - 1).alias("_d1"))
    p = f_upper(F.col("_w"), F.col("_d1"), F.col("_d2"))
    return _result(row, F.col("_w"), F.col("_d2"), p, alpha)


def average_ranks(df: DataFrame, value: str, extra: Sequence[Column] = (), weight: str | None = None) -> DataFrame:
    """One row per distinct value: its average rank ``_rank``, tie size ``_t`` and ``extra`` sums."""
    ranks = value_ranks(df, value, extra=extra, weight=weight).withColumn("_t", F.col("count").cast("double"))
    return ranks.withColumn("_rank", F.col("upto") - (F.col("_t") - F.lit(1.0)) / F.lit(2.0)).drop("count", "upto")


def mann_whitney(groups: DataFrame, key: Sequence[str], alpha: float = ALPHA) -> DataFrame:
    """Two-sided rank-sum test, tie- and continuity-corrected normal approximation; U of group 1."""
    per_value = average_ranks(
        groups, "_x", extra=[F.count_if(F.col("_g") == 1).cast("double").alias("_t1")]
    )
    row = per_value.agg(
        F.sum("_t1").alias("n1"),
        F.sum(F.col("_t") - F.col("_t1")).alias("n2"),
        F.sum(F.col("_t1") * F.col("_rank")).alias("R1"),
        F.sum(F.col("_t") * F.col("_t") * F.col("_t") - F.col("_t")).alias("T"),
    ).select(
        F.coalesce("n1", F.lit(0.0)).alias("n1"), F.coalesce("n2", F.lit(0.0)).alias("n2"), "R1", "T"
    )
    n1, n2 = F.col("n1"), F.col("n2")
    N = n1 + n2
    u = F.col("R1") - n1 * (n1 + 1) / F.lit(2.0)
    var = n1 * n2 / F.lit(12.0) * (N + 1 - F.try_divide(F.col("T"), N * (N - 1)))
    z = F.try_divide(F.abs(u - n1 * n2 / F.lit(2.0)) - F.lit(0.5), F.sqrt(var))
    row = row.select("n1", "n2", u.alias("_u"), z.alias("_z"))
    return _result(row, F.col("_u"), None, normal_two_sided(F.col("_z")), alpha)


def spearman(df: DataFrame, x: str, y: str, key: Sequence[str], alpha: float = ALPHA) -> DataFrame:
    """Rank correlation over complete pairs (n1 pairs, n2 NULL) with a Student t tail."""
    pairs = df.select(*key, clean_value(df, x).cast("double").alias("_x"), clean_value(df, y).cast("double").alias("_y"))
    pairs = pairs.where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    # Equal pairs become one row with a count. The ranks of y attach where the pairs lie sorted;
    # for x, sums over the pairs of each value are enough.
    pairs = pairs.groupBy("_x", "_y").agg(F.count(F.lit(1)).alias("_w"))
    pairs = centred_ranks(pairs, "_y", "_w", "_dy")
    sums = [F.sum(F.col("_w") * F.col("_dy")).alias("_c"), F.sum(F.col("_w") * F.col("_dy") * F.col("_dy")).alias("_yy")]
    per_x = average_ranks(pairs, "_x", extra=sums, weight="_w")
    total = per_x.agg(F.coalesce(F.sum("_t"), F.lit(0.0)).alias("n"))
    per_x = per_x.crossJoin(F.broadcast(total)).withColumn("_dx", F.col("_rank") - (F.col("n") + 1) / 2)
    row = per_x.agg(
        F.coalesce(F.sum("_t"), F.lit(0.0)).alias("n1"),
        F.sum(F.col("_dx") * F.col("_c")).alias("_c"),
        F.sqrt(F.sum(F.col("_t") * F.col("_dx") * F.col("_dx"))).alias("_sx"),
        F.sqrt(F.sum("_yy")).alias("_sy"),
    )
    rho = F.try_divide(F.col("_c"), F.col("_sx") * F.col("_sy"))
    row = row.select("n1", F.lit(None).cast("double").alias("n2"), rho.alias("_rho"), (F.col("n1") - 2).alias("_df"))
    t = F.col("_rho") * F.sqrt(F.try_divide(F.col("_df"), F.lit(1.0) - F.col("_rho") * F.col("_rho")))
    tail = F.when(F.abs(F.col("_rho")) >= 1, F.lit(0.0)).otherwise(t_two_sided(t, F.col("_df")))
    p = F.when(F.col("_df") > 0, tail)
    return _result(row, F.col("_rho"), F.col("_df"), p, alpha)
