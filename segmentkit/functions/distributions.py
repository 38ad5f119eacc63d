"""Tail probabilities of the t, F and normal distributions as Spark expressions.

They call Apache Commons Math, which ships with Spark, through ``reflect`` and are meant
for the one-row results of a test, never for row-level data. ``reflect`` fails on NULL
arguments, so each call is guarded and yields NULL when an input is NULL or not finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _finite(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return cond


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b), the regularised incomplete beta function."""
    x, a, b = x.cast("double"), a.cast("double"), b.cast("double")
    call = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(_finite(x, a, b) & (a > 0) & (b > 0), call)


def erfc(x: Column) -> Column:
    """Complementary error function."""
    x = x.cast("double")
    return F.when(_finite(x), F.reflect(F.lit(_ERF), F.lit("erfc"), x).cast("double"))


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = t.cast("double"), df.cast("double")
    return regularized_beta(F.try_divide(df, df + t * t), df / F.lit(2.0), F.lit(0.5))


def t_upper(t: Column, df: Column) -> Column:
    """P(T > t): half the two-sided tail when t > 0, else one minus that half."""
    p = t_two_sided(t, df)
    return F.when(t > 0, p / F.lit(2.0)).otherwise(F.lit(1.0) - p / F.lit(2.0))


def f_upper(w: Column, d1: Column, d2: Column) -> Column:
    """P(F > w) for the F distribution with (d1, d2) degrees of freedom."""
    w, d1, d2 = w.cast("double"), d1.cast("double"), d2.cast("double")
    return regularized_beta(F.try_divide(d2, d2 + d1 * w), d2 / F.lit(2.0), d1 / F.lit(2.0))


def normal_two_sided(z: Column) -> Column:
    """P(|Z| > z) for a standard normal, capped at 1."""
    return F.least(F.lit(1.0), erfc(z.cast("double") / F.lit(2.0**0.5)))
