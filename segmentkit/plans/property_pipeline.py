"""Property pipelines on the modelling snapshot: wrangling, exploration preparation,
hypothesis tests on log error, the profile report and the CSV export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import __version__
from segmentkit.config import fresh_dir, stable_dir
from segmentkit.functions.missing import clean_value
from segmentkit.operators import clean, hypothesis, profile
from segmentkit.operators.clean import handle_missing_values
from segmentkit.operators.quantiles import exact_quantiles, long_numeric
from segmentkit.operators.sampling import SEED, split_data
from segmentkit.plans.properties import SNAPSHOT_KEY, drop_multi_unit, property_snapshot
from segmentkit.sources.files import read_csv, write_csv
from segmentkit.sources.snapshot import cached_table

WRANGLE_REQUIRED = 0.75
PREPARE_REQUIRED = 0.80
TRIM_FRACTION = 0.005
AGE_SPLIT_YEAR = 1961  # median year built of the exploration sample; the age tests' cut


def _median(df: DataFrame, column: str, key: Sequence[str]) -> float | None:
    row = exact_quantiles(df, column, [0.5], names=["m"]).first()
    return None if row is None else row["m"]


def label_halves(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """tax_half: bottom_50 below the median tax value, else top_50 (missing included);
    age_half: older_than_median up to the median year built, else newer_than_median."""
    tax_med = _median(df, "taxvaluedollarcnt", key)
    year_med = _median(df, "yearbuilt", key)
    tax = clean_value(df, "taxvaluedollarcnt")
    tax_half = F.when(tax < F.lit(tax_med), F.lit("bottom_50")).otherwise(F.lit("top_50"))
    age_half = F.when(F.col("yearbuilt") <= F.lit(year_med), F.lit("older_than_median")).otherwise(F.lit("newer_than_median"))
    return df.withColumns({"tax_half": tax_half, "age_half": age_half})


def profile_report(df: DataFrame, key: Sequence[str], k: float = 1.5) -> DataFrame:
    """Long-form profile: (section, column_name, metric, value) over shape, column info,
    numeric and text descriptions, missing values by column and by row, and outliers.

    One scan gives the shape, the column info, the missing values by column, the moments, and
    which columns are continuous; the quartiles of the numeric description also give the Tukey
    fences of these.
    """
    def long(section: str, frame: DataFrame, name_col: str | None, metrics: Sequence[str]) -> DataFrame:
        name = F.col(name_col) if name_col else F.lit(None).cast("string")
        cast = frame.select(name.alias("column_name"), *[F.col(m).cast("string").alias(m) for m in metrics])
        return cast.unpivot(["column_name"], list(metrics), "metric", "value").select(
            F.lit(section).alias("section"), "column_name", "metric", "value"
        )

    summary = profile.column_summary(df)
    numeric = profile.describe_numeric(df, key, exclude=key, summary=summary).checkpoint(eager=True)
    continuous = [r["column_name"] for r in summary.where("continuous").collect() if r["column_name"] not in key]
    fences = numeric.where(F.col("column_name").isin(continuous)).select(
        "column_name",
        (F.col("q25") - F.lit(k) * (F.col("q75") - F.col("q25"))).alias("lower"),
        (F.col("q75") + F.lit(k) * (F.col("q75") - F.col("q25"))).alias("upper"),
    )
    values = long_numeric(df, continuous, key).join(F.broadcast(fences), "column_name")
    outliers = values.groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers"),
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
    )
    shape = summary.agg(F.max("rows").alias("rows"), F.count(F.lit(1)).alias("columns"))
    by_col = profile.missing_by_column(df, exclude=key, summary=summary).withColumn("name", F.col("num_rows_missing").cast("string"))
    by_row = profile.missing_by_row(df, exclude=key).withColumn("name", F.col("num_cols_missing").cast("string"))
    parts = [
        long("shape", shape, None, ["rows", "columns"]),
        long("info", summary, "column_name", ["position", "data_type", "non_missing"]),
        long("numeric", numeric, "column_name", ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        long("categorical", profile.describe_categorical(df), "column_name", ["count", "unique", "top", "freq"]),
        long("missing_by_column", by_col, "name", ["percent_rows_missing", "num_cols"]),
        long("missing_by_row", by_row, "name", ["percent_cols_missing", "num_rows"]),
        long("outliers", outliers, "column_name", ["outliers", "lower", "upper"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile report of the property snapshot."""
    return profile_report(property_snapshot(spark, data_dir), SNAPSHOT_KEY)


def prune(snapshot: DataFrame, required: float) -> DataFrame:
    """Unit filter, then sparse columns and rows dropped at ``required``, with missing counts."""
    single = drop_multi_unit(snapshot)
    return handle_missing_values(single, required, required, exclude=SNAPSHOT_KEY, count_name="missing_fields")


def wrangled_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned snapshot (surviving columns plus missing_fields), written once and reused.

    The profile of the snapshot before cleaning is written beside it.
    """
    path = stable_dir(spark, "property_wrangle", data_dir, __version__, str(WRANGLE_REQUIRED))
    snapshot = property_snapshot(spark, data_dir)

    def build() -> DataFrame:
        cached_table(spark, f"{path}/profile", lambda: profile_report(snapshot, SNAPSHOT_KEY))
        return prune(snapshot, WRANGLE_REQUIRED)

    return cached_table(spark, f"{path}/pruned", build)


def property_wrangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving snapshot rows after the wrangling run, with their missing counts."""
    return wrangled_properties(spark, data_dir).select(*SNAPSHOT_KEY, "missing_fields")


def prepared_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned at 80%, tails trimmed, split 56/24/20 with seed 666; written per split once."""
    path = stable_dir(spark, "property_prepare", data_dir, __version__, str(PREPARE_REQUIRED), str(SEED))

    def build() -> DataFrame:
        pruned = prune(property_snapshot(spark, data_dir), PREPARE_REQUIRED).drop("missing_fields")
        trimmed = clean.trim_tails(pruned, "taxvaluedollarcnt", SNAPSHOT_KEY, TRIM_FRACTION)
        # A digest that any tool can compute, so the split can be reproduced elsewhere.
        digest = F.md5(F.concat_ws(":", F.lit(str(SEED)), *SNAPSHOT_KEY).cast("binary"))
        return split_data(trimmed, SNAPSHOT_KEY, spread=digest)

    return cached_table(spark, path, build, partition_by=["split"])


def property_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split membership of every surviving snapshot row."""
    return prepared_properties(spark, data_dir).select(*SNAPSHOT_KEY, "split")


def error_tests(train: DataFrame, key: Sequence[str], alpha: float = hypothesis.ALPHA) -> DataFrame:
    """Six tests of whether log error differs with tax value, living area and age."""
    tax_med = _median(train, "taxvaluedollarcnt", key)
    tax = clean_value(train, "taxvaluedollarcnt")
    below = F.coalesce(tax < F.lit(tax_med), F.lit(False))
    by_tax = hypothesis.two_groups(train, "logerror", below, ~below, key)
    aged = train.withColumn("absolute_error", F.abs(clean_value(train, "logerror")))
    old = F.col("yearbuilt") <= F.lit(AGE_SPLIT_YEAR)
    new = F.col("yearbuilt") > F.lit(AGE_SPLIT_YEAR)
    by_age = hypothesis.two_groups(aged, "absolute_error", old, new, key)
    tests = [
        ("tax_levene", hypothesis.levene_median(by_tax, key, alpha)),
        ("tax_mann_whitney", hypothesis.mann_whitney(by_tax, key, alpha)),
        ("sqft_spearman", hypothesis.spearman(train, "calculatedfinishedsquarefeet", "logerror", key, alpha)),
        ("age_levene", hypothesis.levene_median(by_age, key, alpha)),
        ("age_welch", hypothesis.welch_ttest(by_age, "two-sided", alpha)),
        ("age_welch_greater", hypothesis.welch_ttest(by_age, "greater", alpha)),
    ]
    out = None
    for name, result in tests:
        row = result.select(F.lit(name).alias("test"), "n1", "n2", "statistic", "p_value", "decision")
        out = row if out is None else out.unionByName(row)
    return out


def property_error_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypothesis tests on the train split of the prepared properties."""
    train = prepared_properties(spark, data_dir).where(F.col("split") == "train")
    return error_tests(train, SNAPSHOT_KEY)


def export_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot as a headered CSV folder and report what was written."""
    snapshot = property_snapshot(spark, data_dir)
    path = write_csv(snapshot, f"{fresh_dir(spark, 'export_snapshot_csv')}/snapshot.csv")
    back = read_csv(spark, path, schema=snapshot.schema)
    return back.agg(F.count(F.lit(1)).alias("rows_written")).select(
        "rows_written", F.lit(len(snapshot.columns)).cast("int").alias("columns_written")
    )


def logerror_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log error of the snapshot per county code: sales, mean, median and mean absolute error.

    Where the valuation model errs most by county; NULL county is a group of its own.
    """
    snapshot = property_snapshot(spark, data_dir)
    med = exact_quantiles(snapshot, "logerror", [0.5], groups=["fips"], names=["median_logerror"])
    err = clean_value(snapshot, "logerror")
    means = snapshot.groupBy("fips").agg(F.avg(err).alias("mean_logerror"), F.avg(F.abs(err)).alias("mean_absolute_error"))
    out = med.join(means, med["fips"].eqNullSafe(means["fips"]), "left")
    return out.select(med["fips"], F.col("n").alias("sales"), "mean_logerror", "median_logerror", "mean_absolute_error")


def logerror_by_value_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log error of the snapshot per tax-value decile: where the valuation model is least reliable.

    Rows are ordered by tax value (missing last, ties by the snapshot key); the row at
    position p of n falls in decile floor(10 (p - 1) / n) + 1. Per decile: sales, the tax
    value range, mean log error and mean absolute log error.
    """
    from segmentkit.operators.ranking import rank_rows

    snapshot = property_snapshot(spark, data_dir).select(*SNAPSHOT_KEY, "taxvaluedollarcnt", "logerror")
    ranked = rank_rows(snapshot, "taxvaluedollarcnt", SNAPSHOT_KEY, name="_pos")
    n = snapshot.count()
    decile = (F.floor(F.lit(10.0) * (F.col("_pos") - F.lit(1)).cast("double") / F.lit(float(max(n, 1)))) + F.lit(1)).cast("int")
    err = clean_value(snapshot, "logerror")
    return ranked.withColumn("decile", decile).groupBy("decile").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("taxvaluedollarcnt").alias("min_tax_value"),
        F.max("taxvaluedollarcnt").alias("max_tax_value"),
        F.avg(err).alias("mean_logerror"),
        F.avg(F.abs(err)).alias("mean_absolute_error"),
    )
