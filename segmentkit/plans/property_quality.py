"""Profiling, cleaning and ordering jobs over the raw property records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentkit.functions.missing import nan_to_null, with_row_missing_count
from segmentkit.operators import clean, profile
from segmentkit.operators.features import level_table, one_hot_long
from segmentkit.operators.histogram import histogram
from segmentkit.operators.quantiles import approx_quantiles, exact_quantiles
from segmentkit.operators.ranking import rank_rows, slice_rows
from segmentkit.operators.sampling import sample_rows
from segmentkit.sources.tables import read_table

KEY = ["id"]
REQUIRED_SHARE = 0.75  # share of present values a column or row must reach to be kept
HISTOGRAM_COLUMNS = [
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "fips",
    "yearbuilt",
    "taxvaluedollarcnt",
    "fullbathcnt",
]
SAMPLE_SIZE = 2_000  # points in a scatter chart
SAMPLE_SEED = 42
SLICE = (1_000, 2_000)  # positional range shown from the tax-value order


def properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property records with the columns that the file has, declared or not."""
    return read_table(spark, data_dir, "properties_2017", own_schema=True)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) in every property column."""
    return profile.null_counts(properties(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, Spark type and non-missing count of every property column."""
    return profile.column_info(properties(spark, data_dir))


def property_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the property table."""
    return profile.table_shape(properties(spark, data_dir))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric property columns in schema order with their types."""
    df = properties(spark, data_dir)
    return profile.schema_table(df, profile.numeric_columns(df))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many property columns share each missing count."""
    return profile.missing_by_column(properties(spark, data_dir), exclude=KEY)


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many property records share each count of missing fields."""
    return profile.missing_by_row(properties(spark, data_dir), exclude=KEY)


def row_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fields per property record, over every column but the id."""
    return with_row_missing_count(properties(spark, data_dir), exclude=KEY).select("id", "missing_fields")


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values per property column."""
    return profile.distinct_counts(properties(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct non-missing values per property column (about 1% error)."""
    return profile.approx_distinct_counts(properties(spark, data_dir))


def continuous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with more than 20 distinct values."""
    return profile.continuous_features(properties(spark, data_dir), exclude=KEY)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and quartiles of every numeric column but the id."""
    return profile.describe_numeric(properties(spark, data_dir), key=KEY, exclude=KEY)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency per text column."""
    return profile.describe_categorical(properties(spark, data_dir))


def zoning_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per exact zoning description."""
    return profile.value_counts(properties(spark, data_dir), "propertyzoningdesc", name="records")


def tax_value_quartiles_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of tax value per county code."""
    return exact_quantiles(
        properties(spark, data_dir), "taxvaluedollarcnt", [0.25, 0.5, 0.75], groups=["fips"],
        names=["q1", "median", "q3"],
    )


def approx_tax_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles of tax value per county code (rank error within n / 10,000)."""
    return approx_quantiles(properties(spark, data_dir), "taxvaluedollarcnt", [0.25, 0.5, 0.75], groups=["fips"], names=["q1", "median", "q3"])


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which property columns survive the completeness requirement."""
    return clean.sparse_column_decisions(properties(spark, data_dir), REQUIRED_SHARE, exclude=KEY)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property records with enough fields present, and their missing counts."""
    kept = clean.drop_sparse_rows(properties(spark, data_dir), REQUIRED_SHARE, exclude=KEY, count_name="missing_fields")
    return kept.select("id", "missing_fields")


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences for every continuous property column."""
    return clean.iqr_fences(properties(spark, data_dir), key=KEY)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property value strictly outside its column's fences."""
    return clean.outlier_report(properties(spark, data_dir), key=KEY)


def trim_tax_value_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records left after removing half a percent from each end of the tax-value order."""
    trimmed = clean.trim_tails(properties(spark, data_dir), "taxvaluedollarcnt", KEY, 0.005)
    return nan_to_null(trimmed.select("id", "taxvaluedollarcnt"))


def rank_by_tax_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with their position in tax-value order, missing values last."""
    return rank_rows(properties(spark, data_dir).select("id", "taxvaluedollarcnt"), "taxvaluedollarcnt", KEY)


def slice_by_tax_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records at 0-based positions 1,000 to 1,999 of the tax-value order."""
    df = properties(spark, data_dir).select("id", "taxvaluedollarcnt")
    return slice_rows(df, "taxvaluedollarcnt", KEY, *SLICE)


def sample_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of 2,000 records for plotting size, value and age."""
    df = properties(spark, data_dir).select("id", "calculatedfinishedsquarefeet", "taxvaluedollarcnt", "yearbuilt")
    return sample_rows(df, SAMPLE_SIZE, KEY, seed=SAMPLE_SEED)


def property_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of the explored property columns."""
    h = histogram(properties(spark, data_dir), HISTOGRAM_COLUMNS, key=KEY, bins=10)
    return h.select("column_name", "bin", "lower", "upper", "count")


def property_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of the median tax value and of the median year built for each record."""
    from segmentkit.plans.property_pipeline import label_halves

    return label_halves(properties(spark, data_dir), KEY).select("id", "tax_half", "age_half")


def fips_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-code indicators in long form, the smallest code dropped."""
    df = properties(spark, data_dir)
    return one_hot_long(df, KEY, "fips", level_table(df, "fips"))


