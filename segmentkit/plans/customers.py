"""Mall-customer jobs: previews, splits, encodings, scaling, tests and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import __version__
from segmentkit.config import stable_dir
from segmentkit.functions.labels import bin_right_closed, recode_exact
from segmentkit.operators import hypothesis, kmeans
from segmentkit.operators.features import MinMaxScaler
from segmentkit.operators.profile import continuous_feature_names
from segmentkit.operators.ranking import head_rows
from segmentkit.operators.sampling import SEED, sample_rows, split_data
from segmentkit.plans.property_pipeline import profile_report
from segmentkit.sources.snapshot import cached_table, store_table
from segmentkit.sources.tables import read_table

KEY = ["customer_id"]
RAW_COLUMNS = ["gender", "age", "annual_income", "spending_score"]
SCALED_CANDIDATES = ["age", "annual_income", "spending_score"]
GENDER_CODES = {"Female": 1, "Male": 0}  # recode used as a clustering feature
AGE_EDGES, AGE_LABELS = [0, 40, 80], [1, 0]  # under_40: (0, 40] -> 1, (40, 80] -> 0
INCOME_EDGES, INCOME_LABELS = [0, 20, 40, 137], [1, 2, 3]  # income bins in thousands
# Fixed centroids on (annual_income, spending_score).
INCOME_SPENDING_CENTROIDS = [(25.0, 20.0), (25.0, 80.0), (55.0, 50.0), (88.0, 17.0), (88.0, 82.0)]
MODEL1_FEATURES, MODEL1_K = ["gender_code", "age", "annual_income"], 4
MODEL2_FEATURES, MODEL2_K = ["under_40", "income_bin", "spending_score"], 3
ELBOW_KS = range(2, 12)
SCATTER_POINTS = 2_000
SCATTER_SEED = 42


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mall_customers")


def first_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the smallest ids, as a preview."""
    return head_rows(customers(spark, data_dir), KEY, 10)


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 56 / 24 / 20 split of the customers with seed 666."""
    return split_data(customers(spark, data_dir), KEY, seed=SEED).select("customer_id", "split")


def feature_codes(df: DataFrame) -> DataFrame:
    """Append gender_code, under_40 and income_bin."""
    return df.withColumns(
        {
            "gender_code": recode_exact(F.col("gender"), GENDER_CODES),
            "under_40": bin_right_closed(F.col("age"), AGE_EDGES, AGE_LABELS).cast("int"),
            "income_bin": bin_right_closed(F.col("annual_income"), INCOME_EDGES, INCOME_LABELS).cast("int"),
        }
    )


def customer_feature_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recoded gender and binned age and income for every customer."""
    return feature_codes(customers(spark, data_dir)).select("customer_id", "gender_code", "under_40", "income_bin")


def _scaler(spark: SparkSession, split: DataFrame, columns: list[str], path: str) -> MinMaxScaler:
    """Fit on train and record the fitted bounds as the newest table under ``path``."""
    scaler = MinMaxScaler.fit(split.where(F.col("split") == "train"), columns)
    store_table(spark, path, scaler.params(spark))
    return scaler


def scale_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled age, income and score, fitted on the train split."""
    split = split_data(customers(spark, data_dir), KEY, seed=SEED)
    path = stable_dir(spark, "scale_customer_columns", data_dir, __version__)
    scaler = _scaler(spark, split, SCALED_CANDIDATES, f"{path}/scaler")
    out = scaler.transform(split)
    return out.select("customer_id", "split", *[f"{c}_scaled" for c in SCALED_CANDIDATES])


def customer_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of customers as (x = income, y = score, hue = age) points."""
    sample = sample_rows(customers(spark, data_dir), SCATTER_POINTS, KEY, seed=SCATTER_SEED)
    return sample.select("customer_id", F.col("annual_income").alias("x"), F.col("spending_score").alias("y"), F.col("age").alias("hue"))


def customer_kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids, sizes and SSE of a k = 4 fit on income and spending score."""
    fit = kmeans.fit_kmeans(customers(spark, data_dir), ["annual_income", "spending_score"], 4)
    return fit.table(spark)


def assign_customers_to_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fixed centroid and squared distance for each customer."""
    out = kmeans.assign_to_centers(customers(spark, data_dir), ["annual_income", "spending_score"], INCOME_SPENDING_CENTROIDS)
    return out.select("customer_id", "cluster", "sq_distance")


def centroid_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of squared distances to the nearest fixed centroid."""
    out = kmeans.assign_to_centers(customers(spark, data_dir), ["annual_income", "spending_score"], INCOME_SPENDING_CENTROIDS)
    present = out.where(F.col("cluster").isNotNull())
    return present.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("inertia"))


def _gender_groups(df: DataFrame, value: str) -> DataFrame:
    return hypothesis.two_groups(df, value, F.col("gender") == "Female", F.col("gender") == "Male", KEY)


def spending_levene_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-centred test of equal spending-score variance, female against male."""
    return hypothesis.levene_median(_gender_groups(customers(spark, data_dir), "spending_score"), KEY)


def spending_mann_whitney_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum test of spending score, female against male."""
    return hypothesis.mann_whitney(_gender_groups(customers(spark, data_dir), "spending_score"), KEY)


def income_spending_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of income and spending score."""
    return hypothesis.spearman(customers(spark, data_dir), "annual_income", "spending_score", KEY)


def age_welch_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided unequal-variance t-test of age, female against male."""
    return hypothesis.welch_ttest(_gender_groups(customers(spark, data_dir), "age"))


def spending_welch_greater_young(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided t-test that customers aged 40 or under spend more."""
    df = customers(spark, data_dir)
    groups = hypothesis.two_groups(df, "spending_score", F.col("age") <= 40, F.col("age") > 40, KEY)
    return hypothesis.welch_ttest(groups, alternative="greater")


def customer_wrangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot, profile, split, encode gender and scale continuous columns fitted on train.

    Writes the raw profile, the full table of each split and a model table per split
    (key, gender_Male and scaled columns); returns the full table with its split column.
    """
    path = stable_dir(spark, "customer_wrangle", data_dir, __version__)
    raw = cached_table(spark, f"{path}/source", lambda: customers(spark, data_dir))
    cached_table(spark, f"{path}/profile", lambda: profile_report(raw, KEY))
    split = split_data(raw, KEY, seed=SEED)
    encoded = split.withColumn("gender_Male", F.col("gender").eqNullSafe(F.lit("Male")).cast("int"))
    train = encoded.where(F.col("split") == "train")
    continuous = continuous_feature_names(train.select(*SCALED_CANDIDATES))
    scaler = _scaler(spark, encoded, continuous, f"{path}/scaler") if continuous else MinMaxScaler({})
    scaled = scaler.transform(encoded)
    missing = {f"{c}_scaled": F.lit(None).cast("double") for c in SCALED_CANDIDATES if c not in continuous}
    full = scaled.withColumns(missing).select(
        "customer_id", "split", *RAW_COLUMNS, "gender_Male", *[f"{c}_scaled" for c in SCALED_CANDIDATES]
    )
    written = cached_table(spark, f"{path}/full", lambda: full, partition_by=["split"])
    model_cols = ["customer_id", "gender_Male", *[f"{c}_scaled" for c in continuous], "split"]
    cached_table(spark, f"{path}/model", lambda: written.select(*model_cols), partition_by=["split"])
    return written.select("customer_id", "split", *RAW_COLUMNS, "gender_Male", *[f"{c}_scaled" for c in SCALED_CANDIDATES])


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two unscaled k-means segmentations of the customers, after elbow sweeps whose
    inertia tables are kept beside the result."""
    path = stable_dir(spark, "customer_segments", data_dir, __version__)
    coded = feature_codes(customers(spark, data_dir))
    models = {"cluster_model1": MODEL1_FEATURES, "cluster_model2": MODEL2_FEATURES}
    chosen = {"cluster_model1": MODEL1_K, "cluster_model2": MODEL2_K}
    fits = kmeans.sweeps(coded, models, ELBOW_KS)
    out = coded
    for name, sweep in fits.items():
        store_table(spark, f"{path}/elbow_{name}", kmeans.inertia_table(spark, sweep, name))
        out = dict(sweep)[chosen[name]].assign(out, name=name)
    return out.select("customer_id", "gender_code", "under_40", "income_bin", "cluster_model1", "cluster_model2")


def rand_agreement(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """The adjusted Rand index of two clusterings from their counts per pair of clusters: 1
    for the same clusters however numbered, about 0 for unrelated ones."""

    def couples(n):
        return n * (n - 1) / 2.0

    def within(*by):
        return pairs.groupBy(*by).agg(F.sum("customers").alias("n")).agg(F.sum(couples(F.col("n"))).alias("_".join(["in", *by])))

    table = within(a, b).crossJoin(within(a)).crossJoin(within(b)).crossJoin(pairs.agg(couples(F.sum("customers")).alias("all")))
    same, first, second = F.col(f"in_{a}_{b}"), F.col(f"in_{a}"), F.col(f"in_{b}")
    chance = F.try_divide(first * second, F.col("all"))
    return table.select(F.try_divide(same - chance, (first + second) / 2 - chance).alias("adjusted_rand_index"))


def customer_scaling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four clusters of customers by gender, age and income, with and without scaling.

    Customers missing a feature have no clusters. The customers per pair of clusters and the
    agreement of both clusterings are stored.
    """
    coded = feature_codes(customers(spark, data_dir))
    complete = coded.where(F.col("gender_code").isNotNull() & F.col("age").isNotNull() & F.col("annual_income").isNotNull())
    coded = MinMaxScaler.fit(complete, MODEL1_FEATURES).transform(coded)
    models = {"cluster_unscaled": MODEL1_FEATURES, "cluster_scaled": [f"{f}_scaled" for f in MODEL1_FEATURES]}
    out = coded
    for name, [(_, fit)] in kmeans.sweeps(coded, models, [MODEL1_K]).items():
        out = fit.assign(out, name=name)
    out = out.select("customer_id", "cluster_unscaled", "cluster_scaled")
    path = stable_dir(spark, "customer_scaling_effect", data_dir, __version__)
    pairs = out.where("cluster_unscaled is not null").groupBy("cluster_unscaled", "cluster_scaled").agg(F.count("*").alias("customers"))
    pairs = store_table(spark, f"{path}/pairs", pairs)
    store_table(spark, f"{path}/agreement", rand_agreement(pairs, "cluster_unscaled", "cluster_scaled"))
    return out


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form profile report of the raw customer table."""
    return profile_report(customers(spark, data_dir), KEY)
