"""Where the valuation model errs: excluded sales, value deciles, segments and a correction model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import __version__
from segmentkit.config import stable_dir
from segmentkit.functions.missing import clean_value, is_missing
from segmentkit.operators import kmeans
from segmentkit.operators.features import MinMaxScaler
from segmentkit.operators.ranking import with_position
from segmentkit.plans.properties import CUTOFF, SINGLE_FAMILY, SNAPSHOT_KEY, properties
from segmentkit.plans.property_pipeline import prepared_properties
from segmentkit.plans.transactions import transactions
from segmentkit.sources.snapshot import store_table
from segmentkit.sources.tables import read_table

SEGMENT_FEATURES = ["latitude", "longitude", "calculatedfinishedsquarefeet", "yearbuilt", "taxvaluedollarcnt"]
SEGMENTS, ELBOW_KS = 4, range(2, 12)
MODEL_FEATURES = ["calculatedfinishedsquarefeet", "yearbuilt", "taxvaluedollarcnt", "bedroomcnt", "bathroomcnt"]
DECILES = 10


def _errors(df: DataFrame) -> list:
    error = clean_value(df, "logerror")
    return [F.avg(error).alias("mean_logerror"), F.avg(F.abs(error)).alias("mean_abs_logerror")]


def snapshot_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale, whether it reaches the property snapshot, or the first condition that
    removes it, and how many snapshot rows it has. The count of sales per outcome is stored."""
    tx = transactions(spark, data_dir).dropDuplicates(["id"]).select("id", "parcelid", "transactiondate")
    latest = tx.groupBy("parcelid").agg(F.max("transactiondate").alias("latest"))
    homes = read_table(spark, data_dir, "propertylandusetype").where(F.col("propertylandusedesc") == SINGLE_FAMILY)
    homes = homes.select("propertylandusetypeid", F.lit(True).alias("home")).distinct()
    props = properties(spark, data_dir)
    located = ~is_missing(props, "latitude") & ~is_missing(props, "longitude")
    props = props.withColumn("located", located).join(homes, "propertylandusetypeid", "left")
    home = F.coalesce("home", F.lit(False))
    records = props.groupBy("parcelid").agg(F.count_if(home).alias("homes"), F.count_if(home & F.col("located")).alias("kept_rows"))
    rows = tx.join(latest.join(records, "parcelid", "left"), "parcelid", "left")
    outcome = (
        F.when(F.col("parcelid").isNull(), "no_parcel")
        .when(F.col("transactiondate").isNull(), "no_date")
        .when(F.col("transactiondate") < F.col("latest"), "older_sale")
        .when(F.col("transactiondate") > F.lit(CUTOFF).cast("date"), "after_cutoff")
        .when(F.col("homes").isNull(), "no_property")
        .when(F.col("homes") == 0, "not_single_family")
        .when(F.col("kept_rows") == 0, "no_location")
        .otherwise("kept")
    )
    out = rows.select(F.col("id").alias("transaction_id"), outcome.alias("outcome"), "kept_rows")
    out = out.select("transaction_id", "outcome", F.when(F.col("outcome") == "kept", F.col("kept_rows")).otherwise(0).cast("bigint").alias("snapshot_rows"))
    path = stable_dir(spark, "snapshot_exclusions", data_dir, __version__)
    store_table(spark, f"{path}/outcomes", out.groupBy("outcome").agg(F.count("*").alias("transactions")))
    return out


def logerror_by_value_decile_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log error of the prepared train rows per tax-value decile; sizes differ by at most one."""
    train = prepared_properties(spark, data_dir).where("split = 'train'")
    train = train.where(~is_missing(train, "taxvaluedollarcnt")).select(*SNAPSHOT_KEY, "taxvaluedollarcnt", "logerror")
    ranked = with_position(train, [F.col(c).asc() for c in ("taxvaluedollarcnt", *SNAPSHOT_KEY)], name="place", start=0, total="rows")
    small = F.floor(F.col("rows") / DECILES)
    larger = F.col("rows") % DECILES
    in_larger = larger * (small + 1)  # rows in the larger deciles, which come first
    late = larger + F.floor(F.try_divide(F.col("place") - in_larger, small))
    decile = F.when(F.col("place") < in_larger, F.floor(F.col("place") / (small + 1))).otherwise(late)
    value = F.col("taxvaluedollarcnt")
    sizes = [F.count("*").alias("sales"), F.min(value).alias("min_tax_value"), F.max(value).alias("max_tax_value")]
    return ranked.groupBy((decile + 1).cast("int").alias("decile")).agg(*sizes, *_errors(ranked))


def property_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of prepared properties by place, size, age and value, fitted on train.

    Features are scaled by the train rows' ranges. Rows missing one have no cluster. The
    inertia of 2 to 11 clusters and the log error per split and cluster are stored.
    """
    rows = prepared_properties(spark, data_dir).select(*SNAPSHOT_KEY, "split", "logerror", *SEGMENT_FEATURES)
    complete = F.lit(True)
    for feature in SEGMENT_FEATURES:
        complete = complete & ~is_missing(rows, feature)
    scaler = MinMaxScaler.fit(rows.where(complete & (F.col("split") == "train")), SEGMENT_FEATURES)
    scaled = [f"{f}_scaled" for f in SEGMENT_FEATURES]
    rows = scaler.transform(rows)
    fits = kmeans.elbow(rows.where("split = 'train'"), scaled, ELBOW_KS)
    clustered = dict(fits)[SEGMENTS].assign(rows, name="cluster")
    path = stable_dir(spark, "property_segments", data_dir, __version__)
    store_table(spark, f"{path}/elbow", kmeans.inertia_table(spark, fits, "property_segments"))
    store_table(spark, f"{path}/errors", clustered.groupBy("split", "cluster").agg(F.count("*").alias("sales"), *_errors(clustered)))
    return clustered.select(*SNAPSHOT_KEY, "split", clean_value(clustered, "logerror").alias("logerror"), "cluster")


def logerror_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A linear model of log error fitted on the prepared train rows, beside their mean.

    Missing features take the train mean and set a flag of their own. The root mean squared
    errors of the model and of the mean are stored per split.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = prepared_properties(spark, data_dir)
    features = [f for f in MODEL_FEATURES if f in rows.columns]
    rows = rows.select(*SNAPSHOT_KEY, "split", clean_value(rows, "logerror").alias("logerror"), *[clean_value(rows, f).cast("double").alias(f) for f in features])
    fitted = rows.where("split = 'train' and logerror is not null")
    means = fitted.agg(F.avg("logerror").alias("baseline"), *[F.avg(f).alias(f) for f in features]).first()
    filled = [F.coalesce(F.col(f), F.lit(means[f]), F.lit(0.0)).alias(f"{f}_filled") for f in features]
    flags = [F.col(f).isNull().cast("double").alias(f"{f}_missing") for f in features]
    inputs = [*[f"{f}_filled" for f in features], *[f"{f}_missing" for f in features]]
    table = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows.select(*SNAPSHOT_KEY, "split", "logerror", *filled, *flags))
    train = table.where("split = 'train' and logerror is not null")
    baseline = F.lit(means["baseline"]).cast("double")
    if means["baseline"] is None:
        return table.select(*SNAPSHOT_KEY, "split", "logerror", baseline.alias("baseline"), F.lit(0.0).alias("predicted"))
    model = LinearRegression(labelCol="logerror", predictionCol="predicted", solver="normal").fit(train)
    out = model.transform(table).select(*SNAPSHOT_KEY, "split", "logerror", baseline.alias("baseline"), "predicted")
    errors = [F.sqrt(F.avg((F.col(c) - F.col("logerror")) ** 2)).alias(f"{c}_rmse") for c in ("predicted", "baseline")]
    path = stable_dir(spark, "logerror_model", data_dir, __version__)
    store_table(spark, f"{path}/errors", out.groupBy("split").agg(*errors))
    return out
