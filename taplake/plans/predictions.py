"""Models that impute brewery types and predict delisting risk. Both are fitted on the training split only."""

from pyspark.ml.classification import LogisticRegression, NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.codes import encode_label, decode_label
from taplake.functions.records import known_type, assign_train_test_split
from taplake.functions.text import is_blank
from taplake.operators.skew import lookup_join
from taplake.operators.snapshots import first_date, last_date, filter_by_date
from taplake.plans.lake import Lake
from taplake.plans.listings import build_snapshot
from taplake.schema import BREWERY_TYPES
from taplake.sources.scratch import materialize
from taplake.sources.tables import read_table

# Feature hashing keeps the type classifier's size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**14
NAIVE_BAYES_SMOOTHING = 0.1

# Text fields whose completeness indicates how well a listing is maintained.
COMPLETENESS_FIELDS = ("name", "address_1", "postal_code", "phone", "website_url")


def _with_name_features(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("words", words))


def train_type_classifier(train_df: DataFrame, model_path: str) -> None:
    """Fit a naive Bayes model that predicts brewery type from name tokens in one pass, and save it.

    One placeholder example with no tokens is added per type, so the model's class indices match the type codes
    even when some or all types are missing from the training data.
    """
    examples = train_df.select(
        encode_label("brewery_type", BREWERY_TYPES).alias("label"), "name"
    )
    placeholders = train_df.sparkSession.range(
        len(BREWERY_TYPES), numPartitions=1
    ).toDF("label")
    features = _with_name_features(
        examples.unionByName(placeholders, allowMissingColumns=True)
    )
    NaiveBayes(smoothing=NAIVE_BAYES_SMOOTHING).fit(features).write().overwrite().save(
        model_path
    )


def predict_types(df: DataFrame, model_path: str) -> DataFrame:
    """Score rows with the saved model, adding ``suggested_type`` and ``confidence`` columns."""
    predictions = NaiveBayesModel.load(model_path).transform(_with_name_features(df))
    return predictions.withColumn("code", F.col("prediction").cast("int")).select(
        *df.columns,
        decode_label("code", BREWERY_TYPES).alias("suggested_type"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def type_suggestions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict a known brewery type for every bronze row, for imputing null or unknown types."""
    model_path = Lake.at(spark, lake_dir).path("models/brewery_type")
    breweries = read_table(spark, data_dir, "bronze_breweries").select(
        "id", "name", "brewery_type", assign_train_test_split(known_type().isNotNull())
    )
    train_type_classifier(breweries.filter("split = 'train'"), model_path)
    return predict_types(breweries, model_path).drop("name")


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each brewery in the first snapshot is missing from the last.

    The model is a logistic regression on brewery type and missing-value indicators. These have under a
    thousand combinations, so it is fitted on count-weighted aggregates and its iterations never scan the full data.
    """
    labeled_df = materialize(
        _build_delisting_labels(read_table(spark, data_dir, "landing_records")),
        "outcomes",
    )
    counts = (
        labeled_df.filter("split = 'train'")
        .groupBy("flags", F.col("vanished").cast("double").alias("label"))
        .count()
    )
    counts = materialize(counts.orderBy("flags", "label"), "outcome-counts")
    labels = [row.label for row in counts.select("label").distinct().collect()]
    if len(labels) < 2:
        return labeled_df.drop("flags").withColumn(
            "risk", F.lit(labels[0] if labels else 0.5)
        )

    features = array_to_vector(F.col("flags").cast("array<double>")).alias("features")
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
        counts.select("*", features)
    )
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(labeled_df.select("*", features)).select(
        "id", "split", "vanished", risk
    )


def _build_delisting_labels(landing: DataFrame) -> DataFrame:
    """Return the first snapshot's ids with their feature ``flags`` as of that date and the ``vanished`` label.

    Feeds with no data on the last date are excluded because their labels cannot be determined.
    """
    flags = [
        F.col("brewery_type").eqNullSafe(brewery_type) for brewery_type in BREWERY_TYPES
    ]
    flags += [
        F.col(field).isNull() | is_blank(field) for field in COMPLETENESS_FIELDS
    ] + [F.col("longitude").isNull()]
    first_snapshot = build_snapshot(
        filter_by_date(landing, first_date(landing)),
        values=["feed_id", F.array(*flags).alias("flags")],
    )
    last_day_df = filter_by_date(landing, last_date(landing))
    outcomes = first_snapshot.join(
        last_day_df.select("id").distinct().withColumn("stayed", F.lit(True)),
        "id",
        "left",
    )
    return lookup_join(
        outcomes, last_day_df.select("feed_id").distinct(), ["feed_id"]
    ).select(
        "id",
        assign_train_test_split(F.lit(True)),
        F.col("stayed").isNull().alias("vanished"),
        "flags",
    )
