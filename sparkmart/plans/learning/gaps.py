"""Impute missing source values. Each breed gets a prediction and a ``role`` that identifies its data split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lower

from sparkmart.functions.ranges import bucket_start
from sparkmart.models.breeds import read_breeds
from sparkmart.models.expectations import plausibility_predicate
from sparkmart.models.marts import weight_class
from sparkmart.operators.classification import predict_labels
from sparkmart.operators.imputation import with_peer_median
from sparkmart.scratch import materialize_to_parquet

# Labelled breeds whose id is a multiple of this are held out as the test set.
HOLDOUT_MODULUS = 5

HEIGHT_BAND_CM = 4
MIN_PEERS = 5

# Weight and height are highly correlated, so they are combined into one feature.
# Traits never contain commas, so they cannot collide with these features.
_MEASURE_FEATURES = """
    array(
        format_string('size,%s,%s', floor(3 * log2(weight_kg_avg)), floor(3 * log2(height_cm_avg))),
        format_string('life span,%s', floor(8 * log2(life_span_years_avg))))"""


def predict_breed_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on traits and measurements, and predict the breed group for all breeds.

    Only ``train`` rows are used for training, so the ``test`` rows estimate its accuracy on the ``unlabelled``
    rows.
    """
    examples = read_breeds(spark, data_dir).select(
        "breed_id",
        lower("breed_group").alias("label"),
        _assign_split(known="breed_group is not null", otherwise="unlabelled"),
        expr(f"concat(traits, {_MEASURE_FEATURES}) as features"),
    )
    training_label = "if(role = 'train', label, null)"
    return predict_labels(
        materialize_to_parquet(examples, "examples"),
        "features",
        training_label,
        "predicted_group",
    )


def impute_missing_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute weight from height and breed group, so that an unparseable weight need not be classified as Giant.

    The estimate is the median weight of the ``train`` breeds in the same height band, restricted to the same
    breed group if it has enough samples.
    """
    measures = read_breeds(spark, data_dir).select(
        "breed_id",
        "weight_kg_avg",
        "height_cm_avg",
        lower("breed_group").alias("breed_group"),
    )
    examples = (
        materialize_to_parquet(measures, "measures")
        .filter(plausibility_predicate("height_cm_avg"))
        .select("*", _assign_split(plausibility_predicate("weight_kg_avg"), "missing"))
        .withColumn("height_band", bucket_start("height_cm_avg", HEIGHT_BAND_CM))
    )
    training_weight = "if(role = 'train', weight_kg_avg, null)"
    predictions = with_peer_median(
        examples,
        training_weight,
        ["height_band", "breed_group"],
        MIN_PEERS,
        "predicted_kg",
    )
    predicted_class = weight_class("predicted_kg", unknown=None).alias(
        "predicted_class"
    )
    return predictions.select(
        "breed_id", "role", "weight_kg_avg", "predicted_kg", predicted_class
    )


def _assign_split(known: str, otherwise: str) -> Column:
    return expr(
        f"if({known}, if(breed_id % {HOLDOUT_MODULUS} = 0, 'test', 'train'), '{otherwise}') as role"
    )
