"""Predict a label from a set of text features, each casting weighted votes for the labels it co-occurs with.

This is naive Bayes with small probabilities clipped to a common floor. That keeps the model a sparse table
with few rows per feature, regardless of feature and label cardinality, so it can be applied with a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, explode_outer, expr

from sparkmart.operators.joins import skew_aware_join
from sparkmart.scratch import materialize_to_parquet

# A feature only votes for labels that account for more than this fraction of its training rows.
FLOOR = 0.05

# Pseudocount added to each feature's row count to down-weight rare features.
SMOOTHING_ROWS = 5

# Strength of the class imbalance correction. Without it, every feature would count the class prior again.
BALANCE = 0.75

# Votes are fixed-point integers at this scale, so their sums don't depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def predict_labels(
    df: DataFrame, features_col: str, label_expr: str, output_col: str
) -> DataFrame:
    """Replace ``features_col``, an array of distinct strings, with the top-voted label in ``output_col``.

    Trains on the rows where the SQL expression ``label_expr`` is not null. Rows without votes get the most
    frequent label, or null if there is no training data. The remaining columns must uniquely identify a row.
    """
    train_df = df.selectExpr(f"{label_expr} as _label", features_col).filter(
        "_label is not null"
    )
    label_counts_df = materialize_to_parquet(
        train_df.groupBy("_label").agg(count("*").alias("_size")), "labels"
    )
    votes_df = materialize_to_parquet(
        _votes(
            train_df.select("_label", explode(features_col).alias("_feature")),
            label_counts_df,
        ),
        "votes",
    )
    majority_label = label_counts_df.selectExpr(
        "max(struct(_size, _label))._label"
    ).scalar()

    key_cols = [column for column in df.columns if column != features_col]
    features_df = df.repartition(*key_cols).select(
        *key_cols, explode_outer(features_col).alias("_feature")
    )
    return (
        skew_aware_join(features_df, votes_df, ["_feature"], "left")
        .groupBy(*key_cols, "_label")
        .agg(F.sum("_vote").alias("_votes"))
        .groupBy(*key_cols)
        .agg(expr("max(struct(_votes, _label))._label").alias(output_col))
        .withColumn(output_col, coalesce(output_col, majority_label))
    )


def _votes(features_df: DataFrame, label_counts_df: DataFrame) -> DataFrame:
    pair_counts_df = features_df.groupBy("_feature", "_label").agg(
        count("*").alias("_together")
    )
    probabilities_df = (
        pair_counts_df.join(
            pair_counts_df.groupBy("_feature").agg(F.sum("_together").alias("_seen")),
            "_feature",
        )
        .withColumn("_share", col("_together") / (col("_seen") + SMOOTHING_ROWS))
        .filter(col("_share") > FLOOR)
    )
    return (
        skew_aware_join(probabilities_df, label_counts_df, ["_label"])
        .withColumn(
            "_rarity", label_counts_df.agg(F.max("_size")).scalar() / col("_size")
        )
        .selectExpr(
            "_feature",
            "_label",
            f"bigint({_FIXED_POINT_SCALE} * ln(_share / {FLOOR} * pow(_rarity, {BALANCE}))) _vote",
        )
    )
