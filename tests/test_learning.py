"""Validate ML jobs against NumPy reference implementations or by their accuracy on held-out breeds."""

import statistics

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkmart.models.marts import GIANT, WEIGHT_UPPER_BOUNDS
from sparkmart.operators.classification import predict_labels
from sparkmart.plans.learning.gaps import impute_missing_weight, predict_breed_group
from sparkmart.plans.learning.size_and_life_span import (
    cluster_size_lifespan,
    fit_lifespan_model,
)
from tests.comparison import run_specification
from tests.frames import collect_sorted_tuples
from tests.samples import raw_row, write_tables

WEIGHT = "weight_kg_avg"
HEIGHT = "height_cm_avg"
YEARS = "life_span_years_avg"
LIMITS = {WEIGHT: (0.5, 120), HEIGHT: (10, 120), YEARS: (1, 30)}


def is_plausible(breed: dict, *measures: str) -> bool:
    return all(
        breed[name] is not None and LIMITS[name][0] <= breed[name] <= LIMITS[name][1]
        for name in measures
    )


def plausible_breeds(data_dir: str, *measures: str) -> list[dict]:
    breeds = (
        breed
        for breed in run_specification(data_dir, "breed_profiles")
        if is_plausible(breed, *measures)
    )
    return sorted(breeds, key=lambda breed: breed["breed_id"])


def role(breed: dict) -> str:
    return "train" if breed["breed_id"] % 5 else "test"


def test_clusters_match_numpy_kmeans_on_individual_breeds(spark, any_dir):
    breeds = plausible_breeds(any_dir, WEIGHT, YEARS)
    points = np.array([[breed[WEIGHT] / 10, breed[YEARS]] for breed in breeds]).reshape(
        -1, 2
    )
    is_friendly = np.array([breed["is_family_friendly"] for breed in breeds])
    labels = np.digitize(points[:, 0], [1, 2.5, 4.5]) + 1
    for _ in range(100 if breeds else 0):
        cluster_ids = np.unique(labels)
        distances = [
            np.linalg.norm(points - points[labels == cluster_id].mean(axis=0), axis=1)
            for cluster_id in cluster_ids
        ]
        labels = cluster_ids[np.argmin(distances, axis=0)]
    cluster_masks = {
        cluster_id: labels == cluster_id for cluster_id in np.unique(labels)
    }
    assert collect_sorted_tuples(cluster_size_lifespan(spark, any_dir)) == [
        pytest.approx(
            (
                cluster_id,
                mask.sum(),
                *points[mask].mean(axis=0) * [10, 1],
                is_friendly[mask].sum(),
            )
        )
        for cluster_id, mask in cluster_masks.items()
    ]


def test_lifespan_model_matches_numpy_least_squares(spark, any_dir):
    breeds = plausible_breeds(any_dir, WEIGHT, HEIGHT)
    features = np.array(
        [[1, breed[WEIGHT], breed[HEIGHT]] for breed in breeds]
    ).reshape(-1, 3)
    train_mask = np.array([is_plausible(breed, YEARS) for breed in breeds], dtype=bool)
    years = np.array([breed[YEARS] for breed in breeds], dtype=float)
    actual = collect_sorted_tuples(fit_lifespan_model(spark, any_dir))
    assert [row[:3] for row in actual] == [
        (breed["breed_id"], breed[YEARS], is_train)
        for breed, is_train in zip(breeds, train_mask)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        features @ np.linalg.lstsq(features[train_mask], years[train_mask])[0]
    )


def test_lifespan_predictions_are_null_for_collinear_features(spark, tmp_path):
    rows = [
        raw_row(kg, weight__metric=str(kg), height__metric=str(2 * kg + 10))
        for kg in range(1, 9)
    ]
    predictions_df = fit_lifespan_model(spark, write_tables(tmp_path, breed_raw=rows))
    assert collect_sorted_tuples(predictions_df, "predicted_years") == [(None,)] * 8


def test_every_breed_gets_a_split_and_a_group_seen_in_training(spark, any_dir):
    actual = collect_sorted_tuples(
        predict_breed_group(spark, any_dir),
        "breed_id",
        "label",
        "role",
        "predicted_group",
    )
    for row, breed in zip(actual, plausible_breeds(any_dir), strict=True):
        group = breed["breed_group"]
        assert row[:3] == (
            breed["breed_id"],
            group and group.lower(),
            role(breed) if group else "unlabelled",
        )
    assert {row[3] for row in actual} <= {row[1] for row in actual if row[2] == "train"}


def test_group_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    predictions = predict_breed_group(spark, sample_dir).collect()
    majority_class = statistics.mode(
        row.label for row in predictions if row.role == "train"
    )
    gains = [
        (row.predicted_group == row.label) - (majority_class == row.label)
        for row in predictions
        if row.role == "test"
    ]
    assert statistics.mean(gains) > 0.45


def test_classifier_supports_high_cardinality_labels(spark):
    df = spark.range(900).selectExpr(
        "id", "string(id % 300) as label", "array('all', string(id % 300)) as features"
    )
    predictions_df = predict_labels(
        df, "features", "if(id < 600, label, null)", "predicted"
    )
    assert predictions_df.filter("predicted = label").count() == 900


def test_every_breed_with_plausible_height_gets_a_split_and_a_plausible_weight(
    spark, any_dir
):
    actual = collect_sorted_tuples(impute_missing_weight(spark, any_dir))
    assert [row[:3] for row in actual] == [
        (
            breed["breed_id"],
            role(breed) if is_plausible(breed, WEIGHT) else "missing",
            breed[WEIGHT],
        )
        for breed in plausible_breeds(any_dir, HEIGHT)
    ]
    for *_, kg, weight_class in actual:
        assert 0.5 <= kg <= 120
        assert weight_class == next(
            (
                name
                for name, upper_bound in WEIGHT_UPPER_BOUNDS.items()
                if kg < upper_bound
            ),
            GIANT,
        )


def test_weight_imputation_outperforms_median_baseline(spark, sample_dir):
    predictions = impute_missing_weight(spark, sample_dir).collect()
    median = statistics.median(
        row[WEIGHT] for row in predictions if row.role == "train"
    )
    held_out = [row for row in predictions if row.role == "test"]
    total_abs_error = sum(abs(row.predicted_kg - row[WEIGHT]) for row in held_out)
    assert total_abs_error < 0.5 * sum(abs(median - row[WEIGHT]) for row in held_out)


@pytest.mark.parametrize(
    ("job", "answer", "prediction"),
    [
        (predict_breed_group, "breed_group", "predicted_group"),
        (impute_missing_weight, "weight__metric", "predicted_kg"),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, tiny_dir, tmp_path, job, answer, prediction
):
    rows = pq.read_table(f"{tiny_dir}/breed_raw.parquet").to_pylist()
    modified_rows = [
        row if (row["id"] or 0) % 5 else row | {answer: "99"} for row in reversed(rows)
    ]
    expected = collect_sorted_tuples(job(spark, tiny_dir), "breed_id", prediction)
    assert (
        collect_sorted_tuples(
            job(spark, write_tables(tmp_path / "all", breed_raw=modified_rows)),
            "breed_id",
            prediction,
        )
        == expected
    )
    held_out_dir = write_tables(
        tmp_path / "held-out", breed_raw=[raw_row(5, breed_group="Toy")]
    )
    assert collect_sorted_tuples(job(spark, held_out_dir), prediction) == [(None,)]
